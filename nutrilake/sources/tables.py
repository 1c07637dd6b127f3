"""Stored tables: read by name or path, write with a save mode, JDBC targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAVE_MODES = ["overwrite", "append", "error", "errorifexists", "ignore"]


def read_stored(spark: SparkSession, target: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """A stored table: a catalog name, or a folder when ``target`` contains a slash."""
    if "/" in target:
        return spark.read.format(fmt).options(**(options or {})).load(target)
    return spark.table(target)


def write_stored(
    df: DataFrame,
    target: str,
    mode: str = "overwrite",
    fmt: str = "parquet",
    options: dict | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` to a catalog table or a folder with a save mode.

    ``overwrite`` replaces earlier contents, ``append`` adds to them,
    ``error`` fails when the target exists and leaves it unchanged, and
    ``ignore`` leaves an existing target unchanged.  A failed write raises.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode: {mode}")
    writer = df.write.format(fmt).mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if "/" in target:
        writer.save(target)
    else:
        writer.saveAsTable(target)


def store_and_read_back(
    df: DataFrame, target: str, mode: str = "overwrite", fmt: str = "parquet"
) -> DataFrame:
    """Write ``df`` and return the target's rows read back."""
    write_stored(df, target, mode, fmt)
    return read_stored(df.sparkSession, target, fmt)


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Store a query result as table ``name``, replacing any earlier one, and read it back.

    With ``path`` the table's files live there (an external table), so the
    result survives the session and sits on storage the cluster shares.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def _arrays_as_json(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    mode: str = "overwrite",
    arrays_as_json: bool = True,
) -> None:
    """Write ``df`` to a schema-qualified JDBC table, replacing it by default.

    Databases without array types get nested columns as JSON text.  The
    write runs from every partition in parallel (``numPartitions`` in
    ``properties`` caps concurrent connections); a failure raises.
    """
    out = _arrays_as_json(df) if arrays_as_json else df
    out.write.jdbc(url, table, mode=mode, properties=properties or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict | None = None,
) -> DataFrame:
    """Read a JDBC table written by ``write_jdbc`` back to ``schema``, arrays parsed."""
    raw = spark.read.jdbc(url, table, properties=properties or {})
    lower = {c.lower(): c for c in raw.columns}
    cols = []
    for f in schema.fields:
        c = F.col(lower.get(f.name.lower(), f.name))
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.from_json(c.cast("string"), f.dataType)
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)
