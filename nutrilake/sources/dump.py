"""Read the bulk product export and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrilake.schemas import DUMP_SCHEMA, EDIT_SCHEMA


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files, numbered from 1 by file name and place.

    A scan keeps the lines of one file block together and in order.  A table
    with one row per block tells how many lines come before it.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")
    )
    blocks = lines.groupBy("file", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("file", "block")) - F.col("n")
    blocks = blocks.select("file", "block", (before - F.col("first") + 1).alias("shift"))
    return lines.join(blocks, ["file", "block"]).select((F.col("at") + F.col("shift")).alias("line_no"), F.col("value").alias("line"))


def read_dump(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The export as ``(line_no, line)`` rows.

    ``fmt="parquet"`` reads a stored export table.  ``fmt="text"`` reads JSON
    Lines files (gzipped or plain) and numbers their lines in the order of the file names.
    """
    if fmt == "parquet":
        return spark.read.schema(DUMP_SCHEMA).parquet(path)
    if fmt == "text":
        return _numbered_lines(spark, path)
    raise ValueError(f"unknown export format: {fmt}")


def read_edits(spark: SparkSession, path: str) -> DataFrame:
    """The change feed with its declared schema."""
    return spark.read.schema(EDIT_SCHEMA).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
