"""Ingest: product export lines to the typed 23-column raw product table.

Each line is parsed once into a VARIANT.  Lines that are not one strict JSON
object, carry an explicit null id, or hold a raw field of the wrong JSON type
are quarantined with a reason; the rest are converted to typed columns.
Everything is a narrow projection, so ingest scales with the number of input
splits and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrilake.functions import documents as D
from nutrilake.schemas import RAW_FIELDS


def parse_lines(dump: DataFrame, text_col: str = "line") -> DataFrame:
    """Add ``_doc`` (the parsed variant) and ``reason`` (null when the line loads)."""
    parsed = D.with_document(dump, text_col)
    return parsed.withColumn("reason", D.reject_reason(F.col(text_col), F.col("_doc")))


def to_raw(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed raw columns of accepted parsed lines, plus the ``keep`` columns."""
    keep = keep or []
    ok = D.keep_rows(parsed, F.col("reason").isNull())
    return ok.select(*D.raw_columns(F.col("_doc")), *keep)


def ingest_dump(dump: DataFrame, keep_line_no: bool = False) -> DataFrame:
    """The raw product table: one row per accepted export line, in table order."""
    keep = ["line_no"] if keep_line_no else []
    return to_raw(parse_lines(dump), keep)


def dump_rejects(dump: DataFrame) -> DataFrame:
    """The quarantine: ``line_no``, ``reason`` and the unchanged ``line`` of rejected lines."""
    parsed = parse_lines(dump)
    return D.keep_rows(parsed, F.col("reason").isNotNull()).select("line_no", "reason", "line")


def split_dump(dump: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted raw rows (with ``line_no``) and rejected lines from one parse plan."""
    parsed = parse_lines(dump)
    accepted = to_raw(parsed, ["line_no"])
    rejected = D.keep_rows(parsed, F.col("reason").isNotNull()).select("line_no", "reason", "line")
    return accepted, rejected


def limit_lines(dump: DataFrame, size: int = 0, cap: int = 0) -> DataFrame:
    """The first n lines by ``line_no``, as the ingest size and cap parameters allow.

    A negative size gives nothing.  Otherwise n is the smaller positive value
    of ``size`` and ``cap``; when both are 0 there is no limit.  The limit
    is a top-n sort, which Spark runs as per-partition top-n plus one small
    merge, so the whole export is never sorted.
    """
    if size < 0:
        return dump.limit(0)
    bounds = [b for b in (size, cap) if b > 0]
    if not bounds:
        return dump
    return dump.orderBy("line_no").limit(min(bounds))


def ingest_limit(dump: DataFrame, size: int = 0, cap: int = 0) -> DataFrame:
    """Raw rows of the first lines allowed by ``size`` and ``cap``.

    The limit leaves its lines in one partition; they are spread again to be parsed.
    """
    return ingest_dump(limit_lines(dump, size, cap).repartition("line_no"))


def modified_seconds(doc: Column) -> Column:
    """``last_modified_t`` as whole epoch seconds; null when absent or not numeric."""
    return F.try_variant_get(doc, "$.last_modified_t", "bigint")


def latest_products(dump: DataFrame) -> DataFrame:
    """One raw row per non-empty id: the most recently modified line, then the last.

    ``max_by`` over (last_modified_t, line_no) is aggregated partially before
    the shuffle, so an id repeated on many lines costs one row per partition,
    not one task holding them all.  Only the chosen lines become typed columns.
    """
    parsed = D.keep_rows(parse_lines(dump), F.col("reason").isNull())
    rows = parsed.select(D.raw_columns(F.col("_doc"))[0], "line", "line_no", modified_seconds(F.col("_doc")).alias("_modified"))
    order = F.struct(F.coalesce("_modified", F.lit(-(2**63))), F.col("line_no"))
    best = rows.filter(F.col("id") != "").groupBy("id").agg(F.max_by(F.struct("line", "line_no", "_modified"), order).alias("_r"))
    chosen = D.with_document(best.select("id", "_r.*"), "line")
    return chosen.select("id", *D.raw_columns(F.col("_doc"))[1:], "line_no", "_modified")


def dump_latest_products(dump: DataFrame) -> DataFrame:
    """``latest_products`` with the 23 raw columns and ``line_no``."""
    return latest_products(dump).drop("_modified")


def dump_duplicate_ids(dump: DataFrame) -> DataFrame:
    """Ids carried by two or more accepted lines, with how many distinct versions.

    Versions compare all 23 columns.  Nested text is written by one
    serializer, so equal JSON gives equal text; a version is keyed by a
    96-bit fingerprint of the row (xxhash64 plus murmur3) instead of the
    whole text, so the distinct step shuffles 12 bytes per line.  Spark plans
    the distinct count as an aggregation on (id, version) followed by a
    partial aggregation on id, so an id on a third of all lines is reduced
    before its final shuffle.
    """
    raw = ingest_dump(dump, keep_line_no=True)
    text = F.to_json(F.struct(*[F.col(c) for c in RAW_FIELDS]))
    version = F.struct(F.xxhash64(text), F.hash(text))
    per_id = raw.groupBy("id").agg(
        F.count("*").alias("line_count"),
        F.count_distinct(version).alias("distinct_versions"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )
    return per_id.filter(F.col("line_count") >= 2).select(
        "id", "line_count", "distinct_versions", "first_line_no", "last_line_no"
    )


def dump_ingredients(dump: DataFrame) -> DataFrame:
    """One row per ingredient element of accepted lines, position from 1."""
    parsed = D.keep_rows(parse_lines(dump), F.col("reason").isNull())
    value = D.field(F.col("_doc"), "ingredients")
    elements = F.try_variant_get(value, "$", "array<variant>")
    rows = parsed.select(
        "line_no",
        D.raw_columns(F.col("_doc"))[0],
        F.posexplode(elements).alias("_pos", "_e"),
    )

    def key(name: str) -> Column:
        v = F.try_variant_get(F.col("_e"), f"$.{name}", "variant")
        return F.when(v.isNull(), F.lit("")).otherwise(
            F.try_variant_get(F.col("_e"), f"$.{name}", "string")
        )

    return rows.select(
        "line_no",
        "id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        key("id").alias("ingredient_id"),
        key("text").alias("text"),
        key("vegan").alias("vegan"),
        key("vegetarian").alias("vegetarian"),
    )


def dump_nutrients(dump: DataFrame) -> DataFrame:
    """Long form of the eight nutrients present in each accepted line's object.

    A value is a JSON number, or text that reads as a decimal number after
    trimming spaces; anything else is null.
    """
    from nutrilake.functions.numbers import decimal_text_to_double, finite_or_null
    from nutrilake.schemas import NUTRIENT_KEYS

    parsed = D.keep_rows(parse_lines(dump), F.col("reason").isNull())
    nutr = D.field(F.col("_doc"), "nutriments")
    entries = []
    for column, key in NUTRIENT_KEYS.items():
        v = F.try_variant_get(nutr, D.json_path(key), "variant")
        kind = F.schema_of_variant(v)
        number = F.when(
            kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"),
            finite_or_null(F.try_variant_get(v, "$", "double")),
        ).when(kind == "STRING", decimal_text_to_double(F.try_variant_get(v, "$", "string")))
        entries.append(
            F.when(v.isNotNull(), F.struct(F.lit(column).alias("nutrient"), number.alias("value")))
        )
    rows = parsed.select(
        "line_no",
        D.raw_columns(F.col("_doc"))[0],
        F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_n"),
    )
    return rows.select("line_no", "id", F.col("_n.nutrient"), F.col("_n.value"))


def _object_lines(dump: DataFrame) -> DataFrame:
    return D.keep_rows(
        D.with_document(dump.select("line"), "line"),
        F.col("_doc").isNotNull() & D.is_object_text(F.col("line")),
    )


def dump_key_presence(dump: DataFrame) -> DataFrame:
    """For each raw field: objects with a non-null value, with null, and without the key."""
    objs = _object_lines(dump)
    aggs = []
    for name in RAW_FIELDS:
        v = D.field(F.col("_doc"), name)
        aggs += [
            F.count_if(v.isNotNull() & ~D.is_json_null(v)).alias(f"{name}__p"),
            F.count_if(v.isNotNull() & D.is_json_null(v)).alias(f"{name}__n"),
            F.count_if(v.isNull()).alias(f"{name}__a"),
        ]
    wide = objs.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.col(f"{name}__p").alias("present_count"),
                F.col(f"{name}__n").alias("null_count"),
                F.col(f"{name}__a").alias("absent_count"),
            )
            for name in RAW_FIELDS
        ]
    )
    return wide.select(F.inline(rows))


def dump_extra_keys(dump: DataFrame) -> DataFrame:
    """Top-level keys outside the raw schema, with the number of object lines holding each."""
    objs = _object_lines(dump)
    keys = objs.select(
        F.explode(
            F.array_distinct(
                F.map_keys(F.try_variant_get(F.col("_doc"), "$", "map<string,variant>"))
            )
        ).alias("key")
    )
    keys = keys.filter(~F.col("key").isin(RAW_FIELDS))
    return keys.groupBy("key").agg(F.count("*").alias("line_count"))
