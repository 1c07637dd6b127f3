"""Strict parsing, validation and typed conversion of product documents.

A product document is one JSON object per line.  Lines are parsed once into
a VARIANT with ``try_parse_json``; validation and conversion then read typed
paths out of that variant, so the whole step stays inside the JVM and inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrilake.schemas import ARRAY_FIELDS, NUMERIC_FIELDS, PLAIN_FIELDS, RAW_FIELDS
from nutrilake.functions.numbers import decimal_text_to_double

# Reasons a line is rejected, in the order they are tested.
REJECT_REASONS = ["not_json", "not_object", "null_id", "bad_type"]

# The four fields kept from each ingredient object.
INGREDIENT_KEYS = ["id", "text", "vegan", "vegetarian"]

# Characters of plain strings replaced by one space each: double quote,
# apostrophe and both round brackets.
SCRUBBED_CHARS = "\"'()"


def with_document(df: DataFrame, text_col: str, out: str = "_doc") -> DataFrame:
    """Add column ``out``: ``text_col`` as exactly one strict JSON value, a VARIANT, else null.

    ``try_parse_json`` rejects single quotes, NaN, byte-order marks and
    duplicate keys, but stops reading after the first complete value.  The
    text is therefore parsed as the first element of an array whose second and
    last one is a hash of the text: anything after the value breaks that form.

    The task's partition id beside the document keeps Catalyst from moving
    later filters below this projection, where each of their many uses of the
    document would read it out of the array again.
    """
    seal = F.sha2(F.col(text_col), 256)
    parsed = df.withColumn("_sealed", F.try_parse_json(F.concat(F.lit("["), F.col(text_col), F.lit(',"'), seal, F.lit('"]'))))
    whole = F.try_variant_get("_sealed", "$[2]", "variant").isNull() & (F.try_variant_get("_sealed", "$[1]", "string") == seal)
    return parsed.select(*df.columns, F.when(whole, F.try_variant_get("_sealed", "$[0]", "variant")).alias(out), F.spark_partition_id().alias("_task"))


def keep_rows(parsed: DataFrame, condition: Column) -> DataFrame:
    """Filter rows of a ``with_document`` frame without re-parsing them.

    The condition also references the partition-id column, so the projection
    that parses stays non-deterministic and the filter stays above it.
    """
    return parsed.filter(condition & (F.col("_task") >= 0))


def is_object_text(text: Column) -> Column:
    """True when the first non-blank character of valid JSON text opens an object."""
    return text.rlike(r"^[ \t\n\r]*\{")


def json_path(name: str) -> str:
    """A variant path selecting the top-level key ``name``."""
    if name.replace("_", "a").isalnum():
        return f"$.{name}"
    return "$['" + name + "']"


def field(doc: Column, name: str) -> Column:
    """The value of key ``name``: SQL null when absent, a variant null when JSON null."""
    return F.try_variant_get(doc, json_path(name), "variant")


def is_json_null(value: Column) -> Column:
    return F.is_variant_null(value)


_PLAIN_TYPES = r"^(STRING|VOID)$"
_ARRAY_TYPES = r"^(ARRAY<STRING>|ARRAY<VOID>|VOID)$"
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)|STRING|VOID)$"
_INGREDIENT_TYPES = r"(?s)^(ARRAY<OBJECT<.*>>|ARRAY<VOID>|VOID)$"
_OBJECT_TYPES = r"(?s)^(OBJECT<.*>|VOID)$"


def _type_pattern(name: str) -> str:
    if name in ARRAY_FIELDS:
        return _ARRAY_TYPES
    if name in NUMERIC_FIELDS:
        return _NUMBER_TYPES
    if name == "ingredients":
        return _INGREDIENT_TYPES
    if name == "nutriments":
        return _OBJECT_TYPES
    return _PLAIN_TYPES


def has_valid_types(doc: Column) -> Column:
    """True when every present raw field has the JSON type the raw table expects."""
    checks = []
    for name in RAW_FIELDS:
        value = field(doc, name)
        ok = F.schema_of_variant(value).rlike(_type_pattern(name))
        if name in ARRAY_FIELDS or name == "ingredients":
            elements = F.try_variant_get(value, "$", "array<variant>")
            ok = ok & ~F.coalesce(F.exists(elements, lambda e: e.isNull() | F.is_variant_null(e)), F.lit(False))
        ok = value.isNull() | ok
        checks.append(ok)
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def reject_reason(text: Column, doc: Column, check_id: bool = True) -> Column:
    """The first reason ``text`` cannot load, or null when it loads.

    ``doc`` must be the document that ``with_document`` reads from it.  With ``check_id`` off an
    explicit null id is accepted, as when a change-feed edit supplies the id.
    """
    id_value = field(doc, "id")
    reason = F.when(doc.isNull(), F.lit("not_json")).when(
        ~is_object_text(text), F.lit("not_object")
    )
    if check_id:
        reason = reason.when(
            id_value.isNotNull() & is_json_null(id_value), F.lit("null_id")
        )
    return reason.when(~has_valid_types(doc), F.lit("bad_type"))


def scrub(text: Column) -> Column:
    """Replace each double quote, apostrophe and round bracket with one space."""
    return F.translate(text, SCRUBBED_CHARS, " " * len(SCRUBBED_CHARS))


def _absent_default(value: Column, present: Column, default: Column) -> Column:
    return F.when(value.isNull(), default).otherwise(present)


def _ingredients_json(value: Column) -> Column:
    """The kept fields of each ingredient as JSON text, values of any type as they are; absent ones are empty text."""
    kept = ", ".join(f"{key}: variant" for key in INGREDIENT_KEYS)
    elements = F.try_variant_get(value, "$", f"array<struct<{kept}>>")
    absent = F.parse_json(F.lit('""'))
    return F.to_json(F.transform(elements, lambda e: F.struct(*[F.coalesce(e[key], absent).alias(key) for key in INGREDIENT_KEYS])))


def raw_columns(doc: Column) -> list[Column]:
    """The 23 typed raw columns of a valid document, in table order.

    Absent keys become ``""``, ``[]`` or ``-1.0``; explicit nulls stay null.
    """
    cols = []
    for name in RAW_FIELDS:
        value = field(doc, name)
        if name in PLAIN_FIELDS:
            typed = scrub(F.try_variant_get(doc, json_path(name), "string"))
            col = _absent_default(value, typed, F.lit(""))
        elif name in ARRAY_FIELDS:
            typed = F.try_variant_get(doc, json_path(name), "array<string>")
            col = _absent_default(value, typed, F.array().cast("array<string>"))
        elif name == "ecoscore_score":
            typed = decimal_text_to_double(F.try_variant_get(doc, json_path(name), "string"))
            col = _absent_default(value, typed, F.lit(-1.0))
        elif name == "ingredients":
            typed = F.when(~is_json_null(value), _ingredients_json(value))
            col = _absent_default(value, typed, F.lit(""))
        else:
            typed = F.when(~is_json_null(value), F.to_json(value))
            col = _absent_default(value, typed, F.lit(""))
        cols.append(col.alias(name))
    return cols
