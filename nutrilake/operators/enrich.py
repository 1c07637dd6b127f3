"""Enrichment: raw product rows to the processed table, and per-rule views.

All rules are built-in column expressions: the nutrient object is parsed
once per row into a map, grades are validated with ``isin``, the score is
computed in whole tenths.  The plan is one filter under one projection, so it
runs in a single whole-stage-codegen stage with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrilake.functions import grades as G
from nutrilake.functions import literals as L
from nutrilake.functions.text import clean_name, is_organic
from nutrilake.schemas import NAME_EXTRA_LETTERS, NUTRIENT_KEYS, NUTRIENTS, PROCESSED_FIELDS, RAW_FIELDS


def named(raw: DataFrame) -> DataFrame:
    """Rows with a non-null product name; an empty name stays."""
    return raw.filter(F.col("product_name").isNotNull())


def nutrient_columns(nutriments: Column, fill: float | None = 0.0) -> list[Column]:
    """The eight nutrients read from JSON or Python-literal object text.

    ``nutriments`` must already be a parsed ``map<string,string>`` column.
    Unknown values become ``fill`` (null when ``fill`` is None).
    """
    out = []
    for column, key in NUTRIENT_KEYS.items():
        value = L.nutrient_value(nutriments, key)
        if fill is not None:
            value = F.coalesce(value, F.lit(float(fill)))
        out.append(value.alias(column))
    return out


def enrich_products(
    raw: DataFrame, extra_letters: str = NAME_EXTRA_LETTERS, keep: list[str] | None = None
) -> DataFrame:
    """The 37-column processed table from the 23-column raw table.

    ``keep`` names extra input columns carried through unchanged after the
    37 processed columns.
    """
    keep = keep or []
    df = named(raw).withColumn("_nutr", L.parse_object(F.col("nutriments")))
    grade = G.resolve_grade(F.col("nutriscore_grade"), F.col("nutrition_grade_fr"))
    additives = F.coalesce(F.col("additives_tags"), F.array().cast("array<string>"))
    df = df.withColumns(
        {
            "nutriscore_grade": G.valid_grade(F.col("nutriscore_grade")),
            "nutrition_grade_fr": G.valid_grade(F.col("nutrition_grade_fr")),
            "nutriscore": grade,
            "product_name_clean": clean_name(F.col("product_name"), extra_letters),
            "additives_list": additives,
        }
    )
    n = F.size("additives_list")
    df = df.select(
        *RAW_FIELDS,
        *keep,
        "nutriscore",
        "product_name_clean",
        "additives_list",
        G.health_score(F.col("nutriscore"), n).alias("health_score"),
        G.is_ultra_processed(F.col("nutriscore"), n).alias("is_ultra_processed"),
        *nutrient_columns(F.col("_nutr")),
        is_organic(F.col("_keywords"), F.col("product_name_clean")).alias("is_bio"),
    )
    return df.select(*PROCESSED_FIELDS, *keep)


def product_health_scores(raw: DataFrame) -> DataFrame:
    """Resolved grade, additive count, score and ultra-processed flag per named row."""
    df = named(raw)
    grade = G.resolve_grade(F.col("nutriscore_grade"), F.col("nutrition_grade_fr"))
    n = G.additive_count(F.col("additives_tags"))
    df = df.select("id", grade.alias("nutriscore"), n.cast("int").alias("additives_count"))
    return df.select(
        "id",
        "nutriscore",
        "additives_count",
        G.health_score(F.col("nutriscore"), F.col("additives_count")).alias("health_score"),
        G.is_ultra_processed(F.col("nutriscore"), F.col("additives_count")).alias(
            "is_ultra_processed"
        ),
    )


def health_score_legacy(raw: DataFrame) -> DataFrame:
    """The corrected score beside the score the earlier enrichment stored."""
    scores = product_health_scores(raw)
    legacy = G.legacy_health_score(F.col("nutriscore"), F.col("additives_count"))
    return scores.select(
        "id",
        "nutriscore",
        "additives_count",
        "health_score",
        legacy.alias("legacy_health_score"),
    ).withColumn("differs", F.col("health_score") != F.col("legacy_health_score"))


def product_nutrients(raw: DataFrame) -> DataFrame:
    """The eight nutrients of every raw row, unknown values left null."""
    df = raw.select("id", L.parse_object(F.col("nutriments")).alias("_nutr"))
    return df.select("id", *nutrient_columns(F.col("_nutr"), fill=None))


def clean_product_names(raw: DataFrame, extra_letters: str = NAME_EXTRA_LETTERS) -> DataFrame:
    """Clean name and organic flag of each named raw row."""
    df = named(raw).withColumn("product_name_clean", clean_name(F.col("product_name"), extra_letters))
    return df.select(
        "id",
        "product_name",
        "product_name_clean",
        is_organic(F.col("_keywords"), F.col("product_name_clean")).alias("is_bio"),
    )


def raw_ingredients(raw: DataFrame) -> DataFrame:
    """One row per ingredient of raw rows whose ingredient text parses as a list."""
    items = L.parse_object_list(F.col("ingredients"))
    df = raw.select("id", F.posexplode(items).alias("_pos", "_e"))
    return df.select(
        "id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_e")["id"].alias("ingredient_id"),
        F.col("_e")["text"].alias("text"),
        F.col("_e")["vegan"].alias("vegan"),
        F.col("_e")["vegetarian"].alias("vegetarian"),
    )


def _json_text(c: Column) -> Column:
    """A value as JSON text (null as ``null``)."""
    return F.regexp_replace(F.to_json(F.array(c)), r"^\[(.*)\]$", "$1")


def _doubles_agree(a: Column, b: Column, rel: float) -> Column:
    both_null = a.isNull() & b.isNull()
    close = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return both_null | F.coalesce((a == b) | close, F.lit(False))


def processed_consistency(processed: DataFrame, rel: float = 1e-9) -> DataFrame:
    """Rows of a stored processed table whose derived columns disagree with their raw columns.

    Every rule is recomputed from the row's own raw columns; the result has one
    row per (row, disagreeing column) with both values as JSON text.
    """
    n = G.additive_count(F.col("additives_tags"))
    grade = G.resolve_grade(F.col("nutriscore_grade"), F.col("nutrition_grade_fr"))
    clean = clean_name(F.col("product_name"))
    df = processed.withColumn("_nutr", L.parse_object(F.col("nutriments")))
    expected = {
        "nutriscore_grade": G.valid_grade(F.col("nutriscore_grade")),
        "nutrition_grade_fr": G.valid_grade(F.col("nutrition_grade_fr")),
        "nutriscore": grade,
        "product_name_clean": clean,
        "additives_list": F.coalesce(F.col("additives_tags"), F.array().cast("array<string>")),
        "health_score": G.health_score(grade, n),
        "is_ultra_processed": G.is_ultra_processed(grade, n),
        "is_bio": is_organic(F.col("_keywords"), clean),
    }
    for column, key in NUTRIENT_KEYS.items():
        expected[column] = F.coalesce(L.nutrient_value(F.col("_nutr"), key), F.lit(0.0))
    doubles = set(NUTRIENTS) | {"health_score"}
    checks = []
    for name, exp in expected.items():
        stored = F.col(name)
        if name in doubles:
            agree = _doubles_agree(stored, exp, rel)
        else:
            agree = stored.eqNullSafe(exp)
        checks.append(
            F.when(
                ~agree,
                F.struct(
                    F.lit(name).alias("column"),
                    _json_text(stored).alias("stored"),
                    _json_text(exp).alias("expected"),
                ),
            )
        )
    bad = df.select(
        "id", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_b")
    )
    return bad.select("id", "_b.column", "_b.stored", "_b.expected")


# Reference SQL over a view named ``raw_products``, written for DuckDB.
_GRADE_SQL = """coalesce(
    CASE WHEN nutriscore_grade IN ('a','b','c','d','e') THEN nutriscore_grade END,
    CASE WHEN nutrition_grade_fr IN ('a','b','c','d','e') THEN nutrition_grade_fr END)"""

_POINTS_SQL = """CASE nutriscore WHEN 'a' THEN 5 WHEN 'b' THEN 4 WHEN 'c' THEN 3
    WHEN 'd' THEN 2 WHEN 'e' THEN 1 ELSE 0 END"""

PRODUCT_HEALTH_SCORES_SQL = f"""
WITH g AS (
  SELECT id, {_GRADE_SQL} AS nutriscore,
         CAST(coalesce(len(additives_tags), 0) AS INTEGER) AS additives_count
  FROM raw_products WHERE product_name IS NOT NULL)
SELECT id, nutriscore, additives_count,
       CAST(greatest({_POINTS_SQL} * 10 - least(additives_count, 20), 0) AS DOUBLE) / 10 AS health_score,
       (additives_count > 3 OR coalesce(nutriscore IN ('d', 'e'), false)) AS is_ultra_processed
FROM g
"""

HEALTH_SCORE_LEGACY_SQL = f"""
WITH g AS (
  SELECT id, {_GRADE_SQL} AS nutriscore,
         CAST(coalesce(len(additives_tags), 0) AS INTEGER) AS additives_count
  FROM raw_products WHERE product_name IS NOT NULL),
s AS (
  SELECT id, nutriscore, additives_count,
         CAST(greatest({_POINTS_SQL} * 10 - least(additives_count, 20), 0) AS DOUBLE) / 10 AS health_score,
         CASE WHEN additives_count BETWEEN 1 AND 20 AND {_POINTS_SQL} * 10 - additives_count > 0
              THEN CAST({_POINTS_SQL} * 10 - additives_count AS DOUBLE) / 10 ELSE 0.0 END
             AS legacy_health_score
  FROM g)
SELECT *, health_score <> legacy_health_score AS differs FROM s
"""

CLEAN_PRODUCT_NAMES_SQL = """
WITH c AS (
  SELECT id, product_name,
         regexp_replace(product_name,
           '[^A-Za-z0-9 ,.\\-àáâäãåąčćęèéêëėįìíîïłńòóôöõøùúûüųūÿýżźñçšžÀÁÂÄÃÅĄĆČĖĘÈÉÊËÌÍÎÏĮŁŃÒÓÔÖÕØÙÚÛÜŲŪŸÝŻŹÑßÇŒÆŠŽ]',
           '', 'g') AS product_name_clean,
         _keywords
  FROM raw_products WHERE product_name IS NOT NULL)
SELECT id, product_name, product_name_clean,
       (coalesce(list_has_any(_keywords, ['bio', 'organic']), false)
        OR contains(product_name_clean, 'bio') OR contains(product_name_clean, 'organic')) AS is_bio
FROM c
"""
