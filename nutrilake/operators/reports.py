"""The nutrition reports over the processed product table.

Each report is one grouped aggregation.  Spark aggregates partially in every
task before the shuffle, so a hot group (the empty category, a dominant
brand) costs one partial row per task, not one overloaded reducer.  Totals
that a share needs come from the same grouped result through a window over
the few grouped rows, never from a second scan of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nutrilake.functions.numbers import pct_half_up
from nutrilake.schemas import NUTRIENTS, PLACEHOLDER_CATEGORIES

# Report column names of the mean nutrients, in report order.
NUTRIENT_AVERAGES = {
    "energy_100g": "avg_energy",
    "fat_100g": "avg_fat",
    "saturated_fat_100g": "avg_saturated_fat",
    "carbohydrates_100g": "avg_carbs",
    "sugars_100g": "avg_sugars",
    "fiber_100g": "avg_fiber",
    "proteins_100g": "avg_proteins",
    "salt_100g": "avg_salt",
}


def grade_distribution(processed: DataFrame) -> DataFrame:
    """Products per non-null grade and their share of all products, ungraded included."""
    counts = processed.groupBy("nutriscore").agg(F.count("*").alias("product_count"))
    # The grouped result has at most one row per grade plus the null group,
    # so the total over it is a window over a handful of rows.
    counts = counts.withColumn("_total", F.sum("product_count").over(Window.partitionBy()))
    return counts.filter(F.col("nutriscore").isNotNull()).select(
        "nutriscore",
        "product_count",
        pct_half_up("product_count", "_total").alias("percentage"),
    )


def _strip_spaces(col: str):
    # Remove only U+0020 from both ends; tabs and no-break spaces stay.
    return F.expr(f"trim(BOTH ' ' FROM {col})")


def in_known_category(processed: DataFrame) -> DataFrame:
    """Rows whose categories are neither missing nor a placeholder."""
    return processed.filter(
        F.col("categories").isNotNull() & ~_strip_spaces("categories").isin(PLACEHOLDER_CATEGORIES)
    )


def ultra_processed_by_category(processed: DataFrame) -> DataFrame:
    """Ultra-processed count and share per category, skipping missing and placeholder ones."""
    df = in_known_category(processed)
    grouped = df.groupBy("categories").agg(
        F.count("*").alias("total_products"),
        F.count_if(F.col("is_ultra_processed")).alias("ultra_processed_count"),
    )
    return grouped.select(
        "categories",
        "total_products",
        "ultra_processed_count",
        pct_half_up("ultra_processed_count", "total_products").alias(
            "ultra_processed_percentage"
        ),
    ).orderBy(F.desc("ultra_processed_count"), "categories")


def additive_code(tag):
    """The text between the first and second colon of a tag; null without a colon."""
    return F.get(F.split(tag, ":"), 1)


def _additive_occurrences(processed: DataFrame, *keys: str) -> DataFrame:
    return processed.select(
        *keys, F.explode("additives_list").alias("_tag")
    ).select(*keys, additive_code(F.col("_tag")).alias("additive"))


def additive_frequency(processed: DataFrame) -> DataFrame:
    """Occurrences of each additive code and their share of the number of products."""
    occurrences = _additive_occurrences(processed).groupBy("additive").agg(
        F.count("*").alias("product_count")
    )
    # The denominator is an uncorrelated scalar subquery, run once.
    total = processed.select(F.count("*")).scalar()
    return occurrences.withColumn("_total", total).select(
        "additive", "product_count", pct_half_up("product_count", "_total").alias("percentage")
    ).orderBy(F.desc("product_count"), "additive")


def organic_comparison(processed: DataFrame) -> DataFrame:
    """Organic against other products: count, mean score, mean additives, ultra-processed share."""
    label = F.when(F.col("is_bio"), F.lit("Bio")).otherwise(F.lit("Non-Bio"))
    grouped = processed.groupBy(label.alias("product_type")).agg(
        F.count("*").alias("product_count"),
        F.avg("health_score").alias("avg_health_score"),
        F.avg(F.coalesce(F.size("additives_list"), F.lit(0))).alias("avg_additives_count"),
        F.count_if(F.col("is_ultra_processed")).alias("ultra_processed_count"),
    )
    return grouped.select(
        "product_type",
        "product_count",
        "avg_health_score",
        "avg_additives_count",
        "ultra_processed_count",
        pct_half_up("ultra_processed_count", "product_count").alias("ultra_processed_percentage"),
    )


def category_nutrition(processed: DataFrame) -> DataFrame:
    """Mean score and mean nutrients per exact category string, placeholders kept."""
    grouped = processed.filter(F.col("categories").isNotNull()).groupBy("categories").agg(
        F.count("*").alias("product_count"),
        F.avg("health_score").alias("avg_health_score"),
        *[F.avg(c).alias(NUTRIENT_AVERAGES[c]) for c in NUTRIENTS],
    )
    return grouped.orderBy(F.desc("avg_health_score"), "categories")


def brand_grade_profile(processed: DataFrame) -> DataFrame:
    """Grade mix per brand string, ungraded rows as their own group."""
    df = processed.filter(F.col("brands").isNotNull() & (F.col("brands") != ""))
    counts = df.groupBy("brands", "nutriscore").agg(F.count("*").alias("product_count"))
    counts = counts.withColumn("_brand_total", F.sum("product_count").over(Window.partitionBy("brands")))
    return counts.select(
        "brands",
        "nutriscore",
        "product_count",
        pct_half_up("product_count", "_brand_total").alias("share_of_brand"),
    )


def additive_by_grade(processed: DataFrame) -> DataFrame:
    """Additive occurrences within each grade and their share of that grade's products."""
    occurrences = _additive_occurrences(processed, "nutriscore").groupBy(
        "nutriscore", "additive"
    ).agg(F.count("*").alias("product_count"))
    totals = processed.groupBy(F.col("nutriscore").alias("_g")).agg(
        F.count("*").alias("_grade_total")
    )
    # Grades are few, but a stored table's grade column is not proven to be;
    # adaptive execution broadcasts the totals at run time when their
    # measured size allows and keeps a shuffle join otherwise.
    joined = occurrences.join(totals, occurrences["nutriscore"].eqNullSafe(totals["_g"]))
    return joined.select(
        "nutriscore",
        "additive",
        "product_count",
        pct_half_up("product_count", "_grade_total").alias("percentage"),
    )


# Reference SQL of the reports over a view named ``processed_products``,
# written for DuckDB; tests compare the DataFrame results with it.
GRADE_DISTRIBUTION_SQL = """
SELECT nutriscore,
       CAST(count(*) AS BIGINT) AS product_count,
       CAST((count(*) * 20000 + t.n) // (2 * t.n) AS DOUBLE) / 100 AS percentage
FROM processed_products, (SELECT count(*) AS n FROM processed_products) AS t
WHERE nutriscore IS NOT NULL
GROUP BY nutriscore, t.n
"""

ULTRA_PROCESSED_BY_CATEGORY_SQL = """
SELECT categories,
       CAST(count(*) AS BIGINT) AS total_products,
       CAST(count_if(is_ultra_processed) AS BIGINT) AS ultra_processed_count,
       CAST((count_if(is_ultra_processed) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100
           AS ultra_processed_percentage
FROM processed_products
WHERE categories IS NOT NULL
  AND trim(categories, ' ') NOT IN ('null', 'undefined', 'unknown', '')
GROUP BY categories
ORDER BY ultra_processed_count DESC
"""

ADDITIVE_FREQUENCY_SQL = """
WITH t AS (SELECT count(*) AS n FROM processed_products),
     occ AS (SELECT string_split(tag, ':')[2] AS additive
             FROM (SELECT unnest(additives_list) AS tag FROM processed_products))
SELECT additive,
       CAST(count(*) AS BIGINT) AS product_count,
       CAST((count(*) * 20000 + t.n) // (2 * t.n) AS DOUBLE) / 100 AS percentage
FROM occ, t
GROUP BY additive, t.n
ORDER BY product_count DESC
"""

BRAND_GRADE_PROFILE_SQL = """
WITH c AS (
  SELECT brands, nutriscore, count(*) AS product_count
  FROM processed_products
  WHERE brands IS NOT NULL AND brands <> ''
  GROUP BY brands, nutriscore)
SELECT brands, nutriscore, CAST(product_count AS BIGINT) AS product_count,
       CAST((product_count * 20000 + sum(product_count) OVER (PARTITION BY brands))
            // (2 * sum(product_count) OVER (PARTITION BY brands)) AS DOUBLE) / 100 AS share_of_brand
FROM c
"""

ADDITIVE_BY_GRADE_SQL = """
WITH totals AS (SELECT nutriscore, count(*) AS n FROM processed_products GROUP BY nutriscore),
     occ AS (SELECT nutriscore, string_split(tag, ':')[2] AS additive
             FROM (SELECT nutriscore, unnest(additives_list) AS tag FROM processed_products))
SELECT o.nutriscore, o.additive,
       CAST(count(*) AS BIGINT) AS product_count,
       CAST((count(*) * 20000 + t.n) // (2 * t.n) AS DOUBLE) / 100 AS percentage
FROM occ AS o JOIN totals AS t ON o.nutriscore IS NOT DISTINCT FROM t.nutriscore
GROUP BY o.nutriscore, o.additive, t.n
"""
