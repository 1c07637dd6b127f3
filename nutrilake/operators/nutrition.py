"""Nutrition tables for dashboards: totals over every combination of dimensions, and repaired nutrient values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrilake.functions.literals import parse_object
from nutrilake.functions.numbers import pct_half_up
from nutrilake.operators.enrich import nutrient_columns
from nutrilake.operators.profiles import NUTRIENT_LIMITS
from nutrilake.schemas import NUTRIENTS
from nutrilake.session import work_dir
from nutrilake.sources.tables import store_and_read_back

# Values that a category needs before its median stands for a missing one.
MIN_VALUES = 10


def country_names(countries: Column) -> Column:
    """The countries of a comma-separated list in lower case, without language prefixes such as ``en:``."""
    part = lambda x: F.trim(F.regexp_replace(F.trim(F.lower(x)), "^[a-z]{2}:", ""))
    return F.transform(F.split(countries, ","), part)


def _values_and_all(values: Column) -> Column:
    """The distinct values of a list, empty ones left out, and null, which stands for all."""
    known = F.filter(F.coalesce(values, F.array().cast("array<string>")), lambda x: x.isNotNull() & (x != ""))
    return F.array_append(F.array_distinct(known), F.lit(None).cast("string"))


def nutrition_cube(processed: DataFrame) -> DataFrame:
    """Products, mean scores and shares for every combination of country, category and grade.

    A dimension may be null, which means all of its values.  A product counts
    once in each row, and only in those with null where it has no value.
    Partial sums are taken in every task, so the totals add no skew.
    """
    rows = processed.select(
        "health_score", F.coalesce(F.size("additives_list"), F.lit(0)).alias("_additives"), "is_ultra_processed", "is_bio",
        _values_and_all(country_names(F.col("countries"))).alias("country"),
        _values_and_all(F.col("categories_hierarchy")).alias("category"),
        _values_and_all(F.array("nutriscore")).alias("nutriscore"),
    )
    dimensions = ["country", "category", "nutriscore"]
    for d in dimensions:
        rows = rows.withColumn(d, F.explode(d))
    totals = rows.groupBy(*dimensions).agg(
        F.count("*").alias("product_count"), F.avg("health_score").alias("avg_health_score"), F.avg("_additives").alias("avg_additives_count"),
        F.count_if("is_ultra_processed").alias("_ultra"), F.count_if("is_bio").alias("_organic"),
    )
    return totals.select(
        *dimensions, "product_count", "avg_health_score", "avg_additives_count",
        pct_half_up("_ultra", "product_count").alias("ultra_processed_percentage"),
        pct_half_up("_organic", "product_count").alias("organic_percentage"),
    )


def repair_nutrients(raw: DataFrame, min_values: int = MIN_VALUES, keep: Sequence[str] = ()) -> DataFrame:
    """Each raw row's id and nutrients, with unknown and impossible values replaced by typical ones.

    The typical value is the median of the sound values in the row's last
    category that has at least ``min_values`` of them, else of all rows.
    ``replaced`` names the nutrients that were not sound.  Without any sound
    value of a nutrient it stays null.  The columns ``keep`` of ``raw`` are passed on.
    """
    read = raw.select("id", *keep, "categories_hierarchy", parse_object(F.col("nutriments")).alias("_nutr"))
    rows = read.select(F.monotonically_increasing_id().alias("_row"), "id", *keep, "categories_hierarchy", *nutrient_columns(F.col("_nutr"), fill=None))
    sound = {n: F.when(F.col(n).between(0, NUTRIENT_LIMITS[n]), F.col(n)).alias(n) for n in NUTRIENTS}
    # Stored, so that a row keeps its number however often it is read.
    rows = store_and_read_back(rows.select("_row", "id", *keep, "categories_hierarchy", *sound.values()), work_dir(raw.sparkSession, "repair_nutrients"))

    members = rows.select(F.explode(F.array_distinct("categories_hierarchy")).alias("category"), *NUTRIENTS).filter("category IS NOT NULL")
    # A median counts equal values first, so a common category costs one entry for each different value.
    typical = members.groupBy("category").agg(*[F.when(F.count(n) >= min_values, F.median(n)).alias(f"_{n}") for n in NUTRIENTS])
    gaps = rows.filter(" OR ".join(f"{n} IS NULL" for n in NUTRIENTS)).select("_row", F.posexplode("categories_hierarchy").alias("_place", "category"))
    last = lambda n: F.max_by(f"_{n}", F.when(F.col(f"_{n}").isNotNull(), F.col("_place"))).alias(f"_{n}")
    found = gaps.join(typical, "category").groupBy("_row").agg(*[last(n) for n in NUTRIENTS])
    overall = rows.agg(*[F.median(n).alias(n) for n in NUTRIENTS]).first()
    filled = [F.coalesce(n, f"_{n}", F.lit(overall[n]).cast("double")).alias(n) for n in NUTRIENTS]
    replaced = F.array_compact(F.array(*[F.when(F.col(n).isNull(), n) for n in NUTRIENTS])).alias("replaced")
    return rows.join(found, "_row", "left").select("id", *keep, *filled, replaced)
