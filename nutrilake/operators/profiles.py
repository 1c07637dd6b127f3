"""Profiles of stored tables: column statistics, ingredients, additive mixtures, bad nutrients.

Every profile is a grouped aggregation that Spark combines in each task
before the shuffle, so frequent values and ingredients add no skew.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nutrilake.functions.literals import parse_object_list
from nutrilake.functions.numbers import pct_half_up
from nutrilake.operators.enrich import product_nutrients
from nutrilake.operators.reports import additive_code
from nutrilake.schemas import NUTRIENTS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Largest possible value of each nutrient: grams in 100 g, and for energy the kilojoules of pure fat.
NUTRIENT_LIMITS = {n: 3700.0 if n == "energy_100g" else 100.0 for n in NUTRIENTS}

# Nutrients that are part of another one.
PART_OF = {"saturated_fat_100g": "fat_100g", "sugars_100g": "carbohydrates_100g"}


def _magnitude(value: Column) -> Column:
    """A whole number that never falls as ``value`` grows; equal ones differ by about 0.1 percent."""
    size = F.floor(F.least(F.ln(F.abs(value)), F.lit(800.0)) * 1024) + 1_000_000
    return F.when(value == 0, F.lit(0)).when(value > 0, size).otherwise(-size)


def describe_numbers(df: DataFrame) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of every double column.

    Nulls and NaN are left out; a column without values has count 0 and nulls.
    Quartiles interpolate between neighbouring values.  Equal values are
    counted first; the counts per order of magnitude then tell where each
    wanted rank lies, and only values of those magnitudes are ranked.
    """
    names = [name for name, kind in df.dtypes if kind == "double"]
    value = {n: F.when(~F.isnan(n), F.col(n)) for n in names}
    totals = df.agg(F.array(*[
        F.struct(
            F.lit(n).alias("column_name"), F.count(v).alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"), F.max(v).alias("max"),
        )
        for n, v in value.items()
    ]).alias("all")).select(F.inline("all"))

    cells = df.select(F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), v.alias("v")) for n, v in value.items()])))
    counted = cells.filter("v IS NOT NULL").groupBy("column_name", "v").agg(F.count("*").alias("n"))
    counted = counted.withColumn("size", _magnitude(F.col("v")))

    by_size = Window.partitionBy("column_name").orderBy("size")
    sizes = counted.groupBy("column_name", "size").agg(F.sum("n").alias("in_size"))
    sizes = sizes.withColumn("before", F.sum("in_size").over(by_size) - F.col("in_size"))
    sizes = sizes.withColumn("last", F.sum("in_size").over(Window.partitionBy("column_name")) - 1)
    ranks = F.array_distinct(F.array(*[f(F.col("last") * q) for q in QUARTILES.values() for f in (F.floor, F.ceil)]))
    here = F.filter(ranks, lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("in_size")))
    sizes = sizes.select("column_name", "size", "before", here.alias("ranks")).filter(F.size("ranks") > 0)

    upto = F.sum("n").over(Window.partitionBy("column_name", "size").orderBy("v")) + F.col("before")
    ranked = counted.join(sizes, ["column_name", "size"]).withColumn("upto", upto)
    hit = F.filter("ranks", lambda r: (r >= F.col("upto") - F.col("n")) & (r < F.col("upto")))
    found = ranked.select("column_name", "v", F.explode(hit).alias("rank"))
    found = found.groupBy("column_name").agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))

    def quantile(q: float) -> Column:
        place = (F.col("count") - 1) * q
        low, high = F.col("at")[F.floor(place)], F.col("at")[F.ceil(place)]
        return F.when(low == high, low).otherwise(low + (high - low) * (place - F.floor(place)))

    return totals.join(found, "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", *[quantile(q).alias(p) for p, q in QUARTILES.items()], "max"
    )


def implausible_nutrients(raw: DataFrame) -> DataFrame:
    """One row per nutrient value and reason why it cannot be true.

    ``negative``: below 0.  ``over_limit``: above what 100 g can hold.
    ``over_whole``: more saturated fat than fat, or more sugars than
    carbohydrates.  Unknown values have no problem.
    """
    problems = []
    for n in NUTRIENTS:
        tests = {"negative": F.col(n) < 0, "over_limit": F.col(n) > NUTRIENT_LIMITS[n]}
        if n in PART_OF:
            tests["over_whole"] = F.col(n) > F.col(PART_OF[n])
        problems += [
            F.when(test, F.struct(F.lit(n).alias("nutrient"), F.lit(problem).alias("problem"), F.col(n).alias("value")))
            for problem, test in tests.items()
        ]
    return product_nutrients(raw).select("id", F.inline(F.array_compact(F.array(*problems))))


def ingredient_profile(processed: DataFrame) -> DataFrame:
    """How many products hold each ingredient, how high it ranks and how healthy they are.

    A product counts once for an ingredient, at its first position in the list.
    """
    items = F.transform(parse_object_list(F.col("ingredients")), lambda e: e["id"])
    lists = processed.select("health_score", "is_ultra_processed", items.alias("items"))
    rows = lists.select("*", F.posexplode("items").alias("place", "ingredient_id"))
    first = F.array_position("items", F.col("ingredient_id")) == F.col("place") + 1
    grouped = rows.filter((F.col("ingredient_id") != "") & first).groupBy("ingredient_id").agg(
        F.count("*").alias("product_count"),
        F.avg(F.col("place") + 1).alias("avg_position"),
        F.avg("health_score").alias("avg_health_score"),
        F.count_if("is_ultra_processed").alias("_ultra"),
    )
    return grouped.withColumn("_total", processed.select(F.count("*")).scalar()).select(
        "ingredient_id",
        "product_count",
        pct_half_up("product_count", "_total").alias("percentage"),
        "avg_position",
        "avg_health_score",
        pct_half_up("_ultra", "product_count").alias("ultra_processed_percentage"),
    )


def additive_mixtures(processed: DataFrame, min_share: float = 0.01, min_count: int = 10) -> DataFrame:
    """Sets of two or more additives that many products contain together.

    A set is listed when at least ``min_share`` of all rows and at least
    ``min_count`` rows hold all of it.  FP-growth finds the sets of any size
    without listing the rare ones.
    """
    codes = F.array_compact(F.transform("additives_list", additive_code))
    baskets = processed.select(F.coalesce(F.array_distinct(codes), F.array().cast("array<string>")).alias("items"))
    total = baskets.count()
    least = max(min_count, math.ceil(Fraction(str(min_share)) * total), 1)
    if least > total:
        return baskets.limit(0).select(
            F.col("items").alias("additives"), F.lit(0).cast("bigint").alias("product_count"), F.lit(0.0).alias("percentage")
        )
    # Half a row less keeps rounding from excluding sets of exactly the least size.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets)
    return model.freqItemsets.filter(F.size("items") > 1).select(
        F.array_sort("items").alias("additives"),
        F.col("freq").alias("product_count"),
        pct_half_up("freq", str(total)).alias("percentage"),
    )
