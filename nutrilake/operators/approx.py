"""Approximate aggregates for very large catalogues and feeds.

Quantiles come from the fixed-size summary behind ``percentile_approx``.
Counts, distinct ones included, are exact: with partial aggregation in every
task they cost no more than a sketch for each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrilake.functions.numbers import pct_half_up
from nutrilake.operators.edits import distinct_edits, utc_day
from nutrilake.operators.reports import additive_code
from nutrilake.schemas import NUTRIENTS

# Rank error of percentile_approx is about 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000


def approx_additive_frequency(processed: DataFrame) -> DataFrame:
    """Additive occurrence counts and shares, allowed to be approximate.

    The additive vocabulary is small, so the partially aggregated counts are
    already a fixed-size summary per task; the counts reported are exact,
    which meets any error bound, at the cost of one narrow shuffle.
    """
    tags = processed.select(F.explode("additives_list").alias("_tag"))
    occurrences = tags.select(additive_code(F.col("_tag")).alias("additive"))
    counts = occurrences.groupBy("additive").agg(F.count("*").alias("product_count"))
    total = processed.select(F.count("*")).scalar()
    return counts.withColumn("_total", total).select(
        "additive", "product_count", pct_half_up("product_count", "_total").alias("percentage")
    )


def _distinct_items(rows: DataFrame, group: str, item: str, out: str) -> DataFrame:
    """Distinct ``item`` per ``group``.

    Repeats are removed in every task and then by (group, item), so a dominant
    group is spread over all tasks; exact counts meet any error bound.
    """
    return rows.groupBy(group).agg(F.count_distinct(item).alias(out))


def approx_distinct_products_by_category(processed: DataFrame) -> DataFrame:
    """Estimated distinct product ids per exact category string."""
    rows = processed.filter(F.col("categories").isNotNull() & (F.col("id") != "")).select(
        "categories", "id"
    )
    return _distinct_items(rows, "categories", "id", "distinct_products")


def approx_nutrient_quantiles(processed: DataFrame) -> DataFrame:
    """Approximate quartiles and 99th percentile of each nutrient, with the exact count."""
    qs = [0.25, 0.5, 0.75, 0.99]
    aggs = [F.count("*").alias("n")]
    for c in NUTRIENTS:
        aggs.append(F.percentile_approx(c, qs, QUANTILE_ACCURACY).alias(c))
    wide = processed.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("n").alias("n"),
                *[F.col(c)[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
            )
            for c in NUTRIENTS
        ]
    )
    return wide.select(F.inline(rows))


def approx_top_editors(edits: DataFrame, share: float = 0.005) -> DataFrame:
    """Editors with at least ``share`` of all distinct non-anonymous edits.

    Counts are exact after deduplication; the editor count table is reduced
    partially in every task, so the bulk account adds no skew.
    """
    d = distinct_edits(edits.select("edit_id", "editor")).filter(F.col("editor").isNotNull())
    counts = d.groupBy("editor").agg(F.count("*").alias("edit_count"))
    total = d.select(F.count("*")).scalar()
    return counts.filter(F.col("edit_count") >= F.lit(share) * total).select("editor", "edit_count")


def approx_daily_active_editors(edits: DataFrame) -> DataFrame:
    """Estimated distinct editors per UTC day, with the exact number of distinct edits."""
    d = distinct_edits(edits.select("edit_id", "editor", "edited_at")).withColumn(
        "day", utc_day(F.col("edited_at"))
    )
    active = _distinct_items(d.filter(F.col("editor").isNotNull()), "day", "editor", "active_editors")
    counts = d.groupBy("day").agg(F.count("*").alias("edit_count"))
    joined = counts.join(active, "day", "left")
    return joined.select(
        "day", F.coalesce("active_editors", F.lit(0)).cast("long").alias("active_editors"), "edit_count"
    )
