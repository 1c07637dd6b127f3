"""How the catalogue changed over time: the balance of each day's edits, and monthly nutrition.

Edits of one barcode may be most of the feed.  They are reduced to one row
for each barcode and month, or looked at hour by hour, so no task holds all
edits of a barcode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nutrilake.functions import documents as D
from nutrilake.functions.numbers import pct_half_up
from nutrilake.operators.edits import DELETE, distinct_edits, latest_versions, parse_payloads, product_versions, utc_day
from nutrilake.operators.enrich import enrich_products
from nutrilake.operators.ingest import parse_lines
from nutrilake.operators.reports import NUTRIENT_AVERAGES
from nutrilake.operators.sequences import with_neighbour
from nutrilake.schemas import NUTRIENTS
from nutrilake.session import work_dir
from nutrilake.sources.tables import store_and_read_back

# The action of rows that stand for products the export held before any edit.
START = "export"
# Values whose monthly change is explained.
MEASURES = ["health_score", "additives_count", *NUTRIENTS]


def product_steps(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """One narrow row per exported product and distinct edit: what happened to which barcode, and when.

    ``reason`` tells why a payload cannot load and is null on all other rows.
    Exported products come before any edit, with edit id -1.
    """
    loaded = D.keep_rows(parse_lines(dump), F.col("reason").isNull())
    codes = loaded.select(D.raw_columns(F.col("_doc"))[0].alias("code")).filter("code != ''").distinct()
    start = codes.select(
        F.lit(-1).cast("bigint").alias("edit_id"), "code", F.lit(START).alias("action"),
        F.lit("0001-01-01 00:00:00").cast("timestamp").alias("edited_at"), F.lit(None).cast("string").alias("reason"),
    )
    parsed = parse_payloads(distinct_edits(edits))
    return start.unionByName(parsed.select("edit_id", "code", "action", "edited_at", F.col("payload_reason").alias("reason")))


def daily_balance(steps: DataFrame) -> DataFrame:
    """What each day's edits did to the product table, and its size at the end of the day.

    ``steps`` comes from ``product_steps``; store it first, since it is read several times.
    """
    loaded = with_neighbour(steps.filter("reason IS NULL"), "code", "edited_at", "edit_id", F.struct("action"), "_before")
    present = F.coalesce(F.col("_before.action") != DELETE, F.lit(False))
    deletes = F.col("action") == DELETE
    effect = F.when(deletes, F.when(present, "removed").otherwise("no_effect")).otherwise(F.when(present, "replaced").otherwise("added"))
    broken = steps.filter("reason IS NOT NULL").select("action", "edited_at", F.lit("quarantined").alias("effect"))
    every = loaded.select("action", "edited_at", effect.alias("effect")).unionByName(broken).filter(F.col("action") != START)
    days = every.groupBy(utc_day(F.col("edited_at")).alias("day")).agg(
        F.count("*").alias("edit_count"),
        *[F.count_if(F.col("effect") == e).alias(f"{e}_count") for e in ["added", "replaced", "removed", "quarantined", "no_effect"]],
    )
    started = steps.filter(F.col("action") == START).select(F.count("*")).scalar()
    grown = F.sum(F.col("added_count") - F.col("removed_count")).over(Window.orderBy("day"))
    return days.withColumn("_started", started).select("*", (F.col("_started") + grown).alias("product_count")).drop("_started")


def month_number(ts: Column) -> Column:
    """Months since the year 0 of a timestamp's UTC date."""
    day = utc_day(ts)
    return F.year(day) * 12 + F.month(day) - 1


def month_end_versions(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """Each barcode's enriched state at the end of every month that changed it, valid until month ``until``.

    Exported products have month 0.  Deleted and unnamed products have ``listed`` false.
    """
    edited = F.col("order.edited") == 1
    versions = product_versions(dump, edits).withColumn("month", F.when(edited, month_number(F.timestamp_micros("order.at"))).otherwise(0))
    last = D.with_document(latest_versions(versions, "month").select("code", "month", "deleted", "text"), "text")
    raw = last.select("code", "month", "deleted", *D.raw_columns(F.col("_doc")))
    rows = raw.withColumn("listed", ~F.col("deleted") & F.col("product_name").isNotNull())
    # Enrichment leaves out unnamed rows, which are needed here as the end of the version before.
    enriched = enrich_products(rows.fillna("", ["product_name"]), keep=["code", "month", "listed"])
    until = F.lead("month").over(Window.partitionBy("code").orderBy("month"))
    return enriched.select("code", "month", until.alias("until"), "listed", "health_score", F.size("additives_list").alias("additives_count"), "is_ultra_processed", "is_bio", *NUTRIENTS)


def feed_months(edits: DataFrame) -> tuple[int, int]:
    """The first and last month of the feed; without edits, a range that holds none."""
    first, last = edits.agg(F.min(month_number(F.col("edited_at"))), F.max(month_number(F.col("edited_at")))).first()
    return (1, 0) if first is None else (first, last)


def month_end_totals(versions: DataFrame, first: int, last: int, **totals: Column) -> DataFrame:
    """The sums or counts ``totals`` over the catalogue at the end of each month ``m`` from ``first`` to ``last``.

    Versions are summed by the months they cover before they are spread over
    these months, so an untouched product costs one row, not one a month.
    """
    spans = versions.filter("listed").groupBy("month", "until").agg(*[v.alias(k) for k, v in totals.items()])
    begin, end = F.greatest("month", F.lit(first)), F.coalesce(F.col("until") - 1, F.lit(last))
    spans = spans.filter(begin <= end).withColumn("m", F.explode(F.sequence(begin, end)))
    return spans.groupBy("m").agg(*[F.sum(k).alias(k) for k in totals])


def _each_month(edits: DataFrame, first: int, last: int) -> DataFrame:
    return edits.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("m"))


def _first_day(month: str) -> Column:
    return F.make_date(F.floor(F.col(month) / 12).cast("int"), F.col(month) % 12 + 1, F.lit(1))


def nutrition_trends(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """Size, scores, shares and mean nutrients of the catalogue at the end of each month of the feed."""
    first, last = feed_months(edits)
    means = {"health_score": "avg_health_score", "additives_count": "avg_additives_count", **NUTRIENT_AVERAGES}
    totals = month_end_totals(
        month_end_versions(dump, edits), first, last,
        n=F.count("*"), ultra=F.count_if("is_ultra_processed"), organic=F.count_if("is_bio"), **{c: F.sum(c) for c in means},
    )
    return _each_month(edits, first, last).join(totals, "m", "left").select(
        _first_day("m").alias("month"),
        F.coalesce("n", F.lit(0)).alias("product_count"),
        *[(F.col(c) / F.col("n")).alias(means[c]) for c in ["health_score", "additives_count"]],
        pct_half_up("ultra", "n").alias("ultra_processed_percentage"),
        pct_half_up("organic", "n").alias("organic_percentage"),
        *[(F.col(c) / F.col("n")).alias(means[c]) for c in NUTRIENTS],
    )


def nutrition_trend_causes(dump: DataFrame, edits: DataFrame) -> DataFrame:
    """Why each mean of the catalogue changed in each month of the feed: reformulated, new or removed products.

    Only products that a month's edits touched are compared with their state
    before; what the others contribute follows from the catalogue's totals.
    The three effects add up to the change of the mean.  They are null if no
    product was listed both at the start and at the end of the month.
    """
    first, last = feed_months(edits)
    before = F.lag(F.struct("listed", *MEASURES)).over(Window.partitionBy("code").orderBy("month"))
    versions = month_end_versions(dump, edits).withColumn("before", before)
    versions = store_and_read_back(versions, work_dir(dump.sparkSession, "month_end_versions"))

    totals = month_end_totals(versions, first - 1, last, n=F.count("*"), **{c: F.sum(c).cast("double") for c in MEASURES})
    totals = totals.unpivot(["m", "n"], MEASURES, "measure", "total")
    end = totals.select("m", "measure", F.col("n").alias("end_count"), (F.col("total") / F.col("n")).alias("end_mean"))
    start = totals.select((F.col("m") + 1).alias("m"), "measure", F.col("n").alias("start_count"), (F.col("total") / F.col("n")).alias("start_mean"))

    values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("new"), F.col(f"before.{c}").cast("double").alias("old")) for c in MEASURES]
    was_listed = F.coalesce("before.listed", F.lit(False))
    touched = versions.filter(F.col("month") >= first).select(F.col("month").alias("m"), "listed", was_listed.alias("was_listed"), F.inline(F.array(*values)))
    kept, added, removed = F.expr("listed AND was_listed"), F.expr("listed AND NOT was_listed"), F.expr("was_listed AND NOT listed")
    flows = touched.groupBy("m", "measure").agg(
        F.count_if(added).alias("added_count"), F.sum(F.when(added, F.col("new"))).alias("added_total"),
        F.count_if(removed).alias("removed_count"), F.sum(F.when(removed, F.col("old"))).alias("removed_total"),
        F.count_if(kept & (F.col("new") != F.col("old"))).alias("changed_count"), F.sum(F.when(kept, F.col("new") - F.col("old"))).alias("change"),
    )
    months = _each_month(edits, first, last).select("m", F.explode(F.array(*map(F.lit, MEASURES))).alias("measure"))
    joined = months
    for part in (start, end, flows):
        joined = joined.join(part, ["m", "measure"], "left")
    joined = joined.fillna(0, [c for c in joined.columns if c.endswith(("_count", "_total")) or c == "change"])
    joined = joined.withColumn("kept_count", F.col("end_count") - F.col("added_count"))
    # The kept products' mean differs from the whole catalogue's by what the others differ from it, shared among the kept.
    effects = {
        "reformulation_effect": F.col("change"),
        "added_effect": F.col("added_total") - F.col("added_count") * F.coalesce("end_mean", F.lit(0)),
        "removed_effect": F.col("removed_count") * F.coalesce("start_mean", F.lit(0)) - F.col("removed_total"),
    }
    return joined.select(
        _first_day("m").alias("month"), "measure", "kept_count", "added_count", "removed_count", "changed_count", "start_mean", "end_mean",
        *[F.round(total / F.nullif("kept_count", F.lit(0)), 6).alias(name) for name, total in effects.items()],
    )
