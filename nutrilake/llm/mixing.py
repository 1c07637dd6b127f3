"""Mix sources to target weights by hash thresholds, without sorting documents.

Word counts are summed by source and hash bucket.  A source's target becomes
whole copies of all its documents plus a share of one more copy; that share is
a threshold on the document hash.  The histogram gives the bucket in which the
budget runs out, and only that bucket is summed again, in finer buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrilake.session import checkpoint_base

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BITS = 12
# Plans for so many sources are small enough to send to every task; with more
# sources, documents meet their plan in an ordinary join.
BROADCAST_SOURCES = 50_000


def source_targets(totals: DataFrame) -> DataFrame:
    """(source, source_size, target) from one row per source.

    Weights follow the order of the source names, null last.  A target is the
    source's weight times one common level, but at most MOST_COPIES times its
    size; the level is the one at which the targets add up to all words.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    cap = F.lit(float(MOST_COPIES)) * F.col("source_size")
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    ranked = (
        totals.withColumn("weight", F.element_at(weights, ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int")))
        .withColumn("full_at", cap / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.sum(cap).over(fill) + cap) / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    )
    # The first source, by the level that fills it, that the level does not fill sets the level.
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return ranked.select("source", "source_size", F.coalesce(F.least(cap, F.col("weight") * level), cap).alias("target"))


def copy_plan(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target, whole, below): copies of every document, and the hash key below which one more is taken.

    ``sizes`` has source, size and key, a hash of 2 * BITS bits.
    """
    coarse = sizes.groupBy("source", F.shiftright("key", BITS).alias("bucket")).agg(F.sum("size").alias("words"))
    targets = source_targets(coarse.groupBy("source").agg(F.sum("words").alias("source_size")))
    whole = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(MOST_COPIES))).otherwise(0)
    targets = targets.withColumn("whole", whole).withColumn("share", F.when(F.col("whole") < MOST_COPIES, F.col("target") - F.col("whole") * F.col("source_size")).otherwise(0.0))
    up_to = Window.partitionBy("source").orderBy("bucket")
    same = F.col("t.source").eqNullSafe(F.col("b.source"))
    # The first bucket that the budget does not cover, and what is left for it.
    boundary = (
        coarse.withColumn("upto", F.sum("words").over(up_to)).alias("b").join(targets.alias("t"), same)
        .filter(F.col("upto") > F.col("share"))
        .groupBy("b.source").agg(F.min(F.struct("bucket", (F.col("share") - F.col("upto") + F.col("words")).alias("left"))).alias("edge"))
        .select("source", "edge.bucket", "edge.left")
    )
    fine = (
        sizes.alias("t").join(boundary.alias("b"), same & (F.shiftright("t.key", BITS) == F.col("b.bucket")))
        .groupBy("b.source", "b.left", F.col("t.key").alias("bucket")).agg(F.sum("size").alias("words"))
        .withColumn("upto", F.sum("words").over(up_to))
    )
    # Stop after the key that comes nearest to the budget, or before the first.
    stops = fine.select("source", (F.col("bucket") + 1).alias("below"), F.abs(F.col("upto") - F.col("left")).alias("miss")).unionByName(
        boundary.select("source", F.shiftleft("bucket", BITS).alias("below"), F.col("left").alias("miss"))
    )
    below = stops.groupBy("source").agg(F.min(F.struct("miss", "below"))["below"].alias("below"))
    return targets.alias("t").join(below.alias("b"), same, "left").select("t.source", "source_size", "target", "whole", F.coalesce("below", F.lit(1 << 2 * BITS)).alias("below"))


def mix_sources(documents: DataFrame) -> DataFrame:
    """``documents`` with size, source_size, target and copies, the number of times the mix takes the document.

    Null texts count no words; null sources form one source.  The result
    depends on doc_id, source and text alone, so reruns agree; rows that share
    a doc_id or have none are drawn by their texts.  Columns of the
    same names in the input are replaced.
    """
    spark = documents.sparkSession
    checkpoint_base(spark)
    own = ["size", "source_size", "target", "copies"]
    sized = documents.drop(*own).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    key = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - 2 * BITS).cast("int")
    plan = copy_plan(sized.select("source", "size", key.alias("key")).checkpoint()).checkpoint()
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    copies = F.least(F.col("p.whole") + (key < F.col("p.below")).cast("long"), F.lit(MOST_COPIES).cast("long"))
    return sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select("d.*", "p.source_size", "p.target", copies.alias("copies"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of each document, repeats counted, beside its source's size and target."""
    mixed = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
