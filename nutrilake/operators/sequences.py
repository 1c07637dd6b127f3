"""Neighbours in per-key event sequences without one task per hot key.

A window partitioned by key alone sends every row of a key to one task; a
key holding a third of all rows would then stall the job.  These helpers
partition the window by (key, time bucket) instead, and stitch bucket
boundaries together through a small table with one row per (key, bucket):
the last (or first) row of each bucket, found with ``max_by``/``min_by``,
which Spark aggregates partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Default bucket width for splitting a key's sequence: one hour.
BUCKET_MICROS = 3_600_000_000


def time_bucket(ts: Column, width_micros: int = BUCKET_MICROS) -> Column:
    """A long bucket number of a timestamp, independent of the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(width_micros)).cast("long")


def with_neighbour(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    value: Column,
    out: str,
    direction: str = "previous",
    width_micros: int = BUCKET_MICROS,
) -> DataFrame:
    """Add column ``out``: ``value`` of the previous (or next) row of the same key.

    Rows are ordered by (``ts``, ``tiebreak``); the first (or last) row of a
    key gets null.  ``value`` must be non-null on every row (wrap it in a
    struct) so that null marks "no neighbour".
    """
    previous = direction == "previous"
    b = "_bucket"
    rows = df.withColumn(b, time_bucket(F.col(ts), width_micros)).withColumn("_v", value)
    order = [F.col(ts), F.col(tiebreak)]
    w_in = Window.partitionBy(key, b).orderBy(*order)
    shift = F.lag if previous else F.lead
    rows = rows.withColumn("_near", shift("_v").over(w_in))

    # The boundary row of each (key, bucket): the last one for "previous",
    # the first one for "next".
    pick = F.max_by if previous else F.min_by
    edges = rows.groupBy(key, b).agg(pick("_v", F.struct(*order)).alias("_edge"))
    w_b = Window.partitionBy(key).orderBy(b)
    edges = edges.withColumn("_adjacent", shift("_edge").over(w_b)).select(key, b, "_adjacent")

    joined = rows.join(edges, [key, b], "left")
    result = F.when(F.col("_near").isNull(), F.col("_adjacent")).otherwise(F.col("_near"))
    return joined.withColumn(out, result).drop("_v", "_near", "_adjacent", b)
