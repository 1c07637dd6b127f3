"""Stratified sampling: exactly min(k, stratum size) uniform rows per stratum.

Every row gets a key from a hash of the seed, its content and, among equal
rows, its number, so a sample depends on the rows alone and not on how they are
partitioned.  A histogram of the keys shows in which narrow range a stratum's
k-th smallest key lies; only rows up to that range are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RANGES_BITS = 16


def sample_by_stratum(df: DataFrame, stratum: str, k: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``k`` rows of each ``stratum`` value (null is a stratum), uniform without replacement."""
    content = df.withColumn("_row", F.xxhash64(F.lit(seed), *(x for c in df.columns for x in (F.col(c).isNull(), F.col(c)))))
    copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    keyed = content.withColumn("_key", F.xxhash64("_row", copy)).withColumn("_range", F.shiftrightunsigned("_key", 64 - RANGES_BITS))
    ranges = keyed.groupBy(F.col(stratum).alias("_stratum"), "_range").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_stratum").orderBy("_range")) - F.col("_n")
    last = ranges.withColumn("_before", before).filter(F.col("_before") < k).groupBy("_stratum").agg(F.max("_range").alias("_last"))
    near = keyed.join(last, F.col(stratum).eqNullSafe(F.col("_stratum"))).filter("_range <= _last")
    order = Window.partitionBy(stratum).orderBy("_range", "_key", "_row")
    return near.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= k).select(df.columns)
