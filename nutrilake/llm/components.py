"""Connected components of links between ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrilake.session import checkpoint_base


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that the links (a, b) connect it with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for each id in ``links`` (a, b); component is the smallest id that links reach.

    Rounds alternate two steps until nothing changes: every id hands its larger
    neighbours, then its smaller ones, to the smallest id it knows.  A
    component becomes a star around its smallest id, in a number of rounds that
    grows with the logarithm of its size, and no task holds a whole component.
    """
    checkpoint_base(links.sparkSession)

    def oriented(a, b) -> list:
        return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]

    stars = links.filter("a != b").select(*oriented("a", "b")).distinct().checkpoint()
    state = None
    while True:
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or now[0] == 0:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        state = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        stars = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        stars = stars.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("s"))
        stars = stars.select("s.a", "s.b").filter("a != b").distinct().checkpoint()
