"""Near-duplicate embeddings by quantised tile products with rigorous error bounds.

Vectors that may be compared are dealt into tiles, and each task multiplies one
pair of tiles in 8-bit precision.  Each vector's own quantisation error bounds
how far a product can be off, so most pairs are settled at once; the rest is
computed in double precision.  A task returns link counts and one link per
vector to the smallest vector it is connected with, never lists of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrilake.llm.components import connected_components, local_roots

SIMILARITY = 0.93
TILE = 2048
BLOCK = 512
# Covers rounding in the bounds themselves and in the normalised vectors.
ROUNDING = 1e-6


def linked_pairs(x: np.ndarray, y: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` and ``y``, all of length 1, whose cosine is at least ``similarity``."""
    sides = []
    for v in (x, y):
        scale = np.abs(v).max(axis=1, keepdims=True) / 127
        small = np.rint(v / scale)
        sides.append((small.astype(np.float32), scale, np.linalg.norm(v - small * scale, axis=1), np.linalg.norm(small * scale, axis=1)))
    (qx, sx, ex, _), (qy, sy, ey, ny) = sides
    found = []
    for at in range(0, len(x), BLOCK):
        rows = slice(at, at + BLOCK)
        # Whole numbers below 2**24 are exact in single precision: products of up to 1,040 dimensions at a time.
        product = sum((qx[rows, k : k + 1040] @ qy[:, k : k + 1040].T).astype(np.float64) for k in range(0, x.shape[1], 1040)) * sx[rows] * sy.T
        # |x.y - x'.y'| <= |x - x'| |y'| + |x| |y - y'|
        error = ex[rows, None] * ny + ey + ROUNDING
        possible = np.argwhere(product + error >= similarity)
        unsure = (product - error)[possible[:, 0], possible[:, 1]] < similarity
        keep = np.ones(len(possible), bool)
        check = np.flatnonzero(unsure)
        for part in np.array_split(check, len(check) // 50_000 + 1):
            i, j = possible[part].T
            keep[part] = np.einsum("ij,ij->i", x[i + at], y[j]) >= similarity
        found.append(possible[keep] + [at, 0])
    pairs = np.concatenate(found)
    return pairs[:, 0], pairs[:, 1]


def _tile_links(similarity: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        second = table["second"].to_numpy()
        x = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        order = np.lexsort((ids, second))
        ids, copies, second, x = ids[order], copies[order], second[order], x[order]
        split = int((~second).sum())
        if split == len(ids):
            a, b = linked_pairs(x, x, similarity)
            a, b = a[a < b], b[a < b]
        else:
            a, b = linked_pairs(x[:split], x[split:], similarity)
            b = b + split
        links = (np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))).astype(np.int64)
        by_id = np.argsort(ids)
        rank = np.argsort(by_id)
        root = ids[by_id][local_roots(rank[a], rank[b], len(ids))][rank]
        some = links > 0
        return pa.table({"vec_id": ids[some], "links": links[some], "root": root[some]})

    return run


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, tile: int = TILE) -> DataFrame:
    """(vec_id, n_links, component_id) for each row of ``vectors`` (vec_id, embedding, label).

    Vectors link when their labels are equal and not null, their lengths agree
    and their cosine is at least ``similarity``.  Null, empty and zero vectors
    and those with null or non-finite components have no links and form
    components of their own.  Equal vectors are compared once and counted as often as they occur.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    comparable = F.coalesce(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    usable = vectors.filter(comparable).withColumn("dims", F.size("embedding"))
    key = ["label", "dims", "embedding"]
    distinct = usable.groupBy(*key).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).checkpoint()
    tiles = distinct.groupBy("label", "dims").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    own = F.pmod(F.xxhash64("first_id"), F.col("tiles")).cast("int")
    dealt = distinct.join(tiles, ["label", "dims"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    dealt = dealt.select("label", "dims", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), F.col("first_id").alias("vec_id"), "copies", "embedding", (F.col("own") > F.col("other")).alias("second"))
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    found = dealt.groupBy("label", "dims", "low", "high").applyInArrow(_tile_links(similarity), f"vec_id {id_type}, links long, root {id_type}").checkpoint()
    counts = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "first_id")
    classes = distinct.join(counts, "first_id", "left").join(components, "first_id", "left")
    members = usable.select("vec_id", *key).join(classes, key).select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id")
    )
    alone = vectors.filter(~comparable).select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.unionByName(alone).withColumn("n_links", F.col("n_links").cast("long"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of each embedding; one vector of each class is kept."""
    found = near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
