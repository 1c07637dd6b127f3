"""Documents whose word n-gram sets overlap, by blocked products of the document-by-n-gram matrix.

Groups of documents that may be similar form blocks of rows.  A block's
incidence matrix is multiplied with its own transpose, a block of columns at a
time, so that overlap counts add up; a pair whose sizes, or whose overlap so
far and n-grams still to come, cannot reach the threshold is discarded on the way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrilake.llm.components import connected_components, local_roots
from nutrilake.llm.set_groups import Group, group_sets, run_sets, task_groups
from nutrilake.llm.words import WHITE_SPACE, Words

NGRAM_WORDS = 4
PERCENT = 85
COLUMNS = 2048


def overlapping_pairs(group: Group, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with 100 * overlap >= percent * union."""
    m, n = len(group.sizes), group.sizes.astype(np.float32)
    row = np.repeat(np.arange(m), group.sizes)
    _, column, times = np.unique(group.hashes, return_inverse=True, return_counts=True)
    # An n-gram of one document adds to no overlap.
    shared = times[column] > 1
    row, column = row[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    left, right = (np.arange(m), np.arange(m)) if group.split == m else (np.arange(group.split), np.arange(group.split, m))
    needed = np.ceil((n[left, None].astype(np.float64) + n[right]) * percent / (100 + percent) - 1e-6).astype(np.float32)
    coming = np.bincount(row, minlength=m).astype(np.float32)
    overlap = np.zeros((len(left), len(right)), np.float32)
    alive = np.minimum(coming[left, None], coming[right]) >= needed
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        block = np.zeros((m, COLUMNS), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        coming -= np.bincount(row[a:b], minlength=m)
        i, j = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
        if not len(i):
            break
        part = np.ix_(i, j)
        overlap[part] += block[left[i]] @ block[right[j]].T
        alive[part] &= overlap[part] + np.minimum(coming[left[i], None], coming[right[j]]) >= needed[part]
    i, j = np.nonzero(alive & (overlap >= needed))
    return left[i], right[j]


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        fp = table["fp"].to_numpy()
        found = [np.zeros((0, 2), np.int64)]
        for group in task_groups(table):
            own = fp[group.rows]
            a, b = overlapping_pairs(group, percent)
            root = own[local_roots(a, b, len(own))]
            found.append(np.stack([own, root], axis=1)[own != root])
        links = np.concatenate(found)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return run


def ngram_classes(documents: DataFrame, size: int = NGRAM_WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``documents``.

    A document's set holds its distinct runs of ``size`` words, A-Z in lower
    case, or its whole word sequence if that is shorter.  Documents link when
    100 * overlap >= percent * union; component_id is the smallest doc_id that
    links reach.  Null texts and texts without words have size 0 and link with nothing.
    """

    def split(part: pa.RecordBatch):
        return run_sets(part.select(["doc_id"]), Words(part.column("text"), WHITE_SPACE, lower=True), size, True)

    texts = documents.select("doc_id", "text")
    ids, dealt = group_sets(texts, split, [texts.schema["doc_id"]], percent / 100)
    links = dealt.drop("first").groupBy("task").applyInArrow(_links(percent), "a long, b long")
    classes = ids.join(connected_components(links).withColumnRenamed("id", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = classes.filter("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return classes.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-equal documents that each document belongs to."""
    return ngram_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
