"""Audit how quality filters interact: what each removes in every order in which they can run.

Which filters a document fails is a mask of five bits, and the mask alone
decides what happens to it at each of the 600 steps of the 120 orders.  A big
integer with one 64-bit counter for each outcome of each step stands for each
mask.  Adding these integers, as often as a mask occurs, counts all outcomes
at once; a counter never reaches 2**64, so none overflows into the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutrilake.llm.words import WHITE_SPACE, Words, by_row, slices
from nutrilake.session import work_dir
from nutrilake.sources.tables import store_and_read_back

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
_BYTE = np.arange(256)
CAPITAL, FIRST_BYTE, SYMBOL = (_BYTE >= 65) & (_BYTE <= 90), (_BYTE & 0xC0) != 0x80, np.isin(_BYTE, list(b"#$%&*|"))
# Letters of the filters, in the order of the mask's bits: too short, repetitive, shouting, symbols, copy.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = ["".join(p) for p in permutations(FILTERS)]
OUTCOMES = ["removed", "kept", "redundant", "unique_fails"]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_masks(texts: pa.Array) -> np.ndarray:
    """The bits of the filters that look at one text only, for each text.

    Words are compared by 64-bit hashes: two different words of one text agree
    with a chance of less than one in 10**12 even among a million words.
    """
    words = Words(texts, WHITE_SPACE)
    hashes, row, n = words.hashes(), words.rows(), len(words.counts)
    order = by_row(row, np.argsort(hashes))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    distinct = np.bincount(row[new], minlength=n)
    capitals, characters, symbols = (np.diff(np.concatenate([[0], np.cumsum(c[words.data])])[words.offsets]) for c in (CAPITAL, FIRST_BYTE, SYMBOL))
    fails = [
        words.counts < LEAST_WORDS,
        100 * distinct < LEAST_DISTINCT_PERCENT * words.counts,
        100 * capitals > MOST_CAPITALS_PERCENT * characters,
        symbols > 0,
    ]
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


def _text_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            keys = part.select(["doc_id", "part", "content"])
            yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(text_masks(part.column("text")), pa.int32())], [*keys.schema.names, "own"])


def failed_filters(documents: DataFrame) -> DataFrame:
    """(doc_id, part, mask): which filters each document fails, part being its language.

    A document fails E when one with a smaller doc_id has the same text.  A
    missing doc_id counts as greater than all others.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("content"), text.alias("text"))
    narrow = texts.mapInArrow(_text_masks, T.StructType([*texts.schema.fields[:3], T.StructField("own", T.IntegerType())]))
    narrow = store_and_read_back(narrow, work_dir(documents.sparkSession, "filter_masks"))
    # One row for each text, so that a text on a third of all rows is no hot key of the join.
    first = narrow.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    same = F.col("n.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("n.content") == F.col("f.content"))
    mask = F.col("own") + F.when(F.col("original"), 0).otherwise(COPY)
    return narrow.alias("n").join(first.alias("f"), same, "left").select("n.doc_id", "part", mask.alias("mask"))


@lru_cache(maxsize=1)
def packed_outcomes() -> list[int]:
    """For each mask, one integer that holds the OUTCOMES of each step of each order."""
    packed = []
    for mask in range(1 << len(FILTERS)):
        counters = np.zeros((len(ORDERS), len(FILTERS), len(OUTCOMES)), "<u8")
        for o, order in enumerate(ORDERS):
            gone = False
            for s, name in enumerate(order):
                fails = bool(mask >> FILTERS.index(name) & 1)
                counters[o, s] = [fails and not gone, not (gone or fails), fails and gone, mask == 1 << FILTERS.index(name)]
                gone = gone or fails
        packed.append(int.from_bytes(counters.tobytes(), "little"))
    return packed


def unpack(total: int) -> dict[str, np.ndarray]:
    """The counters of a sum of packed outcomes, one row for each order and one column for each step."""
    size = len(ORDERS) * len(FILTERS) * len(OUTCOMES)
    counters = np.frombuffer(total.to_bytes(8 * size, "little"), "<u8").astype(np.int64)
    return dict(zip(OUTCOMES, np.moveaxis(counters.reshape(len(ORDERS), len(FILTERS), len(OUTCOMES)), 2, 0)))


def _audit_part(masks: list[dict]) -> dict[str, np.ndarray]:
    packed = packed_outcomes()
    every, good, toxic = (unpack(sum(m[weight] * packed[m["mask"]] for m in masks)) for weight in ["n", "good", "toxic"])
    removed, letters = every["removed"], np.array([list(o) for o in ORDERS])
    shapley = np.zeros_like(removed)
    for name in FILTERS:
        shapley[letters == name] = removed[letters == name].sum()
    return every | {"good_lost": good["removed"], "toxic_lost": toxic["removed"], "shapley": shapley}


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = len(FILTERS)
    for batch in batches:
        for row in batch.to_pylist():
            counts = _audit_part(row["masks"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["part"]] * (len(ORDERS) * steps), pa.string()),
                    pa.array([o for o in ORDERS for _ in range(steps)], pa.string()),
                    pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(ORDERS))),
                    *(pa.array(counts[c].ravel()) for c in COUNTS),
                ],
                ["part", "filter_order", "step", *COUNTS],
            )


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, filter order and step, with the COUNTS of documents.

    Parts are the languages; documents without one form the part "", as do
    those whose language is "".  Null texts count as empty.  A document counts
    as good or toxic if any of its labels says so.  An empty table has no parts.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = failed_filters(documents).join(marks.filter("good or toxic"), "doc_id", "left")
    # At most 32 rows for each part are left before anything is gathered.
    counts = marked.groupBy("part", "mask").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    return parts.mapInArrow(_audit, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from the documents in each of their 120 orders."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "text")
    return audit_filters(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
