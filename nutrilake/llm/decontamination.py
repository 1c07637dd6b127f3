"""Find benchmark passages in training documents with a positional inverted index.

The index is partitioned by document: each task stores, for its own texts, the
positions of every word that the benchmark uses.  A benchmark phrase is looked
up from its rarest word: that word's positions, shifted to where the phrase
would start, are intersected with the shifted positions of the next rarest
word, and so on to the most common one.  No posting leaves its task, and a word
or passage that millions of documents share costs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from nutrilake.llm.words import LOWER, NOT_ALPHANUMERIC, Words, slices

PHRASE_WORDS = 13
# The benchmark goes to the tasks in parts of so many characters, each looked up in a pass of its own.
PART_CHARACTERS = 8_000_000
INDEX_BYTES = 4 << 20


class Phrases:
    """The distinct phrases of some benchmark items: runs of ``size`` words, or the whole of a shorter item."""

    def __init__(self, items: pd.DataFrame, size: int):
        words = Words(pa.array(items["text"].tolist(), pa.string()), NOT_ALPHANUMERIC, lower=True)
        self.vocabulary, terms = np.unique(words.hashes(), return_inverse=True)
        self.items = items["item_id"].to_numpy()
        groups = []
        for length in np.unique(np.minimum(words.counts, size)):
            if length == 0:
                continue
            rows = np.flatnonzero(np.minimum(words.counts, size) == length)
            start = np.concatenate([np.arange(words.first[r], words.first[r + 1] - length + 1) for r in rows])
            grams, phrase = np.unique(terms[start[:, None] + np.arange(length)], axis=0, return_inverse=True)
            item = np.searchsorted(words.first, start, side="right") - 1
            owners = np.unique(np.stack([phrase.ravel(), item], axis=1), axis=0)
            groups.append((grams, np.searchsorted(owners[:, 0], np.arange(len(grams) + 1)), owners[:, 1]))
        self.groups = groups

    def index(self, words: Words) -> tuple[np.ndarray, np.ndarray, int]:
        """Postings ``term * width + position`` in order, where each term's begin, and the width."""
        hashes = words.hashes()
        term = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        position = np.flatnonzero(self.vocabulary[term] == hashes)
        term = term[position]
        # Postings, sorted by term and then by position; term t's are lists[t]:lists[t + 1].
        order = np.argsort(term, kind="stable")
        lists = np.searchsorted(term[order], np.arange(len(self.vocabulary) + 1))
        width = len(hashes) + PHRASE_WORDS + 1
        return term[order] * width + position[order], lists, width

    def find(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray, np.ndarray]]:
        """For each phrase length: (phrase, first word) of every occurrence, the length, and the phrases' items."""
        postings, lists, width = self.index(words)
        frequency = np.diff(lists)
        text = words.rows()
        for grams, bounds, owners in self.groups:
            length = grams.shape[1]
            rarity = np.argsort(frequency[grams], axis=1, kind="stable")
            rarest = grams[np.arange(len(grams)), rarity[:, 0]]
            phrase = np.repeat(np.arange(len(grams)), frequency[rarest])
            within = np.arange(len(phrase)) - np.repeat(np.cumsum(frequency[rarest]) - frequency[rarest], frequency[rarest])
            start = postings[np.repeat(lists[rarest], frequency[rarest]) + within] % width - rarity[phrase, 0]
            keep = (start >= 0) & (start + length <= len(text))
            phrase, start = phrase[keep], start[keep]
            for k in range(1, length):
                offset = rarity[phrase, k]
                wanted = grams[phrase, offset] * width + start + offset
                found = np.searchsorted(postings, wanted)
                keep = (found < len(postings)) & (postings[np.minimum(found, len(postings) - 1)] == wanted) if len(postings) else np.zeros(0, bool)
                phrase, start = phrase[keep], start[keep]
            keep = text[start] == text[start + length - 1]
            yield phrase[keep], start[keep], length, bounds, owners

    def near(self, words: Words, percent: int, slack: int) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word, words found, phrase length) of the best near occurrence of each item in each text.

        A phrase with at most m words missing holds one of its m + 1 rarest
        words, so only their postings, shifted by up to ``slack``, are tried.
        """
        postings, lists, width = self.index(words)
        frequency = np.diff(lists)
        rows = words.rows()
        best: dict[tuple[int, int], tuple[int, int, int, int]] = {}
        for grams, bounds, owners in self.groups:
            length = grams.shape[1]
            needed = -(-percent * length // 100)
            rarity = np.argsort(frequency[grams], axis=1, kind="stable")
            for k in range(length - needed + 1):
                term = grams[np.arange(len(grams)), rarity[:, k]]
                times = frequency[term]
                phrase = np.repeat(np.arange(len(grams)), times)
                within = np.arange(len(phrase)) - np.repeat(np.cumsum(times) - times, times)
                at = postings[np.repeat(lists[term], times) + within] % width
                for shift in range(-slack, slack + 1):
                    start, low, high = at - rarity[phrase, k] + shift, words.first[rows[at]], words.first[rows[at] + 1]
                    found = np.zeros(len(phrase), np.int64)
                    for offset in range(length):
                        key = grams[phrase, offset] * width
                        left, right = np.clip(start + offset - slack, low, high), np.clip(start + offset + slack + 1, low, high)
                        found += np.searchsorted(postings, key + right) > np.searchsorted(postings, key + left)
                    for i in np.flatnonzero(found >= needed):
                        score = (-int(found[i] * 100 // length), int(max(start[i], low[i]) - low[i]), length, int(found[i]))
                        for item in owners[bounds[phrase[i]] : bounds[phrase[i] + 1]]:
                            pair = (int(rows[at[i]]), int(item))
                            best[pair] = min(best.get(pair, score), score)
        for (text, item), (_, first, length, count) in sorted(best.items()):
            yield text, item, first, count, length


def _parts(benchmark: DataFrame) -> Iterator[pd.DataFrame]:
    """The benchmark in parts of bounded size, one at a time."""
    rows, size = [], 0
    for row in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        rows.append(tuple(row))
        size += len(row[1])
        if size >= PART_CHARACTERS:
            yield pd.DataFrame(rows, columns=["item_id", "text"], dtype=object)
            rows, size = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=["item_id", "text"], dtype=object)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """``documents`` with n_words, spans and items.

    spans are the (start, end) word ranges that benchmark phrases cover, merged
    where they touch or overlap, and items the ids of the benchmark items whose
    phrases occur.  Words are runs of ASCII letters, digits and non-ASCII
    characters, in lower case for A-Z.  Null and empty texts have no words and
    no hits; benchmark items without a text or a word match nothing, and those
    without an id cover words but are not listed.
    Input columns called n_words, spans or items are replaced.
    """
    out = documents.drop("n_words", "spans", "items")
    kept = out.columns
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    sources = [out.sparkSession.sparkContext.broadcast(Phrases(part, size)) for part in _parts(benchmark)]
    empty = "cast(array() as array<struct<start:int,end:int>>)"
    out = out.withColumns({"n_words": F.lit(0).cast("long"), "spans": F.expr(empty), "items": F.expr(f"cast(array() as array<{item_type}>)")})
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in out.schema])

    def look_up(phrases):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text", INDEX_BYTES):
                    yield _annotate(part, kept, phrases.value)

        return run

    for phrases in sources or [out.sparkSession.sparkContext.broadcast(Phrases(pd.DataFrame({"item_id": [], "text": []}), size))]:
        out = out.mapInArrow(look_up(phrases), schema)
    return out


def _annotate(part: pa.RecordBatch, kept: list[str], phrases: Phrases) -> pa.RecordBatch:
    words = Words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
    n = len(words.start)
    edges = np.zeros(n + 1, np.int64)
    found = []
    for phrase, start, length, bounds, owners in phrases.find(words) if len(phrases.vocabulary) and n else []:
        np.add.at(edges, start, 1)
        np.add.at(edges, start + length, -1)
        text = np.searchsorted(words.first, start, side="right") - 1
        pairs = np.unique(np.stack([text, phrase], axis=1), axis=0)
        times = bounds[pairs[:, 1] + 1] - bounds[pairs[:, 1]]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        found.append(np.stack([np.repeat(pairs[:, 0], times), owners[np.repeat(bounds[pairs[:, 1]], times) + within]], axis=1))
    # A range that an earlier part of the benchmark hit stays hit.
    for t, spans in enumerate(part.column("spans").to_pylist()):
        for s in spans:
            edges[words.first[t] + s["start"]] += 1
            edges[words.first[t] + s["end"]] -= 1
    hit = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
    cut = np.zeros(n + 1, bool)
    cut[words.first] = True
    start = np.flatnonzero(hit[1:] & (~hit[:-1] | cut))
    end = np.flatnonzero(hit[:-1] & (~hit[1:] | cut))
    text = np.searchsorted(words.first, start, side="right") - 1
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(start, words.first), pa.int32()),
        pa.StructArray.from_arrays([pa.array(start - words.first[text], pa.int32()), pa.array(end - words.first[text], pa.int32())], ["start", "end"]),
    )
    items = [set(x) for x in part.column("items").to_pylist()]
    if found:
        for t, item in np.unique(np.concatenate(found), axis=0):
            if phrases.items[item] is not None:
                items[t].add(phrases.items[item])
    items = pa.array([sorted(x) for x in items], part.schema.field("items").type)
    return pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(words.counts, pa.int64()), lists, items], [*kept, "n_words", "spans", "items"])


def near_matches(documents: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS, percent: int = 80, slack: int = 2) -> DataFrame:
    """Benchmark items of which a document holds an altered phrase: doc_id, item_id, start, n_found, n_phrase.

    A phrase is near a place when at least ``percent`` of its words occur
    within ``slack`` words of where they would stand.  Each document and item
    has one row, for its best phrase: start is the place's first word, n_found
    how many of the phrase's n_phrase words are there.  Exact phrases are near
    as well.  Null and empty texts, and items without an id or a word, match
    nothing; other columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    kinds = [T.StructField("doc_id", texts.schema["doc_id"].dataType), T.StructField("item_id", benchmark.schema["item_id"].dataType)]
    schema = T.StructType([*kinds, *[T.StructField(c, T.IntegerType()) for c in ["start", "n_found", "n_phrase"]]])
    out = texts.sparkSession.createDataFrame([], schema)

    def look_up(phrases):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text", INDEX_BYTES):
                    words = Words(part.column("text"), NOT_ALPHANUMERIC, lower=True)
                    if len(words.start) and len(phrases.value.vocabulary):
                        ids = part.column("doc_id").to_pylist()
                        found = [(ids[t], phrases.value.items[i], *rest) for t, i, *rest in phrases.value.near(words, percent, slack)]
                        if found:
                            yield pa.RecordBatch.from_pandas(pd.DataFrame(found, columns=schema.names), to_arrow_schema(schema), preserve_index=False)

        return run

    for part in _parts(benchmark):
        phrases = texts.sparkSession.sparkContext.broadcast(Phrases(part, size))
        out = out.unionByName(texts.mapInArrow(look_up(phrases), schema))
    return out


def contamination(hits: DataFrame) -> DataFrame:
    """``hits`` with n_hit, the words inside benchmark phrases, and contaminated: at least one word in twenty is hit."""
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return hits.withColumn("n_hit", n_hit).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    hits = contamination(benchmark_hits(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))
    ids = F.array_join(F.array_sort(F.transform(F.array_distinct("items"), lambda i: i.cast("string"))), ",")
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), "contaminated", "spans", "items"
    )
