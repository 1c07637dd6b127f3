"""Remove passages that occur more than once anywhere in the corpus.

Every repeated passage of at least 2 b - 1 words contains one of the fixed,
non-overlapping blocks of b words that each document is cut into, and the same
words stand in the passage's other places.  The blocks are therefore the only
entries of the index, and every rolling window of b words probes it.  Blocks
that a second window matches are extended: the full-length windows around them
are looked up in the same way, and the union of those that repeat is the
maximal repeated span.

Lookups carry sorted hashes in batches.  Within a task equal hashes are settled
first, so a passage that a third of all documents hold sends one entry for each
task, not one for each document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutrilake.llm.words import WHITE_SPACE, Words, gather_ranges, pack, rounds, slices, unpack, windows
from nutrilake.session import checkpoint_base

PASSAGE_WORDS = 35
# Hashes that a task gathers before it looks them up, and those that one lookup takes in.
GATHERED = 2_000_000
LOOKUP = 500_000
LEAST_LOOKUPS = 256
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


class Probe:
    """Hashes of a batch of texts: all of them probe, and those marked ``ask`` want to know whether they repeat."""

    def __init__(self, document: np.ndarray, place: np.ndarray, keys: np.ndarray, ask: np.ndarray):
        self.document, self.place, self.keys, self.ask = document, place, keys, ask


def _dealt(probes: list[Probe], bits: int, short: bool) -> Iterator[pa.RecordBatch]:
    """Lookups by hash range, and the answers that the batch gives itself (lookup -1)."""
    keys, ask, document, place = (np.concatenate([getattr(p, n) for p in probes]) for n in ("keys", "ask", "document", "place"))
    order = np.argsort(keys)
    keys, ask, document, place = keys[order], ask[order], document[order], place[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    alone = new & np.append(new[1:], True)
    own = ask & ~alone
    # One entry stands for all equal hashes of the batch.
    keys, ask = keys[new], (ask & alone)[new]
    document_asks, place_asks = document[new][ask], place[new][ask]
    values = (keys >> np.uint64(32 - bits)).astype(np.uint32) if short else keys
    lookup = keys >> np.uint64(64 - bits)
    cuts = np.flatnonzero(np.concatenate([[True], lookup[1:] != lookup[:-1], [True]]))
    asked = np.concatenate([[0], np.cumsum(ask)])
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        s, t = slice(a, b), slice(asked[a], asked[b])
        rows.append((int(lookup[a]), pack(values[s]), np.packbits(ask[s]).tobytes(), document_asks[t].tobytes(), place_asks[t].astype(np.int32).tobytes()))
    rows.append((-1, None, None, document[own].tobytes(), place[own].astype(np.int32).tobytes()))
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), *[pa.binary()] * 4])], ["lookup", "keys", "ask", "documents", "places"])


def _deal_again(bits: int, short: bool):
    """Split the ranges of the round before, and settle equal hashes that have met; answers pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes, gathered = [], 0
        for batch in batches:
            settled = pc.less(batch.column("lookup"), 0)
            yield batch.filter(settled)
            for row in batch.filter(pc.invert(settled)).to_pylist():
                keys = unpack(row["keys"], np.uint64)
                ask = np.unpackbits(np.frombuffer(row["ask"], np.uint8), count=len(keys)).view(bool)
                document, place = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
                document[ask], place[ask] = np.frombuffer(row["documents"], np.int64), np.frombuffer(row["places"], np.int32)
                probes.append(Probe(document, place, keys, ask))
                gathered += len(keys)
                if gathered >= GATHERED:
                    yield from _dealt(probes, bits, short)
                    probes, gathered = [], 0
        if gathered:
            yield from _dealt(probes, bits, short)

    return run


def _answer(kind: type):
    """The (document, place) of each asking hash that occurs twice or more."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        if rows and rows[0]["lookup"] < 0:
            document = b"".join(r["documents"] for r in rows)
            place = b"".join(r["places"] for r in rows)
            return pa.table({"document": np.frombuffer(document, np.int64), "place": np.frombuffer(place, np.int32)})
        keys = [unpack(r["keys"], kind) for r in rows]
        ask = np.concatenate([np.unpackbits(np.frombuffer(r["ask"], np.uint8), count=len(k)).view(bool) for r, k in zip(rows, keys)])
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        ordered = keys[order]
        same = np.zeros(len(keys) + 1, bool)
        same[1:-1] = ordered[1:] == ordered[:-1]
        repeats = np.zeros(len(keys), bool)
        repeats[order] = same[1:] | same[:-1]
        hit = repeats[ask]
        document, place = (np.concatenate([np.frombuffer(r[c], t) for r in rows])[hit] for c, t in (("documents", np.int64), ("places", np.int32)))
        return pa.table({"document": document, "place": place})

    return run


def _repeats(texts: DataFrame, probe: Callable[[pa.RecordBatch], Probe], bits: int, short: bool) -> DataFrame:
    """(document, places) for the places that ask in ``probe`` and whose hash occurs more than once in all of ``texts``."""

    first, *later = rounds(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes, gathered = [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                probes.append(probe(part))
                gathered += len(probes[-1].keys)
                if gathered >= GATHERED:
                    yield from _dealt(probes, first, short and not later)
                    probes, gathered = [], 0
        if gathered:
            yield from _dealt(probes, first, short and not later)

    columns = "lookup long, keys binary, ask binary, documents binary, places binary"
    dealt = texts.mapInArrow(run, columns)
    for step in later:
        dealt = gather_ranges(dealt).mapInArrow(_deal_again(step, short and step == bits), columns)
    # Answers of a task to itself need no company: they are spread by their content.
    spread = F.when(F.col("lookup") < 0, F.xxhash64("documents", "places")).otherwise(0)
    return dealt.groupBy("lookup", spread.alias("spread")).applyInArrow(_answer(np.uint32 if short else np.uint64), "document long, place int").groupBy("document").agg(F.collect_set("place").alias("places"))


def _blocks(size: int) -> Callable[[pa.RecordBatch], Probe]:
    """Every window of ``size`` words probes, and those at multiples of ``size`` are the indexed blocks."""

    def probe(part: pa.RecordBatch) -> Probe:
        words = Words(part.column("text"), WHITE_SPACE)
        start, keys = windows(words, words.hashes(), size)
        row = np.searchsorted(words.first, start, side="right") - 1
        place = start - words.first[row]
        return Probe(part.column("document").to_numpy()[row], place, keys, place % size == 0)

    return probe


def _around(block: int, size: int) -> Callable[[pa.RecordBatch], Probe]:
    """The windows of ``size`` words that contain a block found in ``places``."""

    def probe(part: pa.RecordBatch) -> Probe:
        words = Words(part.column("text"), WHITE_SPACE)
        start, keys = windows(words, words.hashes(), size)
        places = part.column("places")
        row = np.repeat(np.arange(part.num_rows), places.value_lengths().to_numpy())
        at = words.first[row] + places.flatten().to_numpy()
        # Rows whose hashes collide share their places, which may lie beyond the shorter text.
        inside = at + block <= words.first[row + 1]
        row, at = row[inside], at[inside]
        near = np.zeros(len(words.start) + size + 1, np.int64)
        np.add.at(near, np.maximum(at + block - size, words.first[row]), 1)
        np.add.at(near, at + 1, -1)
        keep = np.cumsum(near)[start] > 0
        start, keys = start[keep], keys[keep]
        row = np.searchsorted(words.first, start, side="right") - 1
        return Probe(part.column("document").to_numpy()[row], start - words.first[row], keys, np.ones(len(start), bool))

    return probe


def _removal(size: int, kept: list[str]):
    """Spans covered by the windows in ``places``, and what the other words are, joined by spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), WHITE_SPACE)
                places, spans, texts = part.column("places"), [], []
                raw = words.data.tobytes()
                for row in range(part.num_rows):
                    a, b = int(words.first[row]), int(words.first[row + 1])
                    start = np.sort(places[row].values.to_numpy()) if places[row].is_valid else np.zeros(0, np.int32)
                    start = start[start + size <= b - a]
                    cut = np.flatnonzero(np.diff(start) > size)
                    own = [(int(s), int(e) + size) for s, e in zip(start[np.append(0, cut + 1)], start[np.append(cut, -1)])] if len(start) else []
                    spans.append([{"start": s, "end": e} for s, e in own])
                    left, rest = 0, []
                    for s, e in [*own, (b - a, b - a)]:
                        if s > left:
                            rest.append(raw[words.start[a + left] : words.end[a + s - 1]])
                        left = e
                    texts.append(b" ".join(b" ".join(r.split()) for r in rest))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(words.counts, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(texts, pa.binary()).cast(pa.string())],
                    [*kept, "n_words", "spans", "kept_text"],
                )

    return run


def repeated_passages(documents: DataFrame, size: int = PASSAGE_WORDS) -> DataFrame:
    """``documents`` with n_words, spans and kept_text.

    spans are the (start, end) word ranges covered by runs of ``size`` words
    that also start anywhere else in the corpus, the same document included.
    kept_text has the other words, joined by single spaces.  Words are runs of
    characters other than ASCII white space; null texts have none.  Rows may
    share a doc_id or have none.  Input columns of these names are replaced.
    Runs are compared by 64-bit hashes, after a match of their blocks, and rows
    are told apart by a 64-bit hash of doc_id and text.
    """
    checkpoint_base(documents.sparkSession)
    out = documents.drop("n_words", "spans", "kept_text")
    block = (size + 1) // 2
    # Both joins below take this frame as it is, so that Spark shuffles the texts once.
    texts = out.withColumn("document", F.xxhash64("doc_id", "text"))
    # Words take up six bytes or so; the number of lookups only sets how many hashes each one holds.
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(LEAST_LOOKUPS, total // 6 // LOOKUP).bit_length() - 1
    blocks = _repeats(texts, _blocks(block), bits, True)
    near = _repeats(texts.join(blocks, "document"), _around(block, size), bits, False)
    joined = texts.join(near, "document", "left").drop("document")
    kept = out.columns
    fields = [*out.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS), T.StructField("kept_text", T.StringType())]
    return joined.mapInArrow(_removal(size, kept), T.StructType(fields))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document belong to repeated passages, and a digest of the others."""
    found = repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"), "spans")
