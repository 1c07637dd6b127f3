"""Bring sets that may be similar together, without comparing or listing pairs.

Texts or lines become sets of 64-bit word-run hashes.  Two sets with a Jaccard
similarity of at least s that are sorted by one common order, rarest hashes
first, must share a neighbouring pair of hashes among the first 2 (1 - s) n + 1
of their n - 1 pairs, themselves in a common order.  Those pairs are the only
thing looked up: sets that share one get into one group, and every two similar
sets are in the same group.  Unrelated texts practically never share such a
pair, not even when both quote a passage that thousands of others quote.

The order comes from a table of counts with a fixed number of cells.  Its
collisions cost time, never results.  Equal sets have one fingerprint and are
handled once; a fingerprint has 64 bits, so that among 10 ** 9 different sets
two would be taken for equal with a probability of 3 percent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutrilake.llm.components import connected_components
from nutrilake.llm.words import ROUND_BITS, Words, by_row, gather_ranges, mix, pack, rounds, slices, unpack, windows

CELL_BITS = 22
SEGMENT_BITS = 16
# Entries that a task gathers before it deals them out, and those that one lookup takes in.
GATHERED = 2_000_000
LOOKUP = 250_000
LEAST_LOOKUPS = 256
# Tasks whose counts are added up at once.
FAN_IN = 256
# Sets that are compared at once; larger groups are compared tile by tile.
TILE = 2048


class Sets(NamedTuple):
    """Distinct hashes of each set, sorted: ``hashes[first[i]:first[i + 1]]``; ids has one row for each set."""

    ids: pa.RecordBatch
    hashes: np.ndarray
    first: np.ndarray

    def fingerprints(self) -> np.ndarray:
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.hashes ^ np.uint64(0x5851F42D4C957F2D)))])
        return mix(total[self.first[1:]] - total[self.first[:-1]] + np.diff(self.first).astype(np.uint64)).view(np.int64)


def run_sets(ids: pa.RecordBatch, words: Words, size: int, whole_if_shorter: bool) -> Sets:
    """The distinct runs of ``size`` words of each text."""
    start, runs = windows(words, words.hashes(), size, whole_if_shorter)
    row = np.searchsorted(words.first, start, side="right") - 1
    order = by_row(row, np.argsort(runs))
    row, runs = row[order], runs[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (runs[1:] != runs[:-1])
    return Sets(ids, runs[new], np.searchsorted(row[new], np.arange(len(words.counts) + 1)))


Split = Callable[[pa.RecordBatch], Sets]


def _count(split: Split):
    """Rows of ids with fp and n, and the task's counts by cell, a row for each segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.uint32)
        ids, waiting = None, []
        for batch in batches:
            for part in slices(batch, "text"):
                sets = split(part)
                ids = sets.ids
                waiting.append((sets.hashes >> np.uint64(64 - CELL_BITS)).astype(np.int32))
                if sum(map(len, waiting)) >= GATHERED:
                    cells += np.bincount(np.concatenate(waiting), minlength=len(cells)).astype(np.uint32)
                    waiting = []
                none = [pa.nulls(ids.num_rows, t) for t in (pa.int32(), pa.binary(), pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [*ids.columns, pa.array(sets.fingerprints()), pa.array(np.diff(sets.first)), *none], [*ids.schema.names, "fp", "n", "segment", "cells", "counts"]
                )
        if ids is None:
            return
        cells += np.bincount(np.concatenate([*waiting, np.zeros(0, np.int32)]), minlength=len(cells)).astype(np.uint32)
        for segment in range(1 << (CELL_BITS - SEGMENT_BITS)):
            own = cells[segment << SEGMENT_BITS : (segment + 1) << SEGMENT_BITS]
            used = np.flatnonzero(own)
            none = [pa.nulls(1, t) for t in [*ids.schema.types, pa.int64(), pa.int64()]]
            planes = own[used].view(np.uint8).reshape(-1, 4).T.tobytes()
            yield pa.RecordBatch.from_arrays([*none, pa.array([segment], pa.int32()), pa.array([pack(used.astype(np.uint32))]), pa.array([planes])], [*ids.schema.names, "fp", "n", "segment", "cells", "counts"])

    return run


def _sums(table: pa.Table) -> np.ndarray:
    total = np.zeros(1 << SEGMENT_BITS, np.uint64)
    for cells, counts in zip(table["cells"].to_pylist(), table["counts"].to_pylist()):
        total[unpack(cells)] += np.ascontiguousarray(np.frombuffer(counts, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
    return total


def _add_some(table: pa.Table) -> pa.Table:
    """The counts of some tasks as one row.  A count stops at its greatest value, which only coarsens the order."""
    total = _sums(table)
    used = np.flatnonzero(total)
    planes = np.minimum(total[used], np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.table({"segment": table["segment"][:1], "cells": pa.array([pack(used.astype(np.uint32))]), "counts": pa.array([planes])})


def _rarity(table: pa.Table) -> pa.Table:
    total = _sums(table)
    rarity = np.log2(total + 1.0).astype(np.uint8)
    return pa.table({"segment": table["segment"][:1], "rarity": pa.array([rarity.tobytes()]), "total": pa.array([int(total.sum())], pa.int64())})


def _rarities(counts: DataFrame, tasks: int) -> DataFrame:
    """(segment, rarity, total) from the counts of ``tasks`` tasks, added up in stages of FAN_IN or so."""
    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        part = F.pmod(F.xxhash64("cells", "counts"), F.lit(tasks))
        counts = counts.groupBy("segment", part.alias("part")).applyInArrow(_add_some, "segment int, cells binary, counts binary")
    return counts.groupBy("segment").applyInArrow(_rarity, "segment int, rarity binary, total long")


def _dealt(key: np.ndarray, owner: np.ndarray, bits: int, last: bool) -> pa.RecordBatch:
    """A row for each lookup, the leading ``bits`` of its keys: keys, sorted, and the fingerprints they belong to.

    The last round leaves out the leading bits and sends the 32 that follow.
    """
    order = np.argsort(key) if last and bits <= ROUND_BITS else np.lexsort((owner, key))
    key, owner = key[order], owner[order]
    # Copies of one set, of which a task may hold many, have the same keys.
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    key, owner = key[new], owner[new]
    lookup = key >> np.uint64(64 - bits)
    start = np.flatnonzero(np.concatenate([[True], lookup[1:] != lookup[:-1]]))
    end = np.append(start[1:], len(key))
    sent = (key >> np.uint64(32 - bits)).astype(np.uint32) if last else key
    return pa.RecordBatch.from_arrays(
        [pa.array(lookup[start].astype(np.int64)), pa.array([pack(sent[a:b]) for a, b in zip(start, end)], pa.binary()), pa.array([owner[a:b].tobytes() for a, b in zip(start, end)], pa.binary())],
        ["lookup", "keys", "owners"],
    )


def _deal_again(bits: int, last: bool):
    """Split the ranges of the round before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners, gathered = [], [], 0
        for batch in batches:
            for k, o in zip(batch.column("keys"), batch.column("owners")):
                keys.append(unpack(k.as_py(), np.uint64))
                owners.append(np.frombuffer(o.as_py(), np.int64))
                gathered += len(keys[-1])
                if gathered >= GATHERED:
                    yield _dealt(np.concatenate(keys), np.concatenate(owners), bits, last)
                    keys, owners, gathered = [], [], 0
        if gathered:
            yield _dealt(np.concatenate(keys), np.concatenate(owners), bits, last)

    return run


def _lookups(split: Split, similarity: float, rarity: Broadcast, bits: int, last: bool):
    """The first neighbouring pairs of each set, dealt by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners, gathered = [], [], 0
        for batch in batches:
            for part in slices(batch, "text"):
                sets = split(part)
                fp, n = sets.fingerprints(), np.diff(sets.first)
                # Smaller sets are similar to equal ones only; equal ones need one entry.
                use = np.zeros(len(fp), bool)
                use[np.unique(fp, return_index=True)[1]] = True
                use &= n >= similarity / (1 - similarity) - 1e-9
                row = np.repeat(np.arange(len(n)), n)
                hashes = sets.hashes[use[row]]
                row = row[use[row]]
                rare = np.frombuffer(rarity.value, np.uint8)[hashes >> np.uint64(64 - CELL_BITS)]
                # The hashes of a set are sorted already, and stay so among those that are equally rare.
                order = by_row(row, np.argsort(rare, kind="stable"))
                hashes, rare, row = hashes[order], rare[order], row[order]
                both = np.flatnonzero(row[1:] == row[:-1])
                key = mix(hashes[both] * np.uint64(0x9E3779B97F4A7C15) + hashes[both + 1])
                row, rare = row[both], rare[both + 1]
                order = by_row(row, by_row(rare, np.argsort(key)))
                key, row = key[order], row[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                keep = place < np.floor(2 * (1 - similarity) * n[row] + 1 + 1e-9)
                keys.append(key[keep])
                owners.append(fp[row[keep]])
                gathered += len(keys[-1])
                if gathered >= GATHERED:
                    yield _dealt(np.concatenate(keys), np.concatenate(owners), bits, last)
                    keys, owners, gathered = [], [], 0
        if gathered:
            yield _dealt(np.concatenate(keys), np.concatenate(owners), bits, last)

    return run


def _meet(table: pa.Table) -> pa.Table:
    """Link the sets of each key with the smallest of them."""
    key = np.concatenate([unpack(k) for k in table["keys"].to_pylist()])
    owner = np.concatenate([np.frombuffer(o, np.int64) for o in table["owners"].to_pylist()])
    order = np.lexsort((owner, key))
    key, owner = key[order], owner[order]
    low = owner[np.searchsorted(key, key)]
    links = np.unique(np.stack([owner, low], axis=1)[owner != low], axis=0)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _payload(split: Split, wanted: Broadcast):
    """The hashes of each set whose fingerprint may be wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.unpackbits(np.frombuffer(wanted.value, np.uint8)).view(bool)
        for batch in batches:
            for part in slices(batch, "text"):
                sets = split(part)
                fp, at = np.unique(sets.fingerprints(), return_index=True)
                at = at[cells[fp.view(np.uint64) >> np.uint64(64 - CELL_BITS)]]
                blobs = [sets.hashes[sets.first[i] : sets.first[i + 1]].tobytes() for i in at]
                yield pa.RecordBatch.from_arrays([pa.array(sets.fingerprints()[at]), pa.array(blobs, pa.binary())], ["fp", "hashes"])

    return run


def group_sets(texts: DataFrame, split: Split, id_fields: list[T.StructField], similarity: float) -> tuple[DataFrame, DataFrame]:
    """(ids, dealt) for the sets that ``split`` makes of the column ``text``.

    ids has the id columns of every set, its fingerprint fp and its size n.
    dealt has the sets that may be similar to a different one, once each: group,
    fp, hashes and first, the smallest id; rows of one ``task`` belong together.
    A group above TILE sets is dealt to a task for each two of its tiles, where
    ``second`` marks the sets of the second tile.
    """
    context = texts.sparkSession.sparkContext
    names = [f.name for f in id_fields]
    columns = [T.StructField("fp", T.LongType()), T.StructField("n", T.LongType()), T.StructField("segment", T.IntegerType()), T.StructField("cells", T.BinaryType()), T.StructField("counts", T.BinaryType())]
    counted = texts.mapInArrow(_count(split), T.StructType([*(T.StructField(f.name, f.dataType) for f in id_fields), *columns])).checkpoint()
    ids = counted.filter("segment is null").select(*names, "fp", "n")
    segments = counted.filter("segment is not null").select("segment", "cells", "counts")
    segments = _rarities(segments, counted.rdd.getNumPartitions()).collect()
    table = np.zeros((1 << (CELL_BITS - SEGMENT_BITS), 1 << SEGMENT_BITS), np.uint8)
    for s in segments:
        table[s.segment] = np.frombuffer(s.rarity, np.uint8)
    entries = 2 * (1 - similarity) * sum(s.total for s in segments)
    bits = max(LEAST_LOOKUPS, int(entries / LOOKUP)).bit_length() - 1
    rarity = context.broadcast(table.tobytes())
    columns = "lookup long, keys binary, owners binary"
    first, *later = rounds(bits)
    looked_up = texts.mapInArrow(_lookups(split, similarity, rarity, first, not later), columns)
    for step in later:
        looked_up = gather_ranges(looked_up).mapInArrow(_deal_again(step, step == bits), columns)
    links = looked_up.groupBy("lookup").applyInArrow(_meet, "a long, b long")
    groups = connected_components(links).select(F.col("id").alias("fp"), F.col("component").alias("group")).checkpoint()

    # One bit for each cell of fingerprints keeps most other sets out of the shuffle.
    cell = F.shiftrightunsigned("fp", 64 - CELL_BITS).cast("int")
    marks = np.zeros(1 << CELL_BITS, bool)
    for row in groups.select(cell.alias("c")).distinct().groupBy(F.shiftright("c", SEGMENT_BITS)).agg(F.collect_list("c").alias("cells")).toLocalIterator():
        marks[row.cells] = True
    sets = texts.mapInArrow(_payload(split, context.broadcast(np.packbits(marks).tobytes())), "fp long, hashes binary")
    sizes = groups.groupBy("group").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tasks = max(1, groups.count() // (TILE // 4))
    own = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
    firsts = ids.groupBy("fp").agg(F.min(F.struct(*names)).alias("first"))
    dealt = (
        sets.join(groups.join(sizes, "group").join(firsts, "fp"), "fp")
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
        .withColumn("task", F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks))).otherwise(F.xxhash64("group", "low", "high")))
    )
    return ids, dealt.select("task", "group", "low", "high", "fp", "hashes", "first", (F.col("own") > F.col("other")).alias("second"))


class Group(NamedTuple):
    """Different sets that are compared with each other, or the first ``split`` with the rest."""

    rows: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray
    split: int


def task_groups(table: pa.Table) -> Iterator[Group]:
    """The groups of one task; ``rows`` are places in the table. The sets are sorted by fingerprint within a tile."""
    keys = [table[c].to_numpy() for c in ("fp", "second", "high", "low", "group")]
    order = np.lexsort(keys)
    fp, second, high, low, group = (k[order] for k in keys)
    # Several tasks may have sent the same set.
    new = np.ones(len(order), bool)
    new[1:] = (fp[1:] != fp[:-1]) | (group[1:] != group[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    order, second, high, low, group = order[new], second[new], high[new], low[new], group[new]
    cut = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1]), [True]])) if len(order) else []
    blobs = table["hashes"]
    for a, b in zip(cut[:-1], cut[1:]):
        if b - a > 1:
            sets = [np.frombuffer(blobs[int(i)].as_buffer(), np.uint64) for i in order[a:b]]
            yield Group(order[a:b], np.concatenate(sets), np.array([len(s) for s in sets]), int((~second[a:b]).sum()))
