"""Vectorised word scanning and hashing over Arrow string columns.

Tasks hand whole texts to these helpers in slices of bounded size, so memory
does not depend on the number of rows in an Arrow batch.  Hashes are functions
of the bytes alone: every task, on any machine, gives a word the same value.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 512 << 10
ROUND_BITS = 12
RANGE_TASKS = 16

_ALL = np.arange(256)
# Byte classes that separate words: white space only, or all but ASCII
# letters, digits and the bytes of non-ASCII characters.
WHITE_SPACE = (_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D))
NOT_ALPHANUMERIC = (_ALL < 0x80) & ~np.isin(_ALL, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8))
LOWER = np.where((_ALL >= 65) & (_ALL <= 90), _ALL + 32, _ALL).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BASE = 0xD6E8FEB86659FD93


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def rolling(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each range ``values[start:end]``; equal ranges get equal hashes."""
    size = 1 << max(20, int(len(values)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


class Words:
    """The words of some texts: word w is ``data[start[w]:end[w]]``, and text t has words ``first[t]`` to ``first[t + 1]``."""

    def __init__(self, texts: pa.Array, separators: np.ndarray, lower: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        n = len(texts)
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data and at[-1] > at[0] else np.zeros(0, np.uint8)
        self.data = LOWER[raw] if lower else raw
        self.offsets = at - at[0]
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = ~separators[self.data]
        cut = np.zeros(len(raw) + 1, bool)
        cut[self.offsets] = True
        self.start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.first = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return rolling(BYTE_VALUES[self.data], self.start, self.end)


def windows(words: Words, hashes: np.ndarray, size: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of each run of ``size`` words within one text; optionally the whole of a shorter, non-empty text."""
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(hashes))
    start = np.flatnonzero(left >= size)
    length = np.full(len(start), size)
    if whole_if_shorter:
        short = words.first[:-1][(words.counts > 0) & (words.counts < size)]
        start = np.concatenate([start, short])
        length = np.concatenate([length, left[short]])
        order = np.argsort(start, kind="stable")
        start, length = start[order], length[order]
    return start, rolling(hashes, start, start + length)


def by_row(row: np.ndarray, order: np.ndarray) -> np.ndarray:
    """``order`` sorted again by row, in which equal rows keep their places; few rows make this a radix sort."""
    row = row[order]
    small = row.astype(np.uint16) if len(row) and row.max() < 1 << 16 else row
    return order[np.argsort(small, kind="stable")]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch by rows so that each part holds about ``limit`` bytes of text; a longer text stays whole."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def pack(keys: np.ndarray) -> bytes:
    """Sorted unsigned keys as byte planes of their differences, which the shuffle compresses well."""
    return np.diff(keys, prepend=keys.dtype.type(0)).view(np.uint8).reshape(-1, keys.itemsize).T.tobytes()


def unpack(blob: bytes, kind: type = np.uint32) -> np.ndarray:
    planes = np.frombuffer(blob, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def rounds(bits: int) -> list[int]:
    """How many leading bits of a key each round of dealing goes by, up to ``bits``.

    A task that deals its keys to all of 2**bits lookups at once would send each
    of them next to nothing when there are millions.  Like a radix sort, a round
    splits each range that the one before made into 2**ROUND_BITS, so that rows
    hold hundreds of keys at any size of the input.
    """
    return [*range(ROUND_BITS, bits, ROUND_BITS), bits]


def gather_ranges(dealt: DataFrame) -> DataFrame:
    """Rows of the same ``lookup`` next to each other, for the next round; each range is spread over several tasks."""
    own = F.when(F.col("lookup") >= 0, F.pmod(F.xxhash64("keys"), F.lit(RANGE_TASKS))).otherwise(F.xxhash64(*[c for c in dealt.columns if c != "lookup"]))
    return dealt.repartition("lookup", own).sortWithinPartitions("lookup")
