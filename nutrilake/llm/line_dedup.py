"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join over the distinct lines: a line's tokens are its
runs of five words, or all its words if it has fewer, ordered by rarity.  Lines
that share a token in their prefixes are candidates; lengths and the places of
the first shared token rule most of them out, and the Jaccard similarity of the
rest is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutrilake.llm.set_groups import Group, Sets, group_sets, run_sets, task_groups
from nutrilake.llm.words import WHITE_SPACE, Words

TOKEN_WORDS = 5
PERCENT = 80
# Entries that the join holds at once.
CHUNK = 2_000_000
# Low bits of a line's name that hold its number within the text.
NUMBER_BITS = 32


def _chunks(weights: np.ndarray) -> Iterator[slice]:
    """Slices whose weights add up to about CHUNK."""
    part = np.cumsum(weights) // CHUNK
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(weights)]
    yield from (slice(a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of ``counts``, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def similar_pairs(group: Group, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with 100 * overlap >= percent * union."""
    m, n = len(group.sizes), group.sizes
    row = np.repeat(np.arange(m), n)
    _, token, times = np.unique(group.hashes, return_inverse=True, return_counts=True)
    rank = np.argsort(np.argsort(times, kind="stable"))[token]
    order = np.lexsort((rank, row))
    row, rank = row[order], rank[order]
    place = _within(n)
    entries, width = row * np.int64(len(times)) + rank, len(times)
    start = np.cumsum(n) - n

    # Prefix filter: similar lines share one of their first n - ceil(s * n) + 1 tokens.
    prefix = np.flatnonzero(place < n[row] - np.ceil(n[row] * percent / 100 - 1e-9) + 1)
    prefix = prefix[np.lexsort((row[prefix], rank[prefix]))]
    a_list = rank[prefix]
    later = np.searchsorted(a_list, a_list, side="right") - np.arange(len(prefix)) - 1
    seen = np.zeros((m, m), bool)
    found = [np.zeros((0, 2), np.int64)]
    for part in _chunks(later):
        first = np.repeat(np.arange(part.start, part.stop), later[part])
        i, j = prefix[first], prefix[first + 1 + _within(later[part])]
        a, b = row[i], row[j]
        new = ~seen[a, b] & ((group.split == m) | ((a < group.split) & (b >= group.split)))
        i, j, a, b = i[new], j[new], a[new], b[new]
        # Tokens come in rising rank, so a pair's first entry is its first shared token.
        at = np.unique(a * np.int64(m) + b, return_index=True)[1]
        i, j, a, b = i[at], j[at], a[at], b[at]
        seen[a, b] = True
        needed = np.ceil((n[a] + n[b]) * percent / (100 + percent) - 1e-9)
        alike = 100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])
        reachable = np.minimum(n[a] - place[i], n[b] - place[j]) >= needed
        a, b, needed = a[alike & reachable], b[alike & reachable], needed[alike & reachable]
        for some in _chunks(n[a]):
            pair = np.repeat(np.arange(some.start, some.stop), n[a[some]])
            wanted = b[pair] * np.int64(width) + rank[start[a[pair]] + _within(n[a[some]])]
            spot = np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)
            overlap = np.bincount(pair - some.start, entries[spot] == wanted, some.stop - some.start)
            keep = np.flatnonzero(overlap >= needed[some]) + some.start
            found.append(np.stack([a[keep], b[keep]], axis=1))
    pairs = np.concatenate(found)
    return pairs[:, 0], pairs[:, 1]


def _earlier(percent: int):
    """For each line that is similar to a line that first occurs before it: the place of the first such line."""

    def run(table: pa.Table) -> pa.Table:
        fp = table["fp"].to_numpy()
        first = table["first"].combine_chunks()
        document, line = first.field(0), first.field(1).to_numpy()
        order = np.lexsort((line, pc.rank(document, sort_keys="ascending", tiebreaker="dense").to_numpy()))
        place = np.argsort(order)
        best = place.copy()
        for group in task_groups(table):
            a, b = similar_pairs(group, percent)
            a, b = group.rows[a], group.rows[b]
            np.minimum.at(best, a, place[b])
            np.minimum.at(best, b, place[a])
        late = np.flatnonzero(best < place)
        return pa.table({"fp": fp[late], "doc_id": document.take(pa.array(order[best[late]])), "line": line[order[best[late]]]})

    return run


def split_lines(part: pa.RecordBatch, size: int = TOKEN_WORDS) -> Sets:
    """The token sets of each line of each text.

    A line is named by its number below the hash of its text, so that texts
    which share a doc_id stay apart.
    """
    lines = pc.split_pattern(part.column("text").fill_null(""), "\n")
    document = pc.list_parent_indices(lines)
    version = part.column("version").to_numpy().astype(np.int64)[document.to_numpy()] << NUMBER_BITS
    number = pa.array(version + _within(pc.list_value_length(lines).to_numpy()))
    ids = pa.RecordBatch.from_arrays([part.column("doc_id").take(document), number], ["doc_id", "line"])
    return run_sets(ids, Words(lines.flatten(), WHITE_SPACE, lower=True), size, True)


def repeated_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, version, lines): the numbers, from 0, of each document's lines that repeat an earlier line.

    Lines are in the order of doc_id and then of their place.  Different texts
    that share a doc_id are told apart by ``version``, the 32-bit ``hash`` of
    the text, and are in its order; equal rows count as one.  A line goes if a
    line before it, itself removed or not, has a Jaccard similarity of at least
    ``percent`` over runs of five words, A-Z in lower case.  A line of fewer words
    goes if it has the same words as an earlier one.  Lines without words never
    match; neither do documents without doc_id.
    """
    texts = documents.select("doc_id", "text", F.hash("text").alias("version")).filter("doc_id is not null")
    fields = [texts.schema["doc_id"], T.StructField("line", T.LongType())]
    ids, dealt = group_sets(texts, split_lines, fields, percent / 100)
    ids = ids.filter("n > 0")
    kind = texts.schema["doc_id"].dataType.simpleString()
    near = dealt.groupBy("task").applyInArrow(_earlier(percent), f"fp long, doc_id {kind}, line long").select("fp", F.struct("doc_id", "line").alias("first"))
    equal = ids.groupBy("fp").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
    firsts = near.unionByName(equal).groupBy("fp").agg(F.min("first").alias("first"))
    later = ids.join(firsts, "fp").filter(F.struct("doc_id", "line") > F.col("first"))
    number = F.col("line").bitwiseAND(F.lit((1 << NUMBER_BITS) - 1)).cast("int")
    return later.groupBy("doc_id", F.shiftright("line", NUMBER_BITS).cast("int").alias("version")).agg(F.collect_set(number).alias("lines"))


def drop_repeated_lines(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``documents`` without the lines that repeat earlier ones, and with n_lines and n_removed.

    Line breaks between the remaining lines stay.  A null text has one empty
    line and stays null.  Input columns of these two names are replaced.
    """
    removed = repeated_lines(documents, percent).withColumnsRenamed({"lines": "_repeated", "version": "_version"})
    body = F.coalesce("text", F.lit(""))
    n_lines = F.length(body) - F.length(F.replace(body, F.lit("\n"), F.lit(""))) + 1
    kept = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.col("_repeated"))
    # The outer transform splits a text once for all its lines.
    rest = F.transform(F.array(F.split(body, "\n", -1)), lambda lines: F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))[0]
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(rest)
    out = documents.drop("n_lines", "n_removed").withColumn("_version", F.hash("text")).join(removed, ["doc_id", "_version"], "left")
    counts = {"n_lines": n_lines, "n_removed": F.coalesce(F.size("_repeated"), F.lit(0))}
    return out.select(*(text.alias("text") if c == "text" else F.col(c) for c in documents.columns if c not in counts), *(v.alias(k) for k, v in counts.items()))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that repeat earlier ones."""
    return drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
