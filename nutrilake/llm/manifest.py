"""Merkle manifest of a dataset: a root hash that attests every row, and a proof for each.

Leaves stand in the order of doc_id, but nothing is sorted.  Bitmaps of the
ids in use, one for each 2**15 ids of a language, give each row its place: the
rows in all bitmaps before, plus the bits set before its own.  Rows are then
dealt by place into slot arrays of 2**BITS nodes.  Each array is hashed level
by level into one node, these nodes fill the next arrays, and so on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrilake.session import work_dir
from nutrilake.sources.tables import store_and_read_back

# Children of a node are two; a slot array holds 2**BITS nodes.
BITS = 10
# Spark's bitmaps have 2**15 bits.
BITMAP_BITS = 15
# One in so many rows is altered to show that its proof fails.
ALTERED = 7


def node_hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(*values: Column) -> Column:
    """Hash of one row: each value as its length in bytes, a colon and the value, or ``-`` if null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def leaves(documents: DataFrame) -> DataFrame:
    """(tree, doc_id, leaf, altered): the leaf of each row, and of the row after tampering where it is tampered with.

    ``tree`` names the row's language; names sort like languages, null first.
    """
    altered = (F.crc32(F.col("doc_id").cast("string")) % ALTERED == 0) & F.col("n_chars").isNotNull()
    own = lambda n_chars: F.unhex(leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")))
    more = F.col("n_chars").cast("decimal(20,0)") + 1
    return documents.select(tree_name(F.col("lang")).alias("tree"), "doc_id", own(F.col("n_chars")).alias("leaf"), F.when(altered, own(more)).alias("altered"))


def tree_name(lang: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), lang), F.lit(""))


def _rows_before(counts: DataFrame) -> DataFrame:
    """Add ``before``, the rows in all chunks of the same tree that come earlier, to (tree, chunk, n).

    Sums run over ranges of chunks first and then within them, so that no
    task sees more than 2**17 rows of a tree, however far its ids are spread.
    """
    known, outer = None, []
    for shift in (32, 16, 0):
        at = F.shiftright("chunk", shift)
        level = counts.groupBy("tree", *[F.shiftright("chunk", s).alias(f"c{s}") for s in outer], at.alias(f"c{shift}")).agg(F.sum("n").alias("n"))
        earlier = Window.partitionBy("tree", *[f"c{s}" for s in outer]).orderBy(f"c{shift}").rowsBetween(Window.unboundedPreceding, -1)
        level = level.withColumn("here", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        keys = ["tree", *[f"c{s}" for s in outer]]
        level = level.withColumn("before", F.col("here")) if known is None else level.join(known, keys).withColumn("before", F.col("here") + F.col("outer"))
        outer.append(shift)
        known = level.select(*keys, f"c{shift}", F.col("before").alias("outer"))
    return known.select("tree", F.col("c0").alias("chunk"), F.col("outer").alias("before"))


def _bits_before(bitmap: Column, position: Column) -> Column:
    """How many bits of a bitmap are set below ``position``."""
    byte = F.floor(position / 8).cast("int")
    last = F.conv(F.hex(F.substring(bitmap, byte + 1, F.lit(1))), 16, 10).cast("int")
    return F.bitmap_count(F.substring(bitmap, F.lit(1), byte)) + F.bit_count(last.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int") - 1))


def place_leaves(found: DataFrame) -> DataFrame:
    """Add ``place``, the number of the leaf in its tree, and ``total``, the leaves of the tree.

    Rows without a doc_id come first.  Rows that share a doc_id and a language
    are told apart by their leaves; only bitmaps that hold such rows are sorted.
    """
    # Without an id a row belongs before all others.
    chunk = F.coalesce(F.shiftright("doc_id", BITMAP_BITS), F.lit(-(1 << 49)))
    position = F.coalesce(F.col("doc_id").bitwiseAND((1 << BITMAP_BITS) - 1), F.lit(0))
    keyed = found.withColumns({"chunk": chunk, "position": position})
    maps = keyed.groupBy("tree", "chunk").agg(F.bitmap_construct_agg("position").alias("bitmap"), F.count("*").alias("n"))
    maps = store_and_read_back(maps, work_dir(found.sparkSession, "manifest_bitmaps"))
    totals = maps.groupBy("tree").agg(F.sum("n").alias("total"))
    directory = maps.join(_rows_before(maps), ["tree", "chunk"]).join(totals, "tree")
    shared = F.bitmap_count("bitmap") < F.col("n")

    def placed(rows: DataFrame, place: Column) -> DataFrame:
        return rows.select("tree", "doc_id", "leaf", "altered", (F.col("before") + place).alias("place"), "total")

    # A bitmap stands for up to 2**15 rows, so this join has no hot keys.
    even = placed(keyed.join(directory.filter(~shared).hint("shuffle_hash"), ["tree", "chunk"]), _bits_before(F.col("bitmap"), F.col("position")))
    if maps.filter(shared).isEmpty():
        return even
    in_order = Window.partitionBy("tree", "chunk").orderBy("doc_id", "leaf")
    return even.unionByName(placed(keyed.join(directory.filter(shared).drop("bitmap"), ["tree", "chunk"]), F.row_number().over(in_order) - 1))


def _levels(nodes: list[str], height: int) -> list[list[str]]:
    """The nodes of one slot array and of each level above it."""
    levels = [nodes]
    for _ in range(height):
        nodes = [node_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


_ARRAY = "tree string, place long, total long, height int, leaf binary, ids array<long>, nodes array<binary>, altered array<binary>"


def _fill_array(rows: pa.Table, bits: int) -> pa.Table:
    """One slot array of a tree as one row; ``leaf`` is the node that it becomes."""
    columns = rows.to_pydict()
    size = rows.num_rows
    ids, nodes, altered = [None] * size, [b""] * size, [None] * size
    for place, *row in zip(columns["place"], columns["doc_id"], columns["leaf"], columns["altered"]):
        slot = place % (1 << bits)
        ids[slot], nodes[slot], altered[slot] = row
    # A tree that fills several arrays has all levels in each, else as many as lead to one node.
    total = columns["total"][0]
    height = min(bits, (total - 1).bit_length())
    top = _levels([n.hex() for n in nodes], height)[-1][0]
    return pa.table(
        {
            "tree": pa.array([columns["tree"][0]], pa.string()),
            "place": pa.array([columns["place"][0] >> bits], pa.int64()),
            "total": pa.array([-(-total >> bits)], pa.int64()),
            "height": pa.array([height], pa.int32()),
            "leaf": pa.array([bytes.fromhex(top)], pa.binary()),
            "ids": pa.array([ids], pa.list_(pa.int64())),
            "nodes": pa.array([nodes], pa.list_(pa.binary())),
            "altered": pa.array([altered], pa.list_(pa.binary())),
        }
    )


def _build(nodes: DataFrame, bits: int) -> list[DataFrame]:
    """Stored slot arrays of all trees, level by level, until each tree has one node."""
    levels = []
    while not levels or levels[-1].agg(F.max("total")).first()[0] not in (None, 1):
        if levels:
            nodes = levels[-1].select("tree", F.col("place").alias("doc_id"), "leaf", F.lit(None).cast("binary").alias("altered"), "place", "total")
        arrays = nodes.groupBy("tree", F.shiftright("place", bits).alias("array")).applyInArrow(lambda rows: _fill_array(rows, bits), _ARRAY)
        levels.append(store_and_read_back(arrays, work_dir(nodes.sparkSession, "manifest_nodes")))
    return levels


def _paths(levels: list[list[str]]) -> Iterator[list[str]]:
    """For each slot, what joins it on the way up: L or R, the side of the sibling, and its hash, if there is one."""
    for slot in range(len(levels[0])):
        path = []
        for level in levels[:-1]:
            other = slot ^ 1
            path.append("RL"[slot & 1] + (level[other] if other < len(level) else ""))
            slot >>= 1
        yield path


_PATHS = "tree string, place long, path array<string>"


def _extend_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path of each node of each slot array, from the path of the array."""
    for batch in batches:
        for row in batch.to_pylist():
            paths = [p + row["path"] for p in _paths(_levels([n.hex() for n in row["nodes"]], row["height"]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["tree"]] * len(paths), pa.string()), pa.array(row["ids"], pa.int64()), pa.array(paths, pa.list_(pa.string()))], ["tree", "place", "path"]
            )


def fold(node: str, path: list[str]) -> str:
    """The root that a leaf and the siblings on its path lead to."""
    for step in path:
        node = node_hash(step[1:], node) if step[0] == "L" else node_hash(node, step[1:])
    return node


_PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each leaf of each slot array."""
    for batch in batches:
        for row in batch.to_pylist():
            nodes = [n.hex() for n in row["nodes"]]
            proofs, folded = [], []
            for node, altered, path in zip(nodes, row["altered"], _paths(_levels(nodes, row["height"]))):
                path += row["path"]
                proofs.append(node_hash(*[step[1:] for step in path]))
                folded.append(fold(altered.hex() if altered else node, path))
            same = len(nodes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], pa.int64()), *(pa.array(c, pa.string()) for c in (nodes, [row["subroot"]] * same, [row["root"]] * same, proofs, folded)), pa.array([f == row["root"] for f in folded])],
                ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"],
            )


def _with_paths(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The lowest slot arrays with the path of each, given (tree, place, path) of the highest ones."""
    for level in reversed(levels[1:]):
        paths = level.join(paths, ["tree", "place"]).select("tree", "ids", "nodes", "height", "path").mapInArrow(_extend_paths, _PATHS)
    return levels[0].join(paths, ["tree", "place"])


def merkle_manifest(documents: DataFrame, bits: int = BITS) -> DataFrame:
    """One row for each row of ``documents``: its leaf, the roots, and the proof that leads from one to the other.

    ``documents`` has doc_id, source, lang, n_chars and text.  Each language
    has a tree of its own, and their roots are the leaves of the last tree.
    Any column may be null.  Repeated rows are leaves of their own, next to
    each other.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    found = store_and_read_back(leaves(documents), work_dir(spark, "manifest_leaves"))
    levels = _build(place_leaves(found), bits)
    tops = levels[-1].select("tree", "leaf")
    order = (F.row_number().over(Window.orderBy("tree")) - 1).cast("long")
    roots = tops.select(
        F.lit("").alias("tree"), F.col("tree").alias("of"), order.alias("doc_id"), order.alias("place"),
        "leaf", F.lit(None).cast("binary").alias("altered"), F.count("*").over(Window.partitionBy()).alias("total"),
    )
    roots = store_and_read_back(roots, work_dir(spark, "manifest_roots"))
    last = _build(roots.drop("of"), bits)
    top = last[-1].first()
    start = last[-1].select("tree", "place", F.array().cast("array<string>").alias("path"))
    above = _with_paths(last, start).select("tree", "ids", "nodes", "height", "path").mapInArrow(_extend_paths, _PATHS).drop("tree")
    subroots = roots.select(F.col("of").alias("tree"), "place", F.lower(F.hex("leaf")).alias("subroot")).join(above, "place").withColumn("place", F.lit(0).cast("long"))
    subroots = store_and_read_back(subroots, work_dir(spark, "manifest_paths"))
    arrays = _with_paths(levels, subroots.drop("subroot")).join(subroots.select("tree", "subroot"), "tree")
    root = F.lit(top.leaf.hex() if top else None).cast("string")
    return arrays.select("ids", "nodes", "altered", "height", "path", "subroot", root.alias("root")).mapInArrow(_prove, _PROOFS)


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents, some of them checked against altered rows."""
    return merkle_manifest(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text"))
