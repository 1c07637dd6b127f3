"""Healthier products of the same category that are nutritionally close."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutrilake.operators.reports import in_known_category
from nutrilake.schemas import NUTRIENTS
from nutrilake.session import work_dir
from nutrilake.sources.tables import store_and_read_back

# A cell, the part of the table that one task searches at a time, holds at most 2**CELL_BITS products.
CELL_BITS = 15
# Products of 2**ASKING_BITS neighbouring cells search another cell together.
ASKING_BITS = 4
# Products in a box, the smallest group that a search takes or leaves as a whole.
BOX = 32
# Boxes that a search looks into first; each further step takes twice as many.
FIRST_BOXES = 8

FOUND = "row long, candidate long, candidate_id long, distance double"


def _distance(difference: Callable[[str], Column]) -> Column:
    total = F.lit(0.0)
    for n in NUTRIENTS:
        total = total + difference(n) * difference(n)
    return F.sqrt(total)


def _lengths(differences: Iterator[np.ndarray]) -> np.ndarray:
    """``_distance`` on arrays: the same steps in the same order, so that equal distances stay equal."""
    total = 0.0
    for d in differences:
        total = total + d * d
    return np.sqrt(total)


def _boxes(points: np.ndarray) -> list[np.ndarray]:
    """Cut points (one column each) into groups of at most ``BOX`` neighbours, halving the widest nutrient each time."""
    boxes, rest = [], [np.arange(points.shape[1])]
    while rest:
        part = rest.pop()
        if len(part) <= BOX:
            boxes.append(part)
            continue
        # Without the outermost values, which say little about where most products lie.
        ranked = np.sort(points[:, part], axis=1)
        cut = len(part) // 20
        widest = np.argmax(ranked[:, -1 - cut] - ranked[:, cut])
        halves = np.argpartition(points[widest, part], len(part) // 2)
        rest += [part[halves[: len(part) // 2]], part[halves[len(part) // 2 :]]]
    return boxes


def _nearest(seekers: pd.DataFrame, offered: pd.DataFrame, k: int) -> pd.DataFrame:
    """For each of ``seekers``: its ``k`` nearest healthier products among ``offered`` that are not beyond its ``reach``."""
    seekers = seekers[seekers["health_score"] < offered["health_score"].max()]
    if seekers.empty:
        return pd.DataFrame({"row": [], "candidate": [], "candidate_id": [], "distance": []})
    points, asked = (np.ascontiguousarray(rows[NUTRIENTS].to_numpy().T) for rows in (offered, seekers))
    row, own_id, own_score, own_reach = (seekers[c].to_numpy() for c in ("row", "id_row", "health_score", "reach"))
    # So many candidates hold k different ids for certain.
    enough = (k - 1) * int(offered["id_row"].value_counts().max()) + 1
    boxes = _boxes(points)
    # Short boxes are filled up with their first product, which is left out again by its score.
    members = np.stack([np.pad(b, (0, BOX - len(b)), constant_values=b[0]) for b in boxes])
    filled = np.arange(BOX) >= np.array([len(b) for b in boxes])[:, None]
    points, candidate, candidate_id = points[:, members], offered["row"].to_numpy()[members], offered["id_row"].to_numpy()[members]
    score = np.where(filled, -np.inf, offered["health_score"].to_numpy()[members])
    low, high, most = points.min(axis=2), points.max(axis=2), score.max(axis=1)
    found = []
    for group in _boxes(asked):
        at, id_row, least, reach = asked[:, group], own_id[group], own_score[group], own_reach[group]
        gap = _lengths(np.maximum(0.0, np.maximum(lo - a.max(), a.min() - hi)) for lo, hi, a in zip(low, high, at))
        order = np.flatnonzero(most > least.min())
        order = order[np.argsort(gap[order], kind="stable")]
        best = np.empty(0, int), np.empty(0), np.empty(0, int), np.empty(0, int)
        start, step = 0, FIRST_BOXES
        while start < len(order) and gap[order[start]] <= reach.max():
            near = order[start : start + step]
            start, step = start + step, 2 * step
            outside = _lengths(np.maximum(0.0, np.maximum(lo[near] - a[:, None], a[:, None] - hi[near])) for lo, hi, a in zip(low, high, at))
            i, box = np.nonzero((outside <= reach[:, None]) & (most[near] > least[:, None]))
            box = near[box]
            distance = _lengths(a[i, None] - p[box] for a, p in zip(at, points))
            pair, place = np.nonzero((distance <= reach[i, None]) & (score[box] > least[i, None]) & (candidate_id[box] != id_row[i, None]))
            more = i[pair], distance[pair, place], candidate[box[pair], place], candidate_id[box[pair], place]
            i, distance, *ids = (np.concatenate(x) for x in zip(best, more))
            by_distance = np.lexsort((distance, i))
            i, distance, *ids = (x[by_distance] for x in (i, distance, *ids))
            last = np.arange(len(i)) - np.searchsorted(i, i) == enough - 1
            reach[i[last]] = distance[last]
            kept = distance <= reach[i]
            best = tuple(x[kept] for x in (i, distance, *ids))
        i, distance, *ids = best
        found.append((row[group[i]], *ids, distance))
    nearest = pd.DataFrame(dict(zip(["row", "candidate", "candidate_id", "distance"], (np.concatenate(x) for x in zip(*found)))))
    nearest = nearest.sort_values(["row", "distance", "candidate"]).drop_duplicates(["row", "candidate_id"])
    return nearest[nearest.groupby("row").cumcount() < k]


def _in_order(products: DataFrame) -> DataFrame:
    """Add ``row``, which ascends by id, then from the healthiest, then by name, and ``id_row``, the first ``row`` of the id."""
    ordered = products.repartitionByRange("id").sortWithinPartitions("id", F.desc("health_score"), "product_name")
    return ordered.withColumn("row", F.monotonically_increasing_id()).withColumn("id_row", F.min("row").over(Window.partitionBy("id")))


def _in_cells(products: DataFrame) -> DataFrame:
    """Add ``cell``: products of a category that lie on the same side of its medians, then of its quartiles, share cells."""
    quarters = products.groupBy("categories").agg(*[F.percentile_approx(n, [0.5, 0.25, 0.75], 200).alias(f"{n}_cuts") for n in NUTRIENTS])
    above = lambda place: [F.when(F.col(n) > F.col(f"{n}_cuts")[place], "1").otherwise("0") for n in NUTRIENTS]
    placed = products.join(quarters, "categories").withColumn("_side", F.concat(*above(0), *above(1), *above(2)))
    order = ["categories", "_side", "row"]
    ranged = placed.select(*products.columns, "_side").repartitionByRange(*order).sortWithinPartitions(*order).drop("_side")
    return ranged.withColumn("cell", F.shiftright(F.monotonically_increasing_id(), CELL_BITS))


def healthier_alternatives(processed: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest healthier products of the same category for each graded product.

    Products need a grade, an id, a known category and a nutrient other than 0.
    The distance is Euclidean over the nutrients in standard deviations of the
    whole table.  Repeated rows give repeated results; products without a
    healthier one in their category give none.

    The table is cut into cells of one or more categories, and large categories
    into cells of similar nutrients.  Each product first searches its own cell;
    the distance of its k-th candidate there rules out the cells that lie
    farther away.  A search holds one cell and at most 2**ASKING_BITS cells that ask.
    """
    spark = processed.sparkSession
    spread = processed.agg(*[F.stddev_samp(n).alias(n) for n in NUTRIENTS]).first()
    scaled = [(F.col(n) / F.lit(spread[n]) if spread[n] else F.lit(0.0)).alias(n) for n in NUTRIENTS]
    usable = in_known_category(processed).filter("nutriscore is not null and id != ''").filter(" or ".join(f"{n} != 0" for n in NUTRIENTS))
    identity = ["categories", "id", "product_name", "health_score"]
    products = usable.select(*identity, *scaled).dropna(subset=["health_score", *NUTRIENTS])
    products = products.groupBy(*identity, *NUTRIENTS).agg(F.count("*").cast("int").alias("times"))
    folder = work_dir(spark, "alternatives")
    # Stored, so that a product keeps its number and cell however often it is read.
    products = store_and_read_back(_in_cells(_in_order(products)), f"{folder}/products")
    points = products.select("categories", "cell", "row", "id_row", "health_score", *NUTRIENTS)

    def search_cell(cell: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_nearest(rows, rows, k) for _, rows in cell.assign(reach=np.inf).groupby("categories")])

    near = store_and_read_back(points.groupBy("cell").applyInPandas(search_cell, FOUND), f"{folder}/near")

    # Only categories of several cells are searched further, so few cells are left.
    cells = points.groupBy("categories", F.col("cell").alias("target")).agg(
        F.max("health_score").alias("most"), *[F.min(n).alias(f"{n}_low") for n in NUTRIENTS], *[F.max(n).alias(f"{n}_high") for n in NUTRIENTS]
    )
    several = cells.groupBy("categories").agg(F.count("*").alias("n")).filter("n > 1").select("categories")
    cells = store_and_read_back(cells.join(several, "categories"), f"{folder}/cells")
    reach = near.groupBy("row").agg(F.when(F.count("*") == k, F.max("distance")).alias("reach"))
    seekers = points.join(F.broadcast(cells.select("categories").distinct()), "categories").join(reach, "row", "left").fillna(float("inf"), "reach")
    outside = _distance(lambda n: F.greatest(F.lit(0.0), F.col(f"{n}_low") - F.col(n), F.col(n) - F.col(f"{n}_high")))
    further = seekers.join(F.broadcast(cells), "categories").filter((F.col("target") != F.col("cell")) & (F.col("most") > F.col("health_score")) & (outside <= F.col("reach")))
    further = further.select(*points.columns, "reach", "target", F.shiftright("cell", ASKING_BITS).alias("group"))
    further = store_and_read_back(further, f"{folder}/further")
    pairs = further.select("categories", F.col("group").alias("asking"), "target").distinct()
    offered = points.withColumnRenamed("cell", "target").join(pairs, ["categories", "target"])
    beyond = further.groupBy("categories", "group", "target").cogroup(offered.groupBy("categories", "asking", "target")).applyInPandas(lambda seekers, offered: _nearest(seekers, offered, k), FOUND)

    best = near.unionByName(beyond).groupBy("row", "candidate_id").agg(F.min(F.struct("distance", "candidate")).alias("best"))
    ranked = best.select("row", "best.*", F.row_number().over(Window.partitionBy("row").orderBy("best")).alias("rank")).filter(F.col("rank") <= k)
    named = products.select(F.col("row").alias("candidate"), F.col("id").alias("alternative_id"), F.col("product_name").alias("alternative_name"), F.col("health_score").alias("alternative_health_score"))
    listed = products.select("row", "id", "product_name", "health_score", "times").join(ranked, "row").join(named, "candidate")
    return listed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select(
        "id", "product_name", "health_score", "rank", "alternative_id", "alternative_name", "alternative_health_score", "distance"
    )
