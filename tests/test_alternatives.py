"""Healthier alternatives, against a comparison of all products in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import stdev

import numpy as np
import pandas as pd
import pytest

from nutrilake.operators import alternatives
from nutrilake.schemas import NUTRIENTS

PLACEHOLDERS = {"", "unknown", "undefined", "null"}


def compared(rows, k):
    spread = [stdev(r[n] for r in rows) for n in NUTRIENTS]
    groups = defaultdict(list)
    for r in rows:
        if r.nutriscore and r.id and any(r[n] for n in NUTRIENTS) and r.categories is not None and r.categories.strip(" ") not in PLACEHOLDERS:
            groups[r.categories].append((r, [r[n] / s if s else 0.0 for n, s in zip(NUTRIENTS, spread)]))
    for group in groups.values():
        for r, own in group:
            best = {}
            for c, other in group:
                if c.id != r.id and c.health_score > r.health_score:
                    key = (round(math.dist(own, other), 9), -c.health_score, c.product_name.encode())
                    best[c.id] = min(best.get(c.id, key), key)
            nearest = sorted((distance, id.encode(), score, name) for id, (distance, score, name) in best.items())[:k]
            for rank, (distance, id, score, name) in enumerate(nearest, 1):
                yield r.id, r.product_name, r.health_score, rank, id.decode(), name.decode(), -score, distance


@pytest.mark.parametrize("cell_bits, k", [(8, 3), (2, 2)])
def test_alternatives_equal_comparing_all_products(spark, tables_dir, monkeypatch, cell_bits, k):
    monkeypatch.setattr(alternatives, "CELL_BITS", cell_bits)
    processed = spark.read.parquet(f"{tables_dir}/processed_products.parquet")
    # One category for most products makes groups of many cells.
    if cell_bits == 2:
        processed = processed.selectExpr("* except (categories)", "if(crc32(id) % 4 = 0, categories, 'food') as categories")
    want = sorted(compared(processed.collect(), k))
    got = sorted((*r[:7], round(r.distance, 9)) for r in alternatives.healthier_alternatives(processed, k).collect())
    assert len(want) > 100 and [g[:7] for g in got] == [w[:7] for w in want]
    assert all(abs(g[7] - w[7]) < 1e-8 for g, w in zip(got, want))


def test_comparisons_grow_slower_than_the_pairs(monkeypatch):
    lengths, sizes = alternatives._lengths, []

    def counted(differences):
        out = lengths(differences)
        sizes.append(out.size)
        return out

    monkeypatch.setattr(alternatives, "_lengths", counted)
    per_product = {}
    for n in (2_000, 16_000):
        # Made-up products; some share an id, and every fifth value is unknown, that is 0.
        random = np.random.default_rng(n)
        values = random.lognormal(size=(n, len(NUTRIENTS))).round(2) * (random.random((n, len(NUTRIENTS))) > 0.2)
        rows = pd.DataFrame(values, columns=NUTRIENTS).assign(row=range(n), health_score=random.integers(0, 51, n) / 10, reach=np.inf)
        rows["id_row"] = rows["row"] - rows["row"] % 10 % 2
        sizes.clear()
        found = alternatives._nearest(rows, rows, 3)
        per_product[n] = sum(sizes) / n
        for i in random.integers(0, n, 50):
            healthier = rows[(rows["health_score"] > rows["health_score"][i]) & (rows["id_row"] != rows["id_row"][i])]
            distance = lengths(values[i, d] - healthier[c].to_numpy() for d, c in enumerate(NUTRIENTS))
            want = healthier.assign(distance=distance).sort_values(["distance", "row"]).drop_duplicates("id_row")[:3]
            assert found[found["row"] == i][["candidate", "distance"]].to_numpy().tolist() == want[["row", "distance"]].to_numpy().tolist()
    # Eight times the products make eight times as many pairs for each of them.
    assert per_product[16_000] < 4 * per_product[2_000] and per_product[16_000] < 16_000 / 3, per_product
