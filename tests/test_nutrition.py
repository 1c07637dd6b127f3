"""The dashboard cube and repaired nutrients, against plain Python on made-up and stored rows."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from itertools import product
from statistics import median

from nutrilake.operators import nutrition as N
from nutrilake.operators.enrich import product_nutrients
from nutrilake.schemas import NUTRIENTS


def test_cube_equals_counting_every_combination(spark, tables_dir):
    processed = spark.read.parquet(f"{tables_dir}/processed_products.parquet")
    groups = defaultdict(list)
    for r in processed.collect():
        countries = {re.sub("^[a-z]{2}:", "", c.strip(" ").lower()).strip(" ") for c in (r.countries or "").split(",")}
        dimensions = [{x for x in values if x} | {None} for values in (countries, r.categories_hierarchy or [], [r.nutriscore])]
        for key in product(*dimensions):
            groups[key].append(r)
    got = {(r.country, r.category, r.nutriscore): r for r in N.nutrition_cube(processed).collect()}
    assert got.keys() == groups.keys() and got[None, None, None].product_count == processed.count()
    for key, rows in groups.items():
        n, ultra = len(rows), sum(r.is_ultra_processed for r in rows)
        assert got[key].product_count == n
        assert abs(got[key].avg_health_score - sum(r.health_score for r in rows) / n) < 1e-9
        assert got[key].ultra_processed_percentage == (20000 * ultra + n) // (2 * n) / 100


def test_repair_takes_the_last_category_with_enough_values(spark):
    def row(id, fat, *categories):
        return (id, list(categories), json.dumps({} if fat is None else {"fat_100g": fat}))

    rows = [row(f"a{i}", i, "food", "nuts") for i in range(4)] + [row(f"b{i}", 50 + i, "food", "oil", "oil") for i in range(2)]
    rows += [row("gap", None, "food", "nuts", "oil"), row("negative", -1, "food"), row("high", 101, "other"), row("none", None), ("null", None, None)]
    raw = spark.createDataFrame(rows + rows[-5:-4], "id string, categories_hierarchy array<string>, nutriments string")
    got = defaultdict(list)
    for r in N.repair_nutrients(raw, min_values=3).collect():
        got[r.id].append((r.fat_100g, "fat_100g" in r.replaced, r.salt_100g))
    assert got["a3"] == [(3.0, False, None)] and got["gap"] == [(1.5, True, None)] * 2
    assert [got[i] for i in ("negative", "high", "none", "null")] == [[(2.5, True, None)]] * 4


def test_sound_values_stay(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/raw_products.parquet")
    repaired = N.repair_nutrients(raw).collect()
    known = sorted((r.id, n, r[n]) for r in product_nutrients(raw).collect() for n in NUTRIENTS if r[n] is not None and 0 <= r[n] <= N.NUTRIENT_LIMITS[n])
    assert sorted((r.id, n, r[n]) for r in repaired for n in NUTRIENTS if n not in r.replaced) == known
    assert len(repaired) == raw.count() and median(r.fat_100g for r in repaired) >= 0
