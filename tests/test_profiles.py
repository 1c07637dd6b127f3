"""Profiles and grade prediction against numpy and plain counting."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from nutrilake.operators import profiles as P
from nutrilake.operators.enrich import raw_ingredients
from nutrilake.operators.grade_model import predict_missing_grades
from nutrilake.schemas import NUTRIENTS


@pytest.fixture(scope="module")
def processed(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/processed_products.parquet")


def _check_statistics(df):
    pdf = df.toPandas()
    for r in P.describe_numbers(df).collect():
        v = np.array([x for x in pdf[r.column_name] if x is not None and not np.isnan(x)], dtype=float)
        assert r["count"] == len(v)
        want = [v.mean(), v.min(), *np.quantile(v, [0.25, 0.5, 0.75]), v.max()] if len(v) else [None] * 6
        got = [r["mean"], r["min"], r["p25"], r["p50"], r["p75"], r["max"]]
        assert got == (pytest.approx(want, rel=1e-9, abs=1e-12) if len(v) else want)
        assert r["stddev"] == (pytest.approx(v.std(ddof=1), rel=1e-9, abs=1e-12) if len(v) > 1 else None)


def test_statistics_match_numpy(spark, processed):
    _check_statistics(processed.select("ecoscore_score", "health_score", *NUTRIENTS))


def test_statistics_of_odd_columns(spark):
    rows = [(float(i) - 3.5, 1e-300 * i, None, 7.0 if i == 2 else None, float("nan") if i % 2 else -1e9 * i) for i in range(9)]
    _check_statistics(spark.createDataFrame(rows, "a double, b double, c double, d double, e double"))
    empty = P.describe_numbers(spark.createDataFrame([], "a double")).collect()
    assert [tuple(r) for r in empty] == [("a", 0, None, None, None, None, None, None, None)]


def test_implausible_nutrients(spark):
    text = '{"energy_100g": 3700.5, "fat_100g": 100, "saturated-fat_100g": 100.5, "sugars_100g": 3, "salt_100g": -1}'
    raw = spark.createDataFrame([("x", text), ("y", None)], "id string, nutriments string")
    assert sorted(map(tuple, P.implausible_nutrients(raw).collect())) == [
        ("x", "energy_100g", "over_limit", 3700.5),
        ("x", "salt_100g", "negative", -1.0),
        ("x", "saturated_fat_100g", "over_limit", 100.5),
        ("x", "saturated_fat_100g", "over_whole", 100.5),
    ]


def test_ingredient_text_keeps_words_inside_quotes(spark):
    text = """[{'id': 'a', 'text': "Salt, None, True, l'eau", 'vegan': None}, {'id': 'b', 'text': 'caf\\xe9 \\'x\\'', 'vegan': 'no'}]"""
    rows = raw_ingredients(spark.createDataFrame([("1", text)], "id string, ingredients string")).collect()
    assert [(r.ingredient_id, r.text, r.vegan) for r in rows] == [("a", "Salt, None, True, l'eau", None), ("b", "café 'x'", "no")]


def test_ingredient_counts_each_product_once(spark):
    rows = [
        ('[{"id":"a"},{"id":"b"},{"id":"a"}]', 4.0, True),
        ('[{"id":""},{"id":null},{"id":"a"}]', 1.0, False),
        (None, 2.0, False),
    ]
    df = spark.createDataFrame(rows, "ingredients string, health_score double, is_ultra_processed boolean")
    assert sorted(map(tuple, P.ingredient_profile(df).collect())) == [("a", 2, 66.67, 2.0, 2.5, 50.0), ("b", 1, 33.33, 2.0, 4.0, 100.0)]


def test_mixtures_match_counting(spark, processed):
    counts, total = Counter(), 0
    for r in processed.select("additives_list").collect():
        total += 1
        codes = sorted({t.split(":")[1] for t in r.additives_list if t and ":" in t})
        counts.update(c for n in range(2, min(len(codes), 5) + 1) for c in combinations(codes, n))
    want = {c: n for c, n in counts.items() if n >= 10 and 100 * n >= total}
    got = {tuple(r.additives): r.product_count for r in P.additive_mixtures(processed).collect()}
    assert want and got == want
    assert P.additive_mixtures(processed.limit(0)).count() == 0
