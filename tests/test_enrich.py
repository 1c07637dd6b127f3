"""Enrichment rules on made-up rows and against plain Python on the raw table."""

from __future__ import annotations

import duckdb
import pytest

from nutrilake.operators import enrich as E
from nutrilake.schemas import RAW_SCHEMA
from tests import brute


def _raw(spark, rows):
    full = []
    for r in rows:
        base = {f.name: None for f in RAW_SCHEMA.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(full, RAW_SCHEMA)


@pytest.mark.parametrize(
    "grade,n,score,legacy,ultra",
    [
        ("a", 0, 5.0, 0.0, False),
        ("a", None, 5.0, 0.0, False),
        ("a", 1, 4.9, 4.9, False),
        ("b", 3, 3.7, 3.7, False),
        ("b", 4, 3.6, 3.6, True),
        ("a", 20, 3.0, 3.0, True),
        ("a", 21, 3.0, 0.0, True),
        ("d", 0, 2.0, 0.0, True),
        ("e", 15, 0.0, 0.0, True),
        (None, 2, 0.0, 0.0, False),
    ],
)
def test_score_table(spark, grade, n, score, legacy, ultra):
    tags = None if n is None else [f"en:e{100 + i}" for i in range(n)]
    raw = _raw(spark, [{"id": "1", "product_name": "x", "nutriscore_grade": grade, "additives_tags": tags}])
    row = E.health_score_legacy(raw).first()
    assert (row.health_score, row.legacy_health_score) == (score, legacy)
    assert E.product_health_scores(raw).first().is_ultra_processed is ultra


@pytest.mark.parametrize(
    "name,clean,bio",
    [
        ("Pâte d'œuf 100%", "Pâte duf 100", False),
        ("Œuf (bio)", "Œuf bio", True),
        ("Lait Bio", "Lait Bio", False),
        ("probiotic drink", "probiotic drink", True),
        ("b*io", "bio", True),
        ("緑茶", "", False),
    ],
)
def test_names(spark, name, clean, bio):
    raw = _raw(spark, [{"id": "1", "product_name": name, "_keywords": []}])
    row = E.clean_product_names(raw).first()
    assert (row.product_name_clean, row.is_bio) == (clean, bio)
    again = _raw(spark, [{"id": "1", "product_name": clean, "_keywords": []}])
    assert E.clean_product_names(again).first().product_name_clean == clean


def test_grades_resolve(spark):
    raw = _raw(
        spark,
        [
            {"id": "1", "product_name": "", "nutriscore_grade": "a", "nutrition_grade_fr": "c"},
            {"id": "2", "product_name": "", "nutriscore_grade": "A", "nutrition_grade_fr": "c"},
            {"id": "3", "product_name": "", "nutriscore_grade": "unknown", "nutrition_grade_fr": ""},
            {"id": "4", "product_name": None, "nutriscore_grade": "a"},
        ],
    )
    rows = {r.id: r.nutriscore for r in E.enrich_products(raw).collect()}
    assert rows == {"1": "a", "2": "c", "3": None}


def test_nutrients_of_literal_text(spark):
    # Made-up nutrient texts in JSON and Python-literal form.
    raw = _raw(
        spark,
        [
            {"id": "1", "nutriments": '{"fat_100g": 3.5, "saturated-fat_100g": "1.2"}'},
            {"id": "2", "nutriments": "{'fat_100g': 3, 'sugars_100g': None, 'salt_100g': nan, 'fiber_100g': True}"},
            {"id": "3", "nutriments": "{'fat_100g': ' 3.5 ', 'proteins_100g': 'traces'}"},
            {"id": "4", "nutriments": "not an object"},
        ],
    )
    rows = {r.id: r for r in E.product_nutrients(raw).collect()}
    assert rows["1"].fat_100g == 3.5 and rows["1"].saturated_fat_100g == 1.2
    assert rows["2"].fat_100g == 3.0 and rows["2"].sugars_100g is None
    assert rows["2"].salt_100g is None and rows["2"].fiber_100g is None
    assert rows["3"].fat_100g == 3.5 and rows["3"].proteins_100g is None
    assert rows["4"].energy_100g is None


def test_nutrients_match_plain_python(spark, tables_dir):
    texts = duckdb.sql(f"SELECT id, nutriments FROM '{tables_dir}/raw_products.parquet'").fetchall()
    raw = spark.read.parquet(f"{tables_dir}/raw_products.parquet")
    got = sorted((tuple(r) for r in E.product_nutrients(raw).collect()), key=repr)
    want = sorted(
        ((i,) + tuple(brute.nutrients(t)[c] for c in brute.NUTRIENT_KEYS) for i, t in texts),
        key=repr,
    )
    assert got == want


def test_enrich_never_null_derived(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/raw_products.parquet")
    out = E.enrich_products(raw)
    assert out.count() == raw.filter("product_name IS NOT NULL").count()
    for c in ["product_name_clean", "additives_list", "health_score", "is_ultra_processed", "is_bio", "energy_100g"]:
        assert out.filter(out[c].isNull()).count() == 0
    assert out.filter("health_score < 0 OR health_score > 5").count() == 0
