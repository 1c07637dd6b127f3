"""Reports against their DuckDB SQL on the stored processed tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from nutrilake.operators import reports as R

CASES = {
    "grade_distribution": (R.grade_distribution, R.GRADE_DISTRIBUTION_SQL),
    "ultra_processed_by_category": (R.ultra_processed_by_category, R.ULTRA_PROCESSED_BY_CATEGORY_SQL),
    "additive_frequency": (R.additive_frequency, R.ADDITIVE_FREQUENCY_SQL),
    "brand_grade_profile": (R.brand_grade_profile, R.BRAND_GRADE_PROFILE_SQL),
    "additive_by_grade": (R.additive_by_grade, R.ADDITIVE_BY_GRADE_SQL),
}


def _norm(rows):
    def v(x):
        if isinstance(x, float):
            return "nan" if math.isnan(x) else round(x, 9)
        if isinstance(x, list):
            return tuple(x)
        return x

    return sorted((tuple(v(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, tables_dir, name):
    build, sql = CASES[name]
    processed = spark.read.parquet(f"{tables_dir}/processed_products.parquet")
    con = duckdb.connect()
    con.execute(
        f"CREATE VIEW processed_products AS SELECT * FROM '{tables_dir}/processed_products.parquet'"
    )
    assert _norm(build(processed).collect()) == _norm(con.execute(sql).fetchall())


def test_percentages_round_half_up(spark):
    # 1 of 8 is 12.5%; 1 of 3 is 33.33%; 1 of 200000 is 0.0005% -> 0.0.
    rows = [("a", False)] + [("b", False)] * 7
    df = spark.createDataFrame(rows, "nutriscore string, is_ultra_processed boolean")
    got = {r.nutriscore: r.percentage for r in R.grade_distribution(df).collect()}
    assert got == {"a": 12.5, "b": 87.5}


def test_additive_codes(spark):
    df = spark.createDataFrame([(["en:e330", "fr:e330", "e300"],)], "additives_list array<string>")
    got = {r.additive: (r.product_count, r.percentage) for r in R.additive_frequency(df).collect()}
    assert got == {"e330": (2, 200.0), None: (1, 100.0)}


def test_category_placeholders(spark):
    cats = [" unknown ", "Unknown", "", None, "Snacks"]
    df = spark.createDataFrame(
        [(c, True, 1.0) + (0.0,) * 8 for c in cats],
        "categories string, is_ultra_processed boolean, health_score double, "
        + ", ".join(f"{n} double" for n in R.NUTRIENT_AVERAGES),
    )
    kept = {r.categories for r in R.ultra_processed_by_category(df).collect()}
    assert kept == {"Unknown", "Snacks"}
    kept = {r.categories for r in R.category_nutrition(df).collect()}
    assert kept == {" unknown ", "Unknown", "", "Snacks"}
