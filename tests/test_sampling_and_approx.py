"""Stratified sampling is exact and repeatable; approximate aggregates meet their bounds."""

from __future__ import annotations

from nutrilake.operators import approx as A
from nutrilake.operators import reports as R
from nutrilake.operators.sampling import sample_by_stratum


def test_sample_sizes_and_repeatability(spark, tables_dir):
    processed = spark.read.parquet(f"{tables_dir}/processed_products.parquet")
    sizes = {r[0]: r[1] for r in processed.groupBy("nutriscore").count().collect()}
    sample = sample_by_stratum(processed, "nutriscore", k=7, seed=3)
    got = {r[0]: r[1] for r in sample.groupBy("nutriscore").count().collect()}
    assert got == {g: min(7, n) for g, n in sizes.items()}
    again = sample_by_stratum(processed, "nutriscore", k=7, seed=3)
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, again.collect()))
    assert sample.columns == processed.columns


def test_approx_additives_within_bound(spark, tables_dir):
    processed = spark.read.parquet(f"{tables_dir}/processed_products.parquet")
    exact = {r.additive: r.product_count for r in R.additive_frequency(processed).collect()}
    total = sum(exact.values())
    got = {r.additive: r.product_count for r in A.approx_additive_frequency(processed).collect()}
    for a, n in exact.items():
        if n >= 0.001 * total:
            assert abs(got[a] - n) <= 0.001 * total


def test_approx_distinct_exact_for_small_groups(spark, tables_dir):
    processed = spark.read.parquet(f"{tables_dir}/processed_products.parquet")
    rows = processed.filter("categories IS NOT NULL AND id <> ''")
    pairs = rows.selectExpr("categories", "id").distinct()
    exact = {r[0]: r[1] for r in pairs.groupBy("categories").count().collect()}
    got = {r.categories: r.distinct_products for r in A.approx_distinct_products_by_category(processed).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        if n < 100:
            assert got[c] == n
        else:
            assert abs(got[c] - n) <= 0.1 * n
