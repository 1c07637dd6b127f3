"""Streamed results equal those computed from the whole feed, whatever the deliveries."""

from __future__ import annotations

import os
import tempfile

import pytest

from nutrilake.operators import edits as X
from nutrilake.operators import reports as R
from nutrilake.operators.enrich import enrich_products
from nutrilake.plans import catalog, streams
from nutrilake.sources.dump import read_dump, read_edits
from nutrilake.streaming import edits as S


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_hourly_counts_equal_batch(spark, tables_dir):
    feed = read_edits(spark, f"{tables_dir}/product_edits.parquet")
    assert _rows(streams.edit_counts_hourly(spark, tables_dir)) == _rows(X.edit_counts_hourly(feed))


def test_lateness_does_not_depend_on_batches(spark):
    # Made-up deliveries: (edit, edited, received) in minutes; edits 2 to 4 arrive at the same time.
    edits = [(1, 0, 0), (2, 200, 210), (3, 100, 210), (4, 100, 210), (5, 100, 211), (6, 140, 212), (7, 139, 212), (7, 139, 212), (8, 500, 510)]
    rows = [(i, "c", "update", None, "web", (e + 6000) * 60, (r + 6000) * 60, None) for i, e, r in edits]
    feed = spark.createDataFrame(rows, "edit_id long, code string, action string, editor string, source string, e long, r long, payload string")
    feed = feed.selectExpr("edit_id", "code", "action", "editor", "source", "timestamp_seconds(e) edited_at", "timestamp_seconds(r) received_at", "payload")
    want = _rows(X.edit_counts_hourly(feed))
    assert sum(r.edit_count for r in X.edit_counts_hourly(feed).collect()) == 6
    for cuts in ([4], [1, 4, 5, 6, 7]):
        base = tempfile.mkdtemp(prefix="hourly-test-")
        for low, high in zip([0, *cuts], [*cuts, 99]):
            feed.filter(f"edit_id > {low} and edit_id <= {high}").coalesce(1).write.mode("append").parquet(f"{base}/feed")
            S.run_hourly_counts(spark, f"{base}/feed", f"{base}/out", f"{base}/checkpoint")
        assert _rows(S.hourly_counts(spark, f"{base}/out")) == want, cuts
        final = spark.read.parquet(f"{base}/out/final").drop("batch")
        assert final.count() == final.select("window_start", "action").distinct().count() == len(want) - 1


def test_grades_equal_batch(spark, tables_dir):
    feed = read_edits(spark, f"{tables_dir}/product_edits.parquet")
    current = X.apply_product_edits(read_dump(spark, f"{tables_dir}/food_dump.parquet"), feed)
    want = R.grade_distribution(enrich_products(current.drop("version_at")))
    assert _rows(streams.current_grade_distribution(spark, tables_dir)) == _rows(want)


def test_grades_after_a_batch_cut_short(spark, data_root, monkeypatch):
    dump, feed = read_dump(spark, f"{data_root}/sf0.001/food_dump.parquet"), read_edits(spark, f"{data_root}/sf0.001/product_edits.parquet")
    base, count = tempfile.mkdtemp(prefix="grades-test-"), S._grade_counts
    run = lambda: S.run_grade_counts(spark, dump, f"{base}/feed", f"{base}/out", f"{base}/checkpoint")

    def cut_short(states):
        raise RuntimeError("stopped for the test")

    for part in range(3):
        feed.filter(f"edit_id % 3 = {part}").write.mode("append").parquet(f"{base}/feed")
        if part:
            monkeypatch.setattr(S, "_grade_counts", cut_short)
            with pytest.raises(Exception, match="stopped for the test"):
                run()
            monkeypatch.setattr(S, "_grade_counts", count)
        run()
    want = R.grade_distribution(enrich_products(X.apply_product_edits(dump, feed).drop("version_at")))
    assert _rows(S.current_grades(spark, f"{base}/out")) == _rows(want)
    # The checkpoint holds the progress only, not a state to look up for each barcode.
    assert os.path.isdir(f"{base}/checkpoint/offsets") and not os.path.exists(f"{base}/checkpoint/state")


@pytest.mark.parametrize("name", ["stream_product_edits", "stream_enrich_products"])
def test_merged_tables_equal_batch(spark, data_root, name):
    tables = f"{data_root}/sf0.001"
    want = catalog.apply_product_edits(spark, tables)
    if name == "stream_enrich_products":
        want = enrich_products(want.drop("version_at"))
    assert _rows(getattr(streams, name)(spark, tables)) == _rows(want)
