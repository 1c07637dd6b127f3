"""The update job, monthly trends and the stored cluster model."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import date, timezone

import pytest
from pyspark.ml import PipelineModel

from nutrilake.operators import trends as T
from nutrilake.operators.edits import apply_product_edits
from nutrilake.operators.enrich import enrich_products
from nutrilake.plans import jobs
from nutrilake.sources.dump import read_dump, read_edits
from tests import brute


def _inputs(spark, tables_dir):
    return read_dump(spark, f"{tables_dir}/food_dump.parquet"), read_edits(spark, f"{tables_dir}/product_edits.parquet")


def test_daily_balance_matches_replay(spark, tables_dir, tmp_path):
    dump, edits = _inputs(spark, tables_dir)
    present = set()
    for r in dump.collect():
        if r.line is not None and brute.reject_reason(r.line) is None:
            present.add(brute.raw_row(json.loads(r.line))["id"])
    present.discard("")
    days, size = defaultdict(Counter), {}
    for e in sorted({r.edit_id: r for r in edits.collect()}.values(), key=lambda r: (r.edited_at, r.edit_id)):
        if e.action == "delete":
            effect = "removed" if e.code in present else "no_effect"
            present.discard(e.code)
        elif e.payload is None or brute.reject_reason(e.payload, check_id=False):
            effect = "quarantined"
        else:
            effect = "replaced" if e.code in present else "added"
            present.add(e.code)
        day = e.edited_at.astimezone(timezone.utc).date()
        days[day][effect] += 1
        size[day] = len(present)

    for _ in range(2):
        out = jobs.update_products_job(spark, f"{tables_dir}/food_dump.parquet", f"{tables_dir}/product_edits.parquet", str(tmp_path))
        got = spark.read.parquet(out["daily_balance"]).collect()
        assert {r.day: r.product_count for r in got} == size
        for r in got:
            assert r.edit_count == sum(days[r.day].values())
            assert all(r[f"{k}_count"] == days[r.day][k] for k in ["added", "replaced", "removed", "quarantined", "no_effect"])
        assert spark.read.parquet(out["products"]).count() == len(present)
        assert spark.read.parquet(out["quarantined_edits"]).count() == sum(d["quarantined"] for d in days.values())


def test_trends_match_replay_up_to_each_month(spark, tables_dir):
    dump, edits = _inputs(spark, tables_dir)
    got = {r.month: r for r in T.nutrition_trends(dump, edits).collect()}
    assert len(got) >= 6
    for month, end in [(date(2026, 2, 1), "2026-03-01"), (max(got), "2100-01-01")]:
        then = apply_product_edits(dump, edits.filter(f"edited_at < '{end}'")).drop("version_at")
        want = enrich_products(then).selectExpr(
            "count(*) AS n", "avg(health_score) AS score", "avg(size(additives_list)) AS additives", "avg(salt_100g) AS salt",
            "100 * count_if(is_bio) / count(*) AS organic",
        ).first()
        r = got[month]
        assert r.product_count == want.n
        assert [r.avg_health_score, r.avg_additives_count, r.avg_salt] == pytest.approx([want.score, want.additives, want.salt])
        assert r.organic_percentage == pytest.approx(want.organic, abs=0.00501)


def test_trends_list_months_without_edits(spark):
    dump = spark.createDataFrame([], "line_no bigint, line string")
    rows = [(1, "x", "create", "2026-01-05", '{"product_name":"tea"}'), (2, "x", "delete", "2026-04-01", None)]
    edits = spark.createDataFrame(rows, "edit_id bigint, code string, action string, at string, payload string").selectExpr(
        "*", "CAST(at AS timestamp) AS edited_at", "'web' AS source", "CAST(NULL AS string) AS editor"
    )
    got = sorted((r.month.month, r.product_count, r.avg_salt) for r in T.nutrition_trends(dump, edits).collect())
    assert got == [(1, 1, 0.0), (2, 1, 0.0), (3, 1, 0.0), (4, 0, None)]
    assert T.nutrition_trends(dump, edits.limit(0)).count() == 0


def test_causes_match_catalogues_at_both_ends_of_a_month(spark, tables_dir):
    dump, edits = _inputs(spark, tables_dir)
    got = {(r.month, r.measure): r for r in T.nutrition_trend_causes(dump, edits).collect()}
    trends = {r.month: r for r in T.nutrition_trends(dump, edits).collect()}
    assert len(got) == 10 * len(trends)
    assert all(r.end_mean == pytest.approx(trends[m].avg_salt) for (m, name), r in got.items() if name == "salt_100g")
    month = date(2026, 2, 1)

    def catalogue(until):
        then = apply_product_edits(dump, edits.filter(f"edited_at < '{until}'")).drop("version_at")
        return {r.id: r for r in enrich_products(then).selectExpr("*", "double(size(additives_list)) AS additives_count").collect()}

    start, end = catalogue("2026-02-01"), catalogue("2026-03-01")
    kept = start.keys() & end.keys()
    mean = lambda rows, ids, name: sum(rows[i][name] for i in ids) / len(ids)
    for name in T.MEASURES:
        r = got[month, name]
        assert (r.kept_count, r.added_count, r.removed_count) == (len(kept), len(end) - len(kept), len(start) - len(kept))
        assert r.changed_count == sum(start[i][name] != end[i][name] for i in kept)
        assert [r.start_mean, r.end_mean] == pytest.approx([mean(start, start, name), mean(end, end, name)])
        assert [r.reformulation_effect, r.added_effect, r.removed_effect] == pytest.approx(
            [mean(end, kept, name) - mean(start, kept, name), r.end_mean - mean(end, kept, name), mean(start, kept, name) - r.start_mean], abs=1e-5
        )


def test_causes_of_months_without_common_products(spark):
    # Made up: one product that comes in January, changes in March and goes in April.
    rows = [
        (1, "x", "create", "2026-01-05", '{"product_name":"tea","nutriments":{"salt_100g":1}}'),
        (2, "x", "update", "2026-03-05", '{"product_name":"tea","nutriments":{"salt_100g":3}}'),
        (3, "x", "delete", "2026-04-01", None),
    ]
    edits = spark.createDataFrame(rows, "edit_id bigint, code string, action string, at string, payload string").selectExpr(
        "*", "CAST(at AS timestamp) AS edited_at", "'web' AS source", "CAST(NULL AS string) AS editor"
    )
    causes = T.nutrition_trend_causes(spark.createDataFrame([], "line_no bigint, line string"), edits)
    got = [tuple(r)[2:] for r in causes.filter("measure = 'salt_100g'").orderBy("month").collect()]
    assert got == [
        (0, 1, 0, 0, None, 1.0, None, None, None),
        (1, 0, 0, 0, 1.0, 1.0, 0.0, 0.0, 0.0),
        (1, 0, 0, 1, 1.0, 3.0, 2.0, 0.0, 0.0),
        (0, 0, 1, 0, 3.0, None, None, None, None),
    ]
    assert T.nutrition_trend_causes(spark.createDataFrame([], "line_no bigint, line string"), edits.limit(0)).count() == 0


def test_stored_model_has_the_numbers_of_the_centroid_table(spark, tables_dir, tmp_path):
    out = jobs.score_products_job(spark, f"{tables_dir}/processed_products.parquet", f"{tables_dir}/food_dump.parquet", str(tmp_path))
    wide = spark.read.parquet(out["centroids"]).groupBy("centroid_id").pivot("feature").max("numerical_value")
    placed = PipelineModel.load(out["model"]).transform(wide.withColumnRenamed("centroid_id", "own")).collect()
    assert len(placed) == 5 and all(r.centroid_id == r.own and r.distance == 0 for r in placed)
    compared = spark.read.parquet(out["comparison"]).collect()
    assert sum(r.trained_count for r in compared) == spark.read.parquet(f"{tables_dir}/processed_products.parquet").count()
    assert sum(r.new_count for r in compared) == spark.read.parquet(out["assignments"]).count()
