"""Jobs and their command line on made-up exports: exit codes, refusals, save modes and repeated runs."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel

from nutrilake.plans import cli, jobs
from nutrilake.sources.tables import materialize, read_stored, write_stored

LINES = ['{"id": "1", "product_name": "A", "nutriscore_grade": "a"}', '{"id": "2", "product_name": null}', '{"id": null}', "not json"]


def export(spark, folder, lines):
    path = f"{folder}/dump"
    spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string").write.parquet(path)
    return path


def rows(df):
    return sorted(map(repr, df.collect()))


def test_ingest_command_reports_counts(spark, tmp_path, capsys):
    dump = export(spark, tmp_path, LINES)
    arguments = ["ingest", "--dump", dump, "--raw", f"{tmp_path}/raw", "--rejects", f"{tmp_path}/rejects"]
    for _ in range(2):  # a second run replaces the tables
        assert cli.main(arguments) == 0
        assert json.loads(capsys.readouterr().out.splitlines()[-1]) == {"read": 4, "accepted": 2, "rejected": 2}
        assert sorted(r.id for r in read_stored(spark, f"{tmp_path}/raw").collect()) == ["1", "2"]
        assert {r.line_no: r.reason for r in read_stored(spark, f"{tmp_path}/rejects").collect()} == {3: "null_id", 4: "not_json"}


def test_ingest_refuses_to_empty_a_table(spark, tmp_path, capsys):
    dump, raw = export(spark, tmp_path, LINES[2:]), f"{tmp_path}/raw"
    write_stored(spark.createDataFrame([("kept",)], "id string"), raw)
    assert cli.main(["ingest", "--dump", dump, "--raw", raw]) == 1
    assert "EmptyIngestError" in capsys.readouterr().err
    assert [r.id for r in read_stored(spark, raw).collect()] == ["kept"]
    assert cli.main(["ingest", "--dump", dump, "--raw", raw, "--force"]) == 0
    assert read_stored(spark, raw).count() == 0


def test_any_failure_exits_with_1(tmp_path, capsys):
    assert cli.main(["enrich", "--raw", f"{tmp_path}/missing", "--processed", f"{tmp_path}/out"]) == 1
    assert capsys.readouterr().err.startswith("nutrilake: ")


def test_enrich_job_runs_twice(spark, tmp_path):
    jobs.ingest_job(spark, export(spark, tmp_path, LINES), f"{tmp_path}/raw")
    for _ in range(2):
        assert jobs.enrich_job(spark, f"{tmp_path}/raw", f"{tmp_path}/processed") == {"input_rows": 2}
        stored = read_stored(spark, f"{tmp_path}/processed").collect()
        assert [(r.id, r.nutriscore, r.health_score) for r in stored] == [("1", "a", 5.0)]


def test_save_modes(spark, tmp_path):
    first, second = (spark.createDataFrame([(i,)], "n int") for i in (1, 2))
    target = f"{tmp_path}/table"
    stored = lambda: sorted(r.n for r in read_stored(spark, target).collect())
    write_stored(first, target, "error")
    with pytest.raises(AnalysisException):
        write_stored(second, target, "error")
    assert stored() == [1]
    write_stored(second, target, "ignore")
    assert stored() == [1]
    write_stored(second, target, "append")
    assert stored() == [1, 2]
    write_stored(second, target, "overwrite")
    assert stored() == [2]
    with pytest.raises(ValueError):
        write_stored(second, target, "replace")


def test_materialized_query_replaces_the_earlier_one(spark, tmp_path):
    for n in (1, 2):
        frame = spark.range(n)
        assert rows(materialize(frame, "materialize_test", f"{tmp_path}/query")) == rows(frame)
        assert rows(read_stored(spark, "materialize_test")) == rows(frame)
    spark.sql("DROP TABLE materialize_test")


def test_choosing_clusters_stores_the_best_model_and_every_product(spark, tmp_path):
    products = [(f"p{i}", None, '{"fat_100g": %d}' % (i % 3 * 40), None) for i in range(9)] + [("p0", ["food"], None, ["en:e100", None])]
    raw = spark.createDataFrame(products, "id string, categories_hierarchy array<string>, nutriments string, additives_tags array<string>")
    raw.write.parquet(f"{tmp_path}/raw")
    for _ in range(2):
        out = jobs.choose_clusters_job(spark, f"{tmp_path}/raw", f"{tmp_path}/clusters")
        best = {r.cluster: r.product_count for r in spark.read.parquet(out["comparison"]).filter("chosen").collect()}
        assigned = spark.read.parquet(out["assignments"]).groupBy("cluster").count().collect()
        assert {r.cluster: r["count"] for r in assigned} == best and sum(best.values()) == 10
        assert len(PipelineModel.load(out["model"]).stages) == 2
