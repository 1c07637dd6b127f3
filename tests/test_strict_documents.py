"""Only one strict JSON object with values of the right types loads."""
from nutrilake.operators.ingest import dump_rejects, ingest_dump
from nutrilake.plans.jobs import ingest_job

# Deliberately broken export lines, made up for this test.
LINES = {
    '{"id":"1","ecoscore_score":"12d"}': None,
    '{"id":"2","ecoscore_score":" 12.5 "}': None,
    '{"id":"3","nutriments":{"a\\nb":1}}': None,
    '{"id":"4"}] trailing': "not_json",
    '{"id":"5"},{"id":"6"}': "not_json",
    '{"id":"7","additives_tags":["a",null]}': "bad_type",
    '{"id":"8","additives_tags":[null]}': "bad_type",
    '{"id":"9","ingredients":[{"id":"x"},null]}': "bad_type",
    '{"id":null}': "null_id",
    "[]": "not_object",
}


def test_lines_load_or_are_rejected(spark, tmp_path):
    dump = spark.createDataFrame(list(enumerate(LINES)), "line_no long, line string")
    assert {r.line: r.reason for r in dump_rejects(dump).collect()} == {k: v for k, v in LINES.items() if v}
    assert {r.id: r.ecoscore_score for r in ingest_dump(dump).collect()} == {"1": None, "2": 12.5, "3": -1.0}
    dump.write.parquet(str(tmp_path / "dump"))
    counts = ingest_job(spark, str(tmp_path / "dump"), str(tmp_path / "raw"), str(tmp_path / "rejects"))
    assert counts == {"read": 10, "accepted": 3, "rejected": 7}
    assert spark.read.parquet(str(tmp_path / "raw")).count() == 3
