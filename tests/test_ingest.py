"""Ingest against a plain-Python reading of every export line, plus edge cases."""

from __future__ import annotations

import json

import duckdb
import pytest

from nutrilake.operators import ingest as I
from nutrilake.sources.dump import read_dump
from tests import brute


def _lines(tables_dir):
    return duckdb.sql(f"SELECT line_no, line FROM '{tables_dir}/food_dump.parquet'").fetchall()


def test_rejects_match_plain_python(spark, tables_dir):
    dump = read_dump(spark, f"{tables_dir}/food_dump.parquet")
    got = {r.line_no: r.reason for r in I.dump_rejects(dump).collect()}
    want = {}
    for n, line in _lines(tables_dir):
        reason = brute.reject_reason(line)
        if reason:
            want[n] = reason
    assert got == want


def test_raw_rows_match_plain_python(spark, tables_dir):
    dump = read_dump(spark, f"{tables_dir}/food_dump.parquet")
    got = {r["line_no"]: r.asDict() for r in I.ingest_dump(dump, keep_line_no=True).collect()}
    lines = dict(_lines(tables_dir))
    assert len(got) + I.dump_rejects(dump).count() == len(lines)
    for n, row in got.items():
        want = brute.raw_row(json.loads(lines[n]))
        for k in brute.RAW_FIELDS:
            value = row[k]
            if k in ("ingredients", "nutriments") and value not in ("", None):
                value = json.loads(value)
            assert value == want[k], (n, k)


# Made-up export lines covering each rejection reason and default.
EDGE_LINES = [
    (1, '﻿{"id": "1"}', "not_json"),
    (2, '{"id": "2"},', "not_json"),
    (3, "{'id': '3'}", "not_json"),
    (4, "", "not_json"),
    (5, "[]", "not_object"),
    (6, "null", "not_object"),
    (7, '{"id": null}', "null_id"),
    (8, '{"id": "8", "additives_tags": "en:e330,en:e322"}', "bad_type"),
    (9, '{"id": "9", "ecoscore_score": true}', "bad_type"),
    (10, '{"product_name": "P(a)\'s \\"x\\"", "ecoscore_score": "42", "extra": 1}', None),
    (11, '{"id": "11", "ecoscore_score": "n/a", "categories": null, "nutriments": {"fat_100g": "3.5"}}', None),
    (12, '{"id": "12", "ingredients": [{"id": "en:salt", "vegan": null, "percent": 2}]}', None),
    (13, '{"id": "13", "ecoscore_score": "NaN"}', None),
]


def test_edge_lines(spark):
    dump = spark.createDataFrame([(n, t) for n, t, _ in EDGE_LINES], "line_no bigint, line string")
    reasons = {r.line_no: r.reason for r in I.dump_rejects(dump).collect()}
    for n, _, want in EDGE_LINES:
        assert reasons.get(n) == want, n
    rows = {r.line_no: r for r in I.ingest_dump(dump, keep_line_no=True).collect()}
    assert rows[10].id == "" and rows[10].product_name == "P a  s  x "
    assert rows[10].ecoscore_score == 42.0 and rows[10]._keywords == []
    assert rows[11].ecoscore_score is None and rows[11].categories is None
    assert json.loads(rows[11].nutriments) == {"fat_100g": "3.5"}
    assert json.loads(rows[12].ingredients) == [
        {"id": "en:salt", "text": "", "vegan": None, "vegetarian": ""}
    ]
    assert rows[13].ecoscore_score is None


def test_ingredient_values_keep_their_type(spark):
    # Made-up values of every JSON type.
    items = [
        {"id": 5, "text": True, "vegan": {"by": ["a", 1.5, None]}, "vegetarian": -2.25e3},
        {"text": "5", "vegan": None, "vegetarian": [], "percent": 3},
        {"id": "", "text": "a \"b\" \u00e9\n", "vegan": False, "vegetarian": {}},
    ]
    dump = spark.createDataFrame([(1, json.dumps({"id": "1", "ingredients": items}))], "line_no bigint, line string")
    kept = json.loads(I.ingest_dump(dump).first().ingredients)
    assert kept == [{k: item.get(k, "") for k in ("id", "text", "vegan", "vegetarian")} for item in items]
    assert kept[0]["text"] is True and kept[2]["vegan"] is False


@pytest.mark.parametrize(
    "size,cap,expected",
    [(-1, 5, 0), (0, 5, 5), (3, 5, 3), (9, 5, 5), (0, 0, 10), (3, 0, 3)],
)
def test_limit_lines(spark, size, cap, expected):
    dump = spark.createDataFrame([(i, "{}") for i in range(10)], "line_no bigint, line string")
    assert I.limit_lines(dump, size, cap).count() == expected


def test_latest_products_one_row_per_id(spark, tables_dir):
    dump = read_dump(spark, f"{tables_dir}/food_dump.parquet")
    latest = I.dump_latest_products(dump)
    assert latest.count() == latest.select("id").distinct().count()
    accepted = I.ingest_dump(dump).filter("id <> ''").select("id").distinct().count()
    assert latest.count() == accepted
