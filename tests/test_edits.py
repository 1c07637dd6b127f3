"""Change-feed operators against plain-Python replays of the feed."""

from __future__ import annotations

import json
from datetime import timedelta

import duckdb
import pytest

from nutrilake.operators import edits as X
from nutrilake.sources.dump import read_dump, read_edits
from tests import brute


def _feed(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        f"SELECT edit_id, code, action, editor, source, timezone('UTC', edited_at), "
        f"timezone('UTC', received_at), payload FROM '{tables_dir}/product_edits.parquet'"
    ).fetchall()
    return list({r[0]: r for r in rows}.values())


@pytest.fixture(scope="module")
def feed_frames(spark, tables_dir):
    return read_edits(spark, f"{tables_dir}/product_edits.parquet")


def test_late_edits_match_replay(spark, tables_dir, feed_frames):
    rows = _feed(tables_dir)
    late = {}
    for r in rows:
        before = [o[5] for o in rows if o[6] < r[6]]
        if before:
            mark = max(before) - timedelta(hours=1)
            if r[5] < mark:
                late[r[0]] = mark
    got = {r.edit_id: r.watermark for r in X.late_edits(feed_frames).collect()}
    assert got == late


def _grade(doc):
    for k in ("nutriscore_grade", "nutrition_grade_fr"):
        v = doc.get(k)
        if v in ("a", "b", "c", "d", "e"):
            return v
    return None


def test_grade_history_matches_replay(spark, tables_dir, feed_frames):
    by_code = {}
    for r in sorted(_feed(tables_dir), key=lambda r: (r[5], r[0])):
        if r[2] == "delete":
            by_code.setdefault(r[1], []).append(("del", r[5], None))
        elif r[7] is not None and brute.reject_reason(r[7], check_id=False) is None:
            by_code.setdefault(r[1], []).append(("set", r[5], _grade(json.loads(r[7]))))
    want = set()
    for code, seq in by_code.items():
        current = None
        for kind, t, g in seq:
            if kind == "del":
                if current:
                    want.add((code, current[0], t, current[1]))
                current = None
            elif current is None:
                current = (t, g)
            elif current[1] != g:
                want.add((code, current[0], t, current[1]))
                current = (t, g)
        if current:
            want.add((code, current[0], None, current[1]))
    got = {tuple(r) for r in X.grade_history(feed_frames).collect()}
    assert got == want


def test_apply_edits_matches_replay(spark, tables_dir, feed_frames):
    lines = duckdb.sql(f"SELECT line_no, line FROM '{tables_dir}/food_dump.parquet'").fetchall()
    state = {}
    for n, line in sorted(lines):
        if brute.reject_reason(line):
            continue
        doc = json.loads(line)
        row = brute.raw_row(doc)
        if row["id"] == "":
            continue
        mod = doc.get("last_modified_t")
        mod = mod if isinstance(mod, int) and not isinstance(mod, bool) else None
        key = (mod if mod is not None else -(2**63), n)
        if row["id"] not in state or key > state[row["id"]][0]:
            state[row["id"]] = (key, row)
    table = {k: v[1] for k, v in state.items()}
    for r in sorted(_feed(tables_dir), key=lambda r: (r[5], r[0])):
        if r[2] == "delete":
            table.pop(r[1], None)
        elif r[7] is not None and brute.reject_reason(r[7], check_id=False) is None:
            row = brute.raw_row(json.loads(r[7]))
            row["id"] = r[1]
            table[r[1]] = row
    dump = read_dump(spark, f"{tables_dir}/food_dump.parquet")
    got = {r.id: r for r in X.apply_product_edits(dump, feed_frames).collect()}
    assert set(got) == set(table)
    for code, row in table.items():
        for k in ("product_name", "categories", "additives_tags", "nutriscore_grade", "ecoscore_score"):
            assert got[code][k] == row[k], (code, k)


def test_deleted_products(spark):
    # Made-up feed: product 1 deleted last, product 2 deleted then recreated.
    rows = [
        (1, "1", "create", "u", "web", "2026-01-01 00:00:00", "2026-01-01 00:00:00", "{}"),
        (2, "1", "delete", None, "web", "2026-01-02 00:00:00", "2026-01-02 00:00:00", None),
        (3, "2", "delete", "u", "web", "2026-01-01 00:00:00", "2026-01-01 00:00:00", None),
        (4, "2", "update", "u", "web", "2026-01-03 00:00:00", "2026-01-03 00:00:00", "{}"),
        (2, "1", "delete", None, "web", "2026-01-02 00:00:00", "2026-01-02 00:00:00", None),
    ]
    df = spark.createDataFrame(rows, "edit_id long, code string, action string, editor string, source string, edited_at string, received_at string, payload string")
    df = df.selectExpr("edit_id", "code", "action", "editor", "source", "CAST(edited_at AS TIMESTAMP) AS edited_at", "CAST(received_at AS TIMESTAMP) AS received_at", "payload")
    got = [(r.code, r.edit_id, r.deleted_by) for r in X.deleted_products(df).collect()]
    assert got == [("1", 2, None)]
    assert X.distinct_edits(df).count() == 4
