"""Results depend on the rows, not on how they are partitioned or split into files."""

import datetime as dt
import itertools
import os

import pytest

from nutrilake.operators.edits import late_edits
from nutrilake.operators.sampling import sample_by_stratum
from nutrilake.sources.dump import read_dump, read_edits


@pytest.mark.parametrize("partitions", [4, 8, 64])
def test_late_edits_of_a_large_feed(spark, data_root, partitions):
    feed = read_edits(spark, os.path.join(data_root, "sf0.1", "product_edits.parquet"))
    rows = sorted({(r.received_at, r.edit_id, r.edited_at) for r in feed.select("received_at", "edit_id", "edited_at").collect()})
    want, high = {}, None
    for _, group in itertools.groupby(rows, key=lambda r: r[0]):
        group = list(group)
        if high:
            want |= {e: high - dt.timedelta(hours=1) for _, e, at in group if at < high - dt.timedelta(hours=1)}
        high = max([at for _, _, at in group] + [high] * bool(high))
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert {r.edit_id: r.watermark for r in late_edits(feed).collect()} == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_samples_do_not_depend_on_partitions(spark):
    rows = [(g, i // 2) for g in ("a", "b", None) for i in range(400)] + [("few", 1)] * 3
    table = spark.createDataFrame(rows, "grade string, value int")
    samples = [sorted(map(repr, sample_by_stratum(table.repartition(n), "grade", k=20, seed=5).collect())) for n in (1, 3, 8)]
    assert samples[0] == samples[1] == samples[2] and len(samples[0]) == 63


def test_text_exports_are_numbered_by_file_name(spark, tmp_path):
    (tmp_path / "part-1.json").write_text("a\nb\n")
    (tmp_path / "part-2.json").write_text("".join(f"line {i}\n" for i in range(5000)))
    got = [r.line for r in read_dump(spark, str(tmp_path), "text").orderBy("line_no").collect()]
    assert got == ["a", "b", *(f"line {i}" for i in range(5000))]
    assert [r.line_no for r in read_dump(spark, str(tmp_path), "text").orderBy("line_no").limit(3).collect()] == [1, 2, 3]
