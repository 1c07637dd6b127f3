"""The streamed product tables equal the batch replay, across restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from nutrilake.operators import edits as X
from nutrilake.operators.enrich import enrich_products
from nutrilake.sources.dump import read_dump, read_edits
from nutrilake.streaming import edits as S


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_stream_equals_batch_with_restart(spark, data_root):
    tables = f"{data_root}/sf0.001"
    feed = read_edits(spark, f"{tables}/product_edits.parquet")
    dump = read_dump(spark, f"{tables}/food_dump.parquet")
    base = tempfile.mkdtemp(prefix="stream-test-")
    # Deliver the feed newest-first in two parts so late edits arrive after newer ones.
    cut = feed.selectExpr("percentile_approx(edit_id, 0.5)").first()[0]
    for part in [feed.filter(F.col("edit_id") > cut), feed.filter(F.col("edit_id") <= cut)]:
        part.repartition(2).write.mode("append").parquet(f"{base}/feed")
        S.run_product_stream(
            spark, dump, f"{base}/feed", f"{base}/tables", f"{base}/checkpoint", max_files_per_trigger=1
        )
    batch = X.apply_product_edits(dump, feed)
    assert _rows(S.current_products(spark, f"{base}/tables")) == _rows(batch)
    assert _rows(S.current_processed(spark, f"{base}/tables")) == _rows(
        enrich_products(batch.drop("version_at"))
    )
    # A third run with no new files changes nothing.
    S.run_product_stream(spark, dump, f"{base}/feed", f"{base}/tables", f"{base}/checkpoint")
    assert _rows(S.current_products(spark, f"{base}/tables")) == _rows(batch)
    quarantined = S.quarantined_edits(spark, f"{base}/tables").select("edit_id", "code", "reason")
    assert _rows(quarantined) == _rows(X.edit_payload_rejects(feed))
