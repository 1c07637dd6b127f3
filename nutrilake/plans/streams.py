"""Stream queries over a table folder.

The stored feed is one table, while a file stream reads a folder that grows.
Each query lands the feed in a fresh folder, in deliveries ordered by
``received_at``, and runs its stream job after each delivery with the same
checkpoint, as a scheduler would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrilake.session import work_dir
from nutrilake.sources.dump import read_dump, read_edits, read_table
from nutrilake.streaming import edits as S


def _deliver(spark: SparkSession, tables_dir: str, name: str, run: Callable[[str, str, str], None], deliveries: int = 2) -> str:
    """Land the feed in ``deliveries`` parts and call ``run(feed, tables, checkpoint)`` after each; returns the tables' folder."""
    base = work_dir(spark, name)
    feed = read_edits(spark, f"{tables_dir}/product_edits.parquet")
    received = F.unix_micros("received_at")
    cuts = feed.select(F.percentile_approx(received, [i / deliveries for i in range(1, deliveries)])).first()[0] or []
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = feed if low is None else feed.filter(received > low)
        part = part if high is None else part.filter(received <= high)
        part.write.mode("append").parquet(f"{base}/feed")
        run(f"{base}/feed", f"{base}/tables", f"{base}/checkpoint")
    return f"{base}/tables"


def _product_tables(spark: SparkSession, tables_dir: str, name: str, enrich: bool = True) -> str:
    dump = read_dump(spark, f"{tables_dir}/food_dump.parquet")
    out = _deliver(spark, tables_dir, name, lambda feed, tables, checkpoint: S.run_product_stream(spark, dump, feed, tables, checkpoint, enrich=enrich))
    S.merge_batches(spark, out)
    return out


def stream_product_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.current_products(spark, _product_tables(spark, tables_dir, "stream_product_edits", enrich=False))


def stream_enrich_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.current_processed(spark, _product_tables(spark, tables_dir, "stream_enrich_products"))


def stream_product_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _product_tables(spark, tables_dir, "stream_product_clusters")
    return S.current_clusters(spark, out, read_table(spark, tables_dir, "model_centroids"))


def edit_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits of each event-time hour and action that were not late, from the feed read as a stream."""
    out = _deliver(spark, tables_dir, "edit_counts_hourly", lambda feed, tables, checkpoint: S.run_hourly_counts(spark, feed, tables, checkpoint), deliveries=3)
    return S.hourly_counts(spark, out)


def current_grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades of the catalogue after all edits, kept current while the feed is read as a stream."""
    dump = read_dump(spark, f"{tables_dir}/food_dump.parquet")
    out = _deliver(spark, tables_dir, "current_grades", lambda feed, tables, checkpoint: S.run_grade_counts(spark, dump, feed, tables, checkpoint))
    return S.current_grades(spark, out)
