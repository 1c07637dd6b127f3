"""Physical plans: no Python evaluation, pruned scans, no shuffle in enrichment."""

from __future__ import annotations

from nutrilake.operators import enrich as E
from nutrilake.operators import ingest as I
from nutrilake.operators import reports as R
from nutrilake.sources.dump import read_dump


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrich_is_one_jvm_stage(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/raw_products.parquet")
    plan = _plan(E.enrich_products(raw))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan
    assert "IsNotNull(product_name)" in plan


def test_ingest_parses_once_without_key_shuffle(spark, tables_dir):
    dump = read_dump(spark, f"{tables_dir}/food_dump.parquet")
    plan = _plan(I.ingest_dump(dump))
    # A small scan may be spread round-robin over the cores; no key shuffle,
    # no Python, and the parse runs after the spread, not in the scan task.
    assert "hashpartitioning" not in plan and "Python" not in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "parseJson" not in scan


def test_report_scan_reads_only_needed_columns(spark, tables_dir):
    processed = spark.read.parquet(f"{tables_dir}/processed_products.parquet")
    plan = _plan(R.ultra_processed_by_category(processed))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<categories:string,is_ultra_processed:boolean>" in scan
    assert "IsNotNull(categories)" in scan
