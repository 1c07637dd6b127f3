"""Command-line entry point: ``python -m nutrilake.plans.cli JOB [options]``.

Exits 0 on success and 1 on any failure, so schedulers can chain the jobs.
"""

from __future__ import annotations

import argparse
import json
import sys

from nutrilake.plans import jobs
from nutrilake.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="nutrilake")
    sub = p.add_subparsers(dest="job", required=True)
    ing = sub.add_parser("ingest", help="export lines to the raw table")
    ing.add_argument("--dump", required=True)
    ing.add_argument("--dump-format", default="parquet", choices=["parquet", "text"])
    ing.add_argument("--raw", required=True)
    ing.add_argument("--rejects")
    ing.add_argument("--force", action="store_true")
    jdbc = sub.add_parser("ingest-jdbc", help="export lines to a JDBC table")
    jdbc.add_argument("--dump", required=True)
    jdbc.add_argument("--dump-format", default="parquet", choices=["parquet", "text"])
    jdbc.add_argument("--url", required=True)
    jdbc.add_argument("--table", required=True)
    jdbc.add_argument("--user")
    jdbc.add_argument("--password")
    jdbc.add_argument("--driver")
    jdbc.add_argument("--rejects")
    enr = sub.add_parser("enrich", help="raw table to processed table")
    enr.add_argument("--raw", required=True)
    enr.add_argument("--processed", required=True)
    rep = sub.add_parser("reports", help="store the five reports")
    rep.add_argument("--processed", required=True)
    rep.add_argument("--out", required=True)
    tr = sub.add_parser("train", help="train and store the clustering")
    tr.add_argument("--processed", required=True)
    tr.add_argument("--out", required=True)
    tr.add_argument("--k", type=int, default=5)
    ref = sub.add_parser("refresh", help="run every stage from the export")
    ref.add_argument("--dump", required=True)
    ref.add_argument("--dump-format", default="parquet", choices=["parquet", "text"])
    ref.add_argument("--out", required=True)
    p.add_argument("--master", help="Spark master for local runs")
    return p


def run(argv: list[str]) -> dict:
    args = _parser().parse_args(argv)
    spark = build_session(f"nutrilake-{args.job}", master=args.master)
    if args.job == "ingest":
        return jobs.ingest_job(spark, args.dump, args.raw, args.rejects, args.dump_format, args.force)
    if args.job == "ingest-jdbc":
        props = {k: v for k, v in {"user": args.user, "password": args.password, "driver": args.driver}.items() if v}
        return jobs.ingest_jdbc_job(spark, args.dump, args.url, args.table, props, args.rejects, args.dump_format)
    if args.job == "enrich":
        return jobs.enrich_job(spark, args.raw, args.processed)
    if args.job == "reports":
        return jobs.report_tables_job(spark, args.processed, args.out)
    if args.job == "train":
        return jobs.train_job(spark, args.processed, args.out, args.k)
    return jobs.refresh_catalogue_job(spark, args.dump, args.out, args.dump_format)


def main(argv: list[str] | None = None) -> int:
    try:
        result = run(sys.argv[1:] if argv is None else argv)
    except Exception as exc:
        print(f"nutrilake: {type(exc).__name__}: {exc}", file=sys.stderr)
        return 1
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
