"""Command line for the batch and streaming jobs.

    python -m bidlake filter  --raw RAW_DIR --out OUT_DIR [--tables t1,t2]
    python -m bidlake ingest  --raw RAW_DIR --out OUT_DIR [--dates 20250602,20250603]
    python -m bidlake archives --zips ZIP_DIR --out OUT_DIR
    python -m bidlake stream-filter --raw RAW_DIR --table bid_per_offer --out OUT_DIR --checkpoint CKPT_DIR
    python -m bidlake history --raw RAW_DIR --out OUT_DIR [--days 2025-06-02,...]

Run it with spark-submit (or plain python with pyspark installed); the
session's `spark.checkpoint.dir` should name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _list(value: str | None) -> list[str] | None:
    return [v.strip() for v in value.split(",") if v.strip()] if value else None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bidlake")
    sub = parser.add_subparsers(dest="job", required=True)
    f = sub.add_parser("filter", help="incremental filter job over raw tables")
    f.add_argument("--raw", required=True)
    f.add_argument("--out", required=True)
    f.add_argument("--tables")
    i = sub.add_parser("ingest", help="report lines -> raw tables per section name")
    i.add_argument("--raw", required=True, help="folder holding the report_lines table")
    i.add_argument("--out", required=True)
    i.add_argument("--dates")
    a = sub.add_parser("archives", help="zip archives -> report lines -> raw tables")
    a.add_argument("--zips", required=True)
    a.add_argument("--out", required=True)
    s = sub.add_parser("stream-filter", help="filter one raw table as an availableNow file stream")
    s.add_argument("--raw", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    h = sub.add_parser("history", help="clearing point of every region and interval, by market date")
    h.add_argument("--raw", required=True)
    h.add_argument("--out", required=True)
    h.add_argument("--days")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"bidlake-{args.job}").getOrCreate()
    if args.job == "filter":
        from bidlake.plans.filter_job import run_filtering

        ledger = run_filtering(spark, args.raw, args.out, tables=_list(args.tables))
        print(f"ledger rows: {ledger.count()}")
    elif args.job == "ingest":
        from bidlake.plans.ingest import ingest_archives, report_lines

        summary = ingest_archives(spark, report_lines(spark, args.raw), args.out, dates=_list(args.dates))
        print(f"tables x dates written: {summary.count()}")
    elif args.job == "archives":
        from bidlake.plans.ingest import ingest_archives
        from bidlake.sources.archives import read_archives

        summary = ingest_archives(spark, read_archives(spark, args.zips, sections=True), args.out)
        print(f"tables x dates written: {summary.count()}")
    elif args.job == "stream-filter":
        from bidlake.streaming.jobs import stream_filter

        stream_filter(spark, args.raw, args.table, args.out, args.checkpoint)
    elif args.job == "history":
        from bidlake.plans.bidstack import clearing_price_history

        rows = clearing_price_history(spark, args.raw, out=args.out, days=_list(args.days))
        print(f"intervals written: {rows.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
