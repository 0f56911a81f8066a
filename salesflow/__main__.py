"""Command line: run the load, write the sales report, or write any job's result.

    python -m salesflow load   --input LANDED_DIR --output WAREHOUSE_DIR [--csv] [--database NAME] [--allow-blocked]
    python -m salesflow report --input LANDED_DIR --output REPORT_DIR
    python -m salesflow job NAME --input LANDED_DIR --output RESULT_DIR

Under spark-submit the cluster's master and settings apply; without it a local
session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salesflow import jobs
from salesflow.session import build_session


def _job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m salesflow")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="validate, dead-letter, audit and reload the typed tables")
    load.add_argument("--input", required=True)
    load.add_argument("--output", required=True)
    load.add_argument("--csv", action="store_true", help="the feeds are headed CSV files in the folders customers, products and orders")
    load.add_argument("--database", help="define the loaded tables in this database")
    load.add_argument("--allow-blocked", action="store_true", help="exit 0 even when the audit blocks the load")
    report = sub.add_parser("report", help="write the sales report as one text file")
    report.add_argument("--input", required=True)
    report.add_argument("--output", required=True)
    job = sub.add_parser("job", help="write one job's result as Parquet")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--input", required=True)
    job.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = build_session("salesflow-cli")
    if args.command == "load":
        from salesflow.plans.feeds import read_feeds
        from salesflow.plans.load import TABLES, run_validate_load
        from salesflow.sinks.catalog import define_tables
        from salesflow.sources.csv_files import FEED_COLUMNS, read_feed_csv
        feeds = ([read_feed_csv(spark, f"{args.input}/{table}", feed) for table, feed in zip(TABLES, FEED_COLUMNS)]
                 if args.csv else read_feeds(spark, args.input))
        result = run_validate_load(*feeds, out_dir=args.output, fail_on_violation=False)
        if result.loaded and args.database:
            define_tables(spark, args.database, f"{args.output}/tables")
        for row in result.counts.orderBy("source_table").collect():
            print(f"{row.source_table}: read {row.rows_read}, loaded {row.rows_loaded}, rejected {row.rows_rejected}")
        for table, constraint, n in result.audit:
            if n:
                print(f"violation {table}.{constraint}: {n}")
        print("loaded" if result.loaded else "load blocked: no table written")
        return 0 if result.loaded or args.allow_blocked else 2
    if args.command == "report":
        from salesflow.plans.reports import write_report
        write_report(jobs.sales_report(spark, args.input), args.output)
        return 0
    getattr(jobs, args.name)(spark, args.input).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
