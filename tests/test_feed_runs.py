"""Loads of the exported CSV files: each run equals the SQL statements over its own files, as
read by Python's csv module."""

import csv
import io
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesflow import jobs
from salesflow.functions.text import MISSING_TOKENS
from salesflow.plans.exports import PROFILE_TYPES
from salesflow.plans.oracle_sql import statements
from salesflow.sources.csv_files import FEED_COLUMNS, FEED_KEYS, csv_records
from tests.oracle import canonical_rows

FEEDS = {"customers": "customer_feed", "products": "product_feed", "orders": "order_feed"}


def records(content):
    return list(csv.reader(io.StringIO(content.removeprefix("﻿"), newline="")))[1:]


def run_tables(files, run):
    """A DuckDB connection whose feed tables hold the files of one run."""
    con = duckdb.connect()
    for dataset, feed in FEEDS.items():
        rows = [[None if v in MISSING_TOKENS else v for v in r]
                for f in files if f["run_id"] == run and f["dataset"] == dataset for r in records(f["content"])]
        columns = {"line_no": pa.array(range(len(rows)), pa.int64())}
        for i, name in enumerate(FEED_COLUMNS[feed]):
            values = [r[i] for r in rows]
            columns[name] = (pa.array([None if v is None else int(float(v)) for v in values], pa.int64())
                             if name in FEED_KEYS[feed] else pa.array(values, pa.string()))
        con.register(feed, pa.table(columns))
    return con


def expected(files):
    sql, history, loads = statements(), [], []
    for run in sorted({f["run_id"] for f in files if f["dataset"] in FEEDS}):
        con = run_tables(files, run)
        blocked = any(v for *_, v in con.execute(sql["constraint_audit"]).fetchall())
        latest = max(f["exported_at"] for f in files if f["run_id"] == run and f["dataset"] in FEEDS)
        counts = {table: rows for table, *rows in con.execute(sql["etl_validate_load"]).fetchall()}
        history += [(run, table, latest, *counts.get(table, (0, 0, 0)), blocked) for table in FEEDS]  # a feed may be empty
        if not blocked:
            loads += [(run, *r) for r in con.execute(sql["typed_orders"]).fetchall()]
    return history, loads


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_are_imported_as_written(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    files = pq.read_table(f"{base}/csv_exports.parquet").to_pylist()
    rows = [tuple(None if v == "" else v if kind == "string" else int(v) for v, kind in zip(r, PROFILE_TYPES.values()))
            for f in files if f["dataset"] == "profiles" for r in records(f["content"])]
    assert canonical_rows(jobs.profile_csv_import(spark, base).collect()) == canonical_rows(rows)


def test_records_keep_line_breaks_quotes_and_spaces(spark):
    # A made-up file, and files without records.
    text = '﻿"a","b"\r\n" x","1\r\n2, ""q"""\r\n"",""\r\nplain,\\\r\n'
    files = spark.createDataFrame([(1, text), (2, "a,b\n"), (3, ""), (4, None)], "file_id int, content string")
    got = [tuple(r) for r in csv_records(files, ["a", "b"]).orderBy("record_no").collect()]
    assert got == [(1, 1, " x", '1\r\n2, "q"'), (1, 2, None, None), (1, 3, "plain", "\\")]
