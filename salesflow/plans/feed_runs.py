"""Loads of raw CSV feeds: every run's customer, product and order files are one load.

Each run is validated and audited alone, but all runs go through the validators together:
while rows are checked, their keys carry the run's id, so no key meets another run's.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.validation import ACCEPTED
from salesflow.plans.feeds import (ValidatedFeeds, constraint_audit, dead_letter_shape, typed_customers, typed_orders,
                                   typed_products, written_feeds)
from salesflow.plans.load import TABLES
from salesflow.session import written
from salesflow.sinks.catalog import define_tables
from salesflow.sources.csv_files import FEED_COLUMNS, FEED_KEYS, csv_records, feed_columns, write_csv

FEEDS = dict(zip(TABLES, ("customer_feed", "product_feed", "order_feed")))
LOADED_COLUMNS = ["run_id", "source_table", "customer_id", "name", "email", "address", "product_id", "category", "price",
                  "order_id", "quantity", "order_date", "status", "total_amount"]


@dataclass
class FeedRuns:
    """The tagged feeds of all runs, each row with its ``run_id``, and one row per run and table."""

    feeds: ValidatedFeeds
    history: DataFrame

    def by_table(self) -> dict[str, DataFrame]:
        return dict(zip(TABLES, (self.feeds.customers, self.feeds.products, self.feeds.orders)))


def _run_feed(files: DataFrame, table: str) -> DataFrame:
    """One feed of all runs; ``line_no`` is (file, record), so it does not depend on how files are read."""
    feed = FEEDS[table]
    records = csv_records(files.where(F.col("dataset") == table), FEED_COLUMNS[feed])
    typed = records.select("run_id", F.struct("file_id", "record_no").alias("line_no"), *feed_columns(feed))
    # A NULL key stays NULL.
    return typed.withColumns({k: F.concat(F.col("run_id").cast("string"), F.lit("/"), F.col(k).cast("string"))
                              for k in FEED_KEYS[feed]})


def _own_keys(tagged: DataFrame, table: str) -> DataFrame:
    return tagged.withColumns({k: F.substring_index(k, "/", -1).cast("bigint") for k in FEED_KEYS[FEEDS[table]]})


def validate_runs(exports: DataFrame, out_dir: str) -> FeedRuns:
    """Validate and audit the runs in ``exports`` (one CSV file a row) and write their history.

    Layout: ``out_dir/feeds`` and ``out_dir/validated`` (parsed and tagged rows) and
    ``out_dir/history`` (rows read, accepted and rejected per run and table, and whether
    the audit blocked the run).
    """
    files = exports.where(F.col("dataset").isin(*TABLES))
    parsed = [written(_run_feed(files, table), f"{out_dir}/feeds/{table}") for table in TABLES]
    tagged = written_feeds(*parsed, path=f"{out_dir}/validated")
    feeds = ValidatedFeeds(*[_own_keys(df, t) for t, df in zip(TABLES, (tagged.customers, tagged.products, tagged.orders))])
    blocked = (constraint_audit(feeds, by=["run_id"]).where("violations > 0").select("run_id").distinct()
               .withColumn("_blocked", F.lit(True)))
    counts = None
    for table, df in FeedRuns(feeds, blocked).by_table().items():
        part = df.groupBy("run_id").agg(F.count("*").alias("_read"), F.count_if(ACCEPTED).alias("_accepted"))
        part = part.withColumn("source_table", F.lit(table))
        counts = part if counts is None else counts.unionByName(part)
    runs = (files.groupBy("run_id").agg(F.max("exported_at").alias("exported_at"))
            .withColumn("source_table", F.explode(F.array(*map(F.lit, TABLES)))))
    read, accepted = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("_read", "_accepted"))
    history = (runs.join(counts, ["run_id", "source_table"], "left").join(blocked, "run_id", "left")
               .select("run_id", "source_table", "exported_at", read.alias("rows_read"), accepted.alias("rows_accepted"),
                       (read - accepted).alias("rows_rejected"), F.coalesce("_blocked", F.lit(False)).alias("blocked")))
    return FeedRuns(feeds, written(history, f"{out_dir}/history"))


def load_runs(exports: DataFrame, out_dir: str, database: str | None = None) -> DataFrame:
    """Validate all runs, write their rejects and load those that pass the audit.

    Adds to the layout of ``validate_runs``: ``dead_letter`` (headed CSV), ``loads`` (what each
    passing run loaded, which is returned) and ``tables/{customers,products,orders}``, which
    hold the latest passing run, parents written first, and are defined in ``database`` if
    given. A rerun writes everything again.
    """
    runs = validate_runs(exports, out_dir)
    rejects = None
    for table, df in runs.by_table().items():
        part = dead_letter_shape(df, table, "run_id")
        rejects = part if rejects is None else rejects.unionByName(part)
    write_csv(rejects, f"{out_dir}/dead_letter")

    passing = runs.history.where(~F.col("blocked")).select("run_id").distinct()
    latest = passing.agg(F.max("run_id")).first()[0]
    typed = {"customers": typed_customers(runs.feeds.customers, "run_id"),
             "products": typed_products(runs.feeds.products, "run_id"),
             "orders": typed_orders(runs.feeds.orders, "run_id")}
    loads = None
    for table, df in typed.items():
        part = df.join(passing, "run_id", "left_semi").withColumn("source_table", F.lit(table))
        loads = part if loads is None else loads.unionByName(part, allowMissingColumns=True)
    loads = written(loads.select(*LOADED_COLUMNS), f"{out_dir}/loads")
    if latest is not None:
        for table, df in typed.items():
            df.where(F.col("run_id") == latest).drop("run_id").write.mode("overwrite").parquet(f"{out_dir}/tables/{table}")
        if database:
            define_tables(df.sparkSession, database, f"{out_dir}/tables")
    return loads
