"""The validate-and-load job: read the three feeds, validate, dead-letter the
rejects, audit the accepted rows, then replace the typed tables parents first."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.plans.feeds import (ValidatedFeeds, constraint_audit, dead_letter_sorted, load_counts,
                                   read_feeds, typed_customers, typed_orders, typed_products,
                                   written_feeds)
from salesflow.sources.csv_files import write_csv

TABLES = ("customers", "products", "orders")


class LoadBlocked(RuntimeError):
    """The audit found violations; no table was written."""

    def __init__(self, violations: list[tuple[str, str, int]], counts: DataFrame):
        self.violations = violations
        self.counts = counts
        listed = ", ".join(f"{t}.{c}={n}" for t, c, n in violations)
        super().__init__(f"load blocked by constraint violations: {listed}")


@dataclass
class LoadResult:
    counts: DataFrame
    audit: list[tuple[str, str, int]]
    loaded: bool
    out_dir: str


def run_validate_load(customer_feed: DataFrame, product_feed: DataFrame, order_feed: DataFrame,
                      out_dir: str, fail_on_violation: bool = True) -> LoadResult:
    """Validate, dead-letter, audit and load into ``out_dir``.

    Layout: ``out_dir/validated/`` (the tagged feeds, written once and read back by
    every later step, so their lineage ends there and a lost executor costs no
    recomputation), ``out_dir/dead_letter`` (headed CSV, replaced on every run, also
    when empty) and ``out_dir/tables/{customers,products,orders}`` (Parquet, replaced).
    A rerun recomputes everything from the feeds and overwrites, so a stop or a
    failure at any point is repaired by running again. With violations, no table
    is written and ``LoadBlocked`` is raised (or ``loaded`` is False).
    """
    feeds = written_feeds(customer_feed, product_feed, order_feed, f"{out_dir}/validated")
    write_csv(dead_letter_sorted(feeds), f"{out_dir}/dead_letter")
    audit = [(r.table_name, r.constraint_name, int(r.violations))
             for r in constraint_audit(feeds).collect()]
    violations = [a for a in audit if a[2] > 0]
    counts = load_counts(feeds)
    if violations:
        if fail_on_violation:
            raise LoadBlocked(violations, counts)
        return LoadResult(counts, audit, False, out_dir)
    tables = {"customers": typed_customers(feeds.customers), "products": typed_products(feeds.products),
              "orders": typed_orders(feeds.orders)}
    for name in TABLES:
        tables[name].write.mode("overwrite").parquet(f"{out_dir}/tables/{name}")
    return LoadResult(counts, audit, True, out_dir)


def validate_load_job(spark: SparkSession, base_dir: str, out_dir: str,
                      fail_on_violation: bool = True) -> LoadResult:
    return run_validate_load(*read_feeds(spark, base_dir), out_dir=out_dir,
                             fail_on_violation=fail_on_violation)


def loaded_tables(feeds: ValidatedFeeds) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(orders, products, customers) as the load writes them, without writing."""
    return typed_orders(feeds.orders), typed_products(feeds.products), typed_customers(feeds.customers)


def counts_frame(result: LoadResult | LoadBlocked) -> DataFrame:
    return result.counts.select("source_table", F.col("rows_read").cast("long"),
                                F.col("rows_loaded").cast("long"), F.col("rows_rejected").cast("long"))
