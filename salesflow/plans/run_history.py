"""What changed from one load run to the next: the sales reports, and every customer and product.

Both histories are stored tables. A call takes the ids of loaded runs and what they loaded, in
``load_runs``'s shape (a run may have loaded nothing), and brings the table up to date with those that it does not hold yet; runs it holds change nothing, so
a job may pass all runs or only new ones. Runs are taken in the order of their ids."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import month_key
from salesflow.plans.reports import COMPLETED
from salesflow.session import new_work_dir, written
from salesflow.sinks.partitions import stored, upsert

RUNS = "run_id bigint, part string"
FIGURES = "run_id bigint, report string, item string, value decimal(20,2), part string"
CHANGES = ["run_id", "report", "item", "value", "previous_value", "change"]

RECORD = ["name", "email", "address", "category", "price"]
PERIODS = ("source_table string, record_id bigint, first_run_id bigint, last_run_id bigint, "
           "held struct<name: string, email: string, address: string, category: string, price: decimal(10,2)>, bucket int")


def report_figures(loads: DataFrame, k: int = 5) -> DataFrame:
    """The figures of the four sales reports for every run, as (run_id, report, item, value)."""
    orders = loads.where("source_table = 'orders'")
    completed = orders.where(F.col("status") == COMPLETED)
    value = F.sum("total_amount").cast("decimal(20,2)").alias("value")
    # Totals per run and key go into the joins, not orders.
    products = loads.where("source_table = 'products'").select("run_id", "product_id", F.col("category").alias("item"))
    revenue = (completed.groupBy("run_id", "product_id").agg(F.sum("total_amount").alias("total_amount"))
               .join(products, ["run_id", "product_id"]).groupBy("run_id", "item").agg(value))
    customers = loads.where("source_table = 'customers'").select("run_id", "customer_id")
    spent = completed.groupBy("run_id", "customer_id").agg(value).join(customers, ["run_id", "customer_id"])
    best = Window.partitionBy("run_id").orderBy(F.col("value").desc_nulls_first(), "customer_id")
    top = spent.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    statuses = orders.groupBy("run_id", F.col("status").alias("item")).agg(F.count("*").cast("decimal(20,2)").alias("value"))
    months = completed.groupBy("run_id", month_key("order_date").alias("item")).agg(value)
    parts = {"revenue_by_category": revenue, "top_customers": top.withColumn("item", F.col("customer_id").cast("string")),
             "status_counts": statuses, "month_over_month_revenue": months}
    out = None
    for name, part in parts.items():
        part = part.select("run_id", F.lit(name).alias("report"), "item", "value")
        out = part if out is None else out.unionByName(part)
    return out


def update_report_history(loads: DataFrame, runs: DataFrame, path: str) -> DataFrame:
    """Bring the reports at ``path`` up to date; returns one row per run, report and item that is in
    the run's report or in that of the run before, with both values and the change.

    Each update adds one part to the stored figures, however many runs it brings. The stored runs
    name their part, so what an update that stopped half-way left behind is not read."""
    spark = loads.sparkSession
    known = stored(spark, f"{path}/loaded", RUNS)
    new = written(runs.select("run_id").distinct().join(known, "run_id", "left_anti"), new_work_dir(spark, "new-runs"))
    if not new.isEmpty():
        part = f"p{uuid.uuid4().hex}"
        report_figures(loads.join(F.broadcast(new), "run_id", "left_semi")).write.parquet(f"{path}/values/part={part}")
        _add_runs(new, f"{path}/loaded", part)  # last, so a run that stopped is done again
        known = stored(spark, f"{path}/loaded", RUNS)
    figures = stored(spark, f"{path}/values", FIGURES).join(F.broadcast(known), ["run_id", "part"], "left_semi").drop("part")
    # One row for each run.
    following = known.select("run_id", F.lead("run_id").over(Window.orderBy("run_id")).alias("next"))
    carried = figures.join(F.broadcast(following.where("next is not null")), "run_id").select(
        F.col("next").alias("run_id"), "report", "item", F.lit(None).cast("decimal(20,2)").alias("value"), F.col("value").alias("previous_value"))
    both = figures.withColumn("previous_value", F.lit(None).cast("decimal(20,2)")).unionByName(carried)
    out = both.groupBy("run_id", "report", "item").agg(F.max("value").alias("value"), F.max("previous_value").alias("previous_value"))
    zero = F.lit(0).cast("decimal(20,2)")
    change = F.coalesce("value", zero) - F.coalesce("previous_value", zero)
    return out.withColumn("change", change.cast("decimal(20,2)")).select(*CHANGES)


def _add_runs(new: DataFrame, path: str, part: str | None = None) -> None:
    """One small file for each update."""
    new.select("run_id", F.lit(part).cast("string").alias("part")).coalesce(1).write.mode("append").parquet(path)


def _joined_periods(periods: DataFrame) -> DataFrame:
    """Periods of one record that follow each other with the same values, as one. `first` and `last`
    number the runs without gaps."""
    in_order = Window.partitionBy("source_table", "record_id").orderBy("first")
    follows = (F.lag("last").over(in_order) == F.col("first") - 1) & F.lag("held").over(in_order).eqNullSafe(F.col("held"))
    series = F.sum(F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1)).over(in_order)
    return (periods.withColumn("series", series).groupBy("source_table", "record_id", "series")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.first("held").alias("held")).drop("series"))


def update_record_history(loads: DataFrame, runs: DataFrame, path: str) -> DataFrame:
    """Extend the periods at ``path`` by new runs, which must come after those that it holds; returns one
    row per period in which a customer or product was loaded with the same values by every run.

    ``ended_by`` is 'change', 'removal', or NULL for periods that still last. Only periods that last
    until the latest stored run are read to be extended."""
    spark = loads.sparkSession
    known = stored(spark, f"{path}/loaded", RUNS).select("run_id")
    latest = known.agg(F.max("run_id")).first()[0]
    new = loads if latest is None else loads.where(F.col("run_id") > latest)
    new_runs = runs.select("run_id").distinct()
    new_runs = written(new_runs if latest is None else new_runs.where(F.col("run_id") > latest), new_work_dir(spark, "new-runs"))
    periods = stored(spark, f"{path}/periods", PERIODS)
    runs = known.unionByName(new_runs)
    if not new_runs.isEmpty():
        number = _numbers(runs)
        held = F.struct(*RECORD)
        records = new.where("source_table in ('customers', 'products')").select(
            "source_table", F.coalesce("customer_id", "product_id").alias("record_id"), "run_id", held.alias("held"))
        records = records.join(F.broadcast(number), "run_id").select("source_table", "record_id", F.col("no").alias("first"), F.col("no").alias("last"), "held")
        if latest is not None:
            records = _numbered(periods.where(F.col("last_run_id") == latest), number).unionByName(records)
        ids = number.select(F.col("run_id"), "no")
        extended = (_joined_periods(records)
                    .join(F.broadcast(ids.toDF("first_run_id", "first")), "first").join(F.broadcast(ids.toDF("last_run_id", "last")), "last")
                    .select("source_table", "record_id", "first_run_id", "last_run_id", "held"))
        upsert(extended, f"{path}/periods", ["source_table", "record_id", "first_run_id"], ["last_run_id"])
        _add_runs(new_runs, f"{path}/loaded")
        periods, runs = stored(spark, f"{path}/periods", PERIODS), stored(spark, f"{path}/loaded", RUNS)
    number = _numbers(runs)
    following = F.lead("first").over(Window.partitionBy("source_table", "record_id").orderBy("first"))
    ended = (F.when(F.col("last") == F.lit(number.count()), None).when(F.col("next") == F.col("last") + 1, "change").otherwise("removal"))
    return (_numbered(periods, number, "first_run_id", "last_run_id").withColumn("next", following).withColumn("ended_by", ended)
            .select("source_table", "record_id", "first_run_id", "last_run_id", "ended_by", "held.*"))


def _numbers(runs: DataFrame) -> DataFrame:
    """The runs with `no`, from 1. One row for each run."""
    return runs.select("run_id", F.row_number().over(Window.orderBy("run_id")).alias("no"))


def _numbered(periods: DataFrame, number: DataFrame, *also: str) -> DataFrame:
    first, last = number.toDF("first_run_id", "first"), number.toDF("last_run_id", "last")
    return (periods.join(F.broadcast(first), "first_run_id").join(F.broadcast(last), "last_run_id")
            .select("source_table", "record_id", "first", "last", "held", *also))
