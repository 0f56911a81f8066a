"""Storefront order ledger: stages, order sequences, names and monthly customer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import month_key
from salesflow.operators.skew import lookup_join_checked
from salesflow.operators.windows import row_number_by
from salesflow.plans.profiles import profile_names
from salesflow.sinks.partitions import replace_partitions, stored


def order_stage(ledger: DataFrame) -> DataFrame:
    """'Completed' for exactly 'shipped', 'In Progress' for exactly 'pending', else 'Other'."""
    stage = (F.when(F.col("status") == "shipped", "Completed")
             .when(F.col("status") == "pending", "In Progress").otherwise("Other"))
    return ledger.select("order_id", stage.alias("order_stage"))


def customer_order_sequence(ledger: DataFrame) -> DataFrame:
    """Each customer's orders numbered 1, 2, ... by date then order id."""
    order = [F.col("order_date").asc_nulls_first(), F.col("order_id").asc()]
    return row_number_by(ledger.select("customer_id", "order_id", "order_date"), "customer_id", order,
                         "row_num")


def customer_orders(ledger: DataFrame, docs: DataFrame) -> DataFrame:
    """Ledger orders of customers that have a profile, with the profile name."""
    names = profile_names(docs)
    orders = ledger.select("customer_id", "order_id", "order_date")
    joined = lookup_join_checked(orders, names, "customer_id", "inner", hot_source=ledger)
    return joined.select("customer_id", "firstname", "lastname", "order_id", "order_date")


def approx_distinct_customers_by_month(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per order month (HyperLogLog++, ``rsd`` error)."""
    return (ledger.groupBy(month_key("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers")))


MONTH_SUMMARIES = "customers binary, month string"


def store_month_summaries(ledger: DataFrame, path: str) -> None:
    """Store one sketch of the ordering customers per order month under ``path``, in place of those of
    the same months. A sketch has at most some 10 KB, however many customers ordered."""
    rows = ledger.where(F.col("order_date").isNotNull()).groupBy(month_key("order_date").alias("month")).agg(
        F.hll_sketch_agg("customer_id", 14).alias("customers"))
    replace_partitions(rows.select("customers", "month"), path, "month")


def active_customers_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Estimated number of different customers who ordered from one month to another, for every pair of
    stored months. Sketches are merged, so no order is read again; the standard error is 0.8%."""
    months = stored(spark, path, MONTH_SUMMARIES).select("month", "customers")
    names = [r[0] for r in months.select("month").orderBy("month").collect()]
    begun = F.filter(F.array(*map(F.lit, names)).cast("array<string>"), lambda first: first <= F.col("month"))
    so_far = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = months.select("month", "customers", F.explode(begun).alias("from_month")).select(
        "from_month", F.col("month").alias("to_month"), F.hll_union_agg("customers").over(so_far).alias("all"))
    return merged.select("from_month", "to_month", F.hll_sketch_estimate("all").cast("double").alias("customers"))


def customer_retention(ledger: DataFrame) -> DataFrame:
    """Per month of first orders and months since: how many of those customers ordered, and their share."""
    orders = (ledger.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("_m")).distinct())
    # At most one row per customer and month, so no customer is large here.
    first = F.min("_m").over(Window.partitionBy("customer_id"))
    active = (orders.withColumn("_first", first).groupBy("_first", (F.col("_m") - F.col("_first")).alias("months_since"))
              .agg(F.count("*").alias("customers")))
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("_first"))
    month = F.format_string("%04d-%02d", F.floor(F.col("_first") / 12), F.col("_first") % 12 + 1)
    return active.select(month.alias("cohort_month"), "months_since", "customers", (F.col("customers") / cohort).alias("share"))
