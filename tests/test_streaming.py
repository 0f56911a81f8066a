"""Streams stopped and restarted part-way end with the batch jobs' results."""

import os
import pathlib

from pyspark.sql import functions as F

from salesflow.operators.windows import slice_bounds, slice_index
from salesflow.plans import catalogue, feeds
from salesflow.sources.tables import SCHEMAS, read_table
from salesflow.streaming.catalogue import current_catalogue, start_catalogue_stream
from salesflow.streaming.orders import compare_rejects, start_order_validation_stream, stream_outcomes
from salesflow.plans.oracle_sql import statements
from salesflow.streaming.payments import current_totals, start_daily_totals_stream
from tests.oracle import diff


def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def land(df, order_col, files, dest, start, stop):
    bounds = slice_bounds(df, order_col, files)
    tagged = df.withColumn("_c", slice_index(df, order_col, bounds, nulls_first=True))
    for i in range(start, stop):
        part = tagged.where(F.col("_c") == i - 1).drop("_c")
        part.coalesce(1).write.mode("overwrite").parquet(f"{dest}/chunk_{i:03d}")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_order_stream_restart_matches_batch(spark, scratch):
    orders = read_table(spark, base(), "order_feed")
    cust, prod = read_table(spark, base(), "customer_feed"), read_table(spark, base(), "product_feed")
    landing, work = f"{scratch}/landing", f"{scratch}/job"
    land(orders, "line_no", 4, landing, 0, 3)
    start_order_validation_stream(spark, f"{landing}/*", cust, prod, work).awaitTermination()
    land(orders, "line_no", 4, landing, 3, 6)
    start_order_validation_stream(spark, f"{landing}/*", cust, prod, work).awaitTermination()
    got = stream_outcomes(spark, work)
    exp = feeds.order_validation(feeds.validated_feeds(spark, base()))
    assert got.count() == orders.count()
    assert same(got, exp)
    dead = spark.read.parquet(f"{work}/dead_letter")
    assert dead.columns[:2] == ["source_table", "rejection_reason"]
    assert same(dead.drop("batch", "line_no"), feeds.dead_letter(feeds.validated_feeds(spark, base()))
                .where(F.col("source_table") == "orders"))
    both = compare_rejects(spark, work, feeds.validated_feeds(spark, base()).orders)
    assert both.count() == dead.count() == both.select("line_no").distinct().count() > 0
    assert both.where("stream_reason is distinct from batch_reason or batch_id is null").count() == 0


def test_order_stream_keeps_seen_ids_on_disk(spark, scratch):
    # Orders made up for the test: ids 0 to 49 arrive twice, in two files.
    def orders(first_line):
        return spark.range(first_line, first_line + 50).selectExpr(
            "id as line_no", "id % 50 as order_id", "1L as customer_id", "1L as product_id", "'1.0' as quantity",
            "'2025-01-01' as order_date", "'shipped' as status", "'5.00' as total_amount")

    cust = spark.createDataFrame([(1, 1, "Ann", "ann@example.com", "")], SCHEMAS["customer_feed"])
    prod = spark.createDataFrame([(1, 1, "Pen", "Books", "5.00")], SCHEMAS["product_feed"])
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    for i in range(2):
        orders(50 * i).coalesce(1).write.parquet(f"{scratch}/landing/chunk_{i}")
        stream = start_order_validation_stream(spark, f"{scratch}/landing/*", cust, prod, f"{scratch}/job")
        stream.awaitTermination()
        state = stream.lastProgress["stateOperators"][0]
        assert any(name.startswith("rocksdb") for name in state["customMetrics"]) and state["numRowsTotal"] == 50
    saved = {file.suffix for file in pathlib.Path(scratch, "job/checkpoint/state").rglob("*") if file.is_file()}
    assert ".changelog" in saved  # each micro-batch saves what it added, not all ids again
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
    got = stream_outcomes(spark, f"{scratch}/job")
    assert got.where("accepted and line_no < 50").count() == 50
    assert got.where("rejection_reason = 'Duplicate order_id' and line_no >= 50").count() == 50


def test_payment_totals_stream_restart_matches_batch(spark, scratch):
    pay = read_table(spark, base(), "payment_log")
    landing, work = f"{scratch}/landing", f"{scratch}/job"
    land(pay, "recorded_at", 5, landing, 0, 2)
    start_daily_totals_stream(spark, f"{landing}/*", work).awaitTermination()
    land(pay, "recorded_at", 5, landing, 2, 7)
    start_daily_totals_stream(spark, f"{landing}/*", work).awaitTermination()
    got = current_totals(spark, work)
    exp = pay.groupBy("payment_date", "method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.when(F.col("status") == "Completed", F.col("amount"))).cast("decimal(20,2)").alias("completed_amount"))
    assert same(got, exp)


def test_catalogue_stream_out_of_order_matches_batch(spark, scratch):
    pulls = read_table(spark, base(), "catalogue_pulls")
    landing, work = f"{scratch}/landing", f"{scratch}/job"
    # Newest pulls land first: older responses must not overwrite them.
    desc = pulls.withColumn("_neg", -F.col("pull_id"))
    land(desc, "_neg", 4, landing, 0, 3)
    start_catalogue_stream(spark, f"{landing}/*", work).awaitTermination()
    land(desc, "_neg", 4, landing, 3, 6)
    start_catalogue_stream(spark, f"{landing}/*", work).awaitTermination()
    assert same(current_catalogue(spark, work), catalogue.catalogue_current(pulls))


def test_future_payment_does_not_hide_later_ones(spark, scratch):
    import datetime as dt
    from decimal import Decimal
    # Made-up payments: the first is dated years ahead, the others arrive after it and a restart.
    def put(name, day, amount):
        row = (1, 1, 1, Decimal(amount), day, "Cash", "Completed", dt.datetime(2025, 3, 1))
        spark.createDataFrame([row], SCHEMAS["payment_log"]).write.parquet(f"{scratch}/landing/{name}")
    put("a", dt.date(2031, 1, 1), "5.00")
    start_daily_totals_stream(spark, f"{scratch}/landing/*", f"{scratch}/job").awaitTermination()
    put("b", dt.date(2025, 3, 1), "2.00")
    put("c", dt.date(2025, 3, 1), "3.00")
    start_daily_totals_stream(spark, f"{scratch}/landing/*", f"{scratch}/job").awaitTermination()
    got = {r.payment_date.year: (r.payments, r.completed_amount) for r in current_totals(spark, f"{scratch}/job").collect()}
    assert got == {2031: (1, Decimal("5.00")), 2025: (2, Decimal("5.00"))}
