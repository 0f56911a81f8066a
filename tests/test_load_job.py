import pytest
from pyspark.sql import functions as F

from salesflow.plans.load import LoadBlocked, run_validate_load

# Feed rows in these tests are made up for them, malformed values included.
CUST = "line_no bigint, customer_id bigint, name string, email string, address string"
PROD = "line_no bigint, product_id bigint, name string, category string, price string"
ORD = ("line_no bigint, order_id bigint, customer_id bigint, product_id bigint, quantity string, "
       "order_date string, status string, total_amount string")


def feeds(spark, shared_email=False):
    email2 = "a@shop.test" if shared_email else "b@shop.test"
    customers = spark.createDataFrame([(1, 1, "A", "a@shop.test", "x"), (2, 2, "B", email2, "y"),
                                       (3, 2, "B2", "c@shop.test", "y")], CUST)
    products = spark.createDataFrame([(1, 1, "P", "Books", "2.50"), (2, 2, "Q", None, "1.00")], PROD)
    orders = spark.createDataFrame([(1, 1, 1, 1, "2.0", "2025-01-02", "completed", "5.00"),
                                    (2, 2, 2, 2, "1.0", "2025-01-03", "pending", "1.00")], ORD)
    return customers, products, orders


def counts(result):
    return {r.source_table: (r.rows_read, r.rows_loaded, r.rows_rejected) for r in result.counts.collect()}


def test_clean_load_writes_tables_and_reruns_identically(spark, scratch):
    out = f"{scratch}/load"
    first = run_validate_load(*feeds(spark), out_dir=out)
    assert first.loaded
    assert counts(first) == {"customers": (3, 2, 1), "products": (2, 1, 1), "orders": (2, 1, 1), "total": (7, 4, 3)}
    tables = {t: sorted(spark.read.parquet(f"{out}/tables/{t}").collect()) for t in ("customers", "products", "orders")}
    second = run_validate_load(*feeds(spark), out_dir=out)
    assert second.loaded
    again = {t: sorted(spark.read.parquet(f"{out}/tables/{t}").collect()) for t in tables}
    assert again == tables
    dead = spark.read.option("header", True).csv(f"{out}/dead_letter")
    assert dead.columns[:2] == ["source_table", "rejection_reason"] and dead.count() == 3
    assert [r.rejection_reason for r in dead.collect()] == ["Duplicate customer_id", "Null category",
                                                             "Orphan product_id"]


def test_violation_blocks_every_table_write(spark, scratch):
    out = f"{scratch}/load"
    with pytest.raises(LoadBlocked) as err:
        run_validate_load(*feeds(spark, shared_email=True), out_dir=out)
    assert ("customers", "unique_email", 2) in err.value.violations
    assert {r.source_table: r.rows_read for r in err.value.counts.collect()}["total"] == 7
    with pytest.raises(Exception):
        spark.read.parquet(f"{out}/tables/customers").collect()
    result = run_validate_load(*feeds(spark, shared_email=True), out_dir=out, fail_on_violation=False)
    assert not result.loaded
    assert counts(result)["customers"] == (3, 2, 1)


def test_dead_letter_replaced_when_nothing_is_rejected(spark, scratch):
    out = f"{scratch}/load"
    run_validate_load(*feeds(spark), out_dir=out)
    customers = spark.createDataFrame([(1, 1, "A", "a@shop.test", "x")], CUST)
    products = spark.createDataFrame([(1, 1, "P", "Books", "2.50")], PROD)
    orders = spark.createDataFrame([(1, 1, 1, 1, "2.0", "2025-01-02", "completed", "5.00")], ORD)
    run_validate_load(customers, products, orders, out_dir=out)
    assert spark.read.option("header", True).csv(f"{out}/dead_letter").count() == 0
    assert spark.read.parquet(f"{out}/tables/orders").where(F.col("order_id") == 2).count() == 0
