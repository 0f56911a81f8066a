from pyspark.sql import functions as F

from salesflow.plans import feeds, reports

# Feed rows in these tests are made up for them, malformed values included.
CUST = "line_no bigint, customer_id bigint, name string, email string, address string"
PROD = "line_no bigint, product_id bigint, name string, category string, price string"
ORD = ("line_no bigint, order_id bigint, customer_id bigint, product_id bigint, quantity string, "
       "order_date string, status string, total_amount string")


def reasons(df, key="line_no"):
    return {r[key]: r["rejection_reason"] for r in df.collect()}


def test_first_row_of_a_key_wins_even_when_it_fails(spark):
    # Key 7: a bad email first, a good one later; the later one is still the duplicate.
    customers = spark.createDataFrame([(1, 7, "A", "bad-email", "x"), (2, 7, "B", "b@shop.test", "y"),
                                       (3, None, "C", "c@shop.test", "z"), (4, None, "D", "d@shop.test", "z"),
                                       (5, 8, "E", "\t", "w"), (6, 9, "F", "n/a", "w"),
                                       (7, 10, "G", "a@b..c", "w"), (8, 11, "H", " g@shop.test", "w")], CUST)
    got = reasons(feeds.validate_customers(customers))
    assert got == {1: "Malformed email", 2: "Duplicate customer_id", 3: "Null customer_id", 4: "Null customer_id",
                   5: "Null or empty email", 6: "Null or empty email", 7: None, 8: "Malformed email"}
    orders = spark.createDataFrame([(1, 100, 7, 1, "1.0", "2025-01-01", "completed", "10.00")], ORD)
    products = spark.createDataFrame([(1, 1, "P", "Books", "1.00")], PROD)
    v = feeds.validate_feeds(customers, products, orders)
    assert reasons(v.orders) == {1: "Orphan customer_id"}


def test_later_line_in_file_order_is_the_duplicate(spark):
    # Lines arrive out of position order across partitions; the smaller line number wins.
    rows = [(i, 1000 + (i % 50), "P", "Books", "1.00") for i in range(200, 0, -1)]
    products = spark.createDataFrame(rows, PROD).repartition(7)
    got = reasons(feeds.validate_products(products))
    assert all(got[i] is None for i in range(1, 51))
    assert all(got[i] == "Duplicate product_id" for i in range(51, 201))


def test_missing_and_unparseable_numbers_pass(spark):
    products = spark.createDataFrame([(1, 1, "P", "Books", None), (2, 2, "P", "Books", "abc"),
                                      (3, 3, "P", "Books", "0"), (4, 4, "P", "Books", "-0.001"),
                                      (5, 5, "P", "NA", "1.00"), (6, 6, "P", " books ", "1.00"),
                                      (7, 7, "P", " ", "1.00"), (8, None, "P", None, "-5")], PROD)
    assert reasons(feeds.validate_products(products)) == {
        1: None, 2: None, 3: None, 4: "Negative price", 5: "Null category", 6: None, 7: "Null category",
        8: "Null product_id"}


def test_order_rules_in_order(spark):
    customers = spark.createDataFrame([(1, 1, "A", "a@shop.test", "x")], CUST)
    products = spark.createDataFrame([(1, 1, "P", "Books", "1.00")], PROD)
    orders = spark.createDataFrame([
        (1, 10, 1, 1, "3.0", "2025-01-01", " Completed ", "5.00"),
        (2, 10, 1, 1, "3.0", "2025-01-01", "completed", "5.00"),
        (3, None, 1, 1, "3.0", "2025-01-01", "completed", "5.00"),
        (4, 11, 1, 1, "NaN", "2025-01-01", "completed", "5.00"),
        (5, 12, 1, 1, "-2", "2025-01-01", None, "5.00"),
        (6, 13, 1, 1, "-2", "2025-01-01", "refunded", "-1"),
        (7, 14, 1, 1, "0.0", "2025-01-01", "pending ", "-0.001"),
        (8, 15, None, 1, "2.7", "2025-01-01", "shipped", "n/a"),
        (9, 16, 1, 99, "2.7", "2025-01-01", "shipped", "1,250.00"),
        (10, 17, 1, 1, "2.7", "13/04/2025", "PENDING", "12.345"),
    ], ORD)
    v = feeds.validate_feeds(customers, products, orders)
    assert reasons(v.orders) == {1: None, 2: "Duplicate order_id", 3: "Null order_id", 4: "Null quantity",
                                 5: "Invalid status", 6: "Invalid status", 7: "Negative total_amount",
                                 8: "Orphan customer_id", 9: "Orphan product_id", 10: None}
    typed = {r.order_id: r for r in feeds.typed_orders(v.orders).collect()}
    assert typed[17].quantity == 2 and typed[17].order_date is None and str(typed[17].total_amount) == "12.35"
    assert typed[17].status == "PENDING" and typed[10].status == " Completed "
    # ' Completed ' was accepted but is not completed revenue, and is its own status.
    counts = {r.status: r.order_count for r in reports.status_counts(feeds.typed_orders(v.orders)).collect()}
    assert counts == {" Completed ": 1, "PENDING": 1}
    rev = reports.revenue_by_category(feeds.typed_orders(v.orders), feeds.typed_products(v.products)).collect()
    assert rev == []


def test_read_equals_accepted_plus_rejected_and_accepted_revalidate(spark):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    v = feeds.validated_feeds(spark, base)
    counts = {r.source_table: r for r in feeds.load_counts(v).collect()}
    for t in ("customers", "products", "orders", "total"):
        assert counts[t].rows_read == counts[t].rows_loaded + counts[t].rows_rejected
    accepted = v.customers.where(F.col("accepted")).drop("accepted", "rejection_reason")
    again = feeds.validate_customers(accepted)
    assert again.where(~F.col("accepted")).count() == 0


def test_both_membership_paths_agree(spark):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    c, p, o = feeds.read_feeds(spark, base)
    broadcast = feeds.order_validation(feeds.validate_feeds(c, p, o)).collect()
    spark.conf.set(feeds.BROADCAST_KEYS_KEY, "0")
    try:
        shuffled = feeds.order_validation(feeds.validate_feeds(c, p, o)).collect()
    finally:
        spark.conf.unset(feeds.BROADCAST_KEYS_KEY)
    assert sorted(broadcast) == sorted(shuffled)


def test_orders_with_few_faults_are_not_shuffled_however_many_parents_there_are(spark):
    customers = spark.range(1, 101).selectExpr("id line_no", "id customer_id", "'A' name", "concat('a', id, '@shop.test') email", "'x' address")
    products = spark.range(1, 101).selectExpr("id line_no", "id product_id", "'P' name", "'Books' category", "'1.00' price")
    orders = spark.range(1, 201).selectExpr("id line_no", "if(id = 9, 8, id) order_id", "id % 101 customer_id", "id % 100 + 1 product_id",
                                            "'1' quantity", "'2025-01-01' order_date", "'pending' status", "'5.00' total_amount")
    spark.conf.set(feeds.BROADCAST_KEYS_KEY, "10")
    try:
        tagged = feeds.validate_feeds(customers, products, orders).orders
    finally:
        spark.conf.unset(feeds.BROADCAST_KEYS_KEY)
    assert "hashpartitioning" not in tagged._jdf.queryExecution().executedPlan().toString()
    assert {k: v for k, v in reasons(tagged).items() if v} == {9: "Duplicate order_id", 101: "Orphan customer_id"}
