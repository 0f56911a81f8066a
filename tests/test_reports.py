from decimal import Decimal

import datetime as dt

from salesflow.plans import reports

# Feed rows in these tests are made up for them, malformed values included.
ORDERS = "order_id bigint, customer_id bigint, product_id bigint, quantity int, order_date date, status string, total_amount decimal(10,2)"


def test_month_over_month_skips_empty_months(spark):
    d = dt.date
    orders = spark.createDataFrame([
        (1, 1, 1, 1, d(2025, 1, 5), "completed", Decimal("100.00")),
        (2, 1, 1, 1, d(2025, 3, 5), "completed", Decimal("150.00")),
        (3, 1, 1, 1, d(2025, 4, 5), "completed", Decimal("0.00")),
        (4, 1, 1, 1, d(2025, 5, 5), "completed", Decimal("50.00")),
        (5, 1, 1, 1, d(2025, 2, 5), "pending", Decimal("999.00")),
    ], ORDERS)
    rows = [(r.month, r.revenue_change_pct) for r in reports.month_over_month_revenue(orders).collect()]
    assert rows == [("2025-01", None), ("2025-03", Decimal("50.00")), ("2025-04", Decimal("-100.00")),
                    ("2025-05", None)]


def test_top_customers_null_totals_first(spark):
    orders = spark.createDataFrame([
        (1, 1, 1, 1, None, "completed", None), (2, 2, 1, 1, None, "completed", Decimal("5.00")),
        (3, 3, 1, 1, None, "completed", Decimal("9.00")),
    ], ORDERS)
    customers = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "customer_id bigint, name string")
    assert [r.customer_id for r in reports.top_customers(orders, customers).collect()] == [1, 3, 2]


def test_sales_report_lines(spark):
    orders = spark.createDataFrame([
        (1, 1, 1, 1, dt.date(2025, 1, 5), "completed", Decimal("100.50")),
        (2, 2, 2, 1, dt.date(2025, 2, 5), "completed", Decimal("10.00")),
        (3, 2, 2, 1, None, "pending", Decimal("1.00")),
    ], ORDERS)
    products = spark.createDataFrame([(1, "P", 'Home, "Kitchen"', Decimal("1.00")), (2, "Q", "Books", None)],
                                     "product_id bigint, name string, category string, price decimal(10,2)")
    customers = spark.createDataFrame([(1, "Ann, Lee"), (2, "Bo")], "customer_id bigint, name string")
    lines = [(r.section_no, r.line_no, r.line)
             for r in reports.sales_report(orders, products, customers).orderBy("section_no", "line_no").collect()]
    assert lines == [
        (1, 1, "=== Revenue by Product Category ==="), (1, 2, "category,total_revenue"),
        (1, 3, '"Home, ""Kitchen""",100.50'), (1, 4, "Books,10.00"), (1, 5, ""),
        (2, 1, "=== Top 5 Customers by Spend ==="), (2, 2, "customer_id,name,total_spent"),
        (2, 3, '1,"Ann, Lee",100.50'), (2, 4, "2,Bo,10.00"), (2, 5, ""),
        (3, 1, "=== Orders Count by Status ==="), (3, 2, "status,order_count"), (3, 3, "completed,2"),
        (3, 4, "pending,1"), (3, 5, ""),
        (4, 1, "=== Month-over-Month Revenue Change ==="),
        (4, 2, "month,monthly_revenue,prev_month_revenue,revenue_change_pct"),
        (4, 3, "2025-01,100.50,,"), (4, 4, "2025-02,10.00,100.50,-90.05"),
    ]


def test_report_file_is_written_in_order(spark, scratch):
    lines = spark.createDataFrame([(2, 1, "c"), (1, 2, "b"), (1, 1, "a")], "section_no int, line_no int, line string")
    reports.write_report(lines, f"{scratch}/report")
    assert [r.value for r in spark.read.text(f"{scratch}/report").collect()] == ["a", "b", "c"]
