"""The sales report over the loaded tables: revenue by category, top customers,
order counts by status and month-over-month revenue, and their rendering as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import month_key
from salesflow.functions.numbers import percent_change
from salesflow.operators.ranking import rank_by

COMPLETED = "completed"

# Section titles of the rendered report, in order.
SECTION_TITLES = [
    "Revenue by Product Category",
    "Top 5 Customers by Spend",
    "Orders Count by Status",
    "Month-over-Month Revenue Change",
]


def _completed(orders: DataFrame) -> DataFrame:
    # Exact comparison: ' Completed ' passed validation but is not revenue.
    return orders.where(F.col("status") == COMPLETED)


def revenue_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Completed revenue per category, highest first, NULL totals first.

    Orders are summed per product before the join, so the join sees one row per
    product however often it sells; the category sum then merges those partials.
    """
    per_product = _completed(orders).groupBy("product_id").agg(F.sum("total_amount").alias("_rev"))
    joined = per_product.join(products.select("product_id", "category"), "product_id")
    return (joined.groupBy("category").agg(F.sum("_rev").cast("decimal(20,2)").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("category").asc_nulls_first()))


def top_customers(orders: DataFrame, customers: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest completed spend; NULL totals sort first."""
    spend = _completed(orders).groupBy("customer_id").agg(
        F.sum("total_amount").cast("decimal(20,2)").alias("total_spent"))
    joined = spend.join(customers.select("customer_id", "name"), "customer_id")
    return (joined.orderBy(F.col("total_spent").desc_nulls_first(), F.col("customer_id").asc())
            .limit(k).select("customer_id", "name", "total_spent"))


def status_counts(orders: DataFrame) -> DataFrame:
    """Orders per stored status text, compared exactly, most frequent first."""
    return (orders.groupBy("status").agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.desc("order_count"), F.col("status").asc_nulls_first()))


def month_over_month_revenue(orders: DataFrame) -> DataFrame:
    """Completed revenue per month with the change from the previous month present.

    Months without completed orders are absent, so a month compares with the last
    month that had revenue rows. The window runs over one row per month.
    """
    monthly = (_completed(orders).groupBy(month_key("order_date").alias("month"))
               .agg(F.sum("total_amount").cast("decimal(20,2)").alias("monthly_revenue")))
    w = Window.orderBy(F.col("month").asc_nulls_last())
    prev = F.lag("monthly_revenue").over(w)
    return (monthly.select("month", "monthly_revenue", prev.alias("prev_month_revenue"))
            .withColumn("revenue_change_pct", percent_change("monthly_revenue", "prev_month_revenue"))
            .orderBy(F.col("month").asc_nulls_last()))


def completed_by_customer(orders: DataFrame) -> DataFrame:
    """Last date, number and total of each customer's dated completed orders."""
    return (_completed(orders).where(F.col("order_date").isNotNull()).groupBy("customer_id")
            .agg(F.max("order_date").alias("last_date"), F.count("*").alias("frequency"),
                 F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("monetary")))


def customer_segments(spend: DataFrame) -> DataFrame:
    """Scores from 1 (worst) to 5 for recency, frequency and value, from ``completed_by_customer``.

    A score is the fifth of all customers that lies below the customer; equal values share it.
    ``spend`` is read several times, so pass a written table.
    """
    customers, latest = spend.agg(F.count("*"), F.max("last_date")).first()
    out = spend.withColumn("recency_days", F.date_diff(F.lit(latest), "last_date"))
    for measure, value, descending in (("recency", "recency_days", True), ("frequency", "frequency", False),
                                       ("monetary", "monetary", False)):
        worse = F.col("_rank").cast("bigint") - 1
        out = rank_by(out, value, "_rank", descending=descending).withColumn(
            f"{measure}_score", (F.floor(worse * 5 / F.lit(max(customers, 1))) + 1).cast("int")).drop("_rank")
    return out.select("customer_id", "recency_days", "frequency", "monetary",
                      "recency_score", "frequency_score", "monetary_score")


def csv_field(c: Column) -> Column:
    """A value as a CSV field: NULL is empty; text with a comma, quote, CR or LF is quoted."""
    s = c.cast("string")
    needs_quotes = s.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(s.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(s)


def render_section(df: DataFrame, section_no: int, title: str, order: Sequence[Column],
                   blank_after: bool) -> DataFrame:
    """Lines of one section: title, header, one line per row, optionally a blank line.

    Report frames are aggregates of at most a few hundred rows (categories, statuses,
    months, five customers), so numbering them in one window is cheap.
    """
    spark = df.sparkSession
    fixed = [(section_no, 1, f"=== {title} ==="), (section_no, 2, ",".join(df.columns))]
    head = spark.createDataFrame(fixed, "section_no int, line_no int, line string")
    body = df.withColumn("line", F.concat_ws(",", *[csv_field(F.col(c)) for c in df.columns]))
    numbered = body.select(F.lit(section_no).alias("section_no"),
                           (F.row_number().over(Window.orderBy(*order)) + 2).cast("int").alias("line_no"),
                           "line")
    out = head.unionByName(numbered)
    if blank_after:
        blank = numbered.agg((F.coalesce(F.max("line_no"), F.lit(2)) + 1).cast("int").alias("line_no"))
        out = out.unionByName(blank.select(F.lit(section_no).alias("section_no"), "line_no", F.lit("").alias("line")))
    return out


def sales_report(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The four sections as (section_no, line_no, line)."""
    rev = revenue_by_category(orders, products)
    top = top_customers(orders, customers)
    sts = status_counts(orders)
    mom = month_over_month_revenue(orders)
    sections = [
        (rev, [F.col("total_revenue").desc_nulls_first(), F.col("category").asc_nulls_first()]),
        (top, [F.col("total_spent").desc_nulls_first(), F.col("customer_id").asc()]),
        (sts, [F.desc("order_count"), F.col("status").asc_nulls_first()]),
        (mom, [F.col("month").asc_nulls_last()]),
    ]
    out = None
    for i, ((df, order), title) in enumerate(zip(sections, SECTION_TITLES), start=1):
        part = render_section(df, i, title, order, blank_after=i < len(sections))
        out = part if out is None else out.unionByName(part)
    return out


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report lines in order as one UTF-8 text file under ``path``."""
    (lines.repartition(1).sortWithinPartitions("section_no", "line_no").select("line")
     .write.mode("overwrite").text(path))
