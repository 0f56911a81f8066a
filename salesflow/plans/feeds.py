"""Validation of the raw customer, product and order feeds, and the typed tables.

Rules run in a fixed order and the first failure names the rejection reason. The
reason strings are part of the output and must not change.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import feed_date, month_key
from salesflow.functions.numbers import money, money_out_of_range, number, truncated_int
from salesflow.functions.text import is_blank, is_missing, matches_email, ustrip
from salesflow.operators.validation import ACCEPTED, REASON, Rule, mark_known, mark_later_copies, tag
from salesflow.session import conf_int, written
from salesflow.sources.tables import read_table

# Order statuses accepted by the order rules (compared lower-cased and stripped).
VALID_STATUSES = ["completed", "pending", "cancelled", "shipped"]

# Column lengths of the target tables, in characters.
MAX_LENGTHS = {
    "customers": {"name": 100, "email": 255, "address": 255},
    "products": {"name": 255, "category": 100},
    "orders": {"status": 50},
}

# Columns of the dead-letter dataset, in order.
DEAD_LETTER_COLUMNS = [
    "source_table", "rejection_reason", "customer_id", "name", "email", "address", "product_id",
    "category", "price", "order_id", "quantity", "order_date", "status", "total_amount",
]

# Rejection reasons per table, in rule order.
CUSTOMER_REASONS = ["Null customer_id", "Duplicate customer_id", "Null or empty email", "Malformed email"]
PRODUCT_REASONS = ["Null product_id", "Duplicate product_id", "Null category", "Negative price"]
ORDER_REASONS = ["Null order_id", "Duplicate order_id", "Null quantity", "Invalid status",
                 "Negative total_amount", "Orphan customer_id", "Orphan product_id"]


def _negative(c) -> F.Column:
    return F.coalesce(number(c) < 0, F.lit(False))


def validate_customers(feed: DataFrame) -> DataFrame:
    """Feed rows with ``accepted`` and ``rejection_reason``."""
    d = mark_later_copies(feed, "customer_id", "line_no", "_dup", _broadcast_keys(feed))
    rules = [
        Rule(CUSTOMER_REASONS[0], F.col("customer_id").isNull()),
        Rule(CUSTOMER_REASONS[1], F.col("_dup")),
        Rule(CUSTOMER_REASONS[2], is_blank("email")),
        Rule(CUSTOMER_REASONS[3], ~matches_email("email")),
    ]
    return tag(d, rules).drop("_dup")


def validate_products(feed: DataFrame) -> DataFrame:
    d = mark_later_copies(feed, "product_id", "line_no", "_dup", _broadcast_keys(feed))
    rules = [
        Rule(PRODUCT_REASONS[0], F.col("product_id").isNull()),
        Rule(PRODUCT_REASONS[1], F.col("_dup")),
        Rule(PRODUCT_REASONS[2], is_blank("category")),
        Rule(PRODUCT_REASONS[3], _negative("price")),
    ]
    return tag(d, rules).drop("_dup")


def validate_orders(feed: DataFrame, customer_ids: DataFrame, product_ids: DataFrame,
                    prior_first_lines: DataFrame | None = None) -> DataFrame:
    """Order rows checked against the accepted customer and product ids.

    ``customer_ids`` and ``product_ids`` are one-column frames of accepted keys.
    ``prior_first_lines`` (order_id, line_no) lists first occurrences already seen
    in earlier parts of the same feed, for validating a feed piece by piece.
    """
    most = _broadcast_keys(feed)
    d = mark_later_copies(feed, "order_id", "line_no", "_dup", most, prior=prior_first_lines)
    d = mark_known(d, "customer_id", "line_no", customer_ids, "_known_customer", most, source=feed)
    d = mark_known(d, "product_id", "line_no", product_ids, "_known_product", most, source=feed)
    status_ok = F.coalesce(F.lower(ustrip("status")).isin(VALID_STATUSES), F.lit(False))
    rules = [
        Rule(ORDER_REASONS[0], F.col("order_id").isNull()),
        Rule(ORDER_REASONS[1], F.col("_dup")),
        Rule(ORDER_REASONS[2], is_missing("quantity")),
        Rule(ORDER_REASONS[3], ~status_ok),
        Rule(ORDER_REASONS[4], _negative("total_amount")),
        Rule(ORDER_REASONS[5], ~F.col("_known_customer")),
        Rule(ORDER_REASONS[6], ~F.col("_known_product")),
    ]
    # The membership flags stay (underscored) for the pre-load foreign-key audit.
    return tag(d, rules).drop("_dup")


BROADCAST_KEYS_KEY = "salesflow.broadcast.maxKeys"
DEFAULT_BROADCAST_KEYS = 2_000_000


def _broadcast_keys(feed: DataFrame) -> int:
    """How many keys with a fault are broadcast at most."""
    return conf_int(feed.sparkSession, BROADCAST_KEYS_KEY, DEFAULT_BROADCAST_KEYS)


@dataclass
class ValidatedFeeds:
    """The three tagged feeds. Orders are checked against accepted parents."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame

    def persist(self) -> "ValidatedFeeds":
        return ValidatedFeeds(self.customers.persist(), self.products.persist(), self.orders.persist())


def validate_feeds(customer_feed: DataFrame, product_feed: DataFrame, order_feed: DataFrame) -> ValidatedFeeds:
    customers = validate_customers(customer_feed)
    products = validate_products(product_feed)
    orders = validate_orders(order_feed, accepted_ids(customers, "customer_id"),
                             accepted_ids(products, "product_id"))
    return ValidatedFeeds(customers, products, orders)


def written_feeds(customer_feed: DataFrame, product_feed: DataFrame, order_feed: DataFrame,
                  path: str) -> ValidatedFeeds:
    """``validate_feeds`` with each tagged feed written once under ``path`` and read back, for
    jobs that use them several times. Parents come first, so orders are checked against the
    written ones."""
    customers = written(validate_customers(customer_feed), f"{path}/customers")
    products = written(validate_products(product_feed), f"{path}/products")
    orders = validate_orders(order_feed, accepted_ids(customers, "customer_id"), accepted_ids(products, "product_id"))
    return ValidatedFeeds(customers, products, written(orders, f"{path}/orders"))


def accepted_ids(validated: DataFrame, key: str) -> DataFrame:
    return validated.where(F.col(ACCEPTED)).select(key)


def read_feeds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, base_dir, "customer_feed"), read_table(spark, base_dir, "product_feed"),
            read_table(spark, base_dir, "order_feed"))


def validated_feeds(spark: SparkSession, base_dir: str) -> ValidatedFeeds:
    return validate_feeds(*read_feeds(spark, base_dir))


# Typed tables, as the load writes them.

def typed_customers(customers_validated: DataFrame, *also: str) -> DataFrame:
    """Accepted customers. This and the next two also keep the columns ``also``."""
    return customers_validated.where(F.col(ACCEPTED)).select(*also, "customer_id", "name", "email", "address")


def typed_products(products_validated: DataFrame, *also: str) -> DataFrame:
    """Accepted products; price rounded half away from zero to cents, NULL when no number."""
    return products_validated.where(F.col(ACCEPTED)).select(
        *also, "product_id", "name", "category", money("price").alias("price"))


def typed_orders(orders_validated: DataFrame, *also: str) -> DataFrame:
    """Accepted orders: quantity truncated toward zero, strict dates, status as sent."""
    return orders_validated.where(F.col(ACCEPTED)).select(
        *also, "order_id", "customer_id", "product_id",
        truncated_int("quantity").alias("quantity"),
        feed_date("order_date").alias("order_date"),
        "status",
        money("total_amount").alias("total_amount"))


# Per-row outcome queries.

def customer_validation(customer_feed: DataFrame) -> DataFrame:
    """Every raw customer row: accepted, or the reason of the first rule it fails."""
    return validate_customers(customer_feed).select("line_no", "customer_id", ACCEPTED, REASON)


def product_validation(product_feed: DataFrame) -> DataFrame:
    """Every raw product row: accepted, or the reason of the first rule it fails."""
    return validate_products(product_feed).select("line_no", "product_id", ACCEPTED, REASON)


def order_validation(feeds: ValidatedFeeds) -> DataFrame:
    """Every raw order row, checked against the accepted customers and products."""
    return feeds.orders.select("line_no", "order_id", ACCEPTED, REASON)


def dead_letter_shape(validated: DataFrame, table: str, *also: str) -> DataFrame:
    """Rejected rows of one validated feed in the dead-letter columns, values as text, then ``also``."""
    cols = [F.lit(table).alias("source_table"), F.col(REASON)]
    for c in DEAD_LETTER_COLUMNS[2:]:
        cols.append(F.col(c).cast("string").alias(c) if c in validated.columns
                    else F.lit(None).cast("string").alias(c))
    return validated.where(~F.col(ACCEPTED)).select(*cols, *also)


def _dead_letter_rows(feeds: ValidatedFeeds) -> DataFrame:
    """Rejected rows in the dead-letter shape, plus table, rule and line numbers."""
    sources = [(feeds.customers, "customers", CUSTOMER_REASONS), (feeds.products, "products", PRODUCT_REASONS),
               (feeds.orders, "orders", ORDER_REASONS)]
    out = None
    for t_no, (df, table, reasons) in enumerate(sources, start=1):
        rule_no = F.array_position(F.array(*[F.lit(r) for r in reasons]), F.col(REASON))
        part = dead_letter_shape(df, table, "line_no").select("*", F.lit(t_no).alias("_t"), rule_no.alias("_r"))
        out = part if out is None else out.unionByName(part)
    return out


def dead_letter(feeds: ValidatedFeeds) -> DataFrame:
    """All rejected rows, table and reason first, raw values as text."""
    return _dead_letter_rows(feeds).drop("_t", "_r", "line_no")


def dead_letter_sorted(feeds: ValidatedFeeds) -> DataFrame:
    """The dead letter ordered by table, rule and feed line, as the file is written."""
    return _dead_letter_rows(feeds).orderBy("_t", "_r", "line_no").drop("_t", "_r", "line_no")


def _outcomes(feeds: ValidatedFeeds) -> DataFrame:
    def part(df, table):
        return df.select(F.lit(table).alias("source_table"), F.col(ACCEPTED), F.col(REASON))
    return (part(feeds.customers, "customers").unionByName(part(feeds.products, "products"))
            .unionByName(part(feeds.orders, "orders")))


def rejection_counts(feeds: ValidatedFeeds) -> DataFrame:
    """Rows per table and outcome ('accepted' or the reason)."""
    outcome = F.coalesce(F.col(REASON), F.lit("accepted"))
    return (_outcomes(feeds).groupBy("source_table", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("rows")))


def load_counts(feeds: ValidatedFeeds) -> DataFrame:
    """Rows read, loaded and rejected per table, plus a 'total' row (one rollup pass)."""
    agg = (_outcomes(feeds).rollup("source_table")
           .agg(F.count(F.lit(1)).alias("rows_read"),
                F.count_if(F.col(ACCEPTED)).alias("rows_loaded"),
                F.count_if(~F.col(ACCEPTED)).alias("rows_rejected")))
    return agg.select(F.coalesce(F.col("source_table"), F.lit("total")).alias("source_table"),
                      "rows_read", "rows_loaded", "rows_rejected")


# Pre-load audit.

def _duplicate_rows(df: DataFrame, table: str, constraint: str, key: str, by: Sequence[str]) -> DataFrame:
    """Number of rows whose non-NULL ``key`` is shared with another row."""
    shared = (df.where(F.col(key).isNotNull()).groupBy(*by, key).agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).groupBy(*by).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")))
    return shared.select(*by, F.lit(table).alias("table_name"), F.lit(constraint).alias("constraint_name"), "violations")


def _row_checks(df: DataFrame, table: str, checks: dict, by: Sequence[str]) -> DataFrame:
    agg = df.groupBy(*by).agg(*[F.count_if(cond).cast("long").alias(name) for name, cond in checks.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    return agg.selectExpr(*by, f"'{table}' as table_name",
                          f"stack({len(checks)}, {stack}) as (constraint_name, violations)")


def constraint_audit(feeds: ValidatedFeeds, by: Sequence[str] = ()) -> DataFrame:
    """Violations of the target tables' constraints among the accepted rows.

    One row per (table_name, constraint_name), 0 when clean. The load runs only when
    every count is 0. With columns ``by``, each of their values is audited alone; those
    without rows to check may lack a row.
    """
    cust = feeds.customers.where(F.col(ACCEPTED))
    prod = feeds.products.where(F.col(ACCEPTED))
    orders = feeds.orders.where(F.col(ACCEPTED))
    lengths = MAX_LENGTHS
    parts = [
        _duplicate_rows(cust, "customers", "primary_key", "customer_id", by),
        _duplicate_rows(cust, "customers", "unique_email", "email", by),
        _row_checks(cust, "customers", {
            f"{c}_length": F.coalesce(F.length(c) > n, F.lit(False)) for c, n in lengths["customers"].items()}, by),
        _duplicate_rows(prod, "products", "primary_key", "product_id", by),
        _row_checks(prod, "products", {
            **{f"{c}_length": F.coalesce(F.length(c) > n, F.lit(False)) for c, n in lengths["products"].items()},
            "price_range": money_out_of_range("price")}, by),
        _duplicate_rows(orders, "orders", "primary_key", "order_id", by),
        _row_checks(orders, "orders", {
            # Membership in the accepted parents was joined once during validation.
            "customer_reference": ~F.col("_known_customer"),
            "product_reference": ~F.col("_known_product"),
            "order_date_valid": ~is_missing("order_date") & feed_date("order_date").isNull(),
            "status_length": F.coalesce(F.length("status") > lengths["orders"]["status"], F.lit(False)),
            "total_amount_range": money_out_of_range("total_amount")}, by),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Feed quality reports.

def rejections_by_month(feeds: ValidatedFeeds) -> DataFrame:
    """Rejected order rows per order month and reason, with their share of the month."""
    month = month_key(feed_date("order_date"))
    per = (feeds.orders.groupBy(month.alias("month"), F.col(REASON).alias(REASON))
           .agg(F.count(F.lit(1)).alias("rejected_rows")))
    # One row per (month, outcome): the month window is tiny.
    month_rows = F.sum("rejected_rows").over(Window.partitionBy("month"))
    return (per.withColumn("share", F.col("rejected_rows") / month_rows)
            .where(F.col(REASON).isNotNull())
            .select("month", REASON, "rejected_rows", "share"))


def orphan_orders_by_customer(feeds: ValidatedFeeds, customer_feed: DataFrame) -> DataFrame:
    """Customer ids of orders rejected as orphans, their order counts, and whether the
    id occurs in the customer feed at all (then it was rejected there)."""
    orphans = (feeds.orders.where((F.col(REASON) == "Orphan customer_id") & F.col("customer_id").isNotNull())
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orphan_orders")))
    in_feed = customer_feed.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("in_feed", F.lit(True))
    return (orphans.join(in_feed, "customer_id", "left")
            .select("customer_id", "orphan_orders", F.coalesce(F.col("in_feed"), F.lit(False)).alias("in_feed")))


def customer_order_summary(feeds: ValidatedFeeds) -> DataFrame:
    """Per loaded customer: order counts, completed spend, first and last order date.

    Orders are reduced per customer before the join, so a large account adds one row.
    """
    orders = typed_orders(feeds.orders)
    completed = F.col("status") == "completed"
    per = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_total"),
        F.count_if(completed).alias("completed_orders"),
        F.sum(F.when(completed, F.col("total_amount"))).alias("completed_spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    customers = typed_customers(feeds.customers).select("customer_id")
    return customers.join(per, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("orders_total"), F.lit(0)).cast("long").alias("orders_total"),
        F.coalesce(F.col("completed_orders"), F.lit(0)).cast("long").alias("completed_orders"),
        F.col("completed_spend").cast("decimal(20,2)").alias("completed_spend"),
        "first_order_date", "last_order_date")


#: Feed rows whose values one task counts; it holds each different value in memory.
_PROFILED_ROWS = 500_000


def feed_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and column: rows, missing values, different texts, numbers, lengths and the most frequent text.

    Every value is counted once by its text, so a value that very many rows share is one row from there on.
    Large feeds are dealt to more tasks first, as a part of a file can hold many millions of values.
    """
    cells = None
    for table, feed in feeds.items():
        tasks = feed.count() // _PROFILED_ROWS + 1
        if tasks > 1:
            feed = feed.repartition(tasks)
        columns = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in feed.columns if c != "line_no"]
        part = feed.select(F.lit(table).alias("source_table"), F.inline(F.array(*columns)))
        cells = part if cells is None else cells.unionByName(part)
    values = cells.groupBy("source_table", "column_name", "value").agg(F.count("*").alias("n"))
    here = ~is_missing("value")
    first = F.min(F.when(here, F.struct((-F.col("n")).alias("less"), "value")))

    def total(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    out = values.groupBy("source_table", "column_name").agg(
        F.sum("n").alias("rows"), total(~here).alias("missing"), F.count_if(here).alias("distinct_values"),
        total(here & number("value").isNotNull()).alias("numbers"), F.min(F.when(here, F.char_length("value"))).alias("min_length"),
        F.max(F.when(here, F.char_length("value"))).alias("max_length"), first.alias("_first"))
    # Without any value, none is the most frequent, on no rows.
    return out.withColumn("most_frequent", F.col("_first.value")).withColumn(
        "most_frequent_rows", F.coalesce(-F.col("_first.less"), F.lit(0))).drop("_first")
