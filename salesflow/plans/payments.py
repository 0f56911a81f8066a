"""Payment analytics over the payment log, the order ledger and customer profiles.

Every payment_log row counts unless a job says otherwise: the log delivers some
records twice, and the reports keep both copies, as the ledger queries always have.
Jobs that need each record once say "distinct".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.functions.dates import month_key
from salesflow.functions.numbers import percent_change
from salesflow.operators.ranking import rank_by
from salesflow.operators.skew import lookup_join, lookup_join_checked
from salesflow.operators.windows import row_number_by, running_sum, shift_by
from salesflow.plans.profiles import profile_current, profile_names

COMPLETED = "Completed"


def _sum_money(c: str) -> F.Column:
    return F.sum(c).cast("decimal(20,2)")


def distinct_records(payments: DataFrame, columns: list[str]) -> DataFrame:
    """Each logged record once, projected to ``columns`` (which include payment_id).

    The log promises that rows equal in payment_id are copies of one record, so
    removing duplicates over the projection equals projecting the distinct rows, and
    the shuffle carries only the columns the job needs.
    """
    if "payment_id" not in columns:
        raise ValueError("the projection must keep payment_id")
    return payments.select(*columns).distinct()


# Spending through orders.

def customer_spending(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Total paid per ordering customer: payments join their ledger order by order_id.

    Payments are summed per order first, so the join sees one row per order.
    Payments with a NULL or unknown order drop out; a NULL customer is a group.
    """
    per_order = (payments.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.sum("amount").alias("_paid")))
    joined = per_order.join(ledger.select("order_id", "customer_id"), "order_id")
    return joined.groupBy("customer_id").agg(_sum_money("_paid").alias("total_spent"))


def customer_spending_rank(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """customer_spending with RANK() by total, highest first, NULL totals last."""
    return rank_by(customer_spending(payments, ledger), "total_spent", "rank_spending")


def top_spenders_with_ties(payments: DataFrame, ledger: DataFrame, n: int = 3) -> DataFrame:
    """Customers ranked ``n`` or better; everyone tied at the cut stays."""
    return customer_spending_rank(payments, ledger).where(F.col("rank_spending") <= n)


# Per-order and per-customer sequences.

def order_payment_running_total(payments: DataFrame) -> DataFrame:
    """Running total per order by payment date; same-day payments share one total."""
    rows = payments.select("order_id", "payment_id", "payment_date", "amount")
    return running_sum(rows, "amount", "order_id", "payment_date", "running_total", "decimal(20,2)")


def customer_payment_running_total(payments: DataFrame) -> DataFrame:
    """Running total per customer by payment id; both copies of a record share one total."""
    rows = payments.select("customer_id", "payment_id", "amount")
    return running_sum(rows, "amount", "customer_id", "payment_id", "running_total", "decimal(20,2)")


def _by_date() -> list:
    return [F.col("payment_date").asc_nulls_first(), F.col("amount").asc_nulls_first(),
            F.col("payment_id").asc()]


def next_payment_date(payments: DataFrame) -> DataFrame:
    """Date of the next payment on the same order (by date, amount, payment id)."""
    rows = payments.select("order_id", "payment_id", "payment_date", "amount")
    out = shift_by(rows, "payment_date", "order_id", _by_date(), "next_payment", 1)
    return out.select("order_id", "payment_id", "payment_date", "next_payment")


def previous_payment_by_order(payments: DataFrame) -> DataFrame:
    """Amount of the previous payment on the same order (by date, amount, payment id)."""
    rows = payments.select("order_id", "payment_id", "payment_date", "amount")
    return shift_by(rows, "amount", "order_id", _by_date(), "prev_amount", -1)


def _by_id() -> list:
    return [F.col("payment_id").asc()]


def next_payment_amount(payments: DataFrame) -> DataFrame:
    """Amount of the same customer's next payment by payment id."""
    rows = payments.select("customer_id", "payment_id", "amount")
    return shift_by(rows, "amount", "customer_id", _by_id(), "next_payment", 1)


def previous_payment_amount(payments: DataFrame) -> DataFrame:
    """Amount of the same customer's previous payment by payment id."""
    rows = payments.select("customer_id", "payment_id", "amount")
    return shift_by(rows, "amount", "customer_id", _by_id(), "previous_payment", -1)


def largest_payments_per_customer(payments: DataFrame) -> DataFrame:
    """Each customer's payments numbered from the largest amount; NULL amounts last."""
    rows = payments.select("customer_id", "payment_id", "amount")
    order = [F.col("amount").desc_nulls_last(), F.col("payment_id").asc()]
    return row_number_by(rows, "customer_id", order, "row_num")


def customer_payment_gaps(payments: DataFrame) -> DataFrame:
    """Days since the customer's previous distinct payment, by date then payment id."""
    rows = distinct_records(payments, ["customer_id", "payment_id", "payment_date"]) \
        .where(F.col("customer_id").isNotNull())
    order = [F.col("payment_date").asc_nulls_first(), F.col("payment_id").asc()]
    prev = shift_by(rows, "payment_date", "customer_id", order, "_prev_date", -1)
    return prev.select("customer_id", "payment_id", "payment_date",
                       F.date_diff("payment_date", "_prev_date").cast("int").alias("days_since_previous"))


# Ranks and totals.

def customer_paid_rank(payments: DataFrame) -> DataFrame:
    """Customers (NULL as one) ranked by total paid, with gaps after ties."""
    totals = payments.groupBy("customer_id").agg(_sum_money("amount").alias("total_paid"))
    return rank_by(totals, "total_paid", "rank_position")


def rank_in_method(payments: DataFrame) -> DataFrame:
    """Payments ranked by amount within their exact method text."""
    rows = payments.select("method", "payment_id", "amount")
    return rank_by(rows, "amount", "rank_in_method", partition=["method"])


def total_by_method(payments: DataFrame) -> DataFrame:
    """Total amount per exact method text, every status included."""
    return payments.groupBy("method").agg(_sum_money("amount").alias("total_amount"))


def payment_amount_band(payments: DataFrame) -> DataFrame:
    """High from 200, Medium from 100 to 199 inclusive, else Low (so 199.50 is Low)."""
    a = F.col("amount")
    band = F.when(a >= 200, "High").when(a.between(100, 199), "Medium").otherwise("Low")
    return payments.select("payment_id", "amount", band.alias("amount_category"))


def payment_value_band(payments: DataFrame) -> DataFrame:
    """High Value above 300, Medium Value from 100 to 300 inclusive, else Low Value."""
    a = F.col("amount")
    band = F.when(a > 300, "High Value").when(a.between(100, 300), "Medium Value").otherwise("Low Value")
    return payments.select("payment_id", "amount", band.alias("payment_category"))


def monthly_payments_by_method(payments: DataFrame) -> DataFrame:
    """Completed payments per (method, month) and the change from that method's last month.

    The window runs per method over one row per month. Rows without a payment date
    form a NULL month that has no predecessor and precedes nothing.
    """
    monthly = (payments.where(F.col("status") == COMPLETED)
               .groupBy("method", month_key("payment_date").alias("month"))
               .agg(_sum_money("amount").alias("total_amount")))
    w = Window.partitionBy("method", F.col("month").isNull()).orderBy("month")
    prev = F.lag("total_amount").over(w)
    return (monthly.withColumn("prev_total", prev)
            .withColumn("change_pct", percent_change("total_amount", "prev_total")))


def approx_amount_quantiles_by_method(payments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per method.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches,
    so rank error stays within n / ``accuracy``.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (payments.where(F.col("method").isNotNull()).groupBy("method").agg(q.alias("q"))
            .select("method", *[F.col("q")[i].cast("decimal(10,2)").alias(n)
                                for i, n in enumerate(["p50", "p90", "p99"])]))


# Log health.

def late_payment_arrivals(payments: DataFrame) -> DataFrame:
    """Per payment month over distinct records: rows, rows logged over a day late, worst delay."""
    delay = F.date_diff(F.to_date("recorded_at"), F.col("payment_date"))
    return (distinct_records(payments, ["payment_id", "payment_date", "recorded_at"]).groupBy(month_key("payment_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(delay > 1).alias("late_records"),
                 F.max(delay).cast("int").alias("max_delay_days")))


def repeated_payment_records(payments: DataFrame) -> DataFrame:
    """Payment ids logged more than once, and whether all copies are identical.

    Rows are first grouped by every column (identical copies merge map-side), then
    per payment id the copies are summed and the distinct variants counted: the
    copies are identical exactly when there is one variant. Both steps are hash
    aggregations, with no sort of whole rows.
    """
    variants = payments.groupBy(*payments.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy("payment_id").agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants"))
    return per_id.where(F.col("copies") > 1).select(
        "payment_id", F.col("copies").cast("long").alias("copies"), (F.col("_variants") == 1).alias("identical"))


def payments_without_order(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Payments whose order id is NULL or names no ledger order."""
    rows = payments.select("payment_id", "order_id", "customer_id", "amount")
    missing = lookup_join_checked(rows, ledger.select("order_id").distinct(), "order_id", "left_anti",
                                  hot_source=payments)
    return missing.select("payment_id", "order_id", "customer_id", "amount")


# Payments with customer profiles.

def _payments_with_names(payments: DataFrame, docs: DataFrame, how: str) -> DataFrame:
    return lookup_join_checked(payments, profile_names(docs), "customer_id", how)


def payment_customer_names(payments: DataFrame, docs: DataFrame) -> DataFrame:
    """Payments of customers with a profile, with the profile name."""
    rows = payments.select("payment_id", "customer_id", "amount", "method", "status")
    return _payments_with_names(rows, docs, "inner").select(
        "payment_id", "customer_id", "firstname", "lastname", "amount", "method", "status")


def payments_right_customers(payments: DataFrame, docs: DataFrame) -> DataFrame:
    """Every payment, with the customer's id and name when a profile exists."""
    rows = payments.select("customer_id", "payment_id", "amount", "method")
    # The output id comes from the profile side: NULL when no profile matched.
    names = profile_names(docs).withColumn("_profile_id", F.col("customer_id"))
    joined = lookup_join_checked(rows, names, "customer_id", "left", hot_source=payments)
    return joined.select(F.col("_profile_id").alias("customer_id"), "firstname", "lastname",
                         "payment_id", "amount", "method")


def customers_left_payments(payments: DataFrame, docs: DataFrame) -> DataFrame:
    """Every profiled customer with each of their payments, or one empty row.

    Written as payments-inner-profiles plus profiles-without-payments, so that a
    large account's payments take the skew-safe path of the payment side.
    """
    rows = payments.select("customer_id", "payment_id", "amount", "method")
    matched = _payments_with_names(rows, docs, "inner")
    payers = payments.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    lonely = (profile_names(docs).join(payers, "customer_id", "left_anti")
              .select("customer_id", "firstname", "lastname",
                      F.lit(None).cast("bigint").alias("payment_id"),
                      F.lit(None).cast("decimal(10,2)").alias("amount"),
                      F.lit(None).cast("string").alias("method")))
    return matched.select("customer_id", "firstname", "lastname", "payment_id", "amount", "method") \
        .unionByName(lonely)


def customer_payment_outer_distinct(payments: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct (customer_id, firstname, amount) over both outer sides of the join."""
    # One row per payer and amount meets one per profile. Payers without a profile have no id in the
    # result, so their amounts are put together again.
    paid = payments.select(F.col("customer_id").alias("_payer"), "amount").distinct()
    names = profile_names(docs)
    return paid.join(names, paid["_payer"] == names["customer_id"], "full").select("customer_id", "firstname", "amount").distinct()


def customer_total_paid(payments: DataFrame, docs: DataFrame) -> DataFrame:
    """Total paid per profiled customer with payments; payments are summed before the join."""
    totals = (payments.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(_sum_money("amount").alias("total_paid")))
    return totals.join(profile_names(docs), "customer_id").select(
        "customer_id", "firstname", "lastname", "total_paid")


def big_payers(payments: DataFrame, docs: DataFrame, threshold: float = 200) -> DataFrame:
    """customer_total_paid rows with a total strictly above ``threshold``."""
    return customer_total_paid(payments, docs).where(F.col("total_paid") > F.lit(threshold))


def payments_without_profile(payments: DataFrame, docs: DataFrame) -> DataFrame:
    """Per customer id (NULL as one) without any profile document: payments and total."""
    per = payments.groupBy("customer_id").agg(F.count(F.lit(1)).alias("payments"),
                                              _sum_money("amount").alias("total_amount"))
    ids = docs.select(F.col("id").alias("customer_id")).distinct()
    # One row per customer id on the left: no key can be hot here.
    return lookup_join(per, ids, "customer_id", "left_anti", hot_keys=[])


def customer_profile_spend(payments: DataFrame, ledger: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per current profile: email, city, ledger orders and distinct payments,
    with the total and the latest date of the Completed ones.

    Orders and payments are reduced per customer before joining the profiles.
    """
    prof = profile_current(docs).select(F.col("id").alias("customer_id"), "email", "city")
    orders = ledger.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    distinct_pay = distinct_records(payments, ["payment_id", "customer_id", "amount", "payment_date", "status"])
    pays = distinct_pay.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"),
        _sum_money_when(F.col("status") == COMPLETED, "amount").alias("total_paid"),
        F.max(F.when(F.col("status") == COMPLETED, F.col("payment_date"))).alias("last_payment_date"))
    out = prof.join(orders, "customer_id", "left").join(pays, "customer_id", "left")
    return out.select("customer_id", "email", "city",
                      F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                      F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                      "total_paid", "last_payment_date")


def _sum_money_when(cond, c: str) -> F.Column:
    return F.sum(F.when(cond, F.col(c))).cast("decimal(20,2)")


def order_payment_reconciliation(payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every ledger order with its distinct payments and the first finding that applies:
    cancelled but paid, shipped but unpaid, paid by another customer, or ok."""
    records = distinct_records(payments, ["payment_id", "order_id", "customer_id", "amount", "status"])
    done = F.col("status") == COMPLETED
    per_payer = (records.where(F.col("order_id").isNotNull()).groupBy("order_id", F.col("customer_id").alias("_payer"))
                 .agg(F.count("*").alias("_n"), F.count_if(done).alias("_done"), F.sum(F.when(done, F.col("amount"))).alias("_paid")))
    other = F.col("_payer").isNotNull() & ~F.col("_payer").eqNullSafe(F.col("customer_id"))
    orders = (ledger.select("order_id", "customer_id", "status").join(per_payer, "order_id", "left")
              .groupBy("order_id", "customer_id", "status")
              .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("payments"), _sum_money("_paid").alias("paid_amount"),
                   F.count_if(other).alias("other_payers"), F.coalesce(F.sum("_done"), F.lit(0)).alias("_done")))
    finding = (F.when((F.col("status") == "cancelled") & (F.col("_done") > 0), "cancelled but paid")
               .when(F.col("status").isin("shipped", "delivered") & (F.col("_done") == 0), "shipped but unpaid")
               .when(F.col("other_payers") > 0, "other payer").otherwise("ok"))
    return orders.withColumn("finding", finding).drop("_done")


def failed_payment_episodes(payments: DataFrame, days: int = 3) -> DataFrame:
    """Runs of failed payments of an order, each at most ``days`` after the one before, and whether a
    completed payment follows the last of them in time.

    The row after a failure decides: another failure in time goes on with the episode, a completed
    payment in time ends it, and anything later leaves it lapsed. An order has few payments, so
    its rows fit one task.
    """
    rows = distinct_records(payments, ["payment_id", "order_id", "payment_date", "status"]).where(
        F.col("order_id").isNotNull() & F.col("payment_date").isNotNull() & F.col("status").isin("Failed", COMPLETED))
    order = Window.partitionBy("order_id").orderBy("payment_date", "payment_id")
    failed = F.col("status") == "Failed"
    in_time = F.date_diff("payment_date", F.lag("payment_date").over(order)) <= days
    goes_on = F.coalesce((F.lag("status").over(order) == "Failed") & in_time, F.lit(False))
    next_in_time = F.date_diff(F.lead("payment_date").over(order), "payment_date") <= days
    paid = F.when((F.lead("status").over(order) == COMPLETED) & next_in_time, F.lead("payment_id").over(order))
    marked = rows.select("order_id", "payment_id", "payment_date", "status", paid.alias("_paid"),
                         F.when(failed & ~goes_on, F.col("payment_id")).alias("_first"))
    episodes = marked.withColumn("first_payment_id", F.last("_first", ignorenulls=True).over(order)).where(failed)
    out = episodes.groupBy("order_id", "first_payment_id").agg(
        F.count("*").cast("int").alias("failures"), F.min("payment_date").alias("first_failed"),
        F.max("payment_date").alias("last_failed"), F.max("_paid").alias("recovered_by"))
    outcome = F.when(F.col("recovered_by").isNotNull(), "recovered").otherwise("lapsed")
    return out.select("order_id", "first_payment_id", "failures", "first_failed", "last_failed", outcome.alias("outcome"), "recovered_by")


def payment_totals_as_known(payments: DataFrame) -> DataFrame:
    """What each month's completed payments came to at every month-end since, as far as recorded by then.

    Payments are summed per month and month of record; all that follows works on these few rows.
    """
    rows = distinct_records(payments, ["payment_id", "amount", "payment_date", "status", "recorded_at"]).where(
        (F.col("status") == COMPLETED) & F.col("payment_date").isNotNull())
    recorded = F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("recorded_at") / 86400).cast("int")), "month")
    sums = rows.groupBy(F.trunc("payment_date", "month").alias("m"), recorded.alias("r")).agg(F.sum("amount").alias("added"))
    latest = F.max("last").over(Window.partitionBy(F.lit(0)))  # one row for each month
    months = sums.groupBy("m").agg(F.max("r").alias("last")).withColumn("last", latest).where("m <= last")
    closings = months.select("m", F.explode(F.sequence("m", "last", F.expr("interval 1 month"))).alias("r"))
    added = sums.groupBy("m", F.greatest("m", "r").alias("r")).agg(F.sum("added").alias("added"))
    so_far = Window.partitionBy("m").orderBy("r")
    amount = F.coalesce("added", F.lit(0)).cast("decimal(20,2)")
    return closings.join(added, ["m", "r"], "left").select(
        month_key("m").alias("month"), month_key("r").alias("closing_month"),
        F.sum(amount).over(so_far).cast("decimal(20,2)").alias("known_amount"), amount.alias("added_amount"))
