"""Runnable jobs: each takes a session and the folder of landed tables.

These are the functions a scheduler calls. Each reads what it needs with the fixed
schemas of ``salesflow.sources.tables`` and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.plans import accounts, carts, catalogue, exports, feed_runs, feeds, ledger, payments, profiles, reports, run_history
from salesflow.plans.load import LoadBlocked, counts_frame, loaded_tables, validate_load_job
from salesflow.session import new_work_dir, written
from salesflow.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _loaded(spark: SparkSession, base_dir: str):
    return loaded_tables(feeds.validated_feeds(spark, base_dir))


# Feed validation and load.

def customer_validation(spark, base_dir):
    return feeds.customer_validation(_t(spark, base_dir, "customer_feed"))


def product_validation(spark, base_dir):
    return feeds.product_validation(_t(spark, base_dir, "product_feed"))


def order_validation(spark, base_dir):
    return feeds.order_validation(feeds.validated_feeds(spark, base_dir))


def dead_letter(spark, base_dir):
    return feeds.dead_letter(feeds.validated_feeds(spark, base_dir))


def rejection_counts(spark, base_dir):
    return feeds.rejection_counts(feeds.validated_feeds(spark, base_dir))


def constraint_audit(spark, base_dir):
    return feeds.constraint_audit(feeds.written_feeds(*feeds.read_feeds(spark, base_dir),
                                                      new_work_dir(spark, "constraint-audit")))


def typed_orders(spark, base_dir):
    return feeds.typed_orders(feeds.validated_feeds(spark, base_dir).orders)


def typed_products(spark, base_dir):
    return feeds.typed_products(feeds.validate_products(_t(spark, base_dir, "product_feed")))


def feed_profile(spark, base_dir):
    return feeds.feed_profile(dict(zip(("customers", "products", "orders"), feeds.read_feeds(spark, base_dir))))


def rejections_by_month(spark, base_dir):
    return feeds.rejections_by_month(feeds.validated_feeds(spark, base_dir))


def orphan_orders_by_customer(spark, base_dir):
    return feeds.orphan_orders_by_customer(feeds.validated_feeds(spark, base_dir),
                                           _t(spark, base_dir, "customer_feed"))


def customer_order_summary(spark, base_dir):
    return feeds.customer_order_summary(feeds.validated_feeds(spark, base_dir))


# Reports over the loaded tables.

def revenue_by_category(spark, base_dir):
    orders, products, _ = _loaded(spark, base_dir)
    return reports.revenue_by_category(orders, products)


def top_customers(spark, base_dir):
    orders, _, customers = _loaded(spark, base_dir)
    return reports.top_customers(orders, customers)


def status_counts(spark, base_dir):
    orders, _, _ = _loaded(spark, base_dir)
    return reports.status_counts(orders)


def month_over_month_revenue(spark, base_dir):
    orders, _, _ = _loaded(spark, base_dir)
    return reports.month_over_month_revenue(orders)


def sales_report(spark, base_dir):
    """Each feed is validated once; all sections read the written result."""
    tagged = feeds.written_feeds(*feeds.read_feeds(spark, base_dir), new_work_dir(spark, "sales-report"))
    return reports.sales_report(*loaded_tables(tagged))


def customer_segments(spark, base_dir):
    orders, _, _ = _loaded(spark, base_dir)
    return reports.customer_segments(written(reports.completed_by_customer(orders), new_work_dir(spark, "customer-spend")))


# Order ledger.

def order_stage(spark, base_dir):
    return ledger.order_stage(_t(spark, base_dir, "order_ledger"))


def customer_order_sequence(spark, base_dir):
    return ledger.customer_order_sequence(_t(spark, base_dir, "order_ledger"))


def customer_orders(spark, base_dir):
    return ledger.customer_orders(_t(spark, base_dir, "order_ledger"), _t(spark, base_dir, "profile_docs"))


def approx_distinct_customers_by_month(spark, base_dir):
    return ledger.approx_distinct_customers_by_month(_t(spark, base_dir, "order_ledger"))


def active_customers_by_period(spark, base_dir, out_dir=None):
    """Store a summary per order month, then estimate the customers of every period from the summaries."""
    out_dir = out_dir or new_work_dir(spark, "month-summaries")
    ledger.store_month_summaries(_t(spark, base_dir, "order_ledger"), out_dir)
    return ledger.active_customers_by_period(spark, out_dir)


def customer_retention(spark, base_dir):
    return ledger.customer_retention(_t(spark, base_dir, "order_ledger"))


# Payments.

def _pay(spark, base_dir):
    return _t(spark, base_dir, "payment_log")


def customer_spending(spark, base_dir):
    return payments.customer_spending(_pay(spark, base_dir), _t(spark, base_dir, "order_ledger"))


def customer_spending_rank(spark, base_dir):
    return payments.customer_spending_rank(_pay(spark, base_dir), _t(spark, base_dir, "order_ledger"))


def top_spenders_with_ties(spark, base_dir):
    return payments.top_spenders_with_ties(_pay(spark, base_dir), _t(spark, base_dir, "order_ledger"))


def order_payment_running_total(spark, base_dir):
    return payments.order_payment_running_total(_pay(spark, base_dir))


def customer_payment_running_total(spark, base_dir):
    return payments.customer_payment_running_total(_pay(spark, base_dir))


def next_payment_date(spark, base_dir):
    return payments.next_payment_date(_pay(spark, base_dir))


def previous_payment_by_order(spark, base_dir):
    return payments.previous_payment_by_order(_pay(spark, base_dir))


def next_payment_amount(spark, base_dir):
    return payments.next_payment_amount(_pay(spark, base_dir))


def previous_payment_amount(spark, base_dir):
    return payments.previous_payment_amount(_pay(spark, base_dir))


def largest_payments_per_customer(spark, base_dir):
    return payments.largest_payments_per_customer(_pay(spark, base_dir))


def customer_payment_gaps(spark, base_dir):
    return payments.customer_payment_gaps(_pay(spark, base_dir))


def customer_paid_rank(spark, base_dir):
    return payments.customer_paid_rank(_pay(spark, base_dir))


def rank_in_method(spark, base_dir):
    return payments.rank_in_method(_pay(spark, base_dir))


def total_by_method(spark, base_dir):
    return payments.total_by_method(_pay(spark, base_dir))


def payment_amount_band(spark, base_dir):
    return payments.payment_amount_band(_pay(spark, base_dir))


def payment_value_band(spark, base_dir):
    return payments.payment_value_band(_pay(spark, base_dir))


def monthly_payments_by_method(spark, base_dir):
    return payments.monthly_payments_by_method(_pay(spark, base_dir))


def approx_amount_quantiles_by_method(spark, base_dir):
    return payments.approx_amount_quantiles_by_method(_pay(spark, base_dir))


def late_payment_arrivals(spark, base_dir):
    return payments.late_payment_arrivals(_pay(spark, base_dir))


def repeated_payment_records(spark, base_dir):
    return payments.repeated_payment_records(_pay(spark, base_dir))


def failed_payment_episodes(spark, base_dir):
    return payments.failed_payment_episodes(_pay(spark, base_dir))


def payment_totals_as_known(spark, base_dir):
    return payments.payment_totals_as_known(_pay(spark, base_dir))


def payments_without_order(spark, base_dir):
    return payments.payments_without_order(_pay(spark, base_dir), _t(spark, base_dir, "order_ledger"))


def order_payment_reconciliation(spark, base_dir):
    return payments.order_payment_reconciliation(_pay(spark, base_dir), _t(spark, base_dir, "order_ledger"))


def payment_customer_names(spark, base_dir):
    return payments.payment_customer_names(_pay(spark, base_dir), _t(spark, base_dir, "profile_docs"))


def payments_right_customers(spark, base_dir):
    return payments.payments_right_customers(_pay(spark, base_dir), _t(spark, base_dir, "profile_docs"))


def customers_left_payments(spark, base_dir):
    return payments.customers_left_payments(_pay(spark, base_dir), _t(spark, base_dir, "profile_docs"))


def customer_payment_outer_distinct(spark, base_dir):
    return payments.customer_payment_outer_distinct(_pay(spark, base_dir), _t(spark, base_dir, "profile_docs"))


def customer_total_paid(spark, base_dir):
    return payments.customer_total_paid(_pay(spark, base_dir), _t(spark, base_dir, "profile_docs"))


def big_payers(spark, base_dir):
    return payments.big_payers(_pay(spark, base_dir), _t(spark, base_dir, "profile_docs"))


def payments_without_profile(spark, base_dir):
    return payments.payments_without_profile(_pay(spark, base_dir), _t(spark, base_dir, "profile_docs"))


def customer_profile_spend(spark, base_dir):
    return payments.customer_profile_spend(_pay(spark, base_dir), _t(spark, base_dir, "order_ledger"),
                                           _t(spark, base_dir, "profile_docs"))


# Profiles, carts and catalogue.

def flatten_profiles(spark, base_dir):
    return profiles.flatten_profiles(_t(spark, base_dir, "profile_docs"))


def profile_current(spark, base_dir, out_dir=None):
    """Upsert the profile documents into the customer profile table; returns the table."""
    return profiles.upsert_profiles(_t(spark, base_dir, "profile_docs"), out_dir or new_work_dir(spark, "profiles"))


def duplicate_accounts(spark, base_dir):
    return accounts.duplicate_accounts(_t(spark, base_dir, "customer_feed"), _t(spark, base_dir, "profile_docs"))


def similar_accounts(spark, base_dir):
    return accounts.similar_accounts(feeds.validate_customers(_t(spark, base_dir, "customer_feed")))


def flatten_cart_items(spark, base_dir):
    return carts.flatten_cart_items(_t(spark, base_dir, "cart_pages"))


def cart_consistency_check(spark, base_dir):
    return carts.cart_consistency_check(_t(spark, base_dir, "cart_pages"))


def cart_revenue_by_product(spark, base_dir):
    return carts.cart_revenue_by_product(_t(spark, base_dir, "cart_pages"))


def top_cart_products(spark, base_dir):
    return carts.top_cart_products(_t(spark, base_dir, "cart_pages"))


def product_recommendations(spark, base_dir):
    return carts.product_recommendations(_t(spark, base_dir, "cart_pages"))


def frequent_product_sets(spark, base_dir):
    return carts.frequent_product_sets(_t(spark, base_dir, "cart_pages"))


def catalogue_parse(spark, base_dir):
    return catalogue.catalogue_parse(_t(spark, base_dir, "catalogue_pulls"))


def catalogue_ingest(spark, base_dir):
    return catalogue.catalogue_ingest(_t(spark, base_dir, "catalogue_pulls"))


def catalogue_current(spark, base_dir, out_dir=None):
    """Upsert the responses into the current catalogue table; returns the table."""
    records = catalogue.catalogue_parse(_t(spark, base_dir, "catalogue_pulls"))
    return catalogue.upsert_current_catalogue(records, out_dir or new_work_dir(spark, "current-catalogue"))


def catalogue_price_changes(spark, base_dir):
    return catalogue.catalogue_price_changes(_t(spark, base_dir, "catalogue_pulls"))


def catalogue_price_rank(spark, base_dir):
    return catalogue.catalogue_price_rank(_t(spark, base_dir, "catalogue_pulls"))


def avg_price_by_category(spark, base_dir):
    return catalogue.avg_price_by_category(_t(spark, base_dir, "catalogue_pulls"))


# Jobs that write: the load, and upserts of current tables. Output goes to a fresh
# folder under the session's shared folder unless one is given.

def etl_validate_load(spark, base_dir, out_dir=None):
    """Run the validate-and-load job; returns its row counts.

    When the audit blocks the load, no table is written and the counts are still
    returned.
    """
    try:
        result = validate_load_job(spark, base_dir, out_dir or new_work_dir(spark, "validate-load"))
    except LoadBlocked as blocked:
        result = blocked
    return counts_frame(result)


def csv_feed_load(spark, base_dir, out_dir=None):
    """Load the CSV feeds of every run; returns what each run that passed the audit loaded."""
    return feed_runs.load_runs(_t(spark, base_dir, "csv_exports"), out_dir or new_work_dir(spark, "csv-load"), "sales")


def load_history(spark, base_dir, out_dir=None):
    """Rows read, accepted and rejected per run and table, blocked runs included."""
    return feed_runs.validate_runs(_t(spark, base_dir, "csv_exports"), out_dir or new_work_dir(spark, "csv-history")).history


def _loaded_runs(spark, base_dir):
    """What every run loaded, and the runs' ids."""
    path = new_work_dir(spark, "csv-load")
    loads = feed_runs.load_runs(_t(spark, base_dir, "csv_exports"), path)
    return loads, spark.read.parquet(f"{path}/history").where(~F.col("blocked")).select("run_id")


def report_history(spark, base_dir, out_dir=None):
    """The sales reports of every load run, with the change from the run before. ``out_dir`` holds them
    from one call to the next."""
    return run_history.update_report_history(*_loaded_runs(spark, base_dir), out_dir or new_work_dir(spark, "report-history"))


def record_history(spark, base_dir, out_dir=None):
    """From which load run to which every customer and product had the same values. ``out_dir`` holds
    the periods from one call to the next."""
    return run_history.update_record_history(*_loaded_runs(spark, base_dir), out_dir or new_work_dir(spark, "record-history"))


def profile_csv_import(spark, base_dir, out_dir=None):
    """The typed new_customers table, from the exported profile files."""
    return exports.import_profile_files(_t(spark, base_dir, "csv_exports"), out_dir or new_work_dir(spark, "new-customers"))


def catalogue_append(spark, base_dir, out_dir=None):
    """Append each month's catalogue records to the imported products table; returns the table."""
    pulls = _t(spark, base_dir, "catalogue_pulls")
    out_dir = out_dir or new_work_dir(spark, "imported-products")
    for month in catalogue.fetch_months(pulls):
        catalogue.append_imported_products(pulls, out_dir, month)
    return catalogue.imported_products(spark, out_dir)


def catalogue_quarantine(spark, base_dir):
    """Catalogue pulls set aside (non-200 status or unusable body), with the reason."""
    return catalogue.catalogue_quarantine(_t(spark, base_dir, "catalogue_pulls"))
