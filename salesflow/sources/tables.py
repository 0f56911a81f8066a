"""Fixed schemas of the landed shop tables, and a reader that applies them.

Reading with a declared schema skips inference and fails fast on a changed layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROFILE_SCHEMA = (
    "address struct<geolocation: struct<lat: string, long: string>, city: string, "
    "street: string, number: int, zipcode: string>, id bigint, email string, username string, "
    "password string, name struct<firstname: string, lastname: string>, phone string, __v int"
)

CART_ITEM = ("struct<id: bigint, title: string, price: double, quantity: int, total: double, "
             "discountPercentage: double, discountedTotal: double, thumbnail: string>")
CART = (f"struct<id: bigint, products: array<{CART_ITEM}>, total: double, discountedTotal: double, "
        "userId: bigint, totalProducts: int, totalQuantity: int>")
CART_PAGE_SCHEMA = f"carts array<{CART}>, total int, skip int, limit int"

SCHEMAS = {
    # Raw feeds: keys as sent, every other field as text.
    "customer_feed": "line_no bigint, customer_id bigint, name string, email string, address string",
    "product_feed": "line_no bigint, product_id bigint, name string, category string, price string",
    "order_feed": ("line_no bigint, order_id bigint, customer_id bigint, product_id bigint, "
                   "quantity string, order_date string, status string, total_amount string"),
    # Storefront database extracts.
    "order_ledger": "order_id bigint, customer_id bigint, order_date date, status string",
    "payment_log": ("payment_id bigint, order_id bigint, customer_id bigint, amount decimal(10,2), "
                    "payment_date date, method string, status string, recorded_at timestamp"),
    # Shop API documents.
    "profile_docs": PROFILE_SCHEMA,
    "cart_pages": CART_PAGE_SCHEMA,
    "catalogue_pulls": "pull_id bigint, fetched_at timestamp, endpoint string, http_status int, body string",
    # CSV files as exported, one row per file.
    "csv_exports": "file_id bigint, run_id bigint, dataset string, exported_at timestamp, content string",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
