"""Registering the loaded typed tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Column definitions of the typed tables the load writes.
TABLE_COLUMNS = {
    "customers": "customer_id BIGINT, name STRING, email STRING, address STRING",
    "products": "product_id BIGINT, name STRING, category STRING, price DECIMAL(10,2)",
    "orders": ("order_id BIGINT, customer_id BIGINT, product_id BIGINT, quantity INT, order_date DATE, "
               "status STRING, total_amount DECIMAL(10,2)"),
}


def define_tables(spark: SparkSession, database: str, tables_dir: str, database_dir: str | None = None) -> list[str]:
    """Create ``database`` and (re)define customers, products and orders over the
    Parquet folders the load wrote under ``tables_dir``; returns the table names.

    Tables are external: dropping a definition never deletes loaded data. Keys and
    lengths are checked by the pre-load audit, not by the catalog.
    """
    location = f" LOCATION '{database_dir}'" if database_dir else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    for name, columns in TABLE_COLUMNS.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({columns}) USING parquet LOCATION '{tables_dir}/{name}'")
    return sorted(t.name for t in spark.catalog.listTables(database))
