"""Catalogue API responses: parsing, the append log, the current catalogue and prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.functions.text import ustrip
from salesflow.operators.ranking import rank_by
from salesflow.operators.windows import shift_by
from salesflow.sinks.partitions import replace_partitions, stored, upsert
from salesflow.sources.catalogue import parse_pulls

CURRENT_COLUMNS = ["product_id", "title", "price", "category", "updated_at"]
# Which record of a product is newest: later fetch, then later pull, then later position.
RECENCY = ["fetched_at", "pull_id", "position"]


def catalogue_parse(pulls: DataFrame) -> DataFrame:
    """One typed row per product record of every usable response (status 200, a JSON
    array of objects); records are read with a fixed schema, never inferred."""
    return parse_pulls(pulls)[0]


def catalogue_quarantine(pulls: DataFrame) -> DataFrame:
    """Pulls set aside: non-200 status or a body that is not a JSON array of objects."""
    return parse_pulls(pulls)[1]


def ingest_rows(records: DataFrame) -> DataFrame:
    """Parsed records as ingested: titles stripped, with fetch time and position kept."""
    return records.select("pull_id", "position", "fetched_at", "product_id",
                          ustrip("title").alias("title"), "price", "category")


def catalogue_ingest(pulls: DataFrame) -> DataFrame:
    """Every fetched record as (product_id, title stripped, price, category), no deduplication."""
    return ingest_rows(catalogue_parse(pulls)).drop("fetched_at")


def append_imported_products(pulls: DataFrame, path: str, month: dt.date) -> DataFrame:
    """Append the records fetched in the calendar month (UTC) of ``month`` to the imported
    products table at ``path``; returns the whole table.

    Each month is a partition, and running a month again replaces it.
    """
    first = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
    following = (first + dt.timedelta(days=31)).replace(day=1)
    landed = pulls.where((F.col("fetched_at") >= F.lit(first)) & (F.col("fetched_at") < F.lit(following)))
    rows = catalogue_ingest(landed).select("product_id", "title", "price", "category", F.lit(f"{first:%Y-%m}").alias("load_month"))
    replace_partitions(rows, path, "load_month")
    return imported_products(pulls.sparkSession, path)


def imported_products(spark: SparkSession, path: str) -> DataFrame:
    table = stored(spark, path, "product_id bigint, title string, price double, category string, load_month string")
    return table.select("load_month", "product_id", "title", "price", "category")


def fetch_months(pulls: DataFrame) -> list[dt.date]:
    """The calendar months (UTC) in which responses were fetched, in order."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    return [r[0] for r in pulls.select(F.trunc(day, "month").alias("month")).distinct().orderBy("month").collect()]


def latest_records(records: DataFrame) -> DataFrame:
    """One row per product id: the newest record by fetch time, pull and position."""
    rows = ingest_rows(records).where(F.col("product_id").isNotNull())
    newest = F.max_by(F.struct("title", "price", "category", F.col("fetched_at").alias("updated_at"),
                               "pull_id", "position"), F.struct(*RECENCY))
    return rows.groupBy("product_id").agg(newest.alias("r")).select("product_id", "r.*")


def catalogue_current(pulls: DataFrame) -> DataFrame:
    """The current catalogue: the newest record of every product."""
    return latest_records(catalogue_parse(pulls)).select(*CURRENT_COLUMNS)


def upsert_current_catalogue(records: DataFrame, path: str) -> DataFrame:
    """Merge parsed records into the current catalogue table at ``path``; returns the table. The newest
    record wins, so merging the same records again, or older ones, changes nothing."""
    upsert(latest_records(records), path, ["product_id"], ["updated_at", "pull_id", "position"])
    return stored_catalogue(records.sparkSession, path)


def stored_catalogue(spark: SparkSession, path: str) -> DataFrame:
    schema = "product_id bigint, title string, price double, category string, updated_at timestamp"
    return stored(spark, path, schema).select(*CURRENT_COLUMNS)


def catalogue_price_changes(pulls: DataFrame) -> DataFrame:
    """Records whose price differs from the product's previous record (NULL vs number differs)."""
    rows = (ingest_rows(catalogue_parse(pulls)).where(F.col("product_id").isNotNull())
            .select("product_id", "fetched_at", "pull_id", "position", "price")
            .withColumn("_p", F.struct(F.col("price").alias("v"))))
    order = [F.col(c).asc() for c in RECENCY]
    prev = shift_by(rows, "_p", "product_id", order, "_prev", -1)
    changed = F.col("_prev").isNotNull() & ~F.col("price").eqNullSafe(F.col("_prev.v"))
    return prev.where(changed).select("product_id", F.col("fetched_at").alias("changed_at"), "pull_id",
                                      "position", F.col("_prev.v").alias("old_price"),
                                      F.col("price").alias("new_price"))


def catalogue_price_rank(pulls: DataFrame) -> DataFrame:
    """Current products by price, highest first, DENSE_RANK (no gaps); NULL prices last."""
    cur = catalogue_current(pulls).select("product_id", "title", "price")
    return rank_by(cur, "price", "price_rank", dense=True)


def avg_price_by_category(pulls: DataFrame) -> DataFrame:
    """Mean current price per exact category text; NULL prices are ignored."""
    return catalogue_current(pulls).groupBy("category").agg(F.avg("price").alias("avg_price"))
