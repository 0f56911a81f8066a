"""CSV exports of flattened profiles and carts, and their import into typed tables.

The export format: UTF-8 byte-order mark before the header, CRLF line ends, every
field quoted, NULL as an empty field; in cart exports a cart's fields appear only on
its first item row and a page's fields only on its first row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.filldown import fill_down
from salesflow.operators.windows import slice_bounds, slice_index
from salesflow.plans.carts import CART_FIELDS, ITEM_FIELDS
from salesflow.plans.profiles import flatten_profiles
from salesflow.session import written
from salesflow.sources.csv_files import csv_records, read_text_csv, write_export

CART_ITEM_COLUMNS = (["carts__id"] + [f"carts__products__{f}" for f in ITEM_FIELDS]
                     + [f"carts__{f}" for f in CART_FIELDS if f != "id"] + ["total", "skip", "limit"])
CART_PARENT_COLUMNS = [f"carts__{f}" for f in CART_FIELDS]
PAGE_COLUMNS = ["total", "skip", "limit"]

CART_ITEM_TYPES = {
    "carts__id": "bigint", "carts__products__id": "bigint", "carts__products__title": "string",
    "carts__products__price": "double", "carts__products__quantity": "int", "carts__products__total": "double",
    "carts__products__discountPercentage": "double", "carts__products__discountedTotal": "double",
    "carts__products__thumbnail": "string", "carts__total": "double", "carts__discountedTotal": "double",
    "carts__userId": "bigint", "carts__totalProducts": "int", "carts__totalQuantity": "int",
    "total": "int", "skip": "int", "limit": "int",
}

PROFILE_TYPES = {
    "address__geolocation__lat": "string", "address__geolocation__long": "string", "address__city": "string",
    "address__street": "string", "address__number": "int", "address__zipcode": "string", "id": "bigint",
    "email": "string", "username": "string", "password": "string", "name__firstname": "string",
    "name__lastname": "string", "phone": "string", "__v": "int",
}


def sparse_cart_rows(pages: DataFrame) -> DataFrame:
    """Item rows of each distinct page with parent fields only on first rows, plus sort keys."""
    # Two different pages may start at the same position: a hash of the page keeps its rows together.
    carts = pages.distinct().select(F.posexplode("carts").alias("_cart_pos", "c"), "total", "skip", "limit",
                                    F.xxhash64("carts", "total", "limit").alias("_page_hash"))
    items = carts.select("*", F.posexplode_outer("c.products").alias("_item_pos", "p"))
    first_item = F.coalesce(F.col("_item_pos") == 0, F.lit(True))
    first_of_page = first_item & (F.col("_cart_pos") == 0)
    cols = [F.when(first_item, F.col("c.id")).alias("carts__id")]
    cols += [F.col(f"p.{f}").alias(f"carts__products__{f}") for f in ITEM_FIELDS]
    cols += [F.when(first_item, F.col(f"c.{f}")).alias(f"carts__{f}") for f in CART_FIELDS if f != "id"]
    cols += [F.when(first_of_page, F.col(c)).alias(c) for c in PAGE_COLUMNS]
    return items.select(*cols, F.col("skip").alias("_page"), "_page_hash", "_cart_pos", "_item_pos")


def write_cart_export(pages: DataFrame, path: str, files: int = 1) -> None:
    """Export cart pages as CSV under ``path``; whole pages go to each of ``files`` files."""
    rows = sparse_cart_rows(pages)
    chunk = None
    if files > 1:
        bounds = slice_bounds(rows, "_page", files)
        rows = rows.withColumn("_file", slice_index(rows, "_page", bounds, nulls_first=True))
        chunk = "_file"
    write_export(rows, path, ["_page", "_page_hash", "_cart_pos", "_item_pos"],
                 columns=CART_ITEM_COLUMNS, chunk_col=chunk)


def write_profile_export(docs: DataFrame, path: str, files: int = 1) -> None:
    """Export flattened profiles as CSV under ``path``, by id, in ``files`` files."""
    flat = flatten_profiles(docs)
    rows = flat.withColumn("_k", F.col("id")).withColumn("_v", F.col("__v"))
    chunk = None
    if files > 1:
        bounds = slice_bounds(rows, "_k", files)
        rows = rows.withColumn("_file", slice_index(rows, "_k", bounds, nulls_first=True))
        chunk = "_file"
    write_export(rows, path, ["_k", "_v"], columns=flat.columns, chunk_col=chunk)


def _blanks_as_null(df: DataFrame) -> DataFrame:
    return df.withColumns({f.name: F.when(F.col(f.name) != "", F.col(f.name))
                           for f in df.schema.fields if f.dataType.typeName() == "string"})


def _typed(df: DataFrame, types: dict) -> DataFrame:
    return df.select(*[F.col(c).try_cast(t).alias(c) if t != "string" else F.col(c) for c, t in types.items()])


def import_cart_export(spark: SparkSession, path: str) -> DataFrame:
    """Typed cart item rows from a cart export; each item gets the fields of its cart and page.
    Empty fields are NULL."""
    raw = read_text_csv(spark, path, CART_ITEM_COLUMNS)
    return _typed(_blanks_as_null(fill_down(raw, [CART_PARENT_COLUMNS, PAGE_COLUMNS])), CART_ITEM_TYPES)


def import_profile_export(spark: SparkSession, path: str) -> DataFrame:
    """Typed flat profile rows from a profile export; empty fields are NULL."""
    raw = read_text_csv(spark, path, list(PROFILE_TYPES))
    return _typed(_blanks_as_null(raw.drop("_row")), PROFILE_TYPES)


def import_profile_files(exports: DataFrame, path: str) -> DataFrame:
    """Write the typed ``new_customers`` table to ``path`` from the profile files among
    ``exports`` (one file a row), every record a row, and read it back."""
    files = exports.where(F.col("dataset") == "profiles").select("content")
    return written(_typed(csv_records(files, list(PROFILE_TYPES)), PROFILE_TYPES), path)
