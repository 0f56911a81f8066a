import os

import pytest
from pyspark.sql import functions as F

from salesflow.plans import carts, exports, profiles
from salesflow.sources.tables import CART_PAGE_SCHEMA, read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cart_export_round_trip(spark, scratch, folder):
    pages = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "cart_pages")
    path = f"{scratch}/orders_new"
    exports.write_cart_export(pages, path, files=3)
    files = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.startswith("part-")]
    assert len(files) >= 2
    assert all(open(f, "rb").read(3) == b"\xef\xbb\xbf" for f in files)  # each file has its header
    back = exports.import_cart_export(spark, path)
    flat = carts.flatten_cart_items(pages.distinct()).drop("item_pos")
    assert back.count() == flat.count()
    assert back.exceptAll(flat).count() == 0 and flat.exceptAll(back).count() == 0


def test_export_bytes(spark, scratch):
    pages = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "cart_pages")
    path = f"{scratch}/one"
    exports.write_cart_export(pages, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    data = b"".join(open(os.path.join(path, f), "rb").read() for f in files)
    assert data.startswith(b'\xef\xbb\xbf"carts__id","carts__products__id"')
    assert b"\r\n" in data and b'\r\n"",' in data


def test_profile_export_round_trip(spark, scratch):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "profile_docs")
    path = f"{scratch}/customers"
    exports.write_profile_export(docs, path, files=3)
    back = exports.import_profile_export(spark, path)
    flat = profiles.flatten_profiles(docs)
    # Empty strings come back as NULL: compare with blanks folded to NULL.
    folded = flat.select(*[F.when(F.col(c).cast("string") != "", F.col(c)).alias(c) for c in flat.columns])
    assert back.exceptAll(folded).count() == 0 and folded.exceptAll(back).count() == 0


def test_cart_import_across_many_splits_of_one_file(spark, scratch):
    pages = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "cart_pages")
    path = f"{scratch}/one_file"
    exports.write_cart_export(pages, path)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        from salesflow.sources.csv_files import read_text_csv
        raw = read_text_csv(spark, path, exports.CART_ITEM_COLUMNS)
        splits = raw.select("_row.block").distinct().count()
        back = exports.import_cart_export(spark, path)
        flat = carts.flatten_cart_items(pages.distinct()).drop("item_pos")
        assert splits > 4
        assert back.exceptAll(flat).count() == 0 and flat.exceptAll(back).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_line_breaks_in_titles_survive(spark, scratch):
    # Made-up carts whose titles hold line breaks, quotes and what looks like other records.
    titles = ["two\nlines", "\r\n\r\n", 'a "quoted"\n"1","2"\r\n', "plain", "x" * 300 + "\n" * 40, None]
    pages = spark.createDataFrame([([(i, [(i * 10 + k, t, 1.5, 1, 1.5, 0.0, 1.5, None) for k, t in enumerate(titles)], 9.0, 9.0, i, 6, 6)
                                     for i in range(p * 5, p * 5 + 5)], 50, p * 5, 5) for p in range(10)], CART_PAGE_SCHEMA)
    flat = carts.flatten_cart_items(pages).drop("item_pos")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (old, "100", "777"):
        path = f"{scratch}/{size}"
        exports.write_cart_export(pages, path)
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            back = exports.import_cart_export(spark, path)
            assert back.exceptAll(flat).count() == 0 and flat.exceptAll(back).count() == 0
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
