"""Raw feeds read from CSV files keep receipt order and load like the Parquet feeds."""

import csv
import io
import os
import random

from salesflow.plans import feeds
from salesflow.sources.csv_files import read_feed_csv, text_records


def write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_feeds_validate_in_file_order(spark, scratch):
    # Made-up feed files: NA tokens, float-like keys, quoted commas, a key repeated across files.
    write(f"{scratch}/customers", "part-1.csv",
          'customer_id,name,email,address\n1.0,Ann,ann@shop.test,"1 Oak St, Ashby"\n2,Bo,NA,x\n7,Cy,bad,y\n')
    write(f"{scratch}/customers", "part-2.csv",
          "customer_id,name,email,address\n7,Cy,cy@shop.test,y\n,Di,di@shop.test,z\n")
    write(f"{scratch}/products", "part-1.csv", "product_id,name,category,price\n10,P,Books,free\n11,Q,NA,1.00\n")
    write(f"{scratch}/orders", "part-1.csv",
          "order_id,customer_id,product_id,quantity,order_date,status,total_amount\n"
          "100,1,10,3.0,2025-01-02,completed,5.00\n101,7,10,N/A,2025-01-02,completed,5.00\n"
          "102,7,10,1.0,2025-01-02,completed,5.00\n103,1.0,10.0,2.0,2025-4-7, Completed ,1e2\n")
    c = read_feed_csv(spark, f"{scratch}/customers", "customer_feed")
    p = read_feed_csv(spark, f"{scratch}/products", "product_feed")
    o = read_feed_csv(spark, f"{scratch}/orders", "order_feed")
    v = feeds.validate_feeds(c, p, o)
    # The first file's row for key 7 comes first and fails; the second file's is the duplicate.
    reasons = sorted((r.customer_id or 0, r.email, r.rejection_reason or "") for r in v.customers.collect())
    assert reasons == [(0, "di@shop.test", "Null customer_id"), (1, "ann@shop.test", ""),
                       (2, None, "Null or empty email"), (7, "bad", "Malformed email"),
                       (7, "cy@shop.test", "Duplicate customer_id")]
    assert {r.product_id: r.rejection_reason for r in v.products.collect()} == {10: None, 11: "Null category"}
    orders = {r.order_id: r.rejection_reason for r in v.orders.collect()}
    assert orders == {100: None, 101: "Null quantity", 102: "Orphan customer_id", 103: None}
    typed = {r.order_id: r for r in feeds.typed_orders(v.orders).collect()}
    assert typed[103].quantity == 2 and str(typed[103].total_amount) == "100.00"
    assert typed[103].status == " Completed "
    from salesflow.plans.load import run_validate_load
    result = run_validate_load(c, p, o, out_dir=f"{scratch}/load")
    assert result.loaded
    counts = {r.source_table: (r.rows_read, r.rows_loaded) for r in result.counts.collect()}
    assert counts == {"customers": (5, 1), "products": (2, 1), "orders": (4, 2), "total": (11, 4)}
    assert spark.read.option("header", True).csv(f"{scratch}/load/dead_letter").count() == 7


def test_records_do_not_depend_on_splits(spark, scratch):
    # Made-up records with line breaks, doubled quotes and blank lines, against Python's csv module.
    rng = random.Random(2)
    cells = ["a", "", "b c", 'say "hi"', "one\ntwo", "\n", ',"', "\r\n\r\n", "é\n" * 9]
    for name in ("1.csv", "2.csv"):
        rows = [["h1", "h2", "h3"]] + [[str(i), *rng.choices(cells, k=2)] for i in range(400)]
        out = io.StringIO(newline="")
        csv.writer(out, lineterminator="\r\n" if name == "1.csv" else "\n").writerows(rows)
        write(f"{scratch}/in", name, out.getvalue().replace("\n7,", "\n\n7,", 1))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (old, "64", "1000"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            got = {}
            for r in text_records(spark, f"{scratch}/in").collect():
                got.setdefault(r.file[-5:], {})[r.record_no] = r.record
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        for name, records in got.items():
            with open(f"{scratch}/in/{name}", encoding="utf-8", newline="") as file:
                wanted = [r for r in csv.reader(file) if r]
            assert sorted(records) == list(range(1, len(wanted) + 1))
            assert [next(csv.reader(io.StringIO(records[k], newline=""))) for k in sorted(records)] == wanted
