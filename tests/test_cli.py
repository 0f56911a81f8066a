import os

from salesflow.__main__ import main


def test_cli_report_and_job(spark, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert main(["report", "--input", base, "--output", f"{scratch}/report"]) == 0
    lines = [r.value for r in spark.read.text(f"{scratch}/report").collect()]
    assert lines[0] == "=== Revenue by Product Category ==="
    assert main(["job", "total_by_method", "--input", base, "--output", f"{scratch}/totals"]) == 0
    assert spark.read.parquet(f"{scratch}/totals").columns == ["method", "total_amount"]
    code = main(["load", "--input", base, "--output", f"{scratch}/load", "--allow-blocked"])
    assert code == 0


def test_cli_loads_csv_folders(spark, scratch):
    # Made-up feed files with a line break in an address.
    feeds = {"customers": 'customer_id,name,email,address\n1,Ann,ann@shop.test,"1 Oak St\nAshby"\n2,Bo,,x\n',
             "products": "product_id,name,category,price\n10,P,Books,1.00\n",
             "orders": "order_id,customer_id,product_id,quantity,order_date,status,total_amount\n5,1,10,1.0,2025-01-02,completed,5.00\n"}
    for name, text in feeds.items():
        os.makedirs(f"{scratch}/in/{name}")
        with open(f"{scratch}/in/{name}/1.csv", "w", encoding="utf-8") as file:
            file.write(text)
    assert main(["load", "--csv", "--input", f"{scratch}/in", "--output", f"{scratch}/out", "--database", "from_csv"]) == 0
    assert [tuple(r) for r in spark.table("from_csv.customers").collect()] == [(1, "Ann", "ann@shop.test", "1 Oak St\nAshby")]
    assert spark.table("from_csv.orders").count() == 1
