"""Histories over load runs against plain Python, brought up to date at once and run by run."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesflow.plans import feed_runs, run_history
from salesflow.session import written
from salesflow.sinks.partitions import stored, upsert
from salesflow.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loads(request, spark, tmp_path_factory):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    folder = str(tmp_path_factory.mktemp("loads"))
    return written(feed_runs.load_runs(read_table(spark, base, "csv_exports"), folder), f"{folder}/read-back")


def figures(rows):
    done = [r for r in rows if r.source_table == "orders" and r.status == "completed"]
    category = {r.product_id: r.category for r in rows if r.source_table == "products"}

    def sums(pairs):
        out = {}
        for item, amount in pairs:
            out.setdefault(item, []).append(amount)
        return {item: sum(a for a in v if a is not None) if any(a is not None for a in v) else None for item, v in out.items()}

    spent = sums((r.customer_id, r.total_amount) for r in done)
    top = sorted(spent, key=lambda c: (spent[c] is not None, -(spent[c] or 0), c))[:5]
    statuses = [r.status for r in rows if r.source_table == "orders"]
    return {("revenue_by_category", k): v for k, v in sums((category[r.product_id], r.total_amount) for r in done).items()} | {
        ("top_customers", str(c)): spent[c] for c in top} | {
        ("status_counts", s): Decimal(statuses.count(s)) for s in set(statuses)} | {
        ("month_over_month_revenue", k): v for k, v in sums((r.order_date and f"{r.order_date:%Y-%m}", r.total_amount) for r in done).items()}


def by_run(loads):
    out = {}
    for r in loads.collect():
        out.setdefault(r.run_id, []).append(r)
    return dict(sorted(out.items()))


def in_steps(loads, update, path):
    """Updates with ever more runs, and with all of them twice."""
    runs = sorted(r[0] for r in loads.select("run_id").distinct().collect())
    for until in (runs[0], runs[len(runs) // 2], runs[-1], runs[-1]):
        some = loads.where(F.col("run_id") <= until)
        result = update(some, some.select("run_id"), path)
    return result


def test_runs_that_loaded_nothing(spark, scratch):
    # Made-up loads: run 2 loaded no rows.
    rows = spark.createDataFrame([(run, "products", 1, "Books") for run in (1, 3)], "run_id bigint, source_table string, product_id bigint, category string")
    rows = rows.selectExpr("*", *(f"cast(null as {t}) as {c}" for c, t in (("customer_id", "bigint"), ("name", "string"), ("email", "string"), (
        "address", "string"), ("price", "decimal(10,2)"), ("status", "string"), ("order_date", "date"), ("total_amount", "decimal(10,2)"))))
    got = run_history.update_record_history(rows, spark.range(1, 4).toDF("run_id"), scratch)
    assert sorted((r.first_run_id, r.last_run_id, r.ended_by) for r in got.collect()) == [(1, 1, "removal"), (3, 3, None)]


@pytest.mark.parametrize("stepwise", [False, True])
def test_report_history(loads, scratch, stepwise):
    wanted, before = [], None
    for run, rows in by_run(loads).items():
        now = figures(rows)
        for key in now.keys() | (before or {}).keys():
            value, previous = now.get(key), (before or {}).get(key)
            wanted.append((run, *key, value, previous, (value or 0) - (previous or 0)))
        before = now
    update = run_history.update_report_history
    got = in_steps(loads, update, scratch) if stepwise else update(loads, loads.select("run_id"), scratch)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        ((*r[:3], *(None if v is None else Decimal(v).quantize(Decimal("0.01")) for v in r[3:])) for r in wanted), key=str)


def test_many_runs_are_stored_in_few_files(spark, scratch):
    # Made-up loads: one product and one order for each of 40 runs.
    rows = spark.range(40).selectExpr(
        "id + 1 run_id", "explode(array('products', 'orders')) source_table", "1L customer_id", "1L product_id", "'Books' category",
        "'pending' status", "date'2025-01-01' order_date", "cast(5 as decimal(10,2)) total_amount")
    got = run_history.update_report_history(rows, rows.select("run_id"), scratch)
    assert got.where("report = 'status_counts' and value = 1").count() == 40
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(scratch) for name in names) < 20


@pytest.mark.parametrize("stepwise", [False, True])
def test_record_history(loads, scratch, stepwise):
    runs = by_run(loads)
    held = {run: {(r.source_table, r.customer_id if r.source_table == "customers" else r.product_id): tuple(r[c] for c in run_history.RECORD)
                  for r in rows if r.source_table != "orders"} for run, rows in runs.items()}
    order, wanted = list(runs), []
    for key in {k for h in held.values() for k in h}:
        first = None
        for i, run in enumerate(order):
            if key not in held[run]:
                continue
            first = run if first is None else first
            later = held[order[i + 1]].get(key, "gone") if i + 1 < len(order) else None
            if later != held[run][key]:
                wanted.append((*key, first, run, None if later is None else "removal" if later == "gone" else "change", *held[run][key]))
                first = None
    update = run_history.update_record_history
    got = in_steps(loads, update, scratch) if stepwise else update(loads, loads.select("run_id"), scratch)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(wanted, key=str)


def test_upsert_completes_a_run_that_stopped(spark, scratch):
    # Made-up rows: what a stopped run had written aside is put in place by the next.
    def rows(*values):
        return spark.createDataFrame(values, "k int, v int")
    path, schema = f"{scratch}/t", "k int, v int, bucket int"
    upsert(rows((1, 1), (2, 5), (2, 4), (None, 3)), path, ["k"], ["v"], buckets=2)
    upsert(rows((1, 0), (3, 1)), path, ["k"], ["v"], buckets=2)
    assert {(r.k, r.v) for r in stored(spark, path, schema).collect()} == {(1, 1), (2, 5), (None, 3), (3, 1)}
    stored(spark, path, schema).withColumn("v", F.lit(9)).write.mode("overwrite").parquet(f"{path}/_replacing")
    upsert(rows((4, 1)), path, ["k"], ["v"], buckets=2)
    assert {(r.k, r.v) for r in stored(spark, path, schema).collect()} == {(1, 9), (2, 9), (None, 9), (3, 9), (4, 1)}
