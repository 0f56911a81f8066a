"""Each query equals its DuckDB statement on the sf0.01 tables and on the odd-rows copy."""

import os

import pytest

from salesflow import jobs
from salesflow.plans.oracle_sql import statements, tolerance_statements
from tests.oracle import diff, duckdb_rows

# Stream queries land their input first; they are compared in the stream tests.
STATEMENTS = {name: sql for name, sql in statements().items() if hasattr(jobs, name)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_equals_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    problem = diff(getattr(jobs, name)(spark, base), STATEMENTS[name], base)
    assert problem is None, problem


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    _, exact = duckdb_rows(tolerance_statements()["approx_distinct_customers_by_month"], base)
    exact = dict(exact)
    got = {r.month: r.customers for r in jobs.approx_distinct_customers_by_month(spark, base).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_of_periods_within_five_percent(spark, scratch, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    _, rows = duckdb_rows(tolerance_statements()["active_customers_by_period"], base)
    exact = {r[:2]: r[2] for r in rows}
    for _ in range(2):  # a rerun replaces the stored months
        got = {(r.from_month, r.to_month): r.customers for r in jobs.active_customers_by_period(spark, base, scratch).collect()}
    assert set(got) == set(exact) and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_approx_quantiles_rank_error(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = {r.method: r for r in jobs.approx_amount_quantiles_by_method(spark, base).collect()}
    rows = spark.read.parquet(os.path.join(base, "payment_log.parquet")).select("method", "amount").collect()
    import math
    by_method = {}
    for r in rows:
        if r.method is not None:
            by_method.setdefault(r.method, []).append(r.amount)
    assert set(got) == set(by_method)
    for method, values in by_method.items():
        vals = sorted(v for v in values if v is not None)
        n = len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[method][col]
            if n == 0:
                assert v is None
                continue
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
