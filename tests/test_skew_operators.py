"""The skew-safe operators must equal plain Spark windows and joins, on both paths."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesflow.operators.ranking import rank_by
from salesflow.operators.skew import frequent_keys, lookup_join
from salesflow.operators.windows import _ordered_slices, row_number_by, running_sum, shift_by


def payments(spark):
    # Key 7 holds most rows, NULL keys and NULL values included; amounts repeat.
    rows = []
    for i in range(1, 121):
        key = 7 if i % 3 else (None if i % 9 == 0 else i % 5)
        amount = None if i % 17 == 0 else float((i * 37) % 11)
        day = None if i % 41 == 0 else (i * 13) % 20
        rows.append((key, i, amount, day))
    rows += [(7, 60, 5.0, 3)]  # a repeated payment id
    return spark.createDataFrame(rows, "k bigint, pid bigint, amount double, day int")


def as_set(df, cols):
    return sorted([tuple(r[c] for c in cols) for r in df.collect()], key=lambda t: [(x is None, x) for x in t])


@pytest.mark.parametrize("hot", [False, True])
def test_running_sum(spark, hot_everything, hot):
    df = payments(spark)
    got = running_sum(df, "amount", "k", "day", "rt", "double", hot_keys=None if hot else [])
    w = (Window.partitionBy("k").orderBy("day")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    exp = df.withColumn("rt", F.sum("amount").over(w))
    cols = ["k", "pid", "amount", "day", "rt"]
    assert as_set(got, cols) == as_set(exp, cols)


@pytest.mark.parametrize("hot", [False, True])
def test_row_number(spark, hot_everything, hot):
    df = payments(spark)
    order = [F.col("amount").desc_nulls_last(), F.col("pid").asc(), F.col("day").asc()]
    got = row_number_by(df, "k", order, "rn", hot_keys=None if hot else [])
    exp = df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    cols = ["k", "pid", "day", "rn"]
    assert as_set(got, cols) == as_set(exp, cols)


@pytest.mark.parametrize("step", [1, -1])
@pytest.mark.parametrize("hot", [False, True])
def test_shift(spark, hot_everything, hot, step):
    df = payments(spark)
    order = [F.col("day").asc_nulls_first(), F.col("amount").asc_nulls_first(), F.col("pid").asc()]
    got = shift_by(df, "pid", "k", order, "nb", step, hot_keys=None if hot else [])
    fn = F.lead if step == 1 else F.lag
    exp = df.withColumn("nb", fn("pid").over(Window.partitionBy("k").orderBy(*order)))
    cols = ["k", "pid", "day", "nb"]
    assert as_set(got, cols) == as_set(exp, cols)


def test_rows_that_tie_spread_over_slices(spark):
    df = spark.range(4000).selectExpr("1 as k", "id", "5.0D as amount")
    order = [F.col("amount").desc_nulls_last(), F.col("id").asc()]
    sizes = [r["count"] for r in _ordered_slices(df, "k", order, 8).groupBy("_slice").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1000
    numbered = row_number_by(df, "k", order, "rn", hot_keys=[1], slices=8)
    assert numbered.where("rn != id + 1").count() == 0 and numbered.count() == 4000


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("partition", [[], ["k"]])
def test_rank(spark, hot_everything, dense, partition):
    df = payments(spark)
    got = rank_by(df, "amount", "r", partition=partition, dense=dense)
    fn = F.dense_rank if dense else F.rank
    exp = df.withColumn("r", fn().over(Window.partitionBy(*partition).orderBy(F.col("amount").desc_nulls_last())))
    if not dense:
        # NULL values rank after every value: 1 + the count of non-NULL rows.
        pass
    cols = ["k", "pid", "amount", "r"]
    assert as_set(got, cols) == as_set(exp, cols)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_hot_and_null_keys(spark, hot_everything, how):
    df = payments(spark)
    names = spark.createDataFrame([(7, "big"), (1, "one"), (2, "two")], "k bigint, name string")
    hot = frequent_keys(df, "k")
    assert 7 in hot
    got = lookup_join(df, names, "k", how, hot)
    exp = df.join(names, "k", how)
    cols = exp.columns
    assert as_set(got.select(*cols), cols) == as_set(exp, cols)


@pytest.mark.parametrize("limit", ["0", "1000000"])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_checked_lookup_join_paths(spark, how, limit):
    from salesflow.operators.skew import lookup_join_checked
    df = payments(spark)
    names = spark.createDataFrame([(7, "big"), (1, "one"), (2, "two")], "k bigint, name string")
    spark.conf.set("salesflow.broadcast.maxBytes", limit)
    try:
        got = lookup_join_checked(df, names, "k", how)
    finally:
        spark.conf.unset("salesflow.broadcast.maxBytes")
    exp = df.join(names, "k", how)
    assert as_set(got.select(*exp.columns), exp.columns) == as_set(exp, exp.columns)
