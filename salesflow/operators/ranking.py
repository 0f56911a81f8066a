"""RANK and DENSE_RANK over a whole table without a single-partition window.

``rank() over (order by v desc)`` makes Spark move every row into one task. Here the
rows are first reduced to distinct values with their counts (map-side partial
aggregation), the distinct values are cut into value ranges with one approximate
quantile pass, each range is ranked on its own, and the few per-range totals give
every range its offset. Ranks then go back to the rows by a join whose hot values
take a broadcast path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.operators.skew import lookup_join, skew_settings
from salesflow.operators.windows import numeric_key, slice_index
from salesflow.session import conf_int, new_work_dir, written

BUCKETS_KEY = "salesflow.rank.buckets"
#: Buckets at least, and distinct values in a bucket beyond that.
DEFAULT_BUCKETS, VALUES_EACH = 64, 1_000_000


def rank_by(df: DataFrame, value: str, out: str, partition: Sequence[str] = (),
            descending: bool = True, dense: bool = False, buckets: int | None = None) -> DataFrame:
    """Add ``out``: 1 plus the number of rows (``dense``: distinct values) of the same
    ``partition`` whose ``value`` sorts strictly before this row's.

    NULL values sort after every value, so they rank 1 plus the count over all
    non-NULL values. NULL partition values form a group of their own.
    """
    spark = df.sparkSession
    part = list(partition)
    # Written, as all steps below read it: the more distinct values, the more buckets.
    counts = written(df.groupBy(*part, value).agg(F.count(F.lit(1)).alias("_n")), new_work_dir(spark, "value-counts"))
    n_buckets = buckets or max(conf_int(spark, BUCKETS_KEY, DEFAULT_BUCKETS), counts.count() // VALUES_EACH)
    unit = F.lit(1) if dense else F.col("_n")

    min_rows, max_keys = skew_settings(spark)
    # One pass over the distinct values gives both the bucket bounds and whether any
    # value is hot; the hot values themselves are fetched only when there are some.
    key = numeric_key(counts, value)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    stats = counts.agg(F.percentile_approx(key, probs, 4 * n_buckets).alias("q"),
                       F.count_if(F.col("_n") > min_rows).alias("hot")).first()
    bounds = sorted(set(x for x in (stats["q"] or []) if x is not None)) if n_buckets > 1 else []
    # Bucket numbers grow along the ranking order; NULL values take the last bucket.
    idx = slice_index(counts, value, bounds, nulls_first=descending)
    bucket = (-idx if descending else idx)
    valued = counts.withColumn("_b", bucket).withColumn("_u", unit)

    totals = valued.groupBy(*part, "_b").agg(F.sum("_u").alias("_bt"))
    w_before = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.struct(*part, "_b").alias("_pb"),
                            F.coalesce(F.sum("_bt").over(w_before), F.lit(0)).alias("_off"))
    if not part:
        # One row per bucket: bounded by the bucket count.
        offsets = F.broadcast(offsets)

    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    w_local = (Window.partitionBy(*part, "_b").orderBy(order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = valued.withColumn("_lb", F.coalesce(F.sum("_u").over(w_local), F.lit(0)))
    ranked = (local.withColumn("_pb", F.struct(*part, "_b")).join(offsets, "_pb", "inner")
              .select(F.struct(*part, value).alias("_rk"), "_n",
                      (F.lit(1) + F.col("_off") + F.col("_lb")).cast("int").alias(out)))

    hot = None
    if stats["hot"]:
        hot = (counts.where(F.col("_n") > min_rows).orderBy(F.desc("_n")).limit(max_keys)
               .select(F.struct(*part, value).alias("_rk")))
    rows = df.withColumn("_rk", F.struct(*part, value))
    return lookup_join(rows, ranked.drop("_n"), "_rk", "inner", hot).drop("_rk")
