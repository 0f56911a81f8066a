"""Ordered window functions that stay parallel when one partition key is hot.

Spark evaluates a window partition in a single task. For keys with few rows that is
the best plan and is used as is. Rows of hot keys are sorted by key and the whole order
and cut into slices of like size. Each (key, slice) is windowed on its own, and
per-slice summaries carry totals and neighbours across slice borders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators.skew import frequent_keys, key_in, skew_settings
from salesflow.session import conf_int, new_work_dir, written

SLICES_KEY = "salesflow.window.slices"
#: Slices at least.
DEFAULT_SLICES = 64

_SLICE = "_slice"


def numeric_key(df: DataFrame, name: str) -> Column:
    """A numeric, order-preserving image of a column, for range bounds."""
    dt = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dt, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return c.cast("double")


def slice_bounds(df: DataFrame, name: str, slices: int) -> list[float]:
    """Approximate quantile cut points of a column, ascending and distinct."""
    if slices <= 1:
        return []
    probe = df.select(numeric_key(df, name).alias("_q")).where(F.col("_q").isNotNull())
    probs = [i / slices for i in range(1, slices)]
    cuts = probe.approxQuantile("_q", probs, 1.0 / (4 * slices))
    return sorted(set(cuts))


def slice_index(df: DataFrame, name: str, bounds: Sequence[float], nulls_first: bool) -> Column:
    """Slice number, increasing with the column; NULL gets the first or last slice."""
    k = numeric_key(df, name)
    if bounds:
        idx = F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds]), lambda b: b < k))
    else:
        idx = F.lit(0)
    null_slice = F.lit(-1) if nulls_first else F.lit(len(bounds) + 1)
    return F.when(k.isNull(), null_slice).otherwise(idx)


def _split_hot(df: DataFrame, key: str, hot_keys: Sequence | None):
    hot = frequent_keys(df, key, include_null=True) if hot_keys is None else list(hot_keys)
    if not hot:
        return df, None, []
    cond = key_in(F.col(key), hot)
    return df.where(~cond), df.where(cond), hot


def running_sum(df: DataFrame, value: str, key: str, order: str, out: str,
                result_type: str | None = None, hot_keys: Sequence | None = None,
                slices: int | None = None) -> DataFrame:
    """Sum of ``value`` over rows of the same ``key`` whose ``order`` is at most this row's.

    Rows with equal ``order`` are peers and share one total (a RANGE frame); NULL
    values are ignored and an all-NULL prefix gives NULL. NULL keys form one group.
    A NULL ``order`` comes before all values.
    """
    cold, hot, _ = _split_hot(df, key, hot_keys)
    w = (Window.partitionBy(key).orderBy(F.col(order).asc_nulls_first())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    parts = [cold.withColumn(out, F.sum(value).over(w))]
    if hot is not None:
        # Peers are summed first, so any number of them is one row in a slice.
        peers = hot.groupBy(key, order).agg(F.sum(value).alias("_s"))
        peers = _ordered_slices(peers, key, [F.col(order).asc_nulls_first()], slices)
        so_far = Window.partitionBy(key, _SLICE).orderBy(F.col(order).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        before = Window.partitionBy(key).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
        offsets = peers.groupBy(key, _SLICE).agg(F.sum("_s").alias("_s")).select(
            key, _SLICE, F.sum("_s").over(before).alias("_off"))
        local = _join_slices(peers.withColumn("_local", F.sum("_s").over(so_far)), offsets, [key])
        total = F.coalesce(F.col("_local") + F.col("_off"), F.col("_local"), F.col("_off"))
        if result_type is None:
            result_type = parts[0].schema[out].dataType.simpleString()
        totals = local.select(F.struct(key, order).alias("_ko"), total.cast(result_type).alias(out))
        parts.append(hot.withColumn("_ko", F.struct(key, order)).join(totals, "_ko").drop("_ko"))
    return _union(parts)


def row_number_by(df: DataFrame, key: str, order: Sequence[Column], out: str,
                  hot_keys: Sequence | None = None, slices: int | None = None) -> DataFrame:
    """1, 2, ... within each ``key`` in ``order``, with no gaps."""
    cold, hot, _ = _split_hot(df, key, hot_keys)
    parts = [cold.withColumn(out, F.row_number().over(Window.partitionBy(key).orderBy(*order)))]
    if hot is not None:
        hs = _ordered_slices(hot, key, order, slices)
        local = hs.withColumn("_rn", F.row_number().over(Window.partitionBy(key, _SLICE).orderBy(*order)))
        counts = hs.groupBy(key, _SLICE).agg(F.count(F.lit(1)).alias("_n"))
        before = Window.partitionBy(key).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(key, _SLICE, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
        joined = _join_slices(local, offsets, [key])
        parts.append(joined.withColumn(out, (F.col("_rn") + F.col("_off")).cast("int"))
                     .drop("_rn", "_off", _SLICE))
    return _union(parts)


def shift_by(df: DataFrame, value: str, key: str, order: Sequence[Column], out: str, step: int,
             hot_keys: Sequence | None = None, slices: int | None = None) -> DataFrame:
    """``value`` of the next (``step`` = 1) or previous (``step`` = -1) row of the same key in
    ``order``. NULL past either end of the group.
    """
    if step not in (1, -1):
        raise ValueError("step must be 1 or -1")
    fn = F.lead if step == 1 else F.lag
    cold, hot, _ = _split_hot(df, key, hot_keys)
    parts = [cold.withColumn(out, fn(value, 1).over(Window.partitionBy(key).orderBy(*order)))]
    if hot is not None:
        hs = _ordered_slices(hot, key, order, slices)
        wl = Window.partitionBy(key, _SLICE).orderBy(*order)
        local = (hs.withColumn("_v", fn(value, 1).over(wl))
                 .withColumn("_rn", F.row_number().over(wl))
                 .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key, _SLICE))))
        # The row at a slice edge takes its neighbour from the next (or previous)
        # non-empty slice: the first row of the next slice, or the last of the one before.
        edge_rows = local.where(F.col("_rn") == (F.lit(1) if step == 1 else F.col("_n")))
        edges = edge_rows.select(key, _SLICE, F.col(value).alias("_edge"))
        ws = Window.partitionBy(key).orderBy(_SLICE)
        carried = edges.select(key, _SLICE, fn("_edge", 1).over(ws).alias("_carry"))
        joined = _join_slices(local, carried, [key])
        at_edge = F.col("_rn") == (F.col("_n") if step == 1 else F.lit(1))
        parts.append(joined.withColumn(out, F.when(at_edge, F.col("_carry")).otherwise(F.col("_v")))
                     .drop("_v", "_rn", "_n", "_carry", _SLICE))
    return _union(parts)


def _ordered_slices(hot: DataFrame, key: str, order: Sequence[Column], slices: int | None) -> DataFrame:
    """Cuts rows, sorted by key and the whole order, into numbered ranges of like size. There are
    more of them the more rows there are. They are written, as sampled bounds may differ
    from one run of a plan to the next."""
    spark = hot.sparkSession
    if slices is None:
        rows_each, _ = skew_settings(spark)
        slices = max(conf_int(spark, SLICES_KEY, DEFAULT_SLICES), hot.count() // max(rows_each, 1))
    ranges = hot.repartitionByRange(slices, F.col(key), *order).withColumn(_SLICE, F.spark_partition_id())
    return written(ranges, new_work_dir(spark, "window-slices"))


def _join_slices(rows: DataFrame, per_slice: DataFrame, group: Sequence[str]) -> DataFrame:
    """Left join per-slice values on (group, slice); a struct key lets NULL keys match.

    Slices are ranges over all hot keys, so ``per_slice`` has at most as many rows as there
    are slices and hot keys together, and is broadcast.
    """
    by = [*group, _SLICE]
    small = per_slice.select(F.struct(*by).alias("_ks"), *[c for c in per_slice.columns if c not in by])
    return rows.withColumn("_ks", F.struct(*by)).join(F.broadcast(small), "_ks", "left").drop("_ks")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
