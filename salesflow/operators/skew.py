"""Hot-key detection and joins that do not pile a hot key onto one task.

A key that holds a large share of the rows (one very large account, the NULL key)
sends all its rows to one shuffle partition. These helpers find such keys with one
small aggregate, whose result is capped by ``max_keys`` and so has a proven size,
and route their rows through a broadcast join instead of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.session import conf_int, new_work_dir, written

MIN_ROWS_KEY = "salesflow.skew.minRows"
MAX_KEYS_KEY = "salesflow.skew.maxKeys"
DEFAULT_MIN_ROWS = 1_000_000
# A key that is not among the 10,000 largest holds less than a 10,000th of the rows, which one task can take.
DEFAULT_MAX_KEYS = 10_000


def skew_settings(spark: SparkSession) -> tuple[int, int]:
    """(rows above which a key counts as hot, most hot keys kept)."""
    return (conf_int(spark, MIN_ROWS_KEY, DEFAULT_MIN_ROWS),
            conf_int(spark, MAX_KEYS_KEY, DEFAULT_MAX_KEYS))


def frequent_keys(df: DataFrame, key: str, min_rows: int | None = None,
                  max_keys: int | None = None, include_null: bool = False) -> list:
    """Values of ``key`` that occur on more than ``min_rows`` rows, most frequent first.

    The partial aggregation runs map-side, so a hot key costs nothing extra here; at
    most ``max_keys`` values come back to the driver.
    """
    d_min, d_max = skew_settings(df.sparkSession)
    min_rows = d_min if min_rows is None else min_rows
    max_keys = d_max if max_keys is None else max_keys
    base = df.select(key)
    if not include_null:
        base = base.where(F.col(key).isNotNull())
    rows = (base.groupBy(key).count().where(F.col("count") > min_rows)
            .orderBy(F.desc("count")).limit(max_keys).collect())
    return [r[0] for r in rows]


def key_in(c: Column, values: Sequence) -> Column:
    """Membership that also matches NULL when NULL is among the values; never NULL."""
    present = [v for v in values if v is not None]
    cond = F.coalesce(c.isin(present), F.lit(False)) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | c.isNull()
    return cond


NULL_SPREAD = 64


def _join_key(df: DataFrame, key: str, spread_nulls: bool) -> Column:
    """The join key as (key, salt). NULL keys get a salt in 1..NULL_SPREAD from a hash of
    the whole row, so they spread over many partitions and, the salt of real keys being
    0, never match. The hash is deterministic, so a recomputed task routes rows alike."""
    k = F.col(key)
    if spread_nulls:
        salt = F.when(k.isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(NULL_SPREAD)) + 1)
        salt = salt.otherwise(F.lit(0))
    else:
        salt = F.lit(0)
    return F.struct(k.alias("k"), salt.cast("long").alias("s"))


def _plain_join(left: DataFrame, right: DataFrame, key: str, how: str, broadcast_right: bool = False) -> DataFrame:
    if how in ("inner", "left_semi"):
        # NULL keys match nothing: drop them before the shuffle.
        r = F.broadcast(right) if broadcast_right else right
        return left.where(F.col(key).isNotNull()).join(r, key, how)
    lk = left.withColumn("_jk", _join_key(left, key, spread_nulls=True))
    rk = right.withColumn("_jk", _join_key(right, key, spread_nulls=False)).drop(key)
    if broadcast_right:
        rk = F.broadcast(rk)
    return lk.join(rk, "_jk", how).drop("_jk")


def lookup_join(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                hot_keys: Sequence | DataFrame | None = None) -> DataFrame:
    """Join a large ``left`` to a ``right`` holding at most one row per ``key``.

    ``how`` is inner, left, left_semi or left_anti; output columns are those of
    ``left`` followed by the other columns of ``right``. NULL keys cannot match: inner
    and semi joins drop them before the shuffle, left and anti joins spread them over
    many partitions. Rows whose key is in ``hot_keys`` join a broadcast of the
    matching right rows: at most one per hot key, so its size is bounded by the number
    of hot keys. Everything else takes the ordinary shuffle join, where adaptive
    execution may still pick a broadcast from the measured size.

    ``hot_keys`` is a list of values, or a one-column frame of at most
    ``salesflow.skew.maxKeys`` rows (for keys, such as structs, that are awkward as
    literals).
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if isinstance(hot_keys, DataFrame):
        hot_df = F.broadcast(hot_keys.select(key).distinct())
        hot_right = right.join(hot_df, key, "left_semi")
        hot_part = _plain_join(left.join(hot_df, key, "left_semi"), hot_right, key, how, broadcast_right=True)
        cold_part = _plain_join(left.join(hot_df, key, "left_anti"), right, key, how)
        return _order_like(hot_part, left, right, key, how).unionByName(_order_like(cold_part, left, right, key, how))
    hot = [v for v in (hot_keys or []) if v is not None]
    if not hot:
        return _order_like(_plain_join(left, right, key, how), left, right, key, how)
    in_hot = key_in(F.col(key), hot)
    hot_part = _plain_join(left.where(in_hot), right.where(key_in(F.col(key), hot)), key, how, broadcast_right=True)
    cold_part = _plain_join(left.where(~in_hot), right, key, how)
    return _order_like(hot_part, left, right, key, how).unionByName(_order_like(cold_part, left, right, key, how))


def _order_like(joined: DataFrame, left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    cols = list(left.columns)
    if how in ("inner", "left"):
        cols += [c for c in right.columns if c != key]
    return joined.select(*cols)


BROADCAST_BYTES_KEY = "salesflow.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 256 << 20


def _bytes(df: DataFrame) -> int:
    """About how much memory the rows take: their text, and 16 bytes for each column and row."""
    text = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.agg(F.sum(sum(text, F.lit(16 * (len(df.columns) + 1)).cast("bigint")))).first()[0] or 0


def lookup_join_checked(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                        hot_source: DataFrame | None = None) -> DataFrame:
    """``lookup_join`` that first writes ``right`` and measures it.

    A ``right`` of at most ``salesflow.broadcast.maxBytes`` is broadcast and ``left`` is not
    shuffled at all, so neither hot nor NULL keys matter. A larger ``right`` takes the shuffle
    path with hot keys measured on ``hot_source`` (default ``left``).
    """
    right = written(right, new_work_dir(right.sparkSession, "lookup"))
    if _bytes(right) <= conf_int(left.sparkSession, BROADCAST_BYTES_KEY, DEFAULT_BROADCAST_BYTES):
        joined = left.join(F.broadcast(right), key, how)
        return _order_like(joined, left, right, key, how)
    return lookup_join_auto(left, right, key, how, hot_source)


def lookup_join_auto(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                     hot_source: DataFrame | None = None) -> DataFrame:
    """``lookup_join`` with hot keys measured on ``hot_source`` (default: ``left``).

    Pass the raw scan as ``hot_source`` when ``left`` is expensive to compute: a
    filtered frame never holds more rows per key than its source.
    """
    hot = frequent_keys(hot_source if hot_source is not None else left, key)
    return lookup_join(left, right, key, how, hot)
