"""Ordered quality rules: the first rule a row fails names its rejection reason."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.operators.skew import lookup_join, skew_settings
from salesflow.session import new_work_dir, written

REASON = "rejection_reason"
ACCEPTED = "accepted"


@dataclass(frozen=True)
class Rule:
    """A named check; ``fails`` is a boolean column that is never NULL."""

    reason: str
    fails: Column


def first_failure(rules: Sequence[Rule]) -> Column:
    """The reason of the first failing rule, NULL when all pass.

    One CASE expression replaces the filter-after-filter cascade: a row reaches a
    rule only if every earlier rule passed, exactly as in sequential filtering.
    """
    expr = None
    for rule in rules:
        expr = F.when(rule.fails, F.lit(rule.reason)) if expr is None else expr.when(rule.fails, F.lit(rule.reason))
    return expr if expr is not None else F.lit(None).cast("string")


def tag(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``rejection_reason`` and ``accepted`` columns."""
    return (df.withColumn(REASON, first_failure(rules))
            .withColumn(ACCEPTED, F.col(REASON).isNull()))


def mark_later_copies(df: DataFrame, key: str, order: str, out: str, broadcast_keys: int,
                      prior: DataFrame | None = None) -> DataFrame:
    """Flag rows whose non-NULL ``key`` also occurs on a row with a smaller ``order``.

    ``order`` must be unique (a feed line number). ``prior`` adds (key, order) pairs of rows
    seen elsewhere, such as earlier micro-batches.
    """
    keyed = df.where(F.col(key).isNotNull()).select(key, order)
    if prior is not None:
        keyed = keyed.unionByName(prior.select(key, order))
    repeated = keyed.groupBy(key).agg(F.min(order).alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    joined = _join_found(df, repeated, key, order, broadcast_keys, df)
    return joined.withColumn(out, F.col("_first").isNotNull() & (F.col(order) != F.col("_first"))).drop("_first")


def mark_known(df: DataFrame, key: str, order: str, known_keys: DataFrame, out: str, broadcast_keys: int,
               source: DataFrame) -> DataFrame:
    """Flag rows whose ``key`` is among ``known_keys`` (a one-column frame of that name).

    A NULL key is never known. ``order`` must be unique. Keys are read from ``source``, which has the
    rows of ``df`` before other flags were joined to them.
    """
    used = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    unknown = used.join(known_keys, key, "left_anti").withColumn("_unknown", F.lit(True))
    joined = _join_found(df, unknown, key, order, broadcast_keys, source)
    return joined.withColumn(out, F.col(key).isNotNull() & F.col("_unknown").isNull()).drop("_unknown")


def _join_found(df: DataFrame, found: DataFrame, key: str, order: str, broadcast_keys: int, source: DataFrame) -> DataFrame:
    """``df`` with the columns of ``found``, which has one row for each ``key`` with a fault and the number
    of its rows, ``_n``.

    Faults are rare in most feeds: up to ``broadcast_keys`` of their keys are broadcast, and ``df`` stays
    where it lies. Above that, keys meet lines in a join of narrow rows, where the rows of hot keys are
    not shuffled, and ``df`` is shuffled by its unique ``order`` alone.
    """
    spark = df.sparkSession
    found = written(found, new_work_dir(spark, "found-keys"))
    columns = [*df.columns, *[c for c in found.columns if c not in (key, "_n")]]
    if found.count() <= broadcast_keys:
        return df.join(F.broadcast(found.drop("_n")), key, "left").select(*columns)
    min_rows, max_keys = skew_settings(spark)
    hot = found.where(F.col("_n") > min_rows).orderBy(F.desc("_n")).limit(max_keys).select(key).collect()
    lines = lookup_join(source.select(order, key), found.drop("_n"), key, "inner", [r[0] for r in hot]).drop(key)
    return df.join(lines, order, "left").select(*columns)
