"""Reading input tables, and tables that a job keeps between its steps."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.session import new_work_dir


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def kept(frame: DataFrame, label: str) -> DataFrame:
    """Writes a table to the shared folder and reads it back. Later steps no longer depend on
    the executors that made it, and Spark knows its size when it picks a join."""
    path = new_work_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def broadcast_if_small(written: DataFrame, rows: int = 500_000) -> DataFrame:
    """Marks a written table of a few numbers in each row for broadcast if it has at most `rows`
    rows, some 50 MB in memory; a larger one is left to a join by key."""
    return F.broadcast(written) if written.count() <= rows else written


def limit_batches(spark: SparkSession, most: int = 8 << 20) -> None:
    """Lowers the session's bound on the bytes that go to a Python worker at once. Texts are long,
    and an executor holds each batch several times."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = int(re.sub(r"\D", "", spark.conf.get(setting) or "") or 0)
    if not 0 < now <= most:
        spark.conf.set(setting, str(most))
