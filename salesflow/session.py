"""Spark session settings and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    # Adaptive execution: coalesce small shuffle partitions, split skewed ones, and
    # switch joins to broadcast when a side measures small at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "salesflow", master: str | None = None,
                  conf: dict[str, str] | None = None, input_bytes: int | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time.

    With ``input_bytes`` (the size of the largest table a job reads), the initial
    shuffle partition count is set to about one per 128 MB of it, so the first
    shuffle of a large feed does not produce partitions too big for a task; adaptive
    execution then merges the small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if input_bytes:
        settings["spark.sql.shuffle.partitions"] = str(max(200, input_bytes // (128 * 1024 * 1024)))
    for key, value in {**settings, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep intermediate tables and streaming progress there, so that a lost
    executor or a restarted driver finds them again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/salesflow/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: later steps neither compute it again nor
    depend on the executors that made it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    value = spark.conf.get(key, None)
    return int(value) if value not in (None, "") else default


@contextmanager
def unless_set(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings for the calls inside, where the session has none of its own."""
    new = {key: value for key, value in conf.items() if spark.conf.get(key, None) is None}
    for key, value in new.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in new:
            spark.conf.unset(key)
