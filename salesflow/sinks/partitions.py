"""Tables kept as partitioned Parquet folders, of which a run replaces only what it touches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from salesflow.session import new_work_dir, written

#: Partitions of an upserted table. A table keeps the number that it was made with.
BUCKETS = 16


def replace_partitions(rows: DataFrame, path: str, *by: str) -> None:
    """Write ``rows`` in place of the partitions whose values of ``by`` they hold; others stay."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))


def stored(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table at ``path``, without rows before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def upsert(updates: DataFrame, path: str, key: Sequence[str], order: Sequence[str], buckets: int = BUCKETS) -> None:
    """Merge ``updates`` into the table at ``path``: per ``key`` the row that is greatest by ``order`` stays."""
    whole, by = F.struct(*updates.columns), F.struct(*order)
    merge(updates, path, key, lambda rows: rows.agg(F.max_by(whole, by).alias("r")).select("bucket", "r.*"), buckets)


def merge(updates: DataFrame, path: str, key: Sequence[str], combine: Callable[[GroupedData], DataFrame],
          buckets: int = BUCKETS) -> None:
    """Combine ``updates`` with the rows of equal ``key`` in the table at ``path``. ``combine`` gets the rows
    grouped by ``bucket`` and key. It must give the same for rows that come again, as a run may be repeated.

    Rows are partitioned by a hash of their key, and only the partitions of the updates are read
    and replaced. What replaces them is first written aside; a run that finds it there completes
    the one that stopped before. One job writes a table at a time.
    """
    spark, aside = updates.sparkSession, f"{path}/_replacing"
    updates = updates.withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))
    schema = updates.schema
    updates = written(updates, new_work_dir(spark, "updates"))
    unfinished = stored(spark, aside, schema)
    if not unfinished.isEmpty():
        replace_partitions(unfinished, path, "bucket")
    touched = [r[0] for r in updates.select("bucket").distinct().collect()]
    if not touched:
        return
    rows = stored(spark, path, schema).where(F.col("bucket").isin(touched)).select(*updates.columns).unionByName(updates)
    combined = combine(rows.groupBy("bucket", *key)).select(*updates.columns)
    combined.repartition("bucket").write.mode("overwrite").parquet(aside)
    replace_partitions(spark.read.schema(schema).parquet(aside), path, "bucket")
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(aside)
