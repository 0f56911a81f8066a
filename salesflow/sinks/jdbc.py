"""Writing typed tables to a database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", truncate: bool = False,
               cascade_truncate: bool = False, batch_size: int = 10_000, num_partitions: int | None = None,
               properties: dict[str, str] | None = None) -> None:
    """Write ``df`` to ``table``.

    ``mode="overwrite"`` with ``truncate=True`` keeps the table definition (keys, grants)
    and empties it first, as a full refresh needs; ``cascade_truncate`` also empties
    referencing tables where the database supports it. Each partition writes in batches
    of ``batch_size`` rows and commits on its own, so a failed job can leave some
    partitions written: rerun the full refresh to repair it.
    """
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", truncate)
              .option("cascadeTruncate", cascade_truncate))
    if num_partitions is not None:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
