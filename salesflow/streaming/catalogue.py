"""The current catalogue, kept up to date as catalogue responses land.

Responses may land out of fetch order. Each micro-batch is parsed, its unusable
bodies are quarantined under the batch id, and its newest record per product is
merged into the current table, where the newest record by (fetched_at, pull_id,
position) wins: a late response never overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesflow.plans.catalogue import stored_catalogue, upsert_current_catalogue
from salesflow.sources.catalogue import parse_pulls
from salesflow.sources.tables import SCHEMAS


def start_catalogue_stream(spark: SparkSession, source_dir: str, work_dir: str,
                           files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Maintain ``work_dir/current`` from catalogue pull files in ``source_dir``."""
    def process(pulls: DataFrame, batch_id: int) -> None:
        pulls = pulls.persist()
        records, quarantine = parse_pulls(pulls)
        quarantine.write.mode("overwrite").parquet(f"{work_dir}/quarantine/batch={batch_id}")
        upsert_current_catalogue(records, f"{work_dir}/current")
        pulls.unpersist()

    stream = (spark.readStream.schema(SCHEMAS["catalogue_pulls"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_catalogue(spark: SparkSession, work_dir: str) -> DataFrame:
    return stored_catalogue(spark, f"{work_dir}/current")
