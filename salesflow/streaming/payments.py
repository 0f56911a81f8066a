"""Daily payment totals per (payment day, method), maintained from the payment log stream.

Each micro-batch writes the totals of its own records; a replayed one overwrites them. The
current totals are the sums over all batches, so a record counts however late it arrives,
and records dated in the future do not affect others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from salesflow.sources.tables import SCHEMAS

TOTALS = "payment_date date, method string, payments bigint, completed_amount decimal(20,2)"


def daily_totals(payments: DataFrame) -> DataFrame:
    return payments.groupBy("payment_date", "method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.when(F.col("status") == "Completed", F.col("amount"))).cast("decimal(20,2)").alias("completed_amount"))


def start_daily_totals_stream(spark: SparkSession, source_dir: str, work_dir: str,
                              files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Maintain ``work_dir/totals``, one folder per micro-batch, from payment files in ``source_dir``."""
    def process(payments: DataFrame, batch_id: int) -> None:
        daily_totals(payments).write.mode("overwrite").parquet(f"{work_dir}/totals/batch={batch_id}")

    stream = (spark.readStream.schema(SCHEMAS["payment_log"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    try:
        batches = spark.read.schema(TOTALS).parquet(f"{work_dir}/totals")
    except AnalysisException:  # no batch has been written yet
        batches = spark.createDataFrame([], TOTALS)
    return batches.groupBy("payment_date", "method").agg(
        F.sum("payments").alias("payments"),
        F.sum("completed_amount").cast("decimal(20,2)").alias("completed_amount"))
