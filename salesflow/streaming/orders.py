"""Order feed validation as a stream.

Parents (customers and products) are complete before the stream starts and are
validated once. Each micro-batch of order rows is validated by the same rules as the
batch job. Duplicate detection spans the whole stream: Spark's state store holds the order ids
seen so far, and each micro-batch looks up its own ids there, so its work does not grow with
what came before. The ids lie in RocksDB on the executors' disks, as their number has no bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesflow.operators.validation import ACCEPTED, REASON
from salesflow.plans.feeds import (dead_letter_shape, typed_orders, validate_customers, validate_orders,
                                   validate_products)
from salesflow.session import unless_set
from salesflow.sources.tables import SCHEMAS

RAW_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "order_date", "status", "total_amount"]
OUTCOME_COLUMNS = ["line_no", "order_id", ACCEPTED, REASON]

#: A started stream keeps these, and its checkpoint names the provider for later starts. Memory is bounded for
#: each executor, not for each partition of the state.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # A micro-batch saves the ids that it added; whole snapshots are made beside the work.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_order_validation_stream(spark: SparkSession, source_dir: str, customer_feed: DataFrame,
                                  product_feed: DataFrame, work_dir: str, files_per_batch: int = 1,
                                  available_now: bool = True) -> StreamingQuery:
    """Start validating order files landing in ``source_dir``.

    Outputs under ``work_dir``: ``outcomes/`` (line_no, order_id, accepted, reason),
    ``orders/`` (typed accepted rows, appended per batch), ``dead_letter/`` (rejects)
    and ``checkpoint/`` (progress, and the order ids seen). Rows must arrive
    in line order for the first occurrence of an order id to be the accepted one.
    """
    parents = f"{work_dir}/parents"
    validate_customers(customer_feed).where(F.col(ACCEPTED)).select("customer_id") \
        .write.mode("overwrite").parquet(f"{parents}/customers")
    validate_products(product_feed).where(F.col(ACCEPTED)).select("product_id") \
        .write.mode("overwrite").parquet(f"{parents}/products")

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        # The rows, and once more each order id that no earlier micro-batch had.
        both = batch.persist()
        both.count()  # one pass over the state, before several steps read the rows
        batch, new = both.where("not _new").drop("_new"), both.where("_new").select("order_id")
        customers = s.read.parquet(f"{parents}/customers")
        products = s.read.parquet(f"{parents}/products")
        ids = batch.select("order_id").where(F.col("order_id").isNotNull()).distinct()
        earlier = ids.join(new, "order_id", "left_anti").withColumn("line_no", F.lit(-(1 << 62)))
        validated = validate_orders(batch, customers, products, prior_first_lines=earlier)
        validated = validated.persist()
        path = f"batch={batch_id}"
        validated.select(*OUTCOME_COLUMNS).write.mode("overwrite").parquet(f"{work_dir}/outcomes/{path}")
        typed_orders(validated).write.mode("overwrite").parquet(f"{work_dir}/orders/{path}")
        dead_letter_shape(validated, "orders", "line_no") \
            .write.mode("overwrite").parquet(f"{work_dir}/dead_letter/{path}")
        validated.unpersist()
        both.unpersist()

    stream = (spark.readStream.schema(SCHEMAS["order_feed"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    seen = stream.select("order_id").dropDuplicates(["order_id"])
    both = stream.withColumn("_new", F.lit(False)).unionByName(seen.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(process).option("checkpointLocation", f"{work_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with unless_set(spark, STATE_ON_DISK):
        return writer.start()


def stream_outcomes(spark: SparkSession, work_dir: str) -> DataFrame:
    """All committed outcomes of the stream so far."""
    return spark.read.parquet(f"{work_dir}/outcomes").select(*OUTCOME_COLUMNS)


def compare_rejects(spark: SparkSession, work_dir: str, validated: DataFrame) -> DataFrame:
    """The stream's dead letters beside the rejects of the whole feed, ``validated`` at once.

    One row per line that either side rejects, with both reasons (NULL where a side lacks
    the line), the micro-batch that wrote it and the raw values. Any difference is a fault.
    """
    raw = [F.col(c).cast(validated.schema[c].dataType).alias(c) for c in RAW_COLUMNS]
    dead = spark.read.parquet(f"{work_dir}/dead_letter").select(
        "line_no", F.col("batch").cast("bigint").alias("batch_id"), F.col(REASON).alias("stream_reason"), F.struct(*raw).alias("s"))
    rejects = validated.where(~F.col(ACCEPTED)).select("line_no", F.col(REASON).alias("batch_reason"), F.struct(*raw).alias("b"))
    return (dead.join(rejects, "line_no", "full").withColumn("raw", F.coalesce("b", "s"))
            .select("line_no", "batch_id", "stream_reason", "batch_reason", "raw.*"))
