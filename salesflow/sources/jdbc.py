"""Reading source databases over JDBC in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table, or the result of ``query``, from a database.

    With ``partition_column`` and its bounds, ``num_partitions`` tasks each read one key
    range, so a large table is not pulled through one connection. A ``query`` cannot be
    split this way; prefer ``table`` (which may be a parenthesised subquery with an alias).
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    reader = reader.option("dbtable", table) if table is not None else reader.option("query", query)
    if partition_column is not None:
        if None in (lower_bound, upper_bound, num_partitions):
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
