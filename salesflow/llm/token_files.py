"""Token ids of documents in Parquet files, for training jobs that read only what they need.

A file holds whole documents in the order of their keys: `key`, `at` (ids before it in the
file), `n_tokens` and the list `tokens`. Ids are dictionary-encoded and the numbers delta-encoded. Small row groups and
pages, each with its least and greatest values in the page index, let a reader fetch some
documents, or the lengths of all, without the rest."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesflow.llm.bpe import ColumnEncoder
from salesflow.llm.tables import kept, limit_batches

FORMAT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "compression": "zstd",
    "parquet.enable.dictionary#key": "false",
    "parquet.enable.dictionary#at": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "maxRecordsPerFile": "0",
}


@functools.lru_cache(maxsize=4)
def _worker_encoder(content: str) -> ColumnEncoder:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = {token.content.encode(): number for number, token in tokenizer.get_added_tokens_decoder().items()}
    return ColumnEncoder(special, lambda pieces: [tokenizer.encode(p, add_special_tokens=False).ids for p in pieces])


_SCHEMA = pa.schema([("key", pa.int64()), ("at", pa.int64()), ("n_tokens", pa.int32()), ("tokens", pa.list_(pa.int32()))])


def _encoded(content: str, end: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one file: each text's ids with the end id after them, and how many ids the
    file holds before."""
    encoder, before = _worker_encoder(content), 0
    for batch in batches:
        first = 0
        for e in encoder.batches(batch.column("text")):
            rows = len(e.at) - 1
            at = e.at + np.arange(rows + 1)
            ids = np.insert(e.ids.view(np.int32), e.at[1:], end)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").slice(first, rows), pa.array(before + at[:-1]), pa.array(np.diff(at), pa.int32()),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))], schema=_SCHEMA)
            first, before = first + rows, before + int(at[-1])


def write(docs: DataFrame, path: str, tokenizer: str, end: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Writes the tokens of each text, followed by the id `end`, to new files under `path`.

    `tokenizer` is the content of a tokenizer file in JSON. NULL and empty texts have the end id
    alone. NULL keys come first; rows with equal keys are ordered by a hash of their text.
    Other columns are not written."""
    limit_batches(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    order = [F.col("key"), F.xxhash64("text")]
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    encoded = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        lambda batches: _encoded(content.value, end, batches), "key bigint, at bigint, n_tokens int, tokens array<int>")
    encoded.write.options(**FORMAT).parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The documents under `path` with `start`, the number of ids before each in all files. To find
    it, only the lengths are read, and summed by file."""
    files = spark.read.parquet(path).withColumn("file", F.col("_metadata.file_name"))
    part = F.regexp_extract("file", r"part-(\d+)", 1).cast("int")
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file.
    before = kept(files.groupBy("file").agg(F.sum("n_tokens").alias("total")).select(
        "file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")), "file-starts")
    return files.join(before, "file").select("key", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "tokens")
