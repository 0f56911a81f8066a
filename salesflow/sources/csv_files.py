"""CSV feeds and CSV exports.

Raw feeds are read as text in file order, however large their files; exports of flattened documents are written
and read in the shop's format: UTF-8 byte-order mark, CRLF line ends, every field
quoted, missing values as empty fields.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.functions.numbers import NUMBER_PATTERN
from salesflow.functions.text import MISSING_TOKENS, ustrip

BOM = "\ufeff"


_SCAN = "value string, file string, block bigint, pos bigint, inside boolean, closed bigint, opened bigint"


def _scan_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each line what can be told within its split of a file: `pos`, its number; `inside`,
    whether an odd number of quotes comes before it; and how many lines with text before it have an
    even (`closed`) and an odd number."""
    split, state = None, np.zeros(4, np.int64)  # lines, quotes, and the two counts so far
    for batch in batches:
        quotes = pc.count_substring(batch.column("value"), '"').to_numpy(zero_copy_only=False).astype(np.int64)
        text = pc.not_equal(pc.utf8_rtrim(batch.column("value"), "\r"), "").to_numpy(zero_copy_only=False)
        file, block = batch.column("file"), batch.column("block").to_numpy()
        same = pc.equal(file.slice(1), file.slice(0, max(len(batch) - 1, 0))).to_numpy(zero_copy_only=False)
        ends = [*(np.flatnonzero(~same | (block[1:] != block[:-1])) + 1).tolist(), len(batch)] if len(batch) else []
        out, first = [], 0
        for end in ends:
            if (file[first].as_py(), int(block[first])) != split:
                split, state = (file[first].as_py(), int(block[first])), np.zeros(4, np.int64)
            n = end - first
            before = state[1] + np.cumsum(quotes[first:end]) - quotes[first:end]
            odd = before % 2 == 1
            counts = [(text[first:end] & odd_or_even).astype(np.int64) for odd_or_even in (~odd, odd)]
            closed, opened = (total + np.cumsum(c) - c for total, c in zip(state[2:], counts))
            out.append((state[0] + np.arange(n), odd, closed, opened))
            state = state + [n, quotes[first:end].sum(), *(c.sum() for c in counts)]
            first = end
        if out:
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(np.concatenate(c)) for c in zip(*out))],
                                             ["value", "file", "block", "pos", "inside", "closed", "opened"])


def text_records(spark: SparkSession, path: str) -> DataFrame:
    """The CSV records under ``path`` as ``file``, ``block``, ``record_no`` (from 1 in each file, the header) and ``record``.

    Files are read in splits, at whose begin a quoted field may be open. Each split reports
    its quotes, and how many records it begins if a field is open or not; sums over the splits
    before it then tell where its records begin. Records of one line stay where they are read,
    and only the lines of others are put together. So records do not depend on how files are
    split. A quote that is never closed makes one record of the rest of its file.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
             .mapInArrow(_scan_lines, _SCAN))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    filled = F.rtrim(F.col("value"), F.lit("\r")) != ""
    splits = lines.groupBy("file", "block").agg(
        F.sum(quotes).alias("quotes"), F.count_if(filled & ~F.col("inside")).alias("n0"), F.count_if(filled & F.col("inside")).alias("n1"))
    # One row for each split of a file.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("open", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
    splits = splits.withColumn("earlier", F.coalesce(F.sum(F.when(F.col("open"), F.col("n1")).otherwise(F.col("n0"))).over(before), F.lit(0)))
    lines = lines.join(splits.select("file", "block", "open", "earlier"), ["file", "block"])
    within = F.col("inside") != F.col("open")
    begun = F.col("earlier") + F.when(F.col("open"), F.col("opened")).otherwise(F.col("closed"))
    lines = lines.select("file", "block", "pos", "value", within.alias("within"), filled.alias("filled"), (quotes % 2 == 1).alias("turns"),
                         (begun + F.when(within, 0).otherwise(1)).alias("record_no"))
    single = lines.where("not within and not turns and filled").select("file", "block", "record_no", F.col("value").alias("record"))
    several = lines.where("within or turns").groupBy("file", "record_no").agg(
        F.min("block").alias("block"), F.sort_array(F.collect_list(F.struct("block", "pos", "value"))).alias("lines"))
    several = several.select("file", "block", "record_no", F.array_join("lines.value", "\n").alias("record"))
    return single.unionByName(several).withColumn("record", F.regexp_replace("record", "\r$", ""))


def _fields(record: str, columns: Sequence[str]) -> Column:
    """The fields of a record as text, exactly as written."""
    return F.from_csv(record, ", ".join(f"`{c}` string" for c in columns), {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"})


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """The records of headed CSV files with every column as text, empty fields as NULL, and ``_row``,
    the position struct (file, block, pos); ``pos`` counts the records of a file."""
    records = text_records(spark, path).where("record_no > 1").withColumn("_fields", _fields("record", columns))
    row = F.struct("file", "block", F.col("record_no").alias("pos")).alias("_row")
    return records.select(row, *[F.nullif(F.col("_fields")[c], F.lit("")).alias(c) for c in columns])


def _quoted(c: Column) -> Column:
    """Every field quoted, inner quotes doubled; NULL is an empty quoted field."""
    text = F.coalesce(c.cast("string"), F.lit(""))
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def write_export(df: DataFrame, path: str, sort_by: Sequence[str], columns: Sequence[str] | None = None,
                 chunk_col: str | None = None) -> None:
    """Write ``df`` as a CSV export under ``path`` (a folder), rows in ``sort_by`` order.

    ``columns`` are the exported columns (default: all but the sort keys). Without
    ``chunk_col`` the export is one file. With it, each chunk value becomes its own
    file (in a ``chunk_col=<n>`` folder) that starts with the header, so large
    exports are written in parallel.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in sort_by]
    header = BOM + ",".join('"' + c.replace('"', '""') + '"' for c in columns)
    line = F.concat_ws(",", *[_quoted(F.col(c)) for c in columns]).alias("line")
    keys = list(sort_by)
    body = df.select(*([chunk_col] if chunk_col else []), F.lit(1).alias("_h"), *keys, line)
    if chunk_col:
        heads = df.select(chunk_col).distinct()
    else:
        heads = df.sparkSession.range(1).select()
    heads = heads.select("*", F.lit(0).alias("_h"),
                         *[F.lit(None).cast(df.schema[k].dataType).alias(k) for k in keys],
                         F.lit(header).alias("line"))
    lines = heads.unionByName(body)
    writer_opts = {"lineSep": "\r\n"}
    if chunk_col:
        out = lines.repartition(chunk_col).sortWithinPartitions(chunk_col, "_h", *keys).select(chunk_col, "line")
        out.write.mode("overwrite").options(**writer_opts).partitionBy(chunk_col).text(path)
    else:
        out = lines.repartition(1).sortWithinPartitions("_h", *keys).select("line")
        out.write.mode("overwrite").options(**writer_opts).text(path)


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export back with a typed schema; empty fields become NULL.

    The header's byte-order mark and CRLF line ends are handled by the reader.
    """
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("enforceSchema", False).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV dataset, replacing what was there; NULL as an empty field."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').csv(path))


# Columns of the raw CSV feeds, in file order, and which of them are keys.
FEED_COLUMNS = {
    "customer_feed": ["customer_id", "name", "email", "address"],
    "product_feed": ["product_id", "name", "category", "price"],
    "order_feed": ["order_id", "customer_id", "product_id", "quantity", "order_date", "status", "total_amount"],
}
FEED_KEYS = {
    "customer_feed": ["customer_id"],
    "product_feed": ["product_id"],
    "order_feed": ["order_id", "customer_id", "product_id"],
}


def read_feed_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A raw feed from headed CSV files, shaped for the validators.

    ``line_no`` is the position (file, record), which orders rows as received. Missing-value
    tokens become NULL, as the feed loader reads them. Keys written as numbers ('206' or
    '206.0') become BIGINT, truncated toward zero; keys that are no number are NULL.
    """
    raw = read_text_csv(spark, path, FEED_COLUMNS[feed])
    return raw.select(F.struct("_row.file", "_row.pos").alias("line_no"), *feed_columns(feed))


def feed_columns(feed: str) -> list[Column]:
    """The columns of a raw feed from their text: missing-value tokens are NULL, keys BIGINT."""
    cols = []
    for c in FEED_COLUMNS[feed]:
        text = F.when(~F.col(c).isin(MISSING_TOKENS), F.col(c))
        if c in FEED_KEYS[feed]:
            s = ustrip(text)
            text = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("decimal(38,6)")).try_cast("bigint")
        cols.append(text.alias(c))
    return cols


# One CSV record: quoted fields, which may hold line breaks and doubled quotes, and other text.
CSV_RECORD = r'(?:"[^"]*+"|[^"\r\n]++)++'


def csv_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The records of headed CSV files whose text is the column ``content``, one file a row.

    Returns the other columns of ``files``, ``record_no`` (from 1 in each file) and
    ``columns`` as text, exactly as written; an empty field is NULL.
    """
    others = [c for c in files.columns if c != "content"]
    records = files.select(*others, F.posexplode(F.regexp_extract_all("content", F.lit(CSV_RECORD), F.lit(0)))
                           .alias("record_no", "_record")).where(F.col("record_no") > 0)
    return (records.withColumn("_fields", _fields("_record", columns))
            .select(*others, "record_no", *[F.nullif(F.col(f"_fields.{c}"), F.lit("")).alias(c) for c in columns]))
