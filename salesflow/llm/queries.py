"""Each operator over its whole table, with digests of its results."""

from __future__ import annotations

import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import bpe, decontamination, line_dedup, quality, sentencepieces, sharding, similar, token_files, url_rules
from salesflow.llm.tables import read
from salesflow.session import new_work_dir


def repetition_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of every document; documents with too few or too repetitive words fail."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    q = quality.assess(docs).select("doc_id", "quality.*")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return q.select(*first, *(c for c in q.columns if c not in first))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and benchmark items found in every document, in passages of ten words."""
    found = decontamination.find_passages(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.85 or more between their four-word shingles."""
    return similar.link_similar(read(spark, base_dir, "documents"), Fraction(85, 100), 4)


def even_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.assign(docs, 8, "doc_id", F.col("text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without passages of three lines or of 50 words, or more, that occurred before."""
    out = line_dedup.remove_repeated_passages(read(spark, base_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_removed", "text")


def bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's tokens, and of the text decoded from them."""
    tokenizer = bpe.read_tokenizer()
    encoded = bpe.encode(read(spark, base_dir, "documents").select("doc_id", "text"), tokenizer).drop("text")
    return bpe.decode(encoded, tokenizer).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def sentencepiece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's pieces, and of the text decoded from them."""
    model = sentencepieces.read_model()
    encoded = sentencepieces.encode(read(spark, base_dir, "documents").select("doc_id", "text"), model).drop("text")
    return sentencepieces.decode(encoded, model).select(
        "doc_id", F.size("tokens").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the tokens of all documents to files, and digests what the files hold."""
    path = new_work_dir(spark, "token-files")
    token_files.write(read(spark, base_dir, "documents"), path, bpe.read_tokenizer())

    def checksums(column: pa.Array) -> pa.Array:
        values, at = column.values.to_numpy().astype("<u4", copy=False), column.offsets.to_numpy()
        return pa.array([zlib.crc32(np.ascontiguousarray(values[a:b])) for a, b in zip(at[:-1], at[1:])], pa.int64())

    return token_files.read(spark, path).select(
        F.col("key").alias("doc_id"), "start", F.col("n_tokens").cast("bigint").alias("n_tokens"),
        F.arrow_udf(checksums, "bigint")("tokens").alias("ids_crc32"))


#: Rules on hosts and paths for the crawl.
CRAWL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
               ("allow", "org", "/fr/")]


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address may be crawled, by its own rule or by those of its aliases."""
    pages = read(spark, base_dir, "pages").select("page_id", "url", "html")
    judged = url_rules.judge(pages, url_rules.aliases(pages), CRAWL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "inherited")
