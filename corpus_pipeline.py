"""Prepares the corpus for training: quality rules, removal of repeated passages and of similar
documents, benchmark decontamination, and encoding."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import bpe, decontamination, line_dedup, quality, similar
from salesflow.llm.tables import broadcast_if_small, kept, limit_batches, read


def keep_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the rules on length and repetition."""
    limit_batches(spark, 4 << 20)  # Python workers live on through all stages, and keep what each needed
    return quality.assess(docs).where("quality.kept").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages that occurred before. Of those that lost some, remnants of fewer
    words than the quality rules ask for go."""
    left = line_dedup.remove_repeated_passages(docs)
    words = F.size(F.split(F.btrim("text", F.lit(" \t\r\n\f\v")), "[ \t\r\n\f\\x0B]+"))
    left = left.where((F.col("n_removed") == 0) | (words >= quality.Limits().min_words))
    return left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
                           ).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of each group that is linked by a similarity of 0.8 or more. Of rows equal
    in key and text one stays; rows without a key all stay, as nothing tells them apart."""
    linked = kept(similar.link_similar(docs, Fraction(4, 5), 5), "linked")
    others = kept(linked.where("component_id != doc_id").select("doc_id").distinct(), "similar")
    docs = docs.join(broadcast_if_small(others), "doc_id", "left_anti").select(*docs.columns)
    repeated = kept(linked.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return docs
    repeated = broadcast_if_small(repeated)
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with a benchmark item."""
    # A document is its key and text, so that those without a key are found as well.
    which = F.struct("doc_id", F.xxhash64("text").alias("version"))
    found = decontamination.find_passages(docs.select("text", which.alias("which")), read(spark, base_dir, "benchmark"), key="which")
    hit = kept(found.where("n_hit > 0").select("which.*").distinct(), "contaminated-ids")
    same = docs["doc_id"].eqNullSafe(hit["doc_id"]) & (F.xxhash64(docs["text"]) == hit["version"])
    return docs.join(broadcast_if_small(hit), same, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with their tokens."""
    # Workers of the stages before are still there, next to an executor whose heap has grown.
    return bpe.encode(docs, bpe.read_tokenizer(), remembered=1 << 18)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies the stages to `documents`, each to what the one before wrote."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
