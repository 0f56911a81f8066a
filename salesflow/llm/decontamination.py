"""Finds passages of benchmark items in documents.

Of each stretch of `span` words, the least hash of a shorter run within it is a fingerprint.
Equal stretches have equal fingerprints, so a document that shares `span` words with an item
anywhere shares a fingerprint too, and only about two in seven positions are kept. Documents
with a shared fingerprint are read again, and each hit is extended to the whole stretches
around it, which are compared with those of the items.

Words are ASCII letters and digits and all characters outside ASCII; A-Z count as a-z. An
item of fewer than `span` words is one stretch by itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm import textscan
from salesflow.llm.tables import kept, limit_batches


def _words(piece: textscan.Piece) -> tuple[textscan.Words, np.ndarray]:
    data = textscan.lower_ascii(piece.data)
    words = textscan.words(piece, textscan.WORD)
    return words, textscan.range_hashes(data, words.start, words.end)


def _stretches(words: textscan.Words, hashes: np.ndarray, span: int) -> tuple[np.ndarray, ...]:
    """The first word and the fingerprint of each stretch of `span` words."""
    starts = textscan.run_starts(words.at, span)
    salt = np.uint64(span)
    short = (span + 1) // 2
    runs = textscan.mixed(textscan.run_hashes(hashes, short) + salt)
    least = runs[starts]
    for k in range(1, span - short + 1):
        np.minimum(least, runs[starts + k], out=least)
    return starts, least


def _by_text(values: pa.Array, owner: np.ndarray, texts: int) -> pa.Array:
    """Lists of values, one for each text, given the text that owns each value."""
    order = np.argsort(owner, kind="stable")
    at = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=texts))))
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), values.take(pa.array(order)))


def _joined(parts: list[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.chunked_array(parts, pa.list_(kind)).combine_chunks()


def _fingerprints(column: pa.Array, spans: list[int]) -> pa.Array:
    """Fingerprints of each text for stretches of each length, without most repeats."""
    parts = []
    for piece in textscan.pieces(column):
        words, hashes = _words(piece)
        text = words.text()
        values, owner = [], []
        for span in spans:
            starts, least = _stretches(words, hashes, span)
            new = np.ones(len(starts), bool)
            new[1:] = (least[1:] != least[:-1]) | (text[starts[1:]] != text[starts[:-1]])
            values.append(least[new].view(np.int64))
            owner.append(text[starts[new]])
        parts.append(_by_text(pa.array(np.concatenate(values)), np.concatenate(owner), len(piece)))
    return _joined(parts, pa.int64())


_STRETCH = pa.struct([("first", pa.int32()), ("length", pa.int32()), ("hash", pa.int64()), ("fingerprint", pa.int64())])
_STRETCHES = "array<struct<first: int, length: int, hash: bigint, fingerprint: bigint>>"


def _all_stretches(column: pa.Array, spans: list[int], wanted: pa.Array | None = None) -> pa.Array:
    """The stretches of each text that have a wanted fingerprint, given lists of these for each
    text; a few more come along. Without such lists, a text shorter than the longest span has
    one stretch, itself, and other texts have those of the longest span."""
    parts = []
    for piece in textscan.pieces(column):
        words, hashes = _words(piece)
        counts, text = words.counts(), words.text()
        values, owner = [], []
        marks = None if wanted is None else wanted.slice(piece.first, len(piece)).flatten().to_numpy()
        for span in spans:
            starts, least = _stretches(words, hashes, span)
            keys = textscan.mixed(textscan.run_hashes(hashes, span)[starts] + np.uint64(span))
            own = text[starts]
            some = np.minimum(counts[own], spans[-1]) == span if marks is None else np.isin(least.view(np.int64), marks)
            fields = [(starts - words.at[own])[some], np.full(some.sum(), span), keys[some].view(np.int64),
                      least[some].view(np.int64)]
            values.append(pa.StructArray.from_arrays(
                [pa.array(v, f.type) for v, f in zip(fields, _STRETCH)], fields=list(_STRETCH)))
            owner.append(own[some])
        parts.append(_by_text(pa.chunked_array(values, _STRETCH).combine_chunks(), np.concatenate(owner), len(piece)))
    return _joined(parts, _STRETCH)


def _word_counts(column: pa.Array) -> pa.Array:
    parts = [textscan.words(piece, textscan.WORD).counts() for piece in textscan.pieces(column)]
    return pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int64), pa.int64())


def find_passages(docs: DataFrame, items: DataFrame, span: int = 10, key: str = "doc_id", text: str = "text",
                  item: str = "item_id") -> DataFrame:
    """For each document `key`, `n_words`, `n_hit` (words inside a passage of an item) and `items`,
    the sorted ids, as strings, of the items whose passages occur.

    NULL and empty texts have no words and no hits, and items without words occur nowhere.
    Repeated documents each get their row; those that repeat only the key are told apart by
    their text. Passages of items without an id count as hits, but give no id. Other columns
    are not returned."""
    limit_batches(docs.sparkSession)

    @F.arrow_udf(_STRETCHES)
    def of_item(column: pa.Array) -> pa.Array:
        return _all_stretches(column, list(range(1, span + 1)))

    sought = kept(items.select(F.col(item).cast("string").alias("item"), F.explode(of_item(F.col(text))).alias("s"))
                  .select("item", "s.length", "s.hash", "s.fingerprint").distinct(), "passages")
    # At most `span` numbers: the lengths of stretches that items have.
    spans = sorted(r["length"] for r in sought.select("length").distinct().collect()) or [span]

    @F.arrow_udf("array<bigint>")
    def fingerprints(column: pa.Array) -> pa.Array:
        return _fingerprints(column, spans)

    @F.arrow_udf(_STRETCHES)
    def stretches(column: pa.Array, hits: pa.Array) -> pa.Array:
        return _all_stretches(column, spans, hits)

    docs = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_version"), F.col(text).alias("_text"))
    marks = kept(sought.select("fingerprint").distinct(), "fingerprints")
    hit = (docs.select("_key", "_version", F.explode(fingerprints("_text")).alias("fingerprint"))
           .join(marks, "fingerprint", "left_semi").groupBy("_key", "_version")
           .agg(F.collect_set("fingerprint").alias("_hits")))
    hit = kept(hit, "hits")
    same = [F.col("d._key").eqNullSafe(F.col("h._key")), F.col("d._version") == F.col("h._version")]
    again = docs.alias("d").join(hit.alias("h"), same)
    around = (again.select("d._key", "d._version", F.explode(stretches("_text", "_hits")).alias("s"))
              .select("_key", "_version", "s.first", "s.length", "s.hash").distinct())
    found = around.join(sought.select("item", "length", "hash").distinct(), ["length", "hash"])
    passages = found.groupBy("_key", "_version").agg(
        F.sort_array(F.collect_set("item")).alias("items"),
        F.sort_array(F.collect_set(F.struct("first", "length"))).alias("spots"))
    covered = F.aggregate(
        "spots", F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda a, s: F.struct(F.greatest(a["end"], s["first"] + s["length"]).alias("end"),
                              (a["n"] + F.greatest(F.lit(0), s["first"] + s["length"] - F.greatest(a["end"], s["first"])))
                              .alias("n")), lambda a: a["n"])
    passages = kept(passages.select("_key", "_version", "items", covered.alias("n_hit")), "contaminated")
    counted = docs.select("_key", "_version", F.arrow_udf(_word_counts, "bigint")("_text").alias("n_words"))
    same = [F.col("d._key").eqNullSafe(F.col("p._key")), F.col("d._version") == F.col("p._version")]
    return counted.alias("d").join(passages.alias("p"), same, "left").select(
        F.col("d._key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
