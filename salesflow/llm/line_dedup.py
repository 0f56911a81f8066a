"""Removes passages that occurred before, in any document.

A passage is `length` lines in a row, or `span` words in a row wherever they begin and end; a
text of fewer lines is one passage as a whole. Passages overlap, so a longer repeated stretch is
a row of repeated passages; what any later occurrence covers is removed. All that is removed
still stands where its passage occurred first. An occurrence that overlaps the first one, as in a
text that repeats a few words over and over, is removed from where the first one ends.

Most runs of `span` words occur once. Of each, the least hash of a run half as long within it is
a fingerprint. Equal runs have equal fingerprints, so only the surroundings of fingerprints that
occur again are compared."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm import textscan
from salesflow.llm.tables import broadcast_if_small, kept, limit_batches


def _lines(text: Column) -> Column:
    """Lines as struct<i, a, b>, with 128 bits of hash. Lines are compared without the white space
    around them; lines without text are passed over."""
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(
        i.alias("i"), F.btrim(line, F.lit(" \t\r\f\v")).alias("line")))
    return F.transform(F.filter(lines, lambda x: x["line"] != ""), lambda x: F.struct(
        x["i"].alias("i"), F.xxhash64(x["line"]).alias("a"), F.xxhash64(F.lit(1), x["line"]).alias("b")))


def _windows(lines: Column, length: int) -> Column:
    """Windows of consecutive lines as struct<first, last, a, b>; fewer lines make one window."""
    windows = F.transform(lines, lambda x: F.struct(
        x["i"].alias("first"), x["i"].alias("last"), x["a"].alias("a"), x["b"].alias("b")))
    for k in range(1, length):
        following = F.slice(lines, k + 1, F.greatest(F.size(lines), F.lit(1)))
        longer = F.filter(F.zip_with(windows, following, lambda w, x: F.when(w.isNotNull() & x.isNotNull(), F.struct(
            w["first"].alias("first"), x["i"].alias("last"), F.xxhash64(w["a"], x["a"]).alias("a"),
            F.xxhash64(w["b"], x["b"]).alias("b")))), lambda w: w.isNotNull())
        windows = F.when(F.size(lines) > k, longer).otherwise(windows)
    return windows


def _sliding(best: Callable, values: np.ndarray, n: int) -> np.ndarray:
    """The best of each `n` consecutive values."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = best(values[:-step], values[step:])
        width += step
    return values


_WINDOW = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("a", pa.int64()), ("b", pa.int64())])
_WINDOWS = "array<struct<first: int, last: int, a: bigint, b: bigint>>"


def _halves(piece: textscan.Piece, half: int) -> tuple[textscan.Words, np.ndarray]:
    """The words, and the hashes of all runs of `half` words."""
    words = textscan.words(piece, textscan.NOT_SPACE)
    hashes = textscan.range_hashes(piece.data, words.start, words.end)
    return words, textscan.mixed(textscan.run_hashes(hashes, half))


def _lists(words: textscan.Words, first: np.ndarray, last: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Array:
    """For each text, its windows from word `first` to `last` of the piece, which are in order."""
    owner = np.searchsorted(words.at, first, "right") - 1
    fields = [first - words.at[owner], last - words.at[owner], a.view(np.int64), b.view(np.int64)]
    values = pa.StructArray.from_arrays([pa.array(v, f.type) for v, f in zip(fields, _WINDOW)], fields=list(_WINDOW))
    at = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(words.at) - 1))))
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), values)


def _surroundings(span: int):
    half = (span + 1) // 2
    room = span - half

    @F.arrow_udf(_WINDOWS)
    def surroundings(column: pa.Array) -> pa.Array:
        """All places of fingerprints in each text, as the words of all runs of `span` around them;
        `a` is the fingerprint, `b` a hash of these words."""
        parts = []
        for piece in textscan.pieces(column):
            words, halves = _halves(piece, half)
            starts = textscan.run_starts(words.at, span)
            around = np.zeros(len(halves) + room, np.uint64)
            if len(starts):
                around[starts + room] = _sliding(np.minimum, halves, room + 1)[starts]
            # A place is chosen if its hash is the least within any run of `span` around it.
            at = np.flatnonzero(_sliding(np.maximum, around, room + 1) == halves) if len(starts) else starts
            owner = np.searchsorted(words.at, at, "right") - 1
            first, end = np.maximum(at - room, words.at[owner]), np.minimum(at + span, words.at[owner + 1])
            b = np.zeros(len(at), np.uint64)
            for part in (first, np.minimum(first + half, end - half), end - half):
                b = textscan.mixed(b + halves[part] + (end - first).astype(np.uint64))
            parts.append(_lists(words, first, end - 1, halves[at], b))
        return pa.chunked_array(parts, pa.list_(_WINDOW)).combine_chunks()
    return surroundings


def _runs(span: int):
    half = (span + 1) // 2

    @F.arrow_udf(_WINDOWS)
    def runs(column: pa.Array, places: pa.Array) -> pa.Array:
        """The runs of `span` words within the given places of each text; `a` and `b` are the hashes
        of their halves."""
        parts = []
        for piece in textscan.pieces(column):
            words, halves = _halves(piece, half)
            here = places.slice(piece.first, len(piece))
            inside = here.flatten()
            first, last = (inside.field(f).to_numpy().astype(np.int64) for f in ("first", "last"))
            first_word = np.repeat(words.at[:-1], here.value_lengths().to_numpy())
            starts = np.flatnonzero(textscan.covered(first + first_word, last - first + 2 - span, int(words.at[-1])))
            parts.append(_lists(words, starts, starts + span - 1, halves[starts], halves[starts + span - half]))
        return pa.chunked_array(parts, pa.list_(_WINDOW)).combine_chunks()
    return runs


def _cut(text: bytes, first: np.ndarray, last: np.ndarray, of_words: np.ndarray) -> tuple[bytes, int]:
    """The text without the lines and words from `first` to `last`, and how many lines lost any. A
    line that loses all its words goes, and so do empty lines between words that go."""
    lines = text.split(b"\n")
    counts = [len(line.split()) for line in lines]
    n = sum(counts)
    length = last + 1 - first
    gone = textscan.covered(first[~of_words], length[~of_words], len(lines)).tolist()
    words = textscan.covered(first[of_words], length[of_words], n).tolist()
    out, at = [], 0
    for line, count, whole in zip(lines, counts, gone):
        lost = words[at : at + count] if count else words[max(at - 1, 0) : at + 1] if 0 < at < n else [False]
        at += count
        if whole or all(lost):
            continue
        if count and any(lost):
            line = b"".join(word for word, x in zip(re.findall(rb"\S+\s*", line), lost) if not x).rstrip()
            out.append((line, 1))
        else:
            out.append((line, 0))
    return b"\n".join(line for line, _ in out), len(lines) - len(out) + sum(x for _, x in out)


def _without(texts: pa.Array, covered: pa.Array) -> pa.Array:
    """Each text without its spans."""
    spans = covered.flatten()
    first, last, of_words = (spans.field(f).to_numpy(zero_copy_only=False) for f in ("first", "last", "of_words"))
    at = np.concatenate(([0], np.cumsum(covered.value_lengths().to_numpy()))).tolist()
    left = [_cut(text.as_py(), first[a:b], last[a:b], of_words[a:b])
            for text, a, b in zip(texts.cast(pa.binary()), at[:-1], at[1:])]
    return pa.StructArray.from_arrays([pa.array([t for t, _ in left], pa.string()), pa.array([n for _, n in left], pa.int32())],
                                      ["text", "n_removed"])


def _split(docs: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that `found` has no row for, and the others with its columns. Only the latter
    are dealt out anew."""
    ids = broadcast_if_small(found.select("_key", "_version"))
    same = docs["_key"].eqNullSafe(ids["_key"]) & (docs["_version"] == ids["_version"])
    found = found.withColumnsRenamed({"_key": "_k", "_version": "_v"}).hint("merge")
    with_row = docs.join(ids, same, "left_semi").join(found, F.expr("_key <=> _k and _version = _v")).drop("_k", "_v")
    return docs.join(ids, same, "left_anti"), with_row


def _word_windows(docs: DataFrame, text: str, span: int) -> DataFrame:
    """Windows of words, of which those that occur again cover all repeated runs of `span` words."""
    places = kept(docs.select("_key", "_version", F.explode(_surroundings(span)(F.col(text))).alias("w"))
                  .select("_key", "_version", "w.*"), "fingerprints")
    again = places.groupBy("a").agg(F.count("*").alias("n"), (F.min("b") != F.max("b")).alias("differs"))
    again = kept(again.where("n > 1").select("a", "differs"), "repeated-fingerprints")
    places = kept(places.join(broadcast_if_small(again), "a"), "shared-places")
    # Where the words around a fingerprint are all the same, they repeat as a whole. Where they
    # differ, the first place of each kind is compared with the others run by run.
    kinds = places.where("differs").groupBy("a", "b").agg(F.min(F.struct("_key", "_version", "first", "last")).alias("spot"))
    kinds = kept(kinds.groupBy("spot._key", "spot._version")
                 .agg(F.collect_set(F.struct("spot.first", "spot.last")).alias("_places")), "places-to-compare")
    _, some = _split(docs, kinds)
    runs = kept(some.select("_key", "_version", F.explode(_runs(span)(F.col(text), F.col("_places"))).alias("w")), "runs")
    return places.select("_key", "_version", F.struct("first", "last", "a", "b").alias("w")).unionByName(runs)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 3,
                             span: int = 50) -> DataFrame:
    """Replaces each text by what is left of it, and adds `n_removed`, the number of lines that were
    removed or lost words.

    Occurrences are ordered by `key` (NULL first), then by place in the text. Rows equal in key
    and text count as one document. Texts without a repeated passage, also NULL and empty ones,
    stay as they are; a text may end up empty. A column named `n_removed` is replaced, all others
    pass through."""
    limit_batches(docs.sparkSession)
    columns = [c for c in docs.columns if c != "n_removed"]
    docs = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_version"), F.col(text).alias("_text"),
                       F.struct(*(F.col(f"`{c}`") for c in columns if c != text)).alias("_row"))
    in_lines = docs.select("_key", "_version", _lines(F.col("_text")).alias("lines")).select(
        "_key", "_version", F.explode(_windows(F.col("lines"), length)).alias("w"), F.lit(False).alias("of_words"))
    spots = in_lines.unionByName(_word_windows(docs, "_text", span).withColumn("of_words", F.lit(True)))
    spots = spots.select("w.a", "w.b", F.struct("_key", "_version", "w.first", "w.last", "of_words").alias("spot"))
    # One row for each repeated window, made from partial results: a passage that very many
    # documents share is one row here, and its occurrences below may be split over tasks.
    repeated = spots.groupBy("a", "b").agg(F.min("spot").alias("earliest"), F.max("spot").alias("latest"))
    repeated = kept(repeated.where("earliest != latest").select("a", "b", "earliest"), "repeated-passages")
    again = spots.join(repeated, ["a", "b"]).where("spot != earliest")
    within = F.expr("spot._key <=> earliest._key and spot._version = earliest._version and spot.of_words = earliest.of_words")
    free = F.when(F.col("spot.of_words"), F.col("earliest.first") + span).otherwise(F.col("earliest.last") + 1)
    first = F.when(within, F.greatest("spot.first", free)).otherwise(F.col("spot.first"))
    covered = (again.select("spot._key", "spot._version", F.struct(first.alias("first"), "spot.last", "spot.of_words").alias("s"))
               .where("s.first <= s.last").groupBy("_key", "_version").agg(F.collect_set("s").alias("_spans")))
    whole, cut = _split(docs, kept(covered, "covered-passages"))
    cut = cut.withColumn("_left", F.arrow_udf(_without, "text string, n_removed int")("_text", "_spans"))
    left = whole.withColumn("n_removed", F.lit(0)).unionByName(
        cut.select("_key", "_version", F.col("_left.text").alias("_text"), "_row", "_left.n_removed"))
    return left.select(*(F.col("_text").alias(c) if c == text else F.col("_row")[c].alias(c) for c in columns), "n_removed")
