"""Rules on the repetition and form of documents.

A text's words are what stands between ASCII white space. Rolling hashes find the runs of
5 to 10 words that occur again within the text, and its repeated lines; the measure is the
share of the text's characters that lie in such repeats. First occurrences do not count
towards a share, as removing the repeats would leave them."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm import textscan
from salesflow.llm.tables import limit_batches

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Limits:
    """What a document may have at most (at least, for min_words)."""

    min_words: int = 10
    repeated_words: int = 20
    """Per cent of words inside runs of five words that occur twice or more."""
    run_chars: dict[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})
    """Share of characters in later occurrences of runs, by the run's number of words."""
    line_chars: float = 0.20
    """Share of characters in later occurrences of lines."""


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of keys that occur twice or more, and of those the ones after the first."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    maybe = np.zeros(1 << 16, bool)
    maybe[twice & np.uint64(0xFFFF)] = True
    some = np.flatnonzero(maybe[keys & np.uint64(0xFFFF)])
    order = some[np.argsort(keys[some], kind="stable")]
    same = keys[order[1:]] == keys[order[:-1]]
    later = np.concatenate(([False], same))
    return np.sort(order[later | np.concatenate((same, [False]))]), np.sort(order[later])


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of the values from each bound in `at` to the next."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[at[1:]] - total[at[:-1]]


def _in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that are equal only within one text."""
    return textscan.mixed(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _lines(piece: textscan.Piece, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text, its lines that hold a word and equal an earlier one: their number and
    their characters other than white space."""
    bounds = np.flatnonzero(piece.data == 10)
    start = np.sort(np.concatenate((piece.at[:-1], bounds + 1)), kind="stable")
    end = np.sort(np.concatenate((bounds, piece.at[1:])), kind="stable")
    filled = chars[end] > chars[start]
    start, end = start[filled], end[filled]
    text = np.searchsorted(piece.at, start, "right") - 1
    _, later = _repeats(_in_text(textscan.range_hashes(piece.data, start, end), text))
    n = len(piece)
    return (np.bincount(text[later], minlength=n),
            np.bincount(text[later], (chars[end] - chars[start])[later], minlength=n).astype(np.int64))


def _measure_piece(piece: textscan.Piece, lengths: list[int]) -> dict[str, np.ndarray]:
    words = textscan.words(piece, textscan.NOT_SPACE)
    text, n = words.text(), len(piece)
    # Characters up to each byte: those that are no white space, counted at their first byte.
    inside = textscan.NOT_SPACE[piece.data] & ((piece.data & 0xC0) != 0x80)
    chars = np.concatenate(([0], np.cumsum(inside, dtype=np.int64)))
    of_word = chars[words.end] - chars[words.start]
    dup_lines, line_chars = _lines(piece, chars)
    symbols = np.searchsorted(np.flatnonzero(_SYMBOLS[piece.data]), piece.at)
    out = {"n_words": words.counts(), "word_chars": _sums(of_word, words.at), "n_symbols": np.diff(symbols),
           "n_dup_lines": dup_lines, "dup_line_chars": line_chars}
    hashes = textscan.range_hashes(piece.data, words.start, words.end)
    length = lengths[0]
    runs = textscan.run_hashes(hashes, length)
    # Only runs that repeat can begin longer runs that repeat.
    starts = textscan.run_starts(words.at, length)
    raw = runs[starts]
    while True:
        twice, later = _repeats(_in_text(raw, text[starts]))
        if length == lengths[0]:
            out["n_repeat_words"] = _sums(textscan.covered(starts[twice], length, len(text)), words.at)
        if length in lengths:
            again = textscan.covered(starts[later], length, len(text))
            out[f"run_chars_{length}"] = _sums(np.where(again, of_word, 0), words.at)
        if length == lengths[-1]:
            return out
        starts, raw = starts[twice], raw[twice]
        fits = starts + length < words.at[text[starts] + 1] if len(starts) else np.zeros(0, bool)
        starts, raw = starts[fits], raw[fits]
        raw = textscan.longer_at(raw, hashes, starts + length)
        length += 1


def measure(texts: pa.Array, lengths: list[int]) -> dict[str, np.ndarray]:
    """Counts for each text, as whole columns; NULL counts as empty."""
    parts = [_measure_piece(piece, lengths) for piece in textscan.pieces(texts)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words",
             *(f"run_chars_{k}" for k in lengths)]
    return {name: np.concatenate([p[name] for p in parts] or [np.zeros(0, np.int64)]) for name in names}


def assess(docs: DataFrame, limits: Limits = Limits(), text: str = "text", into: str = "quality") -> DataFrame:
    """Adds a struct column named `into` with the counts, `base_failed` (too few words, or too
    many in repeated runs of five) and `kept` (passes every limit). A column of that name is
    replaced; all others pass through. NULL and empty texts have no words and are not kept.
    Every row is judged on its own, so repeated rows get equal results."""
    limit_batches(docs.sparkSession)
    lengths = sorted(limits.run_chars)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words",
              *(f"run_chars_{k}" for k in lengths)]

    @F.arrow_udf(", ".join(f"{name} bigint" for name in counts))
    def counted(column: pa.Array) -> pa.Array:
        found = measure(column, lengths)
        return pa.StructArray.from_arrays([pa.array(found[name], pa.int64()) for name in counts], counts)

    c = F.col("_counts")
    base_failed = ((c["n_words"] < limits.min_words)
                   | (100 * c["n_repeat_words"] > limits.repeated_words * c["n_words"]))
    kept = ~base_failed & (c["dup_line_chars"] <= limits.line_chars * c["word_chars"])
    for length, share in limits.run_chars.items():
        kept &= c[f"run_chars_{length}"] <= share * c["word_chars"]
    fields = [c[name].alias(name) for name in counts]
    return (docs.withColumn("_counts", counted(F.col(text)))
            .withColumn(into, F.struct(*fields, base_failed.alias("base_failed"), kept.alias("kept")))
            .drop("_counts"))
