"""Byte-pair encoding of whole text columns, and decoding.

The encoder gives exactly what merging by rank gives, in linear time: it takes the longest
token at each position and goes back to a shorter one where two neighbours could not have
come out of the merges side by side. A row of tokens is the result of merging if and only
if each pair of neighbours is.

A column is split into its pieces (see pretokens) at once. Pieces repeat, so each worker
keeps the tokens of those it has met in a table of fixed size."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm import textscan
from salesflow.llm.pretokens import Splitter
from salesflow.llm.tables import limit_batches

#: Characters of text encoded at once; a longer text is encoded by itself.
_PIECE_CHARS = 1 << 17
_BASE = 6364136223846793005
#: Pieces that a worker remembers. With their tokens and the pairs of tokens met, some 60 MB.
REMEMBERED = 1 << 20


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in vocabulary files: the byte's own
    Latin-1 character, or for those without a visible one the next from code point 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """The tokens and merges of a byte-level tokenizer file in JSON."""

    def __init__(self, content: str, remembered: int = REMEMBERED) -> None:
        self._most_pairs = remembered // 4
        parsed = json.loads(content)
        model, signs = parsed["model"], _byte_signs()
        split = parsed["pre_tokenizer"]
        if (model["type"], split["type"], split.get("use_regex", True)) != ("BPE", "ByteLevel", True) or (
                parsed["normalizer"] or split["add_prefix_space"] or model.get("ignore_merges")):
            raise ValueError("only byte-level BPE without normalisation or prefix space is supported")
        spelled = model["vocab"]
        added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special = {text.encode(): token for text, token in added.items()}
        size = max([*spelled.values(), *added.values()]) + 1
        self.spelling = [b""] * size
        for text, token in spelled.items():
            if text not in added:
                self.spelling[token] = bytes(signs[c] for c in text)
        for text, token in self.special.items():
            self.spelling[token] = text
        self.rank = [-1] * size
        self.halves: list[tuple[int, int]] = [(0, 0)] * size
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, made = (spelled[left], spelled[right]), spelled[left + right]
            if self.rank[made] >= 0:
                raise ValueError(f"two merges make token {made}")
            self.rank[made], self.halves[made], self.merges[pair] = rank, pair, rank
        ordinary = [t for t in spelled.values() if t not in added.values()]
        self._tokens = {self.spelling[t]: t for t in ordinary if self._whole(t)}
        self._longest = ahocorasick.Automaton()
        for spelling, token in self._tokens.items():
            self._longest.add_word(spelling.decode("latin-1"), token)
        self._longest.make_automaton()
        #: For each token, the longest shorter token that begins like it; -1: none.
        self._shorter = [-1] * size
        for spelling, token in self._tokens.items():
            self._shorter[token] = next((self._tokens[spelling[:k]] for k in range(len(spelling) - 1, 0, -1)
                                         if spelling[:k] in self._tokens), -1)
        self._fits: dict[int, bool] = {}
        lengths = np.array([len(s) for s in self.spelling], np.int64)
        self._length, self._offset = lengths, np.cumsum(lengths) - lengths
        self._bytes = np.frombuffer(b"".join(self.spelling), np.uint8)

    def _apart(self, left: int, right: int, limit: float) -> bool:
        """Whether merges of a lower rank than `limit` leave the two tokens side by side. Undoes
        their merges from the last to the first, and looks for one across the border that
        would have come earlier than the merge just undone."""
        while True:
            if self.merges.get((left, right), limit) < limit:
                return False
            of_left, of_right = self.rank[left], self.rank[right]
            if of_left < 0 and of_right < 0:
                return True
            if of_left > of_right:
                limit, left = of_left, self.halves[left][1]
            else:  # of two equal merges the left one comes first
                limit, right = of_right + 1, self.halves[right][0]

    def _whole(self, token: int) -> bool:
        """Whether the merges turn the token's own bytes into it."""
        rank = self.rank[token]
        return rank < 0 or self._apart(*self.halves[token], rank) and all(map(self._whole, self.halves[token]))

    def fits(self, left: int, right: int) -> bool:
        """The table of pairs that may stand side by side, filled as pairs occur."""
        pair = left << 32 | right
        known = self._fits.get(pair)
        if known is None:
            if len(self._fits) >= self._most_pairs:
                self._fits.clear()
            known = self._fits[pair] = self._apart(left, right, float("inf"))
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of one piece, within which every merge is allowed."""
        if piece in self._tokens:
            return [self._tokens[piece]]
        text = piece.decode("latin-1")
        tokens = [token for _, token in self._longest.iter_long(text)]
        if all(map(self.fits, tokens, tokens[1:])):
            return tokens
        return self._step_back(text)

    def _step_back(self, text: str) -> list[int]:
        tokens: list[int] = []
        at, ruled_out, token = 0, set(), self._at(text, 0)
        while at < len(text):
            while token >= 0 and (at + len(self.spelling[token]) in ruled_out
                                  or tokens and not self.fits(tokens[-1], token)):
                token = self._shorter[token]
            if token >= 0:
                tokens.append(token)
                at += len(self.spelling[token])
                token = self._at(text, at)
            else:  # nothing fits here, so no row of tokens ends here
                ruled_out.add(at)
                token = tokens.pop()
                at -= len(self.spelling[token])
        return tokens

    def _at(self, text: str, at: int) -> int:
        return next(self._longest.iter_long(text, at))[1] if at < len(text) else -1

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a row of tokens, through the table of offsets."""
        return textscan.gather(self._bytes, self._offset[ids], self._length[ids])


@dataclass
class Encoded:
    """Tokens of consecutive texts: text i has ids[at[i]:at[i + 1]]."""

    ids: np.ndarray
    at: np.ndarray


class ColumnEncoder:
    """Encodes columns of text; `encode_pieces` turns a list of pieces into their tokens, of which
    those of `remembered` pieces are kept, a power of two."""

    def __init__(self, special: dict[bytes, int], encode_pieces, remembered: int = REMEMBERED) -> None:
        self._slots, self._most_ids = remembered, 6 * remembered
        self._special = {text.decode(): token for text, token in special.items()}
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._any_special = re.compile(f"({'|'.join(longest_first)})") if self._special else None
        self._encode_pieces = encode_pieces
        self._splitter = Splitter()
        self._up = self._down = np.zeros(0, np.uint64)
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(self._slots, np.uint64)
        self._first = np.zeros(self._slots, np.int32)
        self._count = np.zeros(self._slots, np.int32)
        self._ids, self._used = np.zeros(1 << 16, np.uint32), 0

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            self._up, self._down = textscan.powers(_BASE, n), textscan.powers(pow(_BASE, -1, 2**64), n)
        return self._up[:n], self._down

    def _keep(self, ids: list[int]) -> None:
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate((self._ids, np.zeros_like(self._ids)))
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)

    def encode(self, texts: list[str]) -> Encoded:
        """Tokens of some texts. Special tokens in a text are recognised."""
        parts, specials = [], []
        bounds = np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            for part, token in self._at_specials(text):
                parts.append(part)
                specials.append(token)
            bounds[i + 1] = len(parts)
        joined = "".join(parts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        at = np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))
        flags = self._splitter.starts(points, at)
        for k in (k for k, token in enumerate(specials) if token >= 0):
            flags[at[k] + 1 : at[k + 1]] = False
        start = np.flatnonzero(flags)
        end = np.append(start[1:], len(points))
        first, count = self._look_up(joined, points, start, end)
        piece_at = np.searchsorted(start, at[bounds])
        total = np.concatenate(([0], np.cumsum(count, dtype=np.int64)))
        return Encoded(textscan.gather(self._ids, first, count), total[piece_at])

    def _at_specials(self, text: str) -> list[tuple[str, int]]:
        """The text cut at special tokens, each part with its token or -1."""
        if self._any_special is None:
            return [(text, -1)]
        return [(part, self._special[part] if k % 2 else -1) for k, part in enumerate(self._any_special.split(text))]

    def _look_up(self, joined: str, points: np.ndarray, start: np.ndarray, end: np.ndarray):
        """Where the kept ids of each piece begin, and how many they are."""
        if self._used > self._most_ids:
            self._forget()
        up, down = self._powers(len(points))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((points + np.uint64(1)) * up, dtype=np.uint64)))
        keys = textscan.mixed((sums[end] - sums[start]) * down[start]) | np.uint64(1)
        slots = (keys >> np.uint64(8)).astype(np.int64) & (self._slots - 1)
        first, count = self._first[slots], self._count[slots]
        missing = np.flatnonzero(self._keys[slots] != keys)
        if len(missing):
            new, where, which = np.unique(keys[missing], return_index=True, return_inverse=True)
            where = missing[where]
            counts, begun = np.zeros(len(new), np.int32), self._used
            spans = zip(start[where].tolist(), end[where].tolist())
            for i, ids in enumerate(self._encode_pieces([joined[a:b] for a, b in spans])):
                self._keep(ids)
                counts[i] = len(ids)
            firsts = (begun + np.cumsum(counts) - counts).astype(np.int32)
            first[missing], count[missing] = firsts[which], counts[which]
            slot, one = np.unique(slots[where], return_index=True)
            self._keys[slot], self._first[slot], self._count[slot] = new[one], firsts[one], counts[one]
        return first, count

    def batches(self, column: pa.Array) -> Iterator[Encoded]:
        """Encodes a column in parts of bounded size, whole texts each; NULL is empty."""
        texts = []
        size = 0
        for value in column:
            text = value.as_py() or ""
            texts.append(text)
            size += len(text)
            if size >= _PIECE_CHARS:
                yield self.encode(texts)
                texts, size = [], 0
        if texts:
            yield self.encode(texts)
        textscan.release()


def exact_encoder(vocabulary: Vocabulary, remembered: int = REMEMBERED) -> ColumnEncoder:
    special = vocabulary.special

    def encode(pieces: list[str]) -> list[list[int]]:
        spelled = [piece.encode() for piece in pieces]
        return [[special[s]] if s in special else vocabulary.encode_piece(s) for s in spelled]

    return ColumnEncoder(special, encode, remembered)


@functools.lru_cache(maxsize=4)
def _worker_tools(content: str, remembered: int) -> tuple[Vocabulary, ColumnEncoder]:
    """Built once in each worker and used by all its tasks."""
    vocabulary = Vocabulary(content, remembered)
    return vocabulary, exact_encoder(vocabulary, remembered)


def packed(encoded: Iterator[Encoded]) -> pa.Array:
    """Each text's ids as little-endian unsigned 32-bit integers."""
    parts = [pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(e.at) - 1, [None, pa.py_buffer(e.at * 4), pa.py_buffer(e.ids.astype("<u4"))])
        for e in encoded]
    return pa.chunked_array(parts, pa.large_binary()).combine_chunks().cast(pa.binary())


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "tokens",
           remembered: int = REMEMBERED) -> DataFrame:
    """Adds the tokens of each text as a binary column of little-endian unsigned 32-bit ids.

    `tokenizer` is the content of a tokenizer file in JSON. Special tokens in a text are
    recognised, none are added. A NULL or empty text has no tokens. A column named `into` is
    replaced, all others pass through; each row is encoded by itself. Workers that remember fewer
    pieces, given as a power of two, take less memory and more time."""
    limit_batches(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("binary")
    def tokens(column: pa.Array) -> pa.Array:
        _, encoder = _worker_tools(content.value, remembered)
        return packed(encoder.batches(column))

    return docs.withColumn(into, tokens(F.col(text)))


def decode(frame: DataFrame, tokenizer: str, tokens: str = "tokens", into: str = "text") -> DataFrame:
    """Adds the text of packed tokens, special tokens included; the reverse of `encode`. NULL
    gives an empty text. Bytes that are no UTF-8, as after a cut within a character, become
    replacement characters."""
    content = frame.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        vocabulary, _ = _worker_tools(content.value, REMEMBERED)
        return pa.array([vocabulary.decode(np.frombuffer(row.as_py() or b"", "<u4")).tobytes().decode(errors="replace")
                         for row in column], pa.string())

    return frame.withColumn(into, text(F.col(tokens)))
