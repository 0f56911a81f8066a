"""Encoding with a SentencePiece model of merges, and decoding.

A batch of texts is one flat array of symbols. It is cut wherever no piece of the model holds
the two characters side by side, since no merge can reach across; equal words are merged once,
and each worker remembers those it has met in a table of fixed size. In each round, every word finds its best pair and merges all places of it from the left at the
same time; then the array closes up. Words without a pair leave, and the rest go on until none
is left.

Merging one pair at a time would give the same. Where a merge can open a better one with a
neighbour, which would come before the word's other places, only the first place is merged."""

from __future__ import annotations

import codecs
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from salesflow.llm import textscan
from salesflow.llm.tables import limit_batches

#: Characters of text encoded at once; a longer text is encoded by itself.
_BATCH_CHARS = 1 << 18
#: Words remembered at once, and the ids after which all are forgotten.
_SLOTS, _MOST_IDS = 1 << 18, 4 << 20
_SPACE = "▁"  # stands for a space within pieces
_NONE = np.int32(2**31 - 1)

codecs.register_error("replace-each-byte", lambda e: ("�", e.start + 1))


class PieceModel:
    """The pieces of a model file and the pairs that merge into them.

    Symbols are the pieces by their ids, then characters that only occur within pieces, and from
    `first_unknown` on all other characters by their code points."""

    def __init__(self, content: bytes) -> None:
        model = model_format.ModelProto.FromString(content)
        kind, rules = type(model.pieces[0]), model.normalizer_spec
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not (rules.add_dummy_prefix and rules.escape_whitespaces and model.trainer_spec.byte_fallback)
                or model.trainer_spec.treat_whitespace_as_suffix or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in model.pieces)):
            raise ValueError("only BPE models with byte fallback and without normalisation or pieces of users are supported")
        symbols = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        self.n_pieces = len(model.pieces)
        parts = sorted({c for piece in symbols for c in piece} - symbols.keys())
        symbols |= {c: self.n_pieces + i for i, c in enumerate(parts)}
        self.first_unknown = self.n_pieces + len(parts)
        self._symbol = np.arange(0x110000, dtype=np.int32) + self.first_unknown
        self._part_of = np.array([ord(c) for c in parts], np.int32)
        pairs, chars = {}, set()
        better = np.unique([-p.score for p in model.pieces], return_inverse=True)[1]
        for piece, symbol in symbols.items():
            if len(piece) == 1:
                self._symbol[ord(piece)] = symbol
                continue
            chars.update(zip(piece, piece[1:]))
            for k in range(1, len(piece)):
                if piece[:k] in symbols and piece[k:] in symbols:
                    pairs[symbols[piece[:k]] << 32 | symbols[piece[k:]]] = symbol
        joined = sorted({c for both in chars for c in both})
        self._place = np.zeros(0x110000, np.int32)  # of a character in the table of neighbours, 0 for none
        self._place[[ord(c) for c in joined]] = np.arange(1, len(joined) + 1)
        self._neighbours = np.zeros((len(joined) + 1, len(joined) + 1), bool)
        for a, b in chars:
            self._neighbours[self._place[ord(a)], self._place[ord(b)]] = True
        self._pairs = np.array(sorted(pairs), np.int64)
        self._made = np.array([pairs[k] for k in sorted(pairs)], np.int32)
        self._rank = np.append(better, _NONE).astype(np.int32)
        # Pieces that can merge on at once, before others of their own rank.
        ahead = np.full(self.first_unknown, _NONE)
        for half in (self._pairs >> 32, self._pairs & 0xFFFFFFFF):
            np.minimum.at(ahead, half, self._rank[self._made])
        self._hasty = ahead[: self.n_pieces] <= self._rank[:-1]
        self._forget()
        self._byte = np.zeros(256, np.int32)
        spelled = []
        for i, p in enumerate(model.pieces):
            if p.type == kind.BYTE:
                self._byte[int(p.piece[3:-1], 16)] = i
                spelled.append(bytes([int(p.piece[3:-1], 16)]))
            elif p.type == kind.CONTROL:
                spelled.append(b"")
            else:
                spelled.append((model.trainer_spec.unk_surface if p.type == kind.UNKNOWN else p.piece.replace(_SPACE, " ")).encode())
        self._length = np.array([len(s) for s in spelled])
        self._offset = np.cumsum(self._length) - self._length
        self._bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self._shown = np.array([p.type != kind.CONTROL for p in model.pieces])
        self._begins_blank = np.array([p.type == kind.NORMAL and p.piece.startswith(_SPACE) for p in model.pieces])

    def _merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair makes, -1 for none."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._made[at], np.int32(-1))

    def _merged(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All words after their merges. `word` numbers them from 0, in order."""
        done = [(np.zeros(0, np.int32), np.zeros(0, np.int32))]
        made = np.full(len(symbols), -1, np.int32)
        same = np.flatnonzero(word[1:] == word[:-1])
        made[same] = self._merges(symbols[same], symbols[same + 1])
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            size = np.diff(np.append(first, len(word)))
            rank = self._rank[made]
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            left = best != _NONE
            if not left.all():
                done.append((symbols[~left], word[~left]))
                symbols, word, made, rank, best = (x[left] for x in (symbols, word, made, rank, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            # Of overlapping places every second one merges, from the left.
            begins = np.concatenate(([True], (np.diff(at) > 1) | (np.diff(word[at]) > 0)))
            run = np.flatnonzero(begins)[np.cumsum(begins) - 1]
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            first_place = np.concatenate(([True], np.diff(word[at]) > 0))
            hasty = self._hasty[made[at]]
            if hasty.any():
                stop = np.zeros(int(word[-1]) + 1, bool)
                stop[word[at[hasty]]] = True
                at = at[first_place | ~stop[word[at]]]
            symbols[at] = made[at]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            changed = np.zeros(len(symbols) + 1, bool)
            changed[at] = True
            symbols, word, made, changed = symbols[stays], word[stays], made[stays], changed[:-1][stays]
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed)
            made[at] = -1
            at = at[at < len(word) - 1]
            at = at[word[at] == word[at + 1]]
            made[at] = self._merges(symbols[at], symbols[at + 1])
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _ids(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols that are no pieces become the pieces of their bytes."""
        other = np.flatnonzero(symbols >= self.n_pieces)
        if not len(other):
            return symbols, word
        point = symbols[other] - self.first_unknown
        within = point < 0
        point[within] = self._part_of[symbols[other[within]] - self.n_pieces]
        count = np.ones(len(symbols), np.int64)
        count[other] = 1 + (point > 0x7F) + (point > 0x7FF) + (point > 0xFFFF)
        ids = np.repeat(symbols, count)
        spelled = point.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(symbols >= self.n_pieces, count)] = self._byte[np.frombuffer(spelled, np.uint8)]
        return ids, np.repeat(word, count)

    def _merge_words(self, points: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words of a text, and how many each has."""
        symbols = self._symbol[textscan.gather(points, start, size)]
        ids, word = self._ids(*self._merged(symbols, np.repeat(np.arange(len(start), dtype=np.int32), size)))
        return ids, np.bincount(word, minlength=len(start)).astype(np.int32)

    def _forget(self) -> None:
        self._keys = np.zeros(_SLOTS, np.uint64)
        self._first, self._count = np.zeros(_SLOTS, np.int32), np.zeros(_SLOTS, np.int32)
        self._known = np.zeros(0, np.int32)

    def _look_up(self, points: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the known ids of each word begin, and how many they are."""
        if len(self._known) > _MOST_IDS:
            self._forget()
        keys = textscan.range_hashes(points.view(np.uint8), start * 4, end * 4) | np.uint64(1)
        slots = (keys >> np.uint64(8)).astype(np.int64) & (_SLOTS - 1)
        first, count = self._first[slots], self._count[slots]
        missing = np.flatnonzero(self._keys[slots] != keys)
        if len(missing):
            new, one, which = np.unique(keys[missing], return_index=True, return_inverse=True)
            one = missing[one]
            ids, counts = self._merge_words(points, start[one], end[one] - start[one])
            firsts = (len(self._known) + np.cumsum(counts) - counts).astype(np.int32)
            self._known = np.concatenate((self._known, ids))
            first[missing], count[missing] = firsts[which], counts[which]
            slot, kept = np.unique(slots[one], return_index=True)
            self._keys[slot], self._first[slot], self._count[slot] = new[kept], firsts[kept], counts[kept]
        return first, count

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts, and the bounds of each text's."""
        spaced = [_SPACE + text.replace(" ", _SPACE) if text else "" for text in texts]
        points = np.frombuffer("".join(spaced).encode("utf-32-le"), "<u4")
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in spaced], dtype=np.int64)))
        if not len(points):
            return np.zeros(0, np.int32), bounds
        begins = np.ones(len(points) + 1, bool)
        place = self._place[points]
        begins[1:-1] = ~self._neighbours[place[:-1], place[1:]]
        begins[bounds] = True
        start = np.flatnonzero(begins[:-1])
        first, count = self._look_up(points, start, np.append(start[1:], len(points)))
        total = np.concatenate(([0], np.cumsum(count, dtype=np.int64)))
        return textscan.gather(self._known, first, count), total[np.searchsorted(start, bounds)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a row of ids. The blank that encoding puts before a text is left out."""
        text = textscan.gather(self._bytes, self._offset[ids], self._length[ids]).tobytes()
        shown = np.flatnonzero(self._shown[ids])
        if len(shown) and self._begins_blank[ids[shown[0]]]:
            text = text[1:]
        return text.decode(errors="replace-each-byte")


def _batches(column: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of bounded size; NULL is empty."""
    texts, size = [], 0
    for value in column:
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= _BATCH_CHARS:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


@functools.lru_cache(maxsize=2)
def _worker_model(content: bytes) -> PieceModel:
    """Built once in each worker and used by all its tasks."""
    return PieceModel(content)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The content of a model file in `folder`, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes, text: str = "text", into: str = "tokens") -> DataFrame:
    """Adds the ids of each text as an array, without marks for its begin or end.

    `model` is the content of a model file. A NULL or empty text has no ids. Words of any length
    are merged whole. A column named `into` is replaced, all others pass through; each row is
    encoded by itself, so repeated rows have equal ids."""
    limit_batches(docs.sparkSession)
    content = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def tokens(column: pa.Array) -> pa.Array:
        parts = []
        for texts in _batches(column):
            ids, at = _worker_model(content.value).encode(texts)
            parts.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32())))
        textscan.release()
        return pa.chunked_array(parts, pa.list_(pa.int32())).combine_chunks()

    return docs.withColumn(into, tokens(F.col(text)))


def decode(frame: DataFrame, model: bytes, tokens: str = "tokens", into: str = "text") -> DataFrame:
    """Adds the text of an array of ids; the reverse of `encode`, but for the sign U+2581, which
    stands for a space. NULL gives an empty text. Bytes that are no UTF-8 become replacement
    characters, one each."""
    content = frame.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        pieces = _worker_model(content.value)
        return pa.array([pieces.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else "" for row in column], pa.string())

    return frame.withColumn(into, text(F.col(tokens)))
