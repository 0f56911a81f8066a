"""Scans whole columns of text with numpy: words as byte ranges, their hashes, and the
hashes of runs of words.

A column is read in pieces of whole texts, so memory follows the piece and not the batch.
Separators are ASCII bytes, which never occur inside a multi-byte UTF-8 character; bytes
can therefore be split into words without decoding them."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text scanned at once; a longer text is a piece of its own.
PIECE_BYTES = 1 << 18
#: Bytes hashed at once, whatever the length of the text.
_BLOCK = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_SYMBOLS = np.random.default_rng(20250101).integers(0, 2**64, 256, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """Powers of an odd base modulo 2^64, from the 0th."""
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = powers(_BASE, _BLOCK), powers(pow(_BASE, -1, 2**64), _BLOCK)


def byte_class(separators: bytes) -> np.ndarray:
    """A lookup table that is True for the bytes of words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words are what stands between ASCII white space.
NOT_SPACE = byte_class(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Words are ASCII letters and digits and everything outside ASCII.
WORD = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z; others stay as they are."""
    return data + (((data >= 65) & (data <= 90)).view(np.uint8) << 5)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def release() -> None:
    """Gives freed memory back to the system. Python workers live on between tasks, next to the
    executor and to other workers."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


@dataclass
class Piece:
    """Some consecutive texts of a column: text i is data[at[i]:at[i + 1]]; NULL is empty."""

    first: int
    data: np.ndarray
    at: np.ndarray

    def __len__(self) -> int:
        return len(self.at) - 1


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[Piece]:
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield Piece(first, data[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last
    release()


@dataclass
class Words:
    """Words of a piece: word j is data[start[j]:end[j]]; text i has words at[i] to at[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    at: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.at)

    def text(self) -> np.ndarray:
        """For each word, the number of its text in the piece."""
        return np.repeat(np.arange(len(self.at) - 1), self.counts())


def words(piece: Piece, kind: np.ndarray) -> Words:
    """Longest runs of the bytes in `kind`, never across two texts."""
    inside = kind[piece.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cut = piece.at[1:-1]
    cut = cut[(cut > 0) & (cut < len(inside))]
    begins[cut] = inside[cut]
    ends[cut - 1] = inside[cut - 1]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, piece.at))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes; ranges are in order and do not overlap. Equal
    bytes have equal hashes wherever they stand."""
    out = np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        base = int(start[first])
        last = int(np.searchsorted(end, base + _BLOCK, "right"))
        if last <= first:
            out[first] = _long_hash(data[base : int(end[first])])
            first += 1
            continue
        block = data[base : int(end[last - 1])]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_SYMBOLS[block] * _UP[: len(block)], out=sums[1:])
        s, e = start[first:last] - base, end[first:last] - base
        out[first:last] = (sums[e] - sums[s]) * _DOWN[s]
        first = last
    return mixed(out)


def _long_hash(data: np.ndarray) -> np.uint64:
    """The same sum for one range that is longer than a block."""
    total, scale = 0, 1
    for i in range(0, len(data), _BLOCK):
        part = data[i : i + _BLOCK]
        total += int((_SYMBOLS[part] * _UP[: len(part)]).sum(dtype=np.uint64)) * scale
        scale = scale * pow(_BASE, _BLOCK, 2**64) % 2**64
    return np.uint64(total % 2**64)


_NEXT = np.uint64(0xC2B2AE3D27D4EB4F)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Raw hashes of all runs of `length` consecutive words, across texts as well (see
    run_starts); `longer_at` extends them, `mixed` spreads them over all bits."""
    out = hashes[: max(0, len(hashes) - length + 1)].copy()
    for k in range(1, length):
        out = out * _NEXT + hashes[k : k + len(out)]
    return out


def longer_at(runs: np.ndarray, hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Raw hashes of runs that take in one more word each, at the positions `following`."""
    return runs * _NEXT + hashes[following]


def run_starts(at: np.ndarray, length: int) -> np.ndarray:
    """Positions of words from which `length` words follow within the same text."""
    counts = np.diff(at)
    room = np.maximum(counts - length + 1, 0)
    first = np.repeat(at[:-1] - np.concatenate(([0], np.cumsum(room)[:-1])), room)
    return first + np.arange(int(room.sum()))


def covered(at_start: np.ndarray, length: int | np.ndarray, n: int) -> np.ndarray:
    """Which of n words lie in any run of `length` words that begins at one of `at_start`."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, at_start, 1)
    np.add.at(steps, at_start + length, -1)
    return np.cumsum(steps[:-1]) > 0


def gather(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """For each i in turn, the `count[i]` values from `first[i]` on."""
    count = count.astype(np.int64)
    before = np.cumsum(count) - count
    return values[np.repeat(first - before, count) + np.arange(int(count.sum()))]
