"""Splits texts into the pieces that a byte-level BPE tokenizer merges within, for whole
columns at once: contractions, and runs of letters, digits or other signs, each with the
one space before it; white space else."""

from __future__ import annotations

import numpy as np
from tokenizers import pre_tokenizers

_LETTER, _DIGIT, _SIGN, _SPACE, _UNSEEN = range(5)
_CODE_POINTS = 0x110000


class Splitter:
    """Finds piece starts in arrays of code points. The class of a character is asked from
    the tokenizers library when it first occurs, so both always agree on new characters."""

    def __init__(self) -> None:
        self._kinds = np.full(_CODE_POINTS, _UNSEEN, np.uint8)
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str

    def _learn(self, points: np.ndarray) -> None:
        for point in np.unique(points).tolist():
            joined = [len(self._split(sign + chr(point))) == 1 for sign in "a1!"]
            self._kinds[point] = joined.index(True) if True in joined else _SPACE

    def kinds(self, text: np.ndarray) -> np.ndarray:
        kinds = self._kinds[text]
        unseen = kinds == _UNSEEN
        if unseen.any():
            self._learn(text[unseen])
            kinds = self._kinds[text]
        return kinds

    def starts(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Flags the code points that begin a piece. `at` holds the bounds of the texts (from
        0 to the length), across which no piece reaches."""
        n = len(text)
        flags = np.zeros(n + 4, bool)
        if not n:
            return flags[:0]
        kinds = self.kinds(text)
        first = np.zeros(n + 1, bool)
        first[at] = True
        space = kinds == _SPACE
        run = first[:n].copy()
        run[1:] |= kinds[1:] != kinds[:-1]
        blank = np.zeros(n, bool)
        blank[1:] = text[:-1] == 32
        blank &= ~first[:n]
        flags[:n] = run & (space | ~blank)
        # The last character of white space goes with what follows, or stands alone.
        flags[: n - 1] |= space[:-1] & ~space[1:] & ~first[1:n]
        self._contractions(text, first, flags)
        return flags[:n]

    @staticmethod
    def _contractions(text: np.ndarray, first: np.ndarray, flags: np.ndarray) -> None:
        n = len(text)
        quotes = np.flatnonzero((text == 39) & flags[:n])
        after = np.zeros((2, len(quotes)), np.uint32)
        for k in (0, 1):
            inside = quotes + k + 1 < n
            inside[inside] &= ~first[quotes[inside] + k + 1]
            if k:
                inside &= after[0] > 0
            after[k, inside] = text[quotes[inside] + k + 1]
        one = np.isin(after[0], [ord(c) for c in "stmd"])
        two = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            two |= (after[0] == ord(a)) & (after[1] == ord(b))
        for some, length in ((quotes[one], 2), (quotes[two], 3)):
            flags[some + 1] = False
            flags[some + length] = True
