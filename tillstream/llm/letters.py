"""Vectorized word tokenization and hashing over arrays of lowercase code points."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa

from tillstream.llm.batches import mix64

_HASH_BASE = 0x9E3779B97F4A7C15


@cache
def _build_lowercase_table() -> np.ndarray:
    letters = [
        code_point
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isalpha()
    ]
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    table[letters] = [ord(chr(code_point).lower()[0]) for code_point in letters]
    return table


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def to_lowercase_letters(code_points: np.ndarray) -> np.ndarray:
    """Map letters to lowercase and all other code points to 0."""
    return _build_lowercase_table().take(code_points)


@cache
def _power_table(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, base, np.uint64))


class TokenizedTexts:
    """A slice of texts tokenized into words, where a word is a run of consecutive letters.

    `points` holds the texts' code points, with a newline before and after each text. Text `i` starts at `origins[i]`
    and contains words `offsets[i]` to `offsets[i + 1]`. `starts` and `ends` give each word's bounds in `points`.
    """

    def __init__(self, texts: pa.Array | list[str]):
        texts = texts if isinstance(texts, list) else texts.to_pylist()
        self.points = to_code_points("\n".join(["", *texts, ""]))
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        letters = to_lowercase_letters(self.points)
        word_boundaries = np.flatnonzero(np.diff(letters != 0)) + 1
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.origins)
        bits = max(len(letters).bit_length(), 21)
        self._sums = np.cumsum(letters * _power_table(_HASH_BASE, bits)[: len(letters)])
        self._unshift = _power_table(pow(_HASH_BASE, -1, 1 << 64), bits)[self.starts]

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a polynomial hash of each word, limited to its first `prefix_length` letters if given."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return mix64(
            (self._sums[ends - 1] - self._sums[self.starts - 1]) * self._unshift
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
