"""Wu-Manber multi-pattern search for word sequences of equal length.

The alphabet is integer word ids. The last block of words in the window determines how far it can shift
without skipping a match. When the shift is zero, a hash of the window's suffix selects a bucket of
candidate patterns, which are compared with the window word by word.
"""

from __future__ import annotations

import numpy as np

from tillstream.llm.batches import concat_ranges

_BLOCK, _SUFFIX = 2, 4
# The scan is inherently sequential, so it is vectorized across segments of this length.
_SEGMENT_LENGTH = 256


class WuManber:
    def __init__(self, patterns: np.ndarray):
        """Build the shift table and suffix index. `patterns` has one distinct pattern per row."""
        self.patterns, (num_patterns, self.length) = patterns, patterns.shape
        self._block, self._suffix = min(_BLOCK, self.length), min(_SUFFIX, self.length)
        self._bits = min(max((8 * patterns.size).bit_length(), 10), 24)
        words = patterns.ravel()
        ends = np.arange(1, num_patterns + 1) * self.length - 1

        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._hash(words, ends - shift, self._block)] = shift
        suffix_hashes = self._hash(words, ends, self._suffix)
        self._by_suffix = np.argsort(suffix_hashes)
        self._suffixes = suffix_hashes[self._by_suffix]

    def _hash(self, words: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(size):
            hashes = (hashes + words[ends - offset].astype(np.uint64)) * np.uint64(
                0x9E3779B97F4A7C15
            )
            hashes ^= hashes >> 29
        return (hashes >> (64 - self._bits)).astype(np.int32)

    def _stops(self, words: np.ndarray) -> np.ndarray:
        """Return the end positions of candidate windows, where the shift is zero."""
        ends = np.arange(self.length - 1, len(words), _SEGMENT_LENGTH)
        segment_limits = np.minimum(ends + _SEGMENT_LENGTH, len(words))
        candidate_ends = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._hash(words, ends, self._block)]
            candidate_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            is_active = ends < segment_limits
            ends = ends[is_active]
            segment_limits = segment_limits[is_active]
        return np.concatenate(candidate_ends)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        ends = self._stops(words)
        suffix_hashes = self._hash(words, ends, self._suffix)
        bucket_starts, bucket_ends = (
            np.searchsorted(self._suffixes, suffix_hashes, side)
            for side in ("left", "right")
        )
        match_starts = [ends[:0]]
        match_pattern_indices = [ends[:0]]
        # Patterns with a common suffix share a bucket, so verify candidates in chunks to limit memory use.
        chunk_ids = np.cumsum(bucket_ends - bucket_starts) >> 20
        for chunk in np.split(
            np.arange(len(ends)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            pattern_indices = self._by_suffix[
                concat_ranges(bucket_starts[chunk], bucket_ends[chunk])
            ]
            starts = np.repeat(
                ends[chunk] - self.length + 1, bucket_ends[chunk] - bucket_starts[chunk]
            )
            for position in range(self.length):
                is_match = (
                    words[starts + position] == self.patterns[pattern_indices, position]
                )
                starts = starts[is_match]
                pattern_indices = pattern_indices[is_match]
            match_starts.append(starts)
            match_pattern_indices.append(pattern_indices)
        return np.concatenate(match_starts), np.concatenate(match_pattern_indices)
