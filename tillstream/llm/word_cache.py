"""Cache token ids per word to avoid tokenizing repeated words.

Byte-level BPE never merges across pre-token boundaries, so texts can be split into words at guaranteed
boundaries and the token ids of the words concatenated.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from tillstream.llm.batches import to_binary_array, to_list_array, get_byte_buffers

# Together these limit the cache to about 100 MB.
_CAPACITY = 600_000
_MAX_WORD_LENGTH = 48

# Bytes that cannot start a whitespace character in UTF-8.
_IS_VISIBLE_START_BYTE = np.arange(256) > 0x20
_IS_VISIBLE_START_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Texts are split before a space followed by a visible character, and before a newline that follows
    a visible ASCII character.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & _IS_VISIBLE_START_BYTE.take(data[1:])
    is_boundary[1:-1] |= (data[1:] == 0x0A) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    # Don't split before a text's last byte, because the lookahead byte belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Encodes texts, passing only cache misses to `encode_words`."""

    def __init__(self, encode_words: Callable[[list[str]], Iterable[list[int]]]):
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        if len(cache) > _CAPACITY:
            # Evict the newest entries, since frequent words tend to be cached first.
            for _ in range(len(cache) // 4):
                cache.popitem()
        packed_ids = list(map(cache.get, words))
        miss_indices = [
            index for index, token_ids in enumerate(packed_ids) if token_ids is None
        ]
        for index, token_ids in zip(
            miss_indices,
            self._encode_words([words[index].decode() for index in miss_indices]),
            strict=True,
        ):
            packed_ids[index] = array("i", token_ids).tobytes()
            if len(words[index]) <= _MAX_WORD_LENGTH:
                cache[words[index]] = packed_ids[index]
        return packed_ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = get_byte_buffers(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        packed_ids = pa.array(
            self._packed_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        id_bytes, id_offsets = get_byte_buffers(packed_ids.take(words.indices))
        return to_list_array(
            id_bytes.view(np.int32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )
