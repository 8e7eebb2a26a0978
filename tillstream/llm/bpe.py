"""Byte-level BPE tokenization from a rank file, producing the same token ids as tiktoken.

A pre-token that is in the vocabulary is resolved by one lookup in a minimal perfect hash. Other pre-tokens
are split into a linked list of bytes, and adjacent pairs are merged in rank order using a min-heap.
This takes O(n log n) steps, even for very long pre-tokens.
"""

from __future__ import annotations

import base64
import re
import sys
from functools import cache, lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    to_binary_array,
    flatten_list_array,
    apply_slice_udf,
    get_byte_buffers,
    record,
)
from tillstream.llm.columns import sanitize_text, with_struct_fields
from tillstream.llm.letters import to_code_points
from tillstream.llm.perfect_hash import PerfectHash
from tillstream.llm.word_cache import WordCache

# Pre-tokenization regex for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_REPLACEMENT_BYTES = "�".encode()


@cache
def _expand_split_pattern() -> str:
    """Return `SPLIT_PATTERN` with its character classes expanded to explicit code point ranges.

    The letter and number classes grow with each Unicode version, and regex engines support different
    versions. The ranges are therefore derived from the characters that tiktoken itself matches.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def expand_char_class(char_class: str) -> str:
        encoding = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        code_points = to_code_points(
            bytes(encoding.encode_ordinary(all_chars)).decode()
        )
        char_ranges = np.split(
            code_points, np.flatnonzero(np.diff(code_points) > 1) + 1
        )
        return "".join(
            rf"\U{char_range[0]:08x}-\U{char_range[-1]:08x}"
            for char_range in char_ranges
        )

    letters, numbers, spaces = map(expand_char_class, (r"\p{L}", r"\p{N}", r"\s"))
    run_pattern = f" ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    return f"'s|'t|'re|'ve|'m|'ll|'d|{run_pattern}"


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a rank file in which each line has a base64-encoded token and its rank, which is also its id."""
    entries = (line.split() for line in rank_file.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


def byte_pair_encode(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode `piece` by merging the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
    size, get_rank = len(piece), ranks.get
    # Linked list nodes are indexed by start offset. A node removed by a merge points past the end.
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if middle >= end or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, size + 1, start
        if end < size and (rank := get_rank(piece[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, next_pos[end]))
        if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class _BpeTokenizer:
    def __init__(self, rank_file: bytes, pattern: str):
        self._ranks = parse_ranks(rank_file)
        self._whole = PerfectHash(self._ranks)
        self._pre_tokens = re.compile(pattern).findall
        tokens = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank, _REPLACEMENT_BYTES) for rank in range(max(tokens) + 2)],
            pa.binary(),
        )
        self.encode = WordCache(lambda words: map(self._encode_word, words)).encode

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for pre_token in self._pre_tokens(word):
            piece = pre_token.encode()
            token_id = self._whole.get(piece)
            ids += (
                byte_pair_encode(piece, self._ranks) if token_id is None else [token_id]
            )
        return ids

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids, offsets = flatten_list_array(token_ids)
        ids = ids.fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        data, token_offsets = get_byte_buffers(
            self._tokens.take(
                np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            )
        )
        return to_binary_array(data, token_offsets[offsets])


@lru_cache(maxsize=1)
def _get_tokenizer(rank_file: bytes, pattern: str) -> _BpeTokenizer:
    """Return the worker's cached tokenizer, so its lookup tables and word cache are reused across tasks."""
    return _BpeTokenizer(rank_file, pattern)


def _vocabulary(path: str) -> tuple[bytes, str]:
    """Return the validated rank file contents and the split pattern that a task needs to build its tokenizer."""
    rank_file = Path(path).read_bytes()
    parse_ranks(rank_file)
    return rank_file, _expand_split_pattern()


def encode_texts(
    docs_df: DataFrame, rank_path: str, text_col: str = "text", round_trip: bool = False
) -> DataFrame:
    """Tokenize each full text into a `token_ids` column. Null or empty text yields an empty array.

    Special token strings are treated as ordinary text. With `round_trip`, the same pass adds `decoded`, the
    bytes that the ids decode to. Existing columns with these names are overwritten.
    The rank file is read on the driver and shipped to the tasks.
    """
    vocabulary = _vocabulary(rank_path)

    def encode(texts: pa.Array) -> pa.Array:
        tokenizer = _get_tokenizer(*vocabulary)
        ids = tokenizer.encode(texts)
        return (
            record(token_ids=ids, decoded=tokenizer.decode(ids)) if round_trip else ids
        )

    if not round_trip:
        return docs_df.withColumn(
            "token_ids", apply_slice_udf(encode, "array<int>", sanitize_text(text_col))
        )
    result_struct = apply_slice_udf(
        encode, "token_ids array<int>, decoded binary", sanitize_text(text_col)
    )
    return with_struct_fields(docs_df, result_struct, "token_ids", "decoded")


def decode_tokens(
    df: DataFrame, rank_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids into a binary `decoded` column.

    The bytes may not be valid UTF-8, because an array can end mid-character. A null array is treated as empty.
    Null or out-of-vocabulary ids decode to U+FFFD.
    """
    vocabulary = _vocabulary(rank_path)
    ids = F.coalesce(
        F.col(token_ids_col).cast("array<long>"), F.array().cast("array<long>")
    )
    return df.withColumn(
        "decoded",
        apply_slice_udf(
            lambda batch: _get_tokenizer(*vocabulary).decode(batch), "binary", ids
        ),
    )
