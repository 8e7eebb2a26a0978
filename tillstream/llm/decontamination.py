"""Detect benchmark contamination in a corpus, so that test questions stay out of training data.

Every word n-gram of a benchmark item is a search pattern. Documents are matched against all patterns
at once (see `wu_manber`) within their partitions, without a shuffle. Words are runs of ASCII letters,
digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    to_binary_array,
    to_list_array,
    apply_slice_udf,
    concat_ranges,
    get_byte_buffers,
    record,
    checkpoint_to_storage,
)
from tillstream.llm.columns import temp_column_name, sanitize_text
from tillstream.llm.wu_manber import WuManber
from tillstream.operators.groups import union_all
from tillstream.operators.joins import lookup_join

_MATCH_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
# Maps word bytes to lowercase and all other bytes to 0.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(byte).lower()) * chr(byte).isalnum() for byte in range(128)]
    + [*range(128, 256)],
    np.uint8,
)


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in `texts` and each text's offset into that array."""
    data, offsets = get_byte_buffers(texts)
    folded = _CASE_FOLD_TABLE.take(data)
    in_word = folded != 0
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_word_start = after_boundary[:-1] & in_word
    word_offsets = np.append(
        np.flatnonzero(is_word_start[in_word]), np.count_nonzero(in_word)
    )
    return to_binary_array(folded[in_word], word_offsets), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )


class _BenchmarkIndex:
    """N-gram index over benchmark items, with one Wu-Manber matcher per n-gram length."""

    def __init__(self, items: pa.Table, window: int):
        self._item_ids = items["item_id"].combine_chunks()
        words, offsets = _tokenize_words(items["text"].combine_chunks())
        words = words.dictionary_encode()
        self._vocabulary = words.dictionary
        word_ids = words.indices.to_numpy()
        ngrams_by_length = defaultdict(list)
        for item_index, item_words in enumerate(np.split(word_ids, offsets[1:-1])):
            if length := min(len(item_words), window):
                ngrams_by_length[length].append(
                    (item_index, sliding_window_view(item_words, length))
                )
        self._searches = []
        for entries in ngrams_by_length.values():
            postings = np.repeat(
                [item_index for item_index, _ in entries],
                [len(ngrams) for _, ngrams in entries],
            )
            patterns, pattern_ids = np.unique(
                np.concatenate([ngrams for _, ngrams in entries]),
                axis=0,
                return_inverse=True,
            )
            order = np.argsort(pattern_ids)
            posting_offsets = np.searchsorted(
                pattern_ids[order], np.arange(len(patterns) + 1)
            )
            self._searches.append(
                (WuManber(patterns), postings[order], posting_offsets)
            )

    def search(self, texts: pa.Array) -> pa.Array:
        words, offsets = _tokenize_words(texts)
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        hit_mask = np.zeros(len(word_ids), bool)
        items_by_doc = defaultdict(list)
        for matcher, postings, posting_offsets in self._searches:
            starts, pattern_ids = matcher.find(word_ids)
            doc_indices = np.searchsorted(offsets, starts, "right") - 1
            within_doc = starts + matcher.length <= offsets[doc_indices + 1]
            starts = starts[within_doc]
            pattern_ids = pattern_ids[within_doc]
            doc_indices = doc_indices[within_doc]
            for position in range(matcher.length):
                hit_mask[starts + position] = True
            doc_indices, pattern_ids = np.unique([doc_indices, pattern_ids], axis=1)
            doc_indices, group_starts = np.unique(doc_indices, return_index=True)
            for doc, matches in zip(
                doc_indices, np.split(pattern_ids, group_starts)[1:], strict=True
            ):
                items_by_doc[doc].append(
                    np.unique(
                        postings[
                            concat_ranges(
                                posting_offsets[matches], posting_offsets[matches + 1]
                            )
                        ]
                    )
                )
        hits = np.flatnonzero(hit_mask)
        hit_offsets = np.searchsorted(hits, offsets)
        hit_words = (hits - np.repeat(offsets[:-1], np.diff(hit_offsets))).astype(
            np.int32
        )
        item_indices = [
            np.concatenate([hits[:0], *items_by_doc.get(doc, ())])
            for doc in range(len(texts))
        ]
        item_ids = to_list_array(
            self._item_ids.take(np.concatenate(item_indices)),
            np.cumsum([0, *map(len, item_indices)]),
        )
        return record(
            n_words=np.diff(offsets),
            hit_words=to_list_array(hit_words, hit_offsets),
            item_ids=item_ids,
        )


def _search_benchmark_items(
    docs_df: DataFrame, items: DataFrame, window: int, text_col: str
) -> Column:
    index = docs_df.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items.toArrow(), window)
    )
    return apply_slice_udf(
        lambda texts: index.value.search(texts), _MATCH_SCHEMA, sanitize_text(text_col)
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    block_bytes: int = 8 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words`, `hit_words`, `item_ids` and `contaminated` to each document.

    `benchmark_df` has `item_id` and `text`. Items are split into n-grams of `window` words; shorter items
    are matched whole. `hit_words` holds the zero-based positions of the document's words covered by a
    matching n-gram, and `item_ids` holds the ids of the matched items as sorted distinct strings.

    Null text has no words and never matches. Items with a null id count towards `hit_words` but are omitted
    from `item_ids`. Items are processed in blocks of about `block_bytes`, with one pass over the documents
    per block, which bounds the broadcast size regardless of benchmark size. Existing columns with the
    output names are overwritten.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    num_blocks = total_bytes // block_bytes + 1

    def search_block(block: int) -> Column:
        return _search_benchmark_items(
            docs_df,
            items_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
            ),
            window,
            text_col,
        )

    first_col = temp_column_name()
    rest_col = temp_column_name()
    join_key = temp_column_name()
    fields = ("hit_words", "item_ids")
    result_df, hits = docs_df.withColumn(first_col, search_block(0)), {
        field: F.col(first_col)[field] for field in fields
    }
    if num_blocks > 1:
        # Subsequent passes keep only their matches, deduplicated by text digest.
        digest = F.sha2(sanitize_text(text_col), 256).alias(join_key)
        block_dfs = (
            docs_df.select(digest, search_block(block).alias("found"))
            for block in range(1, num_blocks)
        )
        matches_df = union_all(
            checkpoint_to_storage(
                df.filter("size(found.hit_words) > 0").dropDuplicates([join_key])
            )
            for df in block_dfs
        )
        merged_hits = F.struct(
            *(
                F.flatten(F.collect_list(f"found.{field}")).alias(field)
                for field in fields
            )
        )
        result_df = lookup_join(
            result_df.select("*", digest),
            matches_df.groupBy(join_key).agg(merged_hits.alias(rest_col)),
            [join_key],
            "left",
        )
        hits = {
            field: F.coalesce(
                F.array_union(first_hits, F.col(rest_col)[field]), first_hits
            )
            for field, first_hits in hits.items()
        }
    return result_df.withColumns(
        {
            "n_words": F.col(first_col)["n_words"],
            "hit_words": F.sort_array(hits["hit_words"]),
            "item_ids": F.sort_array(
                F.array_distinct(F.array_compact(hits["item_ids"]))
            ),
            "contaminated": F.size(hits["hit_words"]) > 0,
        }
    ).drop(first_col, rest_col, join_key)
