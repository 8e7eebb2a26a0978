import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_numbered_documents,
    read_sample_rows,
    read_sample_texts,
)
from tillstream.llm import queries
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.wu_manber import WuManber

ITEM_SCHEMA = "item_id long, text string"


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(texts, items, window):
    """Yield (n_words, hit_words, item_ids) for each text by checking the n-grams at every position."""
    item_ids_by_ngram = {}
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        yield len(words), sorted(hit_positions), sorted(
            str(item_id) for item_id in matched_ids if item_id is not None
        )


@settings(deadline=None)
@given(st.integers(1, 7), st.integers(0, 900), st.integers(0, 10**6))
def test_wu_manber_finds_every_occurrence(pattern_length, n_words, seed):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, 3, (5, pattern_length)), axis=0)
    words = rng.integers(-1, 3, n_words)
    expected = [
        (start, pattern_index)
        for start in range(n_words - pattern_length + 1)
        for pattern_index in np.flatnonzero(
            (patterns == words[start : start + pattern_length]).all(axis=1)
        )
    ]
    assert sorted(zip(*WuManber(patterns).find(words), strict=True)) == expected


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_random_and_edge_case_texts_match_brute_force_for_any_block_size(
    spark, block_bytes
):
    rng = random.Random(9)

    def generate_text(max_words):
        return "".join(
            rng.choice(["a", "B", "É", "é", "7"]) + rng.choice([" ", "_", ", ", "\n"])
            for _ in range(rng.randint(3, max_words))
        )

    items = [(item_id, generate_text(9)) for item_id in range(20)] + [
        (3, "One"),
        (None, "blank"),
        (30, None),
        (31, "?!"),
        (32, "word " * 9),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(400) for _ in range(60)),
        "word word",
        "word word",
    ]
    benchmark_df = spark.createDataFrame(items * 2, ITEM_SCHEMA)
    rows = collect_by_id(
        find_contamination(
            create_numbered_documents(spark, texts),
            benchmark_df,
            window=4,
            block_bytes=block_bytes,
        )
    )
    actual = [
        tuple(rows[doc_id][name] for name in ("n_words", "hit_words", "item_ids"))
        for doc_id in range(len(texts))
    ]
    assert actual == list(brute_force_contamination(texts, items, 4))
    assert all(row["contaminated"] == bool(row["hit_words"]) for row in rows.values())


def test_handles_empty_tables_duplicate_rows_and_column_name_collisions(spark):
    benchmark_df = spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
    docs = documents(spark, [(None, "A, b c")] * 2).selectExpr(
        "*", "'x' AS n_words", "1 AS item_id"
    )
    assert (
        collect_sorted_rows(
            find_contamination(docs, benchmark_df), "n_words", "item_id", "item_ids"
        )
        == [(3, 1, ["1"])] * 2
    )
    assert (
        collect_sorted_rows(
            find_contamination(docs, benchmark_df.limit(0)), "n_words", "contaminated"
        )
        == [(3, False)] * 2
    )
    assert (
        find_contamination(create_numbered_documents(spark, []), benchmark_df).collect()
        == []
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    texts = dict(sorted(read_sample_texts(sample_dir).items()))
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            len(hit_words),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hit_words),
        )
        for doc_id, (n_words, hit_words, item_ids) in zip(
            texts, brute_force_contamination(texts.values(), items, 10), strict=True
        )
    ]
    assert collect_sorted_rows(queries.benchmark_overlap(spark, sample_dir)) == expected
    assert any(row[-1] for row in expected)
