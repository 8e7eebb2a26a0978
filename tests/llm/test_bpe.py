from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TRICKY_CHARACTERS,
    collect_by_id,
    documents,
    generate_random_words,
    create_numbered_documents,
    read_sample_texts,
)
from tillstream.llm import bpe, queries, word_cache
from tillstream.llm.perfect_hash import PerfectHash

RANK_PATH = queries.tokenizer_path(queries.MULTILINGUAL_RANKS)
RANK_FILE = Path(RANK_PATH).read_bytes()
RANKS = bpe.parse_ranks(RANK_FILE)
REFERENCE_ENCODING = tiktoken.Encoding(
    "ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
CODEC = bpe._get_tokenizer(*bpe._vocabulary(RANK_PATH))


def test_edge_case_texts_match_tiktoken_and_round_trip(spark):
    encoded_df = bpe.encode_texts(
        create_numbered_documents(spark, EDGE_CASE_TEXTS).selectExpr(
            "*", "1 AS token_ids"
        ),
        RANK_PATH,
    )
    rows = collect_by_id(bpe.decode_tokens(encoded_df, RANK_PATH))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert rows[doc_id]["token_ids"] == REFERENCE_ENCODING.encode_ordinary(
            text or ""
        )
        assert rows[doc_id]["decoded"] == (text or "").encode()


@settings(deadline=None, max_examples=400)
@given(st.lists(st.text(TRICKY_CHARACTERS, max_size=14), min_size=1, max_size=4))
def test_word_splitting_preserves_token_ids(texts):
    assert CODEC.encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_ENCODING.encode_ordinary_batch(texts)


def test_pre_tokenization_matches_tiktoken_for_every_code_point():
    """In this vocabulary, a byte merges with the next one only within a pre-token, exposing the character classes."""
    pairs = [
        bytes([byte]) + suffix for suffix in (b"a", b"1", b"!") for byte in range(256)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *pairs])
    }
    pair_encoding = tiktoken.Encoding(
        "pairs", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    chars = [*map(chr, range(0xD800)), *map(chr, range(0xE000, 0x110000))]
    for suffix in "a1!":
        texts = [char + suffix for char in chars]
        assert [len(CODEC._pre_tokens(text)) == 1 for text in texts] == [
            pair_encoding.encode_ordinary(text)[-1] > 255 for text in texts
        ]
    assert CODEC.encode(pa.array(["\u088f's"])).to_pylist() == [
        REFERENCE_ENCODING.encode_ordinary("\u088f's")
    ]


def test_word_cache_stays_bounded_and_correct_at_capacity(monkeypatch):
    monkeypatch.setattr(word_cache, "_CAPACITY", 50)
    cache = word_cache.WordCache(REFERENCE_ENCODING.encode_ordinary_batch)
    for seed in range(20):
        text = " ".join(generate_random_words(10, seed))
        assert cache.encode(pa.array([text])).to_pylist() == [
            REFERENCE_ENCODING.encode_ordinary(text)
        ]
        assert len(cache._known) <= 60


def test_hash_is_perfect_and_minimal():
    table = PerfectHash(RANKS)
    assert sorted(table.keys) == sorted(RANKS)
    assert all(table.get(token) == rank for token, rank in RANKS.items())
    assert table.get(b"not a token at all") is None and PerfectHash({}).get(b"") is None


def test_equal_ranks_merge_leftmost_first():
    assert bpe.byte_pair_encode(b"aaaaa", {b"a": 0, b"aa": 1}) == [1, 1, 0]


def test_unknown_ids_decode_to_replacement_character(spark):
    tokens_df = spark.createDataFrame(
        [(0, None), (1, [RANKS[b"a"], None, -1, 1 << 40])],
        "doc_id long, token_ids array<long>",
    )
    assert collect_sorted_rows(
        bpe.decode_tokens(tokens_df, RANK_PATH), "doc_id", "decoded"
    ) == [(0, b""), (1, "a���".encode())]


def test_handles_empty_table_duplicate_rows_and_invalid_utf8(spark):
    assert (
        bpe.encode_texts(create_numbered_documents(spark, []), RANK_PATH).collect()
        == []
    )
    duplicates_df = bpe.encode_texts(documents(spark, [(None, "a")] * 2), RANK_PATH)
    assert collect_sorted_rows(duplicates_df) == [(None, "a", [RANKS[b"a"]])] * 2
    invalid_utf8_df = bpe.encode_texts(
        spark.sql("SELECT CAST(X'61FF' AS string) AS text"), RANK_PATH, round_trip=True
    )
    assert collect_sorted_rows(invalid_utf8_df, "decoded") == [("a�".encode(),)]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError):
        bpe.parse_ranks(b"YQ== 0\n")


def test_sample_documents_match_tiktoken(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = []
    for doc_id, text in sorted(read_sample_texts(data_dir).items()):
        token_ids = REFERENCE_ENCODING.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(
                    sha256(part.encode()).hexdigest()
                    for part in (",".join(map(str, token_ids)), text)
                ),
            )
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, data_dir)) == expected
