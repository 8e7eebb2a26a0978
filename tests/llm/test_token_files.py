import io
import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_numbered_documents,
    read_sample_texts,
)
from tillstream.llm import queries
from tillstream.llm.seekable import CorruptShardError, ShardReader, ShardWriter
from tillstream.llm.token_files import _get_encoder, read_token_files, write_token_files

TOKENIZER_PATH = queries.tokenizer_path(queries.SHARD_TOKENIZER)
TOKENIZER_JSON = Path(TOKENIZER_PATH).read_text(encoding="utf-8")
REFERENCE_TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)


def reference_token_ids(texts, path=TOKENIZER_PATH, end_id=2):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def build_shard_bytes(token_id_lists, id_width=2):
    stream = pa.BufferOutputStream()
    writer = ShardWriter(stream, id_width)
    for doc_id, ids in enumerate(token_id_lists):
        writer.add(doc_id, np.array(ids))
    writer.finish()
    return bytearray(stream.getvalue())


@pytest.mark.parametrize(
    ("name", "end_id"), [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_texts_round_trip_in_order_across_shards(
    spark, tmp_path, name, end_id
):
    path = queries.tokenizer_path(name)
    texts = EDGE_CASE_TEXTS * 2
    docs_df = documents(
        spark, [(5 - i, text) for i, text in enumerate(texts)]
    ).selectExpr("*", "1 AS start")
    write_token_files(docs_df, str(tmp_path / "a b"), path, end_id, shard_bytes=100)
    expected, start = [], 0
    for i, ids in reversed(list(enumerate(reference_token_ids(texts, path, end_id)))):
        expected.append((5 - i, start, len(ids), ids))
        start += len(ids)
    assert (
        collect_sorted_rows(read_token_files(spark, str(tmp_path / "a b"))) == expected
    )
    assert len(list(tmp_path.glob("a b/data/*.zst"))) > 3


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text("ab 'st\n\t1.é\u00a0\u0085\u2003\x1c日", max_size=14),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    expected = [
        encoding.ids
        for encoding in REFERENCE_TOKENIZER.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert _get_encoder(TOKENIZER_JSON)(pa.array(texts)).to_pylist() == expected


def test_preserves_rows_with_null_and_duplicate_ids(spark, tmp_path):
    write_token_files(
        documents(spark, [(1, "a"), (None, "b"), (1, "a"), (1, "c")]),
        str(tmp_path),
        TOKENIZER_PATH,
        2,
    )
    tokens_df = read_token_files(spark, str(tmp_path))
    assert collect_sorted_rows(tokens_df, "doc_id", "start") == [
        (None, 0),
        (1, 2),
        (1, 4),
        (1, 6),
    ]
    assert sorted(
        ids for (ids,) in collect_sorted_rows(tokens_df, "token_ids")
    ) == sorted(reference_token_ids("abac"))


def test_handles_empty_input(spark, tmp_path):
    write_token_files(
        create_numbered_documents(spark, []), str(tmp_path), TOKENIZER_PATH, 2
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_reads_only_requested_frames_from_committed_shards(spark, tmp_path):
    texts = ["first document " * 9, "second", "third"]
    write_token_files(
        create_numbered_documents(spark, texts).coalesce(1),
        str(tmp_path),
        TOKENIZER_PATH,
        2,
    )
    first_shard = min(tmp_path.glob("data/*.zst"))
    # Simulate an uncommitted shard left by a lost executor, then corrupt the first document's frame.
    shutil.copy(first_shard, tmp_path / "data" / "0000000-000000-lost.zst")
    assert read_token_files(spark, str(tmp_path)).count() == 3
    Path(first_shard).write_bytes(b"\0" * 12 + first_shard.read_bytes()[12:])

    requested_df = spark.createDataFrame([(2,), (2,), (99,), (None,)], "doc_id long")
    ids = reference_token_ids(texts)
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path), requested_df)
    ) == [(2, len(ids[0] + ids[1]), len(ids[2]), ids[2])]
    with pytest.raises(Exception, match="frame 0"):
        read_token_files(spark, str(tmp_path)).collect()


def test_shard_is_standard_zstd_stream():
    stream = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(build_shard_bytes([[1, 2], [65535]])), read_across_frames=True
    )
    assert np.frombuffer(stream.read(), "<u2").tolist() == [1, 2, 65535]


def test_corrupt_shard_never_returns_wrong_ids():
    token_id_lists = [[7] * 50, [1, 2, 3]]
    valid_shard = build_shard_bytes(token_id_lists)
    for offset in range(len(valid_shard)):
        corrupt_shard = valid_shard.copy()
        corrupt_shard[offset] ^= 1
        try:
            reader = ShardReader(pa.BufferReader(corrupt_shard))
            assert [reader.ids(frame).tolist() for frame in range(2)] == token_id_lists
            assert reader.doc_ids.to_pylist() == [
                0,
                1,
            ] and reader.token_counts.tolist() == [50, 3]
        except CorruptShardError:
            pass
    for size in (0, 5, len(valid_shard) - 1):
        with pytest.raises(CorruptShardError):
            ShardReader(pa.BufferReader(valid_shard[:size]))


def test_sample_documents_match_reference_tokenizer(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(sorted(read_sample_texts(data_dir).items()))
    rows = collect_by_id(queries.token_shards(spark, data_dir))
    start = 0
    assert rows.keys() == texts.keys()
    for doc_id, ids in zip(texts, reference_token_ids(texts.values()), strict=True):
        assert list(rows[doc_id].values()) == [
            doc_id,
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        ]
        start += len(ids)
