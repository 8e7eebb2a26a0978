"""Test streaming exact deduplication against a pure Python reference implementation."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    uses_python_workers,
    read_sample_texts,
)
from tillstream.llm.exact_dedup import ExactDedupIndex
from tillstream.llm.queries import exact_copies

pytestmark = pytest.mark.side_by_side

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_dedup(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append(
            (doc_id, text or "")
        )
    expected = []
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1]), row[0] is None, row[0]))
        digest = sha256(normalized_text.encode()).hexdigest()
        expected += [
            (row[0], members[0][0], len(members), not rank, digest)
            for rank, row in enumerate(members)
        ]
    return sort_rows(expected)


def write_input_file(folder, rows, **extra):
    folder.mkdir(exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row, strict=True)) for row in rows],
        DOCUMENT_SCHEMA,
    )
    for name, value in extra.items():
        table = table.append_column(name, pa.array([value] * len(rows), pa.string()))
    pq.write_table(table, folder / f"part {len(list(folder.iterdir()))}+%41.parquet")


def create_index(spark, tmp_path, index_cls=ExactDedupIndex, **options):
    return index_cls(
        spark, str(tmp_path / "documents.parquet"), str(tmp_path / "index"), **options
    )


def test_sample_documents_match_brute_force(spark, sample_dir):
    result_df = exact_copies(spark, sample_dir)
    assert result_df.dtypes == list(
        zip(COLUMNS, ["bigint", "bigint", "bigint", "boolean", "string"], strict=True)
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(
        read_sample_texts(sample_dir).items()
    )
    assert not uses_python_workers(result_df)


def test_handles_edge_case_texts_ids_and_column_name_collisions(spark, tmp_path):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "o n e",
                "on e",
                "word" * 20_000,
                "word" * 19_999 + "worD",
            ]
        )
    ]
    rows += [
        (4, "one"),
        (4, "another"),
        (None, "another"),
        (None, "nameless"),
        (None, "nameless"),
    ]
    colliding_cols = ("digest", "locator", "original", "kept", "_metadata")
    write_input_file(
        tmp_path / "documents.parquet", rows, **dict.fromkeys(colliding_cols, "own")
    )
    index = create_index(spark, tmp_path)
    index.start().awaitTermination()
    expected = brute_force_dedup(rows)
    deduplicated_df = index.kept_documents()
    assert collect_sorted_rows(index.groups(), *COLUMNS) == expected
    assert deduplicated_df.columns == ["doc_id", "text", *colliding_cols]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "locator") == [
        (row[0], "own") for row in expected if row[3]
    ]


class FailsAfterRecordIndex(ExactDedupIndex):
    def _record(self, batch_df, batch_id):
        super()._record(batch_df, batch_id)
        raise OSError("made-up failure")


def test_resolves_hash_collisions_across_batches_and_after_failure(spark, tmp_path):
    """With a one-byte digest, most digest matches are hash collisions rather than true duplicates."""
    rng = random.Random(1)
    source_dir = tmp_path / "documents.parquet"
    texts = ["hot" if i % 3 == 0 else f"text {rng.randrange(500)}" for i in range(1500)]
    rows = rng.sample(
        [(i, text + " " * rng.randrange(3)) for i, text in enumerate(texts)], len(texts)
    )
    index = create_index(spark, tmp_path, digest_bytes=1)
    write_input_file(source_dir, rows[:700])
    index.start().awaitTermination()
    assert collect_sorted_rows(index.groups(), *COLUMNS) == brute_force_dedup(
        rows[:700]
    )

    write_input_file(source_dir, rows[700:])
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        create_index(
            spark, tmp_path, FailsAfterRecordIndex, digest_bytes=1
        ).start().awaitTermination()
    query = index.start(batch_files=1)
    query.awaitTermination()
    assert collect_sorted_rows(index.groups(), *COLUMNS) == brute_force_dedup(rows)
    assert index.sightings().filter("own_text IS NOT NULL").count() > 300

    (progress,) = (batch for batch in query.recentProgress if batch.numInputRows)
    assert progress.numInputRows == 800 and not progress.eventTime
    assert "rocksdbGetCount" in progress.stateOperators[0].customMetrics
    state_rows = (
        spark.read.format("statestore").load(f"{index.folder}/checkpoint").collect()
    )
    assert len(state_rows) == len(
        {sha256(text.replace(" ", "").encode()).digest()[:1] for text in texts}
    )
    for entry in state_rows:
        (original,) = entry.value
        doc_id, text = rows[
            original.locator.row + (700 if "part%201" in original.locator.file else 0)
        ]
        assert (doc_id, sha256(text.replace(" ", "").encode()).digest()[:1]) == (
            original.doc_id,
            entry.key.digest,
        )


@pytest.mark.parametrize("digest_bytes", [1, 32])
def test_new_documents_returns_each_text_in_exactly_one_batch(
    spark, tmp_path, digest_bytes
):
    rng = random.Random(2)
    index = create_index(spark, tmp_path, digest_bytes=digest_bytes)
    rows = [
        (i, f"text {rng.randrange(400)}" + " " * rng.randrange(3)) for i in range(600)
    ]
    batches = [
        [*rows[:300], (600, None)],
        [*rows[300:], (601, " "), rows[-1]],
        rows[::7],
    ]
    for batch in batches:
        write_input_file(tmp_path / "documents.parquet", batch, batch="own")
        index.start().awaitTermination()
    seen_digests = set()
    for batch_id, batch in enumerate(batches):
        expected_new = {
            (doc_id, digest)
            for doc_id, _, _, is_kept, digest in brute_force_dedup(batch)
            if is_kept and digest not in seen_digests
        }
        seen_digests |= {digest for _, digest in expected_new}
        assert collect_sorted_rows(
            index.new_documents(range(batch_id, batch_id + 1)), "doc_id"
        ) == sorted(row[:1] for row in expected_new)
    all_new_df = index.new_documents(range(3))
    assert collect_sorted_rows(all_new_df, "batch") == [("own",)] * len(
        seen_digests
    ) and not uses_python_workers(all_new_df)
    assert sum("documents.parquet" in path for path in all_new_df.inputFiles()) == 2


def test_handles_empty_table_and_unstarted_index(spark, tmp_path):
    write_input_file(tmp_path / "documents.parquet", [])
    assert collect_sorted_rows(create_index(spark, tmp_path).groups(), *COLUMNS) == []
    assert create_index(spark, tmp_path).new_documents(range(9)).isEmpty()
    assert collect_sorted_rows(exact_copies(spark, str(tmp_path))) == []
