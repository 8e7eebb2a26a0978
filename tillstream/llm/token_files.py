"""Store a corpus as token id files that give a trainer random access to any document.

    <folder>/data/      shards (see `seekable`), whose names sort in document order
    <folder>/index/     Parquet: the shard and frame of each document
    <folder>/shards/    Parquet: each shard and its global token offset

Each task attempt writes uniquely named shards, and only those listed in the tables that Spark
commits belong to the corpus. Failed or duplicate attempts are therefore harmless.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, count, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillstream.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    flatten_list_array,
    to_list_array,
    map_batches,
    iter_slices,
)
from tillstream.llm.columns import sanitize_text
from tillstream.llm.seekable import ShardReader, ShardWriter
from tillstream.llm.word_cache import WordCache
from tillstream.sources.files import Folder

_INDEX_SCHEMA = "doc_id long, shard string, frame long, n_tokens long"
_SHARD_SCHEMA = "shard string, documents long, n_tokens long, start long"
# Limit frames per shard because the seek table is held in memory.
_MAX_FRAMES = 1 << 18


def _resolve_data_dir(root: str) -> tuple[FileSystem, str]:
    """Return the data directory's file system and path. Spark leaves spaces unescaped, but Arrow needs a valid URI."""
    return FileSystem.from_uri(quote(f"{root}/data", safe=":/@"))


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer encodes words independently of context and maps each byte to one character."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and all(token["special"] for token in definition["added_tokens"])
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )


def _concat_words(words: list[str]) -> Iterator[str]:
    """Concatenate words into chunks. A word may follow another only if it starts with a space and then non-whitespace."""
    starts = [
        index
        for index, word in enumerate(words)
        if index % 256 == 0 or word[0] != " " or not word[1:2].strip()
    ]
    return ("".join(words[start:end]) for start, end in pairwise([*starts, len(words)]))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Iterable[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                list(texts), add_special_tokens=False
            )
        ]

    if not _is_plain_byte_level(json.loads(definition)):
        return lambda texts: pa.array(encode(texts.to_pylist()), pa.list_(pa.int32()))

    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: list[str]) -> Iterator[list[int]]:
        """Encode words in bulk to amortize tokenizer call overhead, then split the ids by each word's byte length."""
        ids = list(chain.from_iterable(encode(_concat_words(words))))
        word_ends = np.cumsum([len(word.encode()) for word in words])
        ends = np.searchsorted(
            np.cumsum(token_byte_lengths[ids]), word_ends, "right"
        ).tolist()
        return (ids[start:end] for start, end in pairwise([0, *ends]))

    return WordCache(encode_words).encode


def _encode_documents(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[tuple]:
    for batch in batches:
        for row_offset, texts in iter_slices(batch["text"]):
            ids, offsets = flatten_list_array(_get_encoder(definition)(texts))
            ids_with_eos = np.insert(ids.to_numpy(), offsets[1:], end_id)
            doc_ids = batch["doc_id"][row_offset : row_offset + len(texts)].to_pylist()
            yield from zip(
                doc_ids,
                np.split(ids_with_eos, offsets[1:-1] + np.arange(1, len(texts))),
                strict=True,
            )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    root: str,
    definition: str,
    end_id: int,
    id_width: int,
    shard_bytes: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_data_dir(root)
    fs.create_dir(path)
    documents = _encode_documents(batches, definition, end_id)
    document = next(documents, None)
    for shard_index in count():
        if document is None:
            return
        shard = f"{TaskContext.get().partitionId():07d}-{shard_index:06d}-{uuid.uuid4().hex}.zst"
        doc_ids, token_counts = [], []
        with fs.open_output_stream(
            f"{path}/{shard}", compression=None, buffer_size=SLICE_BYTES
        ) as stream:
            writer = ShardWriter(stream, id_width)
            while (
                document is not None
                and writer.stored_bytes < shard_bytes
                and len(token_counts) < _MAX_FRAMES
            ):
                writer.add(*document)
                doc_ids.append(document[0])
                token_counts.append(len(document[1]))
                document = next(documents, None)
            writer.finish()
        columns = [
            pa.array(doc_ids, pa.int64()),
            pa.repeat(shard, len(token_counts)),
            np.arange(len(token_counts)),
            token_counts,
        ]
        yield pa.record_batch(columns, ["doc_id", "shard", "frame", "n_tokens"])


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 256 << 20,
    text_col: str = "text",
) -> None:
    """Tokenize each text in full, append `end_id`, and write the documents in ascending `doc_id` order.

    `tokenizer_path` is a JSON file from the tokenizers library; special token strings are encoded as ordinary
    text. A null or empty text is stored as `end_id` alone. Null ids sort first, and rows with duplicate
    ids are all stored, ordered by text hash. `folder` must not already contain a corpus, and must be on a
    file system that both Spark and Arrow can access from every executor. No other columns are read.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    root = Folder(spark, folder).root
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text(text_col).alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_shards,
        root=root,
        definition=definition,
        end_id=end_id,
        id_width=2 if max_token_id < 1 << 16 else 4,
        shard_bytes=shard_bytes,
    )
    map_batches(sorted_docs, write_partition, _INDEX_SCHEMA).write.parquet(
        f"{root}/index"
    )

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{root}/index")
    shards = index.groupBy("shard").agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("n_tokens")
    )
    # There is only one row per shard, so a single-partition window is safe.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("start", start_offset).write.parquet(f"{root}/shards")


def _read_shards(
    batches: Iterator[pa.RecordBatch], root: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_data_dir(root)
    for request in (request for batch in batches for request in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{request['shard']}") as file:
            reader = ShardReader(file)
            token_counts = reader.token_counts
            starts = request["start"] + np.cumsum(token_counts) - token_counts
            frames = (
                np.arange(len(token_counts))
                if request["frames"] is None
                else np.sort(request["frames"])
            )
            chunk_ids = np.cumsum(token_counts[frames]) // SLICE_BYTES
            for chunk in np.split(frames, np.flatnonzero(np.diff(chunk_ids)) + 1):
                ids = np.concatenate([reader.ids(frame) for frame in chunk]).astype(
                    "<i4"
                )
                offsets = np.cumsum([0, *token_counts[chunk]])
                token_ids = (
                    to_binary_array(ids, 4 * offsets)
                    if as_bytes
                    else to_list_array(ids, offsets)
                )
                columns = [
                    reader.doc_ids.take(chunk),
                    starts[chunk],
                    token_counts[chunk],
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "start", "n_tokens", "token_ids"]
                )


def read_token_files(
    spark: SparkSession,
    folder: str,
    requested_ids: DataFrame | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read (doc_id, start, n_tokens, token_ids) for all documents, or those whose `doc_id` is in `requested_ids`.

    `start` is the document's global token offset. Only the requested frames are read, and each is verified against
    its checksum. With `as_bytes`, token ids are returned as little-endian 32-bit integers in one binary value.
    """
    root = Folder(spark, folder).root
    shards = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{root}/shards")
        .select("shard", "start")
    )
    if requested_ids is None:
        requests = shards.withColumn("frames", F.lit(None).cast("array<long>"))
    else:
        index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{root}/index")
        frames = index.join(requested_ids.select("doc_id").distinct(), "doc_id", "semi")
        requests = shards.join(
            frames.groupBy("shard").agg(F.collect_list("frame").alias("frames")),
            "shard",
        )
    # A request row is only a few bytes but can read a whole shard, so Spark must not size tasks by input bytes.
    requests = requests.repartition(max(shards.count(), 1))
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<int>'}"
    return map_batches(
        requests, partial(_read_shards, root=root, as_bytes=as_bytes), schema
    )
