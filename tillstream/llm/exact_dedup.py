"""Exact deduplication as a stateful streaming query, using only native Spark expressions.

Documents arrive as Parquet files. Spark's on-disk RocksDB state store has one entry for every digest
ever seen: the id of the first document with that digest, and its locator (file and row index).
There is no watermark, so entries never expire. Any other document with that digest is a candidate duplicate.
Both texts are then fetched and compared byte for byte, so a hash collision never drops a document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.sql import aliased_columns
from tillstream.llm.columns import temp_column_name, sanitize_text
from tillstream.operators.groups import first_row_per_key, union_all
from tillstream.operators.joins import lookup_join
from tillstream.session import configure_session, materialize
from tillstream.sources.files import Folder, to_glob_pattern

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"

_LOCATOR_TYPE = "struct<file: string, row: bigint>"


def strip_whitespace(text: Column) -> Column:
    for char in ASCII_WHITESPACE:
        text = F.replace(text, F.lit(char))
    return text


def _row_locator(docs_df: DataFrame) -> Column:
    metadata = docs_df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


@dataclass(frozen=True)
class ExactDedupIndex:
    """Incrementally find duplicate documents in `source`, a Parquet file or directory that may keep growing.

    Texts are compared byte for byte after removing ASCII whitespace, regardless of length. Null, empty and
    blank texts are therefore all equal. Rows are identified by file and row index, so `doc_id` may be null or
    non-unique, and a repeated row is an ordinary duplicate. Other columns are not read, whatever their names.

    State and results are stored in `folder`, which must be on storage shared by all executors. Ingested files
    must not be modified. The state key is the SHA-256 digest truncated to `digest_bytes`: a shorter key
    shrinks the state and causes more hash collisions, but does not change the results.
    """

    spark: SparkSession
    source: str
    folder: str
    text: str = "text"
    id_type: str = "bigint"
    digest_bytes: int = 32

    def start(
        self, interval: str | None = None, batch_files: int | None = None
    ) -> StreamingQuery:
        """Start ingesting new files, triggering every `interval` (e.g. "1 hour") or running once if it is unset.

        Each batch rereads the files containing a candidate duplicate or its original, so a few large batches are
        cheaper than many small ones. By default, a batch processes all available files.
        """
        reader = configure_session(self.spark).readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if batch_files:
            reader = reader.option("maxFilesPerTrigger", batch_files)
        docs_df = reader.schema(self._schema).parquet(to_glob_pattern(self.source))
        text = sanitize_text(self.text)
        hashed_df = docs_df.select(
            F.col("doc_id").alias("id"),
            F.length(text).alias("n_chars"),
            F.unhex(F.sha2(strip_whitespace(text), 256)).alias("sha256"),
            _row_locator(docs_df).alias("locator"),
        )
        # Both branches of the union reuse this shuffle, so each text is hashed once. Spark only recognizes
        # their plans as identical if no column passes through the shuffle under its original name.
        incoming_df = hashed_df.repartition("locator").selectExpr(
            "id AS doc_id",
            "n_chars",
            "sha256",
            "locator",
            f"substring(sha256, 1, {self.digest_bytes}) AS digest",
        )
        # The batch timestamp is the first sort key, so a state entry never changes once written.
        # With partial aggregation, each task shuffles a single row for all its duplicates of a text.
        entry = "struct(current_timestamp() AS seen_at, -n_chars AS brevity, doc_id, locator)"
        state_df = (
            incoming_df.select("digest", *aliased_columns(entry=entry))
            .groupBy("digest")
            .agg(*aliased_columns(original="min(entry)"))
        )
        writer = (
            union_all([incoming_df, state_df])
            .writeStream.outputMode("update")
            .foreachBatch(self._record)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    @property
    def _schema(self) -> str:
        return f"doc_id {self.id_type}, `{self.text}` string"

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append each incoming row with a reference to its original. A replayed batch appends the same rows again."""
        materialized_df = materialize(batch_df, self.spark)
        state_df = materialized_df.filter("original IS NOT NULL").selectExpr(
            "digest", "original.doc_id AS original_id", "original.locator AS original"
        )
        incoming_df = materialized_df.filter("original IS NULL").drop("original")
        joined_df = materialize(
            lookup_join(incoming_df, state_df, ["digest"]).drop("digest")
        )
        collisions_df = self._false_hits(
            joined_df.filter("locator != original").select("locator", "original")
        )
        verified_df = joined_df.join(collisions_df, "locator", "left").withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        verified_df.write.mode("append").parquet(f"{self.folder}/sightings")

    def _false_hits(self, candidates_df: DataFrame) -> DataFrame:
        """Return (locator, own_text) for hash collisions: candidates whose text differs from their original's."""
        locators_df = materialize(
            candidates_df.union(
                candidates_df.selectExpr("original AS locator", "original").distinct()
            )
        )
        files = _collect_file_paths(locators_df)
        if not files:
            return candidates_df.selectExpr(
                "locator", "string(NULL) AS own_text"
            ).limit(0)
        docs_df = self.spark.read.schema(self._schema).parquet(*files)
        # Locators and duplicates compress so well that, without a hint, their size on disk would trigger a broadcast join.
        fetched_df = docs_df.select(
            _row_locator(docs_df).alias("locator"),
            sanitize_text(self.text).alias("own_text"),
        ).join(locators_df.hint("shuffle_hash"), "locator")
        texts_df = materialize(
            fetched_df.withColumn("own_text", strip_whitespace(F.col("own_text")))
        )
        originals_df = texts_df.filter("locator = original").selectExpr(
            "original", "own_text AS original_text"
        )
        pairs_df = lookup_join(
            texts_df.filter("locator != original"),
            originals_df.hint("merge"),
            ["original"],
        )
        return pairs_df.filter("own_text != original_text").select(
            "locator", "own_text"
        )

    def sightings(self) -> DataFrame:
        """Return every ingested row with the `original_id` and `original` locator from its state entry.

        `own_text` is null unless the row is a hash collision with that original. `batch` is zero-based.
        """
        schema = (
            f"doc_id {self.id_type}, n_chars int, sha256 binary, locator {_LOCATOR_TYPE}, "
            f"original_id {self.id_type}, original {_LOCATOR_TYPE}, own_text string, batch bigint"
        )
        if not Folder(self.spark, self.folder).exists("sightings"):
            return self.spark.range(0).select(
                F.inline(F.array().cast(f"array<struct<{schema}>>"))
            )
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.folder}/sightings")
            .distinct()
        )

    def groups(self) -> DataFrame:
        """Return (doc_id, keep_id, group_size, kept, text_sha256, locator) for every ingested row, if any.

        Exactly one row per duplicate group is kept: the one with the most code points, with ties broken by lowest
        `doc_id` (nulls last), then by file and row. The result does not depend on micro-batch boundaries.
        """
        ingested_df = self.sightings()
        group_keys = ["original", "own_text"]
        canonical_expr = "min(struct(-n_chars, doc_id IS NULL, doc_id, locator))"
        canonical_df = ingested_df.groupBy(*group_keys).agg(
            *aliased_columns(keeper=canonical_expr, group_size="count(*)")
        )
        return lookup_join(
            ingested_df, canonical_df.hint("merge"), group_keys
        ).selectExpr(
            "doc_id",
            "keeper.doc_id AS keep_id",
            "group_size",
            "locator = keeper.locator AS kept",
            "lower(hex(sha256)) AS text_sha256",
            "locator",
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated documents with all source columns."""
        return _filter_by_locator(
            self.spark.read.parquet(self.source), self.groups().filter("kept")
        )

    def new_documents(self, batch_ids: range) -> DataFrame:
        """Return one row, with its source columns, for each text first seen in the given consecutive batches.

        This is the deduplicated stream for append-only consumers: non-overlapping ranges never return the same text
        twice. The row is chosen from the text's first batch by most code points, then lowest `doc_id` (nulls first),
        even if `groups` keeps a later row. Only the files containing the chosen rows are read.
        If there are none, the result is empty and has only the `doc_id` and text columns.
        """
        ingested_df = self.sightings()
        in_batch_range = F.col("batch").between(batch_ids.start, batch_ids.stop - 1)
        collisions_df = ingested_df.filter("own_text IS NOT NULL").withColumn(
            "brevity", -F.col("n_chars")
        )
        first_collisions_df = first_row_per_key(
            collisions_df,
            ["original", "own_text"],
            ["batch", "brevity", "doc_id", "locator"],
        )
        locators_df = materialize(
            union_all([ingested_df.filter("locator = original"), first_collisions_df])
            .filter(in_batch_range)
            .select("locator")
        )
        files = _collect_file_paths(locators_df)
        reader = self.spark.read
        return (
            _filter_by_locator(reader.parquet(*files), locators_df)
            if files
            else reader.schema(self._schema).parquet()
        )


def _filter_by_locator(docs_df: DataFrame, locators_df: DataFrame) -> DataFrame:
    join_key = temp_column_name()
    keys_df = locators_df.select(F.col("locator").alias(join_key))
    return (
        docs_df.withColumn(join_key, _row_locator(docs_df))
        .join(keys_df.hint("shuffle_hash"), join_key, "semi")
        .drop(join_key)
    )


def _collect_file_paths(locators_df: DataFrame) -> list[str]:
    return [
        _escape_glob_path(file)
        for (file,) in locators_df.select("locator.file").distinct().collect()
    ]


def _escape_glob_path(url: str) -> str:
    """Decode a file URL and escape glob metacharacters so that the reader treats it as a literal path."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(url))
