"""Batch and streaming message sources. Each provides (message_id, publish_time, payload)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import configure_session
from tillstream.sources.files import to_glob_pattern

TOPIC_SCHEMA = (
    "message_id bigint, publish_time timestamp, ordering_key string, payload binary"
)
# Record schema for a partitioned message bus, using the column names of Spark's Kafka connector.
RECORD_SCHEMA = (
    "key binary, value binary, timestamp timestamp, partition int, offset bigint"
)
_FILE_FORMATS = ("parquet", "orc", "avro", "json")

# Maximum input size per micro-batch, so that a large backlog is committed incrementally.
MAX_BATCH_BYTES = 64 << 30


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read message bus deliveries exported to Parquet."""
    return configure_session(spark).read.schema(TOPIC_SCHEMA).parquet(str(path))


def stream_topic(
    spark: SparkSession,
    path: str,
    batch_bytes: int = MAX_BATCH_BYTES,
    batch_files: int | None = None,
) -> DataFrame:
    """Stream deliveries exported to Parquet, oldest file first. `batch_files` overrides `batch_bytes`."""
    reader = configure_session(spark).readStream.schema(TOPIC_SCHEMA)
    if batch_files:
        reader = reader.option("maxFilesPerTrigger", batch_files)
    else:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(to_glob_pattern(path))


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read text files with one payload per line."""
    return _lines_to_messages(
        configure_session(spark).read.text(str(input_dir), recursiveFileLookup=True)
    )


def stream_lines(
    spark: SparkSession, input_dir: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream text files with one payload per line, processing each file once regardless of its age."""
    reader = configure_session(spark).readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    return _lines_to_messages(reader.text(str(input_dir), recursiveFileLookup=True))


def _lines_to_messages(lines_df: DataFrame) -> DataFrame:
    """Convert lines to messages. IDs hash the file path and content, so identical lines in a file are duplicates."""
    return lines_df.filter("octet_length(value) > 0").selectExpr(
        "xxhash64(_metadata.file_path, value) AS message_id",
        "_metadata.file_modification_time AS publish_time",
        "CAST(value AS binary) AS payload",
    )


def stream_records(
    spark: SparkSession, source_format: str, options: dict[str, str]
) -> DataFrame:
    """Stream messages from any source of Kafka-style records, such as `kafka`, or `parquet` with a `path`."""
    reader = (
        configure_session(spark).readStream.format(source_format).options(**options)
    )
    return kafka_records_to_messages(
        (
            reader.schema(RECORD_SCHEMA) if source_format in _FILE_FORMATS else reader
        ).load()
    )


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert a single topic's Kafka records to messages. Partition and offset form the ID and are also retained."""
    return records_df.selectExpr(
        "shiftleft(CAST(`partition` AS bigint), 48) ^ `offset` AS message_id",
        "`timestamp` AS publish_time",
        "coalesce(value, X'') AS payload",
        "`partition` AS bus_partition",
        "`offset` AS bus_offset",
    )


def repartition_small_input(messages_df: DataFrame) -> DataFrame:
    """Repartition a small batch input to use all cores; the shuffle is much cheaper than parsing.

    Spark already creates about one split per core for such an input, but splits without a row group are empty.
    """
    num_cores = messages_df.sparkSession.sparkContext.defaultParallelism
    num_splits = messages_df.rdd.getNumPartitions()
    return (
        messages_df.repartition(max(num_cores, num_splits))
        if num_splits < 2 * num_cores
        else messages_df
    )
