"""Spark session configuration, shared scratch storage and concurrent job execution."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    # Use UTC for day and week boundaries and for timestamps without a time zone.
    "spark.sql.session.timeZone": "UTC",
    # Duplicate JSON keys are valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default type, INT96, has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE size the partitions of cached micro-batches by data volume.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # With the 1 MB default, a single task would write every date partition of a small batch.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    # Keep unbounded streaming state on disk and checkpoint it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise RocksDB preallocates 4 MB of disk per partition, regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A single micro-batch overflows the default codegen cache, which would force a full recompile on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings required by the jobs to an existing session."""
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    # Run partition discovery with one task per core rather than one per directory.
    spark.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        max(spark.sparkContext.defaultParallelism, 8),
    )
    return spark


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession and configure it for the jobs."""
    # Local tasks share the driver heap, and the 1 GB default is too small. Explicit memory settings take precedence.
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "4g")
    builder = SparkSession.builder.appName("tillstream").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def _get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{_get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet in shared storage and read them back, so they are computed once and survive executor loss.

    Reading from files gives the optimizer actual size statistics. A checkpoint would inherit the upstream
    plan's size estimate, which compounds in iterative joins until the planner spends minutes computing it.

    The result is read with `spark` if given, otherwise with the DataFrame's own session. Note that the
    session of a stateful micro-batch has adaptive query execution (AQE) disabled.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
