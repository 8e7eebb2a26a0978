"""Helpers for running NumPy and Arrow code on text inside Spark tasks, in slices of bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.session import materialize

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 1 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure_workers() -> None:
    """Limit the Arrow batch size and add this package to the PYTHONPATH of local Python workers."""
    spark = SparkSession.active()
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 * SLICE_BYTES))
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def iter_slices(values: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start index, slice) for slices of about SLICE_BYTES. A single value is never split, however long."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(sizes.to_numpy() + 16) // SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    for start, end in zip(bounds, bounds[1:], strict=False):
        yield start, values[start:end]


def apply_slice_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column
) -> Column:
    """Apply `func` to slices of `column` as an Arrow UDF. The column must not contain nulls."""
    configure_workers()

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(values) for _, values in iter_slices(batch)])

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in each filter and column that uses it.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(column)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Configure the Python workers, then apply `func` with `mapInArrow`."""
    configure_workers()
    return df.mapInArrow(func, schema)


def record(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(np.concatenate(arrays), np.cumsum([0, *map(len, arrays)]))


def flatten_list_array(list_array: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements of a list array slice and the zero-based offsets of its lists."""
    offsets = list_array.offsets.to_numpy()
    return list_array.flatten(), offsets - offsets[0]


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of a string or binary array slice and the zero-based offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integers of the half-open ranges [start, end) into one array."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(ends - np.cumsum(sizes), sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finalizer, which is a bijection."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and let Spark clean up its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
