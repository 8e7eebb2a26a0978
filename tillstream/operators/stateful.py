"""Track the latest row per key in Spark's state store and emit a changelog of old and new rows.

A streaming aggregate emits only a key's new value. Totals that must retract the old value need both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_SORT_KEY_DIGITS = 16


def _encode_sort_key(expr: str) -> str:
    """Return SQL that encodes a 64-bit integer as a fixed-width string, preserving numeric order."""
    return f"lpad(hex(bigint({expr}) ^ shiftleft(1L, 63)), {_SORT_KEY_DIGITS}, '0')"


def latest_row_changelog(
    stream: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Emit (old, new) structs for each key whose latest row changes in a micro-batch; `old` is null for a new key.

    `order_by` holds non-null integer SQL expressions. Stale and duplicate rows produce no output.
    Each task pre-aggregates before the shuffle, so a hot key sends one row per Arrow batch.
    Rows pass through Python as opaque strings, which preserves nulls, decimals and extreme dates.
    """

    # Both functions are nested so that they are pickled by value and executors do not need this package.
    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latest = (
                pa.table(batch)
                .group_by("key", use_threads=False)
                .aggregate([("row", "max")])
            )
            yield from latest.select(["key", "row_max"]).rename_columns(
                ["key", "row"]
            ).to_batches()

    def update_state(
        _: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (old,), new = state.getOption or (None,), max(
            max(chunk["row"].values) for chunk in chunks
        )
        if old is None or new > old:
            state.update((new,))
            yield pd.DataFrame([(old, new)], columns=["old", "new"], dtype=object)

    encoded_row = F.concat(
        *(F.expr(_encode_sort_key(expr)) for expr in order_by),
        F.to_json(F.struct("*"), _LOSSLESS_JSON_OPTIONS),
    )
    serialized = stream.select(F.col(key).alias("key"), encoded_row.alias("row"))
    changes = (
        serialized.mapInArrow(pre_aggregate, serialized.schema.toNullable())
        .groupBy("key")
        .applyInPandasWithState(
            update_state,
            "old string, new string",
            "row string",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    json_start = F.lit(_SORT_KEY_DIGITS * len(order_by) + 1)
    return changes.select(
        *(
            F.from_json(
                F.substr(column, json_start), stream.schema, _LOSSLESS_JSON_OPTIONS
            ).alias(column)
            for column in changes.columns
        )
    )
