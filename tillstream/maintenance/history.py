"""Time travel and rollback for the loaded tables.

Loads are append-only, so a table's past state is the set of rows loaded up to that time. Compaction
and rollback do delete rows, so history is only guaranteed within a limited horizon.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from tillstream.functions.sql import to_utc, literal
from tillstream.model import LOADED_TABLES, Table
from tillstream.operators.groups import union_all
from tillstream.session import run_in_parallel
from tillstream.sources.tables import Tables, loaded_after_sql
from tillstream.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    collect_distinct_days,
)
from tillstream.streaming.microbatch import SEEN_MESSAGES

TIME_TRAVEL_HORIZON = timedelta(days=7)


def _as_of_predicate(as_of: datetime, now: datetime | None, horizon: timedelta) -> str:
    now = to_utc(now) if now else datetime.now(UTC)
    if to_utc(as_of) < now - horizon:
        raise ValueError(f"{as_of} is more than {horizon} before {now}")
    return f"load_timestamp <= {literal(as_of)}"


def rows_as_of(
    df: DataFrame,
    as_of: datetime,
    now: datetime | None = None,
    horizon: timedelta = TIME_TRAVEL_HORIZON,
) -> DataFrame:
    """Return the rows loaded at or before `as_of`, which must be within the time travel horizon."""
    return df.filter(_as_of_predicate(as_of, now, horizon))


def rows_added_between(
    df: DataFrame,
    after: datetime,
    through: datetime,
    now: datetime | None = None,
    horizon: timedelta = TIME_TRAVEL_HORIZON,
) -> DataFrame:
    """Return the rows loaded in the interval (`after`, `through`]. Adjacent intervals never overlap."""
    if to_utc(through) < to_utc(after):
        raise ValueError(f"the range from {after} to {through} runs backwards")
    return rows_as_of(df, through, now, horizon).filter(
        f"NOT {_as_of_predicate(after, now, horizon)}"
    )


def read_changes(
    source: Tables,
    table: Table,
    after: datetime,
    through: datetime,
    now: datetime | None = None,
) -> DataFrame:
    """Apply `rows_added_between` to a stored table. Cost scales with recent loads, not the table's full history."""
    return rows_added_between(
        source.loaded_after(source.snapshot.widened(table), after), after, through, now
    )


def roll_back(
    warehouse: Warehouse,
    as_of: datetime,
    now: datetime | None = None,
    horizon: timedelta = TIME_TRAVEL_HORIZON,
) -> None:
    """Atomically delete the rows loaded after `as_of` from all five tables.

    Only affected partitions are rewritten, and the deleted rows remain in the archive. The loader's
    checkpoint is not reset: to reprocess the same messages, start the loader with a new checkpoint.
    """
    keep_predicate = _as_of_predicate(as_of, now, horizon)
    with warehouse.update() as update:
        tables = [update.stored.widened(table) for table in LOADED_TABLES]
        partition_scans = (
            partial(
                update.stored.partitions_with,
                table,
                lambda df: df.filter(loaded_after_sql(as_of)),
            )
            for table in tables
        )
        deleted_dfs = []
        for table, partitions in zip(
            tables, run_in_parallel(warehouse.spark, partition_scans), strict=True
        ):
            if partitions:
                df = update.stored.read_partitions(table, partitions)
                update.replace_partitions(table, df.filter(keep_predicate), partitions)
                deleted_dfs.append(df.filter(f"NOT {keep_predicate}"))
        if deleted_dfs and update.stored.last_change(SEEN_MESSAGES):
            _remove_seen_messages(
                update,
                union_all(df.select(*SEEN_MESSAGES.columns) for df in deleted_dfs),
            )


def _remove_seen_messages(update: Transaction, messages: DataFrame) -> None:
    """Remove messages from the loader's deduplication state so they can be ingested again."""
    messages = update.keep(messages.distinct())
    days = collect_distinct_days(messages, SEEN_MESSAGES.day)
    remaining_df = update.stored.read(SEEN_MESSAGES, days).join(
        messages, list(SEEN_MESSAGES.columns), "left_anti"
    )
    update.replace(SEEN_MESSAGES, remaining_df, days)


def read_event_range(
    snapshot: Snapshot, table: Table, start: datetime, end: datetime
) -> DataFrame:
    """Read the rows with `timestamp` in [`start`, `end`), pruning partitions outside those days."""
    first_day = to_utc(start).date()
    last_day = (to_utc(end) - timedelta(microseconds=1)).date()
    df = snapshot.read(table).filter(
        f"{table.day_column} BETWEEN {literal(first_day)} AND {literal(last_day)}"
    )
    return df.filter(f"timestamp >= {literal(start)} AND timestamp < {literal(end)}")
