"""Merge per-batch partitions into daily partitions, and check partition integrity.

Every batch adds a partition for each table and day it writes to. Once a load day ends, its partitions are
merged into one per table and day. Catalog size and files scanned per lookup then scale with the number of days
rather than with load frequency. Each row is rewritten once, and no rows are modified or dropped.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tillstream.functions.sql import literal, aliased_columns, total
from tillstream.ingest.loader import BATCH_LOG
from tillstream.model import COMMIT_METADATA_COLUMNS, LOADED_TABLES, REJECTS, Table
from tillstream.operators.groups import union_all
from tillstream.sources.catalog import (
    get_partition_commit_id,
    partition_day,
    get_partition_load_day,
    partition_name_sql,
)
from tillstream.sources.warehouse import Snapshot, Warehouse
from tillstream.streaming.microbatch import SEEN_MESSAGES, StreamFailure
from tillstream.streaming.supervision import RunLog

# Tables that each loader batch may append to.
BATCH_TABLES = (*LOADED_TABLES, REJECTS, BATCH_LOG, SEEN_MESSAGES)
MERGE_LABEL = "merge"


def _merge_watermark(snapshot: Snapshot, table: Table) -> int:
    """Return the commit id to merge after: 0, or the last rewrite if no load timestamp distinguishes load days."""
    return 0 if "load_timestamp" in table.columns else snapshot.last_rewrite(table.name)


def _find_fragmented_partitions(
    snapshot: Snapshot, table: Table
) -> dict[str | None, list[str]]:
    """Return partitions that share a load day and partition day with another partition, grouped by load day."""
    groups = defaultdict(list)
    watermark = _merge_watermark(snapshot, table)
    for partition in snapshot.partitions(table):
        if get_partition_commit_id(partition) > watermark:
            groups[get_partition_load_day(partition), partition_day(partition)].append(
                partition
            )
    fragmented = defaultdict(list)
    for (load_day, _), partitions in groups.items():
        if len(partitions) > 1:
            fragmented[load_day] += partitions
    return fragmented


def merge_loads(
    warehouse: Warehouse,
    tables: Iterable[Table] = BATCH_TABLES,
    before: date | None = None,
) -> None:
    """Merge the partitions of each load day earlier than `before` (default: today). Rerunning is a no-op.

    Load days are kept separate so queries for recent loads still skip older files. Each has its own commit, so a
    large backlog is processed incrementally and a failure loses at most one day's merge. Safe to run during loads.
    """
    tables, snapshot = list(tables), warehouse.snapshot()
    cutoff_day = (before or datetime.now(UTC).date()).isoformat()
    load_days = {
        load_day or ""
        for table in tables
        for load_day in _find_fragmented_partitions(snapshot, table)
    }
    for load_day in sorted(day for day in load_days if day < cutoff_day):
        load_day_predicate = (
            f"last_load_day = DATE {literal(load_day)}"
            if load_day
            else "last_load_day IS NULL"
        )
        with warehouse.update() as update:
            for table in map(update.stored.widened, tables):
                if partitions := _find_fragmented_partitions(update.stored, table)[
                    load_day or None
                ]:
                    days, watermark = set(
                        map(partition_day, partitions)
                    ), _merge_watermark(update.stored, table)
                    df = (
                        update.stored.scan(table, days, watermark)
                        .filter(load_day_predicate)
                        .drop(*COMMIT_METADATA_COLUMNS)
                    )
                    update.replace_partitions(table, df, partitions)


@dataclass
class DailyMerge:
    """Loader `after_batch` callback that merges earlier load days after the first batch of each day.

    A failed merge must not block ingestion, so it is logged under the `merge` sink and retried after the next batch.
    """

    warehouse: Warehouse
    merged_before: date | None = None

    def __call__(self, today: date | None = None) -> None:
        today = today or datetime.now(UTC).date()
        if today == self.merged_before:
            return
        try:
            merge_loads(self.warehouse, before=today)
            self.merged_before = today
        except Exception as error:
            RunLog(self.warehouse).note_failure(
                StreamFailure(error, sink=MERGE_LABEL), in_a_row=1, pause=0.0
            )


def partition_health(snapshot: Snapshot, tables: Iterable[Table]) -> DataFrame:
    """Return `partitions`, `row_count`, `lost_partitions` and `misfiled_rows` per table and `partition_day`.

    Partitions are never written empty, so an empty one has missing files, which Spark silently reads as no rows.
    A row is misfiled if its day or load time is inconsistent with its partition, so partition pruning skips it.
    Only those date and time columns are read. Missing or empty tables are omitted from the result.
    """

    def check_partition_assignment(table: Table) -> DataFrame:
        conditions = [
            f"{table.day_column} <=> {table.day_from}" if table.day_from else "true"
        ]
        if "load_timestamp" in table.columns:
            conditions.append(
                "(load_timestamp IS NULL OR (to_date(load_timestamp) <= last_load_day) IS TRUE)"
            )
        catalog_partition_dfs = []
        if snapshot.last_change(table):
            spark = snapshot.log.spark
            qualified_name = snapshot.namespace.qualified(table.name)
            # Refresh so Spark does not reuse the cached file listing from an earlier read.
            spark.catalog.refreshTable(qualified_name)
            catalog_partition_dfs.append(spark.sql(f"SHOW PARTITIONS {qualified_name}"))
        df = snapshot.scan(table).select(
            *aliased_columns(
                partition=partition_name_sql(table), is_filed=" AND ".join(conditions)
            )
        )
        return union_all([df, *catalog_partition_dfs]).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )

    partition_stats = (
        union_all(map(check_partition_assignment, tables))
        .groupBy("table_name", "partition")
        .agg(
            *aliased_columns(
                row_count="count(is_filed)", misfiled_rows="count_if(NOT is_filed)"
            )
        )
    )
    day_expr = "try_cast(regexp_extract(`partition`, '=([^/]*)/commit_id=', 1) AS date)"
    return partition_stats.groupBy(
        "table_name", *aliased_columns(partition_day=day_expr)
    ).agg(
        *aliased_columns(
            partitions="count(*)",
            row_count=total("row_count"),
            lost_partitions="count_if(row_count = 0)",
            misfiled_rows=total("misfiled_rows"),
        )
    )
