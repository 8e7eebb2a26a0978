"""Import rows into the declared table layout, and compact and vacuum tables after many small loads."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.sql import literal, aliased_columns
from tillstream.model import (
    ACTIVITY_COLUMNS,
    COMMIT_METADATA_COLUMNS,
    LOADED_TABLES,
    MOVEMENT_COLUMNS,
    ROW_KEY_BY_TABLE,
    Table,
)
from tillstream.operators.groups import first_row_per_key, union_all
from tillstream.sources.catalog import partition_day
from tillstream.sources.tables import Tables, loaded_after_sql
from tillstream.sources.warehouse import Days, LoadId, Snapshot, Warehouse

# For tables with an event time: the deduplication key, and the sort order that decides which duplicate to keep.
_RESEND_DEDUP_SPECS = {
    "inventory": (MOVEMENT_COLUMNS, ("load_timestamp", "batch_id")),
    "user_activity": (
        ACTIVITY_COLUMNS,
        ("load_timestamp", "batch_id", "user_activity_id"),
    ),
}


def import_tables(
    warehouse: Warehouse, source: Tables, tables: Iterable[Table]
) -> None:
    """Copy exported tables into the warehouse unchanged. The import is idempotent."""
    tables = list(tables)
    table_names = ",".join(sorted(table.name for table in tables))
    with warehouse.update(LoadId(f"import {table_names} from {source.root}")) as update:
        for table in tables:
            update.append(table, source.read(table))


def describe_tables(
    spark: SparkSession, namespace: str, tables: Iterable[Table]
) -> DataFrame:
    """Return the data type, table row count and non-null count for each data column of the catalog tables."""

    def profile_table(table: Table) -> DataFrame:
        derived_columns = table.stored_columns.keys() - table.columns
        df = spark.table(f"`{namespace}`.`{table.name}`").drop(
            *COMMIT_METADATA_COLUMNS, *derived_columns
        )
        stats_exprs = (
            f"struct('{table.name}', '{name}', '{dtype}', count(*), count(`{name}`))"
            for name, dtype in df.dtypes
        )
        stats_df = df.selectExpr(
            f"array({', '.join(stats_exprs)}) AS figures"
        ).selectExpr("inline(figures)")
        return stats_df.toDF(
            "table_name", "column_name", "data_type", "row_count", "non_null"
        )

    return union_all(map(profile_table, tables))


def deduplicate_rows(table: Table, df: DataFrame) -> DataFrame:
    """Drop duplicates from retried writes, and keep only the earliest load of resent inventory and activity events.

    Tables other than the five loaded tables, such as the quarantine and the batch log, are returned unchanged.
    """
    if table.name not in ROW_KEY_BY_TABLE:
        return df
    dedup_keys, order_by = _RESEND_DEDUP_SPECS.get(
        table.name, ([ROW_KEY_BY_TABLE[table.name]], ())
    )
    return first_row_per_key(df.select(*table.columns), dedup_keys, order_by)


def compact(
    warehouse: Warehouse,
    tables: Iterable[Table] = LOADED_TABLES,
    days: Days | None = None,
    loaded_after: datetime | None = None,
) -> None:
    """Deduplicate tables, optionally limited to `days`, and rewrite them into a small number of clustered files.

    For incremental runs, pass the previous run's time as `loaded_after` to rewrite only partitions affected by
    later loads. Readers see the old rows until the commit, and concurrently loaded rows are preserved.
    """
    with warehouse.update() as update:
        for table in map(update.stored.widened, tables):
            partitions = set(update.stored.partitions(table, days))
            if loaded_after and "load_timestamp" in table.columns:
                partitions &= set(
                    _partitions_with_new_duplicates(update.stored, table, loaded_after)
                )
            if partitions:
                df = update.stored.read_partitions(table, partitions)
                update.replace_partitions(
                    table, deduplicate_rows(table, df), partitions
                )


def _partitions_with_new_duplicates(
    snapshot: Snapshot, table: Table, loaded_after: datetime
) -> list[str]:
    """Return partitions with rows newer than `loaded_after` or their duplicates, which share a day or load time."""
    recent_partitions = snapshot.partitions_with(
        table, lambda df: df.filter(loaded_after_sql(loaded_after))
    )
    return (
        snapshot.partitions(table, set(map(partition_day, recent_partitions)))
        if table.day_column
        else recent_partitions
    )


def vacuum_superseded(
    warehouse: Warehouse,
    tables: Iterable[Table],
    written_before: datetime | None = None,
) -> list[str]:
    """Delete directories written by this `Warehouse` instance that no partition references.

    Directories written by other runs are never deleted; their paths are returned for their owner to expire.
    Uncommitted writes also appear unreferenced, so while any job is writing to the tables, set `written_before`
    to a time before its current write began. Directories containing a newer file are skipped.
    """
    root = warehouse.folder
    table_paths = [root.path(table.name) for table in tables if root.exists(table.name)]
    files = warehouse.spark.read.format("binaryFile").load(
        table_paths, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    by_folder = files.groupBy(
        *aliased_columns(
            folder=f"regexp_replace(substring(path, {len(root.root) + 2}), '/[^/]*$', '')"
        )
    )
    is_old = (
        f"modificationTime < {literal(written_before)}" if written_before else "true"
    )
    folders = (
        by_folder.agg(*aliased_columns(is_old=f"bool_and({is_old})"))
        .filter("is_old")
        .select("folder")
    )
    if warehouse.snapshot().version:
        folders = folders.subtract(
            warehouse.log.changes().selectExpr("concat(table_name, '/', folder)")
        )
    unowned_paths = []
    for (folder,) in folders.collect():
        if "/".join(folder.split("/")[:2]) in warehouse.own_folders:
            root.remove(folder)
        else:
            unowned_paths.append(root.path(folder))
    return sorted(unowned_paths)
