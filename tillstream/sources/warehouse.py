"""Catalog tables with atomic, idempotent loads.

Each write is staged in a new directory that is invisible to readers. Once all writes in a transaction succeed,
they are committed and their directories are registered as partitions in the Spark catalog. Reads are plain table
scans whose plans do not grow with the number of loads. A retried load is skipped if it is already committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.sql import literal, aliased_columns, is_in
from tillstream.model import (
    COMMIT_METADATA_COLUMNS,
    DECLARED_TABLES,
    Table,
    table_named,
)
from tillstream.session import configure_session, run_in_parallel, new_scratch_path
from tillstream.sources.catalog import (
    NULL_PARTITION,
    CatalogNamespace,
    PartitionChange,
    get_partition_commit_id,
    partition_day,
    build_partition_name,
    partition_name_sql,
)
from tillstream.sources.commit_log import VERSION, CommitLog, Marks
from tillstream.sources.files import Folder
from tillstream.sources.table_files import conform_to_schema, write_table_files

# Day partition values as ISO dates, with None for the null partition.
Days = Collection[str | None]
# Callback that receives the error for each failed sink and returns whether to retry those sinks.
Retry = Callable[[dict[str, Exception]], bool]


class LoadId(NamedTuple):
    """Idempotency key for a load. Numbers increase within each source, like micro-batch IDs."""

    source: str
    number: int = 0


class WriteResult(NamedTuple):
    """A write's output directory, relative to the table directory, and the latest load date for each day written."""

    folder: str
    last_load_days: dict[str | None, str | None]


class ConcurrentRewriteError(RuntimeError):
    """Another job rewrote a table that this transaction read. Nothing was committed; rerun the job."""


def collect_distinct_days(df: DataFrame, day_expr: str) -> set[str | None]:
    """Collect the distinct values of a date expression. Dates have low cardinality, so the result is small."""
    return {
        row.day
        for row in df.select(*aliased_columns(day=day_expr))
        .distinct()
        .selectExpr("string(day) AS day")
        .collect()
    }


def _day_filter_sql(table: Table, days: Days) -> str:
    column = table.day_column or table.day
    dates = ", ".join(f"DATE '{day}'" for day in sorted(filter(None, days)))
    return f"{f'{column} IN ({dates})' if dates else 'false'} OR {f'{column} IS NULL' if None in days else 'false'}"


@dataclass(frozen=True)
class Snapshot:
    """The commit state at a point in time, with read access to the tables.

    DataFrames reflect the catalog at execution time. A transaction's snapshot is `pinned`: reads exclude
    later commits, and the transaction fails if one of those commits rewrote a table in `tables_read`.
    """

    log: CommitLog
    namespace: CatalogNamespace | None
    marks: Marks
    pinned: bool = False
    tables_read: set[str] = field(default_factory=set)

    @property
    def version(self) -> int:
        return self.marks.get(VERSION)

    def last_number(self, source: str) -> int:
        """Return the source's latest committed load number, or -1 if there is none."""
        return self.marks.get(f"load {source}", -1)

    def has(self, load_id: LoadId) -> bool:
        return self.last_number(load_id.source) >= load_id.number

    def last_change(self, table: Table) -> int:
        """Return the version of the latest commit that modified the table, or 0 if the table does not exist."""
        return self.marks.get(f"changed {table.name}")

    def last_rewrite(self, table_name: str) -> int:
        return self.marks.get(f"rewrote {table_name}")

    def widened(self, table: Table) -> Table:
        """Return the table definition with its evolved catalog schema, so that rewrites preserve added columns."""
        return self.namespace.declaration(table) if self.last_change(table) else table

    def _catalog_table(self, table: Table) -> DataFrame:
        if self.last_change(table):
            return self.log.spark.table(self.namespace.qualified(table.name))
        return self.log.spark.sql("SELECT NULL WHERE false").select()

    def lacks(self, table: Table) -> bool:
        """Return whether the table or any of its columns is missing from the catalog."""
        return not table.columns.keys() <= set(self._catalog_table(table).columns)

    def scan(self, table: Table, days: Days | None = None, since: int = 0) -> DataFrame:
        """Read a table like `read`, but include the commit metadata columns."""
        self.tables_read.add(table.name)
        df = self._catalog_table(table)
        existing = df.columns
        columns = {**table.stored_columns, **COMMIT_METADATA_COLUMNS}
        df = df.selectExpr(
            *(
                (
                    f"`{name}`"
                    if name in existing
                    else f"CAST(NULL AS {dtype}) AS `{name}`"
                )
                for name, dtype in columns.items()
            )
        )
        # Spark estimates table size only during partition pruning, so always apply a partition filter.
        df = df.filter(
            f"commit_id > {since}"
            + (f" AND commit_id <= {self.version}" if self.pinned else "")
        )
        return df if days is None else df.filter(_day_filter_sql(table, days))

    def read(
        self, table: Table | str, days: Days | None = None, since: int = 0
    ) -> DataFrame:
        """Read rows committed after version `since`, optionally limited to `days`. A missing table reads as empty."""
        table = self.widened(table_named(table)) if isinstance(table, str) else table
        return self.scan(table, days, since).drop(*COMMIT_METADATA_COLUMNS)

    def partitions(self, table: Table, days: Days | None = None) -> list[str]:
        self.tables_read.add(table.name)
        catalog_partitions = (
            self.namespace.partitions(table, days) if self.last_change(table) else []
        )
        return [
            partition
            for partition in catalog_partitions
            if get_partition_commit_id(partition) <= self.version
        ]

    def partitions_with(
        self, table: Table, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the partitions containing at least one row that passes `filter_rows`."""
        matched_df = filter_rows(self.scan(table)).selectExpr(partition_name_sql(table))
        return sorted(partition for (partition,) in matched_df.distinct().collect())

    def read_partitions(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the rows in the given partitions, which a rewrite of those partitions would replace."""
        df = self.scan(table, set(map(partition_day, partitions)))
        return df.filter(is_in(partition_name_sql(table), partitions or [""])).drop(
            *COMMIT_METADATA_COLUMNS
        )

    def days_rewritten(self, table: Table, since: int) -> set[str | None]:
        """Return the days that had partitions dropped after version `since` and may therefore have lost rows."""
        if self.last_rewrite(table.name) <= since:
            return set()
        dropped_df = self.log.changes(since).filter(
            f"table_name = {literal(table.name)} AND folder IS NULL"
        )
        prefixes_df = dropped_df.selectExpr(
            "substring_index(`partition`, '/', 1)"
        ).distinct()
        return {partition_day(prefix) for (prefix,) in prefixes_df.collect()}


class _PendingWrite(NamedTuple):
    table: Table
    rows: DataFrame
    drops: frozenset[str]


class Transaction:
    """Collects the writes for one commit. `stored` is the snapshot taken when the transaction began.

    Data that does not match its table's schema raises `SchemaMismatchError` before anything is written.
    After a failure, `failures` maps each failed table write or side job to its error.
    """

    def __init__(self, snapshot: Snapshot, load_id: LoadId | None):
        self.stored = snapshot
        self.load = load_id
        self.writes: dict[str, _PendingWrite] = {}
        self.created: dict[str, Table] = {}
        self.side_jobs: dict[str, Callable[[], object]] = {}
        self.failures: dict[str, Exception] = {}
        self._cached: list[DataFrame] = []

    def create(self, table: Table) -> None:
        """Create an empty table, or add missing columns if it exists. New columns are null for existing rows."""
        if table.buckets and table.buckets != self.stored.widened(table).buckets:
            raise ValueError(
                f"table {table.name} exists, and its buckets cannot be changed"
            )
        if self.stored.lacks(table):
            self.created[table.name] = table

    def append(self, table: Table | str, df: DataFrame) -> None:
        self.replace_partitions(
            table_named(table) if isinstance(table, str) else table, df, ()
        )

    def replace(self, table: Table, df: DataFrame, days: Days | None = None) -> None:
        """Overwrite the whole table, or only the given days, with `df`."""
        self.replace_partitions(table, df, self.stored.partitions(table, days))

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[str]
    ) -> None:
        target = self.stored.widened(table)
        write = _PendingWrite(
            target, conform_to_schema(df, target, table), frozenset(partitions)
        )
        if prior_write := self.writes.get(table.name):
            write = _PendingWrite(
                target,
                prior_write.rows.unionByName(write.rows),
                prior_write.drops | write.drops,
            )
        self.writes[table.name] = write

    def alongside(self, sink: str, job: Callable[[], object]) -> None:
        """Register an idempotent job to run in parallel with the writes. It must succeed before the commit."""
        self.side_jobs[sink] = job

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame shared by several writes until the transaction ends."""
        self._cached.append(df.persist())
        return df

    def release(self) -> None:
        for df in reversed(self._cached):
            df.unpersist()


class Warehouse:
    """The tables under one root directory. Each is created from its definition on first write.

    Concurrent commits from multiple processes are safe if renaming onto an existing file fails, as on HDFS.
    On other file systems, use a single writer process at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.folder = Folder(spark, root)
        self.log = CommitLog(spark, self.folder)
        # Directories written by this instance. It must not delete any others.
        self.own_folders: set[str] = set()

    def snapshot(self) -> Snapshot:
        return Snapshot(self.log, *self.log.catch_up())

    def read(self, table: Table | str, days: Days | None = None) -> DataFrame:
        return self.snapshot().read(table, days)

    def create_tables(
        self, tables: Iterable[Table] = DECLARED_TABLES, namespace: str | None = None
    ) -> str:
        """Create any missing tables and return the namespace name to use in SQL queries.

        The name is generated unless `namespace` is given, which is only needed once. It is persisted at the
        warehouse root, so later sessions register the tables under the same name.
        """
        if namespace and not (namespace.isascii() and namespace.isidentifier()):
            raise ValueError(f"not a usable namespace name: {namespace!r}")
        tables = list(tables)
        with self.update() as txn:
            for table in tables:
                txn.create(table)
        if namespace:
            for table in tables:
                self.log.namespace(namespace).owns(table.name)
            self.log.rename_namespace(namespace)
        return self.log.namespace().name

    @contextmanager
    def update(
        self, load_id: LoadId | None = None, should_retry: Retry | None = None
    ) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, unless the block raises or `load_id` is already committed.

        Failed writes are retried while `should_retry` returns True. Retries reuse cached data and completed writes.
        """
        txn = Transaction(replace(self.snapshot(), pinned=True), load_id)
        try:
            yield txn
            if not (txn.writes or txn.created) or (load_id and txn.stored.has(load_id)):
                return
            write_results = self._write_all(txn, should_retry)
        finally:
            txn.release()
        self._commit(txn, write_results)

    def write_files(self, table: Table, df: DataFrame) -> WriteResult:
        """Write conformed rows to a new directory without registering any partitions."""
        # The "w" prefix stops Spark from inferring a numeric type for the ID.
        subdir = f"write_id=w{uuid.uuid4().hex}"
        self.own_folders.add(f"{table.name}/{subdir}")
        namespace = self.log.namespace().name if table.buckets else None
        return WriteResult(
            subdir,
            write_table_files(
                table, df, self.folder.path(f"{table.name}/{subdir}"), namespace
            ),
        )

    def _write_all(
        self, txn: Transaction, should_retry: Retry | None
    ) -> dict[str, WriteResult]:
        """Run all writes and side jobs. On final failure, delete completed writes so restarts don't fill the disk."""
        results = {}

        def run_job(sink: str, job: Callable[[], object]) -> None:
            try:
                results[sink] = job()
            except Exception as error:
                txn.failures[sink] = error

        write_jobs = {
            name: partial(self.write_files, write.table, write.rows)
            for name, write in txn.writes.items()
        }
        jobs_by_sink = write_jobs | txn.side_jobs
        run_in_parallel(
            self.spark, (partial(run_job, *job) for job in jobs_by_sink.items())
        )
        while txn.failures and should_retry and should_retry(txn.failures):
            failed_sinks = list(txn.failures)
            txn.failures.clear()
            run_in_parallel(
                self.spark,
                (partial(run_job, sink, jobs_by_sink[sink]) for sink in failed_sinks),
            )
        write_results = {name: results[name] for name in write_jobs if name in results}
        if txn.failures:
            with suppress(Py4JJavaError):
                for name, (subdir, _) in write_results.items():
                    self.folder.remove(f"{name}/{subdir}")
            raise next(iter(txn.failures.values()))
        return write_results

    def _commit(self, txn: Transaction, write_results: dict[str, WriteResult]) -> None:
        """Commit the next version using optimistic concurrency, retrying if another process commits first."""
        tables = txn.created | {name: write.table for name, write in txn.writes.items()}
        with self.log.lock:
            while True:
                latest = self.snapshot()
                if txn.load and latest.has(txn.load):
                    return
                for name in txn.stored.tables_read:
                    if latest.last_rewrite(name) > txn.stored.version:
                        raise ConcurrentRewriteError(
                            f"table {name} was rewritten by another job"
                        )
                version, changes = latest.version + 1, []
                marks = {
                    VERSION: version,
                    **{f"changed {name}": version for name in tables},
                }
                marks |= {
                    f"rewrote {name}": version
                    for name, write in txn.writes.items()
                    if write.drops
                }
                marks |= (
                    {f"load {txn.load.source}": txn.load.number} if txn.load else {}
                )
                for name, (table, _, dropped_partitions) in txn.writes.items():
                    changes += _iter_added_partitions(
                        table, write_results[name], version
                    )
                    changes += [
                        (name, partition, None)
                        for partition in sorted(dropped_partitions)
                    ]
                schema_updates = [
                    latest.widened(table)
                    for table in tables.values()
                    if latest.lacks(table)
                ]
                if self.log.append(marks, schema_updates, changes):
                    return


def _iter_added_partitions(
    table: Table, write_result: WriteResult, version: int
) -> Iterator[PartitionChange]:
    for day, last_load_day in write_result.last_load_days.items():
        day_suffix = (
            f"/{table.day_column}={day or NULL_PARTITION}" if table.day_column else ""
        )
        yield table.name, build_partition_name(
            table, day, version, last_load_day
        ), write_result.folder + day_suffix


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a temporary warehouse in shared storage. Its tables are dropped on exit, so materialize results first."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    try:
        yield warehouse
    finally:
        if namespace := warehouse.snapshot().namespace:
            spark.sql(f"DROP DATABASE `{namespace.name}` CASCADE")
