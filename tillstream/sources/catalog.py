"""External Parquet tables in the Spark catalog, whose schemas and registered partitions determine what is read.

Tables are partitioned by day and by two columns not stored in the data files. `commit_id` lets each write be
added or dropped independently. `last_load_day` is the date of a partition's latest load timestamp, so queries
for recent loads can prune older partitions. Files outside registered partitions are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from itertools import groupby, islice

from pyspark.sql import SparkSession

from tillstream.functions.sql import literal
from tillstream.model import COMMIT_METADATA_COLUMNS, BUCKET_COLUMN, Table, to_ddl

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_STATEMENT = 1000

# (table, partition, location): the location is relative to the table directory, or None to drop the partition.
# Partition names use the SHOW PARTITIONS format.
PartitionChange = tuple[str, str, str | None]


def _get_partition_columns(table: Table) -> list[str]:
    return [*filter(None, [table.day_column]), *COMMIT_METADATA_COLUMNS]


def build_partition_name(
    table: Table, day: str | None, commit_id: int, last_load_day: str | None
) -> str:
    values = {
        table.day_column: day,
        "commit_id": commit_id,
        "last_load_day": last_load_day,
    }
    return "/".join(
        f"{name}={values[name] or NULL_PARTITION}"
        for name in _get_partition_columns(table)
    )


def partition_name_sql(table: Table) -> str:
    """Return SQL for a row's partition name. It uses only partition columns, so filters on it allow pruning."""
    parts = (
        f"concat('{name}=', coalesce(string({name}), '{NULL_PARTITION}'))"
        for name in _get_partition_columns(table)
    )
    return f"concat_ws('/', {', '.join(parts)})"


def _parse_partition_values(partition: str) -> dict[str, str | None]:
    pairs = (part.split("=") for part in partition.split("/"))
    return {name: None if value == NULL_PARTITION else value for name, value in pairs}


def partition_day(partition: str) -> str | None:
    return next(
        (
            value
            for name, value in _parse_partition_values(partition).items()
            if name not in COMMIT_METADATA_COLUMNS
        ),
        None,
    )


def get_partition_commit_id(partition: str) -> int:
    return int(_parse_partition_values(partition)["commit_id"])


def get_partition_load_day(partition: str) -> str | None:
    return _parse_partition_values(partition)["last_load_day"]


def _partition_spec_sql(partition: str) -> str:
    assignments = (
        f"`{name}` = {literal(value) if value else 'null'}"
        for name, value in _parse_partition_values(partition).items()
    )
    return f"PARTITION ({', '.join(assignments)})"


@dataclass(frozen=True)
class CatalogNamespace:
    """Catalog namespace for the warehouse at `root`. Manages only tables tagged with its `identity`."""

    spark: SparkSession
    name: str
    root: str
    identity: str

    def qualified(self, table_name: str) -> str:
        return f"`{self.name}`.`{table_name}`"

    def exists(self) -> bool:
        return self.spark.catalog.databaseExists(f"`{self.name}`")

    def create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {literal(f'{self.root}/_namespace')}"
        )

    def counters(self) -> dict[str, int]:
        """Return the namespace's integer-valued properties."""
        db_info = (
            self.spark.sql(f"DESCRIBE DATABASE EXTENDED `{self.name}`").collect()
            if self.exists()
            else []
        )
        return {
            key: int(value)
            for key, value in re.findall(
                r"\((\w+),(\d+)\)", dict(db_info).get("Properties", "")
            )
        }

    def set_counters(self, counters: dict[str, int]) -> None:
        properties = ", ".join(
            f"{literal(key)} = '{value:d}'" for key, value in counters.items()
        )
        self.spark.sql(f"ALTER DATABASE `{self.name}` SET DBPROPERTIES ({properties})")

    def _properties(self, table_name: str) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table_name)}").collect()
        )

    def owns(self, table_name: str) -> bool:
        """Return whether the table exists. Raises ValueError if it exists but does not belong to this warehouse."""
        if not self.spark.catalog.tableExists(self.qualified(table_name)):
            return False
        if self._properties(table_name).get("warehouse") != self.identity:
            raise ValueError(
                f"{self.qualified(table_name)} does not belong to the warehouse at {self.root}"
            )
        return True

    def declare(self, table: Table) -> None:
        """Create an empty table if it does not exist; otherwise add any missing columns."""
        qualified_name = self.qualified(table.name)
        if self.owns(table.name):
            existing_columns = self.spark.table(qualified_name).columns
            if new_columns := {
                name: dtype
                for name, dtype in table.columns.items()
                if name not in existing_columns
            }:
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} ADD COLUMNS ({to_ddl(new_columns)})"
                )
            return
        columns = {**table.stored_columns, **COMMIT_METADATA_COLUMNS}
        if "load_timestamp" in columns:
            columns["load_timestamp"] += " DEFAULT current_timestamp()"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {qualified_name} ({to_ddl(columns)}) USING parquet
            PARTITIONED BY ({", ".join(_get_partition_columns(table))})
            {f"CLUSTERED BY ({BUCKET_COLUMN}) INTO {table.buckets:d} BUCKETS" if table.buckets else ""}
            LOCATION {literal(f"{self.root}/{table.name}")}
            TBLPROPERTIES ('warehouse' = '{self.identity}', 'buckets' = '{table.buckets:d}')"""
        )

    def declaration(self, table: Table) -> Table:
        """Return `table` with the catalog's schema and bucket count, keeping columns not yet in the catalog."""
        excluded_columns = [
            *COMMIT_METADATA_COLUMNS,
            table.day_from and table.day_column,
        ]
        catalog_dtypes = self.spark.table(self.qualified(table.name)).dtypes
        catalog_columns = {
            name: dtype
            for name, dtype in catalog_dtypes
            if name not in excluded_columns
        }
        num_buckets = (
            int(self._properties(table.name)["buckets"])
            if BUCKET_COLUMN in catalog_columns
            else 0
        )
        is_unchanged = (
            catalog_columns.items() <= table.columns.items()
            and num_buckets == table.buckets
        )
        return (
            table
            if is_unchanged
            else replace(
                table, columns=table.columns | catalog_columns, buckets=num_buckets
            )
        )

    def partitions(
        self, table: Table, days: Collection[str | None] | None = None
    ) -> list[str]:
        """List a table's partitions. If `days` is given, query the catalog for those days only."""
        if days is None or not table.day_column:
            specs = [""] if days is None or None in days else []
        else:
            specs = [
                _partition_spec_sql(f"{table.day_column}={day or NULL_PARTITION}")
                for day in days
            ]
        partition_dfs = (
            self.spark.sql(f"SHOW PARTITIONS {self.qualified(table.name)} {spec}")
            for spec in specs
        )
        return [name for df in partition_dfs for (name,) in df.collect()]

    def change_partitions(self, changes: Iterable[PartitionChange]) -> None:
        """Add and drop partitions in batches. This is idempotent and never deletes data files."""
        for (table_name, is_drop), group in groupby(
            changes, lambda change: (change[0], change[2] is None)
        ):
            while batch := list(islice(group, _PARTITIONS_PER_STATEMENT)):
                if is_drop:
                    action = "DROP IF EXISTS " + ", ".join(
                        _partition_spec_sql(partition) for _, partition, _ in batch
                    )
                else:
                    action = "ADD IF NOT EXISTS " + " ".join(
                        f"{_partition_spec_sql(partition)} LOCATION {literal(f'{self.root}/{table_name}/{location}')}"
                        for _, partition, location in batch
                    )
                self.spark.sql(f"ALTER TABLE {self.qualified(table_name)} {action}")

    def drop_tables(self) -> None:
        """Drop this warehouse's tables from the catalog. They are external, so their data files are retained."""
        for table in self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect():
            if (
                not table.isTemporary
                and self._properties(table.tableName).get("warehouse") == self.identity
            ):
                self.spark.sql(f"DROP TABLE {self.qualified(table.tableName)}")
