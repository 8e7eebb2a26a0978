"""Incremental writes whose cost scales with the incoming rows rather than the size of the target table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillstream.functions.sql import aliased_columns, named_struct, total
from tillstream.model import Table
from tillstream.operators.groups import last_row_per_key, union_all
from tillstream.operators.joins import lookup_join
from tillstream.sources.warehouse import (
    Days,
    Snapshot,
    Transaction,
    collect_distinct_days,
)

_NUM_BUCKETS = 4096


def insert_if_absent(
    txn: Transaction,
    target: Table,
    df: DataFrame,
    keys: Sequence[str] | None = None,
    convert: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Append and return the rows whose `keys` (default: all columns of `target`) are not yet in `target`.

    `df` must be unique on the keys. Duplicates fall on the same day as the original row, so only
    the day partitions present in `df` are scanned.

    The result is cached. If `convert` is given, the converted rows are cached instead, so a caller that needs
    them does not cache a second copy. `convert` must preserve every row and the columns of `target`.
    """
    keys = list(keys or target.columns)
    if txn.stored.last_change(target):
        existing_keys = txn.stored.read(
            target, collect_distinct_days(txn.keep(df), target.day)
        ).select(*keys)
        df = lookup_join(df, existing_keys, keys, "left_anti")
    new_rows = txn.keep(convert(df) if convert else df)
    txn.append(target, new_rows.select(*target.columns))
    return new_rows


class MergeOnReadTable:
    """A merge-on-read table with one current row per key, updated by appending changed rows.

    Each row records the `revision` that wrote it, and reads return the latest revision per key. Files are sorted
    by a hash bucket of the `found_by` columns, so point lookups skip most files. The `found_by` columns and
    the day must be functionally dependent on the key. `tidy` compacts away superseded and deleted rows.
    """

    def __init__(
        self,
        name: str,
        keys: dict[str, str],
        values: dict[str, str],
        found_by: Sequence[str] | None = None,
        day_from: str | None = None,
    ):
        self.name = name
        self.keys = keys
        self.values = values
        self.found_by = tuple(found_by or keys)
        self._bucket = (
            f"int(pmod(xxhash64({', '.join(self.found_by)}), {_NUM_BUCKETS}))"
        )
        columns = {
            **keys,
            **values,
            "bucket": "int",
            "revision": "bigint",
            "is_removed": "boolean",
        }
        self.table = Table(
            name, columns, ("bucket", *self.found_by), day_from and "day", day_from
        )

    def _current(self, revisions: DataFrame) -> DataFrame:
        latest = last_row_per_key(
            revisions.select(*self.keys, "revision", "is_removed", *self.values),
            [*self.keys],
            ["revision"],
        )
        return latest.filter("NOT is_removed").select(*self.keys, *self.values)

    def read(self, snapshot: Snapshot, days: Days | None = None) -> DataFrame:
        return self._current(snapshot.read(self.table, days))

    def find(
        self,
        txn: Transaction,
        lookup_keys: DataFrame,
        days: Days | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Return the current rows that match `lookup_keys` on the `found_by` columns.

        `where` is an additional scan filter and may reference only the key columns and the day.
        """
        revisions = txn.stored.read(self.table, days).filter(where)
        if txn.stored.last_change(self.table):
            lookup_keys = lookup_keys.select(*self.found_by).distinct()
            buckets = [
                bucket
                for (bucket,) in lookup_keys.selectExpr(self._bucket)
                .distinct()
                .collect()
            ]
            candidates = revisions.filter(
                f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})"
            )
            revisions = lookup_join(candidates, lookup_keys, self.found_by, "left_semi")
        return self._current(revisions)

    def put(
        self, txn: Transaction, df: DataFrame, delete_condition: str = "false"
    ) -> None:
        """Upsert `df`, which must have one row per key. Call at most once per transaction."""
        metadata_columns = aliased_columns(
            bucket=self._bucket,
            revision=f"{txn.stored.version + 1}L",
            is_removed=delete_condition,
        )
        txn.append(self.table, df.select(*self.keys, *self.values, *metadata_columns))

    def swap(self, txn: Transaction, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Replace the current rows `old_rows` with `new_rows`, writing only the differences."""
        value_struct = named_struct(
            {
                name: f"CAST(`{name}` AS {data_type})"
                for name, data_type in self.values.items()
            }
        )
        combined = union_all(
            [
                old_rows.selectExpr(*self.keys, f"{value_struct} AS old"),
                new_rows.selectExpr(*self.keys, f"{value_struct} AS new"),
            ]
        )
        changed = (
            combined.groupBy(*self.keys)
            .agg(*aliased_columns(old="max(old)", new="max(new)"))
            .filter("NOT old <=> new")
        )
        self.put(
            txn,
            txn.keep(changed).selectExpr(*self.keys, "new.*", "new IS NULL AS gone"),
            "gone",
        )

    def accumulate(
        self,
        txn: Transaction,
        changes: DataFrame,
        keep: str = "true",
        **merge_functions: str,
    ) -> DataFrame:
        """Merge `changes` by key and return the merged rows. Rows where `keep` is false are deleted from the table.

        Value columns are summed unless `merge_functions` specifies another aggregate function. Columns missing
        from `changes` are left unchanged.
        """
        merge_exprs = {
            name: (
                f"{merge_functions[name]}({name})"
                if name in merge_functions
                else total(name)
            )
            for name in self.values
        }
        change_exprs = {
            name: expr for name, expr in merge_exprs.items() if name in changes.columns
        }
        changes = txn.keep(
            changes.groupBy(*self.keys).agg(*aliased_columns(**change_exprs))
        )
        has_partitions = self.table.day_from and txn.stored.last_change(self.table)
        days = (
            collect_distinct_days(changes, self.table.day) if has_partitions else None
        )
        existing = lookup_join(
            self.find(txn, changes, days),
            changes.select(*self.keys),
            [*self.keys],
            "left_semi",
        )
        merged = txn.keep(
            union_all([existing, changes])
            .groupBy(*self.keys)
            .agg(*aliased_columns(**merge_exprs))
        )
        self.put(txn, merged, f"NOT ({keep})")
        return merged

    def tidy(self, txn: Transaction, days: Days | None = None) -> None:
        """Compact the table, or the given day partitions, keeping only the current rows."""
        metadata_columns = aliased_columns(
            bucket=self._bucket, revision="0L", is_removed="false"
        )
        txn.replace(
            self.table, self.read(txn.stored, days).select("*", *metadata_columns), days
        )
