"""Erase customers' personal data while preserving sales figures and other customers' rows.

The customer id is nulled on their orders, as are the street and city on those orders' addresses. Activity
of users linked to no other customer is deleted, along with the customers' bridge rows. Quarantined
messages and corrupt archive objects are deleted if they reference an affected customer, user or order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillstream.functions.sql import literal, aliased_columns, is_in
from tillstream.maintenance.archive_jobs import (
    DAMAGED_OBJECTS,
    with_record_keys,
    to_single_line,
    parse_records,
)
from tillstream.maintenance.derived import CURRENT_ORDERS
from tillstream.maintenance.layout import vacuum_superseded
from tillstream.model import (
    BRIDGE,
    ORDER,
    REJECTS,
    SHIPPING_ADDRESS,
    USER_ACTIVITY,
    Table,
)
from tillstream.operators.groups import union_all
from tillstream.operators.joins import lookup_join
from tillstream.plans.entities import pairs
from tillstream.session import run_in_parallel
from tillstream.sources.archive import Archive
from tillstream.sources.files import Folder
from tillstream.sources.warehouse import Transaction, Warehouse
from tillstream.streaming.erasure import PERSONAL_DATA_TABLES, erase_live_state

PII_TABLES = (ORDER, SHIPPING_ADDRESS, USER_ACTIVITY, BRIDGE)
# Archive objects too corrupt to check. They are excluded from the new archive.
UNCHECKED_OBJECTS = Table(
    "unchecked_archive_object", {"path": "string", "written_at": "timestamp"}, ("path",)
)
# Paths that still contained erased values after an erasure, which did not own them and so could not delete them.
ERASURE_LEFTOVERS = Table(
    "erasure_leftover", {"path": "string", "erased_at": "timestamp"}, ("path",)
)

# Columns set to null in matched rows. In all other tables, matched rows are deleted.
_REDACTED_COLUMNS = {
    ORDER.name: ("customer_id",),
    CURRENT_ORDERS.name: ("customer_id",),
    SHIPPING_ADDRESS.name: ("street", "city"),
}
# SQL expressions for the raw text of tables whose payloads may not be valid JSON.
_RAW_TEXT_EXPRS = {
    REJECTS.name: "CAST(payload AS string)",
    DAMAGED_OBJECTS.name: "content",
}
_ERASURE_LOOKUP_COLUMNS = ("customer_id", "order_id", "user_id", "street")


def parse_archive_records(objects: DataFrame) -> DataFrame:
    """Parse archive objects, adding `table_name` (null if corrupt) and the erasure lookup columns."""
    parsed = parse_records(
        with_record_keys(objects), dict.fromkeys(_ERASURE_LOOKUP_COLUMNS, "string")
    )
    return parsed.selectExpr(
        *objects.columns, "table_name", "batch_id", "parsed.*"
    ).drop("_seal")


@dataclass(frozen=True)
class ErasureSubjects:
    """The customers, order headers and users to erase, resolved before any data is modified."""

    customers: DataFrame
    headers: DataFrame
    users: DataFrame

    @classmethod
    def of(
        cls,
        customers: DataFrame,
        read_table: Callable[[Table], DataFrame],
        records: DataFrame,
    ) -> ErasureSubjects:
        customers = (
            customers.select("customer_id").filter("customer_id IS NOT NULL").distinct()
        )
        order_dfs = (read_table(ORDER), records.filter(f"table_name = '{ORDER.name}'"))
        headers = union_all(
            df.select("customer_id", "order_id", "batch_id") for df in order_dfs
        )
        flagged_pairs = lookup_join(
            pairs(read_table(BRIDGE)),
            customers.selectExpr("*", "true AS is_listed"),
            ["customer_id"],
            "left",
        )
        users = (
            flagged_pairs.groupBy("user_id")
            .agg(*aliased_columns(others="count_if(is_listed IS NULL)"))
            .filter("others = 0")
        )
        return cls(
            customers,
            lookup_join(headers, customers, ["customer_id"], "left_semi"),
            users,
        )

    def mark(self, table: Table, df: DataFrame) -> DataFrame:
        """Add an `is_matched` flag to a table's rows or archived records."""
        if table.name in _RAW_TEXT_EXPRS:
            return self._mark_texts(df, _RAW_TEXT_EXPRS[table.name])
        subjects_by_key = {
            SHIPPING_ADDRESS.name: {"batch_id": self.headers, "order_id": self.headers},
            USER_ACTIVITY.name: {"user_id": self.users},
        }.get(table.name, {"customer_id": self.customers})
        for key, subject_df in subjects_by_key.items():
            lookup_df = (
                subject_df.select(key)
                .filter(f"{key} IS NOT NULL")
                .distinct()
                .selectExpr(key, f"true AS _by_{key}")
            )
            df = lookup_join(df, lookup_df, [key], "left")
        flag_columns = [f"_by_{key}" for key in subjects_by_key]
        return df.selectExpr(
            "*", f"coalesce({', '.join(flag_columns)}, false) AS is_matched"
        ).drop(*flag_columns)

    def _mark_texts(self, df: DataFrame, text_expr: str) -> DataFrame:
        """Match ids in raw text using both a JSON parser (decodes escapes) and a regex (tolerates malformed JSON)."""
        df = df.selectExpr("*", f"sha2({text_expr}, 256) AS _text")
        matches = []
        for key, subject_df in {
            "customer_id": self.customers,
            "user_id": self.users,
            "order_id": self.headers,
        }.items():
            value_pattern = literal(rf"""{key}\\*["']?\s*:\s*\\*["']?([^"'\\,}}]+)""")
            values_expr = f"array_append(regexp_extract_all({text_expr}, {value_pattern}), get_json_object({text_expr}, '$.{key}'))"
            matches.append(
                df.selectExpr("_text", f"explode({values_expr}) AS {key}").join(
                    subject_df, key, "left_semi"
                )
            )
        matched_hashes = (
            union_all(matches)
            .select("_text")
            .distinct()
            .selectExpr("*", "true AS is_matched")
        )
        return (
            lookup_join(df, matched_hashes, ["_text"], "left")
            .fillna({"is_matched": False})
            .drop("_text")
        )


def _content_fingerprint(df: DataFrame) -> str:
    """Return a short fingerprint of the rows that is independent of their order."""
    return df.selectExpr(
        "concat_ws(':', count(*), sum(CAST(xxhash64(*) AS decimal(38, 0))))"
    ).first()[0]


def _redact_archive_lines(subjects: ErasureSubjects, records: DataFrame) -> DataFrame:
    """Return (table_name, day, line) for valid records after erasure, taking the day from each record's path."""
    output_dfs = [
        records.filter(
            f"NOT {is_in('table_name', (table.name for table in PII_TABLES))}"
        )
    ]
    for table in (ORDER, SHIPPING_ADDRESS, USER_ACTIVITY):
        flagged_df = subjects.mark(
            table, records.filter(f"table_name = '{table.name}'")
        )
        if redacted_columns := _REDACTED_COLUMNS.get(table.name):
            redact_lambda = (
                f"(key, value) -> IF({is_in('key', redacted_columns)}, NULL, value)"
            )
            redacted_map = f"transform_values(from_json(content, 'map<string, variant>'), {redact_lambda})"
            output_dfs.append(
                flagged_df.withColumn(
                    "content",
                    *aliased_columns(
                        content=f"IF(is_matched, to_json({redacted_map}), content)"
                    ),
                )
            )
        else:
            output_dfs.append(flagged_df.filter("NOT is_matched"))
    path_date_expr = (
        r"translate(regexp_extract(path, r'[/=](\d{4}[/-]\d\d[/-]\d\d)/'), '/', '-')"
    )
    day_expr = f"coalesce(try_cast({path_date_expr} AS date), to_date(written_at))"
    return union_all(output_dfs).select(
        "table_name", *aliased_columns(day=day_expr, line=to_single_line("content"))
    )


def _erase_table(update: Transaction, subjects: ErasureSubjects, table: Table) -> None:
    """Redact or delete matched rows, rewriting only the partitions that still contain data to erase."""
    redacted_columns = _REDACTED_COLUMNS.get(table.name, ())
    has_values = (
        " OR ".join(f"{name} IS NOT NULL" for name in redacted_columns) or "true"
    )
    partitions = update.stored.partitions_with(
        table,
        lambda df: subjects.mark(table, df.filter(has_values)).filter("is_matched"),
    )
    if partitions:
        flagged_df = subjects.mark(
            table, update.stored.read_partitions(table, partitions)
        )
        redactions = {
            name: aliased_columns(value=f"IF(is_matched, NULL, {name})")[0]
            for name in redacted_columns
        }
        erased_df = (
            flagged_df.withColumns(redactions)
            if redacted_columns
            else flagged_df.filter("NOT is_matched")
        )
        update.replace_partitions(table, erased_df.drop("is_matched"), partitions)


def erase_customers(
    warehouse: Warehouse,
    customers: DataFrame,
    objects: DataFrame,
    target: Archive,
    old_archive: str | None = None,
    live_states: Sequence[Warehouse] = (),
) -> list[str]:
    """Erase the customers from the tables and write a redacted copy of `objects` to the new archive `target`.

    The tables are updated in a single commit once the new archive is complete, so an interrupted run can be
    finished by rerunning it. A target previously used with different customers or objects is rejected before
    anything is modified. Corrupt objects are recorded in the `unchecked_archive_object` table.

    Live view state in `live_states` is erased before the tables, while the bridge still maps the customers to users.
    A state directory with no tables is rejected, since a mistyped path would otherwise appear successfully erased.

    Erased values remain in superseded directories written by other runs and in `old_archive`, the source of the
    objects. The erasure is incomplete until their owner deletes them. Returns these pending paths; see
    `list_pending_erasure_paths`.
    """
    if empty_state_paths := [
        state.folder.root for state in live_states if not state.snapshot().version
    ]:
        raise ValueError(
            f"no live view has its tables in {', '.join(empty_state_paths)}"
        )
    with warehouse.update() as update:
        records = update.keep(parse_archive_records(objects))
        resolved = ErasureSubjects.of(customers, update.stored.read, records)
        subjects = ErasureSubjects(
            *map(update.keep, (resolved.customers, resolved.headers, resolved.users))
        )
        input_fingerprint = f"customers {_content_fingerprint(subjects.customers)} objects {_content_fingerprint(records.select('path', 'content'))}"
        target.take_over(
            update.keep(_redact_archive_lines(subjects, records)), input_fingerprint
        )
        for state in live_states:
            erase_live_state(state, subjects.customers, subjects.users)
        candidate_tables = (*PII_TABLES, CURRENT_ORDERS, REJECTS, DAMAGED_OBJECTS)
        tables = [
            update.stored.widened(table)
            for table in candidate_tables
            if update.stored.last_change(table)
        ]
        run_in_parallel(
            warehouse.spark,
            (partial(_erase_table, update, subjects, table) for table in tables),
        )
        corrupt_df = records.filter("table_name IS NULL").select(
            *UNCHECKED_OBJECTS.columns
        )
        unreported_df = corrupt_df.exceptAll(update.stored.read(UNCHECKED_OBJECTS))
        if not unreported_df.isEmpty():
            update.append(UNCHECKED_OBJECTS, unreported_df)

    pending_paths = {
        *vacuum_superseded(warehouse, candidate_tables),
        *filter(None, [old_archive]),
    }
    pending_paths |= {
        path
        for state in live_states
        for path in vacuum_superseded(state, PERSONAL_DATA_TABLES)
    }
    recorded_paths = list_pending_erasure_paths(warehouse)
    if new_paths := pending_paths - set(recorded_paths):
        with warehouse.update() as update:
            paths_df = warehouse.spark.createDataFrame(
                [(path,) for path in new_paths], "path string"
            )
            update.append(
                ERASURE_LEFTOVERS,
                paths_df.selectExpr("*", "current_timestamp() AS erased_at"),
            )
    return sorted({*pending_paths, *recorded_paths})


def list_pending_erasure_paths(warehouse: Warehouse) -> list[str]:
    """Return the paths from past erasures that still await deletion. An empty list means all erasures are complete."""
    paths_df = (
        warehouse.read(ERASURE_LEFTOVERS).select("path").distinct().orderBy("path")
    )
    return [
        path
        for (path,) in paths_df.toLocalIterator()
        if Folder(warehouse.spark, path).exists("")
    ]
