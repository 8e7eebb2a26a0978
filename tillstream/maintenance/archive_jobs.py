"""Reconcile the archive with the warehouse, restore missing records, and compact the archive.

All jobs take archive objects as (path, written_at, content). An object is valid if its path starts
with a loaded table's name and its content is exactly one JSON object with a batch_id and, for an
item, an item_id. The table name and those ids form the record key. A record may have duplicate uploads.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from tillstream.functions.json_values import cast_json_value, get_parse_type
from tillstream.functions.sql import literal, aliased_columns, is_in
from tillstream.ingest.parsing import pushdown_barrier, parse_json_objects
from tillstream.model import ITEM, LOADED_TABLES, Table
from tillstream.operators.groups import first_row_per_key, union_all
from tillstream.operators.joins import lookup_join
from tillstream.session import run_in_parallel
from tillstream.sources.warehouse import Warehouse

DAMAGED_OBJECTS = Table(
    "damaged_archive_object",
    {"path": "string", "written_at": "timestamp", "content": "string"},
    cluster_by=("path",),
)

_RECORD_KEY_COLUMNS = ("table_name", "batch_id", "item_id")


def to_single_line(json_expr: str) -> str:
    """Return a SQL expression that strips line breaks and any whitespace that follows them.

    This is safe for valid JSON, where whitespace next to a line break cannot be part of a string.
    """
    return rf"regexp_replace({json_expr}, r'[\r\n]\s*', '')"


def parse_records(objects_df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    """Add a `parsed` struct with the fields in `column_types`, extracted from each object's JSON content."""
    hashed_df = objects_df.selectExpr("*", "xxhash64(content) AS _hash")
    parsed_df = parse_json_objects(
        hashed_df,
        "content",
        "_hash",
        {name: get_parse_type(dtype) for name, dtype in column_types.items()},
    )
    return parsed_df.selectExpr(*objects_df.columns, pushdown_barrier(parsed="parsed"))


def with_record_keys(objects_df: DataFrame) -> DataFrame:
    """Add the record key columns: table_name, batch_id and item_id. All three are null for damaged objects."""
    is_valid = (
        f"{is_in('_tag', (table.name for table in LOADED_TABLES))} AND contains(path, '/') "
        f"AND _batch_id IS NOT NULL AND (_tag != '{ITEM.name}' OR _item_id IS NOT NULL)"
    )
    return (
        parse_records(objects_df, {"batch_id": "string", "item_id": "string"})
        .selectExpr(
            *objects_df.columns,
            "substring_index(path, '/', 1) AS _tag",
            "parsed.batch_id AS _batch_id",
            "parsed.item_id AS _item_id",
        )
        .selectExpr(
            *objects_df.columns,
            f"IF({is_valid}, _tag, NULL) AS table_name",
            f"IF({is_valid}, _batch_id, NULL) AS batch_id",
            f"IF({is_valid} AND _tag = '{ITEM.name}', _item_id, NULL) AS item_id",
        )
    )


def _filter_damaged_objects(keyed_df: DataFrame) -> DataFrame:
    return keyed_df.filter("table_name IS NULL").select(*DAMAGED_OBJECTS.columns)


def deduplicate_uploads(keyed_df: DataFrame) -> DataFrame:
    """Return the earliest valid upload for each record key."""
    valid_df = keyed_df.filter("table_name IS NOT NULL").select(
        *_RECORD_KEY_COLUMNS, "written_at", "content"
    )
    return first_row_per_key(valid_df, _RECORD_KEY_COLUMNS, ["written_at", "content"])


def _read_stored_record_keys(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    return union_all(
        read_table(table).selectExpr(
            f"'{table.name}' AS table_name",
            "batch_id",
            "load_timestamp",
            *(["item_id"] if table is ITEM else []),
        )
        for table in LOADED_TABLES
    )


def reconcile(
    objects_df: DataFrame, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Count records by table, day and location (archive, warehouse or both), and damaged objects by day.

    `read_table` returns a loaded table's rows. A record's day is its load date, falling back to its upload date.
    """
    # Damaged objects have no record key, so group them by upload date instead.
    archived_df = with_record_keys(objects_df).selectExpr(
        *_RECORD_KEY_COLUMNS,
        "written_at",
        "IF(table_name IS NULL, to_date(written_at), NULL) AS damaged_on",
    )
    records_df = (
        union_all([archived_df, _read_stored_record_keys(read_table)])
        .groupBy(*_RECORD_KEY_COLUMNS, "damaged_on")
        .agg(
            *aliased_columns(
                loaded="min(load_timestamp)",
                uploaded="min(written_at)",
                copies="count(*)",
            )
        )
    )
    state_expr = """CASE WHEN table_name IS NULL THEN 'damaged' WHEN loaded IS NULL THEN 'archive_only'
        WHEN uploaded IS NULL THEN 'warehouse_only' ELSE 'both' END"""
    return records_df.groupBy(
        "table_name",
        *aliased_columns(day="to_date(coalesce(loaded, uploaded))", state=state_expr),
    ).agg(*aliased_columns(records="sum(IF(table_name IS NULL, copies, 1))"))


def restore_missing_records(
    warehouse: Warehouse, objects_df: DataFrame, restore_time: datetime | None = None
) -> None:
    """Append archived records that are missing from the warehouse, and quarantine damaged objects in a table.

    Records keep their ids and lineage. Values are cast as they are for messages, but failed casts become
    null. A missing load timestamp defaults to `restore_time`. The job is idempotent.
    """
    default_time = literal(restore_time or datetime.now(UTC))
    with warehouse.update() as update:
        keyed_df = update.keep(with_record_keys(objects_df))
        stored_keys_df = (
            _read_stored_record_keys(update.stored.read)
            .select(*_RECORD_KEY_COLUMNS)
            .distinct()
        )
        missing_df = lookup_join(
            deduplicate_uploads(keyed_df),
            stored_keys_df,
            _RECORD_KEY_COLUMNS,
            "left_anti",
        )
        missing_df = update.keep(missing_df.select("table_name", "content"))
        tables_to_restore = {
            row.table_name
            for row in missing_df.select("table_name").distinct().collect()
        }
        for table in (
            update.stored.widened(table)
            for table in LOADED_TABLES
            if table.name in tables_to_restore
        ):
            records_df = parse_records(
                missing_df.filter(f"table_name = '{table.name}'"), table.columns
            )
            column_exprs = {
                name: cast_json_value(f"parsed.{name}", dtype)
                for name, dtype in table.columns.items()
            }
            column_exprs["load_timestamp"] = (
                f"coalesce({column_exprs['load_timestamp']}, {default_time})"
            )
            update.append(table, records_df.select(*aliased_columns(**column_exprs)))

        quarantined_df = update.stored.read(DAMAGED_OBJECTS)
        damaged_df = update.keep(
            lookup_join(
                _filter_damaged_objects(keyed_df).distinct(),
                quarantined_df,
                quarantined_df.columns,
                "left_anti",
            )
        )
        if not damaged_df.isEmpty():
            update.append(DAMAGED_OBJECTS, damaged_df)


def pack(keyed_df: DataFrame, output_root: str) -> str:
    """Write deduplicated records as JSON Lines to a new folder under `output_root`, and return its path.

    Records go to `records/table_name=<table>/day=<day of first upload>/` and damaged objects to
    `damaged/`. Expects the output of `with_record_keys`. Existing packs are not modified.
    """
    folder = (
        f"{output_root}/pack-{datetime.now(UTC):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    lines_df = (
        deduplicate_uploads(keyed_df)
        .selectExpr(
            "table_name",
            "to_date(written_at) AS day",
            f"{to_single_line('content')} AS line",
        )
        .hint("rebalance", "table_name", "day")
    )
    write_jobs = [
        partial(
            lines_df.write.partitionBy("table_name", "day").text, f"{folder}/records"
        ),
        partial(
            _filter_damaged_objects(keyed_df).hint("rebalance").write.parquet,
            f"{folder}/damaged",
        ),
    ]
    run_in_parallel(keyed_df.sparkSession, write_jobs)
    return folder
