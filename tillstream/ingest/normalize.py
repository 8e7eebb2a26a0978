"""Normalize accepted events into rows for the five target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.functions import lineage
from tillstream.functions.json_values import to_json_record
from tillstream.functions.sql import literal, aliased_columns
from tillstream.ingest.evolution import (
    NESTED_KEY_BY_TABLE,
    get_added_fields,
    get_nested_fields,
)
from tillstream.ingest.parsing import IS_ACCEPTED, IS_REJECTED
from tillstream.model import (
    BUS_POSITION_COLUMNS,
    EVENT_SCHEMAS,
    EVENT_TYPE_BY_TABLE,
    LOADED_TABLES,
    Table,
    to_ddl,
    table_named,
)

# Surrogate keys generated by the loader. `emit_seq` is the 1-based position of an item within its order.
_SURROGATE_KEYS = {
    "item_id": lineage.surrogate_key("batch_id", "item", "emit_seq"),
    "shipping_address_id": lineage.surrogate_key("batch_id", "shipping_address"),
    "user_activity_id": lineage.surrogate_key("batch_id", "user_activity"),
}


def _get_column_expressions(table: Table) -> dict[str, str]:
    """Map each table column to its source SQL expression. `item` is an element of an order's `items` array."""
    expressions = {
        name: _SURROGATE_KEYS.get(name, f"`{name}`") for name in table.columns
    }
    if nested_key := NESTED_KEY_BY_TABLE.get(table.name):
        nested_fields = [
            *get_nested_fields(
                EVENT_SCHEMAS[EVENT_TYPE_BY_TABLE[table.name]], nested_key
            ),
            *get_added_fields(table),
        ]
        expressions |= {
            name: f"{'item' if nested_key == 'items' else nested_key}.`{name}`"
            for name in nested_fields
        }
    return expressions


def add_lineage_columns(
    events: DataFrame, load_time: str = "current_timestamp()"
) -> DataFrame:
    """Add lineage columns once per event, so all derived rows share them. `load_time` is a SQL expression."""
    if load_time != "load_timestamp":
        events = events.selectExpr("*", f"{load_time} AS load_timestamp")
    return events.selectExpr(
        "*",
        f"{lineage.source_file('event_type', 'load_timestamp')} AS source_file",
        f"{lineage.batch_id('message_id', 'payload_hash', 'load_timestamp')} AS batch_id",
    )


def build_table_rows(events: DataFrame, table: Table | str) -> DataFrame:
    """Build the typed rows for one target table from validated messages with lineage columns."""
    table = table_named(table, LOADED_TABLES) if isinstance(table, str) else table
    df = events.filter(
        f"{IS_ACCEPTED} AND event_type = '{EVENT_TYPE_BY_TABLE[table.name]}'"
    )
    if table.name == "item":
        df = df.selectExpr("*", "posexplode(items) AS (position, item)").selectExpr(
            "*", "position + 1 AS emit_seq"
        )
    return df.selectExpr(
        *(
            f"{expr} AS `{name}`"
            for name, expr in _get_column_expressions(table).items()
        )
    )


def build_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Build one quarantine row per rejected delivery, with its rejection reason and raw payload."""
    position_columns = (
        name for name in BUS_POSITION_COLUMNS if name in validated_df.columns
    )
    return validated_df.filter(IS_REJECTED).selectExpr(
        "message_id",
        "publish_time",
        "outcome AS reason",
        "event_type",
        "fields",
        "payload",
        *position_columns,
    )


def build_tagged_rows(events: DataFrame) -> DataFrame:
    """Build the rows for all five tables in one pass, each as a JSON `record` tagged with its `table_name`.

    `emit_seq` orders the rows of an event. An order emits its header, then its items, then its address.
    """
    row_slots_expr = (
        "IF(event_type = 'order', concat(array(NULL), items, array(NULL)), array(NULL))"
    )
    table_name_expr = """CASE WHEN emit_seq = 0 THEN event_type WHEN item IS NULL THEN 'shipping_address' ELSE 'item' END"""
    record_branches = (
        f"WHEN '{table.name}' THEN {to_json_record(_get_column_expressions(table))}"
        for table in LOADED_TABLES
    )
    return (
        events.filter(IS_ACCEPTED)
        .selectExpr("*", f"posexplode({row_slots_expr}) AS (emit_seq, item)")
        .selectExpr("*", f"{table_name_expr} AS table_name")
        .select(
            "message_id",
            "table_name",
            "emit_seq",
            *aliased_columns(
                product_id="IF(table_name = 'inventory', product_id, item.product_id)"
            ),
            "load_timestamp",
            "source_file",
            *aliased_columns(
                archive_path=f"concat({lineage.archive_stem('table_name', 'load_timestamp')}, '.json')"
            ),
            "batch_id",
            *aliased_columns(record=f"CASE table_name {' '.join(record_branches)} END"),
        )
    )


def filter_tagged_rows(tagged_df: DataFrame, table_name: str) -> DataFrame:
    """Filter the output of `build_tagged_rows` to one table and parse its records into typed rows."""
    table = table_named(table_name, LOADED_TABLES)
    records = tagged_df.filter(f"table_name = {literal(table_name)}")
    return records.selectExpr(
        f"inline(array(from_json(record, '{to_ddl(table.columns)}')))"
    )
