"""Schema evolution: add columns to the loaded tables for new fields that publishers send."""

from __future__ import annotations

import re
from collections.abc import Iterable
from copy import deepcopy

from tillstream.model import (
    COMMIT_METADATA_COLUMNS,
    BUS_POSITION_COLUMNS,
    EVENT_SCHEMAS,
    EVENT_TYPE_BY_TABLE,
    LINEAGE_COLUMNS,
    LOADED_TABLES,
    MESSAGE_ID_COLUMNS,
    Table,
    table_named,
)
from tillstream.sources.warehouse import Warehouse

FIELD_TYPES = ("string", "bigint", "double", "boolean", "date", "timestamp")
# The nested object that each table's new fields are read from. Other tables use the top level of the event.
NESTED_KEY_BY_TABLE = {
    "item": "items",
    "shipping_address": "shipping_address",
    "user_activity": "metadata",
}

# Column names that the loader uses internally alongside the event fields.
_RESERVED_NAMES = {
    *(
        "event_type",
        "outcome",
        "fields",
        "absent_keys",
        "payload",
        "payload_hash",
        "parsed",
    ),
    *("item", "position", "emit_seq", "write_id", "event_day", "owner"),
    *COMMIT_METADATA_COLUMNS,
    *LINEAGE_COLUMNS,
    *MESSAGE_ID_COLUMNS,
    *BUS_POSITION_COLUMNS,
}


def get_nested_fields(schema: dict, key: str) -> dict[str, str]:
    return schema[key][0] if isinstance(schema[key], list) else schema[key]


def get_added_fields(table: Table) -> dict[str, str]:
    """Return the columns of a loaded table that are populated from events but are not in its declared schema."""
    declared_columns = table_named(table.name, LOADED_TABLES).columns
    return {
        name: data_type
        for name, data_type in table.columns.items()
        if name not in declared_columns and name not in _RESERVED_NAMES
    }


def get_event_schemas(tables: Iterable[Table]) -> dict[str, dict]:
    """Return the event schemas, extended with the fields added to the given loaded tables."""
    schemas = deepcopy(EVENT_SCHEMAS)
    for table in tables:
        schema = schemas[EVENT_TYPE_BY_TABLE[table.name]]
        nested_key = NESTED_KEY_BY_TABLE.get(table.name)
        (get_nested_fields(schema, nested_key) if nested_key else schema).update(
            get_added_fields(table)
        )
    return schemas


def add_columns(warehouse: Warehouse, new_columns: dict[str, dict[str, str]]) -> None:
    """Add nullable columns, given as `{table: {column: type}}`. Existing rows are not rewritten and read as null.

    Starting with its next batch, a loader populates them from event fields of the same name. A missing field
    or failed cast yields null without rejecting the message. Adding an existing column is a no-op. Changing
    or omitting its type raises ValueError, because columns are never retyped or dropped.
    """
    with warehouse.update() as txn:
        tables = {table.name: txn.stored.widened(table) for table in LOADED_TABLES}
        for table_name, columns in new_columns.items():
            for name, data_type in columns.items():
                table = tables[table_named(table_name, LOADED_TABLES).name]
                if table.columns.get(name, data_type) != data_type:
                    raise ValueError(
                        f"{table_name}.{name} is {table.columns[name]} and cannot be retyped or dropped"
                    )
                if name not in table.columns:
                    _validate_new_field(name, data_type, tables.values())
                    tables[table_name] = table.plus({name: data_type})
            txn.create(tables[table_name])


def _validate_new_field(name: str, data_type: str, tables: Iterable[Table]) -> None:
    """Validate the name and type of a new field.

    All event types are parsed in a single pass, so a field name must have the same type in each.
    """
    if data_type not in FIELD_TYPES:
        raise ValueError(f"the type of {name} must be one of {', '.join(FIELD_TYPES)}")
    existing_types = [
        schema[name] for schema in get_event_schemas(tables).values() if name in schema
    ]
    existing_types += [None for table in LOADED_TABLES if name == table.key]
    if (
        not re.fullmatch("[a-z][a-z0-9_]*", name)
        or name in _RESERVED_NAMES
        or any(existing != data_type for existing in existing_types)
    ):
        raise ValueError(f"{name!r} cannot be the name of a new field")
