"""Detect schema drift between published messages and the documented event schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.functions.json_values import from_json, json_type, decode_utf8
from tillstream.functions.sql import aliased_columns, is_in
from tillstream.ingest.parsing import (
    pushdown_barrier,
    parse_json_objects,
    iter_schema_paths,
)
from tillstream.model import EVENT_SCHEMAS, EVENT_TYPES

_VARIANT_MAP_TYPE = "map<string, variant>"


def _typed_paths(variant_map: str, prefix: str) -> str:
    entry = f"struct(concat('{prefix}', entry.key) AS path, {json_type('entry.value')} AS json_type)"
    return f"coalesce(transform(map_entries({variant_map}), entry -> {entry}), array())"


def _nested_paths(key: str, data_type: dict | list) -> str:
    if isinstance(data_type, dict):
        return _typed_paths(
            f"try_variant_get(parsed['{key}'], '$', '{_VARIANT_MAP_TYPE}')", f"{key}."
        )
    elements = f"coalesce(try_variant_get(parsed['{key}'], '$', 'array<{_VARIANT_MAP_TYPE}>'), array())"
    return f"flatten(transform({elements}, element -> {_typed_paths('element', f'{key}[].')}))"


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Return the message count, first and last seen times, and documented flag per event type, path and JSON type.

    Covers top-level keys and the keys of documented nested objects in every message with a known
    event type, including rejected messages.
    """
    nested_fields = {
        key: data_type
        for schema in EVENT_SCHEMAS.values()
        for key, data_type in schema.items()
        if not isinstance(data_type, str)
    }
    path_exprs = [
        _typed_paths("parsed", ""),
        *(_nested_paths(key, data_type) for key, data_type in nested_fields.items()),
    ]
    documented_paths = [
        f"{event_type} {path}"
        for event_type, schema in EVENT_SCHEMAS.items()
        for path in ("event_type", *dict(iter_schema_paths(schema)))
    ]
    hashed_messages = messages.selectExpr("*", "xxhash64(payload) AS payload_hash")
    layout_counts = (
        parse_json_objects(
            hashed_messages,
            decode_utf8("payload"),
            "payload_hash",
            {"event_type": "string"},
        )
        .selectExpr(
            "message_id",
            "publish_time",
            "payload",
            pushdown_barrier(event_type="parsed.event_type"),
        )
        .filter(is_in("event_type", EVENT_TYPES))
        .selectExpr(
            "*",
            f"try_cast({from_json('CAST(payload AS string)', 'variant')} AS {_VARIANT_MAP_TYPE}) AS parsed",
        )
        .selectExpr(
            "message_id",
            "publish_time",
            "event_type",
            f"array_distinct(concat({', '.join(path_exprs)})) AS layout",
        )
        .distinct()
        # Most messages share a layout, so aggregate before exploding it.
        .groupBy("event_type", "layout")
        .agg(
            *aliased_columns(
                messages="count(*)",
                first_seen="min(publish_time)",
                last_seen="max(publish_time)",
            )
        )
    )
    # With a plain inline, Catalyst would infer a non-empty filter and evaluate each layout twice.
    return (
        layout_counts.selectExpr("*", "inline_outer(layout)")
        .groupBy("event_type", "path", "json_type")
        .agg(
            *aliased_columns(
                messages="sum(messages)",
                first_seen="min(first_seen)",
                last_seen="max(last_seen)",
            )
        )
        .selectExpr(
            "*",
            is_in("concat(event_type, ' ', path)", documented_paths) + " AS documented",
        )
    )
