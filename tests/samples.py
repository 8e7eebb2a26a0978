"""Builders for small test inputs. All ids, names and addresses in the tests are synthetic."""

import json
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tillstream.model import DECLARED_TABLES

UUID_PATTERN = r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
PUBLISH_TIME = datetime(2025, 4, 1, 12, tzinfo=UTC)
ABSENT = object()

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}
EXPORT_COLUMNS = {
    **{
        "order_header" if table.name == "order" else table.name: table.columns
        for table in DECLARED_TABLES
    },
    "topic_message": {
        "message_id": "bigint",
        "publish_time": "timestamp",
        "ordering_key": "string",
        "payload": "binary",
    },
    "user_customer_link": {
        "user_id": "string",
        "customer_id": "string",
        "linked_at": "timestamp",
    },
    "archive_object": {
        "path": "string",
        "written_at": "timestamp",
        "content": "string",
    },
}


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def to_arrow_table(table_name, rows):
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in EXPORT_COLUMNS[table_name].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_export(folder, **tables):
    """Write one Parquet file per table from row dicts and return the directory. Omitted tables are written empty."""
    for table_name in EXPORT_COLUMNS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            f"{folder}/{table_name}.parquet",
        )
    return str(folder)


def _apply_overrides(defaults, changes):
    return {
        key: value
        for key, value in {**defaults, **changes}.items()
        if value is not ABSENT
    }


def line_item(**changes):
    return _apply_overrides(
        {"product_id": "p1", "product_name": "Mat", "quantity": 2, "price": 12.25},
        changes,
    )


def order(**changes):
    event = {
        "event_type": "order",
        "order_id": "o1",
        "customer_id": "c1",
        "order_date": "2025-04-01",
        "status": "pending",
        "total_amount": 24.5,
        "items": [line_item()],
        "shipping_address": {
            "street": "1 Quay",
            "city": "Norport",
            "country": "Aldland",
        },
    }
    return _apply_overrides(event, changes)


def stock(**changes):
    event = {
        "event_type": "inventory",
        "inventory_id": "i1",
        "product_id": "p1",
        "warehouse_id": "w1",
        "quantity_change": -3,
        "reason": "sale",
        "timestamp": "2025-04-01T10:00:00Z",
    }
    return _apply_overrides(event, changes)


def activity(**changes):
    event = {
        "event_type": "user_activity",
        "user_id": "u1",
        "activity_type": "login",
        "ip_address": "192.0.2.1",
        "user_agent": "Browser/1",
        "timestamp": "2025-04-01T11:00:00Z",
        "metadata": {"session_id": "s1", "platform": "web"},
    }
    return _apply_overrides(event, changes)


def payload(event):
    if isinstance(event, bytes):
        return event
    return (event if isinstance(event, str) else json.dumps(event)).encode()


def make_deliveries(*events, first_id=0):
    return [
        {
            "message_id": first_id + index,
            "publish_time": PUBLISH_TIME,
            "payload": payload(event),
        }
        for index, event in enumerate(events)
    ]


def messages(spark, *events):
    """Return a DataFrame with one message per event, with message ids starting at 0."""
    return spark.createDataFrame(
        to_arrow_table("topic_message", make_deliveries(*events))
    ).drop("ordering_key")


def publish(topic_dir, rows):
    """Write the message rows to a new Parquet file in the topic directory."""
    topic_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table("topic_message", rows),
        topic_dir / f"{len(list(topic_dir.iterdir())):04d}.parquet",
    )
