"""Expressions for row lineage: IDs, source labels and archive paths.

All are pure functions of the message and its load time, so task retries and micro-batch replays
produce identical rows. Random IDs or wall-clock timestamps would break this idempotency.
"""

from __future__ import annotations

from collections.abc import Iterable

MINUTE_PATH_FORMAT = "yyyy/MM/dd/HH/mm"
FILE_TIMESTAMP_FORMAT = "yyyyMMddHHmmss"


def deterministic_id(*parts: str) -> str:
    """Hash non-null values into a UUID-formatted ID."""
    id_expr = f"md5(concat_ws('|', {', '.join(parts)}))"
    for position in (9, 14, 19, 24):
        id_expr = f"overlay({id_expr} PLACING '-' FROM {position} FOR 0)"
    return id_expr


def fingerprint(columns: Iterable[str]) -> str:
    """Compute a 128-bit hash of the columns, so rows can be compared without shuffling their full contents."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_args = "".join(f", `{name}`, `{name}` IS NULL" for name in columns)
    return f"struct(xxhash64(0{hash_args}), xxhash64(1{hash_args}))"


def batch_id(message_id: str, payload_hash: str, load_time: str) -> str:
    """Build the ID for a single load of an event. A redelivery loaded later gets a different ID."""
    return deterministic_id(message_id, payload_hash, f"unix_micros({load_time})")


def surrogate_key(batch_id_expr: str, table_name: str, position: str = "0") -> str:
    """Build a surrogate key for a row that has no natural key."""
    return deterministic_id(batch_id_expr, f"'{table_name}'", position)


def source_file(event_type: str, load_time: str) -> str:
    """Build a source label from the event type, the load second and the last four digits of its epoch milliseconds."""
    millis = f"lpad(pmod(unix_millis({load_time}), 10000), 4, '0')"
    return f"concat({event_type}, '_', date_format({load_time}, '{FILE_TIMESTAMP_FORMAT}'), {millis})"


def archive_stem(table_name: str, load_time: str) -> str:
    """Build a row's archive path prefix: `<table>/<load minute>/<table>_<load second>`."""
    minute_path = f"date_format({load_time}, '{MINUTE_PATH_FORMAT}')"
    file_timestamp = f"date_format({load_time}, '{FILE_TIMESTAMP_FORMAT}')"
    return f"concat({table_name}, '/', {minute_path}, '/', {table_name}, '_', {file_timestamp})"
