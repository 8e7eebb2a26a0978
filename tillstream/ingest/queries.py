"""Ingestion jobs exposed as queries: each reads a data directory, writes to scratch storage and returns the result."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.sql import (
    all_not_null,
    round_to_cents,
    literal,
    aliased_columns,
    total,
)
from tillstream.ingest.bridge import merge_links
from tillstream.ingest.drift import detect_schema_drift
from tillstream.ingest.loader import Loader, read_batch_log
from tillstream.ingest.normalize import (
    add_lineage_columns,
    build_table_rows,
    build_tagged_rows,
)
from tillstream.ingest.parsing import parse_accepted_events
from tillstream.ingest.quarantine import REPLAYS, replay_missing_keys
from tillstream.model import (
    BRIDGE,
    INVENTORY,
    ITEM,
    LOADED_TABLES,
    ORDER,
    REJECTS,
    SHIPPING_ADDRESS,
    USER_ACTIVITY,
    Table,
)
from tillstream.operators.groups import last_row_per_key, union_all
from tillstream.operators.joins import lookup_join
from tillstream.session import materialize, new_scratch_path
from tillstream.sources.archive import Archive
from tillstream.sources.messages import stream_topic
from tillstream.sources.tables import Tables
from tillstream.sources.warehouse import Warehouse, scratch_warehouse
from tillstream.streaming.supervision import Backoff

ARCHIVE_LOAD_TIME = datetime(2025, 4, 28, 6, 7, 8, 123456, UTC)


def _ingest_topic(loader: Loader, data_dir: str) -> None:
    spark = loader.warehouse.spark
    messages = stream_topic(spark, Tables(spark, data_dir).topic_path)
    loader.start(messages, new_scratch_path(spark, "checkpoint")).awaitTermination()


def _ingest_and_read_table(
    spark: SparkSession, data_dir: str, table: Table, *columns: str
) -> DataFrame:
    with scratch_warehouse(spark) as warehouse:
        _ingest_topic(
            Loader(warehouse, tables=[table.name], log_batches=False), data_dir
        )
        return materialize(warehouse.read(table).select(*(columns or table.columns)))


def _get_output_columns(table: Table) -> list[str]:
    columns = list(table.columns)
    return [*columns[:-3], table.day_column, *columns[-3:]]


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into all sinks, and count the stored and archived rows per table and event day."""
    with scratch_warehouse(spark) as warehouse:
        loader = Loader(warehouse, Archive(spark, new_scratch_path(spark, "archive")))
        _ingest_topic(loader, data_dir)
        return materialize(_count_rows_by_sink(loader))


def _count_rows_by_sink(loader: Loader) -> DataFrame:
    snapshot = loader.warehouse.snapshot()
    table_dfs = [
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.day_column or table.day} AS event_day",
            "false AS is_archived",
        )
        for table in (*LOADED_TABLES, REJECTS)
    ]
    archive_df = (
        loader.archive.read()
        .selectExpr(
            "path",
            "json_tuple(content, 'order_date', 'timestamp') AS (order_date, event_time)",
        )
        .selectExpr(
            "substring_index(path, '/', 1) AS table_name",
            "to_date(timestamp(coalesce(order_date, event_time))) AS event_day",
            "true AS is_archived",
        )
    )
    return (
        union_all([*table_dfs, archive_df])
        .groupBy("table_name", "event_day")
        .agg(
            *aliased_columns(
                table_rows="count_if(NOT is_archived)",
                archive_rows="count_if(is_archived)",
            )
        )
    )


def load_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic with retries, then aggregate the batch log into row counts and maximum lag per sink."""
    with scratch_warehouse(spark) as warehouse:
        loader = Loader(warehouse, Archive(spark, new_scratch_path(spark, "archive")))
        messages = stream_topic(spark, Tables(spark, data_dir).topic_path)
        loader.run(
            messages, new_scratch_path(spark, "checkpoint"), backoff=Backoff(retries=3)
        )
        sums = {
            name: f"sum({name})"
            for name in ("row_count", "messages", "ignored", "seconds")
        }
        return materialize(
            read_batch_log(warehouse)
            .groupBy("sink")
            .agg(*aliased_columns(**sums, lag_seconds="max(lag_seconds)"))
        )


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order events into the order table: one header row per event, partitioned by order date."""
    return _ingest_and_read_table(spark, data_dir, ORDER)


def ingest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the items of order events into the item table: one row per line item, with a surrogate key."""
    return _ingest_and_read_table(spark, data_dir, ITEM)


def ingest_shipping_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the address of each order event into the shipping address table, with a surrogate key."""
    return _ingest_and_read_table(spark, data_dir, SHIPPING_ADDRESS)


def ingest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inventory events into the inventory table; late events go to the partition for their event date."""
    return _ingest_and_read_table(
        spark, data_dir, INVENTORY, *_get_output_columns(INVENTORY)
    )


def ingest_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream activity events into the user activity table, with their metadata flattened."""
    return _ingest_and_read_table(
        spark, data_dir, USER_ACTIVITY, *_get_output_columns(USER_ACTIVITY)
    )


def archive_events(
    spark: SparkSession, data_dir: str, load_time: datetime | None = ARCHIVE_LOAD_TIME
) -> DataFrame:
    """Archive the rows of all accepted messages and return the records. Use the current time if `load_time` is None."""
    load_time = load_time or datetime.now(UTC)
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    events = add_lineage_columns(
        parse_accepted_events(Tables(spark, data_dir).messages), literal(load_time)
    )
    events = events.drop("payload").persist()
    try:
        archive.write(
            {table: build_table_rows(events, table) for table in LOADED_TABLES},
            load_time,
        )
    finally:
        events.unpersist()
    return (
        archive.read()
        .selectExpr("*", "from_json(content, 'map<string, string>') AS members")
        .selectExpr(
            "substring_index(path, '/', 1) AS table_name",
            "substring_index(path, '/', 6) AS folder",
            "coalesce(members.order_id, members.inventory_id, members.user_id) AS entity_id",
            "double(coalesce(members.total_amount, members.price)) AS amount",
            "array_join(map_keys(members), ',') AS record_keys",
            "members.source_file AS source_file",
            "members.load_timestamp AS load_text",
            "content AS record",
        )
    )


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic into a single DataFrame of tagged rows, using publish times as load times."""
    return build_tagged_rows(
        add_lineage_columns(
            parse_accepted_events(Tables(spark, data_dir).messages), "publish_time"
        )
    )


def load_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the link feed into a copy of the bridge table, and report which pairs are new and which IDs were kept."""
    reader = Tables(spark, data_dir)
    join_keys = ["user_id", "customer_id"]
    with scratch_warehouse(spark) as warehouse:
        with warehouse.update() as txn:
            txn.append(BRIDGE, reader.bridge)
        merge_links(warehouse, reader.links)
        existing_df = reader.bridge.groupBy(*join_keys).agg(
            *aliased_columns(kept_id=f"min({BRIDGE.key})", was_there="true")
        )
        merged_df = warehouse.read(BRIDGE).join(existing_df, join_keys, "left")
        return materialize(
            merged_df.selectExpr(
                *join_keys, "was_there IS NULL AS is_new", "kept_id", BRIDGE.key
            )
        )


def _load_quarantine(warehouse: Warehouse, data_dir: str, strict: bool = False) -> None:
    loader = Loader(warehouse, tables=[REJECTS.name], strict=strict, log_batches=False)
    loader.load(Tables(warehouse.spark, data_dir).topic)


def quarantine_messages(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine every rejected delivery with its raw payload and rejection reason. If `strict`, raise instead."""
    with scratch_warehouse(spark) as warehouse:
        _load_quarantine(warehouse, data_dir, strict)
        return materialize(warehouse.read(REJECTS))


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's rejects, replay those with missing keys, and count the rows loaded per message."""
    with scratch_warehouse(spark) as warehouse:
        _load_quarantine(warehouse, data_dir)
        replay_missing_keys(warehouse)
        snapshot = warehouse.snapshot()
        row_counts_df = (
            union_all(
                snapshot.read(table).select("batch_id") for table in LOADED_TABLES
            )
            .groupBy("batch_id")
            .count()
        )
        return materialize(
            lookup_join(
                snapshot.read(REPLAYS), row_counts_df, ["batch_id"], "left"
            ).selectExpr(
                "message_id",
                "event_type",
                "outcome",
                "filled_keys",
                "int(coalesce(count, 0)) AS rows_loaded",
            )
        )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types to detect added fields, removed fields and type changes."""
    return detect_schema_drift(Tables(spark, data_dir).messages)


def revenue_by_country_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue by shipping country and status from raw messages.

    Uses each order's latest event, skipping the order if that event has no items. Columns are pruned before the shuffle.
    """
    events = parse_accepted_events(Tables(spark, data_dir).messages, "order").filter(
        all_not_null("order_id")
    )
    projected_df = events.selectExpr(
        "order_id",
        "publish_time",
        "message_id",
        "shipping_address.country",
        "status",
        "transform(items, item -> struct(item.quantity, item.price)) AS lines",
    )
    latest_df = last_row_per_key(
        projected_df, ["order_id"], ["publish_time", "message_id"]
    )
    return (
        latest_df.selectExpr(
            "country", "status", "posexplode(lines) AS (position, line)"
        )
        .groupBy("country", "status")
        .agg(
            *aliased_columns(
                orders="count_if(position = 0)",
                units=total("line.quantity"),
                revenue=total(f"line.quantity * {round_to_cents('line.price')}"),
            )
        )
    )
