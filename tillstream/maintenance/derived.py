"""Tables derived from the loaded tables, and the jobs that refresh them."""

from __future__ import annotations

import hashlib
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstream.functions.sql import all_not_null, aliased_columns, total
from tillstream.ingest.parsing import parse_accepted_events
from tillstream.model import (
    EVENT_SCHEMAS,
    INVENTORY,
    MOVEMENT_COLUMNS,
    ORDER,
    ORDER_STATUSES,
    Table,
)
from tillstream.operators.groups import last_row_per_key, union_all
from tillstream.operators.incremental import insert_if_absent
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import minute_bucket, with_running_aggregates
from tillstream.plans.entities import get_current_orders, deduplicate_movements
from tillstream.session import materialize
from tillstream.sources.files import Folder
from tillstream.sources.messages import stream_topic
from tillstream.sources.tables import Tables
from tillstream.sources.warehouse import (
    Days,
    LoadId,
    Transaction,
    Warehouse,
    collect_distinct_days,
)
from tillstream.streaming.microbatch import start_stream

# `action` is the last merge operation applied to the order, or "kept" if unchanged since the initial load.
# `batch_id` comes from the order's loaded event, and is null for events merged directly from the topic.
CURRENT_ORDERS = Table(
    "current_order",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_date": "date",
        "status": "string",
        "total_amount": "double",
        "updated_at": "timestamp",
        "action": "string",
        "batch_id": "string",
    },
    cluster_by=("order_id",),
    day_column="order_date",
)
STATUS_HISTORY = Table(
    "order_status_history",
    {
        "order_id": "string",
        "version": "int",
        "status": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "events": "bigint",
        "is_regression": "boolean",
    },
    cluster_by=("order_id", "version"),
)
PRODUCTS = Table(
    "product",
    {
        "product_id": "string",
        "product_name": "string",
        "price": "double",
        "names": "bigint",
        "min_price": "double",
        "max_price": "double",
        "orders": "bigint",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
    },
    cluster_by=("product_id",),
)
# Tracks the movements already included in a stock summary, to prevent double counting.
COUNTED_MOVEMENTS = Table(
    "counted_movement",
    EVENT_SCHEMAS["inventory"],
    cluster_by=("product_id", "warehouse_id"),
    day_column="event_day",
    day_from="to_date(timestamp)",
)
# The daily summary also tracks each movement's origin: `opening` (initial load), `load` (incremental load) or `topic`.
SUMMARIZED_MOVEMENTS = COUNTED_MOVEMENTS.plus({"origin": "string"})
DAILY_MOVEMENTS = Table(
    "daily_movement",
    {
        "event_day": "date",
        "warehouse_id": "string",
        "reason": "string",
        "movements": "bigint",
        "net_change": "bigint",
        "new_movements": "bigint",
    },
    cluster_by=("warehouse_id", "reason"),
    day_column="event_day",
)
DERIVED_TABLES = (CURRENT_ORDERS, STATUS_HISTORY, PRODUCTS, DAILY_MOVEMENTS)

_ORDER_VALUE_COLUMNS = ("customer_id", "order_date", "status", "total_amount")


class _ChangeSet(NamedTuple):
    """Changes to a loaded table since it was last merged.

    Rows can only have been deleted from the `rewritten` day partitions (None means all partitions), and
    `remaining` holds the current rows of those partitions. `written` may include rows that were already merged.
    """

    rows: DataFrame
    written: DataFrame
    rewritten: Days | None
    remaining: DataFrame

    @classmethod
    def of(cls, source: Tables, table: Table, since_version: int) -> _ChangeSet:
        source_df = source.read(table)
        snapshot = source.snapshot
        if not snapshot.version:
            return cls(source_df, source_df, None, source_df)
        rewritten_days = snapshot.days_rewritten(table, since_version)
        return cls(
            source_df,
            snapshot.read(table, since=since_version),
            rewritten_days,
            snapshot.read(table, rewritten_days),
        )


def refresh(warehouse: Warehouse, table: Table, source: Tables) -> None:
    """Refresh a derived table from the loaded tables in `source`.

    Current orders and daily movements are refreshed incrementally: rows committed since the last run are
    merged in, and corrections are applied for partitions since rewritten by a rollback, erasure or compaction.
    An export is read in full. The status history and products are rebuilt from scratch.
    """
    if table is STATUS_HISTORY:
        _rebuild_table(warehouse, table, build_status_history(source.headers))
    elif table is PRODUCTS:
        _rebuild_table(warehouse, table, build_product_dimension(source.items))
    elif table in (CURRENT_ORDERS, DAILY_MOVEMENTS):
        source_table, merge = (
            (ORDER, _merge_headers)
            if table is CURRENT_ORDERS
            else (INVENTORY, _merge_inventory)
        )
        # The load number is a high-water mark: the last source commit that has been merged.
        load_id = LoadId(f"{table.name} from {source.root}", source.snapshot.version)
        with warehouse.update(load_id if load_id.number else None) as update:
            since_version = max(update.stored.last_number(load_id.source), 0)
            if (
                not load_id.number
                or source.snapshot.last_change(source_table) > since_version
            ):
                merge(
                    update,
                    _ChangeSet.of(source, source_table, since_version),
                    is_opening=not update.stored.last_change(table),
                )
    else:
        raise ValueError(f"{table.name} is not a derived table")


def merge_new_topic_files(warehouse: Warehouse, table: Table, topic_path: str) -> None:
    """Merge topic files added since the last checkpoint into `table`."""
    topic_path = Folder(warehouse.spark, topic_path).root
    checkpoint_path = warehouse.folder.path(
        f"_derived/{table.name}-{hashlib.sha256(topic_path.encode()).hexdigest()[:32]}"
    )
    messages = stream_topic(warehouse.spark, topic_path)
    start_stream(
        messages, warehouse, checkpoint_path, partial(merge_messages, table)
    ).awaitTermination()


def merge_messages(table: Table, messages: DataFrame, update: Transaction) -> None:
    """Merge messages that are not loaded yet into the current orders or the daily movements."""
    if table is CURRENT_ORDERS:
        merge_order_events(update, parse_accepted_events(messages, "order"))
    elif table is DAILY_MOVEMENTS:
        add_movements(update, parse_accepted_events(messages, "inventory"))
    else:
        raise ValueError(f"{table.name} is built from the loaded tables alone")


def _merge_headers(update: Transaction, changes: _ChangeSet, is_opening: bool) -> None:
    """Merge order header changes into the current orders.

    A row is stale if its source header was deleted or changed. Its order falls back to the latest remaining header.
    """

    def get_latest_orders(headers_df: DataFrame) -> DataFrame:
        orders_df = get_current_orders(headers_df, *_ORDER_VALUE_COLUMNS)
        return orders_df.withColumnRenamed("load_timestamp", "updated_at").drop(
            "placed_at"
        )

    if is_opening:
        update.append(
            CURRENT_ORDERS,
            get_latest_orders(changes.written).selectExpr("*", "'kept' AS action"),
        )
        return
    join_keys = ["order_id", "batch_id", *_ORDER_VALUE_COLUMNS]
    stored_df = update.stored.read(CURRENT_ORDERS, changes.rewritten).filter(
        all_not_null("batch_id")
    )
    stale_df = update.keep(
        lookup_join(
            stored_df,
            changes.remaining.select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
    )
    if stale_df.isEmpty():
        _upsert_orders(update, get_latest_orders(changes.written))
    else:
        fallback_df = changes.rows.join(
            stale_df.select("order_id"), "order_id", "left_semi"
        )
        _upsert_orders(
            update,
            get_latest_orders(union_all([changes.written, fallback_df])),
            stale_df,
        )


def merge_order_events(update: Transaction, events_df: DataFrame) -> None:
    """Upsert the latest accepted event for each order, overwriting a stored row only if the event is newer."""
    incoming_df = events_df.filter(all_not_null("order_id")).select(
        "order_id", "publish_time", "message_id", *_ORDER_VALUE_COLUMNS
    )
    latest_df = last_row_per_key(
        incoming_df, ["order_id"], ["publish_time", "message_id"]
    )
    _upsert_orders(
        update,
        latest_df.selectExpr(
            "*", "publish_time AS updated_at", "string(NULL) AS batch_id"
        ),
    )


def _upsert_orders(
    update: Transaction, orders_df: DataFrame, stale_df: DataFrame | None = None
) -> None:
    """Upsert orders, rewriting only the affected order_date partitions. Merging the same orders again is a no-op.

    A row in `stale_df` is overwritten even by an older event, and is deleted if it has no replacement.
    """
    stale_df = (
        update.stored.read(CURRENT_ORDERS, days=[]) if stale_df is None else stale_df
    )
    stored_df = update.stored.read(CURRENT_ORDERS).selectExpr(
        "order_id",
        "struct(updated_at, batch_id) AS stored_version",
        "order_date AS stored_date",
    )
    upserts_df = update.keep(
        orders_df.join(stored_df, "order_id", "left")
        .join(stale_df.selectExpr("order_id", "true AS is_stale"), "order_id", "left")
        .filter(
            "stored_version IS NULL OR is_stale OR struct(updated_at, batch_id) > stored_version"
        )
        .selectExpr("*", "IF(stored_version IS NULL, 'inserted', 'updated') AS action")
    )
    affected_df = union_all([upserts_df, stale_df.select("order_id", "order_date")])
    affected_days = collect_distinct_days(
        affected_df,
        "explode(array(order_date, IF(stored_version IS NULL, order_date, stored_date)))",
    )
    unchanged_df = update.stored.read(CURRENT_ORDERS, affected_days).join(
        affected_df.select("order_id"), "order_id", "left_anti"
    )
    if affected_days:
        update.replace(
            CURRENT_ORDERS,
            union_all([unchanged_df, upserts_df.select(*CURRENT_ORDERS.columns)]),
            affected_days,
        )


def build_status_history(headers_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per order and run of consecutive events with the same status.

    A period is a regression if its status ranks below that of an earlier one. The first pass finds
    the status changes. The second uses each change, plus a sentinel row after the order's last event,
    to close the preceding period.
    """
    events_df = materialize(
        headers_df.filter(all_not_null("order_id"))
        .select("order_id", "load_timestamp", "batch_id", "status")
        .distinct()
    )
    sentinels_df = events_df.groupBy("order_id").agg(
        *aliased_columns(load_timestamp="max(load_timestamp)", is_end="true")
    )
    status_rank = f"nullif(array_position(array{ORDER_STATUSES}, status), 0)"
    time_bucket = minute_bucket("load_timestamp")
    sequenced_df = with_running_aggregates(
        union_all([events_df.selectExpr("*", "false AS is_end"), sentinels_df]),
        ["order_id"],
        time_bucket,
        ["load_timestamp", "is_end", "batch_id"],
        include_current=False,
        previous=("max", "struct(load_timestamp, batch_id, status)"),
        highest_rank=("max", status_rank),
        earlier=("sum", "1"),
    )
    transitions_df = materialize(
        sequenced_df.filter(
            "is_end OR previous IS NULL OR NOT status <=> previous.status"
        ).selectExpr(
            "order_id",
            "load_timestamp",
            "is_end",
            "status",
            "coalesce(earlier, 0) AS position",
            f"coalesce({status_rank} < highest_rank, false) AS is_regression",
        )
    )
    periods_df = with_running_aggregates(
        transitions_df,
        ["order_id"],
        time_bucket,
        ["position"],
        include_current=False,
        opening=("max", "struct(position, load_timestamp, status, is_regression)"),
        version=("sum", "1"),
    )
    return periods_df.filter("opening IS NOT NULL").selectExpr(
        "order_id",
        "version",
        "opening.status",
        "opening.load_timestamp AS valid_from",
        "IF(is_end, NULL, load_timestamp) AS valid_to",
        "position - opening.position AS events",
        "opening.is_regression",
    )


def build_product_dimension(items_df: DataFrame) -> DataFrame:
    """Return one row per product, with the latest non-empty name and non-null price from its order lines.

    Duplicate rows do not affect any of these aggregates, so the lines need no deduplication.
    """
    lines_df = items_df.filter(all_not_null("product_id")).withColumn(
        "product_name", *aliased_columns(name="nullif(product_name, '')")
    )

    def latest_non_null_expr(column: str) -> str:
        return f"(max(struct(load_timestamp, item_id, {column})) FILTER (WHERE {column} IS NOT NULL))"

    by_name_df = lines_df.groupBy("product_id", "product_name").agg(
        *aliased_columns(
            named=latest_non_null_expr("product_name"),
            priced=latest_non_null_expr("price"),
            min_price="min(price)",
            max_price="max(price)",
            first_seen="min(load_timestamp)",
            last_seen="max(load_timestamp)",
        )
    )
    attributes_df = by_name_df.groupBy("product_id").agg(
        *aliased_columns(
            product_name="max(named).product_name",
            price="max(priced).price",
            names="count(product_name)",
            min_price="min(min_price)",
            max_price="max(max_price)",
            first_seen="min(first_seen)",
            last_seen="max(last_seen)",
        )
    )
    order_counts_df = lines_df.groupBy("product_id").agg(
        *aliased_columns(orders="count(DISTINCT order_id)")
    )
    return attributes_df.join(order_counts_df, "product_id")


def _rebuild_table(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    with warehouse.update() as update:
        update.replace(table, df)


def _merge_inventory(
    update: Transaction, changes: _ChangeSet, is_opening: bool
) -> None:
    """Merge inventory changes into the daily summary, retracting loaded movements whose source rows were all deleted."""
    counted_df = update.stored.read(SUMMARIZED_MOVEMENTS, changes.rewritten).filter(
        "origin != 'topic'"
    )
    deleted_df = update.keep(
        lookup_join(
            counted_df,
            deduplicate_movements(changes.remaining),
            MOVEMENT_COLUMNS,
            "left_anti",
        )
    )
    if affected_days := collect_distinct_days(deleted_df, "event_day"):
        retained_df = lookup_join(
            update.stored.read(SUMMARIZED_MOVEMENTS, affected_days),
            deduplicate_movements(deleted_df),
            MOVEMENT_COLUMNS,
            "left_anti",
        )
        update.replace(SUMMARIZED_MOVEMENTS, retained_df, affected_days)
    inserted_df = _register_new_movements(
        update, changes.written, "opening" if is_opening else "load"
    )
    _apply_summary_deltas(
        update, union_all([inserted_df, deleted_df.selectExpr("*", "-1 AS sign")])
    )


def add_movements(update: Transaction, events_df: DataFrame) -> set[str | None]:
    """Add uncounted stock events from the topic to the daily summary, and return the rewritten day partitions."""
    return _apply_summary_deltas(
        update, _register_new_movements(update, events_df, "topic")
    )


def _register_new_movements(
    update: Transaction, events_df: DataFrame, origin: str
) -> DataFrame:
    candidates_df = deduplicate_movements(events_df).selectExpr(
        "*", f"'{origin}' AS origin"
    )
    return insert_if_absent(
        update, SUMMARIZED_MOVEMENTS, candidates_df, MOVEMENT_COLUMNS
    ).selectExpr("*", "1 AS sign")


def _apply_summary_deltas(
    update: Transaction, signed_movements_df: DataFrame
) -> set[str | None]:
    """Apply signed movements to the daily summary, and return the rewritten day partitions.

    Movements from the initial load are excluded from `new_movements`.
    """
    deltas_df = signed_movements_df.selectExpr(
        "to_date(timestamp) AS event_day",
        "warehouse_id",
        "reason",
        "sign AS movements",
        "sign * quantity_change AS net_change",
        "IF(origin = 'opening', 0, sign) AS new_movements",
    )
    affected_days = collect_distinct_days(deltas_df, "event_day")
    sum_exprs = aliased_columns(
        **{name: total(name) for name in ("movements", "net_change", "new_movements")}
    )
    grouped = union_all(
        [update.stored.read(DAILY_MOVEMENTS, affected_days), deltas_df]
    ).groupBy("event_day", "warehouse_id", "reason")
    update.replace(
        DAILY_MOVEMENTS, grouped.agg(*sum_exprs).filter("movements > 0"), affected_days
    )
    return affected_days
