"""Deduplicated views of the append-only tables: orders, lines, movements, activities and user-customer pairs.

The tables hold one row per event, including duplicates from retried writes and resent events. Every report
builds on these views to avoid double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.functions.sql import all_not_null
from tillstream.model import ACTIVITY_COLUMNS, EVENT_SCHEMAS, MOVEMENT_COLUMNS
from tillstream.operators.groups import last_row_per_key
from tillstream.operators.ordered import find_nearest_linked_event


def get_current_orders(headers: DataFrame, *columns: str) -> DataFrame:
    """Return the latest header per order, with order_id, batch_id, load_timestamp and the given columns.

    `placed_at` is the order's earliest load timestamp.
    """
    order_events = headers.filter(all_not_null("order_id")).select(
        "order_id", "load_timestamp", "batch_id", *columns
    )
    return last_row_per_key(
        order_events,
        ["order_id"],
        ["load_timestamp", "batch_id"],
        placed_at="min(load_timestamp)",
    )


def deduplicate_order_lines(items: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct lines of each order event, with batch_id, item_id and the given columns.

    Join lines to headers on batch_id. Joining on order_id would match each line to every event of its order.
    """
    return items.select("batch_id", "item_id", *columns).distinct()


def with_address(orders: DataFrame, addresses: DataFrame, *columns: str) -> DataFrame:
    """Add the given address columns from the same order event, or nulls if it has no address."""
    return orders.join(
        addresses.select("batch_id", *columns).distinct(), "batch_id", "left"
    )


def join_event_lines(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Left join each order event to its lines. An event without lines yields one row with null line columns.

    Both sides are deduplicated before the join, so a batch_id has no more rows than its message has lines.
    Every step is keyed on batch_id, so tables bucketed by it need no shuffle.
    """
    header_columns = ("order_id", "customer_id", "order_date", "status")
    line_columns = EVENT_SCHEMAS["order"]["items"][0]
    joined = (
        headers.select("batch_id", *header_columns)
        .distinct()
        .join(deduplicate_order_lines(items, *line_columns), "batch_id", "left")
    )
    return joined.selectExpr(
        "batch_id",
        "item_id",
        *header_columns,
        *line_columns,
        "quantity * price AS line_amount",
    )


def join_event_details(
    headers: DataFrame, items: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Add each event's shipping address to the result of `join_event_lines`."""
    return with_address(
        join_event_lines(headers, items),
        addresses,
        *EVENT_SCHEMAS["order"]["shipping_address"],
    )


def join_ordered_products(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join each order to the distinct non-null product_ids in its lines."""
    products = (
        items.filter(all_not_null("product_id"))
        .select("batch_id", "product_id")
        .distinct()
    )
    return products.join(orders, "batch_id")


def deduplicate_movements(inventory: DataFrame) -> DataFrame:
    """Deduplicate stock events that were sent or written more than once."""
    return inventory.select(*MOVEMENT_COLUMNS).distinct()


def deduplicate_activities(activity: DataFrame) -> DataFrame:
    """Deduplicate activity events that were sent or written more than once."""
    return activity.select(*ACTIVITY_COLUMNS).distinct()


def pairs(bridge: DataFrame) -> DataFrame:
    """Return the bridge table's distinct (user_id, customer_id) pairs where neither ID is null."""
    return (
        bridge.select("user_id", "customer_id")
        .filter(all_not_null("user_id", "customer_id"))
        .distinct()
    )


def with_next_order(
    df: DataFrame, time_column: str, headers: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Add `next_order_at`, the earliest order time at or after `time_column` among the user's linked customers.

    `df` is read several times; materialize it first.
    """
    probes = df.selectExpr("user_id", f"{time_column} AS at").distinct()
    order_times = get_current_orders(headers, "customer_id").selectExpr(
        "customer_id", "placed_at AS at", "placed_at AS value"
    )
    next_orders = find_nearest_linked_event(
        probes, order_times, pairs(bridge), "user_id", "customer_id", forward=True
    )
    return df.join(
        next_orders.selectExpr(
            "user_id", f"at AS {time_column}", "value AS next_order_at"
        ),
        ["user_id", time_column],
        "left",
    )
