"""Streaming views of orders that tolerate out-of-order and duplicate events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.sql import all_not_null, round_to_cents, aliased_columns
from tillstream.ingest.parsing import parse_accepted_events
from tillstream.model import Table
from tillstream.operators.groups import union_all
from tillstream.operators.incremental import MergeOnReadTable
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import find_nearest_linked_event
from tillstream.operators.stateful import latest_row_changelog
from tillstream.plans.entities import pairs
from tillstream.sources.warehouse import Transaction, Warehouse, collect_distinct_days
from tillstream.streaming.jobs import StreamingJob, StatefulJob

_ORDER_KEY_SCHEMA = {"order_id": "string"}
_PUBLISH_ORDER_SCHEMA = {"publish_time": "timestamp", "message_id": "bigint"}

EXCLUDED_ORDERS = MergeOnReadTable(
    "order_set_aside",
    _ORDER_KEY_SCHEMA,
    {
        **_PUBLISH_ORDER_SCHEMA,
        "status": "string",
        "order_date": "date",
        "units": "decimal(38, 0)",
        "total_amount": "double",
    },
)
ORDER_TOTALS = MergeOnReadTable(
    "order_total",
    {"order_date": "date", "status": "string"},
    {"orders": "bigint", "units": "decimal(38, 0)", "amount": "decimal(38, 2)"},
)
ORDER_EVENTS = MergeOnReadTable(
    "order_event",
    {**_ORDER_KEY_SCHEMA, **_PUBLISH_ORDER_SCHEMA},
    {"status": "string"},
    _ORDER_KEY_SCHEMA,
    "to_date(publish_time)",
)
# Orders not known to have shipped by their deadline, which may still be in the future.
UNSHIPPED_ORDERS = MergeOnReadTable(
    "unshipped_order",
    _ORDER_KEY_SCHEMA,
    {"pending_at": "timestamp", "resolved_at": "timestamp"},
)
DEADLINE_STATUSES = MergeOnReadTable(
    "deadline_status", _ORDER_KEY_SCHEMA, {"last_status": "string"}
)
# The maximum publish time as of each batch.
MAX_PUBLISH_TIME = Table(
    "topic_clock", {"publish_time": "timestamp"}, cluster_by=("publish_time",)
)
PLACED_ORDERS = MergeOnReadTable(
    "placed_order",
    {"customer_id": "string", "ordered_at": "timestamp", "message_id": "bigint"},
    _ORDER_KEY_SCHEMA,
    found_by=["customer_id"],
    day_from="to_date(ordered_at)",
)
CART_MATCHES = MergeOnReadTable(
    "cart_match",
    {"user_id": "string", "added_at": "timestamp"},
    {"order_id": "string", "customer_id": "string", "ordered_at": "timestamp"},
    found_by=["user_id"],
    day_from="to_date(added_at)",
)


def _extract_order_events(messages: DataFrame) -> DataFrame:
    return parse_accepted_events(messages, "order").filter(all_not_null("order_id"))


class OrderTotals(StatefulJob):
    """Aggregate orders, units and amounts by order date and status. A newer event retracts the previous one.

    The state store holds each order's latest event, so a batch reads only the totals.

    An amount too large to sum as an exact decimal must not fail the stream. The order is counted without
    its amount, and is listed by `set_aside` until a newer event corrects it.
    """

    TABLES = (ORDER_TOTALS, EXCLUDED_ORDERS)
    IS_TOO_LARGE = "abs(total_amount) >= 1e30"

    def fold(self, messages: DataFrame) -> DataFrame:
        units_expr = "aggregate(items, CAST(0 AS decimal(38, 0)), (units, item) -> units + coalesce(item.quantity, 0))"
        events = _extract_order_events(messages).selectExpr(
            *_ORDER_KEY_SCHEMA,
            *_PUBLISH_ORDER_SCHEMA,
            "status",
            "order_date",
            "total_amount",
            f"{units_expr} AS units",
        )
        return latest_row_changelog(
            events, "order_id", ["unix_micros(publish_time)", "message_id"]
        )

    def apply(self, changelog: DataFrame, txn: Transaction) -> None:
        retractions = changelog.filter("old IS NOT NULL").selectExpr(
            "old.*", "-1 AS orders"
        )
        signed_orders = union_all(
            [changelog.selectExpr("new.*", "1 AS orders"), retractions]
        )
        amount_expr = round_to_cents(
            f"IF({self.IS_TOO_LARGE}, NULL, orders * total_amount)"
        )
        deltas = signed_orders.selectExpr(
            "order_date",
            "status",
            "orders",
            "orders * units AS units",
            f"{amount_expr} AS amount",
        )
        ORDER_TOTALS.accumulate(txn, deltas, keep="orders > 0")
        has_oversized_amount = f"exists(array(old.total_amount, new.total_amount), total_amount -> {self.IS_TOO_LARGE})"
        EXCLUDED_ORDERS.put(
            txn,
            changelog.filter(has_oversized_amount).select("new.*"),
            f"({self.IS_TOO_LARGE}) IS NOT TRUE",
        )

    def result(self) -> DataFrame:
        return ORDER_TOTALS.read(self.warehouse.snapshot()).withColumn(
            "units", F.col("units").try_cast("bigint")
        )

    def set_aside(self) -> DataFrame:
        """Return the latest event for each order whose amount is excluded from the totals."""
        return EXCLUDED_ORDERS.read(self.warehouse.snapshot())


class StalledOrders(StatefulJob):
    """Detect orders that were neither shipped nor delivered within 72 hours of becoming pending.

    The current time is the topic's maximum publish time. The state store holds each order's milestones and
    latest event, which are enough to evaluate it. Stored events are read only when a pre-deadline event arrives with
    or after a post-deadline one, and only for the days between that event and the deadline (at most four).
    """

    TABLES = (ORDER_EVENTS, UNSHIPPED_ORDERS, DEADLINE_STATUSES, MAX_PUBLISH_TIME)
    DEADLINE = "pending_at + INTERVAL 72 HOURS"
    IS_ON_TIME = f"(resolved_at <= {DEADLINE}) IS TRUE"
    NEWEST = "max(struct(publish_time, message_id, status))"

    def fold(self, messages: DataFrame) -> DataFrame:
        """Return a union of three row types: order events, per-order state and the maximum publish time."""
        events = _extract_order_events(messages).select(
            *_ORDER_KEY_SCHEMA, *_PUBLISH_ORDER_SCHEMA, "status"
        )
        milestones = aliased_columns(
            pending_at="min(publish_time) FILTER (WHERE status = 'pending')",
            resolved_at="min(publish_time) FILTER (WHERE status IN ('shipped', 'delivered'))",
            newest=self.NEWEST,
        )
        max_publish_time = messages.agg(*aliased_columns(now="max(publish_time)"))
        return union_all(
            [events, events.groupBy("order_id").agg(*milestones), max_publish_time]
        )

    def apply(self, changes: DataFrame, txn: Transaction) -> None:
        events = changes.filter("message_id IS NOT NULL").select(
            *_ORDER_KEY_SCHEMA, *_PUBLISH_ORDER_SCHEMA, "status"
        )
        orders = changes.filter("pending_at IS NOT NULL").select(
            *_ORDER_KEY_SCHEMA, "pending_at", "resolved_at", "newest"
        )
        ORDER_EVENTS.put(txn, events.distinct())
        UNSHIPPED_ORDERS.put(txn, orders, self.IS_ON_TIME)
        DEADLINE_STATUSES.put(
            txn, self._last_statuses(orders, events, txn), self.IS_ON_TIME
        )
        txn.append(
            MAX_PUBLISH_TIME,
            changes.filter("now IS NOT NULL").selectExpr("now AS publish_time"),
        )

    def _with_last_event(self, orders: DataFrame, events: DataFrame) -> DataFrame:
        """Add each order's latest event at or before its deadline as `last`, dropping orders that have none."""
        pre_deadline_events = lookup_join(events, orders, ["order_id"]).filter(
            f"publish_time <= {self.DEADLINE}"
        )
        return pre_deadline_events.groupBy(*orders.columns).agg(
            *aliased_columns(last=self.NEWEST)
        )

    def _last_statuses(
        self, orders: DataFrame, events: DataFrame, txn: Transaction
    ) -> DataFrame:
        """Return the orders whose status at the deadline `events` may have changed, with it as `last_status`."""
        affected_orders = txn.keep(self._with_last_event(orders, events))
        can_use_latest = f"newest.publish_time <= {self.DEADLINE} OR {self.IS_ON_TIME}"
        orders_from_state = affected_orders.filter(can_use_latest).withColumn(
            "last", F.col("newest")
        )
        overdue_orders = affected_orders.filter(f"NOT ({can_use_latest})")
        lookup_days_expr = (
            f"explode(sequence(date(last.publish_time), date({self.DEADLINE})))"
        )
        if txn.stored.last_change(ORDER_EVENTS.table) and (
            days := collect_distinct_days(overdue_orders, lookup_days_expr)
        ):
            candidate_events = union_all(
                [
                    ORDER_EVENTS.find(txn, overdue_orders, days),
                    overdue_orders.select("order_id", "last.*"),
                ]
            )
            overdue_orders = self._with_last_event(
                overdue_orders.drop("last"), candidate_events
            )
        return union_all([orders_from_state, overdue_orders]).withColumn(
            "last_status", F.col("last.status")
        )

    def result(self) -> DataFrame:
        snapshot = self.warehouse.snapshot()
        max_publish_time = (
            snapshot.read(MAX_PUBLISH_TIME).agg(F.max("publish_time")).scalar()
        )
        overdue_orders = UNSHIPPED_ORDERS.read(snapshot).filter(
            F.expr(self.DEADLINE) <= max_publish_time
        )
        stalled_orders = overdue_orders.join(
            DEADLINE_STATUSES.read(snapshot), "order_id"
        )
        return stalled_orders.select(
            "order_id", "pending_at", "last_status", "resolved_at"
        )


class CartToOrder(StreamingJob):
    """Match each cart addition to the first pending order placed by a linked customer within the next hour.

    Each batch matches its own additions and rematches recent ones for users whose customers ordered in that batch.
    """

    TABLES = (PLACED_ORDERS, CART_MATCHES)
    WITHIN = "INTERVAL 60 MINUTES"

    def __init__(self, warehouse: Warehouse, bridge: DataFrame):
        super().__init__(warehouse)
        self.links = pairs(bridge)

    def apply(self, messages: DataFrame, txn: Transaction) -> None:
        is_cart_add = f"event_type = 'user_activity' AND activity_type = 'add_to_cart' AND {all_not_null('user_id', 'timestamp')}"
        is_pending_order = f"event_type = 'order' AND status = 'pending' AND {all_not_null('order_id', 'customer_id')}"
        events = txn.keep(
            parse_accepted_events(messages, "order", "user_activity")
            .filter(f"({is_cart_add}) OR ({is_pending_order})")
            .selectExpr(
                "event_type = 'order' AS is_order",
                "IF(event_type = 'order', publish_time, timestamp) AS at",
                "user_id",
                "customer_id",
                "message_id",
                "order_id",
            )
            .distinct()
        )
        cart_days = collect_distinct_days(
            events,
            f"explode(array(date(at), date(IF(is_order, at - {self.WITHIN}, at))))",
        )
        if not cart_days:
            return
        new_cart_adds = events.filter("NOT is_order").select("user_id", "at")
        new_orders = events.filter("is_order").withColumnRenamed("at", "ordered_at")
        buyers = lookup_join(
            self.links,
            new_orders.select("customer_id").distinct(),
            ["customer_id"],
            "left_semi",
        )
        existing_matches = txn.keep(
            CART_MATCHES.find(txn, union_all([new_cart_adds, buyers]), cart_days)
        )
        cart_adds = txn.keep(
            union_all(
                [
                    existing_matches.selectExpr("user_id", "added_at AS at"),
                    new_cart_adds,
                ]
            ).distinct()
        )

        links = txn.keep(
            lookup_join(
                self.links,
                cart_adds.select("user_id").distinct(),
                ["user_id"],
                "left_semi",
            )
        )
        order_days = collect_distinct_days(
            events, "explode(sequence(date_sub(at, 1), date_add(at, 1)))"
        )
        orders = union_all(
            [PLACED_ORDERS.find(txn, links, order_days), new_orders]
        ).selectExpr(
            "customer_id",
            "ordered_at AS at",
            "struct(ordered_at, message_id, order_id, customer_id) AS value",
        )
        next_orders = find_nearest_linked_event(
            cart_adds, orders, links, "user_id", "customer_id", forward=True
        )
        matches = cart_adds.join(
            next_orders.filter(f"value.ordered_at <= at + {self.WITHIN}"),
            ["user_id", "at"],
            "left",
        )
        PLACED_ORDERS.put(txn, new_orders)
        CART_MATCHES.swap(
            txn,
            existing_matches,
            matches.selectExpr("user_id", "at AS added_at", "value.*"),
        )

    def result(self) -> DataFrame:
        return CART_MATCHES.read(self.warehouse.snapshot())
