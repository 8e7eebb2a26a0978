"""Streaming views of stock. Both jobs bootstrap from the inventory history and deduplicate movements."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame

from tillstream.functions.sql import all_not_null, aliased_columns, total
from tillstream.ingest.parsing import parse_accepted_events
from tillstream.model import EVENT_SCHEMAS, MOVEMENT_COLUMNS, Table
from tillstream.operators.groups import first_row_per_key, union_all
from tillstream.operators.incremental import MergeOnReadTable
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import minute_bucket, with_running_aggregates
from tillstream.plans.entities import deduplicate_movements
from tillstream.sources.files import to_glob_pattern
from tillstream.sources.warehouse import LoadId, Transaction, Warehouse
from tillstream.streaming.jobs import StatefulJob

_STOCK_KEY_SCHEMA = {"product_id": "string", "warehouse_id": "string"}
_PUBLISH_ORDER_SCHEMA = {"publish_time": "timestamp", "message_id": "bigint"}
_MOVEMENT_DETAIL_SCHEMA = {
    name: data_type
    for name, data_type in EVENT_SCHEMAS["inventory"].items()
    if name not in _STOCK_KEY_SCHEMA
}

# Historical movements, plus one summary row per product and warehouse with their sum and count.
OPENING_STOCK = Table(
    "opening_stock",
    {**EVENT_SCHEMAS["inventory"], "opening": "bigint", "old_movements": "bigint"},
    tuple(_STOCK_KEY_SCHEMA),
)
STOCK_LEVELS = MergeOnReadTable(
    "stock_level",
    _STOCK_KEY_SCHEMA,
    {
        "opening": "bigint",
        "on_hand": "bigint",
        "new_movements": "bigint",
        "last_movement": "timestamp",
    },
)
# One row per new movement, keyed by its earliest message.
STOCK_LEDGER = MergeOnReadTable(
    "stock_ledger",
    {**_STOCK_KEY_SCHEMA, **_PUBLISH_ORDER_SCHEMA},
    {**_MOVEMENT_DETAIL_SCHEMA, "balance_after": "bigint"},
    _STOCK_KEY_SCHEMA,
    "to_date(publish_time)",
)
STOCK_ALERTS = MergeOnReadTable(
    "low_stock_alert",
    {**_STOCK_KEY_SCHEMA, **_PUBLISH_ORDER_SCHEMA},
    {"balance_before": "bigint", "balance_after": "bigint"},
    _STOCK_KEY_SCHEMA,
    "to_date(publish_time)",
)


def _compute_stock_levels(movements: DataFrame) -> DataFrame:
    """Deduplicate movements and aggregate them into stock levels. Which duplicate is kept does not matter."""
    dedup_columns = [*MOVEMENT_COLUMNS, "opening", "old_movements"]
    aggregates = aliased_columns(
        opening=total("opening"),
        on_hand=total("quantity_change"),
        new_movements=total("coalesce(-old_movements, 1)"),
        last_movement="max(timestamp)",
    )
    return (
        movements.select(*dedup_columns)
        .dropDuplicates(dedup_columns)
        .groupBy(*_STOCK_KEY_SCHEMA)
        .agg(*aggregates)
    )


class StockLevels(StatefulJob):
    """Track stock per product and warehouse. `inventory` is read only on the first start.

    The state store holds the movements and stock levels, so a batch does not read any table.
    """

    TABLES = (STOCK_LEVELS,)

    def __init__(self, warehouse: Warehouse, inventory: DataFrame):
        super().__init__(warehouse)
        self.inventory = inventory

    def _arrivals(self, messages: DataFrame) -> DataFrame:
        """Return the stream of stock events. The first batch includes the opening stock, with null message columns."""
        with self.warehouse.update(LoadId("opening stock")) as txn:
            history = deduplicate_movements(self.inventory)
            opening_totals = history.groupBy(*_STOCK_KEY_SCHEMA).agg(
                *aliased_columns(
                    opening=total("quantity_change"), old_movements="count(*)"
                )
            )
            txn.append(OPENING_STOCK, union_all([history, opening_totals]))
        opening_stock = self.warehouse.read(OPENING_STOCK)
        # The table was written in a single commit, so it has at most one directory.
        directories = {
            unquote(file.rpartition("/")[0]) for file in opening_stock.inputFiles()
        }
        reader = self.warehouse.spark.readStream.schema(opening_stock.schema)
        events = parse_accepted_events(messages, "inventory").select(
            *MOVEMENT_COLUMNS,
            *_PUBLISH_ORDER_SCHEMA,
            *aliased_columns(opening="bigint(NULL)", old_movements="bigint(NULL)"),
        )
        return union_all(
            [
                events,
                *(
                    reader.parquet(to_glob_pattern(directory))
                    for directory in directories
                ),
            ]
        )

    def fold(self, messages: DataFrame) -> DataFrame:
        return _compute_stock_levels(self._arrivals(messages))

    def apply(self, levels: DataFrame, txn: Transaction) -> None:
        STOCK_LEVELS.put(txn, levels)

    def result(self) -> DataFrame:
        return STOCK_LEVELS.read(self.warehouse.snapshot())


class LowStockAlerts(StockLevels):
    """Emit an alert for each event that drops a product's stock in a warehouse below five units.

    Events are applied by publish time and message ID, regardless of arrival order. Each batch recomputes
    the balances for its keys from its earliest event onward. While events arrive in order, there are no stored
    rows in that range, so alerts are only appended. An out-of-order event can also correct or retract
    the alerts of later events that were already applied.
    """

    TABLES = (STOCK_LEVELS, STOCK_LEDGER, STOCK_ALERTS)
    THRESHOLD = 5

    def fold(self, messages: DataFrame) -> DataFrame:
        """Return changed stock levels and the events that are their movement's earliest so far. History sorts first."""
        movements = self._arrivals(messages)
        earliest_events = (
            movements.filter(all_not_null(*_STOCK_KEY_SCHEMA, "quantity_change"))
            .selectExpr(
                *MOVEMENT_COLUMNS,
                "struct(publish_time, message_id, current_timestamp() AS seen_at) AS sent",
            )
            .groupBy(*MOVEMENT_COLUMNS)
            .agg(*aliased_columns(sent="min(sent)"))
            .filter(
                "sent.message_id IS NOT NULL AND sent.seen_at = current_timestamp()"
            )
            .select(*MOVEMENT_COLUMNS, "sent.publish_time", "sent.message_id")
        )
        return union_all([_compute_stock_levels(movements), earliest_events])

    def apply(self, changes: DataFrame, txn: Transaction) -> None:
        levels = changes.filter("message_id IS NULL")
        super().apply(levels, txn)
        earliest_events = changes.filter("message_id IS NOT NULL").select(
            *MOVEMENT_COLUMNS, *_PUBLISH_ORDER_SCHEMA
        )
        (start_micros,) = earliest_events.selectExpr(
            "unix_micros(min(publish_time))"
        ).first()
        if start_micros is None:
            return
        recompute_filter = f"day >= to_date(timestamp_micros({start_micros})) AND publish_time >= timestamp_micros({start_micros})"
        existing_entries = txn.keep(
            STOCK_LEDGER.find(txn, earliest_events, where=recompute_filter)
        )
        entries = first_row_per_key(
            union_all([existing_entries.drop("balance_after"), earliest_events]),
            MOVEMENT_COLUMNS,
            [*_PUBLISH_ORDER_SCHEMA],
        )

        # The entries end at the current stock level, so derive balances by subtracting a reverse running sum from it.
        # A key whose movements were only reordered still ends at its last stored balance.
        closing_balances = (
            union_all([levels.select(*_STOCK_KEY_SCHEMA, "on_hand"), existing_entries])
            .groupBy(*_STOCK_KEY_SCHEMA)
            .agg(
                *aliased_columns(
                    on_hand="coalesce(max(on_hand), max(struct(publish_time, message_id, balance_after)).balance_after)"
                )
            )
        )
        bucket_expr = f"-{minute_bucket('publish_time')}"
        descending_order = [f"{name} DESC" for name in _PUBLISH_ORDER_SCHEMA]
        running_totals = with_running_aggregates(
            entries,
            [*_STOCK_KEY_SCHEMA],
            bucket_expr,
            descending_order,
            since=("sum", "quantity_change"),
        )
        balance_columns = aliased_columns(
            balance_before="on_hand - since",
            balance_after="on_hand - since + quantity_change",
        )
        ledger = txn.keep(
            lookup_join(running_totals, closing_balances, [*_STOCK_KEY_SCHEMA]).select(
                "*", *balance_columns
            )
        )
        alerts = ledger.filter(
            f"balance_before >= {self.THRESHOLD} AND balance_after < {self.THRESHOLD}"
        )
        STOCK_LEDGER.swap(txn, existing_entries, ledger)
        STOCK_ALERTS.swap(
            txn, STOCK_ALERTS.find(txn, earliest_events, where=recompute_filter), alerts
        )

    def result(self) -> DataFrame:
        alerts = STOCK_ALERTS.read(self.warehouse.snapshot())
        return alerts.select(
            "message_id", "publish_time", *_STOCK_KEY_SCHEMA, *STOCK_ALERTS.values
        )
