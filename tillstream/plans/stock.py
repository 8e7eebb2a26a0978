"""Inventory reports derived from signed stock movements per product and warehouse."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.sql import all_not_null, literal, aliased_columns, total
from tillstream.model import INVENTORY
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import (
    as_of_aggregate,
    minute_bucket,
    with_running_aggregates,
)
from tillstream.period import TODAY, start_of_day
from tillstream.plans.entities import (
    get_current_orders,
    deduplicate_order_lines,
    deduplicate_movements,
)
from tillstream.session import materialize
from tillstream.sources.tables import Tables

_STOCK_KEYS = ("product_id", "warehouse_id")
_SALES_WINDOW_DAYS = 28
_REORDER_DAYS = 14


def _read_complete_movements(
    spark: SparkSession, data_dir: str, before: date | None = None
) -> DataFrame:
    inventory = Tables(spark, data_dir).read(INVENTORY, before=before)
    return deduplicate_movements(inventory).filter(
        all_not_null(*_STOCK_KEYS, "quantity_change", "timestamp")
    )


def _aggregate_daily_movements(movements: DataFrame) -> DataFrame:
    """Aggregate movements by product, warehouse and day, limiting window partitions to one row per day."""
    return movements.groupBy(
        *_STOCK_KEYS, *aliased_columns(day="to_date(timestamp)")
    ).agg(
        *aliased_columns(
            units_in="sum(greatest(quantity_change, 0))",
            units_out="-sum(least(quantity_change, 0))",
        )
    )


def stock_on_hand(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Compute the stock balance and days of cover per product and warehouse.

    Cover is based on the last four weeks of sales. Less than two weeks of cover sets the `reorder` flag.
    """
    window_start, window_end = (
        literal(start_of_day(day))
        for day in (today - timedelta(days=_SALES_WINDOW_DAYS), today)
    )
    is_recent_sale = (
        f"reason = 'sale' AND timestamp >= {window_start} AND timestamp < {window_end}"
    )
    return (
        deduplicate_movements(Tables(spark, data_dir).inventory)
        .groupBy(*_STOCK_KEYS)
        .agg(
            *aliased_columns(
                movements="count(*)",
                on_hand=total("quantity_change"),
                last_movement="max(timestamp)",
                sold_28d=f"-{total('quantity_change', where=is_recent_sale)}",
            )
        )
        .selectExpr(
            "*",
            f"IF(sold_28d > 0, {_SALES_WINDOW_DAYS} * greatest(on_hand, 0) / sold_28d, NULL) AS days_of_cover",
            f"sold_28d > 0 AND {_REORDER_DAYS} * sold_28d > {_SALES_WINDOW_DAYS} * on_hand AS reorder",
        )
    )


def stock_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening stock, units in and out, and closing stock per product, warehouse and day with movements."""
    closing_balance_expr = "sum(units_in - units_out) OVER (PARTITION BY product_id, warehouse_id ORDER BY day)"
    return (
        _aggregate_daily_movements(_read_complete_movements(spark, data_dir))
        .selectExpr("*", f"{closing_balance_expr} AS closing")
        .selectExpr(
            *_STOCK_KEYS,
            "day",
            "closing - units_in + units_out AS opening",
            "units_in",
            "units_out",
            "closing",
        )
    )


def stock_age_fifo(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute the remaining units and age of each day's stock receipts, assuming FIFO consumption."""
    daily_movements = _aggregate_daily_movements(
        _read_complete_movements(spark, data_dir, today)
    )
    partition_clause = "PARTITION BY product_id, warehouse_id"
    remaining_units_expr = f"sum(units_in) OVER ({partition_clause} ORDER BY day) - sum(units_out) OVER ({partition_clause})"
    return daily_movements.selectExpr(
        *_STOCK_KEYS,
        "day AS received_on",
        "units_in AS units_received",
        f"least(units_in, {remaining_units_expr}) AS units_left",
        f"datediff({literal(today)}, day) AS age_days",
    ).filter("units_left > 0")


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stockout periods per product and warehouse.

    A stockout starts when the balance drops to zero or below and ends when it becomes positive again.
    """
    stock_deltas = (
        _read_complete_movements(spark, data_dir)
        .groupBy(*_STOCK_KEYS, "timestamp")
        .agg(
            *aliased_columns(
                change="sum(quantity_change)", sales="count_if(reason = 'sale')"
            )
        )
    )
    time_bucket = minute_bucket("timestamp")
    balances = with_running_aggregates(
        materialize(stock_deltas),
        _STOCK_KEYS,
        time_bucket,
        ["timestamp"],
        balance=("sum", "change"),
    )
    # A row belongs to a stockout only if the balance is zero or negative before or after its change.
    stockout_balances = materialize(
        balances.filter("balance <= 0 OR balance - change <= 0")
    )
    stockout_start_expr = "IF(balance <= 0 AND balance - change > 0, timestamp, NULL)"
    return (
        with_running_aggregates(
            stockout_balances,
            _STOCK_KEYS,
            time_bucket,
            ["timestamp"],
            started_at=("max", stockout_start_expr),
        )
        .filter(all_not_null("started_at"))
        .groupBy(*_STOCK_KEYS, "started_at")
        .agg(
            *aliased_columns(
                ended_at="min(timestamp) FILTER (WHERE balance > 0)",
                lowest_balance="min(balance)",
                sales_while_out=total(
                    "sales", where="timestamp > started_at AND balance <= 0"
                ),
            )
        )
    )


def oversold_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose quantity of a stocked product exceeded total stock across warehouses at order time."""
    tables = Tables(spark, data_dir)
    stocked_products = tables.inventory.select("product_id").distinct()
    ordered_quantities = (
        deduplicate_order_lines(
            tables.items.filter("product_id IS NOT NULL AND quantity > 0"),
            "product_id",
            "quantity",
        )
        .groupBy("batch_id", "product_id")
        .agg(*aliased_columns(units_ordered="sum(quantity)"))
        .join(get_current_orders(tables.headers), "batch_id")
        .selectExpr("order_id", "product_id", "placed_at AS at", "units_ordered")
    )
    ordered_quantities = materialize(
        lookup_join(ordered_quantities, stocked_products, ["product_id"], "left_semi")
    )
    stock_deltas = (
        deduplicate_movements(tables.inventory)
        .filter(all_not_null("product_id", "timestamp"))
        .selectExpr("product_id", "timestamp AS at", "quantity_change AS value")
    )
    stock_at_order_time = as_of_aggregate(
        ordered_quantities.select("product_id", "at").distinct(),
        stock_deltas,
        ["product_id"],
        "sum",
    )
    return (
        ordered_quantities.join(stock_at_order_time, ["product_id", "at"])
        .selectExpr(
            "order_id",
            "product_id",
            "at AS placed_at",
            "units_ordered",
            "coalesce(value, 0) AS stock_then",
        )
        .filter("units_ordered > stock_then")
        .selectExpr("*", "units_ordered - greatest(stock_then, 0) AS shortfall")
    )
