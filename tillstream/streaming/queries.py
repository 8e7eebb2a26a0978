"""Streaming jobs exposed as queries. Each consumes a data directory's entire topic using temporary storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import materialize, new_scratch_path
from tillstream.sources.messages import stream_topic
from tillstream.sources.tables import Tables
from tillstream.sources.warehouse import scratch_warehouse
from tillstream.streaming.activity import ActivityWindows, LoginBursts, UserVisits
from tillstream.streaming.jobs import StreamingJob
from tillstream.streaming.orders import CartToOrder, OrderTotals, StalledOrders
from tillstream.streaming.stock import LowStockAlerts, StockLevels
from tillstream.streaming.topic import MessageOutcomes


def _run_to_completion(
    spark: SparkSession, data_dir: str, job_type: type[StreamingJob], *inputs: DataFrame
) -> DataFrame:
    with scratch_warehouse(spark) as warehouse:
        job = job_type(warehouse, *inputs)
        messages = stream_topic(spark, Tables(spark, data_dir).topic_path)
        job.start(messages, new_scratch_path(spark, "checkpoint")).awaitTermination()
        return materialize(job.result())


def stream_message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts and byte totals of accepted, ignored and rejected messages."""
    return _run_to_completion(spark, data_dir, MessageOutcomes)


def stream_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity per event-time hour and platform, with late events counted separately."""
    return _run_to_completion(spark, data_dir, ActivityWindows)


def stream_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IP addresses that log in to many accounts within ten minutes."""
    return _run_to_completion(spark, data_dir, LoginBursts)


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visits, sessionized with a 30-minute inactivity gap regardless of client session IDs."""
    return _run_to_completion(spark, data_dir, UserVisits)


def stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock per product and warehouse, from the loaded history plus the topic's new movements."""
    return _run_to_completion(
        spark, data_dir, StockLevels, Tables(spark, data_dir).inventory
    )


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that drop a product's stock in a warehouse below five units."""
    return _run_to_completion(
        spark, data_dir, LowStockAlerts, Tables(spark, data_dir).inventory
    )


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and amounts by order date and status, using each order's latest event."""
    return _run_to_completion(spark, data_dir, OrderTotals)


def stream_stalled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that did not ship within 72 hours of being placed."""
    return _run_to_completion(spark, data_dir, StalledOrders)


def stream_cart_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cart addition to the next order within an hour, joining through the bridge table."""
    return _run_to_completion(
        spark, data_dir, CartToOrder, Tables(spark, data_dir).bridge
    )
