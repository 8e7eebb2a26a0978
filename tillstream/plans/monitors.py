"""Pipeline monitoring: ingestion gaps, duplicate messages and column profiling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.lineage import fingerprint
from tillstream.functions.sql import literal, aliased_columns, named_struct, total
from tillstream.ingest.parsing import parse_accepted_events
from tillstream.model import (
    ACTIVITY_COLUMNS,
    EVENT_TYPES,
    LINEAGE_COLUMNS,
    LOADED_TABLES,
    MOVEMENT_COLUMNS,
    Table,
    table_named,
)
from tillstream.operators.groups import union_all
from tillstream.period import NOW
from tillstream.session import materialize
from tillstream.sources.tables import Tables

# Events of the same type are duplicates if they match on these columns. Each event type has a table of the same name.
_CONTENT_COLUMNS = {
    "order": ("order_id", "customer_id", "order_date", "status", "total_amount"),
    "inventory": MOVEMENT_COLUMNS,
    "user_activity": ACTIVITY_COLUMNS,
}


def load_gaps(
    spark: SparkSession, data_dir: str, outage_events: int = 15, now: datetime = NOW
) -> DataFrame:
    """Find whole-hour ingestion gaps per event type, with the expected event count for each gap.

    The baseline is the mean event count for the same hours of the day. A gap is an outage only if
    at least `outage_events` events were expected, so low-traffic nights are not flagged. An ongoing
    gap ends at the hour of `now`. After a single scan, all processing runs on hourly aggregates.
    """
    tables = Tables(spark, data_dir)
    loads = union_all(
        tables.read(table_named(event_type)).select(
            *aliased_columns(
                event_type=literal(event_type),
                hour_start="date_trunc('hour', load_timestamp)",
            )
        )
        for event_type in EVENT_TYPES
    )
    hourly_counts = materialize(loads.groupBy("event_type", "hour_start").count())
    day_counts = hourly_counts.groupBy("event_type").agg(
        *aliased_columns(days="count(DISTINCT to_date(hour_start))")
    )
    hour_of_day_totals = hourly_counts.groupBy(
        "event_type", *aliased_columns(hour_of_day="hour(hour_start)")
    ).agg(*aliased_columns(events="sum(count)"))
    next_load_expr = (
        "lead(hour_start) OVER (PARTITION BY event_type ORDER BY hour_start)"
    )
    gap_end_expr = f"coalesce({next_load_expr}, date_trunc('hour', {literal(now)}))"
    return (
        hourly_counts.selectExpr(
            "event_type",
            "hour_start + INTERVAL 1 HOUR AS started_at",
            f"{gap_end_expr} AS ended_at",
        )
        .filter("ended_at > started_at")
        .selectExpr(
            "*",
            "explode(sequence(started_at, ended_at - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS silent_hour",
        )
        .selectExpr("*", "hour(silent_hour) AS hour_of_day")
        .join(hour_of_day_totals, ["event_type", "hour_of_day"], "left")
        .join(day_counts, "event_type")
        .groupBy("event_type", "started_at", "ended_at")
        .agg(
            *aliased_columns(
                hours="count(*)", usual_events=f"{total('events')} / max(days)"
            )
        )
        .selectExpr("*", f"usual_events >= {outage_events} AS is_outage")
    )


def topic_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and duplicate accepted deliveries per event type, as a pre-load check.

    Each delivery is classified as `redelivered` by the message bus, `resent` by its publisher with a
    different message ID, `already_loaded` into the warehouse, or new. Orders are compared by their headers.
    """
    tables = Tables(spark, data_dir)
    fingerprint_cases = " ".join(
        f"WHEN '{event_type}' THEN {fingerprint(columns)}"
        for event_type, columns in _CONTENT_COLUMNS.items()
    )
    incoming_events = (
        parse_accepted_events(tables.messages)
        .selectExpr("*", "metadata.*")
        .selectExpr(
            "event_type",
            f"CASE event_type {fingerprint_cases} END AS content",
            "message_id",
        )
    )
    loaded_events = (
        tables.read(table_named(event_type)).select(
            *aliased_columns(
                event_type=literal(event_type), content=fingerprint(columns)
            )
        )
        for event_type, columns in _CONTENT_COLUMNS.items()
    )
    return (
        union_all([incoming_events, *loaded_events])
        .groupBy("event_type", "content")
        .agg(
            *aliased_columns(
                copies="count(message_id)",
                messages="count(DISTINCT message_id)",
                is_loaded="bool_or(message_id IS NULL)",
            )
        )
        .filter("copies > 0")
        .groupBy("event_type")
        .agg(
            *aliased_columns(
                deliveries="sum(copies)",
                redelivered="sum(copies - messages)",
                resent="sum(messages - 1)",
                already_loaded="count_if(is_loaded)",
                new_events="count_if(NOT is_loaded)",
            )
        )
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null count, empty count and maximum string length per table, load day and column.

    The loader accepts nulls, so only this report reveals when a publisher stops populating a field.
    """
    tables = Tables(spark, data_dir)

    def build_column_stats_sql(column: str, data_type: str) -> str:
        length_expr = (
            f"length(`{column}`)" if data_type == "string" else "CAST(NULL AS int)"
        )
        return named_struct(
            {
                "column_name": literal(column),
                "null_rows": f"count_if(`{column}` IS NULL)",
                "empty_rows": f"count_if({length_expr} = 0)",
                "max_length": f"max({length_expr})",
            }
        )

    def profile_table(table: Table) -> DataFrame:
        stats_exprs = (
            build_column_stats_sql(column, data_type)
            for column, data_type in table.columns.items()
            if column not in LINEAGE_COLUMNS
        )
        return (
            tables.read(table)
            .groupBy(*aliased_columns(load_day="to_date(load_timestamp)"))
            .agg(
                *aliased_columns(
                    row_count="count(*)", profiles=f"array({', '.join(stats_exprs)})"
                )
            )
            .selectExpr(
                f"'{table.name}' AS table_name",
                "load_day",
                "row_count",
                "inline(profiles)",
            )
        )

    return union_all(map(profile_table, LOADED_TABLES))
