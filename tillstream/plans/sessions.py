"""Site activity reports: sessions, conversion and active users."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.sql import all_not_null, literal, aliased_columns, total
from tillstream.operators.groups import union_all
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import (
    minute_bucket,
    find_nearest_linked_event,
    with_running_aggregates,
)
from tillstream.period import FIRST_DAY, LAST_DAY, NOW
from tillstream.plans.entities import (
    deduplicate_activities,
    get_current_orders,
    pairs,
    with_next_order,
)
from tillstream.session import materialize
from tillstream.sources.tables import Tables

SESSION_KEYS = ("user_id", "session_id")


def filter_session_activity(activity: DataFrame) -> DataFrame:
    """Keep activity rows with non-null session keys and timestamp."""
    return activity.filter(all_not_null(*SESSION_KEYS, "timestamp"))


def count_activity_sql(activity_type: str) -> str:
    return f"count_if(activity_type = '{activity_type}')"


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's start and end times, activity counts, and first and last activity."""
    activity_agg_suffix = (
        "(struct(timestamp, activity_type)) FILTER (WHERE activity_type IS NOT NULL)"
    )
    return (
        deduplicate_activities(Tables(spark, data_dir).activity)
        .filter(all_not_null("session_id", "timestamp"))
        .groupBy(*SESSION_KEYS)
        .agg(
            *aliased_columns(
                started_at="min(timestamp)",
                ended_at="max(timestamp)",
                activities="count(*)",
                views=count_activity_sql("view_product"),
                cart_adds=count_activity_sql("add_to_cart"),
                cart_removes=count_activity_sql("remove_from_cart"),
                first_activity=f"(min{activity_agg_suffix}).activity_type",
                last_activity=f"(max{activity_agg_suffix}).activity_type",
                platform="min(platform)",
                ip_addresses="count(DISTINCT ip_address)",
            )
        )
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day and platform at each funnel stage: login, view, add to cart, order within an hour."""
    tables = Tables(spark, data_dir)
    activity = filter_session_activity(tables.activity)
    sessions = materialize(
        activity.groupBy(*SESSION_KEYS).agg(
            *aliased_columns(
                day="to_date(min(timestamp))",
                platform="min(platform)",
                reached_at="min(timestamp) FILTER (WHERE activity_type = 'login')",
            )
        )
    )

    def advance_funnel(previous_stage: DataFrame, activity_type: str) -> DataFrame:
        stage_events = activity.filter(f"activity_type = '{activity_type}'").select(
            *SESSION_KEYS, "timestamp"
        )
        subsequent_events = stage_events.join(
            previous_stage, list(SESSION_KEYS)
        ).filter("timestamp > reached_at")
        return materialize(
            subsequent_events.groupBy(*SESSION_KEYS, "day", "platform").agg(
                *aliased_columns(reached_at="min(timestamp)")
            )
        )

    view_sessions = advance_funnel(sessions, "view_product")
    cart_sessions = with_next_order(
        advance_funnel(view_sessions, "add_to_cart"),
        "reached_at",
        tables.headers,
        tables.bridge,
    )
    stage_counts = [
        sessions.selectExpr(
            "day",
            "platform",
            "1 AS sessions",
            "int(reached_at IS NOT NULL) AS logged_in",
        ),
        view_sessions.selectExpr("day", "platform", "1 AS viewed"),
        cart_sessions.selectExpr(
            "day",
            "platform",
            "1 AS carted",
            "int(next_order_at <= reached_at + INTERVAL 1 HOUR) AS ordered",
        ),
    ]
    stages = ("sessions", "logged_in", "viewed", "carted", "ordered")
    return (
        union_all(stage_counts)
        .groupBy("day", "platform")
        .agg(*aliased_columns(**{stage: total(stage) for stage in stages}))
    )


def abandoned_carts(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Find customer-linked sessions with a non-empty cart and no order within 24 hours of the last cart add."""
    tables = Tables(spark, data_dir)
    carts = (
        deduplicate_activities(
            filter_session_activity(tables.activity).filter(
                "activity_type IN ('add_to_cart', 'remove_from_cart')"
            )
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            *aliased_columns(
                items_left=f"{count_activity_sql('add_to_cart')} - {count_activity_sql('remove_from_cart')}",
                last_add="max(timestamp) FILTER (WHERE activity_type = 'add_to_cart')",
            )
        )
        .filter(f"items_left > 0 AND last_add < {literal(now - timedelta(days=1))}")
    )
    linked_carts = lookup_join(
        carts,
        pairs(tables.bridge).select("user_id").distinct(),
        ["user_id"],
        "left_semi",
    )
    return (
        with_next_order(
            materialize(linked_carts), "last_add", tables.headers, tables.bridge
        )
        .filter("next_order_at IS NULL OR next_order_at > last_add + INTERVAL 24 HOURS")
        .select(*SESSION_KEYS, "items_left", "last_add", "next_order_at")
    )


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the last-touch session of its customer's users, with a 24-hour lookback."""
    tables = Tables(spark, data_dir)
    orders = materialize(
        get_current_orders(tables.headers, "customer_id").selectExpr(
            "order_id", "customer_id", "placed_at AS at"
        )
    )
    touchpoints = filter_session_activity(tables.activity).selectExpr(
        "user_id",
        "timestamp AS at",
        "struct(timestamp AS touched_at, user_id, session_id, platform) AS value",
    )
    order_times = orders.select("customer_id", "at").distinct()
    latest_touchpoints = find_nearest_linked_event(
        order_times,
        touchpoints,
        pairs(tables.bridge),
        "customer_id",
        "user_id",
        forward=False,
    )
    recent_touchpoints = latest_touchpoints.filter(
        "value.touched_at >= at - INTERVAL 24 HOURS"
    )
    return orders.join(recent_touchpoints, ["customer_id", "at"], "left").selectExpr(
        "order_id",
        "customer_id",
        "at AS placed_at",
        "value.user_id",
        "value.session_id",
        "value.platform",
        "value.touched_at",
    )


def active_users_rolling(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts and new user counts for each day.

    Each user is counted once per day, through their most recent active day, so an active day covers the
    dates until that user's next one. Rows are pre-aggregated by day and gap length before being exploded.
    """
    user_window = "OVER (PARTITION BY user_id ORDER BY day)"
    active_days = (
        Tables(spark, data_dir)
        .activity.filter(all_not_null("user_id", "timestamp"))
        .selectExpr("user_id", "to_date(timestamp) AS day")
        .distinct()
        .selectExpr(
            "day",
            f"least(datediff(lead(day) {user_window}, day), 28) AS gap",
            f"lag(day) {user_window} IS NULL AS is_first",
        )
        .groupBy("day", "gap")
        .agg(*aliased_columns(users="count(*)", first_timers="count_if(is_first)"))
    )
    start_day = literal(first_day)
    end_day = literal(last_day)
    exploded_days = active_days.selectExpr(
        "*", "explode(sequence(0, gap - 1)) AS age"
    ).selectExpr("date_add(day, age) AS day", "age", "users", "first_timers")
    date_spine = spark.sql(f"SELECT explode(sequence({start_day}, {end_day})) AS day")
    return (
        union_all(
            [exploded_days.filter(f"day BETWEEN {start_day} AND {end_day}"), date_spine]
        )
        .groupBy("day")
        .agg(
            *aliased_columns(
                **{
                    f"users_{window_days}d": total(
                        "users", where=f"age < {window_days}"
                    )
                    for window_days in (1, 7, 28)
                },
                new_users=total("first_timers", where="age = 0"),
            )
        )
        .selectExpr("*", "try_divide(users_1d, users_28d) AS stickiness")
    )


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak of concurrent sessions, measured at session starts, and when it was first reached."""
    session_deltas = (
        filter_session_activity(Tables(spark, data_dir).activity)
        .groupBy(*SESSION_KEYS)
        .agg(
            *aliased_columns(
                opened="min(timestamp)",
                closed="max(timestamp) + INTERVAL 1 MICROSECOND",
            )
        )
        .selectExpr("stack(2, opened, 1, closed, -1) AS (at, change)")
        .groupBy("at")
        .agg(*aliased_columns(change="sum(change)", started="count_if(change > 0)"))
    )
    return (
        with_running_aggregates(
            materialize(session_deltas),
            [],
            minute_bucket("at"),
            ["at"],
            open=("sum", "change"),
        )
        .filter("started > 0")
        .groupBy(*aliased_columns(day="to_date(at)"))
        .agg(
            *aliased_columns(
                sessions_started="sum(started)",
                peak_sessions="max(open)",
                peak_at="min(struct(-open, at)).at",
            )
        )
    )
