"""Approximate metrics from mergeable sketches, computed in a single pass with bounded memory and small shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.sql import all_not_null, aliased_columns, week_start
from tillstream.model import Table
from tillstream.operators.groups import union_all
from tillstream.plans.audits import union_event_times
from tillstream.session import materialize, new_scratch_path
from tillstream.sources.tables import Tables
from tillstream.sources.warehouse import Warehouse

DAILY_USERS = Table(
    "daily_user_sketch",
    {"day": "date", "platform": "string", "row_count": "bigint", "sketch": "binary"},
    cluster_by=("day", "platform"),
)

# Log2 of the sketch sizes, giving standard errors of about 0.4% (HLL) and 0.8% (Theta).
_HLL_LG_CONFIG_K = 16
_THETA_LG_NOM_ENTRIES = 14
# Top-k count error is under 0.04% of the row count, and percentile rank error is within 0.01%.
_MAX_TRACKED_KEYS = 10_000
_PERCENTILE_ACCURACY = 10_000


def _hash_activity_ids(activity: DataFrame) -> DataFrame:
    """Hash user IDs before sketching, because sketches ignore the empty string, which is a valid ID."""
    return activity.filter(all_not_null("user_id", "timestamp")).selectExpr(
        "to_date(timestamp) AS day", "platform", "xxhash64(user_id) AS user_hash"
    )


def daily_user_sketches(activity: DataFrame) -> DataFrame:
    return (
        _hash_activity_ids(activity)
        .groupBy("day", "platform")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                sketch=f"hll_sketch_agg(user_hash, {_HLL_LG_CONFIG_K})",
            )
        )
    )


def estimate_users_per_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into row counts and estimated distinct users per platform by day, week and all time."""
    periods_expr = f"stack(3, 'day', day, 'week', {week_start('day')}, 'all', NULL) AS (grain, period_start)"
    return (
        sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start", "platform")
        .agg(
            *aliased_columns(
                row_count="sum(row_count)",
                users="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an HLL sketch per day and platform, then estimate daily, weekly and all-time active users from them."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    with warehouse.update() as txn:
        txn.replace(DAILY_USERS, daily_user_sketches(Tables(spark, data_dir).activity))
    return estimate_users_per_period(warehouse.read(DAILY_USERS))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection of users for each pair of weeks, joining only the weekly sketches."""
    weekly_sketches = materialize(
        _hash_activity_ids(Tables(spark, data_dir).activity)
        .groupBy(*aliased_columns(week=week_start("day")))
        .agg(
            *aliased_columns(
                sketch=f"theta_sketch_agg(user_hash, {_THETA_LG_NOM_ENTRIES})"
            )
        )
    )
    all_weeks = weekly_sketches.agg(F.collect_list("week").alias("weeks"))
    week_pairs = (
        all_weeks.selectExpr("explode(weeks) AS week_a", "weeks")
        .selectExpr("week_a", "explode(weeks) AS week_b")
        .filter("week_a < week_b")
    )
    return (
        week_pairs.join(weekly_sketches.toDF("week_a", "a"), "week_a")
        .join(weekly_sketches.toDF("week_b", "b"), "week_b")
        .selectExpr(
            "week_a",
            "week_b",
            f"theta_sketch_estimate(theta_union(a, b, {_THETA_LG_NOM_ENTRIES})) AS either_users",
            "theta_sketch_estimate(theta_intersection(a, b)) AS both_users",
        )
        .selectExpr(
            "week_a",
            "week_b",
            "either_users",
            "least(both_users, either_users) AS both_users",
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.0075
) -> DataFrame:
    """Find hot keys, such as crawlers and guest accounts, that make up an estimated `share` or more of a key column."""
    tables = Tables(spark, data_dir)
    key_sources = {
        "topic_message.ordering_key": tables.topic,
        "order_header.customer_id": tables.headers,
        "inventory.product_id": tables.inventory,
        "user_activity.user_id": tables.activity,
        "user_activity.ip_address": tables.activity,
    }
    key_values = union_all(
        df.selectExpr(f"'{name}' AS source_column", f"{name.partition('.')[2]} AS key")
        for name, df in key_sources.items()
    )
    return (
        key_values.filter(all_not_null("key"))
        .groupBy("source_column")
        .agg(
            *aliased_columns(
                top=f"approx_top_k(key, {int(1 / share) + 1}, {_MAX_TRACKED_KEYS})",
                total_rows="count(*)",
            )
        )
        .selectExpr(
            "source_column", "inline(top) AS (key_value, estimated_rows)", "total_rows"
        )
        .filter(f"estimated_rows >= {share} * total_rows")
    )


def approx_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max and approximate percentiles of event-to-load lag, in seconds, per table and load day."""
    return (
        union_event_times(Tables(spark, data_dir))
        .filter(all_not_null("timestamp"))
        .selectExpr(
            "*", "(unix_micros(load_timestamp) - unix_micros(timestamp)) / 1e6 AS lag"
        )
        .groupBy("table_name", *aliased_columns(load_day="to_date(load_timestamp)"))
        .agg(
            *aliased_columns(
                row_count="count(*)",
                min_lag="min(lag)",
                marks=f"approx_percentile(lag, array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY})",
                max_lag="max(lag)",
            )
        )
        .selectExpr(
            "table_name",
            "load_day",
            "row_count",
            "min_lag",
            "marks[0] AS p50_lag",
            "marks[1] AS p95_lag",
            "marks[2] AS p99_lag",
            "max_lag",
        )
    )
