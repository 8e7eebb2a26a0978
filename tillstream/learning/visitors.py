"""Predict session conversion and user-to-customer links from site activity."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.sql import all_not_null, literal, aliased_columns
from tillstream.learning.fitting import fit_probability_expr
from tillstream.learning.linking import build_link_evidence, predict_customer_links
from tillstream.learning.pair_tiles import CHECKOUT_WINDOW_SECONDS
from tillstream.operators.joins import lookup_join
from tillstream.plans.entities import (
    deduplicate_activities,
    get_current_orders,
    pairs,
    with_next_order,
)
from tillstream.plans.sessions import (
    SESSION_KEYS,
    count_activity_sql,
    filter_session_activity,
)
from tillstream.session import materialize
from tillstream.sources.tables import Tables


def _build_session_features(activity: DataFrame) -> DataFrame:
    return (
        deduplicate_activities(filter_session_activity(activity))
        .groupBy(*SESSION_KEYS)
        .agg(
            *aliased_columns(
                started_at="min(timestamp)",
                ended_at="max(timestamp)",
                views=count_activity_sql("view_product"),
                adds=count_activity_sql("add_to_cart"),
                removes=count_activity_sql("remove_from_cart"),
                logouts=count_activity_sql("logout"),
            )
        )
    )


def predict_session_conversion(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 10, tzinfo=UTC),
) -> DataFrame:
    """Predict the probability of an order within half an hour of each linked user's session from `cutoff` on.

    The model is trained on sessions that started before the cutoff, and uses only in-session features.
    """
    tables = Tables(spark, data_dir)
    linked_sessions = lookup_join(
        _build_session_features(tables.activity),
        pairs(tables.bridge).select("user_id").distinct(),
        ["user_id"],
        "left_semi",
    )
    sessions_with_orders = with_next_order(
        materialize(linked_sessions), "ended_at", tables.headers, tables.bridge
    )
    converted = f"coalesce(next_order_at <= ended_at + INTERVAL {CHECKOUT_WINDOW_SECONDS} SECONDS, false)"
    sessions = materialize(
        sessions_with_orders.selectExpr("*", f"{converted} AS converted")
    )
    features = [
        "log1p(views)",
        "log1p(adds)",
        "log1p(removes)",
        "adds > removes",
        "logouts > 0",
        "log1p(least(unix_seconds(ended_at) - unix_seconds(started_at), 86400))",
    ]
    is_before_cutoff = f"started_at < {literal(cutoff)}"
    probability = fit_probability_expr(
        sessions.filter(is_before_cutoff), features, "converted"
    )
    return sessions.filter(f"NOT {is_before_cutoff}").selectExpr(
        *SESSION_KEYS, "converted", f"{probability} AS probability"
    )


def infer_missing_bridge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely customer and its probability for each active user missing from the bridge table.

    Matching is based on timing: a session that ends with items in its cart matches every order placed in the
    next half hour, with shorter delays weighted higher. With heavy traffic that is many orders, but only the
    true customer matches repeatedly. Users with known customers provide the training labels.
    Users without any match get nulls.
    """
    tables = Tables(spark, data_dir)
    known_pairs = materialize(pairs(tables.bridge))
    carts = (
        _build_session_features(tables.activity)
        .filter("adds > removes")
        .selectExpr("user_id", "ended_at AS cart_at")
    )
    orders = get_current_orders(tables.headers, "customer_id").selectExpr(
        "customer_id", "placed_at AS order_at"
    )
    active_users = (
        tables.activity.select("user_id").filter(all_not_null("user_id")).distinct()
    )
    unlinked_users = active_users.join(
        known_pairs.select("user_id").distinct(), "user_id", "left_anti"
    )
    return unlinked_users.join(
        predict_customer_links(build_link_evidence(carts, orders, known_pairs)),
        "user_id",
        "left",
    )
