"""Reports on customers and the users linked to them through the bridge table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.sql import (
    all_not_null,
    round_to_cents,
    literal,
    aliased_columns,
    is_in,
    total,
    week_start,
)
from tillstream.operators.graph import connected_components
from tillstream.operators.groups import last_row_per_key, union_all
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import cumulative_value_counts
from tillstream.period import TODAY
from tillstream.plans.entities import deduplicate_activities, get_current_orders, pairs
from tillstream.session import materialize
from tillstream.sources.tables import Tables

_OPEN_STATUSES = ("pending", "processing")
_NUM_SCORE_BUCKETS = 5


def get_dated_orders(headers: DataFrame, *columns: str) -> DataFrame:
    """Return the current orders with a non-null customer_id and order_date."""
    orders = get_current_orders(headers, "customer_id", "order_date", *columns)
    return orders.filter(all_not_null("customer_id", "order_date"))


def user_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the orders of each user's linked customers.

    Orders are pre-aggregated per customer, so a shared account's orders do not fan out across its users.
    """
    tables = Tables(spark, data_dir)
    customer_totals = (
        get_current_orders(
            tables.headers, "customer_id", "order_date", "status", "total_amount"
        )
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                orders="count(*)",
                open_orders=f"count_if({is_in('status', _OPEN_STATUSES)})",
                amount="sum(total_amount)",
                first_order_date="min(order_date)",
                last_order_date="max(order_date)",
            )
        )
    )
    return (
        lookup_join(pairs(tables.bridge), customer_totals, ["customer_id"], "left")
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                customers="count(*)",
                orders=total("orders"),
                open_orders=total("open_orders"),
                amount=total("amount"),
                first_order_date="min(first_order_date)",
                last_order_date="max(last_order_date)",
            )
        )
    )


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the site activity of each customer's linked users, pre-aggregating per user."""
    tables = Tables(spark, data_dir)
    links = pairs(tables.bridge)
    user_platform_totals = (
        deduplicate_activities(tables.activity)
        .groupBy("user_id", "platform")
        .agg(
            *aliased_columns(
                activities="count(*)",
                cart_adds="count_if(activity_type = 'add_to_cart')",
                last_seen="max(timestamp)",
            )
        )
    )
    agg_exprs = {
        "activities": total("activities"),
        "cart_adds": total("cart_adds"),
        "last_seen": "max(last_seen)",
    }
    main_platform = "(min(struct(-activities, platform)) FILTER (WHERE platform IS NOT NULL)).platform"
    customer_totals = (
        links.join(user_platform_totals, "user_id", "left")
        .groupBy("customer_id", "platform")
        .agg(*aliased_columns(**agg_exprs))
        .groupBy("customer_id")
        .agg(*aliased_columns(**agg_exprs, main_platform=main_platform))
    )
    return customer_totals.join(
        _sessions_per_customer(links, tables.activity), "customer_id"
    ).select(
        "customer_id",
        "users",
        "activities",
        "sessions",
        "cart_adds",
        "last_seen",
        "main_platform",
    )


def _sessions_per_customer(links: DataFrame, activity: DataFrame) -> DataFrame:
    """Count users and distinct sessions per customer. Users can share a session.

    The user with the most sessions contributes only a count. The other users' sessions are joined in, excluding
    any shared with that user. This avoids replicating a crawler's sessions to every linked account.
    """
    sessions = (
        activity.select("user_id", "session_id")
        .filter(all_not_null("user_id", "session_id"))
        .distinct()
    )
    session_counts = lookup_join(
        links,
        sessions.groupBy("user_id").agg(*aliased_columns(sessions="count(*)")),
        ["user_id"],
        "left",
    )
    top_users = last_row_per_key(
        session_counts, ["customer_id"], ["sessions", "user_id"], users="count(*)"
    )
    additional_sessions = (
        lookup_join(
            links,
            top_users.selectExpr("customer_id", "user_id AS busiest_user"),
            ["customer_id"],
        )
        .filter("user_id != busiest_user")
        .join(sessions, "user_id")
        .selectExpr("customer_id", "busiest_user AS user_id", "session_id")
        .distinct()
        .join(sessions, ["user_id", "session_id"], "left_anti")
        .selectExpr("customer_id", "1L AS sessions")
    )
    return (
        union_all([top_users, additional_sessions])
        .groupBy("customer_id")
        .agg(*aliased_columns(users="sum(users)", sessions=total("sessions")))
    )


def customer_rfm(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value, by the fraction ranked below them.

    Scores are monotonic in their measures, so only their lower bounds are collected: at most fifteen values.
    """
    customers = materialize(
        get_dated_orders(Tables(spark, data_dir).headers, "total_amount")
        .filter(f"order_date < {literal(today)}")
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                recency_days=f"datediff({literal(today)}, max(order_date))",
                frequency="count(*)",
                monetary=total(round_to_cents("total_amount")),
            )
        )
    )
    measures = {
        "r_score": round_to_cents("-recency_days"),
        "f_score": round_to_cents("frequency"),
        "m_score": "monetary",
    }
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in measures.items())
    unpivoted = customers.selectExpr(
        f"stack({len(measures)}, {stack_args}) AS (measure, value)"
    )
    thresholds = (
        cumulative_value_counts(unpivoted, ["measure"], "value")
        .groupBy(
            "measure",
            *aliased_columns(score=f"1 + ({_NUM_SCORE_BUCKETS} * below) DIV size"),
        )
        .agg(*aliased_columns(floor="min(value)"))
        .orderBy("score", ascending=False)
        .collect()
    )

    def build_score_expr(name: str) -> str:
        when_clauses = (
            f"WHEN {measures[name]} >= {row.floor}BD THEN {row.score}"
            for row in thresholds
            if row.measure == name
        )
        return f"CASE {' '.join(when_clauses)} END" if thresholds else "1"

    return customers.selectExpr(
        "*", *(f"{build_score_expr(name)} AS {name}" for name in measures)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first order.

    Both windows have at most one row per week in each partition.
    """
    customer_weeks = (
        get_dated_orders(Tables(spark, data_dir).headers, "total_amount")
        .groupBy("customer_id", *aliased_columns(week=week_start("order_date")))
        .agg(*aliased_columns(orders="count(*)", amount=total("total_amount")))
    )
    return (
        customer_weeks.selectExpr(
            "*", "min(week) OVER (PARTITION BY customer_id) AS cohort_week"
        )
        .groupBy(
            "cohort_week",
            *aliased_columns(week_offset="int(datediff(week, cohort_week) DIV 7)"),
        )
        .agg(
            *aliased_columns(
                customers="count(*)", orders="sum(orders)", amount="sum(amount)"
            )
        )
        .selectExpr(
            "*",
            "first(customers) OVER (PARTITION BY cohort_week ORDER BY week_offset) AS cohort_size",
        )
        .selectExpr(
            "cohort_week",
            "week_offset",
            "customers",
            "cohort_size",
            "customers / cohort_size AS retention",
            "orders",
            "amount",
        )
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster transitively linked users and customers, using the minimum customer_id as the cluster ID.

    Each user only adds edges from its customers to its minimum customer_id, so the connected components
    search runs over the few customers that share a user.
    """
    tables = Tables(spark, data_dir)
    links = materialize(pairs(union_all([tables.bridge, tables.links])))
    users = links.groupBy("user_id").agg(
        *aliased_columns(least_customer="min(customer_id)")
    )
    edges = lookup_join(links, users, ["user_id"]).selectExpr(
        "customer_id AS left", "least_customer AS right"
    )
    members = union_all(
        [
            users.selectExpr(
                "'user' AS kind", "user_id AS member_id", "least_customer AS node"
            ),
            links.selectExpr(
                "'customer' AS kind", "customer_id AS member_id", "customer_id AS node"
            ).distinct(),
        ]
    )
    members = materialize(
        lookup_join(members, connected_components(edges), ["node"], "left").selectExpr(
            "kind", "member_id", "node", "coalesce(component, node) AS component"
        )
    )
    clusters = members.groupBy("component").agg(
        *aliased_columns(
            cluster_id="min(node)",
            cluster_users="count_if(kind = 'user')",
            cluster_customers="count_if(kind = 'customer')",
        )
    )
    return lookup_join(members, clusters, ["component"]).drop("node", "component")
