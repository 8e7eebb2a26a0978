"""Detect automated users, to keep crawlers and account attacks out of reports.

Each signal has a threshold that a human rarely reaches. The thresholds are fixed, so a user's score does not
depend on who else is in the table. Where staff have reviewed users, a model is also trained on their verdicts
to learn which combinations of weaker signals indicate a bot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.sql import all_not_null, aliased_columns
from tillstream.learning.fitting import fit_probability_expr
from tillstream.operators.groups import union_all
from tillstream.operators.joins import lookup_join
from tillstream.plans.entities import deduplicate_activities
from tillstream.plans.sessions import count_activity_sql
from tillstream.session import materialize
from tillstream.sources.tables import Tables

# Signal name -> (SQL expression, baseline up to which it scores 0, threshold at which it scores 1).
_SIGNALS = {
    "pace": ("activities / greatest(active_days, 1)", 30, 300),
    "hours": ("active_hours / greatest(active_days, 1)", 4, 16),
    "login_burst": ("login_crowd", 1, 6),
    "agent": ("scripted_share", 0.1, 0.8),
    "speed": ("speed", 2, 5),
    "regularity": ("regularity", 1, 5),
    "changing_addresses": ("addresses_at_once", 2, 4),
    "changing_agents": ("agents_at_once", 2, 3),
    "repeated_logins": ("logins_at_once", 1, 3),
    "hoarding": ("blind_adds", 1, 4),
}
# Typical log-seconds between a human's events, and a standard deviation of it that humans rarely fall below.
_USUAL_GAP, _LEAST_SPREAD = 3.5, 0.4


def _daily_activity_features(events: DataFrame) -> DataFrame:
    return (
        events.filter(all_not_null("timestamp"))
        .groupBy("user_id", *aliased_columns(day="to_date(timestamp)"))
        .agg(
            *aliased_columns(hours="bit_count(bit_or(shiftleft(1L, hour(timestamp))))")
        )
        .groupBy("user_id")
        .agg(*aliased_columns(active_days="count(*)", active_hours="sum(hours)"))
    )


def _session_hour_features(events: DataFrame) -> DataFrame:
    """Compute features per session hour and take each user's maximum, since a bot may look human at other times.

    `regularity` is summed instead. Partitioning by hour spreads a crawler's very long session across tasks.
    Features based on the gaps between events scale with the number of gaps.
    """
    partition_cols = ["user_id", "session_id", "hour"]
    prev_timestamp = f"lag(timestamp) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY timestamp)"
    gap_micros = f"unix_micros(timestamp) - unix_micros({prev_timestamp})"
    agg_exprs = {
        "speed": f"({_USUAL_GAP} - avg(gap)) * sqrt(count(gap))",
        "regularity": f"(count(gap) - 1) * greatest(ln({_LEAST_SPREAD} / (stddev(gap) + 0.05)), 0)",
        "addresses_at_once": "count(DISTINCT nullif(ip_address, ''))",
        "agents_at_once": "count(DISTINCT nullif(user_agent, ''))",
        "logins_at_once": count_activity_sql("login"),
        "blind_adds": f"{count_activity_sql('add_to_cart')} - {count_activity_sql('view_product')}",
    }
    return (
        events.filter(all_not_null("timestamp"))
        .selectExpr("*", "date_trunc('hour', timestamp) AS hour")
        .selectExpr("*", f"ln(0.1 + nullif({gap_micros}, 0) / 1e6) AS gap")
        .groupBy(*partition_cols)
        .agg(*aliased_columns(**agg_exprs))
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                **{
                    name: f"{'sum' if name == 'regularity' else 'max'}({name})"
                    for name in agg_exprs
                }
            )
        )
    )


def _login_burst_features(events: DataFrame) -> DataFrame:
    """Count login-only accounts per IP address and ten-minute window, minus the accounts with other activity.

    The subtraction avoids flagging shared gateways, which also have many users, most of whom go on to shop.
    """
    window_start = F.window("timestamp", "10 minutes", "5 minutes").start.alias("start")
    user_windows = (
        events.filter(f"ip_address != '' AND {all_not_null('timestamp')}")
        .groupBy("user_id", "ip_address", window_start)
        .agg(*aliased_columns(only_logs_in="every(activity_type <=> 'login')"))
    )
    bursts = user_windows.groupBy("ip_address", "start").agg(
        *aliased_columns(login_crowd="sum(IF(only_logs_in, 1, -1))")
    )
    return lookup_join(
        user_windows.filter("only_logs_in"), bursts, ["ip_address", "start"]
    ).select("user_id", "login_crowd")


def _user_agent_features(events: DataFrame) -> DataFrame:
    """Compute each user's event count, IP address count and share of events from scripted user agents.

    A user agent scores 1 if it identifies itself as a bot, and is otherwise scored by the share of its most common
    event type. That share uses additive smoothing, so that it grows steadily with the number of events.
    """
    type_counts = events.groupBy("user_agent", "activity_type").count()
    is_declared_bot = r"user_agent RLIKE r'(?i)bot\b|crawl|spider|scrap'"
    dominant_type_score = "pow(max(count) / (sum(count) + 2), 16)"
    agent_scores = type_counts.groupBy("user_agent").agg(
        *aliased_columns(scripted=f"IF({is_declared_bot}, 1, {dominant_type_score})")
    )
    return (
        lookup_join(
            events.groupBy("user_id", "user_agent", "ip_address").count(),
            agent_scores,
            ["user_agent"],
        )
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                activities="sum(count)",
                addresses="count(DISTINCT ip_address)",
                scripted_share="sum(scripted * count) / sum(count)",
            )
        )
    )


def score_automation(
    activity: DataFrame, challenged: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one scored row per user in `activity` or `challenged`, using unanimous `reviews` as training labels.

    `score` is the strongest signal, normalized so that its threshold is 1. `probability` is the model's prediction,
    and is null unless both verdicts occur in the labels. `is_automated` is true when the score is at least 1 or the
    probability is at least 0.5, and `signal` gives the reason.
    Bots are far more common among `challenged` users, so the same weak signal counts for more there.
    """
    events = materialize(
        deduplicate_activities(union_all([activity, challenged])).filter(
            all_not_null("user_id")
        )
    )
    challenged_users = challenged.filter(all_not_null("user_id")).selectExpr(
        "user_id", "1 AS was_challenged"
    )
    extractors = (
        _daily_activity_features,
        _session_hour_features,
        _login_burst_features,
        _user_agent_features,
    )
    feature_rows = union_all(
        [*(extractor(events) for extractor in extractors), challenged_users]
    )
    users = feature_rows.groupBy("user_id").agg(
        *aliased_columns(
            **{name: f"greatest(max({name}), 0)" for name in feature_rows.columns[1:]}
        )
    )
    users = materialize(users)
    scores = {
        name: f"greatest(({sql} - {baseline}) / {threshold - baseline}D, 0)"
        for name, (sql, baseline, threshold) in _SIGNALS.items()
    }

    verdicts = reviews.filter("verdict IN ('automated', 'human')").groupBy("user_id")
    labels = verdicts.agg(
        *aliased_columns(verdict="min(verdict)", other="max(verdict)")
    ).filter("verdict = other")
    train_df = materialize(users.join(labels, "user_id"))
    probability = "double(NULL)"
    if train_df.select("verdict").distinct().count() == 2:
        features = [
            "was_challenged",
            *(f"least({score}, 1)" for score in scores.values()),
        ]
        probability = fit_probability_expr(train_df, features, "verdict = 'automated'")

    # If several signals reach their threshold, report the one listed first.
    ranked = (
        f"struct(least({score}, 1), {-index}, '{name}')"
        for index, (name, score) in enumerate(scores.items())
    )
    output_cols = (
        "user_id",
        "activities",
        "active_days",
        "active_hours",
        "addresses",
        "login_crowd",
        "scripted_share",
    )
    is_automated = "score >= 1 OR coalesce(probability >= 0.5, false)"
    return users.select(
        "*",
        *aliased_columns(
            score=f"greatest({', '.join(scores.values())})", probability=probability
        ),
    ).select(
        *output_cols,
        "score",
        *aliased_columns(
            is_automated=is_automated,
            signal=f"IF({is_automated}, greatest({', '.join(ranked)}).col3, NULL)",
        ),
        "probability",
    )


def _score_selected_users(tables: Tables, selected_users: DataFrame) -> DataFrame:
    scored = score_automation(
        tables.activity, tables.challenged_activity, tables.reviews
    )
    return scored.join(
        selected_users.select("user_id").distinct(), "user_id", "left_semi"
    )


def flag_automated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each site user for automation by event rate, active hours, IP addresses, user agents and logins."""
    tables = Tables(spark, data_dir)
    return _score_selected_users(tables, tables.activity)


def flag_challenged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the users that the site challenged as suspected bots, so that real shoppers can be let through."""
    tables = Tables(spark, data_dir)
    return _score_selected_users(tables, tables.challenged_activity)
