"""Streaming views of site activity. Each deduplicates messages and aggregates by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.sql import all_not_null, aliased_columns
from tillstream.ingest.parsing import parse_accepted_events
from tillstream.model import Table
from tillstream.operators.groups import union_all
from tillstream.operators.incremental import MergeOnReadTable, insert_if_absent
from tillstream.operators.joins import lookup_join
from tillstream.sources.warehouse import Transaction, collect_distinct_days
from tillstream.streaming.jobs import StreamingJob
from tillstream.streaming.microbatch import SEEN_MESSAGES, deduplicate_messages


def _define_window_table(name: str, columns: dict[str, str], *cluster_by: str) -> Table:
    return Table(
        name,
        columns,
        cluster_by,
        day_column="window_day",
        day_from="to_date(window_start)",
    )


HOURLY_ACTIVITY = MergeOnReadTable(
    "hourly_activity",
    {"window_start": "timestamp", "platform": "string"},
    {
        "events": "bigint",
        "users": "bigint",
        "cart_adds": "bigint",
        "late_events": "bigint",
    },
    day_from="to_date(window_start)",
)
HOURLY_USERS = _define_window_table(
    "hourly_user",
    {"window_start": "timestamp", "platform": "string", "user_id": "string"},
    "window_start",
)
LATE_ACTIVITY = Table(
    "late_activity",
    {
        "message_id": "bigint",
        "publish_time": "timestamp",
        "timestamp": "timestamp",
        "user_id": "string",
        "activity_type": "string",
        "platform": "string",
    },
    cluster_by=("timestamp",),
    day_column="publish_day",
    day_from="to_date(publish_time)",
)
LOGIN_WINDOWS = MergeOnReadTable(
    "login_window",
    {"ip_address": "string", "window_start": "timestamp"},
    {
        "users": "bigint",
        "logins": "bigint",
        "first_login": "timestamp",
        "last_login": "timestamp",
    },
    day_from="to_date(window_start)",
)
LOGIN_USERS = _define_window_table(
    "login_user",
    {"ip_address": "string", "window_start": "timestamp", "user_id": "string"},
    "ip_address",
)
# One row per visit and client session. The rare visits longer than a day go in the null-day partition,
# so every other visit can be looked up in the partitions within a day of its events.
VISIT_SESSIONS = MergeOnReadTable(
    "visit_session",
    {
        "user_id": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "session_id": "string",
    },
    {"events": "bigint", "cart_adds": "bigint"},
    found_by=["user_id"],
    day_from="IF(ended_at > started_at + INTERVAL 1 DAY, NULL, to_date(started_at))",
)

_IS_CART_ADD = "activity_type <=> 'add_to_cart'"


def _extract_new_activity(
    messages: DataFrame, txn: Transaction, condition: str, *columns: str
) -> DataFrame:
    events = (
        parse_accepted_events(messages, "user_activity")
        .filter(all_not_null("timestamp"))
        .filter(condition)
    )
    return deduplicate_messages(
        txn,
        events.select("message_id", "publish_time", "timestamp", "user_id", *columns),
    )


class ActivityWindows(StreamingJob):
    """Count events, distinct users and cart additions per hour and platform.

    Late events, published over two hours after their event time, are counted separately and stored in a side table.
    """

    TABLES = (SEEN_MESSAGES, LATE_ACTIVITY, HOURLY_USERS, HOURLY_ACTIVITY)
    IS_LATE = "publish_time > timestamp + INTERVAL 2 HOURS"

    def apply(self, messages: DataFrame, txn: Transaction) -> None:
        events = _extract_new_activity(
            messages, txn, "true", "activity_type", "metadata.platform"
        ).select(
            "*",
            *aliased_columns(
                window_start="date_trunc('hour', timestamp)", is_late=self.IS_LATE
            ),
        )
        txn.append(
            LATE_ACTIVITY, events.filter("is_late").select(*LATE_ACTIVITY.columns)
        )
        users = (
            events.filter("NOT is_late AND user_id IS NOT NULL")
            .select(*HOURLY_USERS.columns)
            .distinct()
        )
        deltas = [
            events.selectExpr(
                "*",
                "int(NOT is_late) AS events",
                f"int(NOT is_late AND {_IS_CART_ADD}) AS cart_adds",
                "int(is_late) AS late_events",
            ),
            insert_if_absent(txn, HOURLY_USERS, users).selectExpr("*", "1 AS users"),
        ]
        HOURLY_ACTIVITY.accumulate(txn, union_all(deltas))

    def result(self) -> DataFrame:
        return HOURLY_ACTIVITY.read(self.warehouse.snapshot())


class LoginBursts(StreamingJob):
    """Detect IP addresses that log in to ten or more accounts in a ten-minute window that slides by five minutes."""

    TABLES = (SEEN_MESSAGES, LOGIN_USERS, LOGIN_WINDOWS)
    MIN_USERS = 10

    def apply(self, messages: DataFrame, txn: Transaction) -> None:
        is_login = (
            f"activity_type = 'login' AND {all_not_null('ip_address', 'user_id')}"
        )
        window = F.window("timestamp", "10 minutes", "5 minutes")
        logins = _extract_new_activity(messages, txn, is_login, "ip_address").select(
            "ip_address", "user_id", "timestamp", window.start.alias("window_start")
        )
        users = logins.select(*LOGIN_USERS.columns).distinct()
        deltas = [
            logins.selectExpr(
                "*",
                "1 AS logins",
                "timestamp AS first_login",
                "timestamp AS last_login",
            ),
            insert_if_absent(txn, LOGIN_USERS, users).selectExpr("*", "1 AS users"),
        ]
        LOGIN_WINDOWS.accumulate(
            txn, union_all(deltas), first_login="min", last_login="max"
        )

    def result(self) -> DataFrame:
        return LOGIN_WINDOWS.read(self.warehouse.snapshot()).filter(
            f"users >= {self.MIN_USERS}"
        )


class UserVisits(StreamingJob):
    """Sessionize each user's events into visits, split at gaps over 30 minutes. A late event can merge two visits."""

    TABLES = (SEEN_MESSAGES, VISIT_SESSIONS)
    IDLE_MINUTES = 30

    def apply(self, messages: DataFrame, txn: Transaction) -> None:
        events = _extract_new_activity(
            messages,
            txn,
            all_not_null("user_id"),
            "activity_type",
            "metadata.session_id",
        )
        # Visits in dated partitions last at most a day, so only those starting on these days can be affected.
        candidate_days = collect_distinct_days(
            events, "explode(sequence(date_sub(timestamp, 2), date_add(timestamp, 1)))"
        )
        if not candidate_days:
            return
        candidate_days.add(None)
        event_intervals = events.selectExpr(
            "user_id",
            "timestamp AS started_at",
            "timestamp AS ended_at",
            "session_id",
            "1L AS events",
            f"bigint({_IS_CART_ADD}) AS cart_adds",
        )
        existing_visits = txn.keep(VISIT_SESSIONS.find(txn, events, candidate_days))
        VISIT_SESSIONS.swap(
            txn,
            existing_visits,
            self._merged(union_all([existing_visits, event_intervals])),
        )

    def _merged(self, intervals: DataFrame) -> DataFrame:
        """Merge each user's intervals that are at most `IDLE_MINUTES` apart.

        Intervals starting in the same half-hour bucket always merge, so the window functions only need
        one row per user and bucket, even for a hot key such as a crawler.
        """
        intervals = intervals.selectExpr(
            "*",
            f"floor(unix_micros(started_at) / {self.IDLE_MINUTES * 60_000_000}) AS slot",
        )
        user_window = "PARTITION BY user_id ORDER BY slot"
        previous_max_end = f"max(last) OVER ({user_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        visits = (
            intervals.groupBy("user_id", "slot")
            .agg(*aliased_columns(first="min(started_at)", last="max(ended_at)"))
            .selectExpr(
                "*",
                f"first <= {previous_max_end} + INTERVAL {self.IDLE_MINUTES} MINUTES AS continues",
            )
            .selectExpr(
                "*",
                f"max(IF(continues, NULL, first)) OVER ({user_window}) AS started_at",
            )
            .selectExpr(
                "user_id",
                "slot",
                "started_at",
                "max(last) OVER (PARTITION BY user_id, started_at) AS ended_at",
            )
        )
        return (
            lookup_join(
                intervals.drop("started_at", "ended_at"), visits, ["user_id", "slot"]
            )
            .groupBy("user_id", "started_at", "ended_at", "session_id")
            .agg(*aliased_columns(events="sum(events)", cart_adds="sum(cart_adds)"))
        )

    def result(self) -> DataFrame:
        return (
            VISIT_SESSIONS.read(self.warehouse.snapshot())
            .groupBy("user_id", "started_at", "ended_at")
            .agg(
                *aliased_columns(
                    events="sum(events)",
                    cart_adds="sum(cart_adds)",
                    client_sessions="count(session_id)",
                )
            )
        )
