"""Tests that approximate queries stay within their error bounds, even when the sketches are too small to be exact."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from tests.compare import connect_duckdb, collect_sorted_rows
from tests.samples import utc, write_export
from tillstream.plans.estimates import (
    approx_active_users,
    approx_audience_overlap,
    approx_hot_keys,
    approx_load_lag,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = random.Random(5)

    def make_activity_row(index):
        event_time = utc(2025, 1, 6) + timedelta(
            days=rng.randrange(21), seconds=rng.randrange(86400)
        )
        user = rng.choices(
            ["hot", "warm", "cool", f"u{rng.randrange(120_000)}"],
            [30, 1.02, 0.48, 68.5],
        )[0]
        load_time = utc(2025, 2, 1) + timedelta(seconds=rng.expovariate(1e-4))
        return {
            "user_id": user,
            "timestamp": event_time,
            "load_timestamp": load_time,
            "ip_address": str(index),
            "platform": "web",
        }

    return write_export(
        tmp_path_factory.mktemp("crowded"),
        user_activity=map(make_activity_row, range(250_000)),
    )


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_visits(data_dir):
    return (
        connect_duckdb(data_dir)
        .sql(
            """SELECT user_id, timestamp::DATE, date_trunc('week', timestamp)::DATE, platform FROM user_activity
        WHERE user_id IS NOT NULL AND timestamp IS NOT NULL"""
        )
        .fetchall()
    )


def test_active_users(spark, data_dir):
    users_by_group = defaultdict(list)
    for user, day, week, platform in query_visits(data_dir):
        for period in (("day", day), ("week", week), ("all", None)):
            users_by_group[*period, platform].append(user)
    result = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_active_users(spark, data_dir))
    }
    assert result.keys() == users_by_group.keys()
    for group, users in users_by_group.items():
        assert result[group][0] == len(users)
        assert result[group][1] == pytest.approx(len(set(users)), rel=0.03, abs=1)


def test_audience_overlap(spark, data_dir):
    audiences = defaultdict(set)
    for user, _, week, _ in query_visits(data_dir):
        audiences[week].add(user)
    result = collect_sorted_rows(approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in result] == list(combinations(sorted(audiences), 2))
    for week_a, week_b, union_estimate, intersection_estimate in result:
        union_size = len(audiences[week_a] | audiences[week_b])
        assert abs(union_estimate - union_size) <= 0.04 * union_size
        assert (
            abs(intersection_estimate - len(audiences[week_a] & audiences[week_b]))
            <= 0.04 * union_size
        )


def test_hot_keys(spark, data_dir):
    result = collect_sorted_rows(approx_hot_keys(spark, data_dir))
    sources = "topic_message.ordering_key order_header.customer_id inventory.product_id user_activity.user_id user_activity.ip_address"
    for source in sources.split():
        table, column = source.split(".")
        counts = Counter(
            key
            for (key,) in connect_duckdb(data_dir)
            .sql(f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL")
            .fetchall()
        )
        reported = {
            key: (estimate, row_count)
            for name, key, estimate, row_count in result
            if name == source
        }
        total = counts.total()
        assert {
            key for key, count in counts.items() if count >= 0.01 * total
        } <= reported.keys()
        for key, (estimate, row_count) in reported.items():
            assert (
                row_count == total
                and counts[key] >= 0.005 * row_count
                and abs(estimate - counts[key]) <= 0.005 * row_count
            )


def test_load_lag(spark, data_dir):
    exact_lags = connect_duckdb(data_dir).sql(
        """SELECT name, load_timestamp::DATE, list_sort(list((epoch_us(load_timestamp) - epoch_us(timestamp)) / 1e6))
        FROM (SELECT 'inventory' AS name, timestamp, load_timestamp FROM inventory
              UNION ALL SELECT 'user_activity', timestamp, load_timestamp FROM user_activity)
        WHERE timestamp IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
    )
    for (*group, lags), row in zip(
        exact_lags.fetchall(),
        collect_sorted_rows(approx_load_lag(spark, data_dir)),
        strict=True,
    ):
        assert row[:4] + row[7:] == (*group, len(lags), lags[0], lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:7], strict=True):
            rank_tolerance = 1 + 0.002 * len(lags)
            assert estimate in {
                lag
                for rank, lag in enumerate(lags, 1)
                if abs(rank - quantile * len(lags)) <= rank_tolerance
            }
