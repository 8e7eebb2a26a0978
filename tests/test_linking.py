"""Test that user-customer link evidence matches a brute-force computation for any tile size."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tillstream.learning import pair_tiles
from tillstream.learning.linking import build_link_evidence, predict_customer_links
from tillstream.learning.pair_tiles import (
    PAIR_METRICS,
    top_pair_per_user,
    sample_by_cart_share,
)

pytestmark = pytest.mark.side_by_side


def generate_shop_data():
    """Generate carts, orders and known links around the Unix epoch.

    The data includes skewed keys (a crawler and a guest checkout), duplicates and nulls.
    """
    rng = random.Random(3)
    users = [f"u{i}" for i in range(60)] + ["crawler"] * 30 + ["", None]
    customers = [f"c{i}" for i in range(60)] + ["guest"] * 30 + ["", "é", None]
    carts = [(rng.choice(users), 60 * rng.randrange(-200, 200)) for _ in range(300)]
    orders = [
        (
            rng.choice(customers),
            60 * rng.randrange(-200, 200) + rng.choice([0, 0, 1, 17]),
        )
        for _ in range(300)
    ]
    known = {(f"u{i}", f"c{i // 2}") for i in range(30)} | {
        ("u1", "guest"),
        ("u2", "guest"),
    }
    return (
        [*carts, *carts[:9], ("u1", None)],
        [*orders, *orders[:9], ("c1", None)],
        known,
    )


def build_test_evidence(spark, carts, orders, known, **options):
    def create_events_df(rows, key_col, timestamp_col):
        raw_df = spark.createDataFrame(rows, f"{key_col} string, second bigint")
        return raw_df.selectExpr(
            key_col, f"timestamp_seconds(second) AS {timestamp_col}"
        )

    links_df = spark.createDataFrame(
        sorted(known), "user_id string, customer_id string"
    )
    carts = create_events_df(carts, "user_id", "cart_at")
    orders = create_events_df(orders, "customer_id", "order_at")
    return build_link_evidence(carts, orders, links_df, **options)


def brute_force_pair_metrics(carts, orders, known):
    carts, orders = (
        {row for row in rows if None not in row} for rows in (carts, orders)
    )
    delays = {(cart, order): order[1] - cart[1] for cart in carts for order in orders}
    match_weights = {
        match: (5 + delay) ** -1.25
        for match, delay in delays.items()
        if 0 <= delay <= 1800
    }
    linked_users = defaultdict(set)
    order_weights = defaultdict(float)
    cart_weights = defaultdict(float)
    matches_by_pair = defaultdict(list)
    for (cart, order), weight in match_weights.items():
        order_weights[order] += weight
        linked_users[order] |= {cart[0]} if (cart[0], order[0]) in known else set()
    for (cart, order), weight in match_weights.items():
        if linked_users[order] <= {cart[0]}:
            cart_weights[cart] += weight
            matches_by_pair[cart[0], order[0]].append((cart, order, weight))
    return {
        pair: (
            min(
                len({cart for cart, _, _ in matches}),
                len({order for _, order, _ in matches}),
            ),
            sum(weight for _, _, weight in matches),
            sum(weight / cart_weights[cart] for cart, _, weight in matches),
            sum(weight / order_weights[order] for _, order, weight in matches),
        )
        for pair, matches in matches_by_pair.items()
    }


@pytest.mark.parametrize("block_rows", [50, 300, 2000, 1_000_000])
def test_pair_metrics_match_brute_force(spark, block_rows):
    *_, known = shop_data = generate_shop_data()
    evidence = build_test_evidence(spark, *shop_data, block_rows=block_rows)
    expected = brute_force_pair_metrics(*shop_data)
    rows = [
        row
        for linked in (True, False)
        for row in evidence.pairs(linked, sample_by_cart_share(math.inf)).collect()
    ]
    assert sorted((row.user_id, row.customer_id) for row in rows) == sorted(expected)
    for row in rows:
        assert [row[name] for name in PAIR_METRICS] == pytest.approx(
            expected[row.user_id, row.customer_id]
        )
        assert row.is_pair == ((row.user_id, row.customer_id) in known)


def test_tiles_prune_candidates_and_keep_top_pair_per_user(spark):
    _, orders, known = shop_data = generate_shop_data()
    evidence = build_test_evidence(spark, *shop_data)
    weights = [0.7, 1.1, 0.3, -0.2, 0.5]
    scores = defaultdict(list)
    for (user, customer), metrics in brute_force_pair_metrics(*shop_data).items():
        prior = -math.log(
            len(
                {
                    order_at
                    for buyer, order_at in orders
                    if buyer == customer and order_at is not None
                }
            )
        )
        scores[user].append(
            (prior + np.dot(weights, [metrics[0] > 1, *np.log(metrics)]), customer)
        )
    unlinked_users = scores.keys() - {user for user, _ in known}
    candidates_df = evidence.pairs(False, top_pair_per_user(weights), "-ln(orders)")
    candidate_pairs = set(candidates_df.select("user_id", "customer_id").collect())
    assert {(user, max(scores[user])[1]) for user in unlinked_users} <= candidate_pairs
    assert len(candidate_pairs) < sum(len(scores[user]) for user in unlinked_users) / 2

    sampled_count = (
        evidence.pairs(True, sample_by_cart_share(2)).filter("is_chosen").count()
    )
    negatives = [
        metrics
        for pair, metrics in brute_force_pair_metrics(*shop_data).items()
        if pair not in known and pair[0] not in unlinked_users
    ]
    assert sampled_count == pytest.approx(
        sum(min(1, 2 * cart_shares) for _, _, cart_shares, _ in negatives), rel=0.25
    )


def test_chunks_yield_each_match_once_without_splitting_users(monkeypatch):
    monkeypatch.setattr(pair_tiles, "_STEP_COINCIDENCES", 20)
    rng = np.random.default_rng(1)
    carts = {
        "user_id": np.sort(rng.integers(0, 30, 80)),
        "cart_at": rng.integers(0, 90_000, 80),
    }
    orders = {"order_at": np.sort(rng.integers(0, 50_000, 90))}
    chunks = list(pair_tiles._iter_window_matches(carts, orders))
    delays = orders["order_at"] - carts["cart_at"][:, None]
    assert len(chunks) > 3 and np.array_equal(
        np.hstack(chunks), np.nonzero((delays >= 0) & (delays <= 1800))
    )
    users = [
        user
        for cart_indices, _ in chunks
        for user in set(carts["user_id"][cart_indices])
    ]
    assert len(users) == len(set(users))


@pytest.mark.parametrize(
    ("carts", "orders", "expected"),
    [
        ([], [], []),
        ([("u", 0)], [], []),
        ([("u", 0)], [("early", -1), ("late", 1801)], []),
        ([("u", 0)], [("a", 1800), ("b", 1800)], [("u", "b", 0.5, 1)]),
    ],
)
def test_predicts_even_odds_without_known_links(spark, carts, orders, expected):
    assert (
        predict_customer_links(
            build_test_evidence(spark, carts, orders, set())
        ).collect()
        == expected
    )
