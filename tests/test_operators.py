"""Test the generic operators against brute-force references and on skewed keys."""

import random
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby, permutations
from operator import itemgetter

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import utc
from tillstream.functions.sql import aliased_columns
from tillstream.operators.baskets import ItemEquivalenceClasses, find_cooccurring_pairs
from tillstream.operators.graph import basket_page_rank, connected_components
from tillstream.operators.groups import top_n_per_key
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import (
    as_of_aggregate,
    interpolated_percentile,
    minute_bucket,
    find_nearest_linked_event,
    with_running_aggregates,
    cumulative_value_counts,
)
from tillstream.session import materialize, new_scratch_path

pytestmark = pytest.mark.side_by_side


def moment(seconds):
    return utc(1970, 1, 1) + timedelta(seconds=seconds)


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates(spark, include_current):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["a", "a", "", None]),
            moment(seconds),
            rng.choice([None, -2, 1, 5]),
        )
        for seconds in rng.sample(range(-400, 400), 200)
    ]
    df = spark.createDataFrame(rows, "key string, at timestamp, value bigint")
    result = with_running_aggregates(
        df,
        ["key"],
        minute_bucket("at"),
        ["at"],
        include_current=include_current,
        sum=("sum", "value"),
        top=("max", "value"),
    )
    expected = []
    for key, ts, value in rows:
        window_values = [
            v
            for k, t, v in rows
            if k == key and v is not None and (t < ts or (include_current and t == ts))
        ]
        expected.append(
            (
                key,
                ts,
                value,
                sum(window_values) if window_values else None,
                max(window_values, default=None),
            )
        )
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("forward", [True, False])
def test_as_of_aggregate_includes_events_with_equal_timestamp(spark, forward):
    events_df = spark.createDataFrame(
        [("k", moment(seconds), seconds) for seconds in (10, 70, 70, 200)],
        "key string, at timestamp, value bigint",
    )
    probes_df = spark.createDataFrame(
        [("k", moment(seconds)) for seconds in (0, 70, 300)] + [("none", moment(70))],
        "key string, at timestamp",
    )
    sums = [
        row[2]
        for row in collect_sorted_rows(
            as_of_aggregate(probes_df, events_df, ["key"], "sum", forward)
        )
    ]
    assert sums == ([350, 340, None, None] if forward else [None, 150, 350, None])


def test_nearest_linked_event_avoids_join_explosion_on_hot_keys(spark):
    """Joining either side to the link table would produce a billion rows."""
    ids_df = spark.range(32000)
    links_df = ids_df.selectExpr(
        "stack(2, 'crawler', concat('c', id), concat('u', id), 'guest') AS (user, customer)"
    )
    probes_df = ids_df.selectExpr(
        "stack(2, 'crawler', concat('u', id)) AS user",
        "timestamp_seconds(10 * id) AS at",
    )
    events_df = ids_df.selectExpr(
        "stack(2, 'guest', concat('c', id)) AS customer",
        "timestamp_seconds(10 * id + 3) AS at",
    )
    result = find_nearest_linked_event(
        probes_df,
        events_df.selectExpr("*", "at AS value"),
        links_df,
        "user",
        "customer",
        forward=True,
    )
    assert collect_sorted_rows(
        result.groupBy(
            *aliased_columns(wait="unix_seconds(value) - unix_seconds(at)")
        ).count()
    ) == [(3, 64000)]


def test_exact_percentiles(spark):
    rng = random.Random(2)
    groups = {
        "a": [rng.choice([0.0, 1.0, rng.gauss(0, 1e4)]) for _ in range(301)],
        None: [7.5],
        "b": [1.0, 2.0],
    }
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value double",
    )
    percentile_exprs = {
        f"p{index}": interpolated_percentile("value", fraction)
        for index, fraction in enumerate((0, 0.5, 0.9, 1))
    }
    result = (
        cumulative_value_counts(df, ["key"], "value")
        .groupBy("key")
        .agg(*aliased_columns(**percentile_exprs))
    )
    assert_same_rows(
        collect_sorted_rows(result),
        [
            (key, *map(float, np.quantile(values, (0, 0.5, 0.9, 1))))
            for key, values in groups.items()
        ],
    )


def test_lookup_join_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    df = spark.range(0, 30000, 1, 8).selectExpr(
        "IF(pmod(id, 3) = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), ["key"])
        .groupBy("key", "count")
        .agg(*aliased_columns(text="max(text)"))
    )
    assert "skew=true" in get_executed_plan(joined_df)


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr(
        "pmod(id, 2) AS key", "id DIV 4 AS score", "id"
    )
    top_df = top_n_per_key(df, ["key"], "score", "id", 2)
    assert collect_sorted_rows(top_df, "key", "rank", "id") == [
        (0, 1, 96),
        (0, 2, 98),
        (1, 1, 97),
        (1, 2, 99),
    ]
    assert "Partial" in next(
        line
        for line in reversed(get_executed_plan(top_df).splitlines())
        if "WindowGroupLimit" in line
    )


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(3)
    items = [f"p{number}" for number in range(24)] + [""]
    contents = [rng.sample(items, rng.choice([1, 2, 2, 3, 6, 20])) for _ in range(40)]
    # PageRank converges slowest on a long chain and an isolated pair; an isolated item has no partner.
    contents += [[f"chain{n}", f"chain{n + 1}"] for n in range(30)] + [
        ["x", "y"],
        ["alone"],
    ]
    # Duplicate and near-duplicate orders, with some items that also appear in other baskets.
    bulk_items = [f"bulk{n}" for n in range(12)]
    contents += [
        bulk_items,
        bulk_items,
        bulk_items[:9] + ["p1"],
        bulk_items[7:9],
        [bulk_items[11], "p2"],
        [bulk_items[11], "p2"],
    ]
    return dict(enumerate(contents))


@pytest.fixture(scope="module")
def members(spark, baskets):
    return spark.createDataFrame(
        [(basket, item) for basket, items in baskets.items() for item in items],
        "basket int, item string",
    )


def test_item_pairs_and_partners_match_brute_force(baskets, members):
    pair_counts = Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )
    item_classes = ItemEquivalenceClasses(members)
    frequent_pairs = sorted(
        (item, -count, other)
        for (item, other), count in pair_counts.items()
        if count >= 2
    )
    pairs_df = (
        item_classes.items.join(item_classes.companions(), "kind")
        .filter("item != other")
        .select("item", "other", "together")
    )
    assert_same_rows(
        collect_sorted_rows(pairs_df),
        [(item, other, -count) for item, count, other in frequent_pairs],
    )
    expected_top_partners = [
        (item, other, rank)
        for _, item_pairs in groupby(frequent_pairs, itemgetter(0))
        for rank, (item, _, other) in enumerate([*item_pairs][:3], 1)
    ]
    assert_same_rows(
        collect_sorted_rows(item_classes.top_partners(3), "item", "other", "rank"),
        expected_top_partners,
    )
    assert dict(collect_sorted_rows(item_classes.partner_counts())) == {
        **Counter(item for item, _ in pair_counts),
        "alone": 0,
    }


def test_cooccurring_pairs_match_brute_force(baskets, members):
    occurrences = [
        (*pair, basket)
        for basket, items in baskets.items()
        for pair in combinations(sorted(items), 2)
    ]
    pair_counts = Counter(occurrence[:2] for occurrence in occurrences)
    result = find_cooccurring_pairs(members, 4, partners="item < other")
    expected = [
        (*occurrence, pair_counts[occurrence[:2]])
        for occurrence in occurrences
        if pair_counts[occurrence[:2]] >= 4
    ]
    assert_same_rows(
        collect_sorted_rows(result, "item", "other", "basket", "together"), expected
    )


def test_oversized_basket_is_not_expanded_into_pairs(spark):
    """Expanding the oversized basket into item pairs would produce ten billion rows."""
    basket_items_df = materialize(
        spark.range(100_000).selectExpr(
            "stack(2, -1L, id DIV 2) AS basket", "id AS item"
        )
    )
    item_classes = ItemEquivalenceClasses(basket_items_df)
    assert collect_sorted_rows(
        item_classes.top_partners(5).groupBy("together").count()
    ) == [(2, 100_000)]
    assert collect_sorted_rows(
        item_classes.partner_counts().groupBy("partners").count()
    ) == [(99_999, 100_000)]


def test_page_rank_raises_when_not_converged(members):
    with pytest.raises(ArithmeticError):
        basket_page_rank(members, max_steps=1)


def test_page_rank_matches_exact_solution(baskets, members):
    items = sorted(
        {item for contents in baskets.values() for item in contents} - {"alone"}
    )
    weights = np.zeros((len(items), len(items)))
    for contents in baskets.values():
        for src, dst in permutations(contents, 2):
            weights[items.index(src), items.index(dst)] += 1
    expected_scores = np.linalg.solve(
        np.eye(len(items)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(items), 0.15 / len(items)),
    )
    names, weighted_degrees, scores = zip(
        *collect_sorted_rows(basket_page_rank(members)), strict=True
    )
    assert (list(names), list(weighted_degrees)) == (items, list(weights.sum(axis=0)))
    assert scores == pytest.approx(expected_scores, rel=1e-4) and sum(
        scores
    ) == pytest.approx(1, abs=1e-12)


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(3000)]
        + [(5000, n) for n in range(5001, 6000)]
        + [(9000, 9001), (9001, 9000), (7000, 7000)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "left bigint, right bigint")
    )
    stats_df = components_df.groupBy("component").agg(
        *aliased_columns(low="min(node)", high="max(node)", nodes="count(*)")
    )
    assert collect_sorted_rows(stats_df, "low", "high", "nodes") == [
        (0, 3000, 3001),
        (5000, 5999, 1000),
        (9000, 9001, 2),
    ]


def test_size_estimates_do_not_compound_across_iterations(spark):
    df = spark.range(10)
    for _ in range(5):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 20


def test_scratch_path_is_under_checkpoint_dir(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert new_scratch_path(spark, "job").startswith(f"{tmp_path}/job-")
