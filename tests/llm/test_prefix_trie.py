"""Compare the trie with a brute-force table of all prefixes. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, brute_force_trie
from tillstream.llm import prefix_trie
from tillstream.llm.prefix_trie import build_trie

pytestmark = pytest.mark.side_by_side

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), TURN_SCHEMA)


def build_test_trie(spark, conversations, **options):
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return build_trie(create_turns_df(spark, conversations), ids_df, **options)


def generate_branching_conversations(count, seed):
    """Generate conversations of which about a third are identical.

    The rest are sampled from a small set of turns, so many are a prefix of another conversation.
    """
    rng = random.Random(seed)
    turns = [
        ("user", "hi"),
        ("user", "hello 😀"),
        ("assistant", "hi"),
        ("", ""),
        ("use", "rhi"),
    ]
    return {
        conv_id: (
            turns[:3]
            if conv_id % 3 == 0
            else rng.choices(turns, [9, 4, 2, 1, 1], k=rng.randrange(7))
        )
        for conv_id in rng.sample(range(-count, 20 * count), count)
    }


@pytest.mark.parametrize("shards", [1, 7, 200, 5000])
def test_trie_is_independent_of_shard_count(spark, shards):
    conversations = generate_branching_conversations(1200, shards)
    assert collect_sorted_rows(
        build_test_trie(spark, conversations, shards=shards).with_end_digests()
    ) == brute_force_trie(conversations)


def test_truncated_splitters_produce_same_trie(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_MOST_SKELETON_NODES", 80)
    conversations = generate_branching_conversations(600, 1)
    assert collect_sorted_rows(
        build_test_trie(spark, conversations, shards=40).with_end_digests()
    ) == brute_force_trie(conversations)


def test_duplicate_conversations_are_distributed_across_shards(spark):
    turns_df = spark.range(60_000).selectExpr(
        "id div 2 AS conv_id", "id % 2 AS turn", "'user' AS role", "'same' AS text"
    )
    trie = build_trie(turns_df, weight=F.lit(3), shards=64)
    assert collect_sorted_rows(trie.nodes) == [
        (0, 0, None, 30_000, 1, 1, 6 * 29_999),
        (0, 1, 0, 30_000, 1, 1, 6 * 29_999),
        (0, 2, 0, 30_000, 0, 1, 3 * 29_999),
    ]
    id_chunks = sorted(chunk for (chunk,) in collect_sorted_rows(trie.ends, "ends"))
    assert [conv_id for chunk in id_chunks for conv_id in chunk] == list(
        range(30_000)
    ) and max(map(len, id_chunks)) < 30_000 / 8


def test_handles_nulls_ties_duplicate_rows_and_column_collisions(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
        (None, 0, "user", "x"),
    ]
    rows += [
        (3, 0, "user", "c"),
        (3, None, None, None),
        (4, 1, "", ""),
        (4, 2, "user", "c"),
        (4, 2, "user", "c"),
    ]
    conversations = {1: [("user", "a"), ("user", "b")], 3: [("", ""), ("user", "c")]}
    conversations |= {2: conversations[1], 4: [*conversations[3], ("user", "c")]}
    for conv_id, text in enumerate(EDGE_CASE_TEXTS * 2, 10):
        rows.append((conv_id, 0, "system", text))
        conversations[conv_id] = [("system", text or "")]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr(
        "*", "1 AS path", "2 AS step", "3 AS depth", "4 AS shard"
    )
    assert collect_sorted_rows(
        build_trie(turns_df, shards=4).with_end_digests()
    ) == brute_force_trie(conversations)


def test_conversations_can_be_reconstructed_from_nodes_with_turns(spark):
    conversations = generate_branching_conversations(400, 2) | {
        conv_id: [("user", text or "")] * 2
        for conv_id, text in enumerate(EDGE_CASE_TEXTS, -999)
    }
    trie = build_test_trie(spark, conversations, shards=9)
    turns_df = create_turns_df(spark, conversations)
    nodes = {
        (row.conv_id, row.depth): row
        for row in trie.with_turns(turns_df.selectExpr("*", "1 AS digest")).collect()
    }

    def reconstruct_prefix(conv_id, depth):
        node = nodes[conv_id, depth]
        return (
            [
                *reconstruct_prefix(node.parent_conv_id, depth - 1),
                (node.role, node.text),
            ]
            if depth
            else []
        )

    assert len(nodes) == trie.nodes.count() == trie.with_turns(turns_df).count()
    assert {
        conv_id: reconstruct_prefix(*node)
        for *node, ends in trie.ends.collect()
        for conv_id in ends
    } == conversations
    assert [(node.role, node.text) for node in nodes.values() if not node.depth] == [
        (None, None)
    ]


@pytest.mark.parametrize(
    "conversations",
    [generate_branching_conversations(400, 3), {5: [("user", "alone")]}, {5: []}, {}],
)
def test_finds_longest_shared_prefix_per_conversation(spark, conversations):
    expected = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in reversed(range(len(turns) + 1)):
            matching_ids = [
                other_id
                for other_id, other_turns in conversations.items()
                if other_turns[:depth] == turns[:depth]
            ]
            if len(matching_ids) > 1:
                break
        expected.append((conv_id, min(matching_ids), depth))
    assert (
        collect_sorted_rows(
            build_test_trie(spark, conversations, shards=9).shared_openings()
        )
        == expected
    )


def test_handles_very_long_conversations(spark):
    turns_df = spark.range(40_001).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'go on' AS text"
    )
    nodes = collect_sorted_rows(build_trie(turns_df).nodes)
    assert len(nodes) == 20_002
    assert (nodes[0], nodes[-1]) == (
        (0, 0, None, 2, 1, 1, 100_000),
        (0, 20_001, 0, 1, 0, 1, 0),
    )


def test_handles_empty_input(spark):
    assert (
        build_trie(spark.createDataFrame([], TURN_SCHEMA)).with_end_digests().count()
        == 0
    )
