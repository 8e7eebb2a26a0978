"""Tests for chat templating and loss masks. All chat turns are synthetic."""

import random
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    uses_python_workers,
    read_sample_rows,
)
from tillstream.llm.chat import (
    CONTROL_TOKENS,
    ROLE_MARKERS,
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from tillstream.llm.queries import chat_digests

pytestmark = pytest.mark.side_by_side

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def round_trip_turns(spark, turns):
    """Format each conversation and parse it back, returning {conv_id: (turns, masked_texts)}."""
    parsed_df = format_conversations(spark.createDataFrame(turns, TURN_SCHEMA)).select(
        "conv_id",
        parse_turns(F.col("formatted")),
        extract_masked_texts(F.col("formatted"), F.col("loss_mask")),
    )
    return {
        conv_id: (list(map(tuple, parsed_turns)), masked_texts)
        for conv_id, parsed_turns, masked_texts in parsed_df.collect()
    }


def reference_format_chat(turns):
    """Return the expected formatted text and loss mask for (role, text) turns that need no escaping."""
    formatted, mask = "<s>", []
    for role, role_turns in groupby(turns, itemgetter(0)):
        for i, (_, text) in enumerate(role_turns):
            formatted += "[TURN]" if i else ROLE_MARKERS[role][0]
            mask += [{"start": len(formatted), "end": len(formatted) + len(text)}] * (
                role == "assistant"
            )
            formatted += text
        formatted += ROLE_MARKERS[role][1]
    return formatted, mask


def test_template_merges_consecutive_roles_and_masks_only_assistant_turns(spark):
    turns = [
        (1, 4, "assistant", "😀</s>"),
        (1, 0, "system", "s"),
        (1, 2, "user", "b"),
        (1, 1, "user", "a"),
    ]
    turns += [(1, 5, "assistant", "d"), (1, 9, "tool", "42")]
    (row,) = format_conversations(spark.createDataFrame(turns, TURN_SCHEMA)).collect()
    assert (
        row.formatted
        == "<s>[SYS]s[/SYS][INST]a[TURN]b[/INST][ASST]😀<\\/s>[TURN]d</s>[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_mask] == [
        "😀<\\/s>",
        "d",
    ]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(2)
    fragments = [
        *CONTROL_TOKENS,
        *(token[1:] for token in CONTROL_TOKENS),
        "[",
        "<",
        "\\",
        "\\\\",
        "$0",
        "\n",
        "é",
        "\ufeff",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    texts = (
        [generate_adversarial_text() for _ in range(600)]
        + [text or "" for text in EDGE_CASE_TEXTS]
        + ["[" + "\\" * 50_000]
    )
    turns = [
        (
            i % 7,
            i - 100,
            rng.choice(
                [
                    "user",
                    "assistant",
                    "assistant",
                    "system",
                    generate_adversarial_text(),
                ]
            ),
            text,
        )
        for i, text in enumerate(texts)
    ]
    actual = round_trip_turns(spark, rng.sample(turns, len(turns)))
    for conv_id in range(7):
        expected_turns = [
            (role, text)
            for turn_conv_id, _, role, text in turns
            if turn_conv_id == conv_id
        ]
        assert actual[conv_id] == (
            expected_turns,
            [text for role, text in expected_turns if role == "assistant"],
        )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    turns += [(1, 1, None, "who"), (1, 2, "assistant", None), (None, 0, "user", "x")]
    assert round_trip_turns(spark, turns) == {
        1: (
            [
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("", "who"),
                ("assistant", ""),
                ("assistant", "last"),
            ],
            ["", "last"],
        ),
        None: ([("user", "x")], []),
    }


def test_returns_one_row_per_conversation_regardless_of_turn_numbers_and_length(spark):
    rng = random.Random(3)
    conversations = {
        1: [(511, "user", "a"), (512, "user", "b")],
        2: [(1000, "system", "s"), (2000, "user", "q"), (3000, "assistant", "a")],
        3: [
            (turn, rng.choice(list(ROLE_MARKERS)), f"é{turn}") for turn in range(60_000)
        ],
        4: [(None, "assistant", f"{i:05d}") for i in range(60_000)],
        **{
            size: [(turn, "assistant", "x" * turn) for turn in range(size)]
            for size in (7, 8, 9)
        },
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    result_df = format_conversations(
        spark.createDataFrame(rows, TURN_SCHEMA).selectExpr(
            "*", "0 AS turns", "0 AS formatted"
        )
    )
    assert {
        conv_id: (row["formatted"], row["loss_mask"])
        for conv_id, row in collect_by_id(result_df, "conv_id").items()
    } == {
        conv_id: reference_format_chat(turn[1:] for turn in turns)
        for conv_id, turns in conversations.items()
    }
    jvm_only_df = spark.range(2).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "'a' AS text"
    )
    assert not uses_python_workers(chat_digests(jvm_only_df))


def test_sample_digests_match_reference(spark, sample_dir):
    def sha256_hex(text):
        return sha256(text.encode()).hexdigest()

    rows = sorted(
        tuple(row.values()) for row in read_sample_rows(sample_dir, "conversations")
    )
    expected = []
    for conv_id, conv_rows in groupby(rows, itemgetter(0)):
        turns = [row[2:] for row in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
                len(reference_format_chat(turns)[0]),
            )
        )
    assert (
        collect_sorted_rows(chat_digests(spark.createDataFrame(rows, TURN_SCHEMA)))
        == expected
    )


def test_handles_empty_table(spark):
    assert (
        round_trip_turns(spark, []) == {}
        and chat_digests(spark.createDataFrame([], TURN_SCHEMA)).count() == 0
    )
