"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <s>[SYS]be brief[/SYS][INST]hello[TURN]anyone?[/INST][ASST]hello</s>[ROLE]tool[TEXT]42[/ROLE]

Consecutive turns with the same role are merged into one message, separated by `[TURN]`. A control token
inside a text or role is escaped with a backslash after its first character, even if it already has
backslashes there. This prevents turn injection and keeps the escaping reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.columns import bind_once, extract_substrings, sanitize_text

BEGIN, NEXT_TURN = "<s>", "[TURN]"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ASST]", "</s>"),
}
# Markers for custom roles. The role name goes between OPEN_ROLE and OPEN_TEXT.
OPEN_ROLE = "[ROLE]"
OPEN_TEXT = "[TEXT]"
CLOSE_ROLE = "[/ROLE]"
CONTROL_TOKENS = (
    BEGIN,
    NEXT_TURN,
    OPEN_ROLE,
    OPEN_TEXT,
    CLOSE_ROLE,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
)


def _control_token_pattern(backslashes: str) -> str:
    """Build a regex matching a control token's first character when followed by `backslashes` and the rest of the token."""
    return "|".join(
        f"{re.escape(token[0])}(?={backslashes}{re.escape(token[1:])})"
        for token in CONTROL_TOKENS
    )


def escape_control_tokens(text: Column) -> Column:
    return F.regexp_replace(text, _control_token_pattern(r"\\*+"), r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, "(" + _control_token_pattern(r"\\++") + r")\\", "$1")


def _role_marker(role: Column, marker_index: int, default: Column) -> Column:
    return F.coalesce(
        *(
            F.when(role == name, F.lit(pair[marker_index]))
            for name, pair in ROLE_MARKERS.items()
        ),
        default,
    )


def _opening_marker(role: Column) -> Column:
    return _role_marker(
        role,
        0,
        F.concat(F.lit(OPEN_ROLE), escape_control_tokens(role), F.lit(OPEN_TEXT)),
    )


def _closing_marker(role: Column) -> Column:
    return _role_marker(role, 1, F.lit(CLOSE_ROLE))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into (role, texts) messages. `turns` must be sorted."""

    def is_boundary(index: Column) -> Column:
        return ~F.get(turns, index)["role"].eqNullSafe(F.get(turns, index - 1)["role"])

    def build_message(start: Column, end: Column) -> Column:
        texts = F.transform(
            F.sequence(start, end - 1),
            lambda index: escape_control_tokens(turns[index]["text"]),
        )
        return F.struct(turns[start]["role"].alias("role"), texts.alias("texts"))

    def split_into_messages(bounds: Column) -> Column:
        return F.zip_with(
            F.slice(bounds, 1, F.size(bounds) - 1),
            F.slice(bounds, 2, F.size(bounds)),
            build_message,
        )

    return bind_once(
        F.filter(F.sequence(F.lit(0), F.size(turns)), is_boundary), split_into_messages
    )


def _message_segments(message: Column, trained_role: str) -> Column:
    """Split a message into (before, text, after, trained) segments, one per turn."""
    role, texts = message["role"], message["texts"]
    return F.transform(
        texts,
        lambda text, index: F.struct(
            F.when(index == 0, _opening_marker(role))
            .otherwise(NEXT_TURN)
            .alias("before"),
            text.alias("text"),
            F.when(index == F.size(texts) - 1, _closing_marker(role))
            .otherwise("")
            .alias("after"),
            (role == trained_role).alias("trained"),
        ),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling. A fold that appends each sum would copy the array at every step."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values)).cast("int")), values, scan_step
    )


def _render_segments(pieces: Column) -> Column:
    def get_loss_span(segment: Column, cumulative_length: Column) -> Column:
        end = len(BEGIN) + cumulative_length - F.length(segment["after"])
        return F.when(
            segment["trained"],
            F.struct(
                (end - F.length(segment["text"])).alias("start"), end.alias("end")
            ),
        )

    def with_mask(texts: Column) -> Column:
        mask = F.array_compact(
            F.zip_with(
                pieces,
                bind_once(F.transform(texts, F.length), _prefix_sums),
                get_loss_span,
            )
        )
        return F.struct(
            F.concat(F.lit(BEGIN), F.array_join(texts, "")).alias("formatted"),
            mask.alias("loss_mask"),
        )

    return bind_once(
        F.transform(
            pieces,
            lambda segment: F.concat(
                segment["before"], segment["text"], segment["after"]
            ),
        ),
        with_mask,
    )


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Aggregate (conv_id, turn, role, text) rows into (conv_id, formatted, loss_mask). Other columns are dropped.

    Each conversation becomes one string, so it must fit in a single row. Cost is roughly linear in its length.
    `loss_mask` holds the (start, end) code point offsets of each `trained_role` text, excluding markers.

    A null text or role is treated as empty. Turn numbers are used only for ordering, with nulls last. Turns with
    the same number are all kept, ordered by role and then text. Turns with a null `conv_id` form one conversation.
    Empty input yields an empty result.
    """
    turn = F.struct(
        F.isnull("turn"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    conversations_df = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    messages = bind_once(F.col("turns"), _merge_consecutive_turns)
    segments = F.flatten(
        F.transform(messages, lambda message: _message_segments(message, trained_role))
    )
    return conversations_df.select(
        "conv_id", F.inline(F.transform(F.array(segments), _render_segments))
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into its original (role, text) turns."""
    closing_pattern = "|".join(
        map(re.escape, (CLOSE_ROLE, *(closing for _, closing in ROLE_MARKERS.values())))
    )
    messages = F.filter(
        F.split(F.substr(formatted, F.lit(len(BEGIN) + 1)), closing_pattern),
        lambda message: message != "",
    )

    def parse_message(message: Column) -> Column:
        custom_role = unescape(
            F.substr(
                F.substring_index(message, OPEN_TEXT, 1), F.lit(len(OPEN_ROLE) + 1)
            )
        )
        known_roles = (
            F.when(message.startswith(opening), name)
            for name, (opening, _) in ROLE_MARKERS.items()
        )

        def split_turns(role: Column) -> Column:
            texts = F.split(
                F.substr(message, F.length(_opening_marker(role)) + 1),
                re.escape(NEXT_TURN),
            )
            return F.transform(
                texts,
                lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
            )

        return bind_once(F.coalesce(*known_roles, custom_role), split_turns)

    return F.flatten(F.transform(messages, parse_message))


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Extract and unescape the text of each loss mask span."""
    return F.transform(extract_substrings(formatted, loss_mask), unescape)
