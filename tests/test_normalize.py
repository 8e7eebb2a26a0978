"""Test normalization of accepted events into table rows with lineage columns and table tags."""

import json
import re
from datetime import date

import pytest

from tests.compare import collect_sorted_rows
from tests.samples import UUID_PATTERN, activity, line_item, messages, order, stock, utc
from tillstream.functions.sql import literal
from tillstream.ingest.normalize import (
    filter_tagged_rows,
    add_lineage_columns,
    build_table_rows,
    build_tagged_rows,
)
from tillstream.ingest.parsing import validate_messages
from tillstream.model import LOADED_TABLES

LOAD_TIME = utc(2025, 2, 8, 13, 9, 0, 23456)
EVENTS = (
    order(),
    order(items=[line_item(), line_item(), line_item(product_id=None)]),
    order(items=[]),
    stock(),
    activity(),
    order(),
    "{",
    {},
)


def parse_with_lineage(messages_df, load_time=LOAD_TIME):
    return add_lineage_columns(validate_messages(messages_df), literal(load_time))


@pytest.fixture(scope="module")
def events(spark):
    return parse_with_lineage(messages(spark, *EVENTS))


@pytest.fixture(scope="module")
def tagged(events):
    return (
        build_tagged_rows(events)
        .orderBy("message_id", "emit_seq")
        .toArrow()
        .to_pylist()
    )


def test_order_emits_header_then_items_then_address(tagged):
    tables_by_message = {}
    for row in tagged:
        assert row["emit_seq"] == len(
            tables_by_message.setdefault(row["message_id"], [])
        )
        tables_by_message[row["message_id"]].append(row["table_name"])
    assert tables_by_message == {
        0: ["order", "item", "shipping_address"],
        1: ["order", "item", "item", "item", "shipping_address"],
        2: ["order", "shipping_address"],
        3: ["inventory"],
        4: ["user_activity"],
        5: ["order", "item", "shipping_address"],
    }


def test_lineage_is_generated_once_per_event(tagged):
    message_batch_pairs = {(row["message_id"], row["batch_id"]) for row in tagged}
    assert len({row["batch_id"] for row in tagged}) == len(message_batch_pairs) == 6
    assert all(
        re.fullmatch(UUID_PATTERN, row["batch_id"])
        and row["load_timestamp"] == LOAD_TIME
        for row in tagged
    )
    assert {row["source_file"] for row in tagged} == {
        f"{name}_202502081309000023" for name in ("order", "inventory", "user_activity")
    }
    assert tagged[1]["archive_path"] == "item/2025/02/08/13/09/item_20250208130900.json"


def test_surrogate_keys_are_unique(tagged):
    keys = [
        json.loads(row["record"])[f"{row['table_name']}_id"]
        for row in tagged
        if row["table_name"] not in ("order", "inventory")
    ]
    assert len(set(keys) | {row["batch_id"] for row in tagged}) == len(keys) + 6
    assert all(re.fullmatch(UUID_PATTERN, key) for key in keys)


def test_record_has_sorted_keys_and_preserves_nulls(tagged):
    record = json.loads(tagged[6]["record"])
    assert list(record) == sorted(LOADED_TABLES[1].columns)
    assert (record["product_id"], record["quantity"], record["price"]) == (
        None,
        2,
        12.25,
    )
    assert record["load_timestamp"] == "2025-02-08 13:09:00.023456+00:00"


def test_table_rows_preserve_event_values(events):
    assert collect_sorted_rows(build_table_rows(events, "order"))[0][:5] == (
        "o1",
        "c1",
        date(2025, 4, 1),
        "pending",
        24.5,
    )
    assert collect_sorted_rows(build_table_rows(events, "shipping_address"))[0][
        1:5
    ] == ("o1", "1 Quay", "Norport", "Aldland")
    assert collect_sorted_rows(build_table_rows(events, "inventory"))[0][:6] == (
        "i1",
        "p1",
        "w1",
        -3,
        "sale",
        utc(2025, 4, 1, 10),
    )
    assert collect_sorted_rows(build_table_rows(events, "user_activity"))[0][1:8] == (
        "u1",
        "login",
        "192.0.2.1",
        "Browser/1",
        utc(2025, 4, 1, 11),
        "s1",
        "web",
    )


@pytest.mark.parametrize("table", LOADED_TABLES, ids=lambda table: table.name)
def test_filtering_by_tag_matches_table_rows(events, table):
    filtered_df = filter_tagged_rows(build_tagged_rows(events), table.name)
    assert dict(filtered_df.dtypes) == table.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        build_table_rows(events, table)
    )


@pytest.mark.parametrize("name", ["Order", "orders", "rejects"])
def test_unknown_table_raises(events, name):
    with pytest.raises(ValueError, match="unknown table"):
        build_table_rows(events, name)


def test_ids_depend_only_on_message_and_load_time(spark, events):
    repartitioned_df = parse_with_lineage(messages(spark, *EVENTS).repartition(5))
    assert collect_sorted_rows(
        build_table_rows(repartitioned_df, "item")
    ) == collect_sorted_rows(build_table_rows(events, "item"))
    later_load_df = parse_with_lineage(messages(spark, *EVENTS), utc(2025, 2, 9))
    assert set(
        collect_sorted_rows(build_table_rows(later_load_df, "item"), "item_id")
    ).isdisjoint(collect_sorted_rows(build_table_rows(events, "item"), "item_id"))


def test_normalization_plan_has_no_shuffle_or_python_udf(events):
    plan = build_tagged_rows(events)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan
