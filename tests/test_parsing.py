"""Test validation and parsing of individual messages. All payloads are synthetic; many are deliberately corrupted."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.samples import ABSENT, activity, line_item, messages, order, stock, utc
from tillstream.ingest.parsing import parse_accepted_events, validate_messages

ORDER_JSON = json.dumps(order())


def with_raw_json_value(event, raw_json):
    """Serialize the event to JSON, replacing each "?" placeholder string with `raw_json`."""
    return json.dumps(event).replace('"?"', raw_json)


VALIDATION_CASES = {
    "order": (order(), "accepted", None),
    "stock": (stock(), "accepted", None),
    "activity": (activity(), "accepted", None),
    "white space around": (f" \r\n\t{ORDER_JSON}\n ", "accepted", None),
    "no items": (order(items=[]), "accepted", None),
    "null values": (
        order(
            status=None,
            order_date=None,
            total_amount=None,
            items=[line_item(price=None)],
        ),
        "accepted",
        None,
    ),
    "the word null after an escape": (
        order(status="\null", customer_id=None),
        "accepted",
        None,
    ),
    "undocumented values": (
        stock(quantity_change=101, reason="theft"),
        "accepted",
        None,
    ),
    "broken keys of another type": (
        stock(items=5, metadata=[{"a": 1}, 2], total_amount="n/a"),
        "accepted",
        None,
    ),
    "not a number in an extra key": (
        with_raw_json_value(order(extra="?"), "NaN"),
        "accepted",
        None,
    ),
    "escaped key and type": (
        ORDER_JSON.replace('"order"', '"\\u006frder"').replace(
            "status", "st\\u0061tus"
        ),
        "accepted",
        None,
    ),
    "empty": ("", "malformed", None),
    "blank": ("  ", "malformed", None),
    "cut off": (ORDER_JSON[:-1], "malformed", None),
    "single quotes": (str(order()), "malformed", None),
    "trailing text": (f"{ORDER_JSON} x", "malformed", None),
    "trailing comma": (ORDER_JSON[:-1] + ",}", "malformed", None),
    "two objects": (ORDER_JSON * 2, "malformed", None),
    "two objects and a comma": (f"{ORDER_JSON},{ORDER_JSON}", "malformed", None),
    "closing the enclosure": (ORDER_JSON + ',{"_seal":"0"}]}', "malformed", None),
    "array": ([order()], "malformed", None),
    "null": ("null", "malformed", None),
    "number": ("5", "malformed", None),
    "invalid UTF-8": (ORDER_JSON.encode().replace(b"Mat", b"M\xff"), "malformed", None),
    "byte order mark": ("﻿" + ORDER_JSON, "malformed", None),
    "raw line break in a string": (
        ORDER_JSON.replace("Mat", "M\nat"),
        "malformed",
        None,
    ),
    "bad escape in an extra key": (
        with_raw_json_value(order(extra="?"), '"\\q"'),
        "malformed",
        None,
    ),
    "leading zero": (
        with_raw_json_value(stock(quantity_change="?"), "01.0"),
        "malformed",
        None,
    ),
    "no type": (order(event_type=ABSENT), "ignored", None),
    "null type": (order(event_type=None), "ignored", None),
    "other case": (order(event_type="Order"), "ignored", None),
    "unknown type": (order(event_type="refund"), "ignored", None),
    "empty object": ({}, "ignored", None),
    "absent key": (order(status=ABSENT), "missing_key", "status"),
    "absent beside null": (
        order(status=ABSENT, customer_id=None),
        "missing_key",
        "status",
    ),
    "key in another case": (
        order(status=ABSENT, Status="pending"),
        "missing_key",
        "status",
    ),
    "absent containers": (
        order(items=ABSENT, shipping_address=ABSENT),
        "missing_key",
        "items,shipping_address",
    ),
    "absent in two items": (
        order(items=[line_item(price=ABSENT)] * 2),
        "missing_key",
        "items[].price",
    ),
    "empty metadata": (
        activity(metadata={}),
        "missing_key",
        "metadata.platform,metadata.session_id",
    ),
    "absent wins over bad": (
        order(items=[5, line_item(quantity=ABSENT)], total_amount="x"),
        "missing_key",
        "items[].quantity",
    ),
    "items as object": (order(items={}), "bad_type", "items"),
    "items as text": (order(items=json.dumps([line_item()])), "bad_type", "items"),
    "null containers": (
        order(items=None, shipping_address=None),
        "bad_type",
        "items,shipping_address",
    ),
    "null element": (order(items=[line_item(), None]), "bad_type", "items[]"),
    "element as text": (order(items=[json.dumps(line_item())]), "bad_type", "items[]"),
    "metadata as text": (
        activity(metadata='{"session_id": "s", "platform": "web"}'),
        "bad_type",
        "metadata",
    ),
    "several faults": (
        order(
            total_amount="41,90",
            order_date="04/09/2025",
            items=[line_item(quantity=True), line_item(price=float("nan"))],
        ),
        "bad_type",
        "items[].price,items[].quantity,order_date,total_amount",
    ),
    "last repeated key is bad": (
        ORDER_JSON[:-1] + ', "items": 5}',
        "bad_type",
        "items",
    ),
    "last repeated key is good": (
        '{"items": 5, "event_type": "x", ' + ORDER_JSON[1:],
        "accepted",
        None,
    ),
}

INVALID = object()
CONVERSIONS = {
    "quantity_change": {
        "2": 2,
        '"2"': 2,
        "-2.0": -2,
        '"2.0"': 2,
        "9007199254740993.0": 9007199254740993,
        "-9223372036854775808": -(2**63),
        "null": None,
        **dict.fromkeys(
            [
                "9223372036854775808",
                "2.5",
                "2.00",
                "1e2",
                "true",
                '"+2"',
                '" 2"',
                '"2\\n"',
                '""',
                "[2]",
                '"null"',
            ],
            INVALID,
        ),
    },
    "total_amount": {
        "0.1": 0.1,
        "60": 60.0,
        '"-19.95"': -19.95,
        "1e-7": 1e-7,
        "12345678.25": 12345678.25,
        **dict.fromkeys(
            [
                "NaN",
                "-Infinity",
                '"Infinity"',
                "1e999",
                '"1e999"',
                '"1d"',
                '"0x1p3"',
                "false",
            ],
            INVALID,
        ),
    },
    "timestamp": {
        '"2025-04-01"': utc(2025, 4, 1),
        '"2025-04-01 01:02:03"': utc(2025, 4, 1, 1, 2, 3),
        '"2025-04-01T01:02:03.5Z"': utc(2025, 4, 1, 1, 2, 3, 500000),
        '"2025-04-01T01:02:03.000001+05:30"': utc(2025, 3, 31, 19, 32, 3, 1),
        '"2024-02-29T00:00:00-00:00"': utc(2024, 2, 29),
        **dict.fromkeys(
            [
                '"2025-02-29"',
                '"2025-04-01T24:00:00"',
                '"2025-04-01T01:02"',
                '"2025"',
                '"12:30:00"',
            ],
            INVALID,
        ),
        **dict.fromkeys(
            [
                '"2025-04-01T01:02:03.1234567"',
                '"2025-4-1"',
                '"0000-01-01"',
                "1744000000",
                '"now"',
            ],
            INVALID,
        ),
    },
    "order_date": {
        '"2025-04-01T23:30:00-05:00"': date(2025, 4, 2),
        '"1970-01-01T00:30:00+01:00"': date(1969, 12, 31),
    },
    "status": {
        '" Caf\\u00e9\\n\\"x\\": 1.0 \\ud83d\\ude00"': ' Café\n"x": 1.0 \U0001f600',
        '"null"': "null",
        '""': "",
        "48": "48",
        "1.50": "1.50",
        "true": "true",
        '{"city": null, "n": [1]}': '{"city":null,"n":[1]}',
    },
}
CONVERSION_CASES = [(key, text) for key, cases in CONVERSIONS.items() for text in cases]


@pytest.fixture(scope="module")
def verdicts(spark):
    validated_df = validate_messages(
        messages(spark, *(case[0] for case in VALIDATION_CASES.values()))
    )
    return dict(
        zip(
            VALIDATION_CASES,
            collect_sorted_rows(
                validated_df, "message_id", "outcome", "fields", "event_type"
            ),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def conversions(spark):
    events = (
        with_raw_json_value((stock if key in stock() else order)(**{key: "?"}), text)
        for key, text in CONVERSION_CASES
    )
    rows = (
        validate_messages(messages(spark, *events))
        .orderBy("message_id")
        .toArrow()
        .to_pylist()
    )
    return dict(zip(CONVERSION_CASES, rows, strict=True))


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_validation_outcome(verdicts, case):
    _, outcome, fields, event_type = verdicts[case]
    assert (outcome, fields) == VALIDATION_CASES[case][1:]
    assert (event_type is None) == (outcome in ("malformed", "ignored"))


@pytest.mark.parametrize(("key", "text"), CONVERSION_CASES)
def test_type_conversion(conversions, key, text):
    row = conversions[key, text]
    expected = CONVERSIONS[key][text]
    if expected is INVALID:
        assert (row["outcome"], row["fields"]) == ("bad_type", key)
    else:
        assert (row["outcome"], row[key]) == ("accepted", expected)


def test_nested_fields_use_same_conversion_rules(spark):
    event = order(
        items=[
            line_item(quantity="2", price="0.1"),
            line_item(quantity=12345678.0, product_name=7.0, price=None),
        ]
    )
    duplicate_key_payload = json.dumps(event).replace(
        '"city"', '"city": "first", "city"'
    )
    (row,) = parse_accepted_events(messages(spark, duplicate_key_payload)).collect()
    assert [tuple(item) for item in row["items"]] == [
        ("p1", "Mat", 2, 0.1),
        ("p1", "7.0", 12345678, None),
    ]
    assert row.shipping_address.city == "Norport"


def test_event_type_filter_keeps_all_matching_events(spark):
    messages_df = messages(spark, *(case[0] for case in VALIDATION_CASES.values()))
    expected = collect_sorted_rows(
        parse_accepted_events(messages_df).filter("event_type = 'order'"),
        "message_id",
        "status",
    )
    assert (
        collect_sorted_rows(
            parse_accepted_events(messages_df, "order"), "message_id", "status"
        )
        == expected
    )


def test_filters_do_not_reparse_json(spark):
    def count_from_json_calls(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")

    validated_df = validate_messages(
        spark.range(1).selectExpr("binary(string(id)) AS payload")
    )
    assert count_from_json_calls(
        validated_df.filter(
            "outcome = 'accepted' AND order_id IS NOT NULL AND status != 'x'"
        )
    ) == count_from_json_calls(validated_df)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, len(ORDER_JSON)),
            st.integers(0, 3),
            st.text('{}[]",:\\ 0.en\n', max_size=3),
        ),
        min_size=150,
    )
)
def test_malformed_detection_matches_python_json(spark, edits):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    payloads = [
        ORDER_JSON[:pos] + inserted + ORDER_JSON[pos + num_removed :]
        for pos, num_removed, inserted in edits
    ]
    outcomes = collect_sorted_rows(
        validate_messages(messages(spark, *payloads)), "message_id", "outcome"
    )
    assert [
        (payload, outcome != "malformed")
        for payload, (_, outcome) in zip(payloads, outcomes, strict=True)
    ] == [(payload, is_json_object(payload)) for payload in payloads]


def test_escaped_key_does_not_affect_integer_validation(spark):
    payloads = [
        with_raw_json_value(stock(quantity_change="?"), "2.00").replace(
            "quantity_change", r"quantity_change"
        ),
        with_raw_json_value(order(items=[line_item(quantity="?")]), "1e2").replace(
            '"quantity"', r'"quantity"'
        ),
        with_raw_json_value(stock(quantity_change="?"), "2.0").replace(
            "quantity_change", r"quantity_change"
        ),
    ]
    assert collect_sorted_rows(
        validate_messages(messages(spark, *payloads)), "message_id", "outcome", "fields"
    ) == [
        (0, "bad_type", "quantity_change"),
        (1, "bad_type", "items[].quantity"),
        (2, "accepted", None),
    ]


def test_string_fields_preserve_key_order_and_number_formatting(spark):
    json_literals = [
        '{"city":1.5}',
        '{"b":1,"a":2.50}',
        '[1.50,-0,{"x":[2e0]},"3.0"]',
        "2.50",
        "-0",
        "true",
    ]
    strings = [":1.5", '{"a": 1.50}', '\\":2.0', "#1#2.0"]
    values = [*json_literals, *map(json.dumps, strings)]
    address = {"street": "?", "city": 1.25, "country": None}
    event = order(
        status="?",
        shipping_address=address,
        items=[line_item(), line_item(product_name="?")],
    )
    events_df = parse_accepted_events(
        messages(spark, *(with_raw_json_value(event, value) for value in values))
    )
    fields = [
        "message_id",
        "status",
        "shipping_address.street",
        "items[1].product_name",
        "shipping_address.city",
    ]
    assert collect_sorted_rows(events_df.selectExpr(*fields)) == [
        (message_id, text, text, text, "1.25")
        for message_id, text in enumerate([*json_literals, *strings])
    ]


def test_json_like_strings_are_unchanged(spark):
    texts = [
        ":1.5,",
        " : 2.50}",
        'a":1.50,',
        'a\\" :2e0}',
        "ends in \\",
        '"status":{"a":1.0}',
        '"items":[1.50]',
    ]
    events = [
        order(status=text, total_amount=2.5, extra=extra)
        for text in texts
        for extra in (1.5, {"a": [1.5]})
    ]
    payloads = [
        json.dumps(event, separators=separators)
        for event in events
        for separators in [(",", ":"), (" ,\n", "\t: ")]
    ]
    assert collect_sorted_rows(
        parse_accepted_events(messages(spark, *payloads)),
        "message_id",
        "status",
        "total_amount",
    ) == [
        (message_id, json.loads(payload)["status"], 2.5)
        for message_id, payload in enumerate(payloads)
    ]
