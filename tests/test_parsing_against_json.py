"""Fuzz the parser against a plain Python reference built on `json`. Payloads are synthetic and deliberately corrupted."""

import json
import math
import random
import re
from collections import Counter
from datetime import UTC, datetime, timedelta

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.samples import activity, line_item, messages, order, stock
from tillstream.ingest.parsing import validate_messages
from tillstream.model import EVENT_SCHEMAS

EVENTS = (
    order(items=[line_item(), line_item(quantity=3.0)]),
    stock(timestamp="2025-04-01 10:00:00.25+02:00"),
    activity(),
)
JSON_LITERALS = r"""
    null true false 0 -0 7 -2.0 2.50 1e2 1E-400 1e999 9223372036854775807 9223372036854775808 -0.0 1e+2
    123456789012345678901234567890123456789012345 NaN Infinity -Infinity +Infinity INF -INF +INF -NaN nan
    01 +1 1. .5 0x1 1e True None undefined 'x' "" "7" "007" "-2.0" "2.5" "1e2" "NaN" "null" "\null" "é😀" "\u00e9\/"
    "\x41" "\'" "\u12" "-INF" "a\":1.50" "\\" "{" "[1]" "٣" "order" "inventory" "user_activity" "2025-02-28"
    "2025-02-29" "2025-04-01T23:59:60" "2025-04-01T23:30:00-05:00" "2025-04-01T00:00:00+18:01" "1582-10-10"
    "2025-04-01Z"
    {} [] [null] [{}] [[]] [1.50,-0] [-INF] {"b":2.0,"a":[1e0]} {"items":[1.0]} {"a":+INF} [1,] {"a"} {"city":1.0}
""".split()
FUZZ_FRAGMENTS = [
    *(
        text.encode()
        for text in (
            "{}[]\",:\\ \t\r\n\x0b\x0c\x00\x1f\x7f\x85\xa0\u2028\ufeff-+.e0/#'"
        )
    ),
    *(
        b"null",
        b"/**/",
        b"//",
        b'",',
        b'":',
        b"},{",
        b"}]}",
        b'"x":',
        b"\xff",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
    ),
]
INVALID = object()


class RawNumber(str):
    """A JSON number kept as its original source text."""


def parse_json(text):
    return json.loads(
        text, parse_int=RawNumber, parse_float=RawNumber, parse_constant=RawNumber
    )


def reference_convert(value, data_type):
    if value is None or data_type == "string":
        return value
    if not isinstance(value, str):
        return INVALID
    if data_type == "bigint":
        int_match = re.fullmatch(r"(-?[0-9]+)(\.0)?", value)
        return (
            int(int_match[1])
            if int_match and -(2**63) <= int(int_match[1]) < 2**63
            else INVALID
        )
    if data_type == "double":
        is_decimal = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", value)
        return float(value) if is_decimal and math.isfinite(float(value)) else INVALID
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?",
        value,
        re.ASCII,
    ):
        return INVALID
    try:
        timestamp = datetime.fromisoformat(value)
    except ValueError:
        return INVALID
    timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    if abs(timestamp.utcoffset()) > timedelta(hours=18):
        return INVALID
    return timestamp.astimezone(UTC).date() if data_type == "date" else timestamp


def reference_parse_object(obj, schema, prefix, missing_fields, invalid_fields):
    values = {}
    for key, data_type in schema.items():
        value, path = obj.get(key), prefix + key
        if key not in obj:
            missing_fields.add(path)
        elif isinstance(data_type, str):
            values[key] = reference_convert(value, data_type)
            invalid_fields.update([path] if values[key] is INVALID else [])
        elif type(value) is not type(data_type):
            invalid_fields.add(path)
        elif isinstance(data_type, dict):
            values[key] = reference_parse_object(
                value, data_type, f"{path}.", missing_fields, invalid_fields
            )
        else:
            objects = [element for element in value if isinstance(element, dict)]
            invalid_fields.update([f"{path}[]"] if len(objects) < len(value) else [])
            values[key] = [
                reference_parse_object(
                    element, data_type[0], f"{path}[].", missing_fields, invalid_fields
                )
                for element in objects
            ]
    return values


def reference_validate(payload):
    """Return the outcome, the missing or invalid fields, and the parsed values (empty unless accepted)."""
    try:
        event = parse_json(payload.decode())
    except ValueError:
        event = None
    if not isinstance(event, dict):
        return "malformed", None, {}
    if event.get("event_type") not in list(EVENT_SCHEMAS):
        return "ignored", None, {}
    missing_fields, invalid_fields = set(), set()
    values = reference_parse_object(
        event, EVENT_SCHEMAS[event["event_type"]], "", missing_fields, invalid_fields
    )
    if missing_fields or invalid_fields:
        return (
            "missing_key" if missing_fields else "bad_type",
            ",".join(sorted(missing_fields or invalid_fields)),
            {},
        )
    return "accepted", None, values


def agrees(found, expected):
    """Compare a parsed value with the reference recursively. String columns store non-string values as JSON text."""
    if isinstance(found, str) and not isinstance(expected, str):
        return parse_json(found) == expected
    if isinstance(expected, dict):
        return all(agrees(found[key], value) for key, value in expected.items())
    if isinstance(expected, list):
        return len(found) == len(expected) and all(map(agrees, found, expected))
    return found == expected


def assert_validation_matches_reference(spark, payloads):
    rows = (
        validate_messages(messages(spark, *payloads).repartition(8))
        .toArrow()
        .to_pylist()
    )
    assert len(rows) == len(payloads)
    for row in rows:
        outcome, fields, values = reference_validate(row["payload"])
        assert (row["outcome"], row["fields"]) == (outcome, fields), row["payload"]
        assert agrees(row, values), row["payload"]
    return Counter(row["outcome"] for row in rows)


def fuzz_json_value(value, rng):
    """Serialize a value to JSON, randomly dropping, duplicating, escaping or adding keys and replacing values."""
    if rng.random() < 0.06:
        return rng.choice(JSON_LITERALS)
    whitespace = rng.choice(["", "", " ", "\r\n\t"])
    if isinstance(value, list):
        return f"[{whitespace}{','.join(fuzz_json_value(element, rng) for element in value)}]"
    if not isinstance(value, dict):
        return json.dumps(value)
    members = [
        pair
        for pair in value.items()
        for _ in range(rng.choices([0, 1, 2], [1, 60, 3])[0])
    ]
    members += rng.choices(
        [*rng.choice(EVENTS).items(), ("_seal", "0"), ("", 1.5)], k=rng.random() < 0.3
    )
    rng.shuffle(members)
    keys = (
        key.replace("t", r"\u0074") if rng.random() < 0.05 else key
        for key, _ in members
    )
    serialized_members = (
        f'"{key}"{whitespace}:{whitespace}{fuzz_json_value(member, rng)}'
        for key, (_, member) in zip(keys, members, strict=True)
    )
    return "{" + f"{whitespace},".join(serialized_members) + "}"


def generate_mutated_payload(rng):
    payload = fuzz_json_value(rng.choice(EVENTS), rng).encode()
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        pos = rng.randrange(len(payload) + 1)
        payload = (
            payload[:pos]
            + rng.choice([b"", *FUZZ_FRAGMENTS])
            + payload[pos + rng.choice([0, 0, 1, 2, 40]) :]
        )
    return payload


@settings(
    max_examples=3,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(st.integers())
def test_mutated_payloads_match_reference(spark, seed):
    rng = random.Random(seed)
    outcomes = assert_validation_matches_reference(
        spark, [generate_mutated_payload(rng) for _ in range(8000)]
    )
    assert len(outcomes) == 5 and min(outcomes.values()) > 200


def test_every_fragment_at_every_offset_matches_reference(spark):
    payload = json.dumps(order(extra=[1.5, None])).encode()
    assert_validation_matches_reference(
        spark,
        [
            payload[:pos] + fragment + payload[pos:]
            for pos in range(len(payload) + 1)
            for fragment in FUZZ_FRAGMENTS
        ],
    )


def test_distinguishes_invalid_utf8_from_literal_replacement_character(spark):
    second_bytes = (0x7F, 0x80, 0x8F, 0x90, 0x9F, 0xA0, 0xBF, 0xC0)
    prefixes = [
        bytes([lead_byte, second_byte])
        for lead_byte in range(0x80, 0x100)
        for second_byte in second_bytes
    ]
    sequences = [
        prefix + suffix
        for prefix in prefixes
        for suffix in (b"", b"\xbd", b"\xbd\x80", "\ufffd".encode())
    ]
    templates = [
        json.dumps(event).encode() for event in (stock(reason="?"), order(status="?"))
    ]
    outcomes = assert_validation_matches_reference(
        spark,
        [
            template.replace(b"?", sequence)
            for template in templates
            for sequence in sequences
        ],
    )
    assert outcomes.keys() == {"accepted", "malformed"}


def test_every_literal_in_every_field_matches_reference(spark):
    payloads = [json.dumps(event) for event in EVENTS]
    spans = [
        (payload, *match.span(1))
        for payload in payloads
        for match in re.finditer(r'": ("[^"]*"|[-\d.]+)', payload)
    ]
    assert_validation_matches_reference(
        spark,
        [
            payload[:start] + literal + payload[end:]
            for payload, start, end in spans
            for literal in JSON_LITERALS
        ],
    )
