"""Strict JSON object parsing and rules for casting JSON values to column types."""

from __future__ import annotations

from tillstream.functions.sql import literal, named_struct

# Formats a value must match before it is cast. Spark's casts alone are too lenient: they accept
# "2025" and "12:30:00" as timestamps, "1d" as a float and " 2" as an integer.
_INTEGER_PATTERN = r"^(-?\d+)(?:\.0)?\z"
_FLOAT_PATTERN = r"^(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)\z"
_TIMESTAMP_PATTERN = r"^((?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?)\z"

_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|NaN|-?Infinity"
# Matches the start of a number literal that would not survive a parsing round trip unchanged.
_LOSSY_NUMBER_PATTERN = r"(?:-?(?:\d++[.eE]|\d{39}|[IN])|-0)"
# JSON whitespace only; the regex class \s matches additional characters.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Escaped quotes follow a backslash and opening quotes follow whitespace or punctuation. Any other quote ends a string.
_KEY_END_PATTERN = rf'"(?<=[^\s{{\[,:\\]"){_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}'
# Spark also accepts +INF, -INF and +Infinity as numbers. This matches them outside string literals.
_NONSTANDARD_INFINITY_PATTERN = (
    rf'^(?:[^"+-]++|{_JSON_STRING_PATTERN}|-(?!INF)|\+(?!I))*+[+-]'
)

_TO_JSON_OPTIONS = "map('ignoreNullFields', 'false', 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSxxx')"


def decode_utf8(payload: str) -> str:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return f"try_validate_utf8(CAST({payload} AS string))"


def null_if_invalid_utf8(rewritten: str, original: str) -> str:
    """Return a regex-rewritten string, or null if the original is not valid UTF-8.

    Regex replacement turns invalid bytes into U+FFFD, so only strings containing it need the expensive check.
    """
    return rf"IF(contains({rewritten}, '\uFFFD') AND NOT is_valid_utf8({original}), NULL, {rewritten})"


def preserve_number_literals(json_text: str) -> str:
    """Quote numeric field values that have a fraction or exponent, regardless of how their keys are escaped.

    Parsing would normalize 2.0, 2.00 and 2e0 to 2. Only the first is a valid integer, and a string
    column must preserve the original literal.
    """
    number_pattern = (
        rf"{_KEY_END_PATTERN}(?={_LOSSY_NUMBER_PATTERN})({_JSON_NUMBER_PATTERN})"
    )
    return f"""regexp_replace({json_text}, {literal(number_pattern)}, '":"$1"')"""


def count_opening_brackets(json_text: str) -> str:
    """Count opening brackets as an upper bound on the number of objects and arrays. Much cheaper than a regex."""
    return f"(octet_length({json_text}) - octet_length(replace(replace({json_text}, '{{'), '[')))"


def from_json_verbatim(json_text: str, sentinel: str, spark_type: str) -> str:
    """Parse JSON into string fields, preserving every number literal, including those in nested objects and arrays.

    Numbers are quoted and prefixed with `sentinel`, a hash of the input, so they can be restored afterwards. Each
    match resumes where the previous one ended and skips whole strings, so their contents are not mistaken for JSON.
    """
    skip_pattern = rf'(?:[^":,\[]++|{_JSON_STRING_PATTERN}|[:,\[](?!{_WHITESPACE_PATTERN}{_LOSSY_NUMBER_PATTERN}))*+'
    number_pattern = (
        rf"\G({skip_pattern}[:,\[]{_WHITESPACE_PATTERN})({_JSON_NUMBER_PATTERN})"
    )
    tagged = from_json(
        f"""regexp_replace({json_text}, {literal(number_pattern)}, concat('$1"#', {sentinel}, '#$2"'))""",
        spark_type,
    )
    sentinel_pattern = (
        rf"""concat(r'\\"#', {sentinel}, r'#([^\\]*)\\"|#', {sentinel}, '#')"""
    )
    return from_json(
        f"regexp_replace(to_json({tagged}), {sentinel_pattern}, '$1')", spark_type
    )


def from_json(json_text: str, spark_type: str) -> str:
    return f"from_json({json_text}, '{spark_type}', map('allowSingleQuotes', 'false'))"


def struct_type(fields: dict[str, str]) -> str:
    return f"struct<{', '.join(f'`{name}`: {data_type}' for name, data_type in fields.items())}>"


def parse_with_sentinel(json_text: str, sentinel: str, fields: dict[str, str]) -> str:
    """Parse the input as the first of two objects in a JSON array. The second holds `sentinel`, a hash of the input.

    Spark stops parsing after one value and ignores trailing content. Inside an array, anything other
    than exactly one complete object causes a syntax error or displaces the sentinel. Fields must be of
    type string or variant, which accept any value.
    """
    element_type = struct_type({**fields, "_seal": "string"})
    document = f"""concat('{{"objects":[', {json_text}, ',{{"_seal":"', {sentinel}, '"}}]}}')"""
    return from_json(document, f"objects array<{element_type}>, _corrupt_record string")


def extract_single_object(document: str, json_text: str, sentinel: str) -> str:
    """Extract the object from a `parse_with_sentinel` result, or null if the input was not a single valid object."""
    is_well_formed = f"{document}._corrupt_record IS NULL AND get({document}.objects, 1)._seal = string({sentinel})"
    has_nonstandard_inf = f"(contains({json_text}, '-INF') OR contains({json_text}, '+I')) AND {json_text} RLIKE {literal(_NONSTANDARD_INFINITY_PATTERN)}"
    return f"IF({is_well_formed} AND NOT ({has_nonstandard_inf}), get({document}.objects, 0), NULL)"


def cast_json_value(value: str, spark_type: str) -> str:
    """Cast a JSON value (string or variant) to a column type, returning null if the cast fails.

    String columns accept any value and store non-strings as JSON text. Numbers may be quoted. Timestamps
    without a time zone are treated as UTC, and dates are taken in UTC. Booleans require a boolean variant.
    """
    as_string = f"CAST({value} AS string)"

    def cast_if_matches(pattern: str, target_type: str) -> str:
        return f"try_cast(regexp_extract({as_string}, {literal(pattern)}, 1) AS {target_type})"

    return {
        "string": as_string,
        "boolean": f"IF(schema_of_variant({value}) = 'BOOLEAN', CAST({value} AS boolean), NULL)",
        "int": cast_if_matches(_INTEGER_PATTERN, "int"),
        "bigint": cast_if_matches(_INTEGER_PATTERN, "bigint"),
        # Modulo infinity leaves finite numbers unchanged and turns overflowed ones into NaN.
        "double": f"nanvl({cast_if_matches(_FLOAT_PATTERN, 'double')} % double('inf'), NULL)",
        "timestamp": cast_if_matches(_TIMESTAMP_PATTERN, "timestamp"),
        "date": f"to_date({cast_if_matches(_TIMESTAMP_PATTERN, 'timestamp')})",
    }[spark_type]


def get_parse_type(spark_type: object) -> str:
    """Return the type to parse a value as before `cast_json_value`.

    String is cheapest, but loses nested structure and cannot distinguish booleans from strings.
    """
    return (
        "string"
        if isinstance(spark_type, str) and spark_type != "boolean"
        else "variant"
    )


def json_type(value: str) -> str:
    """Return the JSON type name of a variant value."""
    return f"""CASE left(schema_of_variant({value}), 4)
        WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array' ELSE 'number' END"""


def to_json_record(fields: dict[str, str]) -> str:
    """Serialize fields to one JSON line with sorted keys, explicit nulls, and dates and timestamps as strings."""
    return f"to_json({named_struct(dict(sorted(fields.items())))}, {_TO_JSON_OPTIONS})"
