"""Parse each message once and decide what becomes of it.

A delivery has one outcome, the first of these that applies:

* `malformed`: not valid UTF-8, or not exactly one JSON object.
* `ignored`: `event_type` is not exactly one of the known types.
* `missing_key`: a key of its type is absent, from the event or from a nested object that is there.
* `bad_type`: a nested object or array has another shape, or a value does not convert.
* `accepted`: everything else, nulls and undocumented values included.

Everything here is row by row, so it works on bounded and on streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame

from tillstream.functions.json_values import (
    convert,
    from_json,
    from_json_verbatim,
    keep_number_spelling,
    member_type,
    opening_brackets,
    sealed_document,
    sole_object,
    struct_type,
    unless_mended,
)
from tillstream.functions.sql import one_of, struct_of
from tillstream.model import EVENT_SHAPES, EVENT_TYPES
from tillstream.session import configure

IS_ACCEPTED = "outcome = 'accepted'"
IS_REJECTED = one_of("outcome", ["malformed", "missing_key", "bad_type"])


def parse_objects(
    rows: DataFrame, text: str, seal: str, members: dict[str, str]
) -> DataFrame:
    """Add `parsed`: the members of the JSON object in `text`, or null if there is not exactly one.

    Pass the result through `fenced` before filtering it.
    """
    configure(rows.sparkSession)
    texts = rows.selectExpr("*", f"{text} AS _text")
    documents = texts.selectExpr(
        "*", f"{sealed_document('_text', seal, members)} AS _document"
    )
    return documents.selectExpr(
        *rows.columns, f"{sole_object('_document', '_text', seal)} AS parsed"
    )


def fenced(**columns: str) -> str:
    """SQL that selects columns through a one-row generator.

    Catalyst pushes a filter through a plain projection by pasting the projected expression into it,
    which would parse the JSON again for every condition. It leaves generated columns alone.
    """
    return f"inline(array({struct_of(columns)}))"


def judge_messages(
    messages: DataFrame,
    event_types: Sequence[str] = EVENT_TYPES,
    fill_absent: bool = False,
    shapes: dict[str, dict] = EVENT_SHAPES,
) -> DataFrame:
    """Add the event's keys as typed columns, and the verdict on each message.

    The verdict is `outcome`, `event_type` (null if malformed or ignored), `fields` (the sorted paths
    at fault) and `absent_keys` (how many keys are absent). Types outside `event_types` are ignored.
    With `fill_absent`, an absent key counts as null, or as an empty array, and rejects nothing.
    `shapes` may have more keys than are documented. These are read as well, and never reject.
    """
    shape = {
        key: kind
        for event_type in event_types
        for key, kind in shapes[event_type].items()
    }
    nested = {key: kind for key, kind in shape.items() if not isinstance(kind, str)}
    members = {
        "event_type": "string",
        **{key: member_type(kind) for key, kind in shape.items()},
    }
    raw = "CAST(payload AS string)"
    spelled = messages.selectExpr(
        "*",
        "xxhash64(payload) AS payload_hash",
        f"{keep_number_spelling(raw)} AS _spelled",
    )
    parsed = parse_objects(
        spelled, unless_mended("_spelled", raw), "payload_hash", members
    )

    # As text, a null reads like an absent key. The few payloads with a null are read again without any.
    without_nulls = from_json(
        f"replace({raw}, 'null', 'true')", struct_type(dict.fromkeys(shape, "string"))
    )
    opened = parsed.selectExpr(
        "*",
        f"IF(contains({raw}, 'null'), {without_nulls}, NULL) AS _filled",
        *(f"{_opened(key, kind)} AS _{key}" for key, kind in nested.items()),
    )
    # A text field that holds an object or array is rarer still. It is read again, to keep its order and numbers.
    containers = (
        (
            f"int(_{key} IS NOT NULL)"
            if isinstance(kind, dict)
            else f"coalesce(1 + array_size(array_compact(_{key})), 0)"
        )
        for key, kind in nested.items()
    )
    may_have_one = f"{opening_brackets(raw)} > {' + '.join(['1', *containers])}"
    verbatim = from_json_verbatim(raw, "payload_hash", _type_of(_text_members(shape)))
    typed = opened.selectExpr(
        "*", f"IF({may_have_one}, {verbatim}, NULL) AS _verbatim"
    ).selectExpr(
        "*", *(f"{_converted(key, kind)} AS `{key}`" for key, kind in shape.items())
    )

    def per_type(paths: Callable[[dict], str]) -> str:
        branches = (
            f"WHEN '{event_type}' THEN {paths(EVENT_SHAPES[event_type])}"
            for event_type in event_types
        )
        return f"CASE parsed.event_type {' '.join(branches)} END"

    checked = typed.selectExpr(
        "*",
        f"{per_type(_absent_paths)} AS _absent",
        f"{per_type(_faulty_paths)} AS _faulty",
    )
    lacks_keys = "false" if fill_absent else "_absent != ''"
    at_fault = f"split(IF({lacks_keys}, _absent, _faulty), ',')"
    verdict = {
        "event_type": "IF(_absent IS NULL, NULL, parsed.event_type)",
        "outcome": f"""CASE WHEN parsed IS NULL THEN 'malformed' WHEN _absent IS NULL THEN 'ignored'
            WHEN {lacks_keys} THEN 'missing_key' WHEN _faulty != '' THEN 'bad_type' ELSE 'accepted' END""",
        "fields": f"IF({lacks_keys} OR _faulty != '', array_join(sort_array(array_distinct({at_fault})), ','), NULL)",
        "absent_keys": "IF(_absent != '', size(split(_absent, ',')), 0)",
    }
    columns = [*(f"`{name}`" for name in messages.columns), "payload_hash"]
    return checked.selectExpr(
        *columns, fenced(**{key: f"`{key}`" for key in shape}, **verdict)
    )


def accepted_events(
    messages: DataFrame, *event_types: str, shapes: dict[str, dict] = EVENT_SHAPES
) -> DataFrame:
    """The accepted events of the given types, or of all, with their keys as typed columns."""
    if event_types:
        # A payload that neither spells a type out nor has a Unicode escape is not worth parsing.
        hints = [f"""'"{event_type}"'""" for event_type in event_types] + [r"r'\u'"]
        messages = messages.filter(
            " OR ".join(f"contains(CAST(payload AS string), {hint})" for hint in hints)
        )
    return judge_messages(messages, event_types or EVENT_TYPES, shapes=shapes).filter(
        IS_ACCEPTED
    )


def paths_of(shape: dict) -> Iterator[tuple[str, str]]:
    """The documented paths of a shape, such as `items[].price`, with their types."""
    for key, kind in shape.items():
        if isinstance(kind, dict):
            yield key, "object"
            yield from ((f"{key}.{member}", of) for member, of in kind.items())
        elif isinstance(kind, list):
            yield key, "array"
            yield from ((f"{key}[].{member}", of) for member, of in kind[0].items())
        else:
            yield key, kind


def _opened(key: str, kind: dict | list) -> str:
    """A nested object or array with its members as variants; null wherever the shape is wrong.

    An absent member is null then, and a JSON null is not.
    """
    element = struct_type(
        dict.fromkeys(kind if isinstance(kind, dict) else kind[0], "variant")
    )
    return f"try_variant_get(parsed.{key}, '$', '{element if isinstance(kind, dict) else f'array<{element}>'}')"


def _text_members(shape: dict) -> dict:
    """The part of a shape that is text."""
    texts = {key: kind for key, kind in shape.items() if kind == "string"}
    texts |= {
        key: _text_members(kind)
        for key, kind in shape.items()
        if isinstance(kind, dict)
    }
    return texts | {
        key: [_text_members(kind[0])]
        for key, kind in shape.items()
        if isinstance(kind, list)
    }


def _type_of(kind: str | dict | list) -> str:
    if isinstance(kind, dict):
        return struct_type({key: _type_of(of) for key, of in kind.items()})
    return f"array<{_type_of(kind[0])}>" if isinstance(kind, list) else kind


def _converted(key: str, kind: str | dict | list) -> str:
    def value(parent: str, verbatim: str, member: str, to: str) -> str:
        converted = convert(f"{parent}.`{member}`", to)
        return (
            f"coalesce({verbatim}.`{member}`, {converted})"
            if to == "string"
            else converted
        )

    def members(parent: str, verbatim: str, shape: dict) -> str:
        return struct_of(
            {
                member: value(parent, verbatim, member, to)
                for member, to in shape.items()
            }
        )

    if isinstance(kind, dict):
        return members(f"_{key}", f"_verbatim.{key}", kind)
    if isinstance(kind, list):
        element = members("raw", f"get(_verbatim.{key}, place)", kind[0])
        return f"coalesce(transform(_{key}, (raw, place) -> {element}), array())"
    return value("parsed", "_verbatim", key, kind)


def _flag(condition: str, path: str) -> str:
    return f"IF({condition}, '{path}', NULL)"


def _absent_paths(shape: dict) -> str:
    """SQL for the absent keys, joined by commas; one in an array is named for each element that lacks it."""
    flags = []
    for key, kind in shape.items():
        flags.append(_flag(f"parsed.{key} IS NULL AND _filled.{key} IS NULL", key))
        if isinstance(kind, dict):
            members = (
                _flag(f"_{key}.{member} IS NULL", f"{key}.{member}") for member in kind
            )
            flags.append(f"IF(_{key} IS NULL, NULL, array({', '.join(members)}))")
        elif isinstance(kind, list):
            members = (
                _flag(f"raw.{member} IS NULL", f"{key}[].{member}")
                for member in kind[0]
            )
            flags.append(
                f"flatten(transform(_{key}, raw -> IF(raw IS NULL, array(), array({', '.join(members)}))))"
            )
    return f"concat_ws(',', {', '.join(flags)})"


def _faulty_paths(shape: dict) -> str:
    """SQL for the paths that are there but have the wrong shape or do not convert, joined by commas."""

    def unconverted(members: dict, raw: str, typed: str, prefix: str) -> list[str]:
        return [
            _flag(
                f"{typed}.{member} IS NULL AND CAST({raw}.{member} AS string) IS NOT NULL",
                prefix + member,
            )
            for member, kind in members.items()
            if kind != "string"
        ]

    flags = []
    for key, kind in shape.items():
        if isinstance(kind, dict | list):
            flags.append(_flag(f"_{key} IS NULL AND parsed.{key} IS NOT NULL", key))
        elif kind != "string":
            flags.append(_flag(f"`{key}` IS NULL AND parsed.{key} IS NOT NULL", key))
        if isinstance(kind, dict):
            flags += unconverted(kind, f"_{key}", key, f"{key}.")
        elif isinstance(kind, list):
            members = [
                _flag("raw IS NULL", f"{key}[]"),
                *unconverted(kind[0], "raw", "typed", f"{key}[]."),
            ]
            flags.append(
                f"flatten(zip_with(_{key}, {key}, (raw, typed) -> array({', '.join(members)})))"
            )
    return f"concat_ws(',', {', '.join(flags)})"
