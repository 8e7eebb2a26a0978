"""Column expression helpers shared across operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(column: str | Column) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Add the fields of a struct as columns, computing the struct once."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({field: F.col(temp_col)[field] for field in fields})
        .drop(temp_col)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on every lambda call."""
    return F.transform(F.array(value), func)[0]


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each (start, end) code point span, in time linear in the text length.

    `substring` scans UTF-8 from the first byte for every span. UTF-32 has four bytes per code point, so it
    can be sliced by offset. Prepending a byte order mark stops the decoder from stripping one in the text.
    """
    bom = F.lit(b"\x00\x00\xfe\xff")

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(
            utf32, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        return F.decode(F.concat(bom, span_bytes), "UTF-32")

    return bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )
