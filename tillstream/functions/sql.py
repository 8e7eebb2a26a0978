"""Small helpers for writing expressions as SQL text."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Columns for `select` or `agg`, from names and their SQL."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def to_utc(moment: datetime) -> datetime:
    """The same instant in UTC; a time without a zone is taken as UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def literal(value: str | date | datetime) -> str:
    if isinstance(value, datetime):
        return f"TIMESTAMP '{to_utc(value).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_in(expression: str, values: Iterable[str]) -> str:
    return f"{expression} IN ({', '.join(map(literal, values))})"


def all_not_null(*columns: str) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def named_struct(members: dict[str, str]) -> str:
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in members.items())})"


def total(expression: str, where: str | None = None) -> str:
    """A sum that skips nulls and is 0 without values."""
    return (
        f"coalesce(sum({expression}){f' FILTER (WHERE {where})' if where else ''}, 0)"
    )


def round_to_cents(amount: str) -> str:
    """A double as exact money: its shortest decimal form, with half cents going away from zero."""
    return f"CAST({amount} AS decimal(38, 2))"


def week_start(day: str) -> str:
    """The Monday on or before a date."""
    return f"trunc({day}, 'week')"
