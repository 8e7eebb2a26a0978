"""Skew-tolerant joins, and key lookups that use Parquet predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Above this many keys, nearly every row group is a match or a false positive, so filtering is left to the join.
MAX_PUSHDOWN_KEYS = 1000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join `df` to a lookup table with one row per key. `how` determines which left rows are kept.

    Use this to join an aggregate back to its source rows. Adaptive query execution splits a skewed
    key only when both sides come directly from a shuffle, and a plain join would reuse the
    aggregate's partitioning instead. Null-safe keys are hashed differently, which prevents that reuse.
    """
    right = lookup_df.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    join_condition = F.expr(" AND ".join(f"`{key}` <=> `_right_{key}`" for key in keys))
    return df.join(right, join_condition, how).drop(*(f"_right_{key}" for key in keys))


def build_pushdown_filter(keys_df: DataFrame) -> Column:
    """Build a predicate that matches at least the non-null values of the single-column `keys_df`.

    Small key sets are inlined as literals, which are pushed down to row group statistics, dictionaries and Bloom filters.
    """
    (column,) = keys_df.columns
    values = [
        value for (value,) in keys_df.dropna().distinct().take(MAX_PUSHDOWN_KEYS + 1)
    ]
    return (
        F.col(column).isin(values)
        if len(values) <= MAX_PUSHDOWN_KEYS
        else F.col(column).isNotNull()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows matching a non-null key in `keys_df`, which can be any size and is read twice."""
    return lookup_join(
        df.filter(build_pushdown_filter(keys_df)),
        keys_df.distinct(),
        keys_df.columns,
        "left_semi",
    )
