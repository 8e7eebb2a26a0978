"""Select rows per group, reducing each task's rows map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.sql import aliased_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the last row per key, ordered by `order_by`. `aggregates` adds per-group aggregate columns."""
    return _extreme_row_per_key("max", df, keys, order_by, aggregates)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the first row per key, ordered by `order_by`. `aggregates` adds per-group aggregate columns."""
    return _extreme_row_per_key("min", df, keys, order_by, aggregates)


def _extreme_row_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, str],
) -> DataFrame:
    struct_fields = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    row_expr = f"{agg_func}(struct({', '.join(f'`{name}`' for name in struct_fields)}))"
    return (
        df.groupBy(*keys)
        .agg(*aliased_columns(_row=row_expr, **aggregates))
        .selectExpr("*", "_row.*")
        .drop("_row")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], rank_by: str, tie_breaker: str, n: int
) -> DataFrame:
    """Return the top `n` rows per key with their `rank`, by `rank_by` descending and then `tie_breaker` ascending.

    Spark pushes down the row number limit, so each task shuffles at most `n` rows per key.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc(rank_by), tie_breaker)
    return df.withColumn("rank", F.row_number().over(window)).filter(f"rank <= {n}")
