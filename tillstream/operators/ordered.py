"""Running aggregates, as-of joins and exact percentiles that never sort a whole key in one task.

A window partitioned by key would send all rows of a hot product or user to a single task. Instead, the sort
order is split into buckets, such as minutes. One window runs over each key's bucket totals, with at most
one row per bucket, and another runs within each bucket, starting from the total of the preceding buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstream.functions.sql import aliased_columns
from tillstream.operators.groups import union_all
from tillstream.operators.joins import lookup_join


def minute_bucket(timestamp_expr: str) -> str:
    return f"floor(unix_micros({timestamp_expr}) / 60000000)"


def magnitude_bucket(expr: str) -> str:
    """Return SQL for the log-scale bucket of any number. Each bucket spans about 0.1% of its magnitude."""
    return f"signum({expr}) * floor(1000 * ln(1 + abs({expr})))"


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    bucket_expr: str,
    order_by: Sequence[str],
    *,
    include_current: bool = True,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add a running aggregate column per key for each name=(function, expression).

    The function must be sum, min or max. `order_by` holds SQL expressions and should have no ties; `bucket_expr`
    must be non-decreasing in that order. If `include_current` is false, only preceding rows are aggregated.
    """
    partition_columns = ", ".join([*keys, "_slot"])
    partition_by_key = f"PARTITION BY {', '.join(keys)}" if keys else ""
    preceding_buckets_window = f"{partition_by_key} ORDER BY _slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_window = (
        f"PARTITION BY {partition_columns} ORDER BY _is_row, {', '.join(order_by)} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if include_current else '1 PRECEDING'}"
    )

    def build_window_exprs(window: str) -> list[str]:
        return [
            f"{function}({name}) OVER ({window}) AS {name}"
            for name, (function, _) in aggregates.items()
        ]

    input_exprs = (
        f"{expression} AS {name}" for name, (_, expression) in aggregates.items()
    )
    bucketed = df.selectExpr(
        "*", f"{bucket_expr} AS _slot", "true AS _is_row", *input_exprs
    )
    bucket_start_values = (
        bucketed.groupBy(*keys, "_slot")
        .agg(
            *aliased_columns(
                **{
                    name: f"{function}({name})"
                    for name, (function, _) in aggregates.items()
                }
            )
        )
        .selectExpr(
            *keys,
            "_slot",
            "false AS _is_row",
            *build_window_exprs(preceding_buckets_window),
        )
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in aggregates))
    )
    columns = (f"`{name}`" for name in df.columns)
    timeline = union_all([bucketed, bucket_start_values])
    return (
        timeline.selectExpr(*columns, "_is_row", *build_window_exprs(running_window))
        .filter("_is_row")
        .drop("_is_row")
    )


def as_of_aggregate(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    agg_function: str,
    forward: bool = False,
) -> DataFrame:
    """Add to each probe row the sum, min or max `value` of its key's events at or before its timestamp.

    Both inputs need the key columns and a non-null `at`. With `forward`, events at or after the timestamp are
    used instead. The inputs are unioned into one timeline to avoid joining every probe to every event.
    """
    events_by_time = events.groupBy(*keys, "at").agg(
        *aliased_columns(_event=f"{agg_function}(value)")
    )
    timeline = union_all(
        [
            probes.selectExpr("*", "true AS _is_probe"),
            events_by_time.selectExpr("*", "false AS _is_probe"),
        ]
    )
    bucket_expr, time_order = (
        (f"-{minute_bucket('at')}", "at DESC")
        if forward
        else (minute_bucket("at"), "at")
    )
    aggregated = with_running_aggregates(
        timeline,
        keys,
        bucket_expr,
        [time_order, "_is_probe"],
        value=(agg_function, "_event"),
    )
    return aggregated.filter("_is_probe").drop("_is_probe", "_event")


def find_nearest_linked_event(
    probes: DataFrame,
    events: DataFrame,
    links: DataFrame,
    probe_key: str,
    event_key: str,
    forward: bool,
) -> DataFrame:
    """For each probe row, find the nearest event across all keys linked to the probe's key.

    Probes are distinct (probe_key, at); events are (event_key, at, value); links are distinct
    (probe_key, event_key). Returns (probe_key, at, value) for probes with a match: the minimum value at
    or after the probe if `forward`, otherwise the maximum value at or before it. `value` must
    therefore sort by time first.

    Replicating events to every linked key would fan out a shared account's orders across its users,
    and replicating probes would fan out a crawler's clicks across its accounts. Each link therefore
    replicates its smaller side to the timeline of the larger one.
    """
    agg_function = "min" if forward else "max"
    link_counts = lookup_join(
        links,
        probes.groupBy(probe_key).agg(*aliased_columns(_probes="count(*)")),
        [probe_key],
    )
    link_counts = lookup_join(
        link_counts,
        events.groupBy(event_key).agg(*aliased_columns(_events="count(*)")),
        [event_key],
    )
    link_timelines = link_counts.selectExpr(
        probe_key,
        event_key,
        f"IF(_probes <= _events, concat('e', {event_key}), concat('p', {probe_key})) AS _timeline",
    )

    def assign_timelines(df: DataFrame, key: str) -> DataFrame:
        return df.join(link_timelines.select(key, "_timeline").distinct(), key)

    matches = as_of_aggregate(
        assign_timelines(probes, probe_key),
        assign_timelines(events, event_key),
        ["_timeline"],
        agg_function,
        forward,
    )
    return (
        matches.filter("value IS NOT NULL")
        .groupBy(probe_key, "at")
        .agg(*aliased_columns(value=f"{agg_function}(value)"))
    )


def cumulative_value_counts(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """For each key and distinct value, count the key's rows equal to it (`copies`), `below` it and in total (`size`)."""
    counts = df.groupBy(*keys, value_column).agg(*aliased_columns(copies="count(*)"))
    cumulative = with_running_aggregates(
        counts,
        keys,
        magnitude_bucket(value_column),
        [value_column],
        _through=("sum", "copies"),
    )
    group_sizes = counts.groupBy(*keys).agg(*aliased_columns(size="sum(copies)"))
    return (
        lookup_join(cumulative, group_sizes, keys)
        .selectExpr("*", "_through - copies AS below")
        .drop("_through")
    )


def interpolated_percentile(value_column: str, fraction: float) -> str:
    """Return a SQL aggregate over `cumulative_value_counts` for the exact percentile, with linear interpolation."""
    position = f"({fraction} * (size - 1))"

    def value_at(index: str) -> str:
        return f"max({value_column}) FILTER (WHERE below <= {index})"

    lower = value_at(f"floor{position}")
    upper = value_at(f"ceil{position}")
    return (
        f"({lower} + ({upper} - {lower}) * double(max({position} - floor{position})))"
    )
