"""Order reports: line items, shipping addresses, sales and fulfilment."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.json_values import to_json_record
from tillstream.functions.sql import (
    all_not_null,
    literal,
    aliased_columns,
    named_struct,
    total,
    week_start,
)
from tillstream.functions.text import normalize_text
from tillstream.model import EVENT_SCHEMAS, to_ddl
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import (
    interpolated_percentile,
    cumulative_value_counts,
)
from tillstream.period import FIRST_DAY, LAST_DAY
from tillstream.plans.entities import (
    get_current_orders,
    deduplicate_order_lines,
    join_event_lines,
    with_address,
)
from tillstream.session import materialize, new_scratch_path
from tillstream.sources.tables import Tables

_HEADER_COLUMNS = ("customer_id", "order_date", "status", "total_amount")
_LINE_ITEM_COLUMNS = tuple(EVENT_SCHEMAS["order"]["items"][0])
_ADDRESS_COLUMNS = tuple(EVENT_SCHEMAS["order"]["shipping_address"])


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order event to its line items. An event without line items yields one row with nulls."""
    tables = Tables(spark, data_dir)
    return join_event_lines(tables.headers, tables.items)


def order_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current address, with counts of distinct addresses and countries in its history."""
    tables = Tables(spark, data_dir)
    version_counts = (
        tables.addresses.filter(all_not_null("order_id"))
        .select("order_id", *_ADDRESS_COLUMNS)
        .distinct()
        .groupBy("order_id")
        .agg(*aliased_columns(versions="count(*)", countries="count(DISTINCT country)"))
    )
    orders = get_current_orders(tables.headers, "customer_id", "status").join(
        version_counts, "order_id", "left"
    )
    return with_address(
        orders,
        tables.addresses.selectExpr("*", "true AS found"),
        "found",
        *_ADDRESS_COLUMNS,
    ).selectExpr(
        "order_id",
        "customer_id",
        "status",
        "found IS NOT NULL AS has_address",
        *_ADDRESS_COLUMNS,
        "coalesce(versions, 0) AS address_versions",
        "coalesce(countries, 0) AS countries",
    )


def build_order_documents(tables: Tables) -> DataFrame:
    """Rebuild each current order in the nested source event schema, with items sorted by item_id.

    Each collect_list holds the line items of a single message, so it is bounded by the bus's message size limit.
    """
    line_struct = named_struct({name: f"line.{name}" for name in _LINE_ITEM_COLUMNS})
    items = (
        deduplicate_order_lines(tables.items, *_LINE_ITEM_COLUMNS)
        .groupBy("batch_id")
        .agg(
            *aliased_columns(
                lines=f"sort_array(collect_list(struct(item_id, {', '.join(_LINE_ITEM_COLUMNS)})))"
            )
        )
    )
    orders = with_address(
        get_current_orders(tables.headers, *_HEADER_COLUMNS),
        tables.addresses,
        *_ADDRESS_COLUMNS,
    )
    return orders.join(items, "batch_id", "left").selectExpr(
        "'order' AS event_type",
        "order_id",
        *_HEADER_COLUMNS,
        f"coalesce(transform(lines, line -> {line_struct}), array()) AS items",
        f"struct({', '.join(_ADDRESS_COLUMNS)}) AS shipping_address",
    )


def rebuild_order_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export current orders to a new directory as loader-compatible JSON Lines and read them back."""
    documents = build_order_documents(Tables(spark, data_dir))
    target = target or new_scratch_path(spark, "order-events")
    documents.selectExpr(
        to_json_record({name: name for name in documents.columns})
    ).write.text(target)
    return spark.read.schema(to_ddl(dict(documents.dtypes))).json(target)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by country, city and week, with subtotals. `level` is the number of grouping columns."""
    tables = Tables(spark, data_dir)
    order_totals = (
        deduplicate_order_lines(tables.items, "quantity", "price")
        .groupBy("batch_id")
        .agg(*aliased_columns(units="sum(quantity)", revenue="sum(quantity * price)"))
    )
    orders = with_address(
        get_current_orders(tables.headers, "customer_id", "order_date"),
        tables.addresses,
        "country",
        "city",
    )
    measures = {
        "orders": "count(*)",
        "customers": "count(DISTINCT customer_id)",
        "units": total("units"),
        "revenue": total("revenue"),
    }
    return (
        orders.join(order_totals, "batch_id", "left")
        .selectExpr("*", f"{week_start('order_date')} AS week_start")
        .rollup("country", "city", "week_start")
        .agg(*aliased_columns(level="3 - bit_count(grouping_id())", **measures))
        .select("level", "country", "city", "week_start", *measures)
    )


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact percentiles of pending-to-shipped and shipped-to-delivered hours per country."""
    tables = Tables(spark, data_dir)
    status_time_exprs = {
        status: f"unix_micros(min(load_timestamp) FILTER (WHERE status = '{status}'))"
        for status in ("pending", "shipped", "delivered")
    }
    orders = (
        tables.headers.filter(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            *aliased_columns(
                batch_id="max(struct(load_timestamp, batch_id)).batch_id",
                **status_time_exprs,
            )
        )
    )
    leg_durations = materialize(
        with_address(orders, tables.addresses, "country")
        .selectExpr(
            "country",
            "stack(2, 'to_ship', shipped - pending, 'to_deliver', delivered - shipped) AS (leg, micros)",
        )
        .filter("micros >= 0")
        .selectExpr("country", "leg", "micros / 3.6e9 AS hours")
    )
    return (
        cumulative_value_counts(leg_durations, ["country", "leg"], "hours")
        .groupBy("country", "leg")
        .agg(
            *aliased_columns(
                orders="sum(copies)",
                mean_hours="sum(hours * copies) / sum(copies)",
                median_hours=interpolated_percentile("hours", 0.5),
                p90_hours=interpolated_percentile("hours", 0.9),
            )
        )
    )


def order_backlog_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count the orders in each status at the end of each day, and how many entered that status that day.

    Uses a running sum of status transitions to avoid exploding each order into one row per day.
    Both windows have at most one row per day in each partition.
    """
    baseline_day = literal(first_day - timedelta(days=1))
    end_day = literal(last_day)
    order_window = "OVER (PARTITION BY order_id ORDER BY day)"
    status_changes = (
        Tables(spark, data_dir)
        .headers.filter(
            f"order_id IS NOT NULL AND to_date(load_timestamp) <= {end_day}"
        )
        .groupBy(
            "order_id",
            *aliased_columns(day=f"greatest(to_date(load_timestamp), {baseline_day})"),
        )
        .agg(*aliased_columns(closing="max(struct(load_timestamp, batch_id, status))"))
        .selectExpr("day", "closing.status", f"lag(closing) {order_window} AS previous")
        .filter("previous IS NULL OR NOT status <=> previous.status")
        .selectExpr(
            "day",
            "stack(2, status, 1, previous.status, IF(previous IS NULL, 0, -1)) AS (status, change)",
        )
        .groupBy("day", "status")
        .agg(*aliased_columns(change="sum(change)", entered="count_if(change > 0)"))
    )
    status_window = "OVER (PARTITION BY status ORDER BY day)"
    return (
        status_changes.selectExpr(
            "day AS since",
            f"coalesce(date_sub(lead(day) {status_window}, 1), {end_day}) AS until",
            "status",
            f"sum(change) {status_window} AS orders",
            "entered",
        )
        .filter("orders > 0")
        .selectExpr("explode(sequence(since, until)) AS day", "*")
        .filter(f"day > {baseline_day}")
        .selectExpr("day", "status", "orders", "IF(day = since, entered, 0) AS entered")
    )


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipping addresses used by multiple customers, matching on normalized address text."""
    tables = Tables(spark, data_dir)
    orders = get_current_orders(tables.headers, "customer_id").filter(
        all_not_null("customer_id")
    )
    raw_address_counts = (
        with_address(orders, tables.addresses, *_ADDRESS_COLUMNS)
        .groupBy(*_ADDRESS_COLUMNS, "customer_id")
        .count()
    )
    # Unicode normalization uses reflection, so run it once per distinct raw address rather than once per order.
    normalized_addresses = (
        raw_address_counts.select(*_ADDRESS_COLUMNS)
        .distinct()
        .selectExpr(
            "*",
            f"{named_struct({column: normalize_text(column) for column in _ADDRESS_COLUMNS})} AS address",
        )
    )
    return (
        lookup_join(raw_address_counts, normalized_addresses, _ADDRESS_COLUMNS)
        .selectExpr(
            "customer_id",
            "count",
            f"struct({', '.join(_ADDRESS_COLUMNS)}) AS spelling",
            "address.*",
        )
        .filter(" AND ".join(f"{column} != ''" for column in _ADDRESS_COLUMNS))
        .groupBy(*_ADDRESS_COLUMNS)
        .agg(
            *aliased_columns(
                customers="count(DISTINCT customer_id)",
                orders="sum(count)",
                spellings="count(DISTINCT spelling)",
            )
        )
        .filter("customers >= 2")
    )
