"""Data quality audits for constraints the warehouse declares but does not enforce. Rows are reported, never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.lineage import fingerprint
from tillstream.functions.sql import (
    all_not_null,
    round_to_cents,
    literal,
    aliased_columns,
    is_in,
    total,
)
from tillstream.model import (
    ALLOWED_RANGES,
    ALLOWED_VALUES,
    DECLARED_TABLES,
    INVENTORY,
    LINEAGE_COLUMNS,
    LOADED_TABLES,
    ROW_KEY_BY_TABLE,
    USER_ACTIVITY,
    UUID_COLUMNS,
    Table,
)
from tillstream.operators.groups import union_all
from tillstream.operators.joins import lookup_join
from tillstream.plans.entities import (
    get_current_orders,
    deduplicate_order_lines,
    deduplicate_movements,
)
from tillstream.sources.tables import Tables

_UUID_PATTERN = literal(r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z")

# Maps each column to its rule name and a SQL predicate that is false for invalid values.
_CONTRACT_RULES = {
    **{
        column: ("enum", is_in(column, values))
        for column, values in ALLOWED_VALUES.items()
    },
    **{
        column: ("range", f"{column} BETWEEN {low} AND {high}")
        for column, (low, high) in ALLOWED_RANGES.items()
    },
    **{column: ("uuid", f"{column} RLIKE {_UUID_PATTERN}") for column in UUID_COLUMNS},
}


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded values that violate a documented enum, range or UUID format. Nulls are not violations."""
    tables = Tables(spark, data_dir)

    def find_violations(table: Table) -> DataFrame:
        violation_exprs = ", ".join(
            f"IF(NOT ({predicate}), "
            f"struct('{column}' AS column_name, '{rule}' AS rule, string({column}) AS bad_value), NULL)"
            for column, (rule, predicate) in _CONTRACT_RULES.items()
            if column in table.columns
        )
        return tables.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "batch_id",
            f"inline(array({violation_exprs}))",
            f"{ROW_KEY_BY_TABLE[table.name]} AS row_id",
        )

    # Deduplicate the small set of violations rather than the full tables.
    return (
        union_all(map(find_violations, LOADED_TABLES))
        .filter(all_not_null("rule"))
        .distinct()
        .drop("row_id")
    )


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null or duplicate primary keys, and whether their rows are identical or conflicting."""
    tables = Tables(spark, data_dir)
    fingerprints = union_all(
        tables.read(table).select(
            *aliased_columns(
                table_name=literal(table.name),
                key_value=table.key,
                content=fingerprint(
                    name for name in table.columns if name not in LINEAGE_COLUMNS
                ),
                lineage=fingerprint(
                    name for name in table.columns if name in LINEAGE_COLUMNS
                ),
            )
        )
        for table in DECLARED_TABLES
    )
    return (
        fingerprints.groupBy("table_name", "key_value", "content")
        .agg(
            *aliased_columns(
                row_count="count(*)", distinct_rows="count(DISTINCT lineage)"
            )
        )
        .groupBy("table_name", "key_value")
        .agg(
            *aliased_columns(
                row_count="sum(row_count)",
                distinct_rows="sum(distinct_rows)",
                distinct_contents="count(*)",
            )
        )
        .filter("key_value IS NULL OR row_count > 1")
    )


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign key values in the five declared relationships.

    Child and parent keys are aggregated together, so all five checks share one shuffle.
    """
    tables = Tables(spark, data_dir)
    relationships = {
        "item.order_id": (tables.items, tables.headers),
        "shipping_address.order_id": (tables.addresses, tables.headers),
        "inventory.product_id": (tables.inventory, tables.items),
        "order_header.customer_id": (tables.headers, tables.bridge),
        "user_activity.user_id": (tables.activity, tables.bridge),
    }
    key_dfs = []
    for name, (child, parent) in relationships.items():
        key_exprs = [
            f"'{name}' AS relationship",
            f"{name.partition('.')[2]} AS orphan_value",
        ]
        key_dfs += [
            child.selectExpr(*key_exprs, "load_timestamp"),
            parent.selectExpr(*key_exprs, "true AS is_parent"),
        ]
    return (
        union_all(key_dfs)
        .filter(all_not_null("orphan_value"))
        .groupBy("relationship", "orphan_value")
        .agg(
            *aliased_columns(
                child_rows="count(*)",
                first_loaded="min(load_timestamp)",
                parent_rows="count(is_parent)",
            )
        )
        .filter("parent_rows = 0")
        .drop("parent_rows")
    )


def audit_order_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order events with a missing header, a missing address or duplicate rows."""
    tables = Tables(spark, data_dir)
    order_rows = union_all(
        [
            tables.headers.selectExpr(
                "batch_id", "load_timestamp", "true AS is_header"
            ),
            tables.addresses.selectExpr(
                "batch_id", "load_timestamp", "true AS is_address"
            ),
            tables.items.select("batch_id", "load_timestamp", "item_id"),
        ]
    )
    agg_exprs = {
        "header_rows": "count(is_header)",
        "address_rows": "count(is_address)",
        "item_rows": "count(item_id)",
        "distinct_items": "count(DISTINCT item_id)",
        "load_timestamp": "min(load_timestamp)",
    }
    problem_expr = """CASE WHEN header_rows = 0 THEN 'no_header' WHEN address_rows = 0 THEN 'no_address'
        WHEN header_rows > 1 OR address_rows > 1 OR item_rows > distinct_items THEN 'repeated_rows' END"""
    events = order_rows.groupBy("batch_id").agg(*aliased_columns(**agg_exprs))
    return events.selectExpr(
        "batch_id", f"{problem_expr} AS problem", *agg_exprs
    ).filter(all_not_null("problem"))


def audit_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current orders whose total is missing or does not reconcile with their lines to the cent."""
    tables = Tables(spark, data_dir)
    orders = get_current_orders(tables.headers, "total_amount")
    # Exclude superseded events before converting prices to cents, which would fail on an out-of-range price.
    line_totals = (
        deduplicate_order_lines(tables.items, "quantity", "price")
        .join(orders.select("batch_id"), "batch_id")
        .groupBy("batch_id")
        .agg(
            *aliased_columns(
                lines="count(*)",
                incomplete="bool_or(quantity IS NULL OR price IS NULL)",
                amount=f"sum(quantity * {round_to_cents('price')})",
            )
        )
    )
    problem_expr = """CASE WHEN total_amount IS NULL THEN 'no_total' WHEN incomplete THEN 'incomplete_lines'
        WHEN total_amount != lines_amount THEN IF(line_count = 0, 'no_lines', 'mismatch') END"""
    return (
        orders.join(line_totals, "batch_id", "left")
        .selectExpr(
            "order_id",
            "incomplete",
            "coalesce(lines, 0) AS line_count",
            f"{round_to_cents('total_amount')} AS total_amount",
            f"coalesce(amount, {round_to_cents('0')}) AS lines_amount",
        )
        .selectExpr(
            "order_id",
            f"{problem_expr} AS problem",
            "line_count",
            "total_amount",
            "lines_amount",
            "total_amount - lines_amount AS difference",
        )
        .filter(all_not_null("problem"))
    )


def audit_stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stock movements with the wrong sign for their reason, no quantity change or a reused ID.

    These pass field-level validation but make balances wrong. Returns one row per movement and problem.
    """
    movements = deduplicate_movements(Tables(spark, data_dir).inventory)
    reused_ids = (
        movements.filter(all_not_null("inventory_id"))
        .groupBy("inventory_id")
        .count()
        .filter("count > 1")
    )
    expected_sign = "CASE WHEN reason IN ('restock', 'return') THEN 1 WHEN reason IN ('sale', 'damage') THEN -1 END"
    problem_conditions = {
        "wrong_sign": f"signum(quantity_change) = -({expected_sign})",
        "no_change": "coalesce(quantity_change, 0) = 0",
        "reused_id": "count IS NOT NULL",
    }
    problem_exprs = ", ".join(
        f"IF({condition}, '{problem}', NULL)"
        for problem, condition in problem_conditions.items()
    )
    return (
        lookup_join(movements, reused_ids, ["inventory_id"], "left")
        .selectExpr(*movements.columns, f"explode(array({problem_exprs})) AS problem")
        .filter(all_not_null("problem"))
    )


def union_event_times(tables: Tables) -> DataFrame:
    """Union (table_name, timestamp, load_timestamp) from the tables that have an event time column."""
    return union_all(
        tables.read(table).selectExpr(
            f"'{table.name}' AS table_name", "timestamp", "load_timestamp"
        )
        for table in (INVENTORY, USER_ACTIVITY)
    )


def late_rows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving rows (loaded after their event day) and future-dated rows per table and event day."""
    by_load_day = (
        union_event_times(Tables(spark, data_dir))
        .groupBy(
            "table_name",
            *aliased_columns(
                event_day="to_date(timestamp)", load_day="to_date(load_timestamp)"
            ),
        )
        .agg(
            *aliased_columns(
                loaded="count(*)",
                early="count_if(timestamp > load_timestamp)",
                last="max(load_timestamp)",
            )
        )
    )
    return by_load_day.groupBy("table_name", "event_day").agg(
        *aliased_columns(
            row_count="sum(loaded)",
            late_rows=total("loaded", where="load_day > event_day"),
            future_rows="sum(early)",
            max_days_late="max(datediff(load_day, event_day))",
            load_days="count(*)",
            last_loaded="max(last)",
        )
    )
