"""Export all table data for the given customers, for support cases and data subject access requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.json_values import to_json_record
from tillstream.functions.sql import literal, aliased_columns, named_struct
from tillstream.model import BRIDGE, ITEM, ORDER, SHIPPING_ADDRESS, USER_ACTIVITY, Table
from tillstream.operators.groups import union_all
from tillstream.operators.joins import build_pushdown_filter, filter_by_keys
from tillstream.plans.entities import pairs
from tillstream.session import run_in_parallel, materialize
from tillstream.sources.tables import Tables

_EXPORT_TABLES = (ORDER, BRIDGE, ITEM, SHIPPING_ADDRESS, USER_ACTIVITY)
# Emit each row once per join key (order_id and batch_id), so a single scan and join can match on either.
_EXPLODE_JOIN_KEYS = "posexplode(array(order_id, batch_id)) AS (_key_kind, _key)"


def find_customer_records(
    source: Tables, customers: DataFrame
) -> dict[Table, DataFrame]:
    """Return the customers' distinct full rows from each table, with the customer id in an `owner` column.

    This covers order headers and bridge rows that reference a customer; items and addresses that match those
    headers on batch_id or order_id; and activity of users linked to no other customer, so that shared
    accounts stay private. Each lookup filters on the keys returned by the previous one.
    """
    tables = {table.name: source.snapshot.widened(table) for table in _EXPORT_TABLES}
    table_dfs = {name: source.read(table) for name, table in tables.items()}
    customers = materialize(customers.select("customer_id").distinct())

    def filter_by_customer(table: Table) -> DataFrame:
        return materialize(
            filter_by_keys(table_dfs[table.name], customers)
            .distinct()
            .selectExpr("*", "customer_id AS owner")
        )

    def find_order_records() -> dict[str, DataFrame]:
        headers = filter_by_customer(ORDER)
        detail_dfs = {}
        pushdown_filter = build_pushdown_filter(
            headers.select("order_id")
        ) | build_pushdown_filter(headers.select("batch_id"))
        owners = headers.selectExpr(_EXPLODE_JOIN_KEYS, "owner").distinct()
        for name in (ITEM.name, SHIPPING_ADDRESS.name):
            exploded_df = (
                table_dfs[name]
                .filter(pushdown_filter)
                .selectExpr("*", _EXPLODE_JOIN_KEYS)
            )
            detail_dfs[name] = (
                exploded_df.join(owners, ["_key_kind", "_key"])
                .drop("_key_kind", "_key")
                .distinct()
            )
        return {ORDER.name: headers, **detail_dfs}

    def find_user_records() -> dict[str, DataFrame]:
        bridge_df = filter_by_customer(BRIDGE)
        pairs_by_user = pairs(
            filter_by_keys(table_dfs[BRIDGE.name], bridge_df.select("user_id"))
        ).groupBy("user_id")
        exclusive_users = materialize(
            pairs_by_user.agg(
                *aliased_columns(owner="min(customer_id)", partners="count(*)")
            ).filter("partners = 1")
        )
        activity_df = table_dfs[USER_ACTIVITY.name].filter(
            build_pushdown_filter(exclusive_users.select("user_id"))
        )
        return {
            BRIDGE.name: bridge_df,
            USER_ACTIVITY.name: activity_df.join(
                exclusive_users.drop("partners"), "user_id"
            ).distinct(),
        }

    results = run_in_parallel(source.spark, [find_order_records, find_user_records])
    return {tables[name]: df for result in results for name, df in result.items()}


def export_customers(source: Tables, customers: DataFrame, path: str) -> None:
    """Write the customers' rows to the new directory `path` as JSON Lines with customer_id, record and table_name."""
    json_dfs = []
    for table, df in find_customer_records(source, customers).items():
        record = named_struct({name: f"`{name}`" for name in table.columns})
        fields = {
            "customer_id": "owner",
            "table_name": literal(table.name),
            "record": record,
        }
        json_dfs.append(df.select(*aliased_columns(value=to_json_record(fields))))
    union_all(json_dfs).write.text(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, with each record's values as strings."""
    return spark.read.schema(
        "customer_id string, table_name string, record map<string, string>"
    ).json(path)
