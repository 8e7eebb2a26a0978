"""Erase customers and their users from the tables behind the streaming views.

All versions of the rows for an erased user or customer are deleted, as are login windows (with their IP address)
in which no other user logged in. Another user's cart match keeps its order but has `customer_id` set to null.
Hourly counts are anonymous and are retained.
The order and stock views hold no customer IDs, user IDs or addresses in either their tables or the state store.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillstream.functions.sql import aliased_columns
from tillstream.model import Table
from tillstream.operators.joins import lookup_join
from tillstream.session import run_in_parallel
from tillstream.sources.warehouse import Transaction, Warehouse
from tillstream.streaming.activity import (
    HOURLY_USERS,
    LATE_ACTIVITY,
    LOGIN_USERS,
    LOGIN_WINDOWS,
    VISIT_SESSIONS,
)
from tillstream.streaming.orders import CART_MATCHES, PLACED_ORDERS

_USER_KEYED_TABLES = (
    LATE_ACTIVITY,
    HOURLY_USERS,
    LOGIN_USERS,
    VISIT_SESSIONS.table,
    CART_MATCHES.table,
)
PERSONAL_DATA_TABLES = (*_USER_KEYED_TABLES, PLACED_ORDERS.table, LOGIN_WINDOWS.table)


def _flag_matching_rows(df: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    return lookup_join(
        df, keys.selectExpr("*", f"true AS {flag_column}"), keys.columns, "left"
    )


def _erase_from_table(
    update: Transaction, table: Table, leaving: DataFrame, customers: DataFrame
) -> None:
    """Rewrite affected partitions, deleting rows that match the `leaving` keys and nulling the IDs of `customers`."""
    has_customer_id = "customer_id" in table.columns

    def add_erasure_flags(df: DataFrame) -> DataFrame:
        df = _flag_matching_rows(df, leaving, "goes")
        return (
            _flag_matching_rows(df, customers, "is_named")
            if has_customer_id
            else df.selectExpr("*", "false AS is_named")
        )

    if partitions := update.stored.partitions_with(
        table, lambda df: add_erasure_flags(df).filter("goes OR is_named")
    ):
        retained_rows = add_erasure_flags(
            update.stored.read_partitions(table, partitions)
        ).filter("goes IS NULL")
        if has_customer_id:
            retained_rows = retained_rows.withColumn(
                "customer_id",
                *aliased_columns(customer_id="IF(is_named, NULL, customer_id)"),
            )
        update.replace_partitions(
            table, retained_rows.drop("goes", "is_named"), partitions
        )


def erase_live_state(
    warehouse: Warehouse, customers: DataFrame, users: DataFrame
) -> None:
    """Erase distinct, non-null `customer_id`s and `user_id`s from a streaming view's warehouse in one commit."""
    customers, users = customers.select("customer_id"), users.select("user_id")
    with warehouse.update() as txn:
        logins_by_window = _flag_matching_rows(
            txn.stored.read(LOGIN_USERS), users, "goes"
        ).groupBy(*LOGIN_WINDOWS.keys)
        windows_to_delete = (
            logins_by_window.agg(*aliased_columns(others="count_if(goes IS NULL)"))
            .filter("others = 0")
            .drop("others")
        )
        delete_keys = dict.fromkeys(_USER_KEYED_TABLES, users) | {
            PLACED_ORDERS.table: customers,
            LOGIN_WINDOWS.table: windows_to_delete,
        }
        existing_tables = filter(txn.stored.last_change, PERSONAL_DATA_TABLES)
        run_in_parallel(
            warehouse.spark,
            (
                partial(_erase_from_table, txn, table, delete_keys[table], customers)
                for table in existing_tables
            ),
        )
