"""Tests for Spark catalog integration: table definitions, partitions, and table recovery in a new process."""

import re
import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import explain_plan, collect_sorted_rows
from tests.samples import messages, order, stock, utc
from tests.test_warehouse import append, links, create_inventory_df, users
from tillstream.ingest.evolution import add_columns
from tillstream.ingest.loader import Loader
from tillstream.maintenance.history import roll_back
from tillstream.maintenance.layout import vacuum_superseded, import_tables
from tillstream.model import (
    COMMIT_METADATA_COLUMNS,
    BRIDGE,
    DECLARED_TABLES,
    INVENTORY,
    ORDER,
)
from tillstream.plans.stock import stock_on_hand
from tillstream.sources.table_files import SchemaMismatchError
from tillstream.sources.tables import Tables
from tillstream.sources.warehouse import LoadId, Warehouse, scratch_warehouse

pytestmark = pytest.mark.side_by_side


def test_create_tables_registers_empty_external_tables(spark, warehouse, tmp_path):
    for _ in range(2):
        namespace = warehouse.create_tables()
    assert warehouse.snapshot().version == 1 and not list(tmp_path.rglob("*.parquet"))
    for table in DECLARED_TABLES:
        name = f"{namespace}.`{table.name}`"
        assert spark.catalog.getTable(name).tableType == "EXTERNAL"
        assert (
            dict(spark.table(name).dtypes)
            == table.stored_columns | COMMIT_METADATA_COLUMNS
            and spark.table(name).isEmpty()
        )
    ddl = spark.sql(f"SHOW CREATE TABLE {namespace}.inventory").first()[0]
    assert "load_timestamp TIMESTAMP DEFAULT current_timestamp()" in ddl
    assert "PARTITIONED BY (event_day" in ddl


def test_sql_reflects_loads_overwrites_and_added_columns(spark, warehouse, awkward_dir):
    source = Tables(spark, awkward_dir)
    warehouse.create_tables(namespace="shop")
    assert spark.table("shop.`order`").count() == 0
    for _ in range(2):
        import_tables(Warehouse(spark, warehouse.folder.root), source, DECLARED_TABLES)
    assert warehouse.snapshot().version == 2
    assert collect_sorted_rows(
        stock_on_hand(spark, warehouse.folder.root)
    ) == collect_sorted_rows(stock_on_hand(spark, awkward_dir))
    assert collect_sorted_rows(
        spark.table("shop.`order`"), *ORDER.columns
    ) == collect_sorted_rows(source.headers)

    early_orders_df = source.headers.filter(f"load_timestamp < '{utc(2025, 3, 1)}'")
    warehouse.write_files(ORDER, source.headers)
    with warehouse.update() as update:
        update.replace(ORDER, early_orders_df)
    add_columns(warehouse, {"order": {"coupon_code": "string"}})
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM shop.`order` WHERE coupon_code IS NULL"),
        *ORDER.columns,
    ) == collect_sorted_rows(early_orders_df)
    single_day_df = spark.sql(
        "SELECT * FROM shop.inventory WHERE event_day = DATE '2025-03-25'"
    )
    assert re.search(
        r"PartitionFilters: .*event_day#\d+ = 2025-03-25", explain_plan(single_day_df)
    )
    assert "Join" not in explain_plan(single_day_df) and "commits" not in explain_plan(
        single_day_df
    )


SCHEMA_VIOLATIONS = {
    "shelf": lambda df: df.withColumn("shelf", F.lit(4)),
    "quantity_change": lambda df: df.withColumn("quantity_change", F.lit("4")),
    "timestamp": lambda df: df.withColumn("timestamp", F.lit(True)),
    "reason": lambda df: df.drop("reason"),
    "commit_id": lambda df: df.withColumn("commit_id", F.lit(1)),
}


@pytest.mark.parametrize("column", SCHEMA_VIOLATIONS)
def test_schema_mismatch_reports_column_and_writes_nothing(
    spark, warehouse, tmp_path, column
):
    with pytest.raises(SchemaMismatchError, match=column), warehouse.update() as update:
        update.append(BRIDGE, links(spark, "fits"))
        update.append(
            "inventory",
            SCHEMA_VIOLATIONS[column](create_inventory_df(spark, (2025, 3, 1))),
        )
    assert warehouse.snapshot().version == 0 and not list(tmp_path.rglob("*.parquet"))


def test_writes_are_validated_against_catalog_schema(spark, warehouse):
    inventory_df = create_inventory_df(spark, (2025, 3, 1))
    add_columns(warehouse, {"inventory": {"shelf": "bigint"}})
    append(warehouse, "inventory", inventory_df.withColumn("shelf", F.lit(4)))
    append(warehouse, "inventory", inventory_df)
    with pytest.raises(SchemaMismatchError, match="shelf"):
        append(
            warehouse,
            INVENTORY.plus({"shelf": "string"}),
            inventory_df.withColumn("shelf", F.lit("top")),
        )
    assert collect_sorted_rows(warehouse.read("inventory"), "shelf") == [(None,), (4,)]


def test_new_session_recovers_tables_from_storage_location(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "odd name+%41"))
    warehouse.create_tables([ORDER, INVENTORY], "returning")
    add_columns(warehouse, {"order": {"coupon": "string"}})
    loader = Loader(warehouse, tables=["order", "inventory"])
    for day in (1, 2):
        loader.load(
            messages(spark, order(coupon=f"day {day}"), stock(timestamp=None)),
            utc(2025, 4, day),
            f"load {day}",
        )
    roll_back(warehouse, utc(2025, 4, 1), utc(2025, 4, 3))

    spark.sql("DROP DATABASE returning CASCADE")
    reopened = Warehouse(spark.newSession(), warehouse.folder.root)
    assert reopened.snapshot().has(LoadId("load 2"))
    assert collect_sorted_rows(
        reopened.spark.sql("SELECT coupon FROM returning.`order`")
    ) == [("day 1",)]
    assert collect_sorted_rows(
        reopened.spark.sql("SELECT event_day, reason FROM returning.inventory")
    ) == [(None, "sale")]
    assert len(vacuum_superseded(reopened, [ORDER, INVENTORY])) == 2
    assert (
        vacuum_superseded(warehouse, [ORDER, INVENTORY])
        == vacuum_superseded(reopened, [ORDER, INVENTORY])
        == []
    )
    assert reopened.read(ORDER).count() == reopened.read(INVENTORY).count() == 1


def test_rejects_namespace_change_and_tables_owned_by_another_warehouse(
    spark, warehouse, tmp_path
):
    warehouse.create_tables([BRIDGE], "first_come")
    append(warehouse, BRIDGE, links(spark, "u"))
    with pytest.raises(ValueError, match="published as first_come already"):
        warehouse.create_tables([BRIDGE], "second_thoughts")
    other_warehouse = Warehouse(spark, str(tmp_path / "other"))
    with pytest.raises(ValueError, match="does not belong to the warehouse"):
        other_warehouse.create_tables([BRIDGE], "first_come")
    assert users(warehouse) == ["u"] and users(other_warehouse) == []


def test_scratch_warehouse_drops_namespace_on_exit(spark):
    with scratch_warehouse(spark) as warehouse:
        namespace = warehouse.create_tables([BRIDGE])
    assert not spark.catalog.databaseExists(namespace)
