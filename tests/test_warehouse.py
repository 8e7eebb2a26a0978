"""Tests for warehouse file layout, commits and catalog tables."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import get_scanned_days, explain_plan, collect_sorted_rows
from tests.samples import to_arrow_table, utc
from tillstream.learning import demand
from tillstream.model import BRIDGE, INVENTORY, ITEM, ORDER
from tillstream.plans.stock import stock_age_fifo
from tillstream.sources.tables import Tables
from tillstream.sources.warehouse import ConcurrentRewriteError, LoadId, Warehouse

pytestmark = pytest.mark.side_by_side


def links(spark, *user_ids):
    return spark.createDataFrame(
        [("c", user_id, "b") for user_id in user_ids],
        "customer_id string, user_id string, user_customer_bridge_id string",
    )


def append(warehouse, table, df, load_id=None):
    with warehouse.update(load_id) as update:
        update.append(table, df)


def users(warehouse):
    return [
        user_id for (user_id,) in collect_sorted_rows(warehouse.read(BRIDGE), "user_id")
    ]


def list_table_files(warehouse, table):
    return sorted(
        Path(warehouse.folder.root.removeprefix("file:"), table.name).rglob("*.parquet")
    )


def test_missing_table_reads_as_empty_dataframe_with_schema(warehouse):
    assert dict(warehouse.read("inventory").dtypes) == INVENTORY.stored_columns
    assert warehouse.read("inventory").count() == 0


def test_append_resolves_columns_by_name(spark, warehouse):
    append(warehouse, "user_customer_bridge", links(spark, "u"))
    assert collect_sorted_rows(warehouse.read(BRIDGE)) == [("b", "u", "c")]


def test_random_hex_ids_compress_close_to_binary_size(spark, warehouse):
    id_exprs = {"item_id": "md5(string(id))", "product_id": "md5(string(-id))"}
    items_df = spark.range(1, 40_001).selectExpr(
        *(f"{id_exprs.get(name, 'NULL')} AS {name}" for name in ITEM.columns)
    )
    append(warehouse, ITEM, items_df)
    assert collect_sorted_rows(warehouse.read(ITEM), *id_exprs) == collect_sorted_rows(
        items_df, *id_exprs
    )
    footers = [
        pq.ParquetFile(file).metadata.to_dict()
        for file in list_table_files(warehouse, ITEM)
    ]
    column_chunks = [
        chunk
        for footer in footers
        for row_group in footer["row_groups"]
        for chunk in row_group["columns"]
    ]
    assert (
        0
        < sum(chunk["total_compressed_size"] for chunk in column_chunks)
        < 1.5 * 16 * len(id_exprs) * 40_000
    )


def test_append_rejects_unknown_table(spark, warehouse):
    with pytest.raises(ValueError, match="unknown table 'orders'"):
        append(warehouse, "orders", links(spark, "u"))


def test_load_timestamp_defaults_to_current_time(spark, warehouse, awkward_dir):
    append(warehouse, ORDER, Tables(spark, awkward_dir).headers.drop("load_timestamp"))
    recent_df = warehouse.read(ORDER).filter(
        "load_timestamp BETWEEN now() - INTERVAL 10 MINUTES AND now()"
    )
    assert recent_df.count() == warehouse.read(ORDER).count() > 0


def test_append_with_load_id_is_idempotent(spark, warehouse):
    for user_id, load_id in [
        ("a", LoadId("s", 0)),
        ("b", LoadId("s", 1)),
        ("x", LoadId("s", 1)),
        ("y", LoadId("s", 0)),
        ("c", LoadId("t", 0)),
    ]:
        append(
            Warehouse(spark, warehouse.folder.root),
            BRIDGE,
            links(spark, user_id),
            load_id,
        )
    assert users(warehouse) == ["a", "b", "c"]


def test_failed_write_rolls_back_all_tables(spark, warehouse, awkward_dir):
    append(warehouse, BRIDGE, links(spark, "old"))
    with pytest.raises(Exception, match="disk full"), warehouse.update() as update:
        update.replace(BRIDGE, links(spark, "new"))
        update.append(
            ITEM,
            Tables(spark, awkward_dir).items.filter(
                "raise_error(concat('disk full', item_id)) IS NULL"
            ),
        )
    assert users(warehouse) == ["old"] and warehouse.read(ITEM).count() == 0


def test_rewrite_preserves_concurrent_appends_and_does_not_affect_active_readers(
    spark, warehouse
):
    append(warehouse, BRIDGE, links(spark, "old"))
    active_reader = warehouse.read(BRIDGE).toLocalIterator()
    with warehouse.update() as update:
        update.replace(BRIDGE, links(spark, "rewritten"))
        append(
            Warehouse(spark, warehouse.folder.root), BRIDGE, links(spark, "meanwhile")
        )
    assert users(warehouse) == ["meanwhile", "rewritten"]
    assert [row.user_id for row in active_reader] == ["old"]


def test_concurrent_rewrite_fails_on_second_commit(spark, warehouse):
    append(warehouse, BRIDGE, links(spark, "old"))
    with pytest.raises(ConcurrentRewriteError), warehouse.update() as slow_update:
        slow_update.replace(BRIDGE, links(spark, "slow"))
        with warehouse.update() as fast_update:
            fast_update.replace(BRIDGE, links(spark, "quick"))
    assert users(warehouse) == ["quick"]


def test_update_reads_from_snapshot_and_fails_if_read_table_is_rewritten(
    spark, warehouse
):
    append(warehouse, BRIDGE, links(spark, "old"))
    with warehouse.update() as compaction:
        append(warehouse, BRIDGE, links(spark, "meanwhile"))
        compaction.replace(BRIDGE, compaction.stored.read(BRIDGE))
    assert users(warehouse) == ["meanwhile", "old"]
    with pytest.raises(ConcurrentRewriteError), warehouse.update() as repair:
        repair.append(
            BRIDGE,
            links(spark, "old")
            .select(*BRIDGE.columns)
            .subtract(repair.stored.read(BRIDGE)),
        )
        with warehouse.update() as compaction:
            compaction.replace(BRIDGE, compaction.stored.read(BRIDGE))
    assert users(warehouse) == ["meanwhile", "old"]


def test_files_are_partitioned_by_day_and_sorted_by_clustering_keys(
    spark, warehouse, awkward_dir
):
    inventory_df = Tables(spark, awkward_dir).inventory
    append(warehouse, INVENTORY, inventory_df)
    assert collect_sorted_rows(
        warehouse.read(INVENTORY), *INVENTORY.columns
    ) == collect_sorted_rows(inventory_df)
    for path in list_table_files(warehouse, INVENTORY):
        rows = pq.ParquetFile(path).read().to_pylist()
        sort_keys = [
            [(row[key] is not None, row[key]) for key in INVENTORY.cluster_by]
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
        days = {
            (
                row["timestamp"].date()
                if row["timestamp"]
                else "__HIVE_DEFAULT_PARTITION__"
            )
            for row in rows
        }
        assert [f"event_day={day}" for day in days] == [path.parent.name]


def test_skewed_clustering_key_is_split_across_files(spark, warehouse, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(0, 24000, 1, 16).selectExpr(
        "'b' AS user_customer_bridge_id",
        "IF(pmod(id, 3) = 0, 'hot', string(id)) AS user_id",
        "'c' AS customer_id",
    )
    append(warehouse, BRIDGE, skewed_df)
    assert (
        max(
            pq.ParquetFile(path).metadata.num_rows
            for path in list_table_files(warehouse, BRIDGE)
        )
        < 24000 / 4
    )


def test_read_applies_partition_pruning_and_predicate_pushdown(
    spark, warehouse, awkward_dir
):
    append(warehouse, INVENTORY, Tables(spark, awkward_dir).inventory)
    filtered_df = (
        warehouse.read(INVENTORY)
        .filter("event_day = DATE '2025-03-25' AND product_id = 'p1'")
        .select("reason")
    )
    plan = explain_plan(filtered_df)
    assert (
        re.search(r"PartitionFilters: .*event_day#\d+ = 2025-03-25", plan)
        and "EqualTo(product_id,p1)" in plan
    )
    assert "ReadSchema: struct<product_id:string,reason:string>" in plan


def create_inventory_df(spark, *datetime_tuples):
    rows = [
        {
            "product_id": "p",
            "warehouse_id": "w",
            "reason": "sale",
            "quantity_change": -1,
            "timestamp": utc(*parts),
        }
        for parts in datetime_tuples
    ]
    return spark.createDataFrame(to_arrow_table("inventory", rows))


def test_reports_scan_only_required_partitions(spark, warehouse, monkeypatch):
    append(
        warehouse,
        INVENTORY,
        create_inventory_df(
            spark, (2025, 1, 5, 23), (2025, 1, 6), (2025, 3, 30, 23), (2025, 3, 31)
        ),
    )
    assert get_scanned_days(
        stock_age_fifo(spark, warehouse.folder.root, date(2025, 1, 7))
    ) == {"2025-01-05", "2025-01-06"}
    scanned_days = set()
    original_materialize = demand.materialize
    monkeypatch.setattr(
        demand,
        "materialize",
        lambda df: scanned_days.update(get_scanned_days(df))
        or original_materialize(df),
    )
    demand.forecast_product_demand(spark, warehouse.folder.root)
    assert scanned_days == {"2025-01-06", "2025-03-30"}
