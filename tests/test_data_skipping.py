"""Tests that the table layout enables data skipping and shuffle-free joins."""

import json
import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests.compare import explain_plan, collect_sorted_rows, count_scanned_rows
from tests.samples import line_item, messages, order, stock, utc, write_export
from tests.test_warehouse import append
from tillstream.ingest.loader import Loader
from tillstream.maintenance.export import find_customer_records, export_customers
from tillstream.maintenance.history import read_changes
from tillstream.maintenance.layout import compact, import_tables
from tillstream.model import (
    BRIDGE,
    INVENTORY,
    ITEM,
    ORDER,
    USER_ACTIVITY,
    with_event_buckets,
)
from tillstream.operators.joins import MAX_PUSHDOWN_KEYS, filter_by_keys
from tillstream.period import NOW
from tillstream.plans.entities import join_event_details
from tillstream.plans.orders import order_lines
from tillstream.sources.tables import Tables

pytestmark = pytest.mark.side_by_side


def generate_table_rows(spark, table, count, **column_exprs):
    """Generate `count` rows from SQL expressions over the row number `id`. Unspecified columns are null."""
    return spark.range(count).selectExpr(
        *(f"{column_exprs.get(name, 'NULL')} AS {name}" for name in table.columns)
    )


def test_bucketed_join_scans_each_table_once_without_shuffle(
    spark, warehouse, awkward_dir
):
    source = Tables(spark, awkward_dir)
    tables = [table for table in with_event_buckets(3) if table.buckets]
    warehouse.create_tables(tables)
    import_tables(warehouse, source, tables)
    event = order(order_id="later", items=[line_item(), line_item()])
    Loader(warehouse, tables=[table.name for table in tables]).load(
        messages(spark, event)
    )
    compact(warehouse, [ITEM])
    with pytest.raises(ValueError, match="buckets cannot be changed"):
        warehouse.create_tables(with_event_buckets(4))

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    reader = Tables(session, warehouse.folder.root)
    details_df = join_event_details(reader.headers, reader.items, reader.addresses)
    for joined_df, expected_scans in (
        (order_lines(session, reader.root), 2),
        (details_df, 3),
    ):
        assert (
            "Exchange" not in explain_plan(joined_df)
            and len(re.findall(r"\) Scan parquet", explain_plan(joined_df)))
            == expected_scans
        )
    expected_df = join_event_details(source.headers, source.items, source.addresses)
    assert collect_sorted_rows(
        details_df.filter("NOT order_id <=> 'later'")
    ) == collect_sorted_rows(expected_df)
    assert (
        collect_sorted_rows(details_df.filter("order_id = 'later'"), "price", "city")
        == [(12.25, "Norport")] * 2
    )


def test_read_changes_skips_older_files(spark, warehouse):
    """All loads share one event day, so files can only be pruned by load day."""
    load_times = [
        utc(2025, 3, 25),
        utc(2025, 3, 27) - timedelta(microseconds=1),
        utc(2025, 3, 27),
        utc(2025, 3, 28),
    ]
    for load_time in load_times:
        Loader(warehouse, tables=["inventory"], log_batches=False).load(
            messages(spark, stock()), load_time
        )
    source = Tables(spark, warehouse.folder.root)
    for after, expected_file_times in [
        (load_times[1], load_times[1:]),
        (load_times[2], load_times[2:]),
        (utc(2025, 3, 29), []),
    ]:
        changes_df = read_changes(source, INVENTORY, after, NOW, NOW)
        assert collect_sorted_rows(changes_df, "load_timestamp") == [
            (load_time,) for load_time in load_times if load_time > after
        ]
        files = (
            pq.ParquetFile(path.removeprefix("file://")).read()
            for path in changes_df.inputFiles()
        )
        assert (
            sorted(file["load_timestamp"][0].as_py() for file in files)
            == expected_file_times
        )


def test_session_lookup_skips_row_groups_with_bloom_filters(spark, warehouse):
    """Files are sorted by user, so each spans the full range of session ids and min/max statistics prune nothing."""
    id_exprs = {"user_id": "md5(string(id % 977))", "session_id": "md5(string(-id))"}
    activity_df = generate_table_rows(
        spark,
        USER_ACTIVITY,
        60_000,
        **id_exprs,
        timestamp="timestamp_seconds(id % 20 * 86400)",
    )
    append(warehouse, USER_ACTIVITY, activity_df)

    def measure_scanned_rows(bloom_enabled):
        session = spark.newSession()
        session.conf.set("parquet.filter.bloom.enabled", bloom_enabled)
        matched_df = Tables(session, warehouse.folder.root).activity.filter(
            "session_id = md5('-4242')"
        )
        assert len(matched_df.collect()) == 1
        return count_scanned_rows(matched_df)

    assert (
        measure_scanned_rows(False) == 60_000
        and measure_scanned_rows(True) <= 60_000 / 5
    )


@pytest.mark.parametrize("count", [0, 12, MAX_PUSHDOWN_KEYS + 1])
def test_filter_by_keys_returns_all_matches_for_any_key_count(spark, count):
    df = spark.range(6000).selectExpr("nullif(string(id % 3000), '2999') AS key")
    keys_df = (
        spark.range(2 * count)
        .selectExpr("string(id div 2) AS key")
        .union(spark.sql("SELECT NULL"))
    )
    assert filter_by_keys(df, keys_df).count() == 2 * count


def test_customer_export_skips_most_unrelated_rows(spark, warehouse):
    for load_index in range(6):
        id_exprs = {
            name: f"md5(concat('{name}', {load_index} * 5000 + id))"
            for name in ("order_id", "batch_id")
        }
        with warehouse.update() as update:
            update.append(
                ORDER,
                generate_table_rows(
                    spark,
                    ORDER,
                    5000,
                    **id_exprs,
                    customer_id=f"md5(string({load_index} * 5000 + id))",
                ),
            )
            update.append(ITEM, generate_table_rows(spark, ITEM, 5000, **id_exprs))
    records = find_customer_records(
        Tables(spark, warehouse.folder.root),
        spark.sql("SELECT md5('7') AS customer_id"),
    )
    assert (
        len(records[ITEM].collect()) == 1
        and 0 < count_scanned_rows(records[ITEM], "item") <= 30_000 / 3
    )


def test_customer_export_includes_all_columns_and_excludes_shared_account_activity(
    spark, tmp_path
):
    header = {
        "order_id": "o1",
        "customer_id": "c1",
        "batch_id": "b1",
        "load_timestamp": utc(2025, 3, 1),
    }
    data_dir = write_export(
        tmp_path,
        order_header=[
            header,
            header,
            {**header, "order_id": None, "batch_id": "b2"},
            {"customer_id": "C1"},
        ],
        item=[
            {"item_id": "by order", "order_id": "o1", "batch_id": "header lost"},
            {"item_id": "by event", "batch_id": "b2"},
            {"item_id": "another's", "batch_id": "b3"},
        ],
        user_customer_bridge=[
            {BRIDGE.key: user, "user_id": user, "customer_id": customer}
            for user, customer in [
                ("own", "c1"),
                ("own", None),
                ("shared", "c1"),
                ("shared", "c2"),
            ]
        ],
        user_activity=[
            {USER_ACTIVITY.key: user, "user_id": user} for user in ("own", "shared")
        ],
    )
    customers_df = spark.createDataFrame(
        [("c1",), ("c1",), (None,)], "customer_id string"
    )
    export_customers(Tables(spark, data_dir), customers_df, str(tmp_path / "export"))
    entries = [
        json.loads(line)
        for (line,) in collect_sorted_rows(spark.read.text(str(tmp_path / "export")))
    ]
    assert sorted(
        (entry["table_name"], str(next(iter(entry["record"].values()))))
        for entry in entries
    ) == [
        ("item", "by event"),
        ("item", "by order"),
        ("order", "None"),
        ("order", "o1"),
        ("user_activity", "own"),
        ("user_customer_bridge", "own"),
        ("user_customer_bridge", "shared"),
    ]
    expected_record = (
        dict.fromkeys(ORDER.columns)
        | header
        | {"load_timestamp": "2025-03-01 00:00:00.000000+00:00"}
    )
    assert {
        "customer_id": "c1",
        "table_name": "order",
        "record": expected_record,
    } in entries
