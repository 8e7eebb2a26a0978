"""Test the write scope, input validation and idempotency of the maintenance jobs."""

import json
from datetime import date, timedelta

import pytest

from tests.compare import get_scanned_days, collect_sorted_rows
from tests.samples import activity, line_item, messages, order, stock, utc
from tillstream.ingest.loader import BATCH_LOG, Loader, with_message_identity
from tillstream.ingest.parsing import parse_accepted_events
from tillstream.maintenance import archive_jobs, derived
from tillstream.maintenance.history import (
    read_event_range,
    roll_back,
    rows_added_between,
    rows_as_of,
)
from tillstream.maintenance.layout import compact, import_tables
from tillstream.maintenance.queries import table_as_of
from tillstream.model import (
    INVENTORY,
    ITEM,
    LOADED_TABLES,
    ORDER,
    REJECTS,
    USER_ACTIVITY,
)
from tillstream.period import NOW
from tillstream.plans.orders import rebuild_order_events
from tillstream.sources.archive import Archive
from tillstream.sources.catalog import partition_day
from tillstream.sources.messages import read_lines
from tillstream.sources.tables import Tables
from tillstream.sources.warehouse import Warehouse

pytestmark = pytest.mark.side_by_side


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def collect_loaded_tables(warehouse):
    return [collect_sorted_rows(warehouse.read(table)) for table in LOADED_TABLES]


def get_changed_days(before, after, table):
    changes_df = after.log.changes(before.version).filter(
        f"table_name = '{table.name}'"
    )
    return {
        partition_day(partition)
        for (partition,) in collect_sorted_rows(changes_df, "partition")
    }


def test_time_travel_is_limited_to_retention_period(spark, tables, warehouse):
    cutoff = NOW - timedelta(days=7)
    too_old = cutoff - timedelta(microseconds=1)
    expected_df = tables.items.filter(f"load_timestamp <= '{cutoff}'")
    assert (
        table_as_of(spark, tables.root, "item", cutoff).count() == expected_df.count()
    )
    for invalid_call in (
        lambda: rows_as_of(tables.items, too_old, NOW),
        lambda: rows_as_of(tables.items, NOW),
        lambda: rows_added_between(tables.items, too_old, NOW, NOW),
        lambda: roll_back(warehouse, too_old, NOW),
    ):
        with pytest.raises(ValueError, match="more than 7 days"):
            invalid_call()


def test_union_of_adjacent_ranges_equals_full_range(tables):
    start, middle, end = (utc(2025, 3, day) for day in (25, 27, 29))
    union_df = rows_added_between(tables.items, start, middle, NOW).union(
        rows_added_between(tables.items, middle, end, NOW)
    )
    assert collect_sorted_rows(union_df) == collect_sorted_rows(
        rows_added_between(tables.items, start, end, NOW)
    )


def test_rollback_modifies_only_partitions_with_later_rows(spark, warehouse):
    loader = Loader(warehouse)
    loader.load(
        messages(spark, order(), stock(timestamp="2025-03-01"), stock(timestamp=None)),
        utc(2025, 3, 26),
    )
    partitions_before = warehouse.snapshot().partitions(INVENTORY)
    rows_before = collect_loaded_tables(warehouse)
    loader.load(
        messages(
            spark,
            order(),
            activity(),
            stock(timestamp="2025-03-02"),
            stock(timestamp=None),
        ),
        utc(2025, 3, 27),
    )
    for _ in range(2):
        roll_back(warehouse, utc(2025, 3, 26), NOW)
        assert warehouse.snapshot().version == 3
    assert collect_loaded_tables(warehouse) == rows_before
    assert warehouse.snapshot().partitions(INVENTORY) == partitions_before


def test_rewrites_preserve_message_ids_and_rollback_allows_reload(spark, warehouse):
    def collect_loaded_messages():
        return collect_sorted_rows(
            warehouse.read(with_message_identity(INVENTORY)),
            "message_id",
            "load_timestamp",
        )

    loader = Loader(warehouse, tables=[INVENTORY.name], once_per_message=True)
    events = [stock(inventory_id="i1"), stock(inventory_id="i2")]
    loader.load(messages(spark, events[0]), utc(2025, 3, 26))
    loader.load(messages(spark, *events), utc(2025, 3, 27))
    compact(warehouse)
    roll_back(warehouse, utc(2025, 3, 26), NOW)
    assert collect_loaded_messages() == [(0, utc(2025, 3, 26))]
    loader.load(messages(spark, *events), utc(2025, 3, 28))
    assert collect_loaded_messages() == [(0, utc(2025, 3, 26)), (1, utc(2025, 3, 28))]


def test_incremental_compaction_rewrites_only_partitions_with_new_rows(
    spark, warehouse
):
    loader = Loader(warehouse, tables=[ITEM.name, INVENTORY.name])
    resent_event = stock(timestamp="2025-03-01")
    untouched_event = stock(timestamp="2025-03-02")
    loader.load(
        messages(spark, order(), resent_event, untouched_event), utc(2025, 3, 26)
    )
    before = warehouse.snapshot()
    (first_partition,) = before.partitions(ITEM)
    for day in (27, 28):
        loader.load(messages(spark, order(), resent_event), utc(2025, 3, day))
    compact(warehouse, [ITEM, INVENTORY], loaded_after=utc(2025, 3, 26))
    after = warehouse.snapshot()
    assert get_changed_days(before, after, INVENTORY) == {"2025-03-01"}
    assert (
        collect_sorted_rows(after.read(INVENTORY), "load_timestamp")
        == [(utc(2025, 3, 26),)] * 2
    )
    assert len(after.partitions(ITEM)) == 2 and first_partition in after.partitions(
        ITEM
    )
    assert after.read(ITEM).count() == 3


def test_compaction_preserves_all_rejects_and_batch_log_rows(spark, warehouse):
    for day in (26, 27):
        Loader(warehouse, tables=[REJECTS.name]).load(
            messages(spark, "{"), utc(2025, 3, day)
        )
    compact(warehouse, [REJECTS, BATCH_LOG], loaded_after=utc(2025, 3, 25))
    snapshot = warehouse.snapshot()
    assert [
        (len(snapshot.partitions(table)), snapshot.read(table).count())
        for table in (REJECTS, BATCH_LOG)
    ] == [(1, 2)] * 2


def test_range_read_prunes_partitions(tables, warehouse):
    import_tables(warehouse, tables, [USER_ACTIVITY])
    activity_df = read_event_range(
        warehouse.snapshot(), USER_ACTIVITY, utc(2025, 3, 24, 1), utc(2025, 3, 26)
    )
    assert get_scanned_days(activity_df) == {"2025-03-24", "2025-03-25"}


def test_compaction_is_atomic_and_idempotent(spark, warehouse):
    class FailsOnItems(Warehouse):
        def write_files(self, table, df):
            if table is ITEM:
                raise OSError("made-up failure")
            return super().write_files(table, df)

    batch_df = messages(
        spark, order(items=[line_item(), line_item()]), stock(), activity()
    )
    for load_time in (utc(2025, 4, 2), utc(2025, 4, 2), utc(2025, 4, 3)):
        Loader(warehouse).load(batch_df, load_time)
    loaded_rows = collect_loaded_tables(warehouse)
    with pytest.raises(OSError, match="made-up failure"):
        compact(FailsOnItems(spark, warehouse.folder.root))
    assert collect_loaded_tables(warehouse) == loaded_rows

    compact(warehouse)
    compacted_rows = collect_loaded_tables(warehouse)
    assert [len(rows) for rows in compacted_rows] == [2, 4, 2, 1, 1]
    assert collect_sorted_rows(warehouse.read(INVENTORY), "load_timestamp") == [
        (utc(2025, 4, 2),)
    ]
    assert all(
        warehouse.read(table).selectExpr("input_file_name()").distinct().count() == 1
        for table in LOADED_TABLES
    )
    compact(warehouse)
    assert collect_loaded_tables(warehouse) == compacted_rows


def test_restores_warehouse_from_archive(spark, tables, warehouse, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    Loader(warehouse, archive).load(tables.topic.distinct())
    reconciliation_df = archive_jobs.reconcile(archive.read(), warehouse.read)
    assert set(collect_sorted_rows(reconciliation_df, "state")) == {("both",)}
    restored_warehouse = Warehouse(spark, str(tmp_path / "restored"))
    for _ in range(2):
        archive_jobs.restore_missing_records(restored_warehouse, archive.read())
        assert restored_warehouse.snapshot().version == 1
    assert collect_loaded_tables(restored_warehouse) == collect_loaded_tables(warehouse)


def test_restores_legacy_archive_with_one_record_per_file(spark, warehouse, tmp_path):
    # Synthetic objects: one with values that cannot be cast and no load timestamp, and one that is truncated.
    archive_dir = tmp_path / "archive/inventory/2025/03/01/00/00"
    archive_dir.mkdir(parents=True)
    (archive_dir / "a.json").write_text(
        json.dumps({"batch_id": "b", "quantity_change": 2.5, "reason": 7}, indent=4)
    )
    (archive_dir / "b.json").write_text('{\n    "batch_id": "c"')
    archive_jobs.restore_missing_records(
        warehouse,
        Archive(spark, str(tmp_path / "archive")).read(one_record_per_file=True),
        NOW,
    )
    assert collect_sorted_rows(
        warehouse.read(INVENTORY),
        "batch_id",
        "quantity_change",
        "reason",
        "load_timestamp",
    ) == [("b", None, "7", NOW)]
    assert collect_sorted_rows(
        warehouse.read(archive_jobs.DAMAGED_OBJECTS), "path"
    ) == [("inventory/2025/03/01/00/00/b.json",)]


def test_pack_preserves_records_and_is_deterministic(spark, tables, tmp_path):
    keyed_df = archive_jobs.with_record_keys(tables.archive_objects)
    output_dirs = [archive_jobs.pack(keyed_df, str(tmp_path)) for _ in range(2)]
    first_run, second_run = (
        collect_sorted_rows(spark.read.text(f"{output_dir}/records"), "value")
        for output_dir in output_dirs
    )
    original_rows = collect_sorted_rows(
        archive_jobs.deduplicate_uploads(keyed_df), "content"
    )
    assert first_run == second_run
    assert sorted(json.dumps(json.loads(text)) for (text,) in first_run) == sorted(
        json.dumps(json.loads(text)) for (text,) in original_rows
    )
    assert (
        spark.read.parquet(f"{output_dirs[0]}/damaged").count()
        == keyed_df.filter("table_name IS NULL").count()
        > 0
    )


def test_merge_moves_order_between_partitions_and_is_idempotent(
    spark, tables, warehouse
):
    derived.refresh(warehouse, derived.CURRENT_ORDERS, tables)
    before = warehouse.snapshot()
    dated_orders_df = before.read(derived.CURRENT_ORDERS).filter(
        "order_date IS NOT NULL"
    )
    order_id, old_date = dated_orders_df.select("order_id", "order_date").first()
    events_df = parse_accepted_events(
        messages(spark, order(order_id=order_id, order_date="2025-05-05")), "order"
    )
    for _ in range(2):
        with warehouse.update() as txn:
            derived.merge_order_events(txn, events_df)
    after = warehouse.snapshot()
    assert after.version == before.version + 1
    assert get_changed_days(before, after, derived.CURRENT_ORDERS) == {
        old_date.isoformat(),
        "2025-05-05",
    }
    merged_df = after.read(derived.CURRENT_ORDERS).filter(f"order_id = '{order_id}'")
    assert collect_sorted_rows(merged_df, "order_date", "action") == [
        (date(2025, 5, 5), "updated")
    ]


def test_refresh_rewrites_only_days_with_new_movements(spark, tables, warehouse):
    derived.refresh(warehouse, derived.DAILY_MOVEMENTS, tables)
    before = warehouse.snapshot()
    events_df = parse_accepted_events(
        messages(
            spark,
            stock(timestamp="2025-03-25"),
            stock(inventory_id="new", timestamp=None),
        ),
        "inventory",
    )
    with warehouse.update() as txn:
        assert derived.add_movements(txn, events_df) == {"2025-03-25", None}
    assert get_changed_days(before, warehouse.snapshot(), derived.DAILY_MOVEMENTS) == {
        "2025-03-25",
        None,
    }
    summary_rows = collect_sorted_rows(warehouse.read(derived.DAILY_MOVEMENTS))
    with warehouse.update() as txn:
        assert derived.add_movements(txn, events_df) == set()
    assert collect_sorted_rows(warehouse.read(derived.DAILY_MOVEMENTS)) == summary_rows


def test_derived_tables_refresh_incrementally(spark, warehouse):
    def refresh_derived_tables():
        for table in (derived.CURRENT_ORDERS, derived.DAILY_MOVEMENTS):
            derived.refresh(warehouse, table, Tables(spark, warehouse.folder.root))

    loader = Loader(warehouse, tables=["order", "inventory"])
    loader.load(
        messages(spark, order(), order(order_id="o3"), stock()), utc(2025, 4, 2)
    )
    refresh_derived_tables()
    new_events = [
        order(order_id="o2"),
        order(status="shipped"),
        stock(),
        stock(inventory_id="i2"),
    ]
    loader.load(messages(spark, *new_events), utc(2025, 4, 3))
    refresh_derived_tables()
    version = warehouse.snapshot().version
    refresh_derived_tables()
    assert warehouse.snapshot().version == version
    assert collect_sorted_rows(
        warehouse.read(derived.CURRENT_ORDERS), "order_id", "status", "action"
    ) == [
        ("o1", "shipped", "updated"),
        ("o2", "pending", "inserted"),
        ("o3", "pending", "kept"),
    ]
    assert collect_sorted_rows(
        warehouse.read(derived.DAILY_MOVEMENTS),
        "movements",
        "net_change",
        "new_movements",
    ) == [(2, -6, 1)]


@pytest.mark.parametrize(
    "table",
    [derived.CURRENT_ORDERS, derived.DAILY_MOVEMENTS],
    ids=lambda table: table.name,
)
def test_refresh_after_rollback_matches_full_rebuild(spark, warehouse, tmp_path, table):
    def refresh_and_collect(target):
        derived.refresh(target, table, Tables(spark, warehouse.folder.root))
        return collect_sorted_rows(target.read(table).drop("action", "new_movements"))

    source_table = ORDER if table is derived.CURRENT_ORDERS else INVENTORY
    loader = Loader(warehouse, tables=[source_table.name], log_batches=False)
    good_events = [
        order(),
        order(order_id="undated", order_date=None),
        stock(),
        stock(timestamp=None),
    ]
    loader.load(messages(spark, *good_events), utc(2025, 3, 26))
    baseline_rows = refresh_and_collect(warehouse)
    bad_events = [
        order(status="bad", order_date="2025-05-05"),
        order(order_id="undated", order_date=None, status="bad"),
    ]
    bad_events += [
        order(order_id="o2"),
        stock(),
        stock(inventory_id="i2"),
        stock(reason="bad", timestamp="2025-05-05"),
    ]
    loader.load(messages(spark, *bad_events), utc(2025, 3, 27))
    assert refresh_and_collect(warehouse) != baseline_rows
    roll_back(warehouse, utc(2025, 3, 26), NOW)
    assert refresh_and_collect(warehouse) == baseline_rows

    loader.load(messages(spark, *bad_events[2:5]), utc(2025, 3, 28))
    compact(warehouse, [source_table])
    assert (
        baseline_rows
        != refresh_and_collect(warehouse)
        == refresh_and_collect(Warehouse(spark, str(tmp_path / "fresh")))
    )
    version = warehouse.snapshot().version
    refresh_and_collect(warehouse)
    assert warehouse.snapshot().version == version


def test_rollback_preserves_rows_merged_directly_from_topic(spark, warehouse):
    def refresh_derived_tables():
        for table in derived_tables:
            derived.refresh(warehouse, table, Tables(spark, warehouse.folder.root))

    derived_tables = (derived.CURRENT_ORDERS, derived.DAILY_MOVEMENTS)
    Loader(warehouse, tables=["order", "inventory"]).load(
        messages(spark, order(), stock()), utc(2025, 3, 27)
    )
    refresh_derived_tables()
    with warehouse.update() as txn:
        for table in derived_tables:
            derived.merge_messages(
                table,
                messages(spark, order(order_id="o2"), stock(quantity_change=9)),
                txn,
            )
    roll_back(warehouse, utc(2025, 3, 26), NOW)
    refresh_derived_tables()
    assert collect_sorted_rows(warehouse.read(derived.CURRENT_ORDERS), "order_id") == [
        ("o2",)
    ]
    assert collect_sorted_rows(
        warehouse.read(derived.DAILY_MOVEMENTS),
        "movements",
        "net_change",
        "new_movements",
    ) == [(1, 9, 1)]


def test_rebuilt_order_events_round_trip(spark, awkward_dir, tmp_path):
    rebuilt_df = rebuild_order_events(spark, awkward_dir, str(tmp_path / "events"))
    assert collect_sorted_rows(
        parse_accepted_events(read_lines(spark, tmp_path / "events")),
        *rebuilt_df.columns,
    ) == collect_sorted_rows(rebuilt_df)
