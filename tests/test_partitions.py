"""Test merging each day's batches and detecting partitions with missing rows. All data corruption is simulated."""

import shutil
from datetime import UTC, date, datetime, timedelta

import pytest

from tests.compare import collect_sorted_rows
from tests.faults import FlakyArchive, FlakyWarehouse
from tests.samples import ABSENT, make_deliveries, messages, order, publish, stock, utc
from tests.test_loader import assert_archive_matches_tables
from tillstream.cli import EXIT_VERIFY_FAILED, main
from tillstream.ingest.evolution import add_columns
from tillstream.ingest.loader import BATCH_LOG, Loader
from tillstream.ingest.quarantine import replay_missing_keys
from tillstream.maintenance import archive_jobs, derived
from tillstream.maintenance.history import read_changes, roll_back
from tillstream.maintenance.layout import vacuum_superseded
from tillstream.maintenance.partitions import (
    BATCH_TABLES,
    DailyMerge,
    merge_loads,
    partition_health,
)
from tillstream.maintenance.queries import audit_partitions
from tillstream.model import INVENTORY, ORDER, REJECTS
from tillstream.sources.tables import Tables
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.supervision import RunLog

pytestmark = pytest.mark.side_by_side

FIRST, SECOND, THIRD = (date(2025, 4, day) for day in (1, 2, 3))


def load_stock(warehouse, day, hour, *events, archive=None):
    loader = Loader(warehouse, archive, tables=["inventory"], log_batches=False)
    events = events or [stock(inventory_id=f"{day} {hour}")]
    loader.load(messages(warehouse.spark, *events), utc(2025, 4, day, hour))


def count_partitions(warehouse, table):
    return len(warehouse.snapshot().partitions(table))


def test_merging_past_days_is_idempotent_and_preserves_rows(spark, warehouse):
    add_columns(warehouse, {"order": {"coupon": "string"}})
    events = [order(coupon="spring"), stock(), stock(), stock(timestamp=None), "{"]
    loader = Loader(warehouse, tables=["order", "inventory", "rejects"])
    tables = (ORDER, INVENTORY, REJECTS, BATCH_LOG)
    for day, hour in [(1, 8), (1, 16), (2, 8), (2, 16)]:
        loader.load(messages(spark, *events), utc(2025, 4, day, hour))

    def collect_table_rows():
        snapshot = warehouse.snapshot()
        return [
            collect_sorted_rows(snapshot.read(snapshot.widened(table)))
            for table in tables
        ]

    rows_before = collect_table_rows()
    assert [count_partitions(warehouse, table) for table in tables] == [4, 8, 4, 4]
    merge_loads(warehouse, before=SECOND)
    assert [count_partitions(warehouse, table) for table in tables] == [3, 6, 1, 3]
    merge_loads(warehouse, before=THIRD)
    assert [count_partitions(warehouse, table) for table in tables] == [2, 4, 1, 2]
    version = warehouse.snapshot().version
    merge_loads(warehouse, before=THIRD)
    assert (
        warehouse.snapshot().version == version and collect_table_rows() == rows_before
    )


def test_merged_files_are_not_rewritten_for_table_without_load_timestamp(
    spark, warehouse
):
    loader = Loader(warehouse, tables=["rejects"], log_batches=False)
    files = set()
    for merge_count in (1, 2):
        for _ in range(2):
            loader.load(messages(spark, "{"))
        merge_loads(warehouse)
        assert files < (files := set(warehouse.read(REJECTS).inputFiles()))
        assert (
            count_partitions(warehouse, REJECTS),
            warehouse.read(REJECTS).count(),
        ) == (merge_count, 2 * merge_count)


def test_change_feed_rollback_and_derived_tables_work_after_merge(spark, warehouse):
    def refresh_daily_movements():
        derived.refresh(
            warehouse, derived.DAILY_MOVEMENTS, Tables(spark, warehouse.folder.root)
        )
        return collect_sorted_rows(
            warehouse.read(derived.DAILY_MOVEMENTS), "movements", "net_change"
        )

    for day, hour in [(1, 8), (1, 16), (2, 8), (2, 16)]:
        load_stock(warehouse, day, hour)
    assert refresh_daily_movements() == [(4, -12)]
    merge_loads(warehouse, before=THIRD)
    assert refresh_daily_movements() == [(4, -12)]
    noon, now = utc(2025, 4, 2, 12), utc(2025, 4, 3)
    changes_df = read_changes(
        Tables(spark, warehouse.folder.root), INVENTORY, noon, now, now
    )
    assert collect_sorted_rows(changes_df, "inventory_id") == [("2 16",)]
    assert len({path.rpartition("/")[0] for path in changes_df.inputFiles()}) == 1
    roll_back(warehouse, noon, now)
    assert refresh_daily_movements() == [(3, -9)]


def test_merge_preserves_concurrent_load(spark, warehouse):
    class ConcurrentLoadWarehouse(Warehouse):
        def write_files(self, table, df):
            load_stock(warehouse, 1, 23)
            return super().write_files(table, df)

    for hour in (8, 16):
        load_stock(warehouse, 1, hour)
    merge_loads(ConcurrentLoadWarehouse(spark, warehouse.folder.root), before=SECOND)
    assert collect_sorted_rows(warehouse.read(INVENTORY), "inventory_id") == [
        ("1 16",),
        ("1 23",),
        ("1 8",),
    ]
    assert count_partitions(warehouse, INVENTORY) == 2


def test_failed_replay_resumes_after_quarantine_merge(spark, warehouse, tmp_path):
    loader = Loader(warehouse, tables=["rejects"], log_batches=False)
    archive = FlakyArchive(spark, tmp_path / "json")
    loader.load(messages(spark, order(status=ABSENT)))
    with pytest.raises(OSError, match="made-up failure"):
        replay_missing_keys(warehouse, archive, utc(2025, 4, 1))
    loader.load(messages(spark, order(order_id="later", status=ABSENT), "{"))
    merge_loads(warehouse)
    replay_missing_keys(warehouse, archive, utc(2025, 4, 2))
    loaded_orders = collect_sorted_rows(
        warehouse.read(ORDER), "load_timestamp", "order_id"
    )
    assert loaded_orders == [(utc(2025, 4, 1), "o1"), (utc(2025, 4, 2), "later")]
    assert collect_sorted_rows(warehouse.read(REJECTS), "reason") == [("malformed",)]
    assert_archive_matches_tables(archive, warehouse)


def test_vacuum_lists_superseded_folders_but_skips_in_progress_write(spark, warehouse):
    for hour in (8, 16):
        load_stock(warehouse, 1, hour)
    merge_loads(warehouse, before=SECOND)
    cutoff = datetime.now(UTC)
    other_warehouse = Warehouse(spark, warehouse.folder.root)
    uncommitted_folder = warehouse.write_files(
        INVENTORY, warehouse.read(INVENTORY)
    ).folder
    assert [
        uncommitted_folder in path
        for path in vacuum_superseded(other_warehouse, [INVENTORY], cutoff)
    ] == [False, False]
    assert len(vacuum_superseded(other_warehouse, [INVENTORY])) == 3


def test_failed_merge_is_logged_and_retried(spark, tmp_path):
    warehouse = FlakyWarehouse(spark, tmp_path / "warehouse", inventory=(3,))
    for hour in (8, 16):
        load_stock(warehouse, 1, hour)
    daily_merge = DailyMerge(warehouse)
    partition_counts = []
    for _ in range(3):
        daily_merge(SECOND)
        partition_counts.append(count_partitions(warehouse, INVENTORY))
    assert partition_counts == [2, 1, 1] and warehouse.attempts["inventory"] == 4
    assert collect_sorted_rows(RunLog(warehouse).failures(), "sink", "error") == [
        ("merge", "OSError: made-up failure")
    ]


def test_load_command_with_merge_daily_merges_past_days(warehouse, tmp_path):
    for hour in (8, 12, 16):
        load_stock(warehouse, 1, hour)
    target_args = f"--warehouse {tmp_path}/warehouse"
    for _ in range(2):
        publish(tmp_path / "topic", make_deliveries(stock()))
        source_args = f"--topic {tmp_path}/topic --checkpoint {tmp_path}/checkpoint"
        assert (
            main(
                f"load {source_args} {target_args} --tables inventory --merge-daily".split()
            )
            == 0
        )
    assert (
        count_partitions(warehouse, INVENTORY),
        warehouse.read(INVENTORY).count(),
    ) == (3, 5)
    assert (
        main(
            f"merge {target_args} --before {datetime.now(UTC).date() + timedelta(days=1)}".split()
        )
        == 0
    )
    load_days_df = (
        warehouse.read(INVENTORY).selectExpr("to_date(load_timestamp)").distinct()
    )
    assert count_partitions(warehouse, INVENTORY) == load_days_df.count()


def test_missing_files_are_detected_and_restored_from_archive(
    spark, warehouse, archive, tmp_path
):
    verify_args = f"verify --warehouse {tmp_path}/warehouse".split()
    assert partition_health(warehouse.snapshot(), BATCH_TABLES).isEmpty()
    load_stock(warehouse, 1, 8, stock(), stock(timestamp=None), archive=archive)
    assert main(verify_args) == 0

    shutil.rmtree(next(tmp_path.glob(f"warehouse/inventory/*/event_day={FIRST}")))
    assert main(verify_args) == EXIT_VERIFY_FAILED
    assert collect_sorted_rows(audit_partitions(spark, warehouse.folder.root)) == [
        ("inventory", None, 1, 1, 0, 0),
        ("inventory", FIRST, 1, 0, 1, 0),
    ]
    archive_jobs.restore_missing_records(warehouse, archive.read())
    assert (
        main(
            f"compact --warehouse {tmp_path}/warehouse --tables inventory --days {FIRST}".split()
        )
        == 0
    )
    assert main(verify_args) == 0 and warehouse.read(INVENTORY).count() == 2


def test_partition_health_counts_rows_in_wrong_partition(warehouse, tmp_path):
    load_stock(warehouse, 1, 8)
    (first_partition_dir,) = tmp_path.glob("warehouse/inventory/*/event_day=*")
    load_stock(warehouse, 2, 8, stock(), stock(timestamp="2025-04-02"))
    for index, path in enumerate(
        sorted(tmp_path.glob("warehouse/inventory/*/*/*.parquet"))
    ):
        if path.parent != first_partition_dir:
            shutil.copy(path, first_partition_dir / f"stray-{index}.parquet")
    health_df = partition_health(warehouse.snapshot(), [INVENTORY])
    assert collect_sorted_rows(
        health_df, "partition_day", "row_count", "misfiled_rows"
    ) == [(FIRST, 4, 2), (SECOND, 1, 0)]
