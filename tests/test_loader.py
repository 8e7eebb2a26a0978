"""Test the loader across batches, failures and reruns. The malformed payloads are synthetic."""

import gzip
import json
import re
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import collect_sorted_rows
from tests.samples import (
    ABSENT,
    UUID_PATTERN,
    activity,
    to_arrow_table,
    make_deliveries,
    line_item,
    messages,
    order,
    payload,
    publish,
    stock,
    utc,
)
from tillstream.ingest.bridge import INCOMPLETE_LINKS, merge_links
from tillstream.ingest.loader import Loader, RejectedMessageError
from tillstream.ingest.quarantine import replay_missing_keys
from tillstream.maintenance.archive_jobs import restore_missing_records
from tillstream.model import BRIDGE, ITEM, LOADED_TABLES, ORDER, REJECTS, to_ddl
from tillstream.operators.groups import union_all
from tillstream.sources.archive import RECORDS_PER_FILE, Archive
from tillstream.sources.messages import (
    kafka_records_to_messages,
    read_lines,
    read_topic,
    repartition_small_input,
    stream_topic,
)
from tillstream.sources.tables import Tables
from tillstream.sources.warehouse import Transaction, Warehouse
from tillstream.streaming.microbatch import SEEN_MESSAGES

pytestmark = pytest.mark.side_by_side

MIXED_EVENTS = (
    order(items=[line_item(), line_item()]),
    stock(timestamp=None),
    activity(),
    b"\xff",
    order(event_type="refund"),
)
ROW_COUNTS_PER_LOAD = {
    "order": 1,
    "item": 2,
    "shipping_address": 1,
    "inventory": 1,
    "user_activity": 1,
    "rejects": 1,
}


def get_row_counts(warehouse):
    snapshot = warehouse.snapshot()
    return dict(
        union_all(
            snapshot.read(name).selectExpr(f"'{name}' AS name", "count(*)")
            for name in ROW_COUNTS_PER_LOAD
        ).collect()
    )


def expected_row_counts(num_loads):
    return {name: num_loads * count for name, count in ROW_COUNTS_PER_LOAD.items()}


def catch_up(loader, tmp_path, checkpoint="checkpoint"):
    stream_df = stream_topic(loader.warehouse.spark, tmp_path / "topic", batch_files=1)
    loader.start(stream_df, tmp_path / checkpoint).awaitTermination()


def assert_archive_matches_tables(archive, warehouse):
    for table in LOADED_TABLES:
        records_df = archive.read().filter(f"startswith(path, '{table.name}/')")
        parsed_df = records_df.selectExpr(
            f"inline(array(from_json(content, '{to_ddl(table.columns)}')))"
        )
        assert collect_sorted_rows(parsed_df) == collect_sorted_rows(
            warehouse.read(table), *table.columns
        )


def test_loads_every_delivery_and_appends_with_new_checkpoint(
    warehouse, archive, tmp_path
):
    start_time = datetime.now(UTC) - timedelta(seconds=1)
    publish(tmp_path / "topic", make_deliveries(*MIXED_EVENTS))
    publish(tmp_path / "topic", make_deliveries(*MIXED_EVENTS))
    catch_up(Loader(warehouse, archive), tmp_path)
    assert get_row_counts(warehouse) == expected_row_counts(2)
    for source_file, batch_id, load_time in collect_sorted_rows(
        warehouse.read(ORDER), "source_file", "batch_id", "load_timestamp"
    ):
        assert start_time <= load_time <= datetime.now(UTC) and re.fullmatch(
            UUID_PATTERN, batch_id
        )
        assert (
            source_file
            == f"order_{load_time:%Y%m%d%H%M%S}{load_time.second % 10}{load_time.microsecond // 1000:03d}"
        )
    catch_up(Loader(warehouse, archive), tmp_path, "another")
    assert get_row_counts(warehouse) == expected_row_counts(4)
    assert_archive_matches_tables(archive, warehouse)


class FailsOnItemsWarehouse(Warehouse):
    def write_files(self, table, df):
        if table.name == "item":
            raise OSError("made-up failure")
        return super().write_files(table, df)


class FailsAfterCommitWarehouse(Warehouse):
    def _commit(self, txn, written):
        super()._commit(txn, written)
        raise OSError("made-up failure")


class FailsOnItemsArchive(Archive):
    def _write_table(self, table, *args):
        if table.name == "item":
            raise OSError("made-up failure")
        super()._write_table(table, *args)


@pytest.mark.parametrize(
    ("warehouse_type", "archive_type", "loads_visible"),
    [
        (FailsOnItemsWarehouse, Archive, 1),
        (Warehouse, FailsOnItemsArchive, 1),
        (FailsAfterCommitWarehouse, Archive, 2),
    ],
)
def test_restart_after_failure_writes_exactly_once(
    spark, warehouse, archive, tmp_path, warehouse_type, archive_type, loads_visible
):
    publish(tmp_path / "topic", make_deliveries(*MIXED_EVENTS))
    catch_up(Loader(warehouse, archive), tmp_path)
    publish(tmp_path / "topic", make_deliveries(*MIXED_EVENTS, first_id=10))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        catch_up(
            Loader(
                warehouse_type(spark, warehouse.folder.root),
                archive_type(spark, archive.folder.root),
            ),
            tmp_path,
        )
    assert get_row_counts(warehouse) == expected_row_counts(loads_visible)

    for _ in range(2):
        catch_up(Loader(warehouse, archive), tmp_path)
    assert (
        get_row_counts(warehouse) == expected_row_counts(2)
        and warehouse.snapshot().version == 2
    )
    assert_archive_matches_tables(archive, warehouse)


def test_retried_named_load_writes_to_each_sink_once(spark, warehouse, archive):
    with pytest.raises(OSError, match="made-up failure"):
        Loader(FailsOnItemsWarehouse(spark, warehouse.folder.root), archive).load(
            messages(spark, *MIXED_EVENTS), name="nightly"
        )
    assert archive.read().count() == 6
    Loader(warehouse, archive).load(messages(spark, *MIXED_EVENTS), name="nightly")
    restore_missing_records(warehouse, archive.read())
    assert (
        get_row_counts(warehouse) == expected_row_counts(1)
        and archive.read().count() == 6
    )


def test_retried_replay_writes_to_each_sink_once_despite_new_rejects(
    spark, warehouse, archive
):
    Loader(warehouse).load(messages(spark, order(status=ABSENT)))
    with pytest.raises(OSError, match="made-up failure"):
        replay_missing_keys(
            FailsOnItemsWarehouse(spark, warehouse.folder.root), archive
        )
    Loader(warehouse).load(messages(spark, stock(reason=ABSENT)))
    replay_missing_keys(warehouse, archive)
    restore_missing_records(warehouse, archive.read())
    assert (
        list(get_row_counts(warehouse).values()) == [1, 1, 1, 1, 0, 0]
        and archive.read().count() == 4
    )


def test_archive_completes_partial_write(spark, archive, tmp_path):
    items_df = spark.createDataFrame(
        to_arrow_table("item", [{"item_id": item_id} for item_id in "aabc"])
    )
    archive.write({ITEM: items_df.limit(1)}, utc(2025, 4, 1), "load")
    (success_marker,) = tmp_path.rglob("_SUCCESS")
    # Simulate a job that crashed while committing its output files.
    success_marker.unlink()
    staging_dir = (
        success_marker.parent / "_temporary/0/task_202504010000000000_0000_m_000001"
    )
    staging_dir.mkdir(parents=True)
    (staging_dir / "part-00001.txt").write_text('{"item_id": "b"}\n')
    for _ in range(2):
        archive.write({ITEM: items_df}, utc(2025, 4, 1), "load")
    assert sorted(
        json.loads(content)["item_id"]
        for (content,) in collect_sorted_rows(archive.read(), "content")
    ) == [*"aabc"]


def test_archive_splits_large_load_into_bounded_compressed_files(
    spark, archive, tmp_path
):
    row_count = RECORDS_PER_FILE + 1
    column_exprs = {"item_id": "md5(string(id))", "quantity": "id"}
    items_df = spark.range(0, row_count, 1, 1).selectExpr(
        *(f"{column_exprs.get(name, 'NULL')} AS {name}" for name in ITEM.columns)
    )
    archive.write({ITEM: items_df}, utc(2025, 4, 1), "load")
    files = list(tmp_path.rglob("part-*"))
    lines_per_file = [gzip.decompress(file.read_bytes()).splitlines() for file in files]
    assert sorted(map(len, lines_per_file)) == [1, RECORDS_PER_FILE]
    assert sorted(
        json.loads(line)["quantity"] for lines in lines_per_file for line in lines
    ) == list(range(row_count))
    record_count, uncompressed_bytes = (
        archive.read().selectExpr("count(*)", "sum(octet_length(content))").first()
    )
    assert (
        record_count == row_count
        and sum(file.stat().st_size for file in files) < uncompressed_bytes / 4
    )


def test_archive_completes_partial_uncompressed_write(spark, archive, tmp_path):
    items_df = spark.createDataFrame(
        to_arrow_table("item", [{"item_id": item_id} for item_id in "aabc"])
    )
    archive.write(
        {ITEM: items_df.filter("item_id = 'a'").limit(1)}, utc(2025, 4, 1), "load"
    )
    (success_marker,) = tmp_path.rglob("_SUCCESS")
    success_marker.unlink()
    for file in list(success_marker.parent.glob("part-*.gz")):
        file.with_suffix("").write_bytes(gzip.decompress(file.read_bytes()))
        file.unlink()
    archive.write({ITEM: items_df}, utc(2025, 4, 1), "load")
    assert {file.suffix for file in success_marker.parent.rglob("part-*")} == {
        ".txt",
        ".gz",
    }
    assert sorted(
        json.loads(content)["item_id"]
        for (content,) in collect_sorted_rows(archive.read(), "content")
    ) == [*"aabc"]


def test_once_per_message_drops_redeliveries_across_restarts(
    spark, warehouse, tmp_path
):
    for batch in (
        make_deliveries(*MIXED_EVENTS) * 2,
        make_deliveries(*MIXED_EVENTS) + make_deliveries(*MIXED_EVENTS, first_id=10),
        make_deliveries(*MIXED_EVENTS),
    ):
        publish(tmp_path / "topic", batch)
        catch_up(
            Loader(Warehouse(spark, warehouse.folder.root), once_per_message=True),
            tmp_path,
        )
    assert get_row_counts(warehouse) == expected_row_counts(2)


def test_once_per_message_caches_new_messages_only_after_parsing(
    spark, warehouse, monkeypatch
):
    cached_columns = []
    original_keep = Transaction.keep
    monkeypatch.setattr(
        Transaction,
        "keep",
        lambda txn, df: cached_columns.append(df.columns) or original_keep(txn, df),
    )
    for _ in range(2):
        Loader(warehouse, once_per_message=True).load(messages(spark, *MIXED_EVENTS))
    # The second load also caches its raw deliveries, because it needs their dates to look up seen messages.
    assert ["outcome" in columns for columns in cached_columns] == [True, False, True]
    assert get_row_counts(warehouse) == expected_row_counts(1)


@pytest.mark.parametrize(
    ("tables", "log_batches"),
    [
        (list(ROW_COUNTS_PER_LOAD), True),
        (["inventory", "item"], False),
        (["inventory"], False),
    ],
)
def test_once_per_message_tracks_edge_case_and_skipped_messages(
    spark, warehouse, tables, log_batches
):
    null_columns = ("message_id", "publish_time", "payload")
    rows_with_nulls = [
        {**row, name: None}
        for name, row in zip(
            null_columns, make_deliveries(*[stock()] * 3, first_id=10), strict=True
        )
    ]
    duplicate_id_rows = make_deliveries(stock(inventory_id="another"), first_id=1)
    deliveries = make_deliveries(*MIXED_EVENTS) + rows_with_nulls + duplicate_id_rows
    loader = Loader(
        warehouse, tables=tables, once_per_message=True, log_batches=log_batches
    )
    for batch in (
        deliveries * 2,
        [],
        deliveries + make_deliveries(stock(inventory_id="too late"), first_id=1),
    ):
        loader.load(spark.createDataFrame(to_arrow_table("topic_message", batch)))
    assert collect_sorted_rows(
        warehouse.read("inventory"), "message_id", "inventory_id"
    ) == [(None, "i1"), (1, "another"), (1, "i1"), (11, "i1")]
    assert [
        message_id
        for (message_id,) in collect_sorted_rows(
            warehouse.read(SEEN_MESSAGES), "message_id"
        )
    ] == [None, 0, 1, 1, 2, 3, 4, 11, 12]


def test_archive_read_filters_by_load_date(spark, warehouse, archive):
    for day in (1, 2):
        Loader(warehouse, archive, tables=["inventory"]).load(
            messages(spark, stock()), utc(2025, 5, day, 23, 59)
        )
    [(path,)] = collect_sorted_rows(
        archive.read(days=[date(2025, 5, 2), date(2025, 5, 3)]), "path"
    )
    assert path.startswith("inventory/2025/05/02/23/59/inventory_20250502235900")


def test_single_row_group_file_is_repartitioned_across_all_cores(
    spark, tmp_path, settings
):
    publish(
        tmp_path / "topic",
        make_deliveries(*(stock(inventory_id=str(i)) for i in range(2000))),
    )
    settings({"spark.sql.files.openCostInBytes": "1"})
    partition_ids_df = (
        repartition_small_input(read_topic(spark, tmp_path / "topic"))
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids_df.count() >= spark.sparkContext.defaultParallelism


def test_backfill_loads_each_file_once(spark, warehouse, archive, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    lines = b"\n".join(map(payload, MIXED_EVENTS)) + b"\n\n"
    (input_dir / "a.jsonl").write_bytes(lines + lines.replace(b"\n", b"\r\n"))
    assert read_lines(spark, input_dir).count() == 2 * len(MIXED_EVENTS)
    for _ in range(2):
        Loader(warehouse, archive).backfill(str(input_dir))
    assert get_row_counts(warehouse) == expected_row_counts(2)
    assert (
        collect_sorted_rows(warehouse.read(REJECTS), "reason", "payload")
        == [("malformed", b"\xff")] * 2
    )
    (input_dir / "b.jsonl").write_bytes(lines)
    Loader(warehouse, archive).backfill(str(input_dir))
    assert get_row_counts(warehouse) == expected_row_counts(3)
    assert_archive_matches_tables(archive, warehouse)


def test_backfill_loads_gzipped_and_uncompressed_files(warehouse, archive, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    lines = b"\n".join(map(payload, MIXED_EVENTS)) + b"\n\n"
    (input_dir / "a.jsonl").write_bytes(lines)
    (input_dir / "b.jsonl.gz").write_bytes(gzip.compress(lines + lines))
    for _ in range(2):
        Loader(warehouse, archive).backfill(str(input_dir))
    assert get_row_counts(warehouse) == expected_row_counts(3)
    assert (
        collect_sorted_rows(warehouse.read(REJECTS), "reason", "payload")
        == [("malformed", b"\xff")] * 3
    )
    assert_archive_matches_tables(archive, warehouse)


def test_strict_mode_fails_before_writing(spark, warehouse, archive):
    with pytest.raises(
        RejectedMessageError, match="message 1 is rejected: missing_key status"
    ):
        Loader(warehouse, archive, strict=True).load(
            messages(spark, order(), order(status=ABSENT))
        )
    assert warehouse.snapshot().version == 0 and archive.read().count() == 0
    Loader(warehouse, strict=True).load(messages(spark, order(), {}))
    assert warehouse.read(ORDER).count() == 1


def test_unknown_table_raises(warehouse):
    with pytest.raises(ValueError, match="unknown table 'orders'"):
        Loader(warehouse, tables=["orders"])


def test_loads_in_same_second_share_archive_directory(spark, warehouse, archive):
    for load_name in ("first", "second", "second"):
        Loader(warehouse, archive).load(
            messages(spark, order()), utc(2025, 2, 8, 13, 9, 7), load_name
        )
    paths = [
        path
        for (path,) in collect_sorted_rows(archive.read(), "path")
        if path.startswith("order/")
    ]
    assert len(paths) == warehouse.read(ORDER).count() == 2
    assert all(
        path.startswith("order/2025/02/08/13/09/order_20250208130907") for path in paths
    )


def test_archive_defaults_missing_load_timestamp_to_current_time(
    spark, archive, awkward_dir
):
    start_time = datetime.now(UTC)
    archive.write({ORDER: Tables(spark, awkward_dir).headers.drop("load_timestamp")})
    path, _, content = archive.read().first()
    load_time = datetime.fromisoformat(json.loads(content)["load_timestamp"])
    assert start_time <= load_time <= datetime.now(UTC) and path.startswith(
        f"order/{load_time:%Y/%m/%d/%H/%M}/"
    )


def test_loads_kafka_records(spark, warehouse):
    records = [(0, 5, payload(order())), (1, 5, payload(order())), (1, 6, None)]
    kafka_df = spark.createDataFrame(
        records, "partition int, offset bigint, value binary"
    ).selectExpr("*", "now() AS timestamp")
    Loader(warehouse, once_per_message=True).load(kafka_records_to_messages(kafka_df))
    assert collect_sorted_rows(
        warehouse.read("order"), "bus_partition", "bus_offset"
    ) == [(0, 5), (1, 5)]
    assert collect_sorted_rows(
        warehouse.read("rejects"), "bus_partition", "bus_offset"
    ) == [(1, 6)]


def test_replay_loads_each_recovered_message_once(spark, warehouse):
    invalid_df = messages(
        spark,
        order(status=ABSENT, shipping_address=ABSENT),
        stock(reason=ABSENT, quantity_change="x"),
        "{",
    )
    for _ in range(2):
        Loader(warehouse).load(invalid_df)
        replay_missing_keys(warehouse)
    version = warehouse.snapshot().version
    replay_missing_keys(warehouse)
    assert warehouse.snapshot().version == version
    assert collect_sorted_rows(warehouse.read(ORDER), "order_id", "status") == [
        ("o1", None)
    ]
    assert collect_sorted_rows(
        warehouse.read("shipping_address"), "order_id", "street"
    ) == [("o1", None)]
    assert set(
        collect_sorted_rows(warehouse.read(REJECTS), "message_id", "reason", "fields")
    ) == {(1, "bad_type", "quantity_change"), (2, "malformed", None)}


def test_merge_links_is_idempotent(spark, warehouse):
    existing_rows = [
        ("b2", "u", "c"),
        ("b1", "u", "c"),
        (None, "U", "c"),
        ("b3", None, "c"),
    ]
    with warehouse.update() as txn:
        txn.append(BRIDGE, spark.createDataFrame(existing_rows, to_ddl(BRIDGE.columns)))
    links_df = spark.createDataFrame(
        [("u", "c"), ("a|b", "c"), ("a", "b|c"), ("a", "b|c"), ("u", None)],
        "user_id string, customer_id string",
    )
    for _ in range(2):
        merge_links(warehouse, links_df)
        assert warehouse.snapshot().version == 2
    bridge_ids = {
        (user, customer): key
        for key, user, customer in collect_sorted_rows(warehouse.read(BRIDGE))
    }
    assert bridge_ids.pop(("u", "c")) == "b1"
    assert len(set(bridge_ids.values())) == 3 and all(
        re.fullmatch(UUID_PATTERN, key) for key in bridge_ids.values()
    )
    assert collect_sorted_rows(warehouse.read(INCOMPLETE_LINKS)) == [
        (None, "u", None),
        ("b3", None, "c"),
    ]
