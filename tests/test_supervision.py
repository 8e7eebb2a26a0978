"""Tests for automatic stream recovery and logging, using injected failures and synthetic malformed payloads."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pytest

from tests.compare import collect_sorted_rows
from tests.faults import FlakyArchive, FlakyWarehouse, HangingWarehouse
from tests.samples import ABSENT, PUBLISH_TIME, make_deliveries, order, publish, stock
from tests.test_loader import (
    MIXED_EVENTS,
    ROW_COUNTS_PER_LOAD,
    assert_archive_matches_tables,
    get_row_counts,
    expected_row_counts,
)
from tillstream.ingest.loader import Loader, RejectedMessageError, read_batch_log
from tillstream.sources.messages import stream_topic
from tillstream.streaming.microbatch import StreamFailure, start_stream
from tillstream.streaming.orders import OrderTotals
from tillstream.streaming.supervision import Backoff, RunLog, supervise

pytestmark = pytest.mark.side_by_side


def create_topic_stream(spark, tmp_path, *batches):
    for batch_index, events in enumerate(batches):
        publish(
            tmp_path / "topic", make_deliveries(*events, first_id=100 * batch_index)
        )
    return stream_topic(spark, tmp_path / "topic", batch_files=1), str(
        tmp_path / "checkpoint"
    )


def test_retries_failed_sinks_and_writes_and_logs_rows_exactly_once(spark, tmp_path):
    start_time = datetime.now(UTC)
    warehouse = FlakyWarehouse(spark, tmp_path / "warehouse", item=(1, 2))
    archive = FlakyArchive(spark, tmp_path / "json")
    Loader(warehouse, archive).run(
        *create_topic_stream(spark, tmp_path, MIXED_EVENTS, MIXED_EVENTS),
        backoff=Backoff(first=0.01),
    )
    assert get_row_counts(warehouse) == expected_row_counts(2)
    assert_archive_matches_tables(archive, warehouse)
    assert len(list(tmp_path.glob("warehouse/order/write_id=*"))) == 2

    failures_df = RunLog(warehouse).failures()
    assert collect_sorted_rows(
        failures_df, "in_a_row", "sink", "batch", "pause_seconds", "error"
    ) == [
        (attempt, sink, 0, 0.01 * attempt, "OSError: made-up failure")
        for attempt, sink in [(1, "archive"), (1, "item"), (2, "item")]
    ]
    assert all(
        start_time < failed_at < datetime.now(UTC)
        for (failed_at,) in collect_sorted_rows(failures_df, "failed_at")
    )
    batch_log_df = read_batch_log(warehouse)
    assert collect_sorted_rows(
        batch_log_df, "batch", "sink", "row_count", "messages", "ignored"
    ) == [
        (batch_id, sink, count, 5, 1)
        for batch_id in (0, 1)
        for sink, count in sorted({**ROW_COUNTS_PER_LOAD, "archive": 6}.items())
    ]
    for load_timestamp, lag, duration in collect_sorted_rows(
        batch_log_df, "load_timestamp", "lag_seconds", "seconds"
    ):
        assert (
            lag
            == pytest.approx((load_timestamp - PUBLISH_TIME).total_seconds(), abs=1e-3)
            and duration > 0
        )


def test_retries_only_failed_writes_within_batch(spark, tmp_path):
    batch_ids = []

    class RecordingLoader(Loader):
        def _load_batch(self, messages, update):
            batch_ids.append(update.load.number)
            super()._load_batch(messages, update)

    null_field_messages = [
        {**make_deliveries(stock())[0], field: None}
        for field in ("message_id", "publish_time", "payload")
    ]
    publish(
        tmp_path / "topic", make_deliveries(*MIXED_EVENTS) * 2 + null_field_messages
    )
    warehouse = FlakyWarehouse(spark, tmp_path / "warehouse", item=(1, 2, 4))
    archive = FlakyArchive(spark, tmp_path / "json")
    RecordingLoader(warehouse, archive).run(
        *create_topic_stream(spark, tmp_path, MIXED_EVENTS, []),
        backoff=Backoff(first=0.01),
    )
    assert batch_ids == [0, 1, 2]
    assert warehouse.attempts == {
        **dict.fromkeys(ROW_COUNTS_PER_LOAD, 2),
        "item": 5,
        "load_batch": 3,
    }
    assert get_row_counts(warehouse) == expected_row_counts(3) | {
        "inventory": 5,
        "rejects": 4,
    }
    assert_archive_matches_tables(archive, warehouse)
    assert collect_sorted_rows(RunLog(warehouse).failures(), "sink", "in_a_row") == [
        ("archive", 1),
        ("item", 1),
        ("item", 1),
        ("item", 2),
    ]


def test_persistent_write_failure_restarts_batch_at_max_backoff_and_raises_at_retry_limit(
    spark, tmp_path
):
    warehouse = FlakyWarehouse(spark, tmp_path / "warehouse", item=range(1, 10))
    with pytest.raises(OSError, match="made-up failure"):
        Loader(warehouse).run(
            *create_topic_stream(spark, tmp_path, [order()]),
            backoff=Backoff(0.01, 0.04, retries=3),
        )
    assert (warehouse.attempts["item"], warehouse.attempts["order"]) == (4, 2)
    assert collect_sorted_rows(
        RunLog(warehouse).failures(), "in_a_row", "sink", "pause_seconds"
    ) == [(1, "item", 0.01), (2, "item", 0.02), (3, "item", 0.04), (4, "item", None)]
    assert warehouse.snapshot().version == 0 and not any(
        tmp_path.glob("warehouse/order/write_id=*")
    )


def test_non_transient_write_error_is_not_retried(spark, warehouse, tmp_path):
    def failing_write(table, rows):
        raise ValueError("made-up misfit")

    warehouse.write_files = failing_write
    with pytest.raises(ValueError, match="made-up misfit"):
        Loader(warehouse, tables=["inventory"], log_batches=False).run(
            *create_topic_stream(spark, tmp_path, [stock()])
        )
    assert collect_sorted_rows(
        RunLog(warehouse).failures(), "in_a_row", "sink", "pause_seconds"
    ) == [(1, "inventory", None)]


def test_loader_exits_cleanly_when_stopped_during_backoff(spark, tmp_path):
    warehouse = FlakyWarehouse(spark, tmp_path / "warehouse", item=[1])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            Loader(warehouse).run,
            *create_topic_stream(spark, tmp_path, [order()]),
            None,
            Backoff(first=120),
        )
        while not (
            any(tmp_path.glob("warehouse/logs/failures/*.json")) or future.done()
        ):
            time.sleep(0.2)
        spark.streams.get(RunLog(warehouse).failures().first().source).stop()
    assert (
        future.result() is None
        and RunLog(warehouse).failures().count() == warehouse.attempts["item"] == 1
    )
    assert warehouse.snapshot().version == 0 and not any(
        tmp_path.glob("warehouse/order/write_id=*")
    )


def test_hung_write_is_cancelled_and_retried(spark, archive, tmp_path):
    warehouse = HangingWarehouse(spark, str(tmp_path / "warehouse"))
    start_time = time.monotonic()
    Loader(warehouse, archive).run(
        *create_topic_stream(spark, tmp_path, MIXED_EVENTS),
        backoff=Backoff(first=0.01, batch_timeout=30),
    )
    assert time.monotonic() - start_time < 300 and get_row_counts(
        warehouse
    ) == expected_row_counts(1)
    assert_archive_matches_tables(archive, warehouse)
    failures = collect_sorted_rows(
        RunLog(warehouse).failures(), "sink", "batch", "error"
    )
    assert ("item", 0) in {failure[:2] for failure in failures}
    assert all(error.startswith("BatchTimeoutError") for *_, error in failures)


def test_batch_timeout_doubles_until_slow_batch_completes(spark, warehouse, tmp_path):
    results = []

    def process_batch(batch_df, update):
        results.extend(
            spark.range(0, 1, 1, 1)
            .selectExpr("reflect('java.lang.Thread', 'sleep', id + 5000)")
            .collect()
        )

    messages_df, checkpoint = create_topic_stream(spark, tmp_path, [stock()])
    start_query = partial(
        start_stream, messages_df, warehouse, checkpoint, process_batch, None
    )
    supervise(start_query, warehouse, Backoff(first=0.01, retries=7, batch_timeout=2))
    errors = collect_sorted_rows(RunLog(warehouse).failures(), "in_a_row", "error")
    assert results and errors
    assert all(
        error.endswith(f"within {2**attempt} seconds") for attempt, error in errors
    )


def test_backoff_doubles_up_to_max_and_resets_after_successful_batch(
    spark, warehouse, tmp_path
):
    outcomes = iter([False] * 4 + [True, False, False, True])
    delays = []

    def process_batch(batch_df, update):
        if not next(outcomes):
            raise OSError("made-up failure")

    messages_df, checkpoint = create_topic_stream(spark, tmp_path, [stock()], [stock()])
    supervise(
        partial(start_stream, messages_df, warehouse, checkpoint, process_batch, None),
        warehouse,
        Backoff(1, 5),
        delays.append,
    )
    assert delays == [1, 2, 4, 5, 1, 2]
    assert Backoff().pause(10**6) == Backoff.ceiling


def test_startup_failure_is_retried_up_to_retry_limit(warehouse):
    def failing_start(on_failure):
        raise OSError("made-up failure")

    with pytest.raises(OSError, match="made-up failure"):
        supervise(failing_start, warehouse, Backoff(first=0.01, retries=2))
    assert collect_sorted_rows(
        RunLog(warehouse).failures(), "in_a_row", "sink", "pause_seconds"
    ) == [(1, None, 0.01), (2, None, 0.02), (3, None, None)]


def test_rejected_message_fails_fast_in_strict_mode(spark, warehouse, tmp_path):
    with pytest.raises(RejectedMessageError, match="missing_key status"):
        Loader(warehouse, strict=True).run(
            *create_topic_stream(spark, tmp_path, [stock(), order(status=ABSENT)])
        )
    assert collect_sorted_rows(
        RunLog(warehouse).failures(), "in_a_row", "pause_seconds"
    ) == [(1, None)]
    assert warehouse.snapshot().version == 0


def test_unknown_table_fails_fast(spark, warehouse, tmp_path):
    messages_df, checkpoint = create_topic_stream(spark, tmp_path, [stock()])
    start_query = partial(
        start_stream,
        messages_df,
        warehouse,
        checkpoint,
        lambda batch_df, update: update.append("orders", batch_df),
        None,
    )
    with pytest.raises(ValueError, match="unknown table 'orders'"):
        supervise(start_query, warehouse)
    assert RunLog(warehouse).failures().count() == 1


def test_live_job_recovers_from_write_failure(spark, tmp_path):
    job = OrderTotals(FlakyWarehouse(spark, tmp_path / "state", order_total=[1]))
    supervise(
        partial(job.start, *create_topic_stream(spark, tmp_path, [order()]), None),
        job.warehouse,
        Backoff(first=0.01),
    )
    assert collect_sorted_rows(job.result(), "orders") == [(1,)]


def test_running_loader_logs_batch_progress_and_exits_cleanly_when_stopped(
    spark, warehouse, tmp_path
):
    loader = Loader(warehouse, tables=["inventory"])
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            loader.run,
            *create_topic_stream(spark, tmp_path, [stock()]),
            "1 second",
            Backoff(retries=0),
        )
        while not (
            any(tmp_path.glob("warehouse/logs/progress/*.json"))
            or future.done()
            or time.monotonic() > deadline
        ):
            time.sleep(0.2)
        logged_batches = collect_sorted_rows(
            read_batch_log(warehouse), "batch", "row_count", "end_offset"
        )
        for query in spark.streams.active:
            if query.id in (tmp_path / "checkpoint/metadata").read_text():
                query.stop()
    assert future.result() is None and logged_batches == [(0, 1, '{"logOffset":0}')]
    assert RunLog(warehouse).failures().count() == 0


def test_run_log_buffers_entries_while_storage_is_unavailable(warehouse):
    def failing_create_text(*_):
        raise OSError("made-up failure")

    log = RunLog(warehouse)
    warehouse.folder.create_text = failing_create_text
    log.note_failure(StreamFailure(OSError("first")), 1, 2.0)
    del warehouse.folder.create_text
    log.note_failure(StreamFailure(OSError("second")), 2, 4.0)
    assert collect_sorted_rows(log.failures(), "error") == [
        ("OSError: first",),
        ("OSError: second",),
    ]
