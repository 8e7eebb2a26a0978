"""Tests for the stateful order and product streaming jobs: state store reads per batch and out-of-order events."""

import random
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.samples import (
    to_arrow_table,
    make_deliveries,
    order,
    payload,
    publish,
    stock,
    utc,
    write_export,
)
from tillstream.cli import LIVE_JOBS
from tillstream.operators.stateful import latest_row_changelog
from tillstream.queries import QUERIES
from tillstream.sources.messages import stream_topic
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.jobs import StatefulJob
from tillstream.streaming.orders import ORDER_TOTALS, OrderTotals

pytestmark = pytest.mark.side_by_side

STATEFUL_JOBS = [
    name
    for name, (job_type, _) in LIVE_JOBS.items()
    if issubclass(job_type, StatefulJob)
]
START_TIME = utc(2025, 4, 1)


def create_job(name, warehouse, history=()):
    job_type, table = LIVE_JOBS[name]
    return job_type(
        warehouse,
        *(
            [warehouse.spark.createDataFrame(to_arrow_table(table, history))]
            if table
            else []
        ),
    )


def catch_up(job, base_dir, checkpoint="checkpoint"):
    query = job.start(
        stream_topic(job.warehouse.spark, base_dir / "topic", batch_files=1),
        base_dir / checkpoint,
    )
    query.awaitTermination()
    return query.lastProgress


def make_message(message_id, offset_hours, event):
    return {
        "message_id": message_id,
        "publish_time": START_TIME + timedelta(hours=offset_hours),
        "payload": payload(event),
    }


def assert_job_matches_sql(job, name, base_dir, history=()):
    (base_dir / "export").mkdir()
    messages = pq.read_table(base_dir / "topic").to_pylist()
    export_dir = write_export(
        base_dir / "export", topic_message=messages, inventory=history
    )
    assert_matches_sql(job.result(), QUERIES[f"stream_{name}"], export_dir)


@contextmanager
def unreadable(files):
    """Temporarily corrupt Parquet files, preserving their footers so readers can skip them but cannot decode rows."""
    originals = {file: file.read_bytes() for file in files}
    for file, content in originals.items():
        footer_size = 8 + int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    yield
    for file, content in originals.items():
        file.write_bytes(content)


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_batch_reads_only_its_own_keys_when_state_grows_100x(warehouse, tmp_path, name):
    job = create_job(name, warehouse)

    def run_batch_and_count_state_reads(key_ids, offset_hours, status, quantity_change):
        events = [order(order_id=f"o{key_id}", status=status) for key_id in key_ids]
        events += [
            stock(
                inventory_id=status,
                product_id=f"p{key_id}",
                quantity_change=quantity_change,
            )
            for key_id in key_ids
        ]
        publish(
            tmp_path / "topic",
            [
                make_message(offset_hours * 10**5 + i, offset_hours, event)
                for i, event in enumerate(events)
            ],
        )
        return sum(
            operator.customMetrics["rocksdbGetCount"]
            for operator in catch_up(job, tmp_path).stateOperators
        )

    run_batch_and_count_state_reads(range(50), 1, "pending", 6)
    baseline_reads = run_batch_and_count_state_reads(range(50), 2, "processing", -2)
    run_batch_and_count_state_reads(range(50, 5000), 3, "pending", 6)
    data_files = [
        file
        for file in (tmp_path / "warehouse").rglob("*.parquet")
        if ORDER_TOTALS.name not in file.parts
    ]
    with unreadable(data_files):
        assert (
            0
            < run_batch_and_count_state_reads(range(50, 5000, 99), 4, "processing", -2)
            <= 1.1 * baseline_reads
        )
        run_batch_and_count_state_reads(range(0, 5000, 2), 100, "shipped", -3)
    assert_job_matches_sql(job, name, tmp_path)


@pytest.mark.parametrize("name", STATEFUL_JOBS)
def test_matches_sql_with_duplicates_ties_and_out_of_order_events(
    warehouse, tmp_path, name
):
    rng = random.Random(7)
    movements = [
        stock(
            inventory_id=f"i{i}",
            product_id=rng.choice(["p1", "p2", "", None]),
            quantity_change=quantity_change,
        )
        for i, quantity_change in enumerate(rng.choices([-6, -4, 0, 5, 6, None], k=60))
    ]
    history = [
        {**movement, "timestamp": utc(2025, 4, 1, 10)} for movement in movements[:8] * 2
    ]
    statuses = [
        "pending",
        "pending",
        "processing",
        "held",
        "cancelled",
        "",
        None,
        "shipped",
    ]
    events = rng.choices(movements, k=150) + [
        order(
            order_id=f"o{rng.randrange(25)}",
            status=rng.choice(statuses),
            total_amount=rng.randrange(9999) / 100,
        )
        for _ in range(200)
    ]
    messages = [
        make_message(i - 100, 12 * rng.randrange(20), event)
        for i, event in enumerate(events)
    ]
    messages += rng.sample(messages, 50)
    rng.shuffle(messages)
    for batch_index in range(4):
        publish(tmp_path / "topic", messages[batch_index::4])
    # The last batch adds no new movements; it only republishes existing ones with an earlier publish time.
    publish(
        tmp_path / "topic",
        [make_message(1000 + i, -1, event) for i, event in enumerate(events[:9])],
    )
    job = create_job(name, warehouse, history)
    catch_up(job, tmp_path)
    assert not job.result().isEmpty()
    assert_job_matches_sql(job, name, tmp_path, history)


def test_rejects_mismatched_checkpoint_and_tables(spark, warehouse, tmp_path):
    job = OrderTotals(warehouse)
    publish(tmp_path / "topic", make_deliveries(order()))
    catch_up(job, tmp_path)
    publish(tmp_path / "topic", make_deliveries(order(order_id="o2"), first_id=1))
    other_warehouse_job = OrderTotals(Warehouse(spark, str(tmp_path / "new")))
    for mismatched_job, checkpoint in [
        (job, "another"),
        (other_warehouse_job, "checkpoint"),
    ]:
        with pytest.raises(
            StreamingQueryException, match="does not go with these tables"
        ):
            catch_up(mismatched_job, tmp_path, checkpoint)
    catch_up(job, tmp_path)
    assert collect_sorted_rows(job.result(), "orders") == [(2,)]


def test_stock_levels_include_initial_state_when_topic_is_empty(spark, tmp_path):
    history = [{"product_id": "p1", "quantity_change": 7}] * 2 + [{}]
    job = create_job(
        "stock_levels", Warehouse(spark, str(tmp_path / "a b+1%")), history
    )
    publish(tmp_path / "topic", [])
    catch_up(job, tmp_path)
    assert set(collect_sorted_rows(job.result())) == {
        ("p1", None, 7, 7, 0, None),
        (None, None, 0, 0, 0, None),
    }


def test_changelog_preserves_exact_values_and_orders_negative_numbers(spark, tmp_path):
    schema = "key string, rank bigint, text string, amount double, units decimal(38, 0), day date"
    initial_row = (
        "a",
        -(2**63),
        'é"\n\0😀',
        0.1 + 0.2,
        Decimal(10**38 - 1),
        date(1, 1, 1),
    )
    updated_row = ("a", 0, None, None, None, None)
    other_key_row = ("", 2**63 - 1, "", 5e-324, Decimal(-1), date(9999, 12, 31))
    stale_rows = [("a", -1, *updated_row[2:]), ("", 5, *updated_row[2:])]
    output_batches = []
    for batch in (
        [initial_row, initial_row, other_key_row],
        [updated_row, *stale_rows],
        [initial_row, updated_row],
    ):
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "rows")
        )
        changelog_df = latest_row_changelog(
            spark.readStream.schema(schema).parquet(str(tmp_path / "rows")),
            "key",
            ["rank"],
        )
        writer = changelog_df.writeStream.outputMode("update").foreachBatch(
            lambda df, _: output_batches.append(df.collect())
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert list(map(set, output_batches)) == [
        {(None, initial_row), (None, other_key_row)},
        {(initial_row, updated_row)},
        set(),
    ]
