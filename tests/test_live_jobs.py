"""Test that streaming jobs produce the same result regardless of batch boundaries, restarts and retries."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, connect_duckdb, collect_sorted_rows
from tests.samples import (
    activity,
    to_arrow_table,
    make_deliveries,
    messages,
    order,
    publish,
    stock,
    utc,
)
from tillstream.cli import LIVE_JOBS
from tillstream.expected import with_shared_ctes
from tillstream.model import table_named
from tillstream.queries import QUERIES
from tillstream.sources.messages import stream_topic
from tillstream.sources.tables import Tables
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.activity import LATE_ACTIVITY, UserVisits
from tillstream.streaming.microbatch import SEEN_MESSAGES
from tillstream.streaming.orders import OrderTotals
from tillstream.streaming.stock import LowStockAlerts
from tillstream.streaming.topic import MessageOutcomes

pytestmark = pytest.mark.side_by_side


class FailsAfterCommitWarehouse(Warehouse):
    def _commit(self, txn, written):
        super()._commit(txn, written)
        raise OSError("made-up failure")


def catch_up(job, tmp_path):
    stream_df = stream_topic(job.warehouse.spark, tmp_path / "topic", batch_files=1)
    query = job.start(stream_df, tmp_path / "checkpoint")
    query.awaitTermination()
    return query.lastProgress


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_result_matches_sql_after_mid_stream_failure(
    spark, awkward_dir, warehouse, tmp_path, name
):
    job_cls, table_name = LIVE_JOBS[name]
    input_dfs = (
        [Tables(spark, awkward_dir).read(table_named(table_name))] if table_name else []
    )
    rows = pq.read_table(f"{awkward_dir}/topic_message.parquet").to_pylist()
    random.Random(1).shuffle(rows)
    batch_size = len(rows) // 3

    publish(tmp_path / "topic", rows[:batch_size])
    catch_up(job_cls(warehouse, *input_dfs), tmp_path)
    publish(tmp_path / "topic", rows[batch_size : 2 * batch_size])
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        catch_up(
            job_cls(
                FailsAfterCommitWarehouse(spark, warehouse.folder.root), *input_dfs
            ),
            tmp_path,
        )
    publish(tmp_path / "topic", rows[2 * batch_size :])
    job = job_cls(Warehouse(spark, warehouse.folder.root), *input_dfs)
    job.tidy()
    catch_up(job, tmp_path)

    assert_matches_sql(job.result(), QUERIES[f"stream_{name}"], awkward_dir)
    if name == "activity_windows":
        late_events_sql = "SELECT message_id FROM activity_message WHERE publish_time > timestamp + INTERVAL 2 HOUR"
        assert collect_sorted_rows(
            warehouse.read(LATE_ACTIVITY), "message_id"
        ) == sorted(
            connect_duckdb(awkward_dir)
            .sql(with_shared_ctes(late_events_sql))
            .fetchall()
        )


def test_late_event_merges_two_visits_across_midnight(warehouse, tmp_path):
    job = UserVisits(warehouse)
    publish(
        tmp_path / "topic",
        make_deliveries(
            activity(timestamp="2025-04-01 23:30:00"),
            activity(timestamp="2025-04-02 00:30:00"),
        ),
    )
    catch_up(job, tmp_path)
    assert job.result().count() == 2
    publish(tmp_path / "topic", make_deliveries({}, first_id=5))
    publish(
        tmp_path / "topic",
        make_deliveries(activity(timestamp="2025-04-02 00:00:00"), first_id=9),
    )
    catch_up(job, tmp_path)
    assert collect_sorted_rows(job.result()) == [
        ("u1", utc(2025, 4, 1, 23, 30), utc(2025, 4, 2, 0, 30), 3, 0, 1)
    ]


def test_tidy_compacts_state_without_changing_result(warehouse, tmp_path):
    for batch_index in range(3):
        publish(tmp_path / "topic", make_deliveries(*[activity()] * (batch_index + 1)))
    job = MessageOutcomes(warehouse)
    catch_up(job, tmp_path)
    job.tidy()
    assert collect_sorted_rows(job.result(), "deliveries", "messages") == [(6, 3)]
    assert len(warehouse.snapshot().partitions(SEEN_MESSAGES)) == 1


def count_rows_written(job, batch, base_dir):
    """Process a batch and return the number of rows written to the warehouse tables and the state store."""
    warehouse_dir = base_dir / "warehouse"
    existing_files = set(warehouse_dir.rglob("*.parquet"))
    publish(base_dir / "topic", batch)
    state_row_count = sum(
        operator.numRowsUpdated for operator in catch_up(job, base_dir).stateOperators
    )
    return state_row_count + sum(
        pq.ParquetFile(path).metadata.num_rows
        for path in set(warehouse_dir.rglob("*.parquet")) - existing_files
    )


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_small_batch_writes_few_rows_regardless_of_state_size(
    spark, warehouse, tmp_path, name
):
    def make_events(i):
        user_fields = {"user_id": f"u{i}", "ip_address": f"a{i}"}
        return [
            order(
                order_id=f"o{i}",
                customer_id=f"c{i}",
                status=["pending", f"s{i}"][i % 2],
            ),
            stock(product_id=f"p{i}"),
            activity(**user_fields),
            activity(
                **user_fields,
                activity_type="add_to_cart",
                timestamp="2025-04-01T11:30:00Z",
            ),
        ]

    job_cls, table_name = LIVE_JOBS[name]
    links = [{"user_id": f"u{i}", "customer_id": f"c{i}"} for i in range(300)]
    input_rows = links if table_name == "user_customer_bridge" else []
    job = job_cls(
        warehouse,
        *(
            [spark.createDataFrame(to_arrow_table(table_name, input_rows))]
            if table_name
            else []
        ),
    )
    large_batch = make_deliveries(
        *(event for i in range(1, 300) for event in make_events(i))
    )
    assert count_rows_written(job, large_batch, tmp_path) > 200
    assert (
        0
        < count_rows_written(
            job, make_deliveries(*make_events(0), first_id=5000), tmp_path
        )
        <= 8
    )


def test_out_of_range_amount_is_quarantined_until_corrected(warehouse, tmp_path):
    job = OrderTotals(warehouse)
    order_date = date(2025, 4, 1)
    events = [
        order(total_amount=1e40),
        order(total_amount=5.0),
        order(order_id="o2", total_amount=-1e40),
    ]
    publish(tmp_path / "topic", make_deliveries(*events))
    catch_up(job, tmp_path)
    assert collect_sorted_rows(job.result()) == [
        (order_date, "pending", 2, 4, 5)
    ] and collect_sorted_rows(job.set_aside(), "order_id") == [("o2",)]
    publish(
        tmp_path / "topic",
        make_deliveries(order(order_id="o2", total_amount=2.0), first_id=9),
    )
    catch_up(job, tmp_path)
    assert (
        collect_sorted_rows(job.result()) == [(order_date, "pending", 2, 4, 7)]
        and job.set_aside().count() == 0
    )


def test_out_of_order_stock_event_recomputes_alert(spark, warehouse, tmp_path):
    opening_stock = [{"product_id": "p1", "warehouse_id": "w1", "quantity_change": 7}]
    job = LowStockAlerts(
        warehouse, spark.createDataFrame(to_arrow_table("inventory", opening_stock))
    )
    publish(tmp_path / "topic", make_deliveries(stock(), first_id=5))
    catch_up(job, tmp_path)
    assert collect_sorted_rows(
        job.result(), "message_id", "balance_before", "balance_after"
    ) == [(5, 7, 4)]
    publish(
        tmp_path / "topic",
        make_deliveries(stock(inventory_id="i0", quantity_change=-4), first_id=1),
    )
    catch_up(job, tmp_path)
    assert collect_sorted_rows(
        job.result(), "message_id", "balance_before", "balance_after"
    ) == [(1, 7, 3)]
