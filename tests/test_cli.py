"""End-to-end tests that run CLI commands in sequence against the same directories."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.samples import (
    ABSENT,
    PUBLISH_TIME,
    make_deliveries,
    order,
    payload,
    publish,
    stock,
)
from tillstream.cli import EXIT_ERASURE_PENDING, main
from tillstream.queries import QUERIES


def run(command):
    assert main(command.split()) == 0


def test_list_prints_all_queries(capsys):
    run("list")
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


@pytest.mark.side_by_side
def test_load_query_rollback_and_restore(spark, warehouse, tmp_path):
    publish(
        tmp_path / "topic",
        make_deliveries(
            order(), stock(), stock(), stock(inventory_id="i2", reason=ABSENT)
        ),
    )
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    archive_arg = f"--archive {tmp_path}/archive"
    run(
        f"load --topic {tmp_path}/topic --checkpoint {tmp_path}/checkpoint {warehouse_arg} {archive_arg}"
    )
    run(f"replay {warehouse_arg} {archive_arg}")
    run(
        f"rollback {warehouse_arg} --to {(datetime.now(UTC) - timedelta(hours=1)).isoformat()}"
    )
    assert warehouse.read("inventory").count() == 0
    run(f"restore {warehouse_arg} {archive_arg}")
    assert warehouse.read("inventory").count() == 3
    run(f"compact {warehouse_arg} --tables inventory --days 2025-04-01")
    assert warehouse.read("inventory").count() == 2

    run(
        f"query stock_on_hand --data {tmp_path}/warehouse --set today=2025-04-02 --output {tmp_path}/stock"
    )
    assert pq.read_table(
        tmp_path / "stock", columns=["on_hand", "sold_28d"]
    ).to_pylist() == [{"on_hand": -6, "sold_28d": 3}]


@pytest.mark.side_by_side
def test_derive_current_order_merges_new_topic_messages(spark, tmp_path):
    publish(tmp_path / "topic", make_deliveries(order()))
    run(
        f"load --topic {tmp_path}/topic --checkpoint {tmp_path}/checkpoint --warehouse {tmp_path}/warehouse"
    )
    publish(tmp_path / "later", make_deliveries(order(order_id="o2")))
    run(
        f"derive current_order --warehouse {tmp_path}/warehouse --topic {tmp_path}/later --output {tmp_path}/orders"
    )
    output_rows = pq.read_table(tmp_path / "orders").to_pylist()
    assert {row["order_id"]: row["action"] for row in output_rows} == {
        "o1": "kept",
        "o2": "inserted",
    }


def test_load_with_source_format_then_query_with_sql(spark, tmp_path):
    (tmp_path / "bus").mkdir()
    records = {
        "value": [payload(order(coupon="SPRING"))],
        "timestamp": [PUBLISH_TIME],
        "offset": [7],
    }
    pq.write_table(
        pa.table({**records, "partition": pa.array([2], pa.int32())}),
        tmp_path / "bus/0.parquet",
    )
    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    run(f"evolve {warehouse_arg} --table order --add coupon=string")
    run(
        f"load --format parquet --options path={tmp_path}/bus --checkpoint {tmp_path}/checkpoint {warehouse_arg}"
    )
    statement = "SELECT o.order_id, coupon, o.bus_offset, price FROM `order` o JOIN item USING (batch_id)"
    assert (
        main(
            ["sql", statement, *warehouse_arg.split(), "--output", f"{tmp_path}/answer"]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "answer").to_pylist() == [
        {"order_id": "o1", "coupon": "SPRING", "bus_offset": 7, "price": 12.25}
    ]
    assert spark.catalog.currentDatabase() == "default"


def test_publish_load_read_history_export_and_erase(spark, tmp_path, capsys):
    def run_and_read_output(command):
        output_dir = tmp_path / f"answer of {command.split()[0]}"
        assert (
            main([*f"{command} {warehouse_arg}".split(), "--output", str(output_dir)])
            == 0
        )
        return pq.read_table(output_dir).to_pylist()

    warehouse_arg = f"--warehouse {tmp_path}/warehouse"
    archive_arg = f"--archive {tmp_path}/archive"
    start_time = datetime.now(UTC) - timedelta(seconds=1)
    publish(tmp_path / "topic", make_deliveries(order()))
    run(f"publish {warehouse_arg} --namespace storefront --event-buckets 2")
    run(
        f"load --topic {tmp_path}/topic --checkpoint {tmp_path}/state {warehouse_arg} {archive_arg} --tables order --retries 0"
    )
    assert spark.table("storefront.`order`").count() == 1
    assert {
        row["sink"]: row["row_count"] for row in run_and_read_output("log batches")
    } == {"order": 1, "archive": 1}
    assert [
        row["order_id"]
        for row in run_and_read_output(
            f"changes --table order --after {start_time.isoformat()}"
        )
    ] == ["o1"]

    pq.write_table(pa.table({"customer_id": ["c1"]}), tmp_path / "customers.parquet")
    with pytest.raises(SystemExit):
        run(f"append {warehouse_arg} --table order --rows {tmp_path}/customers.parquet")
    assert "needs the column order_id" in capsys.readouterr().err
    run(
        f"export {warehouse_arg} --customers {tmp_path}/customers.parquet --target {tmp_path}/export"
    )
    assert spark.read.json(f"{tmp_path}/export").first().record.order_id == "o1"
    erase_command = f"erase {warehouse_arg} {archive_arg} --customers {tmp_path}/customers.parquet --target {tmp_path}/erased"
    for command in (erase_command, f"unfinished {warehouse_arg}"):
        assert (
            main(command.split()) == EXIT_ERASURE_PENDING
            and f"{tmp_path}/archive\n" in capsys.readouterr().out
        )


def test_live_command_prints_result(spark, tmp_path, capsys):
    publish(tmp_path / "topic", make_deliveries(order()))
    run(
        f"live order_totals --topic {tmp_path}/topic --state {tmp_path}/state --checkpoint {tmp_path}/checkpoint"
    )
    assert "24.50" in capsys.readouterr().out


def test_unknown_parameter_error_lists_valid_parameters(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(f"query stock_on_hand --data {tmp_path} --set day=2025-04-02")
    assert "it has: today" in capsys.readouterr().err
