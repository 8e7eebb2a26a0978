"""Tests for customer data erasure. All people and addresses are synthetic."""

import json
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.faults import FlakyWarehouse
from tests.samples import ABSENT, activity, to_arrow_table, messages, order, utc
from tillstream.ingest.bridge import merge_links
from tillstream.ingest.loader import Loader
from tillstream.maintenance import derived
from tillstream.maintenance.archive_jobs import restore_missing_records
from tillstream.maintenance.erasure import (
    PII_TABLES,
    UNCHECKED_OBJECTS,
    erase_customers,
    list_pending_erasure_paths,
)
from tillstream.sources.archive import Archive
from tillstream.sources.tables import Tables
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.activity import (
    LOGIN_WINDOWS,
    ActivityWindows,
    LoginBursts,
    UserVisits,
)
from tillstream.streaming.orders import CartToOrder

pytestmark = pytest.mark.side_by_side


def create_customer_ids_df(spark, *customer_ids):
    return spark.createDataFrame(
        [(customer_id,) for customer_id in customer_ids], "customer_id string"
    )


def contains_secret(directory):
    return any(
        "secret" in str(pq.ParquetFile(path).read().to_pylist()).lower()
        for path in directory.rglob("*.parquet")
    )


def collect_personal_data(warehouse):
    columns_per_table = [
        ("order_id", "customer_id", "total_amount"),
        ("street", "city", "country"),
        ("user_id",),
        ("user_id", "customer_id"),
    ]
    return [
        collect_sorted_rows(warehouse.read(table), *columns)
        for table, columns in zip(PII_TABLES, columns_per_table, strict=True)
    ]


def test_failed_erasure_completes_on_retry_and_leaves_nothing_to_restore(
    spark, warehouse, tmp_path
):
    source_archive, target_archive = (
        Archive(spark, str(tmp_path / name)) for name in ("old", "new")
    )
    secret_address = {
        "street": "9 Secret Row",
        "city": "Secretham",
        "country": "Aldland",
    }
    events = [
        order(customer_id="secret", shipping_address=secret_address),
        order(order_id="o2"),
    ]
    events += [activity(user_id=user) for user in ("secret user", "shared")]
    Loader(warehouse, source_archive).load(messages(spark, *events), utc(2025, 4, 2))
    links = [("secret user", "secret"), ("shared", "secret"), ("shared", "c1")]
    merge_links(
        warehouse, spark.createDataFrame(links, "user_id string, customer_id string")
    )
    corrupt_df = spark.createDataFrame(
        to_arrow_table(
            "archive_object",
            [{"path": "order/cut.json", "content": '{"customer_id": "sec'}],
        )
    )
    customers_df = create_customer_ids_df(spark, "secret", None)
    objects_df = source_archive.read().union(corrupt_df)

    before = collect_personal_data(warehouse)
    with pytest.raises(OSError, match="made-up failure"):
        erase_customers(
            FlakyWarehouse(spark, warehouse.folder.root, user_activity=[1]),
            customers_df,
            objects_df,
            target_archive,
        )
    assert collect_personal_data(warehouse) == before
    pending_paths = erase_customers(warehouse, customers_df, objects_df, target_archive)
    expected = [
        [("o1", None, 24.5), ("o2", "c1", 24.5)],
        [(None, None, "Aldland"), ("1 Quay", "Norport", "Aldland")],
        [("shared",)],
        [("shared", "c1")],
    ]
    assert collect_personal_data(warehouse) == expected
    assert collect_sorted_rows(warehouse.read(UNCHECKED_OBJECTS), "path") == [
        ("order/cut.json",)
    ]
    # This run does not own the files orphaned by the failed write, so it reports them instead of deleting them.
    assert len(pending_paths) == 1 and not contains_secret(tmp_path)
    assert (
        target_archive.read(days=[date(2025, 4, 2)]).count() == 7
        and target_archive.read().filter("content ILIKE '%secret%'").count() == 0
    )

    version = warehouse.snapshot().version
    restore_missing_records(warehouse, target_archive.read())
    erase_customers(
        warehouse,
        customers_df,
        target_archive.read(),
        Archive(spark, str(tmp_path / "again")),
    )
    assert warehouse.snapshot().version == version


def test_rejects_target_archive_used_for_other_records(
    spark, warehouse, archive, tmp_path
):
    Loader(warehouse, archive, tables=["order"]).load(
        messages(spark, order(), order(order_id="o2", customer_id="c2"))
    )
    target = Archive(spark, str(tmp_path / "target"))
    erase_customers(
        warehouse, create_customer_ids_df(spark, "c1"), archive.read(), target
    )
    version = warehouse.snapshot().version
    subset_df = archive.read().filter("contains(content, 'o2')")
    for customer_id, objects_df, used_target in [
        ("c2", archive.read(), target),
        ("c1", subset_df, target),
        ("c2", subset_df, archive),
    ]:
        with pytest.raises(ValueError, match="in use for other records"):
            erase_customers(
                warehouse,
                create_customer_ids_df(spark, customer_id),
                objects_df,
                used_target,
            )
    assert warehouse.snapshot().version == version


def test_erasure_covers_derived_tables_and_quarantine_and_tracks_pending_paths(
    spark, warehouse, archive, tmp_path
):
    customer_order = order(customer_id="secret")
    escaped_json = json.dumps(
        order(order_id="o7", customer_id="secret", status=ABSENT)
    ).replace("secret", r"s\u0065cret")
    rejects_to_erase = [
        json.dumps(customer_order)[:-30],
        str(customer_order),
        escaped_json,
        order(customer_id=ABSENT),
        activity(user_id="secret", metadata=5),
    ]
    unrelated_rejects = [order(order_id="o2", status=ABSENT), b"\xff"]
    Loader(warehouse, tables=["order", "rejects"]).load(
        messages(spark, *unrelated_rejects, customer_order, *rejects_to_erase)
    )
    merge_links(
        warehouse,
        spark.createDataFrame(
            [("secret", "secret")], "user_id string, customer_id string"
        ),
    )
    derived.refresh(
        warehouse, derived.CURRENT_ORDERS, Tables(spark, warehouse.folder.root)
    )

    reopened = Warehouse(spark, warehouse.folder.root)
    pending_paths = erase_customers(
        reopened,
        create_customer_ids_df(spark, "secret"),
        archive.read(),
        Archive(spark, str(tmp_path / "target")),
    )
    assert collect_sorted_rows(reopened.read("rejects"), "message_id") == [(0,), (1,)]
    assert collect_sorted_rows(
        reopened.read(derived.CURRENT_ORDERS), "order_id", "customer_id"
    ) == [("o1", None)]
    assert (
        len(pending_paths) == 4
        and list_pending_erasure_paths(reopened) == pending_paths
        and contains_secret(tmp_path)
    )
    for path in pending_paths:
        shutil.rmtree(tmp_path / path.removeprefix(f"file:{tmp_path}/"))
    assert list_pending_erasure_paths(reopened) == [] and not contains_secret(tmp_path)


def test_erasure_removes_only_requested_customer_from_live_views(
    spark, warehouse, archive, tmp_path
):
    links = [("secret user", "secret"), ("shared", "secret"), ("shared", "c1")]
    links = spark.createDataFrame(links, "user_id string, customer_id string")
    merge_links(warehouse, links)
    events = [
        order(customer_id="secret"),
        activity(user_id="secret user", ip_address="secret address"),
    ]
    for user in ("secret user", "shared"):
        events += [
            activity(user_id=user),
            activity(user_id=user, activity_type="logout", timestamp="2025-03-30"),
        ]
        events += [
            activity(
                user_id=user,
                activity_type="add_to_cart",
                timestamp="2025-04-01T11:20:00Z",
            )
        ]
    state_stores = [
        Warehouse(spark, str(tmp_path / "live" / str(index))) for index in range(4)
    ]
    windows = ActivityWindows(state_stores[0])
    logins = LoginBursts(state_stores[1])
    visits = UserVisits(state_stores[2])
    carts = CartToOrder(state_stores[3], links)
    for job in (windows, logins, visits, carts):
        with job.warehouse.update() as update:
            job.apply(messages(spark, *events), update)
    assert all(
        contains_secret(state_dir) for state_dir in (tmp_path / "live").iterdir()
    )
    counts_before = collect_sorted_rows(windows.result())
    erase_args = (
        warehouse,
        create_customer_ids_df(spark, "secret"),
        archive.read(),
        archive,
    )

    with pytest.raises(ValueError, match="no live view has its tables in .*mistyped"):
        erase_customers(
            *erase_args,
            live_states=[*state_stores, Warehouse(spark, str(tmp_path / "mistyped"))],
        )
    pending_paths = erase_customers(
        *erase_args,
        live_states=[
            *state_stores[:-1],
            Warehouse(spark, state_stores[-1].folder.root),
        ],
    )
    assert len(pending_paths) == 2 and all(
        path.startswith(state_stores[-1].folder.root) for path in pending_paths
    )
    assert erase_customers(
        *erase_args, live_states=state_stores
    ) == [] and not contains_secret(tmp_path)

    assert collect_sorted_rows(windows.result()) == counts_before
    assert (
        collect_sorted_rows(
            LOGIN_WINDOWS.read(logins.warehouse.snapshot()), "ip_address"
        )
        == [("192.0.2.1",)] * 2
    )
    assert collect_sorted_rows(visits.result(), "user_id", "events") == [
        ("shared", 1),
        ("shared", 2),
    ]
    assert collect_sorted_rows(
        carts.result(), "user_id", "order_id", "customer_id"
    ) == [("shared", "o1", None)]
