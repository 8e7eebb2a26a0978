"""Maintenance jobs exposed as queries. Jobs that modify tables run against a scratch copy."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.sql import (
    all_not_null,
    literal,
    aliased_columns,
    is_in,
    total,
)
from tillstream.ingest.evolution import add_columns
from tillstream.ingest.loader import Loader
from tillstream.ingest.parsing import parse_accepted_events
from tillstream.maintenance import archive_jobs, derived
from tillstream.maintenance.erasure import (
    PII_TABLES,
    ErasureSubjects,
    parse_archive_records,
    erase_customers,
)
from tillstream.maintenance.export import export_customers, read_export
from tillstream.maintenance.history import (
    read_changes,
    read_event_range,
    roll_back,
    rows_as_of,
)
from tillstream.maintenance.layout import compact, import_tables
from tillstream.maintenance.partitions import merge_loads, partition_health
from tillstream.model import (
    DECLARED_TABLES,
    INVENTORY,
    LOADED_TABLES,
    ORDER,
    USER_ACTIVITY,
    Table,
    table_named,
    with_event_buckets,
)
from tillstream.operators.groups import union_all
from tillstream.operators.joins import lookup_join, filter_by_keys
from tillstream.period import NOW
from tillstream.plans.entities import join_event_details
from tillstream.session import run_in_parallel, materialize, new_scratch_path
from tillstream.sources.archive import Archive
from tillstream.sources.messages import repartition_small_input
from tillstream.sources.tables import Tables
from tillstream.sources.warehouse import Warehouse, scratch_warehouse

NEW_COLUMNS = {
    "order": {"coupon_code": "string"},
    "item": {"gift_wrap": "boolean"},
    "user_activity": {"app_build": "bigint"},
}


@contextmanager
def _scratch_copy(source: Tables, tables: Iterable[Table]) -> Iterator[Warehouse]:
    with scratch_warehouse(source.spark) as warehouse:
        import_tables(warehouse, source, tables)
        yield warehouse


def _union_with_partition_day(
    read_table: Callable[[Table], DataFrame], *columns: str
) -> DataFrame:
    return union_all(
        read_table(table).selectExpr(
            f"'{table.name}' AS table_name", f"{table.day} AS partition_day", *columns
        )
        for table in LOADED_TABLES
    )


def _compare_partition_counts(source: Tables, warehouse: Warehouse) -> DataFrame:
    """Return each partition's rows_before from the source, and rows_after and last_loaded from the warehouse."""
    return materialize(
        union_all(
            [
                _union_with_partition_day(source.read),
                _union_with_partition_day(warehouse.snapshot().read, "load_timestamp"),
            ]
        )
        .groupBy("table_name", "partition_day")
        .agg(
            *aliased_columns(
                rows_before="count_if(load_timestamp IS NULL)",
                rows_after="count(load_timestamp)",
                last_loaded="max(load_timestamp)",
            )
        )
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a namespace with the six tables, import the source rows, and return per-partition statistics."""
    with scratch_warehouse(spark) as warehouse:
        namespace = warehouse.create_tables()
        import_tables(warehouse, Tables(spark, data_dir), DECLARED_TABLES)
        rows = union_all(
            spark.table(f"{namespace}.`{table.name}`").selectExpr(
                f"'{table.name}' AS table_name",
                f"{table.day_column or table.day} AS partition_day",
                f"{table.cluster_by[0]} AS cluster_key",
            )
            for table in DECLARED_TABLES
        )
        key_counts = rows.groupBy("table_name", "partition_day", "cluster_key").count()
        aggregates = aliased_columns(
            row_count="sum(count)",
            key_count="count(cluster_key)",
            min_key="min(cluster_key)",
            max_key="max(cluster_key)",
        )
        return materialize(
            key_counts.groupBy("table_name", "partition_day").agg(*aggregates)
        )


def audit_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count partitions, rows, missing partitions and misplaced rows per table and day. An export is imported first."""
    source = Tables(spark, data_dir)
    if source.snapshot.version:
        return partition_health(source.snapshot, DECLARED_TABLES)
    with _scratch_copy(source, DECLARED_TABLES) as warehouse:
        return materialize(partition_health(warehouse.snapshot(), DECLARED_TABLES))


def merge_daily_loads(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = datetime(2025, 4, 14, tzinfo=UTC),
) -> DataFrame:
    """Load the topic in two same-day batches, merge them, and return before/after partition counts and row counts."""
    topic = Tables(spark, data_dir).topic
    first_load_filter = f"publish_time < {literal(second_load_from)}"
    with scratch_warehouse(spark) as warehouse:
        loader = Loader(warehouse, tables=[table.name for table in LOADED_TABLES])
        now = datetime.now(UTC)
        for predicate in (first_load_filter, f"NOT {first_load_filter}"):
            loader.load(topic.filter(predicate), now)
        before = materialize(partition_health(warehouse.snapshot(), LOADED_TABLES))
        merge_loads(warehouse, before=now.date() + timedelta(days=1))
        join_keys = ["table_name", "partition_day"]
        after = partition_health(warehouse.snapshot(), LOADED_TABLES)
        after = after.selectExpr(
            *join_keys, "partitions AS partitions_after", "row_count"
        )
        return materialize(
            lookup_join(
                before.selectExpr(*join_keys, "partitions AS partitions_before"),
                after,
                join_keys,
                "left",
            )
        )


def bucketed_order_events(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Bucket the three order tables by event, and join each event to its line items and address without a shuffle.

    `buckets` defaults to Spark's default parallelism.
    """
    tables = [
        table
        for table in with_event_buckets(
            buckets or spark.sparkContext.defaultParallelism
        )
        if table.buckets
    ]
    with scratch_warehouse(spark) as warehouse:
        warehouse.create_tables(tables)
        import_tables(warehouse, Tables(spark, data_dir), tables)
        reader = Tables(spark, warehouse.folder.root)
        return materialize(
            join_event_details(reader.headers, reader.items, reader.addresses)
        )


def shared_session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import user activity and return all rows of sessions shared by multiple users, such as hijacked sessions."""
    with _scratch_copy(Tables(spark, data_dir), [USER_ACTIVITY]) as warehouse:
        activity = warehouse.read(USER_ACTIVITY)
        sessions = activity.filter("session_id != ''").groupBy("session_id")
        shared_session_ids = (
            sessions.agg(*aliased_columns(is_shared="min(user_id) != max(user_id)"))
            .filter("is_shared")
            .select("session_id")
        )
        matched_activity = filter_by_keys(activity, materialize(shared_session_ids))
        return materialize(
            matched_activity.select(
                "session_id",
                "user_id",
                "timestamp",
                "activity_type",
                "ip_address",
                USER_ACTIVITY.key,
            )
        )


def serve_warehouse_sql(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = datetime(2025, 4, 14, tzinfo=UTC),
) -> DataFrame:
    """Register a copy of the tables once, then count rows via SQL before and after two loads and in a new session."""
    tables = Tables(spark, data_dir)
    first_load_filter = f"publish_time < {literal(second_load_from)}"

    def query_table_stats(
        session: SparkSession, namespace: str, stage: int
    ) -> DataFrame:
        statements = (
            f"""SELECT {stage} AS stage, '{table.name}' AS table_name, count(*) AS row_count,
                count(DISTINCT {table.day_column or table.day}) AS event_days,
                max({"load_timestamp" if table in LOADED_TABLES else "timestamp(NULL)"}) AS last_loaded
            FROM {namespace}.`{table.name}`"""
            for table in DECLARED_TABLES
        )
        # Materialize now so that later loads do not change this stage's counts.
        return materialize(session.sql(" UNION ALL ".join(statements)))

    with _scratch_copy(tables, DECLARED_TABLES) as warehouse:
        namespace = warehouse.create_tables()
        stage_stats = [query_table_stats(spark, namespace, 0)]
        for stage, predicate in enumerate(
            [first_load_filter, f"NOT {first_load_filter}"], 1
        ):
            Loader(warehouse).load_history(
                tables.topic.filter(predicate), f"load {stage}"
            )
            stage_stats.append(query_table_stats(spark, namespace, stage))
        # Sessions in one process share a catalog, so drop the database to simulate a new process.
        spark.sql(f"DROP DATABASE {namespace} CASCADE")
        new_session = spark.newSession()
        return union_all(
            [
                *stage_stats,
                query_table_stats(
                    new_session,
                    Warehouse(new_session, warehouse.folder.root).create_tables(),
                    3,
                ),
            ]
        )


def evolve_table_schemas(
    spark: SparkSession,
    data_dir: str,
    new_columns: dict[str, dict[str, str]] = NEW_COLUMNS,
) -> DataFrame:
    """Add columns to a copy of the given tables, load the topic, and count old and new rows by new column value."""
    source = Tables(spark, data_dir)
    tables = [table_named(name, LOADED_TABLES) for name in new_columns]
    with _scratch_copy(source, tables) as warehouse:
        origin_expr = (
            f"IF(commit_id > {warehouse.snapshot().version}, 'appended', 'given')"
        )
        add_columns(warehouse, new_columns)
        Loader(warehouse, tables=list(new_columns)).load_history(source.topic, "topic")
        snapshot = warehouse.snapshot()
        new_values = union_all(
            snapshot.scan(snapshot.widened(table)).select(
                *aliased_columns(
                    table_name=f"'{table.name}'",
                    origin=origin_expr,
                    new_value=f"string(`{name}`)",
                ),
                "load_timestamp",
            )
            for table in tables
            for name in new_columns[table.name]
        )
        aggregates = aliased_columns(
            row_count="count(*)",
            first_loaded="min(load_timestamp)",
            last_loaded="max(load_timestamp)",
        )
        return materialize(
            new_values.groupBy("table_name", "origin", "new_value").agg(*aggregates)
        )


def table_as_of(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "order",
    moment: datetime = datetime(2025, 3, 27, 12, tzinfo=UTC),
    now: datetime = NOW,
) -> DataFrame:
    """Return one of the five loaded tables as of a timestamp within the last seven days."""
    return rows_as_of(
        Tables(spark, data_dir).read(table_named(table_name, LOADED_TABLES)),
        moment,
        now,
    )


def table_changes(
    spark: SparkSession,
    data_dir: str,
    after: datetime = datetime(2025, 3, 25, tzinfo=UTC),
    through: datetime = datetime(2025, 3, 29, tzinfo=UTC),
    now: datetime = NOW,
) -> DataFrame:
    """Return the rows added to the five loaded tables between two snapshots, flagging new keys."""
    tables = Tables(spark, data_dir)
    join_keys = ["table_name", "row_id"]

    def union_loaded_tables(read_table: Callable[[Table], DataFrame]) -> DataFrame:
        return union_all(
            read_table(table).selectExpr(
                f"'{table.name}' AS table_name",
                f"{table.key} AS row_id",
                "source_file",
                "batch_id",
                "load_timestamp",
            )
            for table in LOADED_TABLES
        )

    all_rows = union_loaded_tables(tables.read)
    added_rows = union_loaded_tables(
        lambda table: read_changes(tables, table, after, through, now)
    )
    # Semi-join first so that only historical keys that reappear in the added rows need deduplicating.
    existing_keys = (
        rows_as_of(all_rows, after, now)
        .select(*join_keys)
        .join(added_rows.select(*join_keys), join_keys, "left_semi")
    )
    return lookup_join(
        added_rows,
        existing_keys.distinct().selectExpr("*", "true AS is_known"),
        join_keys,
        "left",
    ).selectExpr(
        *join_keys,
        "row_id IS NOT NULL AND is_known IS NULL AS is_new_key",
        "source_file",
        "batch_id",
        "load_timestamp",
    )


def rollback_warehouse(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 3, 26, tzinfo=UTC),
    now: datetime = NOW,
) -> DataFrame:
    """Roll a copy of the loaded tables back to an earlier time, and count the rows kept and removed per partition."""
    tables = Tables(spark, data_dir)
    with _scratch_copy(tables, LOADED_TABLES) as warehouse:
        roll_back(warehouse, moment, now)
        partition_counts = _compare_partition_counts(tables, warehouse)
    return partition_counts.selectExpr(
        "table_name",
        "partition_day",
        "rows_after AS rows_kept",
        "rows_before - rows_after AS rows_removed",
        "last_loaded",
    )


def order_changes_between(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = datetime(2025, 3, 24, tzinfo=UTC),
    later: datetime = NOW,
) -> DataFrame:
    """Return the net order inserts and updates between two timestamps, ignoring intermediate states."""
    compared_columns = ("customer_id", "order_date", "status", "total_amount")
    latest_state_expr = (
        f"max(struct(load_timestamp, batch_id, {', '.join(compared_columns)}))"
    )
    changed_column_exprs = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in compared_columns
    )
    return (
        Tables(spark, data_dir)
        .headers.filter(f"order_id IS NOT NULL AND load_timestamp <= {literal(later)}")
        .groupBy("order_id")
        .agg(
            *aliased_columns(
                old=f"{latest_state_expr} FILTER (WHERE load_timestamp <= {literal(earlier)})",
                new=latest_state_expr,
            )
        )
        .selectExpr(
            "order_id",
            "IF(old IS NULL, 'inserted', 'updated') AS change",
            f"IF(old IS NULL, NULL, concat_ws(',', {changed_column_exprs})) AS changed_columns",
            "old.status AS old_status",
            "new.status AS new_status",
            "old.total_amount AS old_total",
            "new.total_amount AS new_total",
        )
        .filter("change = 'inserted' OR changed_columns != ''")
    )


def read_activity_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 2, 14, 18, tzinfo=UTC),
    end: datetime = datetime(2025, 2, 17, 6, tzinfo=UTC),
) -> DataFrame:
    """Write user activity partitioned by day, then read an event-time range using partition pruning."""
    columns = (
        "user_id",
        "activity_type",
        "timestamp",
        "session_id",
        "platform",
        "load_timestamp",
        "event_day",
    )
    with _scratch_copy(Tables(spark, data_dir), [USER_ACTIVITY]) as warehouse:
        activity = read_event_range(warehouse.snapshot(), USER_ACTIVITY, start, end)
        return materialize(activity.select(USER_ACTIVITY.key, *columns))


def dedupe_and_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the loaded tables, and count each partition's rows before and after."""
    tables = Tables(spark, data_dir)
    with _scratch_copy(tables, LOADED_TABLES) as warehouse:
        compact(warehouse)
        return _compare_partition_counts(tables, warehouse)


def restore_from_archive(
    spark: SparkSession, data_dir: str, restore_time: datetime = NOW
) -> DataFrame:
    """Repair a copy of the loaded tables from the archive, and return the restored rows."""
    tables = Tables(spark, data_dir)
    with _scratch_copy(tables, LOADED_TABLES) as warehouse:
        base_version = warehouse.snapshot().version
        archive_jobs.restore_missing_records(
            warehouse, repartition_small_input(tables.archive_objects), restore_time
        )
        snapshot = warehouse.snapshot()
        restored_rows = union_all(
            snapshot.read(table, since=base_version).selectExpr(
                f"'{table.name}' AS table_name", f"{table.key} AS row_id", "*"
            )
            for table in LOADED_TABLES
        )
        return materialize(
            restored_rows.selectExpr(
                "table_name",
                "row_id",
                "source_file",
                "batch_id",
                "load_timestamp",
                "coalesce(total_amount, price) AS amount",
                "coalesce(quantity, quantity_change) AS units",
                "coalesce(timestamp, timestamp(order_date)) AS event_time",
            )
        )


def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per table and day, the records found in the archive, the warehouse or both."""
    tables = Tables(spark, data_dir)
    return archive_jobs.reconcile(
        repartition_small_input(tables.archive_objects), tables.read
    )


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive into JSON Lines by table and day, and count input objects and output records."""
    keyed_objects = materialize(
        archive_jobs.with_record_keys(
            repartition_small_input(Tables(spark, data_dir).archive_objects)
        )
    )
    output_dir = archive_jobs.pack(keyed_objects, new_scratch_path(spark, "archive"))

    record_keys = ["table_name", "batch_id", "item_id"]
    valid_objects = keyed_objects.filter(all_not_null("table_name"))
    record_days = valid_objects.groupBy(*record_keys).agg(
        *aliased_columns(day="to_date(min(written_at))")
    )
    input_counts = (
        lookup_join(
            valid_objects.select(*record_keys, "path"), record_days, record_keys
        )
        .groupBy("table_name", "day")
        .agg(*aliased_columns(objects_in="count(*)", paths_in="count(DISTINCT path)"))
    )
    output_counts = (
        spark.read.schema("load_timestamp string, table_name string, day date")
        .json(f"{output_dir}/records")
        .groupBy("table_name", "day")
        .agg(
            *aliased_columns(
                records_out="count(*)",
                without_load_time="count_if(load_timestamp IS NULL)",
            )
        )
    )
    return input_counts.join(output_counts, ["table_name", "day"])


def erase_customer_data(
    spark: SparkSession, data_dir: str, status: str = "cancelled"
) -> DataFrame:
    """Erase customers with an order event in `status` from a copy, and count the matched and remaining rows."""
    source = Tables(spark, data_dir)
    customers = source.headers.filter(f"status = {literal(status)}")
    archive = Archive(spark, new_scratch_path(spark, "archive"))
    with _scratch_copy(source, PII_TABLES) as warehouse:
        erase_customers(
            warehouse,
            customers,
            repartition_small_input(source.archive_objects),
            archive,
        )
        return materialize(
            _count_matched_and_remaining(source, customers, warehouse, archive)
        )


def _count_matched_and_remaining(
    source: Tables, customers: DataFrame, warehouse: Warehouse, archive: Archive
) -> DataFrame:
    source_records = parse_archive_records(
        repartition_small_input(source.archive_objects)
    )
    remaining_records = parse_archive_records(archive.read())
    subjects = ErasureSubjects.of(customers, source.read, source_records)
    dfs = []
    for table in PII_TABLES:
        stores = {"table": (source.read(table), warehouse.read(table))}
        if table in LOADED_TABLES:
            stores["archive"] = tuple(
                records.filter(f"table_name = '{table.name}'")
                for records in (source_records, remaining_records)
            )
        pii_column = {"order": "customer_id", "shipping_address": "street"}.get(
            table.name, "user_id"
        )
        for store, (before, after) in stores.items():
            label_exprs = (f"'{store}' AS store", f"'{table.name}' AS table_name")
            dfs += [
                subjects.mark(table, before).selectExpr(*label_exprs, "is_matched"),
                after.selectExpr(
                    *label_exprs, "true AS is_left", f"{pii_column} AS value"
                ),
                source.spark.sql(f"SELECT {', '.join(label_exprs)}"),
            ]
    return (
        union_all(dfs)
        .groupBy("store", "table_name")
        .agg(
            *aliased_columns(
                rows_before="count(is_matched)",
                rows_matched="count_if(is_matched)",
                rows_after="count(is_left)",
                values_left="count(DISTINCT value)",
            )
        )
    )


def export_customer_data(
    spark: SparkSession, data_dir: str, status: str = "cancelled"
) -> DataFrame:
    """Export all rows for customers with an order event in `status` from a copy, and return the exported records."""
    detail_columns = {
        "order": "status",
        "item": "product_name",
        "shipping_address": "street",
        "user_activity": "ip_address",
        "user_customer_bridge": "user_id",
    }
    source = Tables(spark, data_dir)
    export_path = new_scratch_path(spark, "export")
    with _scratch_copy(source, map(table_named, detail_columns)) as warehouse:
        reader = Tables(spark, warehouse.folder.root)
        export_customers(
            reader, reader.headers.filter(f"status = {literal(status)}"), export_path
        )

    def build_field_expr(field_by_table: dict[str, str]) -> str:
        return f"record[map{tuple(name for pair in field_by_table.items() for name in pair)}[table_name]]"

    return read_export(spark, export_path).select(
        "customer_id",
        "table_name",
        *aliased_columns(
            row_id=build_field_expr(
                {name: table_named(name).key for name in detail_columns}
            ),
            batch_id="record.batch_id",
            load_timestamp="timestamp(record.load_timestamp)",
            detail=build_field_expr(detail_columns),
        ),
    )


@contextmanager
def _refreshed_warehouse(source: Tables, table: Table) -> Iterator[Warehouse]:
    with scratch_warehouse(source.spark) as warehouse:
        derived.refresh(warehouse, table, source)
        yield warehouse


def merge_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per loaded order, upsert the topic's order events, and return the resulting table."""
    tables = Tables(spark, data_dir)
    with _refreshed_warehouse(tables, derived.CURRENT_ORDERS) as warehouse:
        with warehouse.update() as update:
            derived.merge_messages(derived.CURRENT_ORDERS, tables.messages, update)
        return materialize(warehouse.read(derived.CURRENT_ORDERS).drop("batch_id"))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order's statuses with their validity periods, and return the resulting table."""
    with _refreshed_warehouse(
        Tables(spark, data_dir), derived.STATUS_HISTORY
    ) as warehouse:
        return materialize(warehouse.read(derived.STATUS_HISTORY))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per product, derived from the order line items, and return the resulting table."""
    with _refreshed_warehouse(Tables(spark, data_dir), derived.PRODUCTS) as warehouse:
        return materialize(warehouse.read(derived.PRODUCTS))


def refresh_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily inventory summary, apply the topic's new inventory events, and flag the rewritten days."""
    tables = Tables(spark, data_dir)
    with _refreshed_warehouse(tables, derived.DAILY_MOVEMENTS) as warehouse:
        with warehouse.update() as update:
            refreshed_days = derived.add_movements(
                update, parse_accepted_events(tables.messages, "inventory")
            )
        is_refreshed_expr = (
            is_in(
                "coalesce(string(event_day), '')",
                sorted(day or "" for day in refreshed_days),
            )
            if refreshed_days
            else "false"
        )
        return materialize(
            warehouse.read(derived.DAILY_MOVEMENTS).selectExpr(
                "*", f"{is_refreshed_expr} AS day_refreshed"
            )
        )


def resync_derived_tables(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 3, 26, tzinfo=UTC),
    now: datetime = NOW,
) -> DataFrame:
    """Derive current orders and the inventory summary from a copy, roll it back, refresh them, and compare totals."""
    measures = {
        derived.CURRENT_ORDERS: aliased_columns(
            day="order_date", label="status", count="1L", total="total_amount"
        ),
        derived.DAILY_MOVEMENTS: aliased_columns(
            day="event_day",
            label="reason",
            count="movements",
            total="double(net_change)",
        ),
    }
    group_keys = ["derived_table", "day", "label"]

    def refresh_and_aggregate(warehouse: Warehouse, suffix: str) -> DataFrame:
        source = Tables(spark, warehouse.folder.root)
        run_in_parallel(
            spark,
            (partial(derived.refresh, warehouse, table, source) for table in measures),
        )
        measure_rows = union_all(
            warehouse.read(table).select(
                *aliased_columns(derived_table=f"'{table.name}'"), *columns
            )
            for table, columns in measures.items()
        )
        sum_exprs = {f"{name}_{suffix}": f"sum({name})" for name in ("count", "total")}
        return materialize(
            measure_rows.groupBy(*group_keys).agg(*aliased_columns(**sum_exprs))
        )

    with _scratch_copy(Tables(spark, data_dir), [ORDER, INVENTORY]) as warehouse:
        before = refresh_and_aggregate(warehouse, "before")
        roll_back(warehouse, moment, now)
        after = refresh_and_aggregate(warehouse, "after")
    sum_exprs = {
        name: total(name)
        for name in ("count_before", "count_after", "total_before", "total_after")
    }
    return (
        union_all([before, after])
        .groupBy(*group_keys)
        .agg(*aliased_columns(**sum_exprs))
    )
