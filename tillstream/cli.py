"""The jobs as commands."""

from __future__ import annotations

import argparse
import inspect
import json
import re
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstream.ingest.bridge import merge_links
from tillstream.ingest.evolution import add_columns
from tillstream.ingest.loader import ALL_SINKS, BATCH_LOG, Loader, read_batch_log
from tillstream.ingest.quarantine import REPLAY_CLAIMS, replay_missing_keys
from tillstream.maintenance import archive_jobs, derived
from tillstream.maintenance.erasure import erase_customers, list_pending_erasure_paths
from tillstream.maintenance.export import export_customers
from tillstream.maintenance.history import read_changes, roll_back
from tillstream.maintenance.layout import vacuum_superseded, compact, import_tables
from tillstream.maintenance.partitions import (
    BATCH_TABLES,
    DailyMerge,
    merge_loads,
    partition_health,
)
from tillstream.model import (
    BRIDGE,
    DECLARED_TABLES,
    LOADED_TABLES,
    REJECTS,
    table_named,
    with_event_buckets,
)
from tillstream.queries import QUERIES
from tillstream.session import get_session
from tillstream.sources.archive import Archive
from tillstream.sources.messages import stream_records, stream_topic
from tillstream.sources.tables import Tables
from tillstream.sources.warehouse import Warehouse
from tillstream.streaming.activity import ActivityWindows, LoginBursts, UserVisits
from tillstream.streaming.orders import CartToOrder, OrderTotals, StalledOrders
from tillstream.streaming.stock import LowStockAlerts, StockLevels
from tillstream.streaming.supervision import Backoff, RunLog, supervise
from tillstream.streaming.topic import MessageOutcomes

# Each live job, with the table of `--data` that it needs besides the stream.
LIVE_JOBS = {
    "message_outcomes": (MessageOutcomes, None),
    "activity_windows": (ActivityWindows, None),
    "login_bursts": (LoginBursts, None),
    "user_visits": (UserVisits, None),
    "stock_levels": (StockLevels, "inventory"),
    "low_stock_alerts": (LowStockAlerts, "inventory"),
    "order_totals": (OrderTotals, None),
    "stalled_orders": (StalledOrders, None),
    "cart_to_order": (CartToOrder, "user_customer_bridge"),
}

# The exit status of a command that did its part of an erasure, while paths with erased values still exist.
EXIT_ERASURE_PENDING = 3
# The exit status of a check that found rows to be lost or misfiled.
EXIT_VERIFY_FAILED = 4

# How the text of a query's parameter is read, by the first type in its annotation.
_TYPE_PARSERS = {
    "int": int,
    "float": float,
    "str": str,
    "bool": {"true": True, "false": False}.__getitem__,
    "dict": json.loads,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}


def _open_archive(spark: SparkSession, args: argparse.Namespace) -> Archive | None:
    return Archive(spark, args.archive) if args.archive else None


def _build_loader(spark: SparkSession, args: argparse.Namespace) -> Loader:
    warehouse = Warehouse(spark, args.warehouse)
    upkeep = DailyMerge(warehouse) if args.merge_daily else None
    return Loader(
        warehouse,
        _open_archive(spark, args),
        args.tables,
        args.strict,
        args.once_per_message,
        after_batch=upkeep,
    )


def _build_backoff(args: argparse.Namespace) -> Backoff:
    return Backoff(
        args.first_pause, args.longest_pause, args.retries, args.batch_timeout
    )


def _read_customer_ids(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema("customer_id string").parquet(args.customers)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream a topic, or any source of bus records, into the warehouse, the archive and the quarantine.

    A batch that cannot be written is tried again after growing pauses, without end unless --retries is given.
    """
    if args.format:
        messages = stream_records(
            spark,
            args.format,
            dict(option.partition("=")[::2] for option in args.options),
        )
    else:
        messages = stream_topic(spark, args.topic)
    _build_loader(spark, args).run(
        messages, args.checkpoint, args.interval, _build_backoff(args)
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of JSON lines; files that were loaded before are skipped."""
    _build_loader(spark, args).backfill(args.files, _build_backoff(args))


def _log(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the finished batches with their rows per sink and their lag, or the failures, the latest first."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.of == "failures":
        return RunLog(warehouse).failures().orderBy("failed_at", ascending=False)
    return read_batch_log(warehouse).orderBy("load_timestamp", ascending=False)


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move exported tables into the warehouse."""
    import_tables(
        Warehouse(spark, args.warehouse), Tables(spark, args.data), DECLARED_TABLES
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the six tables if they are missing, and give their namespace in the Spark catalog its name."""
    Warehouse(spark, args.warehouse).create_tables(
        with_event_buckets(args.event_buckets), args.namespace
    )


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append Parquet rows to a table by column name. Rows that do not fit its declaration are refused whole."""
    with Warehouse(spark, args.warehouse).update() as update:
        update.append(args.table, spark.read.parquet(args.rows))


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query on the warehouse's tables by name. It needs no lasting catalog."""
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(Warehouse(spark, args.warehouse).create_tables())
    try:
        return spark.sql(args.statement)
    finally:
        spark.catalog.setCurrentDatabase(before)


def _changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give the whole rows that a loaded table has gained since a time within the last seven days."""
    table = table_named(args.table, LOADED_TABLES)
    return read_changes(
        Tables(spark, args.warehouse),
        table,
        args.after,
        args.through or datetime.now(UTC),
    )


def _evolve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add columns to a loaded table, which later loads fill from the fields of their names."""
    add_columns(
        Warehouse(spark, args.warehouse),
        {args.table: dict(column.partition("=")[::2] for column in args.add)},
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all that the tables hold on the customers in a Parquet list to a new folder of JSON lines."""
    export_customers(
        Tables(spark, args.warehouse), _read_customer_ids(spark, args), args.target
    )


def _report_pending_paths(paths: list[str]) -> int:
    if paths:
        print(
            "The erasure is unfinished until these paths are removed:", *paths, sep="\n"
        )
    return EXIT_ERASURE_PENDING if paths else 0


def _erase(spark: SparkSession, args: argparse.Namespace) -> int:
    """Erase the customers in a Parquet list. Exits with 3 while paths that hold their data have yet to be removed."""
    warehouse = Warehouse(spark, args.warehouse)
    target = Archive(spark, args.target)
    old_archive = Archive(spark, args.archive).folder.root
    live_states = [Warehouse(spark, folder) for folder in args.live_states]
    return _report_pending_paths(
        erase_customers(
            warehouse,
            _read_customer_ids(spark, args),
            _archived(spark, args),
            target,
            old_archive,
            live_states,
        )
    )


def _unfinished(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print the paths that still hold erased data, and exit with 3 if there are any."""
    return _report_pending_paths(
        list_pending_erasure_paths(Warehouse(spark, args.warehouse))
    )


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders of the tables that no longer count and may be removed.

    While any job is writing, give --written-before a time before its current write began.
    """
    tables = (*BATCH_TABLES, BRIDGE, REPLAY_CLAIMS, *derived.DERIVED_TABLES)
    for path in vacuum_superseded(
        Warehouse(spark, args.warehouse), tables, args.written_before
    ):
        print(path)


def _link(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet feed of (user_id, customer_id) into the bridge."""
    links = spark.read.schema("user_id string, customer_id string").parquet(args.links)
    merge_links(Warehouse(spark, args.warehouse), links)


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the quarantined messages that only lack keys."""
    replay_missing_keys(Warehouse(spark, args.warehouse), _open_archive(spark, args))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the loaded tables without copies, in few clustered files. `rejects` and `load_batch` can be named too."""
    tables = [
        table_named(name, (*LOADED_TABLES, REJECTS, BATCH_LOG)) for name in args.tables
    ]
    days = args.days and [day.isoformat() for day in args.days]
    compact(Warehouse(spark, args.warehouse), tables, days, args.loaded_after)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the batches of each past load day into one partition per table and day. No row changes."""
    merge_loads(Warehouse(spark, args.warehouse), before=args.before)


def _verify(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print the days on which a table has lost files or has misfiled rows, and exit with 4 if there are any."""
    health = partition_health(
        Warehouse(spark, args.warehouse).snapshot(), (*BATCH_TABLES, BRIDGE)
    )
    damaged = (
        health.filter("lost_partitions + misfiled_rows > 0")
        .orderBy("table_name", "partition_day")
        .collect()
    )
    for day in damaged:
        print(json.dumps(day.asDict(), default=str))
    return EXIT_VERIFY_FAILED if damaged else 0


def _derive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring a derived table up to date, from the loaded tables and a topic's events."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = Tables(spark, args.warehouse)
    table = table_named(args.table, derived.DERIVED_TABLES)
    derived.refresh(warehouse, table, tables)
    if args.topic:
        derived.merge_new_topic_files(warehouse, table, args.topic)
    return warehouse.read(table)


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Put the loaded tables back to how they stood at a time within the last seven days."""
    roll_back(Warehouse(spark, args.warehouse), args.to)


def _archived(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return Archive(spark, args.archive).read(
        args.one_record_per_file, vars(args).get("days")
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the archived rows that the tables lack."""
    archive_jobs.restore_missing_records(
        Warehouse(spark, args.warehouse), _archived(spark, args)
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the records that are in the archive, the warehouse or both."""
    return archive_jobs.reconcile(
        _archived(spark, args), Warehouse(spark, args.warehouse).snapshot().read
    )


def _pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pack the archive into a few files per table and day, in a new folder."""
    print(
        archive_jobs.pack(
            archive_jobs.with_record_keys(_archived(spark, args)), args.target
        )
    )


def _live(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a live view up to date from a topic."""
    job_type, table = LIVE_JOBS[args.job]
    if table and not args.data:
        raise ValueError(f"{args.job} needs --data, for the table {table}")
    inputs = [Tables(spark, args.data).read(table_named(table))] if table else []
    job = job_type(Warehouse(spark, args.state), *inputs)
    if args.tidy:
        job.tidy()
    start = partial(
        job.start, stream_topic(spark, args.topic), args.checkpoint, args.interval
    )
    supervise(start, job.warehouse, _build_backoff(args))
    return job.result()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a query on a warehouse or a folder of exported tables."""
    query = QUERIES[args.name]
    accepted = dict(list(inspect.signature(query).parameters.items())[2:])
    values = {}
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in accepted:
            raise ValueError(
                f"{args.name} has no parameter {name!r}; it has: {', '.join(accepted) or 'none'}"
            )
        values[name] = _TYPE_PARSERS[re.match(r"\w+", accepted[name].annotation)[0]](
            text
        )
    return query(spark, args.data, **values)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Load, maintain and query commerce events."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the queries.")

    def command(run, *required: str) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        options = commands.add_parser(
            name, help=run.__doc__.splitlines()[0], description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in required:
            options.add_argument(f"--{name}", required=True)
        return options

    load = command(_load, "warehouse", "checkpoint")
    sql = command(_sql, "warehouse")
    erase = command(_erase, "customers", "warehouse", "archive", "target")
    live = command(_live, "topic", "state", "checkpoint")
    query = command(_query, "data")
    reconcile = command(_reconcile, "archive", "warehouse")
    restore = command(_restore, "archive", "warehouse")
    pack = command(_pack, "archive", "target")
    derive = command(_derive, "warehouse")
    backfill = command(_backfill, "files", "warehouse")
    changes = command(_changes, "warehouse", "table")
    log = command(_log, "warehouse")
    for options in (load, backfill, live):
        options.add_argument(
            "--retries", type=int, help="give up after so many retries in a row"
        )
        options.add_argument(
            "--first-pause", type=float, default=Backoff.first, metavar="SECONDS"
        )
        options.add_argument(
            "--longest-pause", type=float, default=Backoff.ceiling, metavar="SECONDS"
        )
        options.add_argument(
            "--batch-timeout",
            type=float,
            metavar="SECONDS",
            help="cancel and retry a longer batch",
        )
    for options in (load, backfill, command(_replay, "warehouse")):
        options.add_argument(
            "--archive", help="also archive every row below this folder"
        )
    for options in (load, backfill):
        options.add_argument(
            "--tables", nargs="+", choices=ALL_SINKS, default=ALL_SINKS
        )
        options.add_argument(
            "--strict", action="store_true", help="fail on a rejected message"
        )
        options.add_argument(
            "--once-per-message", action="store_true", help="drop redeliveries"
        )
        options.add_argument(
            "--merge-daily",
            action="store_true",
            help="merge each load day's batches once it is over",
        )
    for options in (load, live):
        options.add_argument(
            "--interval", help='such as "5 minutes"; without it, stop once caught up'
        )
    for options in (reconcile, restore, pack, erase):
        options.add_argument(
            "--one-record-per-file",
            action="store_true",
            help="the archive holds indented documents",
        )
    for options in (restore, pack):
        options.add_argument(
            "--days",
            nargs="+",
            type=date.fromisoformat,
            help="only the records loaded on these days",
        )
    for options in (query, sql, live, reconcile, derive, changes, log):
        options.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing its start",
        )

    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--topic", help="a folder to which the message bus exports Parquet"
    )
    source.add_argument(
        "--format", help="a Spark streaming source of bus records, such as kafka"
    )
    load.add_argument(
        "--options",
        nargs="+",
        default=[],
        metavar="KEY=VALUE",
        help="the options of that source",
    )
    sql.add_argument("statement")
    erase.add_argument(
        "--live-states",
        nargs="+",
        default=[],
        metavar="FOLDER",
        help="the --state of each live view",
    )
    evolve = command(_evolve, "warehouse", "table")
    evolve.add_argument("--add", nargs="+", required=True, metavar="COLUMN=TYPE")
    command(_superseded, "warehouse").add_argument(
        "--written-before", type=datetime.fromisoformat
    )
    live.add_argument("job", choices=LIVE_JOBS)
    live.add_argument(
        "--tidy",
        action="store_true",
        help="first gather up the job's state into few files",
    )
    live.add_argument(
        "--data",
        help="the warehouse or export with the history that the job starts from",
    )
    derive.add_argument(
        "table", choices=[table.name for table in derived.DERIVED_TABLES]
    )
    derive.add_argument(
        "--topic",
        help="merge these messages in; for the tables that are kept by merging",
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--set", nargs="+", default=[], metavar="PARAMETER=VALUE")
    command(_import, "data", "warehouse")
    command(_publish, "warehouse", "namespace").add_argument(
        "--event-buckets",
        type=int,
        default=0,
        help="bucket an order's tables by event, to join them in place",
    )
    command(_append, "rows", "warehouse", "table")
    command(_export, "customers", "warehouse", "target")
    command(_unfinished, "warehouse")
    command(_verify, "warehouse")
    command(_merge, "warehouse").add_argument(
        "--before", type=date.fromisoformat, help="today, unless given"
    )
    log.add_argument("of", choices=["batches", "failures"])
    changes.add_argument("--after", required=True, type=datetime.fromisoformat)
    changes.add_argument(
        "--through", type=datetime.fromisoformat, help="now, unless given"
    )
    command(_link, "links", "warehouse")
    command(_rollback, "warehouse").add_argument(
        "--to", required=True, type=datetime.fromisoformat
    )
    compaction = command(_compact, "warehouse")
    compaction.add_argument(
        "--tables", nargs="+", default=[table.name for table in LOADED_TABLES]
    )
    compaction.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="only these day partitions"
    )
    compaction.add_argument(
        "--loaded-after",
        type=datetime.fromisoformat,
        help="only what has received rows since",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        result = args.run(get_session(), args)
    except ValueError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if not isinstance(result, DataFrame):
        return result or 0
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
    return 0
