"""Load a stream of mixed event types into five tables, the archive and the quarantine table."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.sql import literal, aliased_columns, total
from tillstream.ingest.evolution import get_added_fields, get_event_schemas
from tillstream.ingest.normalize import (
    build_rejected_rows,
    add_lineage_columns,
    build_table_rows,
)
from tillstream.ingest.parsing import (
    IS_ACCEPTED,
    IS_REJECTED,
    parse_accepted_events,
    validate_messages,
)
from tillstream.model import (
    BUS_POSITION_COLUMNS,
    EVENT_TYPE_BY_TABLE,
    EVENT_TYPES,
    ITEM,
    LOADED_TABLES,
    MESSAGE_ID_COLUMNS,
    REJECTS,
    Table,
    table_named,
)
from tillstream.sources.archive import Archive
from tillstream.sources.files import Folder
from tillstream.sources.messages import repartition_small_input, stream_lines
from tillstream.sources.warehouse import LoadId, Snapshot, Transaction, Warehouse
from tillstream.streaming.microbatch import (
    FailureCallback,
    WriteRetryCallback,
    deduplicate_messages,
    start_stream,
)
from tillstream.streaming.supervision import Backoff, RunLog, supervise

ALL_SINKS = tuple(table.name for table in (*LOADED_TABLES, REJECTS))
ARCHIVE_SINK = "archive"

# One row per completed batch and sink. Committed atomically with the batch's data, so it is written exactly once.
# `lag_seconds` is the time from publish to load for the oldest message in the batch.
BATCH_LOG = Table(
    "load_batch",
    {
        "source": "string",
        "batch": "bigint",
        "load_timestamp": "timestamp",
        "messages": "bigint",
        "ignored": "bigint",
        "lag_seconds": "double",
        "sink": "string",
        "row_count": "bigint",
    },
    cluster_by=("load_timestamp",),
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class RejectedMessageError(ValueError):
    """Raised when a message fails validation in strict mode. No data from its batch is written."""


def with_message_identity(table: Table) -> Table:
    """Return the table definition with the message ID columns that `once_per_message` adds."""
    return table.plus(MESSAGE_ID_COLUMNS)


def resolve_target_table(
    snapshot: Snapshot, table: Table, messages: DataFrame
) -> Table:
    """Return the table definition extended with the evolved columns that these messages can populate."""
    evolved_table = snapshot.widened(table)
    metadata_columns = {
        name: dtype
        for name, dtype in (MESSAGE_ID_COLUMNS | BUS_POSITION_COLUMNS).items()
        if name in messages.columns
    }
    return table.plus(
        get_added_fields(evolved_table)
        | {
            name: dtype
            for name, dtype in metadata_columns.items()
            if name in evolved_table.columns
        }
    )


def pin_load_parameters(
    warehouse: Warehouse, load_id: LoadId, **params: object
) -> dict:
    """Return the parameters (e.g. load time) of a load's first attempt, persisting them before it writes any data."""
    params_path = (
        f"attempts/{hashlib.sha256(json.dumps(load_id).encode()).hexdigest()}.json"
    )
    warehouse.folder.create_text(params_path, json.dumps(params))
    return json.loads(warehouse.folder.read_text(params_path))


def read_batch_log(warehouse: Warehouse) -> DataFrame:
    """Return completed batches, with the `seconds` and `end_offset` that Spark reported for supervised runs."""
    return warehouse.read(BATCH_LOG).join(
        RunLog(warehouse).progress(), ["source", "batch"], "left"
    )


def _log_batch(txn: Transaction, stats: Row, row_counts: dict[str, int]) -> None:
    source, batch_number = (
        (literal(txn.load.source), txn.load.number) if txn.load else ("NULL", "NULL")
    )
    load_time, lag = (
        (f"timestamp_micros({stats.load_micros})", f"{stats.lag!r}D")
        if stats.messages
        else ("now()", "NULL")
    )
    batch_values = f"{source}, {batch_number}, {load_time}, {stats.messages}, {stats.ignored}, {lag}"
    rows = ", ".join(
        f"({batch_values}, '{sink}', {count})" for sink, count in row_counts.items()
    )
    txn.append(
        BATCH_LOG, txn.stored.log.spark.sql(f"VALUES {rows}").toDF(*BATCH_LOG.columns)
    )


def _select_deliveries(messages: DataFrame, load_time_expr: str) -> DataFrame:
    position_columns = (
        name for name in BUS_POSITION_COLUMNS if name in messages.columns
    )
    return messages.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "payload",
        *position_columns,
        f"{load_time_expr} AS load_timestamp",
    )


@dataclass(frozen=True)
class Loader:
    """Load messages into the given warehouse `tables` and, optionally, an archive.

    By default every delivery is loaded, including late arrivals. `once_per_message` deduplicates
    redeliveries with no time limit. With `strict`, a rejected message fails its batch.
    If messages carry a message bus partition and offset, these are written to every row. With
    `log_batches`, each batch records its per-sink row counts and lag in the `load_batch` table.
    Streams call `after_batch` between batches, for maintenance such as `DailyMerge`.

    A batch's tables are committed atomically, after its archive files are written. Retries reuse
    the same load time and IDs, so they write the missing output consistently with what already exists.
    """

    warehouse: Warehouse
    archive: Archive | None = None
    tables: Sequence[str] = ALL_SINKS
    strict: bool = False
    once_per_message: bool = False
    log_batches: bool = True
    after_batch: Callable[[], object] | None = None

    def __post_init__(self) -> None:
        for name in self.tables:
            table_named(name, (*LOADED_TABLES, REJECTS))

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        interval: str | None = None,
        on_failure: FailureCallback | None = None,
        retry_writes: WriteRetryCallback | None = None,
    ) -> StreamingQuery:
        """Load a stream of (message_id, publish_time, payload) until a batch fails. See `start_stream`."""
        # On a streaming DataFrame this is the micro-batch timestamp, which the checkpoint preserves for replays.
        deliveries = _select_deliveries(messages, "current_timestamp()")
        return start_stream(
            deliveries,
            self.warehouse,
            checkpoint,
            self._load_batch,
            interval,
            on_failure,
            after_batch=self.after_batch,
            retry_writes=retry_writes,
        )

    def run(
        self,
        messages: DataFrame,
        checkpoint: str,
        interval: str | None = None,
        backoff: Backoff = Backoff(),
    ) -> None:
        """Load a stream and await termination, retrying failures with backoff. See `supervise`."""
        supervise(
            partial(self.start, messages, checkpoint, interval),
            self.warehouse,
            backoff,
            within_batch=True,
        )

    def backfill(self, folder: str, backoff: Backoff = Backoff()) -> None:
        """Load the JSON Lines files under a folder. Subsequent runs load only new files."""
        spark = self.warehouse.spark
        source_path = Folder(spark, folder).root
        checkpoint_name = hashlib.sha256(
            " ".join([source_path, *sorted(self.tables)]).encode()
        ).hexdigest()[:32]
        self.run(
            stream_lines(spark, source_path),
            self.warehouse.folder.path(f"_backfills/{checkpoint_name}"),
            backoff=backoff,
        )

    def load(
        self,
        messages: DataFrame,
        load_time: datetime | None = None,
        name: str | None = None,
    ) -> None:
        """Load a bounded set of messages. Passing a `name` makes the load idempotent.

        Retries of a named load reuse the first attempt's load time, so they produce the same IDs and archive files.
        """
        load_id = LoadId(name) if name else None
        load_time = load_time or datetime.now(UTC)
        if load_id:
            if self.warehouse.snapshot().has(load_id):
                return
            load_time = datetime.fromisoformat(
                pin_load_parameters(
                    self.warehouse, load_id, time=load_time.isoformat()
                )["time"]
            )
        with self.warehouse.update(load_id) as txn:
            self._load_batch(
                repartition_small_input(
                    _select_deliveries(messages, literal(load_time))
                ),
                txn,
            )

    def load_history(self, messages: DataFrame, name: str) -> None:
        """Load historical messages idempotently, using each message's publish time as its load time."""
        if self.archive:
            raise ValueError(
                "the archive is filed by the time of a load, which a history does not have"
            )
        with self.warehouse.update(LoadId(name)) as txn:
            if not txn.stored.has(txn.load):
                self._load_batch(
                    repartition_small_input(
                        _select_deliveries(messages, "publish_time")
                    ),
                    txn,
                )

    def _load_batch(self, messages: DataFrame, txn: Transaction) -> None:
        position_columns = {
            name: dtype
            for name, dtype in BUS_POSITION_COLUMNS.items()
            if name in messages.columns
        }
        metadata_columns = (
            position_columns | MESSAGE_ID_COLUMNS
            if self.once_per_message
            else position_columns
        )
        tables = [
            resolve_target_table(txn.stored, table, messages).plus(metadata_columns)
            for table in LOADED_TABLES
            if table.name in self.tables
        ]
        parse = partial(self._parse, tables=tables)
        rejects_table = REJECTS.plus(position_columns)
        if len(self.tables) == 1 and not (
            self.archive or self.strict or self.log_batches
        ):
            # The parsed data has a single consumer. Cache the output rows instead, as clustering reads its input twice.
            validated_df = parse(self._to_load(messages, txn))
            table, output_df = (
                (tables[0], build_table_rows(validated_df, tables[0]))
                if tables
                else (rejects_table, build_rejected_rows(validated_df))
            )
            txn.append(table, txn.keep(output_df))
            return

        # Parse once for all sinks. The deduplication state reuses the result too, unless parsing filters out messages.
        if self.once_per_message and self._judges_all(tables):
            validated_df = deduplicate_messages(txn, messages, parse)
        else:
            validated_df = txn.keep(parse(self._to_load(messages, txn)))
        sink_filters = {
            table.name: f"{IS_ACCEPTED} AND event_type = '{EVENT_TYPE_BY_TABLE[table.name]}'"
            for table in tables
        }
        sink_filters |= (
            {REJECTS.name: IS_REJECTED} if REJECTS.name in self.tables else {}
        )
        stats = validated_df.agg(
            *aliased_columns(
                **{
                    name: total("size(items)" if name == ITEM.name else "1", condition)
                    for name, condition in sink_filters.items()
                },
                messages="count(*)",
                ignored="count_if(outcome = 'ignored')",
                rejected=f"min(struct(message_id, outcome, fields)) FILTER (WHERE {IS_REJECTED})",
                load_micros="unix_micros(max(load_timestamp))",
                lag="coalesce(max(unix_micros(load_timestamp) - unix_micros(publish_time)) / 1e6, 0)",
            )
        ).first()
        if stats.rejected and self.strict:
            message_id, reason, fields = stats.rejected
            raise RejectedMessageError(
                f"message {message_id} is rejected: {reason} {fields or ''}".strip()
            )

        row_counts = {name: stats[name] for name in sink_filters}
        dfs_by_table = {}
        for table in tables:
            if row_counts[table.name]:
                dfs_by_table[table] = build_table_rows(validated_df, table)
                txn.append(table, dfs_by_table[table])
            else:
                txn.create(table)
        if row_counts.get(REJECTS.name):
            txn.append(rejects_table, build_rejected_rows(validated_df))
        if self.archive:
            row_counts[ARCHIVE_SINK] = sum(row_counts[table.name] for table in tables)
        if self.archive and dfs_by_table:
            load_time = _EPOCH + timedelta(microseconds=stats.load_micros)
            load_name = txn.load and f"{txn.load.source}-{txn.load.number}"
            txn.alongside(
                ARCHIVE_SINK,
                partial(self.archive.write, dfs_by_table, load_time, load_name),
            )
        if self.log_batches:
            _log_batch(txn, stats, row_counts)

    def _to_load(self, messages: DataFrame, txn: Transaction) -> DataFrame:
        return (
            deduplicate_messages(txn, messages) if self.once_per_message else messages
        )

    def _parse(self, messages: DataFrame, tables: Sequence[Table]) -> DataFrame:
        """Validate messages and add lineage columns. Keep only rejected payloads, which the quarantine needs."""
        validated_df = add_lineage_columns(
            self._judge(messages, tables), "load_timestamp"
        )
        return validated_df.withColumn(
            "payload", *aliased_columns(payload=f"IF({IS_REJECTED}, payload, NULL)")
        )

    def _judges_all(self, tables: Sequence[Table]) -> bool:
        required_types = {EVENT_TYPE_BY_TABLE[table.name] for table in tables}
        return (
            self.strict
            or self.log_batches
            or REJECTS.name in self.tables
            or required_types.issuperset(EVENT_TYPES)
        )

    def _judge(self, messages: DataFrame, tables: Sequence[Table]) -> DataFrame:
        """Validate all messages if rejects or counts are needed; otherwise parse only the tables' event types."""
        required_types = {EVENT_TYPE_BY_TABLE[table.name] for table in tables}
        schemas = get_event_schemas(tables)
        if self._judges_all(tables):
            return validate_messages(messages, shapes=schemas)
        return parse_accepted_events(
            messages,
            *(event_type for event_type in EVENT_TYPES if event_type in required_types),
            shapes=schemas,
        )
