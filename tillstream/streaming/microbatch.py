"""Write a stream's micro-batches to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.sql import literal
from tillstream.model import Table
from tillstream.operators.groups import union_all
from tillstream.operators.incremental import insert_if_absent
from tillstream.sources.messages import repartition_small_input
from tillstream.sources.warehouse import LoadId, Transaction, Warehouse

# A redelivered message keeps its publish time, so the duplicate check reads a single day partition.
SEEN_MESSAGES = Table(
    "seen_message",
    {"message_id": "bigint", "publish_time": "timestamp"},
    cluster_by=("publish_time",),
    day_column="publish_day",
    day_from="to_date(publish_time)",
)
# Records the streaming query whose state store the warehouse's tables are bound to.
TRACKED_QUERY = Table(
    "followed_stream", {"query_id": "string"}, cluster_by=("query_id",)
)

BatchJob = Callable[[DataFrame, Transaction], None]


@dataclass(frozen=True)
class StreamFailure:
    """A streaming error, with the batch and sink where it occurred, if known."""

    error: Exception
    load: LoadId | None = None
    sink: str | None = None
    time: datetime = field(default_factory=lambda: datetime.now(UTC))


FailureCallback = Callable[[StreamFailure], None]
WriteRetryCallback = Callable[[LoadId, dict[str, Exception]], bool]


class CheckpointMismatchError(ValueError):
    """Raised when the checkpoint does not hold the state that the tables were built from. Nothing is written."""


def _validate_checkpoint(txn: Transaction) -> None:
    """Raise if the checkpoint does not match the tables, since mismatched state would duplicate or drop events."""
    snapshot, (query_id, batch_id) = txn.stored, txn.load
    last_batch_id = snapshot.last_number(query_id)
    if last_batch_id not in (batch_id - 1, batch_id) or bool(
        snapshot.last_change(TRACKED_QUERY)
    ) != (last_batch_id >= 0):
        raise CheckpointMismatchError(
            "the checkpoint does not go with these tables; use theirs, or start both anew"
        )


def _advance_state(
    batch: DataFrame, warehouse: Warehouse, txn: Transaction
) -> DataFrame:
    """Materialize a batch to update the state store. Replayed batches need this even if already committed."""
    _validate_checkpoint(txn)
    if txn.load.number == 0:
        txn.append(
            TRACKED_QUERY,
            warehouse.spark.sql(f"SELECT {literal(txn.load.source)} AS query_id"),
        )
    # The union moves the rows into the warehouse's session, as the batch's session has adaptive execution disabled.
    materialized_batch = txn.keep(union_all([warehouse.spark.range(0).select(), batch]))
    materialized_batch.count()
    return materialized_batch


def start_stream(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    job: BatchJob,
    interval: str | None = None,
    on_failure: FailureCallback | None = None,
    has_state: bool = False,
    after_batch: Callable[[], object] | None = None,
    retry_writes: WriteRetryCallback | None = None,
) -> StreamingQuery:
    """Call `job(batch, txn)` for each micro-batch and commit its writes.

    Spark may replay a batch after a failure. The batch ID is committed with its rows, under
    the query ID stored in the checkpoint, so an already committed batch is skipped. With an
    `interval` such as "5 minutes" the stream runs until stopped; otherwise it stops once it has caught up.

    A failed batch terminates the query, whose exception carries only the first cause's message. `on_failure` is
    called for every cause. If only writes failed, `retry_writes` first decides whether to retry them within the batch.

    With `has_state`, each batch holds the updated state rows, and the warehouse is bound to the checkpoint.
    The job must then write in every batch, even if the write is empty.

    `after_batch` is called after a batch is committed and before the next begins, so it may also write to the tables.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_id = LoadId(query_id, batch_id)
        failed_sinks = {}
        try:
            with warehouse.update(
                load_id, retry_writes and partial(retry_writes, load_id)
            ) as txn:
                failed_sinks = txn.failures
                if has_state:
                    batch = _advance_state(batch, warehouse, txn)
                if not txn.stored.has(load_id):
                    job(batch if has_state else repartition_small_input(batch), txn)
        except Exception as error:
            for sink, cause in (
                (failed_sinks or {None: error}).items() if on_failure else ()
            ):
                on_failure(StreamFailure(cause, load_id, sink))
            raise
        if after_batch:
            after_batch()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = messages.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", str(checkpoint)
    )
    return (
        writer.outputMode("update" if has_state else "append")
        .trigger(**trigger)
        .start()
    )


def deduplicate_messages(
    txn: Transaction,
    events: DataFrame,
    convert: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate messages within and across batches. Select only the needed columns first. See `insert_if_absent`."""
    return insert_if_absent(txn, SEEN_MESSAGES, events.distinct(), convert=convert)
