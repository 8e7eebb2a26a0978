"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstream.model import Table
from tillstream.operators.incremental import MergeOnReadTable
from tillstream.sources.catalog import partition_day
from tillstream.sources.warehouse import Transaction, Warehouse
from tillstream.streaming.microbatch import FailureCallback, start_stream


class StreamingJob(ABC):
    """A job that applies each micro-batch of messages to its `TABLES`. Each job needs its own warehouse directory."""

    TABLES: tuple[Table | MergeOnReadTable, ...]

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        interval: str | None = None,
        on_failure: FailureCallback | None = None,
    ) -> StreamingQuery:
        """Start consuming a stream of (message_id, publish_time, payload). See `start_stream` for the other arguments."""
        messages = messages.select("message_id", "publish_time", "payload")
        return start_stream(
            messages, self.warehouse, checkpoint, self.apply, interval, on_failure
        )

    @abstractmethod
    def apply(self, messages: DataFrame, txn: Transaction) -> None:
        """Write the changes from one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of its latest commit."""

    def tidy(self) -> None:
        """Compact the day partitions written by multiple batches. Run periodically; results are unaffected."""
        with self.warehouse.update() as txn:
            for job_table in self.TABLES:
                base_table = (
                    job_table.table
                    if isinstance(job_table, MergeOnReadTable)
                    else job_table
                )
                partitions_per_day = Counter(
                    map(partition_day, txn.stored.partitions(base_table))
                )
                days_to_compact = {
                    day for day, count in partitions_per_day.items() if count > 1
                }
                if days_to_compact and base_table is job_table:
                    txn.replace(
                        base_table,
                        txn.stored.read(base_table, days_to_compact),
                        days_to_compact,
                    )
                elif days_to_compact:
                    job_table.tidy(txn, days_to_compact)


class StatefulJob(StreamingJob):
    """A job that keeps per-key state in Spark's state store, so each batch fetches only its own keys.

    `apply` receives the rows updated by `fold` instead of messages. The state is stored in the checkpoint, so keep
    the checkpoint with the warehouse: using a different one raises `CheckpointMismatchError`.
    """

    def start(
        self,
        messages: DataFrame,
        checkpoint: str,
        interval: str | None = None,
        on_failure: FailureCallback | None = None,
    ) -> StreamingQuery:
        changes = self.fold(messages.select("message_id", "publish_time", "payload"))
        return start_stream(
            changes,
            self.warehouse,
            checkpoint,
            self.apply,
            interval,
            on_failure,
            has_state=True,
        )

    @abstractmethod
    def fold(self, messages: DataFrame) -> DataFrame:
        """Build the stateful part of the streaming plan."""
