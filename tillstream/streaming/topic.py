"""Streaming health metrics for the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.functions.sql import aliased_columns
from tillstream.ingest.parsing import validate_messages
from tillstream.operators.groups import union_all
from tillstream.operators.incremental import MergeOnReadTable
from tillstream.sources.warehouse import Transaction
from tillstream.streaming.jobs import StreamingJob
from tillstream.streaming.microbatch import SEEN_MESSAGES, deduplicate_messages

MESSAGE_OUTCOMES = MergeOnReadTable(
    "message_outcome",
    {"hour_start": "timestamp", "event_type": "string", "outcome": "string"},
    {"deliveries": "bigint", "messages": "bigint", "payload_bytes": "bigint"},
    day_from="to_date(hour_start)",
)


class MessageOutcomes(StreamingJob):
    """Counts deliveries, distinct messages and payload bytes per publish hour, event type and outcome."""

    TABLES = (SEEN_MESSAGES, MESSAGE_OUTCOMES)

    def apply(self, messages: DataFrame, txn: Transaction) -> None:
        deliveries = txn.keep(
            validate_messages(messages).selectExpr(
                "message_id",
                "publish_time",
                "event_type",
                "outcome",
                "octet_length(payload) AS payload_bytes",
            )
        )
        new_messages = deduplicate_messages(txn, deliveries.drop("payload_bytes"))
        deltas = union_all(
            [
                deliveries.selectExpr("*", "1 AS deliveries"),
                new_messages.selectExpr("*", "1 AS messages"),
            ]
        )
        deltas = deltas.select(
            "*", *aliased_columns(hour_start="date_trunc('hour', publish_time)")
        )
        MESSAGE_OUTCOMES.accumulate(txn, deltas)

    def result(self) -> DataFrame:
        return MESSAGE_OUTCOMES.read(self.warehouse.snapshot())
