"""Replay quarantined messages."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from tillstream.functions.sql import literal
from tillstream.ingest.evolution import get_event_schemas
from tillstream.ingest.loader import (
    ARCHIVE_SINK,
    pin_load_parameters,
    resolve_target_table,
)
from tillstream.ingest.normalize import (
    build_rejected_rows,
    add_lineage_columns,
    build_table_rows,
)
from tillstream.ingest.parsing import validate_messages
from tillstream.model import LOADED_TABLES, REJECTS, Table
from tillstream.operators.groups import union_all
from tillstream.operators.joins import lookup_join
from tillstream.sources.archive import Archive
from tillstream.sources.messages import repartition_small_input
from tillstream.sources.warehouse import LoadId, Warehouse

# The outcome of each replayed message. For accepted messages, `batch_id` is the join key to the loaded rows.
REPLAYS = Table(
    "replayed_message",
    {
        "message_id": "bigint",
        "payload_hash": "bigint",
        "event_type": "string",
        "outcome": "string",
        "filled_keys": "int",
        "batch_id": "string",
    },
    cluster_by=("message_id",),
)

# Messages claimed by the latest replay. Recorded before it writes, since the quarantine may change before a retry.
REPLAY_CLAIMS = Table(
    "replay_claim",
    {"message_id": "bigint", "payload_hash": "bigint"},
    cluster_by=("message_id",),
)

_REPLAY = "quarantine-replay"
_CLAIM = "quarantine-replay-claim"
_PAYLOAD_HASH = "xxhash64(payload) AS payload_hash"
_IS_MISSING_KEY = "reason = 'missing_key'"


def replay_missing_keys(
    warehouse: Warehouse,
    archive: Archive | None = None,
    load_time: datetime | None = None,
) -> None:
    """Replay messages that were rejected for missing keys, treating those keys as null.

    Each message is replayed once, regardless of redeliveries or reruns. Recovered messages are removed
    from the quarantine in the commit that loads them. Those that also have an invalid value remain, with
    an updated reason. A failed replay resumes with the same messages and load time, so it reproduces
    any rows it already archived, even if the quarantine has been rewritten since.
    """
    snapshot = warehouse.snapshot()
    if snapshot.read(REJECTS).filter(_IS_MISSING_KEY).isEmpty():
        return
    load_id, claim_id = (
        LoadId(source, snapshot.last_number(_REPLAY) + 1)
        for source in (_REPLAY, _CLAIM)
    )
    with warehouse.update(claim_id) as txn:
        pending_df = txn.stored.read(REJECTS).filter(_IS_MISSING_KEY)
        txn.replace(
            REPLAY_CLAIMS, pending_df.selectExpr("message_id", _PAYLOAD_HASH).distinct()
        )
    params = pin_load_parameters(
        warehouse, load_id, time=(load_time or datetime.now(UTC)).isoformat()
    )
    _replay_messages(
        warehouse, archive, load_id, datetime.fromisoformat(params["time"])
    )
    if snapshot.has(claim_id):
        replay_missing_keys(warehouse, archive, load_time)


def _replay_messages(
    warehouse: Warehouse, archive: Archive | None, load_id: LoadId, load_time: datetime
) -> None:
    with warehouse.update(load_id) as txn:
        rejects_table = txn.stored.widened(REJECTS)
        join_keys = list(REPLAY_CLAIMS.columns)
        partitions = txn.stored.partitions_with(
            REJECTS, lambda df: df.filter(_IS_MISSING_KEY)
        )
        rejects_df = txn.stored.read_partitions(rejects_table, partitions).selectExpr(
            "*", _PAYLOAD_HASH
        )
        claimed_df, unclaimed_df = (
            lookup_join(
                rejects_df.filter(_IS_MISSING_KEY),
                txn.stored.read(REPLAY_CLAIMS),
                join_keys,
                how,
            )
            for how in ("left_semi", "left_anti")
        )
        messages = claimed_df.drop(
            "reason", "event_type", "fields", "payload_hash"
        ).distinct()
        tables = [
            resolve_target_table(txn.stored, table, messages) for table in LOADED_TABLES
        ]
        validated_df = validate_messages(
            repartition_small_input(messages),
            fill_absent=True,
            shapes=get_event_schemas(tables),
        )
        validated_df = txn.keep(add_lineage_columns(validated_df, literal(load_time)))

        unprocessed_df = lookup_join(
            validated_df,
            txn.stored.read(REPLAYS).select(*join_keys),
            join_keys,
            "left_anti",
        )
        recovered_by_table = {
            table: build_table_rows(unprocessed_df, table) for table in tables
        }
        for table, recovered_df in recovered_by_table.items():
            txn.append(table, recovered_df)
        if archive:
            txn.alongside(
                ARCHIVE_SINK,
                partial(
                    archive.write,
                    recovered_by_table,
                    load_time,
                    f"{load_id.source}-{load_id.number}",
                ),
            )
        txn.append(
            REPLAYS,
            unprocessed_df.withColumnRenamed("absent_keys", "filled_keys").select(
                *REPLAYS.columns
            ),
        )

        remaining_dfs = [
            rejects_df.filter(f"NOT {_IS_MISSING_KEY}"),
            unclaimed_df,
            build_rejected_rows(validated_df),
        ]
        txn.replace_partitions(
            rejects_table, union_all(remaining_dfs).drop("payload_hash"), partitions
        )
