"""Populate the user-customer bridge table. No event contains both IDs, so the pairs come from a separate feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstream.functions.lineage import deterministic_id
from tillstream.functions.sql import all_not_null, aliased_columns
from tillstream.model import BRIDGE, Table
from tillstream.operators.groups import union_all
from tillstream.operators.joins import lookup_join
from tillstream.sources.warehouse import Warehouse

# Feed or bridge rows with a null user_id or customer_id.
INCOMPLETE_LINKS = Table(
    "incomplete_link", BRIDGE.columns, cluster_by=BRIDGE.cluster_by
)

_IS_COMPLETE_LINK = all_not_null("user_id", "customer_id")


def merge_links(warehouse: Warehouse, links: DataFrame) -> None:
    """Merge (user_id, customer_id) links into the bridge table, deduplicating complete pairs.

    An existing pair keeps its lowest ID; any other pair gets a deterministic ID derived from its values.
    Nothing is written if there is nothing to add or clean up.
    """
    with warehouse.update() as txn:
        existing_links = txn.stored.read(BRIDGE).selectExpr("*", "true AS is_stored")
        all_links = union_all([existing_links, links.select("user_id", "customer_id")])

        # Include the length to avoid a collision between ("a|b", "c") and ("a", "b|c").
        new_id = deterministic_id(
            f"'{BRIDGE.name}'", "length(user_id)", "user_id", "customer_id"
        )
        resolved_id = f"coalesce(kept_id, {new_id})"
        pairs = txn.keep(
            all_links.filter(_IS_COMPLETE_LINK)
            .groupBy("user_id", "customer_id")
            .agg(
                *aliased_columns(
                    kept_id=f"min({BRIDGE.key})", stored_rows="count(is_stored)"
                )
            )
        )
        pending_changes = [
            pairs.filter("stored_rows != 1 OR kept_id IS NULL"),
            existing_links.filter(f"NOT ({_IS_COMPLETE_LINK})"),
        ]
        if not union_all(pending_changes).isEmpty():
            txn.replace(
                BRIDGE,
                pairs.select(
                    "user_id",
                    "customer_id",
                    *aliased_columns(**{BRIDGE.key: resolved_id}),
                ),
            )

        incomplete_links = (
            all_links.filter(f"NOT ({_IS_COMPLETE_LINK})")
            .select(*BRIDGE.columns)
            .distinct()
        )
        incomplete_links = lookup_join(
            incomplete_links,
            txn.stored.read(INCOMPLETE_LINKS),
            list(BRIDGE.columns),
            "left_anti",
        )
        if not txn.keep(incomplete_links).isEmpty():
            txn.append(INCOMPLETE_LINKS, incomplete_links)
