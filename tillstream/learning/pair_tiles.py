"""Aggregate cart-order matches per user-customer pair inside tasks, so that only selected pairs are written.

Matches grow quadratically with traffic, and nearly all occur by chance. Users and customers are each hash-partitioned
into blocks, and a tile holds the carts of one user block and the orders of one customer block. All of a pair's matches
are therefore in one tile, which can fully aggregate the pair and then release it. Within a tile, a cart is matched only
with the orders in its checkout window.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum delay between a cart and an order that can be attributed to it.
CHECKOUT_WINDOW_SECONDS = 1800
# An order placed `delay` seconds after a cart has weight (DELAY_OFFSET + delay) ** DELAY_POWER.
DELAY_OFFSET, DELAY_POWER = 5, -1.25
PAIR_METRICS = ("coincidences", "closeness", "cart_shares", "order_shares")

_STEP_COINCIDENCES = 1 << 18

ColumnArrays = dict[str, np.ndarray]
# Takes the pair columns for a batch of users and returns the indices to keep. Ids are order-preserving integer codes.
PairSelector = Callable[[ColumnArrays], np.ndarray]


def sample_by_cart_share(samples_per_cart: float) -> PairSelector:
    """Sample pairs with probability `samples_per_cart * cart_shares`, using the hashes `user_lot` and `customer_lot`."""

    def select_pairs(pairs: ColumnArrays) -> np.ndarray:
        uniform_draws = (pairs["user_lot"] ^ pairs["customer_lot"]).view(
            np.uint64
        ) / 2.0**64
        return np.flatnonzero(uniform_draws < samples_per_cart * pairs["cart_shares"])

    return select_pairs


def top_pair_per_user(weights: Sequence[float]) -> PairSelector:
    """Keep each user's highest-scoring pair, breaking ties by the highest customer id.

    The score is the customer's `prior`, plus `weights` applied to a repeat-match indicator and the log of each metric.
    """

    def select_pairs(pairs: ColumnArrays) -> np.ndarray:
        features = [
            pairs["coincidences"] > 1,
            *(np.log(pairs[name]) for name in PAIR_METRICS),
        ]
        scores = pairs["prior"] + sum(
            weight * feature for weight, feature in zip(weights, features, strict=True)
        )
        sorted_idx = np.lexsort((pairs["customer_id"], scores, pairs["user_id"]))
        return sorted_idx[np.diff(pairs["user_id"][sorted_idx], append=-1) != 0]

    return select_pairs


def _dictionary_encode(rows: pa.Table, key: str) -> tuple[pa.Array, ColumnArrays]:
    """Return the sorted distinct values of `key`, and the columns with `key` replaced by indices into those values."""
    ids = rows[key].unique().sort()
    other_cols = {
        name: rows[name].to_numpy()
        for name in rows.column_names
        if name not in (key, "tile")
    }
    return ids, {
        key: pc.index_in(rows[key], ids).to_numpy().astype(np.int64),
        **other_cols,
    }


def _iter_window_matches(
    carts: ColumnArrays, orders: ColumnArrays
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching carts and orders, in batches that never split a user."""
    window_starts = np.searchsorted(orders["order_at"], carts["cart_at"])
    counts = (
        np.searchsorted(
            orders["order_at"], carts["cart_at"] + CHECKOUT_WINDOW_SECONDS, "right"
        )
        - window_starts
    )
    offsets = np.cumsum(counts) - counts
    batch_ids = (
        offsets[np.searchsorted(carts["user_id"], carts["user_id"])]
        // _STEP_COINCIDENCES
    )
    for batch in np.split(
        np.arange(len(batch_ids)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        cart = np.repeat(batch, counts[batch])
        if len(cart):
            yield cart, window_starts[cart] + np.arange(len(cart)) - (
                offsets[cart] - offsets[cart[0]]
            )


def _aggregate_pairs(
    carts: ColumnArrays, orders: ColumnArrays, cart: np.ndarray, order: np.ndarray
) -> ColumnArrays:
    """Aggregate matches by pair, returning each pair's metrics and the columns of one of its carts and orders."""
    pair_keys = carts["user_id"][cart] << 32 | orders["customer_id"][order]
    _, first_idx, pair_idx = np.unique(
        pair_keys, return_index=True, return_inverse=True
    )
    delays = orders["order_at"][order] - carts["cart_at"][cart]
    weights = (DELAY_OFFSET + delays) ** DELAY_POWER
    cart_counts = np.bincount(pair_idx, delays < orders["order_gap"][order])
    order_counts = np.bincount(pair_idx, delays < carts["cart_gap"][cart])
    return {
        **{name: values[cart[first_idx]] for name, values in carts.items()},
        **{name: values[order[first_idx]] for name, values in orders.items()},
        "coincidences": np.minimum(cart_counts, order_counts).astype(np.int64),
        "closeness": np.bincount(pair_idx, weights),
        "cart_shares": np.bincount(pair_idx, weights / carts["of_cart"][cart]),
        "order_shares": np.bincount(pair_idx, weights / orders["of_order"][order]),
    }


def select_candidate_pairs(
    carts: DataFrame, orders: DataFrame, selector: PairSelector, block_rows: int
) -> DataFrame:
    """Return (user_id, customer_id) and the `PAIR_METRICS` of the pairs that `selector` keeps in each tile.

    `carts` has (user_id, cart_at, cart_gap, of_cart) and `orders` has (customer_id, order_at, order_gap, of_order),
    as built by `linking`, plus any numeric per-id columns that `selector` needs. A block has at most about
    `block_rows` rows.
    """
    min_blocks = math.ceil(
        math.sqrt(2 * carts.sparkSession.sparkContext.defaultParallelism)
    )
    num_user_blocks, num_customer_blocks = (
        max(min_blocks, math.ceil(df.count() / block_rows)) for df in (carts, orders)
    )
    user_block = f"pmod(xxhash64(user_id), {num_user_blocks})"
    customer_block = f"pmod(xxhash64(customer_id), {num_customer_blocks})"
    user_tile_ids = f"transform(sequence(0L, {num_customer_blocks - 1}), block -> {user_block} * {num_customer_blocks} + block)"
    customer_tile_ids = f"transform(sequence(0L, {num_user_blocks - 1}), block -> block * {num_customer_blocks} + {customer_block})"
    column_types = {
        "user_id": "string",
        "customer_id": "string",
        **dict.fromkeys(PAIR_METRICS, "double"),
        "coincidences": "int64",
    }
    schema = pa.schema(column_types)

    def process_tile(cart_rows: pa.Table, order_rows: pa.Table) -> pa.Table:
        user_ids, tile_carts = _dictionary_encode(
            cart_rows.sort_by("cart_at").sort_by("user_id"), "user_id"
        )
        customer_ids, tile_orders = _dictionary_encode(
            order_rows.sort_by("order_at"), "customer_id"
        )
        batches = []
        for cart, order in _iter_window_matches(tile_carts, tile_orders):
            pairs = _aggregate_pairs(tile_carts, tile_orders, cart, order)
            selected_idx = selector(pairs)
            ids = [
                user_ids.take(pairs["user_id"][selected_idx]),
                customer_ids.take(pairs["customer_id"][selected_idx]),
            ]
            batches.append(
                pa.record_batch(
                    [*ids, *(pairs[name][selected_idx] for name in PAIR_METRICS)],
                    schema,
                )
            )
        return pa.Table.from_batches(batches, schema)

    cart_tiles = carts.selectExpr("*", f"explode({user_tile_ids}) AS tile").groupBy(
        "tile"
    )
    order_tiles = orders.selectExpr(
        "*", f"explode({customer_tile_ids}) AS tile"
    ).groupBy("tile")
    return cart_tiles.cogroup(order_tiles).applyInArrow(
        process_tile, from_arrow_schema(schema)
    )
