"""Link users to customers using only the timing of carts and orders.

A cart matches every order placed in the following half hour, and shorter delays get higher weights. Each
user-customer pair has four metrics summed over its matches: the match count (`coincidences`), the weights, and the
weights normalized by the cart's total and by the order's total. Every pair is evaluated, but individual matches
are never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillstream.functions.sql import aliased_columns
from tillstream.learning.fitting import fit_logistic_regression, logistic, weighted_sum
from tillstream.learning.pair_tiles import (
    CHECKOUT_WINDOW_SECONDS,
    DELAY_OFFSET,
    DELAY_POWER,
    PAIR_METRICS,
    PairSelector,
    top_pair_per_user,
    select_candidate_pairs,
    sample_by_cart_share,
)
from tillstream.operators.groups import last_row_per_key, union_all
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import with_running_aggregates
from tillstream.session import run_in_parallel, materialize

_PAIR_FEATURES = ["coincidences > 1", *(f"ln({name})" for name in PAIR_METRICS)]
_CUSTOMER_FEATURES = ["ln(orders)", "users > int(is_pair)"]
_FEATURES = [*_PAIR_FEATURES, *_CUSTOMER_FEATURES, "ln(carts)"]


def _join_checkout_window(
    carts: DataFrame, orders: DataFrame, join_keys: Sequence[str] = ()
) -> DataFrame:
    """Range join each cart to the orders in its checkout window with equal `join_keys`, adding `delay` and `weight`.

    Both sides are bucketed by the window length, so each cart is compared with only two buckets of orders.
    """
    cart_bucket = f"floor(cart_at / {CHECKOUT_WINDOW_SECONDS})"
    return (
        carts.selectExpr(
            "*", f"explode(array({cart_bucket}, {cart_bucket} + 1)) AS stretch"
        )
        .join(
            orders.selectExpr(
                "*", f"floor(order_at / {CHECKOUT_WINDOW_SECONDS}) AS stretch"
            ),
            ["stretch", *join_keys],
        )
        .selectExpr("*", "order_at - cart_at AS delay")
        .filter(f"delay BETWEEN 0 AND {CHECKOUT_WINDOW_SECONDS}")
        .selectExpr("*", f"pow({DELAY_OFFSET} + delay, {DELAY_POWER}) AS weight")
    )


def _materialize_all(*tables: DataFrame) -> list[DataFrame]:
    return run_in_parallel(
        tables[0].sparkSession, (partial(materialize, df) for df in tables)
    )


def _distinct_event_times(df: DataFrame, id_col: str, time_col: str) -> DataFrame:
    return (
        df.selectExpr(id_col, f"unix_seconds({time_col}) AS {time_col}")
        .dropna()
        .distinct()
    )


def _count_per_second(df: DataFrame, time_col: str) -> DataFrame:
    """Count the rows in each second. This caps a checkout window at one row per second, regardless of traffic."""
    return df.groupBy(time_col).agg(*aliased_columns(rivals="count(*)"))


def _with_gap(
    df: DataFrame, keys: Sequence[str], time_expr: str, output_col: str
) -> DataFrame:
    """Add the seconds since the key's previous `time_expr`. A key's first row gets more than the checkout window."""
    lagged = with_running_aggregates(
        df,
        keys,
        f"floor({time_expr} / 86400)",
        [time_expr],
        include_current=False,
        previous=("max", time_expr),
    )
    return lagged.selectExpr(
        *df.columns,
        f"coalesce({time_expr} - previous, {CHECKOUT_WINDOW_SECONDS + 1}) AS {output_col}",
    )


def _filter_unambiguous_orders(
    orders: DataFrame, carts: DataFrame, known: DataFrame
) -> DataFrame:
    """Keep the orders attributed to at most one user, with that user's id as `explained_by`.

    An order that follows the cart of a user already linked to its customer is not evidence for other users.
    It still counts for that user, so that known pairs have the same features as they would if unknown.
    """
    attributed = (
        _join_checkout_window(carts.join(known, "user_id"), orders, ["customer_id"])
        .groupBy(*orders.columns)
        .agg(*aliased_columns(explained_by="min(user_id)", last="max(user_id)"))
    )
    return (
        lookup_join(orders, attributed, orders.columns, "left")
        .filter("explained_by <=> last")
        .drop("last")
    )


@dataclass(frozen=True)
class LinkEvidence:
    """Carts and orders with their total match weights, plus per-user and per-customer counts.

    The gaps to a customer's previous order and a user's next cart make every metric additive: a match counts its
    cart only for the customer's first order after that cart, and its order only for the user's last cart before it.
    """

    carts: DataFrame
    orders: DataFrame
    users: DataFrame
    customers: DataFrame
    block_rows: int

    def pairs(
        self, linked: bool, selector: PairSelector, prior: str = "0D"
    ) -> DataFrame:
        """Return pair metrics and counts for either linked or unlinked users, depending on `linked`.

        All known pairs are returned, as are all pairs of a hot key (an id with over 1% of `block_rows`, such as a
        guest checkout). A hot key may not fit in one task, so it is aggregated by time bucket. The remaining pairs
        are filtered by `selector`. `prior` is a SQL expression over a customer's counts, which `selector` may use.
        """
        carts = self.carts.filter(f"is_linked = {linked}")
        orders = self.orders.selectExpr("*", "explained_by IS NOT NULL AS is_pair")
        unattributed = orders.filter("NOT is_pair").drop("explained_by")
        has_few_carts, has_few_orders = (
            f"{count_col} <= {self.block_rows // 100}"
            for count_col in ("carts", "orders")
        )
        matches = [
            _join_checkout_window(
                carts, orders.withColumnRenamed("explained_by", "user_id"), ["user_id"]
            ),
            _join_checkout_window(carts.filter(f"NOT {has_few_carts}"), unattributed),
            _join_checkout_window(
                carts.filter(has_few_carts),
                unattributed.filter(f"NOT {has_few_orders}"),
            ),
        ]
        metrics = aliased_columns(
            coincidences="least(count_if(delay < order_gap), count_if(delay < cart_gap))",
            closeness="sum(weight)",
            cart_shares="sum(weight / of_cart)",
            order_shares="sum(weight / of_order)",
        )
        aggregated_pairs = (
            union_all(matches)
            .groupBy("user_id", "customer_id", "is_pair")
            .agg(*metrics)
        )
        selected_pairs = select_candidate_pairs(
            carts.filter(has_few_carts).select(
                "user_id",
                "cart_at",
                "cart_gap",
                "of_cart",
                *aliased_columns(user_lot="xxhash64('user', user_id)"),
            ),
            unattributed.filter(has_few_orders).select(
                "customer_id",
                "order_at",
                "order_gap",
                "of_order",
                *aliased_columns(
                    customer_lot="xxhash64('customer', customer_id)", prior=prior
                ),
            ),
            selector,
            self.block_rows,
        ).select("*", *aliased_columns(is_pair="false", is_chosen="true"))
        with_user_counts = lookup_join(
            union_all([aggregated_pairs, selected_pairs]), self.users, ["user_id"]
        )
        return lookup_join(with_user_counts, self.customers, ["customer_id"])


def build_link_evidence(
    carts: DataFrame, orders: DataFrame, known: DataFrame, block_rows: int = 1_000_000
) -> LinkEvidence:
    """Build link evidence from (user_id, cart_at) rows, (customer_id, order_at) rows and the distinct `known` pairs.

    Timestamps are truncated to seconds and deduplicated per id. Rows with nulls are dropped. `block_rows`
    bounds the rows held by a task and does not affect any pair's metrics.
    """
    carts, orders = _materialize_all(
        _distinct_event_times(carts, "user_id", "cart_at"),
        _distinct_event_times(orders, "customer_id", "order_at"),
    )
    users = union_all([carts, known]).groupBy("user_id")
    users = users.agg(
        *aliased_columns(carts="count(cart_at)", is_linked="count(customer_id) > 0")
    )
    customers = union_all([orders, known]).groupBy("customer_id")
    customers = customers.agg(
        *aliased_columns(orders="count(order_at)", users="count(user_id)")
    )
    users, customers, orders = _materialize_all(
        users, customers, _filter_unambiguous_orders(orders, carts, known)
    )

    unattributed_counts = _count_per_second(
        orders.filter("explained_by IS NULL"), "order_at"
    )
    unattributed_matches = _join_checkout_window(
        carts.select("cart_at").distinct(), unattributed_counts
    ).groupBy("cart_at")
    user_orders = orders.withColumnRenamed("explained_by", "user_id")
    attributed_matches = _join_checkout_window(carts, user_orders, ["user_id"]).groupBy(
        *carts.columns
    )
    with_gaps = lookup_join(
        _with_gap(carts, ["user_id"], "-cart_at", "cart_gap"), users, ["user_id"]
    )
    with_gaps = lookup_join(
        with_gaps,
        unattributed_matches.agg(*aliased_columns(of_free="sum(rivals * weight)")),
        ["cart_at"],
        "left",
    )
    with_gaps = lookup_join(
        with_gaps,
        attributed_matches.agg(*aliased_columns(of_own="sum(weight)")),
        carts.columns,
        "left",
    )
    weighted_carts = with_gaps.selectExpr(
        "*", "nvl(of_free, 0) + nvl(of_own, 0) AS of_cart"
    ).drop("of_free", "of_own")

    order_matches = _join_checkout_window(
        _count_per_second(carts, "cart_at"), orders.select("order_at").distinct()
    ).groupBy("order_at")
    with_gaps = _with_gap(
        orders, ["customer_id", "explained_by"], "order_at", "order_gap"
    )
    with_gaps = lookup_join(with_gaps, customers, ["customer_id"])
    weighted_orders = lookup_join(
        with_gaps,
        order_matches.agg(*aliased_columns(of_order="sum(rivals * weight)")),
        ["order_at"],
    )
    return LinkEvidence(
        *_materialize_all(weighted_carts, weighted_orders), users, customers, block_rows
    )


def predict_customer_links(
    evidence: LinkEvidence, examples_per_cart: float = 4
) -> DataFrame:
    """Return (user_id, customer_id, probability, coincidences): each unlinked user's most likely customer, if any.

    The model is trained on linked users. Their negative pairs in tiles are downsampled to at most `examples_per_cart`
    per cart on average, favouring close matches, and weighted by inverse sampling probability. The model then
    scores every pair of the unlinked users.
    """
    train_df = materialize(
        evidence.pairs(True, sample_by_cart_share(examples_per_cart))
    )
    sample_weight = (
        f"IF(is_chosen, greatest(1, 1 / ({examples_per_cart} * cart_shares)), 1)"
    )
    intercept, weights = fit_logistic_regression(
        train_df, _FEATURES, "is_pair", 1e-5, sample_weight
    )
    prior = weighted_sum({feature: weights[feature] for feature in _CUSTOMER_FEATURES})
    candidates = evidence.pairs(
        False,
        top_pair_per_user([weights[feature] for feature in _PAIR_FEATURES]),
        prior,
    )
    probability = aliased_columns(probability=logistic(intercept, weights))
    scored = candidates.select("user_id", "customer_id", *probability, "coincidences")
    return last_row_per_key(scored, ["user_id"], ["probability", "customer_id"]).select(
        *scored.columns
    )
