"""Customer segmentation, repeat purchase prediction and product recommendations."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.sql import literal, aliased_columns, total
from tillstream.learning.fitting import fit_probability_expr, fit_kmeans_expr
from tillstream.operators.baskets import ItemEquivalenceClasses
from tillstream.operators.groups import top_n_per_key, union_all
from tillstream.operators.joins import lookup_join
from tillstream.operators.ordered import with_running_aggregates
from tillstream.period import FIRST_DAY, TODAY
from tillstream.plans.customers import get_dated_orders
from tillstream.plans.entities import join_ordered_products
from tillstream.session import materialize
from tillstream.sources.tables import Tables

HORIZON_DAYS = 14
# The last two weeks are held out, so that predictions can be evaluated against actual outcomes.
CUTOFF = TODAY - timedelta(days=HORIZON_DAYS)
_PAGE_SIZE = 32


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    today: date = TODAY,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers by recency, frequency and spend (RFM). Segment 0 holds the most recent buyers."""
    customers = materialize(
        get_dated_orders(Tables(spark, data_dir).headers, "total_amount")
        .filter(f"order_date >= {literal(first_day)} AND order_date < {literal(today)}")
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                recency_days=f"datediff({literal(today)}, max(order_date))",
                orders="count(*)",
                spend=total("total_amount", where="total_amount > 0"),
            )
        )
    )
    segment = fit_kmeans_expr(
        customers, ["recency_days", "ln(orders)", "log1p(spend)"], segments
    )
    return customers.selectExpr("*", f"{segment} AS segment")


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each customer with an order before `cutoff` reorders in the two weeks from it.

    The model is trained on snapshots at three earlier dates, whose labels were all known by the
    cutoff. The returned `ordered` column is the actual outcome and does not affect the prediction.
    """
    snapshot_dates = ", ".join(
        literal(cutoff - timedelta(days=days_back)) for days_back in (0, 14, 21, 28)
    )
    past_filter = "FILTER (WHERE age > 0)"
    snapshots = materialize(
        get_dated_orders(Tables(spark, data_dir).headers)
        .selectExpr(
            "customer_id", "order_date", f"explode(array({snapshot_dates})) AS origin"
        )
        .selectExpr("*", "datediff(origin, order_date) AS age")
        .groupBy("customer_id", "origin")
        .agg(
            *aliased_columns(
                past_orders=f"count(*) {past_filter}",
                days_since_last=f"min(age) {past_filter}",
                days_since_first=f"max(age) {past_filter}",
                recent_orders=f"sum(pow(0.5, age / 21)) {past_filter}",
                ordered=f"bool_or(age <= 0 AND age > -{HORIZON_DAYS})",
            )
        )
        .filter("past_orders > 0")
    )
    # Cap the day counts so that a bad order timestamp cannot give a customer decades of history.
    features = [
        "ln(past_orders)",
        "log1p(recent_orders)",
        "ln(least(days_since_last, 365))",
        "ln(least(days_since_first, 365))",
    ]
    probability = fit_probability_expr(
        snapshots.filter(f"origin < {literal(cutoff)}"), features, "ordered"
    )
    return snapshots.filter(f"origin = {literal(cutoff)}").selectExpr(
        "customer_id", "past_orders", "ordered", f"{probability} AS probability"
    )


def _build_candidate_lists(
    item_classes: ItemEquivalenceClasses, owned: DataFrame
) -> DataFrame:
    """Return (kind, place, other, vote): each item class's co-purchased products, ranked by share of its orders.

    The list with a null `kind` is the best-seller fallback, whose votes are lower than any other.
    """
    basket_counts = item_classes.items.filter("item = kind").select("kind", "baskets")
    co_purchases = lookup_join(
        item_classes.companions(), basket_counts, ["kind"]
    ).selectExpr("kind", "other", "together", "together / baskets AS vote")
    buyer_counts = (
        owned.groupBy("item")
        .agg(*aliased_columns(together="count(*)"))
        .withColumnRenamed("item", "other")
    )
    bucket = "struct(-together AS fewer, pmod(xxhash64(other), 256) AS lot)"
    ranked = with_running_aggregates(
        materialize(union_all([co_purchases, buyer_counts])),
        ["kind"],
        bucket,
        ["other"],
        place=("sum", "1"),
    )
    return materialize(
        ranked.selectExpr(
            "kind", "place", "other", "coalesce(vote, 1e-15 / place) AS vote"
        )
    )


def _score_candidates(customer_classes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return (customer_id, item, vote) for the top `depth` entries of each of a customer's candidate lists.

    Lists are joined by page, and adaptive query execution splits the skewed pages of the best seller.
    """
    lengths = candidates.groupBy("kind").agg(*aliased_columns(length="max(place)"))
    customer_pages = lookup_join(customer_classes, lengths, ["kind"]).selectExpr(
        "customer_id",
        "kind",
        "depth",
        f"explode(sequence(0L, (least(depth, length) - 1) div {_PAGE_SIZE})) AS page",
    )
    paged_candidates = candidates.selectExpr(
        "*", f"(place - 1) div {_PAGE_SIZE} AS page"
    )
    return (
        lookup_join(customer_pages, paged_candidates, ["kind", "page"])
        .filter("place <= depth")
        .selectExpr("customer_id", "other AS item", "vote")
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, count: int = 10
) -> DataFrame:
    """Recommend products that a customer had not bought by `cutoff`, based on co-occurrence with its purchases.

    A candidate's score is the highest share of a purchased product's orders that also contain it, with a minimum
    support of two orders. Best sellers pad short lists. Every order is a basket, whoever placed it. Truncating the
    candidate lists is lossless: only the customer's own products can rank ahead of a list's `count` best candidates.
    """
    tables = Tables(spark, data_dir)
    orders = get_dated_orders(tables.headers).filter(f"order_date < {literal(cutoff)}")
    purchases = materialize(
        join_ordered_products(orders, tables.items).selectExpr(
            "customer_id", "batch_id AS basket", "product_id AS item"
        )
    )
    item_classes = ItemEquivalenceClasses(purchases.select("basket", "item"))
    owned = materialize(purchases.select("customer_id", "item").distinct())
    depths = owned.groupBy("customer_id").agg(
        *aliased_columns(depth=f"count(*) + {count}")
    )
    owned_classes = (
        lookup_join(owned, item_classes.items, ["item"])
        .select("customer_id", "kind")
        .distinct()
    )
    customer_classes = union_all(
        [lookup_join(owned_classes, depths, ["customer_id"]), depths]
    )
    scores = (
        union_all(
            [
                _score_candidates(
                    customer_classes, _build_candidate_lists(item_classes, owned)
                ),
                owned.selectExpr("*", "true AS is_owned"),
            ]
        )
        .groupBy("customer_id", "item")
        .agg(*aliased_columns(score="max(vote)", owned="count(is_owned)"))
        .filter("owned = 0")
    )
    return top_n_per_key(scores, ["customer_id"], "score", "item", count).selectExpr(
        "customer_id", "rank", "item AS product_id", "score"
    )
