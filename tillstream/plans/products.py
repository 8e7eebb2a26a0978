"""Product reports: sales, price history and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.sql import all_not_null, aliased_columns, total
from tillstream.operators.baskets import ItemEquivalenceClasses, find_cooccurring_pairs
from tillstream.operators.graph import basket_page_rank
from tillstream.operators.groups import top_n_per_key, union_all
from tillstream.operators.joins import lookup_join
from tillstream.plans.entities import (
    get_current_orders,
    deduplicate_order_lines,
    deduplicate_movements,
    join_ordered_products,
    with_address,
)
from tillstream.session import run_in_parallel, materialize
from tillstream.sources.tables import Tables


def _get_basket_items(tables: Tables) -> DataFrame:
    """Return distinct (basket, item) rows for the products in each current order."""
    products = join_ordered_products(get_current_orders(tables.headers), tables.items)
    return materialize(products.selectExpr("batch_id AS basket", "product_id AS item"))


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def top_products_by_country(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top products by units sold per shipping country, with their share of the country's units."""
    tables = Tables(spark, data_dir)
    orders = with_address(
        get_current_orders(tables.headers), tables.addresses, "country"
    ).select("batch_id", "country")
    units_per_order = (
        deduplicate_order_lines(
            tables.items.filter("product_id IS NOT NULL AND quantity > 0"),
            "product_id",
            "quantity",
        )
        .groupBy("batch_id", "product_id")
        .agg(*aliased_columns(units="sum(quantity)"))
    )
    sales = materialize(
        units_per_order.join(orders, "batch_id")
        .groupBy("country", "product_id")
        .agg(*aliased_columns(units="sum(units)", orders="count(*)"))
    )
    country_totals = sales.groupBy("country").agg(
        *aliased_columns(all_units="sum(units)")
    )
    return lookup_join(
        top_n_per_key(sales, ["country"], "units", "product_id", count),
        country_totals,
        ["country"],
    ).selectExpr(
        "country",
        "rank",
        "product_id",
        "units",
        "orders",
        "units / all_units AS unit_share",
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's constant-price periods, using the most frequent line item price for each day.

    The window functions run over one row per product and day.
    """
    tables = Tables(spark, data_dir)
    dated_orders = get_current_orders(tables.headers, "order_date").filter(
        all_not_null("order_date")
    )
    line_items = deduplicate_order_lines(
        tables.items.filter(all_not_null("product_id", "price")),
        "product_id",
        "quantity",
        "price",
    )
    daily_prices = (
        line_items.join(dated_orders, "batch_id")
        .groupBy("product_id", "order_date", "price")
        .agg(*aliased_columns(lines="count(*)", units=total("quantity")))
        .groupBy("product_id", "order_date")
        .agg(
            *aliased_columns(
                price="min(struct(-lines, price)).price", units="sum(units)"
            )
        )
    )
    product_window = "OVER (PARTITION BY product_id ORDER BY order_date)"
    return (
        daily_prices.selectExpr("*", f"lag(price) {product_window} AS price_before")
        .selectExpr(
            "*", f"count_if(NOT price <=> price_before) {product_window} AS period"
        )
        .groupBy("product_id", "period")
        .agg(
            *aliased_columns(
                first_date="min(order_date)",
                last_date="max(order_date)",
                price="min(price)",
                previous_price="min_by(price_before, order_date)",
                sale_days="count(*)",
                units="sum(units)",
            )
        )
        .drop("period")
    )


def product_orders_vs_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile units ordered against inbound and outbound stock movements per product.

    Line items and movements are unioned and aggregated to avoid join fan-out.
    """
    tables = Tables(spark, data_dir)
    ordered_quantities = (
        deduplicate_order_lines(tables.items, "product_id", "quantity")
        .groupBy("batch_id", "product_id")
        .agg(*aliased_columns(quantity="sum(quantity)"))
        .join(get_current_orders(tables.headers).select("batch_id"), "batch_id")
    )

    def sum_movements_sql(reason: str) -> str:
        return total("quantity_change", where=f"reason = '{reason}'")

    return (
        union_all([ordered_quantities, deduplicate_movements(tables.inventory)])
        .filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(
            *aliased_columns(
                orders="count(batch_id)",
                units_ordered=total("quantity"),
                units_restocked=sum_movements_sql("restock"),
                units_returned=sum_movements_sql("return"),
                units_sold=f"-{sum_movements_sql('sale')}",
                units_damaged=f"-{sum_movements_sql('damage')}",
                net_change=total("quantity_change"),
            )
        )
        .selectExpr(
            "*",
            "units_ordered - units_sold AS unbooked_units",
            "IF(units_sold > 0, units_returned / units_sold, NULL) AS return_rate",
        )
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each product's top co-purchased products, requiring at least two shared orders."""
    basket_items = _get_basket_items(Tables(spark, data_dir))
    basket_counts = basket_items.groupBy("item").agg(
        *aliased_columns(baskets="count(*)")
    )
    top_pairs = ItemEquivalenceClasses(basket_items).top_partners(count)
    top_pairs = lookup_join(top_pairs, basket_counts, ["item"])
    top_pairs = lookup_join(
        top_pairs,
        basket_counts.selectExpr("item AS other", "baskets AS other_baskets"),
        ["other"],
    )
    return top_pairs.selectExpr(
        "item AS product_id",
        "rank",
        "other AS other_id",
        "together",
        "together / baskets AS confidence",
        f"double(together) * {_count_baskets(basket_items)} / (double(baskets) * other_baskets) AS lift",
    )


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    basket_items = _get_basket_items(Tables(spark, data_dir))
    ranks, partner_counts = run_in_parallel(
        spark,
        [
            lambda: basket_page_rank(basket_items),
            lambda: materialize(ItemEquivalenceClasses(basket_items).partner_counts()),
        ],
    )
    return ranks.join(partner_counts, "item").selectExpr(
        "item AS product_id", "partners", "strength", "score"
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 3, max_size: int = 4
) -> DataFrame:
    """Mine frequent itemsets that appear in at least `min_baskets` orders, as candidate product bundles.

    Each iteration extends the itemsets by one product, in sorted order. Two frequent itemsets that differ
    only in their last product are counted as a pair within the baskets containing their common `prefix`.
    """
    if min_baskets < 2:
        raise ValueError("min_baskets must be at least 2")
    basket_items = _get_basket_items(Tables(spark, data_dir))
    total_baskets = _count_baskets(basket_items)
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(f"count >= {min_baskets}")
        .select("item")
    )
    basket_items = lookup_join(
        basket_items, frequent_items, ["item"], "left_semi"
    ).selectExpr("CAST(array() AS array<string>) AS prefix", "*")

    itemsets_by_size = []
    for _ in range(2, max_size + 1):
        cooccurrences = find_cooccurring_pairs(
            materialize(basket_items), min_baskets, ["prefix"], partners="item < other"
        )
        extended_itemsets = cooccurrences.selectExpr(
            "array_append(prefix, item) AS prefix",
            "other AS item",
            "basket",
            "together",
        )
        itemsets_by_size.append(
            extended_itemsets.selectExpr(
                "array_append(prefix, item) AS product_ids", "together AS baskets"
            ).distinct()
        )
        basket_items = extended_itemsets.drop("together")

    # Any non-maximal itemset has a frequent superset with exactly one more product, so immediate subsets suffice.
    subset_expr = "struct(array_remove(product_ids, id) AS product_ids, CAST(NULL AS bigint) AS baskets)"
    itemsets_with_subsets = union_all(itemsets_by_size).selectExpr(
        f"inline(array_prepend(transform(product_ids, id -> {subset_expr}), struct(product_ids, baskets)))"
    )
    return (
        itemsets_with_subsets.filter("size(product_ids) >= 2")
        .groupBy("product_ids")
        .agg(*aliased_columns(baskets="max(baskets)", is_maximal="count(*) = 1"))
        .selectExpr(
            "product_ids",
            "size(product_ids) AS set_size",
            "baskets",
            f"baskets / {total_baskets}L AS support",
            "is_maximal",
        )
    )
