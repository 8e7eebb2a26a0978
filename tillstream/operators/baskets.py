"""Item co-occurrence analysis that avoids generating every pair in an oversized basket.

Counting co-occurrences must enumerate the pairs it reports. However, a pair that occurs in at least
n baskets must occur in one outside its first item's n - 1 largest. Candidate pairs are therefore
generated only from an item's remaining baskets, and its largest are used only for membership checks.
The results are exact, and even a basket with a third of all rows has a cost linear in its size.

All operators take distinct (basket, item) rows and read them several times; materialize them first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstream.functions.sql import aliased_columns
from tillstream.operators.groups import top_n_per_key, union_all
from tillstream.operators.joins import lookup_join
from tillstream.session import materialize


def find_cooccurring_pairs(
    basket_items: DataFrame,
    min_support: int,
    group_keys: Sequence[str] = (),
    partners: str = "item != other",
) -> DataFrame:
    """Return (item, other, basket, together) for each basket of each pair found in at least `min_support` baskets.

    `min_support` must be 2 or more. Items are paired only when their `group_keys` columns match.
    `partners` is a SQL predicate that selects which ordered pairs to keep.
    """
    pair_keys = [*group_keys, "item", "other"]
    largest_baskets = _largest_baskets(basket_items, group_keys, min_support - 1).drop(
        "size"
    )
    candidate_pairs = _pairs_outside_largest_baskets(
        basket_items, largest_baskets, group_keys, partners
    )
    pairs_in_largest = (
        candidate_pairs.select(*pair_keys)
        .distinct()
        .join(largest_baskets, [*group_keys, "item"])
        .join(
            _rename_item_to_other(basket_items),
            [*group_keys, "basket", "other"],
            "left_semi",
        )
    )
    cooccurrences = materialize(union_all([candidate_pairs, pairs_in_largest]))
    frequent_pairs = (
        cooccurrences.groupBy(*pair_keys)
        .agg(*aliased_columns(together="count(*)"))
        .filter(f"together >= {min_support}")
    )
    return lookup_join(cooccurrences, frequent_pairs, pair_keys)


class ItemEquivalenceClasses:
    """Group items that occur in exactly the same baskets into classes (`kind`), and deduplicate identical baskets.

    Pairs are generated only between classes, and only once per distinct basket. An oversized order that
    is repeated, or that differs from another by a few line items, thus also has a cost linear in its size.
    """

    def __init__(self, basket_items: DataFrame):
        item_classes, basket_classes = (
            _group_by_identical_links(basket_items, *columns)
            for columns in (("item", "basket"), ("basket", "item"))
        )
        # (item, kind, baskets, width): `kind` is the class's minimum item and `width` is its number of items.
        self.items = materialize(item_classes.toDF("item", "kind", "baskets", "width"))
        distinct_baskets = basket_classes.filter("basket = least").selectExpr(
            "basket", "alike AS copies"
        )
        self._members = materialize(
            lookup_join(
                lookup_join(basket_items, distinct_baskets, ["basket"]),
                self.items,
                ["item"],
            )
        )
        representatives = self._members.filter("item = kind").select(
            "basket", "item", "copies"
        )
        self._largest = _largest_baskets(representatives, (), 1)
        candidate_pairs = _pairs_outside_largest_baskets(
            representatives, self._largest, (), "item != other"
        )
        self._outside = (
            candidate_pairs.groupBy("item", "other")
            .agg(*aliased_columns(outside="sum(copies)"))
            .join(self._largest, "item")
            .join(
                _rename_item_to_other(representatives).selectExpr(
                    "basket", "other", "true AS held"
                ),
                ["basket", "other"],
                "left",
            )
            .selectExpr(
                "item AS kind",
                "other AS other_kind",
                "held",
                "outside + IF(held, copies, 0) AS together",
            )
        )

    def partner_counts(self) -> DataFrame:
        """Return (item, partners): the number of other items that share at least one basket with each item."""
        basket_counts = self._members.groupBy("basket").agg(
            *aliased_columns(partners="count(*) - 1")
        )
        counts_in_largest = lookup_join(
            self._largest, basket_counts, ["basket"]
        ).selectExpr("item AS kind", "partners")
        class_sizes = self.items.filter("item = kind").selectExpr(
            "kind AS other_kind", "width AS partners"
        )
        counts_outside_largest = lookup_join(
            self._outside.filter("held IS NULL"), class_sizes, ["other_kind"]
        ).select("kind", "partners")
        class_totals = (
            union_all([counts_in_largest, counts_outside_largest])
            .groupBy("kind")
            .agg(*aliased_columns(partners="sum(partners)"))
        )
        return lookup_join(self.items, class_totals, ["kind"]).select(
            "item", "partners"
        )

    def companions(self, max_ties: int | None = None) -> DataFrame:
        """Return (kind, other, together) for items sharing two or more baskets with a class, including its own items.

        If `max_ties` is set, each group of items guaranteed to tie is limited to that many, lowest item first.
        """

        def limit_ties(df: DataFrame, group_key: str) -> DataFrame:
            return (
                top_n_per_key(df, [group_key], "baskets", "item", max_ties)
                if max_ties
                else df
            )

        candidate_items = limit_ties(self.items, "kind")
        same_class_pairs = candidate_items.selectExpr(
            "kind", "item AS other", "baskets AS together"
        )
        frequent_class_pairs = self._outside.filter("together >= 2")
        cross_class_pairs = lookup_join(
            frequent_class_pairs,
            candidate_items.selectExpr("kind AS other_kind", "item AS other"),
            ["other_kind"],
        )
        repeated_basket_items = self._members.filter("copies >= 2").selectExpr(
            "basket", "item", "copies AS baskets"
        )
        pairs_in_largest = self._largest.selectExpr("item AS kind", "basket").join(
            limit_ties(repeated_basket_items, "basket").selectExpr(
                "basket", "item AS other", "baskets AS together"
            ),
            "basket",
        )
        all_pairs = union_all(
            df.select("kind", "other", "together")
            for df in (same_class_pairs, cross_class_pairs, pairs_in_largest)
        )
        return (
            all_pairs.groupBy("kind", "other")
            .agg(*aliased_columns(together="max(together)"))
            .filter("together >= 2")
        )

    def top_partners(self, n: int) -> DataFrame:
        """Return (item, other, together, rank): each item's top `n` co-occurring items, sharing two or more baskets."""
        # Fetch one extra, since each item appears in its own class's results and is filtered out below.
        top_per_class = top_n_per_key(
            self.companions(n + 1), ["kind"], "together", "other", n + 1
        ).drop("rank")
        item_pairs = (
            lookup_join(self.items.select("item", "kind"), top_per_class, ["kind"])
            .filter("item != other")
            .drop("kind")
        )
        return top_n_per_key(item_pairs, ["item"], "together", "other", n)


def _group_by_identical_links(
    basket_items: DataFrame, node_column: str, neighbour_column: str
) -> DataFrame:
    """Group nodes with identical neighbour sets.

    Returns each node with its group's minimum node (`least`), its degree (`links`) and the group size (`alike`).
    """
    digests = {
        f"digest{seed}": f"bit_xor(xxhash64({seed}, {neighbour_column}))"
        for seed in range(2)
    }
    fingerprints = basket_items.groupBy(node_column).agg(
        *aliased_columns(links="count(*)", **digests)
    )
    groups = fingerprints.groupBy("links", *digests).agg(
        *aliased_columns(least=f"min({node_column})", alike="count(*)")
    )
    return lookup_join(fingerprints, groups, ["links", *digests]).select(
        node_column, "least", "links", "alike"
    )


def _rename_item_to_other(basket_items: DataFrame) -> DataFrame:
    return basket_items.withColumnRenamed("item", "other")


def _largest_baskets(
    basket_items: DataFrame, group_keys: Sequence[str], n: int
) -> DataFrame:
    basket_sizes = basket_items.groupBy(*group_keys, "basket").agg(
        *aliased_columns(size="count(*)")
    )
    with_basket_size = lookup_join(basket_items, basket_sizes, [*group_keys, "basket"])
    return materialize(
        top_n_per_key(
            with_basket_size, [*group_keys, "item"], "size", "basket", n
        ).drop("rank")
    )


def _pairs_outside_largest_baskets(
    basket_items: DataFrame,
    largest_baskets: DataFrame,
    group_keys: Sequence[str],
    partners: str,
) -> DataFrame:
    """Return (item, other, basket) for the baskets that are not among the item's largest."""
    remaining_items = basket_items.join(
        largest_baskets, [*group_keys, "basket", "item"], "left_anti"
    )
    return remaining_items.join(
        _rename_item_to_other(basket_items).select(*group_keys, "basket", "other"),
        [*group_keys, "basket"],
    ).filter(partners)
