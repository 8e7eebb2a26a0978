"""Connected components and PageRank implemented with iterative joins and aggregations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation

from tillstream.functions.sql import aliased_columns
from tillstream.operators.joins import lookup_join
from tillstream.session import materialize


def _materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, *aliased_columns(**aggregates))),
        observation.get,
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every endpoint of the undirected (left, right) edges.

    Each iteration contracts the graph by relabelling every node as the minimum-hash node among itself
    and its neighbours, then dropping self-loops. Each new hash salt removes a constant fraction of the
    nodes, so even a long chain takes only O(log n) iterations over a shrinking edge set. Each salt is
    used for two iterations, which is enough to contract a star of any size.
    """
    label_mappings = []
    for salt in (iteration // 2 for iteration in count()):
        symmetric_edges = edges.filter("left != right").selectExpr(
            "inline(array(struct(left, right), struct(right AS left, left AS right)))"
        )
        edges, metrics = _materialize_with_metrics(
            symmetric_edges.distinct(), edges="count(*)"
        )
        hash_exprs = (
            f"struct(xxhash64({salt}, {endpoint}), {endpoint} AS name)"
            for endpoint in ("left", "right")
        )
        min_hash_expr = f"min(least({', '.join(hash_exprs)}))"
        label_mapping = (
            edges.groupBy("left")
            .agg(*aliased_columns(component=f"{min_hash_expr}.name"))
            .withColumnRenamed("left", "node")
        )
        if label_mappings and not metrics["edges"]:
            break
        label_mappings.append(label_mapping)
        edges = edges.filter("left < right")
        for endpoint in ("left", "right"):
            edges = lookup_join(
                edges, label_mapping.withColumnRenamed("node", endpoint), [endpoint]
            ).drop(endpoint)
            edges = edges.withColumnRenamed("component", endpoint)

    # Propagate labels back from the smallest graph, so each join is only as large as its own iteration.
    components = label_mappings.pop()
    for label_mapping in reversed(label_mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = lookup_join(
            label_mapping, final_labels, ["component"], "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return components


def basket_page_rank(
    basket_items: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-5,
    max_steps: int = 200,
) -> DataFrame:
    """Return (item, strength, score): PageRank over items, with edges weighted by the number of shared baskets.

    `basket_items` holds distinct (basket, item) rows. Item pairs are never generated: an item's inflow is
    the outflow of all its baskets minus its own contribution, which takes two joins of linear size.

    The weights are symmetric, so the conjugate gradient method can solve the linear system in far fewer
    iterations than power iteration. It converges once no item's residual exceeds `tolerance` times the
    teleport term, which guarantees that every score is within `tolerance` of the solution. If that takes
    more than `max_steps` iterations, it raises ArithmeticError rather than return unconverged scores.
    """
    basket_sizes = (
        basket_items.groupBy("basket")
        .agg(*aliased_columns(size="count(*)"))
        .filter("size > 1")
    )
    basket_items = materialize(lookup_join(basket_items, basket_sizes, ["basket"]))

    # Solve (strength - damping * weights) @ x = 1; the scores are strength * x, normalized to sum to 1.
    state = (
        basket_items.groupBy("item")
        .agg(*aliased_columns(strength="sum(size - 1)", baskets="count(*)"))
        .selectExpr(
            "*", "0D AS x", "1D AS residual", "0D AS direction", "0D AS direction_image"
        )
    )
    alpha = previous_norm = None
    for _ in range(max_steps):
        preconditioned_residuals = state.selectExpr(
            "item", "residual / strength AS share"
        )
        basket_inflow = (
            lookup_join(basket_items, preconditioned_residuals, ["item"])
            .groupBy("basket")
            .agg(*aliased_columns(inflow="sum(share)"))
        )
        item_inflow = (
            lookup_join(basket_items, basket_inflow, ["basket"])
            .groupBy("item")
            .agg(*aliased_columns(inflow="sum(inflow)"))
        )
        matvec_expr = (
            f"residual - {damping}D * (inflow - baskets * residual / strength)"
        )
        state, metrics = _materialize_with_metrics(
            state.join(item_inflow, "item").selectExpr(
                *state.columns, f"{matvec_expr} AS image"
            ),
            worst="coalesce(max(abs(residual)), 0D)",
            norm="sum(residual * residual / strength)",
            curvature="sum(image * residual / strength)",
            mass="coalesce(sum(strength * x), 1D)",
        )
        if metrics["worst"] <= tolerance / 2:
            return state.selectExpr(
                "item", "strength", f"strength * x / {metrics['mass']!r}D AS score"
            )
        # Compute both alpha and beta from a single aggregation pass (Chronopoulos and Gear, 1989).
        norm = metrics["norm"]
        beta = norm / previous_norm if previous_norm else 0.0
        alpha = norm / (metrics["curvature"] - (beta * norm / alpha if alpha else 0.0))
        previous_norm = norm
        direction_expr = f"(residual / strength + {beta!r}D * direction)"
        direction_matvec_expr = f"(image + {beta!r}D * direction_image)"
        state = state.selectExpr(
            "item",
            "strength",
            "baskets",
            f"x + {alpha!r}D * {direction_expr} AS x",
            f"residual - {alpha!r}D * {direction_matvec_expr} AS residual",
            f"{direction_expr} AS direction",
            f"{direction_matvec_expr} AS direction_image",
        )
    raise ArithmeticError(
        f"PageRank did not come within {tolerance} in {max_steps} steps"
    )
