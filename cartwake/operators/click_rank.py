"""PageRank of products over the recommendation click graph.

Teleportation is uniform, so the scores are proportional to the solution of `x = 1 + Ax`, where `A` is
the damped transition matrix. Each step takes one join with the edges and one aggregation.
The iteration tracks the residual `1 + Ax - x`: if its magnitude is at most `t` for every node, the
relative error of each product's `x` is at most `t`.

Groups of products that only recommend each other cause worst-case convergence for plain iteration. To
accelerate it, the iterates are combined every few steps to minimise the residual (reduced rank
extrapolation). This needs only the residuals' inner products and roughly halves the number of steps.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.text import to_integer
from cartwake.operators.events import deduplicate_events
from cartwake.operators.joins import lookup_join
from cartwake.session import materialize

# Skew threshold: a node with more links than this is a hub, too large for a single task.
HUB_LINKS = 250_000
_STEPS_PER_CYCLE = 8


def _propagate_residuals(
    state: DataFrame, links: DataFrame, *, has_hub: bool
) -> DataFrame:
    """Add one cycle's residual columns `r1`, `r2`, ... Each node's `own` self-loop preserves its earlier columns."""
    state_columns = ["x", "r0"]
    for step in range(_STEPS_PER_CYCLE):
        passthrough_exprs = (
            F.expr(f"sum(own * {name}) AS {name}") for name in state_columns
        )
        if has_hub:
            contributions = lookup_join(links, state, ["node"], "inner")
        else:
            # This join reuses the previous step's shuffle, but cannot split a hub's links across tasks.
            contributions = links.join(state.hint("shuffle_hash"), "node")
        next_residual = F.expr(f"sum(share * r{step}) AS r{step + 1}")
        state = contributions.groupBy(F.col("target").alias("node")).agg(
            *passthrough_exprs, next_residual
        )
        state_columns.append(f"r{step + 1}")
    return state


def _combine_iterates(cycle: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return the weighted mean of a cycle's iterates. Adding an iterate's residual to it gives the next iterate."""
    tail_weights = 1 - np.cumsum(weights)

    def weighted_sum_sql(coefficients: np.ndarray) -> str:
        return " + ".join(
            f"{coefficient:.17e} * r{step}"
            for step, coefficient in enumerate(coefficients)
        )

    return cycle.selectExpr(
        "node",
        f"x + {weighted_sum_sql(tail_weights)} AS x",
        f"{weighted_sum_sql(weights)} AS r0",
    )


def _min_residual_weights(inner_products: np.ndarray) -> np.ndarray:
    """Solve for weights that sum to one and minimise the L2 norm of the combined residual."""
    regularized = inner_products + np.diag(1e-13 * np.diag(inner_products))
    weights = np.linalg.solve(regularized, np.ones(len(regularized)))
    return weights / weights.sum()


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute a `score` per `node` from distinct `(source, target, weight)` edges, within a relative `tolerance`."""
    nodes = edges.selectExpr(
        "stack(2, source, weight, target, 0 * weight) AS (node, weight)"
    )
    out_weights = nodes.groupBy("node").agg(F.sum("weight").alias("outflow"))
    out_edges = lookup_join(
        edges.withColumnRenamed("source", "node"), out_weights, ["node"]
    )
    links = materialize(
        out_edges.selectExpr(
            "node", "target", f"{damping:.17e} * weight / outflow AS share", "0 AS own"
        ).union(out_weights.selectExpr("node", "node", "0D", "1"))
    )

    has_hub = (
        not links.groupBy("node").count().where(F.col("count") > HUB_LINKS).isEmpty()
    )

    steps = range(_STEPS_PER_CYCLE + 1)
    last_step = steps[-1]
    last_step_weights = np.eye(len(steps))[-1]
    inner_products_sql = ", ".join(
        f"sum(r{i} * r{j})" for i, j in combinations_with_replacement(steps, 2)
    )
    state = links.where("own = 1").selectExpr("node", "0D AS x", "1D AS r0")
    extrapolate, previous_l1_norm = True, float("inf")
    while True:
        cycle = materialize(_propagate_residuals(state, links, has_hub=has_hub))
        max_residual, l1_norm, total_score, upper_triangle = cycle.selectExpr(
            f"max(abs(r{last_step}))",
            f"sum(abs(r{last_step}))",
            f"sum(x + {' + '.join(f'r{step}' for step in steps[:-1])})",
            f"array({inner_products_sql})",
        ).first()
        if max_residual is None or max_residual <= tolerance / 2:
            return _combine_iterates(cycle, last_step_weights).select(
                "node", (F.col("x") / total_score).alias("score")
            )

        # Plain iteration always reduces the residual's L1 norm. Disable extrapolation if it ever fails to do so.
        extrapolate = extrapolate and l1_norm < damping * previous_l1_norm
        previous_l1_norm = l1_norm
        inner_products = np.zeros((len(steps), len(steps)))
        inner_products[np.triu_indices(len(steps))] = upper_triangle
        inner_products += np.triu(inner_products, 1).T
        state = _combine_iterates(
            cycle,
            _min_residual_weights(inner_products) if extrapolate else last_step_weights,
        )


def product_click_rank(events: DataFrame) -> DataFrame:
    """Compute inbound clicks, outbound clicks and PageRank for each product in the recommendation click graph."""
    endpoints = (
        to_integer("viewing_product_id").alias("source"),
        to_integer("recommendation_product_id").alias("target"),
    )
    clicks = deduplicate_events(
        events.where("recommendation_product_id IS NOT NULL"), *endpoints
    ).dropna()
    edges = materialize(
        clicks.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    degrees = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, arriving, leaving)"
        )
        .groupBy("node")
        .agg(F.sum("arriving").alias("clicks_in"), F.sum("leaving").alias("clicks_out"))
    )
    return degrees.join(page_rank(edges), "node").withColumnRenamed(
        "node", "product_id"
    )
