"""Tests comparing PageRank, connected components and product pairs with brute-force results."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from cartwake.operators import click_rank, identity
from cartwake.operators.baskets import frequent_product_pairs
from cartwake.operators.identity import connected_components
from cartwake.operators.orders import latest_orders
from cartwake.queries.audience import EXACT_SUGGESTION_CLICKS, product_click_rank
from cartwake.session import configured
from tests.building import make_df, item, order, timed
from tests.comparing import to_multiset, run_sql


@pytest.mark.parametrize(
    ("folder", "hub_links"), [("sample_dir", click_rank.HUB_LINKS), ("awkward_dir", 1)]
)
def test_click_rank_matches_exact_pagerank_solution(
    spark, request, monkeypatch, folder, hub_links
):
    monkeypatch.setattr(click_rank, "HUB_LINKS", hub_links)
    data_dir = request.getfixturevalue(folder)
    edges = run_sql(EXACT_SUGGESTION_CLICKS, data_dir).to_pandas().to_numpy()
    products, node_indices = np.unique(edges, return_inverse=True)
    num_nodes = len(products)
    clicks = np.zeros((num_nodes, num_nodes))
    np.add.at(clicks, tuple(node_indices.T), 1)
    transition_matrix = np.array(
        [
            row / row.sum() if row.any() else np.full(num_nodes, 1 / num_nodes)
            for row in clicks
        ]
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    rows = sorted(product_click_rank(spark, data_dir).collect())
    assert [row[:3] for row in rows] == list(
        zip(products, clicks.sum(axis=0), clicks.sum(axis=1), strict=True)
    )
    assert [row.score for row in rows] == pytest.approx(scores, rel=1e-7)


def test_connected_components_handles_long_chains_and_hub_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(identity, "EDGES_PER_TASK", 10)
    nodes = Random(3).sample(range(10**6), 900)
    components = [nodes[:300], nodes[300:598], nodes[598:600], nodes[600:]]
    edges = [edge for chain in components[:3] for edge in pairwise(chain)] + [
        (nodes[600], node) for node in components[3]
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = connected_components(
            make_df(spark, edges + edges[:50], "a bigint, b bigint")
        ).collect()
    nodes_by_component = {}
    for node, component_id in rows:
        nodes_by_component.setdefault(component_id, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, components)
    )


def test_product_pairs_are_complete_with_large_baskets(spark):
    rng = Random(5)
    baskets = [rng.choices(range(1, 60), k=rng.randint(1, 5)) for _ in range(200)]
    baskets += [list(range(1, 400)), list(range(300, 460)), list(range(300, 460))]
    itemsets = [sorted(set(basket)) for basket in baskets]
    order_counts = Counter(product for basket in itemsets for product in basket)
    pair_counts = Counter(
        pair for basket in itemsets for pair in combinations(basket, 2)
    )

    events_df = timed(
        spark,
        [
            order(order_id, item(0), item(None), *map(item, ids))
            for order_id, ids in enumerate(baskets)
        ],
    )
    assert to_multiset(frequent_product_pairs(latest_orders(events_df))) == to_multiset(
        (
            a,
            b,
            count,
            order_counts[a],
            order_counts[b],
            count * len(itemsets) / (order_counts[a] * order_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= 2
    )
