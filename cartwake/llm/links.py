"""Shared helpers for near-duplicate joins: bounded-size tiles, and outputs that scale with rows rather than pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.operators.identity import connected_components
from cartwake.operators.joins import lookup_join
from cartwake.session import stored

EDGE_COUNT_SCHEMA = "node bigint, root bigint, links bigint"


def replicate_to_tiles(
    df: DataFrame, block: Column, num_paired_blocks: Column
) -> DataFrame:
    """Replicate each row to the `(low, high)` tiles pairing its `block` with the first `num_paired_blocks` blocks.

    Compare rows from the same block only where `low` equals `high`, and other pairs in the one tile they share.
    """
    return (
        df.withColumn("block", block.cast("int"))
        .withColumn(
            "other_block",
            F.explode(F.sequence(F.lit(0), (num_paired_blocks - 1).cast("int"))),
        )
        .withColumns(
            {
                "low": F.least("block", "other_block"),
                "high": F.greatest("block", "other_block"),
            }
        )
        .drop("other_block")
    )


class EdgeCounter:
    """Counts edges among a task's rows, each of which represents `copies` exact duplicates.

    Each row stores only its weighted degree and union-find root, which is enough to compute connected components.
    """

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self._root = np.arange(len(nodes))

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Record edges between the row indices `src` and `dst`. Each edge must be added only once across all tasks."""
        np.add.at(self._links, src, self._copies[dst])
        np.add.at(self._links, dst, self._copies[src])
        root = self._root
        while not np.array_equal(root[src], root[dst]):
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while not np.array_equal(root[root], root):
                root = root[root]
        self._root = root

    def to_table(self) -> pa.Table:
        table = pa.table(
            {"node": self._nodes, "root": self._nodes[self._root], "links": self._links}
        )
        return table.filter(pa.array(self._links > 0))


def summarize_components(
    members: DataFrame, key: str, edge_counts: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id`, the minimum `key` in the connected component, to each row of `members`.

    A member's `node` is the minimum key among its exact `copies`. Both columns are null if it cannot be linked.
    `edge_counts` is the materialized `EdgeCounter` output for those nodes.
    """
    components = stored(
        connected_components(edge_counts.selectExpr("node AS a", "root AS b"))
    )
    min_nodes = components.groupBy("leader").agg(F.min("node").alias("least"))
    degrees = edge_counts.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = lookup_join(components, min_nodes, ["leader"]).join(degrees, "node")
    return lookup_join(members, node_stats, ["node"]).select(
        *members.drop("node", "copies").columns,
        F.expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
        F.coalesce("least", "node", key).alias("component_id"),
    )
