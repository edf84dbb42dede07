"""Identity resolution: link devices, accounts and email addresses into visitors.

Visitors are the connected components of the graph of co-occurring identifiers. They are computed by
randomized contraction (Bögeholz, Brand and Todor, ICDE 2020): each node is assigned a leader that it is
connected to, the edges are relabeled, and the process repeats on the contracted graph. Each iteration
removes a constant fraction of the nodes, so even a chain of shared devices takes O(log n) iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.functions.text import empty_to_null, strip
from cartwake.operators.events import CUSTOMER_FIELDS
from cartwake.operators.joins import lookup_join
from cartwake.session import materialize

# Maximum number of Arrow batches of edges that a task processes at once, to bound memory usage.
_BATCHES_IN_MEMORY = 100

# More edges per task means fewer iterations, so tasks are sized to fill the in-memory batches.
EDGES_PER_TASK = 400_000


def _choose_leaders(edges: DataFrame, count: int, seed: int) -> DataFrame:
    """Assign each node a `leader`: the node with the lowest seeded hash reachable through its task's edges.

    The candidates include its direct neighbors, which is all that contraction requires; any further
    connectivity within the task saves iterations. A high-degree node's edges may be split across tasks.
    """
    batches_in_memory = _BATCHES_IN_MEMORY

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, batches_in_memory):
            edge_batch = pa.concat_batches(chunk)
            endpoints = pa.concat_arrays(
                [edge_batch["node"], edge_batch["other"]]
            ).dictionary_encode()
            node_indices = endpoints.indices.to_numpy()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[node_indices] = np.concatenate(
                [edge_batch["node_lot"], edge_batch["other_lot"]]
            )
            hash_order = np.argsort(hashes)
            src, dst = np.split(np.argsort(hash_order)[node_indices], 2)

            root = np.arange(len(hashes))
            while not np.array_equal(root[src], root[dst]):
                np.minimum.at(
                    root,
                    np.maximum(root[src], root[dst]),
                    np.minimum(root[src], root[dst]),
                )
                while not np.array_equal(root[root], root):
                    root = root[root]

            sources = np.unique(src)
            leaders = hash_order[root[sources]]
            decode = endpoints.dictionary.take
            yield pa.record_batch(
                {
                    "node": decode(hash_order[sources]),
                    "leader": decode(leaders),
                    "lot": hashes[leaders],
                }
            )

    node_type = edges.schema["a"].dataType.simpleString()
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .hint("rebalance", "node")
        .coalesce(count // EDGES_PER_TASK + 1)
        .withColumns(
            {
                f"{endpoint}_lot": F.xxhash64(endpoint, F.lit(seed))
                for endpoint in ("node", "other")
            }
        )
        .mapInArrow(
            find_local_leaders, f"node {node_type}, leader {node_type}, lot bigint"
        )
        .groupBy("node")
        .agg(F.min_by("leader", "lot").alias("leader"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the `(a, b)` edges with a `leader` unique to its component. Self-loops are ignored."""
    mappings: list[DataFrame] = []
    remaining = edges
    while edge_count := (remaining := materialize(_simple(remaining))).count():
        # Edge partitioning is nondeterministic, so materialize the leader mapping before it is reused.
        mappings.append(
            materialize(_choose_leaders(remaining, edge_count, seed=len(mappings)))
        )
        for endpoint in ("a", "b"):
            relabeled = lookup_join(
                remaining, mappings[-1].withColumnRenamed("node", endpoint), [endpoint]
            )
            remaining = relabeled.drop(endpoint).withColumnRenamed("leader", endpoint)

    components = (
        mappings.pop() if mappings else remaining.selectExpr("a AS node", "b AS leader")
    )
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, components.toDF("leader", "last_leader"), ["leader"]
        )
        components = resolved.selectExpr(
            "node", "coalesce(last_leader, leader) AS leader"
        )
    return components


def _simple(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def visitor_clusters(events: DataFrame) -> DataFrame:
    """Return each identifier with its `visitor` (the smallest identifier in its cluster) and `cluster_size`."""
    identifiers = F.array(
        F.concat(F.lit("device:"), "device_id"),
        F.concat(F.lit("user:"), "user_id_db"),
        F.concat(F.lit("email:"), empty_to_null(F.lower(strip("email_address")))),
    )
    id_groups = (
        events.select(*CUSTOMER_FIELDS)
        .distinct()
        .select(F.array_compact(identifiers).alias("ids"))
    )
    edges = materialize(id_groups.selectExpr("get(ids, 0) AS a", "explode(ids) AS b"))

    nodes = edges.select(F.col("b").alias("node")).distinct()
    members = materialize(
        nodes.join(connected_components(edges), "node", "left").selectExpr(
            "node", "coalesce(leader, node) AS leader"
        )
    )
    visitors = members.groupBy("leader").agg(
        F.min("node").alias("visitor"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, visitors, ["leader"]).selectExpr(
        "node AS identifier", "visitor", "cluster_size"
    )
