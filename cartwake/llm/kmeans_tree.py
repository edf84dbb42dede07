"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for inner product search."""

import heapq
from collections.abc import Iterator

import numpy as np

BRANCHING = 8
_ITERATIONS = 12

# A branch's priority is its centroid's score plus this many standard deviations of its leaf centroids.
_OPTIMISM = 2.0


def _nearest_centre(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - 0.5 * (centroids**2).sum(axis=1), axis=1)


def _run_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run Lloyd's algorithm and return `(points, centroid)` per cluster, or `[]` if it finds fewer than two."""
    if min(num_clusters, len(points)) < 2:
        return []
    centroids = points[rng.permutation(len(points))[:num_clusters]]
    for _ in range(_ITERATIONS):
        labels = _nearest_centre(points, centroids)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centroids = np.stack([cluster.mean(axis=0) for cluster in clusters])
    return list(zip(clusters, centroids, strict=True)) if len(clusters) > 1 else []


class KMeansTree:
    """A k-means tree with about `leaves` leaves, fitted on `sample`. Leaves with adjacent IDs are spatially close.

    Nodes are numbered in post-order, so the root is last.
    """

    def __init__(self, sample: np.ndarray, leaves: int):
        self._children: list[list[int]] = []
        self._leaf_numbers: dict[int, int] = {}
        centroids = []
        spreads = []
        leaf_centroids = []
        rng = np.random.default_rng(0)

        def build_subtree(
            points: np.ndarray, centroid: np.ndarray, target_leaves: int
        ) -> int:
            first_leaf, children = len(leaf_centroids), []
            for cluster, child_centroid in _run_kmeans(
                points, min(BRANCHING, target_leaves), rng
            ):
                children.append(
                    build_subtree(
                        cluster,
                        child_centroid,
                        min(
                            round(target_leaves * len(cluster) / len(points)),
                            3 * target_leaves // 4,
                        ),
                    )
                )
            if not children:
                self._leaf_numbers[len(centroids)] = len(leaf_centroids)
                leaf_centroids.append(centroid)
            self._children.append(children)
            centroids.append(centroid)
            spreads.append(
                np.sqrt(np.mean((leaf_centroids[first_leaf:] - centroid) ** 2))
            )
            return len(centroids) - 1

        self._root = build_subtree(
            np.unique(sample, axis=0), np.zeros(sample.shape[1]), leaves
        )
        self._centres = np.array(centroids)
        self._spreads = np.array(spreads)

    @property
    def leaves(self) -> int:
        return len(self._leaf_numbers)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf ID, found by descending to the nearest centroid at every level."""
        leaf_ids = np.zeros(len(points), np.int32)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if not (children := self._children[node]):
                leaf_ids[rows] = self._leaf_numbers[node]
            elif len(rows):
                labels = _nearest_centre(points[rows], self._centres[children])
                stack.extend(
                    (child, rows[labels == label])
                    for label, child in enumerate(children)
                )
        return leaf_ids

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf IDs in best-bin-first order, using a priority queue of unexplored branches."""
        # Tree size is bounded by the sample, and scoring all nodes in one product is cheaper than a call per branch.
        costs = (
            self._centres @ -query - _OPTIMISM * np.linalg.norm(query) * self._spreads
        ).tolist()
        queue = [(0.0, self._root)]
        while queue:
            _, node = heapq.heappop(queue)
            if not (children := self._children[node]):
                yield self._leaf_numbers[node]
            for child in children:
                heapq.heappush(queue, (costs[child], child))
