"""Approximate maximum inner product search using a hierarchical k-means tree.

The tree is fitted on a sample, and every vector is assigned to a leaf. Queries probe leaves in best-bin-first
order. The number of probes is calibrated by finding the true neighbours of sampled queries by brute force, then
increasing the probe count until the target recall is reached.

Consecutive leaves form a *cell*, and a query is routed once to each cell it probes. Large cells are salted into
*parts* (buckets of vectors) and *lanes* (buckets of queries), which bounds the work per task under skew on either side.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.llm.arrays import Ragged, group_indices, concat_ranges, slice_by_rows
from cartwake.llm.kmeans_tree import KMeansTree
from cartwake.llm.samples import sample_by_key
from cartwake.llm.vectors import Vectors, to_matrix, paired_dot_products, read_vectors
from cartwake.session import stored
from cartwake.sources.datasets import ensure_parallelism

PART_VECTORS = 2**14
LANE_QUERIES = 2**13

_QUERIES_AT_ONCE = 256
_SAMPLE_ROWS_PER_LEAF = 16
_FOUND_SCHEMA = "query_id bigint, vec_id bigint, score double, leaf int"


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, all valid `vectors` with their assigned `leaf`, and the vector count per leaf."""

    tree: KMeansTree
    vectors: DataFrame
    leaf_sizes: np.ndarray
    dimensions: int


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the resulting recall measured against brute force."""

    visits: int
    recall: float


def build_index(
    embeddings: DataFrame, leaf_vectors: int = 64, sample_rows: int = 2**16
) -> VectorIndex:
    """Index every vector that passes `read_vectors` validation, fitting the tree on at most `sample_rows` of them.

    Each leaf holds about `leaf_vectors` vectors, or more if the sample is too small to fit that many leaves.
    """
    vectors = read_vectors(embeddings)
    dimensions = vectors.dimensions
    sample = to_matrix(
        sample_by_key(vectors.usable, "vec_id", vectors.count, sample_rows)[
            "embedding"
        ],
        dimensions,
    )
    tree = KMeansTree(
        sample, min(vectors.count // leaf_vectors, sample_rows // _SAMPLE_ROWS_PER_LEAF)
    )

    def assign_leaves(batch: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(to_matrix(batch, dimensions)))

    indexed = stored(
        vectors.usable.withColumn(
            "leaf", F.arrow_udf(assign_leaves, "int")("embedding")
        )
    )
    return VectorIndex(
        tree, indexed, _count_by_value(indexed, "leaf", tree.leaves), dimensions
    )


def _count_by_value(rows: DataFrame, value_col: str, num_values: int) -> np.ndarray:
    """Count the rows for each value of `value_col` from 0 to `num_values - 1`."""
    values, counts = map(np.asarray, rows.groupBy(value_col).count().toArrow().columns)
    return np.bincount(values, counts, num_values).astype(np.int64)


class _LeafScanner:
    """Top-k search over a subset of the indexed vectors, held in task memory and sorted by leaf."""

    def __init__(self, vectors: pa.Table | pa.RecordBatch, dimensions: int, k: int):
        vectors = vectors.sort_by("leaf")
        self._ids = np.asarray(vectors["vec_id"])
        self._leaves = np.asarray(vectors["leaf"])
        self._points = to_matrix(vectors["embedding"], dimensions)
        self._k = k
        self._rounding = 1e-15 * dimensions * np.abs(self._points).max(initial=0)

    def scan_all(self, queries: pa.Table) -> pa.Table:
        return self._scan(
            queries, [(np.arange(len(queries)), slice(0, len(self._ids)))]
        )

    def scan_leaves(self, queries: pa.Table) -> pa.Table:
        """Score each query against the vectors in its `leaves`."""
        query_leaves = Ragged.of_lists(queries["leaves"])
        query_rows = query_leaves.rows
        by_leaf = group_indices(query_leaves.values)
        leaves = query_leaves.values[by_leaf.values[by_leaf.offsets[:-1]]]
        spans = map(
            slice,
            self._leaves.searchsorted(leaves),
            self._leaves.searchsorted(leaves, "right"),
        )
        return self._scan(
            queries, zip((query_rows[probes] for probes in by_leaf), spans, strict=True)
        )

    def _scan(
        self, queries: pa.Table, probes: Iterable[tuple[np.ndarray, slice]]
    ) -> pa.Table:
        """Find candidates within rounding error of each query's top `k` by matrix product, then rerank them exactly."""
        ids = np.asarray(queries["vec_id"])
        points = to_matrix(queries["embedding"], self._points.shape[1])
        tolerance = self._rounding * np.abs(points).sum(axis=1)
        top_scores = np.full((len(ids), self._k), -np.inf)
        candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for query_rows, span in probes:
            is_not_self = ids[query_rows, None] != self._ids[span]
            scores = np.where(
                is_not_self, points[query_rows] @ self._points[span].T, -np.inf
            )
            top_scores[query_rows] = np.partition(
                np.hstack([top_scores[query_rows], scores]), -self._k
            )[:, -self._k :]
            query_idx, vector_idx = np.nonzero(
                is_not_self
                & (
                    scores
                    >= (top_scores[query_rows, 0] - tolerance[query_rows])[:, None]
                )
            )
            candidates.append(
                (
                    query_rows[query_idx],
                    span.start + vector_idx,
                    scores[query_idx, vector_idx],
                )
            )

        query_idx, vector_idx, scores = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        meets_threshold = scores >= (top_scores[:, 0] - tolerance)[query_idx]
        query_idx = query_idx[meets_threshold]
        vector_idx = vector_idx[meets_threshold]
        scores = paired_dot_products(points, self._points, query_idx, vector_idx)
        top = np.lexsort((self._ids[vector_idx], -scores, query_idx))[
            concat_ranges(np.bincount(query_idx)) < self._k
        ]
        columns = [
            ids[query_idx[top]],
            self._ids[vector_idx[top]],
            scores[top],
            self._leaves[vector_idx[top]],
        ]
        return pa.table(columns, ["query_id", "vec_id", "score", "leaf"])


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def calibrate(
    index: VectorIndex, queries: Vectors, k: int, recall: float, sample_size: int = 256
) -> Calibration:
    """Find the smallest number of leaf probes that reaches the target `recall` on at most `sample_size` queries."""
    sample = sample_by_key(
        queries.usable, "vec_id", queries.count, sample_size
    ).sort_by("vec_id")
    dimensions = index.dimensions

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _LeafScanner(batch, dimensions, k).scan_all(sample).to_batches()

    ground_truth = _top_k_per_query(
        index.vectors.mapInArrow(brute_force_search, _FOUND_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return Calibration(1, 1.0)
    leaf_ranks = np.argsort(
        [
            list(index.tree.best_bins_first(query))
            for query in to_matrix(sample["embedding"], dimensions)
        ]
    )
    hit_ranks = leaf_ranks[
        np.searchsorted(sample["vec_id"], ground_truth["query_id"]),
        np.asarray(ground_truth["leaf"]),
    ]
    recalls = np.cumsum(np.bincount(hit_ranks)) / len(hit_ranks)
    num_probes = int(np.searchsorted(recalls, recall)) + 1
    return Calibration(num_probes, float(recalls[num_probes - 1]))


def _cells(leaf_sizes: np.ndarray) -> np.ndarray:
    """Assign each leaf to a cell. A cell holds at most `PART_VECTORS` vectors, unless it is a single leaf."""
    cells, cell, cell_size = [], 0, 0
    for leaf_size in leaf_sizes:
        if cell_size and cell_size + leaf_size > PART_VECTORS:
            cell, cell_size = cell + 1, 0
        cell_size += leaf_size
        cells.append(cell)
    return np.array(cells, np.int32)


def _route_queries(
    index: VectorIndex, queries: DataFrame, cells: np.ndarray, min_probes: int, k: int
) -> DataFrame:
    """Return one row per query and `cell`, with the `leaves` to probe in that cell.

    A query probes more than `min_probes` leaves if needed to cover `k` vectors other than itself.
    """
    tree = index.tree
    leaf_sizes = index.leaf_sizes.tolist()
    dimensions = index.dimensions

    def select_leaves(query: np.ndarray) -> Iterator[int]:
        num_candidates = 0
        for num_probes, leaf in enumerate(tree.best_bins_first(query), 1):
            yield leaf
            num_candidates += leaf_sizes[leaf]
            if num_probes >= min_probes and num_candidates > k:
                return

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_rows(len(batch), _QUERIES_AT_ONCE)
        ):
            leaf_lists = [
                list(select_leaves(query))
                for query in to_matrix(chunk["embedding"], dimensions)
            ]
            leaves = Ragged.of_lists(pa.array(leaf_lists, pa.list_(pa.int32())))
            groups = group_indices(leaves.rows, cells[leaves.values])
            first_indices = groups.values[groups.offsets[:-1]]
            routed = chunk.take(leaves.rows[first_indices]).append_column(
                "cell", pa.array(cells[leaves.values[first_indices]])
            )
            yield routed.append_column(
                "leaves",
                Ragged(leaves.values[groups.values], groups.offsets).to_lists(),
            )

    return queries.mapInArrow(
        route_partition, f"{queries.schema.toDDL()}, cell int, leaves array<int>"
    )


def _lookup_by_index(values: np.ndarray, index_col: str) -> Column:
    return F.get(F.lit(values.astype(np.int32)), index_col)


def _salt_and_replicate(
    rows: DataFrame,
    salt_col: str,
    salt_counts: np.ndarray,
    replica_col: str,
    replica_counts: np.ndarray,
) -> DataFrame:
    """Hash each row into one of its cell's `salt_col` buckets and replicate it to all of its `replica_col` buckets."""
    num_replicas = _lookup_by_index(replica_counts, "cell")
    return (
        rows.where(num_replicas > 0)
        .withColumn(
            salt_col, F.pmod(F.hash("vec_id"), _lookup_by_index(salt_counts, "cell"))
        )
        .withColumn(replica_col, F.explode(F.sequence(F.lit(0), num_replicas - 1)))
    )


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Return the approximate top `k` indexed vectors by inner product for each query (`vec_id`, `embedding`).

    The output has `query_id`, a 1-based `rank`, `vec_id`, the exact double-precision `score`, and the `recall` measured
    during calibration. Ties go to the smaller id, and self-matches are excluded. If there are fewer than `k` other
    vectors, all are returned. Queries that fail `read_vectors` validation produce no rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    query_vectors = read_vectors(queries, index.dimensions)
    dimensions = index.dimensions
    calibration = calibrate(index, query_vectors, k, recall)
    cells = _cells(index.leaf_sizes)
    routes = stored(
        _route_queries(
            index,
            ensure_parallelism(query_vectors.usable),
            cells,
            calibration.visits,
            k,
        )
    )
    part_counts = np.ceil(np.bincount(cells, index.leaf_sizes) / PART_VECTORS)
    lane_counts = np.ceil(
        _count_by_value(routes, "cell", len(part_counts))
        / _queries_per_lane(query_vectors, int(part_counts.sum()))
    )

    def scan_group(group_queries: pa.Table, group_vectors: pa.Table) -> pa.Table:
        scanner = _LeafScanner(group_vectors, dimensions, k)
        spans = slice_by_rows(max(len(group_queries), 1), _QUERIES_AT_ONCE)
        return pa.concat_tables(
            scanner.scan_leaves(group_queries[span]) for span in spans
        )

    group_keys = ["cell", "part", "lane"]
    vectors = _salt_and_replicate(
        index.vectors.withColumn("cell", _lookup_by_index(cells, "leaf")),
        "part",
        part_counts,
        "lane",
        lane_counts,
    )
    cogrouped = (
        _salt_and_replicate(routes, "lane", lane_counts, "part", part_counts)
        .groupBy(group_keys)
        .cogroup(vectors.groupBy(group_keys))
    )
    top_k = _top_k_per_query(cogrouped.applyInArrow(scan_group, _FOUND_SCHEMA), k)
    return top_k.select(
        "query_id", "rank", "vec_id", "score", F.lit(calibration.recall).alias("recall")
    )


def _queries_per_lane(queries: Vectors, num_parts: int) -> int:
    """Return a lane size of at most `LANE_QUERIES`, small enough to give every core a group to scan."""
    num_cores = queries.rows.sparkSession.sparkContext.defaultParallelism
    return min(
        LANE_QUERIES,
        max(_QUERIES_AT_ONCE, math.ceil(queries.count * num_parts / num_cores)),
    )
