"""Test nearest-neighbour search and near-duplicate vector detection against brute-force results."""

import math

import numpy as np
import pytest

from cartwake.llm import neighbours, queries
from cartwake.llm.embedding_dedup import quantise, find_similar_vectors
from cartwake.llm.kmeans_tree import KMeansTree
from cartwake.llm.neighbours import build_index, calibrate, nearest_neighbours
from cartwake.llm.vectors import read_vectors
from tests.building import make_df
from tests.comparing import assert_matches_sql, to_multiset
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    find_connected_components,
    read_sample_table,
    with_conflicting_columns,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [math.nan, 1.0],
    [math.inf, 1.0],
    [1.0, 1.0, 1.0],
]


def embeddings(spark, vectors: np.ndarray):
    return make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA).repartition(3)


def generate_clustered_vectors(
    count: int, cluster_std: float, dimensions: int = 16
) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, dimensions))
    return centres[rng.integers(30, size=count)] + rng.normal(
        0, cluster_std, (count, dimensions)
    )


def find_exact_neighbours(vectors: np.ndarray, k: int) -> list[tuple]:
    """Return `(query_id, rank, neighbour_id)` for the top `k` inner-product neighbours of every twentieth vector."""
    matches = []
    for query_id in range(0, len(vectors), 20):
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        matches += [
            (query_id, rank, neighbour_id)
            for rank, neighbour_id in enumerate(
                ranked_ids[ranked_ids != query_id][:k], 1
            )
        ]
    return matches


def recall(neighbours_pdf, vectors: np.ndarray, k: int) -> float:
    ground_truth = {
        (query_id, neighbour_id)
        for query_id, _, neighbour_id in find_exact_neighbours(vectors, k)
    }
    return len(
        ground_truth
        & set(zip(neighbours_pdf.query_id, neighbours_pdf.vec_id, strict=True))
    ) / len(ground_truth)


def test_traversal_yields_every_leaf_once():
    vectors = generate_clustered_vectors(2000, 0.3)
    tree = KMeansTree(vectors, 100)
    assert (
        sorted(tree.best_bins_first(vectors[0]))
        == sorted(set(tree.leaf_of(vectors)))
        == list(range(tree.leaves))
    )
    assert 80 <= tree.leaves <= 130


def test_clustered_vectors_reach_target_recall_with_few_leaf_visits(spark):
    vectors = generate_clustered_vectors(4000, 0.3) * np.random.default_rng(1).uniform(
        0.5, 2, (4000, 1)
    )
    vectors_df = embeddings(spark, vectors)
    index = build_index(vectors_df, leaf_vectors=32, sample_rows=2000)
    query_df = vectors_df.where("vec_id % 20 = 0")
    assert index.leaf_sizes.sum() == len(vectors)
    assert (
        calibrate(index, read_vectors(query_df), 10, 0.95).visits
        < index.tree.leaves / 5
    )
    assert (
        recall(nearest_neighbours(index, query_df, k=10).toPandas(), vectors, 10)
        >= 0.95
    )


def test_search_splits_skewed_leaf_across_tasks_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "PART_VECTORS", 64)
    monkeypatch.setattr(neighbours, "LANE_QUERIES", 8)
    vectors = generate_clustered_vectors(600, 0.5)
    vectors[::3] = vectors[0]
    vectors_df = embeddings(spark, vectors)
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.where("vec_id % 20 = 0"), k=5, recall=1.0
    )
    assert to_multiset(
        neighbours_df.select("query_id", "rank", "vec_id")
    ) == to_multiset(find_exact_neighbours(vectors, 5))


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_vectors = [
        (10, [1.0, 0.0]),
        (11, [2.0, 1.0]),
        (11, [2.0, 1.0]),
        (12, [-3.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, [*enumerate(INVALID_VECTORS), *valid_vectors], EMBEDDINGS_SCHEMA)
    )
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.where("vec_id <= 10")
    )
    assert to_multiset(neighbours_df.drop("recall")) == to_multiset(
        [(10, 1, 11, 2.0), (10, 2, 12, -3.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = make_df(spark, rows, EMBEDDINGS_SCHEMA)
    assert nearest_neighbours(build_index(vectors_df), vectors_df).isEmpty()


def test_sample_search_reaches_target_recall_with_exact_scores(spark, large_dir):
    vectors = np.stack(
        read_sample_table(large_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(np.float64)
    neighbours_pdf = queries.nearest_vectors(spark, large_dir).toPandas()
    assert recall(neighbours_pdf, vectors, 20) >= 0.9
    inner_products = (
        vectors[neighbours_pdf.query_id] * vectors[neighbours_pdf.vec_id]
    ).sum(axis=1)
    assert neighbours_pdf.score.to_numpy() == pytest.approx(inner_products, abs=1e-14)


def test_quantisation_error_stays_within_its_bound():
    vectors = np.random.default_rng(0).standard_cauchy((400, 24))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    codes, scales, errors = quantise(vectors)
    estimates = codes.astype(np.int64) @ codes.T * np.outer(scales, scales)
    assert codes.dtype == np.int8
    assert np.all(
        abs(unit_vectors @ unit_vectors.T - estimates)
        <= np.add.outer(errors, errors) + np.outer(errors, errors)
    )


@pytest.mark.parametrize("threshold", [0.9, -0.2])
def test_similar_vectors_match_brute_force_even_near_threshold(spark, threshold):
    vectors = generate_clustered_vectors(600, 0.33)
    vectors[::6], vectors[3::6] = vectors[0], vectors[0] + vectors[3::6] / 50
    for vec_id, cosine in ((1, 1.0), (2, threshold + 1e-12), (4, threshold - 1e-12)):
        vectors[vec_id] = 0
        vectors[vec_id, [0, vec_id]] = cosine, math.sqrt(1 - cosine**2)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = find_connected_components(
        dict(enumerate(map(np.flatnonzero, adjacency)))
    )
    expected = [
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            vec_id == component_ids[vec_id],
        )
        for vec_id in range(len(unit_vectors))
    ]
    assert to_multiset(
        find_similar_vectors(embeddings(spark, vectors), threshold, block_vectors=40)
    ) == to_multiset(expected)


def test_invalid_vectors_have_no_matches_and_similarity_ignores_magnitude(spark):
    valid_vectors = [
        (20, [1e-200, 1e-200]),
        (21, [1e200, 1e200]),
        (21, [1e200, 1e200]),
        (22, [1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(
            spark, [*enumerate(INVALID_VECTORS * 2), *valid_vectors], EMBEDDINGS_SCHEMA
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(2 * len(INVALID_VECTORS)), 22)
    ]
    assert to_multiset(find_similar_vectors(vectors_df)) == to_multiset(
        [*singletons, (20, 1, 20, True), (21, 1, 20, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(make_df(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()


def test_near_duplicate_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_vectors(spark, sample_dir)
    assert_matches_sql(
        result_df, queries.NEAR_DUPLICATE_VECTORS_SQL, sample_dir, ["embeddings"]
    )
