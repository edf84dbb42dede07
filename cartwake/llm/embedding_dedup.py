"""Exact near-duplicate detection for embeddings by cosine similarity, with an int8 prefilter.

A unit vector `u` is represented as `scale * code + residual`, with `code` in int8 and `error = |residual|`. Then

    |u.v - scale_u * scale_v * (code_u . code_v)|  <=  error_u + error_v + error_u * error_v.

Each pair of code blocks is compared in one tile. This is the only quadratic step, and quantisation cuts its
shuffle size to a quarter. Each tile emits only rows with a candidate match. These are joined back to their original
vectors, and only the pairs that the bound cannot rule out are recomputed in double precision.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.arrays import Ragged, slice_by_rows
from cartwake.llm.links import (
    EDGE_COUNT_SCHEMA,
    EdgeCounter,
    replicate_to_tiles,
    summarize_components,
)
from cartwake.llm.vectors import to_matrix, paired_dot_products, read_vectors
from cartwake.operators.joins import lookup_join
from cartwake.session import stored

_MAX_INT8_CODE = 127
_ROWS_PER_BATCH = 128

# Added to every quantisation error to cover floating-point rounding in the bound itself.
_ROUNDING_TOLERANCE = 1e-9


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, so its squared norm cannot overflow or underflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise each vector and return its int8 code, scale and quantisation error."""
    unit_vectors = _rescale_vectors(vectors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1) / _MAX_INT8_CODE
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    return (
        codes,
        scales,
        np.linalg.norm(unit_vectors - scales[:, None] * codes, axis=1)
        + _ROUNDING_TOLERANCE,
    )


def _find_candidate_pairs(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the distinct row pairs in a tile whose cosine similarity may reach `threshold`."""
    block, low, high, scales, errors = (
        np.asarray(tile[name]) for name in ("block", "low", "high", "scale", "error")
    )
    codes = (
        Ragged.of_bytes(tile["code"].combine_chunks())
        .values.view(np.int8)
        .reshape(len(tile), -1)
    )
    # BLAS has no integer matmul, so use a float type that represents these dot products exactly.
    codes = codes.astype(
        np.float32 if codes.shape[1] * _MAX_INT8_CODE**2 < 2**24 else np.float64
    )
    left_rows = np.flatnonzero(block == low)
    right_rows = np.flatnonzero(block == high)
    is_diagonal = low[0] == high[0]
    right_codes = codes[right_rows]

    def relax_threshold(left_error: np.ndarray, right_error: np.ndarray) -> np.ndarray:
        return threshold - (left_error + right_error + left_error * right_error)

    for chunk in slice_by_rows(
        len(left_rows) if len(right_rows) else 0, _ROWS_PER_BATCH
    ):
        rows = left_rows[chunk]
        right_start = chunk.start if is_diagonal else 0
        products = codes[rows] @ right_codes[right_start:].T
        # Prune with a per-row cutoff from the worst-case right vector, so most products skip the per-pair bound.
        cutoffs = relax_threshold(errors[rows], errors[right_rows].max()) / (
            scales[rows] * scales[right_rows].max()
        )
        cutoffs = np.where(cutoffs > 0, np.floor(cutoffs), -np.inf).astype(codes.dtype)
        row, column = np.divmod(
            np.flatnonzero(products >= cutoffs[:, None]), products.shape[1]
        )
        left = rows[row]
        right = right_rows[right_start + column]
        is_candidate = products[row, column] * scales[left] * scales[
            right
        ] >= relax_threshold(errors[left], errors[right])
        if is_diagonal:
            is_candidate &= left < right
        yield left[is_candidate], right[is_candidate]


def find_similar_vectors(
    embeddings_df: DataFrame, threshold: float = 0.9, block_vectors: int = 2**13
) -> DataFrame:
    """Group near-duplicate vectors and return one row per `vec_id`, with `n_links`, `component_id` and `kept`.

    Two vectors share an edge if they are identical or their double-precision cosine is at least `threshold`.
    `n_links` is a vector's degree, `component_id` is the minimum id in its connected component, and `kept` marks
    the vector with that id. Vectors that `read_vectors` considers invalid have no edges; see that function for how
    null and duplicate ids are handled. Other columns are ignored, and empty input returns no rows.
    Each tile holds two blocks of about `block_vectors` vectors.
    """
    vectors = read_vectors(embeddings_df)
    dimensions = vectors.dimensions

    def quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, scales, errors = quantise(to_matrix(batch["embedding"], dimensions))
            packed = Ragged.of_lengths(
                codes.ravel(), np.full(len(codes), dimensions)
            ).to_binaries()
            yield pa.record_batch(
                [*batch.columns, packed, scales, errors],
                [*batch.column_names, *quantised_columns],
            )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        for left, right in _find_candidate_pairs(tile, threshold):
            has_candidate[left] = has_candidate[right] = True
        return tile.filter(pa.array(has_candidate))

    def verify_candidates(tile: pa.Table) -> pa.Table:
        matrix = _rescale_vectors(to_matrix(tile["embedding"], dimensions))
        squared_norms = np.einsum("ij,ij->i", matrix, matrix)
        edge_counter = EdgeCounter(np.asarray(tile["node"]), np.asarray(tile["copies"]))
        for left, right in _find_candidate_pairs(tile, threshold):
            cosines = paired_dot_products(matrix, matrix, left, right) / np.sqrt(
                squared_norms[left] * squared_norms[right]
            )
            edge_counter.add(left[cosines >= threshold], right[cosines >= threshold])
        return edge_counter.to_table()

    quantised_columns = {"code": "binary", "scale": "double", "error": "double"}
    distinct_df = vectors.usable.groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in [*distinct_df.dtypes, *quantised_columns.items()]
    )
    distinct_df = stored(distinct_df.mapInArrow(quantise_batches, schema))

    # Tiles are small but compute-heavy, so base the partition count on the number of tiles rather than on data size.
    parallelism = embeddings_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(distinct_df.count() / block_vectors), math.isqrt(16 * parallelism)
    )
    tiles_df = replicate_to_tiles(
        distinct_df.select("node", *quantised_columns),
        F.pmod(F.xxhash64("node"), F.lit(num_blocks)),
        F.lit(num_blocks),
    )
    tiles_df = tiles_df.repartition(
        max(2 * parallelism, num_blocks**2 // 64), "low", "high"
    )
    candidates_df = tiles_df.groupBy("low", "high").applyInArrow(
        filter_candidates, tiles_df.schema
    )
    candidate_vectors_df = candidates_df.join(
        distinct_df.select("node", "copies", "embedding"), "node"
    )
    edge_counts_df = stored(
        candidate_vectors_df.groupBy("low", "high").applyInArrow(
            verify_candidates, EDGE_COUNT_SCHEMA
        )
    )

    members_df = lookup_join(
        vectors.rows, distinct_df.select("embedding", "node", "copies"), ["embedding"]
    ).drop("embedding")
    return summarize_components(members_df, "vec_id", edge_counts_df).withColumn(
        "kept", F.expr("vec_id = component_id")
    )
