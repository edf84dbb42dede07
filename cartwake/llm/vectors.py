"""Helpers for reading an embeddings table with a `vec_id` column and an `embedding` array column."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.arrays import slice_by_rows
from cartwake.session import stored

# Spark orders NaN above infinity, so one comparison rules out both.
_IS_VALID_EMBEDDING_SQL = "forall(embedding, x -> (abs(x) < double('inf')) IS TRUE) AND exists(embedding, x -> x <> 0)"
_PAIRS_PER_BATCH = 2**12


@dataclass(frozen=True)
class Vectors:
    """Materialized embeddings, one row per `vec_id`. `count` rows have a valid `embedding` of length `dimensions`."""

    rows: DataFrame
    count: int
    dimensions: int

    @property
    def usable(self) -> DataFrame:
        return self.rows.where("embedding IS NOT NULL")


def read_vectors(embeddings: DataFrame, dimensions: int | None = None) -> Vectors:
    """Validate embeddings, nulling any that are all zeros, have a null or non-finite value, or have the wrong length.

    The expected length is `dimensions`, defaulting to the most common length. Rows with a null id are dropped, and
    duplicate ids keep the maximum valid vector. Other columns are ignored, and the input may be empty.
    """
    deduplicated = stored(
        embeddings.where("vec_id IS NOT NULL")
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(
            F.max(F.when(F.expr(_IS_VALID_EMBEDDING_SQL), F.col("embedding"))).alias(
                "embedding"
            )
        )
    )
    length_counts = (
        deduplicated.dropna().groupBy(F.size("embedding").alias("length")).count()
    )
    length_counts = (
        length_counts
        if dimensions is None
        else length_counts.where(F.col("length") == dimensions)
    )
    length, count = length_counts.orderBy(F.desc("count"), "length").first() or (
        dimensions or 1,
        0,
    )
    valid_embedding = F.when(F.size("embedding") == length, F.col("embedding"))
    return Vectors(deduplicated.withColumn("embedding", valid_embedding), count, length)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert an Arrow list array to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(
        len(vectors), dimensions
    )


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute each row pair's dot product. Unlike matrix multiplication, equal vectors give exactly equal results."""
    products = np.zeros(len(left_idx))
    for batch in slice_by_rows(len(left_idx), _PAIRS_PER_BATCH):
        products[batch] = np.einsum(
            "ij,ij->i", left[left_idx[batch]], right[right_idx[batch]]
        )
    return products
