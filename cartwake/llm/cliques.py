"""Find documents in a large near-duplicate group that are guaranteed to be pairwise similar.

Suppose a set lacks `m` shingles of a centroid `C` and has `e` extra ones. Two such sets share at least `|C| - m - m'`
shingles out of at most `|C| + e + e'`. So all sets with `m + t * e <= (1 - t) * |C| / 2` have a Jaccard similarity
of at least `t`. They form a *clique*, whose edges can be counted without pairwise comparisons.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.arrays import Ragged
from cartwake.llm.words import shingle_sets


def find_cliques(
    candidates_df: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return `doc_id` and `clique` for each document that belongs to the clique of its `group`.

    `candidates_df` has one row per document, with its `text` and its group's number of `blocks`. A group's centroid is
    the set of shingles in a majority of one block's texts. A poor centroid slows later stages but never drops an edge.
    """

    def compute_centroid(block: pa.Table) -> pa.Table:
        shingles, doc_counts = np.unique(
            shingle_sets(block["text"].combine_chunks(), shingle_size).values,
            return_counts=True,
        )
        return block.select(["group", "blocks"])[:1].append_column(
            "centre", [[shingles[2 * doc_counts > len(block)]]]
        )

    def select_clique_members(block: pa.Table, centroids: pa.Table) -> pa.Table:
        doc_shingles = shingle_sets(block["text"].combine_chunks(), shingle_size)
        centroid = Ragged.of_lists(centroids["centre"]).values
        overlap, (numerator, denominator) = (
            doc_shingles.sums(np.isin(doc_shingles.values, centroid)),
            threshold.as_integer_ratio(),
        )
        distance = denominator * (len(centroid) - overlap) + numerator * (
            doc_shingles.lengths - overlap
        )
        members = block.filter(
            pa.array(2 * distance <= (denominator - numerator) * len(centroid))
        )
        return pa.table({"doc_id": members["doc_id"], "clique": members["group"]})

    blocks_df = candidates_df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks")
    )
    centroids_df = (
        blocks_df.where("block = 0")
        .groupBy("group")
        .applyInArrow(
            compute_centroid, "group bigint, blocks bigint, centre array<bigint>"
        )
        .selectExpr("group", "explode(sequence(0, blocks - 1)) AS block", "centre")
    )
    cogrouped = blocks_df.groupBy("group", "block").cogroup(
        centroids_df.groupBy("group", "block")
    )
    return cogrouped.applyInArrow(select_clique_members, "doc_id bigint, clique bigint")
