"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

1. A statistics pass finds identical sets and frequent shingles. Frequent shingles sort last in the *global order*.
2. Prefix filtering: similar sets share several shingles in roughly their first third. Each shared shingle maps to a
   candidate *group* keyed by its minimum document ID, so near-duplicates need a group or two, not one per shingle.
3. Each document can ignore a few of these shingles, which prunes the groups it joined through incidental overlap.
4. Groups are split into bounded-size tiles, and each tile is joined using a `PrefixTree`. In very large groups,
   tiles whose sets all belong to the same clique are skipped (see `cliques`).

No step introduces false negatives. Only texts with a candidate match are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwake.llm.arrays import (
    Ragged,
    group_indices,
    mix64,
    positions,
    concat_ranges,
    run_start_mask,
)
from cartwake.llm.cliques import find_cliques
from cartwake.llm.frames import (
    broadcast_if_small,
    choose_num_buckets,
    top_k_by_count,
    sanitize_text,
    rebatch_by_text_bytes,
)
from cartwake.llm.links import (
    EDGE_COUNT_SCHEMA,
    EdgeCounter,
    replicate_to_tiles,
    summarize_components,
)
from cartwake.llm.prefix_tree import PrefixTree
from cartwake.llm.words import SHINGLE_BITS, shingle_sets
from cartwake.operators.joins import lookup_join
from cartwake.session import stored

# Tuning limits for memory and runtime. They do not affect results.
COMMON_SHINGLES = 2**19
BLOCK_SETS = 256
BLOCK_SHINGLES = 2**18
CROWDED_BLOCKS = 4
_BUCKET_SHINGLES = 2**20
_CHUNK_BYTES = 2**22

# Minimum document frequency within a chunk for a shingle to count as common.
_COMMON_FROM = 3

# A set with minimum overlap `n` can ignore `(n + 18) // 24` shingles, which is always less than half of `n`.
_IGNORED_OFFSET, _IGNORED_ONE_IN = 18, 24

_SET_KEY = ["n_shingles", "checksum", "second_checksum"]
_CENSUS_SCHEMA = (
    "sets array<struct<doc_id bigint, version bigint, n_shingles bigint, checksum bigint, second_checksum bigint>>,"
    "common array<struct<shingle bigint, holders bigint, doc_id bigint>>"
)


@dataclass(frozen=True)
class _GlobalOrder:
    """Shingle sort order: by frequency level, then by hash. Only `common` shingles have a level above 0."""

    width: int
    common: np.ndarray
    levels: np.ndarray
    groups: np.ndarray

    def ordered_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's shingles as sorted tokens, with the frequency level packed above the hash bits."""
        sets = shingle_sets(texts, self.width)
        levels = np.append(self.levels, 0)[positions(sets.values, self.common)]
        return Ragged(sets.values | levels << SHINGLE_BITS, sets.offsets).sets()

    def groups_of(self, common_tokens: np.ndarray) -> np.ndarray:
        return self.groups[
            self.common.searchsorted(common_tokens & (2**SHINGLE_BITS - 1))
        ]


def _compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per chunk of texts, with the sizes and checksums of its `sets` and its `common` shingles."""

    def pack_into_row(table: pa.Table) -> pa.Array:
        columns = [column.combine_chunks() for column in table.columns]
        return pa.ListArray.from_arrays(
            [0, len(table)], pa.StructArray.from_arrays(columns, table.column_names)
        )

    def compute_chunk_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
            sets = shingle_sets(batch["text"], width)
            checksums = [
                sets.sums(sets.values),
                sets.sums(mix64(sets.values.view(np.uint64)).view(np.int64)),
            ]
            columns = [batch["doc_id"], batch["version"], sets.lengths, *checksums]

            sorted_shingles = np.sort(sets.values)
            lag = _COMMON_FROM - 1
            common = np.unique(
                sorted_shingles[lag:][sorted_shingles[lag:] == sorted_shingles[:-lag]]
            )
            common_by_doc = sets.where(positions(sets.values, common) >= 0)
            postings = pa.table(
                {
                    "shingle": common_by_doc.values,
                    "doc_id": batch["doc_id"].take(common_by_doc.rows),
                }
            )
            counts = postings.group_by("shingle", use_threads=False).aggregate(
                [([], "count_all"), ("doc_id", "min")]
            )
            yield pa.record_batch(
                {
                    "sets": pack_into_row(
                        pa.table(columns, ["doc_id", "version", *_SET_KEY])
                    ),
                    "common": pack_into_row(
                        counts.rename_columns(["shingle", "holders", "doc_id"])
                    ),
                }
            )

    return texts.mapInArrow(compute_chunk_stats, _CENSUS_SCHEMA)


def _build_global_order(census: DataFrame, width: int) -> _GlobalOrder:
    chunk_counts = census.select(F.inline("common"))
    counts = chunk_counts.groupBy("shingle").agg(
        F.sum("holders").alias("count"), F.min("doc_id")
    )
    shingles, doc_freqs, groups = map(
        np.asarray, top_k_by_count(counts, COMMON_SHINGLES).sort_by("shingle").columns
    )
    max_level = 2 ** (63 - SHINGLE_BITS) - 1
    return _GlobalOrder(
        width,
        shingles,
        np.clip(np.log(doc_freqs), 1, max_level).astype(np.int64),
        groups,
    )


def _max_ignored_tokens(min_overlap: np.ndarray) -> np.ndarray:
    return (min_overlap + _IGNORED_OFFSET) // _IGNORED_ONE_IN


def _max_ignored_tokens_col(size: Column, threshold: Fraction) -> Column:
    min_overlap = F.ceil(size * threshold.numerator / threshold.denominator)
    return F.floor((min_overlap + _IGNORED_OFFSET) / _IGNORED_ONE_IN)


def _extract_prefixes(sets: Ragged, threshold: Fraction) -> Ragged:
    """Return prefixes long enough that two similar sets share more prefix tokens than they can jointly ignore."""
    min_overlap = -(-sets.lengths * threshold.numerator // threshold.denominator)
    lengths = (
        sets.lengths
        - min_overlap
        + 1
        + _max_ignored_tokens(min_overlap)
        + _max_ignored_tokens(sets.lengths)
    )
    lengths = np.minimum(lengths, sets.lengths)
    return Ragged.of_lengths(
        sets.values[np.repeat(sets.offsets[:-1], lengths) + concat_ranges(lengths)],
        lengths,
    )


def _count_shared_prefix_tokens(
    texts: DataFrame, order: _GlobalOrder, threshold: Fraction, buckets: int
) -> DataFrame:
    """Count the `tokens` in each document's prefix that map to each candidate `group`.

    Rare tokens are packed into arrays and bucketed by token. A common token's group is known in advance, so the
    group ID replaces the token and is sent to a negative bucket chosen by document hash, which avoids hot keys.
    """

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
            prefixes = _extract_prefixes(order.ordered_sets(batch["text"]), threshold)
            keys = prefixes.values
            doc_ids = np.repeat(np.asarray(batch["doc_id"]), prefixes.lengths)
            bucket = keys % buckets
            is_common = keys >> SHINGLE_BITS > 0
            keys[is_common] = order.groups_of(keys[is_common])
            bucket[is_common] = ~(
                mix64(doc_ids[is_common].view(np.uint64)).view(np.int64) % buckets
            )
            bucket_rows = group_indices(bucket.astype(np.min_scalar_type(-buckets)))
            yield pa.record_batch(
                {
                    "bucket": bucket[bucket_rows.values[bucket_rows.offsets[:-1]]],
                    "keys": Ragged(
                        keys[bucket_rows.values], bucket_rows.offsets
                    ).to_lists(),
                    "documents": Ragged(
                        doc_ids[bucket_rows.values], bucket_rows.offsets
                    ).to_lists(),
                }
            )

    def count_bucket_tokens(postings: pa.Table) -> pa.Table:
        groups, doc_ids = (
            Ragged.of_lists(postings[name]).values for name in ("keys", "documents")
        )
        if postings["bucket"][0].as_py() >= 0:
            token_order = np.argsort(groups)
            starts = np.flatnonzero(run_start_mask(groups[token_order]))
            doc_ids = doc_ids[token_order]
            doc_freqs = np.diff(starts, append=len(token_order))
            groups = np.repeat(
                np.minimum.reduceat(doc_ids, starts), doc_freqs * (doc_freqs > 1)
            )
            doc_ids = doc_ids[np.repeat(doc_freqs > 1, doc_freqs)]
        pairs = pa.table({"doc_id": doc_ids, "group": groups}).group_by(
            ["doc_id", "group"], use_threads=False
        )
        return pairs.aggregate([([], "count_all")]).rename_columns(
            ["doc_id", "group", "tokens"]
        )

    return (
        texts.select("doc_id", "text")
        .mapInArrow(
            bucket_postings,
            "bucket bigint, keys array<bigint>, documents array<bigint>",
        )
        .groupBy("bucket")
        .applyInArrow(count_bucket_tokens, "doc_id bigint, group bigint, tokens bigint")
        .groupBy("doc_id", "group")
        .agg(F.sum("tokens").alias("tokens"))
    )


def _block_count_agg() -> Column:
    """Return an aggregate expression for the fractional number of blocks needed to hold the grouped rows."""
    return F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)


def _assign_candidate_groups(
    shared_tokens: DataFrame, distinct_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct set and candidate `group`, with the group's size in `blocks`."""
    token_count_window = Window.partitionBy("doc_id").orderBy("tokens", "group")
    members = stored(
        shared_tokens.join(
            distinct_sets.selectExpr(
                "node AS doc_id", "version", "copies", "n_shingles"
            ),
            "doc_id",
        )
        .withColumn("ignored", F.sum("tokens").over(token_count_window))
        .where(
            F.col("ignored") > _max_ignored_tokens_col(F.col("n_shingles"), threshold)
        )
        .drop("tokens", "ignored")
    )
    groups = members.groupBy("group").agg(
        F.count("*").alias("sets"), F.ceil(_block_count_agg()).alias("blocks")
    )
    return lookup_join(
        members, groups.where("sets > 1").drop("sets"), ["group"], "inner"
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    member_texts = texts.join(
        broadcast_if_small(members.select("doc_id", "version")),
        ["doc_id", "version"],
        "semi",
    )
    return member_texts.select("doc_id", "text").dropDuplicates(["doc_id"])


def _with_cliques(
    members: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Add a `clique` column, which is null unless the document is in the clique of its largest oversized group."""
    oversized = members.where(F.col("blocks") > CROWDED_BLOCKS)
    if oversized.isEmpty():
        return members.withColumn("clique", F.lit(None).cast("bigint"))
    largest = (
        oversized.groupBy("doc_id")
        .agg(F.max(F.struct("blocks", "group")).alias("own"))
        .select("doc_id", "own.*")
    )
    cliques = find_cliques(
        stored(_get_member_texts(oversized, texts).join(largest, "doc_id")),
        width,
        threshold,
    )
    return stored(members.join(cliques, "doc_id", "left"))


def _count_clique_edges(members: DataFrame) -> DataFrame:
    clique_members = (
        members.dropna(subset="clique").select("doc_id", "copies", "clique").distinct()
    )
    cliques = clique_members.groupBy("clique").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("total")
    )
    linked = lookup_join(clique_members, cliques, ["clique"]).where("total > copies")
    return linked.selectExpr("doc_id AS node", "root", "total - copies AS links")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Collect each set's assignments in `places`: its `group`, its block and the number of blocks to compare with.

    A group's largest clique occupies its last blocks, which are compared only with the preceding `open` blocks.
    """
    clique_load = F.when(F.isnotnull("clique"), F.col("load"))
    groups = (
        members.groupBy("group", "clique")
        .agg(_block_count_agg().alias("load"))
        .groupBy("group")
        .agg(
            F.max(F.struct(clique_load, "clique"))["clique"].alias("largest_clique"),
            F.ceil(F.max(clique_load)).alias("closed"),
            F.ceil(F.sum("load") - F.coalesce(F.max(clique_load), F.lit(0))).alias(
                "open"
            ),
        )
    )
    in_largest_clique = "clique = largest_clique"
    assignment_sql = f"""struct(group,
        if({in_largest_clique}, open + pmod(xxhash64(doc_id), closed), pmod(xxhash64(doc_id), open)) AS own_block,
        if({in_largest_clique}, open, open + coalesce(closed, 0)) AS blocks_met)"""
    return (
        lookup_join(members, groups.where("open > 0"), ["group"], "inner")
        .withColumn("place", F.expr(assignment_sql))
        .groupBy("doc_id", "copies", "clique")
        .agg(
            F.collect_list("place").alias("places"),
            F.expr("sum(n_shingles * place.blocks_met) AS shipped"),
        )
    )


def _share_earlier_group(groups: Ragged, group: int) -> np.ndarray:
    """Return a boolean matrix of the row pairs that share a group before `group` and are counted there instead."""
    earlier = groups.where(groups.values < group)
    group_ids, group_idx = np.unique(earlier.values, return_inverse=True)
    membership = np.zeros((len(groups), len(group_ids)), np.float32)
    membership[earlier.rows, group_idx] = 1
    return membership @ membership.T > 0


def _count_tile_edges(
    tiles: pa.Table, order: _GlobalOrder, threshold: Fraction
) -> pa.Table:
    group, low, high, block = (
        np.asarray(tiles[name]) for name in ("group", "low", "high", "block")
    )
    sets = order.ordered_sets(tiles["text"].combine_chunks())
    groups = Ragged.of_lists(tiles["groups"])
    edge_counter = EdgeCounter(np.asarray(tiles["doc_id"]), np.asarray(tiles["copies"]))
    clique = np.asarray(
        tiles["clique"].combine_chunks().dictionary_encode().indices.fill_null(-1)
    )
    for rows in group_indices(group, low, high):
        tree = PrefixTree(sets.take(rows), np.flatnonzero(block[rows] == low[rows]))
        probes, matches = tree.similar(
            np.flatnonzero(block[rows] == high[rows]), threshold
        )
        should_count = ~_share_earlier_group(groups.take(rows), group[rows[0]])[
            probes, matches
        ]
        should_count &= (clique[rows[probes]] != clique[rows[matches]]) | (
            clique[rows[probes]] < 0
        )
        if low[rows[0]] == high[rows[0]]:
            should_count &= probes < matches
        edge_counter.add(rows[probes[should_count]], rows[matches[should_count]])
    return edge_counter.to_table()


def _count_similarity_edges(
    texts: DataFrame, assignments: DataFrame, order: _GlobalOrder, threshold: Fraction
) -> DataFrame:
    shuffle_size = assignments.selectExpr("coalesce(sum(shipped), 0)").first()[0]
    groups = F.col("places.group").alias("groups")
    assigned = texts.join(assignments, "doc_id").select(
        "doc_id", "text", "copies", "clique", groups, F.inline("places")
    )
    # Most tiles hold only two or three sets, so batch many tiles into each UDF call.
    bucket = F.pmod(
        F.xxhash64("group", "low", "high"),
        F.lit(choose_num_buckets(texts, shuffle_size, _BUCKET_SHINGLES)),
    )
    tiles = replicate_to_tiles(
        assigned, F.col("own_block"), F.col("blocks_met")
    ).withColumn("bucket", bucket)
    return tiles.groupBy("bucket").applyInArrow(
        lambda table: _count_tile_edges(table, order, threshold), EDGE_COUNT_SCHEMA
    )


def near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Cluster near-duplicates and return `n_shingles`, `n_rows`, `n_links` and `component_id` for each `doc_id`.

    Each document is represented by the distinct `width`-word shingles of its full `text`, with ASCII letters
    lowercased. Two documents are linked if their Jaccard similarity is at least `threshold`, compared using integer
    arithmetic. `n_links` counts direct links, and `component_id` is the minimum ID in the connected component.

    A text shorter than `width` words forms a single shingle. Texts that are null or have no words are never linked.
    Rows with a null ID are dropped. The `n_rows` rows sharing an ID count as one document; if their texts differ,
    one is chosen by hash. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    ).dropna(subset="doc_id")
    texts = texts.withColumn("version", F.xxhash64("text"))

    shingle_stats = stored(_compute_shingle_stats(texts, width))
    sets = stored(
        shingle_stats.select(F.inline("sets"))
        .groupBy("doc_id")
        .agg(
            *(F.max_by(name, "version").alias(name) for name in ["version", *_SET_KEY]),
            F.count("*").alias("n_rows"),
        )
    )
    distinct_sets = (
        sets.where("n_shingles > 0")
        .groupBy(_SET_KEY)
        .agg(
            F.min("doc_id").alias("node"),
            F.min_by("version", "doc_id").alias("version"),
            F.expr("count(*) copies"),
        )
    )

    order = _build_global_order(shingle_stats, width)
    total_shingles = sets.selectExpr("coalesce(sum(n_shingles * n_rows), 0)").first()[0]
    num_buckets = choose_num_buckets(
        texts, total_shingles * min(1, 1.1 - threshold), _BUCKET_SHINGLES
    )
    members = stored(
        _assign_candidate_groups(
            _count_shared_prefix_tokens(texts, order, min_jaccard, num_buckets),
            distinct_sets,
            min_jaccard,
        )
    )
    members = _with_cliques(members, texts, width, min_jaccard)
    tile_edge_counts = _count_similarity_edges(
        _get_member_texts(members, texts),
        stored(_assign_blocks(members)),
        order,
        min_jaccard,
    )
    edge_counts = stored(tile_edge_counts).union(stored(_count_clique_edges(members)))

    nodes = lookup_join(sets, distinct_sets.drop("version"), _SET_KEY)
    return summarize_components(
        nodes.select("doc_id", "n_shingles", "n_rows", "node", "copies"),
        "doc_id",
        edge_counts,
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row per `near_duplicates` component, the one with the lowest `doc_id`, with its columns unchanged."""
    components = near_duplicates(documents, width, threshold)
    duplicates = stored(
        components.selectExpr("doc_id", "doc_id = component_id AS stays").where(
            "NOT stays OR n_rows > 1"
        )
    )
    deduped = documents.where("doc_id IS NOT NULL").join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    repeated_ids = duplicates.where("stays").select("doc_id")
    if not repeated_ids.isEmpty():
        deduped = deduped.union(
            documents.join(
                broadcast_if_small(repeated_ids), "doc_id", "semi"
            ).dropDuplicates(["doc_id"])
        )
    return deduped.to(documents.schema)
