"""Pack documents into fixed-length training sequences with minimal padding.

`split_into_pieces` tokenizes the documents, `pack` assigns each piece to a sequence, and `assemble_sequences`
concatenates the token ids of each sequence.

Pieces shorter than a sequence are hash-partitioned into *shards* of bounded size. Each shard is bin-packed by an
island-model genetic algorithm: islands evolve in parallel, and after every epoch an island's best packing migrates
to the next island in a ring. Only lengths and bin indices are shuffled between epochs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.arrays import Ragged, group_indices, concat_ranges
from cartwake.llm.frames import sanitize_text, rebatch_by_text_bytes
from cartwake.llm.grouping_ga import Island
from cartwake.llm.subwords import Encoder, Vocabulary
from cartwake.session import stored

_CHUNK_BYTES = 2**21
_POPULATION_SCHEMA = "shard bigint, island int, sizes array<int>, packing array<int>"


@dataclass(frozen=True)
class SearchConfig:
    """Search budget: the number of `islands` per shard, of `epochs`, and of `children` per island and epoch."""

    shard_pieces: int = 2**13
    islands: int = 3
    epochs: int = 3
    children: int = 24


def split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id`, and split the token ids only if they exceed `capacity`.

    Only the first `piece` of a document can be shorter than `capacity`. Each piece has a `doc_id`, its `start`
    offset in the document's tokens, its `length`, and its `ids` as little-endian 32-bit integers. Null text is
    treated as empty and yields only the EOS token. Rows with a null or duplicate `doc_id` are processed like any
    other, and other columns are ignored.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in rebatch_by_text_bytes(batches, _CHUNK_BYTES):
            ids = encoder.encode(batch["text"])
            token_counts = ids.lengths + 1
            piece_counts = -(-token_counts // capacity)
            doc_idx = np.repeat(np.arange(len(ids)), piece_counts)
            piece_idx = concat_ranges(piece_counts)
            ends = token_counts[doc_idx] - capacity * (
                piece_counts[doc_idx] - 1 - piece_idx
            )
            lengths = np.minimum(ends, capacity)
            pieces = Ragged.of_lengths(
                np.insert(ids.values, ids.offsets[1:], eos_token_id).astype("<u4"),
                lengths,
            )
            yield pa.record_batch(
                [
                    batch["doc_id"].take(doc_idx),
                    piece_idx.astype(np.int32),
                    ends - lengths,
                    lengths,
                    pieces.to_binaries(),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def _evolve(
    populations: DataFrame, capacity: int, config: SearchConfig, epoch: int
) -> DataFrame:
    """Run one epoch on every island. Each keeps its population and migrates a copy of its best packing to the next."""

    def evolve_island(key: tuple, population: pa.Table) -> pa.Table:
        shard_id, island_id = (part.as_py() for part in key)
        packings = sorted(
            Ragged.of_lists(population["packing"].drop_null()), key=np.ndarray.tobytes
        )
        rng = np.random.default_rng([shard_id, island_id, epoch])
        island = Island(
            Ragged.of_lists(population["sizes"])[0], capacity, packings, rng
        )
        island.evolve(config.children)
        packings = [*island.packings, island.packings[0]]
        target_islands = [island_id] * len(island.packings) + [
            (island_id + 1) % config.islands
        ]
        return pa.table(
            {
                "shard": [shard_id] * len(packings),
                "island": pa.array(target_islands, pa.int32()),
                "sizes": population["sizes"].take([0] * len(packings)),
                "packing": pa.array([packing.astype(np.int32) for packing in packings]),
            }
        )

    return populations.groupBy("shard", "island").applyInArrow(
        evolve_island, _POPULATION_SCHEMA
    )


def _assign_sequence_offsets(
    shards: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Convert each shard's packing to sequence ids and offsets. A sequence's id is the `row` of its first piece."""
    for batch in shards:
        rows, sizes, packings = (
            Ragged.of_lists(batch[name]) for name in ("rows", "sizes", "packing")
        )
        sequences = group_indices(rows.rows, packings.values)
        row_ids = rows.values[sequences.values]
        piece_sizes = sizes.values[sequences.values]
        first_idx = np.repeat(sequences.offsets[:-1], sequences.lengths)
        starts = np.cumsum(piece_sizes) - piece_sizes
        yield pa.record_batch(
            {
                "row": row_ids,
                "sequence_id": row_ids[first_idx],
                "offset": starts - starts[first_idx],
            }
        )


def _search_placements(
    items: DataFrame, num_items: int, capacity: int, config: SearchConfig
) -> DataFrame:
    num_shards = max(1, math.ceil(num_items / config.shard_pieces))
    shards = stored(
        items.groupBy(F.pmod(F.xxhash64("row"), F.lit(num_shards)).alias("shard"))
        .agg(
            F.sort_array(F.collect_list(F.struct("size", "row")), asc=False).alias(
                "items"
            )
        )
        .selectExpr("shard", "items.row AS rows", "items.size AS sizes")
    )
    island_col = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias(
        "island"
    )
    populations = shards.select(
        "shard", island_col, "sizes", F.lit(None).cast("array<int>").alias("packing")
    )
    # Islands are small but compute-heavy, so base the partition count on the number of islands, not on data size.
    num_partitions = max(
        items.sparkSession.sparkContext.defaultParallelism,
        num_shards * config.islands // 64,
    )
    for epoch in range(config.epochs):
        populations = _evolve(
            populations.repartition(num_partitions, "shard", "island"),
            capacity,
            config,
            epoch,
        )
    best_packing = F.min(F.struct(F.array_max("packing"), "packing"))["packing"]
    packed_shards = (
        populations.groupBy("shard")
        .agg(best_packing.alias("packing"))
        .join(shards, "shard")
    )
    return packed_shards.mapInArrow(
        _assign_sequence_offsets, "row bigint, sequence_id bigint, offset bigint"
    )


def pack(
    pieces: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each row of `pieces` a `sequence_id` and `offset`, using the fewest sequences the search finds.

    The pieces of a sequence are contiguous from offset 0, and their `length` sums to at most `capacity`. Rows whose
    length is null or outside [1, `capacity`] get nulls in both columns. Duplicate rows are placed independently, and
    existing `sequence_id` and `offset` columns are overwritten. Empty input yields empty output.
    """
    size = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .cast("int")
        .alias("size")
    )
    indexed = stored(
        pieces.select(
            F.struct("*").alias("piece"),
            size,
            F.monotonically_increasing_id().alias("row"),
        )
    )
    short_pieces = indexed.where(F.col("size") < capacity)
    packed = short_pieces.join(
        _search_placements(
            short_pieces.select("row", "size"), short_pieces.count(), capacity, config
        ),
        "row",
    )
    is_full = F.col("size") == capacity
    standalone_cols = {
        "sequence_id": F.when(is_full, F.col("row")),
        "offset": F.when(is_full, 0),
    }
    placed = packed.unionByName(
        indexed.where(is_full | F.isnull("size")).withColumns(standalone_cols)
    )
    piece = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return placed.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
