"""Test sequence packing: exact token ID round trips, and search quality against best fit and known optima."""

import zlib
from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwake.llm import queries
from cartwake.llm.grouping_ga import Island, bin_count_lower_bound
from cartwake.llm.packing import (
    SearchConfig,
    assemble_sequences,
    split_into_pieces,
    pack,
)
from cartwake.llm.subwords import Vocabulary
from tests.building import make_df
from tests.comparing import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_sample_table,
    with_conflicting_columns,
)


def generate_triplet_sizes(num_bins: int, capacity: int = 100) -> list[int]:
    """Generate item sizes that exactly fill `num_bins` bins, three per bin. Best fit performs poorly on these."""
    rng = Random(0)
    pairs = [(rng.randint(38, 49), rng.randint(25, 28)) for _ in range(num_bins)]
    return [size for pair in pairs for size in (*pair, capacity - sum(pair))]


def assert_gapless(packed_pdf: pd.DataFrame, capacity: int) -> None:
    sorted_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_pdf.groupby("sequence_id").length.cumsum()
    assert (sorted_pdf.offset + sorted_pdf.length == end_offsets).all()
    assert end_offsets.max() <= capacity


@given(st.lists(st.integers(1, 9), min_size=1, max_size=5), st.integers(9, 10))
@settings(deadline=None)
def test_lower_bound_never_exceeds_the_optimum(sizes, capacity):
    packings = product(*(range(item + 1) for item in range(len(sizes))))
    optimum = min(
        len(set(packing))
        for packing in packings
        if np.bincount(packing, sizes).max() <= capacity
    )
    assert (
        sum(sizes) / capacity
        <= bin_count_lower_bound(np.array(sizes), capacity)
        <= optimum
    )


def test_crossover_inherits_whole_donor_bins_and_assigns_each_item_once():
    sizes = np.array(generate_triplet_sizes(20))
    optimal_packing = np.arange(60) // 3
    island = Island(sizes, 100, [], np.random.default_rng(0))
    child = island.crossover(island.packings[0], optimal_packing)
    assert 0 < np.bincount(child, sizes).min() <= np.bincount(child, sizes).max() <= 100
    assert any(len(set(child[optimal_packing == bin_id])) == 1 for bin_id in range(20))


def test_genetic_search_uses_fewer_sequences_than_initial_best_fit(spark):
    pieces_df = make_df(spark, zip(generate_triplet_sizes(120)), "length bigint")
    initial_pdf, evolved_pdf = (
        pack(pieces_df, 100, SearchConfig(200, 3, 3, num_children)).toPandas()
        for num_children in (0, 100)
    )
    assert_gapless(evolved_pdf, 100)
    assert sorted(evolved_pdf.length) == sorted(generate_triplet_sizes(120))
    assert evolved_pdf.sequence_id.nunique() <= 126 < initial_pdf.sequence_id.nunique()


def test_documents_round_trip_through_packed_sequences(spark):
    rng, vocabulary = Random(0), Vocabulary.load()
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (62, 63, 64, 127)),
        *(generate_prose(rng, size) for size in range(60)),
    ]
    packed_df = pack(
        split_into_pieces(
            with_conflicting_columns(documents(spark, enumerate(texts))),
            vocabulary,
            64,
            2,
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assignments_pdf = packed_df.drop("ids").toPandas().sort_values(["doc_id", "piece"])
    restored_ids = defaultdict(list)
    for piece in assignments_pdf.itertuples():
        assert piece.start == len(restored_ids[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        restored_ids[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    encodings = Tokenizer.from_str(vocabulary.definition).encode_batch(
        [text or "" for text in texts]
    )
    assert restored_ids == {
        doc_id: [*encoding.ids, 2] for doc_id, encoding in enumerate(encodings)
    }
    assert_gapless(assignments_pdf, 64)


def test_packs_duplicate_rows_and_leaves_invalid_lengths_unassigned(spark):
    rows = [(None, 5)] * 4 + [(1, 10), (1, 10), (2, None), (2, 0), (2, 11)]
    packed_df = pack(
        with_conflicting_columns(make_df(spark, rows, "doc_id bigint, length bigint")),
        10,
    )
    assert to_multiset(packed_df.select("doc_id", "length", "row")) == to_multiset(
        (*row, "mine") for row in rows
    )
    assert to_multiset(
        packed_df.where("sequence_id IS NULL").select("doc_id", "offset")
    ) == to_multiset([(2, None)] * 3)
    assignments_pdf = packed_df.dropna(subset="sequence_id").toPandas()
    assert_gapless(assignments_pdf, 10)
    assert assignments_pdf.sequence_id.nunique() == 4


def test_empty_input_returns_no_rows(spark):
    assert pack(queries.split_with_checksums(documents(spark, [])), 1024).isEmpty()


def test_sample_documents_are_packed_close_to_the_lower_bound(spark, sample_dir):
    packed_pdf = queries.packed_pieces(spark, sample_dir).toPandas()
    corpus = read_sample_table(sample_dir, "documents")
    assert_gapless(packed_pdf, 1024)
    assert packed_pdf.sequence_id.nunique() <= 1.005 * bin_count_lower_bound(
        packed_pdf.length.to_numpy(), 1024
    )
    encodings = Tokenizer.from_str(Vocabulary.load().definition).encode_batch(
        list(corpus.text)
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(corpus.doc_id, encodings, strict=True)
    }
    assert packed_pdf.length.sum() == sum(map(len, token_ids.values()))
    for piece in packed_pdf.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
