"""Test the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwake.llm import jaccard_join, queries
from cartwake.llm.arrays import Ragged
from cartwake.llm.cliques import find_cliques
from cartwake.llm.jaccard_join import drop_near_duplicates, near_duplicates
from cartwake.llm.prefix_tree import PrefixTree
from tests.comparing import assert_matches_sql, to_multiset, count_shuffled_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    generate_prose,
    read_sample_table,
    get_shingles,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")


def brute_force_jaccard_join(
    texts: dict[int, str | None], width: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}

    def are_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    adjacency = {
        doc_id: [
            other_id
            for other_id in shingles
            if other_id != doc_id and are_similar(shingles[doc_id], shingles[other_id])
        ]
        for doc_id in shingles
    }
    component_ids = find_connected_components(adjacency)
    return [
        (doc_id, len(shingles[doc_id]), len(adjacency[doc_id]), component_ids[doc_id])
        for doc_id in texts
    ]


def generate_near_duplicates(seed: int) -> dict[int, str]:
    """Generate clusters of texts by randomly editing earlier members, so many pairs fall near the similarity threshold."""
    random = Random(seed)
    shared_passage = generate_prose(random, 60).split()
    texts = []
    for cluster_id in range(25):
        members = [
            generate_prose(random, random.choice([3, 6, 12, 40, 200])).split()
            + shared_passage * (cluster_id % 2)
        ]
        for _ in range(120 if cluster_id == 1 else 9):
            words = list(random.choice(members))
            start = random.randrange(len(words) + 1)
            num_removed = random.choice([0, 0, 1, len(words) // 8])
            words[start : start + num_removed] = generate_prose(
                random, random.randrange(2)
            ).split()
            members.append(words)
        texts += map(" ".join, members)
    return dict(
        zip(random.sample(range(-(2**61), 2**61), len(texts)), texts, strict=True)
    )


SMALL_SETS = st.lists(
    st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12
)


@given(SMALL_SETS, st.fractions(0.125, 1, max_denominator=8))
@settings(deadline=None, max_examples=300)
def test_prefix_tree_pairs_match_brute_force(sets, threshold):
    sorted_sets = Ragged.of_lengths(
        np.concatenate([sorted(tokens) for tokens in sets]), list(map(len, sets))
    )
    probes = np.arange(len(sets))
    members = np.arange(len(sets) // 3, len(sets))
    pairs = [
        (probe, member) for probe in probes for member in members if probe != member
    ]
    expected = [
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert (
        sorted(
            zip(
                *PrefixTree(sorted_sets, members).similar(probes, threshold),
                strict=True,
            )
        )
        == expected
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.75"), (1, "0.5"), (2, "0.9")])
def test_every_link_is_counted_once_across_groups_tiles_and_cliques(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    monkeypatch.setattr(jaccard_join, "CROWDED_BLOCKS", 1)
    monkeypatch.setattr(jaccard_join, "COMMON_SHINGLES", 300)
    texts = generate_near_duplicates(seed=width)
    result_df = near_duplicates(
        documents(spark, texts.items()), width, float(threshold)
    )
    assert to_multiset(result_df.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force_jaccard_join(texts, width, Fraction(threshold))
    )


def test_clique_members_are_pairwise_similar_even_with_empty_blocks(spark):
    cluster = dict(list(generate_near_duplicates(seed=1).items())[10:131])
    groups_df = documents(spark, cluster.items()).selectExpr(
        "doc_id", "text", "explode(sequence(1L, 61L, 4L)) AS blocks"
    )
    cliques_pdf = find_cliques(
        groups_df.selectExpr("*", "blocks AS group"), 5, Fraction(3, 4)
    ).toPandas()
    assert cliques_pdf.clique.nunique() > 1
    for _, members in cliques_pdf.groupby("clique").doc_id:
        assert {
            num_links
            for _, _, num_links, _ in brute_force_jaccard_join(
                {doc_id: cluster[doc_id] for doc_id in members}
            )
        } == {len(members) - 1}


def test_large_near_duplicate_cluster_is_counted_with_bounded_shuffle(spark):
    random, num_docs = Random(0), 30_000
    words = generate_prose(random, 100).split()
    texts = [
        " ".join([*words[: n % 100], f"edit{n}", *words[n % 100 + 1 :]])
        for n in range(num_docs)
    ]
    corpus_df = documents(
        spark, enumerate([*texts, f"{' '.join(words)} {generate_prose(random, 60)}"])
    )
    result_rows = []
    num_shuffled_rows = count_shuffled_rows(
        spark, lambda: result_rows.extend(near_duplicates(corpus_df).collect())
    )
    assert to_multiset((row.n_links, row.component_id) for row in result_rows) == {
        (num_docs - 1, 0): num_docs,
        (0, num_docs): 1,
    }
    assert num_shuffled_rows < 40 * num_docs


def test_handles_edge_case_texts_and_similarity_exactly_at_threshold(spark):
    boundary_texts = [
        "a b c d e f g",
        "A  B\tC\nD e f g h",
        "a b c d e f g x y",
        "É",
        "é",
        "a b",
        "a b c",
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *boundary_texts]))
    rows = [*texts.items(), (4, texts[4]), (None, texts[4])]
    result_df = near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert to_multiset(result_df.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force_jaccard_join(texts)
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_prose(Random(0), 100)
    rows = [
        (3, text),
        (3, text),
        (5, f"{text} more"),
        (7, "one"),
        (7, "another"),
        (8, None),
        (9, None),
        (None, "x"),
    ]
    corpus_df = with_conflicting_columns(documents(spark, rows))
    corpus_df = corpus_df.select(corpus_df.columns[::-1])
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "version")) == to_multiset(
        (doc_id, "mine") for doc_id in (3, 7, 8, 9)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_sample_documents_match_brute_force(spark, samples):
    texts = dict(
        read_sample_table(f"{samples}/sf0.001", "documents")[
            ["doc_id", "text"]
        ].itertuples(index=False)
    )
    result_df = queries.near_duplicate_documents(spark, f"{samples}/sf0.001")
    assert to_multiset(result_df.select(*RESULT_COLUMNS)) == to_multiset(
        brute_force_jaccard_join(texts)
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_documents(spark, sample_dir)
    assert_matches_sql(
        result_df, queries.NEAR_DUPLICATE_DOCUMENTS_SQL, sample_dir, ["documents"]
    )
