"""Test word splitting, subword encoding and sampling against plain Python references."""

import os
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartwake.llm import samples, subwords
from cartwake.llm.arrays import slice_by_bytes
from cartwake.llm.samples import sample_by_class, sample_by_binary_label
from cartwake.llm.subwords import Encoder, Vocabulary
from cartwake.llm.words import WordSpans, shingle_sets
from tests.building import make_df
from tests.llm.corpora import (
    LABELS_SCHEMA,
    documents,
    generate_prose,
    get_shingles,
    split_words,
)

TEXT_FRAGMENTS = [
    *"aAbZé💍.,!'1 \t\n\r\v\0\x1c\x85\xa0 　",
    "  ",
    "'s",
    "'ll",
    "abcdefgh",
    "<|endoftext|>",
    " the",
]
TEXT_BATCHES = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
)


def make_sliced_array(texts: list[str]) -> pa.Array:
    """Return the texts as a slice from the middle of an Arrow array, as Spark tasks receive them."""
    return pa.array(["before", *texts, "after"])[1:-1]


@given(TEXT_BATCHES)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    spans = WordSpans(make_sliced_array(texts))
    expected = [split_words(text) for text in texts]
    word_ids, distinct_words = spans.numbered()
    assert [distinct_words.take(row).to_pylist() for row in word_ids] == expected
    id_hash_pairs = set(zip(word_ids.values, spans.hashes().values, strict=True))
    assert (
        len(id_hash_pairs)
        == len(distinct_words)
        == len({word_hash for _, word_hash in id_hash_pairs})
    )


@given(TEXT_BATCHES)
@settings(deadline=None)
def test_hashed_shingles_preserve_intersection_sizes(texts):
    def get_intersection_sizes(sets: list[set]) -> list[int]:
        return [len(left & right) for left in sets for right in sets]

    hashed_shingles = list(map(set, shingle_sets(make_sliced_array(texts), 2)))
    assert get_intersection_sizes(hashed_shingles) == get_intersection_sizes(
        [get_shingles(text, 2) for text in texts]
    )


def test_chunks_cover_all_texts_and_only_single_text_chunks_exceed_byte_limit():
    texts = pa.array(["a" * 30, "", "b" * 500, "c" * 30, "d" * 30, "e" * 30])
    assert [(chunk.start, chunk.stop) for chunk in slice_by_bytes(texts, 100)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_token_ids(file, monkeypatch):
    monkeypatch.setattr(subwords, "REMEMBERED_BYTES", 2000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    encoder = Encoder(Vocabulary.load(path))
    tokenizer = Tokenizer.from_file(path)

    @given(TEXT_BATCHES)
    @settings(deadline=None, max_examples=400)
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(make_sliced_array(texts))
        ] == expected

    assert_token_ids_match()


def test_sample_respects_byte_limit_and_is_independent_of_partitioning(spark):
    random = Random(0)
    rows = [
        (doc_id, generate_prose(random, 30), "rare" if doc_id < 5 else "common")
        for doc_id in range(2000)
    ]
    corpus_df = documents(
        spark, [*rows, (-1, "giant " * 50_000, "rare"), (-2, "unlabelled", None)]
    )
    first, second = (
        sample_by_class(corpus_df.repartition(num_partitions), "lang", 50_000)
        for num_partitions in (1, 7)
    )
    assert first.texts == second.texts
    assert first.classes == ["common", "rare"]
    assert sum(first.labels == 1) == 5
    assert 10_000 < first.texts.nbytes < 50_000


def test_sample_rejects_label_with_too_many_classes(spark, monkeypatch):
    monkeypatch.setattr(samples, "MAX_CLASSES", 2)
    with pytest.raises(ValueError, match="more than 2 values"):
        sample_by_class(
            documents(spark, [(1, "a", "x"), (2, "b", "y"), (3, "c", "z")]),
            "lang",
            1000,
        )


def test_binary_sample_includes_only_labels_zero_and_one(spark):
    corpus_df = documents(
        spark,
        [
            (1, "one"),
            (1, "one"),
            (2, None),
            (3, "three"),
            (4, "four"),
            (None, "nobody"),
        ],
    )
    labels_df = make_df(
        spark,
        [(1, 1), (1, 1), (2, 1), (3, 7), (4, None), (None, 0), (5, 0)],
        LABELS_SCHEMA,
    )
    sample = sample_by_binary_label(corpus_df, labels_df, "quality", 10_000)
    assert (sample.texts.to_pylist(), sample.labels.tolist()) == (["", "one"], [1, 1])
