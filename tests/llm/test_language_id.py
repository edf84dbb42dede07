"""Test code lengths against a byte-by-byte reference coder, and language identification on unseen texts."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwake.llm import queries
from cartwake.llm.language_id import (
    PADDING_BYTE,
    ContextTree,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.comparing import to_multiset
from tests.llm.corpora import (
    documents,
    make_labelled_corpus,
    make_edge_case_documents,
    generate_prose,
    read_sample_table,
)

TEXTS = st.lists(st.text("abcé \0", max_size=20), min_size=1, max_size=4)


def get_context_byte_pairs(text: str, order: int) -> list[tuple[bytes, int]]:
    padded = bytes([PADDING_BYTE]) * order + text.encode()
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_code_length(train_texts: list[str], text: str, order: int) -> float:
    next_byte_counts = defaultdict(Counter)
    for context, byte in (
        pair
        for train_text in train_texts
        for pair in get_context_byte_pairs(train_text, order)
    ):
        for backoff in range(order + 1):
            next_byte_counts[context[backoff:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text, order):
        excluded = set()
        for backoff in range(order + 1):
            candidates = {
                symbol: count
                for symbol, count in next_byte_counts[context[backoff:]].items()
                if symbol not in excluded
            }
            if candidates:
                bits -= math.log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@given(TEXTS, TEXTS, st.integers(0, 6))
@settings(deadline=None)
def test_code_lengths_match_reference(train_texts, texts, order):
    model = LanguageModel(["aa"], [ContextTree(pa.array(train_texts), order)], order)
    expected = [reference_code_length(train_texts, text, order) for text in texts]
    assert model.code_lengths(pa.array(texts))[:, 0] == pytest.approx(expected)


@pytest.mark.parametrize("context", [b"abr", b"cad", b"zra", b"zzz"])
def test_byte_probabilities_sum_to_one(context):
    lengths = ContextTree(pa.array(["abracadabra"]), 3).code_lengths(
        int.from_bytes(context) * 256 + np.arange(256)
    )
    assert (2.0**-lengths).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(
            spark,
            [*make_labelled_corpus()[0][:300], (-1, None, "aa"), (-2, "sch ütz", None)],
        )
    )


def test_predicts_dominant_language_of_unseen_documents(spark, model):
    random = Random(1)
    rows = [
        *make_labelled_corpus()[0][300:],
        (
            -1,
            f"{generate_prose(random, 5000)} {generate_prose(random, 20_000, 'bb')}",
            "bb",
        ),
    ]
    assert (
        identify_languages(documents(spark, rows), model)
        .where("lang <> lang_pred")
        .isEmpty()
    )


def test_texts_without_letters_are_undetermined(spark, model):
    edge_case_df = make_edge_case_documents(spark)
    predictions = identify_languages(edge_case_df, model).drop("text").collect()
    assert len(predictions) == edge_case_df.count()
    assert {
        row.doc_id for row in predictions if (row.lang_pred, row.score) == ("und", 0)
    } == {None, 0, 1, 2, 3}
    assert all(
        0.5 <= row.score <= 1 and row.label == "mine"
        for row in predictions
        if row.lang_pred != "und"
    )


def test_ties_are_broken_by_first_language(spark):
    same_text_df = documents(spark, [(1, "same", "zz"), (2, "same", "aa")])
    assert to_multiset(
        identify_languages(same_text_df, fit_language_model(same_text_df)).select(
            "lang_pred", "score"
        )
    ) == to_multiset([("aa", 0.5)] * 2)


def test_untrained_model_predicts_undetermined_and_empty_input_returns_no_rows(spark):
    untrained_model = fit_language_model(documents(spark, []))
    assert (
        identify_languages(documents(spark, [(1, "ka lo")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), untrained_model).isEmpty()


def test_accuracy_on_held_out_sample_documents_meets_threshold(spark, sample_dir):
    predictions_pdf = (
        queries.document_languages(spark, sample_dir)
        .toPandas()
        .merge(read_sample_table(sample_dir, "documents"))
    )
    assert (predictions_pdf.lang == predictions_pdf.lang_pred)[
        predictions_pdf.held_out
    ].mean() >= 0.95
