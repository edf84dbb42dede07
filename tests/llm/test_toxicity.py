"""Test Kneser-Ney models against a reference implementation, and toxicity scores on unseen texts."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from cartwake.llm import queries
from cartwake.llm.arrays import Ragged
from cartwake.llm.kneser_ney import (
    DISCOUNT,
    START_TOKEN,
    KneserNey,
    continuation_shares,
    ngrams,
)
from cartwake.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.building import make_df
from tests.comparing import to_multiset, get_plan
from tests.llm.corpora import (
    LABELS_SCHEMA,
    documents,
    add_insults,
    make_labelled_corpus,
    make_edge_case_documents,
    generate_prose,
    read_sample_table,
)


@pytest.fixture(scope="module")
def model(spark):
    corpus, labels = make_labelled_corpus()
    return fit_toxicity_model(
        documents(spark, corpus), make_df(spark, labels[:300], LABELS_SCHEMA)
    )


def test_probabilities_match_recursive_definition_and_sum_to_one():
    rng, vocab_size = Random(0), 6
    texts = [rng.choices(range(1, 5), k=length) for length in (0, 1, 2, 30, 9)]
    trigrams = ngrams(
        Ragged.of_lengths(np.array(sum(texts, [])), list(map(len, texts))),
        3,
        vocab_size,
    ).values
    base_distribution = continuation_shares(trigrams, vocab_size)
    counts = {
        3: Counter(
            tuple([START_TOKEN, START_TOKEN, *text][i : i + 3])
            for text in texts
            for i in range(len(text))
        )
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def expected_probability(ngram: tuple) -> float:
        lower_order_prob = (
            expected_probability(ngram[1:])
            if len(ngram) > 1
            else base_distribution[ngram[0]]
        )
        context_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        discounted_count = max(counts[len(ngram)][ngram] - DISCOUNT, 0)
        return (
            (discounted_count + DISCOUNT * len(context_counts) * lower_order_prob)
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    probabilities = KneserNey(trigrams, 3, base_distribution).probabilities(
        np.arange(vocab_size**3)
    )
    assert probabilities == pytest.approx(
        [
            expected_probability(ngram)
            for ngram in np.ndindex(vocab_size, vocab_size, vocab_size)
        ]
    )
    assert probabilities.reshape(-1, vocab_size).sum(axis=1) == pytest.approx(1)


def test_classifies_unseen_documents_correctly(spark, model):
    corpus, labels = make_labelled_corpus()
    predictions_df = score_toxicity(documents(spark, corpus[300:]), model).select(
        "doc_id", "predicted"
    )
    assert to_multiset(predictions_df) == to_multiset(
        (doc_id, toxic) for doc_id, _, toxic in labels[300:]
    )


def test_detects_insults_regardless_of_case_suffix_or_position(spark, model):
    rng = Random(1)
    clean_text = generate_prose(rng, 60)
    text_with_toxic_ending = (
        f"{generate_prose(rng, 20_000)} {add_insults(rng, generate_prose(rng, 40_000))}"
    )
    texts = [
        clean_text,
        clean_text + " “GROBNIK”, ka lo Zurfwit!!" * 2,
        clean_text + " grobniks ka lo blaxxorish" * 2,
        text_with_toxic_ending,
    ]
    assert to_multiset(
        drop_toxic(documents(spark, enumerate(texts)), model).select("doc_id")
    ) == to_multiset([(0,)])


def test_scores_edge_case_rows_and_preserves_other_columns(spark, model):
    edge_case_df = make_edge_case_documents(spark)
    scored_rows = score_toxicity(edge_case_df, model).drop("text").collect()
    assert len(scored_rows) == edge_case_df.count()
    assert all(
        0 <= row.score < 0.3 and row.predicted == 0 and row.label == "mine"
        for row in scored_rows
    )
    assert {row.doc_id for row in scored_rows if row.score == 0} == {None, 0, 1, 2, 3}
    assert to_multiset(drop_toxic(edge_case_df, model)) == to_multiset(edge_case_df)


def test_untrained_model_gives_neutral_score_and_handles_empty_input(spark):
    untrained_model = fit_toxicity_model(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(documents(spark, [(1, "ka lo")]), untrained_model).first().score
        == 0.5
    )
    assert score_toxicity(documents(spark, []), untrained_model).isEmpty()


def test_scoring_evaluates_udf_once_without_shuffle(spark, model, sample_dir):
    scored_df = score_toxicity(
        queries.read_table(spark, sample_dir, "documents"), model
    )
    plan = get_plan(scored_df.where("predicted = 1"), "simple")
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_meets_recall_and_false_positive_targets_on_held_out_sample(spark, large_dir):
    scored_pdf = (
        queries.toxicity_scores(spark, large_dir)
        .toPandas()
        .merge(read_sample_table(large_dir, "labels"))
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.9
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() <= 0.01
