"""Test the quality classifier on unseen texts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cartwake.llm import queries
from cartwake.llm.quality import drop_low_quality, fit_quality_classifier, score_quality
from cartwake.llm.samples import Sample
from cartwake.llm.text_classifier import FeatureConfig, train_classifier
from tests.building import make_df
from tests.comparing import to_multiset
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_labelled_corpus,
    make_edge_case_documents,
    generate_prose,
    read_sample_table,
)


@pytest.fixture(scope="module")
def model(spark):
    corpus, labels = make_labelled_corpus()
    return fit_quality_classifier(
        documents(spark, corpus), make_df(spark, labels[:300], LABELS_SCHEMA)
    )


def test_classifies_unseen_documents_correctly(spark, model):
    corpus, labels = make_labelled_corpus()
    predictions_df = score_quality(documents(spark, corpus[300:]), model).select(
        "doc_id", "predicted"
    )
    assert to_multiset(predictions_df) == to_multiset(
        (doc_id, quality) for doc_id, quality, _ in labels[300:]
    )


def test_detects_low_quality_text_after_clean_prefix_and_in_unseen_words(spark, model):
    clean_text = generate_prose(Random(1), 3000)
    texts = [clean_text, f"{clean_text} {'KALO$$$ ' * 30_000}", "novelty " * 100]
    assert to_multiset(
        drop_low_quality(documents(spark, enumerate(texts)), model).select("doc_id")
    ) == to_multiset([(0,)])


def test_learns_last_class_when_first_class_size_exceeds_min_steps():
    # The low-quality texts are synthetic.
    rng = Random(2)
    texts = [f"{generate_prose(rng, 4).upper()}$$$" for _ in range(12_500)] + [
        generate_prose(rng, 12) for _ in range(2000)
    ]
    model = train_classifier(
        Sample(pa.array(texts), np.repeat([0, 1], [12_500, 2000]), [0, 1]),
        FeatureConfig(),
    )
    unseen_texts = [generate_prose(rng, 12) for _ in range(100)]
    assert (model.probabilities(pa.array(unseen_texts))[:, 1] > 0.5).sum() == 100
    assert (
        model.probabilities(pa.array([f"{text.upper()}$$$" for text in unseen_texts]))[
            :, 1
        ]
        < 0.5
    ).all()


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [(text or "")[:200] for text in EDGE_CASE_TEXTS]
    unbatched_probabilities = np.vstack(
        [model.probabilities(pa.array([text])) for text in texts]
    )
    assert np.array_equal(model.probabilities(pa.array(texts)), unbatched_probabilities)


def test_scores_edge_case_rows_and_preserves_other_columns(spark, model):
    edge_case_df = make_edge_case_documents(spark)
    scored_rows = score_quality(edge_case_df, model).drop("text").collect()
    assert len(scored_rows) == edge_case_df.count()
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.5)
        and row.label == "mine"
        for row in scored_rows
    )
    assert {row.score for row in scored_rows if row.doc_id in (None, 0, 1, 2)} == {0}
    assert drop_low_quality(edge_case_df, model).schema == edge_case_df.schema


def test_scores_invalid_utf8(spark, model):
    # The corrupted text is synthetic.
    corrupted_df = spark.sql("SELECT CAST(X'6B61FFC3' AS STRING) AS text")
    assert 0 <= score_quality(corrupted_df, model).select("score").first()[0] <= 1


def test_untrained_model_gives_neutral_score_and_handles_empty_input(spark):
    untrained_model = fit_quality_classifier(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_quality(documents(spark, [(1, "ka lo")]), untrained_model).first().score
        == 0.5
    )
    assert score_quality(documents(spark, []), untrained_model).isEmpty()


def test_meets_accuracy_target_on_held_out_sample(spark, sample_dir):
    scored_pdf = (
        queries.quality_scores(spark, sample_dir)
        .toPandas()
        .merge(read_sample_table(sample_dir, "labels"))
    )
    assert (scored_pdf.predicted == scored_pdf.quality)[
        scored_pdf.held_out
    ].mean() >= 0.98
