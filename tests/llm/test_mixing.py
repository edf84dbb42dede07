"""Test mixtures against their targets by recomputing totals from per-document results."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from cartwake.llm import queries
from cartwake.llm.mixing import (
    MixtureTargets,
    assign_rates,
    fit_domain_classifier,
    fit_mixture,
    resample,
)
from cartwake.session import configured
from tests.comparing import to_multiset
from tests.llm.corpora import (
    documents,
    make_labelled_corpus,
    make_edge_case_documents,
    generate_prose,
)


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_domain_classifier(documents(spark, make_labelled_corpus()[0]), "lang")


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    bilingual_docs = [
        (-i, f"{generate_prose(rng, 20)} {generate_prose(rng, 20, 'bb')}", None, "s1")
        for i in range(1, 100)
    ]
    return documents(spark, [*make_labelled_corpus(3000)[0], *bilingual_docs])


def expected_shares(rates_pdf: pd.DataFrame) -> dict:
    token_shares = rates_pdf.rate * rates_pdf.n_tokens / rates_pdf.n_tokens.sum()
    domain_shares = (
        pd.DataFrame(map(dict, rates_pdf.posteriors)).mul(token_shares, axis=0).sum()
    )
    return (
        domain_shares.to_dict()
        | token_shares.groupby(rates_pdf.source.fillna("null")).sum().to_dict()
    )


def compute_sampling_rates(corpus, classifier, targets: MixtureTargets) -> pd.DataFrame:
    return (
        assign_rates(corpus, fit_mixture(corpus, classifier, targets))
        .drop("text")
        .toPandas()
    )


def test_expected_totals_match_domain_and_source_targets(corpus, classifier):
    result = compute_sampling_rates(
        corpus,
        classifier,
        MixtureTargets({"aa": 1, "bb": 3}, {"big": 1, "s1": 2, "s2": 1}, budget=0.4),
    )
    expected = {
        "aa": 0.1,
        "bb": 0.3,
        "big": 0.1,
        "s1": 0.2,
        "s2": 0.1,
        "s3": 0,
        "null": 0,
    }
    assert expected_shares(result) == pytest.approx(expected, abs=0.002)
    assert result.rate.between(0, 4).all()
    assert any(0.1 < dict(posteriors)["aa"] < 0.9 for posteriors in result.posteriors)
    assert (abs(result.copies - result.rate) < 1).all()
    assert np.average(result.copies, weights=result.n_tokens) == pytest.approx(
        0.4, rel=0.06
    )


def test_unreachable_target_is_logged_and_rates_are_capped(corpus, classifier, caplog):
    result = compute_sampling_rates(
        corpus, classifier, MixtureTargets({"bb": 1}, flattening=1, max_rate=2)
    )
    assert "misses a target" in caplog.text
    assert result.rate[result.lang == "bb"].mean() == pytest.approx(2, abs=0.02)
    assert result.rate.between(0, 2).all()


@pytest.mark.parametrize(
    "settings",
    [{}, {"spark.cartwake.broadcastLimitBytes": "0"}],
    ids=["broadcast", "shuffled"],
)
def test_high_cardinality_sources_including_null_get_flattened_shares(spark, settings):
    sources = [None, "", *(f"site{i}" for i in range(2998))]
    corpus = documents(
        spark,
        [
            (doc_id, "ka lo " * (1 + doc_id % 3), "aa", source)
            for doc_id, source in enumerate(sources)
        ],
    )
    with configured(spark, settings):
        result = compute_sampling_rates(
            corpus, fit_domain_classifier(corpus, "lang"), MixtureTargets()
        )
    weights = result.n_tokens**MixtureTargets.flattening
    expected_tokens = weights / weights.sum() * result.n_tokens.sum()
    assert len(result) == len(sources)
    assert np.isclose(
        result.rate * result.n_tokens, expected_tokens, rtol=0.005
    ).sum() == len(sources)


def test_conflicting_domain_and_source_targets_resolve_to_midpoint(spark, classifier):
    rng = Random(2)
    corpus = documents(
        spark,
        [
            (1, generate_prose(rng, 2000), None, "s1"),
            (2, generate_prose(rng, 2000, "bb"), None, "s2"),
        ],
    )
    result = compute_sampling_rates(
        corpus, classifier, MixtureTargets({"aa": 3, "bb": 1}, {"s1": 1, "s2": 1})
    )
    assert list(result.sort_values("doc_id").rate) == pytest.approx(
        [1.25, 0.75], abs=0.01
    )


def test_resampling_matches_copy_counts_regardless_of_partitioning(corpus, classifier):
    mixture = fit_mixture(corpus, classifier, MixtureTargets())
    copy_counts = {
        (row.doc_id,): row.copies
        for row in assign_rates(corpus, mixture).where("copies > 0").collect()
    }
    assert (
        to_multiset(resample(corpus.repartition(5), mixture).select("doc_id"))
        == copy_counts
    )


def test_assigns_rates_to_edge_case_rows_and_preserves_columns(spark, classifier):
    edge_case_df = make_edge_case_documents(spark)
    mixture = fit_mixture(
        edge_case_df, classifier, MixtureTargets(flattening=1, budget=2)
    )
    assert [
        row.rate for row in assign_rates(edge_case_df, mixture).select("rate").collect()
    ] == pytest.approx([2] * edge_case_df.count())
    assert to_multiset(resample(edge_case_df, mixture)) == to_multiset(
        edge_case_df.union(edge_case_df)
    )


def test_mixes_sources_without_labels_and_handles_empty_input(spark):
    untrained_model = fit_domain_classifier(documents(spark, []), "lang")
    empty_df = documents(spark, [])
    corpus = documents(spark, [(1, "a b c", None, "big"), (2, "a", None, None)])
    assert list(
        compute_sampling_rates(corpus, untrained_model, MixtureTargets(flattening=0))
        .sort_values("doc_id")
        .rate
    ) == pytest.approx([2 / 3, 2])
    assert resample(
        empty_df, fit_mixture(empty_df, untrained_model, MixtureTargets())
    ).isEmpty()


def test_sample_sources_get_flattened_shares(spark, sample_dir):
    result = queries.mixing_rates(spark, sample_dir).toPandas()
    weights = result.groupby("source").n_tokens.sum() ** MixtureTargets.flattening
    totals = (result.rate * result.n_tokens).groupby(result.source).sum()
    assert list(totals) == pytest.approx(
        list(weights / weights.sum() * result.n_tokens.sum()), rel=0.005
    )
