"""Test the attention network against a reference implementation, and both scores against plain Python counts."""

import math
import re
import tracemalloc
from collections import Counter
from dataclasses import replace
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwake.llm import lm_scoring, queries, subwords
from cartwake.llm.arrays import Ragged, softmax
from cartwake.llm.attention import Network, NetworkConfig, Windows
from cartwake.llm.lm_scoring import SubwordMapping, fit_corpus_model, score_texts
from cartwake.llm.samples import sample_by_class
from cartwake.llm.subwords import Encoder, Vocabulary
from cartwake.llm.token_classes import (
    cluster_by_predecessor,
    pair_table_indices,
    pair_table_shape,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_prose,
    read_sample_table,
    split_words,
)

TINY_SHAPE = NetworkConfig(inputs=7, outputs=6, width=4, hidden=5, window=6, context=2)


@pytest.fixture
def network() -> Network:
    return Network(TINY_SHAPE, 4 * Network(TINY_SHAPE).parameters.astype(np.float64))


def reference_log_probability(
    network: Network, context: list[int], target: int
) -> float:
    """Compute one token's log-probability using only the inputs it can attend to."""
    weights = network.weights()
    states = weights.embeddings[context] + weights.places[: len(context)]
    attention = softmax(states[-1] @ weights.query @ (states @ weights.key).T)
    hidden = np.maximum(
        (states[-1] + attention @ states @ weights.value) @ weights.hidden, 0
    )
    return math.log(softmax(hidden @ weights.output)[target])


def test_windows_score_each_token_once_using_preceding_tokens_of_same_text(network):
    texts = [
        np.random.default_rng(length).integers(1, 6, length).tolist()
        for length in (1, 4, 5, 23, 8)
    ]
    tokens = Ragged.of_lengths(np.concatenate(texts), list(map(len, texts)))
    windows = Windows(tokens, tokens.values, 0, TINY_SHAPE)

    def expected_score(text: list[int]) -> float:
        padded = [0] * (TINY_SHAPE.context + 1) + text
        contexts = (
            padded[i - i % TINY_SHAPE.stride : i + TINY_SHAPE.context + 1]
            for i in range(len(text))
        )
        return sum(
            reference_log_probability(network, *pair)
            for pair in zip(contexts, text, strict=True)
        )

    assert np.bincount(
        windows.text, network.log_probabilities(windows)
    ) == pytest.approx(list(map(expected_score, texts)))


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    inputs = rng.integers(TINY_SHAPE.inputs, size=(3, 6))
    outputs = rng.integers(TINY_SHAPE.outputs, size=(3, 4))
    is_token = rng.random(outputs.shape) < 0.8

    def loss(parameters: np.ndarray) -> float:
        return (
            -Network(TINY_SHAPE, parameters)
            .run(inputs)
            .log_probabilities(outputs)[is_token]
            .mean()
        )

    steps = 1e-6 * np.eye(len(network.parameters))
    expected = [
        (loss(network.parameters + step) - loss(network.parameters - step)) / 2e-6
        for step in steps
    ]
    gradients = network.run(inputs).gradients(outputs, is_token)
    assert np.concatenate(gradients, axis=None) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("width", [3, 4])
def test_training_matches_adam_with_sparse_embedding_updates(width):
    config = replace(TINY_SHAPE, inputs=500, width=width)
    steps = 40
    tokens = Ragged.of_lengths(
        np.random.default_rng(0).integers(450, size=1000), [1, 600, 399]
    )
    windows = Windows(tokens, tokens.values % config.outputs, 0, config)
    untrained = Network(config, Network(config).parameters.astype(np.float64))

    expected, (first_moment, second_moment) = untrained.parameters.copy(), np.zeros(
        (2, len(untrained.parameters))
    )
    for step, batch_indices in enumerate(
        np.resize(np.random.default_rng(0).permutation(len(windows)), (steps, 64)), 1
    ):
        inputs, *targets = windows.batch(batch_indices)
        gradient = np.concatenate(
            Network(config, expected).run(inputs).gradients(*targets), axis=None
        )
        update_mask = np.ones(len(expected), bool)
        update_mask[: config.inputs * width] = np.isin(
            np.arange(config.inputs), inputs
        ).repeat(width)
        first_moment[update_mask] = (0.9 * first_moment + 0.1 * gradient)[update_mask]
        second_moment[update_mask] = (0.99 * second_moment + 0.01 * gradient**2)[
            update_mask
        ]
        step_size = (
            0.01 * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        expected -= (
            update_mask * step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        )
    assert untrained.trained(windows, 0.01, steps).parameters == pytest.approx(
        expected, abs=1e-9
    )


def test_training_step_peak_memory_is_bounded():
    config = NetworkConfig(inputs=100)
    rng = np.random.default_rng(0)
    inputs, outputs = (
        rng.integers(config.outputs, size=(64, length))
        for length in (config.window, config.stride)
    )
    untrained = Network(config)
    tracemalloc.start()
    try:
        untrained.run(inputs).gradients(outputs, outputs >= 0)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1_600_000


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("dtype", [np.float32, np.float64])
@pytest.mark.parametrize("scale", [1, 6, 12, 40])
def test_logits_are_clipped_at_any_weight_scale(scale, dtype):
    def clipped_softmax(logits: np.ndarray, mask: np.ndarray | int = 1) -> np.ndarray:
        exp_logits = np.exp(logits.clip(-30, 30)) * mask
        return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

    tokens = Ragged.of_lengths(
        np.random.default_rng(0).integers(TINY_SHAPE.outputs, size=1000), [1000]
    )
    windows = Windows(tokens, tokens.values, 0, TINY_SHAPE)
    parameters = scale * Network(TINY_SHAPE).parameters
    weights, (inputs, outputs, _) = Network(
        TINY_SHAPE, parameters.astype(np.float64)
    ).weights(), windows.batch(slice(None))
    states = weights.embeddings[inputs] + weights.places
    attention = clipped_softmax(
        states @ weights.query @ (states @ weights.key).mT, np.tri(TINY_SHAPE.window)
    )
    hidden = np.maximum(
        (states + attention @ states @ weights.value) @ weights.hidden, 0
    )[:, TINY_SHAPE.context :]
    probabilities = np.take_along_axis(
        clipped_softmax(hidden @ weights.output), outputs[..., None], axis=-1
    )
    actual = Network(TINY_SHAPE, parameters.astype(dtype)).log_probabilities(windows)
    assert actual == pytest.approx(
        np.log(probabilities).sum(axis=(1, 2)), abs=1e4 * float(np.finfo(dtype).eps)
    )


def count_token_pairs(token_ids, tokens: int) -> np.ndarray:
    shape = pair_table_shape(tokens)
    return np.bincount(
        pair_table_indices(np.minimum(token_ids, tokens - 1), tokens),
        minlength=math.prod(shape),
    ).reshape(shape)


@pytest.mark.parametrize(
    "counts", [np.zeros(40), np.arange(40.0) ** 6, np.r_[np.full(4, 1e6), np.zeros(36)]]
)
@pytest.mark.parametrize(
    "sample",
    [[], [3] * 50, list(range(39))],
    ids=["empty", "one subword", "all subwords"],
)
def test_subword_probabilities_sum_to_one_per_class(counts, sample):
    mapping = SubwordMapping(
        counts, count_token_pairs(sample, TINY_SHAPE.inputs), TINY_SHAPE
    )
    assert np.bincount(mapping.classes, np.exp(mapping.log_shares)) == pytest.approx(
        [1] * TINY_SHAPE.outputs
    )


def test_tokens_with_same_predecessors_share_a_class():
    # The sequence cycles through three groups of four tokens, drawing a random token from each group in turn.
    token_ids = np.arange(6000) % 3 + 3 * np.random.default_rng(0).integers(
        4, size=6000
    )
    classes = cluster_by_predecessor(count_token_pairs(token_ids, tokens=12), classes=3)
    assert sorted(classes[:3]) == [0, 1, 2]
    assert list(classes) == list(classes[:3]) * 4


def test_tokens_get_distinct_classes_when_classes_outnumber_tokens():
    assert sorted(
        cluster_by_predecessor(count_token_pairs([0, 1, 0], tokens=3), classes=8)
    ) == [0, 1, 2]


def assert_baseline(scored_rows, texts: dict, training: list[str | None]) -> None:
    counts = Counter(token for text in training for token in [*split_words(text), None])
    for row in scored_rows:
        token_counts = [
            counts[token] for token in [*split_words(texts[row.doc_id]), None]
        ]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        log_numerator = math.fsum(math.log10(count + 1) for count in token_counts)
        assert row.base_score == pytest.approx(
            log_numerator
            - len(token_counts) * math.log10(counts.total() + len(counts) + 1)
        )
        assert -math.inf < row.score < 0


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    rng = Random(0)
    return [
        *(generate_prose(rng, 80) for _ in range(200)),
        None,
        "Ünï 💍",
        "long" * 50_000,
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    corpus = documents(spark, enumerate(training))
    return fit_corpus_model(
        corpus, Vocabulary.load(), first_steps=150, trained_share=0.5
    )


def test_edge_case_scores_are_exact_with_rare_word_join(
    spark, model, training, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", 1)
    edge_case_df = make_edge_case_documents(spark)
    scored_rows = score_texts(edge_case_df, model).collect()
    assert len(scored_rows) == edge_case_df.count()
    assert_baseline(
        scored_rows, {None: None, **dict(enumerate(EDGE_CASE_TEXTS))}, training
    )


def test_shared_lookup_preserves_common_and_rare_words_per_chunk(
    spark, model, training, monkeypatch
):
    texts = dict(
        enumerate([*training[:20], None, "", "Ünï unseen 💍 unseen", *training[20:40]])
    )
    df = documents(spark, texts.items()).coalesce(1)
    expected = score_texts(df, model).orderBy("doc_id").collect()
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", model.distinct_tokens // 2)
    monkeypatch.setattr(lm_scoring, "_CHUNK_BYTES", 1500)
    scored_rows = score_texts(df, model).orderBy("doc_id").collect()
    assert [row.score for row in scored_rows] == pytest.approx(
        [row.score for row in expected]
    )
    assert_baseline(scored_rows, texts, training)


def test_in_distribution_text_scores_higher_regardless_of_case_and_whitespace(
    spark, model
):
    text = generate_prose(Random(1), 200)
    df = documents(
        spark, enumerate([text, text.upper().replace(" ", "\n\t"), text[::-1]])
    )
    original_score, reformatted_score, reversed_score = (
        row.score for row in score_texts(df, model).orderBy("doc_id").collect()
    )
    assert reformatted_score == pytest.approx(original_score, rel=1e-5)
    assert original_score > reversed_score / 1.5


def test_distributed_training_improves_untrained_network(spark, training):
    corpus = documents(spark, enumerate(training[:200]))
    models = (
        fit_corpus_model(
            corpus, Vocabulary.load(), first_steps=0, trained_share=fraction
        )
        for fraction in (0, 1)
    )
    untrained_score, trained_score = (
        score_texts(corpus, model).selectExpr("sum(score)").first()[0]
        for model in models
    )
    assert trained_score > 0.98 * untrained_score


def test_learns_word_order_from_text_outside_initial_sample(spark):
    words = "one two three four five six seven eight".split()
    corpus = documents(spark, [(0, " ".join(words * 15_000))])
    fitted_model = fit_corpus_model(corpus, Vocabulary.load(), first_bytes=0)
    df = documents(spark, enumerate([" ".join(words * 20), " ".join(words[::-1] * 20)]))
    forward_score, reversed_score = (
        row.score for row in score_texts(df, fitted_model).orderBy("doc_id").collect()
    )
    assert forward_score > reversed_score / 2


def test_each_subword_in_large_vocabulary_has_distinct_embedding(spark):
    vocabulary = Vocabulary.load()
    tokens = sorted(Tokenizer.from_str(vocabulary.definition).get_vocab().items())
    word_to_id = dict(
        [
            (token[1:], token_id)
            for token, token_id in tokens
            if re.fullmatch("Ġ[a-z]+", token)
        ][:6000]
    )
    fitted_model = fit_corpus_model(
        documents(spark, [(0, " ".join(word_to_id))]), vocabulary, first_steps=1
    )
    embedding_indices = fitted_model.alphabet.inputs[list(word_to_id.values())]
    assert (
        len(
            np.unique(
                fitted_model.network.weights().embeddings[embedding_indices], axis=0
            )
        )
        == 6000
    )


def test_fitting_and_scoring_read_each_text_once_for_words_and_once_for_subwords(
    spark, training
):
    texts_read = spark.sparkContext.accumulator(0)

    def count_reads(texts: pa.Array) -> pa.Array:
        texts_read.add(len(texts))
        return texts

    corpus = documents(spark, enumerate(training))
    instrumented_df = corpus.withColumn(
        "text", F.arrow_udf(count_reads, "string")("text")
    )
    sample_by_class(instrumented_df.withColumn("all", F.lit(0)), "all", 2**21)
    sampling_reads, texts_read.value = texts_read.value, 0
    fitted_model = fit_corpus_model(instrumented_df, Vocabulary.load(), first_steps=1)
    scored_rows = score_texts(instrumented_df, fitted_model).orderBy("doc_id").collect()
    assert texts_read.value - sampling_reads == 2 * len(training)
    assert np.array(scored_rows) == pytest.approx(
        np.array(score_texts(corpus, fitted_model).orderBy("doc_id").collect())
    )


def test_held_out_rows_do_not_leak_into_model(spark, training):
    corpus = documents(spark, enumerate(training))
    is_training_row = F.col("doc_id") % 3 == 0
    holdout_model = fit_corpus_model(
        corpus, Vocabulary.load(), first_steps=5, learn_from=is_training_row
    )
    prefiltered_model = fit_corpus_model(
        corpus.where(is_training_row), Vocabulary.load(), first_steps=5
    )
    assert np.array_equal(
        holdout_model.network.parameters, prefiltered_model.network.parameters
    )
    assert np.array_equal(
        holdout_model.alphabet.log_shares, prefiltered_model.alphabet.log_shares
    )
    scored_rows = score_texts(corpus, holdout_model).collect()
    assert len(scored_rows) == len(training)
    assert_baseline(scored_rows, dict(enumerate(training)), training[::3])


def test_worker_reuses_tokenizer_across_shards():
    vocabulary = Vocabulary.load()
    with mock.patch.object(subwords, "Tokenizer", wraps=Tokenizer) as tokenizer_spy:
        for _ in range(3):
            Encoder(vocabulary)
    assert tokenizer_spy.from_str.call_count <= 1


def test_untrained_model_gives_finite_scores_and_handles_empty_input(spark):
    untrained_model = fit_corpus_model(documents(spark, []), Vocabulary.load())
    assert_baseline(
        score_texts(documents(spark, [(1, "ka lo")]), untrained_model).collect(),
        {1: "ka lo"},
        [],
    )
    assert score_texts(documents(spark, []), untrained_model).isEmpty()


def test_sample_document_scores_use_only_training_folds(spark, sample_dir):
    scored_rows = queries.language_model_scores(spark, sample_dir).collect()
    texts = dict(
        read_sample_table(sample_dir, "documents")[["doc_id", "text"]].itertuples(
            index=False
        )
    )
    assert len(scored_rows) == len(texts)
    assert_baseline(
        scored_rows,
        texts,
        [texts[row.doc_id] for row in scored_rows if not row.held_out],
    )


def test_attention_model_beats_unigram_baseline_on_held_out_documents(spark, large_dir):
    # The comparison favours the baseline, which is not penalised for the spelling of out-of-vocabulary words.
    held_out_df = queries.language_model_scores(spark, large_dir).where("held_out")
    attention_score, baseline_score = held_out_df.selectExpr(
        "sum(score)", "sum(base_score)"
    ).first()
    assert attention_score > baseline_score
