"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and non-toxic text.

A text's evidence is its per-word log-likelihood ratio between the two models. Both back off to shared
continuation counts, so the ratio stays finite for n-grams that are unseen in one class.

With an unrestricted vocabulary, the models would mostly separate topics and languages. The vocabulary is
therefore limited to *cues*: words or stems that are far more frequent in toxic than in non-toxic texts. All other
words map to one token. They are treated as equally likely in both classes given that token, so they cancel out.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.arrays import (
    Ragged,
    slice_by_bytes,
    distinct,
    group_indices,
    mix64,
    positions,
)
from cartwake.llm.frames import map_texts
from cartwake.llm.kneser_ney import START_TOKEN, KneserNey, continuation_shares, ngrams
from cartwake.llm.samples import Sample, sample_by_binary_label
from cartwake.llm.words import WordSpans, alphabet, shingle_sets

NGRAM_ORDER = 3
STEM_BYTES = (4, 5, 7)
MAX_CUES_PER_WORD_FORM = 20_000

# Cue selection: the minimum G statistic, the minimum lift in toxic texts, and a cap on occurrences counted per text.
MIN_SIGNIFICANCE = 20.0
MIN_LIFT = 10.0
USES_PER_TEXT = 4

# Evidence saturates beyond this per-word log ratio, so a single outlier cannot flatten the calibration curve.
_CONCLUSIVE_NATS = 0.25
_FOLDS = 4
_ONE_STEM_IN = 16
_CHUNK_BYTES = 2**20
_NON_CUE_TOKEN = START_TOKEN + 1
_ALPHANUMERIC = alphabet(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), lower=True
)


def _split_into_chunks(texts: pa.Array) -> list[pa.Array]:
    return [texts[chunk] for chunk in slice_by_bytes(texts, _CHUNK_BYTES)] or [texts]


def _hash_word_forms(texts: pa.Array) -> list[Ragged]:
    """Hash each text's words, lowercased and without punctuation: stems of increasing length, then whole words."""

    def hash_chunk(chunk: pa.Array) -> list[Ragged]:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(chunk), r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        words = WordSpans(normalized, _ALPHANUMERIC)
        hashes = [
            *(mix64(words.stems(size)) for size in STEM_BYTES),
            words.hashes().values,
        ]
        return [
            Ragged(form_hashes.astype(np.uint32), words.offsets)
            for form_hashes in hashes
        ]

    return [
        Ragged.of_parts(parts)
        for parts in zip(*map(hash_chunk, _split_into_chunks(texts)), strict=True)
    ]


def _cues(hashes: Ragged, toxic: np.ndarray, non_toxic: np.ndarray) -> np.ndarray:
    """Select words that are at least `MIN_LIFT` times as frequent in `toxic` as in `non_toxic` and pass a G-test."""
    toxic_words, non_toxic_words = (
        hashes.values[np.repeat(mask, hashes.lengths)] for mask in (toxic, non_toxic)
    )
    if not len(toxic_words) or not len(non_toxic_words):
        return toxic_words[:0]
    words, toxic_counts = np.unique(toxic_words, return_counts=True)
    word_indices = positions(non_toxic_words, words)
    observed = np.stack(
        [
            toxic_counts,
            np.bincount(word_indices[word_indices >= 0], minlength=len(words)),
        ]
    )
    class_sizes = np.array([len(toxic_words), len(non_toxic_words)])
    ratio_to_expected = observed / np.outer(
        class_sizes / class_sizes.sum(), observed.sum(axis=0)
    )
    g_statistic = 2 * (
        observed * np.log(np.where(observed > 0, ratio_to_expected, 1))
    ).sum(axis=0)
    g_statistic[ratio_to_expected[0] < MIN_LIFT * ratio_to_expected[1]] = 0
    top_indices = np.argsort(-g_statistic, kind="stable")[:MAX_CUES_PER_WORD_FORM]
    return words[top_indices[g_statistic[top_indices] >= MIN_SIGNIFICANCE]]


def _deduplicate_sample(sample: Sample) -> Sample:
    """Deduplicate each class by min, then max, shingle hash. Duplicates would turn all their words into cues."""
    shingles = Ragged.of_parts(
        [shingle_sets(chunk, 5) for chunk in _split_into_chunks(sample.texts)]
    )
    keep_indices = np.flatnonzero(shingles.lengths)
    for key_offsets in (shingles.offsets[:-1], shingles.offsets[1:] - 1):
        groups = group_indices(
            sample.labels[keep_indices], shingles.values[key_offsets[keep_indices]]
        )
        keep_indices = keep_indices[groups.values[groups.offsets[:-1]]]
    return Sample(
        sample.texts.take(keep_indices), sample.labels[keep_indices], sample.classes
    )


class _ClassModels:
    """The cue vocabulary and per-class language models, trained on the texts selected by the two class masks."""

    def __init__(
        self,
        word_forms: list[Ragged],
        capped_forms: list[Ragged],
        toxic: np.ndarray,
        non_toxic: np.ndarray,
    ):
        self._cues = [_cues(words, toxic, non_toxic) for words in capped_forms]
        self._base = _NON_CUE_TOKEN + 1 + sum(map(len, self._cues))
        grams = self._ngrams(word_forms, is_training=True)
        by_class = [
            grams.values[np.repeat(mask, grams.lengths)] for mask in (toxic, non_toxic)
        ]
        backoff = continuation_shares(
            np.concatenate([np.unique(class_grams) for class_grams in by_class]),
            self._base,
        )
        self._toxic, self._ordinary = (
            KneserNey(class_grams, NGRAM_ORDER, backoff) for class_grams in by_class
        )

    def _ngrams(self, word_forms: list[Ragged], *, is_training: bool = False) -> Ragged:
        """Build n-grams after mapping each word to the token of its longest matching cue.

        During training, a few words keep a shorter cue instead, so stems have counts to cover unseen suffixes.
        """
        tokens = np.full(len(word_forms[0].values), _NON_CUE_TOKEN, np.int32)
        token_offset = _NON_CUE_TOKEN + 1
        for form_index, (words, cues) in enumerate(
            zip(word_forms, self._cues, strict=True)
        ):
            cue_indices = positions(words.values, cues)
            matches = np.flatnonzero(cue_indices >= 0)
            if is_training:
                matches = matches[
                    (tokens[matches] == _NON_CUE_TOKEN)
                    | (matches % _ONE_STEM_IN >= form_index)
                ]
            tokens[matches] = token_offset + cue_indices[matches]
            token_offset += len(cues)
        return ngrams(Ragged(tokens, word_forms[0].offsets), NGRAM_ORDER, self._base)

    def evidence(self, word_forms: list[Ragged]) -> np.ndarray:
        """Return each text's per-word log-likelihood ratio of toxic to non-toxic, squashed to [-1, 1] by tanh."""
        grams = self._ngrams(word_forms)
        unique_grams, inverse = distinct(grams.values)
        log_ratios = np.log(
            self._toxic.probabilities(unique_grams)
            / self._ordinary.probabilities(unique_grams)
        )
        return np.tanh(
            grams.sums(log_ratios[inverse])
            / np.maximum(grams.lengths, 1)
            / _CONCLUSIVE_NATS
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _calibrate(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve from evidence to probability by Newton's method, and return its slope and intercept."""
    design = np.stack([evidence, np.ones(len(evidence))], axis=1)
    weights, ridge = np.zeros(2), 0.01 * np.eye(2)
    for _ in range(50):
        probs = _sigmoid(design @ weights)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + ridge
        weights -= 0.5 * np.linalg.solve(
            hessian, design.T @ (probs - labels) + ridge @ weights
        )
    return weights[0], weights[1]


@dataclass(frozen=True)
class ToxicityModel:
    """The per-class language models and the calibration curve that maps their evidence to a probability."""

    models: _ClassModels
    slope: float
    intercept: float

    @classmethod
    def of_sample(cls, sample: Sample) -> "ToxicityModel":
        """Train on `sample`, fitting the calibration curve to out-of-fold evidence."""
        sample = _deduplicate_sample(sample)
        word_forms = _hash_word_forms(sample.texts)
        toxic = sample.labels == 1
        capped_forms = [words.sets(USES_PER_TEXT) for words in word_forms]
        out_of_fold_evidence = np.zeros(len(toxic))
        for fold in range(_FOLDS):
            held_out = np.arange(len(toxic)) % _FOLDS == fold
            models = _ClassModels(
                word_forms, capped_forms, toxic & ~held_out, ~toxic & ~held_out
            )
            out_of_fold_evidence[held_out] = models.evidence(
                [words.take(held_out) for words in word_forms]
            )
        return cls(
            _ClassModels(word_forms, capped_forms, toxic, ~toxic),
            *_calibrate(out_of_fold_evidence, toxic),
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        word_forms = _hash_word_forms(texts)
        has_words = word_forms[0].lengths > 0
        return pa.array(
            has_words
            * _sigmoid(self.slope * self.models.evidence(word_forms) + self.intercept)
        )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, class_bytes: int = 2**23
) -> ToxicityModel:
    """Fit a model on the `documents` (`doc_id`, `text`) labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Training uses a sample of whole texts, at most `class_bytes` per class. Exact and near duplicates count once,
    and rows with a null id or label are ignored. With no labels, every text scores 0.5.
    """
    return ToxicityModel.of_sample(
        sample_by_binary_label(documents, labels, "toxic", class_bytes)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a `score` from 0 to 1 for the full `text`, and `predicted`: 1 if the score is at least `threshold`, else 0.

    Null texts and texts with no words score 0. Duplicate rows are preserved, and existing columns with these
    two names are overwritten. Empty input produces empty output.
    """
    scored = documents.withColumn(
        "score", map_texts("text", model.scores, "double", _CHUNK_BYTES)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would flag, leaving the columns unchanged."""
    return documents.where(
        map_texts("text", model.scores, "double", _CHUNK_BYTES) < threshold
    )
