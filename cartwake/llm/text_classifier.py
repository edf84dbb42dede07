"""A text classifier based on averaged subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into an embedding table. A text is represented by the
mean of its feature embeddings, and a softmax layer maps that mean to class probabilities. The embeddings and
the softmax layer are trained jointly by stochastic gradient descent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartwake.llm.arrays import Ragged, slice_by_bytes, mix64, softmax
from cartwake.llm.samples import Sample
from cartwake.llm.words import PRESERVE_CASE, WordSpans

CHUNK_BYTES = 2**19

# In the mean, a word or word bigram weighs as much as all character n-grams of one size in a typical word.
_WORD_WEIGHT = 6

# Every mean includes a zero vector with this weight, so predictions for very short texts rely on the bias
# rather than on a few noisy features.
_PRIOR_WEIGHT = 64

# The output layer is updated on every example, so it uses only this fraction of the embedding learning rate.
_OUTPUT_LEARNING_RATE = 0.01
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class FeatureConfig:
    """Feature extraction settings. Features are hashed into `2 ** bits` buckets."""

    ngram_sizes: Sequence[int] = (2, 3, 4)
    word_pairs: bool = True
    bits: int = 18

    def of(self, texts: pa.Array) -> list[tuple[Ragged, int]]:
        """Return a (bucket indices per text, feature weight) pair for each feature type."""
        words = WordSpans(texts, PRESERVE_CASE).hashes()
        hashed = [words, _hash_word_bigrams(words)] if self.word_pairs else [words]
        buckets = [
            Ragged(
                (group.values >> np.uint64(64 - self.bits)).view(np.int64),
                group.offsets,
            )
            for group in hashed
        ]
        ngrams = self._character_ngrams(texts) if self.ngram_sizes else []
        return [(group, _WORD_WEIGHT) for group in buckets] + [
            (group, 1) for group in ngrams
        ]

    def _character_ngrams(self, texts: pa.Array) -> list[Ragged]:
        """Hash the n-gram of each size ending at every character. N-grams are truncated at the start of a text."""
        code_points = np.frombuffer(
            Ragged.of_bytes(texts).values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        characters = Ragged.of_lengths(code_points, np.asarray(pc.utf8_length(texts)))
        text_starts = characters.offsets[:-1][characters.lengths > 0]
        hashes, ngrams = np.zeros_like(code_points), []
        for size in range(1, max(self.ngram_sizes) + 1):
            hashes = np.roll(hashes ^ (hashes >> np.uint32(15)), 1)
            hashes[text_starts] = size
            hashes = (hashes + code_points) * _HASH_MULTIPLIER
            if size in self.ngram_sizes:
                ngrams.append(
                    Ragged(
                        (hashes >> np.uint32(32 - self.bits)).astype(np.int64),
                        characters.offsets,
                    )
                )
        return ngrams


def _hash_word_bigrams(words: Ragged) -> Ragged:
    """Hash each bigram by the difference of its word hashes, so all repeated-word bigrams share one bucket."""
    previous_hashes = np.roll(words.values, 1)
    previous_hashes[words.offsets[:-1][words.lengths > 0]] = 0
    return Ragged(mix64(words.values - previous_hashes), words.offsets)


def _build_feature_bags(
    texts: pa.Array, features: FeatureConfig
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature buckets and their weights in its mean embedding."""
    bags = []
    for chunk in slice_by_bytes(texts, CHUNK_BYTES):
        feature_groups, group_weights = zip(*features.of(texts[chunk]), strict=True)
        for text_features in zip(*feature_groups, strict=True):
            buckets, inverse = np.unique(
                np.concatenate(text_features, dtype=np.int32), return_inverse=True
            )
            weights = np.bincount(
                inverse, np.repeat(group_weights, list(map(len, text_features)))
            )
            bags.append(
                (
                    buckets,
                    (weights / (weights.sum() + _PRIOR_WEIGHT)).astype(np.float32),
                )
            )
    return bags


@dataclass(frozen=True)
class TextClassifier:
    """A trained classifier. The output layer is linear, so `logits` stores its precomputed result per embedding."""

    classes: list
    features: FeatureConfig
    logits: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities, with one row per text and one column per class."""
        groups = self.features.of(texts)
        logit_sums = sum(
            weight * buckets.sums(self.logits.take(buckets.values, axis=0))
            for buckets, weight in groups
        )
        weight_sums = (
            sum(weight * buckets.lengths for buckets, weight in groups) + _PRIOR_WEIGHT
        )
        return softmax(logit_sums / weight_sums[:, None] + self.bias)


def train_classifier(
    sample: Sample,
    features: FeatureConfig,
    dimensions: int = 8,
    steps: int = 12_000,
    learning_rate: float = 2.0,
) -> TextClassifier:
    """Train by SGD on one text per step, in random order, decaying the rate linearly from `learning_rate` to 0.

    Runs for `steps` steps or two epochs, whichever is longer. An empty sample yields uniform class probabilities.
    """
    rng = np.random.default_rng(0)
    bags = _build_feature_bags(sample.texts, features)
    steps = max(steps, 2 * len(bags))
    embeddings = np.zeros((2**features.bits, dimensions), np.float32)
    bias = np.zeros(len(sample.classes), np.float32)
    output = rng.normal(
        0, dimensions**-0.5, (dimensions, len(sample.classes))
    ).astype(np.float32)
    for step, text_index in enumerate(
        rng.permutation(steps) % len(bags) if bags else ()
    ):
        (buckets, weights), rate = bags[text_index], learning_rate * (1 - step / steps)
        bag_vectors = embeddings.take(buckets, axis=0)
        mean = weights @ bag_vectors
        error = softmax(mean @ output + bias)
        error[sample.labels[text_index]] -= 1
        # Updates have less effect on a mean over many features, so scale the step to compensate.
        embeddings[buckets] = bag_vectors - np.outer(
            weights, output @ error * (rate / (np.linalg.norm(weights) or 1))
        )
        output -= np.outer(mean, error * rate * _OUTPUT_LEARNING_RATE)
        bias -= error * rate * _OUTPUT_LEARNING_RATE
    return TextClassifier(sample.classes, features, embeddings @ output, bias)
