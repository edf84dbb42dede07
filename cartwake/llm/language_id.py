"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a tree of the byte contexts seen in its training text. A byte is encoded in the longest context
in which it was observed, after an escape from each longer one. Escapes use method C, and bytes ruled out by a longer
context are excluded, so every model is a proper distribution. Statistics are not updated during encoding, and
the language with the shortest code length is predicted.

Byte n-grams are packed as big-endian integers: `ngram >> 8` is the context, and the low bytes are lower-order n-grams.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.arrays import Ragged, distinct, positions, softmax
from cartwake.llm.frames import map_texts
from cartwake.llm.samples import sample_by_class

UNDETERMINED_LANGUAGE = "und"

# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

_CHUNK_BYTES = 2**22


def _byte_ngrams(texts: pa.Array, order: int) -> Ragged:
    """Return one packed n-gram per byte of each text, holding that byte and the `order` preceding bytes."""
    text_bytes = Ragged.of_bytes(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), text_bytes.values])
    ngrams = np.ndarray(len(text_bytes.values), ">i8", padded, strides=(1,)) & np.int64(
        256 ** (order + 1) - 1
    )
    padding = int.from_bytes(bytes([PADDING_BYTE]) * (order + 1))
    for prefix_len in range(1, order + 1):
        ngrams[
            text_bytes.offsets[:-1][text_bytes.lengths >= prefix_len] + prefix_len - 1
        ] |= padding & -(256**prefix_len)
    return Ragged(ngrams, text_bytes.offsets)


class _Level:
    """Statistics for contexts of one length. Each count array ends with a default of 0 for unseen keys."""

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        length: int,
        lower_level: "_Level | None",
    ):
        self.mask = 256 ** (length + 1) - 1
        self.runs, ngram_idx = np.unique(ngrams & self.mask, return_inverse=True)
        self.contexts, context_idx = np.unique(self.runs >> 8, return_inverse=True)
        self.counts = np.bincount(ngram_idx, counts, len(self.runs) + 1)
        self.totals = np.bincount(context_idx, self.counts[:-1], len(self.contexts) + 1)
        self.symbols = np.bincount(context_idx, minlength=len(self.contexts) + 1)
        # Counts of this context's symbols in the next shorter context, excluded from its total after an escape.
        lower_counts = (
            lower_level.counts[
                positions(self.runs & lower_level.mask, lower_level.runs)
            ]
            if lower_level
            else 0 * context_idx
        )
        self.excluded = np.bincount(context_idx, lower_counts, len(self.contexts) + 1)


class ContextTree:
    """A static PPM model for one language, with contexts of up to `order` bytes."""

    def __init__(self, texts: pa.Array, order: int):
        ngrams, counts = np.unique(
            _byte_ngrams(texts, order).values, return_counts=True
        )
        self._longest_first: list[_Level] = []
        for length in range(order + 1):
            self._longest_first.insert(
                0,
                _Level(
                    ngrams, counts, length, self._longest_first[0] if length else None
                ),
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte."""
        probabilities = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_counts = excluded_symbols = np.zeros(len(ngrams))
        for level in self._longest_first:
            suffixes = ngrams[pending] & level.mask
            context_idx = positions(suffixes >> 8, level.contexts)
            counts = level.counts[positions(suffixes, level.runs)]
            # Escaping costs zero bits if the context is unseen or all its symbols are already excluded.
            escape_counts = np.maximum(level.symbols[context_idx] - excluded_symbols, 1)
            escaped = counts == 0
            total = level.totals[context_idx] - excluded_counts + escape_counts
            probabilities[pending] *= np.where(escaped, escape_counts, counts) / total
            pending = pending[escaped]
            context_idx = context_idx[escaped]
            excluded_counts = level.excluded[context_idx]
            excluded_symbols = level.symbols[context_idx]
        probabilities[pending] /= 256 - excluded_symbols
        return -np.log2(probabilities)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one context tree for each of the sorted `languages`."""

    languages: Sequence[str]
    trees: Sequence[ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length, in bits, of each full text (rows) under each language (columns)."""
        ngrams = _byte_ngrams(texts, self.order)
        unique_ngrams, inverse = distinct(ngrams.values)
        return np.stack(
            [
                ngrams.sums(tree.code_lengths(unique_ngrams).take(inverse))
                for tree in self.trees
            ],
            axis=1,
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        language_idx = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            posteriors = softmax(-np.log(2) * self.code_lengths(texts)[has_letter])
            language_idx[has_letter], scores[has_letter] = posteriors.argmax(
                axis=1
            ), posteriors.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(language_idx)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["language", "score"]
        )


def fit_language_model(
    documents: DataFrame, order: int = 4, max_class_bytes: int = 2**22
) -> LanguageModel:
    """Fit a model on the `text` of `documents` labelled with a `lang`, using contexts of up to `order` bytes (0 to 6).

    Training uses full texts sampled by `doc_id`, up to `max_class_bytes` per language.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")
    sample = sample_by_class(documents, "lang", max_class_bytes)
    texts_by_class = (
        sample.texts.filter(pa.array(sample.labels == label))
        for label in range(len(sample.classes))
    )
    return LanguageModel(
        sample.classes, [ContextTree(texts, order) for texts in texts_by_class], order
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the predicted language of the full `text`, and `score`, its posterior under a uniform prior.

    Ties go to the language that sorts first. Texts that are null or have no letters get `und` and a score of 0, as do
    all texts if the model has no languages. Duplicate rows are preserved, and existing `lang_pred` and `score`
    columns are overwritten. Empty input returns no rows.
    """
    prediction = map_texts(
        "text", model.predict, "struct<language string, score double>", _CHUNK_BYTES
    )
    predicted = documents.withColumn("lang_pred", prediction)
    return predicted.withColumns(
        {"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.language")}
    )
