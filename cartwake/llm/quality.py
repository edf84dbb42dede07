"""Classify document quality using supervised subword embeddings."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwake.llm.frames import map_texts
from cartwake.llm.samples import sample_by_binary_label
from cartwake.llm.text_classifier import (
    CHUNK_BYTES,
    FeatureConfig,
    TextClassifier,
    train_classifier,
)


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame, max_bytes_per_class: int = 2**23
) -> TextClassifier:
    """Fit a classifier on the `documents` (`doc_id`, `text`) labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    The model is fitted on a sample of untruncated texts, capped at `max_bytes_per_class`. Texts are deduplicated
    within each class, and rows with a null id or label are ignored. With no labels, the model always predicts 0.5.
    """
    return train_classifier(
        sample_by_binary_label(documents, labels, "quality", max_bytes_per_class),
        FeatureConfig(),
    )


def _quality_score_col(model: TextClassifier) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.match_substring_regex(texts, r"\S"),
            model.probabilities(texts)[:, 1],
            0.0,
        )

    return map_texts("text", score_batch, "double", CHUNK_BYTES)


def score_quality(
    documents: DataFrame, model: TextClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add a quality `score` in [0, 1] for the full `text`, and `predicted`: 1 if `score` >= `threshold`, else 0.

    Null, empty or blank text scores 0. Duplicate rows are preserved, and existing `score` and `predicted` columns
    are overwritten. Empty input yields empty output.
    """
    scored = documents.withColumn("score", _quality_score_col(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: TextClassifier, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose quality score is at least `threshold`, leaving the schema unchanged."""
    return documents.where(_quality_score_col(model) >= threshold)
