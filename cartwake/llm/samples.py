"""Size-bounded sampling of labelled texts for fitting classifiers.

Rows are sampled by a hash of their id, so a sample is deterministic regardless of how the input is partitioned.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.frames import sanitize_text

MAX_CLASSES = 256

# Per-row overhead added to the text size, so that the byte budget also bounds the row count.
_ROW_BYTES = 256

# Rows are sampled in tiers (log-scale hash buckets). Each tier holds 2 ** (1 / 32) times the rows of the previous
# one, so a table of any size has some tiers that fit the budget, and no table has more than about 2,000 tiers.
_TIERS_PER_DOUBLING = 32


@dataclass(frozen=True)
class Sample:
    """Deduplicated, untruncated texts. `labels` holds each text's index into the sorted `classes`."""

    texts: pa.Array
    labels: np.ndarray
    classes: list


def sample_by_key(rows: DataFrame, key: str, total: int, wanted: int) -> pa.Table:
    """Sample at most `wanted` of `total` rows by a hash of `key`, pre-filtering to keep the sort small."""
    # Salt the hash to keep this sample independent of others on the same key.
    bucket = F.pmod(F.xxhash64(key, F.lit(wanted)), F.lit(max(total, 1)))
    return rows.where(bucket < 2 * wanted).orderBy(bucket, key).limit(wanted).toArrow()


def sample_by_class(
    documents: DataFrame, label: str, max_bytes_per_class: int
) -> Sample:
    """Sample at most `max_bytes_per_class` of text for each value of `label` from rows with `doc_id` and `text`.

    Null labels are ignored and null text is treated as empty. Raises `ValueError` for more than `MAX_CLASSES` classes.
    """
    row_hash = F.shiftrightunsigned(
        F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), 1
    )
    rows = documents.where(F.col(label).isNotNull()).select(
        F.col(label).alias("label"),
        sanitize_text("text").alias("text"),
        F.floor(F.log2(row_hash + 1.0) * _TIERS_PER_DOUBLING).alias("tier"),
    )
    tiers = rows.groupBy("label", "tier").agg(
        F.sum(F.octet_length("text") + _ROW_BYTES).alias("size")
    )
    classes = (
        tiers.groupBy("label")
        .agg(F.collect_list(F.struct("tier", "size")))
        .take(MAX_CLASSES + 1)
    )
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} values")

    selected_tiers, used_bytes = [], Counter()
    for class_label, tier_sizes in classes:
        for tier, size in sorted(tier_sizes):
            if used_bytes[class_label] + size <= max_bytes_per_class:
                used_bytes[class_label] += size
                selected_tiers.append({"label": class_label, "tier": tier})
    if not selected_tiers:
        return Sample(pa.array([], pa.string()), np.zeros(0, np.int64), [])

    selected_tiers_df = F.broadcast(
        documents.sparkSession.createDataFrame(pa.Table.from_pylist(selected_tiers))
    )
    return _build_distinct_sample(
        rows.join(selected_tiers_df, ["label", "tier"], "semi").toArrow()
    )


def _build_distinct_sample(table: pa.Table) -> Sample:
    rows = set(zip(table["label"].to_pylist(), table["text"].to_pylist(), strict=True))
    labels, texts = zip(*sorted(rows), strict=True)
    encoded_labels = pa.array(labels).dictionary_encode()
    return Sample(
        pa.array(texts),
        np.asarray(encoded_labels.indices, np.int64),
        encoded_labels.dictionary.to_pylist(),
    )


def sample_by_binary_label(
    documents: DataFrame, labels: DataFrame, label_col: str, max_bytes_per_class: int
) -> Sample:
    """Sample documents whose `label_col` in `labels`, joined on `doc_id`, is 0 or 1. Other values are ignored.

    Only as many ids as can fit in the sample are broadcast, so the documents are never shuffled.
    """
    int_labels = labels.select(
        "doc_id", F.col(label_col).try_cast("int").alias("label")
    ).dropna()
    class_counts = int_labels.select(
        *(F.count_if(F.col("label") == value) for value in (0, 1))
    ).first()
    class_samples = [
        sample_by_key(
            int_labels.where(F.col("label") == value).distinct(),
            "doc_id",
            total,
            max_bytes_per_class // _ROW_BYTES,
        )
        for value, total in enumerate(class_counts)
    ]
    sampled_ids = F.broadcast(
        documents.sparkSession.createDataFrame(pa.concat_tables(class_samples))
    )
    sample = sample_by_class(
        documents.select("doc_id", "text").join(sampled_ids, "doc_id"),
        "label",
        max_bytes_per_class,
    )
    return Sample(
        sample.texts, np.array(sample.classes, np.int64)[sample.labels], [0, 1]
    )
