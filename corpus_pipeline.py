"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. `sf_dir` is the corpus
folder, whose `labels` table is used to train the two filters. Every stage but the last returns a subset of its
input rows with the schema unchanged, regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from cartwake.llm.jaccard_join import drop_near_duplicates
from cartwake.llm.mixing import (
    MixtureTargets,
    fit_domain_classifier,
    fit_mixture,
    resample,
)
from cartwake.llm.packing import pack
from cartwake.llm.quality import drop_low_quality, fit_quality_classifier
from cartwake.llm.queries import SEQUENCE_LENGTH, split_with_checksums, read_table
from cartwake.llm.toxicity import drop_toxic, fit_toxicity_model
from cartwake.session import stored
from cartwake.sources.datasets import ensure_parallelism

# Upsampling would reintroduce duplicates right after deduplication, so downsample the large groups instead.
MIXTURE_TARGETS = MixtureTargets(budget=0.6, max_rate=1.0)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.3 or higher. Null and empty texts are kept."""
    return drop_toxic(
        ensure_parallelism(docs),
        fit_toxicity_model(docs, read_table(spark, sf_dir, "labels")),
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely than not to be low quality, and those with null, empty or blank text."""
    return drop_low_quality(
        ensure_parallelism(docs),
        fit_quality_classifier(docs, read_table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest `doc_id`, per near-duplicate cluster. Keep texts without words; drop null ids."""
    return drop_near_duplicates(ensure_parallelism(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source and predicted language to meet `MIXTURE_TARGETS`. Null counts as its own source."""
    return resample(
        ensure_parallelism(docs),
        fit_mixture(
            ensure_parallelism(docs),
            fit_domain_classifier(docs, "lang"),
            MIXTURE_TARGETS,
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token `ids` and position in a sequence. Null text is treated as empty."""
    packed = pack(split_with_checksums(docs), SEQUENCE_LENGTH)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
