"""Predefined `(spark, data_dir)` queries, one per operator, over the Parquet tables in a corpus directory.

The tables are `documents` (`doc_id`, `text`, `lang`, `source`), `labels` (`doc_id`, `quality`, `toxic`),
`embeddings` (`vec_id`, `embedding`) and `pages` (`page_id`, `url`, `html`). Queries that train on labels hold
out one fold of the documents and flag it, so that it can be used to evaluate accuracy.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.llm.embedding_dedup import find_similar_vectors
from cartwake.llm.html_extraction import (
    extract_main_text,
    sample_weakly_labelled_pages,
    train_extractor,
)
from cartwake.llm.jaccard_join import near_duplicates
from cartwake.llm.language_id import fit_language_model, identify_languages
from cartwake.llm.lm_scoring import fit_corpus_model, score_texts
from cartwake.llm.mixing import (
    MixtureTargets,
    assign_rates,
    fit_domain_classifier,
    fit_mixture,
)
from cartwake.llm.neighbours import build_index, nearest_neighbours
from cartwake.llm.packing import split_into_pieces, pack
from cartwake.llm.quality import fit_quality_classifier, score_quality
from cartwake.llm.subwords import Vocabulary
from cartwake.llm.toxicity import fit_toxicity_model, score_toxicity
from cartwake.sources.datasets import get_input_path, ensure_parallelism

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

# CTEs for the DuckDB reference queries used in tests: the degree and connected component of each node `a` in `links`.
_CONNECTED_COMPONENTS_SQL = """
reach(a, b) AS (FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
linked AS (
    SELECT a, (SELECT count(*) FROM links WHERE links.a = reach.a) AS n_links, min(b) AS least FROM reach GROUP BY a)"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_input_path(data_dir, table_name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` belongs to `fold`, based on the CRC-32 of its string form. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and threshold it at 0.3. One of four folds is `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(ensure_parallelism(documents), model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose 5-word shingle sets have a Jaccard similarity of at least 0.75."""
    components = near_duplicates(
        ensure_parallelism(read_table(spark, data_dir, "documents"))
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct(list_transform(range(greatest(len(words) - 4, sign(len(words)))),
                                                lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingles
    FROM split),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM held x JOIN held y USING (shingle) WHERE x.doc_id <> y.doc_id
    GROUP BY x.doc_id, y.doc_id, x.size, y.size HAVING 4 * count(*) >= 3 * (x.size + y.size - count(*))),{_CONNECTED_COMPONENTS_SQL}
SELECT doc_id, len(shingles) AS n_shingles, least(doc_id, least) AS component_id, coalesce(n_links, 0) AS n_links
FROM sets LEFT JOIN linked ON a = doc_id"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.where("vec_id % 20 = 0")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors with a cosine similarity of at least 0.9, and mark one per cluster as `kept`."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))


NEAR_DUPLICATE_VECTORS_SQL = f"""
WITH RECURSIVE
usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(v, lambda x: isfinite(x))) = len(v) AND len(list_filter(v, lambda x: x <> 0)) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id <> y.vec_id
    WHERE list_cosine_similarity(x.v, y.v) >= 0.9),{_CONNECTED_COMPONENTS_SQL}
SELECT vec_id, coalesce(n_links, 0) AS n_links, least(vec_id, least) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN linked ON a = vec_id"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language as the one whose model compresses it best. One of four folds is `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        ensure_parallelism(documents), fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling rates that flatten the token distribution over both sources and predicted languages."""
    documents = read_table(spark, data_dir, "documents")
    mixture = fit_mixture(
        ensure_parallelism(documents),
        fit_domain_classifier(documents, "lang"),
        MixtureTargets(),
    )
    return assign_rates(ensure_parallelism(documents), mixture).select(
        "doc_id", "source", "n_tokens", "domain", "rate", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document log-probabilities under the attention and count-based models. One of seven folds is `held_out`."""
    documents = ensure_parallelism(read_table(spark, data_dir, "documents"))
    held_out = in_fold(2, 7)
    scored = score_texts(
        documents, fit_corpus_model(documents, Vocabulary.load(), learn_from=~held_out)
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def split_with_checksums(documents: DataFrame) -> DataFrame:
    """Split `documents` into pieces of at most `SEQUENCE_LENGTH` tokens, each with the CRC-32 of its token ids."""
    pieces = split_into_pieces(
        ensure_parallelism(documents), Vocabulary.load(), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in 1,024-token sequences, with a checksum instead of its token ids."""
    return pack(
        split_with_checksums(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_LENGTH,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    model = train_extractor(sample_weakly_labelled_pages(pages))
    return extract_main_text(ensure_parallelism(pages), model).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, thresholded at 0.5. One of three folds is `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_quality_classifier(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(ensure_parallelism(documents), model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
