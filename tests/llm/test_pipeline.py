"""Test the pipeline stages on a corpus with known bad documents, edge cases and conflicting column names."""

from random import Random

import pytest

import corpus_pipeline
from cartwake.session import stored
from tests.building import make_df
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_labelled_corpus,
    generate_prose,
    with_conflicting_columns,
)

CORPUS, LABELLED = make_labelled_corpus()
CLEAN_DOC_IDS = {doc_id for doc_id, quality, toxic in LABELLED if quality and not toxic}
NEAR_DUPLICATE_DOCS = [
    (1000 + doc_id, f"{CORPUS[doc_id][1]} {generate_prose(Random(doc_id), doc_id % 2)}")
    for doc_id in sorted(CLEAN_DOC_IDS)[:20]
]
EDGE_CASE_DOCS = [*enumerate(EDGE_CASE_TEXTS, 2000), CORPUS[1], (None, CORPUS[2][1])]


def write_corpus(spark, data_dir, rows, labels) -> str:
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CORPUS, *NEAR_DUPLICATE_DOCS, *EDGE_CASE_DOCS],
        LABELLED[:300],
    )
    results = {
        "input": (docs_df := spark.read.parquet(f"{data_dir}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = stored(stage(spark, docs_df, data_dir))
    return results


def ids(df) -> list[int]:
    return sorted(
        row.doc_id for row in df.where("doc_id < 2000").select("doc_id").collect()
    )


def test_each_filter_removes_targeted_documents_and_keeps_clean_ones(results):
    duplicate_ids = {doc_id for doc_id, _ in NEAR_DUPLICATE_DOCS}
    assert (
        set(ids(results["toxicity"]))
        == {doc_id for doc_id, _, toxic in LABELLED if not toxic} | duplicate_ids
    )
    assert set(ids(results["quality"])) == CLEAN_DOC_IDS | duplicate_ids
    assert ids(results["near_duplicates"]) == sorted(CLEAN_DOC_IDS)


def test_mixing_downsamples_large_groups_most_without_duplicating_rows(spark, results):
    # Exclude the edge cases: the budget is measured in words, and the longest edge-case text contains nearly all of them.
    regular_df = results["near_duplicates"].where("doc_id < 2000")
    mixed_df = stored(corpus_pipeline.mix_sources(spark, regular_df, ""))

    def retention_rate(condition: str) -> float:
        return mixed_df.where(condition).count() / regular_df.where(condition).count()

    assert retention_rate("true") == pytest.approx(
        corpus_pipeline.MIXTURE_TARGETS.budget, abs=0.1
    )
    assert retention_rate("lang = 'aa' AND source = 'big'") < retention_rate(
        "lang = 'bb'"
    )
    assert len(set(ids(mixed_df))) == len(ids(mixed_df))


def test_every_mixed_document_is_packed(results):
    assert ids(results["packing"].where("piece = 0")) == ids(results["mixing"])


def test_stages_before_packing_return_subset_of_input(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name].schema == results["input"].schema
        assert results[name].exceptAll(results["input"]).isEmpty()


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
