"""Small test corpora. All words, including the insults, are synthetic."""

import re
from collections.abc import Iterable, Mapping
from random import Random

import pyarrow.parquet as pq
from pandas import DataFrame as PandasFrame
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import Rows, make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"

SYLLABLES = {"aa": "ka lo mi nu pe ra".split(), "bb": "sch ütz erg ölf ist".split()}
INSULTS = "grobnik zurfwit blaxxor".split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "Ünï 💍 　\xa0ÇODE",
    "a\0b",
    "long" * 50_000,
    "ka lo " * 200_000,
)

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score predicted label tier row size piece group block node copies version rate domain profile word count "
    "lang_pred n_chars n_tokens leaf cell rank offset sequence_id"
).split()


def generate_prose(random: Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(random.choices(SYLLABLES[language], k=random.randint(1, 4)))
        for _ in range(num_words)
    )


def add_insults(random: Random, text: str) -> str:
    """Replace some words with insults. About half get a suffix so that a model can generalize to unseen inflections."""
    words = text.split()
    for i in random.sample(range(len(words)), len(words) // 25 + 2):
        words[i] = random.choice(INSULTS) + random.choice(
            ["", generate_prose(random, 1)]
        )
    return " ".join(words)


def make_low_quality_text(random: Random, text: str) -> str:
    words = text.split()
    return random.choice(
        [
            " ".join(f"{word.upper()}$$$" for word in words),
            " ".join(words[:1] * len(words)),
        ]
    )


def make_labelled_corpus(num_docs: int = 400) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and labels. Every fifth is toxic, every seventh low quality unless toxic, and about a third share one source."""
    random, documents, labels = Random(0), [], []
    for doc_id in range(num_docs):
        language = "aa" if doc_id % 4 else "bb"
        is_toxic = doc_id % 5 == 0
        is_low_quality = doc_id % 7 == 0 < doc_id % 5
        text = generate_prose(random, random.randint(40, 120), language)
        text = (
            add_insults(random, text)
            if is_toxic
            else make_low_quality_text(random, text) if is_low_quality else text
        )
        documents.append(
            (
                doc_id,
                text,
                language,
                random.choice(["big", "big", "s1", "s2", "s3", None]),
            )
        )
        labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    return documents, labels


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    return make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of `EDGE_CASE_TEXTS` keyed by index, plus a duplicate row, an all-null row and conflicting columns."""
    return with_conflicting_columns(
        documents(
            spark, [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, None)]
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def split_words(text: str | None) -> list[str]:
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    ]


def get_shingles(text: str | None, width: int) -> set[str]:
    words = split_words(text)
    return {
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(adjacency: Mapping[int, Iterable[int]]) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_ids = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(adjacency[node])
    return component_ids


def read_sample_table(data_dir: str, table_name: str) -> PandasFrame:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()
