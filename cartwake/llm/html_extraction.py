"""Extract the main text of web pages with a conditional random field over their leaf blocks.

The model combines features of a block's ancestors with features of its text, and its transitions learn that
main text tends to be contiguous. Training data comes from three sources: the starter pages,
pages labelled by the caller, and crawled pages weakly labelled by their own `article` markup.
"""

from collections.abc import Iterable, Sequence
from html import escape
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwake.llm.arrays import Ragged
from cartwake.llm.chain_crf import ChainCrf, train_crf
from cartwake.llm.frames import map_texts
from cartwake.llm.page_blocks import FEATURE_BITS, FEATURES, Block, extract_leaf_blocks
from cartwake.llm.samples import sample_by_class
from cartwake.llm.starter_pages import LabelledPage, generate_starter_pages

_CHUNK_BYTES = 2**21

# Training loops once per position of the longest sequence, so long pages are split into several sequences.
_TRAINING_CHAIN_BLOCKS = 48


def _build_feature_chains(pages: Sequence[Sequence[Block]]) -> Ragged:
    features = np.array(
        [block.features for blocks in pages for block in blocks], np.int64
    )
    return Ragged.of_lengths(
        features[:, None] >> np.arange(len(FEATURES)) & 1,
        [len(blocks) for blocks in pages],
    )


def sample_weakly_labelled_pages(
    pages_df: DataFrame, sample_bytes: int = 2**20
) -> list[LabelledPage]:
    """Sample up to `sample_bytes` of the pages in `pages_df` (`page_id`, `html`) with exactly one `article` element.

    That element's content, excluding boilerplate, is labelled as the main text.
    """
    articles_df = pages_df.where(
        F.regexp_count("html", F.lit(r"(?i)<article[\s>]")) == 1
    )
    sample = sample_by_class(
        articles_df.selectExpr("page_id AS doc_id", "html AS text", "0 AS all"),
        "all",
        sample_bytes,
    )

    def extract_article_html(page: str) -> str:
        feature_mask = FEATURE_BITS["article"] | FEATURE_BITS["furniture"]
        main_blocks = (
            block
            for block in extract_leaf_blocks(page)
            if block.features & feature_mask == FEATURE_BITS["article"]
        )
        return "".join(f"<p>{escape(block.text)}</p>" for block in main_blocks)

    return [
        LabelledPage(page, extract_article_html(page))
        for page in sample.texts.to_pylist()
    ]


def train_extractor(labelled_pages: Iterable[LabelledPage] = ()) -> ChainCrf:
    """Train on the starter pages and `labelled_pages`. A block is main text if it matches a block in the main HTML."""
    sequences, labels = [], []
    for page, main_html in (*generate_starter_pages(), *labelled_pages):
        blocks, main_texts = extract_leaf_blocks(page), {
            block.text for block in extract_leaf_blocks(main_html)
        }
        sequences += [
            blocks[start : start + _TRAINING_CHAIN_BLOCKS]
            for start in range(0, len(blocks), _TRAINING_CHAIN_BLOCKS)
        ]
        labels += [block.text in main_texts for block in blocks]
    return train_crf(_build_feature_chains(sequences), np.array(labels, np.int64))


def predict_main_texts(model: ChainCrf, pages: Iterable[str]) -> list[str]:
    """Return each page's predicted main text blocks, joined by single spaces."""
    page_blocks = [extract_leaf_blocks(page) for page in pages]
    sequences = _build_feature_chains(page_blocks)
    labels = Ragged(model.decode(sequences), sequences.offsets)
    return [
        " ".join(block.text for block in compress(*page))
        for page in zip(page_blocks, labels, strict=True)
    ]


def extract_main_text(pages_df: DataFrame, model: ChainCrf) -> DataFrame:
    """Add the main `text` extracted from each row's full `html`, and its length in code points as `n_chars`.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null, empty and
    boilerplate-only pages get an empty string. Duplicate rows are preserved, and existing `text` and `n_chars`
    columns are overwritten. Empty input returns no rows.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(predict_main_texts(model, html_batch.to_pylist()), pa.string())

    extracted_df = pages_df.withColumn(
        "text", map_texts("html", extract_batch, "string", _CHUNK_BYTES)
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))
