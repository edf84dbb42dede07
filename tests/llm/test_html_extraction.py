"""Test the CRF against brute-force enumeration of label sequences, and text extraction on handwritten HTML pages."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from cartwake.llm import queries
from cartwake.llm.arrays import Ragged, softmax
from cartwake.llm.chain_crf import ChainCrf
from cartwake.llm.html_extraction import (
    extract_main_text,
    predict_main_texts,
    sample_weakly_labelled_pages,
    train_extractor,
)
from cartwake.llm.page_blocks import extract_leaf_blocks
from cartwake.llm.starter_pages import LabelledPage, generate_starter_pages
from tests.building import make_df
from tests.comparing import to_multiset
from tests.llm.corpora import read_sample_table, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, html string"
FIRST_PARAGRAPH = "The harbour was rebuilt after the flood, and the ferries have been running on time ever since."
SECOND_PARAGRAPH = "Few of the old warehouses survived, although one of them now houses a museum of the town's trades."
BOILERPLATE = "This sentence belongs to the furniture of the page, however much it may look like ordinary prose."
BODY = (
    f"<h1>Harbour news</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
)
LINKS = '<a href="/">Home</a> <a href="/n">News</a> <a href="/s">Sport</a>'
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{BODY}</article><footer>{BOILERPLATE}</footer>",
    "classes": f'<div id=top>{LINKS}</div><div class="post-body">{BODY}</div><div class="sideBar"><p>{BOILERPLATE}</div>',
    "bare": f"<div>{LINKS}</div><div>{BODY}</div><div>© 2020 Example {LINKS}</div>",
    "misleading": f'<div><div class="post-date"><a href="/">May</a></div></div><div class="text">{BODY}</div>',
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>All rights reserved</table>",
    "comments": f'<main><article>{BODY}<div id="comments"><article><p>{BOILERPLATE * 9}</article></div></article></main>',
    "modifier": f'<body class="sidebar"><div class="page has-sidebar"><article>{BODY}</article><p>{BOILERPLATE}</p></div>',
    "interrupted": "<article>"
    + BODY.replace(
        "<p>Yes",
        f'<div class="ad-slot">{BOILERPLATE}</div><form><p>{BOILERPLATE}</p></form><p hidden>No.<p>Yes',
    )
    + "</article>",
}


@pytest.fixture(scope="module")
def model() -> ChainCrf:
    return train_extractor()


def test_crf_decoding_and_marginals_match_brute_force():
    random = np.random.default_rng(0)
    crf = ChainCrf(
        random.normal(size=(3, 2)), transition_weights := 2 * random.normal(size=(2, 2))
    )
    sequences = Ragged.of_lengths(random.normal(size=(17, 3)), [5, 0, 1, 8, 3])
    best_labels = []
    marginals = []
    transition_counts = np.zeros((2, 2))
    for features in sequences:
        paths, emission_scores = (
            list(product((0, 1), repeat=len(features))),
            features @ crf.emission,
        )
        scores = [
            sum(
                [
                    *map(emission_scores.item, enumerate(path)),
                    *map(transition_weights.item, pairwise(path)),
                ]
            )
            for path in paths
        ]
        probabilities = softmax(np.array(scores, float))
        best_labels += paths[probabilities.argmax()]
        marginals += list(probabilities @ np.array(paths))
        for path, probability in zip(paths, probabilities, strict=True):
            for transition in pairwise(path):
                transition_counts[transition] += probability
    assert crf.decode(sequences).tolist() == best_labels
    assert crf.marginals(sequences)[0][:, 1] == pytest.approx(marginals)
    assert crf.marginals(sequences)[1] == pytest.approx(transition_counts)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b> <i>c<br>d<p>e", ["ab c d", "e"]),
        ("<P> &lt;b&gt;&amp;amp;\n\t&#x1F48D;&nbsp;&eacute; </P>", ["<b>&amp; 💍 é"]),
        (
            '<script>let a = "</p><p>no"</script>x<style>p{}</style><!-- <p>no -->y',
            ["xy"],
        ),
        ('<p title="a > b">1 < 2</span></div> and 3 > 2', ["1 < 2 and 3 > 2"]),
        (
            "<title>no</title><svg><text>no</text></svg><svg/>a<select><option>no</select>",
            ["a"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>d<!-- cut", ["a", "b", "c", "d"]),
        (f"<p>&#{'9' * 5000};<div class='cut", ["�"]),
    ],
    ids=range(7),
)
def test_extracts_leaf_blocks_from_edge_case_markup(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    assert predict_main_texts(model, [LAYOUTS[layout]]) == [
        f"Harbour news {FIRST_PARAGRAPH} Yes. {SECOND_PARAGRAPH}"
    ]


def test_exact_match_rate_on_unseen_layouts_meets_threshold(model):
    pages = list(generate_starter_pages(300, seed=1))
    expected = [
        " ".join(block.text for block in extract_leaf_blocks(page.main_html))
        for page in pages
    ]
    assert (
        np.mean(
            np.array(predict_main_texts(model, [page.html for page in pages]))
            == expected
        )
        >= 0.85
    )


def test_custom_training_labels_change_extracted_text(model):
    page = f"<article>{BODY}<blockquote>{BOILERPLATE}</blockquote></article>"
    assert BOILERPLATE in predict_main_texts(model, [page])[0]
    assert (
        BOILERPLATE
        not in predict_main_texts(
            train_extractor([LabelledPage(page, BODY)] * 600), [page]
        )[0]
    )


def test_returns_non_null_text_for_every_edge_case_page(spark, model):
    long_page = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}"
    deep_page = f"{'<div>' * 20_000}<article><p>💍 ring"
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, f"<nav>{LINKS}</nav><footer>{BOILERPLATE}"),
        (4, long_page),
        (None, deep_page),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)), model
    )
    expected = [
        (1, ""),
        (2, ""),
        (2, ""),
        (3, ""),
        (4, " ".join([FIRST_PARAGRAPH] * 20_000)),
        (None, "💍 ring"),
    ]
    assert to_multiset(
        extracted_df.select("page_id", "text", "n_chars")
    ) == to_multiset((*row, len(row[1])) for row in expected)


def test_empty_input_returns_no_rows(spark, model):
    assert sample_weakly_labelled_pages(make_df(spark, [], PAGES_SCHEMA)) == []
    assert extract_main_text(make_df(spark, [], PAGES_SCHEMA), model).isEmpty()


def test_sample_page_texts_match_article_elements(spark, large_dir):
    def extract_article_text(page: str) -> str:
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = (
        (page.page_id, extract_article_text(page.html))
        for page in read_sample_table(large_dir, "pages").itertuples()
    )
    assert to_multiset(
        queries.page_texts(spark, large_dir).select("page_id", "text")
    ) == to_multiset(expected)
