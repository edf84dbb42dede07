"""Tests for the crawler, checked against a sequential reference implementation."""

import io
import urllib.request
from dataclasses import dataclass, field
from email import message_from_string
from html.parser import HTMLParser
from urllib.response import addinfourl
from xml.etree.ElementTree import Element, SubElement

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwake import schemas
from cartwake.functions.pages import VOID_TAGS, extract_product_name
from cartwake.operators.catalog import to_tracked_catalog
from cartwake.operators.crawl import fetch_outcomes
from cartwake.plans import crawl
from cartwake.queries import products
from cartwake.sources.site import LiveSite, RecordedSite
from cartwake.sources.table import Table
from tests.building import make_df, stopped_at
from tests.comparing import to_multiset, read_input_rows

HEADING_TEMPLATE = '<h1 class="page-title">{}</h1>'
NAME = '<span class="base">{}</span>'


def make_product_page(name: str) -> str:
    return HEADING_TEMPLATE.format(NAME.format(name))


class ReferenceHtmlParser(HTMLParser):
    """Parser that builds a page's full element tree, without the production parser's optimizations."""

    def __init__(self, html: str):
        super().__init__()
        self.open, self.names = [Element("page")], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        parent = self.open[-1]
        element = SubElement(
            parent, tag, classes=(dict(attrs).get("class") or "").split()
        )
        if (parent.tag, tag) == ("h1", "span") and "page-title" in parent.get(
            "classes"
        ):
            self.names += [element] if "base" in element.get("classes") else []
        self.open += [] if tag in VOID_TAGS else [element]

    def handle_endtag(self, tag):
        matching_indices = [
            index for index, element in enumerate(self.open) if element.tag == tag
        ]
        self.open = self.open[: matching_indices[-1]] if matching_indices else self.open

    def handle_data(self, data):
        SubElement(self.open[-1], "text").text = data


def reference_product_name(html: str | None) -> str:
    return next(
        (
            "".join(span.itertext()).strip()
            for span in ReferenceHtmlParser(html or "").names
        ),
        "",
    )


def expected_fetch_outcomes(data_dir: str) -> dict[str, tuple[int, str, str]]:
    responses = {
        (row["url"], row["attempt"]): row
        for row in read_input_rows(data_dir, "page_responses")
    }

    def fetch(url: str) -> tuple[int, str, str]:
        for attempt in (1, 2, 3):
            match responses.get((url, attempt)):
                case {"status": 200, "html": html}:
                    return (
                        attempt,
                        "named" if reference_product_name(html) else "no_name",
                        reference_product_name(html),
                    )
                case {"status": 403 | 404}:
                    return attempt, "refused", ""
        return 3, "failed", ""

    return {url: fetch(url) for url in {url for url, _ in responses}}


def expected_crawled_names(data_dir: str) -> dict[int, str]:
    outcomes = expected_fetch_outcomes(data_dir)
    names = {}
    for product_id, url, is_crawled, _ in read_catalog_rows(data_dir):
        if not is_crawled and None not in (product_id, url):
            names[product_id] = max(
                names.get(product_id, ""), outcomes[url][2] if url in outcomes else ""
            )
    return names


def read_catalog_rows(data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in read_input_rows(data_dir, "product_catalog")]


@pytest.mark.parametrize(
    ("html", "name"),
    [
        (make_product_page(" A &amp; <b>B</b><!-- C -->&nbsp;"), "A & B"),
        (
            "<H1 CLASS='x page-title'><img src=a><SPAN class=base>Two  words",
            "Two  words",
        ),
        (make_product_page(" ") + make_product_page("Second"), ""),
        (
            HEADING_TEMPLATE.format(
                f"<a>{NAME.format('Grandchild')}</a>{NAME.format('Child')}"
            ),
            "Child",
        ),
        (
            f"<script>'{make_product_page('Script')}'</script><!-- {make_product_page('Comment')} -->{make_product_page('Real')}",
            "Real",
        ),
        (
            make_product_page("Ring").replace("base", "Base")
            + make_product_page("Ring").replace("page-title", "page-titles"),
            "",
        ),
        (
            "<p>text</p>" * 50_000 + make_product_page("At the very end"),
            "At the very end",
        ),
        (None, ""),
    ],
    ids=range(8),
)
def test_extracts_name_from_first_direct_child_span_of_heading(html, name):
    assert extract_product_name(html) == name


_MARKUP_FRAGMENTS = (
    *(
        '<h1 class="page-title">',
        '<span class="base">',
        "</h1>",
        "</span>",
        "<div>",
        "</div>",
        "<br>",
        "<b/>",
    )
    * 2,
    *(
        "<!--",
        "-->",
        "<script>",
        "</script>",
        "<title>",
        "</title>",
        '<a title="<h1>">',
        "Ring",
        " ",
        "&lt;",
        "<",
    ),
)


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(_MARKUP_FRAGMENTS), max_size=14).map("".join),
    st.lists(st.sampled_from(_MARKUP_FRAGMENTS)).map("".join),
)
def test_optimized_parser_matches_reference(prefix, inner_html):
    assert extract_product_name(
        prefix + make_product_page(inner_html)
    ) == reference_product_name(prefix + make_product_page(inner_html))


def test_extracts_names_from_successful_responses(spark, data_dir):
    ok_responses = [
        row
        for row in read_input_rows(data_dir, "page_responses")
        if row["status"] == 200
    ]
    expected = [
        (row["url"], row["attempt"], reference_product_name(row["html"]))
        for row in ok_responses
    ]
    assert to_multiset(products.product_name_extract(spark, data_dir)) == to_multiset(
        expected
    )


def test_fetch_follows_retry_policy(spark, data_dir):
    assert to_multiset(products.page_fetch(spark, data_dir)) == to_multiset(
        (url, *outcome) for url, outcome in expected_fetch_outcomes(data_dir).items()
    )


def test_crawl_round_selects_500_lowest_pending_ids(spark, large_dir):
    names = expected_crawled_names(large_dir)
    assert len(names) > 500
    assert to_multiset(products.crawl_round(spark, large_dir)) == to_multiset(
        (id_, names[id_], True) for id_ in sorted(names)[:500]
    )


def test_backfill_sets_name_on_all_rows_of_pending_products(spark, data_dir):
    names = expected_crawled_names(data_dir)
    expected = [
        (*row[:2], True, names[row[0]]) if row[0] in names else row
        for row in read_catalog_rows(data_dir)
    ]
    assert to_multiset(products.catalog_backfill(spark, data_dir)) == to_multiset(
        expected
    )


def test_retry_covers_crawled_products_with_missing_names(spark, data_dir):
    catalog = read_catalog_rows(data_dir)
    outcomes = expected_fetch_outcomes(data_dir)
    expected = []
    for retry_id in (
        {row[0] for row in catalog if row[2]}
        - {row[0] for row in catalog if row[3]}
        - {None}
    ):
        urls = {
            url for product_id, url, _, _ in catalog if product_id == retry_id and url
        }
        name = max((outcomes[url][2] for url in urls if url in outcomes), default="")
        expected.append((retry_id, len(urls), name or None, bool(name)))
    assert expected
    assert to_multiset(products.catalog_retry_failed(spark, data_dir)) == to_multiset(
        expected
    )


@dataclass
class SpySite:
    """Test spy that serves responses from `recording` and tracks the requested URLs."""

    recording: RecordedSite
    asked: list[str] = field(default_factory=list)

    def responses(self, urls_df):
        self.asked += [row.url for row in urls_df.collect()]
        return self.recording.responses(urls_df)


@pytest.fixture
def site(spark) -> SpySite:
    responses = [
        (url, 1, 200, make_product_page(url.upper())) for url in ("a", "b", "c")
    ]
    return SpySite(RecordedSite(make_df(spark, responses, schemas.PAGE_RESPONSES)))


@pytest.fixture(params=["as appended", "one row per product"])
def catalog(request, spark, lake) -> Table:
    rows = [
        (1, "a", None, None),
        (2, "a", False, None),
        (3, "b", True, "Good"),
        (4, "c", True, None),
        (5, "gone"),
    ]
    catalog_df = make_df(spark, rows, schemas.CATALOG)
    if request.param == "as appended":
        Table(spark, lake.path("product_catalog")).replace(catalog_df)
    else:
        lake["product_catalog"].replace(to_tracked_catalog(catalog_df))
    return lake["product_catalog"]


def read_product_names(catalog: Table) -> dict[int, str | None]:
    return dict(catalog.read().select("product_id", "product_name").collect())


def test_interrupted_backfill_completes_on_rerun_and_is_idempotent(
    spark, lake, catalog, site
):
    def run_backfill(**options) -> int:
        return crawl.backfill_catalog(
            spark, catalog.path, lake.path("crawl_results"), site, **options
        )

    names_before = read_product_names(catalog)
    with stopped_at(crawl, "merge_results"):
        run_backfill()
    assert read_product_names(catalog) == names_before
    assert sorted(site.asked) == ["a", "gone"]
    assert to_multiset(lake["crawl_results"].read()) == to_multiset(
        [(1, "A", True), (2, "A", True), (5, "", True)]
    )

    assert run_backfill(products_per_merge=2) == 3
    assert read_product_names(catalog) == {1: "A", 2: "A", 3: "Good", 4: None, 5: ""}
    folders_before = catalog.folders() + lake["crawl_results"].folders()
    assert run_backfill() == 0
    assert catalog.folders() + lake["crawl_results"].folders() == folders_before


def test_interrupted_live_crawl_persists_completed_products(
    spark, lake, catalog, site, monkeypatch
):
    def fail_after_first_batch(_, urls_df):
        if site.asked:
            raise InterruptedError
        return site.responses(urls_df)

    monkeypatch.setattr(crawl, "PRODUCTS_PER_CRAWL", 2)
    monkeypatch.setattr(LiveSite, "responses", fail_after_first_batch)
    with pytest.raises(InterruptedError):
        crawl.backfill_catalog(
            spark, catalog.path, lake.path("crawl_results"), LiveSite(domains=[])
        )
    assert read_product_names(catalog) == {1: "A", 2: "A", 3: "Good", 4: None, 5: None}


def test_retry_merges_only_recovered_names(catalog, site):
    crawl.retry_nameless(catalog, site)
    assert site.asked == ["c"]
    assert read_product_names(catalog) == {1: None, 2: None, 3: "Good", 4: "C", 5: None}


class FakeShop(urllib.request.BaseHandler):
    """Fake urllib handler that replays scripted responses in order, without opening a connection."""

    handler_order = 100

    def __init__(self, *responses: tuple[int, str, bytes] | Exception):
        self.answers, self.requests = list(responses), []

    def default_open(self, request):
        self.requests.append((request.full_url, request.timeout))
        scripted_response = self.answers.pop(0)
        if isinstance(scripted_response, Exception):
            raise scripted_response
        status, headers, body = scripted_response
        response = addinfourl(
            io.BytesIO(body), message_from_string(headers), request.full_url, status
        )
        response.msg = "scripted"
        return response


@pytest.fixture
def pauses(monkeypatch) -> list[float]:
    sleep_durations = []
    monkeypatch.setattr("time.sleep", sleep_durations.append)
    return sleep_durations


def tries(
    shop: FakeShop, url: str = "https://www.shop.example/rosé ring"
) -> list[tuple]:
    return [
        (row.get("status"), row.get("html"))
        for row in LiveSite(["shop.example"], handlers=[shop]).tries(url)
    ]


def test_live_site_throttles_retries_and_decodes(pauses):
    shop = FakeShop(
        (500, "", b""),
        TimeoutError(),
        (200, "Content-Type: text/html; charset=latin-1", b"ros\xe9"),
    )
    assert tries(shop) == [(500, None), (None, None), (200, "rosé")]
    assert shop.requests == [("https://www.shop.example/ros%C3%A9%20ring", 10.0)] * 3
    assert pauses == [
        pytest.approx(mean_delay, abs=0.15) for mean_delay in (0.35, 1.35, 1.35)
    ]


@pytest.mark.parametrize(("status", "count"), [(403, 1), (404, 1), (429, 3)])
def test_live_site_limits_attempts_by_status(pauses, status, count):
    assert tries(FakeShop(*[(status, "", b"")] * 5)) == [(status, None)] * count


def test_live_site_only_requests_allowed_domains(pauses):
    shop = FakeShop(*[(302, "Location: https://elsewhere.example/", b"")] * 3)
    for url in (
        "https://evilshop.example/",
        "https://shop.example@x.example/",
        "file:///etc/hosts",
        "http://[",
        "",
    ):
        assert tries(shop, url) == [(None, None)]
    assert tries(shop, "https://shop.example/") == [(302, None)] * 3
    assert {url for url, _ in shop.requests} == {"https://shop.example/"}


def test_live_site_partition_count_matches_concurrency_limit(spark):
    responses_df = LiveSite(domains=[]).responses(
        make_df(spark, [("https://shop.example/",), ("",)], "url string")
    )
    assert responses_df.rdd.getNumPartitions() == 10
    assert to_multiset(
        fetch_outcomes(responses_df).select("fetch_status")
    ) == to_multiset([("failed",)] * 2)
