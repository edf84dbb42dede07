"""Product name extraction from shop pages.

Spark has no lenient HTML parser, so this is the one scalar function implemented as a Python UDF.
"""

import re
import sys
from contextlib import suppress
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# (tag, class) selectors for the shop's theme. The name element is a direct child of the heading.
HEADING_SELECTOR = ("h1", "page-title")
NAME = ("span", "base")

# HTML elements that have no end tag and no children.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Markup that cannot contain a heading: text, well-formed tags of ordinary elements, and titles, styles
# and scripts without a `<`. This covers most of a page before its heading, and skipping it avoids slow parsing.
_PLAIN_MARKUP = re.compile(
    r"""(?: [^<]++
          | </? (?!h1|script|style|title|textarea|xmp|iframe|no|plaintext) [a-z][a-z0-9]*+
              (?: [ \n]++ [a-z-]++ (?: ="[^"]*+" )? )*+ [ ]?/?>
          | <(title|style|script)> [^<]*+ </\1>
          | <!doctype[ a-z]*+>
        )*""",
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)


class _StopParsing(Exception):
    """Raised to exit early once the first name element closes, since later markup cannot change the result."""


class _ProductNameParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open_tags: list[str] = []
        self.open_attributes: list[list] = []
        self.name_depth = 0
        self.text: list[str] = []
        self.met_stray_end = False

    def _is(self, depth: int, selector: tuple[str, str]) -> bool:
        tag, css_class = selector
        if depth < 1 or self.open_tags[depth - 1] != tag:
            return False
        return (
            css_class
            in (dict(self.open_attributes[depth - 1]).get("class") or "").split()
        )

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID_TAGS:
            return
        self.open_tags.append(tag)
        self.open_attributes.append(attrs)
        depth = len(self.open_tags)
        if (
            not self.name_depth
            and self._is(depth - 1, HEADING_SELECTOR)
            and self._is(depth, NAME)
        ):
            self.name_depth = depth

    def handle_endtag(self, tag: str) -> None:
        if tag not in reversed(self.open_tags):
            self.met_stray_end = self.met_stray_end or bool(self.open_tags)
            return
        while self.open_tags.pop() != tag:
            pass
        del self.open_attributes[len(self.open_tags) :]
        if len(self.open_tags) < self.name_depth:
            raise _StopParsing

    def handle_data(self, data: str) -> None:
        if self.name_depth:
            self.text.append(data)


def _parse_html(html: str) -> _ProductNameParser:
    parser = _ProductNameParser()
    # Some versions of the standard parser reject a malformed `<![` section with an AssertionError.
    with suppress(_StopParsing, AssertionError):
        parser.feed(html)
        parser.close()
    return parser


def extract_product_name(html: str | None) -> str:
    """Return the stripped text of the first name element directly inside a heading, or "" if there is none."""
    if not html:
        return ""
    parser = _parse_html(html[_PLAIN_MARKUP.match(html).end() :])
    if parser.met_stray_end:
        # An unmatched end tag may close a skipped element and its open descendants, so reparse the full page.
        parser = _parse_html(html)
    return "".join(parser.text).strip()


def _extract_product_names(pages: pa.Array) -> pa.Array:
    return pa.array([extract_product_name(page.as_py()) for page in pages], pa.string())


def product_name(html: Column) -> Column:
    """Apply `extract_product_name` to a column. Pages without a heading are never sent to the Python worker."""
    return F.arrow_udf(_extract_product_names, "string")(
        F.when(html.rlike(f"<(?i:{HEADING_SELECTOR[0]})"), html)
    )


# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
