"""Segment a web page into leaf blocks, each with features derived from its ancestors and its text.

A leaf block is a run of text and inline markup between two block-level tags. Malformed HTML is handled roughly as
in browsers: a block-level tag closes an open paragraph, an end tag closes all nested elements, and an unmatched
end tag is ignored.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

# HTML tags grouped by how they are parsed.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp small source "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed frame hr input link meta param track".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+>?.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")
_NAME_ATTR_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_HIDDEN_ATTR_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none""",
    re.IGNORECASE,
)
_NAME_TOKEN_PATTERN = re.compile(
    r"(?<![\w-])(?:has|with|no|tag|category)[-_][\w-]+|([A-Z]?[a-z]+|[A-Z]+)"
)

# Tokens in tag and class names that indicate boilerplate, headers and main content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert aside banner breadcrumb breadcrumbs button colophon "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog discussion foot footer form "
    "gdpr legal login masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popular "
    "popup promo promotion rail recommended related replies reply respond responses search share sharing side sidebar "
    "signup social sponsor sponsored subscribe tags toolbar topbar trending widget".split()
)
_HEADER_NAMES = frozenset("head header top".split())
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_NOTICE_PATTERN = re.compile(
    r"©|cookie|rights reserved|advertis|sponsor|subscribe|sign (?:in|up)|privacy|newsletter"
)

_TAG_FEATURES = {
    "article": "article",
    "main": "main",
    "h1": "title",
    **dict.fromkeys(["h2", "h3", "h4", "h5", "h6"], "subheading"),
    "p": "paragraph",
    **dict.fromkeys(["li", "dt", "dd"], "list"),
    **dict.fromkeys(["td", "th"], "cell"),
    **dict.fromkeys(["blockquote", "pre", "figure"], "inset"),
}
FEATURES = (
    *dict.fromkeys(_TAG_FEATURES.values()),
    *("furniture", "header", "content", "header_in_content", "nested_article"),
    *(
        "in_core",
        "beside_core",
        "unmarked_after_core",
        "title_before_core",
        "outside_marked_content",
    ),
    *(
        "any_block",
        "some_links",
        "mostly_links",
        "short",
        "long",
        "sentence_end",
        "notice_words",
    ),
    *("bare_div", "bare_links", "bare_notice"),
)
FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}
_PROSE_ELEMENTS = (
    FEATURE_BITS["title"]
    | FEATURE_BITS["subheading"]
    | FEATURE_BITS["paragraph"]
    | FEATURE_BITS["inset"]
)
_TEXT_ELEMENTS = _PROSE_ELEMENTS | FEATURE_BITS["list"]
_SHORT_CHARACTERS, _LONG_CHARACTERS = 30, 160


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element with its own and inherited `features`, and the index range of the blocks it contains."""

    tag: str
    parent: "_Element | None"
    features: int
    is_hidden: bool
    first_block: int
    end_block: int | None = None


@dataclass(slots=True)
class Block:
    """A block's text (character references decoded, whitespace collapsed) and its bitmask of `FEATURE_BITS`."""

    text: str
    features: int
    element: _Element
    unlinked_characters: int


def _decode_char_refs(raw_text: str) -> str:
    """Decode character references, truncating overlong numbers, which Python rejects and which are invalid anyway."""
    if "&#" in raw_text:
        raw_text = _LONG_CHAR_REF_PATTERN.sub(
            lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", raw_text
        )
    return html.unescape(raw_text)


def _extract_name_tokens(attributes: str) -> set[str]:
    """Tokenize class, id, role and itemprop values. Skip modifiers like `has-sidebar`, which don't name the element."""
    return {
        token.lower()
        for value in _NAME_ATTR_PATTERN.findall(attributes)
        for token in _NAME_TOKEN_PATTERN.findall(value)
    }


def _element_features(tag: str, names: set[str], parent_features: int) -> int:
    if tag in ("html", "head", "body"):
        return parent_features
    features = FEATURE_BITS.get(_TAG_FEATURES.get(tag), 0) | (
        0 if tag == "main" else parent_features
    )
    if tag == "article" and parent_features & FEATURE_BITS["article"]:
        features |= FEATURE_BITS["nested_article"]
    names = names | {tag}
    if names & _BOILERPLATE_NAMES:
        return features | FEATURE_BITS["furniture"]
    if names & _HEADER_NAMES:
        return (
            features
            | FEATURE_BITS[
                (
                    "header_in_content"
                    if parent_features & FEATURE_BITS["content"]
                    or names & _CONTENT_NAMES
                    else "header"
                )
            ]
        )
    return features | FEATURE_BITS["content"] if names & _CONTENT_NAMES else features


def _block_features(ancestor_features: int, text: str, link_density: float) -> int:
    """Compute a block's features. Links and notice keywords outside prose elements (*bare*) are stronger signals."""
    is_mostly_links = link_density > 0.6
    is_bare = not ancestor_features & _PROSE_ELEMENTS
    is_notice = len(text) <= _LONG_CHARACTERS and bool(
        _NOTICE_PATTERN.search(text.lower())
    )
    return (
        ancestor_features
        | FEATURE_BITS["any_block"]
        | FEATURE_BITS["some_links"] * (link_density > 0)
        | FEATURE_BITS["mostly_links"] * is_mostly_links
        | FEATURE_BITS["short"] * (len(text) < _SHORT_CHARACTERS)
        | FEATURE_BITS["long"] * (len(text) > _LONG_CHARACTERS)
        | FEATURE_BITS["sentence_end"] * (text[-1] in ".!?")
        | FEATURE_BITS["notice_words"] * is_notice
        | FEATURE_BITS["bare_div"]
        * (not ancestor_features & (_TEXT_ELEMENTS | FEATURE_BITS["cell"]))
        | FEATURE_BITS["bare_links"] * (is_bare and is_mostly_links)
        | FEATURE_BITS["bare_notice"] * (is_bare and is_notice)
    )


class _BlockSegmenter:
    """Tracks the open elements while a page is parsed and collects its `blocks`."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = _Element("", None, 0, False, 0)
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._in_link, self._linked_characters = False, 0

    def text(self, raw_text: str) -> None:
        if raw_text and not self._open.is_hidden:
            self._parts.append(_decode_char_refs(raw_text))
            self._linked_characters += self._in_link and len(self._parts[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if tag == "br":
            self._parts.append(" ")
        if tag == "br" or (tag in _INLINE_TAGS and tag not in ("span", "ins")):
            return
        names, is_hidden = (
            (
                _extract_name_tokens(attributes),
                bool(_HIDDEN_ATTR_PATTERN.search(attributes)),
            )
            if attributes
            else (set(), False)
        )
        if (
            tag in _INLINE_TAGS
            and not is_hidden
            and not names & _BOILERPLATE_NAMES
            and self._open.tag not in _INLINE_TAGS
        ):
            return
        self.finish_block()
        ends_paragraph = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        while (
            ends_paragraph and self._open.tag == "p"
        ) or self._open.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and (tag == "svg" or self._open.is_hidden)
        ):
            parent = self._open
            is_hidden = is_hidden or self._open.is_hidden or tag in _NON_TEXT_TAGS
            features = _element_features(tag, names, parent.features)
            self._open = _Element(tag, parent, features, is_hidden, len(self.blocks))
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag] or tag == "p":
            self.finish_block()
            while self._open_tags[tag] and self._close() != tag:
                pass

    def _close(self) -> str:
        closed, self._open = self._open, self._open.parent
        closed.end_block = len(self.blocks)
        self._open_tags[closed.tag] -= 1
        return closed.tag

    def finish_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            features = _block_features(
                self._open.features, text, self._linked_characters / len(text)
            )
            self.blocks.append(
                Block(text, features, self._open, len(text) - self._linked_characters)
            )
        self._parts, self._linked_characters = [], 0


def _add_page_features(blocks: list[Block]) -> None:
    """Add positional features relative to the *core*, the element directly containing the most non-boilerplate text."""
    candidates = [
        block
        for block in blocks
        if not block.features
        & (FEATURE_BITS["furniture"] | FEATURE_BITS["nested_article"])
    ]
    # A class name alone counts as a content marker only if it covers a large enough fraction of the text.
    for marker_bit, min_fraction in (
        (FEATURE_BITS["article"], 0),
        (FEATURE_BITS["main"], 0),
        (FEATURE_BITS["content"], 0.15),
    ):
        marked_blocks = [block for block in candidates if block.features & marker_bit]
        if marked_blocks and _count_unlinked_characters(
            marked_blocks
        ) >= min_fraction * _count_unlinked_characters(candidates):
            candidates = marked_blocks
            for block in blocks:
                block.features |= FEATURE_BITS["outside_marked_content"] * (
                    not block.features & marker_bit
                )
            break

    container_scores = Counter()
    for block in candidates:
        title_bonus = _LONG_CHARACTERS * bool(block.features & FEATURE_BITS["title"])
        container_scores[_find_container(block.element)] += (
            block.unlinked_characters + title_bonus
        )
    for core, _ in container_scores.most_common(1):
        for element, feature in (
            (core.parent or core, "beside_core"),
            (core, "in_core"),
        ):
            for block in blocks[element.first_block : element.end_block]:
                block.features |= FEATURE_BITS[feature]
        for block in blocks[core.end_block or len(blocks) :]:
            block.features |= FEATURE_BITS["unmarked_after_core"] * (
                not block.features & FEATURE_BITS["content"]
            )
        titles = [
            block
            for block in blocks[: core.end_block]
            if block.features & FEATURE_BITS["title"]
        ]
        if titles and not titles[-1].features & FEATURE_BITS["in_core"]:
            titles[-1].features |= FEATURE_BITS["title_before_core"]


def _count_unlinked_characters(blocks: list[Block]) -> int:
    return sum(block.unlinked_characters for block in blocks)


def _find_container(element: _Element) -> _Element:
    """Return the parent of a text element or of a single-block element that adds no features, else `element` itself."""
    if element.parent is None:
        return element
    is_plain_wrapper = (
        element.features == element.parent.features
        and element.end_block == element.first_block + 1
    )
    return (
        element.parent
        if is_plain_wrapper
        or FEATURE_BITS.get(_TAG_FEATURES.get(element.tag), 0) & _TEXT_ELEMENTS
        else element
    )


def extract_leaf_blocks(page_html: str) -> list[Block]:
    """Return all blocks of a page that have visible text, in document order."""
    segmenter, position = _BlockSegmenter(), 0
    for match in _MARKUP_PATTERN.finditer(page_html):
        segmenter.text(page_html[position : match.start()])
        position, (slash, tag, attributes) = match.end(), match.group(
            "slash", "tag", "attributes"
        )
        if slash:
            segmenter.end(tag.lower())
        elif tag:
            segmenter.start(tag.lower(), attributes)
    segmenter.text(page_html[position:])
    segmenter.finish_block()
    _add_page_features(segmenter.blocks)
    return segmenter.blocks
