"""Synthetic labelled pages that bootstrap every extraction model, covering layouts missing from a crawl's labels.

The pages combine common markup patterns for articles and boilerplate, from semantic elements to plain `div`s.
Their text is random filler, since the model only sees lengths, links and a few notice keywords.
"""

import random
from collections.abc import Iterator
from typing import NamedTuple

# Templates for the sections of a page. `{links}` expands to a row of links, `{list}` to a list of links, `{words}`
# to a few words and `{text}` to a longer passage.
_LEADING_BOILERPLATE = (
    (
        "<header><h1>{words}</h1><p>{text}</p></header>",
        '<div id="header">{words}</div>',
        "<div>{links}</div>",
        "",
    ),
    (
        "<nav>{list}</nav>",
        '<div class="menu">{links}</div>',
        "<div>{list}</div>",
        "{list}",
        "",
    ),
    (
        '<div class="notice"><p>{text}</p></div>',
        "<div><p>We use cookies. {words}</p></div>",
        "",
        "",
    ),
)
_TRAILING_BOILERPLATE = (
    (
        "<aside><h3>{words}</h3><p>{text}</p>{list}</aside>",
        '<div class="sidebar"><p>{text}</p></div>',
        "",
    ),
    (
        "<aside><article><h2>{words}</h2><p>{text}</p></article></aside>",
        "<div><h3>{words}</h3>{list}</div>",
        "",
        "",
    ),
    (
        "<div><h3>{words}</h3><div><b>{words}</b><p>{text}</p></div><div><p>{text}</p></div></div>",
        "",
        "",
        "",
    ),
    (
        "<footer>{text}</footer>",
        '<div class="footer"><p>{text}</p></div>',
        "<div>© {words} {links}</div>",
        "",
    ),
)
_INTERSPERSED_BOILERPLATE = (
    '<div class="ad">{text}</div>',
    '<p class="promo">{text}</p>',
    "<aside><p>{text}</p></aside>",
    "<div>Advertisement</div>",
    "<div>{links}</div>",
    '<div class="share">{list}</div>',
    "<form><p>{text}</p><label>{words}</label><button>{words}</button></form>",
    '<section id="comments"><h2>{words}</h2><div class="content"><p>{text}</p><p>{text}</p></div></section>',
    "<footer><p>{text}</p></footer>",
)
_SIBLING_BOILERPLATE = (
    "<div>{text}</div>",
    "<p>{text}</p>",
    "<section><h2>{words}</h2><p>{text}</p></section>",
    "",
    "",
)
_REPLY_TEMPLATES = (
    "<section><article><p>{text}</p></article><article><p>{text}</p></article></section>",
    "",
    "",
    "",
)
_TITLE_TEMPLATES = (
    "<h1>{words}</h1>",
    "<h1>{words}</h1>",
    "<h1>{text}</h1>",
    "<h2>{words}</h2>",
    "",
)
_BODY_TEMPLATES = (
    *("<p>{text}</p>",) * 6,
    "<p>{words}</p>",
    "<p>© {words}</p>",
    '<p>{text} <a href="/">{words}</a> {text}</p>',
    '<p><a href="/">{words}</a></p>',
    "<h2>{words}</h2><p>{text}</p>",
    "<ul><li>{words}</li><li>{text}</li></ul>",
    "<blockquote><p>{text}</p></blockquote>",
    "<table><tr><td>{words}</td><td>{words}</td></tr></table>",
    "<div>{text}</div>",
)
_SEMANTIC_LAYOUTS = (
    "<article>{title}{body}{replies}</article>",
    "<main><article>{title}{body}{replies}</article></main>",
    "<article><header>{title}</header><div>{body}</div></article>",
    "<article>{title}<section>{body}</section><section>{more}</section></article>",
    "<main>{title}{body}</main>",
    '<div id="content">{title}{body}</div>',
    '<div class="post">{title}<div>{body}</div><div>{more}</div></div>',
)
_NON_SEMANTIC_LAYOUTS = (
    "<div>{title}{body}</div>",
    "<div>{title}<div>{body}</div></div>",
    "<table><tr><td>{links}</td><td>{title}{body}</td><td>{links}</td></tr></table>",
    "{title}{body}",
)
_PAGE_TEMPLATES = (
    "<body>{0}</body>",
    "<body><div>{0}</div></body>",
    '<body><div class="site-content">{0}</div></body>',
)


class LabelledPage(NamedTuple):
    """A page's HTML, paired with a page or fragment containing only its main text."""

    html: str
    main_html: str


class _PlaceholderFiller(dict):
    """A `format_map` mapping that generates new random content for each template placeholder."""

    def __init__(self, rng: random.Random):
        self._chance = rng

    def _words(self, max_words: int) -> str:
        count = self._chance.randint(1, max_words)
        return " ".join(f"{self._chance.getrandbits(24):x}" for _ in range(count))

    def __missing__(self, kind: str) -> str:
        if kind in ("words", "text"):
            return (
                self._words(5)
                if kind == "words"
                else f"{self._words(40)}{self._chance.choice('...,')}"
            )
        links = [
            f'<a href="/">{self._words(3)}</a>'
            for _ in range(self._chance.randint(2, 5))
        ]
        return (
            " | ".join(links)
            if kind == "links"
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def one_each(self, *template_groups: tuple[str, ...]) -> str:
        return "".join(
            self._chance.choice(templates).format_map(self)
            for templates in template_groups
        )


def generate_starter_pages(
    num_pages: int = 400, seed: int = 0
) -> Iterator[LabelledPage]:
    """Generate pages with random layouts, deterministic for a given `seed`. One in twenty has only boilerplate."""
    rng = random.Random(seed)
    filler = _PlaceholderFiller(rng)
    for page_idx in range(num_pages):
        if page_idx % 20 == 0:
            yield LabelledPage(
                filler.one_each(
                    *_LEADING_BOILERPLATE,
                    _INTERSPERSED_BOILERPLATE,
                    _TRAILING_BOILERPLATE[0],
                    _TRAILING_BOILERPLATE[-1],
                ),
                "",
            )
            continue
        layout = rng.choice(_SEMANTIC_LAYOUTS + _NON_SEMANTIC_LAYOUTS)
        title = filler.one_each(_TITLE_TEMPLATES)
        extra_body = (
            filler.one_each(_BODY_TEMPLATES, _BODY_TEMPLATES)
            if "{more}" in layout
            else ""
        )
        body_parts = [
            filler.one_each(_BODY_TEMPLATES)
            for _ in range(rng.randint(1 if layout in _SEMANTIC_LAYOUTS else 4, 8))
        ]
        body = "".join(
            part + filler.one_each(_INTERSPERSED_BOILERPLATE) * (rng.random() < 0.2)
            for part in body_parts
        )
        replies = filler.one_each(_REPLY_TEMPLATES)
        article = layout.format(
            title=title,
            body=body,
            more=extra_body,
            replies=replies,
            links=filler["links"],
        )
        if layout in _SEMANTIC_LAYOUTS:
            article = (
                filler.one_each(_SIBLING_BOILERPLATE)
                + article
                + filler.one_each(_SIBLING_BOILERPLATE)
            )
        page_template = rng.choice(
            _PAGE_TEMPLATES if "<article" in layout else _PAGE_TEMPLATES[:2]
        )
        content = (
            filler.one_each(*_LEADING_BOILERPLATE)
            + article
            + filler.one_each(_INTERSPERSED_BOILERPLATE, *_TRAILING_BOILERPLATE)
        )
        yield LabelledPage(
            page_template.format(content), "".join([title, *body_parts, extra_body])
        )
