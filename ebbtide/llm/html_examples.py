"""Synthetic training data for the default block classifier.

Articles of varying structure are embedded in layouts that range from semantic markup to none at all, and the article's
own blocks are labelled as content. The classifier only counts words, so templates use placeholders giving a minimum
and maximum word count: {2-6} expands to between two and six words.
"""

import random
import re
from collections.abc import Iterator

_ARTICLES_PER_LAYOUT = 32

_TITLE = "<h1>{1-14}</h1>"
_LEAD = "<p>{8-120}</p>"
_ARTICLE_BLOCKS = (
    *["<p>{1-6}</p>", "<p>{7-40}</p>", "<p>{40-150}</p>"] * 3,
    "<p>{2-40} <a href=/>{1-2}</a></p>",
    "<h2>{1-6}</h2><p>{7-80}</p>",
    "<ul><li>{1-12}<li>{1-12}</ul>",
    "<blockquote>{8-40}</blockquote>",
    "<div>{15-90}</div>",
    "<div>{8-40} <a href=/>{1-4}</a></div>",
)

_MENU = "<ul><li><a href=/>{1-3}</a><li><a href=/>{1-3}</a></ul>"
_LINKS = "<ul><li><a href=/>{2-12}</a><li><a href=/>{4-24}</a> {0-1}</ul>"
_LINK_ROW = "<div><a href=/>{1-3}</a> | <a href=/>{1-3}</a> | <a href=/>{1-3}</a></div>"
_TEASERS = "<h3>{1-3}</h3>" + _LINKS

# Boilerplate that may be inserted between article blocks.
_INLINE_BOILERPLATE = (
    *[""] * 10,
    _MENU,
    _LINKS,
    _LINK_ROW,
    "<p>{0-1} <a href=/>{3-12}</a></p>",
    "<aside>" + _TEASERS + "</aside>",
    "<p class=ad>{3-30}</p>",
)

# (prefix, suffix) markup that wraps the article.
_LAYOUTS = (
    (
        "<header><h1>{1-3}</h1><p>{2-8}</p></header><nav>"
        + _MENU
        + "</nav><div class=ad>{3-20}</div><main><article>",
        "<aside><p>{5-60}</p></aside><form><p>{3-20}</p></form></article><section id=comments><h2>{1-3}</h2>"
        "<article><p>{2-90}</p></article></section></main><aside>"
        + _TEASERS
        + "</aside><footer>{3-30}</footer>",
    ),
    (
        "<div><p>{10-40}</p></div>" + _MENU + "<div>{3-20}</div><article>",
        "</article><div><h2>{1-3}</h2><p>{2-90}</p><p>{2-90}</p></div><p>{3-12}</p>",
    ),
    (
        "<div id=masthead>{1-3}</div><div class=cookie-bar><p>{10-40}</p></div><div id=content>"
        + _LINK_ROW,
        _LINK_ROW
        + "</div><div class=sidebar><p>{5-60}</p></div><div class=comment>{2-90}</div><div>{3-20}</div>",
    ),
    (
        "<div>{1-3}</div>" + _MENU + "<div>{3-20}</div><div>",
        "</div><div>" + _TEASERS + "</div><div>{3-30}</div>",
    ),
    (
        "<table><tr><td>{3-9}<tr><td>" + _MENU + "<td>",
        "<td>" + _LINKS + "<tr><td>{3-9}</table><center>{3-9}</center>",
    ),
    (
        "<div><p>{10-40}</p></div><div><div>",
        "</div><div><h3>{1-3}</h3><div>{1-2}<p>{2-60}</p></div></div></div>",
    ),
    (_MENU + "<div>", "</div>" + _MENU),
    ("{1-4}" + _MENU + "<div>{2-8}</div>", _TEASERS + _LINK_ROW + "{2-12}"),
    ("<div>{2-8}</div>" + _LINK_ROW, "<hr>" + _LINK_ROW + "<p>{2-12}</p>"),
    (_MENU, _MENU + "<div>{1-9}</div>"),
    ("<article>", "</article>"),
    ("<nav>" + _MENU + "</nav><div class=ad>{3-20}</div><article>", ""),
    (_LINK_ROW + "<main>", "</main>"),
    ("", ""),
)

# (prefix, separator, suffix) markup for articles split into multiple sections.
_SPLIT_LAYOUTS = (
    (
        _MENU + "<main><section>",
        "</section><section>",
        "</section></main><div><p>{3-30}</p></div>",
    ),
    (_MENU + "<div id=content><div>", "</div><div>", "</div></div><div>{3-20}</div>"),
    (
        "<div>{1-3}</div>" + _MENU + "<section>",
        "</section><section>",
        "</section><div>" + _TEASERS + "</div>",
    ),
    (
        _LINK_ROW + "<div><div class=lead>",
        "</div><div class=text>",
        "</div></div>" + _MENU + "<div>{1-9}</div>",
    ),
)


def example_pages() -> Iterator[tuple[str, str]]:
    """Yield (page HTML, main content HTML) pairs."""
    rng = random.Random(0)

    def render(template: str, word: str) -> str:
        return re.sub(
            r"\{(\d+)-(\d+)}",
            lambda match: f" {word}" * rng.randint(*map(int, match.groups())),
            template,
        )

    for prefix, suffix in _LAYOUTS * _ARTICLES_PER_LAYOUT:
        title = [_TITLE] if rng.random() < 0.8 else []
        body = rng.choices(_ARTICLE_BLOCKS, k=rng.randrange(7))
        body.insert(rng.randint(0, len(body)), _LEAD)
        article = [render(block, "story") for block in title + body]
        noisy_article = "".join(
            rng.choice(_INLINE_BOILERPLATE) + block for block in article
        )
        yield render(
            f"<html><body>{prefix}{noisy_article}{suffix}</body></html>", "other"
        ), "".join(article)

    for prefix, separator, suffix in _SPLIT_LAYOUTS * _ARTICLES_PER_LAYOUT:
        body = [
            "".join(rng.choices(_ARTICLE_BLOCKS, k=rng.randrange(4))) + _LEAD
            for _ in range(rng.randint(1, 3))
        ]
        parts = [render(part, "story") for part in (_TITLE + _LEAD, *body)]
        yield render(
            f"<html><body>{prefix}{separator.join(parts)}{suffix}</body></html>",
            "other",
        ), "".join(parts)
