"""Main text of web pages from flat text blocks.

A page is read as a flat list of text blocks.  A decision tree tells article text from
menus, adverts and the like by each block's word count and link density, those of its
neighbours, and the kind of page part it stands in.  The tree is grown from the small
table of labelled blocks below.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CONTAINERS = {"html", "body", "div", "section", "article", "main", "nav", "header", "footer", "aside", "form", "ul", "ol", "dl", "table", "tr", "td", "th", "blockquote", "figure", "details", "dialog", "fieldset", "center"}
BREAKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "hr", "figcaption", "summary", "address", "caption", "legend", "tbody", "thead", "head", "title"}
UNSEEN = {"script", "style", "noscript", "template", "svg", "math", "textarea", "select", "button", "iframe", "object", "canvas", "title"}
SIDE_TAGS = {"nav", "aside", "form", "footer", "dialog", "fieldset"}
SIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "alert", "form", "menu", "menubar"}
#: Words in a class or id that mark a part beside the article.
SIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored sponsors promo promos promotion banner sidebar widget widgets comment comments commentlist reply replies responses disqus "
    "cookie cookies consent gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended recommendations trending "
    "breadcrumb breadcrumbs menu menus nav navbar navigation topbar toolbar masthead footer pagination pager search tags disclaimer copyright legal".split()
)
ARTICLE_WORDS = {"article", "post", "entry", "story", "content", "maintext", "articlebody"}

#: Kind of part a block stands in.
BESIDE, NEUTRAL, ARTICLE = -1, 0, 1
#: Labelled blocks: part, words, link density, then words and link density of the block before and after; 1 if article text.
LABELLED = [
    # inside a part marked as the article: headlines, short and long paragraphs
    (1, 7, 0.0, 12, 0.0, 80, 0.0, 1), (1, 80, 0.0, 7, 0.0, 60, 0.02, 1), (1, 60, 0.02, 80, 0.0, 3, 0.0, 1), (1, 3, 0.0, 60, 0.02, 120, 0.0, 1), (1, 120, 0.0, 3, 0.0, 9, 0.4, 1),
    (1, 1, 0.0, 6, 1.0, 14, 0.0, 1), (1, 25, 0.3, 40, 0.0, 31, 0.0, 1), (1, 15, 0.0, 0, 0.0, 0, 0.0, 1), (1, 2, 0.0, 2, 0.0, 2, 0.0, 1), (1, 12, 0.45, 70, 0.0, 50, 0.1, 1),
    # headlines and closing paragraphs there, next to linked bylines, tags, related links or footers
    (1, 4, 0.0, 0, 0.0, 3, 1.0, 1), (1, 8, 0.0, 2, 1.0, 4, 0.75, 1), (1, 11, 0.0, 60, 0.0, 5, 1.0, 1), (1, 6, 0.0, 45, 0.1, 2, 1.0, 1), (1, 3, 0.0, 4, 1.0, 3, 1.0, 1), (1, 9, 0.1, 30, 0.0, 8, 0.5, 1),
    # link lists inside the article
    (1, 5, 1.0, 50, 0.0, 4, 1.0, 0), (1, 4, 1.0, 5, 1.0, 6, 1.0, 0), (1, 2, 1.0, 90, 0.0, 8, 0.0, 0), (1, 9, 0.9, 4, 1.0, 0, 0.0, 0),
    # parts beside the article, however long
    (-1, 1, 1.0, 1, 1.0, 1, 1.0, 0), (-1, 14, 0.0, 1, 1.0, 7, 0.0, 0), (-1, 70, 0.0, 30, 0.0, 45, 0.0, 0), (-1, 45, 0.05, 70, 0.0, 3, 1.0, 0), (-1, 11, 0.2, 60, 0.0, 0, 0.0, 0), (-1, 25, 0.0, 90, 0.0, 100, 0.0, 0),
    # pages without marked parts: text is long, or stands between long blocks
    (0, 60, 0.0, 40, 0.0, 55, 0.0, 1), (0, 40, 0.05, 5, 0.0, 60, 0.0, 1), (0, 30, 0.0, 60, 0.0, 2, 1.0, 1), (0, 6, 0.0, 2, 1.0, 70, 0.0, 1), (0, 8, 0.0, 50, 0.0, 45, 0.0, 1), (0, 22, 0.1, 35, 0.0, 28, 0.0, 1), (0, 18, 0.0, 0, 0.0, 0, 0.0, 1),
    # first and last paragraphs of such pages, next to a link list
    (0, 13, 0.0, 25, 0.0, 3, 1.0, 1), (0, 20, 0.0, 15, 0.0, 4, 1.0, 1), (0, 16, 0.0, 3, 1.0, 18, 0.0, 1),
    (0, 2, 1.0, 2, 1.0, 3, 1.0, 0), (0, 4, 1.0, 60, 0.0, 3, 1.0, 0), (0, 10, 0.8, 3, 1.0, 2, 1.0, 0), (0, 5, 0.0, 4, 1.0, 3, 1.0, 0), (0, 7, 0.2, 3, 1.0, 4, 0.5, 0), (0, 30, 0.7, 5, 1.0, 20, 0.6, 0), (0, 9, 0.0, 40, 0.0, 2, 1.0, 0),
]


def grow(rows: np.ndarray, depth: int = 6):
    """A classification tree by Gini impurity: (feature, limit, below, above) or the majority label."""
    labels = rows[:, -1]
    if depth == 0 or labels.min() == labels.max():
        return int(labels.mean() >= 0.5)
    impurity = lambda y: len(y) * y.mean() * (1 - y.mean()) if len(y) else 0.0
    splits = []
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            below = rows[:, feature] <= limit
            splits.append((impurity(labels[below]) + impurity(labels[~below]), feature, limit))
    if not splits:
        return int(labels.mean() >= 0.5)
    _, feature, limit = min(splits)
    below = rows[:, feature] <= limit
    return feature, limit, grow(rows[below], depth - 1), grow(rows[~below], depth - 1)


@cache
def block_tree():
    return grow(np.array(LABELLED, "float64"))


def is_article(features: tuple[float, ...]) -> bool:
    node = block_tree()
    while isinstance(node, tuple):
        feature, limit, below, above = node
        node = below if features[feature] <= limit else above
    return bool(node)


class BlockReader(HTMLParser):
    """Collects a page's text blocks as (part, text, words inside links).

    Parts are numbered as they open.  ``holders`` are parts that only their class or a form
    tag sets beside the article, but that hold a headline or an article themselves; those
    in ``cleared`` count as neutral.
    """

    def __init__(self, cleared: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.cleared, self.holders, self.doubtful, self.opened = cleared, set(), {}, 0
        self.blocks: list[tuple[int, str, int]] = []
        self.parts: list[tuple[str, int]] = [("", NEUTRAL)]
        self.text: list[str] = []
        #: How many parts were open when the current link began, 0 outside links.
        self.linked, self.in_link, self.unseen = 0, 0, ""

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.parts[-1][1], text, self.linked))
        self.text, self.linked = [], 0

    def part(self, tag: str, attributes: dict[str, str | None]) -> int:
        """Nothing inside a part beside the article is article text again."""
        around = self.parts[-1][1]
        if around == BESIDE:
            return BESIDE
        role = (attributes.get("role") or "").lower()
        marks = set(re.split(r"[^a-z0-9]+", f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()))
        hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attributes.get("style") or "")
        if (tag in SIDE_TAGS and tag != "form") or role in SIDE_ROLES or hidden or (tag == "header" and around != ARTICLE):
            return BESIDE
        marked = tag not in ("html", "body", "main") and marks & SIDE_WORDS and not marks & {"has", "with", "no", "without"}
        if (tag == "form" or marked) and self.opened not in self.cleared:
            self.doubtful[len(self.parts)] = self.opened
            return BESIDE
        return ARTICLE if tag in ("article", "main") or role in ("main", "article") or marks & ARTICLE_WORDS else around

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            return
        if tag in BREAKS:
            self.end_block()
        if tag in UNSEEN:
            self.unseen = tag
        if tag in ("article", "main", "h1"):
            self.holders |= {part for depth, part in self.doubtful.items() if depth < len(self.parts)}
        if tag in CONTAINERS:
            self.opened += 1
            self.parts.append((tag, self.part(tag, dict(attrs))))
        elif tag == "a":
            self.in_link = len(self.parts)
        elif tag == "br":
            self.text.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen or tag in ("body", "head"):
                self.unseen = ""
            return
        if tag in BREAKS:
            self.end_block()
        if tag == "a":
            self.in_link = 0
        elif any(tag == name for name, _ in self.parts):
            while self.parts.pop()[0] != tag:
                pass
            self.doubtful = {depth: part for depth, part in self.doubtful.items() if depth < len(self.parts)}
            if len(self.parts) < self.in_link:  # the link was never closed
                self.in_link = 0

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data.split())


def main_text(html: str | None, cleared: frozenset[int] = frozenset()) -> str:
    """Article text of a page: its blocks in page order, joined by one space.

    A page may wrap its article in a part that looks like a side part, such as a form or a
    layout named after its sidebar.  Where nothing else is found, such parts are opened.
    """
    reader = BlockReader(cleared)
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    shape = [(0, 0.0), *((n := len(text.split()), min(1.0, linked / n)) for _, text, linked in reader.blocks), (0, 0.0)]
    found = " ".join(text for i, (part, text, _) in enumerate(reader.blocks) if is_article((part, *shape[i + 1], *shape[i], *shape[i + 2])))
    return main_text(html, cleared | reader.holders) if not found and reader.holders else found


def page_text(html: Column) -> Column:
    """Article text of each page; empty for a null page or one without article text."""

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text, na_action=None)

    return extract(html)
