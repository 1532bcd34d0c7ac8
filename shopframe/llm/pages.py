"""The main text of web pages, found by scoring the page's tree.

Every paragraph earns points for its length and its commas and passes them to the elements
around it: all of them to the nearest, fewer to each further one. An element's points
are cut by the share of its text that lies in links. The element with the most points
holds the article; neighbours that read like text stay with it. Menus, forms, notices,
comments and the like are known by their tags and class names and left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

ARTICLES = frozenset(("article", "main"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements whose text runs on with the text around them, or that have none; the others are blocks.
INLINE = frozenset(
    "a abbr acronym area b base bdi bdo big body cite code col data del dfn em embed font head html i img input ins kbd "
    "link mark meta param q rp rt ruby s samp small source span strike strong sub sup time track tt u var wbr".split()
)
#: Blocks that hold no text of an article.
OUTSIDE = frozenset(
    "aside audio button canvas dialog footer form iframe label map math menu nav noscript object script select style svg "
    "template textarea title video".split()
)
#: Words in an element's class, id or role that mark it as standing around the article.
AROUND = re.compile(
    r"(?:^|\s)(?!(?:has|with|no|article|entry|post)[-_](?:header|sidebar))(?:\S*[-_])?"
    r"(?:ads?|advert\w*|alert|aside|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|copyright|disqus|footer|"
    r"gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|overlay|pager|pagination|paywall|popup|promo\w*|"
    r"recommend\w*|related|replies|respond|search|shar(?:e|ing)|sidebar|signup|social|sponsor\w*|subscri\w+|toolbar|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
HIDDEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
#: Blocks that end when one of the given tags starts, unless it starts inside one of the fences.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    **{tag: ({"dt", "dd"}, {"dl"}) for tag in ("dt", "dd")},
    **{tag: ({"td", "th"}, {"table"}) for tag in ("td", "th")},
    "tr": ({"tr"}, {"table"}),
}
#: The share of its points that a paragraph passes to the elements around it, from the nearest on.
SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
#: Points that these elements start with.
HEAD_START = 25


class Block:
    """An element with its pieces of text and inner blocks in page order."""

    __slots__ = ("tag", "outer", "parts", "size", "linked", "points", "outside")

    def __init__(self, tag: str, outer: Block | None, outside: bool):
        self.tag, self.outer, self.outside = tag, outer, outside
        self.parts: list[str | Block] = []
        self.size = self.linked = 0
        self.points = HEAD_START if tag in ARTICLES else 0

    @property
    def link_density(self) -> float:
        return self.linked / max(self.size, 1)

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_density)


class Page(HTMLParser):
    """The blocks of a page; ``blocks`` lists outer ones before inner ones."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.at = Block("body", None, False)
        self.blocks, self.open, self.link = [self.at], {}, None
        self.feed(html)
        self.close()

    def _end(self, tags: set[str], fences: set[str] = frozenset()) -> None:
        """Leave the innermost open block of ``tags`` and all blocks in it, but no fence."""
        if not any(self.open.get(tag) for tag in tags):
            return
        block = self.at
        while block.tag not in tags:
            if block.outer is None or block.tag in fences:
                return
            block = block.outer
        while self.at is not block.outer:
            self.open[self.at.tag] -= 1
            self.link = None if self.link is self.at else self.link
            self.at = self.at.outer

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link = self.at
        elif tag in ("br", "hr"):
            self.at.parts.append(" ")
        elif tag not in INLINE:
            if tag not in OUTSIDE:
                self._end({"p"}, {"td", "th", "object", "button"})
            self._end(*ENDS.get(tag, (set(),)))
            values = {name: value or "" for name, value in attrs}
            mark = AROUND.search(" ".join(values.get(name, "") for name in ("class", "id", "role")))
            outside = (
                tag in OUTSIDE
                or (mark is not None and (tag not in ARTICLES or "comment" in mark[0].lower()))
                or (tag == "header" and not self.open.get("article"))
                or "hidden" in values or HIDDEN.search(values.get("style", "")) is not None
            )
            if tag in ARTICLES or tag == "h1":
                self._clear_forms()
            self.at.parts.append(block := Block(tag, self.at, outside))
            self.blocks.append(block)
            self.open[tag] = self.open.get(tag, 0) + 1
            self.at = block

    def _clear_forms(self) -> None:
        """A form around a whole page is no form of the article's."""
        block = self.at if self.open.get("form") else None
        while block is not None:
            block.outside &= block.tag != "form"
            block = block.outer

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        elif tag not in INLINE:
            self._end({tag})

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)
        size = len(data.strip())
        self.at.size += size
        self.at.linked += size if self.link else 0


def readable_blocks(page: Page) -> list[Block]:
    """The blocks that may hold an article, with their points and the sizes of all text in them."""
    readable = []
    for block in page.blocks:
        if block.outer is not None and block.outer.outside:
            block.outside = True
        if block.outside:
            continue
        readable.append(block)
        text = "".join(part for part in block.parts if isinstance(part, str)).strip()
        if text:
            points = (1 + len(re.findall("[,،、，]", text)) + min(len(text) / 100, 3)) * (1 - block.link_density)
            outer = block if block.tag not in HEADINGS and block.tag != "p" else block.outer
            for share in SHARES:
                if outer is not None:
                    outer.points += points * share
                    outer = outer.outer
    for block in reversed(readable):
        if block.outer is not None:
            block.outer.size += block.size
            block.outer.linked += block.linked
    return readable


def block_text(block: Block) -> str:
    """All text in a block but that of inner blocks that stand outside the article, with single spaces."""
    out, todo = [], [block]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.outside:
            todo += [" ", *reversed(part.parts), " "]
        else:
            out.append(" ")
    return " ".join("".join(out).split())


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if there is none."""
    readable = [block for block in readable_blocks(Page(html or "")) if block.size]
    if not readable:
        return ""
    # Of blocks with equal scores the inner one is closer to the text.
    best = max(reversed(readable), key=lambda block: block.score)
    around = best
    while around is not None and around.tag not in ARTICLES:
        around = around.outer
    chosen = around or best
    if chosen.outer is None:
        return block_text(chosen)
    least, kept = max(10, best.score / 5), []
    neighbours = [part for part in chosen.outer.parts if isinstance(part, Block) and part.size and not part.outside]
    before = True
    for block in neighbours:
        before &= block is not chosen
        title = before and block.tag in HEADINGS
        text = around is None and (block.score >= least or (block.tag in ("p", "pre", "blockquote") and block.link_density < 0.25))
        if block is chosen or title or text:
            kept.append(block_text(block))
    return " ".join(filter(None, kept))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    Null, empty and text-free pages have an empty text; a page without markup is its own
    text. Repeated rows and null ids come back as they are; other columns are left out.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            found = {"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(text) for text in texts], pa.int64())}
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], **found})

    rows = pages.selectExpr("cast(page_id as long) page_id", "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
