"""Extract the main text of web pages by text-to-tag ratios.

The standard library's parser streams a page's events into blocks. A block's
ratio of text to tags, smoothed over its neighbours with a Gaussian, is high in
running text and low in lists of links. Blocks above a threshold between the two
clusters mark the content. If an article or main element holds all of it, that
element is the article, else the innermost section that does; all of its blocks
are returned, short ones included.
Elements that are never content, by tag or by class, are left out throughout.
A form, or an element whose class names another part of a page, may still be the
frame of the whole page: it is one if it holds the article element, or most of the
text of a page without one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SMOOTHING = np.exp(-0.5 * (np.arange(-2, 3) / 1.0) ** 2)

RAW = {"script", "style"}
HIDDEN = {"head", "title", "nav", "footer", "aside", "noscript", "template", "button", "select", "textarea", "iframe", "svg",
          "dialog", "menu", *RAW}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ARTICLES = {"main", "article"}
SECTIONS = {"body", *ARTICLES, "section", "div", "table", "td"}
BLOCKS = {"address", "blockquote", "caption", "center", "dd", "details", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3",
          "h4", "h5", "h6", "header", "hr", "html", "li", "ol", "p", "pre", "summary", "th", "tr", "tbody", "thead", "ul", "form", *SECTIONS, *HIDDEN}
# Words in a class, id or role that name something other than the article.
OTHER_PARTS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "consent", "cookie",
               "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "share", "sharing",
               "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
PAGE_HEADS = {"header", "masthead"}
# Parts that may hold article elements of their own.
READER_PARTS = {"comment", "comments", "disqus", "related", "replies", "respond"}
# First words of class names that describe an element by another part.
DESCRIBING = {"has", "is", "no", "not", "with", "without"}


def _named_parts(attributes: list) -> set[str]:
    """The words in an element's class, id and role, but for names that only describe it."""
    names = [re.split(r"[^a-z]+", name) for key, value in attributes if key in ("class", "id", "role") and value for name in value.lower().split()]
    return {word for name in names if name[0] not in DESCRIBING for word in name}


class BlockParser(HTMLParser):
    """Collects ``(text, tags, section)`` for each block outside hidden elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._blocks: list[tuple[str, int, int, int]] = []
        self.parents = [0]
        self.articles: list[int] = []
        # Elements that are hidden unless they frame the page: their parent, and whether they hold an article. The first is the page.
        self._frames = [[0, True]]
        self._open: list[tuple[str, int, bool, bool, int]] = []
        self._n_open: Counter[str] = Counter()
        self._text: list[str] = []
        self._tags = self._section = self._frame = 0
        self._hidden = self._in_article = False

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self._blocks.append((text, self._tags, self._section, self._frame))
            self._tags = 0
        self._text = []

    def _enter(self, tag: str, attributes: list) -> None:
        """Note what an element that opens means for the text inside."""
        if tag in ARTICLES and not self._hidden:
            self._in_article, frame = True, self._frame
            while not self._frames[frame][1]:
                self._frames[frame][1] = True
                frame = self._frames[frame][0]
        if tag in ("html", "body", *ARTICLES):
            return
        parts = _named_parts(attributes)
        self._hidden = (self._hidden or tag in HIDDEN or bool(parts & READER_PARTS) or any(k == "hidden" for k, _ in attributes)
                        or not self._in_article and (tag == "header" or bool(parts & PAGE_HEADS)))
        if not self._hidden and (tag == "form" or parts & OTHER_PARTS):
            self._frames.append([self._frame, False])
            self._frame = len(self._frames) - 1

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._tags += 1
        if tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        if tag in ("p", "li") and self._open and self._open[-1][0] == tag:
            self.handle_endtag(tag)
        self._open.append((tag, self._section, self._hidden, self._in_article, self._frame))
        self._n_open[tag] += 1
        self._enter(tag, attributes)
        if tag in SECTIONS and not self._hidden:
            self.parents.append(self._section)
            self._section = len(self.parents) - 1
            if tag in ARTICLES:
                self.articles.append(self._section)

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        self._tags += 1
        if not self._n_open[tag]:
            return
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                _, self._section, self._hidden, self._in_article, self._frame = self._open[i]
                self._n_open.subtract(name for name, *_ in self._open[i:])
                del self._open[i:]
                return
            if self._open[i][0] in SECTIONS and tag not in BLOCKS:
                return  # a stray end tag doesn't close the section around it

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)

    def blocks(self) -> list[tuple[str, int, int]]:
        """The blocks so far, but for those in elements that don't frame the page."""
        self._end_block()
        sizes = [0] * len(self._frames)
        for text, _, _, frame in self._blocks:
            sizes[frame] += len(text)
        for frame in range(len(sizes) - 1, 0, -1):
            sizes[self._frames[frame][0]] += sizes[frame]
        shown = [True]
        for frame in range(1, len(sizes)):
            parent, has_article = self._frames[frame]
            shown.append(shown[parent] and (has_article if self.articles else 2 * sizes[frame] > sizes[0]))
        return [(text, tags, section) for text, tags, section, frame in self._blocks if shown[frame]]


def content_blocks(blocks: list[tuple[str, int, int]]) -> np.ndarray:
    """Whether each block belongs to the cluster with the higher smoothed text-to-tag ratio.

    A link beside running text has a high smoothed ratio too, so the block's own must also be high, if any is.
    """
    # Logarithms keep one very long paragraph from pushing the others below the threshold.
    ratios = np.log1p([len(text) / max(1, tags) for text, tags, _ in blocks])
    weight = np.convolve(np.ones(len(ratios)), SMOOTHING, "full")[2:-2]
    smooth = np.convolve(ratios, SMOOTHING, "full")[2:-2] / weight
    threshold = smooth.mean()
    for _ in range(10):
        high, low = smooth[smooth >= threshold], smooth[smooth < threshold]
        if not len(low) or (moved := (high.mean() + low.mean()) / 2) == threshold:
            break
        threshold = moved
    marked = smooth >= min(threshold, smooth.max())
    running = marked & (ratios >= threshold)
    return running if running.any() else marked


def main_text(html: str | None) -> str:
    """The article's blocks, in page order, joined by an empty line; empty if the page has none."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    blocks = parser.blocks()
    if not blocks:
        return ""
    held = np.zeros(len(parser.parents), int)
    for (_, _, section), marked in zip(blocks, content_blocks(blocks)):
        held[section] += bool(marked)
    for section in range(len(held) - 1, 0, -1):
        held[parser.parents[section]] += held[section]
    whole = np.flatnonzero(held == held[0])
    # Sections are numbered as they open: the first of these is the outermost, the last the innermost.
    article = next((s for s in parser.articles if held[s] == held[0]), whole[-1])
    inside = np.zeros(len(held), dtype=bool)
    inside[article] = True
    for section in range(article + 1, len(held)):
        inside[section] = inside[parser.parents[section]]
    return "\n\n".join(text for text, _, section in blocks if inside[section])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = [main_text(html.as_py()) for html in part["html"]]
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``; a null or empty html has an empty text."""
    return pages.selectExpr("CAST(page_id AS LONG) AS page_id", "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")
