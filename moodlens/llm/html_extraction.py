"""Main-text extraction from web pages.

The standard library's streaming parser turns a page into lines, one per block
element. Parts that name themselves as navigation, adverts, forms, comments
and the like are skipped. Of the rest, each line's text-to-tag ratio is
smoothed with a Gaussian over its neighbours, and lines above a threshold
between the page's two clusters of ratios form the content regions. A page
that marks its article keeps all of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre section summary table
    tbody td tfoot th thead tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never part of an article.
_SKIPPED = frozenset("""script style noscript template head title nav footer aside form button select textarea iframe
    object svg canvas audio video dialog menu""".split())
# Names in class, id or role that mark page furniture: such a word alone, or in a compound that names a part of a page.
# A word after "with-", "no-" or a topic tells nothing about the element.
_WORD = r"""(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|header|masthead|menu|modal|nav|
    navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|
    subscribe|toolbar|widget|alert|contentinfo|search|complementary|login|signup)"""
_FURNITURE = re.compile(rf"""(?<!\S)(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|mobile|sticky)[_-]+)*
    {_WORD}(?:[_-]+(?:{_WORD}|area|bar|block|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|
    posts?|articles?|right|section|slot|stories|thread|top|wrap|wrapper|\d+))*(?!\S)""", re.X | re.I)
_COMMENT = re.compile(r"(?<!\S)(?:div-)?(?:comments?|reply|replies)(?:[_-]+(?:body|item|content|\d+))*(?!\S)", re.I)
_SPACE = re.compile(r"\s+")
SMOOTHING = 1.0
_ARTICLES = ("article", "main")


class _Lines(HTMLParser):
    """Collects (text, tags, inside an article, heading) per block of a page."""

    def __init__(self, enter_articles: bool = False) -> None:
        """With ``enter_articles``, an article is read even inside an element named like furniture."""
        super().__init__(convert_charrefs=True)
        self._enter_articles = enter_articles
        self._named = False  # whether the skipped element is skipped for its name alone
        self.passed_article = False
        self.lines: list[tuple[str, int, bool]] = []
        self._text: list[str] = []
        self._tags = 0
        self._open: list[str] = []
        self._skip_from: int | None = None
        self._articles = 0

    def end_line(self) -> None:
        text = _SPACE.sub(" ", "".join(self._text)).strip()
        if text:
            self.lines.append((text, self._tags, self._articles > 0))
        if text or self._tags:
            self._text, self._tags = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self._skip_from is None:
            if tag in _BLOCKS:
                self.end_line()
            self._tags += 1
            if tag == "br":
                self._text.append(" ")
        if tag in _VOID:
            return
        if tag in ("p", "li") and self._open and self._open[-1] == tag:
            self._close(len(self._open) - 1)  # both may be left open before the next one
        self._open.append(tag)
        marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        if self._skip_from is not None and self._named and tag in _ARTICLES and not _COMMENT.search(marks):
            self.passed_article = True
            if self._enter_articles:
                self._skip_from = None
        if self._skip_from is None:
            names = _COMMENT if tag in _ARTICLES else _FURNITURE
            furniture = tag not in ("html", "body") and bool(names.search(marks))
            header = tag == "header" and not self._articles
            hidden = any(k == "hidden" for k, _ in attrs)
            if tag in _SKIPPED or furniture or header or hidden:
                self._skip_from = len(self._open) - 1
                self._named = not (tag in _SKIPPED or header or hidden or tag in _ARTICLES)
            elif tag in _ARTICLES:
                self._articles += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at] == tag:
                if self._skip_from is None and tag in _BLOCKS:
                    self.end_line()
                self._close(at)
                return

    def _close(self, at: int) -> None:
        if self._skip_from is None:
            self._articles -= sum(t in _ARTICLES for t in self._open[at:])
        elif at <= self._skip_from:
            self._articles -= sum(t in _ARTICLES for t in self._open[at: self._skip_from])
            self._skip_from = None
        del self._open[at:]

    def handle_data(self, data: str) -> None:
        if self._skip_from is None:
            self._text.append(data)


def _threshold(values: np.ndarray) -> float:
    """The point between two clusters of values (one-dimensional two-means); 0 if there is one cluster."""
    low, high = float(values.min()), float(values.max())
    for _ in range(20):
        cut = (low + high) / 2
        below, above = values[values <= cut], values[values > cut]
        if not len(below) or not len(above):
            return 0.0
        if (below.mean(), above.mean()) == (low, high):
            break
        low, high = float(below.mean()), float(above.mean())
    return cut if high > 4 * max(low, 1.0) else 0.0


def _content_lines(lines: list[tuple[str, int, bool]]) -> list[str]:
    if any(inside for *_, inside in lines):
        return [text for text, _, inside in lines if inside]
    ratios = np.array([len(text) / max(tags, 1) for text, tags, _ in lines], float)
    if len(ratios) < 3:
        return [text for text, *_ in lines]
    reach = int(np.ceil(3 * SMOOTHING))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel)[reach: reach + len(ratios)]
    smooth = np.convolve(ratios, kernel)[reach: reach + len(ratios)] / weight
    cut = _threshold(smooth)
    region = np.flatnonzero(smooth >= cut)
    # A region runs on over its short lines: only what lies before the first or after the last is furniture.
    return [text for text, *_ in lines[region[0]: region[-1] + 1]]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty if the page has none."""
    if not html:
        return ""
    text, passed_article = _read(html, False)
    if passed_article:
        # Without an article elsewhere, the larger text is it; teasers in a list of related pages are shorter.
        text = max(text, _read(html, True)[0], key=len)
    return text


def _read(html: str, enter_articles: bool) -> tuple[str, bool]:
    parser = _Lines(enter_articles)
    parser.feed(html)
    parser.close()
    parser.end_line()
    passed_article = parser.passed_article and not any(inside for *_, inside in parser.lines)
    return "\n".join(_content_lines(parser.lines)) if parser.lines else "", passed_article


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url and text.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are
    ignored. A null or empty page, or one without an article, has the text "".
    Repeated rows are each returned; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    narrow = pages.selectExpr("cast(page_id as long) page_id", "url", "html")
    return narrow.mapInArrow(run, "page_id long, url string, text string")
