"""Extract the main text of web pages by their text-to-tag ratios.

The standard library's parser reads a page as a stream of events, which cut it
into lines at the edges of block elements. A line's ratio is its text outside
links for each of its tags: high in an article, low in menus and lists of links.
Ratios are smoothed with a Gaussian, so that a short paragraph among long ones
counts with them, and lines at or above one standard deviation are content.
The region they lie in is returned whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Standard deviation of the smoothing, in lines.
SMOOTHING = 1.0

_MAIN = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose edges end a line.
_BLOCKS = _MAIN | _HEADINGS | {
    "address", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "footer", "form", "head", "header", "html", "li", "menu", "nav", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements without text to read; inside a paragraph they do not end its line.
_SILENT = {
    "audio", "button", "canvas", "datalist", "iframe", "math", "noscript", "object", "script", "select", "style", "svg", "template",
    "textarea", "title", "video",
}
_BESIDE = {"aside", "dialog", "footer", "form", "head", "menu", "nav"}
_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search"}
#: What class names and ids call the parts of a page beside its article.
_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
}
#: A name like "no-sidebar" or "comments-open" says something about the page, not what the element is.
_ABOUT = {"closed", "has", "hide", "no", "open", "with", "without"}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Markup that a page ends in the middle of; it is no text.
_CUT_TAG = re.compile(r"<[A-Za-z/!?]")
#: Elements that end when one of these starts beside them.
_ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
    "p": _BLOCKS, "button": {"button"},
}


def _is_named_beside(names: str, in_main: bool) -> bool:
    for name in names.split():
        parts = {p.lower() for p in _NAME_PARTS.findall(name)}
        if not parts & _ABOUT and (parts & _NAMES or not in_main and "header" in parts):
            return True
    return False


class _Element:
    """An open or closed element: the one around it, and whether its text is left out."""

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: _Element | None):
        self.tag, self.parent, self.chars = tag, parent, 0
        self.main = tag in _MAIN or attrs.get("role") == "main" or attrs.get("itemprop") == "articleBody"
        self.in_main = self.main or parent is not None and parent.in_main
        self.out = tag in _SILENT or tag in _BESIDE or tag == "header" and not self.in_main
        if attrs and tag not in ("html", "body"):
            self.out |= attrs.get("role") in _ROLES or "hidden" in attrs or attrs.get("aria-hidden") == "true"
            self.out |= "display:none" in (attrs.get("style") or "").replace(" ", "").lower()
            self.out |= _is_named_beside(f"{attrs.get('class') or ''} {attrs.get('id') or ''}", self.in_main)
        # Some pages are one large form around their article.
        if parent is not None and parent.out and not (self.main and parent.tag == "form"):
            self.out = True


class _Line:
    def __init__(self, element: _Element, text: str, tags: int, linked: int):
        self.element, self.text, self.linked = element, text, linked
        self.ratio = max(len(text) - linked, 0) / max(tags, 1)


class _Lines(HTMLParser):
    """Cuts a page into lines at the edges of its block elements."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.open = [_Element("", {}, None)]
        self.depth: Counter[str] = Counter()
        self.parts: list[str] = []
        self.tags = self.links = self.linked = 0
        self.feed(html)
        if _CUT_TAG.match(self.rawdata):
            self.rawdata = ""
        self.close()
        self.end_line()

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers in the source are not needed."""
        return j

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text or self.tags:
            self.lines.append(_Line(self.open[-1], text, self.tags, self.linked))
        self.parts, self.tags, self.linked, self.links = [], 0, 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS or tag in _SILENT:
            while tag in _ENDED_BY.get(self.open[-1].tag, ()):
                self.leave()
            if tag in _BLOCKS:
                self.end_line()
            self.open.append(_Element(tag, dict(attrs), self.open[-1]))
            self.depth[tag] += 1
        elif tag == "hr":
            self.end_line()
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.links = 1
        self.tags += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash does not end an element that can hold text.
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag == "a":
            self.links = 0
        elif self.depth[tag] and (tag not in _ENDED_BY or self.is_near(tag)):
            while self.open[-1].tag != tag:
                self.leave()
            self.leave()

    def is_near(self, tag: str) -> bool:
        """Whether the end of a paragraph, cell or list entry belongs to one that no other block has been opened in."""
        for element in reversed(self.open):
            if element.tag == tag:
                return True
            if element.tag not in _ENDED_BY and element.tag not in _HEADINGS:
                return False
        return False

    def leave(self) -> None:
        if self.open[-1].tag in _BLOCKS:
            self.end_line()
        self.depth[self.open.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.open[-1].out:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def _content_lines(lines: list[_Line]) -> np.ndarray:
    """Which lines belong to the cluster of high smoothed ratios."""
    reach = int(3 * SMOOTHING)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    smooth = np.convolve([line.ratio for line in lines], kernel / kernel.sum())[reach:-reach]
    return (smooth >= smooth.std()) & (smooth > 0)


def main_text(html: str | None) -> str:
    """The main text of a page, a line for each block; empty if there is none."""
    lines = _Lines(html or "").lines
    if not any(line.text for line in lines):
        return ""
    content = _content_lines(lines)
    mains: dict[_Element, int] = {}
    total = 0
    for line, is_content in zip(lines, content, strict=True):
        if is_content and line.text:
            total += len(line.text)
            line.element.chars += len(line.text)
    for element in {line.element for line in lines if line.element.chars}:
        outermost, at = None, element
        while at is not None:
            outermost, at = at if at.main else outermost, at.parent
        if outermost is not None:
            mains[outermost] = mains.get(outermost, 0) + element.chars
    best = max(mains, key=mains.__getitem__, default=None)
    if best is not None and 2 * mains[best] >= total:
        return "\n".join(line.text for line in lines if line.text and _is_within(line.element, best))

    # No element is marked as the article: from the first content line, with the headings before it, to the last.
    found = np.flatnonzero(content)
    if not len(found):
        return "\n".join(line.text for line in lines if line.text)
    first, last = found[0], found[-1]
    while first and (not lines[first - 1].text or lines[first - 1].element.tag in _HEADINGS):
        first -= 1
    return "\n".join(line.text for line in lines[first : last + 1] if line.text and line.linked < len(line.text))


def _is_within(element: _Element | None, outer: _Element) -> bool:
    while element is not None and element is not outer:
        element = element.parent
    return element is outer


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``text_col``, which replaces a column of that name.

    The text is that of the article with its headings, without menus, page
    headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments. Character references are decoded, white space inside a block
    becomes one space, and blocks are joined by line feeds. A null or empty
    page, or one without text, gives an empty text. Repeated rows and null ids
    each keep their row.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(html.as_py()) for html in batch], pa.string())

    return pages.withColumn(text_col, extract(html_col))
