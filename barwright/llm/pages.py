"""Main text of web pages, by the distribution of text over their lines.

Markup is stripped so that every block becomes a line; what elements or names
mark as something beside the text is left out.  The lengths of the lines are
summed over a sliding window, links that are mere labels counting nothing.
Where the sums surge a stretch of text begins, and where they dive to nothing
it ends; all lines between are kept, however short.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Lines in the window over which lengths are summed.
WINDOW = 3

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
#: Elements whose content is no text of the page.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "object"}
_LEFT_OUT = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Blocks of running text, which may consist of links.
_PROSE = {"blockquote", "dd", "figcaption", "p", "pre"} | _HEADINGS
_BLOCKS = {"address", "article", "body", "caption", "details", "div", "dl", "dt", "fieldset", "hr", "html", "li", "main", "ol",
           "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | _PROSE
_WHOLE = {"html", "body", "main", "article"}
#: What an element of each kind ends if that is still open, and the elements that shield it.
_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
         "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
_ENDS_ALONE = {"p", "li", "dt", "dd", "tr", "td", "th"}
#: Elements that end one left open before them that should have been left out.
_TEXT_BEGINS = {"article", "main", "section", "p"} | _HEADINGS
_SENTENCE_END = re.compile(r"""[.!?…。！？]["'”’»)]*\Z""")

_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Names of adverts, notices and reader comments, whatever element bears them.
_ASIDE = frozenset("""
    ad ads advert adverts advertisement advertising ad-banner ad-container ad-slot ad-unit sponsor sponsored promo promotion
    newsletter subscribe cookie cookies cookie-banner cookie-consent cookie-notice consent notice site-notice alert popup modal
    comment comments comment-list comment-section comments-section reader-comments user-comments disqus_thread replies""".split())
#: Names of a page's frame, if a box of other elements bears them.
_FRAME = frozenset("""
    header site-header page-header masthead banner footer site-footer page-footer contentinfo nav navbar navigation main-nav site-nav
    top-nav menu main-menu breadcrumb breadcrumbs sidebar side-bar left-sidebar right-sidebar complementary toolbar social share
    sharing share-buttons social-share related related-articles related-posts recommended pagination pager search search-form login
    signup widget widgets""".split())
_COMMENT_NUMBER = re.compile(r"comment-\d+")


class Line(NamedTuple):
    text: str
    #: Its length, or 0 for the labels of links.
    weight: int
    #: Number of the article element that holds it, 0 outside.
    article: int


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in _LEFT_OUT:
        return True
    if tag in _WHOLE or "=" not in attributes:
        return False
    names = {n for found in _NAMES.finditer(attributes) for n in "".join(x or "" for x in found.groups()).lower().split()}
    return bool(names & _ASIDE or tag not in _PROSE and names & _FRAME or any(map(_COMMENT_NUMBER.fullmatch, names)))


def _tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it closes, name and attributes of every tag; comments, scripts and the like have no name.

    Whatever never ends is looked for only once, so that broken pages take no longer than others.
    """
    at, last, pattern, unclosed = page.find("<"), page.rfind(">"), _TAG, set()
    while at >= 0:
        if at > last and not page.startswith("<!--", at):
            at = page.find("<!--", at)      # only a comment can begin without an end
            continue
        end, closes, tag, rest = at + 1, False, None, ""
        if page.startswith("<!--", at):
            tag, end = "", page.find("-->", at + 4) + 3
            end = end if end > 2 else len(page)
        elif page[at + 1] in "!?":
            tag, end = "", page.find(">", at) + 1
        elif found := pattern.match(page, at) or _PLAIN_TAG.match(page, at):
            if found.re is not pattern:
                pattern = _PLAIN_TAG    # a quote is open to the end: quotes count no more
            closes, tag, rest, end = bool(found[1]), found[2].lower(), found[3], found.end()
            if tag in _RAW and not closes and tag not in unclosed:
                close = re.compile(rf"</{tag}(?![\w-])[^>]*>", re.I).search(page, end)
                if close or tag in ("script", "style"):
                    tag, end = "", close.end() if close else len(page)
                else:
                    unclosed.add(tag)
        if tag is not None:
            yield at, end, closes, tag, rest
        at = page.find("<", end)


class _Page:
    """The elements open at a place of the page, and the lines before it."""

    def __init__(self, page: str):
        self.page = page
        self.last_end: dict[str, int] = {}
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.open: list[tuple[str, bool, bool]] = []    # tag, whether left out, whether left out without an end tag
        self.count: Counter[str] = Counter()
        self.hidden, self.endless, self.linked, self.links = 0, 0, 0, False
        self.articles, self.article, self.block = 0, 0, ""

    def is_ended(self, tag: str, at: int) -> bool:
        """Whether an end tag of this kind comes after ``at``."""
        if tag not in self.last_end:
            ends = re.finditer(f"</{re.escape(tag)}", self.page, re.I)
            self.last_end[tag] = max((found.start() for found in ends), default=-1)
        return self.last_end[tag] > at

    def add(self, text: str) -> None:
        if not self.hidden:
            self.parts.append(text)
            self.linked += len(text) * self.links

    def end_line(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split())
        if text:
            label = not self.article and self.linked * 2 > len(text) and self.block not in _PROSE and not _SENTENCE_END.search(text)
            self.lines.append(Line(text, 0 if label else len(text), self.article))
        self.parts.clear()
        self.linked = 0

    def close(self, down_to: int) -> None:
        """Ends the elements from ``down_to`` on."""
        for tag, hidden, endless in self.open[down_to:]:
            self.count[tag] -= 1
            self.hidden -= hidden
            self.endless -= endless
            if tag == "article" and not self.count[tag]:
                self.article = 0
        del self.open[down_to:]

    def close_nearest(self, tags: set[str], shields: set[str]) -> None:
        if any(self.count[t] for t in tags):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in tags:
                    return self.close(i)
                if self.open[i][0] in shields:
                    return None
        return None

    def start(self, tag: str, attributes: str, at: int) -> None:
        hidden = _is_aside(tag, attributes)
        if tag == "a":
            self.links = True
        if tag not in _BLOCKS and not hidden:
            if tag == "br":
                self.end_line()
            return
        self.end_line()
        if tag in _TEXT_BEGINS and self.endless:
            self.close(next(i for i, (_, _, endless) in enumerate(self.open) if endless))
        if tag in _BLOCKS:
            self.close_nearest({"p"}, {"table", "td", "th", "button", "article"})
        if tag in _ENDS:
            self.close_nearest(*_ENDS[tag])
        self.block, self.links = tag, self.links and tag not in _PROSE
        if tag == "hr":
            return
        if tag == "article" and not self.count["article"] and not self.hidden and not hidden:
            self.articles += 1
            self.article = self.articles
        endless = hidden and tag not in _ENDS_ALONE and not self.is_ended(tag, at)
        self.open.append((tag, hidden, endless))
        self.count[tag] += 1
        self.hidden += hidden
        self.endless += endless

    def end(self, tag: str) -> None:
        if tag == "a":
            self.links = False
        if tag in _BLOCKS or self.count[tag]:
            self.end_line()
            self.close_nearest({tag}, {"article", "main"} - {tag})
            self.block = ""


def text_lines(page: str) -> list[Line]:
    """A page's lines without what is left out."""
    state, at = _Page(page), 0
    for start, end, closes, tag, attributes in _tags(page):
        state.add(page[at:start])
        at = end
        if closes:
            state.end(tag)
        elif tag:
            state.start(tag, attributes, start)
    state.add(page[at:])
    state.end_line()
    return state.lines


def stretches(weights: list[int]) -> Iterator[tuple[int, int]]:
    """First and end of every stretch of text: from where the sums over ``WINDOW`` lines surge to where they dive to 0."""
    first = last = None
    for i, weight in enumerate(weights):
        if weight:
            if first is not None and i - last > WINDOW:      # a whole window without text lies between
                yield first, last + 1
                first = None
            first, last = i if first is None else first, i
    if first is not None:
        yield first, last + 1


def main_text(page: str | None) -> str:
    """The page's main text, its blocks joined by single spaces; empty if there is none.

    Of several article elements the one with most text is the main one; without any, all stretches count.
    """
    lines = text_lines(page or "")
    sizes: Counter[int] = Counter()
    for line in lines:
        sizes[line.article] += line.weight if line.article else 0
    main = max(sizes, key=lambda article: (sizes[article], -article), default=0)
    lines = [line for line in lines if line.article == main or not main]
    return " ".join(line.text for first, end in stretches([line.weight for line in lines]) for line in lines[first:end])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every page.

    A null or empty page, or one without text, gets an empty text.  Each row is
    read by itself, so repeated rows give repeated results.  Pages of any length
    are read whole, in time that grows with their length; broken markup is read
    as far as it goes.  Other columns are ignored, and an empty table gives no rows.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id bigint, url string, text string, n_chars bigint")
