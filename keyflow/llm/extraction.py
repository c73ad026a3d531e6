"""The main text of web pages by the distribution of text over lines.

Markup is stripped to lines, one for each block of text. Page furniture (menus, adverts, forms, comments of
readers and the like) and lines that consist of links leave blank lines. Text lengths are summed over a sliding window of
lines. Where the sum surges from nothing a stretch of text begins, and where it dives to nothing the stretch ends.
The densest stretch is the main text, with those of its kind that furniture cuts off from it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import ship_package

#: Lines that a window covers; so many blank lines part two stretches of text.
WINDOW = 3
#: A further stretch belongs to the main text if its highest window reaches this share of the highest of all.
DENSE = 0.5
#: Characters of text returned in one batch.
CHUNK_CHARS = 8_000_000

# Elements that never hold main text.
FURNITURE = frozenset("head title script style noscript template nav aside footer form button select textarea dialog menu iframe object svg math".split())
# Words in a class, id or role that mark an element as furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs sidebar "
    "complementary comment comments disqus replies respond cookie cookies consent notice gdpr popup modal overlay newsletter subscribe signup "
    "share sharing social related recommended footer masthead contentinfo search login pagination pager widget toolbar".split())
# Elements that stand in a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
    "time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be left out; they are not waited for.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option optgroup colgroup caption rp rt".split())
MAIN = frozenset(["article", "main"])
_NAME = re.compile(r"[A-Za-z]+")
_MARKUP = re.compile(r"<(?:(!--)|([!?])|(/?)([A-Za-z][^\s/>]*+))")
# The rest of a tag. A quoted value may hold ">", and if it is short also "<"; every other tag ends at its first ">".
_REST = re.compile(r"""(?:[^>"']++|"(?:[^"<]*+|[^"]{0,2000}+)"|'(?:[^'<]*+|[^']{0,2000}+)')*+>""")
_NAMED = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_RAW_END = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style", "title", "textarea", "iframe", "noscript")}


def markup(html: str) -> Iterator[tuple[str, str, str, str]]:
    """The page as (text, slash, tag, attributes): each tag with the text before it, and what follows the last tag.

    Comments, declarations and the contents of scripts and the like are left out. Time is linear in the page's
    length however broken its markup is; a tag or comment without an end takes all that follows.
    """
    at, text = 0, []
    while found := _MARKUP.search(html, at):
        text.append(html[at:found.start()])
        comment, declared, slash, tag = found.groups()
        if comment or declared:
            mark = "-->" if comment else ">"
            end = html.find(mark, found.end())
            at = len(html) if end < 0 else end + len(mark)
            continue
        rest = _REST.match(html, found.end())
        end = rest.end() if rest else html.find(">", found.end()) + 1
        at, tag = end or len(html), tag.lower()
        yield unescape("".join(text)), slash, tag, html[found.end():at]
        text = []
        if not slash and tag in _RAW_END:
            close = _RAW_END[tag].search(html, at)
            at = close.start() if close else len(html)
    yield unescape("".join(text) + html[at:]), "", "br", ""


class _Lines:
    """Collects a page's lines, each with the number of its characters that count."""

    def __init__(self) -> None:
        self.lines: list[tuple[str, int]] = []
        self.pieces: list[str] = []
        self.open: list[str] = []
        self.counts: dict[str, int] = {}
        # Depths at which the outermost open furniture, article and link begin.
        self.furniture = self.article = self.link = None
        self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append((text, len(text) if self.article is not None else max(0, len(text) - self.linked)))
        self.pieces, self.linked = [], 0

    def add_text(self, text: str) -> None:
        if self.furniture is None and text:
            self.pieces.append(text)
            self.linked += len(text) if self.link is not None else 0

    def is_furniture(self, tag: str, attributes: str) -> bool:
        if tag in FURNITURE or (tag == "header" and self.article is None):
            return True
        names = {word.lower() for value in _NAMED.findall(attributes) for word in _NAME.findall(value)} if attributes else set()
        # The name of a page or an article may tell of furniture within it, as in "has-sidebar".
        return not names.isdisjoint(("comment", "comments") if tag in ("html", "body", *MAIN) else FURNITURE_NAMES)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag not in INLINE and self.furniture is None:
            self.end_line()
        if tag in VOID:
            return
        depth = len(self.open)
        if self.furniture is None and self.is_furniture(tag, attributes):
            self.end_line()
            self.furniture = depth
            if self.article is None:
                self.lines += [("", 0)] * WINDOW
        elif tag in LOOSE:
            return
        self.open.append(tag)
        self.counts[tag] = self.counts.get(tag, 0) + 1
        if self.furniture is None:
            if tag in MAIN and self.article is None:
                self.article = depth
            if tag == "a" and self.link is None:
                self.link = depth

    def end(self, tag: str) -> None:
        if self.furniture is None and tag not in INLINE:
            self.end_line()
        if not self.counts.get(tag):
            return
        closed = None
        while closed != tag:
            closed = self.open.pop()
            self.counts[closed] -= 1
        depth = len(self.open)
        self.furniture, self.article, self.link = (
            None if start is not None and depth <= start else start for start in (self.furniture, self.article, self.link))


def page_lines(html: str) -> list[tuple[str, int]]:
    """The lines of a page with the characters that count in each: all in an article, elsewhere those outside links."""
    page = _Lines()
    for text, slash, tag, attributes in markup(html):
        page.add_text(text)
        page.end(tag) if slash else page.start(tag, attributes)
    page.end_line()
    return page.lines


def main_text(lines: list[tuple[str, int]]) -> str:
    """The lines between the surge and dive points of the main stretches, newline-joined."""
    sizes = np.array([0] * WINDOW + [counted for _, counted in lines] + [0] * WINDOW)
    sums = np.convolve(sizes, np.ones(WINDOW, int), "valid")
    steps = np.diff((sums > 0).astype(int))
    surges, dives = np.flatnonzero(steps == 1) + 1, np.flatnonzero(steps == -1) + 1
    if not len(surges):
        return ""
    peaks = np.array([sums[a:b].max() for a, b in zip(surges, dives)])
    kept = []
    for surge, dive, peak in zip(surges, dives, peaks):
        if peak >= DENSE * peaks.max():
            # The first window above nothing ends with the stretch's first line, the last one begins with its last.
            kept += [text for text, _ in lines[surge - 1:dive - WINDOW] if text]
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Each page's id and url with ``text``, its main text, and ``n_chars``, the text's code points.

    White space inside a block becomes one space, character references are decoded, and blocks are joined by a newline.
    Null and empty pages have an empty text. One row per input row, whatever its id; other columns are left out.
    """
    ship_package(pages.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, texts, size = 0, [], 0
            for at, html in enumerate(batch.column(2), 1):
                texts.append(main_text(page_lines(html.as_py() or "")))
                size += len(texts[-1])
                if size > CHUNK_CHARS or at == batch.num_rows:
                    kept = [column.slice(first, len(texts)) for column in batch.columns[:2]]
                    yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], names=["id", "url", "text"])
                    first, texts, size = at, [], 0

    kinds = [pages.schema[c].dataType.simpleString() for c in (id_col, url_col)]
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    texts = named.mapInArrow(rows, f"id {kinds[0]}, url {kinds[1]}, text string")
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
