"""Main text of web pages, found by how much text there is for each tag.

A page is read as a stream of parser events and cut into lines at the borders
of its blocks. Prose has many characters for each tag, menus and link lists have
few. The ratios are smoothed along the page, so that a short sentence between
long paragraphs counts as prose, and lines above the threshold form clusters.
The smallest part of the page that holds the clusters is its main region. All
lines of the region are kept, however short, except those in parts that announce
themselves as something else, such as menus, adverts or comments.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.store import read_table

SPREAD = 1.0  # standard deviation of the smoothing, in lines
REACH = 3  # lines on either side that take part in it

#: Elements that never hold text of the page.
SILENT = set("script style noscript template head title iframe object svg math canvas audio video select textarea button datalist".split())
#: Elements that hold something other than the article.
ASIDE = set("nav aside footer form dialog menu search".split()) | SILENT
#: Elements that sit inside a line and do not end it.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter output progress q "
    "ruby rb rp rt rtc s samp small span strike strong sub sup time tt u var wbr br".split()
)
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that only cut lines, as their end tags are often left out.
LINES = set("p li dt dd h1 h2 h3 h4 h5 h6 tr thead tbody tfoot caption".split())
#: Cells, which share the line of their row.
CELLS = {"td", "th"}
#: Roles, and words in class names and ids, of parts that are not the article.
ASIDE_ROLES = set("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split())
ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice notices alert popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead "
    "comment comments disqus replies related recommended share sharing social newsletter subscribe signup login".split()
)
ARTICLE = {"article", "main"}
NEVER_ASIDE = ARTICLE | {"html", "body"}


class _Part:
    """An element that may hold lines of text."""

    __slots__ = ("name", "parent", "depth", "aside", "hinted", "wraps", "in_article", "unwanted")

    def __init__(self, name: str, parent: _Part | None, aside: bool = False, hinted: bool = False):
        self.name, self.parent = name, parent
        self.aside, self.hinted = aside, hinted  # by the element's kind, by its attributes
        self.depth = parent.depth + 1 if parent else 0
        self.in_article = name in ARTICLE or (parent is not None and parent.in_article)
        self.wraps = False  # whether an article starts inside
        self.unwanted = False


def _hinted(attributes: dict[str, str | None]) -> bool:
    if "hidden" in attributes or (attributes.get("aria-hidden") or "").lower() == "true":
        return True
    if (attributes.get("role") or "").lower() in ASIDE_ROLES:
        return True
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()
    return not ASIDE_WORDS.isdisjoint(re.split(r"[\s_-]+", names))


class _Lines(HTMLParser):
    """Collects a page's lines: text, number of tags, and the part of the page they stand in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.part = _Part("page", None)
        self.parts = [self.part]  # those around others come first
        self.open: Counter[str] = Counter()
        self.text: list[str] = []
        self.tags = 0
        self.lines: list[tuple[str, int, _Part]] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.part))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in INLINE or tag in CELLS:
            if tag == "br" or tag in CELLS:
                self.text.append(" ")
            return
        self.end_line()
        if tag in VOID or tag in LINES:
            return
        if tag in ARTICLE:
            around = self.part
            while around and not around.wraps:
                around.wraps, around = True, around.parent
        # A page has a header, but so has an article: its own holds the headline.
        aside = tag in ASIDE or (tag == "header" and not self.part.in_article)
        self.part = _Part(tag, self.part, aside, tag not in NEVER_ASIDE and _hinted(dict(attrs)))
        self.parts.append(self.part)
        self.open[tag] += 1

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in INLINE or tag in CELLS:
            return
        self.end_line()
        while self.open[tag]:  # also ends elements inside that were left open
            ended, self.part = self.part.name, self.part.parent
            self.open[ended] -= 1
            if ended == tag:
                break

    def handle_data(self, data):
        self.text.append(data)

    def wanted(self) -> list[tuple[str, int, _Part]]:
        """Lines outside menus, adverts and the like.

        A class name does not count on an element that wraps the article, such as
        a page layout "with-sidebar".
        """
        for part in self.parts:
            around = part.parent is not None and part.parent.unwanted
            part.unwanted = around or part.aside or (part.hinted and not part.wraps)
        return [line for line in self.lines if not line[2].unwanted]


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Weighted means over neighbouring lines, by a Gaussian curve that is cut off at the ends."""
    curve = np.exp(-0.5 * (np.arange(-REACH, REACH + 1) / SPREAD) ** 2)
    middle = slice(REACH, REACH + len(ratios))
    return np.convolve(ratios, curve)[middle] / np.convolve(np.ones(len(ratios)), curve)[middle]


def _around_both(a: _Part, b: _Part) -> _Part:
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
    return a


def _main_region(lines: list[tuple[str, int, _Part]]) -> _Part:
    """The smallest part of the page that holds all clusters of prose."""
    ratios = smoothed(np.array([len(text) / max(1, tags) for text, tags, _ in lines]))
    # The largest value always passes, so that there is a cluster in any case.
    prose = ratios >= min(ratios.std(), ratios.max())
    region = reduce(_around_both, (part for (_, _, part), inside in zip(lines, prose, strict=True) if inside))
    # A headline often stands beside the paragraphs, within the same article.
    while region.in_article and region.name not in ARTICLE:
        region = region.parent
    return region


def main_text(html: str) -> str:
    """The blocks of a page's main region in page order, one to a line; empty if it has no text."""
    page = _Lines()
    # Conditional sections (<![if ...]>) are comments to a browser, but stop this parser.
    page.feed(html.replace("<![", "<!"))
    page.close()
    page.end_line()
    lines = page.wanted()
    if not lines:
        return ""
    inside = {_main_region(lines)}
    inside.update(part for part in page.parts if part.parent in inside)
    return "\n".join(text for text, _, part in lines if part in inside)


def extracted(html: Column) -> Column:
    """The main text of each page; null counts as an empty page."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in pages), pa.string())

    return texts(F.coalesce(html, F.lit("")))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the main text of column ``html`` as ``text`` and its length as ``n_chars``.

    All rows stay, repeated ones too. A page that is null, empty or without text
    gets an empty text. Texts are whole, however long. Columns named ``text`` or
    ``n_chars`` are replaced; all others stay as they are.
    """
    return pages.withColumn("text", extracted(F.col(html))).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html")).drop("html")
