"""Main text of web pages, chosen by how much text there is per tag.

A streaming parser turns a page into lines, one per block of text, and counts
the tags that came with each.  Lines in navigation, notices, adverts, forms,
comments and the like are left out by their element.  Among the rest, the
ratio of text to tags, smoothed by a Gaussian over neighbouring lines, is split
into two clusters.  The article or main element around the high cluster is
content, or else the smallest region that holds all of it; every line there is
kept, short ones too.

Defined results: a NULL or empty page, or one without text, gives an empty
string; pages are read whole; unclosed elements end with their parent;
character references are decoded; repeated rows give equal texts; an empty
table gives an empty result.  Only the key, the columns asked for, and the text
are returned.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Elements that start a new line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot
th thead tr ul""".split())
#: Elements that never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never an article's.
OUTSIDE = frozenset("""aside button canvas datalist dialog footer form head iframe menu nav noscript object option script
select style svg template textarea title""".split())
#: Words in an element's class, id or role that mark it as outside the article.
MARKS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination
popup promo promoted related reply replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar
widget""".split())
#: Words that stand beside a mark in the names of containers, such as ``comments-area``.
CONTAINERS = frozenset("""area articles bar block box button buttons container content form inline inner items links list outer
panel posts section signup slot stories unit wrap wrapper""".split())
NAMES = MARKS | CONTAINERS
#: Elements whose ids are often made from the words of their own text.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 p".split())
#: Elements that hold an article's own header, unlike the page's.
ARTICLES = frozenset(("article", "main"))
#: Elements that divide a page into regions.
REGIONS = frozenset(("article", "body", "div", "main", "section"))
#: A new element of the key ends an open one of the value.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Gaussian weights of a line and its three neighbours on either side.
_BELL = [math.exp(-(d**2) / 2) for d in range(-3, 4)]
KERNEL = [w / sum(_BELL) for w in _BELL]

_WORDS = re.compile(r"[a-z]+")


def marks_of(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Whether an element's class, id or role has a name that is a mark, and whether one only has a mark among other words.

    ``sidebar`` and ``comments-area`` are marks.  ``has-sidebar`` and
    ``nav-open`` may stand on a wrapper around everything, and ids like
    ``related-work`` come from headings.
    """
    if tag in ("html", "body", *ARTICLES):
        return False, False
    names = [_WORDS.findall(n) for name, value in attrs if value and (name in ("class", "role") or (name == "id" and tag not in TITLED)) for n in value.lower().split()]
    hinted = [words for words in names if not MARKS.isdisjoint(words)]
    marked = any(NAMES.issuperset(words) for words in hinted)
    return marked, bool(hinted) and not marked and tag != "section"


@dataclass
class Line:
    """One block's text, the tags seen with it, the regions it lies in, innermost last, its outermost article or main element,
    and how many elements around it hint that it is no content."""

    text: str
    tags: int
    regions: list[int]
    article: int | None
    hints: int


class LineParser(HTMLParser):
    """Collects the lines of a page outside excluded elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, int, int]] = []  # name, excluded, number, hints
        self.parts: list[str] = []
        self.tags = self.numbered = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed; counting them would take a tenth of the time."""
        return j

    def _end_line(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            regions = [number for name, _, number, _ in self.open if name in REGIONS]
            article = next((number for name, _, number, _ in self.open if name in ARTICLES), None)
            self.lines.append(Line(text, max(1, self.tags), [0, *regions], article, self.open[-1][3] if self.open else 0))
            self.tags = 0
        self.parts = []

    def _excluded(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self._end_line()
            if any(entry[0] == "p" for entry in self.open[-3:]):
                self._close("p")
            for other in CLOSES.get(tag, ()):
                if self.open and self.open[-1][0] == other:
                    self._close(other)
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        in_article = any(entry[0] in ARTICLES for entry in self.open)
        marked, hinted = marks_of(tag, attrs) if attrs else (False, False)
        excluded = self._excluded() or marked or tag in OUTSIDE or (tag == "header" and not in_article)
        if tag == "main":  # the page's content, whatever the elements around it are called
            excluded = any(entry[0] in OUTSIDE for entry in self.open)
        self.numbered += 1
        self.open.append((tag, excluded, self.numbered, (self.open[-1][3] if self.open else 0) + (hinted and not in_article)))

    def _close(self, tag: str) -> None:
        """Ends the innermost open element of that name, with everything opened inside it."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._end_line()
                del self.open[at:]
                return

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS or tag in OUTSIDE:
            self._close(tag)
        elif self.open and self.open[-1][0] == tag:
            self.open.pop()

    def handle_data(self, data: str) -> None:
        if not self._excluded():
            self.parts.append(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def smoothed(values: list[float]) -> list[float]:
    """Gaussian averages over neighbouring lines; the first and last line stand for those beyond."""
    reach = len(KERNEL) // 2
    padded = values[:1] * reach + values + values[-1:] * reach
    return [sum(map(mul, KERNEL, padded[i:i + len(KERNEL)])) for i in range(len(values))]


def threshold(values: list[float]) -> float:
    """The border between the two clusters of the values: halfway between their means."""
    border = (min(values) + max(values)) / 2
    while True:
        low, high = [v for v in values if v < border], [v for v in values if v >= border]
        moved = (sum(low) / len(low) + sum(high) / len(high)) / 2 if low else border
        if abs(moved - border) <= 1e-9 * abs(border):
            return border
        border = moved


def content_lines(lines: list[Line]) -> list[bool]:
    """Which lines lie in an article around a line of the high text-to-tag cluster, or in the region common to that cluster.

    Where a page marks its article, dense regions beside it are kept as they are.
    """
    density = smoothed([len(line.text) / line.tags for line in lines])
    border = threshold(density)
    dense = [line for line, value in zip(lines, density, strict=True) if value >= border]
    if any(line.article is not None for line in dense):
        chosen = {line.regions[-1] if line.article is None else line.article for line in dense}
    else:
        # Regions are numbered in page order, so the innermost common one has the highest number.
        chosen = {max(set(dense[0].regions).intersection(*(line.regions for line in dense)))}
    return [not chosen.isdisjoint(line.regions) for line in lines]


def least_hinted(lines: list[Line]) -> list[Line]:
    """The lines with the fewest hints against them that hold half of the text or more.

    A hint on a wrapper counts for all lines alike, one on a notice only for its own.
    """
    half = sum(len(line.text) for line in lines) / 2
    for most in sorted({line.hints for line in lines}):
        kept = [line for line in lines if line.hints <= most]
        if sum(len(line.text) for line in kept) >= half:
            return kept
    return []


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by line feeds."""
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    lines = least_hinted(parser.lines)
    return "\n".join(line.text for line, keep in zip(lines, content_lines(lines), strict=True) if keep) if lines else ""


def extract_main_text(pages: DataFrame, key: str = "page_id", html_col: str = "html", carry: tuple[str, ...] = ("url",)) -> DataFrame:
    """Per page: the key, the carried columns, ``text`` and ``n_chars``."""
    kept = [key, *carry]
    schema = StructType([*(StructField(f"c{i}", pages.schema[c].dataType) for i, c in enumerate(kept)), StructField("text", StringType())])

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = pa.array([main_text(h.as_py()) for h in part.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], schema.names)

    read = pages.select(*(F.col(c).alias(f"c{i}") for i, c in enumerate(kept)), F.col(html_col).alias("html"))
    made = read.mapInArrow(extract, schema)
    return made.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(kept)), "text", F.length("text").cast("long").alias("n_chars"))
