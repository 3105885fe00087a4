"""The main text of web pages from parser events and smoothed text-to-tag ratios.

One pass of the standard library's streaming parser cuts a page into lines, one per block element.
Parts that never belong to an article (menus, forms, adverts and the like) are left out as their
events arrive. Names can mislead: a layout wrapper may be called "no-sidebar", and a section of an
article "related work". So a part left out by name that turns out to hold the article, or to read like
one, is kept, and the page is read again.

A line's ratio is its text length per tag. The ratios are smoothed with a Gaussian, so short paragraphs
between long ones rise and lone lines between links sink, and lines above one standard deviation form
the content clusters. The element that holds the clusters is the article. If the page marks it as
such, all of its lines are kept; else long runs of lines outside the clusters go, as lists of links may
lie between them. A heading or a short line is no such run.

All bookkeeping is a step up the tree of elements, so time grows with the page, however deep it nests.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ingot.llm.text import fields, map_texts

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small "
                   "span strike strong sub sup time tt u var".split())
#: Elements that hold no article text.
SKIPPED = frozenset("aside button canvas dialog footer form head header iframe menu nav noscript object script "
                    "select style svg template textarea title".split())
CONTAINERS = frozenset("article body div html main section table td".split())
#: Words in a class, id or role that mark menus, sidebars, notices, adverts, shares and comments.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|header|masthead|menu|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|repl(?:y|ies)|"
    r"search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Names that may also belong to a part of the article itself. There, the ratio decides.
DOUBTFUL_NAMES = re.compile(
    r"(?:^|[\s_-])(?:banner|header|masthead|notices?|related|search|share|sharing|social|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Characters per tag from which a doubtful part reads like text, not like a list of links.
TEXT_RATIO = 15
#: Lines with a low ratio in a row, such as a title, an author and a date, that may still belong to the text.
SHORT_RUN = 3
SPREAD = 2.0

_STEPS = np.arange(-6, 7)
_GAUSSIAN = np.exp(-(_STEPS / SPREAD) ** 2 / 2)
_GAUSSIAN /= _GAUSSIAN.sum()


class _Lines(HTMLParser):
    """Collects lines as (text, tags, innermost open container)."""

    def __init__(self, wrappers: frozenset[int] = frozenset()):
        """``wrappers`` are elements, by number of their start tag, that are not left out by name."""
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.kinds, self.parents = [""], [0]  # of the containers; 0 is the page
        self.read = self.shown = 0  # characters outside elements skipped by tag, and outside all skipped ones
        self.named: dict[int, list[int]] = {}  # elements skipped by name: the next one around, characters, tags, articles
        self.inner: set[int] = set()
        self.doubtful: set[int] = set()
        self._wrappers = wrappers
        self._started = 0
        self._open: list[tuple[str, int]] = []
        self._count: Counter[str] = Counter()
        self._within = 0
        self._marks: list[tuple[int, int]] = []  # depth and number of skipped elements, 0 if by tag
        self._by_tag = 0
        self._text: list[str] = []
        self._tags = 0

    def flush(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append((text, self._tags, self._within))
            self._tags = 0
        self._text = []

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, number = self._open.pop()
            self._count[tag] -= 1
            if number:
                self._within = self.parents[number]
        while self._marks and self._marks[-1][0] >= depth:
            self._by_tag -= self._marks.pop()[1] == 0

    def _skip(self, tag: str, attrs) -> None:
        """Leave the element that starts now out, if its tag or its names say so."""
        article = self._count["article"] > 0
        if tag in SKIPPED and not (tag == "header" and article):
            self._marks.append((len(self._open), 0))
            self._by_tag += 1
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        if not names or tag in ("html", "body", "main") or self._started in self._wrappers or not SKIPPED_NAMES.search(names):
            return
        self.named[self._started] = [self._marks[-1][1] if self._marks else 0, 0, 0, 0]
        if article:
            self.inner.add(self._started)
            if not SKIPPED_NAMES.search(DOUBTFUL_NAMES.sub(" ", names)):
                self.doubtful.add(self._started)
        self._marks.append((len(self._open), self._started))

    def handle_starttag(self, tag, attrs):
        self._tags += 1
        self._started += 1
        if tag == "br":
            self._text.append(" ")
        if tag in VOID and tag != "hr":
            return
        if tag not in INLINE:
            self.flush()
            if self._open and self._open[-1][0] == "p":  # a block ends an open paragraph
                self._close(len(self._open) - 1)
        if tag == "hr":
            return
        before = len(self._marks)
        self._skip(tag, attrs)
        if self._marks and not self._by_tag:
            self.named[self._marks[-1][1]][2] += 1
            self.named[self._marks[-1][1]][3] += tag in ("article", "main")
        if tag in INLINE and len(self._marks) == before:
            return
        number = 0
        if tag in CONTAINERS:
            number = len(self.kinds)
            self.kinds.append(tag)
            self.parents.append(self._within)
            self._within = number
        self._open.append((tag, number))
        self._count[tag] += 1

    def handle_endtag(self, tag):
        self._tags += 1
        if tag not in INLINE:
            self.flush()
        if self._count[tag]:
            depth = len(self._open) - 1
            while self._open[depth][0] != tag:
                depth -= 1
            self._close(depth)

    def handle_data(self, data):
        if not self._marks:
            self._text.append(data)
        if not self._by_tag:
            size = len(data.strip())
            self.read += size
            if self._marks:
                self.named[self._marks[-1][1]][1] += size
            else:
                self.shown += size

    def inside(self, kinds: tuple[str, ...]) -> list[bool]:
        """Whether each container is one of ``kinds`` or lies in one."""
        found = [False]
        for kind, parent in zip(self.kinds[1:], self.parents[1:], strict=True):
            found.append(kind in kinds or found[parent])
        return found

    def wrappers(self) -> frozenset[int]:
        """Elements left out by name that are to be kept.

        They hold most of the page's text, or an article longer than what is shown; if an article stands
        outside them, only those within it count, so long comments below it stay out. Parts of an
        article with a doubtful name are kept if they read like text.
        """
        for n in sorted(self.named, reverse=True):  # inner elements add to those around them
            around, *sums = self.named[n]
            if around:
                self.named[around][1:] = [x + y for x, y in zip(self.named[around][1:], sums, strict=True)]
        inside = self.inside(("article",))
        article = any(inside[within] for _, _, within in self.lines)
        return frozenset(
            n for n, (_, size, tags, articles) in self.named.items()
            if (n in self.inner or not article) and (2 * size > self.read or articles and size > self.shown)
            or n in self.doubtful and size >= TEXT_RATIO * tags)


def _parsed(html: str) -> _Lines:
    wrappers: frozenset[int] = frozenset()
    while True:
        parser = _Lines(wrappers)
        parser.feed(html)
        parser.close()
        parser.flush()
        more = parser.wrappers() - wrappers
        if not more:
            return parser
        wrappers |= more


def _outside_lists(ratios: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Whether each line is outside the long runs of low ratios between or beside the content clusters."""
    low = ratios < TEXT_RATIO
    low[content] = False
    turns = np.flatnonzero(np.diff(low, prepend=False, append=False))
    kept = np.ones(len(ratios), bool)
    for start, end in turns.reshape(-1, 2):
        kept[start:end] = end - start <= SHORT_RUN
    return kept


def main_text(html: str | None) -> str:
    """The article's blocks, joined by an empty line; empty if there is none.

    White space within a block becomes one space. Null pages are empty.
    """
    parser = _parsed((html or "").replace("<![", "<!x["))  # such sections are comments in a page
    lines = parser.lines
    if not lines:
        return ""
    ratios = np.array([len(text) / max(1, tags) for text, tags, _ in lines])
    smooth = np.convolve(np.pad(ratios, len(_STEPS) // 2, mode="edge"), _GAUSSIAN, "valid")
    content = np.flatnonzero(smooth >= min(smooth.std(), smooth.max()))

    weight = [0] * len(parser.kinds)
    for i in content:
        weight[lines[i][2]] += len(lines[i][0])
    for n in range(len(weight) - 1, 0, -1):
        weight[parser.parents[n]] += weight[n]
    articles = [n for n, kind in enumerate(parser.kinds) if weight[n] and kind in ("article", "main")]
    if articles:
        best = max(articles, key=lambda n: (weight[n], parser.kinds[n] == "article", n))
    else:  # the smallest element with all of the content
        best = max(n for n, size in enumerate(weight) if size == weight[0])
    chosen = [n == best for n in range(len(weight))]
    for n in range(best + 1, len(weight)):
        chosen[n] = chosen[parser.parents[n]]
    kept_lines = np.ones(len(lines), bool) if articles else _outside_lists(ratios, content)
    chosen = [text for (text, _, within), kept in zip(lines, kept_lines, strict=True) if chosen[within] and kept]
    return "\n\n".join(chosen)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by its main ``text`` and that text's length ``n_chars``.

    Null and empty pages, and pages without text, give an empty text. Repeated rows are read alike;
    input columns named ``text`` or ``n_chars`` give way.
    """

    def extract(part: pa.RecordBatch) -> dict:
        texts = [main_text(x) for x in part.column("html").to_pylist()]
        return {"text": pa.array(texts, pa.string()), "n_chars": np.array([len(x) for x in texts], np.int64)}

    return map_texts(pages, extract, fields(("text", T.StringType()), ("n_chars", T.LongType())), text="html",
                     keep=[c for c in pages.columns if c != "html"])
