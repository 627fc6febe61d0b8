"""The main text of web pages, by scoring the tree of elements.

Menus, headers, footers, sidebars, notices, adverts, forms, comments and code
are cut by their tags, roles and class names. Forms and class names may also
belong to wrappers of the whole page or of the parts of its article, so these
cut only what holds neither the article nor most of the points.

Each paragraph earns points for its length and its commas, less for the share
of its text that is links. Its parent gets all points, the grandparent half,
further ancestors a third, a quarter and so on. The element with most points
holds the article; if an ``article`` or ``main`` element encloses it, that one
does, with its siblings. Without such an element, the article may go on in any
other part of the page. Parts beside the best element stay whatever their
length, unless over a third of their text is links and they earn less than a
fifth of its points.

White space inside a block of text becomes one space, blocks are joined by one
space in page order, and character references are decoded. Null and empty
pages, and pages without text, give an empty text. Each input row gives one
result row; ``page_id`` and ``url`` may be null or repeat.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
CUT = frozenset(
    "script style noscript template head title nav header footer aside button select textarea option dialog menu iframe object svg canvas audio video".split()
)
CUT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
CUT_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adbox adslot banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus "
    "footer form header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
FORMS = frozenset(("form", "fieldset"))
#: Elements that end an open paragraph or list item of the same kind.
SAME_ENDS = frozenset("li dt dd tr td th option".split())
WHOLE = frozenset(("article", "main"))
HEAD = frozenset("title meta link style script noscript template base".split())
#: Elements nested deeper than this hang on the one at this depth, as in browsers.
DEEPEST = 512


class _Page(HTMLParser):
    """Elements with their parents, and the blocks of text with their length, commas and links."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.cut = ["#page"], [-1], [False]
        self.doubts: dict[int, set[str]] = {}
        self.open = [0]
        self.links = 0
        self.blocks: list[tuple[int, str, int]] = []
        self.words: list[str] = []
        self.linked = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.open[-1], text, self.linked))
        self.words, self.linked = [], 0

    def _close(self, depth: int) -> None:
        self._end_block()
        del self.open[depth:]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Read ``<![...`` as a comment up to the next ``>`` or the end, as browsers do."""
        end = self.parse_bogus_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def _end_head(self) -> None:
        """Authors may leave out the end of the head; what can't be in it ends it."""
        if self.tags[self.open[-1]] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD:
            self._end_head()
        if tag == "br":
            self.words.append(" ")
        if tag == "a":
            self.links += 1
        if tag in VOID or (tag in INLINE and not _unwanted(tag, attrs) and not _doubtful(tag, attrs)):
            return
        self._end_block()
        if tag == "body":
            del self.open[1:]
        elif tag in SAME_ENDS and self.tags[self.open[-1]] in (tag, "p"):
            self._close(len(self.open) - 1)
        if self.tags[self.open[-1]] == "p" and tag not in INLINE:
            self._close(len(self.open) - 1)
        self.tags.append(tag)
        self.parents.append(self.open[min(len(self.open), DEEPEST) - 1])
        self.cut.append(self.cut[self.open[-1]] or _unwanted(tag, attrs))
        self.open.append(len(self.tags) - 1)
        if doubts := _doubtful(tag, attrs):
            self.doubts[self.open[-1]] = doubts

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.cut[self.open[-1]]:
            self.words.append(data)
            self.linked += len(data) if self.links else 0


def _unwanted(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in CUT:
        return True
    for name, value in attrs:
        value = (value or "").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in CUT_ROLES):
            return True
        if name == "style" and re.search(r"display\s*:\s*none", value):
            return True
    return False


def _doubtful(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """The marks of an element that speak for cutting it, unless it wraps the article."""
    marks = {"<form>"} if tag in FORMS else set()
    for name, value in attrs:
        if name in ("class", "id") and tag not in WHOLE and tag not in ("html", "body"):
            marks |= CUT_NAMES.intersection(re.split("[^a-z]+", (value or "").lower()))
        elif name == "role" and (value or "").lower() == "form":
            marks.add("<form>")
    return marks


def _cut(page: _Page, earned: list[float]) -> list[bool]:
    """Whether each element is cut for its marks or lies in one that is.

    An element stays if it holds the article, which is the innermost ``article``
    or ``main`` with most points, or most of the points around it. Parts of an
    article often share a mark, so elements with the same mark also count
    together. Beside an article, only text of over ten times its points stays.
    """
    held = [0.0] * len(page.tags)
    for (element, _, _), points in zip(page.blocks, earned):
        held[element] += points
    for element in range(len(held) - 1, 0, -1):  # parents come before their children
        held[page.parents[element]] += held[element]

    def above(element: int) -> Iterator[int]:
        while (element := page.parents[element]) >= 0:
            yield element

    whole = [i for i, tag in enumerate(page.tags) if tag in WHOLE and held[i]]
    outer = {up for i in whole for up in above(i)}
    article = max((i for i in whole if i not in outer), key=lambda i: held[i], default=0)
    around = {article, *above(article)}
    inside = [False] * len(page.tags)
    for i in range(1, len(inside)):
        inside[i] = page.parents[i] == article or inside[page.parents[i]]

    def most(elements: list[int]) -> bool:
        points = sum(held[i] for i in elements)
        if inside[elements[0]]:
            return points * 2 > held[article]
        return not around.isdisjoint(elements) or (points * 2 > held[0] and points > 10 * held[article])

    alike: dict[tuple[str, bool], list[int]] = {}
    for i, marks in page.doubts.items():
        for mark in marks if held[i] else ():
            alike.setdefault((mark, inside[i]), []).append(i)
    void = set()
    for key, elements in alike.items():
        wrappers = {up for i in elements for up in above(i)}
        if most([i for i in elements if i not in wrappers]):
            void.add(key)
    cut = [False] * len(page.tags)
    for i in range(1, len(cut)):
        marks = page.doubts.get(i, ())
        cut[i] = cut[page.parents[i]] or (any((mark, inside[i]) not in void for mark in marks) and not most([i]))
    return cut


def main_text(html: str | None) -> str:
    """The article of one page."""
    if not html:
        return ""
    page = _Page(html)
    if not page.blocks:
        return ""
    earned = [(1 + len(text) / 100 + text.count(",")) * max(0.0, 1 - linked / len(text)) for _, text, linked in page.blocks]
    if page.doubts:
        cut = _cut(page, earned)
        left = [not cut[element] for element, _, _ in page.blocks]
        page.blocks, earned = list(compress(page.blocks, left)), list(compress(earned, left))
    points = [0.0] * len(page.tags)
    for (element, _, _), gain in zip(page.blocks, earned):
        up = page.parents[element] if page.parents[element] >= 0 else element
        share = 1
        while up >= 0:
            points[up] += gain / share
            up, share = page.parents[up], share + 1
    best = max(range(len(points)), key=lambda i: points[i])
    up = best
    while up >= 0:
        best = up if page.tags[up] in WHOLE else best
        up = page.parents[up]

    beside, up = {page.parents[best]}, page.parents[best]
    while up >= 0 and page.tags[best] not in WHOLE:
        up = page.parents[up]
        beside.add(up)

    def part_of(at: int, element: int) -> tuple[int, int] | None:
        """The part of the page that a block lies in; a block right between parts is one of its own."""
        if element != best and element in beside:
            return element, at
        while element >= 0:
            if element == best or page.parents[element] in beside:
                return element, -1
            element = page.parents[element]
        return None

    parts = [part_of(at, element) for at, (element, _, _) in enumerate(page.blocks)]
    size, links = Counter(), Counter()
    for part, (_, text, linked) in zip(parts, page.blocks):
        size[part] += len(text)
        links[part] += linked

    def stays(part: tuple[int, int] | None) -> bool:
        if part is None or part[0] == best:
            return part is not None
        return links[part] * 3 <= size[part] or (part[1] < 0 and points[part[0]] * 5 >= points[best])

    return " ".join(text for part, (_, text, _) in zip(parts, page.blocks) if stays(part))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` of every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(h.as_py()) for h in part.column("html")]
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
