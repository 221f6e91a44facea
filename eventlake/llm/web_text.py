"""Main text of web pages: a tree-structured graphical model over the elements of a page."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.labelled_pages import LABELLED_PAGES

PARTS = ("frame", "main", "other")
MAIN = PARTS.index("main")
SIZE = range(len(PARTS))
# Added to every count, so that what the labelled pages do not show stays possible.
UNSEEN = 0.03

# Elements that stand within a line; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr"
    # Formulas.
    " math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot msub msup msubsup munder mover munderover mfenced"
    " mstyle mpadded mphantom menclose mtable mtr mtd".split()
)
# Elements whose text is never part of a page's words.
SILENT = frozenset(
    "annotation annotation-xml audio button canvas datalist embed head iframe noscript object option script select style svg template"
    " textarea title video".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening element on the left ends an open one on the right.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
# An end tag or an implied end does not reach past these.
BARRIERS = frozenset("table ul ol dl article section main aside nav div form td th".split())


class _Element:
    __slots__ = ("tag", "parent", "names", "part", "words", "linked")

    def __init__(self, tag: str, parent: int, names: list[str], part: str | None):
        self.tag, self.parent, self.names, self.part = tag, parent, names, part
        self.words = self.linked = 0


class PageTree(HTMLParser):
    """Block elements of a page, parents first, and its blocks of text as (element, text).

    The first element stands for the page's body, whether or not it is marked up.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("page", -1, [], None)]
        self.blocks, self._open, self._text = [], [0], []
        self._silent, self._links = [], 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.blocks.append((self._open[-1], text))

    def _close_to(self, depth: int) -> None:
        self._end_block()
        del self._open[depth:]

    def _find_open(self, tags: Iterable[str], barriers: Iterable[str]) -> int | None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.elements[self._open[depth]].tag
            if tag in tags:
                return depth
            if tag in barriers:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            self._silent.clear()
            self.elements[0].part = dict(attrs).get("data-part") or self.elements[0].part
            return
        if self._silent:
            if tag in SILENT and tag not in VOID:
                self._silent.append(tag)
            return
        if tag == "br":
            self._text.append(" ")
        elif tag == "a":
            self._links = 1
        elif tag in SILENT:
            if tag not in VOID:
                self._silent.append(tag)
        elif tag not in INLINE:
            self._end_block()
            self._links = 0
            depth = self._find_open({"p"} | ENDS.get(tag, set()), BARRIERS - ENDS.get(tag, set()))
            while depth:
                self._close_to(depth)
                depth = self._find_open({"p"} | ENDS.get(tag, set()), BARRIERS - ENDS.get(tag, set()))
            if tag not in VOID:
                marks = dict(attrs)
                names = " ".join(marks.get(key) or "" for key in ("class", "id", "role")).lower()
                self.elements.append(
                    _Element(tag, self._open[-1], re.findall("[a-z]+", names), marks.get("data-part"))
                )
                self._open.append(len(self.elements) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self._silent:
            if tag in self._silent:
                del self._silent[self._silent.index(tag) :]
        elif tag == "a":
            self._links = 0
        elif tag not in INLINE:
            depth = self._find_open({tag}, ())
            if depth:
                self._close_to(depth)

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._text.append(data)
            words = len(data.split())
            element = self.elements[self._open[-1]]
            element.words += words
            element.linked += words * self._links


def evidence(element: _Element) -> list[str]:
    """What an element shows beside its tag: its names, how much text it holds and how much of that is links."""
    seen = [f".{name}" for name in set(element.names)]
    seen.append("words " + ("0" if not element.words else "1" if element.words < 8 else "8"))
    if element.words:
        seen.append("links " + ("few" if 2 * element.linked < element.words else "most"))
    return seen


class PartModel:
    """Potentials of elements and of parent-child pairs, counted on labelled pages."""

    def __init__(self, pages: Iterable[str]):
        shown, pairs, tags, parts = Counter(), Counter(), Counter(), Counter()
        for page in pages:
            labels = []
            for element in PageTree(page).elements:
                above = labels[element.parent] if element.parent >= 0 else None
                label = PARTS.index(element.part) if element.part else above or 0
                labels.append(label)
                parts[label] += 1
                tags[element.tag, label] += 1
                pairs[element.tag, above, label] += 1
                shown.update((item, label) for item in evidence(element))
        self.shown = {
            item: [(shown[item, part] + UNSEEN) / (parts[part] + 2 * UNSEEN) for part in SIZE] for item, _ in shown
        }
        # A tag not seen below some part falls back on how often the tag is in each part, an unknown tag on all.
        of_tag = {tag: _scaled([tags[tag, part] + UNSEEN for part in SIZE]) for tag, _ in tags}
        self.pair = {
            (tag, above): _scaled([pairs[tag, above, part] + UNSEEN * share for part, share in enumerate(of_tag[tag])])
            for tag in of_tag
            for above in (None, *SIZE)
        }
        everywhere = Counter()
        for (_, above, part), number in pairs.items():
            everywhere[above, part] += number
        self.any_pair = {above: _scaled([everywhere[above, part] + UNSEEN for part in SIZE]) for above in (None, *SIZE)}

    def main_marginals(self, elements: list[_Element]) -> list[float]:
        """Probability of each element to belong to the main text, by sum-product up and down the tree."""
        belief = []
        for element in elements:
            own = [1.0] * len(PARTS)
            for item in evidence(element):
                if item in self.shown:
                    own = [x * y for x, y in zip(own, self.shown[item])]
            belief.append(_scaled(own))
        links = [[self.pair.get((e.tag, above), self.any_pair[above]) for above in SIZE] for e in elements]
        upward = [None] * len(elements)
        for k in range(len(elements) - 1, 0, -1):
            upward[k] = _scaled([sum(x * y for x, y in zip(row, belief[k])) for row in links[k]])
            above = elements[k].parent
            belief[above] = _scaled([x * y for x, y in zip(belief[above], upward[k])])
        belief[0] = _scaled([x * y for x, y in zip(belief[0], self.pair[elements[0].tag, None])])
        for k in range(1, len(elements)):
            outside = [x / y for x, y in zip(belief[elements[k].parent], upward[k])]
            downward = [sum(x * row[part] for x, row in zip(outside, links[k])) for part in SIZE]
            belief[k] = _scaled([x * y for x, y in zip(belief[k], downward)])
        return [x[MAIN] for x in belief]


def _scaled(values: list[float]) -> list[float]:
    total = math.fsum(values)
    return [max(x / total, 1e-30) for x in values]


def main_text(html: str, model: PartModel) -> str:
    """The blocks of the page's main part, in page order, one per line."""
    tree = PageTree(html)
    chances = model.main_marginals(tree.elements)
    return "\n".join(text for element, text in tree.blocks if chances[element] >= 0.5)


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    keep: Iterable[str] = ("page_id", "url"),
    labelled_pages: Iterable[str] = LABELLED_PAGES,
) -> DataFrame:
    """Extract the article of each page without menus, adverts, comments and other surroundings.

    Returns a row per page: the columns ``keep`` and ``text``.  The model is
    trained on ``labelled_pages``, whose elements carry ``data-part`` marks; it
    is small and goes to every task.  Character references are decoded, white
    space inside a block becomes one space, and blocks are joined by line
    feeds.  A page that is null, empty or has no main part gives an empty
    text; broken markup is read as browsers do, as far as it matters here;
    repeated rows are repeated, and an empty table gives no rows.
    """
    model = PartModel(labelled_pages)

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html or "", model) for html in batch], dtype=object)

    extract = F.pandas_udf(texts, "string")
    return pages.select(*keep, extract(F.col(html_column)).alias("text"))
