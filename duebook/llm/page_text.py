"""Main text of web pages, from flat text blocks classified by a small decision tree.

A page is read as a row of text blocks. Each is described by its number of
words and its link density, those of the blocks before and after it, whether
it is a heading or a paragraph, and where it stands: inside the page's main element, outside it, or under an
element that names a menu, an advert, a form or the like. Where most of the
page's text lies decides whether such a name or a main element is believed.
A decision tree grown from the labelled blocks below tells main text from the
rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled blocks: words, link density, the same of the block before and of the one after, place, role, main text or not.
#: Place: 1 inside the main element, 0 on a page without one, -1 outside it, -2 under an element that names another purpose.
#: Role: 2 a heading, 1 a paragraph, 0 any other block.
LABELLED_BLOCKS = (
    (8, 0.0, 0, 0.0, 90, 0.0, 1, 2, True),
    (1, 0.0, 90, 0.0, 60, 0.0, 1, 2, True),
    (2, 0.0, 1, 0.0, 1, 0.0, 1, 0, True),
    (5, 0.0, 4, 0.0, 6, 0.0, 1, 0, True),
    (6, 0.0, 5, 0.0, 0, 0.0, 1, 1, True),
    (7, 0.0, 0, 0.0, 7, 0.0, 1, 1, True),
    (7, 0.0, 7, 0.0, 3, 1.0, 1, 0, True),
    (5, 0.0, 90, 0.0, 2, 0.0, 1, 1, True),
    (6, 0.2, 3, 1.0, 60, 0.0, 1, 0, True),
    (9, 0.0, 9, 0.0, 2, 1.0, 1, 1, True),
    (120, 0.0, 2, 0.0, 0, 0.0, 1, 0, True),
    (60, 0.1, 40, 0.0, 3, 0.0, 1, 1, True),
    (15, 0.3, 60, 0.0, 40, 0.0, 1, 1, True),
    (4, 1.0, 60, 0.0, 45, 0.1, 1, 1, True),
    (8, 1.0, 0, 0.0, 60, 0.0, 1, 2, True),
    (3, 1.0, 0, 0.0, 9, 0.0, 1, 2, True),
    (4, 1.0, 3, 1.0, 80, 0.0, 1, 2, True),
    (9, 1.0, 1, 0.0, 11, 1.0, 1, 0, True),
    (11, 1.0, 9, 1.0, 7, 1.0, 1, 0, True),
    (7, 1.0, 11, 1.0, 0, 0.0, 1, 0, True),
    (6, 0.8, 7, 1.0, 6, 1.0, 1, 0, True),
    (60, 0.0, 6, 1.0, 50, 0.0, 1, 1, True),
    (40, 0.0, 3, 1.0, 0, 0.0, 1, 1, True),
    (2, 0.0, 3, 1.0, 5, 0.0, 1, 1, True),
    (3, 0.0, 2, 1.0, 2, 1.0, 1, 0, True),
    (2, 0.0, 3, 1.0, 0, 0.0, 1, 1, True),
    (4, 0.0, 60, 0.0, 3, 1.0, 1, 0, True),
    (30, 0.0, 2, 1.0, 3, 1.0, 1, 0, True),
    (3, 1.0, 50, 0.0, 2, 1.0, 1, 0, False),
    (2, 1.0, 3, 1.0, 2, 1.0, 1, 0, False),
    (2, 1.0, 2, 1.0, 0, 0.0, 1, 0, False),
    (3, 1.0, 2, 1.0, 70, 0.0, 1, 0, False),
    (9, 0.0, 0, 0.0, 80, 0.0, 0, 2, True),
    (3, 0.0, 2, 1.0, 30, 0.0, 0, 2, True),
    (6, 1.0, 2, 1.0, 60, 0.0, 0, 2, True),
    (80, 0.0, 9, 0.0, 55, 0.1, 0, 1, True),
    (55, 0.1, 80, 0.0, 4, 0.0, 0, 0, True),
    (30, 0.2, 70, 0.0, 65, 0.0, 0, 0, True),
    (4, 0.0, 55, 0.1, 70, 0.0, 0, 2, True),
    (70, 0.0, 4, 0.0, 5, 0.0, 0, 0, True),
    (22, 0.0, 3, 1.0, 24, 0.0, 0, 0, True),
    (21, 0.0, 21, 0.0, 2, 1.0, 0, 0, True),
    (18, 0.0, 60, 0.0, 1, 1.0, 0, 1, True),
    (25, 0.1, 30, 0.0, 0, 0.0, 0, 0, True),
    (14, 0.0, 40, 0.0, 3, 0.0, 0, 0, True),
    (2, 0.0, 60, 0.0, 70, 0.0, 0, 0, True),
    (2, 0.0, 60, 0.0, 30, 0.0, 0, 1, True),
    (2, 0.0, 2, 0.0, 40, 0.0, 0, 1, True),
    (3, 0.0, 2, 0.0, 2, 0.0, 0, 1, True),
    (2, 0.0, 25, 0.0, 0, 0.0, 0, 1, True),
    (6, 0.0, 2, 0.0, 2, 0.0, 0, 1, True),
    (5, 0.0, 2, 0.0, 0, 0.0, 0, 1, True),
    (6, 0.0, 2, 1.0, 8, 0.0, 0, 2, True),
    (2, 0.0, 25, 0.0, 3, 1.0, 0, 1, True),
    (3, 0.0, 4, 1.0, 50, 0.0, 0, 1, True),
    (30, 0.0, 2, 1.0, 25, 0.0, 0, 1, True),
    (50, 0.0, 3, 1.0, 0, 0.0, 0, 0, True),
    (90, 0.0, 4, 1.0, 2, 1.0, 0, 0, True),
    (24, 0.0, 0, 0.0, 3, 1.0, 0, 1, True),
    (5, 0.0, 3, 1.0, 4, 0.0, 0, 0, False),
    (6, 0.0, 5, 0.0, 0, 0.0, 0, 0, False),
    (4, 0.0, 60, 0.0, 0, 0.0, 0, 0, False),
    (3, 0.0, 3, 0.0, 2, 1.0, 0, 0, False),
    (7, 0.0, 2, 1.0, 2, 1.0, 0, 0, False),
    (4, 0.0, 2, 1.0, 3, 1.0, 0, 1, False),
    (5, 0.0, 3, 1.0, 0, 0.0, 0, 1, False),
    (1, 0.0, 60, 0.0, 2, 1.0, 0, 2, False),
    (3, 0.0, 2, 1.0, 2, 1.0, 0, 2, False),
    (2, 1.0, 0, 0.0, 2, 1.0, 0, 0, False),
    (3, 1.0, 2, 1.0, 60, 0.0, 0, 0, False),
    (25, 0.9, 3, 1.0, 20, 0.8, 0, 0, False),
    (40, 0.7, 25, 0.9, 6, 0.0, 0, 0, False),
    (8, 0.6, 60, 0.0, 3, 1.0, 0, 0, False),
    (2, 1.0, 0, 0.0, 2, 1.0, -1, 0, False),
    (9, 0.0, 3, 1.0, 8, 0.0, -1, 2, False),
    (60, 0.0, 9, 0.0, 8, 0.0, -1, 1, False),
    (45, 0.1, 70, 0.0, 0, 0.0, -1, 1, False),
    (120, 0.0, 80, 0.0, 60, 0.0, -1, 0, False),
    (2, 1.0, 0, 0.0, 2, 1.0, -2, 0, False),
    (12, 0.0, 2, 1.0, 9, 0.0, -2, 2, False),
    (70, 0.0, 80, 0.0, 60, 0.0, -2, 1, False),
    (50, 0.1, 70, 0.0, 90, 0.0, -2, 1, False),
    (1, 0.0, 60, 0.0, 1, 0.0, -2, 0, False),
)

#: Words in class, id or role names of elements that hold no main text.
OTHER_PURPOSES = frozenset(
    "ad adbox ads adsense adslot adunit advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer disqus footer form gdpr login menu menubar modal nav navbar navigation newsletter notice notices "
    "overlay pager pagination popup promo promotion recommended related reply replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Those whose text can outgrow the main text, so that its length says nothing about them.
SIDE_TEXTS = frozenset(
    "aside comment commentlist comments complementary consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr notice notices "
    "recommended related reply replies sidebar".split()
)
#: The same as other purposes, but only outside the main element, where they name the page's own head.
PAGE_HEADS = frozenset({"header", "masthead"})
#: Words that may stand beside these in a name, as in "site-footer"; any other word, as in "has-sidebar", gives it another sense.
NAME_PARTS = frozenset(
    "area article bar block bottom box button buttons container entry global group inner item items left links list main page panel "
    "post primary right section secondary site slot thread top wrap wrapper".split()
)
#: An element with more than this share of the page's text is a wrapper, whatever its name.
WRAPPER_SHARE = 0.8

_RAW_TEXT = "script|style"
_DROPPED = frozenset({"noscript", "template", "svg", "iframe", "object", "canvas", "title", "math", "audio", "video"})
_OTHER_TAGS = frozenset({"nav", "footer", "aside", "form", "button", "select", "textarea", "menu", "dialog", "label", "fieldset"})
_CONTAINERS = _OTHER_TAGS | {"article", "main", "header", "section", "div", "ul", "ol", "table", "td", "li", "dl", "figure", "span"}
_ROLES = {"p": 1} | {f"h{level}": 2 for level in range(1, 7)}
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW_TEXT})\b(?:.*?</(?P=raw)\s*>|.*\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?>\"[^\"]*\"|'[^']*'|[^>])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_NAME_WORD = re.compile(r"\d+x\d+|([A-Z]?[a-z]+|[A-Z]+)")  # sizes such as 300x250 are no words


@dataclass
class Block:
    """A run of text between block-level tags, and the number of the innermost element around it."""

    text: str
    words: int
    link_density: float
    place: int
    unlinked: int = 0
    element: int = -1
    role: int = 0


@dataclass
class _Element:
    """What an element's tag and names say of it; ``parent`` is the number of the element around it, or -1."""

    tag: str
    parent: int
    main: str
    other: bool
    side_text: bool
    page_head: bool


def _says(names: list[set[str]], purposes: frozenset[str]) -> bool:
    """Whether one of the names, taken as a whole, is that of such a purpose."""
    return any(words & purposes and words <= OTHER_PURPOSES | PAGE_HEADS | NAME_PARTS for words in names)


@dataclass
class _Reader:
    blocks: list[Block] = field(default_factory=list)
    elements: list[_Element] = field(default_factory=list)
    inside: int = -1
    parts: list[tuple[str, bool]] = field(default_factory=list)
    links: int = 0
    role: int = 0
    dropped: list[tuple] = field(default_factory=list)

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(t for t, _ in self.parts)).split())
        if text:
            words = len(text.split(" "))
            linked = min(words, sum(len(html.unescape(t).split()) for t, in_link in self.parts if in_link))
            self.blocks.append(Block(text, words, linked / words, -1, words - linked, self.inside, self.role))
        self.parts = []

    def start(self, tag: str, attributes: str) -> None:
        values = [next(filter(None, m.groups()), "") for m in _NAMED.finditer(attributes)]
        names = [{w.lower() for w in _NAME_WORD.findall(name) if w} for value in values for name in value.split()]
        main = tag if tag in ("article", "main") else "main" if {"main"} in names and "role" in attributes.lower() else ""
        other = tag in _OTHER_TAGS or _says(names, OTHER_PURPOSES)
        side_text = tag in SIDE_TEXTS or _says(names, SIDE_TEXTS)
        page_head = tag == "header" or _says(names, PAGE_HEADS)
        self.elements.append(_Element(tag, self.inside, main, other, side_text, page_head))
        self.inside = len(self.elements) - 1

    def end(self, tag: str) -> None:
        at = self.inside
        while at >= 0 and self.elements[at].tag != tag:
            at = self.elements[at].parent
        if at >= 0:
            self.inside = self.elements[at].parent

    def start_dropped(self, tag: str) -> None:
        """Remembers where the reader stands, to go back there if the element has an end tag."""
        self.dropped.append((tag, len(self.blocks), self.parts, len(self.parts), self.inside, self.links))

    def end_dropped(self, tag: str) -> None:
        for i in range(len(self.dropped) - 1, -1, -1):
            if self.dropped[i][0] == tag:
                _, blocks, self.parts, parts, self.inside, self.links = self.dropped[i]
                del self.dropped[i:], self.blocks[blocks:], self.parts[parts:]
                return

    def set_places(self) -> None:
        """Each block's place, once it is known how many unlinked words every element holds.

        A form, or an element named like a menu or a banner, that holds nearly
        all of the page's text is only a wrapper. Inside other purposes, <main> is
        still the main element, and so is an <article> longer than all text
        outside them. Text outside the main elements is judged like that of a
        page without one if it is longer than each of them.
        """
        held, whole = [0] * len(self.elements), 0
        for block in self.blocks:
            if block.element >= 0:
                held[block.element] += block.unlinked
            else:
                whole += block.unlinked
        for at in range(len(self.elements) - 1, -1, -1):
            element = self.elements[at]
            if element.side_text:
                continue
            if element.parent >= 0:
                held[element.parent] += held[at]
            else:
                whole += held[at]

        def places(least: float) -> list[int]:
            found: list[int] = []
            for element, words in zip(self.elements, held, strict=True):
                place = found[element.parent] if element.parent >= 0 else -1
                wrapper = not element.side_text and words > WRAPPER_SHARE * whole
                if (element.other or (element.page_head and place < 1)) and not wrapper:
                    place = -2
                elif element.main and (place != -2 or element.main == "main" or words > least):
                    place = 1
                found.append(place)
            return [*found, -1]  # the last one is for blocks outside all elements

        found = places(float("inf"))
        found = places(sum(b.unlinked for b in self.blocks if found[b.element] != -2))
        mains = [(held[i], e.main) for i, e in enumerate(self.elements) if found[i] == 1 and found[e.parent] != 1]
        outside = sum(b.unlinked for b in self.blocks if found[b.element] == -1)
        unmarked = 0 if outside > max(mains, default=(-1, ""))[0] else -1
        marked = 1 if outside <= sum(words for words, _ in mains) or any(main == "main" for _, main in mains) else 0
        for block in self.blocks:
            block.place = {-1: unmarked, 1: marked}.get(found[block.element], -2)


def read_blocks(page: str | None) -> list[Block]:
    """The text blocks of a whole page in order, without scripts, styles, comments and the page's head.

    Unclosed and unopened elements are allowed; a page cut off inside a tag loses only that tag. Of the elements left
    out, only an unclosed script or style, whose content is no markup, reaches to the end of the page.
    """
    reader, at, page = _Reader(), 0, page or ""
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            reader.parts.append((page[at : m.start()], reader.links > 0))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in _DROPPED:
            if m["close"]:
                reader.end_dropped(tag)
            elif not m["attributes"].endswith("/"):
                reader.start_dropped(tag)
            continue
        if tag not in _INLINE:
            reader.end_block()
            reader.role = 0 if m["close"] else _ROLES.get(tag, 0)
        elif tag == "br":
            reader.parts.append((" ", reader.links > 0))
        if tag == "a":
            reader.links = 0 if m["close"] else 1
        elif tag in _CONTAINERS:
            if m["close"]:
                reader.end(tag)
            elif not m["attributes"].endswith("/"):
                reader.start(tag, m["attributes"])
    if at < len(page):
        reader.parts.append((page[at:], reader.links > 0))
    reader.end_block()
    reader.set_places()
    return reader.blocks


def grow_tree(rows: list[tuple]) -> tuple | bool:
    """A decision tree over rows whose last value is the label: (column, limit, up to it, above it), or the label.

    Each split is the one with the lowest Gini impurity; the first column and the lowest limit win a tie.
    """
    labels = [r[-1] for r in rows]
    if len(set(labels)) == 1:
        return labels[0]

    def impurity(part: list[tuple]) -> float:
        share = sum(r[-1] for r in part) / len(part)
        return len(part) * share * (1 - share)

    splits = []
    for column in range(len(rows[0]) - 1):
        values = sorted({r[column] for r in rows})
        for low, high in zip(values, values[1:], strict=False):
            limit = (low + high) / 2
            parts = [r for r in rows if r[column] <= limit], [r for r in rows if r[column] > limit]
            splits.append((round(sum(map(impurity, parts)), 9), column, limit, parts))
    if not splits:
        return sum(labels) * 2 >= len(labels)
    _, column, limit, (low, high) = min(splits, key=lambda s: s[:3])
    return column, limit, grow_tree(low), grow_tree(high)


@lru_cache(maxsize=1)
def _tree() -> tuple | bool:
    return grow_tree(list(LABELLED_BLOCKS))


def main_text(page: str | None) -> str:
    """The blocks of a whole page that the tree takes for main text, joined by blank lines; empty if there are none."""
    blocks = read_blocks(page)
    edge = Block("", 0, 0.0, 0)
    kept = []
    for before, block, after in zip([edge, *blocks], blocks, [*blocks[1:], edge], strict=False):
        seen = [value for b in (block, before, after) for value in (b.words, b.link_density)] + [block.place, block.role]
        node = _tree()
        while isinstance(node, tuple):
            column, limit, low, high = node
            node = low if seen[column] <= limit else high
        if node:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of each row's ``html``; a null page gives an empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    return pages.withColumn("text", extract("html"))
