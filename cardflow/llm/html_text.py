"""Extracting the main text of web pages.

The standard library's parser streams a page's events.  Menus, footers, forms
and the like are left out by their element or by a class name that says so as a
whole: ``sidebar`` or ``cookie-banner``, not ``has-sidebar``.  None is left out
that holds most of the text in the page's articles or, on a page without one,
most of its text; for menus, footers and comments, which outgrow short articles,
that takes nearly all of it.
The remaining text falls into lines, one per block; each line's ratio of text
to tags is smoothed with a Gaussian over its neighbours, and lines above a
threshold taken from the ratios' spread are content.  They select the regions
they stand in.  An article is a region of its own and is not smoothed with text
outside articles; of articles and other text, both are kept only where the lesser
region has at least half as much content as the greatest.  Blocks of the same kind side by
side, such as paragraphs or sections in a ``div`` each, are one region with the
element around them.  The region with the most content is kept whole, with its
short lines and all that stands between them; only lists of links at its start
or end are left out.

Null and empty pages have an empty text.  Malformed markup is read as browsers
do: unclosed paragraphs end at the next block, and stray end tags are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
NEVER = frozenset("button iframe noscript object script select style svg template textarea title".split())
ASIDES = frozenset("aside dialog footer form head menu nav".split())
REGIONS = frozenset("body div main section table td".split())
#: Words in class, id or role that name parts of a page which are not its article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent"
    " cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup"
    " promo promoted related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe"
    " subscription toolbar widget".split()
)
#: Those of them that may hold more text than a short article.
LONG_ASIDES = frozenset("comment comments commentlist disqus footer menu nav navbar navigation replies reply respond".split())
#: Words that may stand beside them in one name, as in ``comment-list``.
PART_WORDS = frozenset("area body bottom box container item items left list main panel post posts right section site slot top wrapper".split())
MOST, NEARLY_ALL = 0.5, 0.9
_SIGMA = 1.0
_KERNEL = np.exp(-0.5 * (np.arange(-2, 3) / _SIGMA) ** 2)
_WORD = re.compile("[a-z]+")


@lru_cache(4096)
def _share_to_stay(names: str) -> float:
    """The share of a page's text that an element of these names must hold to be kept; 0 if they name no aside."""
    share = 0.0
    for name in names.lower().split():
        found = set(_WORD.findall(name))
        if found & ASIDE_WORDS and found <= ASIDE_WORDS | PART_WORDS:
            share = max(share, NEARLY_ALL if found & LONG_ASIDES else MOST)
    return share


class _Element:
    """An element of a page, with counts of the text below it."""

    def __init__(self, tag: str, attrs: list[tuple[str, str | None]], parent: _Element | None) -> None:
        names = next((v.split() for n, v in attrs if n == "class" and v), None)
        self.tag, self.kind, self.parent = tag, (tag, names[0] if names else ""), parent
        #: The outermost article, the innermost block and the link that the element is or stands in.
        self.article: _Element | None = parent and parent.article or (self if tag == "article" else None)
        self.block: _Element = parent.block if parent and tag in INLINE else self
        self.link: _Element | None = self if tag == "a" else parent and parent.link
        self.never = tag in NEVER or parent is not None and parent.never
        self.share = self._share(attrs)
        self.leads = tag == "main" or self.article is self and not any(n in ("class", "id") and _share_to_stay(v or "") for n, v in attrs)
        #: Characters outside links, in all and in articles, before asides are left out.
        self.plain = self.led = 0
        #: The same element's text afterwards.
        self.lines = self.chars = self.links = self.linked = 0
        self.out = False
        self.region = self

    def _share(self, attrs: list[tuple[str, str | None]]) -> float:
        """The share of the page's text that keeps the element from being left out; 0 if it is no aside."""
        inner = self.article is not None and self.article is not self
        share = 0.0
        if self.tag in ASIDES or self.tag == "header" and not inner:
            share = NEARLY_ALL if self.tag in LONG_ASIDES else MOST
        named = ("class", "id", "role")
        if self.tag in ("html", "body", "main") or self.tag == "article" and not inner:
            named = ("role",)
        for name, value in attrs:
            value = value or ""
            if name == "hidden" or name == "aria-hidden" and value.lower() == "true" or name == "style" and "display:none" in value.lower().replace(" ", ""):
                share = max(share, MOST)
            if name in named:
                share = max(share, _share_to_stay(value))
        return share

    def is_link_list(self) -> bool:
        return self.tag in REGIONS and self.links > 1 and 2 * self.linked > self.chars


class _Page(HTMLParser):
    """Collects the elements of a page and its blocks of text, each with its number of tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", [], None)]
        self.open = self.elements[:]
        #: How many elements of each tag are open, so that a stray end tag needs no search.
        self.open_tags: Counter[str] = Counter()
        self.found: list[tuple[list[tuple[str, _Element]], int, _Element]] = []
        self.parts: list[tuple[str, _Element]] = []
        self.tags = 0

    def flush(self) -> None:
        if self.parts:
            self.found.append((self.parts, self.tags, self.open[-1].block))
        self.parts, self.tags = [], 0

    def _leave_out_asides(self) -> None:
        root, *others = self.elements
        for e in reversed(others):
            e.parent.plain += e.plain
            e.parent.led += e.plain if e.leads else e.led
        for e in others:
            stays = e.led > e.share * root.led or e.plain > (NEARLY_ALL if root.led else e.share) * root.plain
            e.out = e.parent.out or e.share > 0 and not stays

    def lines(self) -> list[tuple[str, int, _Element]]:
        """``text, tags, block`` of each block that may be content; sets the regions of the elements."""
        self.flush()
        self._leave_out_asides()
        lines = []
        for parts, tags, block in self.found:
            parts = [x for x in parts if not x[1].out]
            text = " ".join("".join([data for data, _ in parts]).split())
            if text:
                lines.append((text, tags, block))
                block.lines += 1
                block.chars += len(text)
                block.links += len({e.link for _, e in parts if e.link})
                block.linked += sum(len(data.strip()) for data, e in parts if e.link)
        root, *others = self.elements
        alike: Counter[tuple[_Element, tuple[str, str]]] = Counter()
        for e in reversed(others):
            if e.lines:
                e.parent.lines += e.lines
                e.parent.chars += e.chars
                e.parent.links += e.links
                e.parent.linked += e.linked
                if not e.is_link_list():
                    alike[e.parent, e.kind] += 1
        for e in others:
            if e.article is not None:
                e.region = e.article
            elif not e.is_link_list() and (e.tag not in REGIONS or e.lines < 2 or alike[e.parent, e.kind] > 1):
                e.region = e.parent.region
        return lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.flush()
            if self.open[-1].tag in ("p", "li", "dt", "dd") and (self.open[-1].tag == "p" or tag == self.open[-1].tag):
                self._close_from(len(self.open) - 1)
        if tag in VOID:
            return
        self.open.append(_Element(tag, attrs, self.open[-1]))
        self.open_tags[tag] += 1
        self.elements.append(self.open[-1])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.flush()
        if self.open_tags[tag]:
            self._close_from(next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag == tag))

    def _close_from(self, k: int) -> None:
        self.open_tags.subtract(e.tag for e in self.open[k:])
        del self.open[k:]

    def handle_data(self, data: str) -> None:
        at = self.open[-1]
        if not at.never:
            self.parts.append((data, at))
            if at.link is None:
                at.plain += len(data.strip())


def _smooth(ratio: np.ndarray) -> np.ndarray:
    return np.convolve(ratio, _KERNEL)[2:-2] / np.convolve(np.ones(len(ratio)), _KERNEL)[2:-2]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    lines = page.lines()
    if not lines:
        return ""
    ratio = np.array([len(text) / max(1, tags) for text, tags, *_ in lines])
    articles = [block.article for *_, block in lines]
    borders = [i for i in range(1, len(lines)) if (articles[i] is None) != (articles[i - 1] is None)]
    smooth = np.concatenate([_smooth(part) for part in np.split(ratio, borders)])
    content = smooth >= min(smooth.std(), smooth.max())
    regions = [block.region for *_, block in lines]
    size: Counter[_Element] = Counter()
    for (text, *_), region, yes in zip(lines, regions, content, strict=True):
        if yes:
            size[region] += len(text)
    main = max(size, key=size.__getitem__)
    kept = {x for x, n in size.items() if 2 * n >= size[main] or (x.article is None) == (main.article is None)}
    inside = {main}
    for e in page.elements:
        if e.parent in inside:
            inside.add(e)
    below = [block in inside for *_, block in lines]
    own = [i for i, region in enumerate(regions) if below[i] and articles[i] is main.article and (region is main or not region.is_link_list())]
    return " ".join(
        text for i, (text, *_) in enumerate(lines) if regions[i] in kept or below[i] and own[0] <= i <= own[-1]
    )


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text; an input column of that name is replaced."""

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in column], dtype=object)

    return pages.withColumn("text", extract(html))
