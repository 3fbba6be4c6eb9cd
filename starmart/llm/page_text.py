"""The main text of web pages, by how much text their lines hold for each tag.

A streaming parser turns a page into lines, one per block of text. Content has
much text and few tags, menus and notices the reverse. The ratio of each line is
smoothed over its neighbours, so that a short paragraph inside an article counts
with the article, and regions of the page whose smoothed ratio passes a
threshold are kept whole.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from starmart.llm.workers import batch_column

#: Elements that start a new line of text.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul""".split())
#: Elements that form regions; text directly inside one of them belongs to its region.
REGIONS = frozenset("article aside body dialog div footer form header main menu nav section table".split())
#: Elements whose text is never content, whatever it says.
BOILERPLATE = frozenset("""aside button dialog footer head header iframe menu nav noscript object script select style svg
template textarea title""".split())
#: Words in an element's class, id or role that say the same.
BOILERPLATE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer header login menu modal nav navbar navigation newsletter notice notices popup promo promotion related reply replies respond
share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Words before such a name that make it tell how a page is laid out, not what an element holds.
LAYOUT_WORDS = frozenset("has hide no show with without".split())
#: Elements that mark the main text; their lines count this much more.
MAIN, MAIN_WEIGHT = frozenset(("article", "main")), 20.0
COMMENT_END = re.compile(r"--!?>|\Z")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Weights of a line and its neighbours: a Gaussian of one line's width.
KERNEL = np.exp(-0.5 * np.arange(-2, 3) ** 2)
KERNEL /= KERNEL.sum()


def names_boilerplate(attrs: list[tuple[str, str | None]], allowed: frozenset[str] = frozenset()) -> bool:
    """Whether class, id or role call an element boilerplate; ``no-sidebar`` and the like tell of a layout instead."""
    for name, value in attrs:
        if name in ("class", "id", "role") and value:
            for words in value.lower().replace("_", "-").split():
                before = ""
                for word in words.split("-"):
                    if word in BOILERPLATE_NAMES and word not in allowed and before not in LAYOUT_WORDS:
                        return True
                    before = word
    return False


class Place(NamedTuple):
    """Where a line stands: its region, its weight, the doubtful elements around it, and those around its article."""

    region: int = 0
    weight: float = 1.0
    doubtful: tuple[int, ...] = ()
    outside: int = 0


class LineParser(HTMLParser):
    """Collects a page's lines: their text, tags and place.

    Forms and elements that are boilerplate by name alone are doubtful: they may
    also hold the whole page, which shows only at its end.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, Place]] = []
        self.open: list[tuple[str, Place]] = []  # elements that hold regions or boilerplate
        self.text: list[str] = []
        self.tags, self.regions = 0, 0
        self.wrappers: set[int] = set()  # doubtful elements that are forms or hold a main heading

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Skip a comment as browsers do: one without an end takes up the rest of the page."""
        return COMMENT_END.search(self.rawdata, i + 2).end()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>``, which means nothing in HTML whatever it says."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def place(self) -> Place:
        return self.open[-1][1] if self.open else Place()

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.place()))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        if tag == "body":  # whatever the head left open ends here
            self.open = []
        region, weight, doubtful, outside = self.place()
        if tag == "h1":
            self.wrappers.update(doubtful)
        # A header inside an article introduces it.
        inside = weight == MAIN_WEIGHT and not doubtful
        introduces = tag == "header" and inside
        noise = tag in BOILERPLATE and not introduces
        named = tag not in ("html", "body") and not introduces and names_boilerplate(attrs, frozenset({"header"} if inside else ()))
        # The page's own article may be called anything; one inside a doubtful element must not be called a comment.
        doubt = tag == "form" or (named and (tag not in MAIN or bool(doubtful)))
        if tag in REGIONS or noise or doubt:
            if noise or weight == 0:
                weight = 0.0
            elif tag in MAIN and not doubt:
                weight, doubtful, outside = MAIN_WEIGHT, (), outside + len(doubtful)
            if weight < MAIN_WEIGHT or tag in MAIN or doubt:  # the parts of an article stay one region
                self.regions += 1
                region = self.regions
            if doubt:
                doubtful = (*doubtful, self.regions)
                if tag == "form":
                    self.wrappers.add(self.regions)
            self.open.append((tag, Place(region, weight, doubtful, outside)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("div", "p"):  # browsers ignore the slash of these
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def line_weights(lines: list[tuple[str, int, Place]], wrappers: set[int]) -> list[float]:
    """The weight of each line, 0 for boilerplate.

    A form, or an element that holds a main heading, is the page itself if it has
    more than half of the text. Articles inside doubtful elements count unless
    others lie further out, as an article does beside its related ones.
    """
    held: Counter[int] = Counter()
    for text, _, place in lines:
        if place.weight:
            held.update(dict.fromkeys((*place.doubtful, 0), len(text)))
    pages = {x for x in wrappers if 2 * held[x] > held[0]}
    weights = [0.0 if set(place.doubtful) - pages else place.weight for *_, place in lines]
    least = min((place.outside for (*_, place), w in zip(lines, weights, strict=True) if w == MAIN_WEIGHT), default=0)
    return [0.0 if place.outside > least else w for (*_, place), w in zip(lines, weights, strict=True)]


def main_text(html: str | None) -> str:
    """The page's content blocks in order, parted by an empty line; empty if there are none."""
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    if not parser.lines:
        return ""
    texts, tags, places = zip(*parser.lines, strict=True)
    weights, regions = np.array(line_weights(parser.lines, parser.wrappers)), np.array([place.region for place in places])
    ratio = np.fromiter(map(len, texts), float, len(texts)) / np.maximum(tags, 1) * weights
    smooth = np.convolve(np.pad(ratio, 2, mode="edge"), KERNEL, "valid")
    best = np.zeros(regions.max() + 1)
    np.maximum.at(best, regions, np.where(weights > 0, smooth, 0))
    keep = (best[regions] >= smooth.std()) & (weights > 0)
    return "\n\n".join(text for text, kept in zip(texts, keep.tolist(), strict=True) if kept)


def page_text(html: Column) -> Column:
    """The main text of a column of pages (see ``main_text``); null and empty pages give empty text."""
    return batch_column(lambda pages: [main_text(page) for page in pages], "string", pa.string(), html)
