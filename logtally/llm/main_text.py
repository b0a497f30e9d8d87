"""Main text of web pages by a minimum cut between article and surroundings.

A page is cut into blocks of text and the regions that its elements mark, such
as an article, a menu or a box whose class speaks of comments.  What a block
looks like (length, links, end of sentence) and what a region is called make it
costly to label them article or surroundings; a block is costly to separate
from its region, a region from the one around it, and neighbouring blocks from
each other.  The cheapest labelling is a minimum cut, found as a maximum flow:
a heading stays with its article and a full sentence with its footer, while a
region with a doubtful name goes the way of the text in it.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally._shipping import ship_with_tasks

ship_with_tasks(__name__)

# Elements whose content is never text of the page.
UNSEEN = frozenset("head title script style noscript template svg annotation iframe object audio video canvas select button textarea datalist".split())
# Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end where another of the same kind begins.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

# What a region's name says for (above 0) or against each block in it, on the
# scale of a block's own evidence, which lies between -4.4 and 3.5.
MARKED, DOUBTFUL, ARTICLE_TAG, ARTICLE_NAME = -7.0, -4.0, 6.0, 2.0
ARTICLE_TAGS = frozenset(["article", "main"])
SURROUNDING_TAGS = frozenset("nav aside footer form menu dialog".split())
# Words in a class, id or role.
SURROUNDINGS = frozenset(
    "ad ads adv advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer login masthead modal nav navbar navigation newsletter notice pagination pager popup promo promoted promotion "
    "recommended related replies respond share sharing sidebar signup sponsor sponsored subscribe toolbar widget".split()
)
# These may as well be what an article is about; only within one can its text outweigh them.
TOPICS = frozenset("legal menu social".split())
ARTICLE = frozenset("article articlebody body-text content entry main post story text".split())
# Costs of separating neighbours in the page, next blocks of the same parent
# element, neighbours in different regions, and a region from the one around it.
NEIGHBOURS, SIBLINGS, ACROSS, NESTED = 1.0, 1.5, 0.25, 2.5


@dataclass
class Region:
    """The part of a page in one element that says what it is; ``says`` is 0 for the page itself."""

    says: float
    outer: Region | None = None
    form: bool = False
    blocks: int = 0


@dataclass
class Element:
    tag: str
    region: Region
    unseen: bool
    number: int


@dataclass
class Block:
    """A run of text between the borders of elements that aren't inline."""

    parent: Element
    depth: int
    text: list[str] = field(default_factory=list)
    linked: int = 0


def region_of(tag: str, values: dict[str, str], outer: Region) -> Region:
    """The region that an element opens, or ``outer`` if it says nothing new."""
    named = set(re.findall(r"[a-z]+", " ".join(values.get(k, "") for k in ("class", "id", "role")).lower()))
    if tag in ("html", "body"):
        return outer
    if tag in SURROUNDING_TAGS or (tag == "header" and outer.says < ARTICLE_TAG) or (tag not in ARTICLE_TAGS and named & SURROUNDINGS):
        says = MARKED
    elif tag in ARTICLE_TAGS:
        says = ARTICLE_TAG
    elif named & TOPICS:
        says = DOUBTFUL
    elif named & ARTICLE:
        says = ARTICLE_NAME
    else:
        return outer
    # What stands in a menu or a comment belongs to it, but a form may hold the whole page.
    if outer.says == MARKED and not (outer.form and says == ARTICLE_TAG):
        return outer
    if outer.says == ARTICLE_TAG and says > 0:
        return outer
    return Region(says, outer, tag == "form")


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", Region(0.0), False, 0)]
        self.blocks: list[Block] = []
        self.count = self.links = 0
        self.fresh = True
        self.formula = False

    def _inline(self, tag: str) -> bool:
        """Whether the element stands in a line of text, as all do in a formula."""
        return tag in INLINE or tag == "math" or (self.formula and tag not in UNSEEN)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.handle_data(" ")
        if tag == "math":
            self.formula = True
        if self._inline(tag):
            return
        # A script or a button may stand within a sentence.
        self.fresh = self.fresh or tag not in UNSEEN
        if tag in EMPTY:
            return
        if tag in SELF_CLOSING and self.open[-1].tag == tag:
            self.open.pop()
        outer, values = self.open[-1], {k: v or "" for k, v in attrs}
        self.count += 1
        hidden = "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", "")
        self.open.append(Element(tag, region_of(tag, values, outer.region), outer.unseen or hidden or tag in UNSEEN, self.count))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if self._inline(tag):
            self.formula = self.formula and tag != "math"
            return
        self.fresh = self.fresh or tag not in UNSEEN
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                self.links = 0 if tag not in UNSEEN else self.links
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].unseen:
            return
        if self.fresh:
            if not data.strip():
                return
            self.blocks.append(Block(self.open[-1], len(self.open)))
            self.fresh = False
        self.blocks[-1].text.append(data)
        if self.links:
            self.blocks[-1].linked += len(data)


def evidence(block: Block, text: str) -> float:
    """How much the look of a block speaks for article text; below 0 against it."""
    words = text.count(" ") + 1
    linked = min(1.0, block.linked / len(text))
    return min(3.0, words / 8) - 0.5 - 4 * linked + (1.0 if text[-1] in ".!?…\"”»" else 0.0)


def minimum_cut(terminals: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node stays with the source in a minimum cut.

    A positive terminal is the capacity from the source, a negative one that
    to the sink; edges carry their capacity both ways.
    """
    n = len(terminals)
    source, sink = n, n + 1
    to: list[int] = []
    left: list[float] = []
    at: list[list[int]] = [[] for _ in range(n + 2)]
    arcs = [(source, i, t, 0.0) if t > 0 else (i, sink, -t, 0.0) for i, t in enumerate(terminals)]
    for a, b, there, back in [*arcs, *((a, b, c, c) for a, b, c in edges)]:
        at[a].append(len(to))
        at[b].append(len(to) + 1)
        to += [b, a]
        left += [there, back]
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for e in at[node]:
                if left[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[node] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        tried = [0] * (n + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                flow = min(left[e] for e in path)
                for e in path:
                    left[e] -= flow
                    left[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if left[e] <= 1e-9)
                node = to[path[full] ^ 1]
                del path[full:]
                continue
            while tried[node] < len(at[node]):
                e = at[node][tried[node]]
                if left[e] > 1e-9 and level[to[e]] == level[node] + 1:
                    path.append(e)
                    node = to[e]
                    break
                tried[node] += 1
            else:
                if not path:
                    break
                node = to[path.pop() ^ 1]
                tried[node] += 1


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one on each line; empty if there is none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    blocks = [(b, text) for b in parser.blocks if (text := " ".join("".join(b.text).split()))]
    terminals, edges, last_of = [evidence(*b) for b in blocks], [], {}
    regions: dict[int, tuple[int, Region]] = {}

    def node(region: Region) -> int:
        if id(region) not in regions:
            regions[id(region)] = len(blocks) + len(regions), region
        return regions[id(region)][0]

    for i, (block, _) in enumerate(blocks):
        region = block.parent.region
        region.blocks += 1
        if region.says:
            edges.append((i, node(region), abs(region.says)))
        if i:
            before = blocks[i - 1][0]
            alike = before.parent.region is region
            edges.append((i - 1, i, NEIGHBOURS / (1 + abs(before.depth - block.depth)) if alike else ACROSS))
        parent = block.parent.number if block.parent.tag not in SELF_CLOSING else -block.depth
        if last_of.get((parent, id(region)), i) < i:
            edges.append((last_of[parent, id(region)], i, SIBLINGS))
        last_of[parent, id(region)] = i
    for at, region in list(regions.values()):
        if region.outer and id(region.outer) in regions:
            edges.append((at, node(region.outer), NESTED))
        # Said once for each block, so that a long list of comments can't outvote its name.
        terminals.append(region.says * region.blocks)
    article = minimum_cut(terminals, edges)
    return "\n".join(text for (_, text), own in zip(blocks, article) if own)


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the page's markup replaced by its main text; every row and other column stays.

    Null, empty and text-free pages give an empty text.  Character references
    are decoded and white space within a block becomes one space.
    """
    kept = [c for c in pages.columns if c not in (html_column, text_column)]
    schema = pages.select(*kept, F.lit("").alias(text_column)).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch[html_column].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), texts], names=[*kept, text_column])

    return pages.mapInArrow(extract, schema)
