"""Main text of web pages by minimum-cut labelling.

A page becomes text blocks. A classifier's log odds for a block being article text or
boilerplate are its capacity to one of two terminals; blocks that are neighbours on the
page or siblings in the document tree are tied to each other. The minimum cut then
separates article from boilerplate at the least total cost. Forms, footers and classes such as
"sidebar" cost a region as much as several long paragraphs gain it; where such a mark covers
most of the article it is about the page's layout and costs nothing.

The classifier is a logistic regression on a block's length, ending and links. It learns from pages
that mark their parts: text in an ``article`` or ``main`` element against text in marked boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from html import unescape
from itertools import accumulate
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content has no tags: without an end tag, they go on to the end of the page.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements that can hold others of their name.
NESTED = frozenset("template svg math object".split())
#: Elements whose content is never text of the page. A head has no other text than that of these.
UNSEEN = RAW | NESTED | frozenset("noscript select button canvas audio video".split())
#: Elements that start and end a block of text.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul""".split())
#: Elements without content.
EMPTY = frozenset("hr".split())
#: Elements that speak for boilerplate.
BOILERPLATE = frozenset("nav footer aside form menu dialog search".split())
#: Words in a class, id or role that speak for boilerplate.
HINTS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted related
replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Elements that only arrange the text of the section they are in.
ARRANGED = frozenset("blockquote dd dl dt figure figcaption li ol p pre table tbody td tfoot th thead tr ul".split())
#: Elements that a new one of the same group ends.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: What the classifier weighs: a constant, words (36 at most) by the dozen, an end mark, a heading's element, the linked part.
FEATURES = ("constant", "dozens", "ended", "heading", "linked")
#: Its weights before it has seen any page, and how many blocks these count for.
WEIGHTS = (-0.3, 1.0, 0.5, 0.5, -4.0)
WEIGHTS_COUNT = 10.0
#: Blocks of each kind that the pages seen count for, at most.
SEEN_COUNT = 1_000.0

#: What a mark of boilerplate costs a region; a long paragraph without links gains some 3.
MARKED = 25.0
#: What a place in an ``article`` or ``main`` element gains a block.
PLACED = 4.3
NEIGHBOURS = 0.5
SIBLINGS = 1.0
#: Least part of the page's text in a marked ``article`` or ``main`` that counts as the page's article.
LEAST_SHARE = 0.2


@dataclass
class Element:
    name: str
    parent: Element | None = None
    article: bool = False
    #: What speaks for boilerplate: its name or classes.
    marks: frozenset[str] = frozenset()
    #: Its first block and the one after its last.
    first: int = 0
    last: int | None = None
    #: Whether it or an element around it has marks, and whether these speak against its text.
    marked: bool = False
    boilerplate: bool = False
    #: The section it belongs to, itself unless it is a list, table or quotation.
    section: Element | None = None


@dataclass
class Region:
    """Consecutive blocks of one parent element, labelled together."""

    parent: Element
    blocks: list[str] = field(default_factory=list)
    score: float = 0.0


def extract_text(pages: DataFrame, sample: int = 2_000) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    ``text`` holds the article's blocks in page order, two line feeds between them, with
    character references decoded and white space in a block made one space. Null and empty
    pages, and pages without an article, give an empty text. Other columns are ignored.
    The classifier is trained first, on about ``sample`` of the pages.
    """
    pages = pages.selectExpr("cast(page_id as long) page_id", "url", "html")
    return pages.mapInArrow(partial(_extract, learn_weights(pages, sample)), "page_id long, url string, text string, n_chars long")


def _extract(weights: tuple[float, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [main_text(html or "", weights) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()),
                                          pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])


def learn_weights(pages: DataFrame, sample: int) -> tuple[float, ...]:
    """The classifier's weights from about ``sample`` pages, chosen by a hash of ``page_id`` and ``url``.

    Blocks are counted by their features, so the fit sees some 1,500 rows at most. Without
    marked text of both kinds the weights stay :data:`WEIGHTS`.
    """
    share = sample / max(pages.count(), 1)
    chosen = pages.filter(F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_000)) < share * 1_000_000)
    schema = ", ".join(f"{name} double" for name in FEATURES) + ", article boolean"
    cells = chosen.select("html").mapInArrow(_marked_blocks, schema).groupBy(*FEATURES, "article").count().orderBy(*FEATURES, "article").toPandas()
    return fit(cells[list(FEATURES)].to_numpy(dtype=float), cells["article"].to_numpy(dtype=bool), cells["count"].to_numpy(dtype=float))


def _marked_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(*_features(text, round(4 * links) / 4, element), element.article and not element.boilerplate)
                for html in batch.column("html").to_pylist() for text, links, element in page_blocks(html or "")
                if element.article or element.boilerplate]
        columns = list(zip(*rows)) or [()] * (len(FEATURES) + 1)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.bool_())], [*FEATURES, "article"])


def fit(features: np.ndarray, article: np.ndarray, counts: np.ndarray) -> tuple[float, ...]:
    """Weights of a logistic regression in which both kinds count alike, held near :data:`WEIGHTS`."""
    kinds = counts[article].sum(), counts[~article].sum()
    if not all(kinds):
        return WEIGHTS
    counts = counts * min(*kinds, SEEN_COUNT) / np.where(article, *kinds)
    start = weights = np.array(WEIGHTS)
    for _ in range(25):  # Newton's method
        odds = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (counts * (odds - article)) + WEIGHTS_COUNT * (weights - start)
        bend = (features.T * (counts * odds * (1 - odds))) @ features + WEIGHTS_COUNT * np.eye(len(start))
        weights = weights - np.linalg.solve(bend, slope)
    return tuple(weights.tolist())


def main_text(html: str, weights: tuple[float, ...] = WEIGHTS) -> str:
    regions = page_regions(html, weights)
    return "\n\n".join(block for region, article in zip(regions, label(regions)) if article for block in region.blocks)


def _tags(html: str) -> list[list]:
    """Every tag outside raw text, and where the page's text goes on after it.

    That is after the end tag for elements in ``UNSEEN``. One that is never closed ends at the
    next block, or hides nothing if there is none.
    """
    tags: list[list] = []
    opened: dict[str, list[int]] = {name: [] for name in UNSEEN}
    unsure: set[int] = set()  # open, with no block since
    at = 0
    while tag := _TAG.search(html, at):
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in BLOCKS:
            for i in unsure:
                tags[i][1] = tag.start()
            unsure.clear()
        elif name in UNSEEN and tag[1]:
            if opened[name]:
                closed = opened[name].pop()
                tags[closed][1] = at
                unsure.discard(closed)
        elif name in UNSEEN and not tag[3].endswith("/"):
            if name in RAW:
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            else:
                if name not in NESTED:
                    opened[name].clear()
                opened[name].append(len(tags))
                unsure.add(len(tags))
        tags.append([tag, at])
    return tags


def page_blocks(html: str) -> list[tuple[str, float, Element]]:
    """The page's text in blocks, each with the part of it that is linked and its element."""
    root = Element("html")
    opened: Counter[str] = Counter()
    stack, elements, blocks, pieces, linked, in_link, at = [root], [root], [], [], 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            blocks.append((text, min(1.0, linked / len(text)), stack[-1]))
        pieces.clear()
        linked = 0

    def end_element() -> str:
        element = stack.pop()
        element.last = len(blocks)
        opened[element.name] -= 1
        return element.name

    for tag, then in _tags(html):
        if tag.start() < at:
            continue  # in an unseen element
        pieces.append(html[at : tag.start()])
        linked += in_link * (tag.start() - at)
        at = then
        name = (tag[2] or "").lower()
        if name == "a":
            in_link = not tag[1]
        elif name == "br":
            pieces.append(" ")
        elif name in BLOCKS:
            end_block()
            in_link = False
            if tag[1]:
                while opened[name] and end_element() != name:
                    pass
            else:
                if stack[-1].name == "p" or stack[-1].name in CLOSED_BY.get(name, ()):
                    end_element()
                if name not in EMPTY:
                    opened[name] += 1
                    stack.append(_element(name, tag[3], stack[-1], len(blocks)))
                    elements.append(stack[-1])
    pieces.append(html[at:])
    end_block()
    _find_boilerplate(elements, blocks)
    return blocks


def page_regions(html: str, weights: tuple[float, ...] = WEIGHTS) -> list[Region]:
    """The page's blocks in regions, with what speaks for (above 0) or against each."""
    regions: list[Region] = []
    for text, links, element in page_blocks(html):
        parent = element.parent if element.name in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") else element
        parent = parent if parent.boilerplate == element.boilerplate else element
        if not regions or regions[-1].parent is not parent:
            regions.append(Region(parent, score=-MARKED * parent.boilerplate))
        regions[-1].blocks.append(text)
        regions[-1].score += sum(map(mul, weights, _features(text, links, element))) + PLACED * (element.article and not element.boilerplate)
    return regions


def _element(name: str, attributes: str, parent: Element, first: int) -> Element:
    marks = set()
    if name in BOILERPLATE or name == "header" and not parent.article:
        marks.add(name)
    if attributes and name not in ("html", "body", "main", "article"):
        classes = " ".join("".join(hint) for hint in _HINT.findall(attributes)).lower().split()
        marks.update("." + c for c in classes if not HINTS.isdisjoint(re.split(r"[^a-z]+", c)))
    element = Element(name, parent, parent.article or name in ("article", "main"), frozenset(marks), first, marked=parent.marked or bool(marks))
    element.section = (parent.section or parent) if name in ARRANGED else element
    return element


def _find_boilerplate(elements: list[Element], blocks: list[tuple[str, float, Element]]) -> None:
    """Set ``boilerplate`` where an element or one around it has a mark that does not cover most of the article."""
    sizes = [0.0, *accumulate(len(text) * (1 - links) for text, links, _ in blocks)]

    def span(element: Element) -> tuple[int, int]:
        return element.first, len(blocks) if element.last is None else element.last

    def size(first: int, last: int) -> float:
        return sizes[last] - sizes[first] if first < last else 0.0

    start, end, named = 0, len(blocks), False
    for name in ("main", "article"):  # not a teaser in a sidebar
        found = [span(e) for e in elements if e.name == name and size(*span(e)) > LEAST_SHARE * sizes[-1] * e.marked]
        if found:
            (start, end), named = max(found, key=lambda x: size(*x)), True
    covered: Counter[str] = Counter()
    reached: Counter[str] = Counter()
    for element in elements:
        first, last = span(element)
        for mark in element.marks:  # in page order, so that text in two elements with one mark counts once
            covered[mark] += size(max(first, start, reached[mark]), min(last, end))
            reached[mark] = max(reached[mark], last)
    # A page that is all footer has no article; one that is all form may have.
    layout = {mark for mark, covers in covered.items() if covers > size(start, end) / 2 and (named or mark == "form" or mark[0] == ".")}
    for element in elements[1:]:
        element.boilerplate = element.parent.boilerplate or not element.marks <= layout


def _features(text: str, linked: float, element: Element) -> tuple[float, ...]:
    words = text.count(" ") + 1
    return 1.0, min(words, 36) / 12, float(text[-1] in ".!?:\"'”»…"), float(element.name[0] == "h"), linked


def label(regions: list[Region]) -> list[bool]:
    """Which regions are on the article's side of the minimum cut."""
    article, rest = len(regions), len(regions) + 1
    room: list[dict[int, float]] = [{} for _ in range(len(regions) + 2)]

    def tie(a: int, b: int, there: float, back: float) -> None:
        room[a][b] = room[a].get(b, 0) + there
        room[b][a] = room[b].get(a, 0) + back

    latest: dict[tuple[bool, int | None], int] = {}
    for i, region in enumerate(regions):
        tie(article, i, max(region.score, 0), 0)
        tie(i, rest, max(-region.score, 0), 0)
        # An advertisement between two paragraphs says nothing about them: marked regions are tied to each other.
        for section, strength in ((None, NEIGHBOURS), (id(region.parent.section), SIBLINGS)):
            key = region.parent.boilerplate, section
            if key in latest:
                tie(latest[key], i, strength, strength)
            latest[key] = i
    while True:  # blocking flows over shortest paths
        depth, queue = {article: 0}, deque([article])
        while queue:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in depth:
                    depth[b] = depth[a] + 1
                    queue.append(b)
        if rest not in depth:
            return [i in depth for i in range(len(regions))]
        ways = {a: iter(list(room[a])) for a in depth}
        path = [article]
        while path:
            if path[-1] == rest:
                flow = min(room[a][b] for a, b in zip(path, path[1:]))
                for a, b in zip(path, path[1:]):
                    room[a][b] -= flow
                    room[b][a] += flow
                path = [article]
            step = next((b for b in ways[path[-1]] if room[path[-1]][b] > 1e-9 and depth.get(b) == depth[path[-1]] + 1), None)
            if step is None:
                path.pop()
            else:
                path.append(step)
