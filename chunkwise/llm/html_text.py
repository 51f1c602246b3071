"""Extract the main text of web pages by a minimum cut through each page's blocks.

A page is read into blocks of text and the elements that hold them. A
classifier gives each block a cost for being dropped or kept, from what its
elements are called and from its own length, links and punctuation. Blocks next
to each other, and blocks that share elements, are tied together. The cheapest
cut between article and boilerplate is then found as a maximum flow.

What length, links and punctuation say about a block is learned from the given
pages: blocks whose elements say what they are teach how to judge the others.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from math import log
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.functions import names
from chunkwise.jobs.common import read_table

# Elements that start and end a block; all others run on within the line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody td tfoot th thead tr ul".split())
# Elements whose text is never part of a page's text.
UNREAD = frozenset("audio button canvas datalist iframe math noembed noframes noscript object option script select "
                   "style svg template textarea title video".split())
# Elements whose content is no markup.
RAW = frozenset("iframe noembed noframes script style textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An element of the first group ends an open element of the same group.
ENDS = {name: group for group in (("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for name in group}
# What words in class names, ids and roles say about an element.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus footer form gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice overlay pager pagination popup promo promotion recommended related replies reply search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
LAYOUT_WORDS = frozenset("has no with without".split())

ARTICLE, WRAPPER, UNKNOWN, BOILERPLATE = "article", "wrapper", "unknown", "boilerplate"
# Costs in hundredths. A mark outweighs everything else together; the rest decides where marks are missing.
MARK_COST = 400
OUTSIDE_COST = 100  # an unmarked block on a page that has a marked article
DOUBT_COST = 25  # an unmarked block elsewhere is kept unless more speaks against it
TEXT_COST = 150  # the most that a block's length, links and punctuation count
DOUBTED_BLOCKS = 20  # so many blocks on either side are taken as chance
NEXT_TIE = 50
ELEMENT_TIE = 50

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)|</?([a-z][^\s/>]*+)((?:[^>"']|"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)""",
    re.I | re.S)
_RAW_END = {name: re.compile(f"</{name}(?=[\\s/>])", re.I) for name in RAW}
_NAMING = re.compile(r"""(?:^|[\s"'])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A run of text, how many of its characters are links, its element and what that is."""

    text: str
    linked: int
    element: int
    kind: str


@lru_cache(1 << 14)
def _named(attributes: str) -> str:
    """What an element's class names, id and role call it."""
    good = bad = False
    for _, *values in _NAMING.findall(attributes):
        for name in "".join(values).split():
            words = [w.lower() for w in _WORD.findall(name)]
            if words and words[0] not in LAYOUT_WORDS:
                is_bad = not BOILERPLATE_WORDS.isdisjoint(words)
                bad |= is_bad
                good |= not is_bad and not CONTENT_WORDS.isdisjoint(words)
    return UNKNOWN if good == bad else BOILERPLATE if bad else ARTICLE


def _kind(name: str, attributes: str, outer: str) -> str:
    """What an element is, within an element that is ``outer``.

    Whole pages are often wrapped in a form or a header, so an article may begin
    there, but not within comments, menus or adverts.
    """
    if name in ("html", "body"):
        return UNKNOWN
    named = _named(attributes) if attributes else UNKNOWN
    if name in ("aside", "dialog", "footer", "menu", "nav", "search") or named == BOILERPLATE:
        return BOILERPLATE
    if name == "main" or (name == "article" and outer != BOILERPLATE):
        return ARTICLE
    if name == "form" or (name == "header" and outer != ARTICLE):
        return outer if outer == BOILERPLATE else WRAPPER
    return ARTICLE if outer != BOILERPLATE and named == ARTICLE else outer


def read_page(html: str) -> tuple[list[Block], list[int]]:
    """The blocks of a page in order, and the parent of each element (the first is its own)."""
    blocks: list[Block] = []
    parents = [0]
    open_elements = [("", 0, UNKNOWN)]
    opened: Counter[str] = Counter()
    unread = at = linked = 0
    in_link = False
    parts: list[str] = []

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, min(linked, len(text)), *open_elements[-1][1:]))
        parts.clear()
        linked = 0

    def close() -> None:
        nonlocal unread
        name = open_elements.pop()[0]
        opened[name] -= 1
        unread -= name in UNREAD

    while at < len(html):
        token = _TOKEN.search(html, at)
        start = token.start() if token else len(html)
        if start > at and not unread:
            text = unescape(html[at:start])
            parts.append(text)
            linked += len(text) if in_link else 0
        if not token:
            break
        at = token.end()
        name = (token[1] or "").lower()
        ending = html.startswith("</", start)
        if name == "a":
            in_link = not ending
        elif name == "br":
            parts.append(" ")
        if name not in BLOCKS and name not in UNREAD:
            continue
        if name in BLOCKS:
            end_block()
        if ending:
            if opened[name]:
                while open_elements[-1][0] != name:
                    close()
                close()
            continue
        top = open_elements[-1][0]
        if (top == "p" and name in BLOCKS) or (name in ENDS and top in ENDS[name]):
            close()
        if name in VOID:
            continue
        parents.append(open_elements[-1][1])
        open_elements.append((name, len(parents) - 1, _kind(name, token[2], open_elements[-1][2])))
        opened[name] += 1
        unread += name in UNREAD
        if name in RAW:
            end = _RAW_END[name].search(html, at)
            at = end.start() if end else len(html)
    end_block()
    return blocks, parents


def text_cell(block: Block) -> int:
    """Length, share of links and end of a block's text as one small number."""
    size = len(block.text)
    return (min(size.bit_length(), 11) * 5 + 4 * block.linked // size) * 2 + (block.text[-1] in ".!?:;…\"”»)")


def least_cut(scores: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes to keep so that the dropped gains and the cut ties cost least.

    A positive score is lost if the node is dropped, a negative one if it is kept; a
    tie ``(a, b, cost)`` is lost if only one of both is kept. Of equally cheap cuts, the
    one that keeps most. Found as a maximum flow along shortest paths.
    """
    source, sink = len(scores), len(scores) + 1
    ends: list[int] = []
    room: list[int] = []
    edges: list[list[int]] = [[] for _ in range(sink + 1)]

    def link(a: int, b: int, there: int, back: int) -> None:
        for start, end, capacity in ((a, b, there), (b, a, back)):
            edges[start].append(len(ends))
            ends.append(end)
            room.append(capacity)

    for node, score in enumerate(scores):
        if score:
            link(*((source, node) if score > 0 else (node, sink)), abs(score), 0)
    for a, b, cost in ties:
        link(a, b, cost, cost)
    while True:
        distance, waiting = [-1] * (sink + 1), deque([sink])
        distance[sink] = 0
        while waiting:
            node = waiting.popleft()
            for edge in edges[node]:
                if distance[ends[edge]] < 0 and room[edge ^ 1]:
                    distance[ends[edge]] = distance[node] + 1
                    waiting.append(ends[edge])
        if distance[source] < 0:
            return [d < 0 for d in distance[:source]]
        tried, path, node = [0] * (sink + 1), [], source
        while True:
            if node == sink:
                flow = min(room[edge] for edge in path)
                for edge in path:
                    room[edge] -= flow
                    room[edge ^ 1] += flow
                full = next(i for i, edge in enumerate(path) if not room[edge])
                node = ends[path[full] ^ 1]
                del path[full:]
            elif tried[node] < len(edges[node]):
                edge = edges[node][tried[node]]
                if room[edge] and distance[ends[edge]] == distance[node] - 1:
                    path.append(edge)
                    node = ends[edge]
                else:
                    tried[node] += 1
            elif path:
                node = ends[path.pop() ^ 1]
                tried[node] += 1
            else:
                break


def element_ties(blocks: list[Block], parents: list[int]) -> list[tuple[int, int, int]]:
    """Ties of each block to its element, and of elements to their parents; elements follow the blocks as nodes.

    An element that holds a single thing ties that thing to its own parent, which costs the same.
    """
    held, up = [0] * len(parents), list(parents)
    for block in blocks:
        held[block.element] += 1
    for element in range(len(parents) - 1, 0, -1):
        held[parents[element]] += held[element] > 0
    for element in range(1, len(parents)):
        if held[up[element]] == 1:
            up[element] = up[up[element]]
    ties = []
    for node, element in [*((i, b.element) for i, b in enumerate(blocks)),
                          *((len(blocks) + e, up[e]) for e in range(1, len(parents)) if held[e] > 1)]:
        if held[element] == 1:
            element = up[element]
        ties.append((node, len(blocks) + element, ELEMENT_TIE))
    return ties


def main_text(html: str, text_costs: dict[int, int]) -> str:
    """The article's blocks, one to a line."""
    blocks, parents = read_page(html)
    unknown = -OUTSIDE_COST if any(b.kind == ARTICLE for b in blocks) else DOUBT_COST
    marks = {ARTICLE: MARK_COST, UNKNOWN: unknown, WRAPPER: -MARK_COST, BOILERPLATE: -MARK_COST}
    scores = [marks[b.kind] + text_costs.get(text_cell(b), 0) for b in blocks]
    ties = [(i, i + 1, NEXT_TIE) for i in range(len(blocks) - 1)] + element_ties(blocks, parents)
    kept = least_cut(scores + [0] * len(parents), ties)
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[tuple[int, bool]] = Counter()
    for batch in batches:
        for html in batch.column(0):
            seen.update((text_cell(b), b.kind == ARTICLE) for b in read_page(html.as_py())[0] if b.kind != UNKNOWN)
    rows = [(cell, good, n) for (cell, good), n in seen.items()]
    columns = zip(*rows) if rows else ([], [], [])
    arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.bool_(), pa.int64()))]
    yield pa.RecordBatch.from_arrays(arrays, names=["cell", "good", "n"])


def learn_text_costs(pages: DataFrame, html_col: str = "html") -> dict[int, int]:
    """What a block's length, links and punctuation count for, from all blocks whose elements say what they are.

    At most 120 numbers: log odds of being part of an article, in hundredths.
    """
    marked = pages.where(names.col(html_col).isNotNull()).select(names.col(html_col).cast("string"))
    sums = marked.mapInArrow(_count_cells, "cell int, good boolean, n long").groupBy("cell", "good").agg(F.sum("n"))
    seen = {(cell, good): n for cell, good, n in sums.collect()}
    total = {side: 1 + sum(n for (_, good), n in seen.items() if good == side) for side in (True, False)}
    costs = {}
    for cell in {cell for cell, _ in seen}:
        good, bad = seen.get((cell, True), 0) * total[False] / total[True], seen.get((cell, False), 0)
        odds = (good + DOUBTED_BLOCKS) / (bad + DOUBTED_BLOCKS)
        costs[cell] = max(-TEXT_COST, min(TEXT_COST, round(100 * log(odds))))
    return costs


def main_text_column(html: Column, text_costs: dict[int, int]) -> Column:
    """The main text of a column of pages; null pages count as empty and have no text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, text_costs) for page in pages], dtype=object)

    return extract(F.coalesce(html.cast("string"), F.lit("")))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``.

    Kept are articles without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts and comments. White space within a block becomes one space; blocks stand on
    lines of their own. Every row stays, also repeated and empty ones, which have an empty
    text. ``text_col`` must be a new column.
    """
    if text_col.lower() in {c.lower() for c in pages.columns}:
        raise ValueError(f"the table already has a column {text_col}")
    return pages.withColumn(text_col, main_text_column(names.col(html_col), learn_text_costs(pages, html_col)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
