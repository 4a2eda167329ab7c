"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. Each block's tags, names, links and
sentences give a cost for calling it content or boilerplate; neighbouring and
sibling blocks pay when they are labelled differently. The labelling of least
total cost is a minimum cut, found by maximum flow. Pages are independent, so
no row leaves its task.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.text_batches import text_slices

# Elements whose content is never page text.
UNSEEN = frozenset(
    "script style noscript template head title svg math iframe object canvas audio video map".split()
)
# Elements that can stand in a page's head; any other one ends it, as its end tag may be left out.
HEAD_PARTS = frozenset("base link meta noscript script style template title".split())
# Form controls and their labels, left out with their texts.
CONTROLS = frozenset("button select textarea option label legend".split())
# Elements that start and end a block of text.
BLOCKS = frozenset(
    "html body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption article section "
    "main nav aside header footer blockquote pre figure figcaption address hr details summary center form fieldset".split()
)
# Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that the start of another of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

# Log odds of content for text below an element, or below a class, id or role that holds the word. Names often
# tell the layout around an element ("has-sidebar"), and some sites put a form around the whole page. So forms and
# names of boilerplate other than comments only count where most of the page's text lies outside the element.
TAG_ODDS = {
    "article": 4.0, "main": 3.0, "nav": -9.0, "footer": -9.0, "aside": -9.0, "header": -5.0, "menu": -9.0,
    "address": -3.0,
}
BOILERPLATE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|adsense|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|footer|foot|sidebar|side|"
    r"widgets?|cookies?|consent|notice|gdpr|newsletter|subscribe|signup|login|popup|modal|overlay|social|share|sharing|"
    r"related|recommend\w*|comments?|disqus|replies|reply|respond|pagination|pager|toolbar|masthead|copyright|legal|"
    r"complementary|contentinfo|navigation|search|tags?)(?:$|[\s_-])", re.I)
COMMENTS_NAME = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|reply|respond)(?:$|[\s_-])", re.I)
CONTENT_NAME = re.compile(
    r"(?:^|[\s_-])(?:article|content|entry|post|story|body|text|main|prose)(?:$|[\s_-])", re.I)
HEADER_NAME = re.compile(r"(?:^|[\s_-])(?:header|head|top)(?:$|[\s_-])", re.I)

NEIGHBOUR_COST = 0.6
SIBLING_COST = 0.6

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)"
    # A quote only encloses a value right after an equals sign; an unclosed one ends with the tag.
    r"(?P<attributes>(?:[^>=]|=\s*(?:\"[^\"<]*\"|'[^'<]*'|\"[^\"]*\"(?=[\s/>])|'[^']*'(?=[\s/>]))?)*+)(?:>|$)",
    re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Element:
    name: str
    number: int
    hidden: bool = False


@dataclass
class Block:
    element: int
    parent: int
    odds: float = 0.0
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


def element_odds(name: str, attributes: str) -> tuple[float, float]:
    """Log odds that always count, and those that count unless the element holds most of the page."""
    always, unless_most = TAG_ODDS.get(name, 0.0), -9.0 * (name == "form")
    if "=" in attributes and name not in ("html", "body"):
        names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
        if COMMENTS_NAME.search(names):
            always -= 8.0
        elif BOILERPLATE_NAME.search(names):
            unless_most -= 8.0
        elif HEADER_NAME.search(names):
            unless_most -= 3.0
        elif CONTENT_NAME.search(names):
            always += 2.0
    return always, unless_most


def add_element_odds(blocks: list[Block], parents: list[int], odds: list[tuple[float, float]]) -> None:
    """Give each block the odds of all elements around it. An element's number is above its parent's."""
    plain = [0] * len(parents)
    for block in blocks:
        plain[block.element] += max(0, len(block.text()) - block.linked)
    for number in range(len(parents) - 1, 0, -1):
        plain[parents[number]] += plain[number]
    total = [0.0] * len(parents)
    for number in range(1, len(parents)):
        always, unless_most = odds[number]
        total[number] = total[parents[number]] + always + unless_most * (2 * plain[number] <= plain[0])
    for block in blocks:
        block.odds = total[block.element]


def text_blocks(page: str) -> list[Block]:
    """Blocks of visible text in page order; missing end tags and a cut-off end are allowed."""
    blocks: list[Block] = []
    open_elements = [Element("", 0)]
    parents, odds = [0], [(0.0, 0.0)]
    current, at, links = None, 0, 0
    while at <= len(page):
        found = TOKEN.search(page, at)
        end = found.start() if found else len(page)
        if open_elements[-1].name == "head" and page[at:end].strip():
            open_elements.pop()
        if end > at and not open_elements[-1].hidden:
            piece = html.unescape(page[at:end])
            if current is None and piece.strip():
                top = next(e for e in reversed(open_elements) if e.name in BLOCKS or not e.name)
                current = Block(open_elements[-1].number, top.number)
                blocks.append(current)
            if current is not None:
                current.parts.append(piece)
                current.linked += links and len(piece.strip())
        if not found:
            break
        at = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if name in BLOCKS:
            current = None
        elif name == "br" and current is not None:
            current.parts.append(" ")
        if found["close"]:
            depth = next((k for k in range(len(open_elements) - 1, 0, -1) if open_elements[k].name == name), 0)
            if depth:
                links -= sum(e.name == "a" for e in open_elements[depth:])
                del open_elements[depth:]
            continue
        if open_elements[-1].name == "head" and name not in HEAD_PARTS:
            open_elements.pop()
        if name not in EMPTY and not found["attributes"].endswith("/"):
            if name in ("script", "style", "textarea", "title"):
                close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = close.end() if close else len(page)
                continue
            if name in SELF_CLOSING:
                depth = next((k for k in range(len(open_elements) - 1, 0, -1)
                              if open_elements[k].name in BLOCKS), 0)
                if depth and open_elements[depth].name == name:
                    del open_elements[depth:]
                    links = sum(e.name == "a" for e in open_elements)
            hidden = open_elements[-1].hidden or name in UNSEEN or name in CONTROLS
            parents.append(open_elements[-1].number)
            odds.append(element_odds(name, found["attributes"]))
            open_elements.append(Element(name, len(parents) - 1, hidden))
            links += name == "a"
    blocks = [b for b in blocks if b.text()]
    add_element_odds(blocks, parents, odds)
    return blocks


def content_odds(block: Block) -> float:
    """Log odds that a block is content: its place in the page, its share of links, its words and sentences."""
    text = block.text()
    odds = block.odds + 0.5 - 5.0 * min(1.0, block.linked / len(text))
    words = text.count(" ") + 1
    odds += min(words, 40) / 20 - 0.5 * (words < 4)
    return odds + 0.5 * (text[-1] in ".!?…。\"'»”")


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source: positive costs tie a node to it, negative ones to the sink."""
    source, sink = len(costs), len(costs) + 1
    graph: list[dict[int, float]] = [{} for _ in range(len(costs) + 2)]
    for node, cost in enumerate(costs):
        a, b = (source, node) if cost > 0 else (node, sink)
        graph[a][b] = abs(cost)
        graph[b][a] = 0.0
    for a, b, cost in edges:
        graph[a][b] = graph[a].get(b, 0.0) + cost
        graph[b][a] = graph[b].get(a, 0.0) + cost
    neighbours = [list(others) for others in graph]
    while True:
        # Every round sends all flow that the shortest ways can carry, so few rounds are needed for long pages.
        distance = [-1] * len(graph)
        distance[source] = 0
        waiting = deque([source])
        while waiting:
            node = waiting.popleft()
            for other, left in graph[node].items():
                if left > 1e-9 and distance[other] < 0:
                    distance[other] = distance[node] + 1
                    waiting.append(other)
        if distance[sink] < 0:
            return [distance[node] >= 0 for node in range(len(costs))]
        tried, path = [0] * len(graph), [source]
        while path:
            node = path[-1]
            if node == sink:
                steps = list(pairwise(path))
                flow = min(graph[a][b] for a, b in steps)
                for a, b in steps:
                    graph[a][b] -= flow
                    graph[b][a] += flow
                del path[1 + next(k for k, (a, b) in enumerate(steps) if graph[a][b] <= 1e-9):]
            elif tried[node] == len(neighbours[node]):
                path.pop()
                if path:
                    tried[path[-1]] += 1
            else:
                other = neighbours[node][tried[node]]
                if graph[node][other] > 1e-9 and distance[other] == distance[node] + 1:
                    path.append(other)
                else:
                    tried[node] += 1


def main_text(page: str) -> str:
    """Content blocks of a page joined by spaces; empty if there are none."""
    blocks = text_blocks(page)
    costs = [content_odds(b) for b in blocks]
    if min(costs, default=1.0) > 0:
        return " ".join(b.text() for b in blocks)
    edges, last = [], {}
    for k, block in enumerate(blocks):
        if k:
            edges.append((k - 1, k, NEIGHBOUR_COST))
        if block.parent in last:
            edges.append((last[block.parent], k, SIBLING_COST))
        last[block.parent] = k
    kept = minimum_cut(costs, edges)
    return " ".join(b.text() for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length in characters for each row of ``pages``.

    Null and empty pages give an empty text. Other columns are ignored, repeated rows are kept, and
    an empty table gives an empty result.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = [main_text(page or "") for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
