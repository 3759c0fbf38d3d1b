"""The main text of web pages: blocks are labelled content or boilerplate by a minimum cut."""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyflow.sources.tables import table_path

#: All of a tag up to its end; quoted values may hold a >.
ATTRIBUTES = r"(?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+"
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|noscript|template|textarea|title|select|svg|iframe)\b{ATTRIBUTES}(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end an open one of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
CONTENT = re.compile(r"\b(article|main|content|post|entry|story|body-?text)\b")
BOILERPLATE = re.compile(
    r"\b(nav|navigation|menu|header|footer|aside|sidebar|form|button|dialog|ads?|advert\w*|banner|sponsor\w*|promo\w*"
    r"|cookies?|consent|notice|alert|comments?|replies|respond|disqus|share|social|related|breadcrumbs?|newsletter"
    r"|subscribe|login|popup|modal|copyright|discussions?)\b"
)
#: Containers that belong to the article if they lie in it: its headline, and a section that discusses results.
OF_ARTICLE = re.compile(r"header\b|section\s+discussion\b|.*\b(?:article|content|entry|post|story)-(?:header|heading)\b")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: A container with a larger share of the article's text than this is a wrapper.
MOST = 0.8


@dataclass
class Block:
    """Text between two block-level tags, with the containers around it."""

    text: str
    parent: int
    evidence: float


def page_wrappers(places: list[str], blocks: list[tuple[str, int, int, list[int]]]) -> set[int]:
    """Elements around the article, or nearly all of it, whose names say nothing about the text in them.

    The article is the largest article element, else the largest main element,
    else the whole page.
    """
    size = [0] * len(places)
    for text, _, _, path in blocks:
        for k in path:
            size[k] += len(text)
    core = 0
    for kind in ("main", "article"):
        named = [k for k, x in enumerate(places) if x.split(" ")[0] == kind and size[k] and not BOILERPLATE.search(x)]
        core = max(named, key=size.__getitem__, default=core)
    held = [0] * len(places)
    for text, _, _, path in blocks:
        if core in path:
            for k in path:
                held[k] += len(text)
    return {k for k, x in enumerate(places) if x.split(" ")[0] in ("html", "body") or held[k] > MOST * size[core]}


def weigh(text: str, linked: int, places: list[tuple[str, bool]]) -> float:
    """How much speaks for content (above 0) or boilerplate (below) in a block and its containers.

    Containers come with whether they are wrappers, which never speak for boilerplate.
    """
    score = -1.0 + min(len(text), 400) / 200 + (0.5 if text[-1] in ".!?…”\"" else 0.0) - 4.0 * linked / len(text)
    inside = False
    for place, wrapper in places:
        if CONTENT.search(place):
            inside = True
            score += 3.0
        # A header within an article is its headline, one outside belongs to the site.
        if not wrapper and BOILERPLATE.search(place) and not (inside and OF_ARTICLE.match(place)):
            return score - 12.0
    return score


def find_blocks(page: str) -> list[Block]:
    blocks: list[tuple[str, int, int, list[int]]] = []
    places = [""]
    stack: list[tuple[str, int, int]] = [("", 0, 0)]
    pieces: list[str] = []
    linked, in_link, containers, at = 0, False, 1, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((text, min(linked, len(text)), stack[-1][2], [x[1] for x in stack]))
        pieces.clear()
        linked = 0

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            pieces.append(page[at : tag.start()])
            linked += (tag.start() - at) * in_link
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                in_link = not tag[2]
            elif name == "br":
                pieces.append(" ")
            continue
        close()
        in_link = False
        if tag[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
        elif name not in VOID:
            if name in SELF_CLOSING and stack[-1][0] == name:
                stack.pop()
            named = " ".join(x for found in NAMES.findall(tag[4] or "") for x in found).lower()
            places.append(f"{name} {named}".replace("_", "-"))
            stack.append((name, len(places) - 1, containers if name not in SELF_CLOSING else stack[-1][2]))
            containers += name not in SELF_CLOSING
    pieces.append(page[at:])
    close()
    wrappers = page_wrappers(places, blocks)
    return [
        Block(text, parent, weigh(text, linked, [(places[k], k in wrappers) for k in path]))
        for text, linked, parent, path in blocks
    ]


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The labelling with the least cost: True for nodes on the source side.

    A node costs its evidence if it is labelled against it, an edge its weight
    if its ends differ. Flow runs from nodes with positive evidence to nodes with
    negative evidence. Each round finds how far nodes are from the former, and
    then fills all shortest paths before it looks again.
    """
    room: list[dict[int, float]] = [{} for _ in evidence]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0) + weight
        room[b][a] = room[b].get(a, 0) + weight
    supply = list(evidence)
    while True:
        sources = [k for k, x in enumerate(supply) if x > 1e-9]
        distance = dict.fromkeys(sources, 0)
        queue, reached = deque(sources), False
        while queue:
            node = queue.popleft()
            reached |= supply[node] < -1e-9
            for other, free in room[node].items():
                if free > 1e-9 and other not in distance:
                    distance[other] = distance[node] + 1
                    queue.append(other)
        if not reached:
            return [k in distance for k in range(len(evidence))]
        # What is left to try of each node's edges in this round.
        left = {k: list(room[k]) for k in distance}
        for source in sources:
            path = [source]
            while path and supply[source] > 1e-9:
                node = path[-1]
                if supply[node] < -1e-9:
                    steps = list(zip(path, path[1:]))
                    flow = min(-supply[node], supply[source], *(room[a][b] for a, b in steps))
                    supply[node] += flow
                    supply[source] -= flow
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    path = [source]
                elif not left[node]:
                    path.pop()
                    if path:
                        left[path[-1]].pop()
                elif room[node][left[node][-1]] > 1e-9 and distance[left[node][-1]] == distance[node] + 1:
                    path.append(left[node][-1])
                else:
                    left[node].pop()


def main_text(page: str | None) -> str:
    """The article of a page, its blocks in order on lines of their own; empty if there is none."""
    blocks = find_blocks(page or "")
    edges = [
        (k, k + 1, 2.0 if a.parent == b.parent else 0.25) for k, (a, b) in enumerate(zip(blocks, blocks[1:]))
    ]
    # Blocks of one container are also tied to each other through the last one before them.
    last: dict[int, int] = {}
    for k, block in enumerate(blocks):
        if last.get(block.parent, k - 1) < k - 1:
            edges.append((last[block.parent], k, 1.0))
        last[block.parent] = k
    labels = minimum_cut([x.evidence for x in blocks], edges)
    return "\n".join(x.text for x, content in zip(blocks, labels) if content)


def extract_text(pages: DataFrame) -> DataFrame:
    """The pages with the main text of their html in the column text.

    Every block of text gets evidence for content or boilerplate from its
    length, links and containers. Neighbours, and blocks of one container, are
    tied to each other; the cheapest cut through these ties and the evidence
    separates the article from menus, notices, adverts, forms and comments.

    Null and empty html give an empty text. Rows are read one by one, so null
    ids, repeated rows and empty tables are fine. A column text of the input is
    replaced, html is dropped, all others stay as they are.
    """
    kept = [x for x in pages.columns if x not in ("text", "html")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = pa.array([main_text(x) for x in rows.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(rows.column(x) for x in kept), texts], names=[*kept, "text"])

    source = pages.select(*kept, F.col("html").cast("string"))
    schema = pages.select(*kept, F.lit("").alias("text")).schema
    return source.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
