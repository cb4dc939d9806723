"""The main text of web pages.

A page is parsed into a tree. Gradient-boosted trees judge every node that
holds text by its place and surroundings: text and link density of its subtree
and its parent's, names in its own and its ancestors' tags and attributes,
depth and siblings. The choice for the whole page is made at once: a node may
differ from its parent only at a price, so a paragraph does not leave its
article, or a menu entry its menu, for a small difference in score.

The trees learn from pages built here: paragraphs taken from a sample of the
pages, laid out at random as articles among menus, notices, adverts, forms,
comments and footers, whose places are therefore known.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import escape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.llm.common import materialize, text_column

#: Pages sampled for their paragraphs; the bound of what training reads.
SAMPLE_PAGES = 200
#: Text of fewer than four words, as in scripts without blanks, is a paragraph from this length on.
UNSPACED_CHARS = 20
#: Score that a change between main and other text must gain from parent to child.
CHANGE_PRICE = 3.0

VOID = set("area base br col embed hr img input link meta source track wbr".split())
SILENT = set("script style noscript template title head svg iframe select button textarea object canvas".split())
BLOCKS = set(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: An opening tag ends an open element of these, unless one of the second set lies between.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
        "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
#: Names in tags and attributes that speak against and for main text.
OTHER = set(
    "nav menu footer header aside sidebar ad ads advert advertisement banner sponsored cookie consent notice alert comment comments "
    "reply form login search share social related promo subscribe newsletter breadcrumb breadcrumbs popup modal widget toolbar pager".split()
)
MAIN = set("article main content post entry story body text".split())


@dataclass
class Node:
    """An element: its tag, parent and what its tag and attributes are called."""

    tag: str
    parent: int
    depth: int
    names: set[str]
    mark: str | None
    silent: bool


class Page(HTMLParser):
    """The elements of a page in order and its text as (element, block, text)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("", 0, 0, set(), None, False)]
        self.texts: list[tuple[int, int, str]] = []
        self.path = [0]
        self.open: Counter[str] = Counter()
        self.block = 0
        self.feed(html)
        self.close()

    def _end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags`` unless one of ``within`` is met first."""
        if any(self.open[t] for t in tags):
            for k in range(len(self.path) - 1, 0, -1):
                tag = self.nodes[self.path[k]].tag
                if tag in tags:
                    self.open.subtract(self.nodes[n].tag for n in self.path[k:])
                    del self.path[k:]
                    return
                if tag in within:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.block += 1
            self._end({"p"}, BLOCKS - {"p"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in VOID:
            self.texts.append((self.path[-1], self.block, " "))
            return
        held = dict(attrs)
        said = " ".join(held.get(a) or "" for a in ("class", "id", "role"))
        parent = self.nodes[self.path[-1]]
        node = Node(tag, self.path[-1], parent.depth + 1, {tag, *re.findall("[a-z]+", said.lower())}, held.get("data-part"), parent.silent or tag in SILENT)
        self.path.append(len(self.nodes))
        self.nodes.append(node)
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        self._end({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.nodes[self.path[-1]].silent:
            self.texts.append((self.path[-1], self.block, data))


def node_features(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Characters of each element's own text, and a row of features per element."""
    n = len(page.nodes)
    own, marks, tags, linked, paragraphs, children = (np.zeros(n) for _ in range(6))
    for node, _, text in page.texts:
        own[node] += len(text.strip())
        marks[node] += sum(map(text.count, ".,;:!?"))
    total = own.copy()
    other, main, rank = np.zeros(n), np.zeros(n), np.zeros(n)
    for k, node in enumerate(page.nodes[1:], 1):
        rank[k] = children[node.parent]
        children[node.parent] += 1
        other[k] = 1 if node.names & OTHER else other[node.parent] / 2
        main[k] = 1 if node.names & MAIN and node.tag != "body" else main[node.parent] / 2
    for k in range(n - 1, 0, -1):
        node = page.nodes[k]
        if node.tag == "a":
            linked[k] = total[k]
        for sums, more in ((total, 0), (marks, 0), (tags, 1), (linked, 0), (paragraphs, node.tag == "p")):
            sums[node.parent] += sums[k] + more
    parent = np.array([node.parent for node in page.nodes])
    start = np.cumsum(own) - own
    density, links = total / (tags + 1), linked / (total + 1)
    columns = [
        np.array([node.depth for node in page.nodes]), np.log1p(own), np.log1p(total), np.log1p(density), links, marks / (total + 1),
        np.log1p(total[parent]), np.log1p(density[parent]), links[parent], paragraphs[parent], rank, children[parent],
        other, main, start / (total[0] + 1), total / (total[0] + 1),
    ]
    return own, np.stack(columns, 1).astype(float)


def choose(page: Page, scores: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Which elements hold main text: the choice of highest total score, less
    the price of each element that differs from its parent."""
    inside, outside = scores * np.log1p(own), np.zeros(len(own))
    for k in range(len(own) - 1, 0, -1):
        parent = page.nodes[k].parent
        inside[parent] += max(inside[k], outside[k] - CHANGE_PRICE)
        outside[parent] += max(outside[k], inside[k] - CHANGE_PRICE)
    chosen = np.zeros(len(own), bool)
    chosen[0] = inside[0] > outside[0]
    for k in range(1, len(own)):
        lead = CHANGE_PRICE if chosen[page.nodes[k].parent] else -CHANGE_PRICE
        chosen[k] = inside[k] - outside[k] + lead > 0
    return chosen


#: Other parts of a page: their tags, names and what they hold.
PARTS = [
    ("nav", ["", "menu", "main-nav"], "links"), ("header", ["", "site-header"], "links"), ("ul", ["menu", "breadcrumbs"], "links"),
    ("div", ["ad", "advert", "banner", "sponsored"], "text"), ("aside", ["", "sidebar", "related"], "mixed"), ("div", ["sidebar", "widget"], "mixed"),
    ("div", ["cookie-notice", "notice", "alert"], "text"), ("form", ["", "search", "newsletter"], "text"), ("footer", ["", "footer"], "text"),
    ("section", ["comments"], "texts"), ("div", ["comments", "comment-list"], "texts"), ("div", ["share", "social"], "links"),
]
HOLDERS = [("article", [""]), ("main", [""]), ("div", ["content", "post", "entry-content", "article-body", ""]), ("section", ["", "story"])]


def first_words(text: str, n: int) -> str:
    """The first ``n`` words; of text written without blanks about as much."""
    words = text.split()
    return " ".join(words[:n]) if len(words) >= 4 else text[: 3 * n]


def built_page(paragraphs: list[str], draw: random.Random) -> str:
    """A page whose main text and other parts are marked by ``data-part``."""

    def few(a: int, b: int) -> list[str]:
        return [escape(draw.choice(paragraphs)) for _ in range(draw.randint(a, b))]

    def opened(tag: str, names: list[str], part: str) -> str:
        name = draw.choice(names)
        return f'<{tag}{f" class={chr(34)}{name}{chr(34)}" if name else ""} data-part="{part}">'

    def other(tag: str, names: list[str], holds: str) -> str:
        links = "".join(f'<li><a href="#">{first_words(t, 2)}</a></li>' for t in few(3, 8))
        short = first_words(few(1, 1)[0], draw.randint(3, 25))
        body = {"links": f"<ul>{links}</ul>", "text": short, "mixed": f"<h3>{short[:30]}</h3><ul>{links}</ul><p>{short}</p>",
                "texts": "".join(f"<div><b>{t[:8]}</b><p>{t}</p></div>" for t in few(1, 4))}
        return f"{opened(tag, names, 'other')}{body[holds]}</{tag}>"

    tag, names = draw.choice(HOLDERS)
    text = [f"<p>{t}</p>" for t in few(1, 9)]
    if draw.random() < 0.3:
        text.insert(draw.randint(0, len(text)), other(*draw.choice(PARTS)))
    title = first_words(few(1, 1)[0], 9)
    before, after = ("".join(other(*part) for part in draw.sample(PARTS, draw.randint(1, 4))) for _ in range(2))
    wrap = ("<div>", "</div>") if draw.random() < 0.5 else ("", "")
    return f"<html><body>{wrap[0]}{before}{opened(tag, names, 'main')}<h1>{title}</h1>{''.join(text)}</{tag}>{after}{wrap[1]}</body></html>"


def _labelled_nodes(pages: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Features and label of the text elements of built pages, four per page read."""
    for frame in pages:
        for html in frame["html"]:
            blocks = [" ".join(t.split()) for _, _, t in Page(html).texts]
            paragraphs = [t for t in blocks if len(t.split()) >= 4 or len(t) >= UNSPACED_CHARS]
            draw = random.Random(len(html))
            for _ in range(4 if paragraphs else 0):
                page = Page(built_page(paragraphs, draw))
                parts: list[str | None] = []
                for node in page.nodes:
                    parts.append(node.mark or (parts[node.parent] if parts else None))
                own, features = node_features(page)
                held = own > 0
                label = np.array([float(p == "main") for p in parts])
                yield pd.DataFrame({"label": label[held], "features": list(features[held])})


@dataclass
class Trees:
    """Boosted regression trees as arrays: a leaf points at itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: list[int]
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Sum of the trees per row; above 0 means main text."""
        total = np.zeros(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                goes_left = rows[np.arange(len(rows)), self.feature[at]] <= self.threshold[at]
                at = np.where(goes_left, self.left[at], self.right[at])
            total += self.value[at]
        return total


def train(pages: DataFrame, html: str = "html", depth: int = 4, trees: int = 10) -> Trees | None:
    """Boosted trees from pages built of the paragraphs of a bounded sample; None if there is no text to build from."""
    texts = pages.select(F.col(html).alias("html")).where("html IS NOT NULL")
    share = min(1.0, SAMPLE_PAGES / max(1, texts.count()))
    # Only the sample goes to two tasks; all others read the table. The order makes training repeatable.
    sample = texts.sample(share, seed=3).repartition(2, "html").sortWithinPartitions(F.xxhash64("html"))
    rows = materialize(sample.mapInPandas(_labelled_nodes, "label double, features array<double>"))
    if rows.select("label").distinct().count() < 2:
        return None
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(rows.select("label", array_to_vector("features").alias("features")))
    table: list[list[float]] = []

    def add(node, weight: float) -> int:
        k = len(table)
        table.append([0, 0.0, k, k, weight * node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            table[k][:2] = [split.featureIndex(), split.threshold()]
            table[k][2:4] = [add(node.leftChild(), weight), add(node.rightChild(), weight)]
        return k

    roots = [add(tree._call_java("rootNode"), weight) for tree, weight in zip(fitted.trees, fitted.treeWeights)]
    columns = np.array(table).T
    return Trees(columns[0].astype(int), columns[1], columns[2].astype(int), columns[3].astype(int), columns[4], roots, depth)


def main_text(html: str | None, trees: Trees | None) -> str:
    """The main text of one page, a blank line between blocks."""
    if not html or trees is None:
        return ""
    page = Page(html)
    own, features = node_features(page)
    chosen = choose(page, trees.score(features), own)
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if chosen[node]:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(t for parts in blocks.values() if (t := " ".join("".join(parts).split())))


def with_main_text(pages: DataFrame, trees: Trees | None, html: str = "html", to: str = "text") -> DataFrame:
    """``pages`` with their main text in column ``to``; empty for NULL, empty and textless pages."""
    shared = pages.sparkSession.sparkContext.broadcast(trees)
    return pages.withColumn(to, text_column(lambda texts: [main_text(t, shared.value) for t in texts], "string")(html))
