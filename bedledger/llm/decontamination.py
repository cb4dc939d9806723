"""Benchmark items inside documents, allowing for edits.

An item may differ from a passage by a share of its length. Cut into one piece
more than that budget of edits, at least one piece of the item must occur
unchanged (the pigeonhole principle). An automaton finds every piece in one
pass over a document; around each hit, Myers' bit-parallel algorithm computes
the edit distance between the whole item and the best passage there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.llm.common import text_column

#: Edits allowed per character of an item.
ERROR_RATE = 0.06
#: Shorter items must occur unchanged and as whole words: with edits they would be found everywhere.
MIN_EDITED_CHARS = 40
#: Characters of items searched in one pass over the documents; more items take
#: more passes. A full block takes about 100 MB in each Python worker.
BLOCK_CHARS = 2_000_000


def normalized(text: str) -> str:
    """Lower case, every run of white space one space."""
    return " ".join(text.lower().split())


def budget_of(item: str, error_rate: float = ERROR_RATE) -> int:
    """Edits allowed for a whole item."""
    return int(len(item) * error_rate) if len(item) >= MIN_EDITED_CHARS else 0


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` neither begins nor ends inside a word."""
    joined = lambda k: 0 < k < len(text) and text[k - 1].isalnum() and text[k].isalnum()
    return not joined(start) and not joined(end)


def pieces(item: str, error_rate: float = ERROR_RATE) -> list[tuple[int, str]]:
    """(offset, piece): the item cut into its budget of edits plus one pieces of near equal length."""
    n = budget_of(item, error_rate) + 1
    cuts = [len(item) * k // n for k in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_distance(item: str, passage: str) -> int:
    """Smallest edit distance between ``item`` and any substring of ``passage``,
    by Myers' algorithm: one step of integer operations per character."""
    where: dict[str, int] = {}
    for k, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down = full, 0
    score = best = len(item)
    for c in passage:
        equal = where.get(c, 0)
        across = equal | down
        diagonal = (((equal & up) + up) ^ up) | equal
        right, left = down | ~(diagonal | up) & full, up & diagonal
        if right & top:
            score += 1
        elif left & top:
            score -= 1
        right, left = right << 1 & full, left << 1 & full
        up, down = left | ~(across | right) & full, right & across
        best = min(best, score)
    return best


class ItemSearch:
    """Finds a block of items in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE):
        self.items = items
        self.error_rate = error_rate
        self.automaton = None

    def _built(self) -> ahocorasick.Automaton:
        if self.automaton is None:
            owners: dict[str, list[tuple[int, int]]] = {}
            for k, (_, item) in enumerate(self.items):
                for offset, piece in pieces(item, self.error_rate):
                    owners.setdefault(piece, []).append((k, offset + len(piece) - 1))
            self.automaton = ahocorasick.Automaton()
            for piece, found in owners.items():
                self.automaton.add_word(piece, found)
            self.automaton.make_automaton()
        return self.automaton

    def matches(self, text: str | None) -> list[dict]:
        """Items within their budget of edits somewhere in the text, each with its smallest distance."""
        if not text or not self.items:
            return []
        text = normalized(text)
        best: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, owners in self._built().iter(text):
            for k, last in owners:
                item = self.items[k][1]
                budget = budget_of(item, self.error_rate)
                start = end - last
                if best.get(k) == 0 or (k, start) in tried:
                    continue
                if len(item) < MIN_EDITED_CHARS and not stands_alone(text, start, end + 1):
                    continue
                tried.add((k, start))
                if text.startswith(item, max(start, 0)):
                    best[k] = 0
                    continue
                distance = best_distance(item, text[max(0, start - budget) : start + len(item) + budget])
                if distance <= budget:
                    best[k] = min(distance, best.get(k, distance))
        return [{"item_id": self.items[k][0], "distance": d} for k, d in sorted(best.items())]


def _named(items: DataFrame, key: str, text: str) -> DataFrame:
    """(text, id): each distinct item text under its smallest key."""
    return items.where(F.col(text).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(text).alias("text")).agg(F.min(key).alias("id"))


def _searches(docs: DataFrame, items: DataFrame, key: str, text: str, error_rate: float, block_chars: int) -> Iterator[Callable]:
    """A column function per block of items that lists those found in a text.
    Blocks are formed by hash of the items' text and have a bounded size."""
    rows = _named(items, key, text)
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n = total // block_chars + 1
    for b in range(n):
        block = rows.where(F.pmod(F.xxhash64("text"), F.lit(n)) == b).collect()
        found = ItemSearch([(r.id, t) for r in sorted(block, key=lambda r: r.id) if (t := normalized(r.text))], error_rate)
        search = docs.sparkSession.sparkContext.broadcast(found)
        yield text_column(lambda texts, s=search: [s.value.matches(t) for t in texts], "array<struct<item_id:bigint,distance:int>>")


def leaks(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """(``key``, item_id, distance): every benchmark item found in a document.

    Compared in lower case with white space made single. NULL and empty texts
    hold no item; NULL and empty items and those without a key are never found;
    short items only as they are and as whole words. Items of equal text are all
    named. The documents are passed once per block of items, so the items sent to
    a task have a fixed bound."""
    found = []
    for column in _searches(docs, items, item_key, item_text, error_rate, block_chars):
        found.append(docs.select(F.col(key), column(text).alias("leak")).select(key, F.explode("leak").alias("leak")).select(key, "leak.*"))
    same = items.select(F.col(item_text).alias("text"), F.col(item_key).alias("same_id")).where("same_id IS NOT NULL")
    same = same.join(_named(items, item_key, item_text), "text").select(F.col("id").alias("item_id"), "same_id").distinct()
    return reduce(DataFrame.unionByName, found).join(same, "item_id").select(key, F.col("same_id").alias("item_id"), "distance")


def without_leaks(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The documents in which no benchmark item was found, with all their columns.

    Each row is judged by its own text, whatever its id."""
    for column in _searches(docs, items, item_key, item_text, error_rate, block_chars):
        docs = docs.where(F.size(column(text)) == 0)
    return docs
