"""Hard negatives: rows of another label that score nearly as high as a positive.

Vectors are compared by inner product. Each gets one more component that brings
all to the same norm, so that near points are those of high inner product. A
cover tree over them splits the points of a node among well-separated ones of
their own and notes how far each child's points reach. A query's inner product
with any point of a node then differs from that with its centre by at most its
norm times that radius.

Queries descend together, best node first. A query leaves a node whose points all
lie outside its window of scores or below what it has found; the points of the
leaves that remain are scored exactly.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.llm.common import materialize

#: Vectors in one tree and queries that search it together; both bound a task's memory.
TREE_VECTORS, QUERIES = 16_384, 4_096
#: Points that a leaf holds at most unless they are equal, and children of a node.
LEAF_POINTS, CHILDREN = 1_024, 16
#: Relative allowance for rounding in radii and bounds.
SLACK = 1e-6
FOUND = "anchor_id long, positive_id long, found_id long, score double"


@dataclass
class Node:
    """Points within ``radius`` of ``centre``; a leaf lists them in ``members``."""

    centre: np.ndarray
    radius: float
    members: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray) -> Node:
    """A tree over ``points``, all of one norm.

    A node's children are points of its own, each as far as possible from those
    chosen before, until all points lie within half the node's radius of one or
    there are ``CHILDREN``; every point joins the nearest."""
    norm2 = float(points[0] @ points[0])
    allowance = SLACK * norm2**0.5

    def distances(members: np.ndarray, centre: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 * (norm2 - points[members] @ centre), 0))

    def grow(members: np.ndarray, centre: int) -> Node:
        reach = distances(members, points[centre])
        node = Node(points[centre], float(reach.max()) + allowance)
        if len(members) <= LEAF_POINTS or node.radius <= 2 * allowance:
            node.members = members
            return node
        nearest, owner, centres = reach, np.zeros(len(members), np.int64), [centre]
        while len(centres) < CHILDREN and nearest.max() > node.radius / 2:
            centres.append(members[nearest.argmax()])
            reach = distances(members, points[centres[-1]])
            closer = reach < nearest
            nearest = np.where(closer, reach, nearest)
            owner[closer] = len(centres) - 1
        node.children = [grow(members[owner == k], c) for k, c in enumerate(centres) if (owner == k).any()]
        return node

    return grow(np.arange(len(points)), 0)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width``, shorter ones followed by zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    rows = np.zeros((len(lists), width))
    rows[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return rows


def _width(column: pa.ChunkedArray) -> int:
    return int(column.combine_chunks().value_lengths().to_numpy().max())


def search(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The first ``k`` rows for each query: highest score, then smallest id.

    A query (anchor_id, positive_id, vector, label, same, low, high) takes rows
    (id, vector, label) of its own label if ``same``, else of others, with a score from
    ``low`` to ``high``, and never the anchor."""
    if not queries.num_rows or not rows.num_rows:
        return pa.table({f.name: pa.array([], f.type) for f in _found_schema()})
    width = max(_width(queries["vector"]), _width(rows["vector"]))
    points, q = _matrix(rows["vector"], width), _matrix(queries["vector"], width)
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    own, own_label, same = queries["anchor_id"].to_numpy(), queries["label"].to_numpy(), queries["same"].to_numpy()
    low, high = queries["low"].to_numpy(), queries["high"].to_numpy()
    norms, norms2 = np.sqrt((q * q).sum(axis=1)), (points * points).sum(axis=1)
    tree = cover_tree(np.column_stack([points, np.sqrt(norms2.max() - norms2)]))

    bar = low.copy()  # what a row must reach to be among the first k
    found: tuple[np.ndarray, np.ndarray, np.ndarray] = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
    turn = count()
    heap: list[tuple[float, int, Node, np.ndarray]] = [(0.0, next(turn), tree, np.arange(len(q)))]
    while heap:
        _, _, node, active = heapq.heappop(heap)
        middle, spread = q[active] @ node.centre[:width], norms[active] * node.radius * (1 + SLACK)
        active = active[(middle + spread >= bar[active]) & (middle - spread <= high[active])]
        if not len(active):
            continue
        for child in node.children:
            bound = q[active] @ child.centre[:width] + norms[active] * child.radius
            heapq.heappush(heap, (-float(bound.max()), next(turn), child, active))
        if node.members is None:
            continue
        scores = q[active] @ points[node.members].T
        taken = (labels[node.members] == own_label[active, None]) == same[active, None]
        taken &= (scores <= high[active, None]) & (ids[node.members] != own[active, None])
        if len(node.members) > k:
            kth = np.partition(np.where(taken, scores, -np.inf), -k, axis=1)[:, -k]
            bar[active] = np.maximum(bar[active], kth)
        which, member = np.nonzero(taken & (scores >= bar[active, None]))
        new = active[which], scores[which, member], ids[node.members[member]]
        query, score, row = (np.concatenate(pair) for pair in zip(found, new))
        order = np.lexsort([row, -score, query])
        query, score, row = query[order], score[order], row[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        bar[query[place == k - 1]] = np.maximum(bar[query[place == k - 1]], score[place == k - 1])
        found = query[place < k], score[place < k], row[place < k]
    query, score, row = found
    first = queries.select(["anchor_id", "positive_id"]).take(pa.array(query))
    return first.append_column("found_id", pa.array(row)).append_column("score", pa.array(score)).cast(_found_schema())


def _found_schema() -> pa.Schema:
    return pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("found_id", pa.int64()), ("score", pa.float64())])


def _nearest(queries: DataFrame, rows: DataFrame, k: int, trees: int) -> DataFrame:
    """``search`` over all rows: every chunk of queries meets every tree, and the
    best of all trees are kept."""
    chunks = queries.count() // QUERIES + 1
    dealt = lambda key, n: F.pmod(F.xxhash64(*key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", dealt(["anchor_id", "positive_id"], chunks).alias("chunk"), every(trees).alias("tree"))
    # New names for the columns that both sides take from one table.
    rows = rows.select("id", F.col("vector").alias("vector"), F.col("label").alias("label"))
    right = rows.select("*", dealt(["id"], trees).alias("tree"), every(chunks).alias("chunk"))
    found = left.groupBy("tree", "chunk").cogroup(right.groupBy("tree", "chunk")).applyInArrow(lambda q, r: search(q, r, k), FOUND)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    k_positives: int = 5,
    k_negatives: int = 5,
    percent: int = 80,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Hard negatives (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score) for the rows for which ``is_anchor`` holds.

    An anchor's positives are the ``k_positives`` other rows of its label with
    the highest inner product. For each, the negatives are the first ``k_negatives`` rows
    of other labels that score at least ``percent`` percent of the positive and
    no more than it. Equal scores go by smaller key. All are fewer where fewer rows qualify.

    Rows without key, label or vector, or with a missing or infinite component,
    take no part; shorter vectors count as followed by zeros. Components are whole
    numbers, so that scores are exact up to 2**53. ``key`` and ``label`` are integer columns."""
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(whole, F.lit(False))).select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.col(label).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    rows = materialize(rows)
    trees = rows.count() // TREE_VECTORS + 1
    anchors = rows.where("anchor").select(F.col("id").alias("anchor_id"), "vector", "label")
    rows = rows.drop("anchor")
    window = lambda same, low, high: [F.lit(same).alias("same"), low.cast("double").alias("low"), high.cast("double").alias("high")]

    first = anchors.select("anchor_id", F.lit(None).cast("long").alias("positive_id"), "vector", "label", *window(True, F.lit("-Infinity"), F.lit("Infinity")))
    positives = materialize(
        _nearest(first, rows, k_positives, trees).select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").cast("long").alias("positive_score"))
    )
    # The lowest whole number that is at least ``percent`` percent of the score.
    low = F.expr(f"-floor(-{percent} * positive_score / 100D)")
    second = positives.join(anchors, "anchor_id").select("anchor_id", "positive_id", "vector", "label", *window(False, low, F.col("positive_score")))
    negatives = _nearest(second, rows, k_negatives, trees)
    return negatives.join(positives, ["anchor_id", "positive_id"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").cast("long").alias("negative_score"),
    )
