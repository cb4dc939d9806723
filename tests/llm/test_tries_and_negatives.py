"""The prefix trie and hard-negative mining against plain Python loops, on
small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from bedledger.llm import hard_negatives, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, key string"
LISTS = "conv_id long, turns array<struct<role:string,text:string>>, node string"


def plain_trie(conversations: list[tuple]) -> set[tuple]:
    """The nodes of (id, turns) computed from every beginning of every conversation."""
    members: dict[tuple, list[int]] = {}
    ends: dict[tuple, list[int]] = {}
    for c, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or ())
        ends.setdefault(turns, []).append(c)
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
    rows = set()
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(o[: len(m)] == m and len(o) == len(m) + 1 for o in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        rows.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, digest))
    return rows


def random_conversations(seed: int, n: int) -> list[tuple]:
    draw = random.Random(seed)
    texts = ["", "é", "yes", "no no", None]
    return [(k, [(draw.choice(["user", None, ""]), draw.choice(texts)) for _ in range(draw.choice([0, 1, 2, 3, 3, 9]))]) for k in range(n)]


def test_trie_equals_plain_python(spark, monkeypatch):
    conversations = random_conversations(1, 250) + [(900 + k, [("user", "same"), ("bot", "answer")]) for k in range(40)] + [(2000, None)]
    rows = spark.createDataFrame([(c, t, "kept") for c, t in conversations] + [(None, [("user", "no id")], "x")], LISTS)
    wanted = plain_trie(conversations)
    for turns_per_shard in (10**6, 60):
        monkeypatch.setattr(prefix_trie, "SHARD_TURNS", turns_per_shard)
        found = prefix_trie.prefix_trie(rows).collect()
        assert len(found) == len(wanted)
        assert {tuple(r) for r in found} == wanted


def test_trie_of_nothing_and_of_one_long_conversation(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], LISTS)).count() == 0
    long = [(7, [("user", f"t{k}") for k in range(3000)])]
    found = {(r.depth, r.n_leaves, r.n_children) for r in prefix_trie.prefix_trie(spark.createDataFrame([(*long[0], "")], LISTS)).collect()}
    assert found == {(d, 1, int(d < 3000)) for d in range(3001)}


def test_turn_lists_are_ordered_with_null_turns_first(spark):
    rows = [(1, 2, "b", "second", ""), (1, None, None, None, ""), (1, 1, "a", "first", ""), (1, 1, "a", "again", "")]
    (row,) = prefix_trie.with_turn_lists(spark.createDataFrame(rows, TURNS)).collect()
    assert [tuple(t) for t in row.turns] == [("", ""), ("a", "again"), ("a", "first"), ("b", "second")]


def test_closing_parentheses_equal_a_stack():
    draw = random.Random(4)
    for n in (1, 2, 9, 300):
        text, open_ = [1], 1
        left = n - 1
        while open_:
            step = 1 if left and (open_ == 1 or draw.random() < 0.5) else -1
            text.append(step)
            left -= step == 1
            open_ += step
        stack, pairs = [], {}
        for k, step in enumerate(text):
            if step == 1:
                stack.append(k)
            else:
                pairs[stack.pop()] = k
        opens = np.array(sorted(pairs))
        assert prefix_trie.findclose(np.cumsum(text), opens).tolist() == [pairs[k] for k in opens]


def plain_negatives(rows: list[tuple], anchors: set[int], percent: int = 80) -> set[tuple]:
    out = set()
    good = [r for r in rows if None not in r[:3] and all(x is not None and abs(x) < float("inf") for x in r[1])]
    score = lambda a, b: int(sum(x * y for x, y in zip(a[1], b[1])))
    for a in (r for r in good if r[0] in anchors):
        near = lambda of: sorted(((-score(a, r), r[0]) for r in of))
        for minus, positive in near(r for r in good if r[2] == a[2] and r[0] != a[0])[:5]:
            fits = [(m, k) for m, k in near(r for r in good if r[2] != a[2]) if percent * -minus <= 100 * -m <= 100 * -minus]
            out |= {(a[0], positive, rank + 1, k, -minus, -m) for rank, (m, k) in enumerate(fits[:5])}
    return out


def test_hard_negatives_equal_plain_python(spark, monkeypatch):
    draw = random.Random(5)
    centres = [[draw.randint(-40, 40) for _ in range(6)] for _ in range(12)]
    vectors = [[float(x + draw.randint(-6, 6)) for x in draw.choice(centres)] for _ in range(500)] + [[9.0, 9.0, 9.0, 0.0, 0.0, 0.0]] * 80
    rows = [(k, v, draw.randrange(4)) for k, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1010, [1.0, None], 1), (1020, [float("nan")], 1), (1030, [float("inf"), 1.0], 2), (1040, [], 1), (1050, [1.0], None), (None, [1.0], 1)]
    frame = spark.createDataFrame([(*r, 1.5) for r in rows], "vec_id long, embedding array<double>, label int, score double")
    wanted = plain_negatives(rows, {r[0] for r in rows if r[0] is not None and r[0] % 10 == 0})
    assert len(wanted) > 500
    for per_tree, per_chunk in ((10_000, 10_000), (100, 30)):
        monkeypatch.setattr(hard_negatives, "TREE_VECTORS", per_tree)
        monkeypatch.setattr(hard_negatives, "QUERIES", per_chunk)
        found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
        assert len(found) == len(wanted)
        assert {tuple(r) for r in found} == wanted
    assert hard_negatives.hard_negatives(frame.where("false"), F.lit(True)).count() == 0


def test_deep_trees_find_what_a_scan_finds(monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_POINTS", 8)
    monkeypatch.setattr(hard_negatives, "CHILDREN", 3)
    draw = np.random.default_rng(6)
    centres = draw.integers(-500, 500, (40, 8))
    points = (centres[draw.integers(0, 40, 3000)] + draw.integers(-9, 9, (3000, 8))).astype(float)
    rows = pa.table({"id": np.arange(3000), "vector": pa.array(list(points)), "label": np.arange(3000) % 3})
    queries = rows.slice(0, 20).rename_columns(["anchor_id", "vector", "label"])
    queries = queries.append_column("positive_id", pa.nulls(20, pa.int64())).append_column("same", pa.array([False] * 20))
    queries = queries.append_column("low", pa.array([-np.inf] * 20)).append_column("high", pa.array([900_000.0] * 20))
    found: dict[int, list] = {}
    for r in hard_negatives.search(queries, rows, 4).to_pylist():
        found.setdefault(r["anchor_id"], []).append((-r["score"], r["found_id"]))
    scores = points[:20] @ points.T
    for a in range(20):
        fits = sorted((-scores[a, k], k) for k in range(3000) if k % 3 != a % 3 and scores[a, k] <= 900_000)
        assert sorted(found[a]) == fits[:4]
