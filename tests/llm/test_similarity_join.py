"""The similarity join against a comparison of all pairs, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from bedledger.llm import similarity_join

SCHEMA = "doc_id long, text string, row string, n int"
PASSAGE = [f"common{k}" for k in range(30)]


def made_texts(seed: int) -> list[str | None]:
    """Groups of near copies at similarities around the limit, texts with a common
    passage, copies that differ in case or white space, and odd texts."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("aeioklmnst", k=draw.randint(2, 6)))
    texts: list[str | None] = []
    for _ in range(25):
        base = [word() for _ in range(draw.choice([5, 20, 60, 150]))]
        for edits in (0, 0, 1, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts.append(" ".join(base).upper().replace(" ", "\n\t "))
        texts.append(" ".join(PASSAGE + base[:8]))
    texts += [None, "", " \n", "one", "One", "two words", "two  WORDS", "é É", "É É", "a b c", "a b c d", "a b c d a b c d"]
    draw.shuffle(texts)
    return texts


def plain_components(texts: list[str | None]) -> list[tuple]:
    def shingles(text: str | None) -> set:
        w = (text or "").encode().lower().split()
        return {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def top(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and top(a) != top(b):
                root[max(top(a), top(b))] = min(top(a), top(b))
    return [(k, len(sets[k]), top(k)) for k in range(len(texts))]


@pytest.mark.parametrize("pairs_per_member", [1000, 0])
def test_components_equal_a_comparison_of_all_pairs(spark, monkeypatch, pairs_per_member):
    monkeypatch.setattr(similarity_join, "PAIRS_PER_MEMBER", pairs_per_member)
    monkeypatch.setattr(similarity_join, "PART_TEXTS", 10)
    texts = made_texts(7)
    docs = spark.createDataFrame([(k, t, "kept", 1) for k, t in enumerate(texts)], SCHEMA)
    assert sorted(tuple(r) for r in similarity_join.similar_components(docs).collect()) == plain_components(texts)


def test_missing_and_repeated_keys_and_no_rows(spark):
    text = " ".join(f"w{k}" for k in range(50))
    docs = spark.createDataFrame([(3, text, "", 1), (3, text, "", 1), (None, text + " end", "", 1), (None, "alone here", "", 1), (None, None, "", 1)], SCHEMA)
    found = similarity_join.similar_components(docs).collect()
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, [(3, 47, 3), (3, 47, 3), (None, 48, 3), (None, 1, None), (None, 0, None)]))
    assert similarity_join.similar_components(docs.where("false")).count() == 0


def test_a_large_group_of_near_copies_is_one_component(spark):
    draw = random.Random(8)
    base = [f"w{k}" for k in range(300)]

    def copy() -> str:
        edited = list(base)
        for k in draw.sample(range(0, 300, 5), 5):
            edited[k] = f"x{draw.random()}"
        return " ".join(edited)

    texts = [copy() for _ in range(200)] + [" ".join(base)] + [copy() for _ in range(200)]
    docs = spark.createDataFrame([(k, t, "", 1) for k, t in enumerate(texts)], SCHEMA)
    assert {r.component_id for r in similarity_join.similar_components(docs).collect()} == {0}
