"""Text operators against libraries, brute force and held-out labels, and on
odd rows. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bedledger.llm import byte_pairs, decontamination, language, maxent, near_duplicates, quality, token_counts
from bedledger.llm.queries import RANKS, TOKENIZER

SYLLABLES = "ka to mi re sun dol ver ich que ein th er on an".split()
#: NULL, empty, blank, repeated, accented, emoji and long texts.
ODD = [None, "", "  \n\t ", "a", "It's 3 o'clock; don't wait...  \n", "same text here", "same text here", "Überraschung 中文 текст 🙂 ½x", "word " * 30_000, "x" * 5_000]


def words(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts beside columns whose names the operators use themselves."""
    rows = [(k, t, "en", k * 1.5, "kept") for k, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id double, bands string")


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


def test_token_ids_equal_the_library_and_decode_back(spark, odd_docs, ranks):
    library = tiktoken.Encoding("test", pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+", mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.with_decoded(byte_pairs.with_token_ids(odd_docs, ranks), ranks).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_encoding_and_decoding_in_one_step_equals_both_steps(spark, odd_docs, ranks, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED_BYTES", 1_000)
    steps = byte_pairs.with_decoded(byte_pairs.with_token_ids(odd_docs, ranks), ranks).select("doc_id", "token_ids", "decoded")
    once = byte_pairs.with_round_trip(odd_docs, ranks).select("doc_id", "coded.*")
    assert once.columns == steps.columns
    assert sorted(once.collect()) == sorted(steps.collect())


def test_lists_of_ids_decode_without_a_loop_over_their_ids():
    pieces = byte_pairs.token_bytes({b"a": 0, b"b": 1, b"ab": 3})
    ids = pa.array([[9], [3, 0], None, [], [1]], pa.list_(pa.int32()))[1:]
    assert byte_pairs.decoded(ids, pieces).to_pylist() == [b"aba", b"", b"", b"b"]


def test_folded_merges_equal_merges_in_python(spark, ranks):
    draw = random.Random(1)
    texts = [f" {w}" for w in words(draw, 60)] + ["é", "\n\n", "a"]
    rows = spark.createDataFrame([(t,) for t in texts], "word string").select("word", byte_pairs.merged(F.col("word"), ranks).alias("tokens")).collect()
    for row in rows:
        assert [ranks[bytes.fromhex(t)] for t in row.tokens] == byte_pairs.merge_bytes(row.word.encode(), ranks)


def test_token_counts_equal_the_library(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    library = Tokenizer.from_file(path)
    for row in token_counts.with_token_counts(odd_docs, path, 512).collect():
        n = len(library.encode(row.text or "", add_special_tokens=False))
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (n, len((row.text or "").encode()), n > 512)
    text = " ".join(words(random.Random(2), 3000)) + " <|endoftext|> 1 2  3"
    assert "".join(token_counts.parts(text, 100)) == text
    assert sum(len(library.encode(p).ids) for p in token_counts.parts(text, 100)) == len(library.encode(text).ids)


def test_near_duplicate_classes_equal_brute_force(spark):
    draw = random.Random(3)
    texts: list[str | None] = []
    for _ in range(25):
        base = words(draw, draw.randint(60, 200))
        for edits in (0, 0, 1, 2, 3, 12):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts += ["", "", None, None, "two words", "two words", "two  words"]
    found = dict(near_duplicates.duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect())

    def shingles(t: str) -> set:
        w = t.split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = {k: shingles(t) for k, t in enumerate(texts) if t is not None}
    root = {k: k for k in range(len(texts))}

    def top(k: int) -> int:
        return k if root[k] == k else top(root[k])

    for a in sets:
        for b in sets:
            same = texts[a] == texts[b] or (sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
            if a < b and same and top(a) != top(b):
                root[max(top(a), top(b))] = min(top(a), top(b))
    assert found == {k: top(k) for k in root}


def test_copies_of_an_original_in_the_middle_are_one_class(spark):
    draw = random.Random(9)
    base = [f"w{k}" for k in range(400)]

    def copy() -> str:
        edited = list(base)
        for k in draw.sample(range(0, 400, 5), 7):
            edited[k] = f"x{draw.random()}"
        return " ".join(edited)

    texts = [copy() for _ in range(150)] + [" ".join(base)] + [copy() for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.duplicate_classes(docs).collect()} == {0}


def test_blocks_link_all_similar_texts(spark, monkeypatch):
    draw = random.Random(10)
    chain = [set(range(k * 10, k * 10 + 100)) for k in range(40)]
    loose = [set(draw.sample(range(10_000, 90_000), 100)) for _ in range(20)]
    sets = dict(enumerate(chain + loose))
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    members = spark.createDataFrame([(1, k, k) for k in sets], "bucket long, id long, root long")
    blocks = near_duplicates._blocks(members).join(spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()], "id long, s array<int>"), "id")
    links = blocks.groupBy("bucket", "row_block", "block").applyInArrow(lambda block: near_duplicates.links_in_block(block), "a long, b long")
    assert {(r.node, r.root) for r in near_duplicates.connected(links).collect()} == {(k, 0) for k in range(1, 40)}


def test_signatures_agree_as_often_as_weighted_sets_do():
    import numpy as np

    a, b = np.arange(300, dtype=np.uint64), np.arange(100, 400, dtype=np.uint64)
    wa, wb = np.where(a % 3, 1.0, 4.0), np.where(b % 2, 2.0, 0.5)
    joined = {int(x): [w, 0.0] for x, w in zip(a, wa)}
    for x, w in zip(b, wb):
        joined.setdefault(int(x), [0.0, 0.0])[1] = w
    expected = sum(map(min, joined.values())) / sum(map(max, joined.values()))
    k = 4096
    agree = (near_duplicates.signature(a, wa, k) == near_duplicates.signature(b, wb, k)).mean()
    assert abs(agree - expected) < 4 * math.sqrt(expected * (1 - expected) / k)


def test_leaks_are_found_despite_edits(spark):
    draw = random.Random(4)
    items = [" ".join(words(draw, 30)) for _ in range(6)]
    around = lambda t: " ".join([*words(draw, 40), t, *words(draw, 40)])
    typo = items[2][:50] + "#" + items[2][52:]
    texts = [around(items[0]), around(items[1].upper().replace(" ", "\n")), around(typo), around(items[3][: len(items[3]) // 2]), around(""), None, ""]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, item_id int")
    tests = spark.createDataFrame([*enumerate(items), (9, None), (10, ""), (11, items[0])], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in decontamination.leaks(docs, tests, block_chars=300).collect()}
    assert found == {(0, 0): 0, (0, 11): 0, (1, 1): 0, (2, 2): 2}
    assert [r.doc_id for r in decontamination.without_leaks(docs, tests, block_chars=300).orderBy("doc_id").collect()] == [3, 4, 5, 6]


def test_short_items_leak_only_as_whole_words(spark):
    tests = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "art of war"), (3, "art of war"), (None, "never named"), (4, " ")], "item_id long, text string")
    texts = ["Q: who  wrote EMMA? A: Austen", "the art of war.", "a start of war", "part of warning", "who wrote emna?", "never named"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {tuple(r) for r in decontamination.leaks(docs, tests).collect()} == {(0, 1, 0), (1, 2, 0), (1, 3, 0)}


def test_leaking_documents_go_by_row_not_by_id(spark):
    tests = spark.createDataFrame([(1, "who wrote this famous novel")], "item_id long, text string")
    rows = [(None, "who wrote this famous novel"), (None, "clean"), (7, "say who wrote this famous novel now"), (7, "clean too"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in decontamination.without_leaks(docs, tests).collect()} == {(None, "clean"), (7, "clean too"), (8, None)}


def test_columns_named_like_row_numbers_survive(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (2, "a b c", "y")], "doc_id long, text string, _ROW string")
    assert [tuple(r) for r in near_duplicates.one_per_class(docs).collect()] == [(1, "a b c", "x")]


def test_bit_parallel_distance_equals_the_table():
    draw = random.Random(5)
    for _ in range(200):
        item, passage = ("".join(draw.choices("abc", k=draw.randint(1, 12))) for _ in range(2))
        row = [0] * (len(passage) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(passage, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        assert decontamination.best_distance(item, passage) == min(row)


def test_quality_counts_and_verdicts(odd_docs, spark):
    assert {r.quality.kept for r in quality.with_quality(odd_docs).collect()} == {False}
    draw = random.Random(6)
    good = "\n".join(" ".join(words(draw, 20)) for _ in range(5))
    texts = [good, good.upper(), good.replace(" ", "### "), good.replace(" ", "! "), good + "\n" + good]
    rows = quality.with_quality(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.quality.kept for r in rows] == [True, False, False, False, False]
    assert rows[4].quality.n_dup_lines == 5 and rows[4].quality.base_failed
    always = quality.Cascade({"slow": lambda t: False, "hit": lambda t: True}, sample_texts=3)
    assert all(always.rejects(quality.Text("a")) for _ in range(5)) and always.order[0](None)


def test_languages_of_held_out_and_mixed_texts(spark, odd_docs):
    draw = random.Random(7)
    kinds = {"aa": "ka to mi re sun".split(), "bb": "dol ver ich ein".split(), "cc": "que th er on an".split()}
    text = lambda lang, n: " ".join("".join(draw.choices(kinds[lang], k=3)) for _ in range(n))
    rows = [(text(lang, 60), lang) for lang in kinds for _ in range(20)]
    model = language.train(spark.createDataFrame([*rows, (None, "aa"), ("text", None)], "text string, lang string"))
    for lang in kinds:
        assert language.identify(text(lang, 30), model)["lang_pred"] == lang
    mixed = language.identify(text("aa", 60) + " " + text("bb", 30), model)
    assert mixed["languages"] == ["aa", "bb"] and 0.5 < mixed["score"] < 0.8
    found = [r.language for r in language.with_language(odd_docs, model).orderBy("doc_id").collect()]
    assert [f.lang_pred for f in found[:3]] == ["und"] * 3 and found[0].score == 0
    nothing = language.train(spark.createDataFrame([], "text string, lang string"))
    assert language.identify("some text", nothing)["lang_pred"] == "und"


def test_language_model_counts_and_beats_word_counts(spark, odd_docs):
    draw = random.Random(8)

    def text() -> str:
        kind = draw.choice([SYLLABLES[:7], [s + "$" for s in SYLLABLES[7:]]])
        return " ".join(draw.choices(kind, k=80))

    train, rest = [text() for _ in range(1500)], [text() for _ in range(30)] + [None, "Unseen WORDS"]
    scorer = maxent.train(spark.createDataFrame([(t,) for t in train], "text string"))
    scores = {r.doc_id: r for r in maxent.with_scores(spark.createDataFrame(list(enumerate(rest)), "doc_id long, text string"), scorer).collect()}
    counts = Counter(w for t in train for w in maxent.tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    for k, t in enumerate(rest):
        own = maxent.tokens(t)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert scores[k].base_score == pytest.approx(base) and scores[k].n_known == sum(counts[w] > 0 for w in own)
    assert sum(scores[k].score for k in range(30)) > 0.9 * sum(scores[k].base_score for k in range(30))
    assert maxent.with_scores(odd_docs, scorer).count() == len(ODD)


def test_documents_without_or_with_repeated_ids_count_once_each(spark, monkeypatch):
    monkeypatch.setattr(maxent, "COMMON_WORDS", 0)
    draw = random.Random(11)
    texts = [" ".join(words(draw, 40)) for _ in range(6)]
    ids = [None, None, 7, 7, 7, 8]
    docs = spark.createDataFrame([*zip(ids, texts), (7, texts[5]), (None, texts[0]), (None, None)], "doc_id long, text string")
    kept = near_duplicates.one_per_class(docs).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [*zip(ids[:5], texts), (7, texts[5]), (None, None)]))
    scorer = maxent.train(docs)
    scores = maxent.with_scores(docs, scorer).collect()
    assert len(scores) == 9 and all(r.n_known == r.n_tokens for r in scores)


def test_empty_tables(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    results = [
        byte_pairs.with_token_ids(docs, ranks), token_counts.with_token_counts(docs, path, 1), near_duplicates.duplicate_classes(docs),
        near_duplicates.one_per_class(docs), decontamination.leaks(docs, items), quality.with_quality(docs),
        language.with_language(docs, language.train(docs)), maxent.with_scores(docs, maxent.train(docs)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
