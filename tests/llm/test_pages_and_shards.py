"""Main text of pages, revisits and resharding. Pages and captures are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from bedledger.llm import main_text, resharding, revisits


def test_main_text_of_pages_never_seen(spark):
    draw = random.Random(1)
    sentence = lambda n: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(n)).capitalize() + "."
    pages = [f"<html><body><article><p>{sentence(30)}</p><p>{sentence(20)}</p></article></body></html>" for _ in range(60)]
    frame = spark.createDataFrame([(p, 1) for p in pages] + [(None, 1), ("", 1)], "html string, text int")
    trees = main_text.train(frame)
    hits = 0
    for _ in range(20):
        a, b, c = sentence(25), sentence(40), sentence(12)
        page = (
            f'<body><nav><ul><li><a href="/">{c[:9]}</a><li><a href="/x">More</a></ul></nav><div class="cookie-notice">{c}</div>'
            f'<div class="post"><h1>Title &amp; more</h1><p>{a}<br>\n next<p><b>{b}</b></p></div>'
            f'<section class="comments"><p>{c}</p></section><footer>&copy; {c}</footer><script>var t = "</p>";</script>'
        )
        hits += main_text.main_text(page, trees) == f"Title & more\n\n{a} next\n\n{b}"
    assert hits >= 18
    texts = [r.text for r in main_text.with_main_text(frame, trees).collect()]
    assert texts[-2:] == ["", ""] and all(texts[:-2])
    assert main_text.train(frame.where("false")) is None


def test_pages_written_without_blanks_have_text(spark):
    draw = random.Random(5)
    sentence = lambda n: "".join(chr(draw.randint(0x4E00, 0x9000)) for _ in range(n)) + "。"
    bodies = [[sentence(60), sentence(90)] for _ in range(20)]
    pages = [f"<body><nav><a href='/'>{sentence(3)}</a></nav><article><p>{a}</p><p>{b}</p></article><footer>{sentence(4)}</footer></body>" for a, b in bodies]
    frame = spark.createDataFrame([(p,) for p in pages], "html string")
    texts = {r.html: r.text for r in main_text.with_main_text(frame, main_text.train(frame)).collect()}
    assert sum(texts[p] == "\n\n".join(b) for p, b in zip(pages, bodies)) >= 18


def test_shards_are_even_gapless_and_move_the_fewest_bytes(spark):
    draw = random.Random(2)
    rows = [(k, draw.randint(8, 900), draw.choice([0, 0, 0, 1, 2, 7, None])) for k in range(3000)]
    places = resharding.reshard(spark.createDataFrame([*rows, (9000, None, 1)], "doc_id long, size long, old_shard int"), 4).toPandas()
    sizes = places.groupby("shard")["size"].sum()
    assert len(places) == 3001 and sizes.max() - sizes.min() <= 2 * 900
    for _, shard in places.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    moved = places[places["old_shard"] != places["shard"]]["size"].sum()
    even, old = sizes.sum() / 4, places.groupby("old_shard")["size"].sum()
    needed = sum(max(0, size - (even if shard < 4 else 0)) for shard, size in old.items()) + places[places["old_shard"].isna()]["size"].sum()
    assert moved <= needed + 5 * 900
    assert resharding.reshard(spark.createDataFrame([], "doc_id long, size long, old_shard int"), 4).count() == 0


def test_flow_takes_the_cheapest_way():
    assert resharding.cheapest_flow([5, 5], [6, 4], [[1, 9], [1, 2]]) == [[5, 0], [1, 4]]
    assert resharding.cheapest_flow([4, 4], [4, 4], [[1, 2], [1, 9]]) == [[0, 4], [4, 0]]


def test_only_affected_shards_are_written(spark, tmp_path):
    docs = spark.createDataFrame([(k, k % 2, f"t{k}") for k in range(40)] + [(99, 3, "t99")], "doc_id long, old_shard int, text string")
    places = docs.select("doc_id", "old_shard", F.when(F.col("old_shard") == 3, 1).otherwise(F.col("old_shard")).alias("shard"), F.col("doc_id").alias("slot"))
    assert resharding.rewrite_affected(docs, places, str(tmp_path / "new")) == [1, 3]
    assert {r.text for r in spark.read.parquet(str(tmp_path / "new")).collect()} == {f"t{k}" for k in range(1, 40, 2)} | {"t99"}


def test_rows_move_whole_without_a_key(spark, tmp_path):
    rows = [(None if k % 5 == 0 else k // 3, f"text {k}" if k % 7 else None) for k in range(400)]
    for name, part in (("a", rows[:300]), ("b", rows[300:330]), ("c", rows[330:])):
        spark.createDataFrame(part, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "docs" / f"file={name}"))
    docs = spark.read.parquet(str(tmp_path / "docs")).drop("file")
    found = resharding.reshard_files(docs, 2, F.lit(10), str(tmp_path / "new")).collect()
    assert sorted(map(str, ((r.doc_id, r.text) for r in found))) == sorted(map(str, rows))
    for shard in (0, 1):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(200))
    assert spark.read.parquet(str(tmp_path / "new")).count() == 400
    still = resharding.reshard_files(spark.read.parquet(str(tmp_path / "docs" / "file=a")), 1, F.lit(10), str(tmp_path / "none"))
    assert [r.slot for r in still.orderBy("slot").collect()] == list(range(300)) and not list((tmp_path / "none").glob("shard=*"))
    assert resharding.reshard_files(docs.where("false"), 2, F.lit(10), str(tmp_path / "empty")).count() == 0


def test_columns_named_like_places_do_not_stop_resharding(spark, tmp_path):
    rows = [(k, "t", -1, -2, -3, k) for k in range(50)]
    spark.createDataFrame(rows, "doc_id long, text string, shard int, slot int, _row int, _File long").coalesce(1).write.parquet(str(tmp_path / "docs"))
    found = resharding.reshard_files(spark.read.parquet(str(tmp_path / "docs")), 2, F.lit(10), str(tmp_path / "new")).collect()
    assert sorted((r.doc_id, r._row, r._File) for r in found) == [(k, -3, k) for k in range(50)]
    assert sorted((r.shard, r.slot) for r in found) == [(s, k) for s in (0, 1) for k in range(25)]


def test_revisits_take_the_latest_earlier_response(spark):
    day = dt.datetime(2024, 1, 1)
    a, b = "http://www.Site.example/p/?utm_source=x#top", "https://site.example/p"
    rows = [
        (1, a, day, "response", 200, {"etag": "1", "server": "s", "date": "d1"}),
        (2, b, day + dt.timedelta(minutes=1), "revisit", 304, {"etag": "1", "date": "d2", "server": "other"}),
        (3, b, day + dt.timedelta(hours=30), "revisit", 304, {"etag": "9"}),
        (4, b, day + dt.timedelta(hours=31), "response", 500, {}),
        (5, b, day + dt.timedelta(hours=32), "revisit", 304, None),
        (6, b, day, "revisit", 304, {"etag": "1"}),
        (7, None, day, "revisit", 304, {}),
        (8, b, None, "revisit", 304, {}),
    ]
    rows.append(rows[0])
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, http_status int, headers map<string,string>")
    results = revisits.resolve_revisits(captures).collect()
    found = {r.record_id: r for r in results}
    assert len(results) == len(found)
    assert {k: (r.response_id, r.status) for k, r in found.items()} == {
        2: (1, "resolved"), 3: (1, "changed"), 5: (1, "resolved"), 6: (None, "orphan"), 7: (None, "orphan"), 8: (None, "orphan"),
    }
    assert found[2].headers == {"etag": "1", "date": "d2", "server": "s"}
    assert revisits.resolve_revisits(captures.where("false")).count() == 0
