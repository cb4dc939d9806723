"""The Spark replay against a one-file-at-a-time replay in plain Python, on
whole test tables: final tables, lines set aside and per-file counts."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from bedledger.plans.loads import changesets
from bedledger.plans.loads import replay as replays
from bedledger.plans.loads.replay import capacity_load_summary, rating_load_summary, replay
from bedledger.sources.feeds import typed_capacity_feed, typed_rating_feed
from bedledger.sources.tables import Warehouse, read_landed
from sequential_replay import HOSP_VALUES, MEASURES
from sequential_replay import replay as sequential_replay

TODAY = dt.date(2024, 1, 1)
BEDS = ("hospital_pk", "collection_week")


def _inputs(spark, root, cap_filter=None, rat_filter=None):
    wh = Warehouse.read(spark, root)
    cap = typed_capacity_feed(read_landed(spark, root, "capacity_feed"))
    rat = typed_rating_feed(read_landed(spark, root, "rating_feed"))
    if cap_filter is not None:
        cap = cap.where(cap_filter)
    if rat_filter is not None:
        rat = rat.where(rat_filter)
    return wh, cap, rat


def _py(wh, cap, rat):
    h = {r["hospital_pk"]: {c: r[c] for c in HOSP_VALUES} for r in wh.hospitals.collect()}
    b = {(r["hospital_pk"], r["collection_week"]): {m: r[m] for m in MEASURES} for r in wh.beds.collect()}
    q = {(r["hospital_pk"], r["record_date"]): {"quality_rating": r["quality_rating"]} for r in wh.quality.collect()}
    return h, b, q, [r.asDict() for r in cap.collect()], [r.asDict() for r in rat.collect()]


def _as_text(v):
    """A value as Spark writes it when cast to text."""
    if v is None:
        return None
    if isinstance(v, bool):
        return str(v).lower()
    if isinstance(v, decimal.Decimal):
        return format(v, "f")
    return str(v)


def _check(spark, root, cap_filter=None, rat_filter=None):
    wh, cap, rat = _inputs(spark, root, cap_filter, rat_filter)
    result = replay(wh, cap, rat, TODAY)
    H, B, Q, rejects, summary, rating_summary, history = sequential_replay(*_py(wh, cap, rat), TODAY)

    got_h = {r["hospital_pk"]: {c: r[c] for c in HOSP_VALUES} for r in result.hospitals.collect()}
    assert got_h == H
    got_b = {(r["hospital_pk"], r["collection_week"]): {m: r[m] for m in MEASURES} for r in result.beds.collect()}
    assert got_b == B
    got_q = {(r["hospital_pk"], r["record_date"]): {"quality_rating": r["quality_rating"]} for r in result.quality.collect()}
    assert got_q == Q
    got_rej = {
        (r["source_file"], r["line_no"], r["table_name"], r["hospital_pk"], r["action"], tuple(r["reasons"]))
        for r in result.rejects.collect()
    }
    assert got_rej == rejects
    got_sum = {
        (r["source_file"], r["table_name"]): [r["inserted"], r["updated"], r["unchanged"], r["superseded"], r["rejected"]]
        for r in capacity_load_summary(result).collect()
    }
    assert got_sum == summary
    got_rating_sum = {
        (r["source_file"], r["table_name"]): [r["inserted"], r["updated"], r["unchanged"], r["superseded"], r["rejected"]]
        for r in rating_load_summary(result).collect()
    }
    assert got_rating_sum == rating_summary
    got_history = {
        (r["source_file"], r["feed"], r["action"], r["hospital_pk"], r["column_name"], r["old_value"], r["new_value"])
        for r in changesets.hospital_attribute_history(result).collect()
    }
    assert got_history == {(*h[:5], _as_text(h[5]), _as_text(h[6])) for h in history}
    return result, cap, rat


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_full_replay_matches_sequential(spark, scale, request):
    _check(spark, request.getfixturevalue(scale))


def test_single_capacity_file(spark, sf001):
    f = "capacity_20210924_b00_resend.csv"
    result, cap, _ = _check(spark, sf001, F.col("source_file") == f, F.lit(False))
    actions = {r["action"] for r in changesets.capacity_change_set(cap, result).collect()}
    assert actions <= {"insert", "update", "unchanged", "rejected"}
    updated = {(r[0], r[1]) for r in changesets.capacity_change_set(cap, result).where("action = 'update'").collect()}
    cells = {(r[0], r[1]) for r in changesets.changed_bed_cells(result).collect()}
    assert cells == updated


def test_mixed_week_file_changes_nothing(spark, sf001):
    f = "capacity_20221125_b00.csv"
    result, cap, _ = _check(spark, sf001, F.col("source_file") == f, F.lit(False))
    wh = Warehouse.read(spark, sf001)
    assert result.beds.exceptAll(wh.beds).count() == 0
    assert {r["action"] for r in changesets.capacity_change_set(cap, result).collect()} == {"rejected"}


def test_single_rating_file(spark, sf001):
    _check(spark, sf001, F.lit(False), F.col("source_file") == "ratings_202107_b00_reload.csv")


def test_applying_a_file_again(spark, sf001):
    """A second application changes only keys that were new in the file and
    had several valid lines: they were inserted from their first line and are
    then updated from their last. A third application changes nothing."""
    f = "capacity_20220429_b00.csv"
    wh, cap, rat = _inputs(spark, sf001, F.col("source_file") == f, F.lit(False))
    once = replay(wh, cap, rat, TODAY)
    state1 = Warehouse(once.hospitals.cache(), once.beds.cache(), once.quality.cache())
    twice = replay(state1, cap, rat, TODAY)
    state2 = Warehouse(twice.hospitals.cache(), twice.beds.cache(), twice.quality.cache())
    changed = {(r[0], r[1]) for r in state2.beds.exceptAll(state1.beds).select(*BEDS).collect()}
    multi_new = {
        (r[0], r[1]) for r in once.bed_changes.where("_new AND _n_valid > 1").select(*BEDS).collect()
    }
    assert changed <= multi_new
    thrice = replay(state2, cap, rat, TODAY)
    assert thrice.beds.exceptAll(state2.beds).count() == 0
    assert thrice.hospitals.exceptAll(state2.hospitals).count() == 0
    assert thrice.bed_changes.where("action <> 'unchanged'").count() == 0


def test_crowded_hospitals_are_classified_like_all_others(spark, monkeypatch):
    values = ", ".join(f"CAST({'name' if c == 'hospital_name' else 'NULL'} AS {'int' if c == 'zip' else 'string'}) AS {c}" for c in replays.HOSPITAL_VALUES)
    # Hospital a sends three lines in each of two files, b one; c is stored only.
    lines = [("a", day, line, f"{day} {line}") for day in (1, 2) for line in (1, 2, 3)] + [("b", 1, 4, "b"), ("b", 2, 4, "b"), ("c", None, 0, "c")]
    events = spark.createDataFrame(lines, "hospital_pk string, day int, line_no long, name string").selectExpr(
        "hospital_pk",
        "IF(day IS NULL, NULL, struct(timestamp_seconds(day) AS received_at, string(day) AS source_file)) AS _file",
        "line_no",
        "IF(day IS NULL, NULL, 'capacity') AS _feed",
        *[v for v in values.split(", ")],
    )
    monkeypatch.setattr(replays, "CROWDED_LINES", 5)
    got = replays._classify_hospitals(events).select("hospital_pk", "_file.source_file", "action", "_after.hospital_name", "_n_valid")
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("a", "1", "insert", "1 1", 3),
        ("a", "2", "update", "2 3", 3),
        ("b", "1", "insert", "b", 1),
        ("b", "2", "unchanged", "b", 1),
        ("c", None, None, "c", 1),
    ]
