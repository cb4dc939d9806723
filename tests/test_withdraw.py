"""Taking back a file against two one-file-at-a-time replays, with and without it."""

from __future__ import annotations

import datetime as dt

import pytest

from bedledger.operators.relational import materialize
from bedledger.plans.loads import withdraw
from bedledger.plans.loads.pipelines import WarehouseStore, load_files
from bedledger.plans.loads.withdraw import withdraw_file, write_without
from bedledger.schemas import MEASURES as ALL_MEASURES
from bedledger.sources.feeds import CAPACITY_COLUMNS, RATING_RENAMES, typed_capacity_feed, typed_rating_feed
from bedledger.sources.tables import Warehouse, empty_table
from sequential_replay import MEASURES
from sequential_replay import replay as sequential_replay
from test_replay import TODAY, _inputs, _py

LOADED, MIXED = "capacity_20230616_b00.csv", "capacity_20221125_b00.csv"


@pytest.mark.parametrize("source_file", ["capacity_20210924_b00_resend.csv", LOADED, MIXED])
def test_withdrawn_file_leaves_what_stands_without_it(spark, sf001, tmp_path, source_file):
    stored, cap, rat = _inputs(spark, sf001)
    h, b, q, cap_lines, rat_lines = _py(stored, cap, rat)
    beds = sequential_replay(h, b, q, cap_lines, rat_lines, TODAY)[1]
    rest = [l for l in cap_lines if l["source_file"] != source_file]
    hospitals, without, quality, *_ = sequential_replay(h, b, q, rest, rat_lines, TODAY)
    wanted = {k: ("restored", without[k]) if k in without else ("removed", dict.fromkeys(MEASURES)) for k in beds.keys() | without.keys() if beds.get(k) != without.get(k)}

    withdrawal = withdraw_file(stored, cap, rat, source_file, TODAY)
    found = {(r.hospital_pk, r.collection_week): (r.action, {m: r[m] for m in MEASURES}) for r in withdrawal.bed_changes.collect()}
    assert found == wanted
    if source_file != LOADED:
        assert source_file != MIXED or not found
        return
    assert found
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    write_without(store, withdrawal, cap, rat, source_file)
    tables = store.tables()
    assert {(r.hospital_pk, r.collection_week): {m: r[m] for m in MEASURES} for r in tables.beds.collect()} == without
    assert {r.hospital_pk for r in tables.hospitals.collect()} == set(hospitals)
    assert tables.quality.count() == len(quality)
    # The file is kept out when it arrives again.
    load_files(store, cap.where(cap.source_file == source_file), rat.where("false"), TODAY)
    assert store.tables().beds.exceptAll(tables.beds).count() == 0
    assert store.tables().beds.count() == len(without)


def test_withdrawn_file_takes_along_later_weeks_of_a_hospital_only_it_brought(spark, monkeypatch):
    # Made-up lines: b.csv brings h2, whose row in the later c.csv has no hospital to
    # stand on without it, as it lacks the ZIP code. h1 was there before.
    def line(file, day, key, week, zip_code="44101"):
        fields = {"hospital_pk": key, "collection_week": week, "state": "OH", "hospital_name": "N", "address": "A", "city": "C", "zip": zip_code}
        return (file, dt.datetime(2021, 1, day), int(key[1]), *[fields.get(c, "5" if c in ALL_MEASURES else None) for c in CAPACITY_COLUMNS])

    rows = [line("a.csv", 1, "h1", "2021-01-01"), line("b.csv", 9, "h1", "2021-01-08"), line("b.csv", 9, "h2", "2021-01-08")]
    rows += [line("c.csv", 16, "h1", "2021-01-15"), line("c.csv", 16, "h2", "2021-01-15", zip_code=None)]
    keys = "source_file string, received_at timestamp, line_no long, "
    capacity = spark.createDataFrame(rows, keys + ", ".join(f"{c} string" for c in CAPACITY_COLUMNS))
    ratings = spark.createDataFrame([], keys + ", ".join(f"{c} string" for c in RATING_RENAMES))
    stored = Warehouse(*[empty_table(spark, t) for t in ("hospitals", "hospital_beds", "hospital_quality")])
    kept = []
    monkeypatch.setattr(withdraw, "materialize", lambda df: kept.append(df) or materialize(df))
    changes = withdraw_file(stored, typed_capacity_feed(capacity), typed_rating_feed(ratings), "b.csv", TODAY).bed_changes
    found = {(r.hospital_pk, str(r.collection_week), r.action) for r in changes.collect()}
    assert found == {("h1", "2021-01-08", "removed"), ("h2", "2021-01-08", "removed"), ("h2", "2021-01-15", "removed")}
    # Only the hospital that the file brought is replayed in full once more.
    assert [r.hospital_pk for r in kept[-1].collect()] == ["h2"]
