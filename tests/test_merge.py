"""Merged hospitals against the same rule in plain Python."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from bedledger import jobs
from bedledger.plans.loads.merge import merge_split_hospitals
from bedledger.schemas import BEDS_KEY, MEASURES
from bedledger.sources.tables import Warehouse

A, B = dt.date(2021, 1, 1), dt.date(2021, 1, 8)


def facility(key: str) -> str:
    return key.strip(" ").lstrip("0")


def merged(rows: dict[tuple, object]) -> dict[tuple, tuple]:
    """{(key, ...): row} under merged keys, each with the old key of its row."""
    names: dict[str, str] = {}
    for key, *_ in rows:
        names[facility(key)] = max(names.get(facility(key), ""), key.strip(" "), key=len)
    out: dict[tuple, tuple] = {}
    for (key, *rest), row in sorted(rows.items(), key=lambda r: r[0][0].encode()):
        name = names[facility(key)] if facility(key) else key
        if (name, *rest) not in out or key == name:
            out[name, *rest] = (key, row)
    return out


def test_rows_are_taken_whole_and_empty_keys_stay_alone(spark):
    beds = {
        ("0012", B): 1, ("12", A): 2, ("12", B): 3, (" 012", A): 4, ("012 ", B): 5, ("000", A): 6, ("0", A): 7, (" ", A): 8,
        ("", A): 9, ("a1", A): 10, ("A1", A): 11, (" 7", A): 12, ("\t7", A): 13, ("0 7", A): 14,
    }
    frame = spark.createDataFrame([(*k, v) for k, v in beds.items()], "hospital_pk string, collection_week date, n int")
    hospitals = frame.select("hospital_pk").distinct()
    quality = spark.createDataFrame([("12", A, 3), ("0012", A, None)], "hospital_pk string, record_date date, quality_rating int")
    result = merge_split_hospitals(Warehouse(hospitals, frame, quality))
    got = {(r.hospital_pk, r.collection_week): (r.source_pk, r.n) for r in result.tables.beds.collect()}
    assert got == merged(beds)
    assert [tuple(r) for r in result.tables.quality.select("hospital_pk", "source_pk", "quality_rating").collect()] == [("0012", "0012", None)]
    assert {r.source_pk for r in result.keys.collect()} == {k for k, _ in beds}


def test_no_week_is_lost_after_all_files(spark, odd):
    before = {(r[0], r[1]): tuple(r[2:]) for r in jobs.backfill_hospital_beds(spark, odd).select(*BEDS_KEY, *MEASURES).collect()}
    rows = jobs.merge_split_hospitals(spark, odd).collect()
    assert {(r[0], r[1]): (r[2], tuple(r[3:])) for r in rows} == merged(before)
    assert len(rows) == len({(r[0], r[1]) for r in rows})


def test_merged_bed_rows_are_computed_once_for_the_warehouse_and_the_result(spark, sf001, monkeypatch):
    stored = Warehouse.read(spark, sf001)
    loaded = SimpleNamespace(hospitals=stored.hospitals, beds=stored.beds, quality=stored.quality)
    monkeypatch.setattr(jobs, "_replay_files", lambda *args, **kwargs: (None, None, loaded))
    rows = jobs.merge_split_hospitals(spark, sf001)
    assert rows.count() <= stored.beds.count()
    # The rows come from one kept table, not from the joins that merged them.
    assert len({file.rsplit("/", 1)[0] for file in rows.inputFiles()}) == 1
