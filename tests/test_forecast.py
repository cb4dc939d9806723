"""Bed forecasts held against what was reported later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bedledger.plans.reports.forecast import forecast_beds_used
from bedledger.schemas import ADULT_OCC
from bedledger.sources.tables import Warehouse


@pytest.mark.parametrize("as_of", [dt.date(2020, 12, 4), dt.date(2021, 3, 5), dt.date(2021, 8, 27)])
def test_forecast_beats_the_last_value_and_ignores_later_rows(spark, sf001, as_of):
    beds = Warehouse.read(spark, sf001).beds.cache()
    rows = {(r[0], r[1]): r[2] for r in forecast_beds_used(beds, as_of).collect()}
    earlier = forecast_beds_used(beds.where(F.col("collection_week") <= F.lit(as_of)), as_of).collect()
    assert {(r[0], r[1]): pytest.approx(r[2]) for r in earlier} == rows

    values = {(r[0], r[1]): float(r[2]) for r in beds.select("hospital_pk", "collection_week", ADULT_OCC).collect() if r[2] is not None}
    last = {h: v for (h, w), v in sorted(values.items(), key=lambda r: r[0][1]) if w <= as_of}
    recent = {h for h, w in values if as_of - dt.timedelta(21) <= w <= as_of}
    assert rows.keys() == {(h, as_of + dt.timedelta(7 * k)) for h in recent for k in (1, 2, 3, 4)}
    came = [k for k in rows if k in values]
    error = lambda guess: sum(abs(guess(k) - values[k]) / max(values[k], 1) for k in came)
    assert len(came) > 1000 and error(rows.get) <= 0.95 * error(lambda k: last[k[0]])


def test_forecast_of_few_and_of_empty_reports(spark):
    day = dt.date(2021, 8, 27)
    old = day - dt.timedelta(22)
    rows = [("a", day, 0), ("b", day, None), ("c", old, 5), ("d", old, 4), ("d", day, 4)]
    beds = spark.createDataFrame(rows, f"hospital_pk string, collection_week date, {ADULT_OCC} int")
    got = forecast_beds_used(beds, day).collect()
    assert {r[0] for r in got} == {"a", "d"} and len(got) == 8 and all(r[2] >= 0 for r in got)
    assert forecast_beds_used(beds.where("false"), day).count() == 0
