"""Nearest places against a comparison of all pairs, and the transfer options
built on them."""

from __future__ import annotations

import math
import random

from bedledger import jobs
from bedledger.operators.nearest import nearest
from bedledger.schemas import ICU_BEDS, ICU_USED
from bedledger.sources.tables import Warehouse


def km(a, b) -> float:
    x, y = math.radians(a[0]), math.radians(b[0])
    h = math.sin((x - y) / 2) ** 2 + math.cos(x) * math.cos(y) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def plain(points: dict, places: dict, k: int) -> dict:
    return {(p, n + 1): (t, d) for p, at in points.items() for n, (d, t) in enumerate(sorted((km(at, b), t) for t, b in places.items() if t != p)[:k])}


def same(found: dict, wanted: dict) -> None:
    assert found.keys() == wanted.keys()
    for at, (target, distance) in wanted.items():
        assert found[at][0] == target and math.isclose(found[at][1], distance, abs_tol=1e-6)


def test_nearest_places_equal_all_pairs_across_the_date_line_and_the_poles(spark):
    draw = random.Random(3)
    # Made-up places: a dense town, pairs at one spot, and some around the date line and the poles.
    at = [(40 + draw.random() / 10, -80 + draw.random() / 10) for _ in range(60)] + [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(80)]
    at += [(10.0, 179.9), (10.0, -179.9), (10.1, 180.0), (89.9, 0.0), (89.9, 180.0), (-90.0, 5.0), (1.0, 1.0), (1.0, 1.0), (1.0, 1.0)]
    points = {f"h{k:03}": p for k, p in enumerate(at)}
    places = {name: p for k, (name, p) in enumerate(points.items()) if k % 3 != 1}
    frame = lambda rows, key: spark.createDataFrame([(k, *p) for k, p in rows.items()] + [("none", None, 1.0)], f"{key} string, lat double, long double")
    found = {(r.hospital_pk, r.rank): (r.target_pk, r.distance_km) for r in nearest(frame(points, "hospital_pk"), frame(places, "target_pk"), 3).collect()}
    same(found, plain(points, places, 3))
    few = nearest(frame(points, "hospital_pk"), frame({"h001": (0.0, 0.0)}, "target_pk"), 3)
    assert few.count() == len(points) - 1


def test_transfer_options_equal_all_pairs(spark, sf001):
    w = Warehouse.read(spark, sf001)
    places = {r.hospital_pk: (float(r.lat), float(r.long)) for r in w.hospitals.where("lat IS NOT NULL AND long IS NOT NULL").collect()}
    week = {r.hospital_pk: None if None in (r[ICU_BEDS], r[ICU_USED]) else r[ICU_BEDS] - r[ICU_USED] for r in w.beds.where(w.beds.collection_week == jobs.REPORT_DATE).collect()}
    points = {h: places[h] for h in week if h in places}
    rows = jobs.icu_transfer_options(spark, sf001).collect()
    same({(r.hospital_pk, r.rank): (r.target_pk, r.distance_km) for r in rows}, plain(points, {h: p for h, p in points.items() if (week[h] or 0) >= 1}, 3))
    assert all(r.free_icu_beds == week[r.target_pk] for r in rows)
