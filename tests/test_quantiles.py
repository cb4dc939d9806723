"""Exact quantiles by rank selection against a brute-force sort in Python."""

from __future__ import annotations

import random

import pytest

from bedledger.operators.quantiles import box_stats, exact_quantiles

PROBS = (0.0, 0.25, 0.5, 0.75, 0.9, 1.0)


def _quantile(sorted_values, p):
    h = p * (len(sorted_values) - 1)
    lo, hi = int(h // 1), -int(-h // 1)
    a, b = sorted_values[lo], sorted_values[hi]
    return a if a == b else a + (h - lo) * (b - a)


def _rows():
    """Made-up values: a hot group holding most rows with long runs of ties,
    a NULL group, a one-value group, a two-value group and NULL values."""
    rng = random.Random(7)
    rows = [("hot", float(rng.choice([0.5, 0.5, 0.5, 0.25, 1.0]) if i % 3 else rng.random())) for i in range(3000)]
    rows += [(None, float(rng.randint(-5, 5))) for _ in range(200)]
    rows += [("one", 3.0), ("two", -1.0), ("two", 2.0), ("two", None), (None, None)]
    return rows


def _expected(rows):
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    return {g: (len(vs), [_quantile(sorted(vs), p) for p in PROBS]) for g, vs in groups.items()}


@pytest.mark.parametrize(
    "selection",
    [
        {},
        # Tiny bands and coarse sketches force many narrowing rounds.
        {"band_limit": 3, "splits": 4, "accuracy": 50, "max_rounds": 30},
        {"band_limit": 10, "splits": 2, "accuracy": 10, "max_rounds": 2},
    ],
)
def test_exact_quantiles_match_a_sort(spark, selection):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], list(r["_q"])) for r in exact_quantiles(df, ["g"], "v", PROBS, **selection).collect()}
    expected = _expected(rows)
    assert set(got) == set(expected)
    for g, (n, qs) in expected.items():
        assert got[g][0] == n
        assert got[g][1] == pytest.approx(qs, rel=1e-12, abs=1e-12)


def test_box_stats_whiskers_and_outliers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, -50.0]
    df = spark.createDataFrame([("a", v) for v in vals], "g string, v double")
    row = box_stats(df, ["g"], "v", band_limit=2, splits=2, accuracy=10).collect()[0]
    s = sorted(vals)
    q1, q3 = _quantile(s, 0.25), _quantile(s, 0.75)
    fence_lo, fence_hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert (row["q1"], row["median"], row["q3"]) == (q1, _quantile(s, 0.5), q3)
    assert row["lower_whisker"] == min(v for v in vals if v >= fence_lo)
    assert row["upper_whisker"] == max(v for v in vals if v <= fence_hi)
    assert row["outliers"] == sum(1 for v in vals if v < fence_lo or v > fence_hi)
