"""Totals before and after each file against replays that stop at that file."""

from __future__ import annotations

from bedledger import jobs
from bedledger.schemas import ADULT_OCC, COVID, PED_OCC
from sequential_replay import replay as sequential_replay
from test_replay import TODAY, _inputs, _py


def totals(beds: dict, week) -> tuple:
    rows = [row for (_, w), row in beds.items() if w == week]
    sums = []
    for m in (ADULT_OCC, PED_OCC, COVID):
        values = [row[m] for row in rows if row[m] is not None]
        sums.append(sum(values) if values else None)
    return len(rows), None if None in sums[:2] else sums[0] + sums[1], sums[2]


def test_each_file_moves_the_totals_as_a_stopped_replay_does(spark, sf001):
    h, b, q, cap, rat = _py(*_inputs(spark, sf001))
    weeks: dict[str, set] = {}
    arrived = {}
    for line in cap:
        weeks.setdefault(line["source_file"], set()).add(line["collection_week"])
        arrived[line["source_file"]] = (line["received_at"], line["source_file"])
    single = {f: w.copy().pop() for f, w in weeks.items() if len(w) == 1 and None not in w}
    rows = {r.source_file: r for r in jobs.bed_total_revisions(spark, sf001).collect()}
    assert rows.keys() == single.keys()

    final = sequential_replay(h, b, q, cap, rat, TODAY)[1]
    before, after = (lambda r: (r[3], r[5], r[7])), (lambda r: (r[4], r[6], r[8]))
    for week in set(single.values()):
        files = sorted((f for f, w in single.items() if w == week), key=arrived.get)
        assert [rows[f].revision for f in files] == list(range(1, len(files) + 1))
        states = [totals(b, week), *(after(rows[f]) for f in files)]
        assert [before(rows[f]) for f in files] == states[:-1]
        assert states[-1] == totals(final, week)

    several = [f for f in sorted(single, key=arrived.get) if rows[f].revision > 1 and before(rows[f]) != after(rows[f])]
    for f in several[:2]:
        upto = lambda lines: [l for l in lines if (l["received_at"], l["source_file"]) < arrived[f]]
        assert before(rows[f]) == totals(sequential_replay(h, b, q, upto(cap), upto(rat), TODAY)[1], single[f])
