"""Lines to resend against the rejects of a one-file-at-a-time replay and the
landed text."""

from __future__ import annotations

import pytest

from bedledger import jobs
from bedledger.plans.loads.resend import write_lines
from bedledger.sources.feeds import CAPACITY_COLUMNS, RATING_RENAMES
from bedledger.sources.tables import read_landed
from sequential_replay import replay as sequential_replay
from test_replay import TODAY, _inputs, _py


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(spark, request):
    root = request.getfixturevalue(request.param)
    tables = _py(*_inputs(spark, root))
    return root, tables, sequential_replay(*tables, TODAY)[3]


def _sent(spark, root, feed, columns):
    return {(r.source_file, r.line_no): tuple(r[c] for c in columns) for r in read_landed(spark, root, feed).collect()}


def test_capacity_lines_come_back_as_sent_with_the_file_that_made_them_good(spark, case):
    root, (_, _, _, lines, _), rejects = case
    reasons = {(f, n, table): (action, why) for f, n, table, _, action, why in rejects}
    key_of = {"hospitals": lambda l: (l["hospital_pk"],), "hospital_beds": lambda l: (l["hospital_pk"], l["collection_week"])}
    valid: dict[tuple, set] = {}
    for l in lines:
        for table, key in key_of.items():
            if reasons.get((l["source_file"], l["line_no"], table), ("", ("duplicate_key",)))[1] == ("duplicate_key",):
                valid.setdefault((table, *key(l)), set()).add((l["received_at"], l["source_file"]))
    sent = _sent(spark, root, "capacity_feed", CAPACITY_COLUMNS)
    wanted = {}
    for l in lines:
        for table, key in key_of.items():
            at = (l["source_file"], l["line_no"], table)
            if at in reasons:
                later = [f for f in valid.get((table, *key(l)), ()) if f > (l["received_at"], l["source_file"]) and None not in key(l)]
                wanted[at] = (*reasons[at], min(later)[1] if later else None, *sent[at[:2]])
    found = jobs.capacity_lines_to_resend(spark, root).collect()
    assert len(found) == len(wanted) and any(w[2] for w in wanted.values())
    assert {tuple(r[:3]): (r.action, tuple(r.reasons), *r[5:]) for r in found} == wanted


def test_rating_lines_come_back_as_sent(spark, case):
    root, (_, _, _, _, lines), rejects = case
    ours = {(l["source_file"], l["line_no"]) for l in lines}
    sent = _sent(spark, root, "rating_feed", RATING_RENAMES)
    wanted = {(f, n, table): (action, why, *sent[f, n]) for f, n, table, _, action, why in rejects if (f, n) in ours}
    found = jobs.rating_lines_to_resend(spark, root).collect()
    assert len(found) == len(wanted)
    assert {tuple(r[:3]): (r.action, tuple(r.reasons), *r[5:]) for r in found} == wanted


def test_written_lines_keep_quotes_and_blanks(spark, tmp_path):
    rows = [("f.csv", 1, "hospitals", "insert", ["a", "b"], ' "Mercy", main ')]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, table_name string, action string, reasons array<string>, hospital_name string")
    write_lines(lines, str(tmp_path / "out"))
    back = spark.read.options(header=True, escape='"').csv(str(tmp_path / "out" / "table_name=hospitals" / "action=insert"))
    assert [tuple(r) for r in back.collect()] == [("f.csv", "1", "a; b", ' "Mercy", main ')]
