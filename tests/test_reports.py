"""Every report job against its reference SQL, at sf0.01 and on the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

from pathlib import Path

import pytest

import bedledger.plans.reports as reports_pkg
from bedledger import jobs
from conftest import assert_same_rows, duck_rows

SQL_DIR = Path(reports_pkg.__file__).parent
REPORTS = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
ORDERED = {"report_weeks", "report_records_loaded", "report_bed_summary", "report_non_reporting", "top_covid_cities"}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, name, scale, request):
    root = request.getfixturevalue(scale)
    expected = duck_rows(root, (SQL_DIR / f"{name}.sql").read_text())
    got = getattr(jobs, name)(spark, root)
    assert_same_rows(got, expected, ordered=name in ORDERED)
