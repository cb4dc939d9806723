"""Feed typing and every feed check against reference SQL, on the sf0.01 and
odd tables (the latter with nulls, repeated rows and repeated keys)."""

from __future__ import annotations

from pathlib import Path

import pytest

import bedledger.plans.feeds as feeds_pkg
import bedledger.sources as sources_pkg
from bedledger import jobs
from conftest import assert_same_rows, duck_rows

SQL = {p.stem: p for d in (Path(feeds_pkg.__file__).parent, Path(sources_pkg.__file__).parent) for p in d.glob("*.sql")}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_feed_check_matches_reference_sql(spark, name, scale, request):
    root = request.getfixturevalue(scale)
    expected = duck_rows(root, SQL[name].read_text())
    assert_same_rows(getattr(jobs, name)(spark, root), expected)
