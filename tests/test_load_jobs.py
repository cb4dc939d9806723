"""Load jobs leave their tables, rejects and counts in the warehouse folder."""

from __future__ import annotations

from pathlib import Path

from bedledger import jobs
from bedledger.plans.loads.pipelines import WarehouseStore
from test_pipelines import _same


def run_folders(spark, job: str) -> set[Path]:
    base = Path(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")) / "bedledger" / job
    return set(base.iterdir()) if base.exists() else set()


def test_rating_load_writes_tables_rejects_and_counts(spark, odd):
    before = run_folders(spark, "load_rating_file")
    quality = jobs.load_rating_file(spark, odd)
    (folder,) = run_folders(spark, "load_rating_file") - before
    store = WarehouseStore(spark, str(folder))
    assert _same(store.tables().quality, quality) and store.tables().hospitals.count() > 0
    assert [r.source_file for r in store.applied_files().where("source_file IS NOT NULL").collect()] == [jobs.RATING_FILE]
    counts = {r.table_name: r for r in store.load_counts().collect()}
    assert counts.keys() == {"hospitals", "hospital_quality"}
    rejects = store.rejects()
    assert {t: r.rejected for t, r in counts.items()} == {t: rejects.where(rejects.table_name == t).count() for t in counts}


def test_set_aside_lines_are_written_for_people(spark, sf001):
    before = run_folders(spark, "capacity_file_rejects")
    rejects = jobs.capacity_file_rejects(spark, sf001)
    (folder,) = run_folders(spark, "capacity_file_rejects") - before
    written = spark.read.option("header", True).csv(str(folder / "rejects"))
    assert written.count() == rejects.count() > 0 and "reasons" in written.columns
