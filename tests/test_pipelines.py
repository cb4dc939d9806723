"""Loads that write: versions, ledger, rejects files, strict refusal and a
backfill that is stopped and restarted."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bedledger.plans.loads.pipelines import LostLedgerError, MultiWeekFileError, WarehouseStore, file_list, backfill, load_files
from bedledger.plans.loads.replay import replay
from bedledger.sources.feeds import typed_capacity_feed, typed_rating_feed
from bedledger.sources.tables import Warehouse, read_landed

TODAY = dt.date(2024, 1, 1)


def _typed(spark, root):
    return (
        typed_capacity_feed(read_landed(spark, root, "capacity_feed")),
        typed_rating_feed(read_landed(spark, root, "rating_feed")),
    )


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_load_one_file_writes_version_rejects_and_counts(spark, sf001, tmp_path):
    cap, rat = _typed(spark, sf001)
    f = "capacity_20210924_b00_resend.csv"
    cap_f, rat_f = cap.where(F.col("source_file") == f), rat.where("false")
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    store.create_tables(Warehouse.read(spark, sf001))
    assert load_files(store, cap_f, rat_f, TODAY) == 2
    expected = replay(Warehouse.read(spark, sf001), cap_f, rat_f, TODAY)
    assert _same(store.tables().beds, expected.beds)
    assert _same(store.tables().hospitals, expected.hospitals)
    assert store.applied_files().where(F.col("source_file") == f).count() == 1
    staged_weeks = {r[0] for r in spark.read.parquet(str(next((tmp_path / "wh" / "staging").iterdir()) / "hospital_beds.parquet")).select("collection_week").distinct().collect()}
    assert staged_weeks == {dt.date(2021, 9, 24)}
    rejects_dir = tmp_path / "wh" / "rejects" / f"source_file={f}"
    assert sorted(os.listdir(rejects_dir)) == ["table_name=hospital_beds", "table_name=hospitals"]
    text = spark.read.option("header", True).csv(str(rejects_dir))
    assert "reasons" in text.columns and text.count() == expected.rejects.count()
    counts = {r["table_name"]: r for r in store.load_counts().collect()}
    assert counts["hospital_beds"]["rejected"] == 2


def test_retried_batch_under_the_same_tag_is_applied_once(spark, sf001, tmp_path):
    cap, rat = _typed(spark, sf001)
    f = "capacity_20210924_b00_resend.csv"
    cap_f, rat_f = cap.where(F.col("source_file") == f), rat.where("false")
    seed = Warehouse.read(spark, sf001)
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    store.create_tables(seed)
    expected = replay(seed, cap_f, rat_f, TODAY)
    # A first attempt stopped while staging: some output appended, no ledger entry.
    expected.rejects.withColumn("attempt", F.lit("tag-1-stopped")).write.parquet(str(tmp_path / "wh" / "rejects_table"))
    # A second attempt staged the batch and stopped before publishing it.
    store.stage(replay(store.tables(), cap_f, rat_f, TODAY), file_list(cap_f, rat_f), "tag-1")
    assert store.current()[0] == 1
    # The retry publishes the staged attempt and applies nothing again.
    assert load_files(store, cap_f, rat_f, TODAY, batch_tag="tag-1") == 2
    assert load_files(store, cap_f, rat_f, TODAY, batch_tag="tag-1") == 2
    assert store.current()[0] == 2
    assert _same(store.tables().beds, expected.beds)
    assert _same(store.tables().hospitals, expected.hospitals)
    assert store.applied_files().where(F.col("source_file") == f).count() == 1
    assert store.rejects().count() == expected.rejects.count()
    assert store.load_counts().count() == 2


def test_strict_refuses_a_multi_week_file_before_writing(spark, sf001, tmp_path):
    cap, rat = _typed(spark, sf001)
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    store.create_tables(Warehouse.read(spark, sf001))
    with pytest.raises(MultiWeekFileError):
        load_files(store, cap.where(F.col("source_file") == "capacity_20221125_b00.csv"), rat.where("false"), TODAY, strict=True)
    assert store.current()[0] == 1


def test_backfill_stopped_and_restarted_equals_one_run(spark, sf001, tmp_path):
    cap, rat = _typed(spark, sf001)
    first = [
        r["source_file"]
        for r in cap.select("source_file", "received_at").unionByName(rat.select("source_file", "received_at"))
        .groupBy("source_file").agg(F.min("received_at").alias("t")).orderBy("t", "source_file").limit(10).collect()
    ]
    cap, rat = cap.where(F.col("source_file").isin(first)), rat.where(F.col("source_file").isin(first))
    seed = Warehouse.read(spark, sf001)
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    backfill(store, cap, rat, seed, TODAY, files_per_batch=4, stop_after_batches=1)
    assert store.current()[0] == 2
    # The next batch stopped after staging: staged, never published.
    nxt = first[4:8]
    cap_n, rat_n = cap.where(F.col("source_file").isin(nxt)), rat.where(F.col("source_file").isin(nxt))
    store.stage(replay(store.tables(), cap_n, rat_n, TODAY), file_list(cap_n, rat_n), "stopped-after-staging")
    assert store.current()[0] == 2
    # Another stopped before its staged entry: its folder is never read.
    spark.range(3).write.parquet(str(tmp_path / "wh" / "staging" / "stopped-early" / "hospitals.parquet"))
    final = backfill(store, cap, rat, seed, TODAY, files_per_batch=4)
    assert store.current()[0] == 4
    whole = replay(seed, cap, rat, TODAY)
    assert _same(final.beds, whole.beds)
    assert _same(final.hospitals, whole.hospitals)
    assert _same(final.quality, whole.quality)
    applied = store.applied_files().where(F.col("source_file").isNotNull())
    assert applied.count() == applied.select("source_file").distinct().count() == len(first)
    assert _same(store.rejects(), whole.rejects)


def test_tables_without_their_ledger_are_left_alone(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    store.create_tables()
    (tmp_path / "wh" / "_ledger").rename(tmp_path / "elsewhere")
    with pytest.raises(LostLedgerError):
        store.create_tables()
