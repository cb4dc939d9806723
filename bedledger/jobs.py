"""Ready-to-run jobs: each takes a ``SparkSession`` and a warehouse folder and
returns the job's result as a lazy DataFrame.

The folder holds the stored tables (``hospitals``, ``hospital_beds``,
``hospital_quality``) and the landed feeds (``capacity_feed``,
``rating_feed``) as Parquet. Jobs that need a report date, a feed file or
"today" use the module defaults below, so reruns over the same folder give the
same answer; call the functions in ``bedledger.plans`` directly to choose
others.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from bedledger.plans.feeds import checks
import bedledger
from bedledger.plans.loads import changesets, merge, pipelines, replay, resend, revisions, withdraw
from bedledger.plans.reports import analytics, dashboard, forecast
from bedledger.schemas import BEDS_KEY, MEASURES
from bedledger.sources import feeds
from bedledger.sources.tables import Warehouse, read_landed, read_table, table_path

REPORT_DATE = dt.date(2021, 3, 5)
TOP_CITIES = 10
TRANSFER_OPTIONS = 3
FORECAST_DATE = dt.date(2021, 8, 27)
# "Today" for the future-date rules, fixed so that reruns agree.
TODAY = dt.date(2024, 1, 1)


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.read(spark, root)


# Dashboard reports.


def report_weeks(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.report_weeks(_wh(spark, root).beds)


def latest_report_week(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.latest_report_week(_wh(spark, root).beds)


def report_records_loaded(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return dashboard.report_records_loaded(_wh(spark, root).beds, as_of)


def report_bed_summary(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return dashboard.report_bed_summary(_wh(spark, root).beds, as_of)


def report_beds_by_quality(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = _wh(spark, root)
    return dashboard.report_beds_by_quality(w.hospitals, w.beds, w.quality, as_of)


def report_beds_used(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return dashboard.report_beds_used(w.hospitals, w.beds)


def report_covid_by_city(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = _wh(spark, root)
    return dashboard.report_covid_by_city(w.hospitals, w.beds, as_of)


def report_non_reporting(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = _wh(spark, root)
    return dashboard.report_non_reporting(w.hospitals, w.beds, as_of)


def report_utilization(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return dashboard.report_utilization(w.hospitals, w.beds)


def beds_in_use_box_stats(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = _wh(spark, root)
    return dashboard.beds_in_use_box_stats(w.hospitals, w.beds, w.quality, as_of)


# Further analyses.


def utilization_by_state(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.utilization_by_state(w.hospitals, w.beds)


def icu_utilization_by_state_week(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.icu_utilization_by_state_week(w.hospitals, w.beds)


def covid_share_by_state_week(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.covid_share_by_state_week(w.hospitals, w.beds)


def covid_by_state(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = _wh(spark, root)
    return analytics.covid_by_state(w.hospitals, w.beds, as_of)


def beds_by_hospital_type_week(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.beds_by_hospital_type_week(w.hospitals, w.beds)


def week_over_week_capacity(spark: SparkSession, root: str) -> DataFrame:
    return analytics.week_over_week_capacity(_wh(spark, root).beds)


def top_covid_cities(spark: SparkSession, root: str, as_of=REPORT_DATE, k: int = TOP_CITIES) -> DataFrame:
    w = _wh(spark, root)
    return analytics.top_covid_cities(w.hospitals, w.beds, as_of, k)


def beds_by_quality_over_time(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.beds_by_quality_over_time(w.hospitals, w.beds, w.quality)


def unrated_reporters(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    w = _wh(spark, root)
    return analytics.unrated_reporters(w.hospitals, w.beds, w.quality, as_of)


def rated_never_reporting(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.rated_never_reporting(w.hospitals, w.beds, w.quality)


def records_loaded_by_state(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.records_loaded_by_state(w.hospitals, w.beds)


def latest_rating_as_of(spark: SparkSession, root: str, as_of=REPORT_DATE) -> DataFrame:
    return analytics.latest_rating_as_of(_wh(spark, root).quality, as_of)


def rating_changes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rating_changes(_wh(spark, root).quality)


def hospitals_missing_coordinates(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.hospitals_missing_coordinates(w.hospitals, w.beds)


def measure_null_rates_by_week(spark: SparkSession, root: str) -> DataFrame:
    return analytics.measure_null_rates_by_week(_wh(spark, root).beds)


def reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    return analytics.reporting_gaps(_wh(spark, root).beds)


def non_reporting_history(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.non_reporting_history(w.hospitals, w.beds)


def reporting_rate_by_state_week(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.reporting_rate_by_state_week(w.hospitals, w.beds)


def covid_trend_by_state(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.covid_trend_by_state(w.hospitals, w.beds)


def reporting_streaks(spark: SparkSession, root: str) -> DataFrame:
    return analytics.reporting_streaks(_wh(spark, root).beds)


def icu_transfer_options(spark: SparkSession, root: str, as_of=REPORT_DATE, k: int = TRANSFER_OPTIONS) -> DataFrame:
    w = _wh(spark, root)
    return analytics.icu_transfer_options(w.hospitals, w.beds, as_of, k)


def forecast_beds_used(spark: SparkSession, root: str, as_of=FORECAST_DATE) -> DataFrame:
    return forecast.forecast_beds_used(_wh(spark, root).beds, as_of)


# Landed feeds.


def _capacity(spark: SparkSession, root: str) -> DataFrame:
    return feeds.typed_capacity_feed(read_landed(spark, root, "capacity_feed"))


def _rating(spark: SparkSession, root: str) -> DataFrame:
    return feeds.typed_rating_feed(read_landed(spark, root, "rating_feed"))


def typed_capacity_feed(spark: SparkSession, root: str) -> DataFrame:
    return _capacity(spark, root)


def typed_rating_feed(spark: SparkSession, root: str) -> DataFrame:
    return _rating(spark, root)


def capacity_line_violations(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    return checks.capacity_line_violations(_capacity(spark, root), today)


def rating_line_violations(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    return checks.rating_line_violations(_rating(spark, root), today)


def mixed_week_files(spark: SparkSession, root: str) -> DataFrame:
    return checks.mixed_week_files(_capacity(spark, root))


def duplicate_keys_in_file(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_keys_in_file(_capacity(spark, root))


def new_facility_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.new_facility_keys(_capacity(spark, root), _wh(spark, root).hospitals)


def late_files(spark: SparkSession, root: str) -> DataFrame:
    return checks.late_files(_capacity(spark, root))


def sentinel_counts_by_file(spark: SparkSession, root: str) -> DataFrame:
    return checks.sentinel_counts_by_file(read_landed(spark, root, "capacity_feed"))


def rating_file_dates(spark: SparkSession, root: str, today=TODAY) -> DataFrame:
    return checks.rating_file_dates(read_landed(spark, root, "rating_feed"), _rating(spark, root), today)


def feed_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return checks.feed_name_conflicts(_capacity(spark, root), _rating(spark, root))


def hospital_attribute_drift(spark: SparkSession, root: str) -> DataFrame:
    return checks.hospital_attribute_drift(_capacity(spark, root), _wh(spark, root).hospitals)


def export_hospital_points(spark: SparkSession, root: str) -> DataFrame:
    return checks.export_hospital_points(_wh(spark, root).hospitals)


def approx_beds_in_use_quantiles(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.approx_beds_in_use_quantiles(w.hospitals, w.beds, w.quality)


def approx_reporters_by_state_week(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.approx_reporters_by_state_week(w.hospitals, w.beds)


def approx_median_utilization_by_state(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return analytics.approx_median_utilization_by_state(w.hospitals, w.beds)


# Loads: one file, or every landed file in arrival order.

CAPACITY_FILE = "capacity_20210924_b00_resend.csv"
RATING_FILE = "ratings_202107_b00_reload.csv"
RATING_HOSPITALS_FILE = "ratings_202110_b00.csv"


def _replay_files(spark: SparkSession, root: str, capacity_file=None, rating_file=None, everything=False):
    w = _wh(spark, root)
    cap = _capacity(spark, root)
    rat = _rating(spark, root)
    if not everything:
        cap = cap.where(cap.source_file == capacity_file) if capacity_file else cap.where("false")
        rat = rat.where(rat.source_file == rating_file) if rating_file else rat.where("false")
    result = replay.replay(w, cap, rat, TODAY, persist=True)
    return result.capacity_lines, result.rating_lines, result


def _run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, under the session's warehouse location."""
    return pipelines.warehouse_run_root(spark, job, uuid.uuid4().hex)


def _loaded(spark: SparkSession, root: str, job: str, **files) -> Warehouse:
    """The tables after a load, written to a new warehouse with rejects and counts."""
    cap, rat, result = _replay_files(spark, root, **files)
    store = pipelines.WarehouseStore(spark, _run_folder(spark, job))
    store.create_loaded(result, pipelines.file_list(cap, rat))
    return store.tables()


def _upserted_hospitals(spark: SparkSession, root: str, job: str, **files) -> DataFrame:
    """The next ``hospitals`` table, written to a new folder with its rejects."""
    result, folder = _replay_files(spark, root, **files)[2], _run_folder(spark, job)
    result.hospitals.write.parquet(table_path(folder, "hospitals"))
    pipelines.write_reject_files(result.rejects.where("table_name = 'hospitals'"), f"{folder}/rejects")
    return read_table(spark, folder, "hospitals")


def load_capacity_file(spark: SparkSession, root: str, source_file: str = CAPACITY_FILE) -> DataFrame:
    return _loaded(spark, root, "load_capacity_file", capacity_file=source_file).beds


def upsert_hospitals_from_capacity(spark: SparkSession, root: str, source_file: str = CAPACITY_FILE) -> DataFrame:
    return _upserted_hospitals(spark, root, "upsert_hospitals_from_capacity", capacity_file=source_file)


def upsert_hospitals_from_ratings(spark: SparkSession, root: str, source_file: str = RATING_HOSPITALS_FILE) -> DataFrame:
    return _upserted_hospitals(spark, root, "upsert_hospitals_from_ratings", rating_file=source_file)


def load_rating_file(spark: SparkSession, root: str, source_file: str = RATING_FILE) -> DataFrame:
    return _loaded(spark, root, "load_rating_file", rating_file=source_file).quality


def capacity_change_set(spark: SparkSession, root: str, source_file: str = CAPACITY_FILE) -> DataFrame:
    cap, _, result = _replay_files(spark, root, capacity_file=source_file)
    return changesets.capacity_change_set(cap, result)


def rating_change_set(spark: SparkSession, root: str, source_file: str = RATING_FILE) -> DataFrame:
    _, rat, result = _replay_files(spark, root, rating_file=source_file)
    return changesets.rating_change_set(rat, result)


def changed_bed_cells(spark: SparkSession, root: str, source_file: str = CAPACITY_FILE) -> DataFrame:
    return changesets.changed_bed_cells(_replay_files(spark, root, capacity_file=source_file)[2])


def capacity_file_rejects(spark: SparkSession, root: str, source_file: str = CAPACITY_FILE) -> DataFrame:
    """Lines of one file that a load sets aside, also written as CSV files for people."""
    result = _replay_files(spark, root, capacity_file=source_file)[2]
    pipelines.write_reject_files(result.rejects, f"{_run_folder(spark, 'capacity_file_rejects')}/rejects")
    return changesets.file_rejects(result)


def backfill_hospital_beds(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "backfill_hospital_beds", everything=True).beds


def backfill_hospital_quality(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "backfill_hospital_quality", everything=True).quality


def backfill_hospitals(spark: SparkSession, root: str) -> DataFrame:
    return _loaded(spark, root, "backfill_hospitals", everything=True).hospitals


def merge_split_hospitals(spark: SparkSession, root: str) -> DataFrame:
    """Bed history after all landed files, one key per facility. The three merged
    tables and the list of old keys are written to a new folder."""
    result, folder = _replay_files(spark, root, everything=True)[2], _run_folder(spark, "merge_split_hospitals")
    merged = merge.merge_split_hospitals(Warehouse(*map(replay.materialize, (result.hospitals, result.beds, result.quality))))
    beds = replay.materialize(merged.tables.beds)  # written and returned
    pipelines.WarehouseStore(spark, folder).create_tables(
        Warehouse(merged.tables.hospitals.drop("source_pk"), beds.drop("source_pk"), merged.tables.quality.drop("source_pk"))
    )
    merged.keys.write.parquet(table_path(folder, "merged_keys"))
    return beds.select(*BEDS_KEY, "source_pk", *MEASURES)


def capacity_load_summary(spark: SparkSession, root: str) -> DataFrame:
    return replay.capacity_load_summary(_replay_files(spark, root, everything=True)[2])


def rating_load_summary(spark: SparkSession, root: str) -> DataFrame:
    return replay.rating_load_summary(_replay_files(spark, root, everything=True)[2])


def hospital_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    return changesets.hospital_attribute_history(_replay_files(spark, root, everything=True)[2])


def _written_for_people(spark: SparkSession, job: str, lines: DataFrame) -> DataFrame:
    """``lines``, also written as CSV files to a new folder under the session's
    warehouse location."""
    lines = replay.materialize(lines)
    resend.write_lines(lines, _run_folder(spark, job))
    return lines


def capacity_lines_to_resend(spark: SparkSession, root: str) -> DataFrame:
    cap, _, result = _replay_files(spark, root, everything=True)
    lines = resend.capacity_lines_to_resend(read_landed(spark, root, "capacity_feed"), cap, result)
    return _written_for_people(spark, "capacity_lines_to_resend", lines)


def rating_lines_to_resend(spark: SparkSession, root: str) -> DataFrame:
    _, rat, result = _replay_files(spark, root, everything=True)
    lines = resend.rating_lines_to_resend(read_landed(spark, root, "rating_feed"), rat, result)
    return _written_for_people(spark, "rating_lines_to_resend", lines)


def bed_total_revisions(spark: SparkSession, root: str) -> DataFrame:
    cap, _, result = _replay_files(spark, root, everything=True)
    return revisions.bed_total_revisions(_wh(spark, root).beds, cap, result)


def withdraw_capacity_file(spark: SparkSession, root: str, source_file: str = CAPACITY_FILE) -> DataFrame:
    """The bed rows that taking back ``source_file`` removes or restores. The three
    tables without it are written to a new warehouse under the session's warehouse location."""
    cap, rat = replay.materialize(withdraw.gated(_capacity(spark, root))), replay.materialize(_rating(spark, root))
    withdrawal = withdraw.withdraw_file(_wh(spark, root), cap, rat, source_file, TODAY)
    store = pipelines.WarehouseStore(spark, _run_folder(spark, "withdraw_capacity_file"))
    withdraw.write_without(store, withdrawal, cap, rat, source_file)
    return withdrawal.bed_changes


def resume_backfill(spark: SparkSession, root: str, files_per_batch: int = 32) -> DataFrame:
    """The full replay as a restartable job writing to a warehouse folder under
    the session's warehouse location; rerunning it resumes where it stopped."""
    key = f"{root}|{bedledger.__version__}|{files_per_batch}|2"
    store = pipelines.WarehouseStore(spark, pipelines.warehouse_run_root(spark, "resume_backfill", key))
    tables = pipelines.backfill(store, _capacity(spark, root), _rating(spark, root), _wh(spark, root), TODAY, files_per_batch)
    return tables.beds


def weekly_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Every dashboard table for the newest week, one row per table row."""
    w = _wh(spark, root)
    return dashboard.dashboard_rows(dashboard.weekly_dashboard(w.hospitals, w.beds, w.quality))
