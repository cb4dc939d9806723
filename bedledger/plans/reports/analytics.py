"""Further analyses of the stored tables: state and type roll-ups, reporting
coverage, rating history and data-quality views.

Like the dashboard reports, each function maps DataFrames to a lazy
DataFrame. Sums are exact ``decimal(38,6)``; shares are double divisions of
exact sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedledger.functions.dates import date_lit
from bedledger.functions.metrics import exact_sum, mean_as_double, ratio
from bedledger.operators.nearest import nearest
from bedledger.operators.relational import keep_keys_in, null_safe_differs, with_previous
from bedledger.operators.timeline import as_of_lookup, indexed_weeks
from bedledger.plans.reports.dashboard import (
    beds_in_use,
    rating_in_force,
    report_covid_by_city,
    utilization_groups,
    with_adult_capacity,
)
from bedledger.schemas import (
    ADULT_BEDS,
    ADULT_OCC,
    COVID,
    ICU_BEDS,
    ICU_COVID,
    ICU_USED,
    MEASURES,
    PED_OCC,
)


def utilization_by_state(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Utilization per state and week over all time, with the rows behind it."""
    groups = utilization_groups(hospitals, beds, ["collection_week", "state"], coords=False)
    return groups.select("collection_week", "state", "utilization", F.col("_rows").alias("n_hospitals"))


def _beds_with_state(hospitals: DataFrame, beds: DataFrame, cols: list[str], hosp_cols=("state",)) -> DataFrame:
    return beds.select("hospital_pk", "collection_week", *cols).join(
        hospitals.select("hospital_pk", *hosp_cols), "hospital_pk"
    )


def icu_utilization_by_state_week(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """ICU beds, ICU beds used and ICU COVID patients per state and week, with
    the share of ICU beds in use."""
    joined = _beds_with_state(hospitals, beds, [ICU_BEDS, ICU_USED, ICU_COVID])
    grouped = joined.groupBy("collection_week", "state").agg(
        exact_sum(ICU_BEDS).alias("icu_beds"),
        exact_sum(ICU_USED).alias("icu_used"),
        exact_sum(ICU_COVID).alias("icu_covid"),
    )
    return grouped.withColumn("icu_utilization", ratio(F.col("icu_used"), F.col("icu_beds")))


def covid_share_by_state_week(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Share of occupied inpatient beds taken by COVID patients per state and week."""
    joined = _beds_with_state(hospitals, beds, [COVID, ADULT_OCC, PED_OCC])
    grouped = joined.groupBy("collection_week", "state").agg(
        exact_sum(COVID).alias("covid"),
        (exact_sum(ADULT_OCC) + exact_sum(PED_OCC)).cast("decimal(38,6)").alias("occupied"),
    )
    return grouped.withColumn("covid_share", ratio(F.col("covid"), F.col("occupied")))


def covid_by_state(hospitals: DataFrame, beds: DataFrame, as_of) -> DataFrame:
    """COVID patients per state in the report week at the mean of its
    hospitals' coordinates."""
    week = beds.where((F.col("collection_week") == date_lit(as_of)) & F.col(COVID).isNotNull())
    joined = week.select("hospital_pk", COVID).join(hospitals.select("hospital_pk", "state", "lat", "long"), "hospital_pk")
    return joined.groupBy("state").agg(
        mean_as_double("lat").alias("lat"),
        mean_as_double("long").alias("long"),
        exact_sum(COVID).alias("covid_cases"),
        F.count(F.lit(1)).alias("n_hospitals"),
    )


def beds_by_hospital_type_week(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Adult capacity and occupancy per hospital type and week."""
    joined = _beds_with_state(hospitals, beds, [ADULT_BEDS, ADULT_OCC], hosp_cols=("hospital_type",))
    return joined.groupBy("collection_week", "hospital_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        exact_sum(ADULT_BEDS).alias("adult_beds"),
        exact_sum(ADULT_OCC).alias("adult_occupied"),
    )


def week_over_week_capacity(beds: DataFrame) -> DataFrame:
    """Change in each hospital's adult bed count since its previous report,
    however many weeks back that was."""
    prev = with_previous(beds.select("hospital_pk", "collection_week", ADULT_BEDS), ["hospital_pk"], "collection_week", [ADULT_BEDS])
    return prev.where(F.col("previous_collection_week").isNotNull()).select(
        "hospital_pk",
        "collection_week",
        F.col("previous_collection_week").alias("previous_week"),
        F.col(ADULT_BEDS).alias("adult_beds"),
        F.col(f"previous_{ADULT_BEDS}").alias("previous_adult_beds"),
        (F.col(ADULT_BEDS) - F.col(f"previous_{ADULT_BEDS}")).cast("decimal(19,6)").alias("change"),
    )


def top_covid_cities(hospitals: DataFrame, beds: DataFrame, as_of, k: int = 10) -> DataFrame:
    """The ``k`` cities with the most COVID patients in the report week; ties by
    state, then city, NULL last."""
    cities = report_covid_by_city(hospitals, beds, as_of).select("state", "city", "covid_cases")
    order = [F.desc("covid_cases"), F.asc_nulls_last("state"), F.asc_nulls_last("city")]
    top = cities.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "state", "city", "covid_cases"
    )


def ratings_in_force_by_week(hospitals: DataFrame, beds: DataFrame, quality: DataFrame) -> DataFrame:
    """Every bed row of a known hospital with adult capacity, its share of beds
    in use and the rating in force that week (rated hospitals only)."""
    rows = keep_keys_in(with_adult_capacity(beds), hospitals, ["hospital_pk"])
    rows = beds_in_use(rows).select("hospital_pk", "collection_week", "beds_in_use")
    rated = as_of_lookup(rows, quality, ["hospital_pk"], "collection_week", "record_date", ["quality_rating"])
    return rated.where("_matched").drop("_matched", "record_date")


def beds_by_quality_over_time(hospitals: DataFrame, beds: DataFrame, quality: DataFrame) -> DataFrame:
    """Beds in use by rating for every week, each week using the ratings in
    force that week."""
    rated = ratings_in_force_by_week(hospitals, beds, quality)
    return rated.groupBy("collection_week", "quality_rating").agg(
        F.count(F.lit(1)).alias("n_hospitals"),
        F.count("beds_in_use").alias("n_with_ratio"),
        F.avg("beds_in_use").alias("mean_beds_in_use"),
    )


def unrated_reporters(hospitals: DataFrame, beds: DataFrame, quality: DataFrame, as_of) -> DataFrame:
    """Hospitals reporting in the report week with no rating in force, and
    whether a later rating exists."""
    d = date_lit(as_of)
    reporting = beds.where(F.col("collection_week") == d).select("hospital_pk").distinct()
    ratings = quality.groupBy("hospital_pk").agg(
        F.bool_or(F.col("record_date") <= d).alias("_rated"),
        F.bool_or(F.col("record_date") > d).alias("has_later_rating"),
    )
    base = hospitals.select("hospital_pk", "hospital_name", "hospital_type").join(reporting, "hospital_pk", "left_semi")
    joined = base.join(ratings, "hospital_pk", "left")
    return joined.where(~F.coalesce(F.col("_rated"), F.lit(False))).select(
        "hospital_pk", "hospital_name", "hospital_type", F.coalesce(F.col("has_later_rating"), F.lit(False)).alias("has_later_rating")
    )


def rated_never_reporting(hospitals: DataFrame, beds: DataFrame, quality: DataFrame) -> DataFrame:
    """Hospitals with quality ratings but no bed report ever."""
    ratings = quality.groupBy("hospital_pk").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.max("record_date").alias("latest_record_date")
    )
    silent = hospitals.select("hospital_pk", "hospital_name", "hospital_type").join(
        beds.select("hospital_pk"), "hospital_pk", "left_anti"
    )
    return silent.join(ratings, "hospital_pk")


def records_loaded_by_state(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Bed records per state and week."""
    joined = beds.select("hospital_pk", "collection_week").join(hospitals.select("hospital_pk", "state"), "hospital_pk")
    return joined.groupBy("collection_week", "state").agg(F.count(F.lit(1)).alias("records_loaded"))


def latest_rating_as_of(quality: DataFrame, as_of) -> DataFrame:
    """Each hospital's rating in force on ``as_of``."""
    return rating_in_force(quality, as_of)


def rating_changes(quality: DataFrame) -> DataFrame:
    """Every change of rating between a hospital's consecutive snapshots."""
    prev = with_previous(quality, ["hospital_pk"], "record_date", ["quality_rating"])
    changed = prev.where(
        F.col("previous_record_date").isNotNull()
        & null_safe_differs(F.col("quality_rating"), F.col("previous_quality_rating"))
    )
    return changed.select(
        "hospital_pk",
        "record_date",
        F.col("previous_record_date").alias("previous_date"),
        F.col("previous_quality_rating").alias("previous_rating"),
        "quality_rating",
    )


def hospitals_missing_coordinates(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Hospitals that cannot be placed on a map, and how many bed rows each has."""
    missing = hospitals.where(F.col("lat").isNull() | F.col("long").isNull()).select(
        "hospital_pk", "hospital_name", "city", "state"
    )
    counts = keep_keys_in(beds.select("hospital_pk"), missing, ["hospital_pk"]).groupBy("hospital_pk").agg(
        F.count(F.lit(1)).alias("_n")
    )
    joined = missing.join(counts, "hospital_pk", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select("hospital_pk", "hospital_name", "city", "state", (n > 0).alias("has_bed_rows"), n.alias("n_bed_rows"))


def measure_null_rates_by_week(beds: DataFrame) -> DataFrame:
    """How often each bed measure is missing, per week."""
    counts = beds.groupBy("collection_week").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(m).isNull()).alias(m) for m in MEASURES],
    )
    long = counts.unpivot(["collection_week", "n_rows"], list(MEASURES), "column_name", "n_null")
    return long.select(
        "collection_week",
        "column_name",
        "n_rows",
        F.col("n_null").cast("bigint").alias("n_null"),
        (F.col("n_null").cast("double") / F.col("n_rows").cast("double")).alias("null_share"),
    )


def reporting_gaps(beds: DataFrame) -> DataFrame:
    """Per hospital, the span of its reports and the weeks missing inside it."""
    spans = beds.groupBy("hospital_pk").agg(
        F.min("collection_week").alias("first_week"),
        F.max("collection_week").alias("last_week"),
        F.count(F.lit(1)).alias("n_reported"),
    )
    weeks_in_span = F.floor(F.datediff("last_week", "first_week") / 7) + 1
    return spans.withColumn("n_missing", (weeks_in_span - F.col("n_reported")).cast("bigint"))


def non_reporting_history(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """For every week, the hospitals that had reported before but sent nothing
    that week, with their last report and the silent weeks since.

    Each hospital's reports are numbered on the index of all weeks; the gaps
    between consecutive reports (and after the last) expand to exactly the
    silent weeks, which an equi-join maps back to dates."""
    weeks = indexed_weeks(beds)
    n_weeks = weeks.select(F.count(F.lit(1))).scalar()
    reports = keep_keys_in(beds.select("hospital_pk", "collection_week"), hospitals, ["hospital_pk"])
    reports = reports.join(weeks, "collection_week")
    w = Window.partitionBy("hospital_pk").orderBy("week_idx")
    spans = reports.select(
        "hospital_pk",
        F.col("collection_week").alias("last_reported"),
        F.col("week_idx").alias("_from"),
        F.coalesce(F.lead("week_idx").over(w), n_weeks).alias("_until"),
    ).where(F.col("_until") > F.col("_from") + 1)
    silent = spans.select(
        "hospital_pk", "last_reported", F.explode(F.sequence(F.col("_from") + 1, F.col("_until") - 1)).alias("week_idx")
    ).join(weeks, "week_idx")
    return silent.select(
        "hospital_pk",
        "collection_week",
        "last_reported",
        (F.datediff("collection_week", "last_reported") / 7 - 1).cast("int").alias("weeks_silent"),
    )


def reporting_rate_by_state_week(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Share of a state's reporting hospitals that reported in each week; weeks
    where none did are listed with rate 0."""
    reporters = hospitals.select("hospital_pk", "state").join(beds.select("hospital_pk"), "hospital_pk", "left_semi")
    per_state = reporters.groupBy("state").agg(F.count(F.lit(1)).alias("n_hospitals"))
    weeks = indexed_weeks(beds)
    n_weeks = weeks.select(F.count(F.lit(1))).scalar()
    grid = per_state.select(
        "state", "n_hospitals", F.explode(F.sequence(F.lit(0), n_weeks - 1)).alias("week_idx")
    ).join(weeks, "week_idx")
    reporting = (
        beds.select("hospital_pk", "collection_week")
        .join(reporters, "hospital_pk")
        .groupBy("collection_week", "state")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = grid.join(
        reporting, (grid.collection_week == reporting.collection_week) & grid.state.eqNullSafe(reporting.state), "left"
    )
    n = F.coalesce(reporting["_n"], F.lit(0)).cast("bigint")
    return joined.select(
        grid.collection_week,
        grid.state,
        grid.n_hospitals,
        n.alias("n_reporting"),
        (n.cast("double") / grid.n_hospitals.cast("double")).alias("rate"),
    )


# Approximate summaries for very large groups: bounded sketches merged map-side.

APPROX_ACCURACY = 10_000
APPROX_DISTINCT_RSD = 0.01


def approx_beds_in_use_quantiles(hospitals: DataFrame, beds: DataFrame, quality: DataFrame) -> DataFrame:
    """Approximate quartiles of beds in use per rating for every week, each
    week using the ratings in force that week."""
    from bedledger.operators.quantiles import approx_quantiles

    rated = ratings_in_force_by_week(hospitals, beds, quality)
    q = approx_quantiles(rated, ["collection_week", "quality_rating"], "beds_in_use", [0.25, 0.5, 0.75], APPROX_ACCURACY)
    return q.select(
        "collection_week",
        "quality_rating",
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def approx_reporters_by_state_week(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Approximate number of distinct reporting hospitals per state and week."""
    joined = beds.select("hospital_pk", "collection_week").join(hospitals.select("hospital_pk", "state"), "hospital_pk")
    return joined.groupBy("collection_week", "state").agg(
        F.approx_count_distinct("hospital_pk", APPROX_DISTINCT_RSD).cast("double").alias("approx_hospitals")
    )


def approx_median_utilization_by_state(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Approximate median of the row-level share of beds in use per state and week."""
    from bedledger.operators.quantiles import approx_quantiles

    rows = beds_in_use(with_adult_capacity(beds)).select("hospital_pk", "collection_week", "beds_in_use")
    joined = rows.join(hospitals.select("hospital_pk", "state"), "hospital_pk")
    q = approx_quantiles(joined, ["collection_week", "state"], "beds_in_use", [0.5], APPROX_ACCURACY)
    return q.select("collection_week", "state", "n", F.col("_q")[0].alias("median"))


def covid_trend_by_state(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """COVID inpatients per state and week next to the calendar week before,
    with the change and its share, to spot rising states early.

    The previous week is the week exactly seven days earlier; a state without
    rows that week has no previous value. The self-join runs on the state-week
    totals, one row per state and week, so it is small whatever the size of
    the bed history; NULL states pair with NULL states."""
    totals = _beds_with_state(hospitals, beds, [COVID]).groupBy("collection_week", "state").agg(
        exact_sum(COVID).alias("covid")
    )
    prev = totals.select(
        F.date_add("collection_week", 7).alias("_next_week"),
        F.col("state").alias("_state"),
        F.col("collection_week").alias("previous_week"),
        F.col("covid").alias("previous_covid"),
    )
    joined = totals.join(
        prev,
        (totals["collection_week"] == prev["_next_week"]) & totals["state"].eqNullSafe(prev["_state"]),
        "left",
    )
    change = (F.col("covid") - F.col("previous_covid")).cast("decimal(38,6)")
    return joined.select(
        "state",
        "collection_week",
        "covid",
        "previous_week",
        "previous_covid",
        change.alias("change"),
        ratio(change, F.col("previous_covid")).alias("change_share"),
    )


def reporting_streaks(beds: DataFrame) -> DataFrame:
    """Each hospital's longest run of consecutive weeks with a bed report, the run
    that reaches the newest week of the table (0 if none does) and the run that its
    last report ends.

    Weeks 7 days apart follow one another; a run is a set of dates that keep
    their distance from their row number, numbered among the dates of one weekday."""
    day = F.unix_date("collection_week")
    weeks = beds.select("hospital_pk", "collection_week", F.pmod(day, F.lit(7)).alias("weekday")).distinct()
    place = F.row_number().over(Window.partitionBy("hospital_pk", "weekday").orderBy("collection_week"))
    runs = (
        weeks.withColumn("run", day - 7 * place)
        .groupBy("hospital_pk", "weekday", "run")
        .agg(F.count(F.lit(1)).cast("int").alias("n"), F.max("collection_week").alias("last"))
    )
    per_hospital = runs.groupBy("hospital_pk").agg(
        F.max("n").alias("longest_run"), F.max("last").alias("last_reported"), F.max_by("n", "last").alias("last_run")
    )
    newest = beds.agg(F.max("collection_week").alias("last_reported")).withColumn("current", F.lit(True))
    return per_hospital.join(F.broadcast(newest), "last_reported", "left").select(
        "hospital_pk", "longest_run", F.when(F.col("current"), F.col("last_run")).otherwise(0).alias("current_run"), "last_reported", "last_run"
    )


def icu_transfer_options(hospitals: DataFrame, beds: DataFrame, as_of, k: int) -> DataFrame:
    """For every hospital on the map that reports in the report week, the ``k``
    nearest other hospitals with at least one free ICU bed."""
    reports = beds.where(F.col("collection_week") == date_lit(as_of)).select("hospital_pk", (F.col(ICU_BEDS) - F.col(ICU_USED)).alias("free_icu_beds"))
    placed = reports.join(hospitals.select("hospital_pk", "lat", "long"), "hospital_pk")
    offers = placed.where(F.col("free_icu_beds") >= 1).withColumnRenamed("hospital_pk", "target_pk")
    return nearest(placed, offers, k).join(offers.select("target_pk", "free_icu_beds"), "target_pk").select(
        "hospital_pk", "rank", "target_pk", "distance_km", "free_icu_beds"
    )
