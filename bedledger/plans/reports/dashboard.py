"""The weekly dashboard's reports over the stored tables.

Each function takes DataFrames and returns a lazy DataFrame; nothing is
collected. Reports that name a report date take ``as_of``; the others cover
all weeks. Joins to ``hospitals`` keep only beds of known hospitals; where a
report needs no hospital column the join is a semi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.functions.dates import date_lit
from bedledger.functions.formatting import covid_label, place_text
from bedledger.functions.metrics import (
    covid_marker_size,
    exact_sum,
    mean_as_double,
    occupancy_ratio,
    ratio,
    round_half_away,
    utilization_marker_size,
)
from bedledger.operators.relational import keep_keys_in, latest_per_key
from bedledger.schemas import ADULT_BEDS, ADULT_OCC, COVID, PED_BEDS, PED_OCC

TRAILING_DAYS = 21  # the report week and the three weeks before it


def report_weeks(beds: DataFrame) -> DataFrame:
    """Weeks with bed data, newest first: the choices for the report date."""
    return beds.select("collection_week").distinct().orderBy(F.desc("collection_week"))


def latest_report_week(beds: DataFrame) -> DataFrame:
    """One row holding the newest week with bed data (NULL if there is none)."""
    return beds.agg(F.max("collection_week").alias("latest_week"))


def report_records_loaded(beds: DataFrame, as_of) -> DataFrame:
    """Bed records per week up to the report date, oldest first."""
    return (
        beds.where(F.col("collection_week") <= date_lit(as_of))
        .groupBy("collection_week")
        .agg(F.count(F.lit(1)).alias("records_loaded"))
        .orderBy("collection_week")
    )


def report_bed_summary(beds: DataFrame, as_of) -> DataFrame:
    """Available, used and COVID beds per week over the report week and the
    three before it, each a sum rounded to whole beds, newest first."""
    d = date_lit(as_of)
    sums = [
        (ADULT_BEDS, "adult_beds_available"),
        (PED_BEDS, "pediatric_beds_available"),
        (ADULT_OCC, "adult_beds_used"),
        (PED_OCC, "pediatric_beds_used"),
        (COVID, "covid_beds_used"),
    ]
    return (
        beds.where(F.col("collection_week").between(F.date_sub(d, TRAILING_DAYS), d))
        .groupBy("collection_week")
        .agg(*[round_half_away(F.sum(src)).alias(name) for src, name in sums])
        .orderBy(F.desc("collection_week"))
    )


def rating_in_force(quality: DataFrame, as_of) -> DataFrame:
    """Each hospital's newest snapshot on or before ``as_of``: ``hospital_pk,
    record_date, quality_rating``."""
    return latest_per_key(
        quality.where(F.col("record_date") <= date_lit(as_of)),
        ["hospital_pk"],
        "record_date",
        ["record_date", "quality_rating"],
    )


def beds_in_use(beds: DataFrame) -> DataFrame:
    """Adds the row-level share of beds in use, ``beds_in_use``."""
    return beds.withColumn(
        "beds_in_use",
        occupancy_ratio(F.col(ADULT_OCC), F.col(PED_OCC), F.col(ADULT_BEDS), F.col(PED_BEDS)),
    )


def with_adult_capacity(beds: DataFrame) -> DataFrame:
    """Rows whose adult bed count is above 0, NULL counting as 0."""
    return beds.where(F.coalesce(F.col(ADULT_BEDS), F.lit(0)) > 0)


def report_beds_by_quality(hospitals: DataFrame, beds: DataFrame, quality: DataFrame, as_of) -> DataFrame:
    """Each rated hospital's share of beds in use in the report week with its
    rating in force; rows with a NULL share stay."""
    week = with_adult_capacity(beds.where(F.col("collection_week") == date_lit(as_of)))
    week = keep_keys_in(week, hospitals, ["hospital_pk"])
    rated = rating_in_force(quality, as_of).select("hospital_pk", "quality_rating")
    return beds_in_use(week).join(rated, "hospital_pk").select("beds_in_use", "quality_rating", "hospital_pk")


def report_beds_used(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Beds used and COVID beds used per week over all time, oldest first.

    ``beds_used`` adds the adult and pediatric sums, so it is NULL when either
    measure is NULL for every row of the week."""
    known = keep_keys_in(beds, hospitals, ["hospital_pk"])
    return (
        known.groupBy("collection_week")
        .agg(
            (exact_sum(ADULT_OCC) + exact_sum(PED_OCC)).cast("decimal(38,6)").alias("beds_used"),
            exact_sum(COVID).alias("covid_beds_used"),
        )
        .orderBy("collection_week")
    )


def report_covid_by_city(hospitals: DataFrame, beds: DataFrame, as_of) -> DataFrame:
    """COVID patients per city in the report week, placed at the mean of its
    hospitals' coordinates, with map label and marker size."""
    week = beds.where((F.col("collection_week") == date_lit(as_of)) & F.col(COVID).isNotNull())
    joined = week.select("hospital_pk", COVID).join(
        hospitals.select("hospital_pk", "city", "state", "lat", "long"), "hospital_pk"
    )
    grouped = joined.groupBy("state", "city").agg(
        mean_as_double("lat").alias("lat"),
        mean_as_double("long").alias("long"),
        exact_sum(COVID).alias("covid_cases"),
    )
    return grouped.select(
        "lat",
        "long",
        "city",
        "state",
        "covid_cases",
        covid_label(F.col("city"), F.col("state"), F.col("covid_cases")).alias("label"),
        covid_marker_size(F.col("covid_cases")).alias("size"),
    )


def report_non_reporting(hospitals: DataFrame, beds: DataFrame, as_of) -> DataFrame:
    """Hospitals with bed history but no row in the report week, with the week
    they last reported (which may be after the report date), newest first."""
    d = date_lit(as_of)
    history = (
        beds.groupBy("hospital_pk")
        .agg(
            F.max("collection_week").alias("last_reported"),
            F.bool_or(F.col("collection_week") == d).alias("_reported"),
        )
        .where(~F.col("_reported"))
    )
    return (
        history.join(hospitals.select("hospital_pk", "hospital_name"), "hospital_pk")
        .select("hospital_name", "last_reported")
        .orderBy(F.desc("last_reported"), F.asc_nulls_last("hospital_name"))
    )


def utilization_groups(hospitals: DataFrame, beds: DataFrame, keys: list[str], coords: bool) -> DataFrame:
    """Utilization per group of ``keys`` over beds joined to hospitals.

    ``occ`` is the sum of adult plus the sum of pediatric occupancy and ``den``
    adds both bed sums to it; groups whose ``den`` is NULL or not above 0 drop
    out."""
    hosp_cols = ["hospital_pk", *[k for k in keys if k != "collection_week"]]
    if coords:
        hosp_cols += ["lat", "long"]
    joined = beds.select("hospital_pk", "collection_week", ADULT_OCC, PED_OCC, ADULT_BEDS, PED_BEDS).join(
        hospitals.select(*dict.fromkeys(hosp_cols)), "hospital_pk"
    )
    aggs = [
        (F.sum(ADULT_OCC) + F.sum(PED_OCC)).alias("_occ"),
        (F.sum(ADULT_BEDS) + F.sum(PED_BEDS)).alias("_beds"),
        F.count(F.lit(1)).alias("_rows"),
    ]
    if coords:
        aggs += [mean_as_double("lat").alias("lat"), mean_as_double("long").alias("long")]
    grouped = joined.groupBy(*keys).agg(*aggs)
    den = F.col("_occ") + F.col("_beds")
    return grouped.where(den > 0).withColumn("utilization", ratio(F.col("_occ"), den))


def report_utilization(hospitals: DataFrame, beds: DataFrame) -> DataFrame:
    """Utilization per city and week over all time with map coordinates,
    ``CITY, ST`` label and marker size, oldest week first."""
    groups = utilization_groups(hospitals, beds, ["collection_week", "state", "city"], coords=True)
    return groups.select(
        "collection_week",
        "state",
        "city",
        "lat",
        "long",
        "utilization",
        place_text(F.col("city"), F.col("state")).alias("addr"),
        utilization_marker_size(F.col("utilization")).alias("size"),
    ).orderBy("collection_week")


def beds_in_use_box_stats(hospitals: DataFrame, beds: DataFrame, quality: DataFrame, as_of) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of the share of beds in
    use per rating in the report week (the dashboard's box plot as numbers)."""
    from bedledger.operators.quantiles import box_stats

    rows = report_beds_by_quality(hospitals, beds, quality, as_of)
    return box_stats(rows, ["quality_rating"], "beds_in_use")


def weekly_dashboard(hospitals: DataFrame, beds: DataFrame, quality: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """Every table behind the weekly dashboard for one report date.

    Without ``as_of`` the newest week with bed data is used, taken as a scalar
    subquery so the date never passes through the driver."""
    d = date_lit(as_of) if as_of is not None else beds.select(F.max("collection_week")).scalar()
    return {
        "report_weeks": report_weeks(beds),
        "report_records_loaded": report_records_loaded(beds, d),
        "report_bed_summary": report_bed_summary(beds, d),
        "report_beds_by_quality": report_beds_by_quality(hospitals, beds, quality, d),
        "beds_in_use_box_stats": beds_in_use_box_stats(hospitals, beds, quality, d),
        "report_beds_used": report_beds_used(hospitals, beds),
        "report_covid_by_city": report_covid_by_city(hospitals, beds, d),
        "report_non_reporting": report_non_reporting(hospitals, beds, d),
        "report_utilization": report_utilization(hospitals, beds),
    }


def dashboard_rows(panels: dict[str, DataFrame]) -> DataFrame:
    """All panels as one table: the panel name and each row as JSON text."""
    out = None
    for name, df in panels.items():
        rows = df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        out = rows if out is None else out.unionByName(rows)
    return out
