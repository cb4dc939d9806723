"""Occupied beds of each hospital in the coming weeks.

Demand rises and falls in all hospitals together, while a single week of one
hospital is noisy. So each hospital gets a level of its own, freed from the
common movement, and the common movement is carried forward.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.functions.dates import date_lit
from bedledger.schemas import ADULT_OCC

#: Only hospitals that reported within this many days are forecast.
RECENT_DAYS = 21
#: Days of common movement that the trend is fitted to.
TREND_DAYS = 35
#: A report counts half as much as one this many days younger.
HALF_LIFE_DAYS = 112


def forecast_beds_used(beds: DataFrame, as_of: dt.date, weeks: int = 4, measure: str = ADULT_OCC) -> DataFrame:
    """(hospital_pk, collection_week, forecast) for each of the ``weeks`` weeks after ``as_of``.

    Reports after ``as_of`` are not read. ``demand`` is the mean over hospitals of a
    week's value in relation to the hospital's own mean; a line through its recent
    weeks gives the demand to come."""
    age = F.date_diff(date_lit(as_of), "collection_week")
    known = beds.where(F.col(measure).isNotNull() & (F.col("collection_week") <= date_lit(as_of))).select(
        "hospital_pk", "collection_week", F.col(measure).cast("double").alias("value"), age.alias("age")
    )
    usual = known.groupBy("hospital_pk").agg(F.avg("value").alias("usual")).where("usual > 0")
    demand = known.join(usual, "hospital_pk").groupBy("collection_week", "age").agg(F.avg(F.col("value") / F.col("usual")).alias("demand"))
    demand = demand.where("demand > 0")

    weight = F.pow(F.lit(0.5), F.col("age") / HALF_LIFE_DAYS)
    usual_demand = F.coalesce("demand", F.lit(1.0))
    # One row per week of the calendar.
    levels = (
        known.join(F.broadcast(demand.select("collection_week", "demand")), "collection_week", "left")
        .groupBy("hospital_pk")
        .agg((F.sum(weight * F.col("value") / usual_demand) / F.sum(weight)).alias("level"), F.min("age").alias("youngest"))
        .where(F.col("youngest") <= RECENT_DAYS)
    )

    ahead = F.explode(F.array(*[F.lit(7 * (k + 1)) for k in range(weeks)])).alias("ahead")
    past = -F.col("age")
    line = demand.where(F.col("age") <= TREND_DAYS).agg(
        F.coalesce(F.regr_slope("demand", past), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("demand", past), F.avg("demand"), F.lit(1.0)).alias("now"),
    )
    outlook = line.select("slope", "now", ahead).select("ahead", (F.col("now") + F.col("slope") * F.col("ahead")).alias("expected"))
    return levels.select("hospital_pk", "level", ahead).join(F.broadcast(outlook), "ahead").select(
        "hospital_pk",
        F.date_add(date_lit(as_of), F.col("ahead")).alias("collection_week"),
        F.greatest(F.col("level") * F.col("expected"), F.lit(0.0)).alias("forecast"),
    )
