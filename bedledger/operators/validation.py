"""Line rules for the two feeds.

A rule is a column expression that yields an array holding the reason text
when a typed line breaks it (several texts for per-column rules) and an array
of NULLs or an empty array when it does not. :func:`reasons` gathers the reasons of a
line into a sorted array without repeats, so a line can be quarantined with
every reason at once while the rest of the batch loads.

The stored tables' constraints (keys not NULL, weeks not in the future,
measures NULL or at least 0, facts only for known hospitals) are expressed
here as rules, because Parquet tables do not enforce them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.dates import date_lit
from bedledger.schemas import MEASURES

CAPACITY_HOSPITAL_TYPE_COLUMNS = ("zip", "geocoded_hospital_address")
CAPACITY_BEDS_TYPE_COLUMNS = ("collection_week",) + MEASURES
RATING_HOSPITAL_TYPE_COLUMNS = ("zip", "ems_provided")
RATING_QUALITY_TYPE_COLUMNS = ("record_date", "quality_rating")


def reasons(rules: Iterable[Column]) -> Column:
    """Sorted, de-duplicated array of the non-NULL reasons; empty when none apply."""
    return F.array_sort(F.array_distinct(F.array_compact(F.concat(*rules))))


def rule(condition: Column, reason: str) -> Column:
    """A single-reason rule: ``[reason]`` when ``condition`` holds."""
    return F.array(F.when(condition, F.lit(reason)))


def has_type_error(column: str) -> Column:
    return F.array_contains(F.col("type_errors"), F.lit(column))


def null_key() -> Column:
    return rule(F.col("hospital_pk").isNull(), "null_key")


def type_reasons(columns: Iterable[str] | None = None) -> Column:
    """``type:<column>`` for each type error (restricted to ``columns`` if given)."""
    errors = F.col("type_errors")
    if columns is not None:
        allowed = F.array(*[F.lit(c) for c in columns])
        errors = F.array_intersect(errors, allowed)
    return F.transform(errors, lambda c: F.concat(F.lit("type:"), c))


def missing(column: str, reason: str) -> Column:
    """``reason`` when ``column`` is NULL without a type error."""
    return rule(F.col(column).isNull() & ~has_type_error(column), reason)


def future(column: str, reason: str, today) -> Column:
    return rule(F.col(column) > date_lit(today), reason)


def negative_measures() -> Column:
    """``negative:<measure>`` for each measure below 0."""
    return F.array(*[F.when(F.col(m) < 0, F.lit(f"negative:{m}")) for m in MEASURES])


def capacity_line_rules(today) -> list[Column]:
    """Rules a capacity line can break on its own (without stored tables)."""
    return [
        null_key(),
        type_reasons(),
        missing("zip", "missing_zip"),
        missing("collection_week", "null_week"),
        future("collection_week", "future_week", today),
        negative_measures(),
    ]


def capacity_hospital_rules() -> list[Column]:
    """Rules for loading a capacity line into ``hospitals``."""
    return [null_key(), missing("zip", "missing_zip"), type_reasons(CAPACITY_HOSPITAL_TYPE_COLUMNS)]


def capacity_beds_rules(today) -> list[Column]:
    """Rules for loading a capacity line into ``hospital_beds`` (before the
    known-hospital check)."""
    return [
        null_key(),
        missing("collection_week", "null_week"),
        future("collection_week", "future_week", today),
        type_reasons(CAPACITY_BEDS_TYPE_COLUMNS),
        negative_measures(),
    ]


def rating_line_rules(today) -> list[Column]:
    """Rules a rating line can break on its own."""
    return [
        null_key(),
        type_reasons(),
        missing("zip", "missing_zip"),
        missing("record_date", "null_date"),
        future("record_date", "future_date", today),
    ]


def rating_hospital_rules() -> list[Column]:
    """Rules for loading a rating line into ``hospitals``."""
    return [null_key(), missing("zip", "missing_zip"), type_reasons(RATING_HOSPITAL_TYPE_COLUMNS)]


def rating_quality_rules(today) -> list[Column]:
    """Rules for loading a rating line into ``hospital_quality`` (before the
    known-hospital check)."""
    return [
        null_key(),
        missing("record_date", "null_date"),
        future("record_date", "future_date", today),
        type_reasons(RATING_QUALITY_TYPE_COLUMNS),
    ]


def quarantine(df: DataFrame, rules: Iterable[Column], name: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """Split lines into those that pass every rule and those set aside with
    their reasons."""
    flagged = df.withColumn(name, reasons(rules))
    return flagged.where(F.size(name) == 0).drop(name), flagged.where(F.size(name) > 0)
