"""Arithmetic shared by the reports.

Sums stay exact decimals; a ratio is taken as a double division of the exact
decimal numerator and denominator, which keeps results identical however the
rows were partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bedledger.schemas import SUM_TYPE


def exact_sum(c: Column | str) -> Column:
    """Sum as ``decimal(38,6)``; NULLs skipped, NULL when every value is NULL."""
    return F.sum(c).cast(SUM_TYPE)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL if either is NULL or ``den`` is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def mean_as_double(c: Column | str) -> Column:
    """Mean of non-NULL values, from the exact sum and the count, as double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("double") / F.count(col).cast("double")


def occupancy_ratio(adult_occ: Column, ped_occ: Column, adult_beds: Column, ped_beds: Column) -> Column:
    """Share of beds in use: ``occupied / (occupied + beds)``.

    The beds measures are read as free beds, so a full hospital whose beds
    column holds its total capacity reads 0.5. Any NULL term gives NULL.
    """
    occupied = adult_occ + ped_occ
    return ratio(occupied, occupied + adult_beds + ped_beds)


def round_half_away(c: Column) -> Column:
    """Round an exact decimal to a whole number, halves away from zero, as bigint."""
    return F.round(c, 0).cast("bigint")


def covid_marker_size(cases: Column) -> Column:
    """Map marker size for a COVID count: ``sqrt(cases) * 1.5``."""
    return F.sqrt(cases.cast("double")) * F.lit(1.5)


def utilization_marker_size(utilization: Column) -> Column:
    """Map marker size for a utilization share: its cube."""
    return F.pow(utilization, F.lit(3.0))
