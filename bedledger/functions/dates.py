"""Date helpers for report parameters and arrival times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def date_lit(value: str | dt.date | Column | None) -> Column:
    """A report date parameter as a date column; ``None`` means today."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def utc_date(ts: Column) -> Column:
    """Calendar date (UTC) of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(d: Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC on date ``d``."""
    return F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY)
