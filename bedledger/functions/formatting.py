"""Column expressions that render numbers and places as display text.

Report labels and exported points write numbers the way the feeds and the
dashboards write them: the shortest decimal text that reads back as the same
double, with ``.0`` for whole numbers (``16.0``, ``-80.5``), switching to an
exponent only below 1e-4 or from 1e16 up (``1e-05``, ``1.5e+16``).
Spark's own double-to-text cast already gives the shortest digits, but uses an
exponent outside [1e-3, 1e7) with a different layout (``1.2345678E7``), so
those cases are rewritten here with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def float_text(x: Column) -> Column:
    """Shortest round-trip text of a double, in the layout described above."""
    s = x.cast("double").cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mantissa = F.regexp_extract(s, r"^-?([0-9.]+)E", 1)
    exp = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).try_cast("int")
    digits = F.regexp_replace(mantissa, r"\.", "")
    sig = F.regexp_replace(digits, "0+$", "")
    sig = F.when(sig == "", F.lit("0")).otherwise(sig)
    n_int = exp + 1

    whole = F.rpad(F.substr(sig, F.lit(1), n_int), n_int, "0")
    frac = F.when(F.length(sig) > n_int, F.substr(sig, n_int + 1)).otherwise(F.lit("0"))
    plain_large = F.concat(whole, F.lit("."), frac)
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), sig)
    sci_mantissa = F.when(
        F.length(sig) > 1, F.concat(F.substr(sig, F.lit(1), F.lit(1)), F.lit("."), F.substr(sig, F.lit(2)))
    ).otherwise(sig)
    sci = F.concat(
        sci_mantissa,
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(exp).cast("string"),
    )
    rewritten = F.concat(
        sign,
        F.when((exp >= 0) & (exp < 16), plain_large)
        .when((exp < 0) & (exp >= -4), plain_small)
        .otherwise(sci),
    )
    return F.when(s.contains("E"), rewritten).otherwise(s)


def coordinate_text(x: Column) -> Column:
    """A coordinate as plain digits: the point parser reads no exponents."""
    tiny = (x != 0) & (F.abs(x) < 0.0001)
    return F.when(tiny, F.regexp_replace(fixed_six(x), "0+$", "")).otherwise(float_text(x))


def point_text(long: Column, lat: Column) -> Column:
    """``POINT (long lat)`` as the capacity feed writes it; ``NA`` if either is NULL."""
    return F.when(
        long.isNotNull() & lat.isNotNull(),
        F.concat(F.lit("POINT ("), coordinate_text(long), F.lit(" "), coordinate_text(lat), F.lit(")")),
    ).otherwise(F.lit("NA"))


def place_text(city: Column, state: Column) -> Column:
    """``CITY, ST``; NULL when either part is NULL."""
    return F.concat(city, F.lit(", "), state)


def covid_label(city: Column, state: Column, cases: Column) -> Column:
    """Map hover text ``CITY, ST<br>COVID Cases: 16.0``; NULL when a part is NULL."""
    return F.concat(place_text(city, state), F.lit("<br>COVID Cases: "), float_text(cases))


def fixed_six(x: Column) -> Column:
    """A decimal written with exactly six decimals (``40.500000``)."""
    return x.cast("decimal(18,6)").cast("string")
