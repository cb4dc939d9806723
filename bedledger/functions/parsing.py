"""Column expressions that turn landed feed text into typed values.

Every function returns a Spark ``Column`` built from built-in expressions, so
parsing runs inside whole-stage code generation with no Python in the data
path. A parser yields NULL both for a missing value and for text it cannot
read; :func:`parse_failed` tells the two apart for error reporting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bedledger.schemas import MEASURE_TYPE

# Text that stands for a missing value in either feed (the default missing
# value markers of the CSV readers the feeds were produced with).
COMMON_NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The capacity feed suppresses small counts with this sentinel.
SUPPRESSED_SENTINEL = "-999999"
CAPACITY_NULL_TOKENS = COMMON_NULL_TOKENS + (SUPPRESSED_SENTINEL,)

# The rating feed writes this text for facilities without a value.
RATING_NULL_TOKENS = COMMON_NULL_TOKENS + ("Not Available",)

# A plain decimal number: optional sign, digits, optional point and digits. The
# patterns end in \z because $ would let a line break follow.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DIGITS = r"^[0-9]+\z"
POINT_PATTERN = r"^POINT \(([+-]?[0-9]+(?:\.[0-9]+)?) ([+-]?[0-9]+(?:\.[0-9]+)?)\)\z"

# Accepted spellings of a date, as (shape, pattern) pairs.
DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z", "yyyy/M/d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
)

YES_WORDS = ("yes", "y", "true")
NO_WORDS = ("no", "n", "false")


def null_tokens(c: Column, tokens: tuple[str, ...]) -> Column:
    """NULL where the text is one of ``tokens``, else the text unchanged."""
    return F.when(~c.isin(*tokens), c)


def is_sentinel_number(c: Column) -> Column:
    """True where the text is a plain number that equals the suppression
    sentinel exactly. Decided on the text, so a number too large for its type
    or one that only rounds to the sentinel is not taken for it. Few texts start
    with a minus, and only those are matched."""
    return c.startswith("-") & c.rlike(r"^-0*999999(\.0+)?\z")


def capacity_number_text(c: Column) -> Column:
    """Null-token cleaning for numeric capacity fields, with ``-999999.0`` too."""
    return F.when(~c.isin(*CAPACITY_NULL_TOKENS) & ~is_sentinel_number(c), c)


def parse_decimal(c: Column) -> Column:
    """A plain decimal text to ``decimal(18,6)``, halves rounded away from zero."""
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(MEASURE_TYPE))


def parse_zip(c: Column) -> Column:
    """ZIP text of digits only to int; leading zeros are lost, ZIP+4 fails."""
    return F.when(c.rlike(DIGITS), c.try_cast("int"))


def parse_date(c: Column) -> Column:
    """``yyyy-M-d``, ``yyyy/M/d`` or ``M/d/yyyy`` to a date; anything else fails."""
    branches = None
    for shape, pattern in DATE_FORMATS:
        parsed = F.try_to_date(c, pattern)
        branches = (
            F.when(c.rlike(shape), parsed)
            if branches is None
            else branches.when(c.rlike(shape), parsed)
        )
    return branches


def point_part(c: Column, group: int) -> Column:
    """One number of a ``POINT (x y)`` text as ``decimal(18,6)``. Other text gives an
    empty extract, which is no number."""
    return F.regexp_extract(c, POINT_PATTERN, group).try_cast(MEASURE_TYPE)


def parse_long(c: Column) -> Column:
    """Longitude, the first number of ``POINT (long lat)``."""
    return point_part(c, 1)


def parse_lat(c: Column) -> Column:
    """Latitude, the second number of ``POINT (long lat)``."""
    return point_part(c, 2)


def point_failed(c: Column) -> Column:
    """True where a point text is present but not two plain numbers."""
    return c.isNotNull() & (parse_long(c).isNull() | parse_lat(c).isNull())


def parse_yes_no(c: Column) -> Column:
    """``yes``/``y``/``true`` to true and ``no``/``n``/``false`` to false, any case."""
    low = F.lower(c)
    return F.when(low.isin(*YES_WORDS), F.lit(True)).when(low.isin(*NO_WORDS), F.lit(False))


def parse_rating(c: Column) -> Column:
    """A plain decimal rating rounded half away from zero to int (3.5 gives 4)."""
    exact = F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("decimal(38,18)"))
    return F.round(exact, 0).try_cast("int")


def parse_failed(raw: Column, parsed: Column) -> Column:
    """True where text is present but did not parse."""
    return raw.isNotNull() & parsed.isNull()


def type_errors(failures: dict[str, Column]) -> Column:
    """Sorted array of the column names whose parse failed; empty if none."""
    names = [F.when(failed, F.lit(name)) for name, failed in sorted(failures.items())]
    return F.array_compact(F.array(*names))
