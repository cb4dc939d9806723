"""The two landed feeds, read by column name and typed.

Landed lines keep every field as text plus ``source_file``, ``received_at``
and ``line_no``. Typing selects the needed columns by header name (extra
columns are ignored, a missing one is an error), turns null tokens into NULL,
parses numbers, dates, points and flags, and lists the columns whose text did
not parse in ``type_errors``. A file landed twice holds identical copies of its
lines; they count once.

CSV files can be landed with :func:`read_capacity_csv` and
:func:`read_rating_csv`, which read every field as text and number the lines of
each file in file order.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedledger.functions.parsing import (
    CAPACITY_NULL_TOKENS,
    RATING_NULL_TOKENS,
    capacity_number_text,
    null_tokens,
    parse_date,
    parse_decimal,
    parse_failed,
    parse_lat,
    parse_long,
    parse_rating,
    parse_yes_no,
    parse_zip,
    type_errors,
)
from bedledger.operators.relational import distinct_lines
from bedledger.schemas import LINE_COLUMNS, MEASURES

CAPACITY_TEXT_COLUMNS = (
    "hospital_pk",
    "collection_week",
    "state",
    "hospital_name",
    "address",
    "city",
    "zip",
    "fips_code",
    "geocoded_hospital_address",
)
CAPACITY_COLUMNS = CAPACITY_TEXT_COLUMNS + MEASURES

# Rating feed headers and the table columns they load into.
RATING_RENAMES = {
    "record_date": "record_date",
    "facility_id": "hospital_pk",
    "facility_name": "hospital_name",
    "address": "address",
    "city": "city",
    "state": "state",
    "zip_code": "zip",
    "county_name": "county",
    "hospital_type": "hospital_type",
    "hospital_ownership": "hospital_owner",
    "emergency_services": "ems_provided",
    "hospital_overall_rating": "quality_rating",
}

TYPED_CAPACITY_ORDER = (
    "source_file",
    "received_at",
    "line_no",
    "hospital_pk",
    "collection_week",
    "state",
    "hospital_name",
    "address",
    "city",
    "zip",
    "fips_code",
    "lat",
    "long",
    *MEASURES,
    "type_errors",
)

TYPED_RATING_ORDER = (
    "source_file",
    "received_at",
    "line_no",
    "record_date",
    "hospital_pk",
    "hospital_name",
    "address",
    "city",
    "state",
    "zip",
    "county",
    "hospital_type",
    "hospital_owner",
    "ems_provided",
    "quality_rating",
    "type_errors",
)


class MissingColumnsError(ValueError):
    """A feed lacks columns that typing needs."""


def require_columns(df: DataFrame, names: Iterable[str], feed: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"{feed} feed is missing column(s): {', '.join(missing)}")


def clean_capacity_text(feed: DataFrame) -> DataFrame:
    """Distinct landed capacity lines, needed columns only, null tokens as NULL."""
    require_columns(feed, LINE_COLUMNS + CAPACITY_COLUMNS, "capacity")
    numeric = set(MEASURES) | {"zip"}
    cols = [F.col(c) for c in LINE_COLUMNS]
    for c in CAPACITY_COLUMNS:
        raw = F.col(c).cast("string")
        cols.append((capacity_number_text(raw) if c in numeric else null_tokens(raw, CAPACITY_NULL_TOKENS)).alias(c))
    return distinct_lines(feed.select(*LINE_COLUMNS, *CAPACITY_COLUMNS)).select(*cols)


def _parse_then_check(clean: DataFrame, parsers: dict, failed=None) -> DataFrame:
    """Parse each column once, then list the failures from the parsed values.

    The parsed values are a projection of their own, so each parse expression
    is evaluated once per line instead of once for the value and again for the
    failure test; that also keeps generated code small enough to compile.
    """
    failed = failed or {}
    parsed = clean.select("*", *[expr.alias(f"_p_{name}") for name, expr in parsers.items()])
    failures = {
        name: failed[name](F.col(f"_p_{name}")) if name in failed else parse_failed(F.col(name), F.col(f"_p_{name}"))
        for name in parsers
    }
    return parsed.withColumn("type_errors", type_errors(failures))


def type_capacity(clean: DataFrame) -> DataFrame:
    """Typed capacity lines from :func:`clean_capacity_text` output."""
    point = F.col("geocoded_hospital_address")
    parsers = {
        "collection_week": parse_date(F.col("collection_week")),
        "zip": parse_zip(F.col("zip")),
        "geocoded_hospital_address": F.struct(parse_long(point).alias("long"), parse_lat(point).alias("lat")),
        **{m: parse_decimal(F.col(m)) for m in MEASURES},
    }
    checked = _parse_then_check(
        clean,
        parsers,
        {
            "geocoded_hospital_address": lambda p: point.isNotNull()
            & (p["long"].isNull() | p["lat"].isNull())
        },
    )
    return checked.select(
        "source_file",
        "received_at",
        "line_no",
        "hospital_pk",
        F.col("_p_collection_week").alias("collection_week"),
        "state",
        "hospital_name",
        "address",
        "city",
        F.col("_p_zip").alias("zip"),
        "fips_code",
        F.col("_p_geocoded_hospital_address.lat").alias("lat"),
        F.col("_p_geocoded_hospital_address.long").alias("long"),
        *[F.col(f"_p_{m}").alias(m) for m in MEASURES],
        "type_errors",
    )


def typed_capacity_feed(feed: DataFrame) -> DataFrame:
    """Landed capacity lines as typed columns, one row per distinct line."""
    return type_capacity(clean_capacity_text(feed))


def clean_rating_text(feed: DataFrame) -> DataFrame:
    """Distinct landed rating lines, renamed, null tokens as NULL."""
    require_columns(feed, LINE_COLUMNS + tuple(RATING_RENAMES), "rating")
    lines = distinct_lines(feed.select(*LINE_COLUMNS, *RATING_RENAMES))
    return lines.select(
        *LINE_COLUMNS,
        *[null_tokens(F.col(src).cast("string"), RATING_NULL_TOKENS).alias(dst) for src, dst in RATING_RENAMES.items()],
    )


def type_rating(clean: DataFrame) -> DataFrame:
    """Typed rating lines from :func:`clean_rating_text` output."""
    parsers = {
        "record_date": parse_date(F.col("record_date")),
        "zip": parse_zip(F.col("zip")),
        "ems_provided": parse_yes_no(F.col("ems_provided")),
        "quality_rating": parse_rating(F.col("quality_rating")),
    }
    checked = _parse_then_check(clean, parsers)
    return checked.select(
        "source_file",
        "received_at",
        "line_no",
        F.col("_p_record_date").alias("record_date"),
        "hospital_pk",
        "hospital_name",
        "address",
        "city",
        "state",
        F.col("_p_zip").alias("zip"),
        "county",
        "hospital_type",
        "hospital_owner",
        F.col("_p_ems_provided").alias("ems_provided"),
        F.col("_p_quality_rating").alias("quality_rating"),
        "type_errors",
    )


def typed_rating_feed(feed: DataFrame) -> DataFrame:
    """Landed rating lines as typed, renamed columns, one row per distinct line."""
    return type_rating(clean_rating_text(feed))


def _land_csv(spark: SparkSession, path: str, multiline: bool, needed: Iterable[str], folder_names: bool, renames: dict[str, str]) -> DataFrame:
    """Read CSV files as text with file name, arrival time and 1-based line
    number per file, columns matched by header name across files.

    A ``needed`` column that only some of the files have is an error, because its
    missing values would erase stored ones. Any other column that a file lacks is NULL
    for its lines."""
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    firsts = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "row").alias("header"))
    headers = firsts.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    groups = [[unquote(f) for f in r["files"]] for r in headers.orderBy("header").collect()]
    # Spark binds CSV columns by place, so only files with one header are read together.
    parts = [_land_alike(spark, files, multiline, folder_names).withColumnsRenamed(renames) for files in groups or [path]]
    present = set().union(*[part.columns for part in parts])
    for files, part in zip(groups, parts):
        missing = [c for c in needed if c in present and c not in part.columns]
        if missing:
            raise MissingColumnsError(f"{files[0]} lacks column(s) that other files have: {', '.join(missing)}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _land_alike(spark: SparkSession, path: str | list[str], multiline: bool, folder_names: bool) -> DataFrame:
    """Read CSV files that share one header. Quoted commas, doubled quotes and,
    with ``multiline``, line breaks inside quotes are kept."""
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("inferSchema", False)
        .csv(path)
    )
    folder = F.regexp_replace(F.url_decode(F.element_at(F.split("_metadata.file_path", "/"), -2)), "^[a-z_]+=", "")
    with_file = raw.select(
        "*",
        (folder if folder_names else F.col("_metadata.file_name")).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    # A line's number is the count of lines in earlier splits of its file plus
    # its place in its own split. A split is read in order by one task, so the
    # ids of its lines are consecutive. Only the per-split counts (one row per
    # split) meet in a window; no file is gathered into one task.
    splits = with_file.groupBy("source_file", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("source_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = with_file.join(splits, ["source_file", "_block"])
    line_no = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("long")
    return numbered.select(*raw.columns, "source_file", "received_at", line_no.alias("line_no"))


#: Headers of the published rating files and the names they get here.
RATING_HEADERS = {
    "Facility ID": "facility_id",
    "Facility Name": "facility_name",
    "Address": "address",
    "City": "city",
    "State": "state",
    "ZIP Code": "zip_code",
    "County Name": "county_name",
    "Phone Number": "phone_number",
    "Hospital Type": "hospital_type",
    "Hospital Ownership": "hospital_ownership",
    "Emergency Services": "emergency_services",
    "Hospital overall rating": "hospital_overall_rating",
    "Hospital overall rating footnote": "hospital_overall_rating_footnote",
}


def read_capacity_csv(spark: SparkSession, path: str, multiline: bool = True, folder_names: bool = False) -> DataFrame:
    """Land weekly capacity CSV files as text lines. With ``folder_names``, every
    file lies in a folder of its own, which gives it its name (``name`` or ``column=name``)."""
    return _land_csv(spark, path, multiline, CAPACITY_COLUMNS, folder_names, {})


def read_rating_csv(spark: SparkSession, path: str, multiline: bool = True, folder_names: bool = False) -> DataFrame:
    """Land rating snapshot CSV files as text lines, as ``read_capacity_csv`` does.
    The files carry no date; see ``stamp_record_date``."""
    return _land_csv(spark, path, multiline, RATING_RENAMES, folder_names, RATING_HEADERS)


def stamp_record_date(lines: DataFrame, date_text: str) -> DataFrame:
    """Add the caller-given snapshot date, as typed by the caller, to every line."""
    return lines.withColumn("record_date", F.lit(date_text))
