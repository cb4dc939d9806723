"""Checks on landed feed files before they are loaded.

They answer, per file or per line, what a load would refuse and why: files
that carry other than one week, lines that break a rule, keys sent twice,
unknown facilities, late files, suppressed counts and snapshot dates. Every
check works on distinct lines (a file landed twice counts once) and runs as
aggregations keyed by file or facility, which Spark combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.functions.dates import MICROS_PER_DAY, date_lit, utc_date, utc_midnight_micros
from bedledger.functions.formatting import fixed_six, point_text
from bedledger.functions.parsing import (
    RATING_NULL_TOKENS,
    SUPPRESSED_SENTINEL,
    is_sentinel_number,
    null_tokens,
    parse_date,
    parse_failed,
)
from bedledger.operators.relational import distinct_lines, latest_per_key, null_safe_differs
from bedledger.operators.validation import (
    capacity_hospital_rules,
    capacity_line_rules,
    rating_line_rules,
    reasons,
    rule,
)
from bedledger.schemas import CAPACITY_HOSPITAL_COLUMNS, MEASURES

LINE_ORDER = ("received_at", "source_file", "line_no")
LATE_AFTER_DAYS = 14


def line_order():
    """Arrival order of lines: file arrival time, then file name, then line."""
    return F.struct(*[F.col(c) for c in LINE_ORDER])


def week_gate(typed_capacity: DataFrame) -> DataFrame:
    """Per capacity file: ``n_lines``, ``n_weeks`` (NULL counted once), the
    file's week and whether it passes the one-week gate."""
    per_file = typed_capacity.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("collection_week").alias("_n_dates"),
        F.count_if(F.col("collection_week").isNull()).alias("_n_null"),
        F.min("collection_week").alias("file_week"),
        F.min("received_at").alias("received_at"),
    )
    n_weeks = F.col("_n_dates") + F.when(F.col("_n_null") > 0, 1).otherwise(0)
    return per_file.select(
        "source_file",
        "n_lines",
        n_weeks.cast("bigint").alias("n_weeks"),
        "file_week",
        "received_at",
        ((F.col("_n_dates") == 1) & (F.col("_n_null") == 0)).alias("passes_gate"),
    )


def mixed_week_files(typed_capacity: DataFrame) -> DataFrame:
    """Capacity files that do not carry exactly one week and are refused whole."""
    return week_gate(typed_capacity).where(~F.col("passes_gate")).select("source_file", "n_lines", "n_weeks")


def with_gate(typed_capacity: DataFrame) -> DataFrame:
    """Capacity lines with ``passes_gate`` of their file. The gate has one row per
    file, so it is broadcast and the lines stay where they are."""
    gate = week_gate(typed_capacity).select("source_file", "passes_gate")
    return typed_capacity.join(F.broadcast(gate), "source_file")


def capacity_line_violations(typed_capacity: DataFrame, today=None) -> DataFrame:
    """Every capacity line that breaks a rule checkable without the stored
    tables, with all of its reasons."""
    rules = capacity_line_rules(today) + [rule(~F.col("passes_gate"), "mixed_file")]
    flagged = with_gate(typed_capacity).select("source_file", "line_no", "hospital_pk", reasons(rules).alias("reasons"))
    return flagged.where(F.size("reasons") > 0)


def rating_line_violations(typed_rating: DataFrame, today=None) -> DataFrame:
    """Every rating line that breaks a rule checkable without the stored tables."""
    flagged = typed_rating.select("source_file", "line_no", "hospital_pk", reasons(rating_line_rules(today)).alias("reasons"))
    return flagged.where(F.size("reasons") > 0)


def duplicate_keys_in_file(typed_capacity: DataFrame) -> DataFrame:
    """Keys sent more than once within one capacity file, with the number of
    different versions among their lines."""
    values = ["state", "hospital_name", "address", "city", "zip", "fips_code", "lat", "long", *MEASURES]
    keyed = typed_capacity.where(F.col("hospital_pk").isNotNull() & F.col("collection_week").isNotNull())
    return (
        keyed.groupBy("source_file", "hospital_pk", "collection_week")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct(F.struct(*[F.col(c) for c in values])).alias("n_versions"),
        )
        .where(F.col("n_lines") >= 2)
    )


def new_facility_keys(typed_capacity: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Facility keys of the capacity feed that the stored dimension lacks,
    compared as exact text, with where they first appear. Lines are reduced to
    one row per key before the join, so a key with many lines joins once."""
    keys = typed_capacity.where(F.col("hospital_pk").isNotNull()).groupBy("hospital_pk").agg(
        F.min_by("source_file", line_order()).alias("first_file"),
        F.min("collection_week").alias("first_week"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return keys.join(hospitals.select("hospital_pk"), "hospital_pk", "left_anti")


def late_files(typed_capacity: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Capacity files passing the one-week gate that arrived more than ``days``
    days after 00:00 (UTC) of the week they report."""
    gate = week_gate(typed_capacity).where("passes_gate")
    late = F.unix_micros("received_at") > utc_midnight_micros(F.col("file_week")) + F.lit(days * MICROS_PER_DAY)
    return gate.where(late).select(
        "source_file",
        F.col("file_week").alias("collection_week"),
        "received_at",
        F.datediff(utc_date(F.col("received_at")), F.col("file_week")).cast("int").alias("days_late"),
    )


def sentinel_counts_by_file(capacity_feed: DataFrame) -> DataFrame:
    """Suppressed small-count sentinels per capacity file and measure."""
    lines = distinct_lines(capacity_feed.select("source_file", "line_no", *MEASURES))

    def suppressed(m: str):
        text = F.col(m)
        return (text == F.lit(SUPPRESSED_SENTINEL)) | is_sentinel_number(text)

    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(suppressed(m)).alias(m) for m in MEASURES],
    )
    long = per_file.unpivot(["source_file", "n_lines"], list(MEASURES), "column_name", "n_suppressed")
    return long.where(F.col("n_suppressed") > 0).select(
        "source_file", "column_name", F.col("n_suppressed").cast("bigint").alias("n_suppressed"), "n_lines"
    )


def rating_file_dates(rating_feed: DataFrame, typed_rating: DataFrame, today=None) -> DataFrame:
    """The caller-given snapshot date of every rating file, typed and checked."""
    texts = distinct_lines(rating_feed.select("source_file", "line_no", "record_date")).select(
        "source_file", null_tokens(F.col("record_date"), RATING_NULL_TOKENS).alias("_text")
    )
    per_file = texts.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("_text").alias("date_text"),
        F.count_distinct("_text").alias("_n_texts"),
        F.count_if(F.col("_text").isNull()).alias("_n_null"),
    )
    rated = typed_rating.groupBy("source_file").agg(F.count("quality_rating").alias("n_rated"))
    typed_date = parse_date(F.col("date_text"))
    n_texts = F.col("_n_texts") + F.when(F.col("_n_null") > 0, 1).otherwise(0)
    status = (
        F.when(n_texts > 1, F.lit("mixed"))
        .when(parse_failed(F.col("date_text"), typed_date), F.lit("type_error"))
        .when(typed_date > date_lit(today), F.lit("future"))
        .otherwise(F.lit("ok"))
    )
    return per_file.join(rated, "source_file", "left").select(
        "source_file",
        "date_text",
        typed_date.alias("record_date"),
        "n_lines",
        F.coalesce(F.col("n_rated"), F.lit(0)).cast("bigint").alias("n_rated"),
        status.alias("status"),
    )


def feed_name_conflicts(typed_capacity: DataFrame, typed_rating: DataFrame) -> DataFrame:
    """Facilities whose newest name differs between the two feeds."""

    def newest_name(typed: DataFrame, alias: str) -> DataFrame:
        named = typed.where(F.col("hospital_pk").isNotNull() & F.col("hospital_name").isNotNull())
        return named.groupBy("hospital_pk").agg(F.max_by("hospital_name", line_order()).alias(alias))

    joined = newest_name(typed_capacity, "capacity_name").join(newest_name(typed_rating, "rating_name"), "hospital_pk")
    return joined.where(F.col("capacity_name") != F.col("rating_name"))


def valid_capacity_hospital_lines(typed_capacity: DataFrame) -> DataFrame:
    """Capacity lines a ``hospitals`` load accepts, from files passing the gate."""
    gated = with_gate(typed_capacity).where("passes_gate")
    return gated.where(F.size(reasons(capacity_hospital_rules())) == 0)


def hospital_attribute_drift(typed_capacity: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Stored hospital attributes the newest valid capacity line of each
    facility would overwrite, as old and new text per column."""
    newest = latest_per_key(
        valid_capacity_hospital_lines(typed_capacity), ["hospital_pk"], line_order(), list(CAPACITY_HOSPITAL_COLUMNS)
    )
    old = hospitals.select("hospital_pk", *[F.col(c).alias(f"_old_{c}") for c in CAPACITY_HOSPITAL_COLUMNS])
    joined = newest.join(old, "hospital_pk")

    def text(c: str, prefix: str = ""):
        col = F.col(f"{prefix}{c}")
        if c in ("lat", "long"):
            return fixed_six(col)
        return col.cast("string")

    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                text(c, "_old_").alias("old_value"),
                text(c).alias("new_value"),
            )
            for c in CAPACITY_HOSPITAL_COLUMNS
        ]
    )
    return (
        joined.select("hospital_pk", F.inline(cells))
        .where(null_safe_differs(F.col("old_value"), F.col("new_value")))
        .select("hospital_pk", "column_name", "old_value", "new_value")
    )


def export_hospital_points(hospitals: DataFrame) -> DataFrame:
    """Each hospital's coordinates written back as the feed's point text."""
    return hospitals.select("hospital_pk", point_text(F.col("long"), F.col("lat")).alias("geocoded_hospital_address"))

