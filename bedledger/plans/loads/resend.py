"""Lines that loads set aside, exactly as sent, for people to correct and resend.

A reject names its file, line, table and reasons; the landed lines keep every
field as text. Joining the two on file and line gives each reject back as it
came, null tokens, blanks and faulty values included. For capacity lines, the
first later file that loaded a valid line of the same key is named as well, so
that nobody corrects what has been made good already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedledger.operators.changes import FILE_ORDER, file_order
from bedledger.operators.relational import distinct_lines, lines_among, materialize
from bedledger.plans.loads.replay import CAPACITY, ReplayResult
from bedledger.schemas import BEDS_KEY, HOSPITAL_KEY
from bedledger.sources.feeds import CAPACITY_COLUMNS, RATING_RENAMES, require_columns

LINE = ("source_file", "line_no")


def _as_sent(rejects: DataFrame, landed: DataFrame, columns) -> DataFrame:
    """The rejects with the text fields of their lines; copies of a line that
    landed twice count once."""
    require_columns(landed, (*LINE, *columns), "landed")
    sent = distinct_lines(landed.select(*LINE, *[F.col(c).cast("string").alias(c) for c in columns]))
    return rejects.join(lines_among(sent, rejects), list(LINE))


def _with_next_valid_file(rejects: DataFrame, changes: DataFrame, keys) -> DataFrame:
    """``rejects`` with ``resolved_by``: the first file after the reject's own
    that ``changes`` (one row per key and file) holds for its key.

    Each key's files are searched backwards in one window. A key has at most two rows
    per file there, however many lines it sent; a key with a NULL part has no later file."""
    files = (
        rejects.select(*keys, FILE_ORDER, F.lit(False).alias("_valid"))
        .distinct()
        .unionByName(changes.select(*keys, FILE_ORDER, F.lit(True).alias("_valid")))
        .repartition(*keys)
        .groupBy(*keys, FILE_ORDER)
        .agg(F.max("_valid").alias("_valid"), F.min("_valid").alias("_all_valid"))
    )
    later = Window.partitionBy(*keys).orderBy(F.col(FILE_ORDER).desc()).rowsBetween(Window.unboundedPreceding, -1)
    next_file = F.last(F.when(F.col("_valid"), F.col(f"{FILE_ORDER}.source_file")), ignorenulls=True).over(later)
    known = files.dropna(subset=list(keys)).select(*keys, FILE_ORDER, next_file.alias("resolved_by"), "_all_valid")
    known = known.where("NOT _all_valid").drop("_all_valid")
    return rejects.join(known, [*keys, FILE_ORDER], "left")


def capacity_lines_to_resend(landed: DataFrame, typed: DataFrame, result: ReplayResult) -> DataFrame:
    """Every capacity line that ``result`` set aside, per target table: action,
    reasons, the later file that made it good, if any, and the loaded fields as sent.

    ``typed`` holds the typed lines that were replayed, ``landed`` their text."""
    set_aside = materialize(result.rejects)
    lines = lines_among(typed.select(*LINE, "collection_week", file_order().alias(FILE_ORDER)), set_aside)
    rejects = materialize(set_aside.join(lines, list(LINE)))
    hospitals = _with_next_valid_file(
        rejects.where("table_name = 'hospitals'"), result.hospital_changes.where(F.col("_feed") == CAPACITY), HOSPITAL_KEY
    )
    beds = _with_next_valid_file(rejects.where("table_name = 'hospital_beds'"), result.bed_changes, BEDS_KEY)
    columns = [*LINE, "table_name", "action", "reasons", "resolved_by"]
    both = materialize(hospitals.select(*columns).unionByName(beds.select(*columns)))
    return _as_sent(both, landed, CAPACITY_COLUMNS).select(*columns, *CAPACITY_COLUMNS)


def rating_lines_to_resend(landed: DataFrame, typed: DataFrame, result: ReplayResult) -> DataFrame:
    """Every rating line that ``result`` set aside, per target table: action,
    reasons and the loaded fields as sent. Unrated lines, which a load of ratings
    leaves out without a reason, are not among them."""
    columns = [*LINE, "table_name", "action", "reasons"]
    files = F.broadcast(typed.select("source_file").distinct())
    rejects = materialize(result.rejects.join(files, "source_file", "left_semi").join(typed.select(*LINE), list(LINE), "left_semi").select(*columns))
    return _as_sent(rejects, landed, RATING_RENAMES).select(*columns, *RATING_RENAMES)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write lines to resend as CSV files with a header, one set per table and
    action, reasons joined into one text. All fields are quoted and keep their blanks."""
    (
        lines.withColumn("reasons", F.array_join("reasons", "; "))
        .write.partitionBy("table_name", "action")
        .options(header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(folder)
    )
