"""Applying landed capacity and rating files to the stored tables.

:func:`replay` applies any set of files of both feeds in arrival order (time
of arrival, then file name), each on the state its predecessors left, and
returns the next tables, the lines set aside with their reasons, the per-file
change classification and load counts. One file is the special case of a
single load; all landed files is a backfill. The order-dependent fold is
computed with the keyed operators of :mod:`bedledger.operators.changes`, so
the whole replay is a handful of shuffles whatever the number of files.

Rules, as the loads apply them:

* a capacity file that does not carry exactly one week changes nothing and all
  its lines are set aside (``mixed_file``);
* the hospitals step runs first; each feed writes only its own columns, the
  five shared ones taking the values of whichever feed loaded last, and an
  incoming NULL erases a stored value;
* a bed or rating line needs its hospital to exist after the hospitals step of
  its own file (``unknown_hospital`` otherwise);
* rating lines without a rating (and no rating type error) are dropped
  silently; other rules set lines aside with every reason that applies.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.operators.changes import (
    FILE_ORDER,
    changes_of,
    classify_files,
    duplicate_lines,
    file_order,
    final_state,
    first_seen,
    per_file_winners,
    repeated_new_keys,
    rows_equal,
    superseded_counts,
    with_stored,
    with_winner,
)
from bedledger.operators.relational import materialize
from bedledger.operators.validation import (
    capacity_beds_rules,
    capacity_hospital_rules,
    has_type_error,
    rating_hospital_rules,
    rating_quality_rules,
    reasons,
    rule,
)
from bedledger.plans.feeds.checks import with_gate
from bedledger.schemas import (
    BEDS_KEY,
    CAPACITY_HOSPITAL_COLUMNS,
    HOSPITAL_COLUMNS,
    MEASURES,
    QUALITY_KEY,
    RATING_HOSPITAL_COLUMNS,
    SHARED_HOSPITAL_COLUMNS,
)
from bedledger.sources.tables import Warehouse

CAPACITY = "capacity"
RATING = "rating"
HOSPITAL_VALUES = tuple(c for c in HOSPITAL_COLUMNS if c != "hospital_pk")
CAPACITY_ONLY = tuple(c for c in CAPACITY_HOSPITAL_COLUMNS if c not in SHARED_HOSPITAL_COLUMNS)
RATING_ONLY = tuple(c for c in RATING_HOSPITAL_COLUMNS if c not in SHARED_HOSPITAL_COLUMNS)
REJECT_COLUMNS = ("source_file", "line_no", "table_name", "hospital_pk", "action", "reasons")
QUALITY_VALUES = ("quality_rating",)
#: A hospital with more lines than this, such as a key that stands for many
#: submitters, has them combined per file before they move to one task.
CROWDED_LINES = 10_000


@dataclass(frozen=True)
class ReplayResult:
    """Everything a replay produces; all lazy DataFrames."""

    hospitals: DataFrame
    beds: DataFrame
    quality: DataFrame
    rejects: DataFrame
    hospital_changes: DataFrame
    bed_changes: DataFrame
    quality_changes: DataFrame
    capacity_files: DataFrame
    rating_files: DataFrame | None = None
    persisted: tuple = ()
    beds_touched: DataFrame | None = None
    touched_weeks: DataFrame | None = None
    capacity_lines: DataFrame | None = None
    rating_lines: DataFrame | None = None

    def release(self) -> None:
        """Drop the intermediates kept in memory for the length of a commit."""
        for df in self.persisted:
            df.unpersist()


def _hospital_events(cap: DataFrame, rat: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid hospital lines of both feeds, each with its own columns, and the stored
    rows, which have no feed."""

    def events(df: DataFrame, feed: str, owned) -> DataFrame:
        types = {f.name: f.dataType for f in stored.schema}
        return df.where(F.size("_hospital_reasons") == 0).select(
            "hospital_pk",
            FILE_ORDER,
            "line_no",
            F.lit(feed).alias("_feed"),
            *[(F.col(c) if c in owned else F.lit(None)).cast(types[c]).alias(c) for c in HOSPITAL_VALUES],
        )

    both = events(cap, CAPACITY, CAPACITY_HOSPITAL_COLUMNS).unionByName(events(rat, RATING, RATING_HOSPITAL_COLUMNS))
    columns = ["_feed", *HOSPITAL_VALUES]
    return with_stored(both, stored.withColumn("_feed", F.lit(None).cast("string")), ["hospital_pk"], columns)


def _classify_hospitals(events: DataFrame) -> DataFrame:
    """Per (hospital, file): the row before and after the file and the action, with
    each feed owning only its columns. Stored rows stay among them.

    Most hospitals have about one line per file, which combining cannot reduce, so
    their lines move once, to the hospital's task. Crowded hospitals are few enough to
    be broadcast, and their lines move once per file and then once more."""
    crowded = F.broadcast(events.groupBy("hospital_pk").count().where(F.col("count") > CROWDED_LINES).select("hospital_pk"))
    others = events.join(crowded, "hospital_pk", "left_anti").repartition("hospital_pk")
    return _hospital_files(others).unionByName(_hospital_files(events.join(crowded, "hospital_pk", "left_semi")))


def _hospital_files(events: DataFrame) -> DataFrame:
    j = with_winner(per_file_winners(events, ["hospital_pk"], HOSPITAL_VALUES, extra_group=["_feed"]), ["hospital_pk"])
    w = Window.partitionBy("hospital_pk").orderBy(FILE_ORDER)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def newest_part(feed: str, cols) -> Column:
        sent = F.coalesce(F.col("_feed") == feed, F.lit(True))
        part = F.when(sent, F.struct(*[F.col(f"_winner.{c}").alias(c) for c in cols]))
        return F.last(part, ignorenulls=True).over(upto)

    j = j.withColumn("_cap_after", newest_part(CAPACITY, CAPACITY_ONLY)).withColumn("_rat_after", newest_part(RATING, RATING_ONLY))
    after = F.struct(
        *[
            (
                F.col(f"_winner.{c}")
                if c in SHARED_HOSPITAL_COLUMNS
                else F.col(f"_cap_after.{c}")
                if c in CAPACITY_ONLY
                else F.col(f"_rat_after.{c}")
            ).alias(c)
            for c in HOSPITAL_VALUES
        ]
    )
    j = j.withColumn("_after", after).drop("_winner", "_cap_after", "_rat_after")
    j = j.withColumn("_before", F.lag("_after").over(w))
    same_cap = rows_equal("_after", "_before", CAPACITY_HOSPITAL_COLUMNS)
    same_rat = rows_equal("_after", "_before", RATING_HOSPITAL_COLUMNS)
    action = (
        F.when(F.col(FILE_ORDER).isNull(), F.lit(None))
        .when(F.col("_new"), F.lit("insert"))
        .when(F.when(F.col("_feed") == CAPACITY, same_cap).otherwise(same_rat), F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return j.withColumn("action", action)


def _with_unknown(lines: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Lines that the hospitals step set aside, with ``unknown_hospital`` among the
    reasons of their fact row if no file up to their own brought the hospital."""
    known = F.col("_first_file").isNull() | (F.col("_first_file") <= F.col(FILE_ORDER))
    unknown = F.col("hospital_pk").isNotNull() & ~F.coalesce(F.col("_seen") & known, F.lit(False))
    more = F.array_sort(F.array_append("_fact_reasons", F.lit("unknown_hospital")))
    joined = lines.join(first_seen(hospitals, ["hospital_pk"]), "hospital_pk", "left")
    return joined.withColumn("_fact_reasons", F.when(unknown, more).otherwise(F.col("_fact_reasons"))).select(*lines.columns)


def _rejects(lines: DataFrame, reasons_column: str, repeated: DataFrame, classified: DataFrame, keys, table: str) -> DataFrame:
    """Lines with a reason, and repeated lines of new keys as ``duplicate_key``,
    with the action that each would have had."""
    columns = [*keys, FILE_ORDER, "source_file", "line_no"]
    faulty = lines.where(F.size(reasons_column) > 0).select(*columns, F.col(reasons_column).alias("reasons"))
    valid = lines.where(F.size(reasons_column) == 0).select(*columns)
    duplicates = duplicate_lines(valid, repeated, keys).select(*columns, F.array(F.lit("duplicate_key")).alias("reasons"))
    both = faulty.unionByName(duplicates).join(first_seen(classified, keys), list(keys), "left")
    existed = F.col("_seen") & (F.col("_first_file").isNull() | (F.col("_first_file") < F.col(FILE_ORDER)))
    return both.select(
        "source_file",
        "line_no",
        F.lit(table).alias("table_name"),
        "hospital_pk",
        F.when(existed, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        "reasons",
    )


def replay(
    stored: Warehouse, typed_capacity: DataFrame, typed_rating: DataFrame, today, persist: bool = False
) -> ReplayResult:
    """Apply the given typed capacity and rating lines, file by file in arrival
    order, to the stored tables. Capacity lines that hold only part of their files
    bring ``passes_gate`` of the whole file along.

    With ``persist``, the intermediates that the tables, rejects and counts
    share are computed once (see :func:`materialize`), so that producing all of
    them runs the replay once; call :meth:`ReplayResult.release` afterwards."""
    kept = []

    def keep(df: DataFrame) -> DataFrame:
        if not persist:
            return df
        df = materialize(df)
        kept.append(df)
        return df

    # Every line carries its reasons per target table from here on. A hospital's lines
    # are alike from file to file, so side by side they compress well whenever they move.
    gated = typed_capacity if "passes_gate" in typed_capacity.columns else with_gate(typed_capacity)
    mixed = [rule(~F.col("passes_gate"), "mixed_file")]
    cap = keep(
        gated.withColumns(
            {
                FILE_ORDER: file_order(),
                "_hospital_reasons": reasons(capacity_hospital_rules() + mixed),
                "_fact_reasons": reasons(capacity_beds_rules(today) + mixed),
            }
        ).sortWithinPartitions("hospital_pk")
    )
    rat = keep(
        typed_rating.withColumns(
            {
                FILE_ORDER: file_order(),
                "_hospital_reasons": reasons(rating_hospital_rules()),
                "_fact_reasons": reasons(rating_quality_rules(today)),
            }
        )
    )

    # Hospitals step of every file.
    # Telling crowded hospitals apart reads the lines three times, which only pays if they are kept.
    classify_hospitals = _classify_hospitals if persist else _hospital_files
    h_classified = keep(classify_hospitals(_hospital_events(cap, rat, stored.hospitals)))

    # A line that the hospitals step took has its hospital; only the others are looked up.
    def facts(lines: DataFrame) -> DataFrame:
        taken = lines.where(F.size("_hospital_reasons") == 0)
        return taken.unionByName(keep(_with_unknown(lines.where(F.size("_hospital_reasons") > 0), h_classified)))

    # Only weeks the batch's lines carry can change, so the rest of the bed
    # history is neither shuffled nor rewritten. The set of weeks is bounded
    # by the calendar, not by the data, so it is broadcast; on a table
    # partitioned by week the semi-join also prunes the scan.
    batch_weeks = F.broadcast(cap.where(F.col("collection_week").isNotNull()).select("collection_week").distinct())
    stored_beds = stored.beds.join(batch_weeks, "collection_week", "left_semi").select(*stored.beds.columns)
    untouched = stored.beds.join(batch_weeks, "collection_week", "left_anti").select(*stored.beds.columns)

    def classify(lines: DataFrame, table: DataFrame, keys, cols) -> DataFrame:
        # One hospital has few lines a week, so they move to their key's task once
        # instead of being combined first and moved again.
        events = with_stored(lines.where(F.size("_fact_reasons") == 0), table, keys, cols).repartition(*keys)
        return keep(classify_files(per_file_winners(events, keys, cols), keys, cols))

    bed_lines = facts(cap)
    b_classified = classify(bed_lines, stored_beds, BEDS_KEY, MEASURES)
    beds_touched = final_state(b_classified, BEDS_KEY)

    # Rating lines: unrated ones drop out silently.
    rated = facts(rat.where(F.col("quality_rating").isNotNull() | has_type_error("quality_rating")))
    q_classified = classify(rated, stored.quality, QUALITY_KEY, QUALITY_VALUES)

    # Lines set aside, per target table.
    columns = ["hospital_pk", FILE_ORDER, "source_file", "line_no", "_hospital_reasons"]
    parts = [
        (cap.select(*columns).unionByName(rat.select(*columns)), "_hospital_reasons", h_classified, ("hospital_pk",), "hospitals"),
        (bed_lines, "_fact_reasons", b_classified, BEDS_KEY, "hospital_beds"),
        (rated, "_fact_reasons", q_classified, QUALITY_KEY, "hospital_quality"),
    ]
    set_aside = [
        _rejects(lines, column, keep(repeated_new_keys(classified, keys)), classified, keys, table)
        for lines, column, classified, keys, table in parts
    ]

    files = cap.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.first("passes_gate").alias("passes_gate"), F.min(FILE_ORDER).alias(FILE_ORDER)
    )
    return ReplayResult(
        hospitals=final_state(h_classified, ["hospital_pk"], "_after"),
        beds=untouched.unionByName(beds_touched),
        quality=final_state(q_classified, QUALITY_KEY),
        rejects=reduce(DataFrame.unionByName, set_aside),
        hospital_changes=changes_of(h_classified),
        bed_changes=changes_of(b_classified),
        quality_changes=changes_of(q_classified),
        capacity_files=files,
        rating_files=rat.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines")),
        persisted=tuple(kept),
        beds_touched=beds_touched,
        touched_weeks=batch_weeks,
        capacity_lines=cap,
        rating_lines=rat,
    )


def _load_summary(result: ReplayResult, files: DataFrame, changes: dict[str, DataFrame]) -> DataFrame:
    """Per file of ``files`` and per target table of ``changes``: keys
    inserted, updated and unchanged, lines superseded and lines set aside.
    Every file gets a row for every table, zeros where nothing happened."""

    def counts(classified: DataFrame, table: str) -> DataFrame:
        return classified.groupBy(F.col(f"{FILE_ORDER}.source_file").alias("source_file")).agg(
            F.lit(table).alias("table_name"),
            F.count_if(F.col("action") == "insert").alias("inserted"),
            F.count_if(F.col("action") == "update").alias("updated"),
            F.count_if(F.col("action") == "unchanged").alias("unchanged"),
            F.sum(superseded_counts(classified)).alias("superseded"),
        )

    tables = list(changes)
    changed = None
    for table, classified in changes.items():
        part = counts(classified, table)
        changed = part if changed is None else changed.unionByName(part)
    rejected = (
        result.rejects.where(F.col("table_name").isin(*tables))
        .groupBy("source_file", "table_name")
        .agg(F.count(F.lit(1)).alias("rejected"))
    )
    grid = files.select("source_file", F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    out = grid.join(changed, ["source_file", "table_name"], "left").join(rejected, ["source_file", "table_name"], "left")
    return out.select(
        "source_file",
        "table_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "updated", "unchanged", "superseded", "rejected")],
    )


def capacity_load_summary(result: ReplayResult) -> DataFrame:
    """Per capacity file and target table (``hospitals``, ``hospital_beds``):
    keys inserted, updated and unchanged, lines superseded and lines set aside."""
    return _load_summary(
        result,
        result.capacity_files,
        {
            "hospitals": result.hospital_changes.where(F.col("_feed") == CAPACITY),
            "hospital_beds": result.bed_changes,
        },
    )


def rating_load_summary(result: ReplayResult) -> DataFrame:
    """Per rating file and target table (``hospitals``, ``hospital_quality``):
    keys inserted, updated and unchanged, lines superseded and lines set aside.
    Unrated lines, which a load drops without a reason, count nowhere in
    ``hospital_quality``."""
    return _load_summary(
        result,
        result.rating_files,
        {
            "hospitals": result.hospital_changes.where(F.col("_feed") == RATING),
            "hospital_quality": result.quality_changes,
        },
    )
