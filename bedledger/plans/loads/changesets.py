"""What one file would change, before it is written: change sets per key,
changed cells and the lines set aside.

Each view is read off a :class:`~bedledger.plans.loads.replay.ReplayResult`
computed for that file alone on the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


from bedledger.operators.changes import FILE_ORDER
from bedledger.operators.relational import null_safe_differs
from bedledger.operators.validation import has_type_error
from bedledger.plans.loads.replay import HOSPITAL_VALUES, ReplayResult
from bedledger.schemas import BEDS_KEY, MEASURES, QUALITY_KEY


def _change_set(lines: DataFrame, changes: DataFrame, keys) -> DataFrame:
    keyed = lines.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
    per_key = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_lines"))
    acted = changes.select(*keys, "action")
    return per_key.join(acted, list(keys), "left").select(
        *keys, F.coalesce(F.col("action"), F.lit("rejected")).alias("action"), "n_lines"
    )


def capacity_change_set(typed_lines: DataFrame, result: ReplayResult) -> DataFrame:
    """Every bed key of the applied capacity lines classified as insert,
    update, unchanged or rejected (no valid line)."""
    return _change_set(typed_lines, result.bed_changes, list(BEDS_KEY))


def rating_change_set(typed_lines: DataFrame, result: ReplayResult) -> DataFrame:
    """Every rating key of the applied rating lines (unrated lines left out)
    classified as insert, update, unchanged or rejected."""
    rated = typed_lines.where(F.col("quality_rating").isNotNull() | has_type_error("quality_rating"))
    return _change_set(rated, result.quality_changes, list(QUALITY_KEY))


def changed_bed_cells(result: ReplayResult) -> DataFrame:
    """Old and new value of every bed measure an update changes."""
    updates = result.bed_changes.where(F.col("action") == "update")
    cells = F.array(
        *[
            F.struct(
                F.lit(m).alias("column_name"),
                F.col(f"_before.{m}").alias("old_value"),
                F.col(f"_winner.{m}").alias("new_value"),
            )
            for m in MEASURES
        ]
    )
    return (
        updates.select(*BEDS_KEY, F.inline(cells))
        .where(null_safe_differs(F.col("old_value"), F.col("new_value")))
    )


def file_rejects(result: ReplayResult, tables=("hospitals", "hospital_beds")) -> DataFrame:
    """Lines set aside, one row per line and target table, with every reason."""
    return result.rejects.where(F.col("table_name").isin(*tables))




def hospital_attribute_history(result: ReplayResult) -> DataFrame:
    """Every hospital attribute a replayed file set or changed: the hospital,
    the file, its feed and arrival time, the key's action, and the column's
    old and new value as text (NULL old value for a new hospital).

    Read off the per (hospital, file) rows of the replay, whose number is
    bounded by the lines; unpivoting is a projection, so no shuffle is added."""
    acted = result.hospital_changes.where(F.col("action").isin("insert", "update"))
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_before.{c}").cast("string").alias("old_value"),
                F.col(f"_after.{c}").cast("string").alias("new_value"),
            )
            for c in HOSPITAL_VALUES
        ]
    )
    return acted.select(
        "hospital_pk",
        F.col(f"{FILE_ORDER}.source_file").alias("source_file"),
        F.col(f"{FILE_ORDER}.received_at").alias("received_at"),
        F.col("_feed").alias("feed"),
        "action",
        F.inline(cells),
    ).where(null_safe_differs(F.col("old_value"), F.col("new_value")))
