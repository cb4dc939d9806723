"""How far each capacity file moved the totals published for its week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bedledger.operators.changes import FILE_ORDER, file_order
from bedledger.plans.feeds.checks import week_gate
from bedledger.plans.loads.replay import ReplayResult
from bedledger.schemas import ADULT_OCC, COVID, PED_OCC, SUM_TYPE

SUMMED = {"adult": ADULT_OCC, "pediatric": PED_OCC, "covid": COVID}


def bed_total_revisions(stored_beds: DataFrame, typed_capacity: DataFrame, result: ReplayResult) -> DataFrame:
    """Per capacity file with exactly one week: that week's hospitals, beds used
    and COVID patients just before and just after the file, numbered by ``revision``.

    A file changes a total by the difference of the rows it wrote, so a running sum of
    those differences over the week's files, on top of the stored totals, gives
    every state without building it. Values and non-NULL values are summed apart, as
    a total without any value is NULL. The window holds one row per file."""
    value = lambda row, m: F.coalesce(F.col(f"{row}.{m}"), F.lit(0)).cast(SUM_TYPE)
    known = lambda row, m: F.when(F.col(f"{row}.{m}").isNotNull(), 1).otherwise(0)
    moved = result.bed_changes.groupBy(FILE_ORDER).agg(
        F.count_if("_new").alias("d_rows"),
        *[F.sum(value("_winner", m) - value("_before", m)).cast(SUM_TYPE).alias(f"d_{n}") for n, m in SUMMED.items()],
        *[F.sum(known("_winner", m) - known("_before", m)).alias(f"d_{n}_known") for n, m in SUMMED.items()],
    )
    stored = stored_beds.groupBy("collection_week").agg(
        F.count(F.lit(1)).alias("s_rows"),
        *[F.sum(m).cast(SUM_TYPE).alias(f"s_{n}") for n, m in SUMMED.items()],
        *[F.count(m).alias(f"s_{n}_known") for n, m in SUMMED.items()],
    )
    files = week_gate(typed_capacity).where("passes_gate").select("source_file", F.col("file_week").alias("collection_week"), file_order().alias(FILE_ORDER))
    rows = files.join(moved, FILE_ORDER, "left").join(stored, "collection_week", "left")
    week = Window.partitionBy("collection_week").orderBy(FILE_ORDER)

    def total(name: str, last: int) -> Column:
        """The stored amount with the changes of the week's files up to the one
        ``last`` rows further on."""
        changes = F.sum(F.coalesce(F.col(f"d_{name}"), F.lit(0))).over(week.rowsBetween(Window.unboundedPreceding, last))
        return F.coalesce(F.col(f"s_{name}"), F.lit(0)) + F.coalesce(changes, F.lit(0))

    columns = [F.row_number().over(week).alias("revision")]
    for when, last in (("before", -1), ("after", 0)):
        summed = {n: F.when(total(f"{n}_known", last) > 0, total(n, last)) for n in SUMMED}
        columns += [
            total("rows", last).cast("bigint").alias(f"n_hospitals_{when}"),
            (summed["adult"] + summed["pediatric"]).cast(SUM_TYPE).alias(f"beds_used_{when}"),
            summed["covid"].cast(SUM_TYPE).alias(f"covid_beds_used_{when}"),
        ]
    order = [f"{c}_{when}" for c in ("n_hospitals", "beds_used", "covid_beds_used") for when in ("before", "after")]
    return rows.select("source_file", "collection_week", *columns).select("source_file", "collection_week", "revision", *order)
