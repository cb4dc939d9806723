"""Taking back a capacity file that was loaded in error.

What a load does to a key depends on the state it meets, so the tables without a
file are those of a replay that never saw it. What the file changed is found by
replaying with it as well, but only the bed rows that it can reach: those of its
week, and the whole history of hospitals that no earlier file had brought.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedledger.operators.changes import FILE_ORDER, file_order, values_struct
from bedledger.operators.relational import drop_keys_in, keep_keys_in, materialize
from bedledger.plans.feeds.checks import with_gate
from bedledger.plans.loads.pipelines import WarehouseStore, file_list
from bedledger.plans.loads.replay import ReplayResult, replay
from bedledger.schemas import BEDS_KEY, HOSPITAL_KEY, MEASURES
from bedledger.sources.tables import Warehouse

WITHDRAWN = "withdrawn"


@dataclass(frozen=True)
class Withdrawal:
    """The bed rows to remove or restore, and the replay without the file."""

    bed_changes: DataFrame
    without: ReplayResult


def gated(typed_capacity: DataFrame) -> DataFrame:
    """Typed capacity lines with ``passes_gate`` of their whole file, each hospital's side
    by side: they are alike from file to file, so they take little space when kept."""
    return with_gate(typed_capacity).sortWithinPartitions("hospital_pk")


def _brought_first(taken: DataFrame, stored_hospitals: DataFrame, others: DataFrame) -> DataFrame:
    """Hospitals named by the lines ``taken`` from a file that were neither stored nor
    brought by an earlier one of the other files, whose hospital changes are ``others``."""
    named = taken.where("hospital_pk IS NOT NULL").groupBy(*HOSPITAL_KEY).agg(F.min(file_order()).alias("_own"))
    firsts = others.where("_new").select(*HOSPITAL_KEY, F.col(FILE_ORDER).alias("_first"))
    later = named.join(firsts, list(HOSPITAL_KEY), "left").where(F.col("_first").isNull() | (F.col("_first") > F.col("_own")))
    return drop_keys_in(later.select(*HOSPITAL_KEY), stored_hospitals, HOSPITAL_KEY)


def withdraw_file(stored: Warehouse, typed_capacity: DataFrame, typed_rating: DataFrame, source_file: str, today=None) -> Withdrawal:
    """What the stored tables would hold had ``source_file`` never arrived.

    ``bed_changes`` has one row per bed key that differs between the replays with
    and without the file: ``removed`` with NULL measures where only the file brought the
    row, else ``restored`` with the measures as they are without it. A file that
    was refused whole gives none."""
    lines = typed_capacity if "passes_gate" in typed_capacity.columns else materialize(gated(typed_capacity))
    without = replay(stored, lines.where(F.col("source_file") != source_file), typed_rating, today, persist=True)
    loaded = replay(stored, lines, typed_rating, today)

    taken = lines.where((F.col("source_file") == source_file) & F.col("passes_gate"))
    weeks = [r.collection_week for r in taken.select("collection_week").distinct().collect()]  # one, or none if it was refused
    brought = materialize(_brought_first(taken, stored.hospitals, without.hospital_changes))

    theirs = lambda df: keep_keys_in(df, brought, HOSPITAL_KEY)
    seed = Warehouse(theirs(stored.hospitals), theirs(stored.beds), theirs(stored.quality))
    history = replay(seed, theirs(lines), theirs(typed_rating), today)
    in_week = F.col("collection_week").isin(weeks)
    with_file = loaded.beds.where(in_week).unionByName(history.beds.where(~in_week))
    without_file = without.beds.where(in_week).unionByName(theirs(without.beds.where(~in_week)))

    rows = lambda df, name: df.select(*BEDS_KEY, values_struct(MEASURES).alias(name))
    both = rows(with_file, "_with").join(rows(without_file, "_without"), list(BEDS_KEY), "full_outer")
    changes = both.where(~F.col("_with").eqNullSafe(F.col("_without"))).select(
        *BEDS_KEY,
        F.when(F.col("_without").isNull(), "removed").otherwise("restored").alias("action"),
        *[F.col(f"_without.{m}").alias(m) for m in MEASURES],
    )
    return Withdrawal(changes, without)


def write_without(store: WarehouseStore, withdrawal: Withdrawal, typed_capacity: DataFrame, typed_rating: DataFrame, source_file: str) -> None:
    """Write the three tables without the file to a new warehouse. Its ledger lists
    the replayed files as applied and ``source_file`` as withdrawn, so later
    loads leave that one out."""
    result = withdrawal.without
    store.create_tables(Warehouse(result.hospitals, result.beds, result.quality))
    files = [(name, feed, at, WITHDRAWN if name == source_file else outcome) for name, feed, at, outcome in file_list(typed_capacity, typed_rating)]
    store.record_files(files, f"without-{source_file}")
