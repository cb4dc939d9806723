"""Merging hospitals that were stored twice because a sent key lost leading
zeros or gained blanks.

Only keys that change or share their facility with another key take part in the
regrouping. They are few, so the rest of the bed history is passed on without
being shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedledger.operators.relational import materialize
from bedledger.schemas import BEDS_KEY, HOSPITAL_KEY, QUALITY_KEY
from bedledger.sources.tables import Warehouse


@dataclass(frozen=True)
class MergedHospitals:
    """The tables under their merged keys, each row with ``source_pk``, the key it
    was stored under, and ``keys``: every old key with its merged key."""

    keys: DataFrame
    tables: Warehouse


def merged_keys(keys: DataFrame) -> DataFrame:
    """(source_pk, hospital_pk, n_keys) for each distinct ``hospital_pk`` of ``keys``.

    Keys name one facility if they are equal without surrounding blanks and then
    without leading zeros. The longest of them, less its blanks, is the merged
    key. A key of which nothing would be left stands for itself."""
    bare = F.trim("source_pk")
    digits = F.regexp_replace(bare, "^0+", "")
    named = digits != ""
    facility = F.struct(named.alias("named"), F.when(named, digits).otherwise(F.col("source_pk")).alias("name"))
    together = Window.partitionBy("facility")
    distinct = keys.where("hospital_pk IS NOT NULL").select(F.col("hospital_pk").alias("source_pk")).distinct()
    return distinct.withColumn("facility", facility).select(
        "source_pk",
        F.when(named, F.max_by(bare, F.char_length(bare)).over(together)).otherwise(F.col("source_pk")).alias("hospital_pk"),
        F.count(F.lit(1)).over(together).alias("n_keys"),
    )


def _rekeyed(table: DataFrame, regrouped: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """``table`` with one whole row per merged key: the one stored under the merged
    key itself, else the one of the smallest old key."""
    old = table.withColumn("source_pk", F.col("hospital_pk"))
    kept = old.join(regrouped.select("source_pk"), "source_pk", "left_anti").select(*old.columns)
    moved = old.drop("hospital_pk").join(regrouped.select("source_pk", "hospital_pk"), "source_pk")
    row = F.struct(*[c for c in old.columns if c not in key])
    choice = F.struct(F.col("source_pk") != F.col("hospital_pk"), "source_pk")
    one = moved.groupBy(*key).agg(F.min_by(row, choice).alias("row"))
    return kept.unionByName(one.select(*key, "row.*"))


def merge_split_hospitals(stored: Warehouse) -> MergedHospitals:
    """Give every facility of the stored tables one key and one complete history."""
    tables = (stored.hospitals, stored.beds, stored.quality)
    all_keys = tables[0].select("hospital_pk").union(tables[1].select("hospital_pk")).union(tables[2].select("hospital_pk"))
    keys = materialize(merged_keys(all_keys))
    regrouped = keys.where((F.col("n_keys") > 1) | (F.col("source_pk") != F.col("hospital_pk")))
    merged = [_rekeyed(t, regrouped, key) for t, key in zip(tables, (HOSPITAL_KEY, BEDS_KEY, QUALITY_KEY))]
    return MergedHospitals(keys.select("source_pk", "hospital_pk"), Warehouse(*merged))
