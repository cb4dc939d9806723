"""Keyed relational building blocks: newest row per key, previous row per key,
membership tests and order-preserving line de-duplication.

Newest-per-key is an aggregation (``max_by`` over a struct) rather than a
window, so Spark combines rows map-side before the shuffle and a key that
holds a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column | str, cols: Sequence[str]) -> DataFrame:
    """For each key, the values of ``cols`` from the row with the greatest ``order``.

    ``order`` must be unique within a key (a primary key column, or a struct
    ending in one); NULL orders are ignored.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), order_col).alias("_picked")
    return df.where(order_col.isNotNull()).groupBy(*keys).agg(picked).select(*keys, "_picked.*")


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Column | str, cols: Sequence[str]) -> DataFrame:
    """For each key, the values of ``cols`` from the row with the smallest ``order``."""
    order_col = F.col(order) if isinstance(order, str) else order
    picked = F.min_by(F.struct(*[F.col(c) for c in cols]), order_col).alias("_picked")
    return df.where(order_col.isNotNull()).groupBy(*keys).agg(picked).select(*keys, "_picked.*")


def with_previous(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], prefix: str = "previous_") -> DataFrame:
    """Add, per row, the ``order`` value and ``cols`` of the key's previous row.

    Meant for stored tables whose key plus ``order`` is unique, so a key holds
    at most one row per period and its window stays small.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    out = df.withColumn(f"{prefix}{order}", F.lag(order).over(w))
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    return out


def keep_keys_in(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``other`` (a semi-join)."""
    return df.join(other.select(*keys), list(keys), "left_semi")


def drop_keys_in(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not appear in ``other`` (an anti-join)."""
    return df.join(other.select(*keys), list(keys), "left_anti")


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per landed line: a file landed twice holds identical copies of
    each ``(source_file, line_no)``, which count once.

    Only files that have a line number twice can hold copies. They are found
    exactly by setting one bit per line number, 64 to a row; the lines of all other
    files pass without being shuffled. The files found are at most all file
    names, which are few beside the lines, so they are broadcast."""
    bit = F.expr("shiftleft(1L, CAST(line_no & 63 AS INT))")
    blocks = feed.groupBy("source_file", F.shiftright("line_no", 6)).agg(
        F.bit_count(F.bit_or(bit)).alias("different"), F.count(F.lit(1)).alias("n")
    )
    some_copied = F.coalesce(F.col("different"), F.lit(0)) < F.col("n")
    copied = F.broadcast(blocks.where(some_copied).select(F.col("source_file").alias("_copied")).distinct())
    is_copied = F.col("source_file").eqNullSafe(F.col("_copied"))
    return feed.join(copied, is_copied, "left_anti").unionByName(feed.join(copied, is_copied, "left_semi").distinct())


def lines_among(feed: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``feed`` whose ``source_file`` and ``line_no`` are those of a row of ``wanted``.

    Every file's wanted line numbers become bitmaps, one of 4 KB for 32,768 numbers.
    They are small enough to broadcast, so the other lines are not shuffled."""
    bitmap = F.bitmap_construct_agg(F.col("line_no").bitwiseAND(32767)).alias("_bitmap")
    sets = wanted.groupBy("source_file", F.shiftright("line_no", 15).alias("_block")).agg(bitmap)
    byte = F.conv(F.hex(F.expr("substring(_bitmap, CAST((line_no & 32767) >> 3 AS INT) + 1, 1)")), 16, 10).cast("int")
    is_wanted = F.getbit(byte, F.col("line_no").bitwiseAND(7).cast("int")) == 1
    blocks = feed.withColumn("_block", F.shiftright("line_no", 15))
    return blocks.join(F.broadcast(sets), ["source_file", "_block"]).where(is_wanted).select(*feed.columns)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal to NULL and NULL unequal to a value."""
    return ~a.eqNullSafe(b)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage: written as Parquet, which takes a
    fraction of a checkpoint's space, below the session's ``spark.checkpoint.dir``
    when one is set, else kept in memory and on disk."""
    spark = df.sparkSession
    folder = spark.sparkContext.getCheckpointDir()
    if folder is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
