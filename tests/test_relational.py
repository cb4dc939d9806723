"""Landed lines that count once, and results computed once."""

from __future__ import annotations

from pyspark.sql import functions as F

from bedledger.operators.relational import distinct_lines, lines_among, materialize


def _lines(spark, n: int, name: str):
    return spark.range(0, n, 1, 3).select(F.lit(name).alias("source_file"), (F.col("id") + 1).alias("line_no"), F.lit("x").alias("text"))


def test_copies_count_once_and_differing_lines_stay(spark):
    once, twice = _lines(spark, 200, "once"), _lines(spark, 70, "twice")
    other = spark.createDataFrame([("twice", 64, "y")], once.schema)
    got = distinct_lines(once.union(twice).union(twice).union(other))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, once.union(twice).union(other).collect()))


def test_lines_of_a_file_without_copies_stay_in_their_partition(spark):
    got = distinct_lines(_lines(spark, 300, "once")).withColumn("part", F.spark_partition_id())
    assert got.where(F.col("part") != F.floor((F.col("line_no") - 1) / 100)).count() == 0
    assert got.count() == 300


def test_materialized_rows_lie_in_parquet_files(spark):
    rows = _lines(spark, 10, "once").withColumn("nested", F.struct("line_no", F.lit(None).cast("date").alias("day")))
    kept = materialize(rows)
    assert kept.inputFiles() and all(f.endswith(".parquet") for f in kept.inputFiles())
    assert sorted(kept.collect()) == sorted(rows.collect())


def test_wanted_lines_are_found_without_moving_the_others(spark):
    feed = _lines(spark, 70_000, "a").union(_lines(spark, 50, "b")).withColumn("part", F.spark_partition_id())
    wanted = [("a", n) for n in (1, 7, 8, 9, 32_767, 32_768, 32_769, 65_536, 70_000, 70_001)] + [("b", 50), ("c", 1)]
    got = lines_among(feed, spark.createDataFrame(wanted, "source_file string, line_no bigint"))
    assert sorted((r.source_file, r.line_no) for r in got.collect()) == sorted(set(wanted) - {("a", 70_001), ("c", 1)})
    assert got.where(F.col("part") != F.spark_partition_id()).count() == 0
