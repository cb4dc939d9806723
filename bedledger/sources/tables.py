"""Reading and writing the stored tables and the landed feeds.

A warehouse is a folder holding one Parquet table per name
(``hospitals.parquet``, ``hospital_beds.parquet`` ...). Reads apply the
declared schema and select columns by name, so a table written with columns in
another order, or with extra columns, reads the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedledger.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under warehouse folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared types, columns in declared order.

    The declared schema is passed to the reader, so no file footer is read to
    infer it and an empty table folder reads as an empty table."""
    schema: T.StructType = TABLE_SCHEMAS[name]
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    df = spark.read.schema(nullable).parquet(table_path(root, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed feed table (every field as text) as it is stored."""
    return spark.read.parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of table ``name``."""
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


@dataclass(frozen=True)
class Warehouse:
    """The three stored tables as DataFrames."""

    hospitals: DataFrame
    beds: DataFrame
    quality: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Warehouse":
        return cls(
            hospitals=read_table(spark, root, "hospitals"),
            beds=read_table(spark, root, "hospital_beds"),
            quality=read_table(spark, root, "hospital_quality"),
        )
