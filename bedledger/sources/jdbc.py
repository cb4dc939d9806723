"""The stored tables in a relational database, through Spark's JDBC source.

Reads are split into parallel range queries on a numeric or date column;
writes append in batches. Spark's JDBC writer can append or overwrite but not
update by key, so a load's change set is applied in the warehouse and only
rows it inserted are appended here; updated rows need the database's own
upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bedledger.schemas import TABLE_SCHEMAS


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a stored table; with ``partition_column`` the read is split into
    ``num_partitions`` range queries between the bounds."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    schema = TABLE_SCHEMAS.get(table)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def append_jdbc_table(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 10_000
) -> None:
    """Append rows to a table in batches of ``batch_size``."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def inserted_rows(changes: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the next ``table`` whose key a load inserted (``action = 'insert'``)."""
    new_keys = changes.where("action = 'insert'").select(*keys).distinct()
    return table.join(new_keys, keys, "left_semi")
