"""Relational databases through Spark's JDBC source.

The history and its deleted-set staging table can live in a database: the
history table is replaced by a run's result, the staging table is emptied and
refilled while keeping its definition, and open versions are read back in
parallel ranges of the key.  The result must be materialised before it
overwrites a table it was read from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_BATCH = 100_000
READ_FETCH = 100_000


def replace_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replaces the table's contents and definition."""
    (df.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(WRITE_BATCH), **(properties or {}))
     .mode("overwrite").save())


def refill_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Empties the table and fills it again, keeping its definition."""
    (df.write.format("jdbc").options(url=url, dbtable=table, truncate="true", batchsize=str(WRITE_BATCH),
                                     **(properties or {}))
     .mode("overwrite").save())


def append_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    (df.write.format("jdbc").options(url=url, dbtable=table, batchsize=str(WRITE_BATCH), **(properties or {}))
     .mode("append").save())


def read_ranges(spark: SparkSession, url: str, query: str, column: str, lower: int, upper: int, partitions: int,
                properties: dict | None = None) -> DataFrame:
    """Reads a table or query in `partitions` parallel ranges of a numeric
    column between lower and upper bounds."""
    return (
        spark.read.format("jdbc")
        .options(url=url, dbtable=f"({query}) q", partitionColumn=column, lowerBound=str(lower),
                 upperBound=str(upper), numPartitions=str(partitions), fetchsize=str(READ_FETCH), **(properties or {}))
        .load()
    )
