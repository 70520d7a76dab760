"""Key audits of the star schema.  Spark enforces no constraints on files, so
primary and foreign keys are checked by queries that return the offending
key values; correct tables give no rows."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionmart.functions import key_text


def primary_key_violations(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Per table and key value: values on more than one row or with a NULL
    part, as text joined by '|', with their row count."""
    parts = []
    for name, (df, keys) in tables.items():
        any_null = functools.reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
        bad = counted.where((F.col("row_count") > 1) | any_null)
        parts.append(bad.select(F.lit(name).alias("table_name"), key_text(bad, keys).alias("key_value"), "row_count"))
    return functools.reduce(lambda a, b: a.unionByName(b), parts)


def foreign_key_violations(fact: DataFrame, references: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-NULL references with no row in their target, per reference and
    id, with the fact rows carrying it.  The fact is read once: its reference
    columns are unpivoted and counted per id before the anti join."""
    ids = fact.select(F.explode(F.array(*[
        F.struct(F.lit(ref).alias("reference"), F.col(ref).cast("bigint").alias("id_value")) for ref in references
    ])).alias("_r")).select("_r.*").where(F.col("id_value").isNotNull())
    counted = ids.groupBy("reference", "id_value").agg(F.count(F.lit(1)).alias("row_count"))
    targets = functools.reduce(
        lambda a, b: a.unionByName(b),
        [dim.select(F.lit(ref).alias("reference"), F.col(col).cast("bigint").alias("id_value"))
         for ref, (dim, col) in references.items()],
    ).distinct()
    return counted.join(targets, ["reference", "id_value"], "left_anti")
