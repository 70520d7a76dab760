"""Dimensions of the star schema: lookups with dense surrogate ids, the
calendar, and the overwrite-in-place customer dimension."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versionmart.config import NULL_SENTINEL
from versionmart.functions import date_key
from versionmart.operators.skew import split_by_keys

# Natural keys of the three one-column lookups, by dimension name.
LOOKUPS = {"phone": "phone_type", "route": "route_category", "address": "address_class"}
PING_COLUMNS = ("ping_result", "ping_ts")
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def dense_ids(values: DataFrame, order: list[Column], id_col: str, offset: int = 0, partitions: int | None = None) -> DataFrame:
    """Numbers distinct rows offset+1 .. offset+n without gaps in the given
    total order, without a single-partition window.

    Rows are range-partitioned and sorted on the order, checkpointed so that
    partition boundaries stay fixed, counted per partition (one small row per
    partition reaches the driver), and numbered as the partition's offset
    plus the row's position inside it.  Ids depend only on the order, never
    on how the input was partitioned.
    """
    from versionmart.sources.workdir import work_root

    spark = values.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = values.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumns({"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
    sizes = sorted((r["_part"], r["count"]) for r in tagged.groupBy("_part").count().collect())
    starts, total = [], offset
    for part, count in sizes:
        starts.append((part, total))
        total += count
    if not starts:
        return tagged.drop("_part", "_pos").withColumn(id_col, F.lit(None).cast("bigint")).limit(0)
    base = F.broadcast(spark.createDataFrame(starts, "_part int, _start bigint"))
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return tagged.join(base, "_part").withColumn(id_col, (F.col("_start") + local + 1).cast("bigint")).drop(
        "_part", "_pos", "_start"
    )


def lookup_dimension(versions: DataFrame, column: str, id_col: str) -> DataFrame:
    """Distinct values (NULL is a member) numbered in ascending value order,
    NULL first.  Text orders by code points (Spark compares UTF-8 bytes)."""
    members = versions.select(column).distinct()
    return dense_ids(members, [F.col(column).asc_nulls_first()], id_col).select(id_col, column)


def ping_dimension(versions: DataFrame, id_col: str = "ping_id") -> DataFrame:
    """Distinct (ping_result, ping_ts) pairs numbered by result, then time,
    NULLs first in each.  The partial aggregation of `distinct` folds a hot
    pair before the shuffle."""
    members = versions.select(*PING_COLUMNS).distinct()
    order = [F.col(c).asc_nulls_first() for c in PING_COLUMNS]
    return dense_ids(members, order, id_col).select(id_col, *PING_COLUMNS)


def extended(dim: DataFrame, versions: DataFrame, columns: list[str], id_col: str) -> DataFrame:
    """The dimension with the values that it lacks, numbered after its largest id in
    ascending order, NULLs first."""
    lacking = versions.select(*columns).distinct()
    same = reduce(and_, [lacking[c].eqNullSafe(dim[c]) for c in columns])
    top = dim.agg(F.max(id_col)).first()[0] or 0
    order = [F.col(c).asc_nulls_first() for c in columns]
    return dim.unionByName(dense_ids(lacking.join(dim, same, "left_anti"), order, id_col, offset=top))


def customer_dimension(versions: DataFrame, key: str = "entity_id", email: str = "email", valid_from: str = "valid_from") -> DataFrame:
    """One row per key with the email of its newest version."""
    return versions.groupBy(key).agg(F.max_by(F.col(email), F.col(valid_from)).alias(email))


def calendar(start: dt.date, end: dt.date) -> DataFrame:
    """One row per day, both ends included: date, yyyymmdd key, year, month,
    day, English weekday name and 'Ja' / 'Nein' for Saturday and Sunday."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    dow = F.dayofweek("date")
    return days.select(
        "date",
        date_key(F.col("date")).alias("date_id"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.element_at(F.array(*[F.lit(w) for w in WEEKDAYS]), dow).alias("weekday_name"),
        F.when(dow.isin(1, 7), F.lit("Ja")).otherwise(F.lit("Nein")).alias("is_weekend"),
    )


def upsert_customers_marked(dim: DataFrame, new_versions: DataFrame, key: str = "entity_id", email: str = "email",
                            sentinel: str | None = None) -> DataFrame:
    """Overwrite-in-place update: unseen keys are inserted, present keys take
    the new email when it differs, keys that left stay.  One full outer join
    on the key with a presence marker, because NULL is a legal new email.
    Returns the next dimension with the previous email and a `changed` flag,
    so that the dimension and its change set come from one pass.

    With `sentinel`, emails are compared after NULL is replaced by it, and a
    new email equal to it is stored as NULL.
    """
    new = new_versions.select(key, F.col(email).alias("_new")).dropDuplicates([key]).withColumn("_arrived", F.lit(True))
    old = dim.select(key, F.col(email).alias("_old")).withColumn("_present", F.lit(True))
    both = old.join(new, key, "full_outer")
    if sentinel is None:
        differs = ~F.col("_new").eqNullSafe(F.col("_old"))
        stored = F.col("_new")
    else:
        s = F.lit(sentinel)
        differs = F.coalesce(F.col("_new"), s) != F.coalesce(F.col("_old"), s)
        stored = F.when(F.col("_new") == s, F.lit(None).cast("string")).otherwise(F.col("_new"))
    take_new = F.col("_arrived") & (F.col("_present").isNull() | differs)
    changed = F.coalesce(F.col("_arrived") & F.col("_present") & differs, F.lit(False))
    return both.select(
        key,
        F.when(take_new, stored).otherwise(F.col("_old")).alias(email),
        F.col("_old").alias("old_email"),
        changed.alias("changed"),
    )


def upsert_few_customers(dim: DataFrame, new_versions: DataFrame, key: str = "entity_id", email: str = "email",
                         sentinel: str | None = None) -> DataFrame:
    """The result of ``upsert_customers_marked``, for which only rows of keys with new versions
    are shuffled.  The others have no ``old_email``, which tells nothing where nothing changed."""
    touched, rest = split_by_keys(dim, new_versions, key)
    marked = upsert_customers_marked(touched, new_versions, key, email, sentinel)
    kept = rest.select(key, email, F.lit(None).cast("string").alias("old_email"), F.lit(False).alias("changed"))
    return kept.unionByName(marked)


def upsert_customers(dim: DataFrame, new_versions: DataFrame, key: str = "entity_id", email: str = "email",
                     sentinel: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The upsert as (dimension, change set of key, old_email, new_email)."""
    marked = upsert_customers_marked(dim, new_versions, key, email, sentinel)
    changes = marked.where(F.col("changed")).select(key, "old_email", F.col(email).alias("new_email"))
    return marked.select(key, email), changes


def customers_after_runs(opened: DataFrame, key: str = "entity_id", email: str = "email", valid_from: str = "valid_from",
                         sentinel: str | None = None) -> DataFrame:
    """The customer dimension after upserting every run's new versions in
    order, computed in one aggregation.  Each upsert leaves a key holding
    the (sentinel-cleaned) email of its newest opened version: an update
    writes exactly that, and a skipped update means the stored value already
    equals it.  So the end state is the newest opened version's email per
    key, with partial aggregation before the shuffle."""
    latest = opened.groupBy(key).agg(F.max_by(F.col(email), F.col(valid_from)).alias(email))
    if sentinel is None:
        return latest
    return latest.withColumn(email, F.when(F.col(email) == F.lit(sentinel), F.lit(None).cast("string")).otherwise(F.col(email)))


def upsert_customers_sentinel(dim: DataFrame, new_versions: DataFrame, key: str = "entity_id", email: str = "email") -> tuple[DataFrame, DataFrame]:
    return upsert_customers(dim, new_versions, key, email, sentinel=NULL_SENTINEL)
