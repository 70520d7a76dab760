"""Joins that keep rows out of the shuffle: those of the commonest keys, and those that no match concerns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: At most so many keys are joined by broadcast, so that side has a fixed bound.
COMMON_KEYS = 1_000
#: A key with fewer rows than this is no burden for one task.
COMMON_ROWS = 10_000
#: Keys are marked in so many bitmaps, which take 16 MB together however many keys there are.
BITMAPS = 4_096
#: Bits in one bitmap of ``bitmap_construct_agg``.
BITS = 32_768


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    count: str | None = None,
    common_keys: int = COMMON_KEYS,
    common_rows: int = COMMON_ROWS,
) -> DataFrame:
    """``rows`` joined ("left" or "inner") with ``table``, which holds each key once.

    The keys that most rows share are found first (at most ``common_keys`` of
    them come back to the driver); their rows meet their table rows by
    broadcast, and only the others are shuffled.  Rows with a NULL in a key
    match nothing and skip the join, so no task gathers them either.

    ``count`` names a column of ``table`` that already holds the number of rows
    of each key; without it they are counted, in one pass over the keys.
    """
    keys = list(keys)
    whole = F.lit(True)
    for key in keys:
        whole = whole & F.col(key).isNotNull()
    added = [F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema if f.name not in keys]
    order = [*rows.columns, *(c for c in table.columns if c not in keys)]

    keyed = rows.where(whole)
    counts = (
        table.select(*keys, F.col(count).alias("_rows")) if count
        else keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    )
    common = (
        counts.where(F.col("_rows") >= common_rows).orderBy(F.desc("_rows"), *keys).limit(common_keys).select(*keys)
    )
    found = common.collect()
    parts = []
    if found:
        split = F.broadcast(rows.sparkSession.createDataFrame(found, common.schema))
        few = F.broadcast(table.join(split, keys, "left_semi"))
        parts.append(keyed.join(split, keys, "left_semi").join(few, keys, how).select(*order))
        keyed = keyed.join(split, keys, "left_anti")
    if not found or common_rows > 1 or len(found) == common_keys:
        parts.append(keyed.join(table, keys, how).select(*order))
    if how == "left":
        parts.append(rows.where(~whole).select("*", *added).select(*order))
    joined = parts[0]
    for part in parts[1:]:
        joined = joined.unionByName(part)
    return joined


def _mark(keys: tuple[str, ...]) -> tuple[Column, Column]:
    """The bitmap of a key and its bit there."""
    place = F.pmod(F.xxhash64(*keys), F.lit(BITMAPS * BITS))
    return F.shiftright(place, 15).cast("int"), F.pmod(place, F.lit(BITS))


def split_by_keys(rows: DataFrame, keys: DataFrame, *names: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: all that have one of the ``keys`` in the named columns, with a
    few others that share a bit with them, and the rest.  Keys may repeat.

    The rows are not shuffled, and what is broadcast has a fixed bound.  Two frames split by
    the same keys are split alike."""
    bitmap, bit = _mark(names)
    marked = keys.select(bitmap.alias("_bitmap"), bit.alias("_bit")).repartition("_bitmap")
    marks = F.broadcast(marked.groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    byte = F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), F.pmod(bit, F.lit(8)).cast("int")) == 1
    found = rows.withColumn("_bitmap", bitmap).join(marks, "_bitmap", "left")
    found = found.withColumn("_marked", F.coalesce(is_set, F.lit(False))).select(*rows.columns, "_marked")
    return found.where("_marked").drop("_marked"), found.where("not _marked").drop("_marked")
