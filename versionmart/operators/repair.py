"""Repair of a history whose intervals an older process left broken."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionmart.config import HistorySpec
from versionmart.operators.history import distinct_versions


def split_same_starts(history: DataFrame, spec: HistorySpec) -> tuple[DataFrame, DataFrame]:
    """The versions with one for each key and start, the one with the smallest hash, and
    the versions that lose to it.  Copies of a version count once."""
    first = Window.partitionBy(spec.key, spec.valid_from).orderBy(spec.hash_key)
    ranked = distinct_versions(history, spec).withColumn("_place", F.row_number().over(first))
    cols = spec.history_columns
    return ranked.where("_place = 1").select(*cols), ranked.where("_place > 1").select(*cols)


def clean_timelines(versions: DataFrame, spec: HistorySpec) -> DataFrame:
    """One timeline for each key: intervals that follow each other, of which only the last
    can be open.  ``versions`` has one row for each key and start.

    An end that is missing, lies before its start or reaches into the next version becomes
    the next start less the gap, but not before its own start; on a key's last version
    it becomes NULL.  Then neighbours in the same state with no more than the gap between them
    become one version, with the values of the first.
    """
    key, h, vf, vt = spec.key, spec.hash_key, spec.valid_from, spec.valid_to
    gap = F.make_dt_interval(mins=F.lit(spec.gap_minutes))
    ordered = Window.partitionBy(key).orderBy(vf)
    start, end, following = F.col(vf), F.col(vt), F.col("_next")
    sound = (end >= start) & (following.isNull() | (end < following))
    clipped = versions.withColumn("_next", F.lead(vf).over(ordered)).withColumn(
        vt, F.when(sound, end).when(following.isNotNull(), F.greatest(following - gap, start))
    )
    joins = (F.lag(h).over(ordered) == F.col(h)) & (start <= F.lag(vt).over(ordered) + gap)
    grouped = clipped.withColumn("_new", F.when(joins, 0).otherwise(1)).withColumn(
        "_group", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    within = Window.partitionBy(key, "_group").orderBy(vf)
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    merged = grouped.withColumn(vt, F.last(vt).over(whole)).where(F.col("_new") == 1)
    return merged.select(*spec.history_columns)
