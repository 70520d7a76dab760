"""Read-only views and audits of a history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionmart.functions.temporal import ntz

from versionmart.config import HistorySpec
from versionmart.operators.history import distinct_versions


def _ts(v):
    return ntz(v)


def current_versions(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Open versions; a key may appear more than once in a defective history."""
    return distinct_versions(history.where(F.col(spec.valid_to).isNull()), spec)


def latest_day(history: DataFrame, spec: HistorySpec) -> dt.date | None:
    return history.agg(F.to_date(F.max(spec.valid_from)).alias("d")).first()["d"]


def versions_opened_on(history: DataFrame, day: dt.date, spec: HistorySpec) -> DataFrame:
    """Open versions whose valid_from falls on `day`.  Written as a range on
    the raw column so that it reaches the Parquet scan."""
    start = dt.datetime.combine(day, dt.time())
    vf = F.col(spec.valid_from)
    rows = history.where(
        (vf >= _ts(start)) & (vf < _ts(start + dt.timedelta(days=1))) & F.col(spec.valid_to).isNull()
    )
    return distinct_versions(rows, spec)


def latest_version_per_key(history: DataFrame, spec: HistorySpec) -> DataFrame:
    rows = distinct_versions(history, spec)
    return rows.groupBy(spec.key).agg(
        F.max(spec.valid_from).alias("latest_valid_from"),
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col(spec.valid_to).isNull(), 1)).alias("open_versions"),
    )


def as_of(history: DataFrame, instant: dt.datetime, spec: HistorySpec) -> DataFrame:
    """Versions valid at `instant`, both ends included; rows ending before
    they start never qualify."""
    vf, vt = F.col(spec.valid_from), F.col(spec.valid_to)
    t = _ts(instant)
    return distinct_versions(history.where((vf <= t) & (vt.isNull() | (vt >= t))), spec)


def superseded_open_versions(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Open versions whose key has a row with a later valid_from."""
    rows = distinct_versions(history, spec)
    w = Window.partitionBy(spec.key)
    latest = rows.withColumn("latest_valid_from", F.max(spec.valid_from).over(w))
    return latest.where(
        F.col(spec.valid_to).isNull() & (F.col(spec.valid_from) < F.col("latest_valid_from"))
    ).select(spec.key, spec.valid_from, spec.hash_key, "latest_valid_from")


def versions_per_key_histogram(history: DataFrame, spec: HistorySpec) -> DataFrame:
    per_key = distinct_versions(history, spec).groupBy(spec.key).agg(F.count(F.lit(1)).alias("versions"))
    return per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("key_count"))


def integrity_issues(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per key and broken rule, the stored rows taking part (copies counted
    as stored): repeated_row, multiple_open, same_start, inverted, overlap.

    Rows are first folded to distinct versions with their number of copies.
    Overlaps are found without pairing rows: ordered by valid_from, a row
    overlaps another exactly when an earlier row ends at or after its start,
    or the next row starts at or before its end.
    """
    key, vf, vt, h = spec.key, spec.valid_from, spec.valid_to, spec.hash_key
    rows = history.groupBy(key, h, vf).agg(
        F.count(F.lit(1)).alias("_copies"), F.first(vt, ignorenulls=False).alias(vt)
    )
    by_key = Window.partitionBy(key)
    by_start = Window.partitionBy(key, vf)
    ordered = Window.partitionBy(key).orderBy(vf, h)
    end = F.coalesce(F.col(vt), _ts(dt.datetime(9999, 12, 31)))
    sane = rows.where(F.col(vt).isNull() | (F.col(vt) >= F.col(vf))).withColumn("_end", end)
    overlapping = (
        sane.withColumn("_prev_end", F.max("_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_next_start", F.lead(vf).over(ordered))
        .where((F.col("_prev_end") >= F.col(vf)) | (F.col("_next_start") <= F.col("_end")))
        .groupBy(key)
        .agg(F.sum("_copies").alias("rows_involved"))
        .withColumn("issue", F.lit("overlap"))
    )
    flagged = (
        rows.withColumn("_open", F.count(F.when(F.col(vt).isNull(), 1)).over(by_key))
        .withColumn("_starts", F.count(F.lit(1)).over(by_start))
        .select(
            key,
            F.explode(
                F.array(
                    F.when(F.col("_copies") > 1, F.lit("repeated_row")),
                    F.when(F.col(vt).isNull() & (F.col("_open") > 1), F.lit("multiple_open")),
                    F.when(F.col("_starts") > 1, F.lit("same_start")),
                    F.when(F.col(vt) < F.col(vf), F.lit("inverted")),
                )
            ).alias("issue"),
            "_copies",
        )
        .where(F.col("issue").isNotNull())
        .groupBy(key, "issue")
        .agg(F.sum("_copies").alias("rows_involved"))
    )
    return flagged.unionByName(overlapping).select(key, "issue", F.col("rows_involved").cast("bigint"))


def classify_changes(history: DataFrame, snapshot: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per snapshot row (rows equal in key and hash count once): whether its key has no open
    version (new), one with its hash (unchanged) or only others (changed); and per key with
    open versions but no snapshot row: deleted.  With the row's hash and the key's number of
    open versions.

    Open versions are folded per key before they meet the snapshot, in one shuffle on the
    key.  Rows without a key match nothing and are new."""
    key, h = spec.key, spec.hash_key
    opened = current_versions(history, spec).groupBy(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_open"), F.collect_set(h).alias("_hashes")
    )
    snap = snapshot.select(key, h).distinct()
    both = snap.join(opened, F.col(key) == F.col("_key"), "full_outer")
    change = (
        F.when(F.col(h).isNull(), F.lit("deleted"))
        .when(F.col("_open").isNull(), F.lit("new"))
        .when(F.array_contains("_hashes", F.col(h)), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return both.select(
        F.coalesce(key, "_key").alias(key), change.alias("change"), h, F.coalesce("_open", F.lit(0)).alias("open_versions")
    )


def row_differences(left: DataFrame, right: DataFrame, columns: list[str], left_label: str, right_label: str) -> DataFrame:
    """Rows of either frame absent from the other, compared on all given
    columns with NULL equal to NULL, labelled by side."""
    a = left.select(*columns).subtract(right.select(*columns)).withColumn("side", F.lit(left_label))
    b = right.select(*columns).subtract(left.select(*columns)).withColumn("side", F.lit(right_label))
    return a.unionByName(b)


def versions_in_force(moments: DataFrame, versions: DataFrame, at: str, values: list[str], spec: HistorySpec) -> DataFrame:
    """Each moment (key and time ``at``, once each) with the start and some values of the
    version in force then: of those that cover it the one that started last, then the one
    with the smallest hash.  Without one they are NULL.

    Both sides are shuffled once, on the key, and only versions that cover a moment meet it.
    """
    key, vf, vt = spec.key, F.col(spec.valid_from), F.col(spec.valid_to)
    held = versions.select(F.col(key).alias("_key"), spec.valid_from, spec.valid_to, spec.hash_key, *values)
    covers = (F.col(key) == F.col("_key")) & (vf <= F.col(at)) & (vt.isNull() | (vt >= F.col(at)))
    latest = Window.partitionBy(key, at).orderBy(vf.desc(), spec.hash_key)
    found = moments.join(held, covers, "left").withColumn("_place", F.row_number().over(latest))
    return found.where("_place = 1").select(key, at, spec.valid_from, *values)
