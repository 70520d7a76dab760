"""Delivered snapshot rows: which rows a run's snapshot holds, whether the run
may be applied, and which rows are set aside.

A delivered row belongs to its run's snapshot when its run is in the manifest
and it arrived no later than the run's clock (run_ts).  Exact repeats count
once.  A snapshot may be applied when it has rows, no row without a key and no
key on two differing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionmart.config import HistorySpec
from versionmart.functions import ntz, parse_decimal, row_hash
from versionmart.functions.text import row_digest
from versionmart.operators.skew import split_by_keys
from versionmart.sources.schemas import SNAPSHOT_SCHEMA


def _manifest_times(manifest: DataFrame) -> DataFrame:
    return manifest.select("run_id", "run_ts").dropDuplicates(["run_id"])


def with_run_clock(delivered: DataFrame, manifest: DataFrame) -> DataFrame:
    """Adds run_ts (NULL for rows whose run is not in the manifest).  The
    manifest is one row per run and is broadcast."""
    return delivered.join(_manifest_times(manifest), "run_id", "left")


def rows_on_time(delivered: DataFrame, manifest: DataFrame, spec: HistorySpec) -> DataFrame:
    """On-time rows of manifest runs, repeats included: run id plus the tracked values as delivered."""
    timed = delivered.join(_manifest_times(manifest), "run_id", "inner")
    return timed.where(F.col("delivered_at") <= F.col("run_ts")).select(spec.run_id, *spec.tracked)


def snapshot_rows(delivered: DataFrame, manifest: DataFrame, spec: HistorySpec) -> DataFrame:
    """Each run's snapshot: its rows on time, exact repeats once."""
    return rows_on_time(delivered, manifest, spec).dropDuplicates([spec.run_id, *spec.tracked])


def rows_with_late(delivered: DataFrame, manifest: DataFrame, spec: HistorySpec) -> DataFrame:
    """Each run's rows on time, repeats included, completed by a late row for every key that
    has none: the one delivered last, and of several the one with the smallest hash."""
    on_time = rows_on_time(delivered, manifest, spec)
    late = delivered.join(_manifest_times(manifest), "run_id", "inner").where(
        (F.col("delivered_at") > F.col("run_ts")) & F.col(spec.key).isNotNull()
    )
    place = [spec.run_id, spec.key]
    arrived = late.withColumn("_hash", row_hash(late, spec.tracked)).select(*on_time.columns, "delivered_at", "_hash")
    # Rows on time come first without a delivery time.  Only those of keys with late rows are shuffled.
    present, _ = split_by_keys(on_time.select(*place), late, *place)
    first = Window.partitionBy(*place).orderBy(F.desc_nulls_first("delivered_at"), "_hash")
    both = arrived.unionByName(present, allowMissingColumns=True).withColumn("_place", F.row_number().over(first))
    chosen = both.where("_place = 1 and delivered_at is not null")
    return on_time.unionByName(chosen.select(*on_time.columns))


def run_snapshot(delivered: DataFrame, run_id: int, run_ts, spec: HistorySpec) -> DataFrame:
    """Snapshot rows of one run (not yet deduplicated): the run filter and
    the clock are literals, so both reach the Parquet scan."""
    return delivered.where(
        (F.col(spec.run_id) == F.lit(run_id)) & (F.col("delivered_at") <= ntz(run_ts))
    ).select(spec.run_id, *spec.tracked)


def validate(delivered: DataFrame, manifest: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per manifest run: rows delivered, late, repeated, keyless and
    conflicting, the snapshot's size, and whether it may be applied.

    Delivered rows are first folded to distinct on-time rows with their
    multiplicity (partial aggregation before the shuffle), then to one row per
    key, then per run.  Only keys and digests of the rows are shuffled.
    """
    key = spec.key
    runs = manifest.select("run_id", "run_ts").dropDuplicates(["run_id"])
    timed = delivered.join(_manifest_times(manifest), "run_id", "inner")
    late = timed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows_delivered"),
        F.count(F.when(F.col("delivered_at") > F.col("run_ts"), 1)).alias("rows_late"),
    )
    distinct_rows = (
        timed.where(F.col("delivered_at") <= F.col("run_ts"))
        .groupBy(spec.run_id, key, row_digest(timed, spec.tracked).alias("_row"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    per_key = distinct_rows.groupBy(spec.run_id, key).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_copies").alias("_copies")
    )
    per_run = per_key.groupBy(spec.run_id).agg(
        F.sum("_copies").alias("_on_time"),
        F.sum("_rows").alias("snapshot_rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("_rows")).otherwise(0)).alias("null_key_rows"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_rows") > 1), 1)).alias("conflicting_keys"),
    )
    out = runs.join(late, "run_id", "left").join(per_run, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    out = out.select(
        F.col("run_id"),
        F.coalesce(F.col("rows_delivered"), zero).alias("rows_delivered"),
        F.coalesce(F.col("rows_late"), zero).alias("rows_late"),
        (F.coalesce(F.col("_on_time"), zero) - F.coalesce(F.col("snapshot_rows"), zero)).cast("bigint").alias("rows_repeated"),
        F.coalesce(F.col("null_key_rows"), zero).cast("bigint").alias("null_key_rows"),
        F.coalesce(F.col("conflicting_keys"), zero).cast("bigint").alias("conflicting_keys"),
        F.coalesce(F.col("snapshot_rows"), zero).cast("bigint").alias("snapshot_rows"),
    )
    return out.withColumn(
        "valid",
        (F.col("snapshot_rows") > 0) & (F.col("null_key_rows") == 0) & (F.col("conflicting_keys") == 0),
    )


def rejection_reason(validation_row) -> str | None:
    """First failing reason of a validated run: 'empty', 'keyless' or
    'conflicting'; None when it may be applied."""
    if validation_row is None or validation_row["snapshot_rows"] == 0:
        return "empty"
    if validation_row["null_key_rows"] > 0:
        return "keyless"
    if validation_row["conflicting_keys"] > 0:
        return "conflicting"
    return None


def quarantine(delivered: DataFrame, manifest: DataFrame, spec: HistorySpec) -> DataFrame:
    """Every delivered row that its run's snapshot leaves out or that makes
    the run invalid, with the first reason that applies: 'orphan', 'late',
    'keyless', 'conflicting'.  Rows are kept as delivered, repeats included.

    Conflicts are found per (run, key) by comparing the row digest's
    minimum and maximum, so only on-time rows with a key are shuffled by key;
    keyless rows never meet in one task.
    """
    key = spec.key
    timed = delivered.join(_manifest_times(manifest), "run_id", "left")
    reason = (
        F.when(F.col("run_ts").isNull(), F.lit("orphan"))
        .when(F.col("delivered_at") > F.col("run_ts"), F.lit("late"))
        .when(F.col(key).isNull(), F.lit("keyless"))
    )
    marked = timed.withColumn("reason", reason)
    keyed = marked.where(F.col("reason").isNull()).withColumn("_h", row_digest(marked, spec.tracked))
    w = Window.partitionBy(spec.run_id, key)
    conflicting = (
        keyed.withColumn("_lo", F.min("_h").over(w))
        .withColumn("_hi", F.max("_h").over(w))
        .where(F.col("_lo") != F.col("_hi"))
        .withColumn("reason", F.lit("conflicting"))
    )
    cols = [f.name for f in SNAPSHOT_SCHEMA.fields] + ["reason"]
    return marked.where(F.col("reason").isNotNull()).select(*cols).unionByName(conflicting.select(*cols))


def prepare(rows: DataFrame, spec: HistorySpec) -> DataFrame:
    """Hashes the tracked values as delivered, then parses the numeric
    columns (hash first, so '1' and '1.0' stay different versions)."""
    hashed = rows.withColumn(spec.hash_key, row_hash(rows, spec.tracked))
    return hashed.withColumns({c: parse_decimal(F.col(c)) for c in spec.numeric})


def judge_rows(rows: DataFrame, spec: HistorySpec) -> dict[int, dict]:
    """Validation counts of the runs that have rows (run id and tracked values) here:
    snapshot_rows, null_key_rows and conflicting_keys, for rejection_reason.  One job for all
    runs, in which only keys and digests of the rows are shuffled."""
    key, run = spec.key, spec.run_id
    states = rows.select(run, key, row_digest(rows, spec.tracked).alias("_row")).distinct()
    per_key = states.groupBy(run, key).agg(F.count(F.lit(1)).alias("_rows"))
    per_run = per_key.groupBy(run).agg(
        F.sum("_rows").alias("snapshot_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).alias("null_key_rows"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_rows") > 1), 1)).alias("conflicting_keys"),
    )
    return {r[run]: r.asDict() for r in per_run.collect()}


def write_snapshots(delivered: DataFrame, manifest: DataFrame, spec: HistorySpec, place: str) -> None:
    """Writes the snapshots of the runs that may be applied to ``place``/accepted,
    by run, and the quarantined rows to ``place``/quarantine."""
    valid = validate(delivered, manifest, spec).where("valid").select("run_id")
    accepted = snapshot_rows(delivered, manifest, spec).join(valid, "run_id", "left_semi")
    accepted.write.partitionBy("run_id").parquet(f"{place}/accepted")
    quarantine(delivered, manifest, spec).write.parquet(f"{place}/quarantine")
