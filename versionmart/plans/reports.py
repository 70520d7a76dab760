"""Reports over a replayed history.

A replay stores each accepted run's output once, tagged with its
disposition (kept, inserted, superseded, deleted).  The rows of run R that
are not 'inserted' are exactly the versions that were open just before R, so
per-run questions are answered from the stored outputs with one pass over
all runs, instead of rebuilding each intermediate history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versionmart.operators.skew import lookup_join, split_by_keys
from versionmart.config import HistorySpec
from versionmart.functions.temporal import ntz, covered_day_bounds, run_clock
from versionmart.functions.text import row_digest
from versionmart.operators import history as H
from versionmart.operators.history import clock_refusal
from versionmart.operators.inspect import as_of
from versionmart.operators.profile import with_mailbox
from versionmart.operators.snapshot import prepare, rejection_reason
from versionmart.plans.context import DataFolder
from versionmart.plans.replay import HistoryReplay
from versionmart.sources.store import LogEntry

_NEVER = 1 << 30


def _ts(v) -> Column:
    return ntz(v)


def accepted_frame(spark, entries: list[LogEntry]) -> DataFrame:
    """attempt, seq, run_id, run_ts, close_ts, purge_cutoff of accepted runs
    (one row per run: small and broadcast)."""
    rows = [(e.attempt, e.seq, e.run_id, e.run_ts, e.close_ts, e.purge_cutoff) for e in entries]
    schema = "attempt string, seq int, run_id bigint, run_ts timestamp_ntz, close_ts timestamp_ntz, purge_cutoff timestamp_ntz"
    return F.broadcast(spark.createDataFrame(rows, schema))


def run_snapshots(folder: DataFolder, entries: list[LogEntry], renumber: bool = False) -> DataFrame:
    """Prepared snapshots (parsed values and hash) of the given runs, with
    run_id and seq (the position among the runs when `renumber`)."""
    return snapshots_of(folder, [e.run_id for e in entries], None if not renumber else list(range(1, len(entries) + 1)), [e.seq for e in entries])


def snapshots_of(folder: DataFolder, run_ids: list[int], seqs: list[int] | None = None, default_seqs: list[int] | None = None) -> DataFrame:
    """Prepared snapshots of the given runs with run_id and seq."""
    return _of_runs(folder, folder.snapshots, run_ids, seqs or default_seqs)


def _repeated(folder: DataFolder, run_ids: list[int]) -> DataFrame:
    """The same with exact repeats, which cost a shuffle of whole rows to fold."""
    return _of_runs(folder, folder.repeated_rows, run_ids)


def _of_runs(folder: DataFolder, snapshots: DataFrame, run_ids: list[int], seqs: list[int] | None = None) -> DataFrame:
    rows = list(zip(run_ids, seqs or range(1, len(run_ids) + 1)))
    runs = F.broadcast(folder.spark.createDataFrame(rows, "run_id bigint, seq int"))
    return prepare(snapshots.join(runs, "run_id"), folder.spec)


def _purge_seq(vt: Column, entries: list[LogEntry]) -> Column:
    """Seq of the first accepted run whose purge removes a row closed at vt."""
    expr = None
    for e in entries:
        if e.purge_cutoff is None:
            continue
        cond = vt <= _ts(e.purge_cutoff)
        expr = F.when(cond, F.lit(e.seq)) if expr is None else expr.when(cond, F.lit(e.seq))
    return F.lit(None).cast("int") if expr is None else expr


def _stored(replay: HistoryReplay) -> tuple[DataFrame, list[LogEntry]]:
    """All stored rows of committed attempts with their run's seq."""
    entries = replay.store.accepted()
    attempts = accepted_frame(replay.spark, entries)
    rows = replay.store.rows([e.attempt for e in entries], H.OPEN_CHANGES + H.CLOSED_CHANGES)
    return rows.join(attempts, "attempt"), entries


def deleted_sets(replay: HistoryReplay) -> DataFrame:
    """Per accepted run, the versions closed because their key left the
    snapshot, as published to the mart."""
    spec = replay.spec
    rows, _ = _stored(replay)
    return rows.where(F.col("change") == H.DELETED).select(
        "run_id", spec.key, spec.valid_from, spec.hash_key, spec.valid_to
    )


def change_feed(replay: HistoryReplay) -> DataFrame:
    """Open, close and purge events of every accepted run."""
    spec = replay.spec
    rows, entries = _stored(replay)
    runs = accepted_frame(replay.spark, entries).select(
        F.col("seq").alias("_pseq"), F.col("run_id").alias("_prun"), F.col("run_ts").alias("_pts")
    )
    cols = [spec.key, spec.valid_from, spec.hash_key]
    opened = rows.where(F.col("change") == H.INSERTED).select(
        "run_id", F.lit("open").alias("event"), *cols, F.col("run_ts").alias("event_ts")
    )
    closed = rows.where(F.col("change").isin(H.SUPERSEDED, H.DELETED)).select(
        "run_id", F.lit("close").alias("event"), *cols, F.col("close_ts").alias("event_ts")
    )
    purged = (
        rows.where(F.col("change").isin(*H.CLOSED_CHANGES))
        .withColumn("_pseq", _purge_seq(F.col(spec.valid_to), entries))
        .where(F.col("_pseq").isNotNull() & (F.col("_pseq") > F.col("seq")))
        .join(runs, "_pseq")
        .select(F.col("_prun").alias("run_id"), F.lit("purge").alias("event"), *cols, F.col("_pts").alias("event_ts"))
    )
    return opened.unionByName(closed).unionByName(purged)


def change_summary(replay: HistoryReplay) -> DataFrame:
    """Per accepted run: inserted, first_seen, repeated_hash, superseded,
    deleted, purged and open versions after it.

    first_seen and repeated_hash ask whether the key (or key and hash) had a
    row in the history just before the run.  Every stored row is turned into
    a visibility interval over runs, and each inserted row into a probe at
    its run; a running maximum over the key's rows, ordered by run, answers
    all probes in one window instead of pairing rows.
    """
    spark = replay.spark
    spec = replay.spec
    key, h = spec.key, spec.hash_key
    rows, entries = _stored(replay)
    never = F.lit(2 * _NEVER)
    purge_at = F.coalesce(_purge_seq(F.col(spec.valid_to), entries) * 2, never)
    closed = rows.where(F.col("change").isin(*H.CLOSED_CHANGES)).select(
        key, h, (F.col("seq") * 2).alias("_t"), purge_at.alias("_until"), F.lit(True).alias("_closed"), F.lit(False).alias("_probe")
    )
    open_before = rows.where(F.col("change").isin(H.KEPT, H.SUPERSEDED, H.DELETED) & (F.col("seq") > 0)).select(
        key, h, (F.col("seq") * 2 - 1).alias("_t"), (F.col("seq") * 2).alias("_until"), F.lit(False).alias("_closed"), F.lit(False).alias("_probe")
    )
    probes = rows.where(F.col("change") == H.INSERTED).select(
        key, h, (F.col("seq") * 2).alias("_t"), F.lit(None).cast("int").alias("_until"), F.lit(False).alias("_closed"), F.lit(True).alias("_probe")
    )
    events = closed.unionByName(open_before).unionByName(probes)
    before = Window.unboundedPreceding
    by_key = Window.partitionBy(key).orderBy("_t").rangeBetween(before, -1)
    by_hash = Window.partitionBy(key, h).orderBy("_t").rangeBetween(before, -1)
    judged = (
        events.withColumn("_seen", F.max("_until").over(by_key))
        .withColumn("_seen_closed", F.max(F.when(F.col("_closed"), F.col("_until"))).over(by_hash))
        .where(F.col("_probe"))
        .groupBy((F.col("_t") / 2).cast("int").alias("seq"))
        .agg(
            F.count(F.when(F.coalesce(F.col("_seen"), F.lit(0)) < F.col("_t"), 1)).alias("first_seen"),
            F.count(F.when(F.col("_seen_closed") >= F.col("_t"), 1)).alias("repeated_hash"),
        )
    )
    logged = spark.createDataFrame(
        [(e.seq, e.run_id, e.inserted, e.superseded, e.deleted, e.purged, e.open_after) for e in entries if e.run_id is not None],
        "seq int, run_id bigint, inserted bigint, closed_superseded bigint, closed_deleted bigint, purged bigint, open_after bigint",
    )
    out = logged.join(judged, "seq", "left")
    return out.select(
        "run_id", "inserted",
        F.coalesce("first_seen", F.lit(0)).cast("bigint").alias("first_seen"),
        F.coalesce("repeated_hash", F.lit(0)).cast("bigint").alias("repeated_hash"),
        "closed_superseded", "closed_deleted", "purged", "open_after",
    )


def _single_open_before(replay: HistoryReplay, folder: DataFolder) -> DataFrame:
    """For each accepted run, keys of its snapshot that had exactly one open
    version just before it, when the two differ in a value: that version
    (prefixed old_) and the snapshot row, joined on (run_id, key).

    Keys and short digests are compared first, so that whole rows are shuffled
    only where something changed."""
    spec = replay.spec
    key = spec.key
    rows, entries = _stored(replay)
    before = rows.where(F.col("change").isin(H.KEPT, H.SUPERSEDED, H.DELETED) & (F.col("seq") > 0))
    before = before.select("run_id", *spec.tracked)
    snap = _repeated(folder, [e.run_id for e in entries if e.run_id is not None]).select("run_id", *spec.tracked)

    def states(rows: DataFrame, is_open: int) -> DataFrame:
        return rows.select("run_id", key, row_digest(rows, spec.tracked).alias("_row"), F.lit(is_open).alias("_open"))

    changed = states(before, 1).unionByName(states(snap, 0)).groupBy("run_id", key).agg(
        F.sum("_open").alias("_open"), F.min("_row").alias("_least"), F.max("_row").alias("_most")
    ).where("_open = 1 and _least != _most").select("run_id", key).checkpoint()
    old, new = (split_by_keys(t, changed, "run_id", key)[0] for t in (before, snap))
    old = old.join(changed, ["run_id", key], "left_semi")
    return old.withColumnsRenamed({c: f"old_{c}" for c in spec.tracked if c != key}).join(new.distinct(), ["run_id", key])


def column_change_counts(replay: HistoryReplay, folder: DataFolder) -> DataFrame:
    """Per accepted run and tracked column (other than the key): keys whose
    single open version differs from the snapshot row, NULL-safe and plain."""
    spec = replay.spec
    cols = [c for c in spec.tracked if c != spec.key]
    pairs = _single_open_before(replay, folder)
    aggs = []
    for c in cols:
        old, new = F.col(f"old_{c}"), F.col(c)
        aggs.append(F.count(F.when(~old.eqNullSafe(new), 1)).alias(f"k_{c}"))
        aggs.append(F.count(F.when(old.isNotNull() & new.isNotNull() & (old != new), 1)).alias(f"p_{c}"))
    counted = pairs.groupBy("run_id").agg(*aggs)
    stacked = counted.select(
        "run_id",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"k_{c}").alias("keys_changed"), F.col(f"p_{c}").alias("plain_unequal"))
            for c in cols
        ])).alias("_c"),
    ).select("run_id", "_c.*")
    runs = replay.spark.createDataFrame([(e.run_id,) for e in replay.accepted_runs()], "run_id bigint")
    grid = runs.select("run_id", F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    return grid.join(stacked, ["run_id", "column_name"], "left").select(
        "run_id", "column_name",
        F.coalesce("keys_changed", F.lit(0)).cast("bigint").alias("keys_changed"),
        F.coalesce("plain_unequal", F.lit(0)).cast("bigint").alias("plain_unequal"),
    )


def flag_transitions(replay: HistoryReplay, folder: DataFolder) -> DataFrame:
    """Per accepted run, key and flag switched between the single open
    version and the snapshot row (NULL-safe), with both values."""
    spec = replay.spec
    pairs = _single_open_before(replay, folder)
    flags = pairs.select(
        "run_id", spec.key,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("flag"), F.col(f"old_{c}").alias("old_value"), F.col(c).alias("new_value"))
            for c in spec.flags
        ])).alias("_f"),
    ).select("run_id", spec.key, "_f.*")
    return flags.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def snapshot_reconcile(replay: HistoryReplay, folder: DataFolder) -> DataFrame:
    """Per accepted run, mismatches between the open versions after it and
    its snapshot: missing, extra or duplicate."""
    spec = replay.spec
    key, h = spec.key, spec.hash_key
    rows, entries = _stored(replay)
    opened = rows.where(F.col("change").isin(*H.OPEN_CHANGES) & (F.col("seq") > 0)).select("run_id", key, h)
    snap = run_snapshots(folder, [e for e in entries if e.run_id is not None]).select("run_id", key, h).distinct()
    joined = opened.withColumn("_o", F.lit(True)).join(snap.withColumn("_s", F.lit(True)), ["run_id", key, h], "full_outer")
    mism = joined.select(
        "run_id", key,
        F.when(F.col("_o").isNull(), F.lit("missing")).when(F.col("_s").isNull(), F.lit("extra")).alias("issue"),
    ).where(F.col("issue").isNotNull())
    dup = opened.groupBy("run_id", key).count().where(F.col("count") > 1).select("run_id", key, F.lit("duplicate").alias("issue"))
    return mism.unionByName(dup).distinct()


def reverted_states(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Versions whose key had an earlier version with the same hash."""
    key, h, vf = spec.key, spec.hash_key, spec.valid_from
    rows = H.distinct_versions(history, spec)
    w = Window.partitionBy(key, h).orderBy(vf)
    return (
        rows.withColumn("first_valid_from", F.min(vf).over(Window.partitionBy(key, h)))
        .withColumn("times_seen", F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
        .where(F.col(vf) > F.col("first_valid_from"))
        .select(key, vf, h, "first_valid_from", "times_seen")
    )


def status_transitions(history: DataFrame, spec: HistorySpec, column: str = "status") -> DataFrame:
    """Counts of (from, to) values between consecutive versions of each key."""
    key = spec.key
    # One shuffle, in which copies are folded and versions put in order.
    rows = H.distinct_versions(history.repartition(key), spec)
    w = Window.partitionBy(key).orderBy(spec.valid_from, spec.hash_key)
    pairs = rows.select(
        F.lag(column).over(w).alias("from_status"),
        F.col(column).alias("to_status"),
        F.row_number().over(w).alias("_rn"),
    )
    return (
        pairs.where((F.col("_rn") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def active_keys_per_day(history: DataFrame, spec: HistorySpec, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct keys with a version covering each day at 12:00, every day of
    [first, last] included.  Each key's covered days are merged into
    disjoint stretches, which become +1/-1 changes per day; a running sum
    over the days gives the counts.  The work is linear in the versions, and
    only one row per day meets in the final ordered pass."""
    key = spec.key
    rows = H.distinct_versions(history, spec)
    start, end = covered_day_bounds(F.col(spec.valid_from), F.col(spec.valid_to))
    lo, hi = F.lit(first), F.lit(last)
    spans = rows.select(
        key,
        F.greatest(start, lo).alias("_s"),
        F.least(F.coalesce(end, hi), hi).alias("_e"),
    ).where(F.col("_s") <= F.col("_e"))
    ordered = Window.partitionBy(key).orderBy("_s", "_e")
    reach = F.max("_e").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        spans.withColumn("_new", F.when(F.coalesce(reach, F.date_sub(F.col("_s"), 1)) < F.col("_s"), 1).otherwise(0))
        .withColumn("_grp", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(key, "_grp")
        .agg(F.min("_s").alias("_s"), F.max("_e").alias("_e"))
    )
    deltas = merged.select(F.col("_s").alias("day"), F.lit(1).alias("d")).unionByName(
        merged.where(F.col("_e") < hi).select(F.date_add(F.col("_e"), 1).alias("day"), F.lit(-1).alias("d"))
    ).groupBy("day").agg(F.sum("d").alias("d"))
    spark = history.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(deltas, "day", "left").select(
        "day", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(running).cast("bigint").alias("active_keys")
    )


def duration_quantiles(history: DataFrame, spec: HistorySpec, column: str = "status", accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of closed versions' lifetime in hours
    per group, with the exact count."""
    rows = H.distinct_versions(history, spec).where(
        F.col(spec.valid_to).isNotNull() & (F.col(spec.valid_to) >= F.col(spec.valid_from))
    )
    hours = (F.timestamp_diff("MICROSECOND", F.col(spec.valid_from), F.col(spec.valid_to)) / F.lit(3.6e9)).cast("double")
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(F.col(column).alias(column)).agg(
        F.count(F.lit(1)).alias("versions"), q.alias("_q")
    ).select(column, "versions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def restore_snapshot(history: DataFrame, snapshot: DataFrame, instant: dt.datetime, spec: HistorySpec) -> DataFrame:
    """Versions valid at a past run's clock, each checked against that run's
    snapshot (key and hash)."""
    key, h = spec.key, spec.hash_key
    valid = as_of(history, instant, spec).select(key, h, spec.valid_from)
    snap = snapshot.select(key, h).distinct().withColumn("in_snapshot", F.lit(True))
    return valid.join(snap, [key, h], "left").select(
        key, h, spec.valid_from, F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot")
    )


# -- accepted-run sequences ------------------------------------------------
def snapshot_diff(folder: DataFolder, entries: list[LogEntry]) -> DataFrame:
    spec = folder.spec
    key = spec.key
    raw = folder.snapshots
    # Compare raw delivered values (ping_result as text), so re-derive the
    # pairs from unparsed rows.
    pairs = _raw_pairs(folder, entries, raw)
    cols = list(spec.tracked[1:])
    changed_cols = F.filter(
        F.array(*[F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(F.col("old_hash_key") != F.col("new_hash_key"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return pairs.select("run_id", "prev_run_id", key, change.alias("change"), changed_cols.alias("_cols")).select(
        "run_id", "prev_run_id", key, "change",
        F.when(F.col("change") == "changed", F.col("_cols")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def _raw_pairs(folder: DataFolder, entries: list[LogEntry], raw: DataFrame) -> DataFrame:
    from versionmart.functions.text import row_hash as _rh

    spec = folder.spec
    key = spec.key
    runs = F.broadcast(folder.spark.createDataFrame(
        [(e.run_id, i + 1, entries[i - 1].run_id if i else None) for i, e in enumerate(entries)],
        "run_id bigint, seq int, prev_run_id bigint",
    ))
    snap = raw.join(runs.select("run_id", "seq"), "run_id")
    snap = snap.withColumn(spec.hash_key, _rh(snap, spec.tracked))
    n = len(entries)
    cols = list(spec.tracked[1:]) + [spec.hash_key]
    new = snap.where(F.col("seq") > 1).select(F.col("seq").alias("_pair"), key, *[F.col(c).alias(f"new_{c}") for c in cols], F.lit(True).alias("_in_new"))
    old = snap.where(F.col("seq") < n).select((F.col("seq") + 1).alias("_pair"), key, *[F.col(c).alias(f"old_{c}") for c in cols], F.lit(True).alias("_in_old"))
    joined = new.join(old, ["_pair", key], "full_outer")
    return joined.join(runs.withColumnRenamed("seq", "_pair"), "_pair")


def email_pairs(folder: DataFolder, entries: list[LogEntry]) -> DataFrame:
    """Keys in both of two consecutive accepted snapshots whose raw email
    differs (NULL on one side counts)."""
    key = folder.spec.key
    pairs = _raw_pairs(folder, entries, folder.snapshots)
    both = pairs.where(F.col("_in_new") & F.col("_in_old"))
    return both.where(~F.col("old_email").eqNullSafe(F.col("new_email"))).select(
        "run_id", key, F.col("old_email"), F.col("new_email")
    )


def returning_keys(folder: DataFolder, entries: list[LogEntry]) -> DataFrame:
    """Stretches of consecutive accepted runs in which a key was absent, with
    the key present before and after."""
    spec = folder.spec
    key = spec.key
    from versionmart.functions.text import row_hash as _rh

    runs = F.broadcast(folder.spark.createDataFrame(
        [(e.run_id, i + 1) for i, e in enumerate(entries)], "run_id bigint, seq int"
    ))
    snap = folder.snapshots.join(runs, "run_id")
    snap = snap.select(key, "seq", _rh(snap, spec.tracked).alias("_h"))
    w = Window.partitionBy(key).orderBy("seq")
    gaps = snap.withColumn("_prev", F.lag("seq").over(w)).withColumn("_prev_h", F.lag("_h").over(w)).where(
        F.col("seq") - F.col("_prev") > 1
    )
    left = runs.select(F.col("seq").alias("_left_seq"), F.col("run_id").alias("left_run"))
    back = runs.select(F.col("seq").alias("seq"), F.col("run_id").alias("returned_run"))
    return (
        gaps.withColumn("_left_seq", F.col("_prev") + 1)
        .join(left, "_left_seq")
        .join(back, "seq")
        .select(
            key, "left_run", "returned_run",
            (F.col("seq") - F.col("_prev") - 1).cast("bigint").alias("runs_absent"),
            (F.col("_h") == F.col("_prev_h")).alias("same_state"),
        )
    )


# -- backfill --------------------------------------------------------------
def plan_backfill(folder: DataFolder, check_close: bool = True) -> list:
    """Runs accepted by a replay that starts from an empty history.

    In such a history the latest valid_from is the run time of the latest
    accepted run that opened a version, and the latest valid_to the close
    time of the latest that closed one.  Whether a run opened or closed
    anything is only asked (with one anti join of two snapshots) when a run
    follows the previous accepted run by less than the gap, the only case in
    which the answer matters.
    """
    spec = folder.spec
    accepted: list = []
    changes: dict = {}

    def moved(prev, cur):
        if (prev.run_id, cur.run_id) not in changes:
            a, b = (_repeated(folder, [r.run_id]).select(spec.key, spec.hash_key) for r in (prev, cur))
            changes[(prev.run_id, cur.run_id)] = (
                b.join(a, [spec.key, spec.hash_key], "left_anti").limit(1).count() > 0,
                a.join(b, [spec.key, spec.hash_key], "left_anti").limit(1).count() > 0,
            )
        return changes[(prev.run_id, cur.run_id)]

    def latest(kind: int):
        for i in range(len(accepted) - 1, -1, -1):
            if i == 0:
                return accepted[0].run_ts if kind == 0 else None
            if moved(accepted[i - 1], accepted[i])[kind]:
                c = run_clock(accepted[i].run_ts, spec.gap_minutes, spec.retention_days)
                return c.run_ts if kind == 0 else c.close_ts
        return None

    for run in folder.runs:
        if rejection_reason(folder.validation.get(run.run_id)) is not None:
            continue
        clock = run_clock(run.run_ts, spec.gap_minutes, spec.retention_days)
        if accepted:
            prev = run_clock(accepted[-1].run_ts, spec.gap_minutes, spec.retention_days)
            loose_from, loose_to = prev.run_ts, prev.close_ts
            if clock_refusal(loose_from, loose_to, clock, check_close):
                if clock_refusal(latest(0), latest(1), clock, check_close):
                    continue
        accepted.append(run)
    return accepted


def backfill(folder: DataFolder) -> DataFrame:
    spec = folder.spec
    runs = plan_backfill(folder)
    if not runs:
        return folder.spark.createDataFrame([], folder.stored_history.schema)
    # One shuffle, in which repeats are folded and the stretches of equal rows found.
    states = [spec.key, spec.hash_key]
    snap = _repeated(folder, [r.run_id for r in runs]).repartition(*states).dropDuplicates(["seq", *states])
    clocks = [run_clock(r.run_ts, spec.gap_minutes, spec.retention_days) for r in runs]
    frame = folder.spark.createDataFrame(
        [(i + 1, c.run_ts, c.close_ts) for i, c in enumerate(clocks)],
        "seq int, run_ts timestamp_ntz, close_ts timestamp_ntz",
    )
    return H.backfill(snap, frame, len(runs), clocks[-1].purge_cutoff, spec)


def version_changes(before: DataFrame, after: DataFrame, spec: HistorySpec) -> DataFrame:
    """How one history differs from another: versions that were added, removed or changed (in
    their end), with the old and the new end."""
    names = [*spec.version_key, spec.hash_key]
    old = before.select(*names, F.col(spec.valid_to).alias("old_valid_to"), F.lit(True).alias("_old"))
    new = after.select(*names, F.col(spec.valid_to).alias("new_valid_to"), F.lit(True).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed")
        .when(~F.col("old_valid_to").eqNullSafe(F.col("new_valid_to")), "changed")
    )
    both = old.join(new, names, "full_outer").withColumn("change", change)
    return both.where("change is not null").select(*names, "change", "old_valid_to", "new_valid_to")


# -- the mart --------------------------------------------------------------
def campaign_contacts(mart) -> DataFrame:
    """Mailboxes with a marketable current record and no blacklisted one, with the number of
    their current records and the smallest key among the marketable ones."""
    current = mart.fact().where("valid_to is null").select("entity_id", "is_marketable", "is_blacklisted")
    reached = current.join(with_mailbox(mart.customers()).select("entity_id", "mailbox"), "entity_id")
    return reached.groupBy("mailbox").agg(
        F.min(F.when(F.col("is_marketable") == 1, F.col("entity_id"))).alias("entity_id"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_blacklisted") == 1, 1)).alias("_barred"),
    ).where("entity_id is not null and _barred = 0").drop("_barred")


def extended_dimensions(mart) -> DataFrame:
    """Lookup and ping members after every accepted run, where values first
    seen in a run's new versions are added after the current maximum id.

    Adding run by run numbers new members by (first run, value order) after
    the initial maximum, so all runs are handled in one pass: each value's
    first run is found with one aggregation over the opened versions, and the
    new members are numbered with the distributed dense numbering.
    """
    from versionmart.operators import dimensions as D

    spark = mart.spark
    runs = mart.history.accepted_runs()
    first_run = runs[0].run_id
    later = runs[1:]
    opened = None
    if later:
        attempts = F.broadcast(spark.createDataFrame([(e.attempt, e.seq, e.run_id) for e in later], "attempt string, seq int, run_id bigint"))
        opened = mart.history.store.rows([e.attempt for e in later], (H.INSERTED,)).join(attempts, "attempt")
    parts = []
    specs = [(name, [col]) for name, col in D.LOOKUPS.items()] + [("ping", list(D.PING_COLUMNS))]
    for name, cols in specs:
        id_col = f"{name}_id"
        base = mart.dim(name)
        members = base.select(F.col(id_col).alias("member_id"), *cols, F.lit(first_run).cast("bigint").alias("added_by_run"))
        if opened is not None:
            firsts = opened.groupBy(*cols).agg(F.min_by("run_id", "seq").alias("added_by_run"), F.min("seq").alias("_seq"))
            cond = None
            for c in cols:
                e = firsts[c].eqNullSafe(base[c])
                cond = e if cond is None else cond & e
            fresh = firsts.join(base, cond, "left_anti")
            top = base.agg(F.max(id_col)).first()[0] or 0
            order = [F.col("_seq").asc()] + [F.col(c).asc_nulls_first() for c in cols]
            numbered = D.dense_ids(fresh, order, "member_id", offset=top).select("member_id", *cols, "added_by_run")
            members = members.unionByName(numbered)
        if name == "ping":
            out = members.select(
                F.lit(name).alias("dimension"), "member_id", F.lit(None).cast("string").alias("value"),
                "ping_result", "ping_ts", "added_by_run",
            )
        else:
            out = members.select(
                F.lit(name).alias("dimension"), "member_id", F.col(cols[0]).alias("value"),
                F.lit(None).cast("double").alias("ping_result"), F.lit(None).cast("timestamp_ntz").alias("ping_ts"),
                "added_by_run",
            )
        parts.append(out)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _fact_with_values(mart) -> DataFrame:
    hist = mart.history.history().select(
        "entity_id", "valid_from", "phone_type", "route_category", "address_class", "ping_result", "ping_ts"
    )
    return mart.fact().join(hist, ["entity_id", "valid_from"], "left")


def dimension_coverage(mart) -> DataFrame:
    """Per id column of the final fact: rows without an id because the value
    was NULL, or because it was unseen when the dimension was built."""
    rows = _fact_with_values(mart)
    checks = {
        "address_id": ["address_class"],
        "phone_id": ["phone_type"],
        "route_id": ["route_category"],
        "ping_id": ["ping_result", "ping_ts"],
    }
    parts = []
    for id_col, cols in checks.items():
        missing = F.col(id_col).isNull()
        null_value = None
        for c in cols:
            null_value = F.col(c).isNull() if null_value is None else null_value | F.col(c).isNull()
        unseen = missing & ~null_value
        parts.append(rows.agg(
            F.lit(id_col).alias("id_column"),
            F.count(F.lit(1)).alias("fact_rows"),
            F.count(F.when(missing, 1)).alias("null_id_rows"),
            F.count(F.when(missing & null_value, 1)).alias("null_value_rows"),
            F.count(F.when(unseen, 1)).alias("unseen_value_rows"),
            F.count_distinct(*[F.when(unseen, F.col(c)) for c in cols]).alias("distinct_unseen"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_history_reconcile(mart) -> DataFrame:
    """(entity_id, valid_from) in only one of fact and history, or differing
    in valid_to, hash_key or the valid_to key."""
    from versionmart.functions import date_key

    fact = mart.fact().select("entity_id", "valid_from", F.col("valid_to").alias("f_to"), F.col("hash_key").alias("f_hash"), "valid_to_id", F.lit(True).alias("_f"))
    hist = mart.history.history().select("entity_id", "valid_from", F.col("valid_to").alias("h_to"), F.col("hash_key").alias("h_hash"), F.lit(True).alias("_h"))
    both = fact.join(hist, ["entity_id", "valid_from"], "full_outer")
    differs = (
        ~F.col("f_to").eqNullSafe(F.col("h_to"))
        | ~F.col("f_hash").eqNullSafe(F.col("h_hash"))
        | ~F.col("valid_to_id").eqNullSafe(date_key(F.col("f_to")))
    )
    side = F.when(F.col("_h").isNull(), F.lit("fact_only")).when(F.col("_f").isNull(), F.lit("history_only")).when(differs, F.lit("differs"))
    return both.select("entity_id", "valid_from", side.alias("side")).where(F.col("side").isNotNull())


def _date_of(key: int) -> dt.date:
    return dt.date(key // 10000, key // 100 % 100, key % 100)


def marketable_per_day(mart, first_key: int, last_key: int) -> DataFrame:
    """Per day of the calendar range and phone type: fact rows valid at
    12:00 that day, and how many are marketable.

    Each fact row becomes a +1 on its first covered day and a -1 after its
    last; the changes are summed per (phone id, day) and accumulated per
    phone id, and only the resulting stretches are expanded to days.  The
    work grows with the fact rows plus the output, never with rows times
    days.
    """
    from versionmart.functions import date_key

    lo, hi = F.lit(_date_of(first_key)), F.lit(_date_of(last_key))
    fact = mart.fact()
    start, end = covered_day_bounds(F.col("valid_from"), F.col("valid_to"))
    spans = fact.select(
        "phone_id",
        F.greatest(start, lo).alias("_s"),
        F.least(F.coalesce(end, hi), hi).alias("_e"),
        F.when(F.col("is_marketable") == 1, 1).otherwise(0).alias("_m"),
    ).where(F.col("_s") <= F.col("_e"))
    deltas = spans.select("phone_id", F.col("_s").alias("day"), F.lit(1).alias("a"), F.col("_m").alias("m")).unionByName(
        spans.where(F.col("_e") < hi).select("phone_id", F.date_add("_e", 1).alias("day"), F.lit(-1).alias("a"), (-F.col("_m")).alias("m"))
    ).groupBy("phone_id", "day").agg(F.sum("a").alias("a"), F.sum("m").alias("m"))
    w = Window.partitionBy("phone_id").orderBy("day")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = deltas.select(
        "phone_id", "day",
        F.sum("a").over(upto).alias("active"),
        F.sum("m").over(upto).alias("marketable"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), hi).alias("_until"),
    ).where(F.col("active") > 0)
    days = stretches.select(
        "phone_id", F.explode(F.sequence("day", "_until")).alias("day"), "active", "marketable"
    )
    phones = mart.dim("phone").select("phone_id", "phone_type")
    calendar = F.broadcast(mart.dim("date").select("date_id"))
    out = days.join(phones, "phone_id", "left").select(
        date_key(F.col("day")).alias("date_id"), "phone_type", "active", "marketable"
    ).join(calendar, "date_id", "left_semi")
    return out.groupBy("date_id", "phone_type").agg(
        F.sum("active").cast("bigint").alias("active"), F.sum("marketable").cast("bigint").alias("marketable")
    )


def fact_as_of(mart, instant: dt.datetime) -> DataFrame:
    """Fact rows valid at `instant`, read back through the dimensions (the
    email is the customer dimension's current one)."""
    t = _ts(instant)
    fact = mart.fact().where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") >= t)))
    out = fact
    for name, col in (("phone", "phone_type"), ("route", "route_category"), ("address", "address_class")):
        out = out.join(mart.dim(name).select(f"{name}_id", col), f"{name}_id", "left")
    out = lookup_join(out, mart.dim("ping").select("ping_id", "ping_result", "ping_ts"), ["ping_id"])
    out = out.join(mart.customers().select("entity_id", "email"), "entity_id", "left")
    return out.select(
        "entity_id", "email", "status", "phone_type", "route_category", "address_class", "ping_result", "ping_ts",
        "is_marketable", "is_existing_customer", "is_blacklisted", "is_public",
    )
