"""History (slowly changing dimension of type 2) operators.

A version is identified by (key, valid_from).  Only open versions (valid_to
NULL) can change in a run, so a run touches the open rows and the snapshot
and leaves closed rows alone apart from the retention purge.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versionmart.config import HistorySpec
from versionmart.functions.temporal import ntz, RunClock
from versionmart.functions.text import row_hash, short_hash
from versionmart.operators.skew import split_by_keys
from versionmart.operators.snapshot import prepare
from versionmart.sources.workdir import work_root

# Disposition of a row in a run's output.
KEPT, INSERTED, SUPERSEDED, DELETED, CLOSED = "kept", "inserted", "superseded", "deleted", "closed"
OPEN_CHANGES = (KEPT, INSERTED)
CLOSED_CHANGES = (SUPERSEDED, DELETED, CLOSED)


def _ts(value) -> Column:
    return ntz(value)


def open_versions(history: DataFrame, spec: HistorySpec) -> DataFrame:
    return history.where(F.col(spec.valid_to).isNull())


def distinct_versions(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Stored rows equal in key, hash and valid_from are copies of one version."""
    return history.dropDuplicates([spec.key, spec.hash_key, spec.valid_from])


def fold_copies(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """The result of ``distinct_versions``, for which only rows of keys with copies are shuffled."""
    version = F.xxhash64(spec.hash_key, spec.valid_from)
    copied = history.groupBy(spec.key, version.alias("_version")).count().where("count > 1")
    touched, rest = split_by_keys(history, copied, spec.key)
    return rest.unionByName(distinct_versions(touched, spec))


def new_versions(snapshot: DataFrame, clock: RunClock, spec: HistorySpec) -> DataFrame:
    """Snapshot rows (prepared: parsed values and hash) as versions opening at
    the run's clock."""
    return snapshot.select(
        *spec.tracked,
        _ts(clock.run_ts).alias(spec.valid_from),
        _ts(None).alias(spec.valid_to),
        spec.hash_key,
    )


def advance(
    open_rows: DataFrame, snapshot: DataFrame, clock: RunClock, spec: HistorySpec, taken: Sequence[str] = ()
) -> DataFrame:
    """Applies one validated snapshot to the open versions.

    For a key in the snapshot whose open versions do not carry the snapshot
    row's hash, a version opens at run_ts; every other open version of the
    key closes at close_ts, except that the newest open version carrying the
    hash stays open.  Open versions of keys missing from the snapshot close.
    A version that stays open keeps its values, apart from the columns in
    ``taken``, which it takes from its snapshot row.

    Returns the previously open rows and the inserted rows with a `change`
    column: kept, inserted, superseded or deleted.  Open rows and snapshot
    rows meet in one shuffle on the key; repeated snapshot rows of a key
    (copies, after validation) are folded in the same window.
    """
    key, h, vf, vt = spec.key, spec.hash_key, spec.valid_from, spec.valid_to
    cols = spec.history_columns
    stored = open_rows.select(*cols).withColumn("_src", F.lit(0))
    arriving = new_versions(snapshot, clock, spec).withColumn("_src", F.lit(1))
    both = stored.unionByName(arriving)

    ordered = Window.partitionBy(key).orderBy("_src")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_new = F.col("_src") == 1
    snap_hash = F.max(F.when(is_new, F.col(h))).over(whole)
    keep_from = F.max(F.when(~is_new & (F.col(h) == F.col("_snap_hash")), F.col(vf))).over(whole)
    first_new = is_new & F.coalesce(F.lag("_src").over(ordered) == 0, F.lit(True))

    marked = both.withColumn("_snap_hash", snap_hash).withColumn("_keep_from", keep_from).withColumn(
        "change",
        F.when(is_new, F.when(first_new & F.col("_keep_from").isNull(), F.lit(INSERTED)))
        .when(F.col("_snap_hash").isNull(), F.lit(DELETED))
        .when((F.col(h) == F.col("_snap_hash")) & (F.col(vf) == F.col("_keep_from")), F.lit(KEPT))
        .otherwise(F.lit(SUPERSEDED)),
    )
    arrived = {c: F.max(F.when(is_new, F.col(c))).over(whole) for c in taken}
    marked = marked.withColumns({c: F.when(F.col("change") == KEPT, x).otherwise(F.col(c)) for c, x in arrived.items()})
    closing = F.col("change").isin(SUPERSEDED, DELETED)
    return (
        marked.where(F.col("change").isNotNull())
        .withColumn(vt, F.when(closing, _ts(clock.close_ts)).otherwise(F.col(vt)))
        .select(*cols, "change")
    )


def moved_keys(open_rows: DataFrame, snapshot: DataFrame, spec: HistorySpec) -> DataFrame:
    """Keys for which a run does anything, perhaps more than once each: all but those with
    one open version that the snapshot repeats.  Only keys and short hashes are shuffled."""
    vf = F.col(spec.valid_from)
    stored = open_rows.select(spec.key, spec.hash_key, F.when(vf.isNull(), 2).otherwise(1).alias("_open"), F.lit(0).alias("_new"))
    arriving = snapshot.select(spec.key, spec.hash_key, F.lit(0).alias("_open"), F.lit(1).alias("_new"))
    states = stored.unionByName(arriving).groupBy(spec.key, short_hash(F.col(spec.hash_key)).alias("_state"))
    found = states.agg(F.sum("_open").alias("_open"), F.max("_new").alias("_new"))
    return found.where("not (_open = 1 and _new = 1)").select(spec.key)


def advance_moved(open_rows: DataFrame, rows: DataFrame, moved: DataFrame, clock: RunClock, spec: HistorySpec) -> DataFrame:
    """The result of ``advance``, given the keys that moved (``moved_keys``): only their rows
    are shuffled, and the other open versions are kept as they lie.  ``rows`` are the snapshot
    rows as delivered."""
    touched, rest = split_by_keys(open_rows, moved, spec.key)
    arriving, _ = split_by_keys(rows, moved, spec.key)
    changed = advance(touched, prepare(arriving, spec), clock, spec)
    return rest.select(*spec.history_columns, F.lit(KEPT).alias("change")).unionByName(changed)


def advance_with_new_columns(
    open_rows: DataFrame, rows: DataFrame, clock: RunClock, spec: HistorySpec, former: HistorySpec
) -> DataFrame:
    """The first run that tracks more columns (``spec``) than the open versions
    were fingerprinted with (``former``).

    Versions are still matched by the former columns, so none opens merely
    because of the new ones.  A version that stays open takes the new columns
    and the new hash from its snapshot row; one that closes keeps its hash.
    ``rows`` are the snapshot rows as delivered; the result is that of ``advance``.
    """
    h = spec.hash_key
    added = [c for c in spec.tracked if c not in former.tracked]
    snapshot = prepare(rows.withColumn("_former_hash", row_hash(rows, former.tracked)), spec)
    snapshot = snapshot.withColumn("_new_hash", F.col(h)).withColumn(h, F.col("_former_hash"))
    both_hashes = replace(spec, tracked=(*spec.tracked, "_new_hash"))
    stored = open_rows.withColumn("_new_hash", F.lit(None).cast("string"))
    out = advance(stored, snapshot, clock, both_hashes, [*added, "_new_hash"])
    return out.withColumn(h, F.coalesce("_new_hash", h)).select(*spec.history_columns, "change")


def purge(history: DataFrame, cutoff: dt.datetime, spec: HistorySpec) -> DataFrame:
    """Keeps open rows and rows closed after the cutoff; a row closed exactly
    at the cutoff is removed.  Written as a positive filter so that open rows
    (valid_to NULL) can never be lost to three-valued logic."""
    vt = F.col(spec.valid_to)
    return history.where(vt.isNull() | (vt > _ts(cutoff)))


def bounds(history: DataFrame, spec: HistorySpec) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Latest valid_from and latest valid_to of a history (one aggregate,
    only the two columns are read)."""
    row = history.agg(F.max(spec.valid_from).alias("vf"), F.max(spec.valid_to).alias("vt")).first()
    return row["vf"], row["vt"]


def clock_refusal(latest_from, latest_to, clock: RunClock, check_close: bool = True) -> bool:
    """True when a run's clock cannot be applied to a history with these
    bounds: its close time lies before the latest valid_from (checked unless
    intervals are half-open), or its run time is not after every stored time."""
    if check_close and latest_from is not None and clock.close_ts < latest_from:
        return True
    latest = max([t for t in (latest_from, latest_to) if t is not None], default=None)
    return latest is not None and clock.run_ts <= latest


def hash_match_run(
    history: DataFrame, snapshot: DataFrame, clock: RunClock, spec: HistorySpec, has_copies: bool = True
) -> DataFrame:
    """One run with literal hash matching, reproducing the older load process:

    1. insert every snapshot row whose hash is on no open row;
    2. close every open row whose hash equals that of some row (open or
       closed) older than its key's newest valid_from;
    3. close every row, open or closed, carrying the hash of a row that was
       open before step 1 and whose key left the snapshot;
    4. purge.

    A key that returns to an earlier state can be left without an open
    version, and rows can end before they start; that is the point of this
    mode.  Hashes are matched across the whole table as the old process did:
    keys and 16-byte digests of the hashes are shuffled first, and then the
    whole rows only of hashes that the run inserts or closes.  A history
    without copies of versions need not be searched for them (``has_copies``).
    """
    key, h, vf, vt = spec.key, spec.hash_key, spec.valid_from, spec.valid_to
    work_root(history.sparkSession)
    state = F.unhex(F.md5(h)).alias("_state")
    stored = (fold_copies(history, spec) if has_copies else history).select(*spec.history_columns, state)
    delivered = snapshot.select(*spec.tracked, h, state)
    open_states = stored.where(F.col(vt).isNull()).select("_state")
    fresh = delivered.select("_state").join(open_states, "_state", "left_anti").distinct().checkpoint()
    arriving, _ = split_by_keys(delivered, fresh, "_state")
    arriving = arriving.join(fresh, "_state", "left_semi").dropDuplicates(list(spec.tracked))
    rows = stored.unionByName(new_versions(arriving, clock, spec).withColumn("_state", state))

    # Rows of the snapshot tell which keys it has; they are no versions themselves.
    is_open = F.col(vt).isNull()
    versions = stored.select(key, vf, "_state", is_open.alias("_open"), is_open.alias("_open_before"), F.lit(False).alias("_in_snap"))
    added = new_versions(arriving, clock, spec).select(
        key, vf, state, F.lit(True).alias("_open"), F.lit(False).alias("_open_before"), F.lit(False).alias("_in_snap")
    )
    present = snapshot.where(F.col(key).isNotNull()).select(
        key, _ts(None).alias(vf), F.lit(None).cast("binary").alias("_state"), F.lit(False).alias("_open"),
        F.lit(False).alias("_open_before"), F.lit(True).alias("_in_snap"),
    )
    by_key = Window.partitionBy(key)
    judged = versions.unionByName(added).unionByName(present).select(
        "_state", "_open", (F.col(vf) < F.max(vf).over(by_key)).alias("_older"),
        (F.col("_open_before") & ~F.max("_in_snap").over(by_key)).alias("_gone"), "_in_snap",
    ).where("not _in_snap")
    closing = judged.groupBy("_state").agg(*[F.max(c).alias(c) for c in ("_open", "_older", "_gone")])
    closing = closing.where("_gone or (_older and _open)").select("_state", "_gone").checkpoint()
    touched, rest = split_by_keys(rows, closing, "_state")
    ends = F.col("_gone") | (F.col("_gone").isNotNull() & is_open)
    closed = touched.join(closing, "_state", "left").withColumn(vt, F.when(ends, _ts(clock.close_ts)).otherwise(F.col(vt)))
    return purge(rest.select(*spec.history_columns).unionByName(closed.select(*spec.history_columns)), clock.purge_cutoff, spec)


def backfill(snapshots: DataFrame, runs: DataFrame, last_seq: int, cutoff: dt.datetime, spec: HistorySpec) -> DataFrame:
    """Whole version history from archived snapshots in one pass.

    `snapshots`: prepared rows of accepted runs with `seq` (1..last_seq, in
    run order), one row per key and run.  `runs`: seq, run_ts, close_ts of
    the accepted runs (small, broadcast).

    Gaps and islands: within (key, hash), seq minus the row number is
    constant over a stretch of consecutive runs, and each stretch is one
    version.  It opens at its first run's clock with that run's values and
    closes at the close time of the run after its last, or stays open when
    it reaches the last run.
    """
    key, h = spec.key, spec.hash_key
    values = [c for c in spec.tracked if c != key]
    w = Window.partitionBy(key, h).orderBy("seq")
    islands = snapshots.withColumn("_island", F.col("seq") - F.row_number().over(w))
    versions = islands.groupBy(key, h, "_island").agg(
        F.min("seq").alias("_first"),
        F.max("seq").alias("_last"),
        F.min_by(F.struct(*values), F.col("seq")).alias("_v"),
    )
    opens = F.broadcast(runs.select(F.col("seq").alias("_first"), F.col("run_ts").alias(spec.valid_from)))
    closes = F.broadcast(runs.select((F.col("seq") - 1).alias("_last"), F.col("close_ts").alias(spec.valid_to)))
    out = versions.join(opens, "_first").join(closes, "_last", "left").select(
        key, *[F.col(f"_v.{c}").alias(c) for c in values], spec.valid_from, spec.valid_to, h
    )
    return purge(out.select(*spec.history_columns), cutoff, spec)


def detect_new_or_changed(snapshot: DataFrame, open_rows: DataFrame, spec: HistorySpec) -> DataFrame:
    """Snapshot rows whose key has no open version with the same hash: the
    rows a run inserts.  The hash includes the key, so this is an anti join
    on the key and the hash."""
    return snapshot.join(open_rows.select(spec.key, spec.hash_key), [spec.key, spec.hash_key], "left_anti")


def detect_deleted(open_rows: DataFrame, snapshot: DataFrame, spec: HistorySpec) -> DataFrame:
    """Open versions whose key has left the snapshot."""
    return open_rows.join(snapshot.select(spec.key), spec.key, "left_anti")


def apply_run_stepwise(open_rows: DataFrame, snapshot: DataFrame, clock: RunClock, spec: HistorySpec) -> DataFrame:
    """The same result as `advance`, as separate steps (insert, close the
    versions of keys that left, close the superseded ones), each its own
    join.  Kept to check the fused single-shuffle form and for readers who
    want one step at a time; `advance` is the one to run at scale."""
    key, h, vf, vt = spec.key, spec.hash_key, spec.valid_from, spec.valid_to
    cols = spec.history_columns
    snap = snapshot.dropDuplicates(list(spec.tracked))
    inserted = new_versions(detect_new_or_changed(snap, open_rows, spec), clock, spec).withColumn("change", F.lit(INSERTED))
    deleted = detect_deleted(open_rows, snap, spec).select(*cols).withColumn(vt, _ts(clock.close_ts)).withColumn(
        "change", F.lit(DELETED)
    )
    present = open_rows.join(snap.select(key, F.col(h).alias("_snap_hash")), key)
    keeper = present.where(F.col(h) == F.col("_snap_hash")).groupBy(key).agg(F.max(vf).alias("_keep_from"))
    judged = present.join(keeper, key, "left").withColumn(
        "change",
        F.when((F.col(h) == F.col("_snap_hash")) & (F.col(vf) == F.col("_keep_from")), F.lit(KEPT)).otherwise(F.lit(SUPERSEDED)),
    )
    closed_or_kept = judged.withColumn(
        vt, F.when(F.col("change") == SUPERSEDED, _ts(clock.close_ts)).otherwise(F.col(vt))
    ).select(*cols, "change")
    return inserted.select(*cols, "change").unionByName(deleted.select(*cols, "change")).unionByName(closed_or_kept)
