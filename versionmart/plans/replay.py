"""Applying load runs to a history, one after another, resumably.

Runs are judged in run_ts order.  A run is refused when its snapshot is
empty, has a row without a key, or a key on two differing rows, or when its
clock does not fit the history at that point: its close time lies before the
latest valid_from, or its run time is not after every stored valid_from and
valid_to.  A refused run changes nothing.  Every judged run is recorded in the
store's log, so a restarted replay continues with the first run not judged and
never applies a run twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versionmart.config import CONTACT_SPEC, HistorySpec
from versionmart.functions.temporal import ntz, run_clock
from versionmart.operators import history as H
from versionmart.operators.snapshot import prepare, rejection_reason, run_snapshot
from versionmart.sources.schemas import HISTORY_SCHEMA
from versionmart.sources.store import ACCEPTED, BASE, MERGED, REJECTED, LogEntry, VersionStore
from versionmart.sources.tables import Run


def _later(a, b):
    vals = [v for v in (a, b) if v is not None]
    return max(vals) if vals else None


class HistoryReplay:
    """A history kept in a VersionStore and advanced run by run."""

    def __init__(self, spark: SparkSession, root: str, spec: HistorySpec = CONTACT_SPEC, check_close: bool | None = None,
                 schema: T.StructType = HISTORY_SCHEMA):
        self.spark = spark
        self.spec = spec
        self.check_close = spec.gap_minutes > 0 if check_close is None else check_close
        self.store = VersionStore(spark, root, schema, spec.valid_to)
        self.former: HistorySpec | None = None
        self.since: dt.datetime | None = None

    def tracking(self, column: T.StructField, since: dt.datetime) -> HistoryReplay:
        """This history with one more tracked column, the last in the row hash.

        Nothing stored is rewritten: earlier versions have the column NULL.  The
        first run applied from ``since`` on still matches versions without the
        column, and gives it to those that stay open; every later run compares
        it like any other.  Replay the runs before ``since`` first, and open the
        history in this way from then on.
        """
        fields = self.store.schema.fields
        at = len(self.spec.tracked)
        wide = HistoryReplay(
            self.spark, self.store.root, replace(self.spec, tracked=(*self.spec.tracked, column.name)), self.check_close,
            T.StructType([*fields[:at], column, *fields[at:]]),
        )
        wide.former, wide.since = self.spec, since
        return wide

    def applied_since(self, since: dt.datetime) -> bool:
        """Whether a run with this run_ts or a later one was applied."""
        return any(e.status in (ACCEPTED, MERGED) and e.run_ts >= since for e in self.store.entries())

    # -- start -----------------------------------------------------------
    def start(self, base: DataFrame | None) -> None:
        """Imports the starting history once (exact repeats once).  With
        `base` None the history starts empty and the first accepted run
        becomes its first load."""
        if self.store.entries():
            return
        if base is None:
            self.store.commit(LogEntry(0, None, None, BASE, None, None, None, None, 0, 0, 0, 0, 0, None, None))
            return
        spec = self.spec
        rows = H.fold_copies(base, spec).withColumn(
            "change", F.when(F.col(spec.valid_to).isNull(), F.lit(H.KEPT)).otherwise(F.lit(H.CLOSED))
        )
        attempt, counts = self.store.write(0, rows)
        written = self.store.rows([attempt], H.OPEN_CHANGES + H.CLOSED_CHANGES)
        latest_from, latest_to = H.bounds(written, spec)
        self.store.commit(LogEntry(0, None, attempt, BASE, None, None, None, None, 0, 0, 0, 0,
                                   counts.get(H.KEPT, 0), latest_from, latest_to))

    # -- runs ------------------------------------------------------------
    def replay(self, runs: list[Run], delivered, validation: dict, accepted: int | None = None) -> list[LogEntry]:
        """Judges and applies every run not yet judged, in the given order;
        with `accepted`, stops once that many runs have been accepted.

        `delivered` is the delivered snapshot table, or a function from a
        run to its snapshot rows (run id and tracked values as delivered).
        `validation` maps run ids to their validation rows, or is a function
        giving them for a list of run ids (called once, for the runs not yet
        judged)."""
        entries = self.store.entries()
        if not entries:
            raise RuntimeError("start the history before replaying runs")
        judged = {e.run_id for e in entries if e.run_id is not None}
        seq = max(e.seq for e in entries) + 1
        if callable(validation):
            pending = [r.run_id for r in runs if r.run_id not in judged]
            if accepted is not None and len(self.accepted_runs()) >= accepted:
                pending = []
            validation = validation(pending) if pending else {}
        for run in runs:
            if accepted is not None and len(self.accepted_runs()) >= accepted:
                break
            if run.run_id in judged:
                continue
            self.apply(run, delivered, validation.get(run.run_id), seq)
            seq += 1
        return self.store.entries()

    def apply(self, run: Run, delivered: DataFrame, validation_row, seq: int) -> LogEntry:
        spec = self.spec
        clock = run_clock(run.run_ts, spec.gap_minutes, spec.retention_days)
        state = self.store.state()
        last = state.last
        bound_from, bound_to = last.bound_from, last.bound_to
        reason = rejection_reason(validation_row)
        if reason is None and H.clock_refusal(bound_from, bound_to, clock, self.check_close):
            # The recorded bounds ignore purges; check against the rows.
            bound_from, bound_to = H.bounds(state.frame(), spec)
            if H.clock_refusal(bound_from, bound_to, clock, self.check_close):
                reason = "clock"
        if reason is not None:
            entry = LogEntry(seq, run.run_id, None, REJECTED, reason, clock.run_ts, clock.close_ts,
                             clock.purge_cutoff, 0, 0, 0, 0, last.open_after, last.bound_from, last.bound_to)
            self.store.commit(entry)
            return entry

        rows = delivered(run) if callable(delivered) else run_snapshot(delivered, run.run_id, run.run_ts, spec)
        previous_open = state.open_rows().select(*spec.history_columns)
        moved = None
        if self.former and not self.applied_since(self.since):
            changed = H.advance_with_new_columns(previous_open, rows, clock, spec, self.former)
        elif last.open_after:
            moved = H.moved_keys(previous_open, prepare(rows, spec), spec).persist()
            changed = H.advance_moved(previous_open, rows, moved, clock, spec)
        else:
            changed = H.advance(previous_open, prepare(rows, spec), clock, spec)
        attempt, counts = self.store.write(seq, changed)
        if moved is not None:
            moved.unpersist()
        purged = self._purged(state.entries, clock.purge_cutoff)

        inserted = counts.get(H.INSERTED, 0)
        closed = counts.get(H.SUPERSEDED, 0) + counts.get(H.DELETED, 0)
        entry = LogEntry(
            seq, run.run_id, attempt, ACCEPTED, None, clock.run_ts, clock.close_ts, clock.purge_cutoff,
            inserted, counts.get(H.SUPERSEDED, 0), counts.get(H.DELETED, 0), purged,
            counts.get(H.KEPT, 0) + inserted,
            _later(bound_from, clock.run_ts if inserted else None),
            _later(bound_to, clock.close_ts if closed else None),
        )
        self.store.commit(entry)
        return entry

    def _purged(self, entries: list[LogEntry], cutoff) -> int:
        """Rows the purge at `cutoff` removes from the state of `entries`.
        Rows closed by a run all end at its close time, so their share comes
        from the log; only the imported rows are counted, and only while some
        of them can still be purged."""
        previous = entries[-1].purge_cutoff
        total = 0
        for e in entries:
            if e.status == ACCEPTED and e.close_ts <= cutoff and (previous is None or e.close_ts > previous):
                total += e.superseded + e.deleted
        base = entries[0]
        if base.attempt is not None and base.bound_to is not None and (previous is None or base.bound_to > previous):
            vt = F.col(self.spec.valid_to)
            cond = vt <= ntz(cutoff)
            if previous is not None:
                cond &= vt > ntz(previous)
            total += self.store.rows([base.attempt], (H.CLOSED,)).where(cond).count()
        return total

    # -- reading ---------------------------------------------------------
    def history(self) -> DataFrame:
        return self.store.state().frame()

    def accepted_runs(self) -> list[LogEntry]:
        return [e for e in self.store.entries() if e.status == ACCEPTED]


class HashMatchReplay:
    """Runs applied one after another with the older process's literal hash
    matching (`history.hash_match_run`).  That matching can change closed
    rows, so each accepted run writes the whole next history into its own
    attempt partition, read back by the next run; the log and the
    acceptance rules are those of HistoryReplay."""

    def __init__(self, spark: SparkSession, root: str, spec: HistorySpec = CONTACT_SPEC):
        self.spark = spark
        self.spec = spec
        self.store = VersionStore(spark, root, HISTORY_SCHEMA, spec.valid_to)

    def _write(self, seq: int, rows: DataFrame) -> tuple[str, dict]:
        marked = rows.withColumn(
            "change", F.when(F.col(self.spec.valid_to).isNull(), F.lit(H.KEPT)).otherwise(F.lit(H.CLOSED))
        )
        return self.store.write(seq, marked)

    def history(self) -> DataFrame:
        last = self.store.accepted()[-1]
        return self.store.rows([last.attempt], (H.KEPT, H.CLOSED)).select(*self.spec.history_columns)

    def start(self, base: DataFrame) -> None:
        if self.store.entries():
            return
        attempt, counts = self._write(0, H.fold_copies(base, self.spec).select(*self.spec.history_columns))
        self.store.commit(LogEntry(0, None, attempt, BASE, None, None, None, None, 0, 0, 0, 0,
                                   counts.get(H.KEPT, 0), None, None))

    def replay(self, runs: list[Run], delivered: DataFrame, validation) -> list[LogEntry]:
        spec = self.spec
        entries = self.store.entries()
        judged = {e.run_id for e in entries if e.run_id is not None}
        seq = max(e.seq for e in entries) + 1
        if callable(validation):
            pending = [r.run_id for r in runs if r.run_id not in judged]
            validation = validation(pending) if pending else {}
        for run in runs:
            if run.run_id in judged:
                continue
            clock = run_clock(run.run_ts, spec.gap_minutes, spec.retention_days)
            current = self.history()
            reason = rejection_reason(validation.get(run.run_id))
            if reason is None and H.clock_refusal(*H.bounds(current, spec), clock):
                reason = "clock"
            if reason is not None:
                self.store.commit(LogEntry(seq, run.run_id, None, REJECTED, reason, clock.run_ts, clock.close_ts,
                                           clock.purge_cutoff, 0, 0, 0, 0, 0, None, None))
            else:
                snapshot = prepare(run_snapshot(delivered, run.run_id, run.run_ts, spec), spec)
                attempt, counts = self._write(seq, H.hash_match_run(current, snapshot, clock, spec, has_copies=False))
                self.store.commit(LogEntry(seq, run.run_id, attempt, ACCEPTED, None, clock.run_ts, clock.close_ts,
                                           clock.purge_cutoff, 0, 0, 0, 0, counts.get(H.KEPT, 0), None, None))
            seq += 1
        return self.store.entries()
