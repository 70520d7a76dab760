"""The history chains the jobs work from.

legacy: the stored history, advanced by every manifest run.
initial: an empty history, whose first accepted run is the first load.
Both are resumable replays kept under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from versionmart.plans.context import DataFolder
from versionmart.plans.replay import HistoryReplay
from versionmart.sources.store import LogEntry


def legacy_chain(folder: DataFolder, gap_minutes: int = 1, runs: int | None = None) -> HistoryReplay:
    spec = folder.spec.with_gap(gap_minutes)
    replay = HistoryReplay(folder.spark, folder.state_root(f"legacy-gap{gap_minutes}"), spec)
    replay.start(folder.stored_history)
    planned = folder.runs if runs is None else folder.runs[:runs]
    replay.replay(planned, folder.delivered, folder.validation_of)
    return replay


def chain_with_column(folder: DataFolder, column: T.StructField, since: dt.datetime) -> HistoryReplay:
    """The stored history advanced by every manifest run, with one more delivered
    column tracked from ``since`` on.  Its state is its own."""
    spec = replace(folder.spec, tracked=(*folder.spec.tracked, column.name))
    wide = DataFolder(folder.spark, folder.folder, spec, folder.tag)
    narrow = HistoryReplay(folder.spark, wide.state_root(f"legacy-from-{since:%Y%m%dT%H%M%S}"), folder.spec)
    narrow.start(folder.stored_history)
    if not narrow.applied_since(since):
        narrow.replay([r for r in folder.runs if r.run_ts < since], folder.delivered, folder.validation_of)
    replay = narrow.tracking(column, since)
    replay.replay(folder.runs, folder.delivered, wide.validation_of)
    return replay


def initial_chain(folder: DataFolder, runs: int | None = None, accepted: int | None = None) -> HistoryReplay:
    replay = HistoryReplay(folder.spark, folder.state_root("initial"), folder.spec)
    replay.start(None)
    planned = folder.runs if runs is None else folder.runs[:runs]
    replay.replay(planned, folder.delivered, folder.validation_of, accepted)
    return replay


def entry_for(replay: HistoryReplay, run_id: int) -> LogEntry:
    return next(e for e in replay.store.entries() if e.run_id == run_id)


def history_after(replay: HistoryReplay, run_id: int) -> DataFrame:
    """The history as it stood after the given run was judged (unchanged by a
    refused run)."""
    entry = entry_for(replay, run_id)
    accepted = [e for e in replay.store.accepted() if e.seq <= entry.seq]
    from versionmart.sources.store import StoreState

    return StoreState(replay.store, accepted).frame()
