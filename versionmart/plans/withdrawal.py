"""Withdrawing runs that were applied by mistake.

History and mart are written anew, into another folder, from what they held before the
first withdrawn run; the later runs are then judged again.  The old ones stay as they are
until the caller goes over to the new ones, so a stop half-way changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from versionmart.plans.mart_chain import DIM_SCHEMAS, Mart
from versionmart.plans.replay import HistoryReplay
from versionmart.sources.store import ACCEPTED, MERGED, REJECTED, LogEntry, compact_into
from versionmart.sources.tables import Run

WITHDRAWN = "withdrawn"


def withdraw(run_ids: set[int], mart: Mart, runs: list[Run], delivered: DataFrame, validation: Callable[[list[int]], dict],
             place: str) -> tuple[Mart, dict[int, str]]:
    """The mart, and the history that it follows, as if the runs had never been delivered.

    The withdrawal is recorded in the new history's log, so later replays pass the runs over
    although their rows are still delivered.  Withdrawing them again returns the mart as it
    is.  ``place`` is a new folder.  Returns also each other run whose decision changed, with
    the new one.  A run that was merged into a compacted history can't be withdrawn.
    """
    store = mart.history.store
    judged = {e.run_id: e for e in store.entries() if e.run_id is not None}
    gone = {r for r, e in judged.items() if e.reason == WITHDRAWN}
    if run_ids <= gone:
        return mart, {}
    first = min(judged[r].seq for r in run_ids - gone)
    if any(judged[r].status == MERGED for r in run_ids):
        raise ValueError("a run that was merged into a compacted history can't be withdrawn")
    history = HistoryReplay(mart.spark, f"{place}/history", mart.history.spec, mart.history.check_close)
    made = Mart(mart.spark, f"{place}/mart", history, mart.sentinel)
    earlier = [e for e in mart.fact_store.accepted() if e.seq < first]
    if earlier:
        compact_into(store, history.store.root, before=first)
        facts = compact_into(mart.fact_store, made.fact_store.root, before=first)
        mart.stored_customers([earlier[-1].attempt]).drop("attempt").write.partitionBy("changed").parquet(
            f"{made.root}/customer/attempt={facts.accepted()[-1].attempt}"
        )
        for name in DIM_SCHEMAS:
            mart.dim(name).write.parquet(f"{made.root}/dims/{name}")
    else:
        history.start(None)
    last = history.store.state().last
    known = {e.run_id for e in history.store.entries()}
    for k, run_id in enumerate(sorted((gone | run_ids) - known), 1):
        old = judged[run_id]
        history.store.commit(LogEntry(last.seq + k, run_id, None, REJECTED, WITHDRAWN, old.run_ts, old.close_ts, old.purge_cutoff,
                                      0, 0, 0, 0, last.open_after, last.bound_from, last.bound_to))
    history.replay(runs, delivered, validation)
    made.sync()
    applied = {e.run_id: e.status in (ACCEPTED, MERGED) for e in history.store.entries()}
    changed = {r for r, e in judged.items() if r not in gone | run_ids and applied.get(r) != (e.status in (ACCEPTED, MERGED))}
    return made, {r: ACCEPTED if applied.get(r) else REJECTED for r in sorted(changed)}
