"""Keeping the history current from a stream of delivered snapshot rows.

Rows land as in Landing.  A run can be applied once the stream has
delivered a row after its clock: rows arrive in delivery order, so no
on-time row of that run can still come.  Ready runs are applied in run_ts
order with the replay's rules (validation, clock check, all or nothing, a
log record per judged run), so a restart neither loses nor repeats a run.
A run that nothing has been delivered for yet waits, so rows that come with a
later call are never refused.  A caller who knows that all listed runs have been delivered says
so; the newest ones are then judged too, and refused as empty if they have no rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionmart.config import CONTACT_SPEC, HistorySpec
from versionmart.operators.snapshot import judge_rows
from versionmart.plans.replay import HistoryReplay
from versionmart.sources.tables import Run
from versionmart.streaming.ingest import Landing


class StreamingHistory(Landing):
    def __init__(self, spark: SparkSession, root: str, manifest: DataFrame, runs: list[Run], base: DataFrame | None,
                 spec: HistorySpec = CONTACT_SPEC):
        super().__init__(spark, root, manifest, spec)
        self.runs = runs
        self.history = HistoryReplay(spark, f"{self.root}/history", spec)
        self.history.start(base)

    def _rows(self, run: Run) -> DataFrame:
        return self.snapshot_rows().where(F.col("run_id") == F.lit(run.run_id))

    def apply_ready(self, upto: dt.datetime) -> None:
        """Applies, in order, every run not yet judged whose clock lies
        before `upto`."""
        ready = [r for r in self.runs if r.run_ts < upto]
        new = [r.run_id for r in ready if not self._judged(r)]
        validation = judge_rows(self.snapshot_rows().where(F.col("run_id").isin(new)), self.spec) if new else {}
        self.history.replay(ready, self._rows, validation)

    def _judged(self, run: Run) -> bool:
        return any(e.run_id == run.run_id for e in self.history.store.entries())

    def after_batch(self, batch_id: int) -> None:
        if self.latest_delivery is not None:
            self.apply_ready(self.latest_delivery)

    def run(self, stream: DataFrame, checkpoint: str, complete: bool = False) -> None:
        super().run(stream, checkpoint)
        if complete and self.runs:
            self.apply_ready(max(r.run_ts for r in self.runs) + dt.timedelta(microseconds=1))
