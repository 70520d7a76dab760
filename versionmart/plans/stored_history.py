"""A history that one process after another continues.

Everything a later process needs lies in the history's own folder: the versions, and a
record of each run judged with the decision and its reason.  What the runs were read from
may have changed, moved or gone since.  Each call judges the runs without a record, in
run_ts order and by the replay's rules.  Applied runs are never undone or repeated, so a
run delivered after later ones were applied meets their versions and is refused.

The folder holds one or more stores, of which the one named last in ``_stores`` is in
use.  Compacting writes a new store and then adds its name, so a stop at any point leaves
one complete history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionmart.config import CONTACT_SPEC, HistorySpec
from versionmart.operators.snapshot import validate
from versionmart.plans.replay import HistoryReplay
from versionmart.sources.store import LogEntry, compact_into
from versionmart.sources.tables import runs_in_order

_FIRST = "store-0"


class StoredHistory:
    def __init__(self, spark: SparkSession, place: str, spec: HistorySpec = CONTACT_SPEC):
        self.spark = spark
        self.place = place.rstrip("/")
        self.spec = spec

    def _stores(self) -> list[str]:
        """The folder's stores, the one in use last."""
        path, schema = f"{self.place}/_stores", "at int, name string"
        self.spark.createDataFrame([], schema).write.mode("append").json(path)
        return [_FIRST, *(r["name"] for r in self.spark.read.schema(schema).json(path).orderBy("at").collect())]

    def _replay(self) -> HistoryReplay:
        replay = HistoryReplay(self.spark, f"{self.place}/{self._stores()[-1]}", self.spec)
        replay.store.reread()
        return replay

    def advance(self, delivered: DataFrame, manifest: DataFrame, base: DataFrame | None = None) -> list[LogEntry]:
        """Judges every run of ``manifest`` that has no decision yet, and applies it if it may
        be.  ``delivered`` holds the snapshot rows.  The first call starts from the versions
        in ``base``, or from none; later calls ignore it.  Returns all decisions."""
        replay = self._replay()
        replay.start(base)

        def validation(run_ids: list[int]) -> dict:
            new = F.col("run_id").isin(run_ids)
            return {r["run_id"]: r for r in validate(delivered.where(new), manifest.where(new), self.spec).collect()}

        return [e for e in replay.replay(runs_in_order(manifest), delivered, validation) if e.run_id is not None]

    def versions(self) -> DataFrame:
        """The whole history as it stands."""
        return self._replay().history().select(*self.spec.history_columns)

    def compact(self) -> list[str]:
        """Moves the history to a new store without expired rows and earlier copies.

        Returns the folders of the stores that are no longer in use.  They are left for the
        caller to remove, once no reader that began before can need them.
        """
        stores = self._stores()
        name = f"store-{len(stores)}-{uuid.uuid4().hex[:12]}"
        compact_into(self._replay().store, f"{self.place}/{name}")
        row = self.spark.createDataFrame([(len(stores), name)], "at int, name string")
        row.coalesce(1).write.mode("append").json(f"{self.place}/_stores")
        return [f"{self.place}/{s}" for s in stores]

    def erase(self, keys: DataFrame) -> list[str]:
        """Takes all versions of the keys out of the history.

        ``keys`` has the key column alone.  Returns the folders that still hold them, which no
        reader that begins now needs, for the caller to remove.
        """
        store = self._replay().store
        store.erase(keys)
        return [*store.unused(), *(f"{self.place}/{s}" for s in self._stores()[:-1])]
