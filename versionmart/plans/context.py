"""The inputs of a data folder and the state folders of the jobs over it."""

from __future__ import annotations

import hashlib
import json
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionmart.config import CONTACT_SPEC, HistorySpec
from versionmart.operators.snapshot import rows_on_time, rows_with_late, snapshot_rows, validate
from versionmart.sources.tables import manifest_frame, read_history, read_manifest, read_snapshot
from versionmart.sources.workdir import work_root

SNAPSHOT_TABLE = "contact_snapshot.parquet"
HISTORY_TABLE = "contact_history.parquet"
MANIFEST_TABLE = "load_run.parquet"


class DataFolder:
    """Lazily read inputs of one folder holding the snapshot, the stored
    history and the load-run manifest."""

    def __init__(self, spark: SparkSession, folder: str, spec: HistorySpec = CONTACT_SPEC, tag: str = ""):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.spec = spec
        self.tag = tag or f"fresh-{uuid.uuid4().hex}"

    @cached_property
    def delivered(self) -> DataFrame:
        return read_snapshot(self.spark, f"{self.folder}/{SNAPSHOT_TABLE}")

    @cached_property
    def stored_history(self) -> DataFrame:
        return read_history(self.spark, f"{self.folder}/{HISTORY_TABLE}")

    @cached_property
    def manifest(self) -> DataFrame:
        return manifest_frame(self.spark, f"{self.folder}/{MANIFEST_TABLE}")

    @cached_property
    def runs(self):
        return read_manifest(self.spark, f"{self.folder}/{MANIFEST_TABLE}")

    def run(self, run_id: int):
        return next(r for r in self.runs if r.run_id == run_id)

    @cached_property
    def snapshots(self) -> DataFrame:
        return snapshot_rows(self.delivered, self.manifest, self.spec)

    @cached_property
    def repeated_rows(self) -> DataFrame:
        """The snapshots' rows with their repeats, for callers that fold them later."""
        return rows_on_time(self.delivered, self.manifest, self.spec)

    @cached_property
    def validation_frame(self) -> DataFrame:
        return validate(self.delivered, self.manifest, self.spec)

    @cached_property
    def validation(self) -> dict:
        return {r["run_id"]: r for r in self.validation_frame.collect()}

    def validation_of(self, run_ids: list[int]) -> dict:
        """Validation of the given runs only, in one job filtered on run_id
        (partition pruning when the delivered table is partitioned by run),
        so a daily replay validates the new run rather than every snapshot
        ever delivered.  Results are kept for the session."""
        if "validation" in self.__dict__:
            return {k: v for k, v in self.validation.items() if k in set(run_ids)}
        known = self.__dict__.setdefault("_validated", {})
        missing = [r for r in run_ids if r not in known]
        if missing:
            delivered = self.delivered.where(F.col("run_id").isin(missing))
            manifest = self.manifest.where(F.col("run_id").isin(missing))
            for row in validate(delivered, manifest, self.spec).collect():
                known[row["run_id"]] = row
        return {r: known[r] for r in run_ids if r in known}

    def state_root(self, name: str) -> str:
        """The state folder of one job over this data folder, under the
        session's checkpoint folder."""
        return f"{_state_home(self.spark, self.folder, self.spec)}/{self.tag}/{name}"


class LateRowsFolder(DataFolder):
    """The same inputs, with late rows in the snapshots of runs that lack their keys.  Whether a
    run may be applied is still judged by the rows that came on time."""

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.repeated_rows.distinct()

    @cached_property
    def repeated_rows(self) -> DataFrame:
        return rows_with_late(self.delivered, self.manifest, self.spec)


#: Part of every state folder's name; raise it when the stored layout changes.
STATE_LAYOUT = 4

_FOLDERS: dict[tuple[str, str], tuple[set, DataFolder]] = {}


def _state_home(spark: SparkSession, folder: str, spec: HistorySpec) -> str:
    digest = hashlib.sha1(json.dumps([STATE_LAYOUT, folder, repr(spec)]).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/versionmart/{digest}"


def _inputs(spark: SparkSession, folder: str) -> set[tuple[str, ...]]:
    """What the state is built from: the files of the snapshots and of the
    stored history, and the listed runs."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        .load([f"{folder}/{SNAPSHOT_TABLE}", f"{folder}/{HISTORY_TABLE}"])
        .select("path", F.col("length").cast("string"), F.col("modificationTime").cast("string"))
    )
    runs = read_manifest(spark, f"{folder}/{MANIFEST_TABLE}")
    return {tuple(r) for r in files.collect()} | {("run", str(r.run_id), str(r.run_ts)) for r in runs}


def fresh_folder(spark: SparkSession, folder: str) -> DataFolder:
    """Starts the jobs over a folder from scratch in this session: new state
    folders (the old ones are left as they are) and a new plan of the runs."""
    folder = folder.rstrip("/")
    made = DataFolder(spark, folder)
    _FOLDERS[spark.sparkContext.applicationId, folder] = (_inputs(spark, folder), made)
    return made


def data_folder(spark: SparkSession, folder: str) -> DataFolder:
    """The inputs of a folder as they are now, with the jobs' earlier state.

    The inputs that a state was built from are recorded beside it.  While files
    and runs are only added, later calls and later processes go on from that
    state; when one has changed or vanished, the jobs start afresh."""
    folder = folder.rstrip("/")
    key = (spark.sparkContext.applicationId, folder)
    now = _inputs(spark, folder)
    if key in _FOLDERS:
        seen, known = _FOLDERS[key]
        if seen == now:
            return known
        tag = known.tag if seen <= now else ""
    else:
        tag = ""
    home = f"{_state_home(spark, folder, CONTACT_SPEC)}/inputs"
    schema = "tag string, at long, item array<string>"
    spark.createDataFrame([], schema).write.mode("append").parquet(home)
    records = spark.read.schema(schema).parquet(home)
    if not tag and key not in _FOLDERS:
        built: dict[tuple[int, str], set] = {}
        for r in records.collect():
            built.setdefault((r["at"], r["tag"]), set()).add(tuple(r["item"]))
        if built and built[max(built)] <= now:
            tag = max(built)[1]
    made = DataFolder(spark, folder, tag=tag)
    at = (records.agg(F.max("at")).first()[0] or 0) + 1
    spark.createDataFrame([(made.tag, at, list(i)) for i in sorted(now)], schema).coalesce(1).write.mode("append").parquet(home)
    _FOLDERS[key] = (now, made)
    return made
