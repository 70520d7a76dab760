"""Streaming jobs: equal to the batch jobs, across restarts and file arrivals."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from versionmart.plans import jobs
from versionmart.plans.context import data_folder
from versionmart.sources.schemas import HISTORY_COLUMNS, SNAPSHOT_ROW_COLUMNS
from versionmart.streaming.history_stream import StreamingHistory
from versionmart.streaming.ingest import Landing, snapshot_stream


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def arrivals(spark, folder):
    """The delivered rows split into one file per delivery day, written in
    delivery order, so that a stream sees them arrive over several batches."""
    path = tempfile.mkdtemp(prefix="arrivals-")
    rows = spark.read.parquet(f"{folder}/contact_snapshot.parquet").withColumn("_day", F.to_date("delivered_at"))
    days = sorted(r._day for r in rows.select("_day").distinct().collect())
    for i, day in enumerate(days):
        target = f"{path}/part-{i:04d}"
        rows.where(F.col("_day") == day).drop("_day").coalesce(1).write.parquet(target)
        stamp = time.time() - 10_000 + i
        for name in os.listdir(target):
            os.utime(os.path.join(target, name), (stamp, stamp))
    return path


def test_ingest_equals_snapshot_read(spark, folder):
    got = spark_rows(jobs.snapshot_ingest_stream(spark, folder))
    assert got == spark_rows(jobs.snapshot_read(spark, folder).select(*SNAPSHOT_ROW_COLUMNS))


def test_history_stream_equals_replay(spark, folder):
    got = spark_rows(jobs.history_stream(spark, folder))
    assert got == spark_rows(jobs.history_replay(spark, folder).select(*HISTORY_COLUMNS))


def test_arrivals_restart_and_quarantine(spark, folder, arrivals):
    f = data_folder(spark, folder)
    root = tempfile.mkdtemp(prefix="stream-state-")
    source = f"{arrivals}/part-*/*.parquet"
    first = StreamingHistory(spark, root, f.manifest, f.runs, f.stored_history, f.spec)
    first.run(snapshot_stream(spark, source, files_per_trigger=2), f"{root}/checkpoint")
    again = StreamingHistory(spark, root, f.manifest, f.runs, f.stored_history, f.spec)
    again.run(snapshot_stream(spark, source, files_per_trigger=2), f"{root}/checkpoint", complete=True)
    want = spark_rows(jobs.history_replay(spark, folder).select(*HISTORY_COLUMNS))
    assert spark_rows(again.history.history().select(*HISTORY_COLUMNS)) == want
    judged = [e.run_id for e in again.history.store.entries() if e.run_id is not None]
    # The last run delivered no rows, so it is refused once all deliveries are in.
    assert len(judged) == len(set(judged)) == len(f.runs)
    quarantined = again.quarantined()
    expected = jobs.snapshot_quarantine(spark, folder).where(F.col("reason").isin("late", "orphan"))
    assert spark_rows(quarantined) == spark_rows(expected)
    landing = Landing(spark, root, f.manifest, f.spec)
    assert spark_rows(landing.snapshot_rows()) == spark_rows(jobs.snapshot_read(spark, folder).select(*SNAPSHOT_ROW_COLUMNS))
