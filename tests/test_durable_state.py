"""State that goes on from call to call and from process to process."""

import datetime as dt
import os
import subprocess
import sys

import pytest

from versionmart.plans import jobs
from versionmart.plans.context import data_folder
from versionmart.sources import store as S
from versionmart.sources.schemas import HISTORY_SCHEMA
from versionmart.sources.tables import SchemaMismatchError, read_snapshot

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
READ = """
import sys
from pyspark.sql import SparkSession
from versionmart.plans import chains, context
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
replay = chains.legacy_chain(context.data_folder(spark, sys.argv[1]))
print("ATTEMPTS", *(e.attempt for e in replay.store.entries()))
"""


@pytest.fixture
def growing(spark, data_root, tmp_path):
    """A copy of the small tables that holds the first runs, and a way to add others."""
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/contact_history.parquet").write.parquet(str(tmp_path / "contact_history.parquet"))

    def deliver(runs):
        for table in ("contact_snapshot", "load_run"):
            rows = spark.read.parquet(f"{source}/{table}.parquet").where(f"run_id in ({', '.join(map(str, runs))})")
            rows.coalesce(1).write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))

    deliver([7001, 7002])
    return str(tmp_path), deliver


def rows(df):
    return sorted(map(str, df.collect()))


def test_added_runs_are_applied_in_the_same_session(spark, data_root, growing):
    folder, deliver = growing
    jobs.history_replay(spark, folder).count()
    jobs.history_stream(spark, folder).count()
    first = data_folder(spark, folder).tag
    deliver(range(7003, 7014))
    want = rows(jobs.history_replay(spark, f"{data_root}/sf0.001"))
    assert rows(jobs.history_replay(spark, folder)) == want and data_folder(spark, folder).tag == first
    assert rows(jobs.history_stream(spark, folder)) == want


def test_a_second_process_goes_on(growing, tmp_path_factory):
    folder, deliver = growing
    state = str(tmp_path_factory.mktemp("state"))

    def attempts():
        done = subprocess.run([sys.executable, "-c", READ, folder, state], cwd=REPO, capture_output=True, text=True, timeout=300)
        return next(x for x in done.stdout.splitlines() if x.startswith("ATTEMPTS")).split()[1:]

    before = attempts()
    deliver([7003])
    after = attempts()
    assert after[: len(before)] == before and len(after) == len(before) + 1


def test_the_log_keeps_microseconds_and_missing_data_fails(spark, tmp_path):
    store = S.VersionStore(spark, str(tmp_path), HISTORY_SCHEMA)
    at = dt.datetime(2025, 3, 1, 6, 0, 0, 123456)
    store.commit(S.LogEntry(0, 1, "gone", S.ACCEPTED, None, at, at, at, 0, 0, 0, 0, 0, at, at))
    S._LOG_CACHE.clear()
    assert store.entries()[0].purge_cutoff == at
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        store.rows(["gone"], ("kept",)).count()


def test_every_file_must_have_the_declared_types(spark, growing):
    folder, _ = growing
    path = f"{folder}/contact_snapshot.parquet"
    spark.read.parquet(path).selectExpr("* except (is_public)", "cast(is_public as string) is_public").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_snapshot(spark, path)
