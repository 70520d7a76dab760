"""A hand-traced scenario of eight keys over four daily runs.

All rows are made up for the test.  A and B are states that differ in
status; keys 7 and 8 differ only in email.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from versionmart.config import CONTACT_SPEC
from versionmart.functions.temporal import run_clock
from versionmart.operators import history as H
from versionmart.operators.snapshot import prepare
from versionmart.plans import jobs
from versionmart.sources.schemas import HISTORY_SCHEMA, LOAD_RUN_SCHEMA, SNAPSHOT_SCHEMA

T = [dt.datetime(2025, 3, 1, 6, 0) + dt.timedelta(days=d) for d in range(4)]
C = [t - dt.timedelta(minutes=1) for t in T]
A, B = "ACTIVE", "BLOCKED"
X = "x@example.com"
# key: state per day (None = absent); a state is (status, email)
PLAN = {
    1: [(A, X), (A, X), (A, X), (A, X)],
    2: [(A, X), (B, X), (B, X), (B, X)],
    3: [(A, X), (A, X), None, None],
    4: [None, (A, X), (A, X), (A, X)],
    5: [(A, X), (B, X), (A, X), (A, X)],
    6: [(A, X), None, (A, X), (A, X)],
    7: [(A, None), (A, X), (A, X), (A, X)],
    8: [(A, X), (A, X), (A, None), (A, None)],
}


def snapshot_rows():
    rows = []
    for key, states in PLAN.items():
        for d, state in enumerate(states):
            if state is None:
                continue
            status, email = state
            rows.append((100 + d, key, email, status, "0-50m", "mobile", "1", dt.datetime(2024, 11, 15, 3, 0),
                         1, 0, 0, "AC01", 0, T[d] - dt.timedelta(hours=1), "made up for the test"))
    return rows


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="golden-")
    spark.createDataFrame(snapshot_rows(), SNAPSHOT_SCHEMA).write.parquet(f"{path}/contact_snapshot.parquet")
    spark.createDataFrame([], HISTORY_SCHEMA).write.parquet(f"{path}/contact_history.parquet")
    runs = [(100 + d, T[d], "contact_extract", f"file_{d}.parquet", "scheduler", None) for d in range(4)]
    spark.createDataFrame(runs, LOAD_RUN_SCHEMA).write.parquet(f"{path}/load_run.parquet")
    return path


def _order(r):
    return tuple((v is None, v) for v in r)


def versions(df):
    if not isinstance(df, list):
        df = df.collect()
    return sorted(((r.entity_id, r.status, r.email, r.valid_from, r.valid_to) for r in df), key=_order)


EXPECTED = sorted([
    (1, A, X, T[0], None),
    (2, A, X, T[0], C[1]), (2, B, X, T[1], None),
    (3, A, X, T[0], C[2]),
    (4, A, X, T[1], None),
    (5, A, X, T[0], C[1]), (5, B, X, T[1], C[2]), (5, A, X, T[2], None),
    (6, A, X, T[0], C[1]), (6, A, X, T[2], None),
    (7, A, None, T[0], C[1]), (7, A, X, T[1], None),
    (8, A, X, T[0], C[2]), (8, A, None, T[2], None),
], key=_order)


def test_replay_from_empty_history(spark, folder):
    assert versions(jobs.history_replay(spark, folder)) == EXPECTED


def test_backfill(spark, folder):
    assert versions(jobs.history_backfill(spark, folder)) == EXPECTED


def test_customer_dimension(spark, folder):
    got = {r.entity_id: r.email for r in jobs.customer_dimension_upsert(spark, folder).collect()}
    assert got == {1: X, 2: X, 3: X, 4: X, 5: X, 6: X, 7: X, 8: None}


def test_email_changes(spark, folder):
    got = sorted(((r.run_id, r.entity_id, r.old_email, r.new_email) for r in jobs.email_changes(spark, folder).collect()), key=_order)
    assert got == [(101, 7, None, X), (102, 8, X, None)]


def test_fact_follows_history(spark, folder):
    fact = jobs.mart_replay(spark, folder)
    got = sorted(((r.entity_id, r.valid_from, r.valid_to) for r in fact.collect()), key=_order)
    assert got == sorted(((k, vf, vt) for k, _, _, vf, vt in EXPECTED), key=_order)
    closed = fact.where(F.col("valid_to").isNotNull()).collect()
    assert all(r.valid_to_id == int(r.valid_to.strftime("%Y%m%d")) for r in closed)


def test_hash_matching_faults(spark, folder):
    """Literal hash matching closes the returning states of keys 5 and 6."""
    raw = spark.read.parquet(f"{folder}/contact_snapshot.parquet")
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    for d in range(4):
        clock = run_clock(T[d])
        snap = prepare(raw.where(F.col("run_id") == 100 + d).select(*CONTACT_SPEC.tracked), CONTACT_SPEC)
        # The test's four tiny runs are rebuilt from collected rows to keep the plan short.
        history = spark.createDataFrame(H.hash_match_run(history, snap, clock, CONTACT_SPEC).collect(), HISTORY_SCHEMA)
    rows = versions(history)
    assert len(rows) == 16
    assert sum(1 for r in rows if r[4] is None) == 5
    for key in (5, 6):
        mine = [r for r in rows if r[0] == key]
        assert (key, A, X, T[2], C[2]) in mine and (key, A, X, T[3], C[3]) in mine
        assert all(r[4] is not None for r in mine)


def test_hash_matching_replay_job(spark, folder):
    rows = versions(jobs.history_replay_hash_match(spark, folder))
    assert len(rows) == 16 and sum(1 for r in rows if r[4] is None) == 5
    for key in (5, 6):
        assert (key, A, X, T[2], C[2]) in rows and (key, A, X, T[3], C[3]) in rows
