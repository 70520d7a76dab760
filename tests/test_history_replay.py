"""The replayed histories compared with the plain-Python rules, and the laws
that tie the jobs together."""

import os

import pytest
from pyspark.sql import functions as F

import brute
from versionmart.plans import jobs
from versionmart.sources.schemas import HISTORY_COLUMNS


def keyed(rows):
    return sorted(
        (r["entity_id"], r["valid_from"], r["hash_key"], r["valid_to"], r["email"], r["ping_result"]) for r in rows
    )


def spark_keyed(df):
    return keyed([r.asDict() for r in df.collect()])


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_replay_matches_rules(spark, folder):
    expected, _ = brute.replay(folder)
    assert spark_keyed(jobs.history_replay(spark, folder)) == keyed(expected)


def test_half_open_replay_matches_rules(spark, folder):
    expected, _ = brute.replay(folder, gap=0)
    assert spark_keyed(jobs.history_replay_half_open(spark, folder)) == keyed(expected)


def test_single_run_matches_rules(spark, folder):
    snap, hist, runs = brute.load(folder)
    seen = {(v["entity_id"], v["hash_key"], v["valid_from"]): v for v in hist}
    rows = brute.snapshot_of(snap, runs[0])
    expected = brute.apply_run(list(seen.values()), rows, runs[0]["run_ts"])
    assert spark_keyed(jobs.history_run(spark, folder)) == keyed(expected)


def test_backfill_equals_replay_from_empty(spark, folder):
    expected, _ = brute.replay(folder, start_empty=True)
    assert spark_keyed(jobs.history_backfill(spark, folder)) == keyed(expected)


def test_schedule_statuses(spark, folder):
    _, statuses = brute.replay(folder)
    got = {r.run_id: r.status for r in jobs.run_schedule_check(spark, folder).collect()}
    for run_id, status in statuses:
        if status == "refused":
            assert got[run_id] in ("empty", "keyless", "conflicting")
        else:
            assert got[run_id] == status
    assert got[7004] == "clock" and got[7013] == "empty"
    assert got[7008] in ("keyless", "conflicting") and got[7009] in ("keyless", "conflicting")


def test_open_versions_equal_each_snapshot(spark, folder):
    assert jobs.history_snapshot_reconcile(spark, folder).count() == 0


def test_fact_agrees_with_history(spark, folder):
    assert jobs.fact_history_reconcile(spark, folder).count() == 0
    assert jobs.primary_key_audit(spark, folder).count() == 0
    assert jobs.foreign_key_audit(spark, folder).count() == 0


def test_mart_run_is_idempotent(spark, folder):
    from versionmart.plans.jobs import _mart

    first = spark_keyed_fact(jobs.mart_replay(spark, folder))
    _mart(spark, folder).sync()
    assert spark_keyed_fact(jobs.mart_replay(spark, folder)) == first


def spark_keyed_fact(df):
    return sorted(tuple(r) for r in df.select("entity_id", "valid_from", "valid_to", "hash_key", "valid_to_id").collect())


def test_change_feed_reproduces_replay(spark, folder):
    _, hist, _ = brute.load(folder)
    state = {(v["entity_id"], v["valid_from"], v["hash_key"]): v["valid_to"] for v in hist}
    order = {"open": 0, "close": 1, "purge": 2}
    events = sorted(jobs.history_change_feed(spark, folder).collect(), key=lambda e: (e.event_ts, order[e.event]))
    for e in events:
        k = (e.entity_id, e.valid_from, e.hash_key)
        if e.event == "open":
            state[k] = None
        elif e.event == "close":
            state[k] = e.event_ts
        else:
            state.pop(k, None)
    got = sorted((k, v) for k, v in state.items())
    want = sorted(((r.entity_id, r.valid_from, r.hash_key), r.valid_to) for r in jobs.history_replay(spark, folder).collect())
    assert got == want


def test_restore_snapshot_laws(spark, folder):
    out = jobs.history_restore_snapshot(spark, folder)
    assert out.where(~F.col("in_snapshot")).count() == 0
    assert out.count() == out.select("entity_id").distinct().count()


def test_run_summary_counts_add_up(spark, folder):
    rows = jobs.run_change_summary(spark, folder).collect()
    snaps = {r.run_id: r.snapshot_rows for r in jobs.snapshot_validate(spark, folder).collect()}
    for r in rows:
        assert r.open_after == snaps[r.run_id]
        assert r.first_seen + r.repeated_hash <= r.inserted


def test_deleted_sets_match_close_events(spark, folder):
    deleted = jobs.deleted_sets(spark, folder)
    assert deleted.where(F.col("valid_to").isNull()).count() == 0
    summary = {r.run_id: r.closed_deleted for r in jobs.run_change_summary(spark, folder).collect()}
    counts = {r.run_id: r["count"] for r in deleted.groupBy("run_id").count().collect()}
    assert all(counts.get(k, 0) == v for k, v in summary.items())


def test_fused_run_equals_separate_steps(spark, folder):
    from versionmart.functions.temporal import run_clock
    from versionmart.operators import history as H
    from versionmart.operators.snapshot import prepare, run_snapshot
    from versionmart.plans.context import data_folder

    f = data_folder(spark, folder)
    stored = H.distinct_versions(f.stored_history, f.spec)
    opened = H.open_versions(stored, f.spec).select(*HISTORY_COLUMNS)
    run = f.runs[0]
    snap = prepare(run_snapshot(f.delivered, run.run_id, run.run_ts, f.spec), f.spec)
    clock = run_clock(run.run_ts)
    cols = ["entity_id", "valid_from", "hash_key", "valid_to", "change"]
    fused = sorted(tuple(r) for r in H.advance(opened, snap, clock, f.spec).select(*cols).collect())
    steps = sorted(tuple(r) for r in H.apply_run_stepwise(opened, snap, clock, f.spec).select(*cols).collect())
    assert fused == steps


def test_hash_matching_replay_first_run(spark, folder):
    """After the first run, the hash-matching replay equals the one-run job."""
    from versionmart.plans.context import data_folder
    from versionmart.plans.replay import HashMatchReplay

    f = data_folder(spark, folder)
    replay = HashMatchReplay(spark, f.state_root("hash-match-first"), f.spec)
    replay.start(f.stored_history)
    replay.replay(f.runs[:1], f.delivered, f.validation)
    assert spark_keyed(replay.history()) == spark_keyed(jobs.history_run_hash_match(spark, folder))
    assert jobs.history_replay_hash_match(spark, folder).count() > 0
