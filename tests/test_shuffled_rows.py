"""Whole snapshot rows are shuffled no more often than needed.  All rows are made up here."""

import datetime as dt
from types import SimpleNamespace

from versionmart.config import CONTACT_SPEC as SPEC
from versionmart.operators.snapshot import judge_rows, quarantine, rows_on_time, rows_with_late
from versionmart.plans.replay import HistoryReplay
from versionmart.plans.reports import backfill, column_change_counts, status_transitions
from versionmart.sources.schemas import SNAPSHOT_SCHEMA
from versionmart.sources.tables import Run

RUNS = [Run(1, dt.datetime(2025, 3, 1, 6)), Run(2, dt.datetime(2025, 3, 2, 6))]


def _tables(spark):
    def row(run, key, email):
        values = {"run_id": run.run_id, "entity_id": key, "email": email, "delivered_at": run.run_ts}
        return tuple(values.get(n) for n in SNAPSHOT_SCHEMA.names)

    rows = [row(RUNS[0], 1, "a"), row(RUNS[0], 1, "a"), row(RUNS[0], 2, "b"), row(RUNS[1], 1, "a"), row(RUNS[1], 2, "c")]
    manifest = spark.createDataFrame([(r.run_id, r.run_ts) for r in RUNS], "run_id long, run_ts timestamp_ntz")
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA), manifest


def _plan(rows) -> str:
    return rows._jdf.queryExecution().optimizedPlan().toString()


def test_backfill_folds_repeats_in_its_only_shuffle_of_rows(spark):
    delivered, manifest = _tables(spark)
    valid = {r.run_id: {"snapshot_rows": 2, "null_key_rows": 0, "conflicting_keys": 0} for r in RUNS}
    folder = SimpleNamespace(spark=spark, spec=SPEC, runs=RUNS, validation=valid, repeated_rows=rows_on_time(delivered, manifest, SPEC))
    found = sorted((r.entity_id, r.email, r.valid_to is None) for r in backfill(folder).collect())
    assert found == [(1, "a", True), (2, "b", False), (2, "c", True)]


def test_quarantine_shuffles_short_digests(spark):
    assert "sha2" not in _plan(quarantine(*_tables(spark), SPEC))


def test_column_changes_shuffle_rows_only_of_changed_keys(spark, tmp_path):
    delivered, manifest = _tables(spark)
    replay = HistoryReplay(spark, str(tmp_path), SPEC)
    replay.start(None)
    replay.replay(RUNS, delivered, {r.run_id: {"snapshot_rows": 2, "null_key_rows": 0, "conflicting_keys": 0} for r in RUNS})
    folder = SimpleNamespace(spark=spark, spec=SPEC, repeated_rows=rows_on_time(delivered, manifest, SPEC))
    counts = column_change_counts(replay, folder)
    assert [tuple(r) for r in counts.where("keys_changed > 0").collect()] == [(2, "email", 1, 1)]
    assert "bitmap_construct_agg" in _plan(counts)


def test_late_rows_are_placed_without_shuffling_all_rows_on_time(spark):
    delivered, manifest = _tables(spark)

    def late(run, key, email, hours):
        values = {"run_id": run.run_id, "entity_id": key, "email": email, "delivered_at": run.run_ts + dt.timedelta(hours=hours)}
        return tuple(values.get(n) for n in SNAPSHOT_SCHEMA.names)

    rows = [late(RUNS[0], 1, "x", 1), late(RUNS[0], 3, "y", 1), late(RUNS[0], 3, "z", 2), late(RUNS[1], None, "n", 1)]
    found = rows_with_late(delivered.union(spark.createDataFrame(rows, SNAPSHOT_SCHEMA)), manifest, SPEC)
    assert sorted((r.run_id, r.entity_id, r.email) for r in found.collect()) == [
        (1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (1, 3, "z"), (2, 1, "a"), (2, 2, "c")
    ]
    assert "LeftAnti" not in _plan(found) and "bitmap_construct_agg" in _plan(found)


def test_all_runs_of_a_stream_are_judged_together(spark):
    delivered, manifest = _tables(spark)
    columns = ["run_id", "entity_id", "email", "status"]
    # The last two rows differ only in which value is missing.
    odd = spark.createDataFrame([(2, None, "k", None), (2, 5, "x", None), (2, 5, None, "x")], "run_id long, entity_id long, email string, status string")
    rows = rows_on_time(delivered, manifest, SPEC).unionByName(odd.select(*columns), allowMissingColumns=True)
    counts = {run: [c["snapshot_rows"], c["null_key_rows"], c["conflicting_keys"]] for run, c in judge_rows(rows, SPEC).items()}
    assert counts == {1: [2, 0, 0], 2: [5, 1, 1]}


def test_status_transitions_shuffle_versions_once(spark):
    days = [dt.datetime(2025, 3, d) for d in (1, 1, 2)]
    versions = spark.createDataFrame(
        [(1, "h1", days[0], "A"), (1, "h1", days[1], "A"), (1, "h2", days[2], "B")],
        "entity_id long, hash_key string, valid_from timestamp_ntz, status string",
    )
    found = status_transitions(versions, SPEC)
    assert [tuple(r) for r in found.collect()] == [("A", "B", 1)]
    planned = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert planned.count("Exchange hashpartitioning(") == 2
