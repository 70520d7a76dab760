"""Histories that are continued, compacted, repaired and corrected, against plain Python."""

import datetime as dt
import os
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from test_history_replay import keyed, spark_keyed
from versionmart.config import CONTACT_SPEC
from versionmart.operators.inspect import classify_changes, integrity_issues
from versionmart.operators.repair import clean_timelines, split_same_starts
from versionmart.plans import jobs
from versionmart.plans.context import DataFolder, LateRowsFolder, data_folder
from versionmart.plans.replay import HistoryReplay
from versionmart.plans.reports import backfill, version_changes
from versionmart.plans.stored_history import StoredHistory
from versionmart.sources import store as S
from versionmart.sources.schemas import HISTORY_SCHEMA
from versionmart.sources.tables import SchemaMismatchError, read_snapshot

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def some_runs(inputs: DataFolder, run_ids):
    return [t.where(F.col("run_id").isin(list(run_ids))) for t in (inputs.delivered, inputs.manifest)]


# -- continuing ---------------------------------------------------------------
def judge(history, statuses, snap, runs):
    """Applies the runs without a status by the replay's rules, in plain Python."""
    for run in runs:
        if run["run_id"] in statuses:
            continue
        rows = brute.snapshot_of(snap, run)
        times = [v["valid_from"] for v in history] + [v["valid_to"] for v in history if v["valid_to"]]
        late = run["run_ts"] - MINUTE < max(v["valid_from"] for v in history) or run["run_ts"] <= max(times)
        applied = brute.valid(rows) and not late
        history = brute.apply_run(history, rows, run["run_ts"]) if applied else history
        statuses[run["run_id"]] = "accepted" if applied else "rejected"
    return history


def test_later_calls_apply_new_runs_only(spark, folder, tmp_path):
    snap, stored, runs = brute.load(folder)
    history = list({(v["entity_id"], v["hash_key"], v["valid_from"]): v for v in stored}.values())
    inputs, statuses, place = DataFolder(spark, folder), {}, str(tmp_path)
    ids = [r["run_id"] for r in runs]
    for known in ([i for i in ids[:7] if i != 7003], ids, ids):
        history = judge(history, statuses, snap, [r for r in runs if r["run_id"] in known])
        S._LOG_CACHE.clear()  # as in a new process
        decided = StoredHistory(spark, place).advance(*some_runs(inputs, known), base=inputs.stored_history)
        assert {e.run_id: e.status for e in decided} == statuses
        assert all(e.reason for e in decided if e.status == S.REJECTED)
        assert spark_keyed(StoredHistory(spark, place).versions()) == keyed(history)
    if statuses[7004] == "accepted":
        assert statuses[7003] == "rejected"


# -- compacting ---------------------------------------------------------------
def test_compaction_changes_no_row_and_no_later_run(spark, folder, tmp_path):
    inputs = DataFolder(spark, folder)
    ids = [r.run_id for r in inputs.runs]
    place = str(tmp_path / "compacted")
    history = StoredHistory(spark, place)
    history.advance(*some_runs(inputs, ids[:6]), base=inputs.stored_history)
    before = spark_keyed(history.versions())
    assert len(history.compact()) == 1 and spark_keyed(history.versions()) == before
    assert len(history.compact()) == 2 and spark_keyed(history.versions()) == before
    history.advance(inputs.delivered, inputs.manifest)
    assert spark_keyed(history.versions()) == spark_keyed(jobs.history_replay(spark, folder))


def test_compacted_files_hold_live_rows_by_month(spark, folder):
    found = jobs.history_compaction(spark, folder)
    assert spark_keyed(found.drop("close_month")) == spark_keyed(jobs.history_replay(spark, folder))
    assert found.where("not close_month <=> date_format(valid_to, 'yyyy-MM')").count() == 0
    files = found.inputFiles()
    months = found.select("close_month").distinct().count()
    assert len(files) == months and len({os.path.dirname(f) for f in files}) == months
    root = files[0].split("/data/")[0]
    assert spark.read.parquet(f"{root}/data").count() == found.count()


def test_a_stopped_compaction_leaves_the_history(spark, data_root, tmp_path, monkeypatch):
    inputs = DataFolder(spark, os.path.join(data_root, "sf0.001"))
    history = StoredHistory(spark, str(tmp_path))
    history.advance(*some_runs(inputs, [7001]), base=inputs.stored_history)
    before = spark_keyed(history.versions())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(S.VersionStore, "commit", stop)
        with pytest.raises(RuntimeError):
            history.compact()
    assert spark_keyed(history.versions()) == before
    history.compact()
    assert spark_keyed(history.versions()) == before


# -- repairing ----------------------------------------------------------------
def plain_repair(rows):
    by_key = defaultdict(dict)
    for v in rows:
        at = by_key[v["entity_id"]].get(v["valid_from"])
        if at is None or v["hash_key"] < at["hash_key"]:
            by_key[v["entity_id"]][v["valid_from"]] = v
    out = []
    for versions in by_key.values():
        line = [dict(versions[t]) for t in sorted(versions)]
        for v, after in zip(line, [*line[1:], None]):
            end, following = v["valid_to"], after and after["valid_from"]
            if end is None or end < v["valid_from"] or (following and end >= following):
                v["valid_to"] = max(following - MINUTE, v["valid_from"]) if following else None
        merged = [line[0]]
        for v in line[1:]:
            if v["hash_key"] == merged[-1]["hash_key"] and v["valid_from"] <= merged[-1]["valid_to"] + MINUTE:
                merged[-1]["valid_to"] = v["valid_to"]
            else:
                merged.append(v)
        out += merged
    return out


def test_repaired_history(spark, folder):
    repaired = jobs.history_repair(spark, folder)
    assert spark_keyed(repaired) == keyed(plain_repair(brute.load(folder)[1]))
    assert integrity_issues(repaired, CONTACT_SPEC).count() == 0
    again, lost = split_same_starts(repaired, CONTACT_SPEC)
    assert lost.count() == 0 and spark_keyed(clean_timelines(again, CONTACT_SPEC)) == spark_keyed(repaired)
    issues = integrity_issues(data_folder(spark, folder).stored_history, CONTACT_SPEC)
    assert issues.count() > 0


def test_a_repaired_history_can_go_on(spark, data_root, tmp_path):
    inputs = DataFolder(spark, os.path.join(data_root, "sf0.001"))
    history = StoredHistory(spark, str(tmp_path))
    kept, _ = split_same_starts(inputs.stored_history, CONTACT_SPEC)
    history.advance(inputs.delivered, inputs.manifest, base=clean_timelines(kept, CONTACT_SPEC))
    assert integrity_issues(history.versions(), CONTACT_SPEC).count() == 0


# -- late rows ----------------------------------------------------------------
def test_late_rows_count_where_a_key_has_no_other(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    snap, _, runs = brute.load(folder)
    clock = {r["run_id"]: r["run_ts"] for r in runs}
    on_time = {(r["run_id"], r["entity_id"]) for r in snap if r["run_id"] in clock and r["delivered_at"] <= clock[r["run_id"]]}
    late = defaultdict(list)
    for r in snap:
        at = (r["run_id"], r["entity_id"])
        if r["run_id"] in clock and r["delivered_at"] > clock[r["run_id"]] and r["entity_id"] is not None and at not in on_time:
            late[at].append(r)
    best = [min(x, key=lambda r: (-r["delivered_at"].timestamp(), brute.fingerprint(r))) for x in late.values()]
    assert best
    history, statuses = [], {}
    for run in runs:
        rows = brute.snapshot_of(snap, run)
        times = [t for v in history for t in (v["valid_from"], v["valid_to"]) if t]
        starts = [v["valid_from"] for v in history]
        if not brute.valid(rows) or (times and (run["run_ts"] <= max(times) or run["run_ts"] - MINUTE < max(starts))):
            continue
        rows += [{c: r[c] for c in brute.TRACKED} for r in best if r["run_id"] == run["run_id"]]
        history = brute.apply_run(history, rows, run["run_ts"])
    corrected = jobs.history_late_correction(spark, folder)
    assert spark_keyed(corrected) == keyed(history)
    before = backfill(data_folder(spark, folder))
    changes = version_changes(before, corrected, CONTACT_SPEC)
    assert {"added", "removed", "changed"} >= {r["change"] for r in changes.collect()} and changes.count() > 0
    assert version_changes(corrected, corrected, CONTACT_SPEC).count() == 0


def test_without_late_rows_nothing_is_corrected(spark, data_root, tmp_path):
    source = DataFolder(spark, os.path.join(data_root, "sf0.001"))
    on_time = source.delivered.join(source.manifest.select("run_id", "run_ts"), "run_id").where("delivered_at <= run_ts")
    on_time.select(*source.delivered.columns).write.parquet(f"{tmp_path}/contact_snapshot.parquet")
    source.manifest.write.parquet(f"{tmp_path}/load_run.parquet")
    source.stored_history.write.parquet(f"{tmp_path}/contact_history.parquet")
    corrected, plain = (backfill(kind(spark, str(tmp_path))) for kind in (LateRowsFolder, DataFolder))
    assert spark_keyed(corrected) == spark_keyed(plain)


# -- changes of one snapshot ---------------------------------------------------
def test_changes_of_every_kind(spark):
    day = dt.datetime(2025, 1, 1)
    version = lambda key, h, start=day, end=None: (key, *[None] * 11, start, end, h)
    history = spark.createDataFrame([
        version(1, "a"), version(1, "a"), version(2, "b"), version(2, "c", day + MINUTE), version(3, "d"),
        version(4, "e", day, day + MINUTE), version(5, "f"),
    ], HISTORY_SCHEMA)
    snapshot = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "c"), (2, "x"), (4, "e"), (5, "g"), (None, "n"), (None, "m")], "entity_id long, hash_key string"
    )
    got = {tuple(r) for r in classify_changes(history, snapshot, CONTACT_SPEC).collect()}
    assert got == {
        (1, "unchanged", "a", 1), (2, "unchanged", "c", 2), (2, "changed", "x", 2), (3, "deleted", None, 1),
        (4, "new", "e", 0), (5, "changed", "g", 1), (None, "new", "n", 0), (None, "new", "m", 0),
    }


# -- campaigns -------------------------------------------------------------------
def test_campaign_contacts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    emails = {r["entity_id"]: r["email"] for r in jobs.customer_dimension_upsert(spark, folder).collect()}
    boxes = defaultdict(list)
    for r in jobs.mart_replay(spark, folder).where("valid_to is null").collect():
        box = unicodedata.normalize("NFC", emails[r["entity_id"]] or "").strip().lower()
        if box:
            boxes[box].append(r)
    want = {
        (box, min(r["entity_id"] for r in rows if r["is_marketable"] == 1), len(rows)) for box, rows in boxes.items()
        if any(r["is_marketable"] == 1 for r in rows) and not any(r["is_blacklisted"] == 1 for r in rows)
    }
    assert {tuple(r) for r in jobs.campaign_contacts(spark, folder).collect()} == want and want


# -- inputs ------------------------------------------------------------------------
def test_a_file_without_a_column_is_refused(spark, data_root, tmp_path):
    rows = spark.read.parquet(f"{data_root}/sf0.001/contact_snapshot.parquet").limit(20)
    path = str(tmp_path / "contact_snapshot.parquet")
    rows.write.parquet(path)
    assert read_snapshot(spark, path).count() == 20
    rows.drop("email").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatchError, match="email"):
        read_snapshot(spark, path)


def test_the_stream_reports_runs_without_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    jobs.history_stream(spark, folder)
    root = f"{data_folder(spark, folder).state_root('history-stream')}/history"
    decided = {e.run_id: e.reason for e in HistoryReplay(spark, root).store.entries() if e.run_id}
    assert decided[7013] == "empty" and len(decided) == 13
