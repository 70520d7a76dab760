"""A column that a running history starts to track, against plain Python."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import brute
from versionmart.functions import row_hash
from versionmart.plans import jobs
from versionmart.plans.replay import HistoryReplay
from versionmart.sources import store as S
from versionmart.sources.schemas import SNAPSHOT_SCHEMA
from versionmart.sources.tables import runs_in_order

WIDE = [*brute.TRACKED, "remarks"]
DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 3, 1, 6)


def expected(folder, since_run, monkeypatch):
    """Every run by the replay's rules, the remarks tracked from one run on."""
    snap, stored, runs = brute.load(folder)
    since = next(r["run_ts"] for r in runs if r["run_id"] == since_run)
    history = list({(v["entity_id"], v["hash_key"], v["valid_from"]): v for v in stored}.values())
    joined = False
    for run in runs:
        tracked = WIDE if run["run_ts"] >= since else WIDE[:-1]
        monkeypatch.setattr(brute, "TRACKED", tracked)
        rows = brute.snapshot_of(snap, run)
        starts = [v["valid_from"] for v in history]
        times = starts + [v["valid_to"] for v in history if v["valid_to"]]
        if not brute.valid(rows) or run["run_ts"] - dt.timedelta(minutes=1) < max(starts) or run["run_ts"] <= max(times):
            continue
        if tracked == WIDE and not joined:
            monkeypatch.setattr(brute, "TRACKED", WIDE[:-1])
            history = brute.apply_run(history, rows, run["run_ts"])
            monkeypatch.setattr(brute, "TRACKED", WIDE)
            by_key = {r["entity_id"]: r for r in rows}
            for v in history:
                if v["valid_to"] is None:
                    row = by_key[v["entity_id"]]
                    v.update(remarks=row["remarks"], hash_key=brute.fingerprint(row))
            joined = True
        else:
            history = brute.apply_run(history, rows, run["run_ts"])
    return history


def plain(rows):
    columns = [*WIDE, "valid_from", "valid_to", "hash_key"]
    return sorted((tuple(r.get(c) for c in columns) for r in rows), key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_remarks_are_tracked_from_a_run_on(spark, data_root, name, monkeypatch):
    folder = os.path.join(data_root, name)
    got = jobs.history_add_column(spark, folder)
    assert got.columns == [*WIDE, "valid_from", "valid_to", "hash_key"]
    rows = [r.asDict() for r in got.collect()]
    assert plain(rows) == plain(expected(folder, jobs.REMARKS_RUN, monkeypatch))
    # None of the odd table's runs may be applied.
    assert any(r["remarks"] for r in rows) == (name != "odd")


def test_a_new_column_opens_no_version_by_itself(spark, tmp_path):
    """Made-up records: 1 never changes, 2 gets a new remark later, 3 changes its status on the
    day the column is added, 4 leaves on that day."""
    state = {1: ("a", "x"), 2: ("a", None), 3: ("a", "x"), 4: ("a", "x")}
    days = [state, {**state, 3: ("b", "x")}, {**state, 2: ("a", "new"), 3: ("b", "x")}]
    del days[1][4], days[2][4]
    rows = [
        {"run_id": k, "entity_id": i, "status": s, "remarks": r, "delivered_at": START + k * DAY}
        for k, day in enumerate(days) for i, (s, r) in day.items()
    ]
    delivered = spark.createDataFrame([tuple(r.get(c) for c in SNAPSHOT_SCHEMA.names) for r in rows], SNAPSHOT_SCHEMA)
    manifest = spark.createDataFrame([(k, START + k * DAY) for k in range(3)], "run_id long, run_ts timestamp_ntz")
    runs = runs_in_order(manifest)
    fine = {k: {"snapshot_rows": 1, "null_key_rows": 0, "conflicting_keys": 0} for k in range(3)}

    history = HistoryReplay(spark, str(tmp_path / "history"))
    history.start(None)
    history.replay(runs[:1], delivered, fine)
    for known in (2, 3):
        S._LOG_CACHE.clear()  # as in a new process
        wide = HistoryReplay(spark, str(tmp_path / "history")).tracking(SNAPSHOT_SCHEMA["remarks"], runs[1].run_ts)
        wide.replay(runs[:known], delivered, fine)
    found = {
        (r.entity_id, (r.valid_from - START).days): (r.status, r.remarks, r.valid_to is None)
        for r in wide.history().collect()
    }
    assert found == {
        (1, 0): ("a", "x", True), (2, 0): ("a", None, False), (2, 2): ("a", "new", True),
        (3, 0): ("a", None, False), (3, 1): ("b", "x", True), (4, 0): ("a", None, False),
    }
    last = delivered.where("run_id = 2")
    hashes = {r[0] for r in last.select(row_hash(last, WIDE)).collect()}
    assert {r.hash_key for r in wide.history().where(F.col("valid_to").isNull()).collect()} == hashes
