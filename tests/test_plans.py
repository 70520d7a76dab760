"""Physical plans: one shuffle per history run, no cartesian products or
nested-loop joins, no row-at-a-time Python, and results that do not depend
on the number of shuffle partitions."""

import contextlib
import io
import os
import re

import pytest

from compare import spark_rows
from versionmart.functions.temporal import run_clock
from versionmart.operators import history as H
from versionmart.operators.snapshot import prepare, quarantine, run_snapshot
from versionmart.plans import jobs
from versionmart.plans.context import data_folder, fresh_folder
from versionmart.sources.schemas import HISTORY_COLUMNS


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_history_run_shuffles_once_on_the_key(spark, folder):
    f = data_folder(spark, folder)
    opened = H.open_versions(H.distinct_versions(f.stored_history, f.spec), f.spec).select(*HISTORY_COLUMNS)
    run = f.runs[0]
    snap = prepare(run_snapshot(f.delivered, run.run_id, run.run_ts, f.spec), f.spec)
    text = plan(H.advance(opened, snap, run_clock(run.run_ts), f.spec))
    # The stored copies are folded first (one exchange on the version key);
    # the run itself adds exactly one exchange, on the business key.
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", text)
    assert len(exchanges) == 2
    assert exchanges[-1].startswith("entity_id")
    assert "PushedFilters: [IsNotNull(run_id), IsNotNull(delivered_at), EqualTo(run_id," in text


@pytest.mark.parametrize("name", [
    "history_replay", "history_backfill", "mart_replay", "run_change_summary", "snapshot_diff",
    "active_keys_per_day", "marketable_contacts_per_day", "history_integrity_audit", "history_run_hash_match",
    "foreign_key_audit", "fact_as_of", "returning_keys", "column_change_counts", "quarantine",
])
def test_no_pairing_or_python_rows(spark, folder, name):
    f = data_folder(spark, folder)
    text = plan(quarantine(f.delivered, f.manifest, f.spec) if name == "quarantine" else getattr(jobs, name)(spark, folder))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} plans {bad}"


def test_projection_reaches_the_scan(spark, folder):
    text = plan(jobs.latest_version_per_key(spark, folder))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "email" not in schema and "valid_from" in schema


def test_results_do_not_depend_on_partitions(spark, folder):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            fresh_folder(spark, folder)
            results.append((
                spark_rows(jobs.history_replay(spark, folder)),
                spark_rows(jobs.mart_replay(spark, folder)),
                spark_rows(jobs.build_ping_dimension(spark, folder)),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        fresh_folder(spark, folder)
    assert results[0] == results[1]
