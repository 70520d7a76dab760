"""Named jobs over a data folder holding contact_snapshot, contact_history and
load_run.  Each takes (spark, folder) and returns a DataFrame.

Jobs that need a replayed history share it: the replays and the mart are
resumable stores under the session's checkpoint folder, so the first job in a
session builds them and later jobs read the committed state.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionmart.functions import date_key, run_clock
from versionmart.functions import row_hash as _row_hash
from versionmart.functions import row_hash_safe as _row_hash_safe
from versionmart.operators import dimensions as D
from versionmart.operators import history as H
from versionmart.operators import inspect as I
from versionmart.operators import profile as P
from versionmart.operators import snapshot as S
from versionmart.operators.mart import build_fact
from versionmart.operators.repair import clean_timelines, split_same_starts
from versionmart.plans import chains
from versionmart.plans import reports as R
from versionmart.plans.context import DataFolder, LateRowsFolder, data_folder
from versionmart.plans.mart_chain import Mart
from versionmart.plans.replay import HistoryReplay
from versionmart.plans.withdrawal import withdraw
from versionmart.sources.schemas import FACT_COLUMNS, HISTORY_COLUMNS, SNAPSHOT_SCHEMA
from versionmart.sources.store import ACCEPTED, CLOSE_MONTH, compact_into

# Defaults of the point-in-time and calendar reports.
AS_OF_INSTANT = dt.datetime(2025, 1, 15, 12, 0, 0)
FACT_AS_OF_INSTANT = dt.datetime(2025, 3, 6, 12, 0, 0)
ACTIVE_DAYS = (dt.date(2023, 10, 1), dt.date(2026, 3, 3))
MARKETABLE_DAYS = (20250301, 20260303)
RESTORE_RUN = 7005
WITHDRAWN_RUN = 7003
#: The first run whose remarks are tracked.
REMARKS_RUN = 7010


# -- snapshots ---------------------------------------------------------------
def snapshot_read(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's snapshot: on-time rows of manifest runs, repeats once,
    tracked values as delivered."""
    return data_folder(spark, folder).snapshots


def snapshot_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: delivered, late, repeated, keyless and conflicting rows, and
    whether the snapshot may be applied."""
    return data_folder(spark, folder).validation_frame


def snapshot_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows left out of their run's snapshot or making it invalid, as
    written to a new folder beside the snapshots of the accepted runs."""
    f = data_folder(spark, folder)
    place = f.state_root(f"snapshots-{uuid.uuid4().hex}")
    S.write_snapshots(f.delivered, f.manifest, f.spec, place)
    return spark.read.parquet(f"{place}/quarantine")


def row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Row fingerprint of every snapshot row, as change detection compares."""
    f = data_folder(spark, folder)
    rows = f.snapshots
    return rows.select("run_id", "entity_id", _row_hash(rows, f.spec.tracked).alias("hash_key"))


def row_hash_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Injective fingerprint of every snapshot row."""
    f = data_folder(spark, folder)
    rows = f.snapshots
    return rows.select("run_id", "entity_id", _row_hash_safe(rows, f.spec.tracked).alias("hash_key"))


def ping_result_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw ping_result text, its parsed number and its delivered rows."""
    return P.ping_result_parse(data_folder(spark, folder).delivered)


def snapshot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and tracked column: NULLs, distinct values, most frequent value."""
    f = data_folder(spark, folder)
    return P.column_profile(f.snapshots, f.spec)


def approx_distinct_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: estimated distinct emails, ping pairs and address classes."""
    f = data_folder(spark, folder)
    return P.approx_distinct_per_run(f.snapshots, f.spec)


# -- the stored history ------------------------------------------------------
def current_versions(spark: SparkSession, folder: str) -> DataFrame:
    f = data_folder(spark, folder)
    return I.current_versions(f.stored_history, f.spec).select(*HISTORY_COLUMNS)


def versions_opened_on(spark: SparkSession, folder: str) -> DataFrame:
    """Open versions opened on the day of the latest stored valid_from."""
    f = data_folder(spark, folder)
    day = I.latest_day(f.stored_history, f.spec)
    return I.versions_opened_on(f.stored_history, day, f.spec).select(*HISTORY_COLUMNS)


def latest_version_per_key(spark: SparkSession, folder: str) -> DataFrame:
    f = data_folder(spark, folder)
    return I.latest_version_per_key(f.stored_history, f.spec)


def history_purge(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history purged with the first run's retention cutoff."""
    f = data_folder(spark, folder)
    clock = run_clock(f.runs[0].run_ts, f.spec.gap_minutes, f.spec.retention_days)
    return H.purge(H.distinct_versions(f.stored_history, f.spec), clock.purge_cutoff, f.spec).select(*HISTORY_COLUMNS)


def history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    f = data_folder(spark, folder)
    return I.as_of(f.stored_history, AS_OF_INSTANT, f.spec).select(*HISTORY_COLUMNS)


def superseded_versions(spark: SparkSession, folder: str) -> DataFrame:
    f = data_folder(spark, folder)
    return I.superseded_open_versions(f.stored_history, f.spec)


def versions_per_key_histogram(spark: SparkSession, folder: str) -> DataFrame:
    f = data_folder(spark, folder)
    return I.versions_per_key_histogram(f.stored_history, f.spec)


def history_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    f = data_folder(spark, folder)
    return I.integrity_issues(f.stored_history, f.spec)


def history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history with one clean timeline for each key.

    It is written to a store of its own that runs can go on from, all or nothing;
    versions that lose to another with the same start are set aside beside it."""
    f = data_folder(spark, folder)
    place = f.state_root(f"repaired-{uuid.uuid4().hex}")
    kept, lost = split_same_starts(f.stored_history, f.spec)
    lost.write.parquet(f"{place}/set_aside")
    repaired = HistoryReplay(spark, f"{place}/history", f.spec)
    repaired.start(clean_timelines(kept, f.spec))
    return repaired.history().select(*HISTORY_COLUMNS)


def _first_snapshot(f: DataFolder) -> DataFrame:
    run = f.runs[0]
    return S.prepare(S.run_snapshot(f.delivered, run.run_id, run.run_ts, f.spec), f.spec)


def change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot row of the first run, and each key that left, classified against the
    stored open versions.  Whether the run may be applied is not asked here."""
    f = data_folder(spark, folder)
    return I.classify_changes(f.stored_history, _first_snapshot(f), f.spec)


# -- history runs ------------------------------------------------------------
def history_init(spark: SparkSession, folder: str) -> DataFrame:
    """First load: the first run's validated snapshot as open versions
    (no rows when the snapshot is refused)."""
    f = data_folder(spark, folder)
    first = f.runs[0]
    replay = chains.initial_chain(f, runs=1)
    entry = chains.entry_for(replay, first.run_id)
    out = chains.history_after(replay, first.run_id).select(*HISTORY_COLUMNS)
    return out if entry.status == ACCEPTED else out.limit(0)


def history_run(spark: SparkSession, folder: str) -> DataFrame:
    """The first manifest run applied to the stored history."""
    f = data_folder(spark, folder)
    replay = chains.legacy_chain(f, runs=1)
    return chains.history_after(replay, f.runs[0].run_id).select(*HISTORY_COLUMNS)


def history_run_hash_match(spark: SparkSession, folder: str) -> DataFrame:
    """The first run with the older process's literal hash matching."""
    f = data_folder(spark, folder)
    run = f.runs[0]
    clock = run_clock(run.run_ts, f.spec.gap_minutes, f.spec.retention_days)
    if S.rejection_reason(f.validation_of([run.run_id]).get(run.run_id)) is not None:
        return H.distinct_versions(f.stored_history, f.spec).select(*HISTORY_COLUMNS)
    vf, vt = H.bounds(f.stored_history, f.spec)
    if H.clock_refusal(vf, vt, clock):
        return H.distinct_versions(f.stored_history, f.spec).select(*HISTORY_COLUMNS)
    return H.hash_match_run(f.stored_history, _first_snapshot(f), clock, f.spec).select(*HISTORY_COLUMNS)


def history_replay_hash_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every manifest run applied to the stored history with the older
    process's literal hash matching, to reproduce the history it would
    have written."""
    from versionmart.plans.replay import HashMatchReplay

    f = data_folder(spark, folder)
    replay = HashMatchReplay(spark, f.state_root("hash-match"), f.spec)
    replay.start(f.stored_history)
    replay.replay(f.runs, f.delivered, f.validation_of)
    return replay.history()


def match_mode_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that literal hash matching and version matching disagree on."""
    diff = I.row_differences(
        history_run_hash_match(spark, folder), history_run(spark, folder), HISTORY_COLUMNS, "hash_only", "version_only"
    )
    return diff.select("entity_id", "valid_from", "valid_to", "hash_key", "side")


def history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every manifest run applied in run_ts order to the stored history."""
    return chains.legacy_chain(data_folder(spark, folder)).history().select(*HISTORY_COLUMNS)


def history_replay_half_open(spark: SparkSession, folder: str) -> DataFrame:
    """The replay with zero gap: versions end where their successor starts."""
    return chains.legacy_chain(data_folder(spark, folder), gap_minutes=0).history().select(*HISTORY_COLUMNS)


def history_add_column(spark: SparkSession, folder: str) -> DataFrame:
    """The replay with the delivered remarks tracked from one run on.

    The day the column is added opens no version because of it; from the next run on, a
    changed remark opens one like any other change."""
    f = data_folder(spark, folder)
    since = f.run(REMARKS_RUN).run_ts
    return chains.chain_with_column(f, SNAPSHOT_SCHEMA["remarks"], since).history()


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history of all accepted runs, from the snapshots in one pass."""
    return R.backfill(data_folder(spark, folder)).select(*HISTORY_COLUMNS)


def history_late_correction(spark: SparkSession, folder: str) -> DataFrame:
    """The history of all accepted runs as it would be had late rows come on time.

    A late row counts where its key has no row on time in that run.  The versions that
    were added, removed or given another end are written beside the history."""
    f = data_folder(spark, folder)
    place = f.state_root(f"late-correction-{uuid.uuid4().hex}")
    completed = LateRowsFolder(spark, folder, f.spec)
    completed.validation = f.validation
    R.backfill(completed).write.parquet(f"{place}/history")
    corrected = spark.read.parquet(f"{place}/history").select(*HISTORY_COLUMNS)
    R.version_changes(R.backfill(f), corrected, f.spec).write.parquet(f"{place}/changes")
    return corrected


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The replayed history in a compacted store of its own: every row in its files, with the
    month in which it closed."""
    f, replay = _legacy(spark, folder)
    store = compact_into(replay.store, f.state_root(f"compacted-{replay.store.entries()[-1].seq}"))
    return store.rows([store.state().last.attempt], H.OPEN_CHANGES + H.CLOSED_CHANGES).select(*HISTORY_COLUMNS, CLOSE_MONTH)


def run_schedule_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's clock values and whether the replay applied it, and why not."""
    replay = chains.legacy_chain(data_folder(spark, folder))
    rows, prev = [], None
    for e in replay.store.entries():
        if e.run_id is None:
            continue
        rows.append((e.run_id, e.run_ts, "accepted" if e.status == ACCEPTED else e.reason, prev))
        if e.status == ACCEPTED:
            prev = e.run_id
    frame = spark.createDataFrame(rows, "run_id bigint, run_ts timestamp_ntz, status string, prev_accepted_run bigint")
    return frame.select(
        "run_id",
        "run_ts",
        (F.col("run_ts") - F.expr("INTERVAL 1 MINUTE")).alias("close_ts"),
        F.to_date("run_ts").alias("run_day"),
        (F.col("run_ts") - F.expr("INTERVAL 365 DAYS")).alias("purge_cutoff"),
        "status",
        "prev_accepted_run",
    )


# -- reports over the replay -------------------------------------------------
def _legacy(spark, folder):
    f = data_folder(spark, folder)
    return f, chains.legacy_chain(f)


def deleted_sets(spark: SparkSession, folder: str) -> DataFrame:
    _, replay = _legacy(spark, folder)
    return R.deleted_sets(replay)


def run_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    _, replay = _legacy(spark, folder)
    return R.change_summary(replay)


def history_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    _, replay = _legacy(spark, folder)
    return R.change_feed(replay)


def column_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    f, replay = _legacy(spark, folder)
    return R.column_change_counts(replay, f)


def flag_transitions(spark: SparkSession, folder: str) -> DataFrame:
    f, replay = _legacy(spark, folder)
    return R.flag_transitions(replay, f)


def history_snapshot_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    f, replay = _legacy(spark, folder)
    return R.snapshot_reconcile(replay, f)


def reverted_states(spark: SparkSession, folder: str) -> DataFrame:
    f, replay = _legacy(spark, folder)
    return R.reverted_states(replay.history(), f.spec)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    f, replay = _legacy(spark, folder)
    return R.status_transitions(replay.history(), f.spec)


def active_keys_per_day(spark: SparkSession, folder: str) -> DataFrame:
    f, replay = _legacy(spark, folder)
    return R.active_keys_per_day(replay.history(), f.spec, *ACTIVE_DAYS)


def ping_permission_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each phone ping with the flags in force when it was made.

    A ping counts however it was recorded: by a late row, a refused run or the stored
    history.  Versions that have expired since still tell what was in force."""
    f, replay = _legacy(spark, folder)
    recorded = [t.select("entity_id", "ping_ts") for t in (f.delivered, f.stored_history)]
    pings = recorded[0].union(recorded[1]).dropna().distinct()
    state = replay.store.state()
    closed = replay.store.rows([e.attempt for e in state.entries], H.CLOSED_CHANGES)
    versions = state.open_rows().unionByName(closed)
    return I.versions_in_force(pings, versions, "ping_ts", ["is_marketable", "is_blacklisted"], f.spec)


def version_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    f, replay = _legacy(spark, folder)
    return R.duration_quantiles(replay.history(), f.spec)


def history_restore_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Versions valid at a past run's clock, checked against its snapshot."""
    f, replay = _legacy(spark, folder)
    run = f.run(RESTORE_RUN)
    snap = S.prepare(S.run_snapshot(f.delivered, run.run_id, run.run_ts, f.spec), f.spec)
    return R.restore_snapshot(replay.history(), snap, run.run_ts, f.spec)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    f, replay = _legacy(spark, folder)
    return R.snapshot_diff(f, replay.accepted_runs())


def email_normalization_audit(spark: SparkSession, folder: str) -> DataFrame:
    f, replay = _legacy(spark, folder)
    pairs = R.email_pairs(f, replay.accepted_runs())
    return pairs.withColumn("cosmetic", P.cosmetic_equal(F.col("old_email"), F.col("new_email")))


def returning_keys(spark: SparkSession, folder: str) -> DataFrame:
    f, replay = _legacy(spark, folder)
    return R.returning_keys(f, replay.accepted_runs())


# -- the mart ----------------------------------------------------------------
def _mart(spark, folder, upto: int | None = None, sentinel: str | None = None) -> Mart:
    f = data_folder(spark, folder)
    replay = chains.initial_chain(f, accepted=upto)
    name = "mart" if sentinel is None else "mart-sentinel"
    mart = Mart(spark, f.state_root(name), replay, sentinel)
    mart.sync(upto)
    return mart


def _entry(mart: Mart, n: int):
    """The n-th committed mart run, or the last one when fewer exist."""
    accepted = mart.fact_store.accepted()
    return accepted[min(n, len(accepted)) - 1] if accepted else None


def build_lookup_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Phone, route and address members with dense ids, from the first load."""
    mart = _mart(spark, folder, upto=1)
    parts = [
        mart.dim(name).select(F.lit(name).alias("dimension"), F.col(f"{name}_id").alias("member_id"), F.col(col).alias("value"))
        for name, col in D.LOOKUPS.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def build_ping_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder, upto=1).dim("ping").select("ping_id", "ping_result", "ping_ts")


def build_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    mart = _mart(spark, folder, upto=1)
    return mart.customers(_entry(mart, 1)).select("entity_id", "email")


def mart_init(spark: SparkSession, folder: str) -> DataFrame:
    """The first fact table, built after the dimensions from the first load."""
    mart = _mart(spark, folder, upto=1)
    return mart.fact(_entry(mart, 1)).select(*FACT_COLUMNS)


def mart_run(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after the second accepted run."""
    mart = _mart(spark, folder, upto=2)
    return mart.fact(_entry(mart, 2)).select(*FACT_COLUMNS)


def mart_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after the whole daily chain."""
    return _mart(spark, folder).fact().select(*FACT_COLUMNS)


def mart_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """The fact of a new mart that holds every version of the stored history, with the ids
    that the daily chain's dimensions already use."""
    mart = _mart(spark, folder)
    f, replay = _legacy(spark, folder)
    judged = replay.store.entries()[-1].seq
    return mart.rebuild_into(f.state_root(f"rebuilt-{judged}"), replay).fact().select(*FACT_COLUMNS)


def run_withdrawal(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after the whole daily chain, once one of its runs was withdrawn.

    Later runs whose decision changed are listed beside the new history and mart."""
    f, mart = data_folder(spark, folder), _mart(spark, folder)
    place = f.state_root(f"withdrawn-{uuid.uuid4().hex}")
    made, changed = withdraw({WITHDRAWN_RUN}, mart, f.runs, f.delivered, f.validation_of, place)
    spark.createDataFrame(list(changed.items()), "run_id bigint, status string").write.parquet(f"{place}/changed_decisions")
    return made.fact().select(*FACT_COLUMNS)


def customer_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder).customers().select("entity_id", "email")


def customer_dimension_upsert_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension with '-777' standing in for NULL, from every
    version the daily chain opened, in one aggregation."""
    from versionmart.config import NULL_SENTINEL

    replay = chains.initial_chain(data_folder(spark, folder))
    opened = replay.store.rows([e.attempt for e in replay.accepted_runs()], (H.INSERTED,))
    return D.customers_after_runs(opened, sentinel=NULL_SENTINEL).select("entity_id", "email")


def email_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _mart(spark, folder).changes()


def fact_build_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """The first fact with NULL lookup values matching the NULL members."""
    mart = _mart(spark, folder, upto=1)
    first = mart.history.accepted_runs()[:1]
    versions = mart.history.store.rows([e.attempt for e in first], H.OPEN_CHANGES)
    return build_fact(versions, mart.dims(), null_safe=True)


def extend_lookup_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup dimensions extended with values first seen in later runs."""
    mart = _mart(spark, folder)
    return R.extended_dimensions(mart)


def dimension_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return R.dimension_coverage(_mart(spark, folder))


def fact_history_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    return R.fact_history_reconcile(_mart(spark, folder))


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the star schema's tables that are repeated or missing."""
    return _mart(spark, folder).repeated_keys()


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """References of the fact table that have no row in their dimension."""
    return _mart(spark, folder).dangling_references()


def fact_hash_repeats(spark: SparkSession, folder: str) -> DataFrame:
    fact = _mart(spark, folder).fact()
    return fact.groupBy("hash_key").agg(
        F.first("entity_id").alias("entity_id"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"),
    ).where(F.col("row_count") > 1)


def marketable_contacts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return R.marketable_per_day(_mart(spark, folder), *MARKETABLE_DAYS)


def campaign_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each mailbox that a campaign may write to."""
    return R.campaign_contacts(_mart(spark, folder))


def fact_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return R.fact_as_of(_mart(spark, folder), FACT_AS_OF_INSTANT)


# -- streams -----------------------------------------------------------------
def _stream_source(f: DataFolder):
    from versionmart.plans.context import SNAPSHOT_TABLE
    from versionmart.sources.tables import read_snapshot
    from versionmart.streaming.ingest import snapshot_stream

    read_snapshot(f.spark, f"{f.folder}/{SNAPSHOT_TABLE}")
    # The file stream source lists a folder or a glob; a one-character class
    # makes a glob that matches exactly the delivered file.
    pattern = f"{f.folder}/{SNAPSHOT_TABLE[:-1]}[{SNAPSHOT_TABLE[-1]}]"
    return snapshot_stream(f.spark, pattern)


def snapshot_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table after streaming every delivered row."""
    from versionmart.streaming.ingest import Landing

    f = data_folder(spark, folder)
    root = f.state_root("ingest-stream")
    landing = Landing(spark, root, f.manifest, f.spec)
    landing.run(_stream_source(f), f"{root}/checkpoint")
    return landing.snapshot_rows()


def history_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The history kept current from the streamed snapshot rows."""
    from versionmart.streaming.history_stream import StreamingHistory

    f = data_folder(spark, folder)
    root = f.state_root("history-stream")
    job = StreamingHistory(spark, root, f.manifest, f.runs, f.stored_history, f.spec)
    job.run(_stream_source(f), f"{root}/checkpoint", complete=True)
    return job.history.history().select(*HISTORY_COLUMNS)
