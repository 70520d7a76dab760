"""Erased contacts, rebuilt marts and the flags in force at a ping, against plain Python."""

import os
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from versionmart.plans import chains, jobs
from versionmart.plans.context import DataFolder, data_folder
from versionmart.plans.mart_chain import Mart
from versionmart.plans.stored_history import StoredHistory


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def kept(df, keys):
    return [r for r in sorted_rows(df) if r[df.columns.index("entity_id")] not in keys]


def rows_in_files(spark, place, keys):
    """Rows of the keys in any Parquet file under a folder."""
    folders = {root for root, _, files in os.walk(place) if any(f.endswith(".parquet") for f in files)}
    held = [spark.read.parquet(f) for f in sorted(folders)]
    return sum(t.where(F.col("entity_id").isin(keys)).count() for t in held if "entity_id" in t.columns)


def test_a_history_goes_on_without_erased_keys(spark, data_root, tmp_path):
    inputs = DataFolder(spark, os.path.join(data_root, "sf0.001"))
    history = StoredHistory(spark, str(tmp_path / "h"))
    first = inputs.runs[0].run_id
    history.advance(inputs.delivered.where(F.col("run_id") == first), inputs.manifest.where(F.col("run_id") == first),
                    base=inputs.stored_history)
    ids = sorted({r[0] for r in history.versions().select("entity_id").collect()})
    history.compact()
    replaced = history.erase(spark.createDataFrame([(i,) for i in ids[1:]], "entity_id long"))
    assert len(replaced) == 2
    for path in replaced:
        shutil.rmtree(path)
    assert {r[0] for r in history.versions().select("entity_id").collect()} == {ids[0]}
    history.erase(spark.createDataFrame([(ids[0],)], "entity_id long"))
    assert history.versions().count() == 0
    # The source still delivers them, so the next run opens them anew.
    history.advance(inputs.delivered, inputs.manifest)
    assert history.versions().count() > 0


# -- rebuilding -------------------------------------------------------------------
def test_a_rebuilt_mart_holds_every_version(spark, folder):
    inputs = data_folder(spark, folder)
    history = jobs.history_replay(spark, folder)
    old = Mart(spark, inputs.state_root("mart"), chains.initial_chain(inputs))
    old.sync()
    fact = jobs.mart_rebuild(spark, folder)
    new = old.rebuild_into(fact.inputFiles()[0].removeprefix("file://").split("/fact/")[0], chains.legacy_chain(inputs))
    assert new.dangling_references().count() == 0
    members = {}
    for name, columns in {"phone": ["phone_type"], "route": ["route_category"], "address": ["address_class"],
                          "ping": ["ping_result", "ping_ts"]}.items():
        ids = lambda mart: {tuple(r[c] for c in columns): r[f"{name}_id"] for r in mart.dim(name).collect()}
        known, members[name] = ids(old), ids(new)
        values = {tuple(r) for r in history.select(*columns).collect()}
        lacking = sorted(values - set(known), key=lambda v: [(x is not None, x) for x in v])
        assert members[name] == known | {v: len(known) + k for k, v in enumerate(lacking, 1)}
    found = lambda name, *value: None if None in value else members[name][value]
    want = sorted((
        (v["entity_id"], v["valid_from"], v["hash_key"], v["valid_to"], found("phone", v["phone_type"]),
         found("route", v["route_category"]), found("address", v["address_class"]), found("ping", v["ping_result"], v["ping_ts"]))
        for v in history.collect()), key=repr)
    assert sorted_rows(fact.select("entity_id", "valid_from", "hash_key", "valid_to", "phone_id", "route_id", "address_id", "ping_id")) == want
    emails = {r["entity_id"]: r["email"] for r in new.customers().collect()}
    assert set(emails) >= {v[0] for v in want} and emails.items() >= {tuple(r) for r in old.customers().collect()}
    assert new.sync() == new.fact_store.accepted() and sorted_rows(new.fact()) == sorted_rows(fact)


def test_later_runs_go_on_from_a_rebuilt_mart(spark, data_root, tmp_path):
    inputs = DataFolder(spark, os.path.join(data_root, "sf0.001"))
    empty = Mart(spark, str(tmp_path / "empty"), chains.initial_chain(inputs, runs=1))
    history = chains.legacy_chain(inputs, runs=2)
    mart = empty.rebuild_into(str(tmp_path / "mart"), history)
    chains.legacy_chain(inputs)
    mart.sync()
    columns = ["entity_id", "valid_from", "hash_key", "valid_to"]
    # The old history has keys with two versions of one start, which a fact row can't tell apart.
    single = history.history().groupBy("entity_id").agg((F.count_distinct("valid_from") == F.count("*")).alias("single")).where("single")
    pick = lambda t: sorted_rows(t.join(single, "entity_id", "left_semi").select(*columns))
    assert pick(mart.fact()) == pick(history.history())


# -- flags at a ping ----------------------------------------------------------------
def test_flags_in_force_at_each_ping(spark, folder):
    snap, stored, _ = brute.load(folder)
    seen = {}
    for rows in [stored, *(after for *_, after in brute.replay_steps(folder))]:
        for v in rows:
            seen[v["entity_id"], v["hash_key"], v["valid_from"]] = v
    versions = defaultdict(list)
    for v in seen.values():
        versions[v["entity_id"]].append(v)
    want = set()
    for key, at in {(r["entity_id"], r["ping_ts"]) for r in [*snap, *stored]}:
        if key is None or at is None:
            continue
        over = [v for v in versions[key] if v["valid_from"] <= at and (v["valid_to"] is None or v["valid_to"] >= at)]
        over.sort(key=lambda v: v["hash_key"])
        v = max(over, key=lambda v: v["valid_from"], default=defaultdict(lambda: None))
        want.add((key, at, v["valid_from"], v["is_marketable"], v["is_blacklisted"]))
    got = jobs.ping_permission_audit(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
