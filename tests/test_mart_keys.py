"""Key audits find broken keys, and a load that leaves some says so."""

import dataclasses
import warnings

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from versionmart.operators import checks
from versionmart.plans import chains, mart_chain
from versionmart.plans.context import DataFolder


def test_primary_key_audit_finds_repeated_and_missing_keys(spark):
    table = spark.createDataFrame([(1, "a"), (1, "b"), (2, "a"), (None, "a")], "id int, x string")
    found = checks.primary_key_violations({"one": (table, ["id"]), "both": (table, ["id", "x"])}).collect()
    assert sorted((r.table_name, r.row_count) for r in found) == [("both", 1), ("one", 1), ("one", 2)]
    assert {r.key_value for r in found if r.row_count == 2} == {"1"}


def test_foreign_key_audit_finds_references_without_a_target(spark):
    fact = spark.createDataFrame([(1, 7), (1, 8), (3, 8), (3, None)], "phone_id long, route_id long")
    phones, routes = spark.createDataFrame([(1,)], "phone_id long"), spark.createDataFrame([(7,)], "route_id long")
    found = checks.foreign_key_violations(fact, {"phone_id": (phones, "phone_id"), "route_id": (routes, "route_id")})
    assert sorted(map(tuple, found.collect())) == [("phone_id", 3, 2), ("route_id", 8, 2)]


def test_a_later_load_is_audited_by_itself(spark, data_root, tmp_path, monkeypatch):
    replay = chains.initial_chain(DataFolder(spark, f"{data_root}/sf0.001"), accepted=2)
    mart = mart_chain.Mart(spark, str(tmp_path), replay)
    with warnings.catch_warnings():
        warnings.simplefilter("error", mart_chain.BrokenKeysWarning)
        mart.sync(1)
    build = mart_chain.build_fact
    monkeypatch.setattr(mart_chain, "build_fact", lambda *a: (x := build(*a)).unionByName(x.withColumn("route_id", F.lit(-5))))
    with pytest.warns(mart_chain.BrokenKeysWarning) as found:
        mart.sync(2)
    assert any("repeated" in str(w.message) for w in found) and any("-5" in str(w.message) for w in found)


def test_load_reports_a_broken_reference_and_a_lost_change_set(spark, data_root, tmp_path, monkeypatch):
    replay = chains.initial_chain(DataFolder(spark, f"{data_root}/sf0.001"), accepted=2)
    mart = mart_chain.Mart(spark, str(tmp_path), replay)
    build = mart_chain.build_fact
    broken = lambda versions, dims: build(versions, dims).withColumn("phone_id", F.lit(999).cast("long"))
    monkeypatch.setattr(mart_chain, "build_fact", broken)
    with pytest.warns(mart_chain.BrokenKeysWarning, match="without a target.*phone_id.*999"):
        runs = mart.sync(2)
    assert mart.changes().where("run_id is null").count() == 0
    lost = [dataclasses.replace(e, attempt="lost") for e in runs]
    monkeypatch.setattr(mart.fact_store, "accepted", lambda: lost)
    with pytest.raises(AnalysisException):
        mart.changes().count()
