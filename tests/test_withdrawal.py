"""A withdrawn run leaves history and mart as if it had never been delivered."""

import os

import pytest
from pyspark.sql import functions as F

from test_history_replay import spark_keyed
from versionmart.plans import chains
from versionmart.plans.context import DataFolder
from versionmart.plans.mart_chain import Mart
from versionmart.plans.withdrawal import withdraw
from versionmart.sources.schemas import FACT_COLUMNS
from versionmart.sources.tables import runs_in_order


def facts(mart):
    return sorted((tuple(r) for r in mart.fact().select(*FACT_COLUMNS).collect()), key=repr)


@pytest.fixture(scope="module")
def chain(spark, data_root):
    inputs = DataFolder(spark, os.path.join(data_root, "sf0.001"))
    mart = Mart(spark, inputs.state_root("mart"), chains.initial_chain(inputs))
    mart.sync()
    return inputs, mart


# The first run builds the dimensions, so without it everything starts from the second.
@pytest.mark.parametrize("run_id", [7003, 7001])
def test_as_if_never_delivered(spark, chain, run_id):
    inputs, mart = chain
    place = inputs.state_root(f"without-{run_id}")
    made, changed = withdraw({run_id}, mart, inputs.runs, inputs.delivered, inputs.validation_of, place)

    plain = DataFolder(spark, inputs.folder)
    plain.delivered = inputs.delivered.where(F.col("run_id") != run_id)
    plain.manifest = inputs.manifest.where(F.col("run_id") != run_id)
    plain.runs = runs_in_order(plain.manifest)
    want = Mart(spark, plain.state_root("mart"), chains.initial_chain(plain))
    want.sync()
    assert facts(made) == facts(want)
    assert spark_keyed(made.history.history()) == spark_keyed(want.history.history())
    emails = [sorted(map(tuple, m.customers().collect())) for m in (made, want)]
    assert emails[0] == emails[1]

    decisions = [{e.run_id: e.status for e in m.history.store.entries() if e.run_id != run_id} for m in (mart, want)]
    assert changed == {r: s for r, s in decisions[1].items() if r and decisions[0][r] != s}
    if run_id == 7003:
        assert changed == {7004: "accepted"}

    before = facts(made)
    assert withdraw({run_id}, made, inputs.runs, inputs.delivered, inputs.validation_of, f"{place}-again") == (made, {})
    made.history.replay(inputs.runs, inputs.delivered, inputs.validation_of)
    made.sync()
    assert facts(made) == before


def test_withdrawing_a_refused_run_changes_no_row(chain):
    inputs, mart = chain
    refused = next(e.run_id for e in mart.history.store.entries() if e.reason == "clock")
    made, changed = withdraw({refused}, mart, inputs.runs, inputs.delivered, inputs.validation_of, inputs.state_root("refused"))
    assert changed == {} and facts(made) == facts(mart)
