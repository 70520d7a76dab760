"""A run shuffles whole rows only of the keys that it moves.  All rows are made up here."""

import datetime as dt

from pyspark.sql import functions as F

from versionmart.config import HistorySpec
from versionmart.functions import row_hash, run_clock
from versionmart.operators import history as H
from versionmart.operators.dimensions import upsert_customers_marked, upsert_few_customers
from versionmart.operators.skew import split_by_keys
from versionmart.operators.snapshot import prepare

SPEC = HistorySpec(tracked=("entity_id", "email"))
CLOCK = run_clock(dt.datetime(2025, 3, 1, 6))


def _tables(spark):
    # Key 1 stays, 2 changes, 3 leaves, 4 is new and repeated, 5 is open twice, 6 changes back to an open state.
    stored = [(1, "a", 1), (2, "b", 1), (3, "c", 1), (5, "e", 1), (5, "e", 2), (6, "f", 1), (6, "g", 2), (None, "n", 1)]
    rows = spark.createDataFrame(stored, "entity_id long, email string, day int")
    valid_from = F.to_timestamp_ntz(F.concat(F.lit("2025-01-0"), "day"))
    rows = rows.withColumns({"valid_from": valid_from, "valid_to": F.lit(None).cast("timestamp_ntz")})
    opened = rows.withColumn("hash_key", row_hash(rows, SPEC.tracked)).select(*SPEC.history_columns)
    delivered = [(1, "a"), (1, "a"), (2, "B"), (4, "d"), (4, "d"), (5, "e"), (6, "f")]
    return opened, spark.createDataFrame(delivered, "entity_id long, email string")


def test_only_moved_keys_are_found(spark):
    opened, rows = _tables(spark)
    found = {r[0] for r in H.moved_keys(opened, prepare(rows, SPEC), SPEC).collect()}
    assert found == {2, 3, 4, 5, 6, None}


def test_a_run_gives_the_same_rows_when_others_are_left_in_place(spark):
    opened, rows = _tables(spark)
    moved = H.moved_keys(opened, prepare(rows, SPEC), SPEC)
    whole = H.advance(opened, prepare(rows, SPEC), CLOCK, SPEC)
    found = H.advance_moved(opened, rows, moved, CLOCK, SPEC)
    assert sorted(map(str, found.collect())) == sorted(map(str, whole.collect()))


def test_few_customers_are_upserted_like_many(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "d")], "entity_id long, email string")
    new = spark.createDataFrame([(2, "B"), (3, "c"), (4, None), (5, "e")], "entity_id long, email string")
    whole = {r[0]: (r[1], r[2] if r[3] else None, r[3]) for r in upsert_customers_marked(dim, new).collect()}
    found = {r[0]: (r[1], r[2] if r[3] else None, r[3]) for r in upsert_few_customers(dim, new).collect()}
    assert found == whole and len(found) == 5


def test_rows_are_split_by_keys_however_many_there_are(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") != 7, F.col("id")).alias("entity_id"), F.lit("x").alias("email"))
    keys = rows.where("entity_id % 3 = 0 or entity_id is null").select("entity_id")
    touched, rest = split_by_keys(rows, keys, "entity_id")
    assert touched.where("entity_id % 3 = 0 or entity_id is null").count() == keys.count()
    assert rest.where("entity_id % 3 = 0 or entity_id is null").isEmpty()
    assert touched.count() + rest.count() == 20_000 and touched.count() < keys.count() + 100
    joins = [n for n in rest._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in n]
    assert joins and all("BroadcastHashJoin" in n for n in joins)


def test_copies_are_folded_like_distinct_versions(spark):
    opened, _ = _tables(spark)
    stored = opened.unionByName(opened.where("entity_id in (2, 5) or entity_id is null"))
    found = H.fold_copies(stored, SPEC)
    assert sorted(map(str, found.collect())) == sorted(map(str, H.distinct_versions(stored, SPEC).collect()))
    assert found.count() == opened.count()


def test_hash_matching_shuffles_no_texts_of_unchanged_rows(spark):
    opened, rows = _tables(spark)
    found = H.hash_match_run(opened.where("entity_id is not null"), prepare(rows, SPEC), CLOCK, SPEC)
    # By hash: 2 gets a new version, 3 leaves, 4 is new, and the later of 5's and 6's versions close what came before.
    is_open = {(r.entity_id, r.email, r.valid_from.month): r.valid_to is None for r in found.collect()}
    assert is_open == {
        (1, "a", 1): True, (2, "b", 1): False, (2, "B", 3): True, (3, "c", 1): False, (4, "d", 3): True,
        (5, "e", 1): False, (6, "f", 1): False, (6, "g", 1): True,
    }
    assert "bitmap_construct_agg" in found._jdf.queryExecution().optimizedPlan().toString()
