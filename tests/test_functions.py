"""Column functions, purge edges, dense ids and lookups on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from versionmart.config import CONTACT_SPEC
from versionmart.functions import date_key, parse_decimal, row_hash, row_hash_safe, value_text
from versionmart.functions.temporal import run_clock
from versionmart.operators import dimensions as D
from versionmart.operators import history as H
from versionmart.operators.mart import lookup
from versionmart.sources.schemas import SNAPSHOT_SCHEMA
from versionmart.sources.tables import SchemaMismatchError, read_snapshot


def test_hash_vectors(spark):
    df = spark.createDataFrame([("1", "a@example.com"), ("2", None), ("2", "NULL")], "a string, b string")
    got = [r.h for r in df.select(row_hash(df, ["a", "b"]).alias("h")).collect()]
    assert got[0] == "421ebb7c78c2f0ea907a067b585cb8b961fc912f410c1a0bbce45a0be688a72f"
    assert got[1] == got[2] == "4f4b98af95c2dbd47eb102b0d9416ae149b3ca3dc34ebcc6103c91d2c03d970b"


def test_safe_hash_separates_null_and_boundaries(spark):
    df = spark.createDataFrame([("2", None), ("2", "NULL"), ("ab", "c"), ("a", "bc"), ("2", None)], "a string, b string")
    got = [r.h for r in df.select(row_hash_safe(df, ["a", "b"]).alias("h")).collect()]
    assert len(set(got[:4])) == 4 and got[0] == got[4]
    assert all(len(h) == 64 for h in got)


def test_timestamp_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 3, 4, 5, 120000),), (dt.datetime(2024, 1, 1, 3, 4, 5),), (None,)], "t timestamp_ntz"
    )
    from pyspark.sql import types as T

    got = [r.s for r in df.select(value_text(F.col("t"), T.TimestampNTZType()).alias("s")).collect()]
    assert got == ["2024-01-01 03:04:05.120000", "2024-01-01 03:04:05", None]


@pytest.mark.parametrize("text,value", [
    ("1", 1.0), ("1.0", 1.0), ("3.00", 3.0), (" 3", 3.0), ("1e0", 1.0), ("-2.5E-1", -0.25),
    ("n/a", None), ("", None), (None, None), ("NaN", None), ("1d", None), ("Infinity", None),
])
def test_parse_decimal(spark, text, value):
    row = spark.createDataFrame([(text,)], "s string").select(parse_decimal(F.col("s")).alias("v")).first()
    assert row.v == value


def test_date_key_in_first_minute(spark):
    close = run_clock(dt.datetime(2025, 3, 5, 0, 0, 30)).close_ts
    row = spark.createDataFrame([(close,)], "t timestamp_ntz").select(date_key(F.col("t")).alias("k")).first()
    assert row.k == 20250304


def test_purge_edges(spark):
    cutoff = dt.datetime(2024, 3, 1, 6, 0)
    rows = [(1, cutoff), (2, cutoff + dt.timedelta(microseconds=1)), (3, None)]
    df = spark.createDataFrame(rows, "entity_id bigint, valid_to timestamp_ntz")
    kept = sorted(r.entity_id for r in H.purge(df, cutoff, CONTACT_SPEC).collect())
    assert kept == [2, 3]


def test_clock_refusal():
    c = run_clock(dt.datetime(2025, 3, 3, 6, 0, 33))
    assert H.clock_refusal(dt.datetime(2025, 3, 3, 6, 0, 3), dt.datetime(2025, 3, 2, 5, 59), c)
    assert not H.clock_refusal(dt.datetime(2025, 3, 3, 6, 0, 3), dt.datetime(2025, 3, 2, 5, 59), c, check_close=False)
    assert H.clock_refusal(None, dt.datetime(2025, 3, 3, 6, 0, 33), c)


def test_calendar():
    from pyspark.sql import SparkSession

    SparkSession.getActiveSession()
    cal = D.calendar(dt.date(2025, 1, 1), dt.date(2045, 12, 31))
    assert cal.count() == 7670
    assert cal.where(F.col("is_weekend") == "Ja").count() == 2192
    row = cal.where(F.col("date") == F.lit(dt.date(2025, 1, 4))).first()
    assert (row.date_id, row.weekday_name, row.is_weekend) == (20250104, "Saturday", "Ja")


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_ids_do_not_depend_on_partitioning(spark, parts):
    values = [(None,), ("b",), ("a",), ("B",), (" a",), ("é",), ("é",)] + [(f"v{i:03d}",) for i in range(50)]
    df = spark.createDataFrame(values, "v string").repartition(parts)
    got = {r.v: r.i for r in D.dense_ids(df, [F.col("v").asc_nulls_first()], "i", partitions=parts).collect()}
    w = Window.orderBy(F.col("v").asc_nulls_first())
    want = {r.v: r.i for r in df.select("v", F.row_number().over(w).alias("i")).collect()}
    assert got == want and sorted(got.values()) == list(range(1, len(values) + 1))


@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_paths_agree(spark, null_safe):
    ts = dt.datetime(2024, 11, 15, 3, 0)
    dim = spark.createDataFrame(
        [(1, None, None), (2, None, ts), (3, 0.0, None), (4, 0.0, ts), (5, 1.0, ts)],
        "ping_id bigint, ping_result double, ping_ts timestamp_ntz",
    )
    facts = spark.createDataFrame(
        [(i, r, t) for i, (r, t) in enumerate([(None, None), (None, ts), (0.0, None), (0.0, ts), (1.0, ts), (2.0, ts)] * 3)],
        "k bigint, ping_result double, ping_ts timestamp_ntz",
    )
    small = lookup(facts, dim, ["ping_result", "ping_ts"], "ping_id", null_safe)
    large = lookup(facts, dim, ["ping_result", "ping_ts"], "ping_id", null_safe, common_rows=2)
    a = sorted((r.k, r.ping_id) for r in small.collect())
    b = sorted((r.k, r.ping_id) for r in large.collect())
    assert a == b
    ids = dict(a)
    assert ids[3] == 4 and ids[5] is None
    assert (ids[0], ids[1], ids[2]) == ((1, 2, 3) if null_safe else (None, None, None))


def test_snapshot_schema_is_enforced(spark, tmp_path):
    bad = spark.createDataFrame([(1, "x")], "run_id string, entity_id string")
    path = str(tmp_path / "bad.parquet")
    bad.write.parquet(path)
    with pytest.raises(SchemaMismatchError):
        read_snapshot(spark, path)


def test_quarantine_reasons(spark, tmp_path):
    from versionmart.operators.snapshot import quarantine

    t = dt.datetime(2025, 3, 1, 6, 0)
    base = ("e@example.com", "ACTIVE", "0-50m", "mobile", "1", None, 1, 0, 0, "AC01", 0)
    rows = [
        (1, 10, *base, t - dt.timedelta(hours=1), "on time"),
        (1, 10, *base, t - dt.timedelta(hours=2), "exact repeat"),
        (1, 11, *base, t + dt.timedelta(hours=1), "late"),
        (1, None, *base, t - dt.timedelta(hours=1), "keyless"),
        (2, 12, *base, t - dt.timedelta(hours=1), "orphan"),
        (1, 13, *base, t - dt.timedelta(hours=1), "conflict a"),
        (1, 13, "other@example.com", *base[1:], t - dt.timedelta(hours=1), "conflict b"),
    ]
    delivered = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    manifest = spark.createDataFrame([(1, t)], "run_id bigint, run_ts timestamp_ntz")
    got = sorted((r.remarks, r.reason) for r in quarantine(delivered, manifest, CONTACT_SPEC).collect())
    assert got == [("conflict a", "conflicting"), ("conflict b", "conflicting"), ("keyless", "keyless"),
                   ("late", "late"), ("orphan", "orphan")]


@pytest.mark.parametrize("sentinel,want", [
    (None, {1: "-777", 2: "-777", 3: "-777", 4: "b", 5: "c"}),
    ("-777", {1: None, 2: None, 3: None, 4: "b", 5: "c"}),
])
def test_customer_upsert_sentinel(spark, sentinel, want):
    # Made-up emails; '-777' is the stand-in for NULL in the sentinel mode.
    dim = spark.createDataFrame([(1, None), (2, "a"), (5, "c")], "entity_id bigint, email string")
    new = spark.createDataFrame([(1, "-777"), (2, "-777"), (3, "-777"), (4, "b")], "entity_id bigint, email string")
    out, changes = D.upsert_customers(dim, new, sentinel=sentinel)
    assert {r.entity_id: r.email for r in out.collect()} == want
    changed = {r.entity_id for r in changes.collect()}
    assert changed == ({1, 2} if sentinel is None else {2})
