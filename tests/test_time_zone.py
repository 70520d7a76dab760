"""Results do not depend on the session time zone: all times are wall clock
without zone, including a run on a daylight-saving change day."""

import os

import pytest
from versionmart.plans import jobs
from versionmart.plans.context import fresh_folder


def test_berlin_replay_schedule(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        fresh_folder(spark, path)
        rows = {r.run_id: r for r in jobs.run_schedule_check(spark, path).collect()}
        assert str(rows[7011].run_ts) == "2025-03-30 03:15:00"
        assert str(rows[7011].close_ts) == "2025-03-30 03:14:00"
        assert str(rows[7006].run_day) == "2025-03-05"
        facts = jobs.mart_replay(spark, path)
        closed_7006 = facts.where("valid_to = TIMESTAMP_NTZ '2025-03-04 23:59:30'").collect()
        assert closed_7006 and all(r.valid_to_id == 20250304 for r in closed_7006)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        fresh_folder(spark, path)
