"""The quarantine is written beside the snapshots of the accepted runs."""

from collections import Counter

from pyspark.sql import functions as F

from versionmart.operators import snapshot as S
from versionmart.plans.context import DataFolder


def test_snapshots_and_quarantine_are_written(spark, data_root, tmp_path):
    f = DataFolder(spark, f"{data_root}/sf0.01")
    S.write_snapshots(f.delivered, f.manifest, f.spec, str(tmp_path / "out"))
    sizes = {r.run_id: r.snapshot_rows for r in f.validation_frame.where("valid").collect()}
    accepted = spark.read.parquet(str(tmp_path / "out/accepted")).groupBy("run_id").agg(F.count("*").alias("n"))
    assert {r.run_id: r.n for r in accepted.collect()} == sizes and sizes

    times = {r.run_id: r.run_ts for r in f.manifest.collect()}
    left_out = Counter(
        "late" if r.run_id in times else "orphan"
        for r in f.delivered.select("run_id", "delivered_at").collect()
        if r.run_id not in times or r.delivered_at > times[r.run_id]
    )
    kept_apart = Counter(r.reason for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect())
    assert {k: kept_apart[k] for k in ("late", "orphan")} == {k: left_out[k] for k in ("late", "orphan")}
    assert left_out["late"]
