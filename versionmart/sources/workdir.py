"""Where jobs keep their state: under the session's checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or the context's
    checkpoint directory).  Only in local mode, where no shared folder can
    exist, is a fresh local folder taken when none is configured."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="versionmart-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
