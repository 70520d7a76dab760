"""Landing snapshot rows from a file stream.

Each micro-batch is split against the (static, broadcast) manifest: rows of
unknown runs ('orphan') and rows delivered after their run's clock ('late')
go to quarantine with their reason; the others land, tracked values only,
in a table partitioned by run_id.  Exactly once across restarts: a replayed
micro-batch overwrites its own quarantine folder, and landing skips rows the
table already holds (an anti join on the run, the key and the row's digest,
pruned to the batch's runs), so a batch that is applied twice lands once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from versionmart.config import CONTACT_SPEC, HistorySpec
from versionmart.functions.text import row_digest
from versionmart.sources.schemas import SNAPSHOT_ROW_COLUMNS, SNAPSHOT_SCHEMA

LANDING_SCHEMA = "run_id bigint, entity_id bigint, email string, status string, route_category string, " \
    "phone_type string, ping_result string, ping_ts timestamp_ntz, is_marketable int, " \
    "is_existing_customer int, is_blacklisted int, address_class string, is_public int, _row bigint"


def snapshot_stream(spark: SparkSession, source: str, base_path: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """The delivered rows as a stream with the declared schema."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


class Landing:
    """Landing and quarantine tables under one root."""

    def __init__(self, spark: SparkSession, root: str, manifest: DataFrame, spec: HistorySpec = CONTACT_SPEC):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing_path = f"{self.root}/landing"
        self.quarantine_path = f"{self.root}/quarantine"
        self.manifest = manifest.select("run_id", "run_ts").dropDuplicates(["run_id"])
        self.spec = spec
        self.latest_delivery = None

    def landed(self) -> DataFrame:
        return self.spark.read.schema(LANDING_SCHEMA).parquet(self.landing_path)

    def snapshot_rows(self) -> DataFrame:
        return self.landed().select(*SNAPSHOT_ROW_COLUMNS)

    def quarantined(self) -> DataFrame:
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SNAPSHOT_SCHEMA.fields)
        return self.spark.read.schema(f"{cols}, reason string").parquet(f"{self.quarantine_path}/*")

    def ensure(self) -> None:
        self.spark.createDataFrame([], LANDING_SCHEMA).write.mode("append").partitionBy("run_id").parquet(self.landing_path)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        timed = batch.join(self.manifest, "run_id", "left")
        reason = F.when(F.col("run_ts").isNull(), F.lit("orphan")).when(F.col("delivered_at") > F.col("run_ts"), F.lit("late"))
        # The batch's runs and its latest delivery are found while the rows set aside are written.
        seen = Observation()
        arrived = F.collect_set(F.when(F.col("reason").isNull(), F.col("run_id")))
        marked = timed.withColumn("reason", reason)
        counted = marked.observe(seen, arrived.alias("runs"), F.max("delivered_at").alias("latest"))
        cols = [f.name for f in SNAPSHOT_SCHEMA.fields]
        counted.where(F.col("reason").isNotNull()).select(*cols, "reason").write.mode("overwrite").parquet(
            f"{self.quarantine_path}/batch={batch_id:09d}"
        )
        runs, latest = list(seen.get["runs"]), seen.get["latest"]
        if runs:
            rows = marked.where(F.col("reason").isNull()).select(*SNAPSHOT_ROW_COLUMNS).distinct()
            rows = rows.withColumn("_row", row_digest(rows, SNAPSHOT_ROW_COLUMNS))
            present = self.landed().where(F.col("run_id").isin(runs)).select("run_id", "entity_id", "_row")
            same = [rows[c].eqNullSafe(present[c]) for c in present.columns]
            rows.join(present, same, "left_anti").write.mode("append").partitionBy("run_id").parquet(self.landing_path)
        if latest is not None and (self.latest_delivery is None or latest > self.latest_delivery):
            self.latest_delivery = latest
        self.after_batch(batch_id)

    def after_batch(self, batch_id: int) -> None:
        """Hook for jobs that act on newly landed rows."""

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        """Processes everything available, then returns."""
        self.ensure()
        query = (
            stream.writeStream.foreachBatch(self.handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
