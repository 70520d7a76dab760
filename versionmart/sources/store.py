"""Run-partitioned store of a versioned table.

Layout under the store's root:

  data/attempt=<seq>-<id>/change=<kept|inserted|superseded|deleted|closed>/close_month=<yyyy-mm>/
  _log/   one JSON record per judged run (accepted or rejected)

Each run writes its output once, into a fresh attempt partition, and is
committed by appending its log record afterwards.  Readers only look at
attempts named in the log, so a run that fails half-way leaves the
previous state readable and intact, and a retried run writes a new attempt.
Closed rows are never rewritten: the table after run k is the open rows
written by run k plus the closed rows written by runs 0..k, less the rows
past run k's purge cutoff.  Only open rows are rewritten per run, which is
what keeps a daily run proportional to the live records rather than to the
whole history.

After many runs a store has many small partitions and rows that no reader wants any
more.  ``compact_into`` writes what it holds now to a new store, with one partition for
each month in which rows closed, that later runs go on from.

Rows of given keys are erased by writing the attempts that hold them again without those
rows.  New log records, with a higher revision, then put them in the old attempts' place.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versionmart.functions.temporal import ntz
from versionmart.operators.history import CLOSED as CLOSED_
from versionmart.operators.history import CLOSED_CHANGES, OPEN_CHANGES
from versionmart.operators.history import DELETED as DELETED_
from versionmart.operators.history import INSERTED as INSERTED_
from versionmart.operators.history import KEPT as KEPT_
from versionmart.operators.history import SUPERSEDED as SUPERSEDED_

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.IntegerType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("run_ts", T.TimestampNTZType()),
    T.StructField("close_ts", T.TimestampNTZType()),
    T.StructField("purge_cutoff", T.TimestampNTZType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("superseded", T.LongType()),
    T.StructField("deleted", T.LongType()),
    T.StructField("purged", T.LongType()),
    T.StructField("open_after", T.LongType()),
    T.StructField("bound_from", T.TimestampNTZType()),
    T.StructField("bound_to", T.TimestampNTZType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])

# Timestamps with all six fraction digits: the purge cutoff is compared exactly.
LOG_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

ACCEPTED, REJECTED, BASE = "accepted", "rejected", "base"
#: A run whose rows are part of a compacted store's base.
MERGED = "merged"

#: Month in which a row closed, as yyyy-mm; NULL for open rows.
CLOSE_MONTH = "close_month"

#: Each row has a hash in hex, which this codec halves and the default one leaves as it is.
CODEC = "zstd"

# Committed log records per store root, as read or written by this process.
# A store has one writer; records are immutable once committed.
_LOG_CACHE: dict[str, list] = {}


@dataclass(frozen=True)
class LogEntry:
    seq: int
    run_id: int | None
    attempt: str | None
    status: str
    reason: str | None
    run_ts: dt.datetime | None
    close_ts: dt.datetime | None
    purge_cutoff: dt.datetime | None
    inserted: int
    superseded: int
    deleted: int
    purged: int
    open_after: int
    bound_from: dt.datetime | None
    bound_to: dt.datetime | None
    revision: int = 0


def close_month(valid_to: Column) -> Column:
    # As text, because formatting a time may shift it with the session time zone.
    return F.substring(valid_to.cast("string"), 1, 7)


def new_attempt(seq: int) -> str:
    return f"{seq:06d}-{uuid.uuid4().hex[:12]}"


class VersionStore:
    """A versioned table kept as run-partitioned Parquet plus a commit log."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, valid_to: str = "valid_to"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.valid_to = valid_to
        self.data_path = f"{self.root}/data"
        self.log_path = f"{self.root}/_log"
        self._stored_schema = T.StructType(
            schema.fields + [T.StructField(c, T.StringType()) for c in ("attempt", "change", CLOSE_MONTH)]
        )

    # -- the log ---------------------------------------------------------
    def reread(self) -> None:
        """Forgets what this process knows of the log, as another may have gone on since."""
        _LOG_CACHE.pop(self.root, None)

    def entries(self) -> list[LogEntry]:
        """Committed records in order: of a run's records the first of the highest revision."""
        if self.root in _LOG_CACHE:
            return list(_LOG_CACHE[self.root])
        # Appending nothing creates the log folder when it is missing, so
        # that reading it never fails on a new store.
        self.spark.createDataFrame([], LOG_SCHEMA).write.mode("append").json(self.log_path)
        rows = self.spark.read.schema(LOG_SCHEMA).options(**LOG_FORMAT).json(self.log_path).collect()
        seen: dict[int, LogEntry] = {}
        for r in sorted(rows, key=lambda r: (r.seq, -(r.revision or 0), r.committed_at or dt.datetime.min)):
            if r.seq in seen:
                continue
            d = r.asDict()
            d.pop("committed_at")
            for k in ("inserted", "superseded", "deleted", "purged", "open_after", "revision"):
                d[k] = d[k] or 0
            seen[r.seq] = LogEntry(**d)
        out = [seen[k] for k in sorted(seen)]
        _LOG_CACHE[self.root] = out
        return list(out)

    def accepted(self) -> list[LogEntry]:
        return [e for e in self.entries() if e.status in (ACCEPTED, BASE)]

    def commit(self, *entries: LogEntry) -> None:
        """Appends records to the log, all or none of them."""
        records = [dict(e.__dict__, committed_at=dt.datetime.now()) for e in entries]
        rows = [tuple(r[f.name] for f in LOG_SCHEMA.fields) for r in records]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").options(**LOG_FORMAT).json(self.log_path)
        known = {e.seq: e for e in self.entries()}
        known |= {e.seq: e for e in entries if e.seq not in known or e.revision > known[e.seq].revision}
        _LOG_CACHE[self.root] = [known[k] for k in sorted(known)]

    # -- data ------------------------------------------------------------
    def write(self, seq: int, rows: DataFrame, attempt: str | None = None) -> tuple[str, dict[str, int]]:
        """Writes a run's output (rows with a `change` column) into a fresh
        attempt partition.  Returns the attempt's name and the rows per
        change, counted while writing (no second pass over the output)."""
        attempt = attempt or new_attempt(seq)
        cols = [f.name for f in self.schema.fields]
        changes = (KEPT_, INSERTED_, SUPERSEDED_, DELETED_, CLOSED_)
        seen = Observation(f"counts-{attempt}")
        counted = rows.select(*cols, "change").observe(
            seen, *[F.count(F.when(F.col("change") == c, 1)).alias(c) for c in changes]
        )
        (
            counted.withColumn("attempt", F.lit(attempt)).withColumn(CLOSE_MONTH, close_month(F.col(self.valid_to)))
            .write.mode("append").option("compression", CODEC)
            .partitionBy("attempt", "change", CLOSE_MONTH)
            .parquet(self.data_path)
        )
        counts = {k: int(v) for k, v in seen.get.items()}
        if not any(counts.values()):
            # An attempt without rows has a folder too, so a missing one is an error.
            empty = self.spark.createDataFrame([], self.schema)
            folder = f"{self.data_path}/attempt={attempt}/change={KEPT_}/{CLOSE_MONTH}=__HIVE_DEFAULT_PARTITION__"
            empty.write.mode("append").parquet(folder)
        return attempt, counts

    def rows(self, attempts: list[str], changes: tuple[str, ...]) -> DataFrame:
        """Rows of the given attempts and dispositions.  A read lists only the
        folders of these attempts, and fails if one of them is missing."""
        attempts = sorted({a for a in attempts if a is not None})
        if not attempts:
            return self.spark.createDataFrame([], self._stored_schema)
        folders = [f"{self.data_path}/attempt={a}" for a in attempts]
        found = self.spark.read.schema(self._stored_schema).option("basePath", self.data_path).parquet(*folders)
        return found.where(F.col("attempt").isin(attempts) & F.col("change").isin(list(changes)))

    # -- erasing ---------------------------------------------------------
    def holding(self, keys: DataFrame) -> set[str]:
        """Attempts in use whose files hold a row with one of the keys."""
        used = self.rows([e.attempt for e in self.accepted()], OPEN_CHANGES + CLOSED_CHANGES)
        found = used.join(keys, keys.columns, "left_semi").select("attempt").distinct().collect()
        return {r["attempt"] for r in found}

    def without(self, keys: DataFrame, attempts: set[str], mark: str) -> list[LogEntry]:
        """Writes the attempts again without the keys' rows, with ``mark`` after their names.
        They count once the returned records are committed."""
        if not attempts:
            return []
        rows = self.rows(list(attempts), OPEN_CHANGES + CLOSED_CHANGES)
        parts = ("attempt", "change", CLOSE_MONTH)
        counts = write_again(rows, keys, attempts, mark, self.data_path, parts, self._stored_schema)
        records = []
        for e in self.accepted():
            if e.attempt in attempts:
                name = f"{e.attempt}-{mark}"
                left = {change: n for (attempt, change), n in counts.items() if attempt == name}
                inserted = left.get(INSERTED_, 0)
                records.append(replace(
                    e, attempt=name, revision=e.revision + 1, inserted=inserted, superseded=left.get(SUPERSEDED_, 0),
                    deleted=left.get(DELETED_, 0), open_after=inserted + left.get(KEPT_, 0),
                ))
        return records

    def erase(self, keys: DataFrame) -> None:
        """Takes all rows of the keys out of the table, earlier copies and expired rows included.
        The replaced files are among ``unused``."""
        records = self.without(keys, self.holding(keys), uuid.uuid4().hex[:12])
        if records:
            self.commit(*records)

    def unused(self) -> list[str]:
        """Folders of attempts that no committed run names: replaced ones, and those of runs
        that stopped half-way.  The caller may remove them when no reader or run is active."""
        if not any(e.attempt for e in self.entries()):
            return []
        return unused_attempts(self.spark, self.data_path, self._stored_schema, self.entries())

    def state(self, upto: LogEntry | None = None) -> "StoreState":
        entries = self.accepted()
        if upto is not None:
            entries = [e for e in entries if e.seq <= upto.seq]
        return StoreState(self, entries)


class StoreState:
    """The table as of one committed run."""

    def __init__(self, store: VersionStore, entries: list[LogEntry]):
        self.store = store
        self.entries = entries

    @property
    def last(self) -> LogEntry | None:
        return self.entries[-1] if self.entries else None

    def open_rows(self) -> DataFrame:
        last = self.last
        return self.store.rows([last.attempt] if last else [], OPEN_CHANGES)

    def closed_rows(self) -> DataFrame:
        """Closed rows that can still be in the table.  A run closes rows at one
        time, so runs that closed theirs before the purge cutoff are not read;
        the imported rows ended at many times."""
        cutoff = self.last.purge_cutoff if self.last else None
        live = [e.attempt for e in self.entries if not (cutoff and e.close_ts and e.close_ts <= cutoff)]
        return self.store.rows(live, CLOSED_CHANGES)

    def frame(self) -> DataFrame:
        """All rows as of this run, purged with its cutoff."""
        cols = [f.name for f in self.store.schema.fields]
        both = self.open_rows().unionByName(self.closed_rows())
        last = self.last
        if last is not None and last.purge_cutoff is not None:
            vt, month = F.col(self.store.valid_to), F.col(CLOSE_MONTH)
            # The month says the same more roughly, and keeps whole partitions from being read.
            both = both.where(month.isNull() | (month >= f"{last.purge_cutoff:%Y-%m}"))
            both = both.where(vt.isNull() | (vt > ntz(last.purge_cutoff)))
        return both.select(*cols)


def write_again(rows: DataFrame, keys: DataFrame, attempts: set[str], mark: str, folder: str, parts: tuple[str, ...],
                schema: T.StructType) -> dict[tuple, int]:
    """Writes rows of some attempts without those of the keys, with ``mark`` after the
    attempts' names.  Returns the rows left for each attempt and value of the second part."""
    spark, at = rows.sparkSession, F.col("attempt")
    left = rows.join(keys, keys.columns, "left_anti").select(*schema.names)
    left = left.withColumn("attempt", F.concat_ws("-", at, F.lit(mark))).hint("rebalance", *parts)
    left.write.mode("append").option("compression", CODEC).partitionBy(*parts).parquet(folder)
    names = [f"{a}-{mark}" for a in attempts]
    written = spark.read.schema(schema).parquet(folder).where(at.isin(names))
    counts = {(r[0], r[1]): r[2] for r in written.groupBy(*parts[:2]).count().collect()}
    stored = T.StructType([f for f in schema if f.name not in parts])
    for name in set(names) - {attempt for attempt, _ in counts}:
        rest = "/".join(f"{p}=__HIVE_DEFAULT_PARTITION__" for p in parts[1:])
        spark.createDataFrame([], stored).write.mode("append").parquet(f"{folder}/attempt={name}/{rest}")
    return counts


def unused_attempts(spark: SparkSession, folder: str, schema: T.StructType, entries: list[LogEntry]) -> list[str]:
    """Attempts with rows under ``folder`` that none of the log records names."""
    used = {e.attempt for e in entries}
    found = spark.read.schema(schema).parquet(folder).select("attempt").distinct().collect()
    return sorted(f"{folder}/attempt={r['attempt']}" for r in found if r["attempt"] not in used)


def compact_into(source: VersionStore, root: str, before: int | None = None) -> VersionStore:
    """Writes what ``source`` holds now to a store in the new folder ``root``; with ``before``,
    what it held before the run with that place in the log was judged.

    Closed rows lie in one partition for each month and open ones in another, with as
    many files as their size asks for.  Expired rows and earlier copies of rows are left
    behind with the old store.  The runs judged so far stay judged, so later runs give the
    same table as they would have in the old store.  The log is written last and in one
    go: a store that was stopped half-way is empty, and a finished one is not written again.
    """
    made = VersionStore(source.spark, root, source.schema, source.valid_to)
    if made.entries():
        return made
    judged = [e for e in source.entries() if before is None or e.seq < before]
    held = source.state(judged[-1])
    last = held.last
    vt = F.col(source.valid_to)
    rows = held.frame().withColumn("change", F.when(vt.isNull(), KEPT_).otherwise(CLOSED_))
    rows = rows.withColumn(CLOSE_MONTH, close_month(vt)).hint("rebalance", "change", CLOSE_MONTH)
    seq = judged[-1].seq + 1
    attempt, counts = made.write(seq, rows)
    merged = [replace(e, attempt=None, status=MERGED if e.status == ACCEPTED else e.status) for e in judged if e.run_id]
    base = LogEntry(seq, None, attempt, BASE, None, None, None, last.purge_cutoff, 0, 0, 0, 0, counts[KEPT_],
                    last.bound_from, last.bound_to)
    made.commit(*merged, base)
    return made
