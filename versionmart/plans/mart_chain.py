"""The star schema kept beside a history chain.

The mart follows a history replay that started empty: its first accepted run
builds the dimensions and the first fact table; every later accepted run
upserts the customer dimension and advances the fact from that run's history
output (versions opened, closed as superseded, closed as deleted).  The fact
is a VersionStore like the history, and the customer dimension (with its
change set as the `changed=true` part) is written per run under the same
attempt name, so one log record commits both.  Lookup dimensions are written once.
"""

from __future__ import annotations

import datetime as dt
import uuid
import warnings
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionmart.functions.temporal import run_clock
from versionmart.operators import checks as C
from versionmart.operators import dimensions as D
from versionmart.operators import history as H
from versionmart.operators.mart import advance_fact, build_fact
from versionmart.plans.replay import HistoryReplay
from versionmart.sources.schemas import FACT_SCHEMA
from versionmart.sources.store import (
    ACCEPTED,
    BASE,
    CODEC,
    MERGED,
    LogEntry,
    StoreState,
    VersionStore,
    new_attempt,
    unused_attempts,
    write_again,
)

DIM_SCHEMAS = {
    "date": "date date, date_id int, year int, month int, day int, weekday_name string, is_weekend string",
    "phone": "phone_id bigint, phone_type string",
    "route": "route_id bigint, route_category string",
    "address": "address_id bigint, address_class string",
    "ping": "ping_id bigint, ping_result double, ping_ts timestamp_ntz",
}
CUSTOMER_SCHEMA = "entity_id bigint, email string"
MARKED_CUSTOMER_SCHEMA = "entity_id bigint, email string, old_email string, changed boolean"
CALENDAR_START = dt.date(2025, 1, 1)
CALENDAR_END = dt.date(2045, 12, 31)


class BrokenKeysWarning(UserWarning):
    """A load left repeated keys, missing keys or references without a target."""


class Mart:
    def __init__(self, spark: SparkSession, root: str, history: HistoryReplay, sentinel: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = history
        self.sentinel = sentinel
        self.fact_store = VersionStore(spark, f"{self.root}/fact", FACT_SCHEMA)

    # -- tables ----------------------------------------------------------
    def dim(self, name: str) -> DataFrame:
        """A dimension as first built (empty before the first load)."""
        if not self.fact_store.accepted():
            return self.spark.createDataFrame([], DIM_SCHEMAS[name])
        return self._written_dim(name)

    def _written_dim(self, name: str) -> DataFrame:
        return self.spark.read.schema(DIM_SCHEMAS[name]).parquet(f"{self.root}/dims/{name}")

    def dims(self) -> dict[str, DataFrame]:
        """The four lookup dimensions (empty before the first load)."""
        return {n: self.dim(n) for n in (*D.LOOKUPS, "ping")}

    def _written_dims(self) -> dict[str, DataFrame]:
        return {n: self._written_dim(n) for n in (*D.LOOKUPS, "ping")}

    def customers(self, entry: LogEntry | None = None) -> DataFrame:
        """The customer dimension after a committed run (the latest by
        default; empty before the first load)."""
        accepted = self.fact_store.accepted()
        if not accepted:
            return self.spark.createDataFrame([], CUSTOMER_SCHEMA)
        entry = entry or accepted[-1]
        folder = f"{self.root}/customer/attempt={entry.attempt}"
        return self.spark.read.schema(MARKED_CUSTOMER_SCHEMA).parquet(folder).select("entity_id", "email")

    def changes(self) -> DataFrame:
        """Email change sets of all committed runs, with run_id: the
        `changed=true` part of each run's customer dimension."""
        empty = self.spark.createDataFrame([], "run_id bigint, entity_id bigint, old_email string, new_email string")
        entries = self.fact_store.accepted()[1:]
        if not entries:
            return empty
        runs = F.broadcast(self.spark.createDataFrame([(e.attempt, e.run_id) for e in entries], "attempt string, run_id bigint"))
        folders = [f"{self.root}/customer/attempt={e.attempt}" for e in entries]
        frame = (
            self.spark.read.schema(f"{MARKED_CUSTOMER_SCHEMA}, attempt string")
            .option("basePath", f"{self.root}/customer").parquet(*folders).where("changed")
        )
        return frame.join(runs, "attempt").select("run_id", "entity_id", "old_email", F.col("email").alias("new_email"))

    def fact(self, entry: LogEntry | None = None) -> DataFrame:
        """The fact after a committed run (the latest by default)."""
        return self.fact_store.state(entry).frame()

    # -- audits ----------------------------------------------------------
    def repeated_keys(self) -> DataFrame:
        """Primary keys of the mart's tables that are repeated or missing."""
        return C.primary_key_violations(self._keyed_dims() | {"fact": (self.fact(), ["entity_id", "valid_from"])})

    def _keyed_dims(self) -> dict[str, tuple[DataFrame, list[str]]]:
        dims = {f"dim_{n}": (self.dim(n), [f"{n}_id"]) for n in DIM_SCHEMAS}
        return {"dim_customer": (self.customers(), ["entity_id"])} | dims

    def dangling_references(self, fact: DataFrame | None = None) -> DataFrame:
        """References of the fact, or of some of its rows, that have no row in their dimension."""
        targets = {f"{n}_id": (dim, f"{n}_id") for n, dim in self.dims().items()}
        date = (self.dim("date"), "date_id")
        targets |= {"entity_id": (self.customers(), "entity_id"), "valid_from_id": date, "valid_to_id": date}
        return C.foreign_key_violations(self.fact() if fact is None else fact, targets)

    def report_broken_keys(self, loads: list[LogEntry]) -> None:
        """Warns of broken keys that these loads left, with a few of them as examples.

        Only what the loads wrote is read.  Versions of earlier runs start before, so they
        can't share a key with new ones; the lookup dimensions are written by the first load."""
        attempts = [e.attempt for e in loads]
        opened = self.fact_store.rows(attempts, (H.INSERTED,))
        keyed = self._keyed_dims() if loads[0].seq == self.fact_store.accepted()[0].seq else {}
        repeated = C.primary_key_violations(keyed | {"fact": (opened, ["entity_id", "valid_from"])})
        touched = self.fact_store.rows(attempts, (H.INSERTED, H.SUPERSEDED, H.DELETED))
        for fault, found in (("repeated or missing keys", repeated),
                             ("references without a target", self.dangling_references(touched))):
            self._warn(fault, found)

    def _warn(self, fault: str, found: DataFrame) -> None:
        examples = [tuple(r) for r in found.limit(5).collect()]
        if examples:
            warnings.warn(f"{self.root} has {fault}, such as {examples}", BrokenKeysWarning, stacklevel=4)

    # -- loads -----------------------------------------------------------
    def sync(self, upto: int | None = None) -> list[LogEntry]:
        """Applies every accepted history run not yet in the mart, in order
        (the first `upto` accepted runs only, when given), then audits the keys
        of what was written."""
        done = {e.seq for e in self.fact_store.entries()}
        before = set(done)
        accepted = self.history.accepted_runs()
        for entry in accepted if upto is None else accepted[:upto]:
            if entry.seq in done:
                continue
            if not done:
                self._init(entry)
            else:
                self._run(entry)
            done.add(entry.seq)
        if done > before:
            self.report_broken_keys([e for e in self.fact_store.accepted() if e.seq not in before])
        return self.fact_store.accepted()

    def _versions(self, entry: LogEntry, changes: tuple[str, ...]) -> DataFrame:
        return self.history.store.rows([entry.attempt], changes)

    def _commit(self, entry: LogEntry, attempt: str, counts: dict) -> None:
        self.fact_store.commit(LogEntry(
            entry.seq, entry.run_id, attempt, ACCEPTED, None, entry.run_ts, entry.close_ts, entry.purge_cutoff,
            counts.get(H.INSERTED, 0), counts.get(H.SUPERSEDED, 0), counts.get(H.DELETED, 0), 0,
            counts.get(H.KEPT, 0) + counts.get(H.INSERTED, 0), None, None,
        ))

    def _init(self, entry: LogEntry) -> None:
        versions = self._versions(entry, H.OPEN_CHANGES).select(*self.history.spec.history_columns)
        D.calendar(CALENDAR_START, CALENDAR_END).write.mode("overwrite").parquet(f"{self.root}/dims/date")
        for name, column in D.LOOKUPS.items():
            D.lookup_dimension(versions, column, f"{name}_id").write.mode("overwrite").parquet(f"{self.root}/dims/{name}")
        D.ping_dimension(versions).write.mode("overwrite").parquet(f"{self.root}/dims/ping")
        attempt = new_attempt(entry.seq)
        customers = D.customer_dimension(versions)
        if self.sentinel is not None:
            customers = customers.withColumn("email", F.when(F.col("email") == self.sentinel, None).otherwise(F.col("email")))
        marked = customers.select("entity_id", "email", F.lit(None).cast("string").alias("old_email"), F.lit(False).alias("changed"))
        marked.write.mode("overwrite").partitionBy("changed").parquet(f"{self.root}/customer/attempt={attempt}")
        fact = build_fact(versions, self._written_dims()).withColumn("change", F.lit(H.INSERTED))
        _, counts = self.fact_store.write(entry.seq, fact, attempt)
        self._commit(entry, attempt, counts)

    def _run(self, entry: LogEntry) -> None:
        spec = self.history.spec
        clock = run_clock(entry.run_ts, spec.gap_minutes, spec.retention_days)
        opened = self._versions(entry, (H.INSERTED,)).select(*spec.history_columns)
        closed = self._versions(entry, (H.SUPERSEDED, H.DELETED)).select("entity_id", "valid_from", "valid_to", "change")
        previous = self.fact_store.accepted()[-1]
        attempt = new_attempt(entry.seq)
        marked = D.upsert_few_customers(self.customers(previous), opened, sentinel=self.sentinel)
        marked.write.mode("overwrite").option("compression", CODEC).partitionBy("changed").parquet(f"{self.root}/customer/attempt={attempt}")
        open_fact = StoreState(self.fact_store, self.fact_store.accepted()).open_rows()
        new_facts = build_fact(opened, self._written_dims())
        _, counts = self.fact_store.write(entry.seq, advance_fact(open_fact, new_facts, closed, clock), attempt)
        self._commit(entry, attempt, counts)

    # -- erasing ---------------------------------------------------------
    def erase(self, keys: DataFrame) -> None:
        """Takes the keys (a frame of ``entity_id`` alone) out of the fact, the customers and
        their change sets, in one commit.  The replaced files are among ``unused``."""
        entries, mark = self.fact_store.accepted(), uuid.uuid4().hex[:12]
        if not entries:
            return
        held = self.stored_customers([e.attempt for e in entries]).join(keys, "entity_id", "left_semi")
        touched = self.fact_store.holding(keys) | {r[0] for r in held.select("attempt").distinct().collect()}
        if not touched:
            return
        records = self.fact_store.without(keys, touched, mark)
        rows = self.stored_customers(sorted(touched))
        write_again(rows, keys, touched, mark, f"{self.root}/customer", ("attempt", "changed"), rows.schema)
        self.fact_store.commit(*records)

    def stored_customers(self, attempts: list[str]) -> DataFrame:
        """The customers that the given loads wrote, with their change sets."""
        folders = [f"{self.root}/customer/attempt={a}" for a in attempts]
        found = self.spark.read.schema(f"{MARKED_CUSTOMER_SCHEMA}, attempt string")
        return found.option("basePath", f"{self.root}/customer").parquet(*folders)

    def unused(self) -> list[str]:
        """Folders of loads that were replaced or stopped half-way, for the caller to remove."""
        entries = self.fact_store.accepted()
        if not entries:
            return []
        schema = self.stored_customers([entries[-1].attempt]).schema
        return self.fact_store.unused() + unused_attempts(self.spark, f"{self.root}/customer", schema, entries)

    # -- rebuilding ------------------------------------------------------
    def rebuild_into(self, root: str, history: HistoryReplay) -> "Mart":
        """A new mart in the folder ``root`` with every version of ``history``.

        Members of this mart's dimensions keep their ids; values that they lack follow the
        largest one.  The log record is written last, so a rebuild that stopped half-way
        leaves an empty mart and is done again, and a finished one is returned as it is.
        Later runs of ``history`` are applied to the new mart by ``sync``.
        """
        made = Mart(self.spark, root, history, self.sentinel)
        if made.fact_store.entries():
            return made
        versions, judged = history.history(), history.store.accepted()
        for name, columns in {**{n: [c] for n, c in D.LOOKUPS.items()}, "ping": list(D.PING_COLUMNS)}.items():
            D.extended(self.dim(name), versions, columns, f"{name}_id").write.mode("overwrite").parquet(f"{made.root}/dims/{name}")
        ends = F.array("valid_from", "valid_to")
        first, last = versions.agg(F.min(F.array_min(ends)), F.max(F.array_max(ends))).first()
        first, last = (t.date() if t else CALENDAR_START for t in (first, last))
        days = D.calendar(min(first, CALENDAR_START), max(last, CALENDAR_END))
        days.write.mode("overwrite").parquet(f"{made.root}/dims/date")
        seq = judged[-1].seq
        attempt = new_attempt(seq)
        known = self.customers()
        lacking = D.customer_dimension(versions.join(known, "entity_id", "left_anti"))
        marked = known.unionByName(lacking).select("*", F.lit(None).cast("string").alias("old_email"), F.lit(False).alias("changed"))
        marked.write.partitionBy("changed").parquet(f"{made.root}/customer/attempt={attempt}")
        change = F.when(F.col("valid_to").isNull(), H.INSERTED).otherwise(H.CLOSED)
        _, counts = made.fact_store.write(seq, build_fact(versions, made._written_dims()).withColumn("change", change), attempt)
        base = replace(judged[-1], attempt=attempt, status=BASE, open_after=counts[H.INSERTED], revision=0)
        made.fact_store.commit(*(replace(e, attempt=None, status=MERGED, revision=0) for e in judged[:-1]), base)
        made._warn("references without a target", made.dangling_references())
        return made
