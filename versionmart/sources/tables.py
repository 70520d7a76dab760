"""Checked reads of the input tables and the run manifest."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from versionmart.sources.schemas import HISTORY_SCHEMA, LOAD_RUN_SCHEMA, SNAPSHOT_SCHEMA


class SchemaMismatchError(ValueError):
    """A file's own schema differs from the declared one."""


def read_checked(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads Parquet at `path` with the declared schema.  The files' schemas are
    merged, so a column must have the declared type in every file that carries
    it, and each file must have every column; a mismatch is refused instead of being
    coerced or filled with NULLs."""
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error).upper():
            raise
        raise SchemaMismatchError(f"{path}: its files differ in the type of a column") from error
    found = {f.name: f.dataType for f in merged.fields}
    problems = []
    for f in schema.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"{f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{path}: " + "; ".join(problems))
    rows = spark.read.schema(schema).parquet(path)
    _check_files(spark, rows.inputFiles(), {f.name for f in schema.fields})
    return rows


#: Files found to have all columns of a schema; files are never rewritten in place.
_COMPLETE: set[tuple[str, frozenset]] = set()


def _check_files(spark: SparkSession, files: list[str], columns: set[str]) -> None:
    """Refuses a file that lacks a column which others have.  Only footers are read, of
    files not seen before, several at a time."""
    new = [f for f in files if (f, frozenset(columns)) not in _COMPLETE] if len(files) > 1 else []

    def missing(file: str) -> set[str]:
        own = spark.read.parquet(file)
        return columns - set(own.columns)

    with ThreadPoolExecutor(16) as pool:
        for file, lacking in zip(new, pool.map(missing, new)):
            if lacking:
                raise SchemaMismatchError(f"{file}: missing column {', '.join(sorted(lacking))}")
            _COMPLETE.add((file, frozenset(columns)))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return read_checked(spark, path, SNAPSHOT_SCHEMA)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return read_checked(spark, path, HISTORY_SCHEMA)


def manifest_frame(spark: SparkSession, path: str) -> DataFrame:
    """The load runs, a run listed more than once counted once."""
    return read_checked(spark, path, LOAD_RUN_SCHEMA).dropDuplicates(["run_id"])


@dataclass(frozen=True)
class Run:
    run_id: int
    run_ts: dt.datetime


def read_manifest(spark: SparkSession, path: str) -> list[Run]:
    """The load runs listed in a file, in the order of runs_in_order."""
    return runs_in_order(manifest_frame(spark, path))


def runs_in_order(manifest: DataFrame) -> list[Run]:
    """The load runs in run_ts order (ties by run_id).  The manifest has one
    row per run and does not grow with the data, so it is planned on the
    driver."""
    frame = manifest.select("run_id", "run_ts").dropDuplicates(["run_id"])
    return [Run(int(r.run_id), r.run_ts) for r in frame.orderBy("run_ts", "run_id").collect()]


def runs_frame(spark: SparkSession, runs: list[Run], extra: dict[str, list] | None = None) -> DataFrame:
    """A small frame of runs (seq, run_id, run_ts and extra columns), built
    from the planned manifest, for broadcast joins."""
    extra = extra or {}
    names = ["seq", "run_id", "run_ts", *extra]
    data = [
        tuple([i + 1, r.run_id, r.run_ts, *[extra[k][i] for k in extra]])
        for i, r in enumerate(runs)
    ]
    fields = [
        T.StructField("seq", T.IntegerType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("run_ts", T.TimestampNTZType()),
    ]
    for k in extra:
        sample = next((v for v in extra[k] if v is not None), None)
        if isinstance(sample, dt.datetime):
            fields.append(T.StructField(k, T.TimestampNTZType()))
        elif isinstance(sample, bool):
            fields.append(T.StructField(k, T.BooleanType()))
        elif isinstance(sample, int):
            fields.append(T.StructField(k, T.LongType()))
        else:
            fields.append(T.StructField(k, T.StringType()))
    return spark.createDataFrame(data, T.StructType(fields)).select(*names)
