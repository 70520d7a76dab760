"""Data-quality profiles of delivered snapshots."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versionmart.config import HistorySpec
from versionmart.functions import parse_decimal, value_text


def ping_result_parse(delivered: DataFrame, column: str = "ping_result") -> DataFrame:
    """Each distinct raw text (NULL as one row), the number it parses to and
    how many delivered rows carry it.  Counting happens before parsing, so
    the parser runs once per distinct text."""
    counts = delivered.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(column, parse_decimal(F.col(column)).alias("ping_value"), "row_count")


def column_profile(rows: DataFrame, spec: HistorySpec) -> DataFrame:
    """Per run and tracked column: rows, NULLs, exact distinct non-NULL
    values, and the most frequent non-NULL value as text (ties to the
    smaller text by code points) with its count.

    The columns are unpivoted to (run, column, text) and counted per value
    with partial aggregation, so a value held by many rows is folded before
    the shuffle; the per-column pass then works on distinct values only.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    cols = list(spec.tracked)
    stacked = rows.select(
        spec.run_id,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), value_text(F.col(c), types[c]).alias("value")) for c in cols
        ])).alias("_v"),
    ).select(spec.run_id, "_v.column_name", "_v.value")
    per_value = stacked.groupBy(spec.run_id, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))))
    prof = per_value.groupBy(spec.run_id, "column_name").agg(
        F.sum("n").alias("row_total"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        top.alias("_top"),
    )
    return prof.select(
        spec.run_id, "column_name",
        F.col("row_total").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.col("distinct_count").cast("bigint"),
        F.col("_top.v").alias("top_value"),
        F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("bigint").alias("top_count"),
    )


def approx_distinct_per_run(rows: DataFrame, spec: HistorySpec, rsd: float = 0.01) -> DataFrame:
    """Per run: exact rows, and HyperLogLog estimates of distinct emails,
    (ping_result, ping_ts) pairs with NULL as a value, and address classes.
    With rsd 0.01 the estimates stay well inside 5% of the exact counts."""
    return rows.groupBy(spec.run_id).agg(
        F.count(F.lit(1)).alias("row_total"),
        F.approx_count_distinct("email", rsd).alias("approx_emails"),
        F.approx_count_distinct(F.struct("ping_result", "ping_ts"), rsd).alias("approx_pings"),
        F.approx_count_distinct("address_class", rsd).alias("approx_address_classes"),
    )


def _fold(s: str) -> str:
    return unicodedata.normalize("NFC", s).strip().lower()


@F.pandas_udf(T.BooleanType())
def cosmetic_equal(old: pd.Series, new: pd.Series) -> pd.Series:
    """True when both texts are present and equal after NFC normalisation,
    trimming white space and Unicode default lower-casing.  Spark has no
    Unicode normalisation function, so this runs in Arrow batches, only on
    rows whose emails already differ."""
    out = [
        (a is not None and b is not None and _fold(a) == _fold(b))
        for a, b in zip(old.where(old.notna(), None), new.where(new.notna(), None))
    ]
    return pd.Series(out, dtype=bool)


@F.pandas_udf(T.StringType())
def _folded(texts: pd.Series) -> pd.Series:
    return texts.map(_fold)


def with_mailbox(rows: DataFrame, email: str = "email") -> DataFrame:
    """``rows`` with the mailbox their ``email`` names, which case, outer white space and
    Unicode composition don't change.  Rows whose mailbox is missing or empty are left out.
    Only texts that are not plain ASCII pass through Python."""
    ascii_only = F.col(email).rlike(r"^\p{ASCII}*$")
    plain = F.lower(F.regexp_replace(email, r"^[\x09-\x0D\x1C-\x20]+|[\x09-\x0D\x1C-\x20]+$", ""))
    both = rows.where(ascii_only).withColumn("mailbox", plain).unionByName(
        rows.where(~ascii_only).withColumn("mailbox", _folded(email))
    )
    return both.where("mailbox != ''")
