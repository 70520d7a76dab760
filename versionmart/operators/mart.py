"""The versioned fact table: lookups of surrogate ids, first build and the
per-run update."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionmart.functions import date_key
from versionmart.functions.temporal import RunClock, ntz
from versionmart.operators import history as H
from versionmart.operators.dimensions import LOOKUPS, PING_COLUMNS
from versionmart.operators.skew import COMMON_ROWS, lookup_join, split_by_keys
from versionmart.sources.schemas import FACT_COLUMNS


def lookup(df: DataFrame, dim: DataFrame, cols: list[str], id_col: str, null_safe: bool = False,
           common_rows: int | None = None) -> DataFrame:
    """Adds `id_col` from the dimension member equal on `cols`.

    By default a NULL part matches nothing (id NULL).  With `null_safe` a
    NULL part matches a member holding NULL there.  With `common_rows`, keys
    that at least so many rows share are kept out of the shuffle.
    """
    members = dim.select(*cols, id_col)
    keys = cols
    if null_safe:
        # NULL becomes a value of its own: a stand-in and a flag.
        kinds = {f.name: f.dataType for f in dim.schema}
        stand_in = {c: F.lit({"string": ""}.get(kinds[c].typeName())).cast(kinds[c]) for c in cols}
        for c in cols:
            if kinds[c].typeName() != "string":
                stand_in[c] = F.lit("1970-01-01" if "timestamp" in kinds[c].typeName() else "0").cast(kinds[c])
        whole = {f"_key_{c}": F.coalesce(F.col(c), stand_in[c]) for c in cols} | {f"_null_{c}": F.col(c).isNull() for c in cols}
        df, members, keys = df.withColumns(whole), members.withColumns(whole).drop(*cols), list(whole)
    if common_rows is None:
        joined = df.join(members, keys, "left")
    else:
        joined = lookup_join(df, members, keys, common_rows=common_rows)
    return joined.drop(*(k for k in keys if k not in cols))


def build_fact(versions: DataFrame, dims: dict[str, DataFrame], null_safe: bool = False) -> DataFrame:
    """One fact row per version: descriptive values replaced by surrogate
    ids, the flags as stored, and yyyymmdd keys of both validity ends.  The
    ping dimension grows with the data and one test ping can hold a large part
    of the versions, so its common pairs are joined apart."""
    out = versions
    for name, column in LOOKUPS.items():
        out = lookup(out, dims[name], [column], f"{name}_id", null_safe)
    out = lookup(out, dims["ping"], list(PING_COLUMNS), "ping_id", null_safe, COMMON_ROWS)
    out = out.withColumns({
        "valid_from_id": date_key(F.col("valid_from")),
        "valid_to_id": date_key(F.col("valid_to")),
    })
    return out.select(*FACT_COLUMNS)


def advance_fact(open_fact: DataFrame, new_facts: DataFrame, closed: DataFrame, clock: RunClock) -> DataFrame:
    """One run on the open fact rows.  `closed` holds the versions the
    history run closed (entity_id, valid_from, valid_to, change); those fact
    rows take the same end and its date key, and only rows of their keys are
    shuffled.  New fact rows, which all start at
    the run's clock, are added unless their version is already present, so
    applying a run twice changes nothing.  Returns rows with `change` like the
    history run."""
    key = ["entity_id", "valid_from"]
    ends = closed.select(*key, F.col("valid_to").alias("_end"), F.col("change").alias("_why"))
    touched, rest = split_by_keys(open_fact.select(*FACT_COLUMNS), closed, "entity_id")
    current = touched.join(ends, key, "left")
    current = current.select(
        *[c for c in FACT_COLUMNS if c not in ("valid_to", "valid_to_id")],
        F.coalesce(F.col("_end"), F.col("valid_to")).alias("valid_to"),
        date_key(F.coalesce(F.col("_end"), F.col("valid_to"))).alias("valid_to_id"),
        F.coalesce(F.col("_why"), F.lit(H.KEPT)).alias("change"),
    ).select(*FACT_COLUMNS, "change")
    present = open_fact.where(F.col("valid_from") == ntz(clock.run_ts)).select(*key)
    fresh = new_facts.join(present, key, "left_anti").select(*FACT_COLUMNS).withColumn(
        "change", F.lit(H.INSERTED)
    )
    return rest.withColumn("change", F.lit(H.KEPT)).unionByName(current).unionByName(fresh)
