"""Rendering values as text and fingerprinting rows.

All expressions are built-in Spark functions, so hashing stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versionmart.config import HASH_NULL_TEXT, HASH_SEPARATOR


def _timestamp_text(c: Column) -> Column:
    # Casting a zone-less timestamp to text does not depend on the session
    # time zone (date_format would shift values inside a daylight-saving gap).
    # Spark trims trailing zeros of the fraction; pad it back to six digits,
    # and leave it out entirely when it is zero.
    s = c.cast("string")
    return F.when(F.instr(s, ".") > 0, F.rpad(s, 26, "0")).otherwise(s)


def value_text(c: Column, data_type: T.DataType) -> Column:
    """Text of a value: integers in decimal, strings unchanged, timestamps as
    'YYYY-MM-DD HH:MM:SS' plus '.ffffff' when the fraction is not zero.
    NULL stays NULL."""
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return _timestamp_text(c)
    if isinstance(data_type, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if isinstance(data_type, T.StringType):
        return c
    return c.cast("string")


def _typed_texts(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [value_text(F.col(c), types[c]) for c in columns]


def row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Lower-case hex SHA-256 of the values joined by the separator, NULL as
    'NULL'.  Nothing is trimmed or case-folded; a NULL and the text 'NULL'
    hash alike, as in the stored histories."""
    parts = [F.coalesce(t, F.lit(HASH_NULL_TEXT)) for t in _typed_texts(df, columns)]
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256)


def _row_text(df: DataFrame, columns: Sequence[str]) -> Column:
    """Every value as 'V<bytes>:<text>;' and NULL as 'N;', so NULL differs from every
    text and no value can spill into its neighbour."""
    parts = [
        F.when(t.isNull(), F.lit("N;")).otherwise(
            F.concat(F.lit("V"), F.octet_length(t).cast("string"), F.lit(":"), t, F.lit(";"))
        )
        for t in _typed_texts(df, columns)
    ]
    return F.concat(*parts)


def row_hash_safe(df: DataFrame, columns: Sequence[str]) -> Column:
    """Injective fingerprint of the values.  Hashed with SHA-256, lower-case hex."""
    return F.sha2(_row_text(df, columns), 256)


def short_hash(text: Column) -> Column:
    """8 bytes that stand for a text where rows of one key are only compared with each
    other, an eighth of a SHA-256 in hex, which no codec for shuffled rows makes smaller."""
    return F.xxhash64(text)


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """8 bytes that stand for a row, like a short hash: equal for rows with equal values, NULLs
    included.  The values are hashed as they are, which costs far less than their text.  A hash
    passes NULLs over, so where they are is hashed too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def key_text(df: DataFrame, columns: Sequence[str]) -> Column:
    """Key parts as text joined by '|', NULL as 'NULL' (used by key audits)."""
    parts = [F.coalesce(t, F.lit(HASH_NULL_TEXT)) for t in _typed_texts(df, columns)]
    return F.concat_ws("|", *parts)
