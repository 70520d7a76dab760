"""Lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(c: Column) -> Column:
    """DOUBLE denoted by the text after trimming surrounding white space, when
    it is a plain decimal number; NULL for anything else ('n/a', '', 'NaN',
    '1d', NULL).  Stricter than try_cast, which also accepts type suffixes and
    special values."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))
