"""Column expressions: value rendering, row hashes, parsing and date keys."""

from versionmart.functions.text import value_text, row_hash, row_hash_safe, key_text
from versionmart.functions.parse import parse_decimal
from versionmart.functions.temporal import date_key, run_clock, covered_day_bounds, ntz

__all__ = [
    "value_text", "row_hash", "row_hash_safe", "key_text", "parse_decimal",
    "date_key", "run_clock", "covered_day_bounds", "ntz",
]
