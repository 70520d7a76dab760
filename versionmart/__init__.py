"""versionmart: versioned history and star schema from repeated full snapshots, on Spark.

The library turns repeated full snapshots of an operational table into a
slowly changing dimension of type 2 (one row per version, with a validity
interval), and maintains a star schema (lookup, calendar and customer
dimensions plus a versioned fact table) from that history.  Every operator is
a DataFrame-to-DataFrame function built from Spark's own expressions, so the
work is planned by Catalyst and runs distributed.
"""

from versionmart.config import HistorySpec, CONTACT_SPEC

__all__ = ["HistorySpec", "CONTACT_SPEC"]
