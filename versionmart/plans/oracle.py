"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each job with a statement has a .sql file beside this module, named after the
job; the statement reads the input tables registered as views under their own
names (contact_snapshot, contact_history, load_run).  The tests compare the
Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text."""
    out = {}
    for item in sorted(resources.files("versionmart.plans").iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out
