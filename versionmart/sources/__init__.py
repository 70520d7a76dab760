"""Reading and writing: declared schemas, checked table reads, the run
manifest, the run-partitioned version store and JDBC helpers."""

from versionmart.sources.schemas import SNAPSHOT_SCHEMA, HISTORY_SCHEMA, LOAD_RUN_SCHEMA
from versionmart.sources.tables import (
    SchemaMismatchError, read_checked, read_snapshot, read_history, read_manifest,
    manifest_frame, Run,
)
from versionmart.sources.workdir import work_root

__all__ = [
    "SNAPSHOT_SCHEMA", "HISTORY_SCHEMA", "LOAD_RUN_SCHEMA", "SchemaMismatchError",
    "read_checked", "read_snapshot", "read_history", "read_manifest", "manifest_frame",
    "Run", "work_root",
]
