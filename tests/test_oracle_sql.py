"""Jobs compared with their reference SQL run in DuckDB."""

import os

import pytest

from compare import assert_same, duckdb_frame
from versionmart.plans import jobs
from versionmart.plans.oracle import oracle_queries

QUERIES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    assert_same(getattr(jobs, name)(spark, path), duckdb_frame(path, QUERIES[name]))
