"""Test that jobs return typed, empty results instead of failing on empty source tables."""

import pytest

from tests.support import running_jobs
from touchledger.jobs import JOBS

METADATA_ROW_COUNTS = {"source_tables_snapshot": 15, "required_columns_check": 14}


@pytest.fixture(scope="module")
def runs(request, spark, empty_shop):
    with running_jobs(request, spark, empty_shop) as futures:
        yield futures


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(runs, name):
    _, rows = runs[name].result()
    assert len(rows) == METADATA_ROW_COUNTS.get(name, 0)
