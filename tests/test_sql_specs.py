"""Test that every job with a SQL spec returns the same rows as that spec."""

import pytest

from dipwatch.cli import discover_jobs
from dipwatch.sql_specs import has_spec
from tests.support import assert_same_rows, run_spec_sql

JOBS_WITH_SPECS = sorted(filter(has_spec, discover_jobs()))


@pytest.mark.parametrize("tables", ["messy_dir", "sample_dir"])
@pytest.mark.parametrize("job", JOBS_WITH_SPECS)
def test_job_matches_sql_spec(spark, request, job, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_spec_sql(input_dir, job)
    assert expected.num_rows > 0
    assert_same_rows(discover_jobs()[job](spark, input_dir), expected)
