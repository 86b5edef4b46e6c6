"""Test that every job with a reference SQL query matches its result exactly on the sample and edge-case datasets."""

from pathlib import Path

import pytest

from skyledger.plans.catalog import JOBS
from skyledger.plans.sql import JOBS_WITH_SQL, expected_sql
from tests.support.parallel import run_cases_in_parallel
from tests.support.tables import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def result_of(request, inputs):
    yield from run_cases_in_parallel(
        request,
        test_job_matches_sql,
        lambda job, data: JOBS[job](*inputs[data]).toArrow(),
    )


@pytest.mark.parametrize("data", ["sample", "untidy", "odd"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql(result_of, inputs, job, data):
    if data == "untidy" and not Path(inputs[data][1]).exists():
        pytest.skip("there is no untidy copy of the sample")
    expected = run_sql(inputs[data][1], expected_sql(job))
    actual = result_of(job=job, data=data)

    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
