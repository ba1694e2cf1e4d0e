"""Every job with a SQL definition returns the same rows as that definition."""

from __future__ import annotations

import pytest

from gridtide.catalog import all_jobs
from gridtide.sql_definitions import has_sql_definition
from tests.support import (
    TIGHT_LIMITS,
    assert_same_rows,
    run_sql_definition,
    write_tables,
)

JOBS = {name: job for name, job in all_jobs().items() if has_sql_definition(name)}

# Maps each scenario to its input location fixture and Spark session settings.
SCENARIOS = {
    "sample": ("small_data", {}),
    "awkward": ("awkward_data", {}),
    "oversized": ("awkward_data", TIGHT_LIMITS),
    "empty": ("empty_data", {}),
}


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request, spark, background):
    """Start the selected jobs in the background and return the input location and a future for each job."""
    fixture_name, settings = SCENARIOS[request.param]
    source = request.getfixturevalue(fixture_name)
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_jobs = [
        params["name"] for params in test_params if params["scenario"] == request.param
    ]
    return source, {
        name: background(lambda job: job(session, source).toArrow(), JOBS[name])
        for name in selected_jobs
    }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(scenario, empty_data, name):
    source, futures = scenario
    expected = run_sql_definition(source, name)
    assert expected.num_rows or source == empty_data
    assert_same_rows(futures[name].result(), expected)
