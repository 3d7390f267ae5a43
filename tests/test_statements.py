"""Tests that every job with a SQL statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from logloom.jobs import discover_jobs
from logloom.statements import build_statement, statement_names
from tests.builders import write_landing
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.crowded import generate_skewed_tables
from tests.together import submit_selected_cases

JOBS = {name: job for name, job in discover_jobs().items() if name in statement_names()}


@pytest.fixture(scope="module")
def outcomes(request, spark, sample, tmp_path_factory):
    input_dirs = {
        "sample": sample,
        "crowded": write_landing(
            tmp_path_factory.mktemp("crowded"), generate_skewed_tables()
        ),
    }

    def run_job_and_sql(name: str, logs: str):
        return collect_rows(JOBS[name](spark, input_dirs[logs])), run_sql(
            input_dirs[logs], build_statement(name)
        )

    yield from submit_selected_cases(request, run_job_and_sql)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("logs", ["sample", "crowded"])
def test_job_matches_sql_statement(outcomes, name, logs):
    actual, expected = outcomes[logs, name].result()
    assert expected
    assert_same_rows(actual, expected)
