"""Tests for invariants shared by all jobs, run against empty landing tables."""

from __future__ import annotations

import re

import pytest

from logloom.jobs import discover_jobs
from tests.builders import write_landing
from tests.compare import plan_of
from tests.together import submit_selected_cases

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    folder = write_landing(tmp_path_factory.mktemp("empty"), {})

    def run_job(name: str):
        result_df = JOBS[name](spark, folder)
        return plan_of(result_df), result_df.collect()

    yield from submit_selected_cases(request, run_job)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_produces_empty_output(outcomes, name):
    _, rows = outcomes[name,].result()
    assert rows == []


@pytest.mark.parametrize("name", JOBS)
def test_plan_avoids_cross_joins_python_udfs_and_single_partition_bottlenecks(
    outcomes, name
):
    plan, _ = outcomes[name,].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|Coalesce 1", plan)
    assert all(
        "partial_" in child_node
        for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    )
