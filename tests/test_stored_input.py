"""Tests that reports return the same rows from a warehouse as from the raw input ingested into it."""

from __future__ import annotations

import pytest

from logloom.jobs import discover_jobs
from logloom.plans.ingest.loading import ingest_all_feeds
from logloom.statements import build_statement
from tests.builders import write_landing
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.crowded import generate_skewed_tables
from tests.together import submit_selected_cases

JOBS = discover_jobs()
REPORTS = (
    "ad_creative_frequency",
    "cdn_bitrate_switches",
    "cdn_ingest_lag",
    "encoder_errors_with_frame_rate",
    "feed_dashboards_refresh",
    "gateway_route_health",
    "media_channel_health",
    "waf_requests_by_action",
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    raw_dir = write_landing(
        tmp_path_factory.mktemp("raw"), generate_skewed_tables(seed=2)
    )
    warehouse_dir = str(tmp_path_factory.mktemp("stored"))
    ingest_all_feeds(spark, raw_dir, warehouse_dir)

    def run_job_and_sql(name: str):
        sql = f"WITH waf_log AS ({build_statement('ingest_waf')}) SELECT * FROM ({build_statement(name)})"
        return collect_rows(JOBS[name](spark, warehouse_dir)), run_sql(raw_dir, sql)

    yield from submit_selected_cases(request, run_job_and_sql)


@pytest.mark.parametrize("name", REPORTS)
def test_warehouse_report_matches_sql_on_raw_input(outcomes, name):
    actual, expected = outcomes[name,].result()
    assert expected
    assert_same_rows(actual, expected)
