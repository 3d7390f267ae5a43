"""Regression tests for the query plan properties that let jobs scale."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame

from logloom.feeds import FEEDS, FEEDS_BY_SOURCE
from logloom.feeds.normalize import normalize, with_event_time
from logloom.jobs import discover_jobs
from logloom.plans.ingest.raw import rejects_of
from logloom.plans.logs import Logs
from logloom.plans.waf.dashboard import View, count_requests_by
from logloom.plans.waf.saved_views import view_counts
from logloom.sources.envelopes import delivery_records
from logloom.storage.tables import Layout
from tests.builders import at
from tests.compare import plan_of

JOBS = discover_jobs()
# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


def max_codegen_method_size(df: DataFrame) -> int:
    codegen_output = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "codegen"
    )
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))


def final_plan(df: DataFrame) -> str:
    df.collect()
    return plan_of(df).partition("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", FEEDS)
def test_feed_avoids_shuffle_and_stays_within_jit_limit(spark, tiny, setting, name):
    setting("spark.sql.adaptive.enabled", "false")
    df = normalize(Logs(spark, tiny).records(name), FEEDS[name], keep_rejects=True)
    assert all(
        "asked" in exchange for exchange in re.findall(r"Exchange hash.*", plan_of(df))
    )
    assert "SortMergeJoin" not in plan_of(df)
    assert max_codegen_method_size(df) <= JIT_LIMIT


def test_widest_report_stages_stay_within_jit_limit(spark, tiny, setting):
    setting("spark.sql.adaptive.enabled", "false")
    logs = Logs(spark, tiny)
    counts_df = view_counts(logs.table("waf_log"), logs.table("dashboard_views"))
    rejected_dfs = [
        rejects_of(logs, source)
        for source in ("cdn_records", "deliveries", "syslog_records")
    ]
    http_events_df = with_event_time(
        logs.mixed_records("http_batches"), FEEDS_BY_SOURCE["http_batches"]
    )
    for df in (
        counts_df,
        *rejected_dfs,
        http_events_df,
        JOBS["feed_arrival_lag"](spark, tiny),
    ):
        assert max_codegen_method_size(df) <= JIT_LIMIT


@pytest.mark.parametrize("name", ["cdn_latency_percentiles", "gateway_route_health"])
def test_branching_plan_scans_raw_input_once(spark, sample, name):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*(?:line|body)#",
                final_plan(JOBS[name](spark, sample)),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "feed_dashboards_refresh",
        "media_channel_health",
        "packager_log_metric_reconciliation",
    ],
)
def test_multi_feed_reports_parse_deliveries_once(spark, tiny, name):
    with patch(
        "logloom.plans.logs.delivery_records", wraps=delivery_records
    ) as delivery_records_spy:
        assert "body#" not in plan_of(JOBS[name](spark, tiny))
    assert delivery_records_spy.call_count == 1


def test_consecutive_requests_are_linked_without_reparsing(spark, tiny):
    assert "line#" not in plan_of(JOBS["cdn_bitrate_switches"](spark, tiny))


@pytest.mark.parametrize(
    "name",
    [
        "cdn_top_paths",
        "waf_picker_top_values",
        "ad_fill_rates",
        "ad_creative_frequency",
    ],
)
def test_rank_limits_apply_before_the_shuffle(spark, tiny, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(JOBS[name](spark, tiny)))


def test_panel_prunes_partitions_and_columns_and_pushes_down_filters(
    spark, tiny, warehouse, setting
):
    setting("spark.sql.maxMetadataStringLength", "2000")
    table = warehouse.table("waf")
    table.append(Logs(spark, tiny).table("waf_log"), layout=Layout("timestamp"))
    plan = plan_of(
        count_requests_by(
            table.read(), View.two_days_to(at(0), request_method=["GET"]), "waf_action"
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*event_date#\d+ >= 2024-02-29", plan)
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(timestamp.*EqualTo\(request_method,GET\)",
        plan,
    )
    assert (
        "ReadSchema: struct<timestamp:timestamp,request_method:string,waf_action:string>"
        in plan
    )
