"""Tests that streaming results match batch results despite out-of-order rows and crashes between writes."""

from __future__ import annotations

from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from logloom.feeds.cdn import CDN
from logloom.feeds.media import ENCODER, ENCODER_METRICS
from logloom.feeds.normalize import get_rejected_records
from logloom.feeds.waf import WAF
from logloom.plans.logs import Logs
from logloom.plans.syslog.processor import PROCESSED_TABLE, read_all_results
from logloom.statements import build_statement
from logloom.streaming import ingest, pairing, summaries
from tests.builders import at, write_landing
from tests.compare import assert_same_rows, run_sql
from tests.crowded import generate_skewed_tables
from tests.stops import crash_before_commit


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory) -> Logs:
    return Logs(
        spark,
        write_landing(
            tmp_path_factory.mktemp("archive"), generate_skewed_tables(seed=1)
        ),
    )


@pytest.fixture
def run(spark, logs, tmp_path):
    """Stream tables in three shuffled batches; the second crashes before committing ``crash_table`` and is retried."""
    stream_input = Logs(spark, str(tmp_path / "arriving"))

    def write_input_batch(name: str, batch_index: int) -> None:
        rows = pyarrow.parquet.read_table(logs.path(name))
        shuffled_indices = Random(name).sample(range(len(rows)), len(rows))
        Path(stream_input.path(name)).mkdir(parents=True, exist_ok=True)
        pyarrow.parquet.write_table(
            rows.take(shuffled_indices[batch_index::3]),
            f"{stream_input.path(name)}/{batch_index}.parquet",
        )

    def run_stream(start_query, tables: list[str], crash_table: str) -> None:
        for batch_index in range(3):
            for name in tables:
                write_input_batch(name, batch_index)
            if batch_index == 1:
                with crash_before_commit(crash_table), pytest.raises(
                    StreamingQueryException, match="Stop"
                ):
                    start_query(*map(stream_input.stream, tables)).awaitTermination()
            start_query(*map(stream_input.stream, tables)).awaitTermination()

    return run_stream


@pytest.fixture
def holds(logs, warehouse):
    """Return a function that asserts a table matches the result of a named SQL statement."""

    def assert_matches_statement(table_name: str, statement_name: str) -> None:
        expected = run_sql(logs.folder, build_statement(statement_name))
        assert_same_rows(
            warehouse.table(table_name).read().select(*expected[0]), expected
        )

    return assert_matches_statement


def test_fan_out_matches_batch(logs, warehouse, run, holds):
    feeds = [WAF, ENCODER]
    run(
        partial(ingest.start_feeds, logs=logs, warehouse=warehouse, feeds=feeds),
        ["deliveries"],
        "encoder",
    )
    holds("waf", "ingest_waf")
    holds("encoder", "ingest_encoder_logs")
    expected_df = get_rejected_records(logs.mixed_records("deliveries"), feeds).filter(
        "reason = 'unrouted'"
    )
    assert expected_df.count() == 3
    for feed in feeds:
        expected_df = expected_df.union(
            get_rejected_records(logs.records(feed.name), [feed])
        )
    assert_same_rows(warehouse.table("quarantine").read(), expected_df)


def test_syslog_processing_matches_batch(logs, warehouse, run):
    counts_by_load = {}
    start_query = partial(
        ingest.start_syslog, warehouse=warehouse, report=counts_by_load.__setitem__
    )
    run(start_query, ["syslog_records"], PROCESSED_TABLE)
    expected = run_sql(logs.folder, build_statement("process_syslog_records"))
    assert_same_rows(read_all_results(warehouse), expected)
    assert [load.number for load in counts_by_load] == [0, 1, 2]
    assert sum(counts.processed for counts in counts_by_load.values()) == sum(
        row["result"] == "Ok" for row in expected
    )
    assert sum(
        counts.processed + counts.failed for counts in counts_by_load.values()
    ) == len(expected)


def test_retried_gateway_events_are_deduplicated(logs, warehouse, run, holds):
    start_query = partial(ingest.start_distinct_gateway, logs=logs, warehouse=warehouse)
    run(start_query, ["http_batches"], ingest.DISTINCT_GATEWAY_TABLE)
    holds(ingest.DISTINCT_GATEWAY_TABLE, "stream_dedupe_gateway")
    quarantined_df = warehouse.table("quarantine").read()
    assert 0 < quarantined_df.count() == quarantined_df.distinct().count()


def test_action_counts_match_batch(warehouse, run, holds):
    run(
        partial(summaries.start_action_counts, warehouse=warehouse),
        ["waf_log"],
        summaries.ACTION_COUNTS_TABLE,
    )
    holds(summaries.ACTION_COUNTS_TABLE, "stream_waf_action_counts")


def test_events_beyond_allowed_lateness_are_dropped(
    spark, landing, warehouse, tmp_path
):
    stream_input = Logs(spark, str(tmp_path / "arriving"))
    for hours in ([0, 10], [0, 10]):
        rows = [{"timestamp": at(hour * 3600), "waf_action": "ALLOW"} for hour in hours]
        landing(waf_log=rows).table("waf_log").write.mode("append").parquet(
            stream_input.path("waf_log")
        )
        summaries.start_action_counts(
            stream_input.stream("waf_log"), warehouse, lateness="2 hours"
        ).awaitTermination()
    counts_df = (
        warehouse.table(summaries.ACTION_COUNTS_TABLE).read().orderBy("window_start")
    )
    assert [row.requests for row in counts_df.collect()] == [1, 2]


def test_latest_metrics_match_batch(logs, warehouse, run, holds):
    def start_query(deliveries_df):
        return summaries.start_latest_points(
            logs.with_table("deliveries", deliveries_df).rows(ENCODER_METRICS),
            warehouse,
        )

    run(start_query, ["deliveries"], summaries.LATEST_POINTS_TABLE)
    holds(summaries.LATEST_POINTS_TABLE, "stream_latest_metrics")


def test_viewing_sessions_match_batch(logs, warehouse, run, holds):
    def start_query(cdn_records_df):
        return summaries.start_viewing_sessions(
            logs.with_table("cdn_records", cdn_records_df).rows(CDN), warehouse
        )

    run(start_query, ["cdn_records"], summaries.VIEWING_SESSIONS_TABLE)
    holds(summaries.VIEWING_SESSIONS_TABLE, "stream_playback_sessions")


def test_waf_cdn_join_matches_batch(logs, warehouse, run, holds):
    def start_query(waf_df, cdn_records_df):
        return pairing.start_pairing(
            waf_df, logs.with_table("cdn_records", cdn_records_df).rows(CDN), warehouse
        )

    run(start_query, ["waf_log", "cdn_records"], f"{pairing.PAIRS_TABLE}.cdn")
    holds(pairing.PAIRS_TABLE, "stream_join_waf_cdn")


def test_replay_rejects_non_empty_warehouse(spark, logs, warehouse):
    warehouse.table("t").append(spark.range(1))
    with pytest.raises(FileExistsError):
        ingest.stream_resume_waf(spark, logs.folder, warehouse.path)
