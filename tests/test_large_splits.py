"""Each task parses and caches a bounded amount of text, regardless of input split size. The logs are synthetic."""

from __future__ import annotations

import base64
import json
from contextlib import contextmanager

import pytest

from logloom.operators import frames
from logloom.plans.ingest import loading
from logloom.plans.ingest.feeds import ingest_cdn
from logloom.plans.overview.scheduled import warehouse_reports_in_range
from logloom.plans.syslog import processor
from logloom.plans.upkeep import publishing, reloads, retention
from logloom.storage import quarantine
from logloom.storage.tables import Load
from logloom.streaming.ingest import store_distinct_gateway
from tests import builders

ROWS_PER_TASK = 20
PADDING = "x" * 1000


@pytest.fixture
def count(spark) -> int:
    """Return a row count large enough to fill four tasks per core."""
    return 4 * ROWS_PER_TASK * spark.sparkContext.defaultParallelism


@pytest.fixture
def shares(monkeypatch) -> list[int]:
    """Lower the target partition size and record the accepted row count of each partition in a load."""
    partition_sizes = []
    original_split = loading.told_apart

    @contextmanager
    def split_spy(df):
        with original_split(df) as parsed:
            partition_ids = parsed.accepted.selectExpr("spark_partition_id() AS task")
            partition_sizes.extend(
                size for _, size in partition_ids.groupBy("task").count().collect()
            )
            yield parsed

    monkeypatch.setattr(
        frames, "TEXT_BYTES_PER_TASK", ROWS_PER_TASK * len(PADDING), raising=False
    )
    monkeypatch.setattr(loading, "told_apart", split_spy)
    return partition_sizes


def identical_cdn_records(count: int) -> list[dict]:
    return builders.cdn_records(
        *[builders.cdn_line(client_ip="192.0.2.1", request_cookie=PADDING)] * count
    )


def test_single_row_group_is_parsed_in_bounded_partitions(
    spark, landing, count, shares
):
    df = ingest_cdn(spark, landing(cdn_records=identical_cdn_records(count)).folder)
    assert sorted(df.select("record_id").collect()) == [(i,) for i in range(count)]
    assert max(shares) <= 2 * ROWS_PER_TASK


def test_envelopes_and_http_batches_are_parsed_in_bounded_partitions(
    spark, landing, count, shares
):
    waf_event, gateway_event = (
        {"timestamp": time, "note": PADDING}
        for time in (builders.epoch_millis(0), builders.iso_timestamp(0))
    )
    logs = landing(
        deliveries=[builders.delivery(i, "waf", waf_event) for i in range(count)],
        http_batches=[builders.http_batch(i, gateway_event) for i in range(count)],
        feed_routes=builders.ROUTES,
    )
    report = loading.ingest_all_feeds(spark, logs.folder, feeds=["waf", "gateway"])
    assert sorted(report.select("feed", "row_count").collect()) == [
        ("gateway", count),
        ("waf", count),
    ]
    assert max(shares) <= 2 * ROWS_PER_TASK


def test_report_run_loads_feeds_in_bounded_partitions(spark, landing, count, shares):
    report = warehouse_reports_in_range(
        spark, landing(cdn_records=identical_cdn_records(count)).folder
    )
    assert report.select("report", "row_count", "total").collect() == [
        ("cdn_traffic_hourly", 1, 1)
    ]
    assert sum(shares) == count and max(shares) <= 2 * ROWS_PER_TASK


def test_multipart_load_uses_bounded_partitions(
    spark, landing, warehouse, count, shares
):
    publishing._load_cdn_with_retry(
        spark,
        landing(cdn_records=identical_cdn_records(2 * count)).folder,
        warehouse.path,
    )
    assert warehouse.table("cdn").read().count() == sum(shares) == 2 * count
    assert max(shares) <= 2 * ROWS_PER_TASK


@pytest.mark.parametrize("line", ["string(NULL)", "''", "'short'"])
def test_short_and_null_lines_are_split_into_bounded_partitions(
    spark, count, shares, line
):
    lines_df = spark.range(2 * count, numPartitions=1).selectExpr(
        "id", f"{line} AS line"
    )
    partition_ids = frames.repartition_by_size(lines_df, "line", "id").selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size for _, size in partition_ids.groupBy("task").count().collect()
    ]
    assert (
        sum(partition_sizes) == 2 * count and max(partition_sizes) <= 4 * ROWS_PER_TASK
    )


@pytest.fixture
def kept(monkeypatch) -> list[list[int]]:
    """Lower the target partition size and record partition row counts for each DataFrame a load or reload caches."""
    partition_sizes = []

    @contextmanager
    def cache_spy(df):
        with frames.cached(df):
            partition_ids = df.selectExpr("spark_partition_id() AS task")
            partition_sizes.append(
                [size for _, size in partition_ids.groupBy("task").count().collect()]
            )
            yield df

    monkeypatch.setattr(frames, "TEXT_BYTES_PER_TASK", ROWS_PER_TASK * len(PADDING))
    for module in (quarantine, reloads):
        monkeypatch.setattr(module, "cached", cache_spy)
    return partition_sizes


def test_reload_caches_bounded_partitions(spark, landing, count, kept):
    event = {"timestamp": builders.iso_timestamp(0), "note": PADDING}
    logs = landing(
        deliveries=[
            builders.delivery(i, "packager_egress", event) for i in range(count)
        ]
    )
    assert (
        reloads.reingest_changed_transform(spark, logs.folder).count()
        == sum(kept[-1])
        == count
    )
    assert max(kept[-1]) <= 2 * ROWS_PER_TASK


def test_backfill_caches_bounded_partitions(spark, landing, count, kept):
    file = {
        "modified_at": builders.at(0),
        "content": json.dumps({"timestamp": builders.epoch_millis(0), "note": PADDING}),
    }
    logs = landing(waf_files=[{"file_path": f"{i}.log", **file} for i in range(count)])
    retention.backfill_waf_from_files(spark, logs.folder)
    assert sum(kept[-1]) == count and max(kept[-1]) <= 2 * ROWS_PER_TASK


def test_http_batch_deduplication_caches_bounded_partitions(
    landing, warehouse, count, kept
):
    batches = [
        builders.http_batch(
            i, {"timestamp": builders.iso_timestamp(0), "note": PADDING}
        )
        for i in range(count)
    ]
    store_distinct_gateway(
        warehouse, landing(http_batches=batches, feed_routes=builders.ROUTES), Load()
    )
    assert sum(kept[-1]) == count and max(kept[-1]) <= 2 * ROWS_PER_TASK


def test_syslog_processor_caches_bounded_partitions(landing, warehouse, count, kept):
    record = {
        "batch_id": 0,
        "arrived_at": builders.at(0),
        "data": base64.b64encode(PADDING.encode()).decode(),
    }
    logs = landing(
        syslog_records=[{"record_id": str(i), **record} for i in range(count)]
    )
    processor.process_and_store(warehouse, logs.table("syslog_records"), Load())
    assert sum(kept[-1]) == count and max(kept[-1]) <= 2 * ROWS_PER_TASK
