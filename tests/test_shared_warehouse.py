"""Tests for jobs that share a warehouse, using synthetic incremental, large and unusually formatted input."""

from __future__ import annotations

import json
import re
from datetime import date

import pytest

from logloom.cli import main
from logloom.feeds.declaration import Feed
from logloom.feeds.gateway import GATEWAY
from logloom.feeds.media import ENCODER_METRICS
from logloom.feeds.waf import WAF
from logloom.jobs import discover_jobs
from logloom.operators.period import Period
from logloom.plans.logs import MissingRawInputError
from logloom.sources.records import RAW_COLUMN
from logloom.storage.tables import Warehouse
from tests.builders import (
    ROUTES,
    at,
    http_batch,
    cdn_line,
    cdn_records,
    delivery,
    key_value_entries,
    envelope,
    iso_timestamp,
    epoch_millis,
)
from tests.compare import assert_same_rows, plan_of, collect_rows

JOBS = discover_jobs()
DAY = 86_400


def test_rejected_records_are_quarantined_once_across_jobs(spark, landing, warehouse):
    logs = landing(
        deliveries=[
            delivery(1, "waf", {"timestamp": epoch_millis(0)}, {}, []),
            delivery(2, "packager_egress", {}),
            delivery(3, "?"),
        ],
        http_batches=[
            http_batch(1, {"timestamp": iso_timestamp(0)}, {}, "ping"),
            http_batch(2, {}, table="unknown"),
        ],
        feed_routes=ROUTES,
    )
    for name in ("route_http_batches", "union_packager_logs", "ingest_gateway"):
        JOBS[name](spark, logs.folder, warehouse.path)
    for name, expected_count in {
        "ingest_waf": 1,
        "ingest_waf_by_delivery_time": 2,
    }.items():
        assert JOBS[name](spark, logs.folder, warehouse.path).count() == expected_count
    rejected_df = JOBS["quarantine_rejects"](spark, logs.folder, warehouse.path)
    assert sorted(rejected_df.select("source", "source_id", "reason").collect()) == [
        ("deliveries", "1", "bad_json"),
        ("deliveries", "1", "bad_time"),
        ("deliveries", "2", "bad_time"),
        ("deliveries", "3", "unrouted"),
        ("http_batches", "1", "bad_json"),
        ("http_batches", "1", "bad_time"),
        ("http_batches", "2", "unrouted"),
    ]


def test_late_arriving_file_is_ingested_once(spark, landing, warehouse, tmp_path):
    input_dir = str(tmp_path / "grow ing")
    for days in ([0], [1, 2], []):
        if days:
            logs = landing(
                cdn_records=cdn_records("short", *(cdn_line(day * DAY) for day in days))
            )
            logs.table("cdn_records").write.mode("append").parquet(
                f"{input_dir}/cdn_records.parquet"
            )
        ingested_df = JOBS["ingest_cdn"](spark, input_dir, warehouse.path)
    assert (ingested_df.count(), warehouse.table("quarantine").read().count()) == (3, 2)


def test_warehouse_reports_prune_partitions_or_raise_on_missing_raw_input(
    spark, landing, warehouse, setting
):
    setting("spark.sql.maxMetadataStringLength", "2000")
    logs = landing(
        cdn_records=cdn_records(*(cdn_line(day * DAY) for day in range(4))),
        feed_routes=ROUTES,
    )
    JOBS["ingest_all_feeds"](spark, logs.folder, warehouse.path, ["cdn", "waf", "ad"])
    for folder in (logs.folder, warehouse.path):
        report_df = JOBS["cdn_traffic_hourly"](
            spark, folder, Period(at(DAY), at(2 * DAY))
        )
        assert sorted(row["bucket"] for row in collect_rows(report_df)) == [
            at(DAY),
            at(2 * DAY),
        ]
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2024-03-03[^]]*<= 2024-03-04", plan_of(report_df)
    )
    assert (
        JOBS["waf_latest_logs"](spark, warehouse.path).columns
        == JOBS["waf_latest_logs"](spark, logs.folder).columns
    )
    assert JOBS["ad_tracking_beacons"](spark, warehouse.path).collect() == []
    for name in ("feed_misfit_values", "upsert_waf_hourly_summary"):
        with pytest.raises(MissingRawInputError, match="needs the raw"):
            JOBS[name](spark, warehouse.path)


def test_maintenance_leaves_only_retained_rows_on_disk(spark, landing, warehouse):
    logs = landing(waf_log=[{"timestamp": at(day * DAY)} for day in (-1, 0, 0, 1)])
    report_df = JOBS["compact_and_expire_waf_log"](
        spark, logs.folder, warehouse.path, date(2024, 3, 2)
    )
    assert sorted(row[1:] for row in report_df.collect()) == [
        (1, 0, True),
        (1, 1, False),
        (2, 1, False),
    ]
    assert spark.read.parquet(f"{warehouse.path}/logs.waf").count() == 2


def test_large_body_is_copied_only_to_rejected_records(spark, landing, warehouse):
    events = [
        {"timestamp": iso_timestamp(n), "url": "x" * 600} if n % 4000 else {}
        for n in range(10_000)
    ]
    logs = landing(http_batches=[http_batch(1, *events)], feed_routes=ROUTES)
    assert (
        logs.records("gateway")
        .frame.selectExpr(f"max(length({RAW_COLUMN}))")
        .first()[0]
        < 30
    )
    assert JOBS["ingest_gateway"](spark, logs.folder, warehouse.path).count() == 9997
    rejected_rows = (
        warehouse.table("quarantine").read().select("record_pos", "raw").collect()
    )
    assert sorted(rejected_rows) == [
        (position, json.dumps(events)) for position in (0, 4000, 8000)
    ]


def test_string_columns_preserve_number_formatting(landing):
    numbers = ["0.0005", "47.60", "12345678.5", "1e3", "-0", "-0.0", "7"]
    gateway_json = ",".join(
        f'{{"url": "\\"1.10,", "timestamp": "{iso_timestamp(0)}", "latitude": {number} }}'
        for number in numbers
    )
    waf_payloads = [
        f'{{"timestamp":{epoch_millis(0)},"formatVersion":{number},"ruleGroupList":[{number}]}}'
        for number in numbers
    ]
    logs = landing(
        http_batches=[{**http_batch(1), "body": f"[{gateway_json}]"}],
        feed_routes=ROUTES,
        deliveries=[{**delivery(1, "waf"), "body": envelope(*waf_payloads)}],
    )
    assert logs.rows(GATEWAY).select("latitude", "url").collect() == [
        (number, '"1.10,') for number in numbers
    ]
    assert logs.rows(WAF).select("version", "waf_rulegrouplist").collect() == [
        (number, [number]) for number in numbers
    ]


def test_nested_values_in_string_fields_become_null(landing):
    headers = [
        {"name": ["k"], "value": "v"},
        {"name": "a", "value": {"b": 1}},
        {"name": "[c]", "value": "{}"},
    ]
    waf_event = {
        "timestamp": epoch_millis(0),
        "ruleGroupList": [{"id": "g"}, "[kept]"],
        "httpRequest": {"headers": headers},
    }
    metric_point = {
        "timestamp": epoch_millis(0),
        "dimensions": {"a": [1], "b": "{kept}"},
    }
    logs = landing(
        deliveries=[
            delivery(1, "waf", waf_event),
            delivery(2, "encoder_metrics", metric_point),
        ]
    )
    (row,) = collect_rows(logs.rows(WAF))
    assert (row["waf_rulegrouplist"], row["http_headers"]) == (
        [None, "[kept]"],
        key_value_entries(("[c]", "{}"), ("a", None)),
    )
    assert collect_rows(logs.rows(ENCODER_METRICS))[0]["labels"] == key_value_entries(
        ("a", None), ("b", "{kept}")
    )


def test_declared_feed_supports_routing_flattening_and_streaming(
    spark, landing, tmp_path
):
    columns = [
        {"name": "t", "type": "epoch_millis", "primary": True},
        {"name": "a.b[1].c"},
        {"name": "n", "source": "a.n"},
    ]
    declaration = {"name": "notes", "flatten": True, "columns": columns}
    assert Feed.from_dict(declaration).only(["n"]).stored == ["t", "n"]
    (tmp_path / "notes.json").write_text(json.dumps(declaration))
    events = [
        {"t": epoch_millis(0), "a": {"b": [0, {"c": "nested"}], "n": 1}},
        {"t": epoch_millis(1), "a.b[1].c": "flat"},
        {},
    ]
    logs = landing(
        http_batches=[http_batch(1, *events)],
        feed_routes=[{**ROUTES[0], "feed": "notes"}],
    )
    for name in ("http_batches", "feed_routes"):
        logs.table(name).write.parquet(f"{tmp_path}/arriving/{name}.parquet")

    results = []
    for command in ("ingest", "stream"):
        warehouse = Warehouse(spark, f"{tmp_path}/{command}")
        options = [
            "--warehouse",
            warehouse.path,
            "--feeds",
            "--declare",
            f"http_batches={tmp_path}/notes.json",
        ]
        main([command, "--input", f"{tmp_path}/arriving", *options])
        assert [
            row.reason for row in warehouse.table("quarantine").read().collect()
        ] == ["bad_time"]
        results.append(collect_rows(warehouse.table("notes").read()))
    assert_same_rows(*results)
    assert {(row["a.b[1].c"], row["n"]) for row in results[0]} == {
        ("nested", "1"),
        ("flat", None),
    }
