"""Tests for warehouse report runs and allow-list exports. All requests and cookies are synthetic."""

from __future__ import annotations

import pytest

from logloom.cli import main
from logloom.feeds.cdn import CDN
from logloom.operators.period import Period
from logloom.plans.ingest.loading import ingest_all_feeds
from logloom.plans.logs import Logs
from logloom.plans.overview.exports import export_allowed_fields
from logloom.plans.overview.scheduled import (
    DEFAULT_REPORTS,
    REPORTS,
    run_reports,
    store_dictionaries,
    warehouse_reports_in_range,
)
from logloom.plans.waf.dashboard import waf_latest_logs
from logloom.statements import build_statement
from logloom.storage.tables import Warehouse
from tests.builders import (
    ROUTES,
    at,
    http_batch,
    cdn_line,
    cdn_records,
    key_value_entries,
    iso_timestamp,
)
from tests.compare import assert_same_rows, run_sql, get_scan_metric

DAY = 86_400
ONE_DAY = Period(at(0), at(DAY))


def test_reports_filter_events_to_period(spark, landing, warehouse):
    offsets = (-1, 0, 1, DAY, DAY + 0.001)
    lines = (
        cdn_line(offset, request_host="h", client_ip=f"10.0.0.{n}")
        for n, offset in enumerate(offsets)
    )
    requests = (
        {
            "timestamp": iso_timestamp(offset),
            "requestId": f"r{offset}",
            "routePath": "/",
        }
        for offset in offsets
    )
    ad_event = {
        "eventTimestamp": iso_timestamp(0),
        "avail": {
            "creativeAds": [{"trackingEvents": {"start": ["https://t.example"]}}]
        },
    }
    logs = landing(
        cdn_records=cdn_records(*lines),
        http_batches=[http_batch(1, *requests), http_batch(2, ad_event, table="ads")],
        feed_routes=ROUTES,
        asn_ranges=[{"ip_from": 10 << 24, "ip_to": (10 << 24) + 1, "asn": 64500}],
    )
    summary = warehouse_reports_in_range(
        spark, logs.folder, warehouse.path, ONE_DAY
    ).collect()
    daily_totals = {
        (row.report, row.event_date.day): (row.row_count, row.total) for row in summary
    }
    for report in ("cdn_traffic_hourly", "gateway_route_health"):
        assert [daily_totals.get((report, day)) for day in (1, 2, 3)] == [
            None,
            (1, 2),
            (1, 1),
        ]
    assert (
        get_scan_metric(Logs(spark, warehouse.path, ONE_DAY).rows(CDN), "numPartitions")
        == 2
    )

    store_dictionaries(logs, warehouse)
    other_reports = run_reports(
        warehouse, ONE_DAY, set(REPORTS) - {report for report, _ in daily_totals}
    )
    assert [row.url for row in other_reports["ad_tracking_beacons"].collect()] == [
        "https://t.example"
    ]
    assert [
        row.asn
        for row in other_reports["enrich_cdn_by_ip_range"]
        .orderBy("record_id")
        .collect()
    ] == [64500, None, None]


def test_stored_reports_match_reference_sql_for_period(spark, sample, warehouse):
    feeds = (
        "ingest_cdn",
        "ingest_encoder_logs",
        "metric_points",
        "packager_requests",
        "gateway_events",
        "ad_slots",
    )
    period_filters = dict.fromkeys(
        feeds, "timestamp BETWEEN '2024-03-02 00:00:00+00' AND '2024-03-04 00:00:00+00'"
    )
    summary = warehouse_reports_in_range(spark, sample, warehouse.path).collect()
    for name, (_, measure) in DEFAULT_REPORTS.items():
        expected = run_sql(sample, build_statement(name, **period_filters))
        assert_same_rows(
            warehouse.table(f"reports.{name}").read().drop("report_period"), expected
        )
        assert (
            sum(row.total for row in summary if row.report == name)
            == sum(row[measure] for row in expected)
            > 0
        )


def test_report_rerun_overwrites_only_its_own_period(spark, landing, warehouse):
    logs = landing(cdn_records=cdn_records(cdn_line(-1), cdn_line(0)))
    ingest_all_feeds(spark, logs.folder, warehouse.path, ["cdn"])
    for start in ("2024-03-02", "2024-03-01", "2024-03-02T01:00+01:00"):
        main(
            [
                "report",
                "--warehouse",
                warehouse.path,
                "--start",
                start,
                "--reports",
                "cdn_traffic_hourly",
            ]
        )
    report_df = warehouse.table("reports.cdn_traffic_hourly").read()
    assert sorted(row.report_period[:8] for row in report_df.collect()) == [
        "20240301",
        "20240301",
        "20240302",
    ]
    with pytest.raises(ValueError, match="raw input"):
        run_reports(Warehouse(spark, logs.folder), ONE_DAY)


def test_export_and_log_panel_contain_exactly_the_allowed_fields(
    spark, landing, tmp_path
):
    headers = key_value_entries(
        ("cookie", "c"),
        ("Host", "A"),
        ("host", None),
        ("host", "b"),
        ("a.b", "1"),
        ("client_ip", "x"),
    )
    logs = landing(
        waf_log=[
            {
                "timestamp": at(0),
                "client_ip": "10.0.0.1",
                "waf_action": "BLOCK",
                "http_headers": headers,
            }
        ]
        * 2,
        http_batches=[
            http_batch(
                1,
                {
                    "timestamp": iso_timestamp(0),
                    "statusCode": 200,
                    "hashmap_message": "host=g secret=s",
                },
            )
        ],
        feed_routes=ROUTES,
    )
    allow_list = [
        "host",
        "Host",
        "a.b",
        "client_ip",
        "WAF_ACTION",
        "statusCode",
        "host",
    ]
    output_path = str(tmp_path / "out")
    exported_df = export_allowed_fields(spark, logs.folder, output_path, allow_list)
    assert exported_df.columns == [
        "feed",
        "host",
        "Host_2",
        "a_b",
        "client_ip",
        "WAF_ACTION",
        "statusCode",
    ]
    waf_row = ("waf", None, "A", "1", "10.0.0.1", None, None)
    assert exported_df.orderBy("feed").collect() == [
        ("gateway", "g", None, None, None, None, "200"),
        waf_row,
        waf_row,
    ]
    assert_same_rows(
        spark.read.parquet(f"{output_path}/waf"),
        waf_latest_logs(spark, logs.folder, allow_list=allow_list),
    )
    with pytest.raises(FileExistsError):
        export_allowed_fields(spark, logs.folder, output_path, ["host"])
