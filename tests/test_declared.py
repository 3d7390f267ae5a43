"""Tests for declared feeds: flattened field names, routing, and type mismatches. All events are synthetic."""

from __future__ import annotations

import pytest

from logloom.feeds.declaration import DeclarationError, Feed, Field
from logloom.feeds.waf import WAF
from logloom.plans.ingest.loading import load_new_files
from logloom.plans.ingest.misfits import feed_misfit_values
from logloom.streaming.declared import declare_feeds, read_declared_rows
from logloom.streaming.ingest import replay_feeds, start_feeds
from tests.builders import (
    ROUTES,
    at,
    http_batch,
    cdn_line,
    cdn_records,
    delivery,
    iso_timestamp,
    epoch_millis,
)
from tests.compare import collect_rows


def test_flattened_name_matches_only_equivalent_nested_paths(landing):
    cases = [
        ({"a": {"b": [0, {"c": 1.5}]}}, "1.5"),
        ({"a.b[1].c": True}, "true"),
        ({"a": {"b": []}, "a.b": [0, {"c": "[half]"}]}, "[half]"),
        ({"a": {"b[1]": {"c": "bracket in a key"}}}, "bracket in a key"),
        ({"a": {"b": {"1": {"c": "no list"}}}}, None),
        ({"a": {"b": [0, {"c": ["nested"]}]}}, None),
        ({"a": '{"b": [0, {"c": "only text"}]}'}, None),
        ({"A": {"b": [0, {"c": "other case"}]}}, None),
    ]
    feed = Feed(
        "notes",
        [Field("t", "epoch_millis", primary=True), Field("found", source="a.b[1].c")],
        flatten=True,
    )
    logs = landing(
        deliveries=[delivery(1, "notes", *({"t": 0, **event} for event, _ in cases))]
    )
    assert [row.found for row in logs.rows(feed).collect()] == [
        expected for _, expected in cases
    ]


def test_batch_load_routes_http_batches_and_deliveries_to_declared_feeds(
    landing, warehouse
):
    context = {"policies": [{}, {"name": "-"}], "plan": {"seats": "3"}}
    event = {"timestamp": iso_timestamp(0), "requestId": 7, "context": context}
    flow_event = {
        "httpRequest": {"headers": [{"value": "-"}]},
        "value": {"sum": "many"},
    }
    retired_batch = http_batch(
        2, event, {}, table="live.gateway", transform="gateway_retired"
    )
    logs, feeds = declare_feeds(
        landing(
            http_batches=[
                http_batch(1, event),
                retired_batch,
                http_batch(3, event, table="live.gateway"),
                http_batch(4, {}, table="ads"),
            ],
            feed_routes=ROUTES,
            deliveries=[delivery(5, "flow_logs", flow_event, [])],
        )
    )
    load_new_files(logs, warehouse, feeds)
    assert [
        tuple(row.values())
        for row in collect_rows(
            read_declared_rows(logs, warehouse, feeds).orderBy("source_id")
        )
    ] == [
        ("policy", 1, 0, None, at(0), "7", None, 3.0),
        ("policy", 2, 0, None, at(0), "7", None, 3.0),
        ("flow_logs", 5, 0, 0, at(500), None, "-", None),
    ]
    rejected_df = warehouse.table("quarantine").read().select("source_id", "reason")
    assert sorted(rejected_df.collect()) == [
        ("2", "bad_time"),
        ("3", "unrouted"),
        ("5", "bad_json"),
    ]


def test_rejects_adding_feed_that_would_reset_stream_progress(landing, warehouse):
    logs, (_, flow_logs) = declare_feeds(landing())
    replay_feeds(logs, warehouse, [flow_logs])
    with pytest.raises(ValueError, match="streamed together"):
        start_feeds(logs.stream("deliveries"), logs, warehouse, [WAF, flow_logs])


@pytest.mark.parametrize(
    "source, name", [("deliveries", "waf"), ("elsewhere", "notes")]
)
def test_rejects_duplicate_feed_name_or_unknown_source(landing, source, name):
    columns = [{"name": "t", "type": "epoch_millis", "primary": True}]
    with pytest.raises(DeclarationError):
        declare_feeds(landing(), {source: [{"name": name, "columns": columns}]})


def test_distinguishes_type_mismatches_from_missing_values(landing):
    durations = [1, "2", None, "-", 1.5, [], 2**31]
    rule_groups = [[], None, "rule", {}]
    statistics = [{"max": "1"}, {"max": None}, 5, {"max": {}}]
    creatives = [{"vastDuration": "long"}, {"vastDuration": 1}, {}]
    logs = landing(
        cdn_records=cdn_records(
            *(
                cdn_line(response_time_to_first_byte=value)
                for value in (1, -1, "-", "")
            ),
            "short",
        ),
        http_batches=[
            http_batch(
                1,
                *(
                    {"timestamp": iso_timestamp(n), "durationMs": value}
                    for n, value in enumerate(durations)
                ),
            ),
            http_batch(
                2,
                {
                    "eventTimestamp": iso_timestamp(0),
                    "avail": {"numAds": True, "creativeAds": creatives},
                },
                table="ads",
            ),
        ],
        feed_routes=ROUTES,
        deliveries=[
            delivery(
                1,
                "waf",
                *(
                    {"timestamp": epoch_millis(n), "ruleGroupList": value}
                    for n, value in enumerate(rule_groups)
                ),
            ),
            delivery(
                2,
                "encoder_metrics",
                *(
                    {"timestamp": epoch_millis(0), "value": value}
                    for value in statistics
                ),
            ),
        ],
    )
    rows = [
        tuple(row.values())
        for row in collect_rows(feed_misfit_values(logs.spark, logs.folder))
    ]
    counts = {row[:2]: row[2:] for row in rows}
    assert {feed for feed, _ in counts} == {
        "cdn",
        "gateway",
        "ad",
        "waf",
        "encoder_metrics",
    }
    assert counts["cdn", "response_time_to_first_byte"] == (1, 2, 1, at(0), at(0))
    assert counts["gateway", "durationMs"] == (2, 2, 3, at(4), at(6))
    assert counts["ad", "numAds"] == (0, 0, 3, at(0), at(0))
    assert counts["ad", "vastDuration"] == (1, 1, 1, at(0), at(0))
    assert counts["waf", "waf_rulegrouplist"] == (1, 1, 2, at(2), at(3))
    assert counts["encoder_metrics", "value.max"] == (1, 2, 1, at(0), at(0))
    assert counts["encoder_metrics", "value.sum"] == (0, 4, 0, None, None)
