"""Tests for typed rows from built-in and declared feeds. Events with mismatched types are synthetic."""

from __future__ import annotations

import json

import pytest

from logloom.feeds.ads import AD
from logloom.feeds.cdn import CDN
from logloom.feeds.declaration import DeclarationError, Derived, Feed, Field
from logloom.feeds.gateway import GATEWAY
from logloom.feeds.media import ENCODER, ENCODER_METRICS, PACKAGER_EGRESS
from logloom.feeds.normalize import normalize, get_rejected_records
from logloom.feeds.waf import WAF, build_waf_feed
from logloom.operators.derive import UndefinedFunctionError
from logloom.plans.ingest import feeds as jobs
from logloom.plans.ingest.declared import (
    GATEWAY_FUNCTIONS,
    derive_with_feed_functions,
    ingest_declared_feed,
)
from logloom.statements import build_statement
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
from tests.compare import assert_same_rows, collect_rows, run_sql

TIME_FIELD = {"name": "t", "type": "epoch_millis", "primary": True}


def select_expected_keys(row: dict, expected: dict) -> dict:
    return {name: row[name] for name in expected}


def test_parses_cdn_line(landing):
    line = cdn_line(
        0.5,
        request_full_path="https://h/a%2520b%253Fx=1",
        request_cookie='"a=""1"";\tb=%20"',
        request_accept='a=""',
        request_user_agent="Caf%E9+1",
        pop='"-"',
        client_ip_version="IPv6",
        cf_range_start="0",
        cf_range_end="99",
        response_time_to_last_byte="1.001",
        cmcd_playback_rate="1.5",
    )
    full_row, empty_row = collect_rows(
        landing(cdn_records=cdn_records(line, cdn_line(200))).rows(CDN)
    )
    expected = {
        "timestamp": at(0.5),
        "request_path": "/a b",
        "request_cookie": 'a="1";\tb=%20',
        "request_accept": 'a=""',
        "request_user_agent": "Caf�+1",
        "pop": None,
        "client_is_ipv6": True,
        "response_range": "0-99",
        "response_time_to_last_byte": 1001,
        "cmcd_playback_rate": None,
        "ingest_latency": 100,
    }
    assert select_expected_keys(full_row, expected) == expected
    expected = {
        "request_path": "",
        "request_header_names": [],
        "client_is_ipv6": False,
        "ingest_latency": None,
    }
    assert select_expected_keys(empty_row, expected) == expected
    assert len(CDN.stored) == 69


def test_rejects_malformed_cdn_lines(landing):
    valid_line = cdn_line()
    short_with_quoted_tab = cdn_line(request_cookie='"a\tb"').rpartition("\t")[0]
    lines = [
        valid_line,
        None,
        "#Version: 1.0",
        valid_line + "\t-",
        short_with_quoted_tab,
        cdn_line(timestamp="soon"),
    ]
    rejected = get_rejected_records(
        landing(cdn_records=cdn_records(*lines)).records("cdn"), [CDN]
    ).collect()
    assert [row.reason for row in rejected] == ["bad_fields"] * 4 + ["bad_time"]
    assert [row.raw for row in rejected] == lines[1:]


def test_type_mismatch_nulls_only_affected_column(landing):
    event = {
        "ruleGroupList": '["text, not a list"]',
        "captchaResponse": [1],
        "formatVersion": 1,
        "action": {"nested": True},
        "webaclId": '{"looks": "nested"}',
        "httpRequest": {
            "headers": [{"z": "host", "a": "h"}, "stray", {"n": "x"}],
            "uri": "/%41",
            "args": "%41",
        },
        "challengeResponse": {"status": "OK", "responseCode": 202},
        "timestamp": str(epoch_millis(1)),
    }
    minimal_event = {
        "httpRequest": "gone",
        "timestamp": epoch_millis(2),
        "requestId": "own",
    }
    logs = landing(
        deliveries=[
            delivery(1, "waf", event),
            delivery(2, "waf", minimal_event, request_id=None),
        ]
    )
    first, second = collect_rows(logs.rows(WAF))
    expected = {
        "timestamp": at(1),
        "waf_rulegrouplist": None,
        "waf_captcharesponse": None,
        "version": "1",
        "waf_action": None,
        "waf_webaclid": '{"looks": "nested"}',
        "http_headers": key_value_entries(("host", "h"), ("x", None)),
        "request_path": "/%41",
        "request_query_string": "A",
        "waf_challengeresponse": key_value_entries(
            ("responseCode", "202"), ("status", "OK")
        ),
        "waf_requestid": "envelope-1",
    }
    assert select_expected_keys(first, expected) == expected
    expected = {
        "http_headers": key_value_entries(("true", None)),
        "waf_requestid": "own",
        "request_query_string": None,
    }
    assert select_expected_keys(second, expected) == expected
    assert {
        row["timestamp"]
        for row in collect_rows(
            logs.rows(build_waf_feed("waf", "@envelope_timestamp"), "timestamp")
        )
    } == {at(500)}


def test_flat_data_keys_take_precedence_and_are_excluded_from_catch_all(landing):
    event = {
        "timestamp": iso_timestamp(9),
        "data.timestamp": iso_timestamp(1),
        "requestId": "b",
        "data.requestId": "a",
        "Method": "x",
    }
    events = [
        event,
        {"timestamp": iso_timestamp(9), "data.timestamp": "soon"},
        {"requestId": "no time"},
    ]
    (row,) = collect_rows(
        landing(deliveries=[delivery(1, "packager_egress", *events)]).rows(
            PACKAGER_EGRESS
        )
    )
    expected = {
        "timestamp": at(1),
        "requestId": "a",
        "method": None,
        "catch_all": '{"Method":"x"}',
    }
    assert select_expected_keys(row, expected) == expected


def test_duplicate_keys_do_not_drop_event(landing):
    text = f'{{"timestamp":{epoch_millis(0)},"unit":"a","unit":"a","dimensions":{{"k":"1","k":"1"}},"value":{{"n":true}}}}'
    logs = landing(
        deliveries=[{**delivery(1, "encoder_metrics"), "body": envelope(text)}]
    )
    (row,) = collect_rows(logs.rows(ENCODER_METRICS))
    assert (row["unit"], row["labels"], row["value"]) == (
        "a",
        key_value_entries(("k", "1")),
        key_value_entries(("n", None)),
    )


def test_rejected_ad_event_is_quarantined_once(landing):
    bad_time_event = {
        "eventTimestamp": "never",
        "avail": {"creativeAds": [{"uri": "a"}, {"uri": "b"}]},
    }
    mistyped_event = {
        "eventTimestamp": iso_timestamp(0),
        "avail": {"creativeAds": [None, "x", {"uri": "c"}], "slateAd": 5},
    }
    logs = landing(
        http_batches=[http_batch(1, bad_time_event, mistyped_event, table="ads")],
        feed_routes=ROUTES,
    )
    df = normalize(logs.records("ad"), AD, keep_rejects=True).selectExpr(
        "_reject.reason", "creative_pos", "uri"
    )
    assert df.collect() == [
        ("bad_time", None, None),
        (None, 0, None),
        (None, 1, None),
        (None, 2, "c"),
    ]


def test_gateway_table_matches_reference_sql_except_random_tag(spark, sample):
    rows = collect_rows(jobs.ingest_gateway(spark, sample))
    tags = [int(row.pop("auto_random_string")) for row in rows]
    assert len(set(tags)) > 0.99 * len(rows) and 0 <= min(tags) and max(tags) < 2**32
    assert_same_rows(rows, run_sql(sample, build_statement("gateway_events")))


@pytest.mark.parametrize(
    "job, stated, feeds, column",
    [
        (
            jobs.ingest_packager_egress,
            "packager_requests",
            ["packager_egress"],
            "catch_all",
        ),
        (
            jobs.ingest_packager_ingress,
            "packager_requests",
            ["packager_ingress"],
            "catch_all",
        ),
        (
            jobs.union_packager_logs,
            "packager_requests",
            ["packager_egress", "packager_ingress"],
            "catch_all",
        ),
        (
            jobs.ingest_packager_metrics,
            "metric_points",
            ["packager_metrics"],
            "catchall",
        ),
    ],
)
def test_packager_tables_preserve_undeclared_fields(
    spark, sample, job, stated, feeds, column
):
    def get_record_key(row: dict) -> tuple:
        return row["delivery_id"], row["record_pos"], row["piece_pos"]

    pieces_by_key = {
        get_record_key(row): row["piece"]
        for row in run_sql(sample, build_statement("unwrap_deliveries"))
    }
    actual_df, expected = job(spark, sample), []
    for row in run_sql(sample, build_statement(stated)):
        if row["feed"] in feeds:
            declared = {*row, "dimensions", "data.timestamp", "data.requestId"}
            if row["feed"] == "packager_ingress":
                declared -= {"endpointArn", "endpointId"}
            undeclared = {
                key: value
                for key, value in json.loads(pieces_by_key[get_record_key(row)]).items()
                if key not in declared
            }
            catch_all_json = json.dumps(
                undeclared, sort_keys=True, separators=(",", ":"), ensure_ascii=False
            )
            row[column] = catch_all_json if undeclared else None
            expected.append({name: row[name] for name in actual_df.columns})
    assert any(row[column] for row in expected)
    assert_same_rows(actual_df, expected)


def test_union_table_rejects_conflicting_column_types(landing, warehouse):
    with pytest.raises(TypeError, match="statusCode"):
        jobs.load_into_union_table(
            landing(), warehouse, "mixed", [PACKAGER_EGRESS, GATEWAY]
        )
    assert not warehouse.table("mixed").exists()


def test_column_pruning_preserves_values(landing):
    event = {
        "timestamp": iso_timestamp(0, ""),
        "severity": "W",
        "channel_arn": "arn:aws:svc:r1:42:channel:9",
        "message": "[x] y",
    }
    logs = landing(deliveries=[delivery(1, "encoder", event)])
    (pruned,), (full,) = collect_rows(
        logs.rows(ENCODER, "level", "channel_id")
    ), collect_rows(logs.rows(ENCODER))
    assert "message" not in pruned and pruned == select_expected_keys(full, pruned)
    assert (full["level"], full["region"], full["account_id"], full["message"]) == (
        "warning",
        "r1",
        "42",
        "[x] y",
    )


def test_column_pruning_keeps_dependencies_of_later_steps():
    steps = [Derived("x", "upper(a)"), Derived("a", "b")]
    feed = Feed("f", [Field(**TIME_FIELD), *map(Field, "abc"), *steps])
    assert feed.only(["x"]).stored == ["t", "a", "b", "x"]


def test_declared_json_feed(spark, landing):
    declaration = {
        "name": "custom",
        "null_markers": ["n/a"],
        "functions": {"twice": "(n BIGINT) RETURNS BIGINT RETURN 2 * n"},
        "columns": [
            TIME_FIELD,
            {"name": "slash", "source": "/a~1b/c.d"},
            {"name": "second", "type": "int32", "source": "/list/1/n"},
            {"name": "numbered", "source": "/object/0"},
            {"name": "lower", "source": "/case"},
            {"name": "upper", "source": "/CASE"},
            {"name": "whole", "type": "map<string,string>", "source": "/a~1b"},
            {"name": "chosen", "source": ["/absent", "/marked", "/case"]},
            {"name": "flag", "type": "boolean", "default": True},
            {"name": "tags", "type": "array<string>", "default": ["none"]},
            {"name": "feed", "source": "@feed"},
            {"name": "second", "sql": "twice(second)"},
            {"name": "third", "sql": "second + 1"},
            {"name": "rest", "catch_all": True},
        ],
    }
    event = {
        "t": epoch_millis(0),
        "a/b": {"c.d": "x"},
        "list": [0, {"n": "4"}],
        "object": {"0": "zero"},
        "marked": "n/a",
    }
    logs = landing(
        deliveries=[delivery(1, "waf", {**event, "case": "l", "CASE": "U", "extra": 1})]
    )
    (row,) = collect_rows(
        ingest_declared_feed(spark, logs.folder, declaration=declaration)
    )
    assert list(row.values())[3:] == [
        *(at(0), "x", 8, "zero", "l", "U", key_value_entries(("c.d", "x"))),
        *("l", True, ["none"], "waf", 9, '{"extra":1}'),
    ]


def test_readme_example_declaration(spark, landing):
    declaration = {
        "name": "logins",
        "null_markers": ["-"],
        "functions": {
            "domain": "(mail STRING) RETURNS STRING RETURN substring_index(mail, '@', -1)"
        },
        "columns": [
            {"name": "timestamp", "type": "epoch_millis", "primary": True},
            {"name": "user", "source": ["/user/mail", "/mail"], "hidden": True},
            {"name": "attempts", "type": "uint8", "default": 1},
            {"name": "organization", "sql": "domain(user)"},
            {"name": "rest", "catch_all": True},
        ],
    }
    # Synthetic login event.
    event = {
        "timestamp": epoch_millis(0),
        "user": {"mail": "-"},
        "mail": "someone@a.example",
        "via": "web",
    }
    logs = landing(deliveries=[delivery(1, "logins", event), delivery(2, "waf", event)])
    df = ingest_declared_feed(
        spark, logs.folder, declaration=declaration, records_of="logins"
    )
    assert df.select("attempts", "organization", "rest").collect() == [
        (1, "a.example", '{"via":"web"}')
    ]


def test_declared_delimited_feed(landing):
    columns = [
        Field("t", "epoch_seconds", 0, primary=True),
        Field("note", source=1),
        Field("far", source=9, default="d"),
    ]
    feed = Feed("lines", columns, delimiter="|", width=2)
    records = landing(cdn_records=cdn_records('1|"a|""b"""', "2|", "3|a|b")).records(
        "cdn"
    )
    assert normalize(records, feed).select("note", "far").collect() == [
        ('a|"b"', "d"),
        ("", "d"),
    ]


@pytest.mark.parametrize(
    "declaration",
    [
        {"columns": [{"name": "a"}]},
        {"columns": [TIME_FIELD, {**TIME_FIELD, "name": "u"}]},
        {"columns": [{**TIME_FIELD, "type": "string"}]},
        {"columns": [{**TIME_FIELD, "type": "datetime"}]},
        {"columns": [TIME_FIELD, {"name": "a", "type": "decimal"}]},
        {"columns": [TIME_FIELD, {"name": "a"}, {"name": "A"}]},
        {"columns": [TIME_FIELD, {"name": "a", "source": 3}]},
        {"columns": [TIME_FIELD, {"name": "a", "colour": "red"}]},
        {"columns": [TIME_FIELD, {"name": "t", "sql": "NULL"}]},
        {"columns": [TIME_FIELD, {"name": "event_date"}]},
        {"columns": [TIME_FIELD, {"name": "_text"}]},
        {"columns": [{**TIME_FIELD, "source": 0}], "delimiter": ","},
        {
            "columns": [
                {**TIME_FIELD, "source": 0},
                {"name": "rest", "catch_all": True},
            ],
            "delimiter": ",",
            "width": 1,
        },
        {},
    ],
)
def test_rejects_invalid_declarations(declaration):
    with pytest.raises(DeclarationError):
        Feed.from_dict({"name": "bad", **declaration})


def test_undefined_function_raises_even_if_defined_in_earlier_run(spark, landing):
    folder = landing().folder
    derive_with_feed_functions(spark, folder)
    with pytest.raises(UndefinedFunctionError, match="host_of_url"):
        derive_with_feed_functions(
            spark, folder, {"class_of_status": GATEWAY_FUNCTIONS["class_of_status"]}
        )
