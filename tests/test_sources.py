"""Tests for parsing raw input into records. The malformed bodies are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from logloom.plans.ingest.feeds import ingest_cdn
from logloom.plans.ingest.raw import route_http_batches
from logloom.sources.envelopes import POSITION_COLUMNS, unwrap
from logloom.sources.replay import split_into_ranges
from logloom.storage.taken import InputFileChangedError
from tests.builders import (
    ROUTES,
    at,
    http_batch,
    cdn_line,
    cdn_records,
    encoded,
    envelope,
    epoch_millis,
    write_landing,
)
from tests.compare import collect_rows


def unwrap_deliveries(landing, *bodies) -> list[dict]:
    rows = [
        {"delivery_id": n, "feed": "f", "received_at": at(0), "body": body}
        for n, body in enumerate(bodies)
    ]
    return collect_rows(
        unwrap(landing(deliveries=rows).table("deliveries")).orderBy(*POSITION_COLUMNS)
    )


def test_malformed_envelope_preserves_raw_body(landing):
    bodies = [
        None,
        "",
        "[]",
        '{"requestId":"x"}',
        '{"records":{}}',
        '{"records":"[]"}',
        envelope("{}") + "x",
    ]
    rows = unwrap_deliveries(landing, *bodies)
    assert [row["piece"] for row in rows] == bodies
    assert {
        (row["status"], row["record_pos"], row["piece_pos"], row["envelope_id"])
        for row in rows
    } == {("bad_envelope", None, None, None)}


def test_malformed_record_does_not_affect_other_records(landing):
    payload = '{"a":1}\n\n42\n{"a":2}'
    records = [
        "x",
        {"data": "!!"},
        None,
        {},
        {"data": encoded(b"\xff")},
        {"data": ""},
        {"data": encoded(payload)},
    ]
    rows = unwrap_deliveries(
        landing,
        json.dumps(
            {"records": records, "requestId": 7, "timestamp": str(epoch_millis(1))}
        ),
    )
    assert [
        (row["record_pos"], row["piece_pos"], row["status"], row["piece"])
        for row in rows
    ] == [
        (0, None, "bad_record", None),
        (1, None, "bad_record", "!!"),
        (2, None, "bad_record", None),
        (3, None, "bad_record", None),
        (4, None, "bad_record", "/w=="),
        (6, 0, "ok", '{"a":1}'),
        (6, 1, "bad_json", "42"),
        (6, 2, "ok", '{"a":2}'),
    ]
    assert {(row["envelope_id"], row["envelope_time"]) for row in rows} == {
        ("7", at(1))
    }


def test_mistyped_envelope_fields_become_null_and_empty_envelopes_yield_no_rows(
    landing,
):
    mistyped_body = json.dumps(
        {"requestId": {"a": 1}, "timestamp": 1.5, "records": [{"data": encoded("{}")}]}
    )
    (row,) = unwrap_deliveries(
        landing, mistyped_body, '{"records":[]}', envelope(" \n")
    )
    assert (row["status"], row["envelope_id"], row["envelope_time"]) == (
        "ok",
        None,
        None,
    )


def test_routing_partitions_by_destination_and_quarantines_rejected_records(
    spark, landing, warehouse
):
    batches = [
        http_batch(1, {}, "ping"),
        http_batch(2, {}, transform="spots"),
        http_batch(3, {}, table="trial/a=b"),
        http_batch(4),
    ]
    logs = landing(http_batches=batches, feed_routes=ROUTES)
    for _ in range(2):
        rows = route_http_batches(spark, logs.folder, warehouse.path).collect()
    assert sorted((row.batch_id, row.status, row.transform_name) for row in rows) == [
        (1, "bad_json", "main"),
        (1, "ok", "main"),
        (2, "ok", "spots"),
        (3, "unrouted", None),
    ]
    expected_partitions = {
        "destination=api+main",
        "destination=api+spots",
        "destination=rejected",
    }
    assert set(warehouse.table("posted_events").partitions()) == expected_partitions
    quarantined = (
        warehouse.table("quarantine")
        .read()
        .select("source_id", "record_pos", "reason", "raw")
        .collect()
    )
    assert sorted(quarantined) == [
        ("1", 1, "bad_json", batches[0]["body"]),
        ("3", None, "unrouted", "[{}]"),
    ]


def test_landing_file_modified_after_ingestion_raises(spark, landing, warehouse):
    logs = landing(cdn_records=cdn_records(cdn_line()))
    ingest_cdn(spark, logs.folder, warehouse.path)
    write_landing(
        Path(logs.folder), {"cdn_records": cdn_records(cdn_line(), cdn_line(1))}
    )
    with pytest.raises(InputFileChangedError, match="cdn_records.parquet"):
        ingest_cdn(spark, logs.folder, warehouse.path)


def test_split_into_ranges_includes_each_row_exactly_once(spark):
    numbers = [-(2**63), -1, 0, 0, 5, 2**63 - 1]
    df = spark.createDataFrame([(number,) for number in numbers], "n bigint")
    assert [
        row.n
        for range_df in split_into_ranges(df, "n", 3)
        for row in range_df.orderBy("n").collect()
    ] == numbers
