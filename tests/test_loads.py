"""Batch jobs that write tables are restartable, idempotent and order-independent."""

from __future__ import annotations

import json
from datetime import datetime
from itertools import permutations
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from logloom.feeds.cdn import CDN
from logloom.feeds.gateway import GATEWAY
from logloom.operators.frames import MetricsCollector
from logloom.plans.cdn.traffic import cdn_top_paths, cdn_traffic_hourly
from logloom.plans.ingest import loading
from logloom.plans.ingest.feeds import ingest_cdn, ingest_gateway
from logloom.plans.ingest.loading import (
    RecordCountMismatchError,
    ingest_all_feeds,
    load_records,
    read_posted_table,
)
from logloom.plans.ingest.raw import quarantine_rejects
from logloom.plans.syslog.processor import (
    FAILED_TABLE,
    PROCESSED_TABLE,
    ProcessingCounts,
    replay_failed,
    process_and_store,
)
from logloom.plans.upkeep.retention import backfill_waf_table, backfill_waf_from_files
from logloom.plans.upkeep.upserts import (
    merge_locations,
    merge_requests,
    upsert_waf_hourly_summary,
)
from logloom.sources.records import line_records
from logloom.storage.tables import Load, Warehouse
from tests.builders import (
    ROUTES,
    at,
    http_batch,
    cdn_line,
    cdn_records,
    delivery,
    encoded,
    iso_timestamp,
    epoch_millis,
    syslog_records,
)
from tests.compare import collect_rows
from tests.stops import Stop, crash_before_commit

DAY = 86_400
SYSLOG_LINE = "Jan 5 01:02:03 web1 sshd[42]: hello"


def waf_event(request_id: str | None, seconds: float = 0) -> dict:
    return {
        "timestamp": epoch_millis(seconds),
        "action": "ALLOW",
        "httpRequest": {"requestId": request_id},
    }


def test_restarted_ingest_writes_records_exactly_once(spark, landing, warehouse):
    logs = landing(
        cdn_records=cdn_records(cdn_line(), "short"),
        deliveries=[
            delivery(1, "waf", waf_event("a"), waf_event("late", -DAY), {}),
            delivery(2, "other"),
        ],
    )
    with crash_before_commit("waf"), pytest.raises(Stop):
        ingest_all_feeds(spark, logs.folder, warehouse.path, ["cdn", "waf"])
    for input_path in (logs.folder, f"file:{logs.folder}/"):
        report = ingest_all_feeds(spark, input_path, warehouse.path, ["cdn", "waf"])
        assert sorted(
            (row.feed, row.event_date.day, row.row_count) for row in report.collect()
        ) == [
            ("cdn", 2, 1),
            ("waf", 1, 1),
            ("waf", 2, 1),
        ]
        reasons = [row.reason for row in warehouse.table("quarantine").read().collect()]
        assert sorted(reasons) == ["bad_fields", "bad_time", "unrouted"]


def test_task_retry_writes_records_exactly_once(spark, landing, warehouse, setting):
    def fail_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 3 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("the executor is gone")
            yield batch

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    raw_df = landing(cdn_records=cdn_records(*[cdn_line(), "short"] * 50)).table(
        "cdn_records"
    )
    metrics = MetricsCollector()
    table = load_records(
        warehouse,
        line_records(raw_df.mapInArrow(fail_first_attempt, raw_df.schema), metrics),
        CDN,
        Load("in"),
        metrics,
    )
    assert table.read().count() == warehouse.table("quarantine").read().count() == 50


def test_ingest_writes_nothing_on_record_count_mismatch(spark, landing, warehouse):
    logs = landing(cdn_records=cdn_records(cdn_line(), cdn_line()))
    normalize = loading.normalize
    lossy_patch = patch.object(
        loading,
        "normalize",
        lambda *args, **kwargs: normalize(*args, **kwargs).filter("rand() > 1"),
    )
    with lossy_patch, pytest.raises(RecordCountMismatchError, match="read 2 records"):
        ingest_all_feeds(spark, logs.folder, warehouse.path, ["cdn"])
    assert not warehouse.table("cdn").exists()


def test_unreadable_landing_files_are_quarantined_once_without_blocking_ingest(
    spark, landing, warehouse, tmp_path
):
    def build_parquet_bytes(pop: str) -> bytes:
        return Path(
            landing(cdn_records=cdn_records(cdn_line(pop=pop))).path("cdn_records")
        ).read_bytes()

    def ingest_and_collect_pops() -> list[str]:
        return sorted(
            row.pop
            for row in ingest_cdn(spark, str(folder.parent), warehouse.path).collect()
        )

    folder = tmp_path / "growing" / "cdn_records.parquet"
    folder.mkdir(parents=True)
    (folder / "vanishing.parquet").write_bytes(build_parquet_bytes("V"))
    with patch.object(loading, "load_feeds", side_effect=Stop), pytest.raises(Stop):
        ingest_and_collect_pops()
    (folder / "vanishing.parquet").rename(tmp_path / "elsewhere")
    # Deliberately corrupt two files: one is truncated, and one has a valid footer but a corrupt first page.
    (folder / "cut.parquet").write_bytes(build_parquet_bytes("C")[:200])
    (folder / "garbled.parquet").write_bytes(
        b"PAR1" + b"\xff" * 40 + build_parquet_bytes("G")[44:]
    )
    (folder / "sound.parquet").write_bytes(build_parquet_bytes("S"))
    assert ingest_and_collect_pops() == ingest_and_collect_pops() == ["S"]

    (folder / "cut.parquet").write_bytes(build_parquet_bytes("C"))
    assert ingest_and_collect_pops() == ["C", "S"]
    quarantine_df = (
        warehouse.table("quarantine")
        .read()
        .selectExpr("file_path", "reason", "substring_index(raw, ':', 1)")
    )
    assert sorted(quarantine_df.collect()) == [
        ("cdn_records.parquet/cut.parquet", "bad_file", "damaged parquet"),
        ("cdn_records.parquet/garbled.parquet", "bad_file", "damaged parquet"),
        ("cdn_records.parquet/vanishing.parquet", "bad_file", "vanished"),
    ]


def test_load_writes_in_parallel_with_one_file_per_date(spark, sample, tmp_path):
    ingest_cdn(spark, sample, str(tmp_path))
    files = list((tmp_path / CDN.name).glob("event_date=*/load_id=*/part-*.parquet"))
    task_ids = {file.name.split("-")[1] for file in files}
    assert len(files) == len({file.parent for file in files})
    assert len(task_ids) > 2


def test_posted_table_unions_rows_from_all_transforms(spark, landing, warehouse):
    request = {"timestamp": iso_timestamp(0), "routePath": "/v1"}
    ad_event = {"eventTimestamp": iso_timestamp(0), "originId": "o"}
    batches = [
        http_batch(1, request),
        http_batch(2, ad_event, transform="spots"),
        http_batch(3, ad_event, table="ads"),
    ]
    ingest_all_feeds(
        spark,
        landing(http_batches=batches, feed_routes=ROUTES).folder,
        warehouse.path,
        ["gateway", "ad"],
    )
    df = read_posted_table(warehouse, "api").select("feed", "routePath", "originId")
    assert sorted(df.collect()) == [("ad", None, "o"), ("gateway", "/v1", None)]


def test_unusual_table_names_and_extreme_timestamps_round_trip(spark, landing):
    names = ["", "x" * 400, "../{a,b}*"]
    routes = [
        {**ROUTES[0], "route_id": i, "table_name": name} for i, name in enumerate(names)
    ]
    timestamps = [
        "0001-01-01T00:00:00.000Z",
        "1582-10-10T12:00:00.000Z",
        "9999-12-31T23:59:59.999Z",
    ]
    batches = [
        http_batch(i, {"timestamp": timestamps[i]}, table=name)
        for i, name in enumerate(names)
    ]
    rows = collect_rows(
        ingest_gateway(
            spark, landing(http_batches=batches, feed_routes=routes).folder
        ).orderBy("batch_id")
    )
    assert [row["table_name"] for row in rows] == names
    assert [row["timestamp"] for row in rows] == [
        datetime.fromisoformat(time) for time in timestamps
    ]


def test_byte_count_overflow_does_not_fail_reports(spark, landing):
    lines = [
        cdn_line(
            request_host="h", request_full_path=path, response_content_bytes=2**63 - 1
        )
        for path in "ab"
    ]
    folder = landing(cdn_records=cdn_records(*lines)).folder
    assert [row.bytes_sent for row in cdn_traffic_hourly(spark, folder).collect()] == [
        None
    ]
    assert [row.byte_share for row in cdn_top_paths(spark, folder).collect()] == [
        0.5,
        0.5,
    ]


def test_quarantine_is_partitioned_by_source_and_reason(spark, landing, warehouse):
    logs = landing(
        cdn_records=cdn_records(None),
        syslog_records=syslog_records("?"),
        http_batches=[http_batch(1)],
    )
    quarantine_rejects(spark, logs.folder, warehouse.path)
    assert set(warehouse.table("quarantine").folder.matches("source=*/reason=*")) == {
        "source=cdn_records/reason=bad_fields",
        "source=http_batches/reason=unrouted",
        "source=syslog_records/reason=ProcessingFailed",
    }


def test_processor_accepts_custom_rule(landing, warehouse):
    def uppercase_rule(text_col: str):
        return F.when(
            F.col(text_col) != "bad", F.struct(F.upper(text_col).alias("loud"))
        )

    records_df = landing(syslog_records=syslog_records("hi", "bad", "ho")).table(
        "syslog_records"
    )
    assert process_and_store(
        warehouse, records_df, Load("in"), uppercase_rule
    ) == ProcessingCounts(processed=2, failed=1)
    assert process_and_store(warehouse, records_df, Load("in"), uppercase_rule) is None
    assert sorted(
        warehouse.table(PROCESSED_TABLE).read().select("loud", "data").collect()
    ) == [
        ("HI", encoded('{"loud":"HI"}')),
        ("HO", encoded('{"loud":"HO"}')),
    ]
    assert warehouse.table(FAILED_TABLE).read().select(
        "record_id", "data"
    ).collect() == [("r1", encoded("bad"))]


def test_replay_is_restartable_and_idempotent(landing, warehouse):
    rows = syslog_records(SYSLOG_LINE, f"<34>{SYSLOG_LINE}", f"<192>{SYSLOG_LINE}")
    process_and_store(
        warehouse,
        landing(syslog_records=rows + rows[1:2]).table("syslog_records"),
        Load("in"),
    )
    with crash_before_commit(FAILED_TABLE), pytest.raises(Stop):
        replay_failed(warehouse)
    for _ in range(2):
        replay_failed(warehouse)
        processed_df = (
            warehouse.table(PROCESSED_TABLE)
            .read()
            .select("record_id", "facility", "severity", "message")
        )
        assert sorted(processed_df.collect()) == [
            ("r0", None, None, "hello"),
            ("r1", 4, 2, "hello"),
        ]
        assert warehouse.table(FAILED_TABLE).read().select(
            "record_id", "data"
        ).collect() == [("r2", rows[2]["data"])]


def test_backfill_is_idempotent(spark, landing, warehouse):
    content = "\n".join(
        map(
            json.dumps,
            [
                waf_event("known", DAY),
                waf_event("new"),
                waf_event("new"),
                waf_event(None),
            ],
        )
    )
    logs = landing(
        deliveries=[delivery(1, "waf", waf_event("known"))],
        waf_files=[{"file_path": "a.log", "modified_at": at(0), "content": content}],
    )
    backfill_waf_from_files(spark, logs.folder, warehouse.path)
    df = backfill_waf_from_files(spark, logs.folder, warehouse.path)
    assert sorted(df.select("origin", "request_id").collect()) == [
        ("delivery", "known"),
        ("file", "new"),
    ]
    assert warehouse.table("waf.unidentified").read().select("piece_pos").collect() == [
        (3,)
    ]
    backfill_waf_table(
        warehouse, logs.table("waf_files"), Load("the same files from elsewhere")
    )
    assert warehouse.table("waf").read().count() == 2


def test_location_upserts_are_order_independent(spark, warehouse):
    loads = [[(1, "a", "old"), (4, "b", "kept")], [(3, "a", None), (2, "b", "old")]]
    for i, order in enumerate(permutations(loads)):
        table = warehouse.table(f"locations{i}")
        for load in (*order, order[0]):
            merge_locations(
                table,
                spark.createDataFrame(
                    load, "entry_id bigint, postal_code string, city string"
                ),
            )
        assert sorted(table.read().select("postal_code", "city").collect()) == [
            ("a", None),
            ("b", "kept"),
        ]


def test_request_upserts_are_order_independent(spark, landing, tmp_path):
    def build_requests_df(batch_id: int, received: float, status: int | None):
        events = [
            {
                "timestamp": iso_timestamp(0),
                "requestId": request_id,
                "statusCode": status,
            }
            for request_id in ("r", None)
        ]
        return landing(
            http_batches=[http_batch(batch_id, *events, received=received)],
            feed_routes=ROUTES,
        ).rows(GATEWAY)

    loads = {
        Load("first"): build_requests_df(2, 0, 200),
        Load("second"): build_requests_df(1, DAY, None),
    }
    for i, order in enumerate(permutations(loads)):
        warehouse = Warehouse(spark, str(tmp_path / str(i)))
        for load in (*order, order[0]):
            merge_requests(warehouse, loads[load], load)
        current_df = warehouse.table("gateway_requests").read()
        assert current_df.select("batch_id", "statusCode", "versions").collect() == [
            (1, None, 2)
        ]
        assert warehouse.table("gateway_requests.unidentified").read().count() == 2


def test_hourly_summary_upsert_is_idempotent(spark, landing, warehouse):
    logs = landing(
        waf_log=[{"timestamp": at(1), "waf_action": "ALLOW"}],
        deliveries=[
            delivery(1, "waf", waf_event("a", 2)),
            delivery(2, "waf", waf_event("late", 3), received=2 * DAY),
        ],
    )
    for _ in range(2):
        assert [
            row.requests
            for row in upsert_waf_hourly_summary(
                spark, logs.folder, warehouse.path
            ).collect()
        ] == [3]
