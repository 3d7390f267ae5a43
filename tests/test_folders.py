"""Tests for incremental ingestion of log files from folders and buckets. All file content is synthetic."""

from __future__ import annotations

import gzip
import json
import os
import time
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from logloom.cli import main
from logloom.feeds.cdn import CDN
from logloom.feeds.waf import WAF
from logloom.sources.files import LogFolder
from logloom.streaming.bucket import ingest_outcomes, start_bucket_ingest
from logloom.streaming.folders import (
    FILE_OUTCOMES_TABLE,
    build_file_report,
    ingest_folder,
    start_folder_ingest,
)
from tests.builders import ROUTES, at, cdn_line, envelope, iso_timestamp, epoch_millis
from tests.stops import crash_before_commit


def event(action: str, **json_options) -> str:
    return json.dumps(
        {"timestamp": epoch_millis(0), "action": action, "requestId": "own"},
        **json_options,
    )


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "back up+é").mkdir()
    return tmp_path / "back up+é"


@pytest.fixture
def land(folder, tmp_path):
    """Return a function that atomically writes a file to the landing folder."""

    def write_file(name: str, content: str | bytes, mtime: float | None = None) -> None:
        staging_path = tmp_path / "upload"
        staging_path.write_bytes(
            content.encode() if isinstance(content, str) else content
        )
        if mtime is not None:
            os.utime(staging_path, (0, mtime))
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        staging_path.rename(folder / name)

    return write_file


def read_quarantine_rows(warehouse, *columns: str) -> list:
    return sorted(warehouse.table("quarantine").read().select(*columns).collect())


def test_ingests_folder_of_json_files(spark, folder, land, warehouse):
    land("day=1/a b%20.log", f"{event('A')}\r\n\r\ncut {{\r\n{event('B')}")
    land("pretty.json", event("C", indent=2))
    land("packed.log.gz", gzip.compress(event("D").encode()))
    land("empty.log", "")
    df = ingest_folder(spark, str(folder), WAF, warehouse.path)
    assert sorted(
        df.select("waf_action", "file_path", "piece_pos", "waf_requestid").collect()
    ) == [
        ("A", "day=1/a b%20.log", 0, "own"),
        ("B", "day=1/a b%20.log", 2, "own"),
        ("C", "pretty.json", 0, "own"),
        ("D", "packed.log.gz", 0, "own"),
    ]
    rejected = read_quarantine_rows(
        warehouse, "source_id", "piece_pos", "reason", "raw"
    )
    assert rejected == [("day=1/a b%20.log", 1, "bad_json", "cut {")]


def test_loads_each_text_file_once_regardless_of_name_or_mtime(
    spark, folder, land, warehouse
):
    land(
        "_day/.a",
        f"{cdn_line(pop='A')}\r\n\n \n{cdn_line(timestamp='soon')}",
        at(7).timestamp(),
    )
    land("new.log", "\n")
    with crash_before_commit("cdn"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        ingest_folder(spark, str(folder), CDN, warehouse.path)

    land("old.gz", gzip.compress(f"{cdn_line(pop='B')}\n".encode() * 2), mtime=0)
    main(["files", str(folder), "--feed", "cdn", "--warehouse", warehouse.path])
    with patch.object(LogFolder, "scan", side_effect=AssertionError("read again")):
        df = ingest_folder(spark, str(folder), CDN, warehouse.path)

    assert sorted(
        df.select("pop", "file_path", "piece_pos", "ingest_latency").collect()
    ) == [
        ("A", "_day/.a", 0, 7),
        ("B", "old.gz", 0, None),
        ("B", "old.gz", 1, None),
    ]
    assert read_quarantine_rows(
        warehouse, "source_id", "piece_pos", "reason", "raw"
    ) == [
        ("_day/.a", 2, "bad_fields", " "),
        ("_day/.a", 3, "bad_time", cdn_line(timestamp="soon")),
    ]


def test_ingests_any_file_name_but_skips_real_checksum_files(
    spark, folder, land, warehouse
):
    spark.sql(f"SELECT '{event('A')}'").write.text(str(folder / "spark"))
    names = [f"spark/{file.name}" for file in folder.glob("spark/part-*")]
    for new_names in (
        ["a.log", "b.log", "_day/d.log"],
        [".a.log.crc", "_metadata", "e._COPYING_", "_x=1/12:00.log"],
    ):
        for name in new_names:
            land(name, event("A"))
        names += new_names
        start_folder_ingest(
            str(folder), WAF, warehouse, files_per_batch=2
        ).awaitTermination()
        assert sorted(
            row.file_path for row in warehouse.table("waf").read().collect()
        ) == sorted(names)
    assert (
        list(folder.glob("spark/.*.crc"))
        and read_quarantine_rows(warehouse, "raw") == []
    )


def test_processed_file_log_compaction_preserves_all_entries(
    folder, land, warehouse, monkeypatch
):
    monkeypatch.setattr("logloom.storage.taken.LOADS_PER_FOLD", 2)
    for name in (".a", ".b", ".c"):
        land(name, event("A"))
        start_folder_ingest(str(folder), WAF, warehouse).awaitTermination()
    assert sorted(row.file_path for row in warehouse.table("waf").read().collect()) == [
        ".a",
        ".b",
        ".c",
    ]
    assert len(list(Path(warehouse.path).glob("_taken_files/*/load_id=*"))) == 2


def test_bad_files_are_quarantined_once_without_blocking_others(
    spark, folder, land, warehouse, tmp_path
):
    valid_gzip = gzip.compress("\n".join(event(str(n)) for n in range(5000)).encode())
    land("cut.log.gz", valid_gzip[: len(valid_gzip) // 2])
    land("plain.gz", f"{event('A')}\n7")
    land("vanishing.log", event("B"))
    land("_vanishing.log", event("B"))
    with patch.object(LogFolder, "scan", side_effect=OSError("Stop")), pytest.raises(
        StreamingQueryException
    ):
        ingest_folder(spark, str(folder), WAF, warehouse.path)

    for name in ("vanishing.log", "_vanishing.log"):
        (folder / name).rename(tmp_path / name)
    land("resent.log", valid_gzip)
    land("empty.gz", "")
    for _ in range(2):
        assert ingest_folder(spark, str(folder), WAF, warehouse.path).count() == 5001
    assert sorted(
        build_file_report(warehouse, "waf_files", [WAF]).drop("problem").collect()
    ) == [
        ("_vanishing.log", "bad_file", 0, 0),
        ("cut.log.gz", "bad_file", 0, 0),
        ("empty.gz", "loaded", 0, 0),
        ("plain.gz", "loaded", 1, 1),
        ("resent.log", "loaded", 5000, 0),
        ("vanishing.log", "bad_file", 0, 0),
    ]
    assert read_quarantine_rows(warehouse, "file_path", "reason", "raw") == [
        ("_vanishing.log", "bad_file", "vanished"),
        ("cut.log.gz", "bad_file", "damaged gzip: Truncated compressed stream"),
        ("plain.gz", "bad_json", "7"),
        ("vanishing.log", "bad_file", "vanished"),
    ]
    assert (folder / "cut.log.gz").read_bytes() == valid_gzip[: len(valid_gzip) // 2]


def test_running_stream_ingests_newly_arrived_files(folder, land, warehouse):
    query = start_folder_ingest(str(folder), WAF, warehouse, "1 second")
    outcomes = warehouse.table(FILE_OUTCOMES_TABLE)
    try:
        for completed_loads, name in enumerate([None, "a.json", ".hidden"]):
            if name:
                land(name, event("BLOCK", indent=2))
            deadline = time.monotonic() + 120
            while len(outcomes.input_loads()) <= completed_loads:
                assert time.monotonic() < deadline and not query.awaitTermination(0.2)
    finally:
        query.stop()
    assert sorted(row.file_path for row in warehouse.table("waf").read().collect()) == [
        ".hidden",
        "a.json",
    ]


def test_bucket_ingest_loads_all_tables_and_recovers_from_crash(
    landing, folder, land, warehouse
):
    logs = landing(feed_routes=ROUTES)
    request = json.dumps([{"timestamp": iso_timestamp(0)}, {}])
    land(
        "cdn_records/2024/03/a.gz",
        gzip.compress(f"{cdn_line()}\r\n\nshort\n{cdn_line(-1)}".encode()),
    )
    land("cdn_records/cut.gz", gzip.compress(cdn_line().encode())[:20])
    land("deliveries/day=2/feed=waf/a", f"{envelope(event('A'), event('B'))}\n{{")
    land("deliveries/feed=__HIVE_DEFAULT_PARTITION__/a", envelope(event("C")))
    land("deliveries/feed=waf", envelope(event("D")))
    land("http_batches/table_name=api/a", request)
    land("notes.txt", "hello")
    with crash_before_commit("gateway"), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        start_bucket_ingest(str(folder), logs, warehouse).awaitTermination()

    land("http_batches/table_name=trial%2Fa%3Db/transform_name=main/_b", request)
    land("http_batches/table_name=trial%2Fa%3Db/transform_name=/c", request)
    main(
        ["bucket", str(folder), "--routes", logs.folder, "--warehouse", warehouse.path]
    )
    outcomes_df = ingest_outcomes(logs, warehouse).selectExpr(
        "source", "outcome", "feed", "day(event_date)", "row_count"
    )
    assert sorted(outcomes_df.filter("outcome = 'stored'").collect()) == [
        ("cdn_records", "stored", "cdn", 1, 1),
        ("cdn_records", "stored", "cdn", 2, 1),
        ("deliveries", "stored", "waf", 2, 2),
        ("http_batches", "stored", "gateway", 2, 2),
    ]
    assert read_quarantine_rows(warehouse, "file_path", "reason", "raw") == [
        ("cdn_records/2024/03/a.gz", "bad_fields", "short"),
        ("cdn_records/cut.gz", "bad_file", "damaged gzip: Truncated compressed stream"),
        ("deliveries/day=2/feed=waf/a", "bad_envelope", "{"),
        (
            "deliveries/feed=__HIVE_DEFAULT_PARTITION__/a",
            "unrouted",
            envelope(event("C")),
        ),
        ("deliveries/feed=waf", "unrouted", envelope(event("D"))),
        ("http_batches/table_name=api/a", "bad_time", request),
        (
            "http_batches/table_name=trial%2Fa%3Db/transform_name=/c",
            "unrouted",
            request,
        ),
        (
            "http_batches/table_name=trial%2Fa%3Db/transform_name=main/_b",
            "bad_time",
            request,
        ),
        ("notes.txt", "unrouted", "hello"),
    ]
