"""Tests that streaming ingestion skips unreadable Parquet landing files. The corrupt files are synthetic."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logloom.feeds.cdn import CDN
from logloom.feeds.media import ENCODER
from logloom.feeds.waf import WAF
from logloom.plans.logs import Logs
from logloom.storage import taken
from logloom.streaming.ingest import start_feeds, start_landing_ingest
from logloom.streaming.landed import watch_landing_tables
from tests.builders import cdn_line, cdn_records, delivery, iso_timestamp, epoch_millis
from tests.stops import crash_before_commit


@pytest.fixture
def arriving(spark, tmp_path) -> Logs:
    return Logs(spark, str(tmp_path / "arriving"))


@pytest.fixture
def land(landing, arriving):
    """Return a function that writes a table's rows to a landing file (default: one CDN line with ``pop=name``)."""

    def write_file(name: str, corrupt_fn=bytes, **tables) -> Path:
        ((table, rows),) = (
            tables or {"cdn_records": cdn_records(cdn_line(pop=name))}
        ).items()
        path = Path(arriving.path(table), f"{name}.parquet")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            corrupt_fn(Path(landing(**{table: rows}).path(table)).read_bytes())
        )
        return path

    return write_file


@pytest.fixture
def drain(arriving, warehouse):
    return lambda *feeds: start_landing_ingest(
        arriving, warehouse, feeds or [CDN]
    ).awaitTermination()


def cut(content: bytes) -> bytes:
    return content[:200]


def garbled(content: bytes) -> bytes:
    return content[:4] + b"\xff" * 40 + content[44:]


def stored(warehouse) -> list[str]:
    return sorted(
        pop for (pop,) in warehouse.table(CDN.name).read().select("pop").collect()
    )


def read_bad_files(warehouse) -> list[tuple[str, str]]:
    rows = warehouse.table("quarantine").read().filter("reason = 'bad_file'").collect()
    return sorted((Path(row.file_path).stem, row.raw.partition(":")[0]) for row in rows)


@pytest.mark.parametrize("stop_at", ["quarantine", CDN.name])
def test_corrupt_files_are_quarantined_once_regardless_of_crash_point(
    land, drain, warehouse, stop_at
):
    land("cut", cut)
    land("garbled", garbled)
    land("sound [1]")
    with crash_before_commit(stop_at), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        drain()
    drain()
    os.utime(land("sent-again"), (1, 1))
    drain()
    assert stored(warehouse) == ["sent-again", "sound [1]"]
    assert read_bad_files(warehouse) == [
        ("cut", "damaged parquet"),
        ("garbled", "damaged parquet"),
    ]


def test_file_removed_before_restart_is_quarantined(
    land, drain, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(taken, "LOADS_PER_FOLD", 1)
    land("first")
    drain()
    land("cut", cut)
    file_to_remove = land("vanishing")
    with crash_before_commit(CDN.name), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        drain()
    file_to_remove.rename(tmp_path / "elsewhere")
    drain()
    assert stored(warehouse) == ["first"]
    assert read_bad_files(warehouse) == [
        ("cut", "damaged parquet"),
        ("vanishing", "vanished"),
    ]


def test_shared_corrupt_file_is_skipped_by_all_feeds(land, drain, warehouse):
    rows = [
        delivery(1, "waf", {"timestamp": epoch_millis(0)}),
        delivery(2, "encoder", {"timestamp": iso_timestamp(0, "")}),
    ]
    land("garbled", garbled, deliveries=rows)
    land("sound", deliveries=rows)
    drain(WAF, ENCODER)
    assert [warehouse.table(feed.name).read().count() for feed in (WAF, ENCODER)] == [
        1,
        1,
    ]
    assert read_bad_files(warehouse) == [("garbled", "damaged parquet")]


def test_resumes_row_stream_that_failed_on_corrupt_file(
    land, drain, arriving, warehouse
):
    land("first")
    start_feeds(
        arriving.stream("cdn_records"), arriving, warehouse, [CDN]
    ).awaitTermination()
    land("cut", cut)
    land("second")
    with pytest.raises(StreamingQueryException):
        start_feeds(
            arriving.stream("cdn_records"), arriving, warehouse, [CDN]
        ).awaitTermination()
    drain()
    assert stored(warehouse) == ["first", "second"]
    assert read_bad_files(warehouse) == [("cut", "damaged parquet")]


def test_error_unrelated_to_input_files_fails_stream(land, arriving, warehouse):
    def fail_batch(batch, load) -> None:
        batch.table("cdn_records").selectExpr("raise_error('not the files')").collect()

    land("sound")
    with pytest.raises(StreamingQueryException, match="not the files"):
        watch_landing_tables(
            arriving, ["cdn_records"], warehouse, "failing", fail_batch
        ).awaitTermination()
    assert not warehouse.table("quarantine").exists()
