"""Tests for reloading date partitions after a feed declaration changes. The events written here are synthetic."""

from __future__ import annotations

from datetime import date
from unittest.mock import patch

import pytest

from logloom.feeds.declaration import DeclarationError
from logloom.feeds.gateway import GATEWAY
from logloom.feeds.media import PACKAGER_EGRESS
from logloom.plans.ingest.loading import load_new_files
from logloom.plans.logs import Logs, MissingRawInputError
from logloom.plans.upkeep import reloads
from logloom.plans.upkeep.reloads import reingest_changed_transform, reload_dates
from logloom.statements import build_statement
from logloom.storage.tables import Layout, Load
from tests.builders import ROUTES, at, http_batch, delivery, iso_timestamp, epoch_millis
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.stops import Stop, crash_before_commit

FIRST_DATE = date(2024, 3, 2)


def test_reloaded_table_matches_reference_sql_except_catch_all(spark, data_root):
    folder = str(data_root / "sf0.1")
    expected = run_sql(folder, build_statement("reloaded_playback_requests"))
    assert_same_rows(
        reingest_changed_transform(spark, folder).drop("catch_all"), expected
    )


def test_reload_overwrites_date_partitions_and_recovers_rejects(
    spark, landing, warehouse
):
    extra_fields = {
        "zone": "z",
        "cache": {"age": "7", "tiers": ["a", {}, 1.5]},
        "other": 1,
    }
    timestamps = {
        "earlier": iso_timestamp(-1),
        "reloaded": iso_timestamp(0),
        "recovered": "2024-03-01T23:00:00.0019-01:30",
        "offset but earlier": "2024-03-02T00:30:00+01:00",
        "offset too large": "2024-03-05T00:00:00+18:01",
        "small z": iso_timestamp(0, "z"),
    }
    events = (
        {"timestamp": time, "requestId": request_id, **extra_fields}
        for request_id, time in timestamps.items()
    )
    folder = landing(deliveries=[delivery(1, "packager_egress", *events)]).folder
    table = warehouse.table("packager_egress")
    assert (
        reingest_changed_transform(
            spark, folder, warehouse.path, first=date.max
        ).count()
        == 2
    )
    files_before = table.folder.matches("event_date=2024-03-01/*/*")

    with crash_before_commit("packager_egress"), pytest.raises(Stop):
        reingest_changed_transform(spark, folder, warehouse.path, first=FIRST_DATE)
    versions_df = spark.read.parquet(table.folder.path).selectExpr(
        "day(event_date)", "transform_version"
    )
    assert sorted(versions_df.collect()) == [(1, 1), (2, 2), (2, 2)]
    with crash_before_commit("quarantine"), pytest.raises(Stop):
        reingest_changed_transform(spark, folder, warehouse.path, first=FIRST_DATE)

    reloaded_df = reingest_changed_transform(
        spark, folder, warehouse.path, first=FIRST_DATE
    ).orderBy("piece_pos")
    result_df = reloaded_df.select(
        "requestId",
        "transform_version",
        "timestamp",
        "zone",
        "cache_age",
        "cache_tiers",
        "catch_all",
    )
    unmapped_json = '{"cache":{"age":"7","tiers":["a",{},1.5]},"other":1,"zone":"z"}'
    assert [tuple(row.values()) for row in collect_rows(result_df)] == [
        ("earlier", 1, at(-1), None, None, None, unmapped_json),
        ("reloaded", 2, at(0), "z", 7, ["a", None, "1.5"], '{"other":1}'),
        ("recovered", 2, at(1800.001), "z", 7, ["a", None, "1.5"], '{"other":1}'),
    ]
    assert table.folder.matches("event_date=2024-03-01/*/*") == files_before
    assert sorted(
        row.piece_pos for row in warehouse.table("quarantine").read().collect()
    ) == [3, 4, 5]


def test_reload_quarantines_dropped_rows_and_skips_uningested_files(
    spark, landing, warehouse, tmp_path
):
    logs = Logs(spark, str(tmp_path / "growing"))

    def append_to_landing(name: str, *rows: dict) -> None:
        landing(**{name: rows}).table(name).write.mode("append").parquet(
            logs.path(name)
        )

    event = {"timestamp": iso_timestamp(0), "sent": epoch_millis(5)}
    batch = http_batch(1, event, {"timestamp": iso_timestamp(0)})
    original_feed = GATEWAY.only([])
    revised_feed = original_feed.revised(
        {
            "columns": [
                {
                    "name": "timestamp",
                    "type": "epoch_millis",
                    "source": "/sent",
                    "primary": True,
                }
            ]
        }
    )
    append_to_landing("feed_routes", *ROUTES)
    append_to_landing("http_batches", batch)
    load_new_files(logs, warehouse, [original_feed])
    append_to_landing("http_batches", http_batch(2, event))

    reloaded_df = reload_dates(
        logs, warehouse, revised_feed, FIRST_DATE, FIRST_DATE
    ).read()
    assert [
        (row["batch_id"], row["event_pos"], row["timestamp"])
        for row in collect_rows(reloaded_df)
    ] == [(1, 0, at(5))]
    quarantine_df = (
        warehouse.table("quarantine").read().select("record_pos", "reason", "raw")
    )
    assert quarantine_df.collect() == [(1, "bad_time", batch["body"])]


def test_timestamp_preserving_change_reparses_only_target_dates_and_rejects(
    landing, warehouse
):
    timestamps = [
        iso_timestamp(-9),
        "2024-03-02T05:00:00+01:00",
        iso_timestamp(-5),
        iso_timestamp(0),
        iso_timestamp(-1),
        iso_timestamp(9),
        iso_timestamp(90_000),
    ]
    logs = landing(
        deliveries=[
            delivery(n, "packager_egress", {"timestamp": time})
            for n, time in enumerate(timestamps)
        ]
    )
    reingest_changed_transform(logs.spark, logs.folder, warehouse.path, first=date.max)
    with patch.object(reloads, "normalize", wraps=reloads.normalize) as normalize_spy:
        with patch.object(reloads, "_release"):
            reloaded_df = reingest_changed_transform(
                logs.spark,
                logs.folder,
                warehouse.path,
                first=FIRST_DATE,
                last=FIRST_DATE,
            )
    assert sorted(
        row.delivery_id for row in normalize_spy.call_args.args[0].frame.collect()
    ) == [1, 3, 4, 5]
    assert [
        row.transform_version for row in reloaded_df.orderBy("delivery_id").collect()
    ] == [1, 2, 1, 2, 1, 2, 1]


def test_reload_rejects_table_loaded_from_another_source(spark, landing, warehouse):
    df = spark.sql("SELECT current_timestamp() AS timestamp")
    warehouse.table("packager_egress").append(df, Load("a stream"), Layout("timestamp"))
    with pytest.raises(MissingRawInputError, match="not filled from"):
        reload_dates(landing(), warehouse, PACKAGER_EGRESS, FIRST_DATE)


@pytest.mark.parametrize(
    "changes",
    [{"colour": "red"}, {"columns": [{"name": "timestamp"}]}, {"routes": ["ab"]}],
)
def test_invalid_declaration_change_is_rejected(changes):
    with pytest.raises(DeclarationError):
        PACKAGER_EGRESS.revised(changes)
