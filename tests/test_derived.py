"""Tests that derived tables match their batch results despite simulated file corruption and crashes."""

from __future__ import annotations

from pathlib import Path
from random import Random
from unittest.mock import patch

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from logloom.cli import main
from logloom.plans.logs import Logs
from logloom.plans.syslog.processor import read_all_results
from logloom.statements import build_statement
from logloom.storage.tables import Table, Warehouse
from logloom.streaming.derived import DERIVED_TABLE_SPECS, start_derived_stream
from tests.builders import write_landing
from tests.compare import assert_same_rows, run_sql
from tests.crowded import generate_skewed_tables
from tests.stops import Stop
from tests.together import submit_selected_cases

STATEMENT_BY_TABLE = {
    "syslog": "process_syslog_records",
    "gateway_distinct": "stream_dedupe_gateway",
    "gateway_requests": "upsert_gateway_requests",
    "waf_action_counts": "stream_waf_action_counts",
    "latest_metrics": "stream_latest_metrics",
    "viewing_spells": "stream_playback_sessions",
    "request_pairs": "stream_join_waf_cdn",
}
CRASH_TABLES = {"syslog": "syslog.processed", "request_pairs": "request_pairs.cdn"}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Logs:
    return Logs(
        spark,
        write_landing(
            tmp_path_factory.mktemp("archive"), generate_skewed_tables(seed=1)
        ),
    )


def write_half_of_source(
    archive: Logs, stream_input: Logs, source: str, half_index: int
) -> Path:
    rows = pyarrow.parquet.read_table(archive.path(source))
    path = Path(stream_input.path(source), f"{half_index}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(
        rows.take(Random(source).sample(range(len(rows)), len(rows))[half_index::2]),
        path,
    )
    return path


@pytest.fixture(scope="module")
def outcomes(request, spark, archive, tmp_path_factory):
    """Stream half the rows plus a truncated copy of each file, inject a crash, then resume and finish via the CLI."""
    root = tmp_path_factory.mktemp("derived")
    crash_paths = set()
    original_mark_finished = Table._mark_finished

    def mark_finished_or_crash(table: Table, *args) -> None:
        if table.folder.path in crash_paths:
            raise Stop(table.folder.path)
        original_mark_finished(table, *args)

    def crash_and_recover(name: str) -> Warehouse:
        stream_input = Logs(spark, str(root / name / "arriving"))
        warehouse = Warehouse(spark, str(root / name / "tables"))
        for source in DERIVED_TABLE_SPECS[name].sources:
            path = write_half_of_source(archive, stream_input, source, 0)
            path.with_stem("cut").write_bytes(path.read_bytes()[:200])
        archive.table("feed_routes").write.parquet(stream_input.path("feed_routes"))
        crash_paths.add(
            crash_path := warehouse.table(CRASH_TABLES.get(name, name)).folder.path
        )
        with pytest.raises(StreamingQueryException, match="Stop"):
            start_derived_stream(name, stream_input, warehouse).awaitTermination()
        crash_paths.remove(crash_path)
        # Add the remaining rows one source at a time, so joins also see micro-batches with one side empty.
        for source in DERIVED_TABLE_SPECS[name].sources:
            write_half_of_source(archive, stream_input, source, 1)
            main(
                [
                    "derive",
                    name,
                    "--input",
                    stream_input.folder,
                    "--warehouse",
                    warehouse.path,
                ]
            )
        return warehouse

    with patch.object(Table, "_mark_finished", mark_finished_or_crash), patch(
        "logloom.cli.build_session", lambda: spark
    ):
        yield from submit_selected_cases(request, crash_and_recover)


@pytest.mark.parametrize("name", DERIVED_TABLE_SPECS)
def test_processes_rows_from_valid_files_exactly_once(outcomes, archive, name):
    warehouse = outcomes[name,].result()
    actual_df = (
        read_all_results(warehouse)
        if name == "syslog"
        else warehouse.table(name).read()
    )
    expected = run_sql(archive.folder, build_statement(STATEMENT_BY_TABLE[name]))
    assert_same_rows(actual_df.select(*expected[0]), expected)


@pytest.mark.parametrize("name", DERIVED_TABLE_SPECS)
def test_quarantines_each_corrupt_file_once_under_its_source(outcomes, name):
    entries = (
        outcomes[name,]
        .result()
        .table("quarantine")
        .read()
        .filter("reason = 'bad_file'")
        .collect()
    )
    expected = [
        (source, f"{source}.parquet/cut.parquet")
        for source in sorted(DERIVED_TABLE_SPECS[name].sources)
    ]
    assert sorted((entry.source, entry.file_path) for entry in entries) == expected
