"""In-process tests for the command-line interface."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from logloom.cli import main
from logloom.jobs import discover_jobs
from tests.builders import at, cdn_line, cdn_records, delivery, epoch_millis


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_applies_view_options(spark, landing, tmp_path):
    rows = [
        {"timestamp": at(second), "waf_action": action}
        for second in (0, 30, 90)
        for action in ("ALLOW", "BLOCK")
    ]
    options = [
        "--end",
        "2024-03-02T00:00:30",
        "--select",
        "waf_action=BLOCK",
        "--set",
        "bucket_seconds=10",
    ]
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "waf_requests_over_time",
            "--input",
            landing(waf_log=rows).folder,
            "--save",
            output_path,
            *options,
        ]
    )
    assert [row.requests for row in spark.read.parquet(output_path).collect()] == [1, 1]


def test_run_reads_declaration_from_file(landing, warehouse, tmp_path):
    columns = [{"name": "t", "type": "epoch_millis", "primary": True}, {"name": "note"}]
    (tmp_path / "feed.json").write_text(
        json.dumps({"name": "notes", "columns": columns})
    )
    logs = landing(
        deliveries=[delivery(1, "encoder", {"t": epoch_millis(0), "note": "hi"})]
    )
    options = [
        "--set",
        f"declaration=@{tmp_path}/feed.json",
        "--set",
        "records_of=encoder",
    ]
    main(
        [
            "run",
            "ingest_declared_feed",
            "--input",
            logs.folder,
            "--warehouse",
            warehouse.path,
            *options,
        ]
    )
    assert warehouse.table("notes").read().first().note == "hi"


@pytest.mark.parametrize(
    "options",
    [["--set", "colour=red"], ["--select", "colour=red"], ["--warehouse", "w"]],
)
def test_run_rejects_unsupported_job_options(options):
    with pytest.raises(SystemExit):
        main(["run", "waf_host_picker", "--input", "unused", *options])


def test_derive_reports_missing_landing_tables(warehouse, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "derive",
                "request_pairs",
                "--input",
                str(tmp_path),
                "--warehouse",
                warehouse.path,
            ]
        )
    assert "['cdn_records', 'waf_log']" in capsys.readouterr().err


def test_ingest_stream_and_maintain_share_a_table(landing, warehouse, tmp_path):
    logs = landing(cdn_records=cdn_records(cdn_line(0), cdn_line(-86_400)))
    stream_dir = str(tmp_path / "arriving")
    logs.table("cdn_records").write.parquet(f"{stream_dir}/cdn_records.parquet")
    target_args = ["--warehouse", warehouse.path, "--feeds", "cdn"]
    main(["ingest", "--input", logs.folder, *target_args])
    main(
        ["stream", "--input", stream_dir, *target_args, "--bytes-per-batch", "1000000"]
    )
    assert warehouse.table("cdn").read().count() == 4

    main(
        [
            "maintain",
            "cdn",
            "--warehouse",
            warehouse.path,
            "--keep-from",
            "2024-03-02",
            "--drop-repeats",
        ]
    )
    assert warehouse.table("cdn").read().count() == 1
    assert len(list(Path(warehouse.path, "_replaced").rglob("*.parquet"))) == 4
