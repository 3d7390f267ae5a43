"""Tests that task count scales with input size rather than file count. All data is synthetic."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

from logloom.feeds.waf import WAF
from logloom.operators.frames import cached
from logloom.sources.files import LogFolder, json_records
from logloom.storage.folders import materialize
from logloom.storage.tables import Load, Warehouse
from logloom.storage.taken import IngestedFileRegistry
from logloom.streaming.folders import start_folder_ingest
from tests.builders import epoch_millis
from tests.compare import plan_of

EVENT = json.dumps({"timestamp": epoch_millis(0)}).encode()
FILES_PER_CORE = 20


def write_small_files(
    spark, folder: Path, suffix: str, content: bytes, per_core: int = FILES_PER_CORE
) -> int:
    """Write ``per_core`` files for each core and return the number of files written."""
    folder.mkdir(exist_ok=True)
    file_count = per_core * spark.sparkContext.defaultParallelism
    for index in range(file_count):
        (folder / f"{index}{suffix}").write_bytes(content)
    return file_count


def load_and_get_max_stage_tasks(folder: Path, warehouse: Warehouse) -> int:
    """Ingest new files and return the highest task count of any stage."""
    query = start_folder_ingest(str(folder), WAF.only([]), warehouse)
    tracker = warehouse.spark.sparkContext.statusTracker()
    assert query.id in [active.id for active in warehouse.spark.streams.active]
    query.awaitTermination()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId)))
    return max(
        stage.numTasks
        for job in jobs
        for stage in map(tracker.getStageInfo, job.stageIds)
        if stage
    )


def test_batch_file_listing_uses_fewer_tasks_than_files(spark, tmp_path, warehouse):
    file_count = write_small_files(spark, tmp_path / "logs", ".log", EVENT)
    assert load_and_get_max_stage_tasks(tmp_path / "logs", warehouse) < file_count
    assert warehouse.table("waf").read().count() == file_count


def test_corrupt_and_misnamed_files_share_tasks(spark, tmp_path, warehouse):
    compressed = gzip.compress(EVENT)
    for suffix, content in {
        "cut.gz": compressed[:20],
        "whole.gz": compressed,
        "packed.log": compressed,
    }.items():
        file_count = write_small_files(spark, tmp_path / "logs", suffix, content)
    assert load_and_get_max_stage_tasks(tmp_path / "logs", warehouse) < file_count
    assert [warehouse.table(name).read().count() for name in ("waf", "quarantine")] == [
        2 * file_count,
        file_count,
    ]


def test_restart_with_new_input_uses_fewer_tasks_than_files(spark, tmp_path, warehouse):
    for suffix in ("first.log", "second.log"):
        file_count = write_small_files(spark, tmp_path / "logs", suffix, EVENT)
        assert load_and_get_max_stage_tasks(tmp_path / "logs", warehouse) < file_count
    assert warehouse.table("waf").read().count() == 2 * file_count


def test_scan_coalesces_small_files_and_preserves_session_config(spark, tmp_path):
    file_count = write_small_files(spark, tmp_path, ".log", EVENT, per_core=70)
    original_conf = spark.conf.getAll
    files_df = spark.range(file_count).selectExpr(
        "id || '.log' AS file_path", "string(NULL) AS codec", "NULL AS problem"
    )
    lines_df = LogFolder(spark, str(tmp_path)).scan(files_df)
    assert lines_df.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert (lines_df.count(), spark.conf.getAll) == (file_count, original_conf)


def inspect_folder(spark, path: Path):
    """Return a ``LogFolder`` for ``path`` and the materialized inspection results for all its files."""
    folder = LogFolder(spark, str(path))
    file_names = [(file.name,) for file in path.iterdir()]
    return folder, materialize(
        folder.inspect(spark.createDataFrame(file_names, "file_path string"))
    )


def test_many_small_files_are_read_without_driver_side_listing(spark, tmp_path):
    content = b"\xef\xbb\xbf" + EVENT + b"\r\n\n7"
    for number in range(600):
        (tmp_path / f"{number} é+.log").write_bytes(content)
        (tmp_path / f"{number}.gz").write_bytes(gzip.compress(content + b"\n"))
    (tmp_path / "cut.gz").write_bytes(gzip.compress(content)[:20])
    (tmp_path / "large.log").write_bytes((EVENT + b"\n") * 5000)
    folder, files_df = inspect_folder(spark, tmp_path)
    assert [
        Path(name).name
        for name in folder.scan(files_df).inputFiles()
        if tmp_path.name in name
    ] == ["large.log"]
    subset_filter = "startswith(file_path, '7')"
    with folder.lines(files_df) as lines_df, folder.lines(
        files_df.filter(subset_filter)
    ) as native_scan_df:
        assert lines_df.count() == 3 * 1200 + 5000
        assert set(lines_df.filter(subset_filter).collect()) == set(
            native_scan_df.collect()
        )


def test_multiline_json_is_reassembled_in_few_partitions(spark, tmp_path, setting):
    cores = spark.sparkContext.defaultParallelism
    setting("spark.sql.shuffle.partitions", str(10 * cores))
    file_count = write_small_files(
        spark,
        tmp_path,
        ".json",
        json.dumps(json.loads(EVENT), indent=1).encode(),
        per_core=1,
    )
    folder, files_df = inspect_folder(spark, tmp_path)
    with folder.lines(files_df) as lines_df, cached(
        json_records(lines_df, "files").frame
    ) as records_df:
        assert records_df.count() == file_count
        assert records_df.rdd.getNumPartitions() <= 2 * cores


def test_ingested_file_registry_is_not_broadcast(spark, warehouse):
    registry = IngestedFileRegistry(warehouse, "logs")
    files_df = spark.range(100).selectExpr("id || '.log' AS file_path")
    registry.table.append(files_df.filter("file_path != '7.log'"), Load())
    new_files_df = registry.new_among(files_df)
    assert new_files_df.collect() == [("7.log",)]
    assert "Broadcast" not in plan_of(new_files_df)
