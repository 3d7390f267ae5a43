"""Incrementally ingests log files into tables as they arrive in object-store folders."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.feeds.cdn import CDN
from logloom.feeds.declaration import Feed
from logloom.feeds.waf import WAF
from logloom.functions.sql import literal, literals
from logloom.operators.frames import cached, summarize, union_all
from logloom.plans.ingest.loading import load_records, read_typed_rows
from logloom.session import JOB_FAILURES
from logloom.sources.files import (
    FILES_PER_BATCH,
    LogFolder,
    delimited_records,
    json_records,
)
from logloom.sources.records import FILE_PATH
from logloom.storage.folders import materialize
from logloom.storage.quarantine import BAD_FILE, QUARANTINE, quarantine_files
from logloom.storage.tables import Load, Warehouse
from logloom.storage.taken import IngestedFileRegistry
from logloom.streaming.sink import start_foreach_batch

log = logging.getLogger(__name__)

# One row per processed file: its folder, file_path, outcome, codec, problem and load timestamp.
FILE_OUTCOMES_TABLE = "file_outcomes"

# The request ID column of each edge feed.
_REQUEST_ID_COLUMNS = {WAF.name: "request_id", CDN.name: "edge_request_id"}

# Callback that writes the contents of inspected files as a single load.
LoadFilesFn = Callable[[DataFrame, Load], None]


def watch_folder(
    folder: LogFolder,
    warehouse: Warehouse,
    source: str,
    load_files: LoadFilesFn,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start a query that passes each file in a folder to ``load_files`` once, regardless of its name or age.

    A corrupt or missing file does not block other files. It gets one ``bad_file`` quarantine entry under ``source``,
    with the problem in ``raw``. Input files must appear atomically and be immutable; the query never modifies them.
    """
    registry = IngestedFileRegistry(warehouse, f"{folder.uri}/{source}")
    outcomes_table = warehouse.table(FILE_OUTCOMES_TABLE)

    def process_batch(batch: DataFrame, load: Load) -> None:
        if not registry.table.has(load):
            new_files = registry.new_among(
                batch.filter(f"{FILE_PATH} IS NOT NULL").union(folder.passed_over())
            )
            with cached(folder.inspect(new_files)) as inspected_files:
                if load.number and not inspected_files.count():
                    return
                registry.table.append(inspected_files, load)
        if not outcomes_table.has(load):
            files = _load_readable_files(folder, registry.of(load), load, load_files)
            quarantine_files(warehouse, files, source, load)
            outcomes_table.append(_build_file_outcomes(files, folder, source), load)
        registry.fold()

    # One heartbeat row per trigger forces a micro-batch even when all new files are hidden from Spark's file listing.
    heartbeats = (
        folder.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    file_stream = folder.arrivals(files_per_batch).union(
        heartbeats.selectExpr("string(NULL)")
    )
    return start_foreach_batch(
        file_stream,
        warehouse,
        Load(registry.folder, kind="files").id,
        process_batch,
        interval,
    )


def _load_readable_files(
    folder: LogFolder, files: DataFrame, load: Load, load_files: LoadFilesFn
) -> DataFrame:
    """Load the files and return them. On failure, retry without any that became unreadable since inspection."""
    while True:
        try:
            load_files(files, load)
            return files
        except JOB_FAILURES:
            reinspected_files = materialize(
                folder.inspect(files.filter("problem IS NULL"))
            )
            if not (
                unreadable_count := reinspected_files.filter(
                    "problem IS NOT NULL"
                ).count()
            ):
                raise
            log.warning(
                "%d files of %s became unreadable; loading the others",
                unreadable_count,
                folder.uri,
            )
            files = union_all([files.filter("problem IS NOT NULL"), reinspected_files])


def _build_file_outcomes(files: DataFrame, folder: LogFolder, source: str) -> DataFrame:
    return files.selectExpr(
        f"{literal(folder.uri)} AS folder",
        f"{literal(source)} AS source",
        FILE_PATH,
        f"if(problem IS NULL, 'loaded', '{BAD_FILE}') AS outcome",
        "codec",
        "problem",
        "current_timestamp() AS loaded_at",
    )


def start_folder_ingest(
    folder: str,
    feed: Feed,
    warehouse: Warehouse,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Stream into a feed's table with ``watch_folder``. Rejects are quarantined under the source ``<feed>_files``."""
    log_folder = LogFolder(warehouse.spark, folder)
    source = f"{feed.name}_files"
    parse_records = delimited_records if feed.delimiter else json_records

    def load_files(files: DataFrame, load: Load) -> None:
        if not warehouse.table(feed.name).has(load):
            with log_folder.lines(files) as lines:
                load_records(warehouse, parse_records(lines, source), feed, load)

    return watch_folder(
        log_folder, warehouse, source, load_files, interval, files_per_batch
    )


def ingest_folder(
    spark: SparkSession, folder: str, feed: Feed, output_dir: str | None = None
) -> DataFrame:
    """Ingest a folder's new files, plain or compressed, and return all rows of the feed's table."""
    warehouse = Warehouse(spark, output_dir)
    start_folder_ingest(folder, feed, warehouse).awaitTermination()
    return read_typed_rows(warehouse, feed)


def build_file_report(
    warehouse: Warehouse, source: str, feeds: Sequence[Feed]
) -> DataFrame:
    """Return each file of a source with its ``outcome``, ``problem``, and ``stored`` and ``rejected`` row counts.

    Rows are counted by relative ``file_path``, so paths should be unique across folders that write to the same table.
    """
    stored = [
        warehouse.table(feed.name).read().selectExpr(FILE_PATH, "true AS kept")
        for feed in feeds
    ]
    rejected = warehouse.table(QUARANTINE).read().filter(f"reason != '{BAD_FILE}'")
    rows = union_all([*stored, rejected.selectExpr(FILE_PATH, "false AS kept")])
    counts = summarize(
        rows, [FILE_PATH], stored="count_if(kept)", rejected="count_if(NOT kept)"
    )
    files = (
        warehouse.table(FILE_OUTCOMES_TABLE)
        .read()
        .filter(f"source = {literal(source)}")
    )
    return (
        files.select(FILE_PATH, "outcome", "problem")
        .join(counts, FILE_PATH, "left")
        .fillna(0)
    )


def edge_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the outcome of each WAF and CDN record: ``stored`` with its request details, or its quarantine reason."""
    request_columns = ("timestamp", "request_id", "client_ip", "request_path")
    stored = [
        warehouse.table(feed_name)
        .read()
        .withColumnRenamed(request_id_column, "request_id")
        .selectExpr(
            f"{literal(feed_name)} AS feed", "'stored' AS outcome", *request_columns
        )
        for feed_name, request_id_column in _REQUEST_ID_COLUMNS.items()
    ]
    rejected = (
        warehouse.table(QUARANTINE)
        .read()
        .filter(f"feed IN ({literals(_REQUEST_ID_COLUMNS)})")
    )
    return union_all([*stored, rejected.selectExpr("feed", "reason AS outcome")])
