"""Lifecycle management for stored logs: time-range reads, backfills, compaction and retention."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.normalize import normalize
from logloom.feeds.waf import WAF
from logloom.functions.sql import identifier, literal
from logloom.operators.dedupe import deduplicate_by_key
from logloom.operators.frames import (
    repartition_by_size,
    summarize,
    union_all,
    with_columns,
)
from logloom.plans.ingest.loading import prepare_for_storage, load_new_files
from logloom.plans.logs import Logs
from logloom.session import run_concurrently
from logloom.sources import files
from logloom.storage.folders import materialize
from logloom.storage.merge import maintain
from logloom.storage.quarantine import quarantine, quarantine_shares, told_apart
from logloom.storage.tables import EVENT_DATE, Layout, Load, Warehouse

# Maps each archive table to its source landing table and primary time column.
ARCHIVE_TABLES = {
    "logs.waf": ("waf_log", "timestamp"),
    "raw.cdn": ("cdn_records", "arrived_at"),
    "raw.http": ("http_batches", "received_at"),
}

# Default job parameters.
DEFAULT_START = datetime(2024, 2, 28, 18, 30, tzinfo=UTC)
DEFAULT_END = datetime(2024, 3, 1, 6, 0, tzinfo=UTC)
DEFAULT_KEEP_FROM = date(2024, 2, 28)


def archive(logs: Logs, warehouse: Warehouse, name: str) -> None:
    """Archive an entire landing table to one of the ``ARCHIVE_TABLES``."""
    source, time_column = ARCHIVE_TABLES[name]
    for batch in logs.arrivals(warehouse, source, name):
        df = batch.table(source)
        df, layout = (
            prepare_for_storage(df, WAF)
            if source == "waf_log"
            else (df, Layout(time_column))
        )
        warehouse.table(name).append(df, batch.load, layout)


def daily_time_ranges(
    warehouse: Warehouse, name: str, start: datetime, end: datetime
) -> DataFrame:
    """Return daily row counts and min/max timestamps for the named table, using the time column from its layout."""
    table = warehouse.table(name)
    time_column = table.layout().time_column
    return summarize(
        table.read_between(start, end),
        [
            f"{literal(name)} AS table_name",
            EVENT_DATE,
            f"{literal(time_column)} AS time_column",
        ],
        row_count="count(*)",
        first_time=f"min({identifier(time_column)})",
        last_time=f"max({identifier(time_column)})",
    )


def backfill_waf_table(
    warehouse: Warehouse, backup_files: DataFrame, load: Load
) -> None:
    """Backfill requests missing from the WAF table using the backup files, deduplicating by request ID.

    Rows without a request ID cannot be matched and are written to ``waf.unidentified``.
    """
    table = warehouse.table(WAF.name)
    records = files.file_records(
        repartition_by_size(backup_files, "content", "file_path"), "waf_files"
    )
    with told_apart(normalize(records, WAF, keep_rejects=True)) as parsed:
        quarantine(warehouse, parsed.rejected, load, quarantine_shares(WAF.name))
        valid_df, layout = prepare_for_storage(parsed.accepted, WAF)
        warehouse.table("waf.unidentified").append(
            valid_df.filter("request_id IS NULL"), load, layout
        )
        deduped_df = deduplicate_by_key(
            valid_df.filter("request_id IS NOT NULL"),
            ["request_id"],
            files.POSITION_COLUMNS,
        )
        existing_ids = (
            table.read(finished_only=True).selectExpr("request_id").distinct()
        )
        table.append(
            deduped_df.join(existing_ids, "request_id", "left_anti"), load, layout
        )


def read_tables_by_primary_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """Archive logs with their time column in the table metadata, then query a time range of each table by name."""
    logs = Logs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    run_concurrently(
        spark, [partial(archive, logs, warehouse, name) for name in ARCHIVE_TABLES]
    )
    return union_all(
        daily_time_ranges(warehouse, name, start, end) for name in ARCHIVE_TABLES
    )


def backfill_waf_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load WAF deliveries, then backfill missing requests from the backup files."""
    logs = Logs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    load_new_files(logs, warehouse, [WAF])
    for batch in logs.arrivals(warehouse, "waf_files", WAF.name):
        backfill_waf_table(
            warehouse, batch.table("waf_files"), batch.load.part("waf_files")
        )
    origin_expr = "if(file_path IS NULL, 'delivery', 'file') AS origin"
    columns = (
        "request_id",
        "timestamp",
        "waf_action",
        "client_ip",
        "request_path",
        "waf_requestid",
    )
    return warehouse.table(WAF.name).read().selectExpr(origin_expr, *columns)


def compact_and_expire_waf_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_from: date = DEFAULT_KEEP_FROM,
) -> DataFrame:
    """Compact, deduplicate and apply retention to the archived WAF log; return daily row counts before and after."""
    warehouse = Warehouse(spark, output_dir)
    archive(Logs(spark, data_dir), warehouse, "logs.waf")
    table = warehouse.table("logs.waf")
    counts_before = materialize(
        summarize(table.read(), [EVENT_DATE], rows_before="count(*)")
    )
    maintain(table, keep_from, drop_repeats=True)
    daily_counts = counts_before.join(
        summarize(table.read(), [EVENT_DATE], rows_after="count(*)"), EVENT_DATE, "left"
    ).fillna(0)
    return with_columns(daily_counts, expired=f"{EVENT_DATE} < {literal(keep_from)}")
