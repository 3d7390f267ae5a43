"""Continuous ingestion of raw text files from a single bucket into all feed tables.

The file path determines whether each line is a CDN record, a delivery envelope or an HTTP batch::

    cdn_records/...
    deliveries/feed=waf/...
    http_batches/table_name=live.gateway/transform_name=main/...

Additional folders, such as dates, may appear anywhere below the top level. Partition values are percent-encoded,
and are null if their folder is missing or uses ``__HIVE_DEFAULT_PARTITION__``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logloom.feeds import FEEDS
from logloom.feeds.declaration import Feed
from logloom.functions.sql import identifier, literal, literals
from logloom.functions.web import percent_decode
from logloom.operators.frames import summarize, union_all
from logloom.plans.ingest.loading import load_feeds
from logloom.plans.logs import Logs
from logloom.session import run_concurrently
from logloom.sources.files import FILES_PER_BATCH, LogFolder, non_empty_lines
from logloom.sources.records import FILE_PATH, UNROUTED
from logloom.storage.quarantine import QUARANTINE, quarantine, unrouted
from logloom.storage.tables import EVENT_DATE, Load, Warehouse
from logloom.streaming.folders import watch_folder

# Quarantine source name for a bucket's corrupt files, and for lines whose file path matches no known source.
BUCKET = "bucket"

_SOURCE_FROM_PATH = f"substring_index({FILE_PATH}, '/', 1)"


def _partition_column_from_path(column: str) -> str:
    encoded_value = (
        f"substr(regexp_substr({FILE_PATH}, '/{column}=[^/]*(?=/)'), {len(column) + 3})"
    )
    return f"{percent_decode(f"nullif({encoded_value}, '__HIVE_DEFAULT_PARTITION__')")} AS {column}"


# Select expressions that map a raw line to each landing table's schema.
_RAW_COLUMNS = {
    "cdn_records": ("line_id AS record_id", "modified_at AS arrived_at", "line"),
    "deliveries": (
        "line_id AS delivery_id",
        _partition_column_from_path("feed"),
        "modified_at AS received_at",
        "line AS body",
    ),
    "http_batches": (
        "line_id AS batch_id",
        _partition_column_from_path("table_name"),
        _partition_column_from_path("transform_name"),
        "modified_at AS received_at",
        "line AS body",
    ),
}


def start_bucket_ingest(
    bucket: str,
    logs: Logs,
    warehouse: Warehouse,
    declared_feeds: Sequence[Feed] = (),
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Stream a bucket into the tables of the built-in feeds and ``declared_feeds``, quarantining rejected input.

    ``logs`` supplies the routes and must include the declared feeds. Every stored or quarantined row records its
    ``file_path``.
    """
    folder = LogFolder(warehouse.spark, bucket)
    feeds = [*FEEDS.values(), *declared_feeds]

    def load_source(source: str, files: DataFrame, load: Load) -> None:
        source_feeds = [
            feed for feed in feeds if logs.source_of_feed[feed.name] == source
        ]
        if not all(warehouse.table(feed.name).has(load) for feed in source_feeds):
            with folder.lines(files) as lines:
                raw_rows = non_empty_lines(lines).selectExpr(
                    *_RAW_COLUMNS[source], FILE_PATH
                )
                load_feeds(
                    logs.with_table(source, raw_rows), warehouse, source_feeds, load
                )

    def quarantine_unrouted(files: DataFrame, load: Load) -> None:
        with folder.lines(files) as lines:
            entries = non_empty_lines(lines).selectExpr(
                f"'{BUCKET}' AS source",
                f"{FILE_PATH} AS source_id",
                "int(line_pos) AS piece_pos",
                f"'{UNROUTED}' AS reason",
                "line AS raw",
                FILE_PATH,
            )
            quarantine(warehouse, entries, load, unrouted(BUCKET))

    loaders = {source: partial(load_source, source) for source in _RAW_COLUMNS} | {
        BUCKET: quarantine_unrouted
    }

    def load_files(files: DataFrame, load: Load) -> None:
        files = files.selectExpr(
            "*",
            f"if({_SOURCE_FROM_PATH} IN ({literals(_RAW_COLUMNS)}), {_SOURCE_FROM_PATH}, '{BUCKET}') AS source",
        )
        sources = {source for (source,) in files.select("source").distinct().collect()}
        sources |= {
            logs.source_of_feed[feed.name]
            for feed in feeds
            if not warehouse.table(feed.name).exists()
        }
        load_tasks = (
            partial(loaders[source], files.filter(files.source == source), load)
            for source in sources
        )
        run_concurrently(warehouse.spark, load_tasks)

    return watch_folder(
        folder, warehouse, BUCKET, load_files, interval, files_per_batch
    )


def ingest_outcomes(
    logs: Logs, warehouse: Warehouse, declared_feeds: Sequence[Feed] = ()
) -> DataFrame:
    """Summarize each source's ``stored`` rows by feed and date, and its quarantined rows by reason."""
    stored = [
        warehouse.table(feed.name)
        .read()
        .selectExpr(
            f"{literal(logs.source_of_feed[feed.name])} AS source",
            "'stored' AS outcome",
            f"{literal(feed.name)} AS feed",
            EVENT_DATE,
            f"{identifier(feed.primary.name)} AS timestamp",
        )
        for feed in (*FEEDS.values(), *declared_feeds)
    ]
    rejected = (
        warehouse.table(QUARANTINE).read().selectExpr("source", "reason AS outcome")
    )
    return summarize(
        union_all([*stored, rejected]),
        ["source", "outcome", "feed", EVENT_DATE],
        row_count="count(*)",
        first_time="min(timestamp)",
        last_time="max(timestamp)",
    )
