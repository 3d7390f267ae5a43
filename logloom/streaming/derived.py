"""Incrementally updates summary, deduplicated and joined tables from a landing folder, skipping unreadable files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.feeds.cdn import CDN
from logloom.feeds.gateway import GATEWAY
from logloom.feeds.media import ENCODER_METRICS
from logloom.plans.cdn.playback import HAS_SESSION_ID
from logloom.plans.logs import Logs
from logloom.plans.syslog.processor import process_and_store
from logloom.plans.upkeep.upserts import (
    REQUEST_VALUE_COLUMNS,
    REQUESTS_TABLE,
    merge_requests,
)
from logloom.sources.landing import LandingReader
from logloom.sources.replay import replay_files
from logloom.storage.hours import EVENT_HOUR
from logloom.storage.tables import EVENT_DATE, Load, Warehouse
from logloom.streaming import ingest, pairing, summaries
from logloom.streaming.landed import watch_landing_tables


@dataclass(frozen=True)
class DerivedTableSpec:
    """A derived table's source landing tables and the function that applies one load to it.

    ``update`` must be idempotent per load, and must not commit any write until it has read all input files.
    """

    sources: tuple[str, ...]
    update: Callable[[Warehouse, Logs, Load], None]


def _process_syslog(warehouse: Warehouse, logs: Logs, load: Load) -> None:
    process_and_store(warehouse, logs.table("syslog_records"), load)


def _merge_requests(warehouse: Warehouse, logs: Logs, load: Load) -> None:
    merge_requests(
        warehouse, logs.rows(GATEWAY, "requestId", *REQUEST_VALUE_COLUMNS), load
    )


def _count_actions(warehouse: Warehouse, logs: Logs, load: Load) -> None:
    summaries.add_action_counts(warehouse, logs.table("waf_log"), load)


def _merge_metric_points(warehouse: Warehouse, logs: Logs, _: Load) -> None:
    summaries.merge_latest_points(
        warehouse, logs.rows(ENCODER_METRICS, *summaries.POINT_COLUMNS)
    )


def _merge_viewing_sessions(warehouse: Warehouse, logs: Logs, load: Load) -> None:
    summaries.merge_viewing_spells(
        warehouse,
        logs.rows(CDN, *summaries.VIEWING_SESSION_COLUMNS).filter(HAS_SESSION_ID),
        load,
    )


def _pair_requests(warehouse: Warehouse, logs: Logs, load: Load) -> None:
    decisions_and_responses = pairing.union_decisions_and_responses(
        logs.table("waf_log"), logs.rows(CDN, *pairing.RESPONSE_COLUMNS)
    )
    pairing.append_pairs(warehouse, decisions_and_responses, load)


DERIVED_TABLE_SPECS = {
    ingest.SYSLOG_STREAM: DerivedTableSpec(("syslog_records",), _process_syslog),
    ingest.DISTINCT_GATEWAY_TABLE: DerivedTableSpec(
        ("http_batches",), ingest.store_distinct_gateway
    ),
    REQUESTS_TABLE: DerivedTableSpec(("http_batches",), _merge_requests),
    summaries.ACTION_COUNTS_TABLE: DerivedTableSpec(("waf_log",), _count_actions),
    summaries.LATEST_POINTS_TABLE: DerivedTableSpec(
        ("deliveries",), _merge_metric_points
    ),
    summaries.VIEWING_SESSIONS_TABLE: DerivedTableSpec(
        ("cdn_records",), _merge_viewing_sessions
    ),
    pairing.PAIRS_TABLE: DerivedTableSpec(("waf_log", "cdn_records"), _pair_requests),
}


def start_derived_stream(
    name: str,
    logs: Logs,
    warehouse: Warehouse,
    interval: str | None = None,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a query that updates a table in ``DERIVED_TABLE_SPECS`` as files arrive in its landing tables.

    Each derived table has its own checkpoint, so it can be added later and backfills automatically. The query writes
    one ``bad_file`` quarantine entry for each file it has to skip.
    """
    spec = DERIVED_TABLE_SPECS[name]
    process_batch = partial(spec.update, warehouse)
    return watch_landing_tables(
        logs, spec.sources, warehouse, name, process_batch, interval, bytes_per_batch
    )


def stream_upsert_gateway(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each gateway request as HTTP batch files arrive."""
    archive = Logs(spark, data_dir)
    warehouse = Warehouse.new(spark, output_dir)

    def start_query(landing_reader: LandingReader) -> StreamingQuery:
        logs = Logs(spark, landing_reader.folder).with_table(
            "feed_routes", archive.table("feed_routes")
        )
        return start_derived_stream(REQUESTS_TABLE, logs, warehouse)

    replay_files(archive, ["http_batches"], start_query)
    return (
        warehouse.table(REQUESTS_TABLE)
        .read()
        .drop("received_at", EVENT_HOUR, EVENT_DATE)
    )
