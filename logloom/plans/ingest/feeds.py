"""Per-feed ingestion jobs. Each appends to the feed's table, quarantines rejected records and returns the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.ads import AD
from logloom.feeds.cdn import CDN
from logloom.feeds.declaration import Feed
from logloom.feeds.gateway import GATEWAY
from logloom.feeds.media import (
    ENCODER,
    ENCODER_METRICS,
    PACKAGER_EGRESS,
    PACKAGER_INGRESS,
    PACKAGER_METRICS,
)
from logloom.feeds.normalize import normalize
from logloom.feeds.waf import WAF, WAF_BY_DELIVERY_TIME
from logloom.functions.sql import identifiers, literal
from logloom.operators.frames import union_all
from logloom.plans.ingest.loading import load_new_files, load_records, read_typed_rows
from logloom.plans.logs import Logs
from logloom.storage.quarantine import quarantine, quarantine_shares, told_apart
from logloom.storage.tables import EVENT_DATE, Layout, Table, Warehouse


def _ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None, feed: Feed
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    load_new_files(Logs(spark, data_dir), warehouse, [feed])
    return read_typed_rows(warehouse, feed).drop("received_at")


def ingest_cdn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CDN log lines as typed requests with decoded URLs, header lists and timings in ms."""
    return _ingest(spark, data_dir, output_dir, CDN)


def ingest_waf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest WAF deliveries as typed requests with their headers and matched rules."""
    return _ingest(spark, data_dir, output_dir, WAF)


def ingest_waf_by_delivery_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest WAF records into a separate table by delivery time, for firewalls with unreliable clocks."""
    warehouse = Warehouse(spark, output_dir)
    feed = WAF_BY_DELIVERY_TIME
    for batch in Logs(spark, data_dir).arrivals(warehouse, "deliveries", feed.name):
        load_records(
            warehouse, batch.dealt_out("deliveries").records(WAF.name), feed, batch.load
        )
    return read_typed_rows(warehouse, feed)


def ingest_encoder_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest encoder log deliveries as messages with a level, region, account and channel."""
    return _ingest(spark, data_dir, output_dir, ENCODER)


def ingest_encoder_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest encoder metric deliveries as labeled data points with per-minute statistics."""
    return _ingest(spark, data_dir, output_dir, ENCODER_METRICS)


def ingest_packager_egress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the packager's playback log as typed requests, keeping undeclared fields as JSON."""
    return _ingest(spark, data_dir, output_dir, PACKAGER_EGRESS)


def ingest_packager_ingress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the packager's upload log as typed requests, keeping undeclared fields as JSON."""
    return _ingest(spark, data_dir, output_dir, PACKAGER_INGRESS)


def ingest_packager_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest packager metric deliveries as labeled data points, keeping undeclared fields as JSON."""
    return _ingest(spark, data_dir, output_dir, PACKAGER_METRICS)


def ingest_gateway(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest gateway HTTP batches as typed API requests with key-value pairs extracted from their messages."""
    return _ingest(spark, data_dir, output_dir, GATEWAY)


def ingest_ad_avails(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest ad break events from HTTP batches as one row per creative, each with its ad break's metrics."""
    return _ingest(spark, data_dir, output_dir, AD).drop("table_name", "trackingEvents")


def load_into_union_table(
    logs: Logs, warehouse: Warehouse, table_name: str, feeds: Sequence[Feed]
) -> Table:
    """Append several feeds to one table with the union of their columns and a ``feed`` column.

    Feeds with conflicting column types are rejected before any data is read.
    """
    feed_dfs = []
    for feed in feeds:
        records = logs.records(feed.name)
        other_columns = f"* EXCEPT ({identifiers(records.position)})"
        normalized = normalize(records, feed, keep_rejects=True)
        feed_dfs.append(
            normalized.selectExpr(
                *records.position, f"{literal(feed.name)} AS feed", other_columns
            )
        )
    table = warehouse.table(table_name)
    load = logs.load
    with told_apart(union_all(feed_dfs)) as parsed:
        quarantine(
            warehouse,
            parsed.rejected,
            load,
            quarantine_shares(*(feed.name for feed in feeds)),
        )
        table.append(parsed.accepted, load, Layout(feeds[0].primary.name))
    return table


def union_packager_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the packager's playback and upload requests into a single ``packager`` table."""
    warehouse = Warehouse(spark, output_dir)
    for batch in Logs(spark, data_dir).arrivals(warehouse, "deliveries", "packager"):
        load_into_union_table(
            batch.dealt_out("deliveries"),
            warehouse,
            "packager",
            [PACKAGER_EGRESS, PACKAGER_INGRESS],
        )
    return warehouse.table("packager").read().drop(EVENT_DATE)
