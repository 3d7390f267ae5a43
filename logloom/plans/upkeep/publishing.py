"""Publish maintained tables to the catalog so that external tools can query them by name with plain SQL."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.cdn import CDN
from logloom.plans.ingest.loading import load_feeds
from logloom.plans.logs import Logs
from logloom.plans.upkeep.reloads import reingest_changed_transform
from logloom.plans.upkeep.retention import compact_and_expire_waf_log
from logloom.plans.upkeep.upserts import upsert_gateway_requests
from logloom.session import run_concurrently
from logloom.sources.replay import split_into_ranges
from logloom.storage.catalog import publish_tables
from logloom.storage.tables import Load, Warehouse

ALL_REQUESTS_SQL = """
SELECT 'logs.cdn' AS log_table, event_date, timestamp, edge_request_id AS request_id,
       CAST(response_status_code AS STRING) AS status
FROM logs.cdn
UNION ALL
SELECT 'logs.waf', event_date, timestamp, request_id, waf_responsecodesent FROM logs.waf
UNION ALL
SELECT 'logs.packager_egress', event_date, timestamp, requestId, statusCode FROM logs.packager_egress
UNION ALL
SELECT 'logs.gateway_requests', event_date, timestamp, requestId, CAST(statusCode AS STRING) FROM logs.gateway_requests
"""


def _load_cdn_with_retry(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Load two CDN batches, then repeat the first to simulate a scheduler retrying an unacknowledged load."""
    logs = Logs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    batches = split_into_ranges(logs.table("cdn_records"), "record_id", 2)
    for batch_index in (0, 1, 0):
        load = Load(f"{logs.load.name}/portions", batch_index)
        load_feeds(
            logs.with_table("cdn_records", batches[batch_index]), warehouse, [CDN], load
        )


def publish_tables_for_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, compact, reload and merge four tables, publish them, and query their requests with plain SQL."""
    warehouse = Warehouse.new(spark, output_dir)
    jobs = (
        _load_cdn_with_retry,
        compact_and_expire_waf_log,
        reingest_changed_transform,
        upsert_gateway_requests,
    )
    run_concurrently(
        spark, [partial(job, spark, data_dir, warehouse.path) for job in jobs]
    )
    publish_tables(spark, warehouse.path)
    return spark.sql(ALL_REQUESTS_SQL)
