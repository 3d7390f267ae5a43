"""Jobs on raw, untyped input: unwrapping envelopes, routing, flattening and quarantining rejected records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds import FEEDS, FEEDS_BY_SOURCE
from logloom.feeds.normalize import quarantine_entry, get_rejected_records
from logloom.feeds.syslog import syslog_rule
from logloom.functions.sql import literals
from logloom.operators.flatten import flatten_json
from logloom.operators.frames import cached
from logloom.operators.processing import FAILED, process_records
from logloom.plans.logs import Logs
from logloom.session import run_concurrently
from logloom.sources import envelopes, http
from logloom.sources.records import FILE_PATH, RAW_COLUMN, UNROUTED, Records
from logloom.storage.quarantine import (
    QUARANTINE,
    REJECT_COLUMN,
    malformed,
    quarantine,
    quarantine_shares,
    unrouted,
)
from logloom.storage.tables import Layout, Warehouse, safe_partition_value

POSTED_EVENTS = "posted_events"

_POSTED_COLUMNS = (
    *http.POSITION_COLUMNS,
    "table_name",
    "transform_name",
    "feed",
    "status",
    "event",
)
# The feed names under which each landing table's rejected records are quarantined.
_FEED_NAMES_BY_SOURCE = {
    source: [feed.name for feed in feeds] for source, feeds in FEEDS_BY_SOURCE.items()
}
_FEED_NAMES_BY_SOURCE["syslog_records"] = ["syslog"]


def unwrap_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every event from the delivery envelopes as JSON text, along with all non-event content."""
    return envelopes.unwrap(Logs(spark, data_dir).table("deliveries"))


def route_http_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split HTTP batches into events, partition them by table and transform, and quarantine rejected input.

    The ``posted_events`` table has one partition per destination, plus ``rejected`` for input without one.
    """
    warehouse = Warehouse(spark, output_dir)
    for logs in Logs(spark, data_dir).arrivals(
        warehouse, "http_batches", POSTED_EVENTS
    ):
        _store_posted_events(logs, warehouse)
    return warehouse.table(POSTED_EVENTS).read().select(*_POSTED_COLUMNS)


def _store_posted_events(logs: Logs, warehouse: Warehouse) -> None:
    records = logs.mixed_records("http_batches")
    table = warehouse.table(POSTED_EVENTS)
    destination = f"concat({safe_partition_value('table_name')}, '+', {safe_partition_value('transform_name')})"
    events = http.with_status(records).selectExpr(
        *_POSTED_COLUMNS,
        f"if(status = 'ok', {destination}, 'rejected') AS destination",
        f"if(status = 'ok', NULL, {quarantine_entry(records, 'feed', 'status')}) AS {REJECT_COLUMN}",
    )
    scopes = malformed(*_FEED_NAMES_BY_SOURCE[records.source]) | unrouted(
        records.source
    )
    with cached(events):
        rejected = events.filter("destination = 'rejected'").selectExpr(
            f"{REJECT_COLUMN}.*"
        )
        quarantine(warehouse, records.with_originals(rejected), logs.load, scopes)
        table.append(
            events.drop(REJECT_COLUMN), logs.load, Layout(partition_by=["destination"])
        )


def flatten_http_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten HTTP events to one row per value, with a path such as ``a.b[1].c``, up to ten levels deep."""
    events = http.with_status(
        Logs(spark, data_dir).mixed_records("http_batches")
    ).filter("status = 'ok'")
    return flatten_json(events, "event", keep=http.POSITION_COLUMNS)


def rejects_of(logs: Logs, source: str) -> DataFrame:
    """Return quarantine entries for the records of a landing table that their feed or processor rejects."""
    if source in FEEDS_BY_SOURCE:
        return get_rejected_records(logs.mixed_records(source), FEEDS_BY_SOURCE[source])
    failed = process_records(
        logs.table(source).selectExpr("*", f"data AS {RAW_COLUMN}"), syslog_rule
    )
    failed = failed.filter(f"result = '{FAILED}'")
    entry = quarantine_entry(
        Records(failed, source, ("record_id",)), "'syslog'", "result"
    )
    return failed.selectExpr(f"inline(array({entry}))")


def quarantine_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine all rejected input with its reason and original text, without normalizing the valid records."""
    warehouse = Warehouse(spark, output_dir)

    def quarantine_source_rejects(source: str) -> None:
        for logs in Logs(spark, data_dir).arrivals(warehouse, source, QUARANTINE):
            scopes = quarantine_shares(*_FEED_NAMES_BY_SOURCE[source]) | unrouted(
                source
            )
            quarantine(warehouse, rejects_of(logs, source), logs.load, scopes)

    run_concurrently(
        spark,
        [
            partial(quarantine_source_rejects, source)
            for source in _FEED_NAMES_BY_SOURCE
        ],
    )
    # Exclude entries written for other tables loaded from the same input, such as user-declared ones.
    is_built_in = f"reason = '{UNROUTED}' OR feed IN ({literals([*FEEDS, 'syslog'])})"
    entries = (
        warehouse.table(QUARANTINE)
        .read()
        .filter(f"source IN ({literals(_FEED_NAMES_BY_SOURCE)}) AND ({is_built_in})")
    )
    return entries.drop("feed", FILE_PATH)
