"""Streaming ingestion, using the same feeds and tables as the batch jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.feeds import FEEDS_BY_SOURCE
from logloom.feeds.cdn import CDN
from logloom.feeds.declaration import Feed
from logloom.feeds.gateway import GATEWAY
from logloom.feeds.normalize import normalize
from logloom.feeds.syslog import syslog_rule
from logloom.feeds.waf import WAF
from logloom.functions.sql import identifiers, literal
from logloom.operators.dedupe import deduplicate_by_key
from logloom.operators.frames import cached, summarize, union_all
from logloom.operators.processing import Rule
from logloom.plans.ingest.loading import load_feeds, read_typed_rows
from logloom.plans.logs import Logs
from logloom.plans.syslog.processor import (
    ProcessingCounts,
    read_all_results,
    process_and_store,
)
from logloom.sources.http import POSITION_COLUMNS
from logloom.sources.replay import replay
from logloom.storage.hours import append_by_hour, read_near_event_times
from logloom.storage.quarantine import (
    QUARANTINE,
    quarantine,
    quarantine_shares,
    told_apart,
    unrouted,
)
from logloom.storage.tables import Load, Table, Warehouse
from logloom.streaming.landed import watch_landing_tables
from logloom.streaming.sink import start_foreach_batch, stream_names

# Gateway events that have a request id and match on all of these columns are duplicates from a retry.
GATEWAY_DEDUP_KEY = (
    "table_name",
    "requestId",
    "timestamp",
    "routePath",
    "statusCode",
    "durationMs",
)
DISTINCT_GATEWAY_TABLE = "gateway_distinct"
SYSLOG_STREAM = "syslog"


def start_feeds(
    raw: DataFrame,
    logs: Logs,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    interval: str | None = None,
) -> StreamingQuery:
    """Stream one landing table into the tables of its ``feeds``, quarantining rejected rows.

    ``logs`` provides the static tables, such as the routes, and any declared feeds. The feeds share one checkpoint,
    so a feed previously streamed in a different group raises ``ValueError``: it would re-ingest all earlier input.
    """
    process_batch = partial(_load_batch, logs, warehouse, feeds)
    return start_foreach_batch(
        raw, warehouse, _stream_name(warehouse, feeds), process_batch, interval
    )


def start_landing_ingest(
    logs: Logs,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    interval: str | None = None,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Like ``start_feeds``, but watch the feeds' landing table for new files and quarantine unreadable ones.

    Can resume from the checkpoint of a ``start_feeds`` query on that table, even one that failed on a corrupt file.
    """

    def process_batch(batch_logs: Logs, load: Load) -> None:
        _load_batch(logs, warehouse, feeds, batch_logs.table(source), load)

    source = _get_source_table(logs, feeds)
    return watch_landing_tables(
        logs,
        [source],
        warehouse,
        _stream_name(warehouse, feeds),
        process_batch,
        interval,
        bytes_per_batch,
    )


def _get_source_table(logs: Logs, feeds: Sequence[Feed]) -> str:
    (source,) = {logs.source_of_feed[feed.name] for feed in feeds}
    return source


def _stream_name(warehouse: Warehouse, feeds: Sequence[Feed]) -> str:
    feed_names = sorted(feed.name for feed in feeds)
    for checkpoint_feeds in (name.split("+") for name in stream_names(warehouse)):
        if checkpoint_feeds != feed_names and set(checkpoint_feeds) & set(feed_names):
            raise ValueError(
                f"{checkpoint_feeds} are streamed together; resume just those, and stream further feeds apart"
            )
    return "+".join(feed_names)


def _load_batch(
    logs: Logs,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    batch: DataFrame,
    load: Load,
) -> None:
    with cached(batch) if len(feeds) > 1 else nullcontext():
        load_feeds(
            logs.with_table(_get_source_table(logs, feeds), batch),
            warehouse,
            feeds,
            load,
        )


def start_syslog(
    records: DataFrame,
    warehouse: Warehouse,
    rule: Rule = syslog_rule,
    report: Callable[[Load, ProcessingCounts], None] | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Run the record processor on a stream. Each micro-batch's counts are logged and passed to ``report``."""

    def process_batch(batch: DataFrame, load: Load) -> None:
        counts = process_and_store(warehouse, batch, load, rule)
        if counts and report:
            report(load, counts)

    return start_foreach_batch(
        records, warehouse, SYSLOG_STREAM, process_batch, interval
    )


def start_distinct_gateway(
    batches: DataFrame, logs: Logs, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Ingest gateway HTTP batches, deduplicating retried events no matter how late they arrive.

    Deduplicates against the target table instead of a state store, which would grow without bound.
    """

    def process_batch(batch: DataFrame, load: Load) -> None:
        store_distinct_gateway(warehouse, logs.with_table("http_batches", batch), load)

    return start_foreach_batch(
        batches, warehouse, DISTINCT_GATEWAY_TABLE, process_batch, interval
    )


def store_distinct_gateway(warehouse: Warehouse, logs: Logs, load: Load) -> None:
    """Append the posted gateway events that are not stored yet, and quarantine the rejected ones."""
    table = warehouse.table(DISTINCT_GATEWAY_TABLE)
    records = logs.dealt_out("http_batches").records(GATEWAY.name, with_unrouted=True)
    with told_apart(normalize(records, GATEWAY, keep_rejects=True)) as parsed:
        shares = quarantine_shares(GATEWAY.name) | unrouted(records.source)
        quarantine(warehouse, records.with_originals(parsed.rejected), load, shares)
        append_by_hour(
            table, _drop_already_written(parsed.accepted, table), load, "timestamp"
        )


def _drop_already_written(events: DataFrame, table: Table) -> DataFrame:
    """Deduplicate within the batch and against ``table``. The key includes event time, so only nearby times are read."""
    fallback_key_expr = (
        f"if(requestId IS NULL, struct({identifiers(POSITION_COLUMNS)}), NULL)"
    )
    dedup_key_expr = (
        f"struct({identifiers(GATEWAY_DEDUP_KEY)}, {fallback_key_expr}) AS _identity"
    )
    new_events = deduplicate_by_key(
        events.selectExpr("*", dedup_key_expr), ["_identity"], POSITION_COLUMNS
    )
    if table.exists():
        new_events = new_events.join(
            read_near_event_times(table, events, "timestamp").selectExpr(
                dedup_key_expr
            ),
            "_identity",
            "left_anti",
        )
    return new_events.drop("_identity")


def replay_feeds(
    logs: Logs, warehouse: Warehouse, feeds: Sequence[Feed]
) -> Callable[[], None]:
    """``replay`` one landing table through ``start_feeds``."""
    start_query = partial(start_feeds, logs=logs, warehouse=warehouse, feeds=feeds)
    return replay(logs, [logs.source_of_feed[feeds[0].name]], start_query)


def stream_resume_waf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest WAF deliveries with a stream that is stopped, resumed, and then rerun with no new input."""
    warehouse = Warehouse.new(spark, output_dir)
    rerun_query = replay_feeds(Logs(spark, data_dir), warehouse, [WAF])
    rerun_query()
    return read_typed_rows(warehouse, WAF)


def stream_ingest_cdn(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the CDN's real-time log as a stream."""
    warehouse = Warehouse.new(spark, output_dir)
    replay_feeds(Logs(spark, data_dir), warehouse, [CDN])
    return read_typed_rows(warehouse, CDN)


def _fan_out_to_feeds(logs: Logs, warehouse: Warehouse, source: str) -> DataFrame:
    """Stream a landing table into all its feeds, then count each feed's stored and quarantined rows."""
    feeds = FEEDS_BY_SOURCE[source]
    replay_feeds(logs, warehouse, feeds)
    stored = [
        warehouse.table(feed.name)
        .read()
        .selectExpr(f"{literal(feed.name)} AS feed", "'stored' AS reason", "timestamp")
        for feed in feeds
    ]
    rejected = (
        warehouse.table(QUARANTINE)
        .read()
        .filter(f"source = {literal(source)}")
        .selectExpr("feed", "reason")
    )
    outcomes = union_all([*stored, rejected])
    return summarize(
        outcomes,
        ["feed", "reason AS outcome"],
        row_count="count(*)",
        last_time="max(timestamp)",
    )


def stream_route_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fan out a stream of mixed deliveries to six tables, and return row counts by feed and outcome."""
    return _fan_out_to_feeds(
        Logs(spark, data_dir), Warehouse.new(spark, output_dir), "deliveries"
    )


def stream_route_http_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route a stream of HTTP batches to the gateway and ad tables, and return row counts by feed and outcome."""
    return _fan_out_to_feeds(
        Logs(spark, data_dir), Warehouse.new(spark, output_dir), "http_batches"
    )


def stream_process_syslog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process a syslog stream, writing processed and failed records to separate tables."""
    warehouse = Warehouse.new(spark, output_dir)
    replay(
        Logs(spark, data_dir),
        ["syslog_records"],
        partial(start_syslog, warehouse=warehouse),
    )
    return read_all_results(warehouse)


def stream_dedupe_gateway(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest gateway HTTP batches as a stream, deduplicating events that senders retry."""
    logs = Logs(spark, data_dir)
    warehouse = Warehouse.new(spark, output_dir)
    replay(
        logs,
        ["http_batches"],
        partial(start_distinct_gateway, logs=logs, warehouse=warehouse),
    )
    return warehouse.table(DISTINCT_GATEWAY_TABLE).read().selectExpr(*GATEWAY_DEDUP_KEY)
