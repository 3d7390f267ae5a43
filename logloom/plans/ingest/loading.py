"""Load feeds into a warehouse so that every input record is stored or quarantined exactly once."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds import FEEDS, FEEDS_BY_SOURCE
from logloom.feeds.declaration import Feed
from logloom.feeds.normalize import normalize
from logloom.functions.sql import identifier, literal
from logloom.operators.frames import (
    MetricsCollector,
    summarize,
    union_all,
    with_columns,
)
from logloom.plans.logs import Logs
from logloom.session import JOB_FAILURES, run_concurrently
from logloom.sources.records import Records
from logloom.storage.folders import materialize
from logloom.storage.quarantine import (
    ParseResult,
    quarantine,
    quarantine_shares,
    told_apart,
    unrouted,
)
from logloom.storage.tables import (
    EVENT_DATE,
    Layout,
    Load,
    Table,
    Warehouse,
    safe_partition_value,
)

log = logging.getLogger(__name__)

POSTED_TO = "posted_to"


class RecordCountMismatchError(RuntimeError):
    """Raised before writing when the accepted and rejected record counts do not add up to the input count."""


def load_records(
    warehouse: Warehouse,
    records: Records,
    feed: Feed,
    load: Load,
    metrics: MetricsCollector | None = None,
) -> Table:
    """Parse records once, append the valid ones to the feed's table and quarantine the rest.

    The table is partitioned by event date and, for HTTP records, also by target table name.
    If ``metrics`` observed the input, record counts are reconciled against it before anything is written.
    """
    table = warehouse.table(feed.name)
    if table.has(load):
        log.info("%s already has %s", feed.name, load)
        return table
    scopes = quarantine_shares(feed.name) | (
        unrouted(records.source) if records.has_unrouted else {}
    )
    with told_apart(normalize(records, feed, keep_rejects=True)) as parsed:
        if metrics:
            _check_record_counts(parsed, records, feed, metrics)
        rows, layout = prepare_for_storage(parsed.accepted, feed, records.kept)
        table.append(
            rows,
            load,
            layout,
            lambda: quarantine(
                warehouse, records.with_originals(parsed.rejected), load, scopes
            ),
        )
    return table


def prepare_for_storage(
    rows: DataFrame, feed: Feed, kept: Sequence[str] = ()
) -> tuple[DataFrame, Layout]:
    """Add storage-only columns to a feed's typed rows and return them with the table layout."""
    partition_exprs = (
        {POSTED_TO: safe_partition_value("table_name")} if "table_name" in kept else {}
    )
    return with_columns(rows, **feed.promoted, **partition_exprs), Layout(
        feed.primary.name, list(partition_exprs), feed.indexed
    )


def read_typed_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's table without its storage-only columns."""
    return warehouse.table(feed.name).read().drop(EVENT_DATE, POSTED_TO, *feed.promoted)


def _check_record_counts(
    parsed: ParseResult, records: Records, feed: Feed, metrics: MetricsCollector
) -> None:
    extra_exploded_rows = (
        parsed.accepted.filter(f"{identifier(feed.each.position)} > 0").count()
        if feed.each
        else 0
    )
    actual = parsed.n_accepted - extra_exploded_rows + parsed.n_rejected
    # Metrics undercount if Spark skipped the source and overcount if it recomputed part of it; confirm with count().
    if (not actual or actual != metrics["records"]) and actual != (
        expected := records.frame.count()
    ):
        raise RecordCountMismatchError(
            f"{feed.name}: read {expected} records, but typed or rejected {actual}"
        )
    log.info("%s: all %d records are typed or rejected", feed.name, actual)


def load_feeds(
    logs: Logs,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    load: Load,
    *,
    check: bool = False,
) -> None:
    """Load feeds concurrently and quarantine source records that match no feed.

    After an interruption, repeating the call loads only the tables that are still missing this load.
    """
    # One feed per source also handles that source's unrouted records, which avoids a separate scan.
    unrouted_handlers = {logs.source_of_feed[feed.name]: feed.name for feed in feeds}
    for source in unrouted_handlers:
        logs = logs.dealt_out(source)

    def load_feed(feed: Feed) -> None:
        metrics = MetricsCollector() if check else None
        records = logs.records(
            feed.name, metrics, with_unrouted=feed.name in unrouted_handlers.values()
        )
        load_records(warehouse, records, feed, load, metrics)

    run_concurrently(logs.spark, [partial(load_feed, feed) for feed in feeds])


def load_new_files(
    logs: Logs, warehouse: Warehouse, feeds: Sequence[Feed], *, check: bool = False
) -> None:
    """Run ``load_feeds`` on the files in the landing directory that these feeds have not yet processed.

    If a load fails, its files are inspected. Unreadable files are quarantined in full and the rest are loaded.
    """

    def load_batch(batch: Logs, source: str, source_feeds: Sequence[Feed]) -> None:
        pending = [
            feed
            for feed in source_feeds
            if not warehouse.table(feed.name).has(batch.load)
        ]
        if source == "deliveries" and len(pending) > 2:
            batch = batch.with_table(source, _partition_by_feed(batch))
        load_feeds(batch, warehouse, pending, batch.load, check=check)

    def load_source(source: str) -> None:
        source_feeds = [
            feed for feed in feeds if logs.source_of_feed[feed.name] == source
        ]
        consumer = "+".join(sorted(feed.name for feed in source_feeds))
        try:
            for batch in logs.arrivals(warehouse, source, consumer):
                load_batch(batch, source, source_feeds)
        except JOB_FAILURES:
            if not (
                unreadable_count := logs.set_aside_unreadable(
                    warehouse, source, consumer
                )
            ):
                raise
            log.warning(
                "%d files of %s are unreadable; loading the others",
                unreadable_count,
                source,
            )
            load_source(source)

    sources = {logs.source_of_feed[feed.name] for feed in feeds}
    run_concurrently(logs.spark, [partial(load_source, source) for source in sources])


def read_posted_table(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read the rows that clients posted to ``table_name``, across all HTTP feeds that write to it."""
    feed_names = [
        feed.name
        for feed in FEEDS_BY_SOURCE["http_batches"]
        if warehouse.table(feed.name).exists()
    ]
    if not feed_names:
        raise FileNotFoundError(f"nothing has been posted to {warehouse.path}")
    rows = union_all(
        warehouse.table(name).read().selectExpr(f"{literal(name)} AS feed", "*")
        for name in feed_names
    )
    name_sql = literal(table_name)
    return rows.filter(
        f"{POSTED_TO} = {safe_partition_value(name_sql)} AND table_name = {name_sql}"
    ).drop(POSTED_TO)


def ingest_all_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds: Sequence[str] = tuple(FEEDS),
) -> DataFrame:
    """Ingest the named feeds into typed tables and return table statistics per feed and day.

    The job is idempotent: reruns and restarts process only new files and never load a record twice.
    """
    if unknown := set(feeds) - set(FEEDS):
        raise ValueError(f"unknown feeds {sorted(unknown)}; there are {list(FEEDS)}")
    warehouse = Warehouse(spark, output_dir)
    selected_feeds = [FEEDS[name] for name in feeds]
    load_new_files(Logs(spark, data_dir), warehouse, selected_feeds, check=True)
    return daily_table_stats(warehouse, selected_feeds)


def daily_table_stats(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Return the row count and the earliest and latest timestamps per feed table and event date."""
    combined = union_all(
        warehouse.table(feed.name)
        .read()
        .selectExpr(
            f"{literal(feed.name)} AS feed",
            EVENT_DATE,
            f"{identifier(feed.primary.name)} AS timestamp",
        )
        for feed in feeds
    )
    return summarize(
        combined,
        ["feed", EVENT_DATE],
        row_count="count(*)",
        first_time="min(timestamp)",
        last_time="max(timestamp)",
    )


def _partition_by_feed(logs: Logs) -> DataFrame:
    """Materialize deliveries partitioned by feed, so each feed scans only its own partition."""
    partition_expr = (
        f"if({logs.has_known_feed('deliveries')}, feed, 'unknown') AS shelf"
    )
    partitioned = materialize(
        logs.table("deliveries").selectExpr("*", partition_expr), "shelf"
    )
    routed = with_columns(partitioned.filter("shelf != 'unknown'"), feed="shelf")
    return routed.union(partitioned.filter("shelf = 'unknown'")).drop("shelf")
