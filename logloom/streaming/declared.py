"""Streams feeds declared in user configuration, in the same queries as the built-in feeds."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial
from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds import FEEDS, FEEDS_BY_SOURCE
from logloom.feeds.declaration import DeclarationError, Feed
from logloom.functions.sql import identifier, literal
from logloom.operators.frames import union_all
from logloom.plans.logs import Logs
from logloom.session import run_concurrently
from logloom.storage.tables import Warehouse
from logloom.streaming.ingest import replay_feeds

# Maps each landing table to the declarations of its additional feeds.
FeedDeclarations = Mapping[str, Sequence[Mapping[str, Any]]]

# Select expressions that map each landing table's record position columns to a common schema.
_POSITION_EXPRS = {
    "cdn_records": (
        "record_id AS source_id",
        "int(NULL) AS record_pos",
        "int(NULL) AS piece_pos",
    ),
    "deliveries": ("delivery_id AS source_id", "record_pos", "piece_pos"),
    "http_batches": (
        "batch_id AS source_id",
        "event_pos AS record_pos",
        "int(NULL) AS piece_pos",
    ),
}


def declare_feeds(
    logs: Logs, declarations: FeedDeclarations | None = None
) -> tuple[Logs, list[Feed]]:
    """Register the declared feeds and their routes, and return the updated ``logs`` and the new feeds.

    ``declarations`` defaults to the contents of ``declared_feeds.json``, which defines feeds for applied gateway
    policies and flow logs.
    """
    if declarations is None:
        declarations = json.loads(
            files(__package__).joinpath("declared_feeds.json").read_text()
        )
    if unknown_sources := set(declarations) - set(FEEDS_BY_SOURCE):
        raise DeclarationError(
            f"feeds arrive in {list(FEEDS_BY_SOURCE)}, not in {sorted(unknown_sources)}"
        )
    feeds = []
    for source, source_declarations in declarations.items():
        for feed in map(Feed.from_dict, source_declarations):
            if feed.name in logs.source_of_feed:
                raise DeclarationError(f"there is a feed named {feed.name!r} already")
            logs = logs.with_feed(feed, source)
            feeds.append(feed)
    return logs, feeds


def read_declared_rows(
    logs: Logs, warehouse: Warehouse, feeds: Sequence[Feed]
) -> DataFrame:
    """Return the union of the feeds' stored rows, each with its ``feed`` name and source record position."""

    def read_feed(feed: Feed) -> DataFrame:
        position_exprs = _POSITION_EXPRS[logs.source_of_feed[feed.name]]
        columns = (
            f"{literal(feed.name)} AS feed",
            *position_exprs,
            *map(identifier, feed.row_columns),
        )
        return warehouse.table(feed.name).read().selectExpr(*columns)

    return union_all(map(read_feed, feeds))


def stream_declared_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    declarations: FeedDeclarations | None = None,
) -> DataFrame:
    """Stream declared feeds with the built-in feeds that share their landing tables. Return the declared feeds' rows."""
    warehouse = Warehouse.new(spark, output_dir)
    logs, declared_feeds = declare_feeds(Logs(spark, data_dir), declarations)
    if not declared_feeds:
        raise DeclarationError("no feed is declared")

    def replay_source(source: str) -> None:
        source_feeds = [
            feed
            for feed in (*FEEDS.values(), *declared_feeds)
            if logs.source_of_feed[feed.name] == source
        ]
        replay_feeds(logs, warehouse, source_feeds)

    run_concurrently(
        spark,
        [
            partial(replay_source, source)
            for source in {logs.source_of_feed[feed.name] for feed in declared_feeds}
        ],
    )
    return read_declared_rows(logs, warehouse, declared_feeds)
