"""Feed monitoring: schema drift and late-arriving events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds import FEEDS_BY_SOURCE
from logloom.feeds.layouts import JsonLayout
from logloom.feeds.normalize import EVENT_TIME, with_event_time
from logloom.functions.json import is_object
from logloom.functions.sql import literal, literals
from logloom.functions.times import HOUR, MINUTE, time_bucket
from logloom.operators.frames import summarize, union_all, with_columns
from logloom.plans.logs import Logs
from logloom.sources.records import TEXT_COLUMN, Records

JSON_SOURCES = ("deliveries", "http_batches")
LATE_THRESHOLD_SECONDS = 15 * MINUTE


def find_undeclared_keys(records: Records) -> DataFrame:
    """Return each feed's undeclared top-level JSON keys, with event counts and first and last arrival times."""
    declared_key_cases = " ".join(
        f"WHEN {literal(feed.name)} THEN array({literals(JsonLayout(feed.fields).top_level_keys)})"
        for feed in FEEDS_BY_SOURCE[records.source]
    )
    key_expr = f"explode(array_except(json_object_keys({TEXT_COLUMN}), CASE feed {declared_key_cases} END)) AS json_key"
    undeclared = records.frame.filter(is_object(TEXT_COLUMN)).selectExpr(
        "feed", "received_at", key_expr
    )
    return summarize(
        undeclared,
        ["feed", "json_key"],
        events="count(*)",
        first_seen="min(received_at)",
        last_seen="max(received_at)",
    )


def arrival_lag(
    records: Records, late_threshold_seconds: int = LATE_THRESHOLD_SECONDS
) -> DataFrame:
    """Aggregate event counts and the lag from event time to arrival time, per feed and arrival hour."""
    events = with_event_time(records, FEEDS_BY_SOURCE[records.source]).filter(
        f"{EVENT_TIME} IS NOT NULL"
    )
    return summarize(
        with_columns(
            events, lag_ms=f"unix_millis(received_at) - unix_millis({EVENT_TIME})"
        ),
        ["feed", f"{time_bucket('received_at', HOUR)} AS bucket"],
        events="count(*)",
        clock_ahead="count_if(lag_ms < 0)",
        late=f"count_if(lag_ms > {late_threshold_seconds * 1000})",
        mean_lag_ms="avg(lag_ms)",
        max_lag_ms="max(lag_ms)",
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List undeclared input fields, to detect when a feed declaration needs a new column."""
    logs = Logs(spark, data_dir)
    return union_all(
        find_undeclared_keys(logs.mixed_records(source)) for source in JSON_SOURCES
    )


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each JSON feed's arrival lag, to estimate how long a recent hour's data stays incomplete."""
    logs = Logs(spark, data_dir)
    return union_all(arrival_lag(logs.mixed_records(source)) for source in JSON_SOURCES)
