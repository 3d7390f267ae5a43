"""Incrementally updated summary tables: WAF action counts, latest metric points and viewing sessions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.feeds.cdn import CDN
from logloom.feeds.media import ENCODER_METRICS
from logloom.functions.times import HOUR, MINUTE
from logloom.operators.dedupe import latest_per_key
from logloom.operators.frames import summarize
from logloom.operators.sessions import sessionize_spans, spans
from logloom.plans.cdn.playback import HAS_SESSION_ID
from logloom.plans.cdn.traffic import BYTES_SENT
from logloom.plans.logs import Logs
from logloom.plans.media.metrics import SERIES_KEY
from logloom.sources.envelopes import POSITION_COLUMNS
from logloom.sources.replay import replay
from logloom.storage.hours import EVENT_HOUR
from logloom.storage.merge import KEY_BUCKET, merge_by_date, merge_by_key
from logloom.storage.tables import EVENT_DATE, Load, Warehouse
from logloom.streaming.sink import start_foreach_batch, state_partitions

ACTION_COUNTS_TABLE = "waf_action_counts"
LATEST_POINTS_TABLE = "latest_metrics"
VIEWING_SESSIONS_TABLE = "viewing_spells"

COUNT_STATE_PARTITIONS = 8
SERIES_BUCKETS = 16

# Feed columns required for latest points and viewing sessions, in addition to the timestamp and position columns.
POINT_COLUMNS = (*SERIES_KEY, "unit", "value")
VIEWING_SESSION_COLUMNS = (
    "cmcd_session_id",
    "cmcd_buffer_starvation",
    "response_content_bytes",
)
VIEWING_SESSION_GAP_SECONDS = 5 * MINUTE

_COUNT_KEY = ("window_start", "window_end", "waf_action")
_STORED_POINT_COLUMNS = (*SERIES_KEY, "timestamp", "unit", "value", *POSITION_COLUMNS)


def start_action_counts(
    waf_rows: DataFrame,
    warehouse: Warehouse,
    window_seconds: int = HOUR,
    lateness: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Count requests per time window and action, upserting the changed counts after each micro-batch.

    The state is only one count per window and action, so by default it never expires and all late rows are
    counted. ``lateness``, such as ``"2 days"``, sets a watermark that closes older windows and evicts their state.
    """
    if lateness:
        waf_rows = waf_rows.withWatermark("timestamp", lateness)
    counts = _count_actions_by_window(waf_rows, window_seconds)

    def get_max_counts(df: DataFrame) -> DataFrame:
        return summarize(df, _COUNT_KEY, requests="max(requests)")

    def process_batch(updated_counts: DataFrame, _: Load) -> None:
        # Counts only increase, so the merge is idempotent. A retried batch must still run for Spark to commit state.
        merge_by_date(
            warehouse.table(ACTION_COUNTS_TABLE),
            updated_counts,
            _COUNT_KEY,
            "window_start",
            get_max_counts,
        )

    with state_partitions(waf_rows.sparkSession, COUNT_STATE_PARTITIONS):
        return start_foreach_batch(
            counts,
            warehouse,
            ACTION_COUNTS_TABLE,
            process_batch,
            interval,
            output_mode="update",
        )


def add_action_counts(
    warehouse: Warehouse, waf_rows: DataFrame, load: Load, window_seconds: int = HOUR
) -> None:
    """Add a load's requests to the stored counts exactly once. The table is the only state."""

    def sum_counts(df: DataFrame) -> DataFrame:
        return summarize(df, _COUNT_KEY, requests="sum(requests)")

    counts = _count_actions_by_window(waf_rows, window_seconds)
    merge_by_date(
        warehouse.table(ACTION_COUNTS_TABLE),
        counts,
        _COUNT_KEY,
        "window_start",
        sum_counts,
        load,
    )


def _count_actions_by_window(waf_rows: DataFrame, window_seconds: int) -> DataFrame:
    windows = summarize(
        waf_rows,
        [f"window(timestamp, '{window_seconds} seconds')", "waf_action"],
        requests="count(*)",
    )
    return windows.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "waf_action",
        "requests",
    )


def start_latest_points(
    points: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest point for each metric series, ignoring older points that arrive late."""

    def process_batch(batch: DataFrame, _: Load) -> None:
        merge_latest_points(warehouse, batch)

    return start_foreach_batch(
        points.selectExpr(*_STORED_POINT_COLUMNS),
        warehouse,
        LATEST_POINTS_TABLE,
        process_batch,
        interval,
    )


def merge_latest_points(warehouse: Warehouse, points: DataFrame) -> None:
    """Upsert the latest point for each series. The merge is idempotent."""
    get_latest = partial(
        latest_per_key, keys=SERIES_KEY, order_by=["timestamp", *POSITION_COLUMNS]
    )
    updates = get_latest(points.selectExpr(*_STORED_POINT_COLUMNS))
    merge_by_key(
        warehouse.table(LATEST_POINTS_TABLE),
        updates,
        SERIES_KEY,
        get_latest,
        SERIES_BUCKETS,
    )


def start_viewing_sessions(
    requests: DataFrame,
    warehouse: Warehouse,
    gap_seconds: int = VIEWING_SESSION_GAP_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain gap-based viewing sessions for each CMCD session id, including sessions that are still open.

    Without a watermark, Spark's session windows keep every session in state. Instead, each batch is merged
    with the stored sessions for its ids, so an arbitrarily late record can still merge two sessions.
    """
    process_batch = partial(merge_viewing_spells, warehouse, gap_seconds=gap_seconds)
    return start_foreach_batch(
        requests.filter(HAS_SESSION_ID),
        warehouse,
        VIEWING_SESSIONS_TABLE,
        process_batch,
        interval,
    )


def merge_viewing_spells(
    warehouse: Warehouse,
    requests: DataFrame,
    load: Load,
    gap_seconds: int = VIEWING_SESSION_GAP_SECONDS,
) -> None:
    """Merge a load's requests into the stored viewing sessions exactly once. Every request must have a session id."""
    session_key = ["cmcd_session_id"]
    aggregations = {
        "requests": "count(*)",
        "stalls": "count_if(cmcd_buffer_starvation)",
        "bytes_sent": BYTES_SENT,
    }

    def merge_spans(session_spans: DataFrame) -> DataFrame:
        return summarize(
            sessionize_spans(session_spans, session_key, gap_seconds),
            [*session_key, "session_start AS started_at"],
            ended_at="max(ended_at)",
            requests="sum(requests)",
            stalls="sum(stalls)",
            bytes_sent="if(count(bytes_sent) = count(*), try_sum(bytes_sent), NULL)",
        )

    session_spans = spans(requests, session_key, gap_seconds, **aggregations).drop(
        "slice"
    )
    # Sessions are partitioned by end hour, so those that ended long before the batch are never read.
    lookback_start = f"timestamp_seconds(unix_seconds(started_at) - {gap_seconds})"
    merge_by_date(
        warehouse.table(VIEWING_SESSIONS_TABLE),
        session_spans,
        session_key,
        "ended_at",
        merge_spans,
        load,
        lookback_start,
        hourly=True,
    )


def stream_waf_action_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the dashboard's hourly request counts per action as WAF rows arrive."""
    warehouse = Warehouse.new(spark, output_dir)
    replay(
        Logs(spark, data_dir),
        ["waf_log"],
        partial(start_action_counts, warehouse=warehouse),
    )
    return warehouse.table(ACTION_COUNTS_TABLE).read().drop(EVENT_DATE)


def stream_latest_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest point for each encoder metric from the stream of deliveries."""
    logs = Logs(spark, data_dir)
    warehouse = Warehouse.new(spark, output_dir)

    def start_query(deliveries: DataFrame) -> StreamingQuery:
        points = logs.with_table("deliveries", deliveries).rows(
            ENCODER_METRICS, *POINT_COLUMNS
        )
        return start_latest_points(points, warehouse)

    replay(logs, ["deliveries"], start_query)
    return (
        warehouse.table(LATEST_POINTS_TABLE).read().drop(KEY_BUCKET, *POSITION_COLUMNS)
    )


def stream_playback_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track viewing sessions as CDN records arrive."""
    logs = Logs(spark, data_dir)
    warehouse = Warehouse.new(spark, output_dir)

    def start_query(cdn_records: DataFrame) -> StreamingQuery:
        return start_viewing_sessions(
            logs.with_table("cdn_records", cdn_records).rows(
                CDN, *VIEWING_SESSION_COLUMNS
            ),
            warehouse,
        )

    replay(logs, ["cdn_records"], start_query)
    return warehouse.table(VIEWING_SESSIONS_TABLE).read().drop(EVENT_HOUR, EVENT_DATE)
