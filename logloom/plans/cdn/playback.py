"""Video playback metrics from the CMCD fields that players send with CDN requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.cdn import CDN
from logloom.operators.dedupe import deduplicate_by_id
from logloom.operators.frames import summarize, with_columns
from logloom.operators.ordered import max_running_sum, with_previous_row
from logloom.operators.period import ALL_TIME, Period
from logloom.plans.cdn.traffic import BYTES_SENT
from logloom.plans.logs import Logs

HAS_SESSION_ID = "cmcd_session_id != ''"
IS_VIDEO = "cmcd_object_type = 'v'"
PLAYBACK_ORDER = ("timestamp", "record_id")


def get_player_requests(
    requests: DataFrame, *columns: str, where: str = "true"
) -> DataFrame:
    """Return deduplicated requests that have a session ID and match ``where``, including ``columns``."""
    projected = requests.selectExpr(
        "edge_request_id", "cmcd_session_id", *PLAYBACK_ORDER, *columns
    )
    return deduplicate_by_id(
        projected, "edge_request_id", ["record_id"], f"{HAS_SESSION_ID} AND {where}"
    ).drop("edge_request_id")


def get_video_transitions(
    requests: DataFrame, *columns: str, where: str = "true"
) -> DataFrame:
    """Return video requests that have a predecessor in their session, with the predecessor as ``previous``."""
    video_requests = get_player_requests(
        requests, "cmcd_object_type", *columns, where=f"{IS_VIDEO} AND {where}"
    )
    lagged = with_previous_row(
        video_requests.drop("cmcd_object_type"), ["cmcd_session_id"], PLAYBACK_ORDER
    )
    return lagged.filter("previous IS NOT NULL")


def playback_sessions(requests: DataFrame) -> DataFrame:
    """Summarize each session's time range, content, traffic, stalls, mean bitrate and video startup time."""
    columns = (
        "cmcd_content_id",
        "response_content_bytes",
        "cmcd_buffer_starvation",
        "cmcd_object_type",
        "cmcd_encoded_bitrate",
    )
    return summarize(
        get_player_requests(requests, *columns),
        ["cmcd_session_id"],
        started_at="min(timestamp)",
        ended_at="max(timestamp)",
        content_id="min_by(cmcd_content_id, struct(timestamp, record_id)) FILTER (WHERE cmcd_content_id IS NOT NULL)",
        requests="count(*)",
        bytes_sent=BYTES_SENT,
        stalls="count_if(cmcd_buffer_starvation)",
        mean_bitrate=f"avg(if({IS_VIDEO}, cmcd_encoded_bitrate, NULL))",
        startup_ms=f"unix_millis(min(if({IS_VIDEO}, timestamp, NULL))) - unix_millis(min(timestamp))",
    )


def bitrate_switches(requests: DataFrame) -> DataFrame:
    """Count transitions between video bitrates, and those where the later request reports a stall."""
    transitions = get_video_transitions(
        requests,
        "cmcd_encoded_bitrate",
        "cmcd_buffer_starvation",
        where="cmcd_encoded_bitrate IS NOT NULL",
    )
    transition_counts = summarize(
        transitions,
        [
            "previous.cmcd_encoded_bitrate AS from_bitrate",
            "cmcd_encoded_bitrate AS to_bitrate",
        ],
        moves="count(*)",
        stalled_moves="count_if(cmcd_buffer_starvation)",
        sessions="count(DISTINCT cmcd_session_id)",
    )
    return with_columns(
        transition_counts, share="moves / sum(moves) OVER (PARTITION BY from_bitrate)"
    )


def peak_viewers(requests: DataFrame) -> DataFrame:
    """Compute the total and peak concurrent session counts per host."""
    sessions = summarize(
        requests.filter(f"request_host IS NOT NULL AND {HAS_SESSION_ID}"),
        ["request_host", "cmcd_session_id"],
        started_at="min(timestamp)",
        # A session is still active at its last request, so it ends one microsecond later.
        over_at="timestamp_micros(unix_micros(max(timestamp)) + 1)",
    )
    deltas = sessions.selectExpr(
        "request_host",
        "stack(2, started_at, 1, 1, over_at, -1, 0) AS (at, change, sessions)",
    )
    return max_running_sum(
        deltas, ["request_host"], totals=["sessions"]
    ).withColumnRenamed("peak", "peak_viewers")


def read_player_log(logs: Logs, *columns: str) -> DataFrame:
    """Read CDN requests with the columns required by ``get_player_requests``, plus ``columns``."""
    required_columns = (
        "edge_request_id",
        "cmcd_session_id",
        "cmcd_object_type",
        "cmcd_buffer_starvation",
    )
    return logs.rows(CDN, *required_columns, *columns)


def cdn_playback_sessions(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Report the playback quality of every video session."""
    columns = ("cmcd_content_id", "response_content_bytes", "cmcd_encoded_bitrate")
    return playback_sessions(read_player_log(Logs(spark, data_dir, period), *columns))


def cdn_bitrate_switches(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Count bitrate transitions and the associated stalls."""
    return bitrate_switches(
        read_player_log(Logs(spark, data_dir, period), "cmcd_encoded_bitrate")
    )


def cdn_peak_viewers(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Report each host's peak concurrent viewer count and when it was reached."""
    return peak_viewers(
        Logs(spark, data_dir, period).rows(CDN, "request_host", "cmcd_session_id")
    )
