"""Encoder log reports: error incidents, message patterns and the source frame rate at each error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.media import ENCODER, ENCODER_METRICS
from logloom.functions.entries import lookup_entry
from logloom.functions.sql import literal
from logloom.functions.times import MINUTE
from logloom.operators.frames import summarize
from logloom.operators.ordered import as_of_join
from logloom.operators.period import ALL_TIME, Period
from logloom.operators.sessions import sessionize_spans, spans
from logloom.plans.logs import Logs
from logloom.plans.media.metrics import COUNT, HAS_READING, SUM
from logloom.sources.envelopes import POSITION_COLUMNS

ERROR = "level = 'error'"

_FIRST_LINE_PATTERN = literal(r"^[^\r\n]*")


def error_incidents(messages: DataFrame, gap_seconds: int = 2 * MINUTE) -> DataFrame:
    """Deduplicate each channel's errors and sessionize them into incidents, splitting at gaps over ``gap_seconds``."""
    errors = messages.filter(f"{ERROR} AND channel_id != ''").selectExpr(
        "channel_id", "timestamp", "encoder_pipeline", "logger_name", "message"
    )
    error_spans = spans(
        errors.distinct(),
        ["channel_id", "encoder_pipeline"],
        gap_seconds,
        errors="count(*)",
        opening="min(struct(timestamp, message IS NULL AS silent, message))",
    )
    return summarize(
        sessionize_spans(error_spans, ["channel_id"], gap_seconds),
        ["channel_id", "session_start AS started_at"],
        ended_at="max(ended_at)",
        errors="sum(errors)",
        lanes="count(DISTINCT encoder_pipeline)",
        first_message="min(opening).message",
    )


def message_patterns(messages: DataFrame) -> DataFrame:
    """Group messages by level, logger and first line, with every number in that line replaced by ``#``."""
    pattern = f"regexp_replace(regexp_extract(message, {_FIRST_LINE_PATTERN}, 0), '[0-9]+', '#') AS pattern"
    return summarize(
        messages.filter("message IS NOT NULL"),
        ["level", "logger_name", pattern],
        messages="count(*)",
        channels="count(DISTINCT if(channel_id != '', channel_id, NULL))",
        first_seen="min(timestamp)",
        last_seen="max(timestamp)",
    )


def errors_with_frame_rate(
    messages: DataFrame, metrics: DataFrame, max_age_seconds: int = 5 * MINUTE
) -> DataFrame:
    """As-of join each error to the latest source frame rate of its channel and pipeline within ``max_age_seconds``."""
    readings = metrics.filter(
        f"metric_name = 'SourceFrameRate' AND {HAS_READING}"
    ).selectExpr(
        f"{lookup_entry('labels', 'ChannelId')} AS channel_id",
        f"{lookup_entry('labels', 'Pipeline')} AS lane",
        "timestamp",
        f"{SUM} AS frames",
        f"{COUNT} AS samples",
    )
    rates = summarize(
        readings.distinct(),
        ["channel_id", "lane", "timestamp"],
        frame_rate="sum(frames) / sum(samples)",
    )
    columns = (*POSITION_COLUMNS, "timestamp", "channel_id", "encoder_pipeline")
    errors = messages.filter(ERROR).selectExpr(
        *columns, "string(encoder_pipeline) AS lane"
    )
    joined = as_of_join(errors, rates, ["channel_id", "lane"], max_age_seconds)
    return joined.selectExpr(
        *columns, "latest.timestamp AS metric_time", "latest.frame_rate"
    )


def encoder_error_incidents(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Group each channel's encoder errors into incidents."""
    columns = ("level", "channel_id", "encoder_pipeline", "logger_name", "message")
    return error_incidents(Logs(spark, data_dir, period).rows(ENCODER, *columns))


def encoder_message_patterns(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Group encoder messages into patterns, with message and channel counts for each."""
    return message_patterns(
        Logs(spark, data_dir, period).rows(
            ENCODER, "level", "channel_id", "logger_name", "message"
        )
    )


def encoder_errors_with_frame_rate(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Enrich each encoder error with the most recent source frame rate at the time of the error."""
    logs = Logs(spark, data_dir, period)
    return errors_with_frame_rate(
        logs.rows(ENCODER, "level", "channel_id", "encoder_pipeline"),
        logs.rows(ENCODER_METRICS, "metric_name", "labels", "value"),
    )
