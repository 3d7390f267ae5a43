"""Packager reports: endpoint health, log-to-metric reconciliation and end-to-end channel health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.media import (
    ENCODER,
    PACKAGER_EGRESS,
    PACKAGER_INGRESS,
    PACKAGER_METRICS,
)
from logloom.functions.entries import lookup_entry
from logloom.functions.times import HOUR, MINUTE, time_bucket
from logloom.operators.frames import summarize, union_all, with_columns
from logloom.operators.period import ALL_TIME, Period
from logloom.plans.logs import Logs
from logloom.plans.media.encoder import ERROR
from logloom.plans.media.metrics import COUNT, SUM

IS_CLIENT_ERROR = "startswith(statusCode, '4')"
IS_SERVER_ERROR = "startswith(statusCode, '5')"
FAILED = f"({IS_CLIENT_ERROR} OR {IS_SERVER_ERROR})"


def endpoint_health(egress: DataFrame) -> DataFrame:
    """Aggregate traffic, errors, viewers and processing time per playback endpoint and hour."""
    return summarize(
        egress,
        ["channelId", "endpointId", f"{time_bucket('timestamp', HOUR)} AS bucket"],
        requests="count(*)",
        client_errors=f"count_if({IS_CLIENT_ERROR})",
        server_errors=f"count_if({IS_SERVER_ERROR})",
        sent_bytes="sum(coalesce(sentBytes, 0))",
        viewers="count(DISTINCT clientIp)",
        mean_seconds="avg(processingTime)",
        max_seconds="max(processingTime)",
    )


def reconcile_logs_with_metrics(
    egress: DataFrame, ingress: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Compare request and byte counts between logs and metrics, per direction, channel and minute.

    Both sides are unioned, deduplicated to drop redelivered rows, and aggregated together, so no join is needed.
    """
    log_columns = ("true AS logged", "channelId AS channel", "timestamp", "requestId")
    combined = union_all(
        [
            egress.selectExpr(
                "'egress' AS direction", *log_columns, "sentBytes AS bytes"
            ),
            ingress.selectExpr(
                "'ingress' AS direction", *log_columns, "receivedBytes AS bytes"
            ),
            metrics.selectExpr(
                "CASE metric_name WHEN 'ServedBytes' THEN 'egress' WHEN 'TakenBytes' THEN 'ingress' END AS direction",
                "false AS logged",
                f"{lookup_entry('labels', 'Channel')} AS channel",
                "timestamp",
                f"{COUNT} AS counted_requests",
                f"{SUM} AS counted_bytes",
            ),
        ]
    )
    minute_totals = summarize(
        combined.distinct().filter("direction IS NOT NULL AND channel IS NOT NULL"),
        ["direction", "channel", f"{time_bucket('timestamp', MINUTE)} AS bucket"],
        logged_requests="count_if(logged)",
        logged_bytes="sum(coalesce(bytes, 0))",
        metric_requests="sum(coalesce(counted_requests, 0))",
        metric_bytes="sum(coalesce(counted_bytes, 0))",
    )
    return with_columns(
        minute_totals,
        status="""CASE WHEN logged_requests < metric_requests THEN 'logs_short'
                       WHEN logged_requests > metric_requests THEN 'metrics_short' ELSE 'match' END""",
    )


def channel_health(
    messages: DataFrame,
    ingress: DataFrame,
    egress: DataFrame,
    metrics: DataFrame,
    bucket_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """Count messages, uploads, playback requests and their failures per encoder channel and time bucket.

    The packager's metric labels map packager channels to encoder channels. Requests are pre-aggregated
    per bucket, so a high-traffic channel does not increase the size of the join.
    """
    bucket = f"{time_bucket('timestamp', bucket_seconds)} AS bucket"
    channel_mapping = summarize(
        metrics,
        [f"{lookup_entry('labels', 'Channel')} AS channelId"],
        channel_id=f"min({lookup_entry('labels', 'ChannelId')})",
    )
    packager_counts = union_all(
        [
            summarize(
                ingress,
                ["channelId", bucket],
                uploads="count(*)",
                failed_uploads=f"count_if({FAILED})",
            ),
            summarize(
                egress,
                ["channelId", bucket],
                plays="count(*)",
                failed_plays=f"count_if({FAILED})",
            ),
        ]
    ).join(channel_mapping.filter("channel_id IS NOT NULL"), "channelId")
    encoder_counts = summarize(
        messages.filter("channel_id != ''"),
        ["channel_id", bucket],
        encoder_messages="count(*)",
        encoder_errors=f"count_if({ERROR})",
    )
    count_columns = (
        "encoder_messages",
        "encoder_errors",
        "uploads",
        "failed_uploads",
        "plays",
        "failed_plays",
    )
    aggregations = {name: f"sum(coalesce({name}, 0))" for name in count_columns}
    return summarize(
        union_all([encoder_counts, packager_counts]),
        ["channel_id", "bucket"],
        **aggregations,
    )


def packager_endpoint_health(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Report hourly traffic, errors and latency for each playback endpoint."""
    columns = (
        "channelId",
        "endpointId",
        "statusCode",
        "sentBytes",
        "clientIp",
        "processingTime",
    )
    return endpoint_health(
        Logs(spark, data_dir, period).rows(PACKAGER_EGRESS, *columns)
    )


def packager_log_metric_reconciliation(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Reconcile the packager's access logs with its metrics to detect lost events."""
    egress, ingress, metrics = Logs(spark, data_dir, period).delivered_rows(
        PACKAGER_EGRESS.only(["channelId", "requestId", "sentBytes"]),
        PACKAGER_INGRESS.only(["channelId", "requestId", "receivedBytes"]),
        PACKAGER_METRICS.only(["metric_name", "labels", "value"]),
    )
    return reconcile_logs_with_metrics(egress, ingress, metrics)


def media_channel_health(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Report the health of each live channel across encoding, upload and playback."""
    messages, ingress, egress, metrics = Logs(spark, data_dir, period).delivered_rows(
        ENCODER.only(["channel_id", "level"]),
        PACKAGER_INGRESS.only(["channelId", "statusCode"]),
        PACKAGER_EGRESS.only(["channelId", "statusCode"]),
        PACKAGER_METRICS.only(["labels"]),
    )
    return channel_health(messages, ingress, egress, metrics)
