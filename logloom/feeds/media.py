"""Live video feeds: logs and metrics from the encoder and the downstream packager."""

from __future__ import annotations

from logloom.feeds.declaration import CatchAll, Derived, Feed, Field
from logloom.functions.sql import literal

ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
ISO_TIME_UTC = f"{ISO_TIME}'Z'"

# Maps encoder severity codes to log levels.
LOG_LEVELS = {"D": "debug", "I": "info", "W": "warning", "E": "error"}

# One-based positions of the components in a colon-separated channel ARN.
ARN_PART_POSITIONS = {"region": 4, "account_id": 5, "channel_id": 7}

# Events merged with their envelope upstream carry their own timestamp and request ID under the flattened data.* keys.
_TIMESTAMP_SOURCES = ("/data.timestamp", "/timestamp")
_REQUEST_ID_SOURCES = ("/data.requestId", "/requestId")

_LEVEL_CASES = " ".join(
    f"WHEN {literal(code)} THEN {literal(level)}" for code, level in LOG_LEVELS.items()
)

ENCODER = Feed(
    "encoder",
    (
        Field("timestamp", "datetime", _TIMESTAMP_SOURCES, ISO_TIME, primary=True),
        Field("encoder_pipeline", "int8"),
        Field("logger_name"),
        Field("message"),
        Field("severity", hidden=True),
        Derived("level", f"CASE severity {_LEVEL_CASES} ELSE 'unknown' END"),
        Field("channel_arn"),
        *(
            Derived(name, f"split_part(coalesce(channel_arn, ''), ':', {position})")
            for name, position in ARN_PART_POSITIONS.items()
        ),
    ),
)


def _build_metrics_feed(name: str, *catch_all: CatchAll) -> Feed:
    """Build a feed for pre-aggregated metrics, where ``value`` holds the per-minute max, min, sum and count."""
    return Feed(
        name,
        (
            Field("timestamp", "epoch_millis", _TIMESTAMP_SOURCES, primary=True),
            *catch_all,
            Field("labels", "map<string,string>", "/dimensions"),
            Field("value", "map<string,double>"),
            *map(
                Field,
                (
                    "account_id",
                    "metric_name",
                    "metric_stream_name",
                    "namespace",
                    "region",
                ),
            ),
            Field("requestId", source=("@envelope_id", *_REQUEST_ID_SOURCES)),
            Field("unit"),
        ),
    )


def _build_access_log_feed(name: str, *endpoint_columns: str) -> Feed:
    """Build a feed for packager access logs. Only playback requests have endpoint columns."""
    return Feed(
        name,
        (
            Field(
                "timestamp", "datetime", _TIMESTAMP_SOURCES, ISO_TIME_UTC, primary=True
            ),
            Field("account", "int64"),
            *map(
                Field,
                (
                    "channelArn",
                    "channelId",
                    "clientIp",
                    "domainName",
                    *endpoint_columns,
                    "method",
                ),
            ),
            CatchAll("catch_all"),
            Field("processingTime", "double"),
            Field("protocol"),
            Field("sentBytes", "int32"),
            Field("receivedBytes", "int32"),
            Field("statusCode"),
            Field("userAgent"),
            Field("requestId", source=_REQUEST_ID_SOURCES),
            Field("request"),
        ),
    )


ENCODER_METRICS = _build_metrics_feed("encoder_metrics")
PACKAGER_METRICS = _build_metrics_feed("packager_metrics", CatchAll("catchall"))
PACKAGER_EGRESS = _build_access_log_feed("packager_egress", "endpointArn", "endpointId")
PACKAGER_INGRESS = _build_access_log_feed("packager_ingress")
