"""Correlate requests and clients across logs.

The logs are unioned and aggregated by their shared key. This acts like a full outer join, but
duplicate keys are combined before the shuffle and never cause row fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.cdn import CDN
from logloom.feeds.gateway import GATEWAY
from logloom.feeds.media import PACKAGER_EGRESS
from logloom.operators.frames import summarize, union_all
from logloom.operators.period import ALL_TIME, Period
from logloom.plans.logs import Logs
from logloom.plans.waf.threats import IS_BLOCKED

RESPONSE_COLUMNS = ("response_status_code", "pop", "response_content_bytes")


def request_trace(waf_log: DataFrame, cdn_requests: DataFrame) -> DataFrame:
    """Return the first WAF action, the first CDN response and the time between them for each request ID."""
    combined = union_all(
        [
            waf_log.selectExpr(
                "request_id",
                "struct(timestamp, waf_action IS NULL AS open, waf_action) AS waf",
            ),
            cdn_requests.selectExpr(
                "edge_request_id AS request_id",
                f"struct(record_id, timestamp, {', '.join(RESPONSE_COLUMNS)}) AS cdn",
            ),
        ]
    )
    traces = summarize(
        combined.filter("request_id IS NOT NULL"),
        ["request_id"],
        waf_rows="count(waf)",
        cdn_rows="count(cdn)",
        waf="min(waf)",
        cdn="min(cdn)",
    )
    return traces.selectExpr(
        "request_id",
        "CASE WHEN cdn_rows = 0 THEN 'waf' WHEN waf_rows = 0 THEN 'cdn' ELSE 'both' END AS seen_in",
        "waf_rows",
        "cdn_rows",
        "waf.waf_action",
        *(f"cdn.{name}" for name in RESPONSE_COLUMNS),
        "unix_millis(cdn.timestamp) - unix_millis(waf.timestamp) AS gap_ms",
    )


def client_activity(
    cdn: DataFrame, waf: DataFrame, gateway: DataFrame, packager: DataFrame
) -> DataFrame:
    """Return request counts per feed, WAF blocks, and first and last seen times for each client IP."""
    requests = union_all(
        [
            cdn.selectExpr("client_ip", "timestamp", "'cdn' AS feed"),
            waf.selectExpr(
                "client_ip", "timestamp", "'waf' AS feed", f"{IS_BLOCKED} AS blocked"
            ),
            gateway.selectExpr(
                "clientIP AS client_ip", "timestamp", "'gateway' AS feed"
            ),
            packager.selectExpr(
                "clientIp AS client_ip", "timestamp", "'packager' AS feed"
            ),
        ]
    )
    count_exprs = {
        feed: f"count_if(feed = '{feed}')"
        for feed in ("cdn", "waf", "gateway", "packager")
    }
    return summarize(
        requests.filter("client_ip IS NOT NULL"),
        ["client_ip"],
        cdn_requests=count_exprs["cdn"],
        waf_requests=count_exprs["waf"],
        waf_blocked="count_if(blocked)",
        gateway_requests=count_exprs["gateway"],
        packager_requests=count_exprs["packager"],
        feeds=" + ".join(f"int({count} > 0)" for count in count_exprs.values()),
        first_seen="min(timestamp)",
        last_seen="max(timestamp)",
    )


def waf_cdn_request_trace(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Match WAF actions with CDN responses, including requests that appear in only one log."""
    logs = Logs(spark, data_dir, period)
    return request_trace(
        logs.table("waf_log"), logs.rows(CDN, "edge_request_id", *RESPONSE_COLUMNS)
    )


def client_activity_across_feeds(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Profile each client IP across the CDN, WAF, gateway and packager feeds."""
    logs = Logs(spark, data_dir, period)
    return client_activity(
        logs.rows(CDN, "client_ip"),
        logs.table("waf_log"),
        logs.rows(GATEWAY, "clientIP"),
        logs.rows(PACKAGER_EGRESS, "clientIp"),
    )
