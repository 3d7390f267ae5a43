"""Per-client WAF traffic analysis. Expect heavy skew: a single crawler can send a third of all requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.times import MINUTE
from logloom.operators.frames import summarize, with_columns
from logloom.operators.lookup import salted_join
from logloom.operators.ordered import max_running_sum
from logloom.operators.period import ALL_TIME, Period
from logloom.operators.sessions import sessionize_spans, spans, time_slice
from logloom.plans.logs import Logs
from logloom.plans.waf.threats import IS_BLOCKED


def peak_rates(log_df: DataFrame, window_seconds: int = 5 * MINUTE) -> DataFrame:
    """Return each client's peak request count over a sliding window and the end of the first window to reach it.

    Uses a running sum in which each request adds 1 at its timestamp and subtracts 1 one window later.
    """
    expiry_expr = (
        f"timestamp_micros(unix_micros(timestamp) + {window_seconds * 1_000_000})"
    )
    deltas = log_df.filter("client_ip IS NOT NULL").selectExpr(
        "client_ip",
        f"stack(2, timestamp, 1, 1, int({IS_BLOCKED}), {expiry_expr}, -1, 0, 0) AS (at, change, requests, blocked)",
    )
    peaks = max_running_sum(deltas, ["client_ip"], totals=["requests", "blocked"])
    return peaks.withColumnRenamed("peak", "peak_requests")


def visits(log_df: DataFrame, gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Sessionize requests by client, reporting each session's first block and the number of requests allowed after it."""
    requests = log_df.filter("client_ip IS NOT NULL")
    slices = spans(
        requests,
        ["client_ip"],
        gap_seconds,
        first_block=f"min(if({IS_BLOCKED}, timestamp, NULL))",
    )
    session_lookup = sessionize_spans(slices, ["client_ip"], gap_seconds).selectExpr(
        "client_ip",
        "slice",
        "session_start AS started_at",
        "min(first_block) OVER (PARTITION BY client_ip, session_start) AS first_block_at",
    )
    return summarize(
        salted_join(
            with_columns(requests, slice=time_slice(gap_seconds)),
            session_lookup,
            ["client_ip", "slice"],
        ),
        ["client_ip", "started_at"],
        ended_at="max(timestamp)",
        requests="count(*)",
        paths="count(DISTINCT request_path)",
        blocked=f"count_if({IS_BLOCKED})",
        first_block_at="min(first_block_at)",
        allowed_after_block="count_if(waf_action = 'ALLOW' AND timestamp > first_block_at)",
    )


def waf_client_peak_rate(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Find each client's peak request count in any five-minute window, for setting rate limits."""
    return peak_rates(Logs(spark, data_dir, period).table("waf_log"))


def waf_client_visits(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Sessionize each client's requests and report when each session was first blocked."""
    return visits(Logs(spark, data_dir, period).table("waf_log"))
