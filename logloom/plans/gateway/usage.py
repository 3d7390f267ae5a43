"""API usage metrics: route health, account usage and message key statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.gateway import GATEWAY
from logloom.functions.sql import literal
from logloom.functions.times import utc_date
from logloom.operators.dedupe import deduplicate_by_id
from logloom.operators.frames import summarize, with_columns
from logloom.operators.percentiles import exact_percentiles
from logloom.operators.period import ALL_TIME, Period
from logloom.plans.logs import Logs
from logloom.sources.http import POSITION_COLUMNS

# A number with an optional unit, such as 24ms or -1.5kb.
_MEASUREMENT_PATTERN = literal(r"^(-?[0-9]+(?:\.[0-9]+)?)[A-Za-z]*\z")


def route_health(requests: DataFrame) -> DataFrame:
    """Compute traffic, throttling, server errors, distinct users and exact p95 latency per route, method and day."""
    route_expr = (
        f"struct(routePath, method, {utc_date('timestamp')} AS event_date) AS route"
    )
    outcome_expr = "CASE WHEN statusCode = 429 THEN 'throttled' WHEN statusCode div 100 = 5 THEN 'error' END AS outcome"
    # Both aggregations below reuse this shuffle, so the raw batches are parsed only once.
    counts = summarize(
        requests, [route_expr, outcome_expr, "userSub", "durationMs"], n="count(*)"
    )
    traffic = summarize(
        counts,
        ["route"],
        requests="sum(n)",
        throttled="sum(if(outcome = 'throttled', n, 0))",
        server_errors="sum(if(outcome = 'error', n, 0))",
        users="count(DISTINCT userSub)",
    )
    latency = exact_percentiles(
        counts, ["route"], "durationMs", {"p95_ms": 95}, weight="n"
    )
    return traffic.join(latency, "route", "left").selectExpr(
        "route.*",
        "requests",
        "throttled",
        "server_errors",
        "server_errors / requests AS error_rate",
        "users",
        "p95_ms",
    )


def account_usage(requests: DataFrame) -> DataFrame:
    """Compute daily requests, total duration and month-to-date requests per account, deduplicating retries."""
    projected = requests.selectExpr(
        "requestId", "timestamp", *POSITION_COLUMNS, "accountName", "durationMs"
    )
    daily = summarize(
        deduplicate_by_id(projected, "requestId", ["timestamp", *POSITION_COLUMNS]),
        ["accountName", f"{utc_date('timestamp')} AS event_date"],
        requests="count(*)",
        total_ms="sum(coalesce(durationMs, 0))",
    )
    month_window = (
        "PARTITION BY accountName, trunc(event_date, 'MONTH') ORDER BY event_date"
    )
    return with_columns(daily, month_to_date=f"sum(requests) OVER ({month_window})")


def message_key_stats(requests: DataFrame) -> DataFrame:
    """Compute each message key's frequency, cardinality, and the mean and maximum of its numeric values."""
    pairs = requests.selectExpr(
        "inline_outer(auto_key_value_map) AS (message_key, value)"
    )
    value_counts = summarize(
        pairs.filter("message_key IS NOT NULL"), ["message_key", "value"], n="count(*)"
    )
    number_expr = f"if(value RLIKE {_MEASUREMENT_PATTERN}, double(regexp_extract(value, {_MEASUREMENT_PATTERN}, 1)), NULL)"
    return summarize(
        with_columns(value_counts, number=number_expr),
        ["message_key"],
        event_count="sum(n)",
        distinct_values="count(*)",
        numeric_count="sum(if(number IS NULL, 0, n))",
        mean_number="try_divide(sum(number * n), sum(if(number IS NULL, 0, n)))",
        max_number="max(number)",
    )


def gateway_route_health(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Report each API route's daily traffic, error rate and p95 latency."""
    columns = ("routePath", "method", "statusCode", "userSub", "durationMs")
    return route_health(Logs(spark, data_dir, period).rows(GATEWAY, *columns))


def gateway_account_usage(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Meter each account's API requests by day and month."""
    return account_usage(
        Logs(spark, data_dir, period).rows(
            GATEWAY, "requestId", "accountName", "durationMs"
        )
    )


def gateway_message_keys(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Profile the key-value pairs in gateway messages."""
    return message_key_stats(
        Logs(spark, data_dir, period).rows(GATEWAY, "auto_key_value_map")
    )
