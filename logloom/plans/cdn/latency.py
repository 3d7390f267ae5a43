"""CDN response latency reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.cdn import CDN
from logloom.operators.frames import summarize
from logloom.operators.percentiles import exact_percentiles
from logloom.operators.period import ALL_TIME, Period
from logloom.plans.logs import Logs

# Accuracy for percentile_approx: the relative rank error is at most 1/2,000.
QUANTILE_ACCURACY = 2000


def first_byte_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact percentiles of the time to first byte per edge location and cache result."""
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    latency_stats = exact_percentiles(
        requests,
        ["pop", "cache_edge_result_type"],
        "response_time_to_first_byte",
        percentiles,
    )
    return latency_stats.withColumnRenamed("n", "requests")


def last_byte_quantiles(requests: DataFrame) -> DataFrame:
    """Estimate quantiles of the time to last byte per host, using mergeable sketches."""
    latency_stats = summarize(
        requests.filter("response_time_to_last_byte IS NOT NULL"),
        ["request_host"],
        requests="count(*)",
        ms=f"percentile_approx(double(response_time_to_last_byte), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    return latency_stats.selectExpr(
        "request_host",
        "requests",
        "ms[0] AS p50_ms",
        "ms[1] AS p90_ms",
        "ms[2] AS p99_ms",
    )


def cdn_latency_percentiles(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Report exact percentiles of the time to first byte per edge location and cache result."""
    columns = ("pop", "cache_edge_result_type", "response_time_to_first_byte")
    return first_byte_percentiles(Logs(spark, data_dir, period).rows(CDN, *columns))


def cdn_latency_quantiles_approx(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Estimate each host's median and tail (p90, p99) latency."""
    return last_byte_quantiles(
        Logs(spark, data_dir, period).rows(
            CDN, "request_host", "response_time_to_last_byte"
        )
    )
