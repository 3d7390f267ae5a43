"""CDN traffic metrics: requests, bytes, errors, cache efficiency and ingestion lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.cdn import CDN
from logloom.functions.entries import ENTRIES_TYPE
from logloom.functions.times import HOUR, MINUTE, time_bucket
from logloom.operators.frames import summarize, with_columns
from logloom.operators.period import ALL_TIME, Period
from logloom.operators.ranking import top_k_per_group
from logloom.plans.logs import Logs
from logloom.plans.waf.headers import header_inventory

RESPONSE_BYTES = "coalesce(response_content_bytes, 0)"
# If implausibly large sizes overflow the sum, return null instead of failing the job.
BYTES_SENT = f"try_sum({RESPONSE_BYTES})"
IS_CACHE_HIT = "cache_edge_result_type IN ('Hit', 'RefreshHit')"
LATE_THRESHOLD_SECONDS = MINUTE


def traffic_hourly(requests: DataFrame) -> DataFrame:
    """Aggregate requests, bytes, errors and distinct clients by hour and host."""
    return summarize(
        requests,
        [f"{time_bucket('timestamp', HOUR)} AS bucket", "request_host"],
        requests="count(*)",
        bytes_sent=BYTES_SENT,
        client_errors="count_if(response_status_code div 100 = 4)",
        server_errors="count_if(response_status_code div 100 = 5)",
        client_count="count(DISTINCT client_ip)",
    )


def cache_efficiency(requests: DataFrame) -> DataFrame:
    """Compute cache hit ratios by host and edge location, by host, by location and overall, labeled by ``level``.

    Subtotals are rolled up from the finest grain, so each request is aggregated only once.
    """
    aggregations = {
        "requests": "count(*)",
        "hits": f"count_if({IS_CACHE_HIT})",
        "bytes": f"sum(double({RESPONSE_BYTES}))",
        "hit_bytes": f"sum(if({IS_CACHE_HIT}, double({RESPONSE_BYTES}), 0))",
        "origin_ms": "sum(double(origin_first_byte_latency))",
        "origin_fetches": "count(origin_first_byte_latency)",
    }
    levels = summarize(requests, ["request_host", "pop"], **aggregations).selectExpr(
        """stack(4, 'host_pop', request_host, pop, 'host', request_host, NULL, 'pop', NULL, pop, 'total', NULL, NULL)
           AS (level, request_host, pop)""",
        *aggregations,
    )
    totals = summarize(
        levels,
        ["level", "request_host", "pop"],
        **{name: f"sum({name})" for name in aggregations},
    )
    return totals.selectExpr(
        "level",
        "request_host",
        "pop",
        "requests",
        "hits",
        "hits / requests AS hit_ratio",
        "try_divide(hit_bytes, bytes) AS byte_hit_ratio",
        "try_divide(origin_ms, origin_fetches) AS mean_origin_ms",
    )


def top_paths(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return each host's top ``k`` paths by bytes sent, with their share of the host's total.

    The host total is aggregated alongside its paths and ranked first, so the window that computes
    the shares processes only ``k + 1`` rows per host instead of every path.
    """
    stacked = requests.filter("request_host IS NOT NULL").selectExpr(
        "* EXCEPT (request_path)",
        "stack(2, true, NULL, false, request_path) AS (is_total, request_path)",
    )
    totals = summarize(
        stacked,
        ["request_host", "is_total", "request_path"],
        requests="count(*)",
        bytes_sent=BYTES_SENT,
        volume=f"sum(double({RESPONSE_BYTES}))",
    )
    ranked = top_k_per_group(
        totals,
        ["request_host"],
        "is_total DESC, bytes_sent DESC NULLS FIRST, request_path",
        k + 1,
    )
    shares = with_columns(
        ranked,
        byte_share="try_divide(volume, max(volume) OVER (PARTITION BY request_host))",
    )
    return shares.filter("NOT is_total").selectExpr(
        "request_host",
        "rank - 1 AS rank",
        "request_path",
        "requests",
        "bytes_sent",
        "byte_share",
    )


def ingest_lag(requests: DataFrame) -> DataFrame:
    """Compute ingestion latency and duplicate counts per arrival hour.

    Every record after the first for a request ID counts as resent. The count is the number of records
    with an ID minus the number of first occurrences, which avoids a self-join.
    """
    arrivals = with_columns(requests, bucket=time_bucket("arrived_at", HOUR))
    # Emit each record twice: once for the hourly metrics and once to find its request ID's first occurrence.
    stacked = arrivals.selectExpr(
        "*", "stack(2, bucket, NULL, NULL, edge_request_id) AS (hour, request)"
    )
    grouped = summarize(
        stacked.filter("hour IS NOT NULL OR request IS NOT NULL"),
        ["hour", "request"],
        bucket="min_by(bucket, record_id)",
        records="count(hour)",
        identified="count(edge_request_id)",
        timed="count(ingest_latency)",
        late=f"count_if(ingest_latency > {LATE_THRESHOLD_SECONDS})",
        mean_latency="avg(ingest_latency)",
        max_latency="max(ingest_latency)",
    )
    hourly_filter = "FILTER (WHERE hour IS NOT NULL)"
    return summarize(
        grouped,
        ["bucket"],
        records="sum(records)",
        clock_ahead=f"sum(records - timed) {hourly_filter}",
        late=f"sum(late) {hourly_filter}",
        resent=f"sum(identified) {hourly_filter} - count(request)",
        mean_latency=f"max(mean_latency) {hourly_filter}",
        max_latency=f"max(max_latency) {hourly_filter}",
    )


def cdn_traffic_hourly(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Report hourly requests, bytes, errors and clients per host."""
    columns = (
        "request_host",
        "response_content_bytes",
        "response_status_code",
        "client_ip",
    )
    return traffic_hourly(Logs(spark, data_dir, period).rows(CDN, *columns))


def cdn_cache_efficiency(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Report cache hit ratios for requests and bytes, per host and edge location."""
    columns = (
        "request_host",
        "pop",
        "cache_edge_result_type",
        "response_content_bytes",
        "origin_first_byte_latency",
    )
    return cache_efficiency(Logs(spark, data_dir, period).rows(CDN, *columns))


def cdn_top_paths(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """List each host's top ten paths by bytes sent."""
    return top_paths(
        Logs(spark, data_dir, period).rows(
            CDN, "request_host", "request_path", "response_content_bytes"
        )
    )


def cdn_ingest_lag(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Report ingestion lag and duplicate deliveries of CDN records."""
    return ingest_lag(
        Logs(spark, data_dir, period).rows(CDN, "edge_request_id", "ingest_latency")
    )


def cdn_header_inventory(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Report the frequency and cardinality of each CDN request header, to guide cache key design."""
    requests = Logs(spark, data_dir, period).rows(
        CDN, "request_header_names", "request_header_values"
    )
    headers_expr = "arrays_zip(request_header_names, request_header_values)"
    return header_inventory(
        with_columns(requests, http_headers=f"CAST({headers_expr} AS {ENTRIES_TYPE})")
    )
