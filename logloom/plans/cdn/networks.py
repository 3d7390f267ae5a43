"""Enrich CDN requests with the client's network (ASN) and city using IP range lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.cdn import CDN
from logloom.functions.web import ipv4_to_number
from logloom.operators.frames import evaluate_once, summarize
from logloom.operators.lookup import range_join
from logloom.operators.period import ALL_TIME, Period
from logloom.plans.cdn.playback import HAS_SESSION_ID
from logloom.plans.logs import Logs


def enrich_by_ip(
    df: DataFrame, *lookup_tables: DataFrame, ip_column: str = "client_ip"
) -> DataFrame:
    """Range-join each ``ip_from``-``ip_to`` lookup table; unmatched, IPv6 and invalid addresses get nulls."""
    df = evaluate_once(df, "_address", ipv4_to_number(ip_column))
    for ranges in lookup_tables:
        df = range_join(df, "_address", ranges, "ip_from", "ip_to")
    return df.drop("_address")


def network_quality(
    requests: DataFrame, asn_ranges: DataFrame, city_ranges: DataFrame
) -> DataFrame:
    """Aggregate delivery speed and stall metrics by ASN and country."""
    enriched = enrich_by_ip(
        requests,
        asn_ranges.selectExpr("ip_from", "ip_to", "asn"),
        city_ranges.selectExpr("ip_from", "ip_to", "country"),
    )
    return summarize(
        enriched,
        ["asn", "country"],
        requests="count(*)",
        client_count="count(DISTINCT client_ip)",
        player_requests=f"count_if({HAS_SESSION_ID})",
        stall_rate=f"try_divide(count_if({HAS_SESSION_ID} AND cmcd_buffer_starvation), count_if({HAS_SESSION_ID}))",
        mean_throughput="avg(cmcd_measured_throughput)",
        mean_last_byte_ms="avg(response_time_to_last_byte)",
    )


def enrich_cdn_by_ip_range(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Add the client's network and city to every CDN request."""
    logs = Logs(spark, data_dir, period)
    requests = logs.rows(CDN, "client_ip").selectExpr(
        "record_id", "timestamp", "client_ip"
    )
    return enrich_by_ip(requests, logs.table("asn_ranges"), logs.table("city_ranges"))


def cdn_network_quality(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Compare delivery and playback quality across access networks and countries."""
    logs = Logs(spark, data_dir, period)
    columns = (
        "client_ip",
        "cmcd_session_id",
        "cmcd_buffer_starvation",
        "cmcd_measured_throughput",
        "response_time_to_last_byte",
    )
    return network_quality(
        logs.rows(CDN, *columns), logs.table("asn_ranges"), logs.table("city_ranges")
    )
