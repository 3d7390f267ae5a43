"""Audience reports: unique visitors and click depth per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.cdn import CDN
from logloom.functions.times import DAY, time_bucket, utc_date
from logloom.operators.frames import summarize, with_columns
from logloom.operators.graph import shortest_hop_counts
from logloom.operators.period import ALL_TIME, Period
from logloom.plans.logs import Logs
from logloom.storage.folders import materialize
from logloom.storage.merge import merge_by_date
from logloom.storage.tables import Load, Table, Warehouse

# A theta sketch keeps the 2^14 smallest hashes: at most 128 KiB, with a standard error of 0.8%. Unlike
# HyperLogLog, its estimate does not depend on row order.
HLL_LG_CONFIG_K = 14
HOME_PAGE = "/"


def daily_summaries(requests: DataFrame) -> DataFrame:
    """Compute the request count and a theta sketch of client IPs per host and day."""
    return summarize(
        requests.filter("request_host IS NOT NULL AND client_ip IS NOT NULL"),
        ["request_host", f"{time_bucket('timestamp', DAY)} AS day"],
        requests="count(*)",
        clients=f"theta_sketch_agg(client_ip, {HLL_LG_CONFIG_K})",
    )


def merge_daily_summaries(table: Table, requests: DataFrame, load: Load) -> None:
    """Merge requests into a table of ``daily_summaries``."""
    keys = ["request_host", "day"]

    def combine_summaries(df: DataFrame) -> DataFrame:
        return summarize(
            df,
            keys,
            requests="sum(requests)",
            clients=f"theta_union_agg(clients, {HLL_LG_CONFIG_K})",
        )

    merge_by_date(
        table, daily_summaries(requests), keys, "day", combine_summaries, load
    )


def estimate_audience_sizes(summaries: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct clients for each summarized day and for the trailing ``window_days`` days ending on it."""
    exploded = summaries.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS age"
    )
    estimate_expr = (
        f"bigint(theta_sketch_estimate(theta_union_agg(clients, {HLL_LG_CONFIG_K})))"
    )
    rolling_counts = summarize(
        exploded,
        ["request_host", f"date_add({utc_date('day')}, age) AS event_date"],
        requests="sum(if(age = 0, requests, 0))",
        daily_clients="max(if(age = 0, bigint(theta_sketch_estimate(clients)), NULL))",
        weekly_clients=estimate_expr,
    )
    return rolling_counts.filter("requests > 0")


def click_depths(requests: DataFrame) -> DataFrame:
    """Compute the minimum number of same-site clicks from the home page to each viewed page."""
    page_views = with_columns(
        requests.filter(
            "request_host IS NOT NULL AND startswith(response_content_type, 'text/html')"
        ),
        came_from="regexp_extract(request_referer, '^https?://([^?#]*)', 1)",
    )
    referrer_path = "if(startswith(came_from, concat(request_host, '/')), substr(came_from, length(request_host) + 1), NULL)"
    group_by = [
        "request_host AS graph",
        f"{referrer_path} AS source",
        "request_path AS target",
    ]
    edges = materialize(summarize(page_views, group_by, views="count(*)"))
    depths = shortest_hop_counts(edges.filter("source IS NOT NULL"), HOME_PAGE)
    pages = summarize(edges, ["graph", "target AS node"], views="sum(views)")
    return pages.join(depths, ["graph", "node"], "left").selectExpr(
        "graph AS request_host",
        "node AS request_path",
        "views",
        f"if(node = '{HOME_PAGE}', 0, hops) AS depth",
    )


def cdn_distinct_clients_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each host's daily and trailing-week distinct clients from stored daily sketches."""
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("cdn_daily_clients")
    for logs in Logs(spark, data_dir).arrivals(
        warehouse, "cdn_records", "cdn_daily_clients"
    ):
        merge_daily_summaries(
            table, logs.rows(CDN, "request_host", "client_ip"), logs.load
        )
    return estimate_audience_sizes(table.read())


def cdn_click_depth(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Report each page's click depth from its site's home page, based on observed clicks."""
    columns = (
        "request_host",
        "request_path",
        "request_referer",
        "response_content_type",
    )
    return click_depths(Logs(spark, data_dir, period).rows(CDN, *columns))
