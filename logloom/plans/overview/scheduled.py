"""Scheduled reporting: run multiple reports over one time range of a warehouse and store the results in it."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds import FEEDS, FEEDS_BY_SOURCE
from logloom.feeds.cdn import CDN
from logloom.functions.sql import as_utc, literal
from logloom.functions.times import utc_date
from logloom.operators.frames import summarize, union_all, with_columns
from logloom.operators.period import Period
from logloom.plans.ads import delivery
from logloom.plans.cdn import audience, latency, networks, playback, traffic
from logloom.plans.gateway import geography, usage
from logloom.plans.ingest.loading import load_new_files
from logloom.plans.logs import DICTIONARY_TABLES, Logs
from logloom.plans.media import encoder, metrics, packager
from logloom.plans.overview.dashboards import feed_dashboards_refresh
from logloom.session import run_concurrently
from logloom.storage.tables import Layout, Table, Warehouse

REPORT_PERIOD_COLUMN = "report_period"


def _cdn_audiences(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Estimate audience sizes from requests rather than stored daily sketches, as the period may include partial days."""
    requests = Logs(spark, data_dir, period).rows(CDN, "request_host", "client_ip")
    return audience.estimate_audience_sizes(audience.daily_summaries(requests))


REPORTS = {
    report.__name__: report
    for report in (
        traffic.cdn_traffic_hourly,
        traffic.cdn_cache_efficiency,
        traffic.cdn_top_paths,
        traffic.cdn_ingest_lag,
        traffic.cdn_header_inventory,
        latency.cdn_latency_percentiles,
        latency.cdn_latency_quantiles_approx,
        playback.cdn_playback_sessions,
        playback.cdn_bitrate_switches,
        playback.cdn_peak_viewers,
        networks.cdn_network_quality,
        networks.enrich_cdn_by_ip_range,
        audience.cdn_click_depth,
        encoder.encoder_error_incidents,
        encoder.encoder_message_patterns,
        encoder.encoder_errors_with_frame_rate,
        metrics.encoder_metric_rollup,
        metrics.encoder_metric_gaps,
        metrics.encoder_metric_anomalies,
        packager.packager_endpoint_health,
        packager.packager_log_metric_reconciliation,
        packager.media_channel_health,
        usage.gateway_route_health,
        usage.gateway_account_usage,
        usage.gateway_message_keys,
        geography.enrich_gateway_by_postal_code,
        geography.filter_gateway_by_geography,
        delivery.ad_fill_rates,
        delivery.ad_creative_frequency,
        delivery.ad_tracking_beacons,
        feed_dashboards_refresh,
    )
} | {"cdn_distinct_clients_approx": _cdn_audiences}

# Reports run by default, each mapped to its event date expression and primary measure.
DEFAULT_REPORTS = {
    "cdn_traffic_hourly": (utc_date("bucket"), "client_count"),
    "cdn_playback_sessions": (utc_date("started_at"), "requests"),
    "encoder_error_incidents": (utc_date("started_at"), "errors"),
    "encoder_metric_rollup": (utc_date("bucket"), "points"),
    "media_channel_health": (utc_date("bucket"), "plays"),
    "packager_log_metric_reconciliation": (utc_date("bucket"), "logged_requests"),
    "gateway_route_health": ("event_date", "requests"),
    "ad_fill_rates": ("event_date", "breaks"),
}
DEFAULT_PERIOD = Period(
    datetime(2024, 3, 2, tzinfo=UTC), datetime(2024, 3, 4, tzinfo=UTC)
)


def store_dictionaries(logs: Logs, warehouse: Warehouse) -> None:
    """Copy a landing folder's lookup tables to the warehouse for the network and geography reports."""
    for name in filter(logs.has, DICTIONARY_TABLES):
        warehouse.table(DICTIONARY_TABLES[name]).overwrite(logs.table(name))


def run_reports(
    warehouse: Warehouse, period: Period, names: Iterable[str] = DEFAULT_REPORTS
) -> dict[str, DataFrame]:
    """Run the named ``REPORTS`` concurrently and return each report's stored rows.

    Each report reads only events in the period; files for other dates are pruned. Results are written to
    ``reports.<name>``, overwriting only the partition for the same period.
    """
    names = list(dict.fromkeys(names))
    if unknown := set(names) - set(REPORTS):
        raise ValueError(
            f"unknown reports {sorted(unknown)}; there are {list(REPORTS)}"
        )
    if any(map(Logs(warehouse.spark, warehouse.path).has, FEEDS_BY_SOURCE)):
        raise ValueError(
            f"{warehouse.path} holds raw input, which reports would read instead of the stored tables"
        )

    def run_report(name: str) -> DataFrame:
        report_df = REPORTS[name](warehouse.spark, warehouse.path, period=period)
        return _store_report(warehouse.table(f"reports.{name}"), report_df, period)

    return dict(
        zip(
            names,
            run_concurrently(
                warehouse.spark, [partial(run_report, name) for name in names]
            ),
        )
    )


def _store_report(table: Table, df: DataFrame, period: Period) -> DataFrame:
    label = "-".join(
        f"{as_utc(bound):%Y%m%dT%H%M%S.%f}Z" if bound else "open"
        for bound in (period.start, period.end)
    )
    partition = f"{REPORT_PERIOD_COLUMN}={label}"
    labelled_df = with_columns(df, **{REPORT_PERIOD_COLUMN: literal(label)})
    table.replace(
        table.load_folders([partition]),
        labelled_df,
        layout=Layout(partition_by=[REPORT_PERIOD_COLUMN]),
    )
    return table.read([partition]).drop(REPORT_PERIOD_COLUMN)


def warehouse_reports_in_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = DEFAULT_PERIOD,
) -> DataFrame:
    """Incrementally load all feeds, run the default reports for a period, and aggregate each report by day."""
    warehouse = Warehouse(spark, output_dir)
    load_new_files(Logs(spark, data_dir), warehouse, list(FEEDS.values()), check=True)
    reports = run_reports(warehouse, period)
    measures = union_all(
        reports[name].selectExpr(
            f"{literal(name)} AS report",
            f"{date_expr} AS event_date",
            f"bigint({measure}) AS measure",
        )
        for name, (date_expr, measure) in DEFAULT_REPORTS.items()
    )
    return summarize(
        measures, ["report", "event_date"], row_count="count(*)", total="sum(measure)"
    )
