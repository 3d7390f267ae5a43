"""Metric time series: rollups, gap detection and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.media import ENCODER_METRICS
from logloom.functions.entries import lookup_entry
from logloom.functions.sql import identifiers
from logloom.functions.times import MINUTE, time_bucket
from logloom.operators.frames import summarize, with_columns
from logloom.operators.lookup import lookup_join
from logloom.operators.percentiles import exact_percentiles
from logloom.operators.period import ALL_TIME, Period
from logloom.operators.sessions import spans, with_session_gaps
from logloom.plans.logs import Logs
from logloom.sources.envelopes import POSITION_COLUMNS
from logloom.storage.folders import materialize

# Columns that identify a time series. Labels are sorted by key, so their order in the input does not matter.
SERIES_KEY = ("account_id", "region", "namespace", "metric_name", "labels")

MIN, MAX, SUM, COUNT = (
    lookup_entry("value", statistic) for statistic in ("min", "max", "sum", "count")
)
HAS_READING = f"{SUM} IS NOT NULL AND {COUNT} > 0"

# A modified z-score of 3.5 expressed in median absolute deviations (MAD), and an absolute noise floor.
OUTLIER_MAD_THRESHOLD = 5.189
OUTLIER_FLOOR = 0.001


def rollup_metrics(metrics: DataFrame, bucket_seconds: int = 5 * MINUTE) -> DataFrame:
    """Deduplicate redelivered data points and aggregate them to one row per series and time bucket."""
    non_null_filter = f"FILTER (WHERE {SUM} IS NOT NULL AND {COUNT} IS NOT NULL)"
    return summarize(
        metrics.selectExpr(*SERIES_KEY, "timestamp", "value").distinct(),
        [*SERIES_KEY, f"{time_bucket('timestamp', bucket_seconds)} AS bucket"],
        points="count(*)",
        value_min=f"min({MIN})",
        value_max=f"max({MAX})",
        value_sum=f"sum({SUM})",
        value_count=f"sum({COUNT})",
        value_mean=f"try_divide(sum({SUM}) {non_null_filter}, sum({COUNT}) {non_null_filter})",
    )


def gaps(metrics: DataFrame, interval_seconds: int = MINUTE) -> DataFrame:
    """Return the gaps in each series that exceed its reporting interval."""
    gap_rows = with_session_gaps(
        spans(metrics, SERIES_KEY, interval_seconds), SERIES_KEY, interval_seconds
    ).filter("after_gap")
    missing_count = f"(unix_micros(started_at) - unix_micros(previous_end) - 1) div {interval_seconds * 1_000_000}"
    return gap_rows.selectExpr(
        *SERIES_KEY,
        "previous_end AS gap_start",
        "started_at AS gap_end",
        f"{missing_count} AS missing_points",
    )


def detect_anomalies(metrics: DataFrame) -> DataFrame:
    """Return each series' outliers, based on their distance from its median in median absolute deviations (MAD).

    The median and MAD are both exact, so a burst of outliers cannot skew them and go undetected.
    """
    readings = materialize(
        metrics.filter(HAS_READING).selectExpr(
            *POSITION_COLUMNS,
            f"struct({identifiers(SERIES_KEY)}) AS series",
            "timestamp",
            f"{SUM} / {COUNT} AS reading",
        )
    )
    deviations = with_columns(
        _with_median(readings, "reading", "center"), distance="abs(reading - center)"
    )
    with_mad = _with_median(deviations, "distance", "spread")
    outliers = with_mad.filter(
        f"distance > {OUTLIER_MAD_THRESHOLD}D * spread AND distance > {OUTLIER_FLOOR}D"
    )
    return outliers.selectExpr(
        *POSITION_COLUMNS,
        "series.metric_name",
        "series.labels",
        "timestamp",
        "reading",
        "center",
        "spread",
    )


def _with_median(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    medians = exact_percentiles(df, ["series"], value_col, {output_col: 50}).drop("n")
    return lookup_join(df, materialize(medians), ["series"], "inner")


def _read_metric_points(
    spark: SparkSession, data_dir: str, period: Period, *columns: str
) -> DataFrame:
    return Logs(spark, data_dir, period).rows(ENCODER_METRICS, *SERIES_KEY, *columns)


def encoder_metric_rollup(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Roll up encoder metrics into five-minute buckets."""
    return rollup_metrics(_read_metric_points(spark, data_dir, period, "value"))


def encoder_metric_gaps(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Find reporting gaps in each encoder metric series."""
    return gaps(_read_metric_points(spark, data_dir, period))


def encoder_metric_anomalies(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Detect outliers within each encoder metric series."""
    return detect_anomalies(_read_metric_points(spark, data_dir, period, "value"))
