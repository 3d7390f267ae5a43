"""Predictive models on CDN logs: playback stall prediction and next-day traffic forecasts per edge location."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from logloom.feeds.cdn import CDN
from logloom.functions.sql import literal
from logloom.functions.times import DAY, HOUR, time_bucket, utc_date
from logloom.operators.frames import summarize, union_all, with_columns
from logloom.plans.cdn.playback import read_player_log, get_video_transitions
from logloom.plans.logs import Logs
from logloom.storage.folders import materialize
from logloom.storage.models import save_and_reload_model
from logloom.storage.tables import Warehouse

# Default job parameters.
DEFAULT_CUTOFF = datetime(2024, 3, 2, tzinfo=UTC)
DEFAULT_FORECAST_DAY = date(2024, 3, 3)

PLAYER_STATE_COLUMNS = (
    "cmcd_buffer_starvation",
    "cmcd_buffer_length",
    "cmcd_encoded_bitrate",
    "cmcd_measured_throughput",
    "cmcd_object_duration",
)
# Estimated time in milliseconds to fetch a similar segment at the measured throughput.
_FETCH_MS = "try_divide(double(cmcd_object_duration) * cmcd_encoded_bitrate, cmcd_measured_throughput)"
_FEATURE_EXPRS = (
    "int(cmcd_buffer_starvation)",
    "cmcd_buffer_length",
    "cmcd_measured_throughput",
    "try_divide(cmcd_encoded_bitrate, cmcd_measured_throughput)",
    f"try_divide({_FETCH_MS}, cmcd_buffer_length)",
)
# Features are discretized into logarithmic bins, about 19% apart.
STEPS_PER_DOUBLING = 4
_MISSING_FEATURE_VALUE = "-99D"

# Half-life of the exponential decay used to weight historical days.
HALF_LIFE_DAYS = 14
# Daily seasonality is modeled as a sum of Fourier terms with one and two cycles per day.
_FOURIER_TERMS = {
    f"{func}{harmonic}": f"{func}(2 * pi() * {harmonic} * pmod(unix_seconds(bucket), {DAY}) / {DAY})"
    for harmonic in (1, 2)
    for func in ("cos", "sin")
}


def build_stall_examples(requests: DataFrame) -> DataFrame:
    """Return each video request that has a successor, with its ``signals`` features and ``next_stalled`` label."""
    transitions = get_video_transitions(requests, *PLAYER_STATE_COLUMNS).selectExpr(
        "cmcd_session_id",
        "timestamp AS next_time",
        "cmcd_buffer_starvation <=> true AS next_stalled",
        "previous.*",
    )
    features_sql = ", ".join(
        f"coalesce(double(floor(log2({expr} + 0.01) * {STEPS_PER_DOUBLING})), {_MISSING_FEATURE_VALUE})"
        for expr in _FEATURE_EXPRS
    )
    return transitions.selectExpr(
        "record_id",
        "cmcd_session_id",
        "timestamp",
        "next_time",
        "next_stalled",
        f"array({features_sql}) AS signals",
    )


def train_stall_model(examples: DataFrame) -> RandomForestRegressionModel:
    """Fit a random forest regressor that predicts the probability of a stall.

    Examples with identical features are pre-aggregated, so the log is scanned once instead of once per tree level.
    """
    grouped = summarize(
        examples,
        ["signals"],
        label="count_if(next_stalled) / count(*)",
        examples="count(*)",
    )
    # Add a 0.5 prior for requests with all features missing. This also lets the fit succeed on empty input.
    prior = examples.sparkSession.sql(
        f"SELECT array_repeat({_MISSING_FEATURE_VALUE}, {len(_FEATURE_EXPRS)}), 0.5D, 1L"
    )
    forest = RandomForestRegressor(
        weightCol="examples",
        numTrees=10,
        maxDepth=4,
        minWeightFractionPerNode=0.002,
        featureSubsetStrategy="3",
        bootstrap=False,
        seed=0,
    )
    return forest.fit(
        grouped.union(prior).withColumn("features", array_to_vector("signals"))
    )


def forecast_day(requests: DataFrame, day: date) -> DataFrame:
    """Return ``forecast`` and ``actual`` request counts per edge location for each hour of ``day``.

    The forecast is the location's recent hourly level times a smooth daily seasonality, both fitted on
    data before ``day``. Each location's seasonality is shrunk toward the network-wide seasonality; the
    noisier its estimate, the stronger the shrinkage.
    """
    start = datetime.combine(day, time(), UTC)
    hour_expr = f"{time_bucket('timestamp', HOUR)} AS bucket"
    hourly = materialize(
        summarize(
            requests.filter("pop IS NOT NULL"), ["pop", hour_expr], actual="count(*)"
        )
    )
    history = with_columns(
        hourly.filter(f"bucket < {literal(start)}"),
        weight=f"pow(0.5, least(datediff({literal(day)}, {utc_date('bucket')}) / {HALF_LIFE_DAYS}, 100))",
    )
    seasonality = materialize(_fit_location_seasonality(history))
    pooled_coeffs, between_variance = _pool_seasonality(seasonality)
    # Each day has a distinct weight, so this counts each day once.
    ((weighted_days,),) = history.selectExpr("sum(DISTINCT weight)").collect()

    local_weight = f"coalesce(try_divide({literal(between_variance)}, {literal(between_variance)} + noise), 0)"
    seasonal_expr = " + ".join(
        f"({literal(pooled_coeffs[name])} + {local_weight} * ({name} - {literal(pooled_coeffs[name])})) * {term}"
        for name, term in _FOURIER_TERMS.items()
    )
    start_epoch = int(start.timestamp())
    buckets_expr = f"explode(transform(sequence(0, 23), h -> timestamp_seconds({start_epoch} + h * {HOUR}L))) AS bucket"
    level_expr = f"volume / 24 / double({literal(weighted_days)})"
    forecast_expr = f"{level_expr} * greatest(1 + {seasonal_expr}, 0) AS forecast"
    forecasts = seasonality.selectExpr("*", buckets_expr).selectExpr(
        "pop", "bucket", forecast_expr
    )
    combined = union_all(
        [forecasts, hourly.filter(f"{utc_date('bucket')} = {literal(day)}")]
    )
    comparison = summarize(
        combined,
        ["pop", "bucket"],
        actual="coalesce(sum(actual), 0)",
        forecast="max(forecast)",
    )
    return comparison.filter("forecast IS NOT NULL")


def _fit_location_seasonality(history: DataFrame) -> DataFrame:
    """Estimate each location's weighted ``volume``, normalized Fourier coefficients and their error variance."""
    seasonality = summarize(
        history,
        ["pop"],
        volume="sum(weight * actual)",
        squares="sum(pow(weight * actual, 2))",
        **{
            name: f"2 * sum(weight * actual * {term}) / sum(weight * actual)"
            for name, term in _FOURIER_TERMS.items()
        },
    )
    return with_columns(seasonality, noise="2 * squares / pow(volume, 2)")


def _pool_seasonality(seasonality: DataFrame) -> tuple[dict[str, float], float]:
    """Return the pooled Fourier coefficients and their between-location variance in excess of noise."""

    def weighted_avg(expr: str) -> str:
        return f"coalesce(sum(volume * {expr}) / sum(volume), 0)"

    var_sum = " + ".join(
        f"{weighted_avg(f'pow({name}, 2)')} - pow({weighted_avg(name)}, 2)"
        for name in _FOURIER_TERMS
    )
    between_var = (
        f"greatest(({var_sum}) / {len(_FOURIER_TERMS)} - {weighted_avg('noise')}, 0)"
    )
    ((*coeffs, between_var),) = seasonality.selectExpr(
        *map(weighted_avg, _FOURIER_TERMS), between_var
    ).collect()
    return dict(zip(_FOURIER_TERMS, coeffs)), between_var


def cdn_stall_predictor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a next-request stall model on playback before ``cutoff`` and score requests from ``cutoff`` onward."""
    examples = materialize(
        build_stall_examples(
            read_player_log(Logs(spark, data_dir), *PLAYER_STATE_COLUMNS)
        )
    )
    trained_model = train_stall_model(examples.filter(f"next_time < {literal(cutoff)}"))
    model = save_and_reload_model(
        Warehouse(spark, output_dir), "cdn_stalls", trained_model
    )
    holdout = examples.filter(f"timestamp >= {literal(cutoff)}").withColumn(
        "features", array_to_vector("signals")
    )
    score_expr = "least(greatest(prediction, 0), 1) AS score"
    return model.transform(holdout).selectExpr(
        "record_id", "cmcd_session_id", "next_stalled", score_expr
    )


def cdn_traffic_forecast(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_FORECAST_DAY
) -> DataFrame:
    """Forecast a day's hourly requests at each edge location, for capacity planning."""
    return forecast_day(Logs(spark, data_dir).rows(CDN, "pop"), day)
