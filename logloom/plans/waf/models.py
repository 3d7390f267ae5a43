"""ML models trained on the WAF log: block classification and client segmentation."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from logloom.functions.sql import literal
from logloom.operators.frames import cached, summarize, with_columns
from logloom.operators.period import ALL_TIME, Period
from logloom.plans.logs import Logs
from logloom.plans.waf.threats import IS_BLOCKED
from logloom.session import run_concurrently
from logloom.storage.folders import materialize
from logloom.storage.models import save_and_reload_model
from logloom.storage.tables import Warehouse

# Default split between the training and scoring periods.
DEFAULT_CUTOFF = datetime(2024, 3, 2, tzinfo=UTC)

NUM_HASH_FEATURES = 2**16
# L2 regularization strength, in equivalent training rows. Its effect decreases as the training set grows.
PRIOR_STRENGTH = 2.0
MIN_SCORE = 1e-6

# Request attributes only. WAF decision fields are excluded to avoid label leakage.
_CATEGORICAL_FEATURES = {
    "address": "client_ip",
    "network": "substring_index(client_ip, '.', 3)",
    "country": "client_country_iso_code",
    "method": "request_method",
    "path": "request_path",
    "protocol": "http_request_protocol_version",
    "fingerprint": "waf_ja3_fingerprint",
}
_URL_TOKEN_PATTERN = literal(r"[a-z]+|[^a-z0-9]")

# Per-client clustering features, before standardization.
BEHAVIOUR_FEATURES = ("log1p(requests)", "log1p(paths)", "block_share", "get_share")


def with_request_features(log: DataFrame) -> DataFrame:
    """Add a ``features`` vector by hashing each request's categorical attributes, URL tokens and headers."""
    categoricals = ", ".join(
        f"concat_ws('=', '{name}', {expr})"
        for name, expr in _CATEGORICAL_FEATURES.items()
    )
    url = "lower(concat_ws('?', request_path, request_query_string))"
    headers = "transform(http_headers, h -> array(concat('has=', lower(h.key)), concat(lower(h.key), ':', h.value)))"
    tokens = f"""array_compact(concat(
        array({categoricals}), regexp_extract_all({url}, {_URL_TOKEN_PATTERN}, 0), coalesce(flatten({headers}), array())))"""
    hashing_tf = HashingTF(
        inputCol="_tokens",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    return hashing_tf.transform(with_columns(log, _tokens=tokens)).drop("_tokens")


def train_block_model(labelled_log: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts whether a request is blocked."""
    examples = with_request_features(labelled_log).selectExpr(
        f"double({IS_BLOCKED}) AS label", "features"
    )
    # Add one dummy example per class so the fit is well defined even if the log lacks either class.
    dummy_rows = labelled_log.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS label", "array('') AS _tokens"
    )
    prior = HashingTF(
        inputCol="_tokens", outputCol="features", numFeatures=NUM_HASH_FEATURES
    ).transform(dummy_rows)
    with cached(examples.union(prior.drop("_tokens"))) as training:
        reg_param = PRIOR_STRENGTH / training.count()
        return LogisticRegression(
            regParam=reg_param, standardization=False, maxIter=20
        ).fit(training)


def score_blocks(log: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``score``, the predicted block probability, clipped to ``[MIN_SCORE, 1 - MIN_SCORE]``."""
    scored = model.transform(with_request_features(log)).withColumn(
        "_odds", vector_to_array("probability")
    )
    return scored.selectExpr(
        *log.columns,
        f"least(greatest(_odds[1], {MIN_SCORE}D), 1 - {MIN_SCORE}D) AS score",
    )


def client_profiles(log: DataFrame) -> DataFrame:
    """Return each client's request count, distinct path count, and shares of blocked and GET requests."""
    return summarize(
        log.filter("client_ip IS NOT NULL"),
        ["client_ip"],
        requests="count(*)",
        paths="count(DISTINCT request_path)",
        block_share=f"count_if({IS_BLOCKED}) / count(*)",
        get_share="count_if(request_method = 'GET') / count(*)",
    )


def with_segments(
    profiles: DataFrame, num_segments: int = 5, num_restarts: int = 8
) -> DataFrame:
    """Add ``segment`` from the best of several k-means runs on the standardized ``BEHAVIOUR_FEATURES``."""
    profiles = materialize(profiles)
    moments = ", ".join(
        f"struct(avg({expr}) AS mean, stddev_pop({expr}) AS deviation)"
        for expr in BEHAVIOUR_FEATURES
    )
    ((feature_stats,),) = profiles.selectExpr(f"array({moments})").collect()
    scaled_exprs = [
        f"({expr} - {literal(stats.mean)}) / {literal(stats.deviation)}"
        for expr, stats in zip(BEHAVIOUR_FEATURES, feature_stats)
        if stats.deviation
    ]
    if not scaled_exprs:
        return with_columns(profiles, segment="0")
    scaled = with_columns(profiles, _point=f"array({', '.join(scaled_exprs)})")
    # Most clients share a feature vector with many others, so cluster the distinct vectors weighted by client count.
    weighted = summarize(scaled, ["_point"], clients="count(*)").withColumn(
        "features", array_to_vector("_point")
    )
    points = materialize(weighted)
    # With few points, the default two k-means|| initialization steps may find fewer than k centroids.
    params = {
        "k": num_segments,
        "weightCol": "clients",
        "predictionCol": "segment",
        "initSteps": num_segments,
    }
    runs = [
        partial(KMeans(maxIter=100, tol=1e-3, seed=seed, **params).fit, points)
        for seed in range(num_restarts)
    ]
    models = run_concurrently(profiles.sparkSession, runs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(
        scaled.withColumn("features", array_to_vector("_point"))
    ).drop("_point", "features")


def waf_block_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on WAF decisions before ``cutoff``, save the model, and score requests from ``cutoff`` onward."""
    labelled_log = (
        Logs(spark, data_dir).table("waf_log").filter("waf_action IS NOT NULL")
    )
    trained_model = train_block_model(
        labelled_log.filter(f"timestamp < {literal(cutoff)}")
    )
    model = save_and_reload_model(
        Warehouse(spark, output_dir), "waf_blocks", trained_model
    )
    scored = score_blocks(labelled_log.filter(f"timestamp >= {literal(cutoff)}"), model)
    return scored.selectExpr(
        "request_id", "timestamp", f"{IS_BLOCKED} AS blocked", "score"
    )


def waf_client_segments(
    spark: SparkSession, data_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Cluster clients into five behavioural segments to distinguish viewers, browsers and bots."""
    return with_segments(
        client_profiles(Logs(spark, data_dir, period).table("waf_log"))
    )
