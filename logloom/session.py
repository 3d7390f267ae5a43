"""Build Spark sessions for log jobs and run Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

T = TypeVar("T")

# Exceptions raised by an action when its Spark job fails.
JOB_FAILURES = (PySparkException, Py4JJavaError)

# Without this, Spark's variant parser rejects JSON objects with duplicate keys.
ALLOW_DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

SPARK_CONF = {
    ALLOW_DUPLICATE_JSON_KEYS: "true",
    "spark.sql.session.timeZone": "UTC",
    # The default encoding, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Loading all feeds generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation, each stream and cached plan gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Logs compress so well that a default 1 MB partition takes one task seconds to parse while other cores sit idle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended ``SPARK_CONF``, extended or overridden by ``extra_conf``."""
    builder = SparkSession.builder.appName("logloom").config(
        map={**SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    actions = list(actions)
    if len(actions) == 1:
        return [actions[0]()]

    def run_in_session(action: Callable[[], T]) -> T:
        # A new thread has no active session. Spark would cache plans under the default config, miss the cache when
        # looking them up under the session's config, and re-parse the input for every action.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), action)
            for action in actions
        ]
        return [future.result() for future in futures]
