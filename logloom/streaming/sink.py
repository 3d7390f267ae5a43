"""Helpers for writing streams to warehouse tables."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logloom.storage.folders import Folder
from logloom.storage.tables import Load, Warehouse

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_CHECKPOINTS_DIR = "_checkpoints"
_QUERY_START_LOCK = threading.Lock()


def stream_names(warehouse: Warehouse) -> list[str]:
    """Return the names of the queries that have a checkpoint in the warehouse."""
    return Folder(warehouse.spark, warehouse.path).names(_CHECKPOINTS_DIR)


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Load], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and checkpoints to the warehouse.

    Spark retries an interrupted batch. The retry gets the same ``Load``, so tables that have
    already committed it skip the write.
    """
    checkpoint = Folder(warehouse.spark, f"{warehouse.path}/{_CHECKPOINTS_DIR}/{name}")

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch ids restart at 0 with a new checkpoint; the new query id prevents collisions with earlier loads.
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        process_batch(batch, Load(f"{name}/{query_id}", batch_id))

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.path
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(handle_batch).start()


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily override shuffle partitions so that a query started in this block has ``count`` state partitions.

    Each partition costs a task and a file per batch, so thousands of partitions are slow for a small state store.
    """
    with _QUERY_START_LOCK:
        previous_value = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, count)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, previous_value)
