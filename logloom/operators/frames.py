"""Common DataFrame helpers that take SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from logloom.functions.sql import identifier

# Target bytes of raw text per task. The parsed rows, which are stored in one block, take about twice as much.
# Twice the target is slightly more than a plain text file split, so such files are shuffled only if lines are short.
TEXT_BYTES_PER_TASK = 72 * 2**20
# Minimum size estimate for short or null text, since the parsed row still has a slot for every column.
_MIN_TEXT_BYTES = 512


def with_columns(frame: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns in one projection; all expressions resolve against the input columns."""
    return (
        frame.withColumns({name: F.expr(sql) for name, sql in columns.items()})
        if columns
        else frame
    )


def summarize(frame: DataFrame, by: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the expressions ``by`` and compute the named aggregate expressions."""
    aggregates = [
        F.expr(f"{sql} AS {identifier(name)}") for name, sql in measures.items()
    ]
    return frame.groupBy(*map(F.expr, by)).agg(*aggregates)


def evaluate_once(frame: DataFrame, name: str, sql: str) -> DataFrame:
    """Add a column that is computed exactly once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    repeat a parse for every reference. Wrapping the expression in a generator blocks the pushdown.
    """
    return frame.selectExpr("*", f"explode(array({sql})) AS {identifier(name)}")


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge schemas, keeping columns in order of first appearance. Raise ``TypeError`` on conflicting types."""
    merged: dict[str, StructField] = {}
    for schema in schemas:
        for field in schema:
            existing = merged.setdefault(field.name.lower(), field)
            types = existing.dataType.simpleString(), field.dataType.simpleString()
            if types[0] != types[1]:
                raise TypeError(
                    f"column {field.name!r} is both {types[0]} and {types[1]}"
                )
    return StructType(list(merged.values()))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Conflicting column types raise ``TypeError`` instead of being implicitly cast by Spark.
    """
    frames = list(frames)
    merge_schemas(frame.schema for frame in frames)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def spread(frame: DataFrame) -> DataFrame:
    """Repartition across all cores if there are fewer partitions than cores; otherwise avoid the shuffle."""
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(parallelism)
        if 0 < frame.rdd.getNumPartitions() < parallelism
        else frame
    )


def repartition_by_size(frame: DataFrame, text: str, key: str) -> DataFrame:
    """Repartition by the size of column ``text`` if a partition exceeds twice the target; otherwise use ``spread``.

    Spark splits files by compressed size and never within a row group, so a split can hold gigabytes of text and
    its actual size must be measured. Rows are hash-partitioned on ``key`` and ``text``, because round-robin
    partitioning would sort them.
    """
    size_expr = f"greatest(octet_length({identifier(text)}), {_MIN_TEXT_BYTES})"
    row_sizes = frame.selectExpr(
        "spark_partition_id() AS split", f"{size_expr} AS size"
    )
    partition_sizes = summarize(row_sizes, ["split"], size="sum(size)")
    ((total_bytes, max_bytes),) = partition_sizes.selectExpr(
        "sum(size)", "coalesce(max(size), 0)"
    ).collect()
    if max_bytes <= 2 * TEXT_BYTES_PER_TASK:
        return spread(frame)
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(
        parallelism * ceil(total_bytes / TEXT_BYTES_PER_TASK / parallelism),
        identifier(key),
        identifier(text),
    )


class MetricsCollector:
    """Collects summed metrics during an action, without an extra pass over the data."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, frame: DataFrame, **metrics: str) -> DataFrame:
        """Return ``frame`` with an observation that sums each of ``metrics``. Use one collector per DataFrame."""
        sums = (
            F.expr(f"sum({sql}) AS {identifier(name)}") for name, sql in metrics.items()
        )
        return frame.observe(self._observation, *sums)

    def __getitem__(self, name: str) -> int:
        # Spark reports no metrics if it found the input empty and skipped the observed plan node.
        has_metrics = self._observation._jo.getRow().size() > 0
        return (self._observation.get[name] or 0) if has_metrics else 0


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    if frame.is_cached:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
