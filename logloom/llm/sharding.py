"""Assign documents to shards of nearly equal byte size using range partitioning with size-weighted sampling.

A document's sort key is its text hash followed by its id hash, which gives a pseudorandom order with duplicates
adjacent. Oversized ranges are split at sampled key quantiles and then measured exactly, until every range can be
assigned to a single shard. The driver collects only the samples and one row per range. Both are bounded by the shard
count and ``_MAX_TASKS``, regardless of the number of documents.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count, groupby
from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logloom.functions.sql import identifier, literal
from logloom.llm.corpus import null_safe_hash
from logloom.operators.frames import summarize, with_columns
from logloom.storage.folders import materialize

# Per-record overhead in bytes, in addition to the text.
RECORD_OVERHEAD = 16
ROW_SIZE_SQL = f"bigint(coalesce(octet_length(text), 0)) + {RECORD_OVERHEAD}"

TOLERANCE = 0.01
BYTES_PER_TASK = 2**28

_HASH_BYTES = 8
_KEY_BYTES = 2 * _HASH_BYTES
_SPLITS_PER_BOUNDARY = 16
_SAMPLES_PER_SPLIT = 8
# Salt buckets fill unevenly, so each targets only a fraction of the size limit.
_SALTS_PER_LIMIT = 8
# Larger inputs increase task size instead of task count, which bounds driver memory and broadcast size.
_MAX_TASKS = 2**15


@dataclass(frozen=True)
class _SizeLimits:
    """Size targets and limits, in bytes.

    Attributes:
        share: Target size of a shard.
        task: Maximum size of a task.
        border: Maximum size of a range that crosses a shard boundary.
        group: Maximum size of a group of duplicate texts that crosses a shard boundary.
    """

    share: float
    task: float
    border: float
    group: float

    def parts(self, start: int, stats: Row) -> int:
        """Return the number of parts to split the range at byte offset ``start`` into, or 1 if it is within limits."""
        is_single_text = stats.least[:_HASH_BYTES] == stats.greatest[:_HASH_BYTES]
        boundaries = int((start + stats.bytes - 1) / self.share) - int(
            start / self.share
        )
        balance_parts = (
            _SPLITS_PER_BOUNDARY * boundaries
            if stats.bytes > (self.group if is_single_text else self.border)
            else 1
        )
        return max(
            1,
            balance_parts,
            ceil(2 * stats.bytes / self.task) if stats.bytes > self.task else 1,
        )


def shard_documents(
    documents: DataFrame,
    num_shards: int,
    columns: Sequence[str] = ("*",),
    seed: int = 0,
    tolerance: float = TOLERANCE,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Select the ``columns`` expressions and add a zero-based ``shard`` and a contiguous zero-based ``slot`` within it.

    Row size (``ROW_SIZE_SQL``) is the UTF-8 length of the text plus a fixed overhead. Each shard deviates from the mean
    shard size by at most ``tolerance`` times that mean or the largest row size, whichever is greater. Very long texts
    are never split and may leave shards empty. Duplicate texts stay in one shard unless their total size exceeds that
    margin. The result depends on ``seed`` but not on input partitioning, except for the order of rows with the same id
    and text.

    Null text is treated as empty. Ids may be null or duplicated, and each duplicate row gets its own slot. Existing
    ``shard`` or ``slot`` columns are replaced. Empty input returns no rows.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("there must be at least one shard, and some tolerance")
    hashes = (
        f"xxhash64({seed}, coalesce(text, ''))",
        null_safe_hash(str(seed), "doc_id"),
    )
    key = " || ".join(
        f"unhex(lpad(hex({hash_sql}), {2 * _HASH_BYTES}, '0'))" for hash_sql in hashes
    )
    keyed = documents.selectExpr(
        f"struct({', '.join(columns)}) AS row",
        f"{key} AS key",
        f"{ROW_SIZE_SQL} AS size",
    )
    df = materialize(with_columns(keyed, n="monotonically_increasing_id()"))
    ((total_bytes, max_row_bytes),) = df.selectExpr(
        "coalesce(sum(size), 1)", "coalesce(max(size), 1)"
    ).collect()
    margin = tolerance * total_bytes / num_shards
    limits = _SizeLimits(
        total_bytes / num_shards,
        max(bytes_per_task, total_bytes / _MAX_TASKS),
        margin,
        max(margin, max_row_bytes),
    )
    bounds, salt_counts = _compute_range_bounds(
        materialize(summarize(df, ["key"], size="sum(size)")), limits
    )

    salt_lookup = _create_broadcast_table(
        df.sparkSession, salt_counts.items(), "range", "salts"
    )
    salted = with_columns(
        _with_range_id(df, bounds).join(salt_lookup, "range", "left"),
        salt="pmod(xxhash64(n), coalesce(salts, 1))",
    )
    buckets = sorted(
        summarize(
            salted, ["range", "salt"], bytes="sum(size)", rows="count(*)"
        ).collect()
    )
    assignments = _create_broadcast_table(
        df.sparkSession,
        _assign_ranges_to_shards(buckets, num_shards, total_bytes),
        "range",
        "salt",
        "shard",
        "first_slot",
    )
    # Without an explicit count, Spark would coalesce partitions by compressed size and regroup the duplicates.
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, ceil(total_bytes / limits.task)
    )
    assigned = salted.join(assignments, ["range", "salt"]).repartitionByRange(
        num_partitions, "range", "salt"
    )
    slot = (
        "first_slot + row_number() OVER (PARTITION BY range, salt ORDER BY key, n) - 1"
    )
    output_columns = (
        name
        for name in df.select("row.*").columns
        if name.lower() not in ("shard", "slot")
    )
    return assigned.selectExpr(
        *(f"row.{identifier(name)}" for name in output_columns),
        "int(shard) AS shard",
        f"{slot} AS slot",
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write ``shard_documents`` output to a new folder, in ``shard=<n>`` partitions with consecutive slots per file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _compute_range_bounds(
    keys: DataFrame, limits: _SizeLimits
) -> tuple[list[int], dict[int, int]]:
    """Return lower bounds of all ranges but the first, and salt counts by range id for oversized single-key ranges."""
    bounds: list[int] = []
    for iteration in count():
        ranged = _with_range_id(keys, bounds)
        stats_df = summarize(
            ranged, ["range"], bytes="sum(size)", least="min(key)", greatest="max(key)"
        )
        ranges = sorted(stats_df.collect())
        starts = accumulate((stats.bytes for stats in ranges), initial=0)
        oversized = [
            (stats, parts)
            for stats, start in zip(ranges, starts)
            if (parts := limits.parts(start, stats)) > 1
        ]
        splittable = {
            stats.range: (stats, parts)
            for stats, parts in oversized
            if stats.least != stats.greatest
        }
        if not splittable:
            bytes_per_salt = min(limits.border, limits.task) / _SALTS_PER_LIMIT
            return bounds, {
                stats.range: ceil(stats.bytes / bytes_per_salt)
                for stats, _ in oversized
            }

        # Sample about one key per `step` bytes, and weight it by the larger of `step` and its own size.
        steps = (
            (range_id, ceil(stats.bytes / parts / _SAMPLES_PER_SPLIT))
            for range_id, (stats, parts) in splittable.items()
        )
        with_steps = ranged.join(
            _create_broadcast_table(keys.sparkSession, steps, "range", "step"), "range"
        )
        sampled = with_steps.filter(f"pmod(xxhash64({iteration}, key), step) < size")
        weighted = sampled.selectExpr("range", "key", "greatest(size, step) AS weight")
        for range_id, samples in groupby(
            sorted(weighted.collect()), lambda row: row.range
        ):
            bounds.extend(_quantile_split_points(list(samples), *splittable[range_id]))
        bounds = sorted(set(bounds) - {256**_KEY_BYTES})


def _quantile_split_points(
    samples: Sequence[Row], stats: Row, parts: int
) -> Iterator[int]:
    """Yield split points before and after each quantile to isolate hot keys.

    Duplicate texts are split only when their range contains no other text.
    """
    granularity = (
        1
        if stats.least[:_HASH_BYTES] == stats.greatest[:_HASH_BYTES]
        else 256**_HASH_BYTES
    )
    cum_weights = list(accumulate(sample.weight for sample in samples))
    for part in range(1, parts):
        split = (
            int.from_bytes(
                samples[bisect_right(cum_weights, cum_weights[-1] * part // parts)].key
            )
            // granularity
            * granularity
        )
        yield from (split, split + granularity)


def _with_range_id(df: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Add ``range``, the number of bounds less than or equal to the row's key, using binary search."""
    bounds_hex = "".join(bound.to_bytes(_KEY_BYTES).hex() for bound in bounds)
    steps = ", ".join(
        str(2**power) for power in range(len(bounds).bit_length(), -1, -1)
    )
    bound_sql = (
        f"substr(X'{bounds_hex}', (at + step - 1) * {_KEY_BYTES} + 1, {_KEY_BYTES})"
    )
    advance_sql = (
        f"if(at + step <= {len(bounds)} AND {bound_sql} <= key, at + step, at)"
    )
    # Keep the result non-nullable, or a join on it would repeat the whole search in an inferred null filter.
    return with_columns(
        df,
        range=f"coalesce(aggregate(array({steps}), 0, (at, step) -> {advance_sql}), 0)",
    )


def _assign_ranges_to_shards(
    buckets: Iterable[Row], num_shards: int, total_bytes: int
) -> Iterator[tuple[int, ...]]:
    """Yield ``(range, salt, shard, first_slot)``, appending each bucket to the shard containing its byte midpoint."""
    row_counts, start = Counter(), 0
    for bucket in buckets:
        shard = (2 * start + bucket.bytes) * num_shards // (2 * total_bytes)
        yield bucket.range, bucket.salt, shard, row_counts[shard]
        row_counts[shard] += bucket.rows
        start += bucket.bytes


def _create_broadcast_table(
    spark: SparkSession, rows: Iterable[Sequence[int]], *columns: str
) -> DataFrame:
    """Create a broadcast table from integer rows on the driver (at most one row per range and salt)."""
    df = spark.sql(
        f"SELECT explode(from_json({literal(json.dumps(list(rows)))}, 'array<array<bigint>>')) AS row"
    )
    return F.broadcast(
        df.selectExpr(
            *(f"row[{index}] AS {name}" for index, name in enumerate(columns))
        )
    )
