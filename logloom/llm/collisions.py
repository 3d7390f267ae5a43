"""Find records (holders) that share a hashed key, when each has many keys and nearly all keys are unique.

One row per key would be larger than the source text. Instead, each task packs its keys into one row per
bucket, and the task that receives a bucket drops the unique keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.arrays import TextBuffer, binary_array, iter_group_blocks, is_new
from logloom.llm.corpus import materialize_and_clean_shuffle
from logloom.llm.groups import with_group_aggregates

PACKET_SCHEMA = "route bigint, keys binary, holders binary"

_SHARED_KEYS_SCHEMA = "holder bigint, leader bigint, uses bigint, n_keys bigint"

_KEYS_PER_BUCKET = 1_000_000
_KEYS_PER_FLUSH = 500_000

# A key that exceeds this frequency in one flush is a hot key and could skew its bucket. Its holders go through
# a salted join instead. The bucket receives only the marker, which tells it to forward the key's other holders.
_MAX_KEY_FREQUENCY = 7
_MARKER = -1


def bucket_count(spark: SparkSession, expected_keys: int) -> int:
    """Return a multiple of the shuffle partition count large enough for each bucket to fit in task memory."""
    n_partitions = _shuffle_partitions(spark)
    return (expected_keys // (_KEYS_PER_BUCKET * n_partitions) + 1) * n_partitions


def pack_keys(
    entries: Iterable[tuple[np.ndarray, np.ndarray]],
    buckets: int,
    holder_bytes: int = 8,
) -> Iterator[pa.RecordBatch]:
    """Pack arrays of uniformly distributed uint64 keys and their holder ids into ``PACKET_SCHEMA`` batches.

    Holder ids must be non-negative and fit in a signed integer of ``holder_bytes`` bytes.
    A retried task must produce its entries in the same order so that routing is deterministic.
    """
    buffer, n_buffered = [], 0
    for keys, holders in entries:
        buffer.append((keys, holders))
        n_buffered += len(keys)
        if n_buffered >= _KEYS_PER_FLUSH:
            yield _build_packets(
                *map(np.concatenate, zip(*buffer)), buckets, holder_bytes
            )
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_packets(*map(np.concatenate, zip(*buffer)), buckets, holder_bytes)


def find_shared_keys(packets: DataFrame, between_holders: bool = True) -> DataFrame:
    """Count shared keys (``n_keys``) by ``holder``, key frequency (``uses``) and the key's lowest holder (``leader``).

    Only keys that occur more than once are counted; with ``between_holders`` they must also span multiple holders.
    Counts are partial, so the same combination may appear in several rows. Keys are compared by bucket plus
    32 more bits, giving a false positive rate of about 1 in 5,000. For hot keys, ``uses`` is rounded up to a
    power of two, so a large group that shares many keys produces only a few rows per member.
    """
    n_partitions = _shuffle_partitions(packets.sparkSession)
    match_keys = partial(_match_keys, between_holders=between_holders)
    matches = materialize_and_clean_shuffle(
        packets.repartitionById(
            n_partitions,
            F.expr(f"int((route % {2**32} + route div {2**32}) % {n_partitions})"),
        )
        .sortWithinPartitions("route")
        .mapInArrow(
            match_keys,
            f"{_SHARED_KEYS_SCHEMA}, frequent_key bigint, detour bigint, holders array<bigint>",
        )
    )
    hot_keys = with_group_aggregates(
        matches.filter("frequent_key IS NOT NULL").select(
            "frequent_key", "detour", "holders"
        ),
        ["frequent_key"],
        "detour",
        having="leader != last" if between_holders else "true",
        leader="min(array_min(holders))",
        last="max(array_max(holders))",
        uses="shiftleft(1L, length(bin(sum(size(holders)))))",
    )
    hot_key_counts = (
        hot_keys.repartition(F.expr("if(detour = 0, frequent_key, detour)"))
        .sortWithinPartitions("detour")
        .mapInArrow(_count_frequent_keys, _SHARED_KEYS_SCHEMA)
    )
    return (
        matches.filter("frequent_key IS NULL")
        .select(hot_key_counts.columns)
        .union(hot_key_counts)
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _build_packets(
    keys: np.ndarray, holders: np.ndarray, buckets: int, holder_bytes: int
) -> pa.RecordBatch:
    distinct_keys, inverse, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    hot_keys = distinct_keys[counts > _MAX_KEY_FREQUENCY]
    # The low 32 bits of a route hold the bucket. The high 32 bits hold a per-flush salt for hot keys.
    salt = (int(distinct_keys.sum()) % 2**30 + 1) << 32
    salts = np.concatenate(
        [
            np.where(counts[inverse] > _MAX_KEY_FREQUENCY, salt, 0),
            np.zeros(len(hot_keys), np.int64),
        ]
    )
    keys = np.concatenate([keys, hot_keys])
    holders = np.concatenate([holders, np.full(len(hot_keys), _MARKER)])
    routes = salts + (keys >> 32).astype(np.int64) % buckets

    order = np.argsort(routes, kind="stable")
    bounds = np.append(np.flatnonzero(is_new(routes[order])), len(order))
    packed_holders = (
        holders[order]
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)[:, :holder_bytes]
        .flatten()
    )
    return pa.record_batch(
        {
            "route": routes[order[bounds[:-1]]],
            "keys": binary_array(keys[order].astype("<u4"), 4 * bounds),
            "holders": binary_array(packed_holders, holder_bytes * bounds),
        }
    )


def _unpack_duplicate_entries(
    packets: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the potentially duplicated keys in sorted order, with their holders and salts (0 if unsalted)."""
    packed_keys = TextBuffer.of(packets["keys"], 0)
    routes = packets["route"].to_numpy()
    sizes = np.diff(packed_keys.offsets) // 4
    keys = np.repeat(routes << 32, sizes) | packed_keys.data.view("<u4")
    salts = np.repeat((routes >> 32).astype(np.int32), sizes)
    order = np.argsort(keys)
    is_group_start = is_new(keys[order])
    order = order[~(is_group_start & np.roll(is_group_start, -1)) | (salts[order] > 0)]

    packed_holders = TextBuffer.of(packets["holders"])
    holder_bytes = int(packed_holders.offsets[-1]) // len(keys)
    unused_bits = 64 - 8 * holder_bytes
    return (
        keys[order],
        (packed_holders.octets()[order * holder_bytes] << unused_bits).view(np.int64)
        >> unused_bits,
        salts[order],
    )


def _match_keys(
    batches: Iterator[pa.RecordBatch], between_holders: bool
) -> Iterator[pa.RecordBatch]:
    for block in iter_group_blocks(batches, "route"):
        keys, holders, salts = _unpack_duplicate_entries(block)
        starts = np.flatnonzero(is_new(keys))
        counts = np.diff(np.append(starts, len(keys)))
        min_holders = np.minimum.reduceat(holders, starts)
        max_holders = np.maximum.reduceat(holders, starts)
        is_hot = np.repeat(min_holders == _MARKER, counts) | (salts > 0)
        is_shared = (
            np.repeat((min_holders != max_holders) | (not between_holders), counts)
            & ~is_hot
        )
        is_hot &= holders != _MARKER
        shared_key_counts = _count_shared_keys(
            holders[is_shared],
            np.repeat(min_holders, counts)[is_shared],
            np.repeat(counts, counts)[is_shared],
        )
        hot_key_holders = (
            pa.table(
                {
                    "frequent_key": keys,
                    "detour": salts.astype(np.int64),
                    "holder": holders,
                }
            )
            .filter(is_hot)
            .group_by(["frequent_key", "detour"], use_threads=False)
            .aggregate([("holder", "list")])
            .rename_columns({"holder_list": "holders"})
        )
        yield from pa.concat_tables(
            [shared_key_counts, hot_key_holders], promote_options="default"
        ).to_batches()


def _count_frequent_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_stats = batch.select(["leader", "uses"]).take(
            batch["holders"].value_parent_indices()
        )
        yield from _count_shared_keys(
            batch["holders"].flatten(), key_stats["leader"], key_stats["uses"]
        ).to_batches()


def _count_shared_keys(
    holders: ArrayLike, min_holders: ArrayLike, frequencies: ArrayLike
) -> pa.Table:
    entries = pa.table({"holder": holders, "leader": min_holders, "uses": frequencies})
    counts = entries.group_by(entries.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "n_keys"})
