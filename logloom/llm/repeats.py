"""Removes long duplicate substrings from a corpus by comparing adjacent entries of a suffix array.

The suffix order comes from a prefix-free parse (see ``prefix_free``). Suffixes that begin with the same passage
start in phrases with the same closing trigger, so the suffix array splits into independent partitions, one per
trigger, which Spark distributes across tasks. Triggers that occur only once cannot produce duplicates and are
skipped. Very frequent triggers are sharded, and the distinct substrings of their shards are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from logloom.llm.arrays import TextBuffer, iter_group_blocks, iter_text_blocks
from logloom.llm.corpus import (
    ROW_KEY,
    materialize_and_clean_shuffle,
    select_with_row_key,
)
from logloom.llm.groups import with_group_aggregates
from logloom.llm.prefix_free import (
    NGRAM_BYTES,
    find_phrases,
    sorted_suffixes,
    trigger_hashes,
    trigger_width,
)
from logloom.operators.frames import summarize, with_columns

MIN_BYTES = 200
PHRASES_PER_SHARD = 2048

Batches = Iterator[pa.RecordBatch]


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    phrases_per_shard: int = PHRASES_PER_SHARD,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including the first, those within the same
    document, and overlapping ones. Substrings never cross document boundaries.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (the maximal byte ranges, as
    [``start``, ``end``)) and ``kept`` (the remaining bytes; a removal may split a multi-byte character). Null text
    is treated as empty. Ids may be null or duplicated, and duplicate rows count as ordinary duplicates. A very long
    text is parsed in full by a single task. Extra columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 2 * NGRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * NGRAM_BYTES}")
    texts_df = select_with_row_key(documents, "bigint(doc_id) AS doc_id", "text")
    triggers_df = materialize_and_clean_shuffle(
        _find_repeated_triggers(texts_df, min_bytes, phrases_per_shard)
    )
    # Both joins below use the same texts_df, so Spark shuffles it once and reuses the exchange.
    phrases_df = texts_df.join(triggers_df, ROW_KEY).mapInArrow(
        partial(_extract_phrases, depth=min_bytes),
        "_id bigint, _hash bigint, start bigint, trigger bigint, shards bigint, excerpt binary",
    )
    salted_df = with_columns(
        phrases_df, part="xxhash64(trigger, pmod(xxhash64(_hash, start), shards))"
    ).drop("trigger")
    candidates_df = (
        salted_df.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(
            partial(_compare_adjacent_suffixes, depth=min_bytes),
            "_id bigint, _hash bigint, start bigint, end bigint, digest binary",
        )
    )
    # Each shard emits a digest at most once. Rows with a null digest are confirmed duplicates and pass through.
    counted_df = with_columns(
        candidates_df,
        seen="count(*) OVER (PARTITION BY digest, IF(digest IS NULL, _hash, 0))",
    )
    ranges_df = summarize(
        counted_df.filter("digest IS NULL OR seen > 1"),
        ROW_KEY,
        covered="collect_set(struct(start, end))",
    )
    return texts_df.join(ranges_df, ROW_KEY, "left").mapInArrow(
        _remove_covered_ranges,
        "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary",
    )


def _find_repeated_triggers(
    texts_df: DataFrame, depth: int, phrases_per_shard: int
) -> DataFrame:
    """Return each document's ``triggers`` that close multiple phrases in the corpus, with their shard counts."""
    trigger_counts_df = texts_df.mapInArrow(
        partial(_emit_triggers, depth=depth),
        "_id bigint, _hash bigint, trigger bigint, n bigint",
    )
    repeated_df = with_group_aggregates(
        trigger_counts_df, ["trigger"], "_hash", having="uses > 1", uses="sum(n)"
    )
    shards_expr = f"ceil(uses / {phrases_per_shard}) AS shards"
    return summarize(
        repeated_df, ROW_KEY, triggers=f"collect_set(struct(trigger, {shards_expr}))"
    )


def _emit_triggers(batches: Batches, depth: int) -> Batches:
    for block in iter_text_blocks(batches):
        texts = TextBuffer.of(block["text"])
        text_indices, _, triggers = find_phrases(texts, depth)
        occurrences = pa.table(
            {
                "owner": text_indices,
                "trigger": trigger_hashes(texts, triggers, trigger_width(depth)),
            }
        )
        for counts in (
            occurrences.group_by(occurrences.column_names, use_threads=False)
            .aggregate([([], "count_all")])
            .to_batches()
        ):
            keys = block.select(ROW_KEY).take(counts["owner"])
            yield keys.append_column("trigger", counts["trigger"]).append_column(
                "n", counts["count_all"]
            )


def _extract_phrases(batches: Batches, depth: int) -> Batches:
    """Yield each phrase closed by a repeated trigger, extended to cover the substrings that start in it."""
    for block in iter_text_blocks(batches):
        texts = TextBuffer.of(block["text"], 2 * depth)
        text_indices, starts, triggers = find_phrases(texts, depth)
        hashes = trigger_hashes(texts, triggers, trigger_width(depth))
        repeated_triggers = block["triggers"].flatten()
        repeated_hashes, first_indices = np.unique(
            repeated_triggers.field("trigger").to_numpy(), return_index=True
        )
        lookup_indices = np.minimum(
            np.searchsorted(repeated_hashes, hashes), len(repeated_hashes) - 1
        )
        ends = np.minimum(triggers - 1 + depth, texts.offsets[text_indices + 1])
        matches = np.flatnonzero(repeated_hashes[lookup_indices] == hashes)
        # Split the output into batches: periodic text has a phrase per period, so one block can yield many.
        for selected in np.array_split(matches, len(matches) * depth // 2**21 + 1):
            excerpts = texts.excerpts(starts[selected], ends[selected])
            outer_indices = _select_outer_excerpts(
                excerpts, starts[selected] // depth + text_indices[selected]
            )
            selected = selected[outer_indices]
            yield pa.record_batch(
                {
                    **{
                        name: block[name].take(text_indices[selected])
                        for name in ROW_KEY
                    },
                    "start": starts[selected] - texts.offsets[text_indices[selected]],
                    "trigger": hashes[selected],
                    "shards": repeated_triggers.field("shards").take(
                        first_indices[lookup_indices[selected]]
                    ),
                    "excerpt": excerpts.take(outer_indices),
                }
            )


def _select_outer_excerpts(
    excerpts: pa.Array, position_buckets: np.ndarray
) -> np.ndarray:
    """Return the indices of the first and last occurrence of each excerpt per position bucket.

    These two are enough to detect the duplicate and cover the occurrences between them.
    """
    group_keys = (
        excerpts.dictionary_encode().indices.to_numpy().astype(np.int64) << 32
        | position_buckets
    )
    first_indices, reverse_indices = (
        np.unique(keys, return_index=True)[1] for keys in (group_keys, group_keys[::-1])
    )
    return np.union1d(first_indices, len(group_keys) - 1 - reverse_indices)


def _compare_adjacent_suffixes(batches: Batches, depth: int) -> Batches:
    """Yield duplicate byte ranges and, for sharded triggers, one location and digest per distinct substring."""
    for block in iter_group_blocks(batches, "part"):
        encoded = block["excerpt"].dictionary_encode()
        texts = TextBuffer.of(encoded.dictionary, 2 * depth)
        excerpt_ids = encoded.indices.to_numpy()
        _, first_rows, counts = np.unique(
            excerpt_ids, return_index=True, return_counts=True
        )
        is_sharded = block["shards"].to_numpy()[first_rows] > 1
        # Substrings that start in the same phrase all overlap, so the duplicated ones cover a single range.
        min_offsets = np.full(len(counts), depth)
        max_offsets = np.full(len(counts), -1)
        digest_positions = []
        for text_indices, offsets, matches_previous in sorted_suffixes(texts, depth):
            is_duplicate = (
                matches_previous
                | np.roll(matches_previous, -1)
                | (counts[text_indices] > 1)
            )
            np.minimum.at(
                min_offsets, text_indices[is_duplicate], offsets[is_duplicate]
            )
            np.maximum.at(
                max_offsets, text_indices[is_duplicate], offsets[is_duplicate]
            )
            digest_positions.append(
                (texts.offsets[text_indices] + offsets)[
                    is_sharded[text_indices] & ~matches_previous
                ]
            )

        rows = np.flatnonzero(max_offsets[excerpt_ids] >= 0)
        yield _to_document_ranges(
            block,
            rows,
            min_offsets[excerpt_ids[rows]],
            max_offsets[excerpt_ids[rows]] + depth,
            [None] * len(rows),
        )
        positions, data = np.concatenate(digest_positions), texts.data.tobytes()
        text_indices = texts.owners(positions)
        offsets = positions - texts.offsets[text_indices]
        digests = [
            xxhash.xxh3_128_digest(data[position : position + depth])
            for position in positions.tolist()
        ]
        yield _to_document_ranges(
            block, first_rows[text_indices], offsets, offsets + depth, digests
        )


def _to_document_ranges(
    block: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    digests: list,
) -> pa.RecordBatch:
    """Convert ranges relative to the excerpts of ``rows`` into document-relative ranges."""
    excerpt_starts = block["start"].to_numpy()[rows]
    keys = {name: block[name].take(rows) for name in ROW_KEY}
    return pa.record_batch(
        {
            **keys,
            "start": excerpt_starts + starts,
            "end": excerpt_starts + ends,
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _remove_covered_ranges(batches: Batches) -> Batches:
    range_list_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for block in iter_text_blocks(batches):
        texts = block["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        merged_ranges = [
            _merge_ranges(ranges.values) if ranges.is_valid else []
            for ranges in block["covered"]
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(merged_ranges, range_list_type),
                "kept": pa.array(
                    map(_delete_byte_ranges, texts, merged_ranges), pa.binary()
                ),
            }
        )


def _merge_ranges(ranges: pa.StructArray) -> list[tuple[int, int]]:
    starts, ends = (np.sort(ranges.field(name).to_numpy()) for name in ("start", "end"))
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )


def _delete_byte_ranges(text: bytes, ranges: list[tuple[int, int]]) -> bytes:
    boundaries = [
        0,
        *(offset for byte_range in ranges for offset in byte_range),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
