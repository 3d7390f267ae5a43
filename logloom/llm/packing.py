"""Packs tokenized documents into training sequences, splitting only those that exceed the context window."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_text_blocks,
)
from logloom.llm.packing_plan import PackingPlan, plan_windows
from logloom.llm.tokens import Encoder
from logloom.operators.frames import summarize, with_columns
from logloom.storage.folders import Folder, materialize

CONTEXT_WINDOW = 2048

# Lengths are rounded up into this many size bins for planning, which adds half a bin of padding per piece on average.
_NUM_SIZE_BINS = 256
_NUM_SHARDS = 256


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return one row per piece: the ``tokenize_and_split`` columns plus its ``sequence_id`` and ``offset``."""
    return pack_pieces(
        tokenize_and_split(documents, tokenizer_file, end_id, window), window
    )


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, end_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into full windows and a remainder.

    Each piece has a ``doc_id``, its token offset in the document (``start``), its ``length``, the document's token
    count (``doc_tokens``), and its ``ids`` encoded as little-endian uint32. A null or empty text yields only
    ``end_id``. Every row is treated as a document, even with a null or duplicate id, and a very long one simply
    yields many pieces. Extra columns are ignored, and empty input returns no rows.
    """
    directory, _, filename = tokenizer_file.rpartition("/")
    definition = Folder(documents.sparkSession, directory or ".").read_text(filename)
    return documents.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        partial(_tokenize, definition=definition, end_id=end_id, window=window),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, window: int = CONTEXT_WINDOW) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it. ``length`` must be between 1 and ``window``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Only the length histogram is collected to
    the driver. The resulting plan maps the n-th piece of each size to a sequence, so pieces only need to be
    ranked. Their other columns are materialized and shuffled only once. Pieces of the same size are ranked based on
    their position in the input partitions, so repartitioning the input may swap their assignments.
    """
    num_bins = min(window, _NUM_SIZE_BINS)
    size_bin_expr = f"IF(length BETWEEN 1 AND {window}, (length * {num_bins} + {window - 1}) div {window}, NULL)"
    indexed_df = materialize(
        pieces.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS piece",
            f"{size_bin_expr} AS size",
            "monotonically_increasing_id() AS number",
        ),
        compression="zstd",
    )
    sharded_df = indexed_df.selectExpr(
        "number",
        "size",
        "piece.length",
        f"pmod(xxhash64(number), {_NUM_SHARDS}) AS shard",
    )
    counts_df = materialize(summarize(sharded_df, ["size", "shard"], n="count(*)"))
    histogram = np.zeros(num_bins + 1, np.int64)
    for row in summarize(counts_df, ["size"], n="sum(n)").collect():
        if row["size"] is None:
            raise ValueError(f"{row['n']} pieces have no length from 1 to {window}")
        histogram[row["size"]] = row["n"]

    shard_offsets_df = counts_df.selectExpr(
        "size", "shard", "sum(n) OVER (PARTITION BY size ORDER BY shard) - n AS earlier"
    )
    slots_df = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_windows(histogram))
    )
    ranked_df = with_columns(
        sharded_df.join(shard_offsets_df, ["size", "shard"]),
        rank="earlier + row_number() OVER (PARTITION BY size, shard ORDER BY number) - 1",
    )
    # Safe to broadcast: the slot table is bounded by the number of size bins, regardless of the number of pieces.
    assigned_df = ranked_df.join(F.broadcast(slots_df), "size").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assigned_df = assigned_df.selectExpr(
        "number",
        "length",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
    )
    offsets_df = assigned_df.selectExpr(
        "number",
        "sequence_id",
        "sum(length) OVER (PARTITION BY sequence_id ORDER BY number) - length AS offset",
    )
    return indexed_df.join(offsets_df, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per ``sequence_id``, with its ``ids`` and piece ``lengths``.

    The ids are padded to ``window`` tokens, unless the token count is a power of two.
    """
    grouped_df = summarize(
        packed_df,
        ["sequence_id"],
        pieces="sort_array(collect_list(struct(offset, length, ids)))",
    )
    concat_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    pad_literal = f"X'{pad_id.to_bytes(4, 'little').hex()}'"
    sequences_df = grouped_df.selectExpr(
        "sequence_id", f"{concat_expr} AS ids", "pieces.length AS lengths"
    )
    return with_columns(
        sequences_df,
        ids=f"IF(bit_count(length(ids)) = 1, ids, rpad(ids, {4 * window}, {pad_literal}))",
    )


def _build_slot_table(plan: PackingPlan) -> pa.Table:
    """Map each size's rank ranges to runs of sequences with the same layout, at ``each`` pieces per sequence."""
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for sizes, num_sequences in plan:
        for size, per_sequence in Counter(sizes).items():
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + per_sequence * num_sequences,
                    per_sequence,
                    next_sequence_id,
                )
            )
            next_rank[size] += per_sequence * num_sequences
        next_sequence_id += num_sequences
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return pa.table(
        list(columns),
        names=["size", "first_rank", "end_rank", "each", "first_sequence"],
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, window: int
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition)
    for block in iter_text_blocks(batches, 2**22):
        encoded = encoder.encode(block["text"])
        doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
        token_ids = np.insert(
            encoded.values.to_numpy(), doc_offsets[1:], end_id
        ).astype("<u4", copy=False)
        doc_tokens = np.diff(doc_offsets) + 1
        num_pieces = -(-doc_tokens // window)
        doc_indices = np.repeat(np.arange(block.num_rows), num_pieces)
        starts = window * concat_ranges(0, num_pieces)
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": binary_array(token_ids, 4 * lengths_to_offsets(lengths)),
            }
        )
