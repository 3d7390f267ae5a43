"""Corpus-wide line deduplication by exact match and edit distance.

Exact duplicates of any length are reduced to their first occurrence. The distinct lines are then self-joined on
segment keys (see ``edit_distance``). Lines that share an index entry form a candidate group called a *cell*, and
only their texts are fetched and verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.sql import let, literal
from logloom.llm.arrays import iter_group_blocks, mix64, iter_runs, iter_text_blocks
from logloom.llm.collisions import (
    PACKET_SCHEMA,
    bucket_count,
    pack_keys,
    find_shared_keys,
)
from logloom.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    to_keyed_struct,
    select_with_row_key,
)
from logloom.llm.edit_distance import (
    bigram_sketches,
    segment_keys,
    within_edit_distance,
)
from logloom.llm.groups import bitmap_inner_join, assign_tiles, with_group_aggregates
from logloom.operators.frames import evaluate_once, summarize, with_columns
from logloom.storage.folders import materialize, materialize_with_count

MAX_EDITS = 2
# Minimum line length at which the full edit distance threshold applies.
MIN_CHARS = 20
LINES_PER_CHUNK = 512

_LINE_KEY = [*ROW_KEY, "line_no"]
_TILE_COLUMNS = ["tile", *_LINE_KEY, "open", "line_chars", "text"]

# Up to this average replication factor, replicating the lines of large cells is cheaper than an extra pass.
_COPIES_PER_LINE = 16

# Added to the line hash of probe entries, so that a key's minimum holder is an indexed line whenever one exists.
_PROBE_FLAG = 2**62

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _EditThreshold:
    """Edit distance threshold: ``max_edits`` for lines of at least ``min_chars``, scaled down for shorter lines."""

    max_edits: int
    min_chars: int

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.minimum(lengths, self.min_chars) * self.max_edits // self.min_chars


def drop_duplicate_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    lines_per_chunk: int = LINES_PER_CHUNK,
    min_words: int = 1,
) -> DataFrame:
    """Remove duplicate lines (see ``find_duplicate_lines``) from the documents, preserving all columns.

    ``n_chars``, if present, is recomputed where the text changed. A document that loses lines and is left with
    fewer than ``min_words`` words is dropped.
    """
    cleaned = _clean_documents(documents, max_edits, min_chars, lines_per_chunk)
    is_changed = "size(removed_lines) > 0"
    field_updates = {"text": "text"}
    if "n_chars" in documents.columns:
        field_updates["n_chars"] = (
            f"IF({is_changed}, cast(length(text) AS {dict(documents.dtypes)['n_chars']}), _row.n_chars)"
        )
    row = F.col("_row")
    for name, expr in field_updates.items():
        row = row.withField(name, F.expr(expr))
    min_words_pattern = literal(rf"\A(?:\s*+\S++){{{min_words}}}")
    return (
        cleaned.filter(f"NOT {is_changed} OR text RLIKE {min_words_pattern}")
        .select(row.alias("_row"))
        .select("_row.*")
    )


def find_duplicate_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_lines``, zero-based ``removed_lines`` and deduplicated ``text``.

    A line is removed if an earlier line, ordered by id and then line number, is within a Levenshtein distance of
    ``max_edits`` code points. Unrelated short lines are only a few edits apart, so the threshold scales down when
    the shorter line is under ``min_chars``: by default to one edit below 20 code points and to zero below 10.
    Exact duplicates are removed at any length. Blank lines and null or empty texts are left unchanged.

    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and text
    are deduplicated to one row. Very long texts and lines are compared without truncation. Extra columns are
    ignored, and empty input returns no rows.
    """
    cleaned = _clean_documents(
        documents.select("doc_id", "text"), max_edits, min_chars, lines_per_chunk
    )
    return cleaned.select("_row.doc_id", "n_lines", "removed_lines", "text")


def _clean_documents(
    documents: DataFrame, max_edits: int, min_chars: int, lines_per_chunk: int
) -> DataFrame:
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must lie between 0 and min_chars - 1")
    allowance = _EditThreshold(max_edits, min_chars)
    texts = select_with_row_key(documents, "text")
    lines = texts.selectExpr(
        *ROW_KEY, r"posexplode(split(text, '\n')) AS (line_no, text)"
    )
    lines = with_columns(
        lines.filter(f"text RLIKE {WORD_PATTERN}"), line_hash=_line_hash("text")
    )
    first_occurrences = summarize(
        lines,
        ["line_hash", "xxhash64(1, text) AS second_hash"],
        first="min(struct(_id, _hash, line_no))",
    )
    first_occurrences, n_distinct = materialize_with_count(
        first_occurrences.select("line_hash", "first.*")
    )

    cells = _assign_cells(
        with_columns(lines, scope="0L", line_chars="length(text)"),
        n_distinct,
        allowance,
    )
    candidates = summarize(
        cells.join(first_occurrences, "line_hash"),
        ROW_KEY,
        wanted="collect_list(struct(cell, line_hash, line_no))",
    )
    candidate_docs = bitmap_inner_join(
        materialize(candidates), texts, ROW_KEY
    ).dropDuplicates(ROW_KEY)
    line_texts_expr = let(
        "lines",
        r"split(text, '\n')",
        "transform(wanted, line -> struct(line, lines[line.line_no] AS text))",
    )
    members = materialize(
        candidate_docs.selectExpr(*ROW_KEY, f"inline({line_texts_expr})").select(
            *ROW_KEY, "line.*", "text"
        )
    )
    near_duplicates = _find_near_duplicate_lines(
        with_columns(members, line_chars="length(text)"), allowance, lines_per_chunk
    )

    retained_lines = summarize(
        with_columns(first_occurrences.select(_LINE_KEY), stays="true").union(
            with_columns(near_duplicates, stays="false")
        ),
        ROW_KEY,
        staying="array_except(collect_set(line_no), collect_set(line_no) FILTER (WHERE NOT stays))",
    )
    joined = (
        to_keyed_struct(documents)
        .join(retained_lines, ROW_KEY, "left")
        .dropDuplicates(ROW_KEY)
    )
    return evaluate_once(joined, "cleaned", _cleaned_text_expr()).select(
        "_row", "cleaned.*"
    )


def _cleaned_text_expr() -> str:
    """Build a SQL struct of ``n_lines``, ``removed_lines`` and ``text`` from ``_row.text`` and ``staying``."""
    line_numbers_expr = "transform(lines, (line, n) -> n)"
    removed_expr = f"array_except(filter({line_numbers_expr}, n -> lines[n] RLIKE {WORD_PATTERN}), coalesce(staying, array()))"
    result_expr = rf"""struct(
        bigint(coalesce(array_size(lines), 0)) AS n_lines,
        coalesce(removed, array()) AS removed_lines,
        array_join(transform(array_except({line_numbers_expr}, removed), n -> lines[n]), '\n') AS text)"""
    return let(
        "lines", r"split(_row.text, '\n')", let("removed", removed_expr, result_expr)
    )


def _assign_cells(
    lines: DataFrame, n_lines: int, allowance: _EditThreshold
) -> DataFrame:
    """Map each ``line_hash`` to ``cell``s within its ``scope``. A cell's id is its minimum indexed line hash."""
    buckets = bucket_count(
        lines.sparkSession, n_lines * ((allowance.max_edits + 1) ** 3 + 1) // 2
    )
    packets = (
        lines.select("scope", "line_hash", "line_chars", "text")
        .sortWithinPartitions("line_hash", "scope")
        .mapInArrow(
            partial(_emit_segment_keys, allowance=allowance, buckets=buckets),
            PACKET_SCHEMA,
        )
    )
    return (
        find_shared_keys(packets)
        .filter(f"leader < {_PROBE_FLAG}")
        .selectExpr(f"holder % {_PROBE_FLAG} AS line_hash", "leader AS cell")
        .distinct()
    )


def _find_near_duplicate_lines(
    members: DataFrame, allowance: _EditThreshold, lines_per_chunk: int
) -> DataFrame:
    """Return the keys of lines that have an earlier near duplicate in any of their cells."""
    with_cell_size = with_group_aggregates(
        members, ["cell"], "line_hash", size="count(*)"
    )
    oversized, n_oversized = materialize_with_count(
        with_cell_size.filter(f"size > {lines_per_chunk}").drop("size")
    )
    tiled = with_columns(
        with_cell_size.filter(f"size <= {lines_per_chunk}"), tile="cell", open="true"
    ).select(_TILE_COLUMNS)
    if not n_oversized:
        return _verify(tiled, allowance)
    matched, pending_tiles = _search_by_chunks(
        _split_large_cells(oversized, n_oversized, allowance),
        allowance,
        lines_per_chunk,
    )
    return matched.union(
        _verify(tiled.union(pending_tiles.select(_TILE_COLUMNS)), allowance)
    )


def _split_large_cells(
    crowded: DataFrame, n_lines: int, allowance: _EditThreshold
) -> DataFrame:
    """Split large cells caused by templated text by rejoining their lines on the variable part.

    Stripping a common prefix and suffix does not change the edit distance between two lines. ``line_chars`` keeps
    the original line length, which determines the edit threshold.
    """
    with_affix_lengths = with_group_aggregates(
        crowded,
        ["cell"],
        "line_hash",
        head=_common_prefix_length("text"),
        tail=_common_prefix_length("reverse(text)"),
        shortest="min(length(text))",
    )
    trim_expr = "substring(text, head + 1, length(text) - least(head + tail, shortest))"
    trimmed = materialize(
        with_affix_lengths.selectExpr(
            *_LINE_KEY,
            "line_chars",
            "cell AS scope",
            f"{trim_expr} AS text",
            f"{_line_hash('cell, text')} AS line_hash",
        )
    )
    return materialize(
        _assign_cells(trimmed, n_lines, allowance)
        .join(trimmed, "line_hash")
        .drop("scope")
    )


def _line_hash(columns: str) -> str:
    return f"pmod(xxhash64({columns}), {_PROBE_FLAG})"


def _common_prefix_length(text: str) -> str:
    """Build a SQL aggregate for the longest common prefix length. Only the min and max texts need comparing."""
    mismatches_expr = f"zip_with(split(min({text}), ''), split(max({text}), ''), (low, high) -> low IS DISTINCT FROM high)"
    return f"int(array_position(array_append({mismatches_expr}, true), true) - 1)"


def _search_by_chunks(
    members: DataFrame, allowance: _EditThreshold, lines_per_chunk: int
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of confirmed near duplicates and the tiles that cover the rest, for cells of any size.

    Each line is replicated to one tile per chunk of its cell. If the replication factor is too high, a first pass
    compares each line only with its own chunk and the cell's earliest line. One match is enough, so this resolves a
    large group of near duplicates in linear time. Only unmatched (``open``) lines are compared with the other chunks.
    """
    line_key_expr = f"struct({', '.join(_LINE_KEY)})"
    chunk_count_expr = f"ceil({{}} / {lines_per_chunk})".format
    with_cell_stats = with_group_aggregates(
        members,
        ["cell"],
        "line_hash",
        chunks=chunk_count_expr("count(*)"),
        earliest=f"min({line_key_expr})",
    )
    with_cell_stats = with_columns(with_cell_stats, open=f"{line_key_expr} > earliest")
    cell_sizes = summarize(members, ["cell"], n="count(*)")
    ((replication_factor,),) = cell_sizes.selectExpr(
        f"coalesce(sum(double(n) * {chunk_count_expr('n')}) / sum(n), 0)"
    ).collect()
    if replication_factor <= _COPIES_PER_LINE:
        return with_cell_stats.select(_LINE_KEY).limit(0), assign_tiles(
            with_cell_stats, "line_hash % chunks", "chunks"
        )

    chunked = with_cell_stats.selectExpr(
        "*",
        "explode(IF(open, array(line_hash % chunks), sequence(0L, chunks - 1))) AS chunk",
    )
    matched = materialize(
        _verify(
            with_columns(chunked, tile="xxhash64(cell, chunk)"), allowance
        ).distinct()
    )

    multi_chunk_lines = with_cell_stats.filter("chunks > 1 AND open").join(
        with_columns(matched, settled="true"), _LINE_KEY, "left"
    )
    with_chunk_counts = with_group_aggregates(
        with_columns(multi_chunk_lines, open="settled IS NULL"),
        ["cell"],
        "line_hash",
        having="open_chunks > 0",
        open_chunks=chunk_count_expr("count_if(open)"),
        settled_chunks=chunk_count_expr("count_if(NOT open)"),
    )
    chunk_id_expr = (
        "IF(open, line_hash % open_chunks, open_chunks + line_hash % settled_chunks)"
    )
    return matched, assign_tiles(
        with_chunk_counts, chunk_id_expr, "open_chunks + settled_chunks", "open_chunks"
    )


def _verify(tiled: DataFrame, allowance: _EditThreshold) -> DataFrame:
    """Return the keys of ``open`` lines that have an earlier near duplicate in their ``tile``."""
    return (
        tiled.select(_TILE_COLUMNS)
        .repartition("tile")
        .sortWithinPartitions("tile", *_LINE_KEY)
        .mapInArrow(
            partial(_match_lines_in_tiles, allowance=allowance),
            "_id bigint, _hash bigint, line_no int",
        )
    )


def _emit_segment_keys(
    batches: Batches, allowance: _EditThreshold, buckets: int
) -> Batches:
    def iter_entries() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for block in iter_text_blocks(batches, 2**18):
            columns = (
                block[name].to_pylist()
                for name in ("scope", "line_hash", "line_chars", "text")
            )
            scopes, line_hashes, lengths, texts = zip(*dict.fromkeys(zip(*columns)))
            scopes = np.array(scopes, np.uint64)
            line_hashes = np.array(line_hashes)
            lengths = np.array(lengths)
            for edits in range(1, allowance.max_edits + 1):
                # Join each line at its own edit threshold and at the thresholds of shorter lines it could match.
                selected = np.flatnonzero(
                    (allowance.edits(lengths - edits) <= edits)
                    & (edits <= allowance.edits(lengths))
                )
                if len(selected):
                    keys, line_indices, is_probe = segment_keys(
                        [texts[i] for i in selected], edits
                    )
                    yield mix64(keys ^ scopes[selected][line_indices]), line_hashes[
                        selected
                    ][line_indices] + is_probe * _PROBE_FLAG

    return pack_keys(iter_entries(), buckets)


def _match_lines_in_tiles(batches: Batches, allowance: _EditThreshold) -> Batches:
    for block in iter_group_blocks(batches, "tile", 2**20):
        texts, thresholds = (
            block["text"].to_pylist(),
            allowance.edits(block["line_chars"].to_numpy()).tolist(),
        )
        sketches, is_open, is_duplicate = (
            bigram_sketches(texts),
            block["open"].to_pylist(),
            np.zeros(len(texts), bool),
        )
        for tile in iter_runs(block["tile"].to_numpy()):
            for i in (i for i in range(tile.start + 1, tile.stop) if is_open[i]):
                hamming_distances = np.bitwise_count(
                    sketches[tile.start : i] ^ sketches[i]
                )
                candidate_offsets = np.flatnonzero(
                    hamming_distances <= 4 * thresholds[i]
                )
                ranked_candidates = (
                    tile.start
                    + candidate_offsets[
                        np.argsort(hamming_distances[candidate_offsets])
                    ]
                )
                is_duplicate[i] = any(
                    within_edit_distance(
                        texts[j], texts[i], min(thresholds[j], thresholds[i])
                    )
                    for j in ranked_candidates
                )
        yield block.select(_LINE_KEY).filter(is_duplicate)
