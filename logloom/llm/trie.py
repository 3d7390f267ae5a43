"""Build a prefix trie of conversations to measure shared text and find branching points.

Conversations are chunked into rows of at most ``TURNS_PER_ROW`` 128-bit turn ids. The sorted rows are split into shards
of equal row count, even between identical conversations, so no single task has to hold all rows of a common prefix or a
very long conversation. ``trie_shards`` computes each shard's nodes, and only boundary nodes are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from logloom.llm.groups import salted_join
from logloom.llm.trie_shards import (
    CARRYOVER_SCHEMA,
    HASH_LANES,
    NODES_SCHEMA,
    SUM_COLUMNS,
    handed_up,
    shard_nodes,
)
from logloom.operators.frames import summarize, union_all, with_columns
from logloom.storage.folders import materialize

TURNS_PER_ROW = 32
ROWS_PER_SHARD = 2048

NODE_KEY = ["conv_id", "depth"]

_TURNS_PER_SORT = 4096
# monotonically_increasing_id() stores the partition id from this bit upwards.
_PARTITION_BIT = 33


@dataclass(frozen=True)
class Trie:
    """A trie of conversation prefixes. Each node is identified by its ``depth`` and its minimum member ``conv_id``.

    Attributes:
        nodes: One row per node, with ``parent_conv_id``, ``n_convs`` (member count), ``n_children``, ``n_leaves`` and
            ``saved_tokens`` (code points saved by prefix sharing). The last two cover the subtree, including the node.
        endings: The node key and ``ending``, the ascending ids of the conversations that end at that node. Very long
            lists are split into consecutive chunks across several rows.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    extra_conv_ids: DataFrame | None = None,
    turns_per_row: int = TURNS_PER_ROW,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> Trie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``, matching turns on role and text.

    Conversations in ``extra_conv_ids`` are members of the root even if they have no turns. Null roles and texts are
    treated as empty. Texts of any length are only hashed and measured. Null turn numbers sort first, ties are broken
    by content hash, and duplicate rows count as separate turns. Rows with a null ``conv_id`` and extra columns are
    ignored. Empty input produces no nodes, not even a root.
    """
    texts = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    hashes = ", ".join(f"xxhash64({lane}, role, text)" for lane in range(HASH_LANES))
    hashed = texts.selectExpr(
        "conv_id", "turn", f"array({hashes}) AS content", "length(text) AS chars"
    )
    numbered = with_turn_positions(hashed, ["content"])
    if extra_conv_ids is not None:
        numbered = union_all(
            [numbered, extra_conv_ids.selectExpr("bigint(conv_id) AS conv_id").dropna()]
        )
    shards = _split_into_shards(_rows(numbered, turns_per_row), rows_per_shard)
    partial_nodes = (
        _with_later_turn_totals(shards)
        .groupBy("shard")
        .applyInArrow(shard_nodes, from_arrow_schema(NODES_SCHEMA))
    )
    return _merge_partial_nodes(materialize(partial_nodes))


def with_turn_positions(turns: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add the 1-based ``position`` within each conversation, ordered by ``turn`` (nulls first), then ``tiebreakers``.

    Each bucket of turn numbers is sorted separately and offset by the row count of the preceding buckets.
    Rows with a null ``conv_id`` are dropped.
    """
    bucketed = with_columns(
        turns, _run=f"coalesce(bigint(turn) div {_TURNS_PER_SORT}, {-(2**62)})"
    )
    offsets = summarize(bucketed, ["conv_id", "_run"], _rows="count(*)").selectExpr(
        "conv_id",
        "_run",
        "sum(_rows) OVER (PARTITION BY conv_id ORDER BY _run) - _rows AS _earlier",
    )
    row_number = f"row_number() OVER (PARTITION BY conv_id, _run ORDER BY {', '.join(['turn', *tiebreakers])})"
    numbered = with_columns(
        bucketed.join(offsets, ["conv_id", "_run"]), position=f"_earlier + {row_number}"
    )
    return numbered.drop("_run", "_earlier")


def with_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the digest of their ending ids as ascending, comma-separated decimals.

    SHA-256 does not support partial aggregation, so each node's chunks are streamed through a single task without
    being held in memory together.
    """
    sorted_endings = trie.endings.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, trie.endings.ending[0]
    )
    digests = sorted_endings.mapInArrow(
        _digest_runs, "conv_id bigint, depth bigint, ends_sha256 string"
    )
    return trie.nodes.join(digests, NODE_KEY, "left").fillna(
        {"ends_sha256": sha256().hexdigest()}
    )


def _rows(numbered_turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Chunk turns into one row per conversation and ``offset``, with ``chars`` and ``path`` (prefix key, turn ids)."""
    id_exprs = {
        f"id{lane}": f"xxhash64(position, content[{lane}])"
        for lane in range(HASH_LANES)
    }
    turn_struct = (
        f"struct(position, array({', '.join(id_exprs.values())}) AS id, chars)"
    )
    chunks = summarize(
        numbered_turns,
        [
            "conv_id",
            f"coalesce((position - 1) div {turns_per_row} * {turns_per_row}, 0) AS offset",
        ],
        turns=f"sort_array(collect_list({turn_struct}) FILTER (WHERE position IS NOT NULL))",
        **{
            name: f"bit_xor(if(position IS NULL, 0, {sql}))"
            for name, sql in id_exprs.items()
        },
    )
    window = "OVER (PARTITION BY conv_id ORDER BY offset)"
    prefix_key = ", ".join(f"bit_xor({name}) {window} ^ {name}" for name in id_exprs)
    return chunks.selectExpr(
        "conv_id",
        "offset",
        f"concat(array({prefix_key}), flatten(turns.id)) AS path",
        "turns.chars AS chars",
        f"lead(offset) {window} IS NOT NULL AS goes_on",
    )


def _split_into_shards(df: DataFrame, rows_per_shard: int) -> DataFrame:
    """Sort the rows and split them into shards, each identified by its first row number.

    The last row of each shard is copied into the next as an overlap row, flagged as ``guest``.
    """
    sorted_df = df.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    # Range bounds are sampled, so materialize to give every downstream read the same partitioning.
    numbered = materialize(
        sorted_df.selectExpr(
            "struct(*) AS row", "monotonically_increasing_id() AS number"
        )
    )
    index_in_shard = f"number % {2**_PARTITION_BIT} % {rows_per_shard}"
    by_partition = [f"shiftright(number, {_PARTITION_BIT})"]
    partition_ends = summarize(
        numbered, by_partition, row="max_by(row, number)", first="min(number)"
    )
    overlap = numbered.where(f"{index_in_shard} = {rows_per_shard - 1}").selectExpr(
        "row", "number + 1 AS shard"
    )
    overlap = overlap.union(
        partition_ends.selectExpr("row", "lead(first) OVER (ORDER BY first)")
    ).where("shard IS NOT NULL")
    owned = numbered.selectExpr(
        "row.*", f"number - {index_in_shard} AS shard", "false AS guest"
    )
    return owned.union(overlap.selectExpr("row.*", "shard", "true"))


def _with_later_turn_totals(shards: DataFrame) -> DataFrame:
    """Add ``later_*`` columns: the totals that a conversation's later rows contribute to nodes on each row's path."""
    carryover = (
        shards.where("offset > 0")
        .groupBy("shard")
        .applyInArrow(handed_up, from_arrow_schema(CARRYOVER_SCHEMA))
    )
    reverse_window = "OVER (PARTITION BY conv_id ORDER BY offset DESC)"
    later_totals = carryover.selectExpr(
        "conv_id",
        f"lead(offset, 1, 0L) {reverse_window} AS offset",
        "n_children AS later_n_children",
        *(
            f"sum({name}) {reverse_window} AS later_{name}"
            for name in ("n_forks", "saved_tokens")
        ),
    )
    return shards.join(materialize(later_totals), ["conv_id", "offset"], "left").fillna(
        0, [f"later_{name}" for name in SUM_COLUMNS]
    )


def _merge_partial_nodes(partial_nodes: DataFrame) -> Trie:
    """Aggregate partial nodes by key and propagate the final node ids to their children and endings."""
    merged = summarize(
        partial_nodes.where("key IS NOT NULL"),
        ["key", "depth"],
        **{
            name: f"min({name})" for name in ("conv_id", "parent_conv_id", "parent_key")
        },
        **{name: f"sum({name})" for name in ("n_convs", *SUM_COLUMNS)},
    )
    merged = materialize(merged)
    nodes = partial_nodes.where("key IS NULL").drop("ending").unionByName(merged)

    def resolve_ids(
        df: DataFrame, join_key: str, id_column: str, salt_by: str
    ) -> DataFrame:
        id_lookup = merged.selectExpr(f"key AS {join_key}", f"conv_id AS {id_column}")
        resolved = salted_join(
            df.where(f"{join_key} IS NOT NULL").drop(id_column),
            id_lookup,
            [join_key],
            salt_by,
        )
        return df.where(f"{join_key} IS NULL").unionByName(resolved)

    return Trie(
        resolve_ids(nodes, "parent_key", "parent_conv_id", "conv_id").selectExpr(
            *NODE_KEY,
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_forks + 1 AS n_leaves",
            "saved_tokens",
        ),
        resolve_ids(
            partial_nodes.where("size(ending) > 0"), "key", "conv_id", "get(ending, 0)"
        ).select(*NODE_KEY, "ending"),
    )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (conv_id, depth), node_rows in groupby(rows, lambda row: row[:2]):
            digest = sha256()
            for index, (*_, ending) in enumerate(node_rows):
                digest.update(
                    (("," if index else "") + ",".join(map(str, ending))).encode()
                )
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    return (
        pa.RecordBatch.from_pylist(records)
        for records in batched(iter_digests(), 10_000)
    )
