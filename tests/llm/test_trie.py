"""Test the prefix trie against a reference implementation across row and shard sizes. All chat turns are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from logloom.llm.trie import with_ending_digests, with_turn_positions, build_prefix_trie
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import with_conflicting_columns
from tests.llm.plain_trie import reference_trie

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def turns(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(3)
    ).selectExpr("*", "0 AS position", "0 AS path")


@pytest.mark.parametrize(
    ("turns_per_row", "rows_per_shard"), [(32, 2048), (3, 7), (1, 1)]
)
def test_nodes_match_reference(spark, turns_per_row, rows_per_shard):
    rng = random.Random(31)
    messages = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "é𝒳"),
        ("use", "rhi"),
        ("", ""),
    ]
    chats = {
        n: rng.choices(messages, [8, 3, 1, 1, 1], k=rng.randrange(10))
        for n in rng.sample(range(-999, 999), 200)
    }
    long_chat = rng.choices(messages, k=100)
    chats |= {
        1000 + n: long_chat[: 30 + n] + messages[: n % 3] for n in range(0, 70, 2)
    } | {2**63 - 1: messages, -(2**63): []}
    rows = [
        (conv_id, 1500 * n - 5000, *turn)
        for conv_id, chat in chats.items()
        for n, turn in enumerate(chat)
    ]
    conv_ids_df = spark.createDataFrame(pa.table({"conv_id": [None, *chats]}))
    trie = build_prefix_trie(
        turns(spark, rng.sample(rows, len(rows))),
        conv_ids_df,
        turns_per_row,
        rows_per_shard,
    )
    assert_same_rows(with_ending_digests(trie), reference_trie(chats))


def test_splits_heavily_duplicated_conversation_across_shards(spark):
    chats = {
        n: [("user", "hello"), ("assistant", "hi" if n % 3 else f"no. {n}")]
        for n in range(900)
    }
    rows = [
        (conv_id, n, *turn)
        for conv_id, chat in chats.items()
        for n, turn in enumerate(chat)
    ]
    trie = build_prefix_trie(turns(spark, rows), rows_per_shard=50)
    id_chunks = [row["ending"] for row in collect_rows(trie.endings)]
    assert max(map(len, id_chunks)) <= 50 and sorted(
        conv_id for chunk in id_chunks for conv_id in chunk
    ) == list(chats)
    assert_same_rows(with_ending_digests(trie), reference_trie(chats))


def test_handles_nulls_duplicate_turns_and_10mb_text(spark):
    large_text = "é" * 5_000_000
    rows = [
        (1, 5, "user", large_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", large_text),
        (2, 1, "user", large_text),
    ]
    chats = {
        1: [("", ""), ("user", large_text)],
        2: [("", ""), ("user", large_text), ("user", large_text)],
    }
    assert_same_rows(
        with_ending_digests(
            build_prefix_trie(turns(spark, [*rows, (None, 0, "user", "x")]))
        ),
        reference_trie(chats),
    )


def test_turn_positions_use_tiebreaker_columns(spark):
    rows = [
        (1, 9000, "a", ""),
        (1, None, "b", ""),
        (1, 0, "b", ""),
        (1, 0, "a", ""),
        (1, None, "a", ""),
    ]
    positions_df = (
        with_turn_positions(turns(spark, rows), ["role"])
        .orderBy("position")
        .select("position", "turn", "role")
    )
    assert positions_df.collect() == [
        (1, None, "a"),
        (2, None, "b"),
        (3, 0, "a"),
        (4, 0, "b"),
        (5, 9000, "a"),
    ]


def test_empty_input_returns_no_nodes(spark):
    assert with_ending_digests(build_prefix_trie(turns(spark, []))).count() == 0
