"""Test packed token IDs against the reference tokenizer and the packing plan against its optimality conditions."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logloom.llm.jobs import default_tokenizer_file
from logloom.llm.packing import assemble_sequences, pack_documents, pack_pieces
from logloom.llm.packing_plan import (
    enumerate_full_combinations,
    plan_windows,
    solve_repeat_counts,
)
from logloom.llm.tokens import Encoder
from tests.compare import collect_rows
from tests.llm.made_up import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(18)
    fragments = [
        *"    \n\n\t\r\xa0 　\x85\x1c\0'.<1é語𝒳—",
        "'s",
        "'ll",
        "the",
        "ing",
        "<|endoftext|>",
        "ab" * 200,
    ]
    texts = [
        None,
        "",
        " ",
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)),
    ]
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoder = Encoder(tokenizer.to_str())
    assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert encoder.encode(pa.array([None, ""])).to_pylist() == [[], []]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**10), min_size=1, max_size=40))
def test_plan_assigns_all_pieces_and_repeat_counts_solve_least_squares(counts):
    histogram = np.array([0, *counts])
    window = len(counts)
    assigned_counts = Counter()
    for sizes, count in plan_windows(histogram):
        assert 0 < sum(sizes) <= window and count > 0
        assigned_counts.update(
            {size: per_window * count for size, per_window in Counter(sizes).items()}
        )
    assert [assigned_counts[size] for size in range(window + 1)] == histogram.tolist()

    combinations = enumerate_full_combinations(window)
    repeat_counts = solve_repeat_counts(combinations, histogram)
    fitted_counts = np.bincount(
        combinations.ravel(), np.repeat(repeat_counts, 3), window + 1
    )
    neg_gradient = ((histogram - fitted_counts) * np.arange(window + 1) / window)[
        combinations
    ].sum(axis=1)
    assert repeat_counts.min() >= 0
    assert (
        max(neg_gradient.max(), -neg_gradient[repeat_counts > 0].min(initial=0))
        <= 1e-7 * histogram.max()
    )


@pytest.mark.parametrize("window", [2048, 300])
def test_packs_each_token_once_with_high_utilization(spark, window):
    rng = random.Random(19)
    rows = [
        (n, random_text(rng, int(rng.lognormvariate(4.5, 1)))) for n in range(600)
    ] + edge_case_rows(rng)
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)),
        default_tokenizer_file(),
        1,
        window,
    )
    pieces = collect_rows(packed_df)

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.update(
            (doc_id, start, len(ids), ids[start : start + window].tobytes())
            for start in range(0, len(ids), window)
        )
    assert (
        Counter(
            (piece["doc_id"], piece["start"], piece["doc_tokens"], piece["ids"])
            for piece in pieces
        )
        == expected
    )

    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (4 * piece["offset"], 4 * piece["length"]) == (
            len(sequences[piece["sequence_id"]]),
            len(piece["ids"]),
        )
        sequences[piece["sequence_id"]] += piece["ids"]
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) <= 4 * window
    assert sum(piece["length"] for piece in pieces) > 0.98 * window * len(sequences)
    assembled = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df, 0, window))
    }
    padded = {
        n: ids if len(ids).bit_count() == 1 else ids.ljust(4 * window, b"\0")
        for n, ids in sequences.items()
    }
    assert assembled == padded


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces_df = spark.range(1023, 1026).selectExpr(
        "id AS sequence_id",
        "0 AS offset",
        "id AS length",
        "binary(repeat('abcd', int(id))) AS ids",
    )
    assert [
        len(row.ids) // 4 for row in sorted(assemble_sequences(pieces_df, 0).collect())
    ] == [2048, 1024, 2048]


@pytest.mark.parametrize("seed", range(5))
def test_plan_uses_at_most_one_percent_more_windows_than_first_fit_decreasing(seed):
    sizes = np.random.default_rng(seed).lognormal(3.5, 1, 3000).clip(1, 256).astype(int)
    free_capacity = np.full(len(sizes), 256)
    for size in sorted(sizes, reverse=True):
        free_capacity[np.argmax(free_capacity >= size)] -= size
    assert (
        sum(count for _, count in plan_windows(np.bincount(sizes, minlength=257)))
        <= 1.01 * (free_capacity < 256).sum()
    )


def test_equal_length_pieces_fill_windows(spark):
    packed_df = pack_pieces(spark.range(5000).selectExpr("id", "5L AS length"), 50)
    assert {
        row["count"] for row in packed_df.groupBy("sequence_id").count().collect()
    } == {10}


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(ValueError, match="no length from 1 to 50"):
        pack_pieces(spark.range(49, 52).toDF("length"), 50)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(documents(spark, []), default_tokenizer_file(), 1).count() == 0
    )
