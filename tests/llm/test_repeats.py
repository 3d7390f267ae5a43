"""Test substring deduplication against brute-force substring counts, and suffix ordering against the built-in sort."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm.arrays import TextBuffer
from logloom.llm.prefix_free import find_phrases, sorted_suffixes
from logloom.llm.repeats import remove_duplicate_substrings
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    documents,
    apply_char_edits,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def brute_force_repeats(rows: list[tuple], min_bytes: int) -> list[dict]:
    texts = [(row[1] or "").encode() for row in rows]
    substring_counts = Counter(
        text[i : i + min_bytes]
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if substring_counts[text[i : i + min_bytes]] > 1:
                duplicate_mask[i : i + min_bytes] = b"\1" * min_bytes
        results.append(
            {
                "doc_id": row[0],
                "n_bytes": len(text),
                "removed": [
                    {"start": match.start(), "end": match.end()}
                    for match in re.finditer(b"\1+", duplicate_mask)
                ],
                "kept": bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            }
        )
    return results


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=10, max_size=120), max_size=6),
    st.integers(16, 31),
    st.randoms(),
)
def test_phrases_cover_all_substrings_and_yield_sorted_suffixes(strings, depth, rng):
    strings = [
        text.encode()
        for text in strings + [apply_char_edits(rng, text, 1, "ab") for text in strings]
    ]
    text_buffer = TextBuffer.of(pa.array(strings, pa.binary()), 2 * depth)
    text_indices, starts, triggers = find_phrases(text_buffer, depth)
    excerpts = text_buffer.excerpts(
        starts, (triggers - 1 + depth).clip(max=text_buffer.offsets[text_indices + 1])
    )
    all_substrings = []
    for suffixes in (
        sorted_suffixes(TextBuffer.of(excerpts, 2 * depth), depth)
        if len(excerpts)
        else ()
    ):
        substrings = [
            excerpts[index].as_py()[offset : offset + depth]
            for index, offset in zip(suffixes.owners, suffixes.offsets)
        ]
        assert substrings == sorted(substrings)
        assert suffixes.like_previous.tolist() == [
            prev == curr for prev, curr in zip([None, *substrings], substrings)
        ]
        assert set(all_substrings).isdisjoint(substrings)
        all_substrings += substrings
    assert sorted(all_substrings) == sorted(
        text[i : i + depth] for text in strings for i in range(len(text) - depth + 1)
    )


@pytest.mark.parametrize(
    ("min_bytes", "phrases_per_shard"), [(200, 2048), (200, 2), (33, 5)]
)
def test_removed_bytes_match_brute_force(spark, min_bytes, phrases_per_shard):
    rng = random.Random(1)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 400)
    at_threshold, below_threshold = (
        rng.randbytes(100).hex()[:size] for size in (200, 199)
    )
    texts = [
        *(
            f"{random_text(rng, rng.randrange(30))} {passage} {random_text(rng, rng.randrange(30))}"
            for _ in range(25)
        ),
        *(apply_char_edits(rng, long_text, 6) for _ in range(5)),
        *(
            f"{delimiter}{at_threshold}{delimiter}{below_threshold}{delimiter}"
            for delimiter in "<>"
        ),
        at_threshold,
        f"{random_text(rng, 50)}|" * 2,
        "ab" * 100 + "a",
        "cd" * 101,
        below_threshold[:100],
        below_threshold[100:] + "<",
    ]
    rows = [*enumerate(texts), *edge_case_rows(rng)]
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), min_bytes, phrases_per_shard
    )
    assert_same_rows(result_df, brute_force_repeats(rows, min_bytes))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_handles_empty_input_and_null_or_short_texts(spark, rows):
    assert_same_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        brute_force_repeats(rows, 200),
    )
