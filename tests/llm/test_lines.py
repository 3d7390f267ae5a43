"""Test line deduplication against a brute-force, all-pairs edit distance reference."""

from __future__ import annotations

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm import lines as line_dedup
from logloom.llm.edit_distance import (
    bigram_sketches,
    segment_keys,
    within_edit_distance,
)
from logloom.llm.lines import drop_duplicate_lines, find_duplicate_lines
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    WORD_PATTERN,
    documents,
    apply_char_edits,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most ``max_edits`` by recursively trying each edit at the first mismatch."""
    if left == right or not max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_line_matches(rows: list[tuple], max_edits: int) -> list[dict]:
    seen_lines, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_lines = text.split("\n"), []
        for index, line in enumerate(lines):
            if WORD_PATTERN.search(line):
                if any(
                    abs(len(line) - len(other)) <= max_edits
                    and is_within_edit_distance(
                        line, other, min(len(line), len(other), 20) * max_edits // 20
                    )
                    for other in seen_lines
                ):
                    removed_lines.append(index)
                seen_lines.add(line)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_lines
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_lines": len(lines),
                "removed_lines": removed_lines,
                "text": deduped_text,
            }
        )
    return results


@settings(deadline=None, max_examples=1500)
@given(st.text("ab𝒳", max_size=30), st.integers(0, 6), st.integers(0, 4), st.randoms())
def test_filters_have_no_false_negatives_and_verification_is_exact(
    left, n_edits, max_edits, rng
):
    right = apply_char_edits(rng, left, n_edits)
    is_match = is_within_edit_distance(left, right, max_edits)
    assert (
        within_edit_distance(left, right, max_edits)
        == within_edit_distance(right, left, max_edits)
        == is_match
    )
    if is_match:
        keys, line_ids, is_probe = segment_keys([left, right], max_edits)
        assert any(
            np.isin(keys[(line_ids == i) & ~is_probe], keys[line_ids != i]).any()
            for i in (0, 1)
        )
        assert (
            np.bitwise_count(np.bitwise_xor(*bigram_sketches([left, right])))
            <= 4 * max_edits
        )


@pytest.mark.parametrize(("max_edits", "lines_per_chunk"), [(2, 512), (3, 6), (0, 512)])
def test_removes_near_duplicates_of_earlier_lines(spark, max_edits, lines_per_chunk):
    rng = random.Random(6)
    originals = [random_text(rng, rng.randint(3, 25)) for _ in range(25)]
    lines = [
        apply_char_edits(rng, rng.choice(originals), rng.randint(0, 5))
        for _ in range(300)
    ]
    lines += [
        f"You are visitor number {rng.randrange(10 ** rng.randint(1, 9))} of this page"
        for _ in range(120)
    ]
    lines += ["=" * size for size in range(18, 40, 2)] + [
        "",
        "short",
        " " * 30,
        originals[0],
    ] * 30
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::80])) for doc_id in range(80)]
    result_df = find_duplicate_lines(
        with_conflicting_columns(documents(spark, rows)),
        max_edits,
        lines_per_chunk=lines_per_chunk,
    )
    assert_same_rows(result_df, brute_force_line_matches(rows, max_edits))


def test_deduplicates_short_lines_with_lower_edit_threshold(spark):
    # Synthetic page boilerplate with some deliberate typos.
    rows = [
        (1, "Read more\nPrivacy Policy\n-\n\n \n-\nTerms and condition"),
        (2, "Read more\nPrivacy Policy\n-\n\n "),
        (3, "Read mode\nPrivacy policy\nPrivate Policy\nTerms and conditions"),
    ]
    actual = find_duplicate_lines(documents(spark, rows)).collect()
    assert {row.doc_id: row.removed_lines for row in actual} == {
        1: [5],
        2: [0, 1, 2],
        3: [1, 3],
    }


@pytest.mark.parametrize("copies_per_line", [1, 1000])
def test_edit_threshold_uses_full_length_of_short_lines_under_skew(
    spark, monkeypatch, copies_per_line
):
    monkeypatch.setattr(line_dedup, "_COPIES_PER_LINE", copies_per_line)
    rng = random.Random(22)
    lines = [
        apply_char_edits(
            rng, "abcdefghijklmnopqrstuvw"[: rng.randint(1, 23)], rng.randint(0, 3)
        )
        for _ in range(400)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]
    assert_same_rows(
        find_duplicate_lines(documents(spark, rows), lines_per_chunk=6),
        brute_force_line_matches(rows, 2),
    )


def test_verification_scales_linearly_with_near_duplicate_group_size(
    spark, monkeypatch
):
    row_counts = []
    original_verify = line_dedup._verify

    def count_and_verify(tiled_df, edit_threshold):
        row_counts[-1] += tiled_df.count()
        return original_verify(tiled_df, edit_threshold)

    monkeypatch.setattr(line_dedup, "_verify", count_and_verify)
    rng = random.Random(23)
    original = random_text(rng, 12)
    for size in (500, 2000):
        positions = [rng.randrange(len(original)) for _ in range(size)]
        rows = [
            (n, original[:pos] + chr(0x4E00 + n) + original[pos + 1 :])
            for n, pos in enumerate(positions)
        ]
        row_counts.append(0)
        result_df = find_duplicate_lines(documents(spark, rows), lines_per_chunk=16)
        assert [row.doc_id for row in result_df.filter("text != ''").collect()] == [0]
    assert row_counts[1] < 5 * row_counts[0]


def test_preserves_columns_and_edge_case_text(spark):
    line = "All rights reserved by nobody."
    edge_cases = edge_case_rows(random.Random(7))
    rows = [
        (2, f"a\n{line}!\nb"),
        (1, line),
        (3, f"{line}\n"),
        (None, f"c\n{line}"),
        *edge_cases,
    ]
    expected = [(2, "a\nb"), (1, line), (None, "c"), *edge_cases[:-1]]
    assert_same_rows(
        drop_duplicate_lines(with_conflicting_columns(documents(spark, rows))),
        with_conflicting_columns(documents(spark, expected)),
    )


def test_min_words_applies_only_to_documents_with_removed_lines(spark):
    rows = [
        (1, "shared"),
        (2, "shared\none two"),
        (3, "shared\n red\tgreen blue"),
        (4, "few"),
        (5, None),
    ]
    result_df = drop_duplicate_lines(documents(spark, rows), min_words=3)
    assert sorted(row.doc_id for row in result_df.collect()) == [1, 3, 4, 5]


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_lines(documents(spark, [])).count() == 0
