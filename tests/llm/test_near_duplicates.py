"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import string
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm.components import connected_components
from logloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from logloom.llm.parity_sketch import (
    SimilarityConfig,
    compute_block_keys,
    fold_sketches,
    shingle_sets,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    WORD_PATTERN,
    documents,
    edge_case_rows,
    random_text,
    apply_word_edits,
    with_conflicting_columns,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE))
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, min(len(words), 1)))
    )


def links(sets: list[frozenset]) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 7 * len(left & right) >= 3 * (len(left) + len(right))
    ]


def brute_force_components(rows: list[tuple], shingle_size: int = 5) -> list[dict]:
    sets = [shingles(row[1], shingle_size) for row in rows]
    labels = list(range(len(rows)))
    for i, j in links(sets):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = {
        label: [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        for label in labels
    }
    return [
        {
            "doc_id": row[0],
            "n_shingles": len(shingle_set),
            "component_id": min(ids_by_label[label], default=None),
        }
        for row, shingle_set, label in zip(rows, sets, labels)
    ]


def corpus() -> list[tuple]:
    """Generate near-duplicates around the threshold and band boundaries, an edit chain, and texts sharing a passage."""
    rng = random.Random(2)
    texts = [
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f",
    ]
    for n_words in (20, 36, 68, 132, 260, 1030):
        base_text = random_text(rng, n_words)
        texts += [
            apply_word_edits(rng, base_text, rng.randint(0, n_words // 20))
            for _ in range(12)
        ]
        texts += [
            " ".join(base_text.split()[: 4 + (n_words - 4) * 3 // 4 - delta])
            for delta in (0, 1)
        ] + [base_text]
    for _ in range(30):
        texts.append(apply_word_edits(rng, texts[-1], 30))
    passage = random_text(rng, 60)
    texts += [f"{passage} {random_text(rng, rng.randint(5, 50))}" for _ in range(60)]
    return list(zip(rng.sample(range(5000), len(texts)), texts))


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAé \n\0", max_size=60), min_size=2, max_size=5),
    st.integers(1, 5),
)
def test_sketches_give_lower_bound_on_symmetric_difference(texts, shingle_size):
    hashed_sets = shingle_sets(pa.array(texts, pa.string()), shingle_size)
    reference_sets = [shingles(text, shingle_size) for text in texts]
    assert list(map(len, hashed_sets)) == list(map(len, reference_sets))
    sketches = fold_sketches(hashed_sets)
    for i, j in combinations(range(len(texts)), 2):
        diff_size = len(reference_sets[i] ^ reference_sets[j])
        assert len(np.setxor1d(hashed_sets[i], hashed_sets[j])) == diff_size
        assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= diff_size
        assert (
            len(
                np.setdiff1d(
                    compute_block_keys(hashed_sets[i], 3),
                    compute_block_keys(hashed_sets[j], 3),
                )
            )
            <= diff_size
        )


@pytest.mark.parametrize("nodes_per_chunk", [256, 3])
def test_groups_match_brute_force(spark, nodes_per_chunk):
    rows = corpus() + edge_case_rows(random.Random(3))
    rows += [(6000 + i, rows[30][1]) for i in range(40)]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)),
        nodes_per_chunk=nodes_per_chunk,
    )
    assert_same_rows(groups_df, brute_force_components(rows))


def test_similarity_join_finds_all_similar_pairs(spark):
    rows = corpus()
    min_id_by_shingles = {
        shingles(text): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    ids = list(min_id_by_shingles.values())
    expected = [
        dict(zip(("doc_id", "other_id"), sorted((ids[i], ids[j]))))
        for i, j in links(list(min_id_by_shingles))
    ]
    assert_same_rows(
        find_similar_pairs(documents(spark, rows), nodes_per_chunk=7), expected
    )


def test_groups_similar_sets_with_no_shared_block(spark):
    def hashes_to_first_block(word: str) -> bool:
        return shingle_sets(pa.array([word]), 1)[0][0] >> 56 == 0

    first_block_words = filter(hashes_to_first_block, map(str, count()))
    words = [next(first_block_words) for _ in range(4)]
    rows = [(1, " ".join(words[:3])), (2, " ".join(words))]
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows), SimilarityConfig(words=1)),
        brute_force_components(rows, 1),
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(random.Random(4), 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (5, None),
        (6, None),
        (7, "other"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        deduplicated_df,
        with_conflicting_columns(documents(spark, [rows[1], *rows[4:]])),
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((250, leaf) for leaf in range(200, 300))]
    expected = [
        {"node": node, "root": node // 100 * 100}
        for node in (*range(1, 100), *range(201, 300))
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint")),
        expected,
    )
