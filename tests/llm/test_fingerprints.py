"""Test fingerprint invariants and compare similarity estimates with the exact Jaccard similarity."""

from __future__ import annotations

import random

from logloom.llm.fingerprints import (
    compare_edits,
    compare_neighbours,
    fingerprint,
    fingerprint_documents,
    estimate_similarity,
    update_fingerprints,
)
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    WORD_PATTERN,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    rng = random.Random(14)
    texts = [
        "\n".join(rng.choices(["a", "b", "a b", "é", "", " "], k=rng.randrange(7)))
        for _ in range(400)
    ]
    fingerprints = dict(
        fingerprint_documents(
            with_conflicting_columns(documents(spark, enumerate(texts)))
        ).collect()
    )
    multisets = [
        tuple(sorted(filter(WORD_PATTERN.search, text.split("\n")))) for text in texts
    ]
    assert len(
        {(fingerprints[doc_id], multiset) for doc_id, multiset in enumerate(multisets)}
    ) == len(set(multisets))
    assert len(set(fingerprints.values())) == len(set(multisets))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = edge_case_rows(random.Random(15))
    fingerprints = [
        row.fingerprint
        for row in fingerprint_documents(documents(spark, rows)).collect()
    ]
    assert (
        len(fingerprints),
        len(set(fingerprints)),
        fingerprints.count("0" * 512),
    ) == (11, 7, 4)
    assert fingerprint_documents(documents(spark, [])).count() == 0


def test_compares_each_document_with_next_lower_id(spark):
    rng = random.Random(24)
    ids = [None, *sorted(rng.sample(range(-1000, 1000), 300), reverse=True)]
    texts = [rng.choice(["", "a\nb", "b\na", "c", "d\ne\nf"]) for _ in ids]
    rows = [(doc_id, text or None) for doc_id, text in zip(ids, texts)]
    actual = {
        row.doc_id: row
        for row in compare_neighbours(
            with_conflicting_columns(documents(spark, rows))
        ).collect()
    }
    for doc_id, text, next_text in zip(ids, texts, texts[1:] + texts[:1]):
        assert (actual[doc_id].text, actual[doc_id].next_text) == (text, next_text)
        assert (actual[doc_id].near_next == 1) == (sorted(text) == sorted(next_text))
    assert (
        compare_neighbours(documents(spark, edge_case_rows(rng)))
        .filter("next_text IS NOT NULL")
        .count()
        == 11
    )
    assert (
        compare_neighbours(documents(spark, [(1, "alone")])).first().next_text
        == "alone"
    )
    assert compare_neighbours(documents(spark, [])).count() == 0


def test_compares_edited_text_with_original_fingerprint(spark):
    edits_df = spark.createDataFrame(
        enumerate(["b\na\nc", "a\nb\nx", None]), "n int, edited string"
    )
    result_df = compare_edits(
        edits_df.selectExpr("*", f"{fingerprint(r"'a\nb\nc'")} AS fingerprint")
    ).orderBy("n")
    reordered_score, changed_score, empty_score = (
        row.near_edited for row in result_df.collect()
    )
    assert 1 == reordered_score > changed_score > empty_score == 0


def test_incremental_update_matches_full_recompute(spark):
    before_df = documents(
        spark, [(1, "a\nb\nb"), (2, "c"), (3, None), (4, "d"), (None, "e")]
    )
    after_df = documents(
        spark, [(1, "y\nb\nz"), (2, ""), (3, "new"), (4, "d"), (None, "e")]
    )
    changes = [
        (1, "x\ny", "a"),
        (1, None, "b"),
        (1, "z", "x"),
        (2, None, "c"),
        (3, "new", None),
        (None, "f", None),
    ]
    changes = with_conflicting_columns(
        spark.createDataFrame(changes, "doc_id bigint, inserted string, deleted string")
    )
    assert_same_rows(
        update_fingerprints(fingerprint_documents(before_df), changes),
        fingerprint_documents(after_df),
    )


def test_estimate_approximates_paragraph_jaccard_similarity(spark):
    rng = random.Random(16)
    pairs = []
    for size in (1, 4, 20, 200) * 30:
        paragraphs = [random_text(rng, 4) for _ in range(2 * size)]
        shift = rng.randint(0, size)
        texts = "\n".join(paragraphs[:size]), "\n".join(
            paragraphs[shift : shift + size]
        )
        pairs.append((*texts, (size - shift) / (size + shift)))
    fingerprints_df = spark.createDataFrame(
        pairs, "one string, other string, share double"
    ).selectExpr(
        f"{fingerprint('one')} AS one", f"{fingerprint('other')} AS other", "share"
    )
    estimates = fingerprints_df.selectExpr(
        estimate_similarity("one", "other"), "share"
    ).collect()
    assert all(
        0 <= estimate <= 1 and (estimate == 1) == (jaccard == 1)
        for estimate, jaccard in estimates
    )
    assert (
        sum(abs(estimate - jaccard) for estimate, jaccard in estimates) / len(estimates)
        < 0.07
    )
