"""Test text statistics against a Python reference, and filtering against injected low-quality text and held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations
from unicodedata import category

import numpy as np

from logloom.llm.corpus import read_table
from logloom.llm.jobs import quality_report
from logloom.llm.quality import (
    _compute_text_statistics,
    drop_low_quality,
    score_quality,
)
from logloom.llm.robust_covariance import with_robust_distances
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import (
    WORD_PATTERN,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def counts(doc_id: int | None, text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 2 * n_repeat_words > len(words),
    }


def test_statistics_and_base_rules_match_reference(spark):
    rng = random.Random(8)
    passage = random_text(rng, 25)
    texts = [
        "".join(rng.choices("aab#é\xa0   \n\v", k=rng.randrange(600)))
        for _ in range(60)
    ]
    texts += ["a a a", "a a a a", random_text(rng, 49), random_text(rng, 50)]
    texts += [
        f"{passage} {random_text(rng, n_words)} {passage}" for n_words in (49, 50)
    ]
    rows = [*enumerate(texts), *edge_case_rows(rng)]
    scored_df = score_quality(with_conflicting_columns(documents(spark, rows)))
    assert_same_rows(
        scored_df.drop("kept", "distance"), [counts(*row[:2]) for row in rows]
    )
    assert scored_df.filter("kept IS NULL OR kept AND base_failed").count() == 0


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # This many distinct trigrams produce about ten 32-bit hash collisions.
    text = " ".join(map(str, range(300_000))) + " 7 8 9"
    assert (
        _compute_text_statistics(documents(spark, [(1, text)])).first().n_repeat_words
        == 6
    )


def test_counts_unicode_categories_across_scripts(spark):
    rng = random.Random(10)
    texts = [
        "".join(rng.choices("aZéÉжЖßǅ漢𝐀𝐚😀7#.\u0301\xa0 \t\n", k=200))
        for _ in range(20)
    ]
    categories_by_doc = [
        [category(character) for character in "".join(WORD_PATTERN.findall(text))]
        for text in texts
    ]
    stats_df = _compute_text_statistics(
        documents(spark, list(enumerate(texts)))
    ).select("doc_id", "n_non_letters", "n_capitals")
    assert sorted(stats_df.collect()) == [
        (
            doc_id,
            sum(code[0] not in "LM" for code in categories),
            categories.count("Lu"),
        )
        for doc_id, categories in enumerate(categories_by_doc)
    ]


def test_detects_outliers_per_group(spark):
    rng = random.Random(9)

    def make_table_row() -> str:
        return " | ".join(str(rng.randrange(10**6)) for _ in range(80))

    clean_rows = [
        (n, random_text(rng, rng.randint(60, 400)), "en", "web") for n in range(80)
    ]
    clean_rows += [(100 + n, make_table_row(), "en", "tables") for n in range(20)] + [
        (200, make_table_row(), None, None),
        clean_rows[0],
    ]
    low_quality_rows = [(300 + n, make_table_row(), "en", "web") for n in range(18)]
    low_quality_rows += [
        (400, random_text(rng, 200).upper(), "en", "web"),
        (401, None, "en", "web"),
        (None, "too short", "en", "web"),
    ]
    filtered_df = drop_low_quality(
        with_conflicting_columns(documents(spark, clean_rows + low_quality_rows))
    )
    assert_same_rows(
        filtered_df, with_conflicting_columns(documents(spark, clean_rows))
    )


def test_rejects_line_or_word_repetition_that_passes_base_rules(spark):
    rng = random.Random(23)

    def make_duplicate_line_text(percent: int) -> str:
        # Use single-word lines in random order so that trigrams rarely repeat.
        lines = random_text(rng, 200 - 2 * percent).split()
        return "\n".join(lines + rng.choices(lines, k=2 * percent))

    def make_repeated_word_text(percent: int) -> str:
        passage = random_text(rng, percent)
        return f"{passage} {random_text(rng, 200 - 2 * percent)} {passage}"

    clean_texts = [
        *(random_text(rng, 200) for _ in range(80)),
        make_duplicate_line_text(33),
        make_repeated_word_text(33),
    ]
    low_quality_texts = [
        make_duplicate_line_text(48),
        make_duplicate_line_text(60),
        make_repeated_word_text(48),
    ]
    scored_rows = collect_rows(
        score_quality(documents(spark, enumerate(low_quality_texts + clean_texts)))
    )
    assert not any(row["base_failed"] for row in scored_rows)
    assert sorted(row["doc_id"] for row in scored_rows if not row["kept"]) == [0, 1, 2]


def test_robust_distances_resist_masking_by_clustered_outliers(spark):
    rng = np.random.default_rng(10)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 2000)
    outliers = rng.normal([1.2, -1.2], 0.1, (300, 2))
    groups = {0: inliers, 1: np.vstack([inliers, outliers])}
    points = [(group, x) for group, values in groups.items() for x in values.tolist()]
    scored_rows = collect_rows(
        with_robust_distances(
            spark.createDataFrame(points, "group bigint, x array<double>"), [0.01, 0.01]
        )
    )
    for row in scored_rows:
        true_distance = float(row["x"] @ np.linalg.solve(covariance, row["x"])) ** 0.5
        assert abs(row["distance"] - true_distance) < 0.1 + 0.2 * true_distance


def compute_distances(spark, groups: dict[int, np.ndarray]) -> list[float]:
    """Return the robust distances of the points in group 0, in input order."""
    points = [
        (group, n, x)
        for group, values in groups.items()
        for n, x in enumerate(values.tolist())
    ]
    scored_df = with_robust_distances(
        spark.createDataFrame(points, "group bigint, n int, x array<double>"),
        [0.01, 0.01],
    )
    return [
        row.distance for row in scored_df.filter("group = 0").orderBy("n").collect()
    ]


def test_estimate_matches_brute_force_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(24)
    points = np.vstack(
        [
            rng.multivariate_normal([0, 0], [[1, 0.8], [0.8, 1]], 12),
            rng.normal([6, -6], 2, (4, 2)),
        ]
    )
    best_subset = min(
        (points[list(indices)] for indices in combinations(range(16), 12)),
        key=lambda x: np.linalg.det(np.cov(x.T)),
    )
    centered = points - best_subset.mean(axis=0)
    expected = np.sqrt(
        (centered * np.linalg.solve(np.cov(best_subset.T), centered.T).T).sum(axis=1)
    )
    # Actual and expected distances differ only by the consistency factor for normally distributed samples.
    assert np.ptp(compute_distances(spark, {0: points}) / expected) < 1e-9


def test_group_fit_is_independent_of_other_groups(spark):
    rng = np.random.default_rng(25)
    points = rng.normal(size=(300, 2))
    slow_converging_points = np.exp(rng.normal(size=(500, 2)) * 6)
    np.testing.assert_allclose(
        compute_distances(spark, {0: points}),
        compute_distances(spark, {0: points, 1: slow_converging_points}),
        rtol=1e-9,
    )


def test_detects_multivariate_outlier_with_typical_individual_statistics(spark):
    rng = random.Random(26)

    def make_text(word_length: int, uppercase_percent: int) -> str:
        words = ["".join(rng.choices("abcdefghij", k=word_length)) for _ in range(200)]
        return " ".join(
            word.upper() if n < 2 * uppercase_percent else word
            for n, word in enumerate(words)
        )

    # In this synthetic source, the uppercase ratio rises with word length. The last text has short words but a high ratio.
    texts = [make_text(4 + n % 7, 10 + 5 * (n % 7)) for n in range(70)] + [
        make_text(5, 35)
    ]
    assert [
        row.doc_id
        for row in score_quality(documents(spark, enumerate(texts))).collect()
        if not row.kept
    ] == [70]


def test_predictions_agree_with_held_out_labels(spark, sample):
    labelled_df = quality_report(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row["quality"], row["kept"])
        for row in collect_rows(labelled_df.filter("NOT base_failed"))
    )
    assert confusion_matrix[1, True] >= 49 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= confusion_matrix[0, True]


def test_empty_input_returns_no_scores(spark):
    assert score_quality(documents(spark, [])).count() == 0
