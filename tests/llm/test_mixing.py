"""Test token budgets against hand-computed values, and sampling against a sort-based reference."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest

from logloom.llm.corpus import select_with_row_key
from logloom.llm.mixing import (
    MixtureConfig,
    allocate_budgets,
    sample_mixture,
    mix_documents,
)
from tests.compare import collect_rows
from tests.llm.made_up import (
    WORD_PATTERN,
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

LEAF_GROUPS = [
    ("web", "en", "a", 1000),
    ("web", "en", "b", 50),
    ("web", "de", "a", 300),
    ("books", "en", "c", 2000),
]


@pytest.mark.parametrize(
    ("recipe", "budgets"),
    [
        (MixtureConfig(total_tokens=400), [50, 50, 100, 200]),
        (MixtureConfig(total_tokens=1000), [200, 50, 250, 500]),
        (MixtureConfig(total_tokens=2000), [650, 50, 300, 1000]),
        (MixtureConfig(total_tokens=3000), [1000, 50, 300, 1650]),
        (MixtureConfig(total_tokens=9000), [1000, 50, 300, 2000]),
        (MixtureConfig(total_tokens=2000, max_epochs=2), [400, 100, 500, 1000]),
        (
            MixtureConfig(
                total_tokens=400, domain_weights={"web": 3}, source_weights={"a": 4}
            ),
            [120, 30, 150, 100],
        ),
        (MixtureConfig(total_tokens=400, source_weights={"a": 0}), [0, 50, 0, 350]),
        (MixtureConfig(corpus_multiple=0), [0, 0, 0, 0]),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(spark, recipe, budgets):
    leaves_df = spark.createDataFrame(
        LEAF_GROUPS, "domain string, lang string, source string, tokens bigint"
    )
    assert set(map(tuple, allocate_budgets(leaves_df, recipe).collect())) == {
        (*leaf, n) for leaf, n in zip(LEAF_GROUPS, budgets)
    }


def test_samples_full_epochs_then_seeded_partial_epoch_per_leaf(spark):
    rng = random.Random(11)
    sources = rng.choices(["crawl", "wiki", None], [90, 3, 7], k=6000)
    rows = [
        (n, random_text(rng, rng.randint(1, 12)), rng.choice(["en", "de"]), source)
        for n, source in enumerate(sources)
    ]
    df = with_conflicting_columns(documents(spark, rows + edge_case_rows(rng)))
    config = MixtureConfig(
        domains={"wiki": "books"},
        domain_weights={"web": 12},
        total_tokens=30_000,
        max_epochs=2.5,
        seed=3,
    )
    sampled_rows = collect_rows(sample_mixture(df, config))

    sort_keys_expr = (
        "transform(sequence(0L, 2L), epoch -> xxhash64(3, epoch, _id, _hash)) AS order"
    )
    all_rows = collect_rows(
        select_with_row_key(df, "doc_id", "text", "lang", "source").selectExpr(
            "*", sort_keys_expr
        )
    )
    expected = Counter()
    budgets = {(row["lang"], row["source"]): row["leaf_budget"] for row in sampled_rows}
    for leaf, remaining in budgets.items():
        leaf_rows = [
            row
            for row in all_rows
            if (row["lang"], row["source"]) == leaf
            and WORD_PATTERN.search(row["text"] or "")
        ]
        last_sort_key = None
        for epoch in range(3):
            for row in sorted(leaf_rows, key=lambda row: row["order"][epoch]):
                if remaining > 0 or row["order"][epoch] == last_sort_key:
                    expected[row["doc_id"], epoch] += 1
                    remaining = remaining - len(WORD_PATTERN.findall(row["text"]))
                    last_sort_key = row["order"][epoch]
    assert Counter((row["doc_id"], row["epoch"]) for row in sampled_rows) == expected
    assert sum(budgets.values()) == pytest.approx(30_000, abs=len(budgets))

    mixed_df = mix_documents(df.repartition(5), config)
    assert mixed_df.columns == df.columns
    assert Counter(row["doc_id"] for row in collect_rows(mixed_df)) == Counter(
        row["doc_id"] for row in sampled_rows
    )
    reseeded_rows = collect_rows(sample_mixture(df, replace(config, seed=4)))
    assert {row["doc_id"] for row in reseeded_rows} != {
        row["doc_id"] for row in sampled_rows
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_sample_is_empty_when_input_has_no_tokens(spark, rows):
    assert sample_mixture(documents(spark, rows), MixtureConfig()).count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(lang_weights={"en": -1})
