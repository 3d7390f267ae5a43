"""Mixes sources to target weights by allocating a token budget across a hierarchy of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from logloom.functions.sql import Scalar, literal, literals
from logloom.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    null_safe_hash,
    select_with_row_key,
)
from logloom.operators.frames import summarize, with_columns
from logloom.operators.lookup import lookup_join
from logloom.storage.folders import materialize

HIERARCHY_LEVELS = ("domain", "lang", "source")

# Number of leading position bits used in each pass that narrows down the partial epoch's cutoff.
_LEADING_BITS = (8, 16, 64)


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and size of a data mixture.

    Weights are relative to sibling nodes. Unlisted values, including null, default to 1, and a weight of
    0 excludes a branch.
    """

    # Maps each source to its domain. Unlisted sources use ``default_domain``.
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    # Mixture size: ``total_tokens`` if set, otherwise a multiple of the corpus size.
    total_tokens: int | None = None
    corpus_multiple: float = 1.0
    # Maximum number of passes over a source.
    max_epochs: float = 1.0
    seed: int = 0
    # SQL expression for a document's token count, such as a column name. Defaults to the word count.
    token_count: str = f"regexp_count(text, {WORD_PATTERN})"

    def __post_init__(self) -> None:
        weights = [
            weight
            for level in HIERARCHY_LEVELS
            for weight in self.weights(level).values()
        ]
        if (
            min(*weights, self.total_tokens or 0, self.corpus_multiple, self.max_epochs)
            < 0
        ):
            raise ValueError("weights, sizes and epochs cannot be negative")

    def weights(self, level: str) -> Mapping[str, float]:
        """Return the weights for one of the ``HIERARCHY_LEVELS``."""
        return dict(
            zip(
                HIERARCHY_LEVELS,
                (self.domain_weights, self.lang_weights, self.source_weights),
            )
        )[level]


def sample_mixture(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per sample, with ``doc_id``, the ``HIERARCHY_LEVELS``, ``n_tokens`` and a zero-based ``epoch``.

    Each leaf of the hierarchy contributes as many full epochs as fit in its ``leaf_budget`` (see
    ``allocate_budgets``). A final partial epoch is ordered by a seeded hash and includes the documents that start
    within the budget. The result does not depend on the order or partitioning of the input.

    Documents without tokens, such as null or empty texts, are never sampled. Null is a valid language or source.
    Ids may be null or duplicated, and rows with the same id and text are sampled together. Very long texts are
    never truncated. Extra columns are ignored, and empty input returns no rows.
    """
    token_counts = materialize(_with_token_counts(documents, config, "doc_id"))
    sampled = _apply_sampling_plan(
        token_counts, _build_sampling_plan(token_counts, config), config
    )
    return sampled.selectExpr(
        "doc_id", *HIERARCHY_LEVELS, "n_tokens", "epoch", "budget AS leaf_budget"
    )


def mix_documents(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each full input row as many times as ``sample_mixture`` samples it. No text is shuffled."""
    plan = _build_sampling_plan(
        materialize(_with_token_counts(documents, config)), config
    )
    return _apply_sampling_plan(
        _with_token_counts(documents, config, "struct(*) AS _row"), plan, config
    ).select("_row.*")


def allocate_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add an integer token ``budget`` to each leaf, given its ``HIERARCHY_LEVELS`` and available ``tokens``.

    A node's budget is split among its children by weight. Each child is capped at its capacity, the tokens its
    leaves can supply in ``max_epochs``, and the excess is redistributed to its siblings. The cap applies at every
    level, so a shortfall propagates to a node's ancestors only after all its siblings are at capacity.
    """
    weight_exprs = {
        f"{level}_weight": f"double({_map_lookup_expr(level, config.weights(level), 1.0)})"
        for level in HIERARCHY_LEVELS
    }
    leaves = with_columns(
        leaves,
        **weight_exprs,
        **{
            f"node{n}": null_safe_hash("0", *HIERARCHY_LEVELS[:n])
            for n in range(len(HIERARCHY_LEVELS) + 1)
        },
    )
    leaves = with_columns(
        leaves,
        capacity=f"IF(least({', '.join(weight_exprs)}) > 0, tokens * double({config.max_epochs}), 0)",
    )

    total_budget = (
        f"sum(tokens) * {config.corpus_multiple}"
        if config.total_tokens is None
        else config.total_tokens
    )
    budgets = summarize(leaves, ["node0 AS node"], budget=f"double({total_budget})")
    for depth, weight_col in enumerate(weight_exprs):
        children = summarize(
            leaves.filter("capacity > 0"),
            [
                f"node{depth} AS node",
                f"node{depth + 1} AS child",
                f"{weight_col} AS weight",
            ],
            capacity="sum(capacity)",
        )
        budgets = _water_fill(children.join(budgets, "node"))
    allocated = leaves.join(
        budgets.withColumnRenamed("node", f"node{len(HIERARCHY_LEVELS)}"),
        f"node{len(HIERARCHY_LEVELS)}",
        "left",
    )
    return allocated.selectExpr(
        *HIERARCHY_LEVELS, "tokens", "bigint(round(coalesce(budget, 0))) AS budget"
    )


def _water_fill(children: DataFrame) -> DataFrame:
    """Allocate by water-filling: every child gets ``level`` tokens per unit of weight, up to its capacity.

    Children saturate in order of capacity / weight. Each child's candidate level assumes that exactly the children
    before it are saturated. No candidate exceeds the true level and one equals it, so the maximum is used.
    """
    preceding_capacity = "sum(capacity) OVER (PARTITION BY node ORDER BY capacity / weight, child) - capacity"
    remaining_weight = "sum(weight) OVER (PARTITION BY node ORDER BY capacity / weight DESC, child DESC)"
    levels = with_columns(
        children, level=f"(budget - ({preceding_capacity})) / {remaining_weight}"
    )
    return levels.selectExpr(
        "child AS node",
        "least(capacity, weight * max(level) OVER (PARTITION BY node)) AS budget",
    )


def _map_lookup_expr(key: str, mapping: Mapping[str, Scalar], default: Scalar) -> str:
    entries = literals(item for entry in mapping.items() for item in entry)
    return (
        f"coalesce(try_element_at(map({entries}), {key}), {literal(default)})"
        if mapping
        else literal(default)
    )


def _with_token_counts(
    documents: DataFrame, config: MixtureConfig, *columns: str
) -> DataFrame:
    return select_with_row_key(
        documents,
        f"{null_safe_hash('lang', 'source')} AS leaf",
        f"{_map_lookup_expr('source', config.domains, config.default_domain)} AS domain",
        "lang",
        "source",
        f"bigint({config.token_count}) AS n_tokens",
        *columns,
    )


def _with_epoch_positions(
    token_counts: DataFrame, leaves: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Add the leaf's columns and each document's ``position`` in the partial epoch that follows ``whole_epochs``."""
    joined = lookup_join(token_counts.filter("n_tokens > 0"), leaves, ["leaf"], "inner")
    return with_columns(
        joined, position=f"xxhash64({config.seed}, whole_epochs, {', '.join(ROW_KEY)})"
    )


def _build_sampling_plan(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the ``budget``, ``whole_epochs`` and partial epoch cutoff (``last_position``) for each ``leaf``.

    To avoid sorting documents, each pass sums tokens per position bucket and refines only the cutoff's bucket.
    """
    leaves = materialize(
        summarize(
            token_counts.filter("n_tokens > 0"),
            HIERARCHY_LEVELS,
            tokens="sum(n_tokens)",
        )
    )
    leaves = materialize(
        allocate_budgets(leaves, config).selectExpr(
            f"{null_safe_hash('lang', 'source')} AS leaf",
            "budget",
            "budget div tokens AS whole_epochs",
            "budget % tokens AS rest",
        )
    )
    cutoffs, in_cutoff_bucket = leaves, "true"
    for bits in _LEADING_BITS:
        bucket_expr = f"shiftright(position, {64 - bits})"
        cutoffs = _last_step_within_budget(
            _with_epoch_positions(token_counts, cutoffs, config).filter(
                in_cutoff_bucket
            ),
            bucket_expr,
        )
        cutoffs = materialize(
            cutoffs.selectExpr(
                "leaf", "whole_epochs", "step AS last_step", "rest - before AS rest"
            )
        )
        in_cutoff_bucket = f"{bucket_expr} = last_step"
    return materialize(
        leaves.join(
            cutoffs.selectExpr("leaf", "last_step AS last_position"), "leaf", "left"
        )
    )


def _last_step_within_budget(epoch_positions: DataFrame, bucket_expr: str) -> DataFrame:
    """Return each leaf's last bucket (``step``) starting within its remaining budget, and the tokens ``before`` it."""
    bucket_totals = summarize(
        epoch_positions,
        ["leaf", "whole_epochs", "rest", f"{bucket_expr} AS step"],
        tokens="sum(n_tokens)",
    )
    bucket_totals = with_columns(
        bucket_totals,
        before="sum(tokens) OVER (PARTITION BY leaf ORDER BY step) - tokens",
    )
    return bucket_totals.filter("before < rest AND rest <= before + tokens")


def _apply_sampling_plan(
    token_counts: DataFrame, plan: DataFrame, config: MixtureConfig
) -> DataFrame:
    repeat_count_expr = "int(whole_epochs) + IF(position <= last_position, 1, 0)"
    return _with_epoch_positions(token_counts, plan, config).selectExpr(
        "*", f"posexplode(array_repeat(true, {repeat_count_expr})) AS (epoch, _drawn)"
    )
