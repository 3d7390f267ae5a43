"""Filters out documents that are too short, too repetitive, or outliers within their language and source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logloom.functions.sql import let, literal
from logloom.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    to_keyed_struct,
    null_safe_hash,
    select_with_row_key,
)
from logloom.llm.groups import bitmap_anti_join
from logloom.llm.robust_covariance import chi_square_quantile, with_robust_distances
from logloom.operators.frames import with_columns
from logloom.storage.folders import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The fraction of documents that would be flagged as outliers if their features were normally distributed.
FALSE_POSITIVE_RATE = 1e-4

# Outlier detection features, each mapped to its minimum standard deviation. Without this floor, a group in
# which most documents have no symbols or duplicate lines would reject every document that has one.
# In such a group, either repetition feature alone causes rejection from about 46%, below ``MAX_REPEAT_PERCENT``.
FEATURES = {
    "ln(word_chars / n_words)": 0.02,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_non_letters / word_chars))": 0.05,
    "asin(sqrt(n_capitals / word_chars))": 0.02,
    "asin(sqrt(n_dup_lines / n_lines))": 0.14,
    "asin(sqrt(n_repeat_words / n_words))": 0.14,
}

_QUALITY_INPUT_COLUMNS = ("text", "lang", "source")
_LOWERCASE_OR_SPACE_RUN = literal(r"[\p{Ll}\x20\x09-\x0D]+")
_CONTROL_SPACE = literal(r"[\x09-\x0D]")
_SYMBOL = literal("[#*$%&|<>]")
_NON_LETTER = literal(r"[^\p{L}\p{M}]")
_UPPERCASE_LETTER = literal(r"\p{Lu}")


def score_quality(
    documents: DataFrame, false_positive_rate: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Return ``doc_id``, the counts below, ``base_failed``, ``kept`` and ``distance`` for each input row.

    - ``n_words`` and ``word_chars``: words, and the code points they contain
    - ``n_symbols``: markup characters, ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text

    A document with fewer than ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` repeated words fails the base
    rules, as do null and empty texts. The rest are scored by the robust ``distance`` of their ``FEATURES`` within
    their (``lang``, ``source``) group and kept unless they are outliers. Null is treated as a regular language or
    source, and the only document in a group is kept. Ids may be null or duplicated; duplicate rows each count and
    get the same result. A very long text is processed in full by a single task. Extra columns are ignored, and empty
    input returns no rows.
    """
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return _compute_quality_flags(documents, false_positive_rate).select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    documents: DataFrame, false_positive_rate: float = FALSE_POSITIVE_RATE
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with all their original columns."""
    # Materialize first, or the filter would inline every step of the distance calculation into one huge expression.
    flags_df = materialize(
        _compute_quality_flags(documents, false_positive_rate).select(*ROW_KEY, "kept")
    )
    return bitmap_anti_join(
        to_keyed_struct(documents, _QUALITY_INPUT_COLUMNS),
        flags_df.filter("NOT kept").select(ROW_KEY),
        ROW_KEY,
    ).select("_row.*")


def _compute_quality_flags(
    documents: DataFrame, false_positive_rate: float
) -> DataFrame:
    stats_df = with_columns(
        materialize(_compute_text_statistics(documents)),
        base_failed=f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words",
    )
    features_df = with_columns(
        stats_df.filter("NOT base_failed"), x=f"array({', '.join(FEATURES)})"
    )
    scored_df = with_robust_distances(features_df, list(FEATURES.values())).drop("x")
    max_distance = chi_square_quantile(1 - false_positive_rate, len(FEATURES)) ** 0.5
    combined_df = scored_df.unionByName(
        stats_df.filter("base_failed"), allowMissingColumns=True
    )
    return with_columns(
        combined_df, kept=f"NOT base_failed AND distance <= {literal(max_distance)}"
    )


def _compute_text_statistics(documents: DataFrame) -> DataFrame:
    texts_df = select_with_row_key(
        documents,
        "doc_id",
        f"{null_safe_hash('lang', 'source')} AS group",
        "coalesce(text, '') AS text",
        content=_QUALITY_INPUT_COLUMNS,
    )
    tokenized_df = with_columns(
        texts_df,
        words=f"array_remove(split(regexp_replace(text, {_CONTROL_SPACE}, ' '), ' '), '')",
        # Stripping whitespace and lowercase letters leaves few characters, so the per-class counts are cheap.
        unusual=f"regexp_replace(text, {_LOWERCASE_OR_SPACE_RUN}, '')",
        lines=rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN})",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": f"regexp_count(unusual, {_SYMBOL})",
        "n_non_letters": f"regexp_count(unusual, {_NON_LETTER})",
        "n_capitals": f"regexp_count(unusual, {_UPPERCASE_LETTER})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_trigram_words("words"),
    }
    return tokenized_df.selectExpr(
        *ROW_KEY,
        "doc_id",
        "group",
        *(f"bigint({sql}) AS {name}" for name, sql in count_exprs.items()),
    )


def _count_repeated_trigram_words(words: str) -> str:
    """Build a SQL expression that counts the words covered by repeated trigrams.

    Sorting makes equal trigrams adjacent. Each repeat then adds only the words not covered by the previous one.
    """
    trigrams_expr = f"""sort_array(transform(
        {_colliding_trigram_starts(words)},
        at -> struct(concat_ws(' ', {words}[at], {words}[at + 1], {words}[at + 2]) AS triple, at)))"""
    repeat_predicate = "(this, n) -> this.triple = get(triples, n - 1).triple OR this.triple = get(triples, n + 1).triple"
    starts_expr = let(
        "triples", trigrams_expr, f"sort_array(filter(triples, {repeat_predicate}).at)"
    )
    increments_expr = "transform(starts, (at, n) -> least(3, at - get(starts, n - 1)))"
    return let(
        "starts", starts_expr, f"aggregate({increments_expr}, 0, (sum, n) -> sum + n)"
    )


def _colliding_trigram_starts(words: str) -> str:
    """Build a SQL expression for the start indices of trigrams that share a hash, as only those can be equal.

    Each 32-bit hash and its start index are packed into a single sort key.
    """
    keys_expr = f"""sort_array(transform(
        slice({words}, 1, greatest(size({words}) - 2, 0)),
        (word, at) -> shiftleft(xxhash64(word, {words}[at + 1], {words}[at + 2]), 32) | at))"""
    collision_predicate = " OR ".join(
        f"shiftright(key ^ get(keys, n {sign} 1), 32) = 0" for sign in "-+"
    )
    return let(
        "keys",
        keys_expr,
        f"transform(filter(keys, (key, n) -> {collision_predicate}), key -> int(key & {2**32 - 1}))",
    )
