"""Top-k rankings and percent-of-total calculations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.sql import identifier, identifiers, literal
from logloom.operators.frames import summarize, with_columns

# A frequent-items sketch of this size has a count error below 0.1% of its input rows.
MAX_TRACKED_VALUES = 3000

_MIN_SKETCHES = 16


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based ``rank`` column.

    Spark applies a rank limit (of up to 1,000, by default) in each task before the shuffle, so a
    large group is never shuffled in full.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {identifiers(keys)} ORDER BY {order_by})"
    )
    return with_columns(df, rank=rank_expr).filter(f"rank <= {k}")


def with_percent_of_total(counts: DataFrame, column: str) -> DataFrame:
    """Add each row's ``percent`` of the total of ``column``, without shuffling all rows to a single partition."""
    total = counts.selectExpr(f"sum({identifier(column)})").scalar()
    return counts.withColumn(
        "percent", F.try_divide(F.expr(f"100D * {identifier(column)}"), total)
    )


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent non-null values of each string column, counted exactly in one pass."""
    return _rank_top_values(
        summarize(
            _unpivot_values(df, columns), ["field", "value"], requests="count(*)"
        ),
        k,
    )


def top_values_approx(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Approximate ``top_values`` in one pass, shuffling a fixed number of sketches instead of all values.

    Each column's values are hashed across several sketches, which report only values guaranteed to be frequent.
    A sketch that reports none falls back to its minimum value, which is as infrequent as the rest, so a column
    without frequent values still yields ``k`` results.
    """
    sketches = summarize(
        _unpivot_values(df, columns),
        ["field", f"pmod(xxhash64(value), {max(_MIN_SKETCHES, 2 * k)})"],
        items=f"approx_top_k(value, {k}, {MAX_TRACKED_VALUES})",
        least="min(value)",
    )
    candidates_expr = (
        "if(size(items) > 0, items, array(struct(least AS item, 1L AS count)))"
    )
    return _rank_top_values(
        sketches.selectExpr("field", f"inline({candidates_expr}) AS (value, requests)"),
        k,
    )


def _unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = ", ".join(f"{literal(column)}, {identifier(column)}" for column in columns)
    return df.selectExpr(f"stack({len(columns)}, {pairs}) AS (field, value)").filter(
        "value IS NOT NULL"
    )


def _rank_top_values(counts: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(counts, ["field"], "requests DESC, value", k)
    return ranked.selectExpr("field", "rank", "value", "requests")
