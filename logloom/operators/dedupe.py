"""Deduplication by key.

These operators use aggregations, so each task partially deduplicates its rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logloom.functions.sql import identifier, identifiers
from logloom.operators.frames import summarize, with_columns


def deduplicate_by_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str], where: str = "true"
) -> DataFrame:
    """Return the first row per key, preserving its null values, if that row satisfies ``where``.

    Rows that fail the filter still take part in the ordering, but only their key and sort columns are shuffled.
    """
    key_columns = [identifier(key) for key in keys]
    row_expr = f"if({where}, struct({identifiers(name for name in frame.columns if name not in keys)}), NULL)"
    first_rows = summarize(
        frame, key_columns, _row=f"min_by({row_expr}, struct({identifiers(order_by)}))"
    )
    return first_rows.filter("_row IS NOT NULL").selectExpr(*key_columns, "_row.*")


def deduplicate_by_id(
    frame: DataFrame, id_column: str, order_by: Sequence[str], where: str = "true"
) -> DataFrame:
    """Like ``deduplicate_by_key``, but treat null IDs as distinct. ``order_by`` must uniquely identify a row.

    Rows with a null ID are grouped by their ``order_by`` values, which avoids skew on the null key.
    """
    fallback_keys = {
        f"_own_{name}": f"if({identifier(id_column)} IS NULL, {identifier(name)}, NULL)"
        for name in order_by
    }
    return deduplicate_by_key(
        with_columns(frame, **fallback_keys),
        [id_column, *fallback_keys],
        order_by,
        where,
    ).drop(*fallback_keys)


def latest_per_key(
    frame: DataFrame, keys: Sequence[str], order_by: Sequence[str], **totals: str
) -> DataFrame:
    """Return the latest row per key, preserving its null values, with ``totals`` aggregated over the key's rows."""
    key_columns = [identifier(key) for key in keys]
    row_expr = f"struct({identifiers(name for name in frame.columns if name not in (*keys, *totals))})"
    latest_rows = summarize(
        frame,
        key_columns,
        _row=f"max_by({row_expr}, struct({identifiers(order_by)}))",
        **totals,
    )
    return latest_rows.selectExpr(*key_columns, "_row.*", *map(identifier, totals))
