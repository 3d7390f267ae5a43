"""Joins and aggregations that handle skewed keys, where one group holds a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.frames import summarize, with_columns

_NUM_SALTS = 64
_SALT_BITMASK_AGG = "bit_or(shiftleft(1L, _salt))"
_BITMAP_WORDS = 2**19


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    salt_by: str,
    /,
    having: str = "true",
    **aggregates: str,
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window, this does not shuffle a whole group to one partition. Partial aggregates are computed before
    the shuffle, and the results are replicated only to the salts (hashed from ``salt_by``) in which the group has
    rows. Adaptive query execution can split the join further. ``group_cols`` must not contain nulls.
    """
    salted = _add_salt(df, salt_by)
    return _join_by_salt(
        salted,
        summarize(salted, group_cols, _salts=_SALT_BITMASK_AGG, **aggregates).filter(
            having
        ),
        group_cols,
    )


def salted_join(
    df: DataFrame, groups_df: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Inner join to a DataFrame with one row per group, salted as in ``with_group_aggregates``."""
    salted = _add_salt(df, salt_by)
    return _join_by_salt(
        salted,
        summarize(salted, join_keys, _salts=_SALT_BITMASK_AGG).join(
            groups_df, list(join_keys)
        ),
        join_keys,
    )


def bitmap_inner_join(
    keys_df: DataFrame, wide_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join with a bitmap prefilter that avoids shuffling most unmatched rows of ``wide_df``.

    The bitmap is built from ``keys_df`` and has at most 2**25 bits regardless of input size. As it saturates,
    more false positives reach the join, but the result is unchanged. ``keys_df`` is read twice.
    """
    return keys_df.join(
        _filter_by_bitmap(wide_df, keys_df, join_keys, "left_semi"), list(join_keys)
    )


def bitmap_anti_join(
    df: DataFrame, exclude_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Anti join, shuffling only the rows that match the bitmap (see ``bitmap_inner_join``). Reads both inputs twice."""
    false_positives = _filter_by_bitmap(df, exclude_df, join_keys, "left_semi").join(
        exclude_df, list(join_keys), "left_anti"
    )
    return _filter_by_bitmap(df, exclude_df, join_keys, "left_anti").unionByName(
        false_positives
    )


def assign_tiles(
    members: DataFrame,
    chunk_id: str,
    num_chunks: str,
    num_open_chunks: str | None = None,
) -> DataFrame:
    """Assign the members of each ``cell`` to ``tile``s (pairs of chunks) to split large cells across tasks.

    ``chunk_id`` ranges from 0 to ``num_chunks`` - 1. Every pair of members in a cell shares a tile. If
    ``num_open_chunks`` is set, this is only guaranteed for pairs with at least one chunk id below that value.
    """
    num_partners = (
        f"IF({chunk_id} < {num_open_chunks}, {num_chunks}, {num_open_chunks})"
        if num_open_chunks
        else num_chunks
    )
    paired = members.selectExpr(
        "*",
        f"bigint({chunk_id}) AS _own",
        f"explode(sequence(0L, {num_partners} - 1)) AS _other",
    )
    return paired.selectExpr(
        "* EXCEPT (_own, _other)",
        "xxhash64(cell, least(_own, _other), greatest(_own, _other)) AS tile",
    )


def _filter_by_bitmap(
    df: DataFrame, keys: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    word_index = (
        f"pmod(shiftright(xxhash64({', '.join(join_keys)}), 6), {_BITMAP_WORDS})"
    )
    bit_mask = f"shiftleft(1L, int(xxhash64({', '.join(join_keys)}) & 63))"
    bitmap = summarize(keys, [f"{word_index} AS _word"], _bits=f"bit_or({bit_mask})")
    return df.join(
        F.broadcast(bitmap),
        F.expr(f"{word_index} = _word AND _bits & {bit_mask} != 0"),
        how,
    )


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return with_columns(df, _salt=f"int(pmod(xxhash64({salt_by}), {_NUM_SALTS}))")


def _join_by_salt(
    salted: DataFrame, groups_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    salts_expr = (
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> bit_get(_salts, salt) = 1)"
    )
    replicated_groups = groups_df.selectExpr(
        "* EXCEPT (_salts)", f"explode({salts_expr}) AS _salt"
    )
    return salted.join(replicated_groups, [*join_keys, "_salt"]).drop("_salt")
