"""Projects a log onto an allow-list of fields."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from logloom.functions.entries import lookup_entry
from logloom.functions.sql import identifier


def select_allowed_fields(
    df: DataFrame, map_column: str, allow_list: Sequence[str]
) -> DataFrame:
    """Select one column per name in ``allow_list``, keeping all rows.

    Names are matched literally and case-sensitively. Each resolves to the column of that name, falling back to
    the first entry with that key in ``map_column``, then to null. In output column names, ``-`` and ``.`` are
    replaced with ``_``, and case-insensitive collisions get the suffixes ``_2``, ``_3`` and so on.
    """
    if isinstance(allow_list, str) or not allow_list:
        raise ValueError("an allow-list is a list of at least one name")
    used_aliases, select_exprs = set(), []
    for name in dict.fromkeys(allow_list):
        sanitized = re.sub(r"[-.]", "_", name)
        candidates = (
            sanitized if suffix == 1 else f"{sanitized}_{suffix}" for suffix in count(1)
        )
        alias = next(
            candidate
            for candidate in candidates
            if candidate.lower() not in used_aliases
        )
        used_aliases.add(alias.lower())
        value_expr = (
            identifier(name)
            if name in df.columns
            else lookup_entry(identifier(map_column), name)
        )
        select_exprs.append(f"{value_expr} AS {identifier(alias)}")
    return df.selectExpr(*select_exprs)
