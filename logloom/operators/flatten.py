"""Flattens nested JSON into one row per leaf."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logloom.functions.sql import literal
from logloom.operators.frames import evaluate_once

_VALUE_KIND_SQL = """
    CASE substr(_type, 1, 4)
        WHEN 'STRI' THEN 'string' WHEN 'BOOL' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'OBJE' THEN 'object' WHEN 'ARRA' THEN 'array' ELSE 'number'
    END"""


def flatten_json(
    df: DataFrame,
    json_expr: str,
    keep: Sequence[str],
    depth: int = 10,
    key_marks: tuple[str, str] = (".", ""),
    index_marks: tuple[str, str] = ("[", "]"),
) -> DataFrame:
    """Flatten the JSON objects in ``json_expr`` into one row per leaf, without a shuffle.

    A leaf is a scalar, a null, an empty container, or any value at the maximum ``depth``. Each row has the
    ``keep`` columns, a ``path`` such as ``a.b[1].c``, a ``kind``, and ``number_value`` for a number or
    ``text_value`` for a string, boolean or container. Containers are serialized as compact JSON with sorted keys.
    """

    def variant_to_map(node: str) -> str:
        return f"try_variant_get({node}, '$', 'map<string,variant>')"

    # Only nodes produced by the previous iteration can have children; the rest are already leaves.
    expandable_node = "if(_is_new, _node, NULL)"
    top_level = variant_to_map(f"try_parse_json({json_expr})")
    nodes = df.selectExpr(
        *keep, f"explode({top_level}) AS (path, _node)", "true AS _is_new"
    )
    member_path = (
        f"concat(path, {literal(key_marks[0])}, _key, {literal(key_marks[1])})"
    )
    element_path = (
        f"concat(path, {literal(index_marks[0])}, _index, {literal(index_marks[1])})"
    )
    for _ in range(depth - 1):
        nodes = (
            nodes.selectExpr(
                "*",
                f"explode_outer({variant_to_map(expandable_node)}) AS (_key, _member)",
            )
            .selectExpr(
                "*",
                f"posexplode_outer(try_variant_get({expandable_node}, '$', 'array<variant>')) AS (_index, _element)",
            )
            .selectExpr(
                *keep,
                f"coalesce({member_path}, {element_path}, path) AS path",
                "coalesce(_member, _element, _node) AS _node",
                "_key IS NOT NULL OR _index IS NOT NULL AS _is_new",
            )
        )
    leaves = evaluate_once(nodes, "_type", "schema_of_variant(_node)").selectExpr(
        "*", f"{_VALUE_KIND_SQL} AS kind"
    )
    return leaves.selectExpr(
        *keep,
        "path",
        "kind",
        "if(kind = 'number', NULL, try_variant_get(_node, '$', 'string')) AS text_value",
        "if(kind = 'number', try_variant_get(_node, '$', 'double'), NULL) AS number_value",
    )
