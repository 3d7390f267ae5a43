"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Most near-duplicate components are already star graphs, which need no iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logloom.llm.groups import with_group_aggregates
from logloom.operators.frames import summarize
from logloom.storage.folders import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    No step increases the edge count or collects all edges of a high-degree node in one task. Each iteration is
    materialized to the shared folder.
    """
    edges = materialize(_canonicalize_edges(input_edges))
    while _has_chains(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("a AS node", "b AS root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, near)")


def _has_chains(edges: DataFrame) -> bool:
    """Return whether any node has both a smaller neighbour and a degree greater than one."""
    node_stats = summarize(
        _symmetrize_edges(edges), ["node"], lowest="min(near)", degree="count(*)"
    )
    return node_stats.filter("lowest < node AND degree > 1").count() > 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min_neighbour = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "near", lowest="min(near)"
    )
    return with_min_neighbour.filter("near > node").selectExpr(
        "near AS a", "least(node, lowest) AS b"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = with_group_aggregates(edges, ["a"], "b", lowest="min(b)")
    return with_min_neighbour.selectExpr(
        "IF(b = lowest, a, b) AS a", "lowest AS b"
    ).distinct()
