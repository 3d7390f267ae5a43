"""Connected components and shortest paths. Each iteration is materialized, so executor loss recomputes only one."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from logloom.functions.sql import literal
from logloom.operators.frames import cached, summarize
from logloom.storage.folders import materialize, materialize_with_count

_LEVELS_PER_PLAN = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, label each non-isolated ``node`` with a representative node as its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node with
    the smallest hash in its neighbourhood. Each iteration removes a constant fraction of the nodes on
    average, even in a long chain, and the edges of a high-degree node collapse at once.
    """
    edges, edge_count = materialize_with_count(_to_undirected_edges(edges))
    contractions = []
    while edge_count:
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
        )
        representative_expr = (
            f"min_by(near, struct(xxhash64(near, {len(contractions)}), near))"
        )
        contractions.append(
            materialize(summarize(neighbours, ["node"], component=representative_expr))
        )
        edges, edge_count = materialize_with_count(
            _to_undirected_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", contractions[-1]), "b", contractions[-1]
                )
            )
        )

    labels = (
        contractions.pop()
        if contractions
        else edges.selectExpr("a AS node", "b AS component")
    )
    for contraction in reversed(contractions):
        labels = _relabel_nodes(contraction, "component", labels)
    return labels


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their component labels, leaving unlabelled nodes unchanged."""
    joined = df.join(
        labels.selectExpr(f"node AS {column}", "component AS _new"), column, "left"
    )
    return joined.selectExpr(
        f"* EXCEPT ({column}, _new)", f"coalesce(_new, {column}) AS {column}"
    )


def shortest_hop_counts(edges: DataFrame, root: str) -> DataFrame:
    """Given edges ``(graph, source, target)``, return the minimum ``hops`` from ``root`` to each reachable ``node``.

    All three columns are strings. A single breadth-first search covers all graphs. The edges are partitioned
    and sorted once, so joining them at each level shuffles only the frontier.
    """
    partitioned_edges = edges.select("graph", "source", "target").repartition(
        "graph", "source"
    )
    with cached(partitioned_edges.sortWithinPartitions("graph", "source")) as edges:
        frontier = visited = materialize(
            edges.selectExpr(
                "graph", f"{literal(root)} AS node", "0 AS hops"
            ).distinct()
        )
        for hops in count(1):
            out_edges = edges.join(
                frontier.selectExpr("graph", "node AS source"),
                ["graph", "source"],
                "left_semi",
            )
            neighbours = out_edges.selectExpr(
                "graph", "target AS node", f"{hops} AS hops"
            ).distinct()
            frontier, frontier_size = materialize_with_count(
                neighbours.join(visited, ["graph", "node"], "left_anti")
            )
            if not frontier_size:
                return visited
            visited = visited.union(frontier)
            if hops % _LEVELS_PER_PLAN == 0:
                visited = materialize(visited)
