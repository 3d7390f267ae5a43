"""Test clustering against an exact-integer Python k-means, and the simplex bounds against true distances."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm.clustering import cluster_vectors
from logloom.llm.jobs import embedding_clusters
from logloom.llm.simplex import Simplex, distance_bounds, nearest_candidate_mask
from tests.compare import assert_same_rows
from tests.llm.made_up import with_conflicting_columns

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def reference_k_means(
    rows: list[tuple], k: int, dimensions: int, n_iterations: int, seed: int
) -> tuple[list, list[dict]]:
    points = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled = sorted(
        ("z" if n is None else sha256(f"{seed}:{n}".encode()).hexdigest(), point)
        for n, point in points
    )
    centroids = [point for _, point in shuffled[:k]]

    def find_nearest(point: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(point, centroid)), n)
            for n, centroid in enumerate(centroids)
        )

    for _ in range(n_iterations):
        assignments = [find_nearest(point)[1] for _, point in points]
        for n in set(assignments):
            cluster_points = [
                point
                for (_, point), cluster in zip(points, assignments)
                if cluster == n
            ]
            centroids[n] = [
                sum(values) // len(cluster_points) for values in zip(*cluster_points)
            ]
    return centroids, [
        dict(zip(("vec_id", "distance", "cluster"), (n, *find_nearest(point))))
        for n, point in points
    ]


def assert_matches_reference(spark, rows: list[tuple], k: int, dimensions: int) -> None:
    table = pa.Table.from_pylist(
        [dict(zip(VECTORS_SCHEMA.names, row)) for row in rows], VECTORS_SCHEMA
    )
    result = cluster_vectors(
        with_conflicting_columns(spark.createDataFrame(table).repartition(3)),
        k,
        dimensions,
        rounds=3,
        seed=5,
    )
    centroids, expected = reference_k_means(rows, k, dimensions, 3, 5)
    assert result.centroids == centroids
    for cluster, inertia in zip(range(len(centroids)), result.inertias, strict=True):
        assert inertia == sum(
            row["distance"] for row in expected if row["cluster"] == cluster
        )
    expected_int64 = [
        row | {"distance": None} if row["distance"] >= 2**63 else row
        for row in expected
    ]
    assert_same_rows(result.assignments, expected_int64)


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    grid = (np.random.default_rng(41).integers(-2, 3, (300, 3)) / 1024).tolist()
    invalid = [
        None,
        [],
        [1.0, 2.0],
        [0.0] * 4,
        [None, 0.0, 0.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
    ]
    rows = [
        *enumerate([*grid, *[[0.0, -1e-9, 0.0]] * 150, *invalid]),
        (None, grid[0]),
        (7, grid[1]),
        (7, grid[1]),
    ]
    assert_matches_reference(spark, rows, k=9, dimensions=3)


@pytest.mark.parametrize("magnitude", [1e5, 3e38])
def test_large_components_do_not_lose_precision(spark, magnitude):
    vectors = (
        np.random.default_rng(42).normal(size=(60, 4))
        * np.where(np.arange(60) % 20, 1, magnitude)[:, None]
    )
    assert_matches_reference(
        spark, list(enumerate(vectors.tolist())), k=3, dimensions=4
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [0.5, 0.5]), (None, [0.5, 0.5])]]
)
def test_handles_fewer_vectors_than_centroids(spark, rows):
    assert_matches_reference(spark, rows, k=4, dimensions=2)


def test_embedding_clusters_matches_reference_on_sample_data(spark, sample):
    table = pyarrow.parquet.read_table(
        f"{sample}/embeddings.parquet", columns=VECTORS_SCHEMA.names
    )
    centroids, expected = reference_k_means(
        list(zip(*table.to_pydict().values())), 8, 64, 10, 3
    )
    for row in expected:
        row["cluster_inertia"] = sum(
            other["distance"]
            for other in expected
            if other["cluster"] == row["cluster"]
        )
        row["inertia"] = sum(other["distance"] for other in expected)
        row["centroid_sha256"] = sha256(
            ",".join(map(str, centroids[row["cluster"]])).encode()
        ).hexdigest()
    assert_same_rows(embedding_clusters(spark, sample), expected)


@settings(deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 12),
    st.sampled_from([1, 50, 10**6]),
    st.sampled_from([0, 10**6]),
)
def test_distance_bounds_hold_for_degenerate_pivots(seed, dimensions, scale, offset):
    rng = np.random.default_rng(seed)
    points = (
        np.floor(
            rng.normal(size=(40, dimensions)) * scale * rng.random(dimensions) ** 6
        ).clip(-2e6, 2e6)
        + offset
    )
    apexes = Simplex.spanned_by(points[:8]).apexes(points)
    lower, upper = distance_bounds(apexes, apexes)
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    assert (lower <= distances).all() and (distances <= upper).all()


def test_distance_bounds_prune_most_centroids_for_clustered_points():
    rng = np.random.default_rng(43)
    centroids = np.floor(rng.normal(size=(8, 64)) * 1000)
    points = np.floor(
        centroids[rng.integers(8, size=500)] + rng.normal(size=(500, 64)) * 300
    )
    simplex = Simplex.spanned_by(points[:24])
    assert (
        nearest_candidate_mask(simplex.apexes(points), simplex.apexes(centroids))
        .sum(axis=1)
        .mean()
        < 2
    )
