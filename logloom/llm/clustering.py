"""K-means on integer-quantized embeddings, so results are independent of partitioning and floating-point error.

Each vector's distances to a few pivots are computed once and stored as its apex; see ``simplex``. Each iteration
uses the apexes to prune most centroids and computes exact distances only to the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.simplex import Simplex, is_in_exact_float_range, nearest_candidate_mask
from logloom.operators.frames import summarize
from logloom.storage.folders import materialize

_DIGIT_BITS = 32
# Small enough that a block's sum of squared distances fits in 64 bits for vectors in the exact float range.
_BLOCK_ROWS = 4096

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ClusteringResult:
    """Final centroids, their sums of squared distances, and assignments (``vec_id``, ``cluster``, ``distance``)."""

    centroids: list[list[int]]
    inertias: list[int]
    assignments: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    dimensions: int,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 0,
    n_pivots: int = 24,
) -> ClusteringResult:
    """Run k-means on rows of ``vec_id`` and ``embedding``, quantizing each component to ``floor(scale * x)``.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each iteration assigns
    every vector to its nearest centroid (lowest index on ties) and updates each centroid to the floor of its cluster's
    mean. Empty clusters keep their centroid. A final assignment pass follows. Only per-centroid sums are shuffled.

    An embedding is dropped if it is null, its length is not ``dimensions``, or any component is null or non-finite
    after scaling. Ids may be duplicated or null; initialization sorts null ids last and breaks ties by embedding.
    Duplicate rows are counted separately. With fewer than ``k`` vectors there is one centroid per vector, and empty
    input gives none. Arithmetic is exact at any magnitude, but a ``distance`` that overflows 64 bits is null.
    Extra columns are ignored.
    """
    if min(k, dimensions, scale, n_pivots) < 1 or rounds < 0:
        raise ValueError(
            "k, dimensions, scale and n_pivots must be positive, and rounds not negative"
        )
    is_valid = f"size(embedding) = {dimensions} AND forall(embedding, x -> abs(double(x) * {scale}) < double('Infinity'))"
    valid_vectors = vectors.filter(is_valid).selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS point"
    )
    sample_order = F.expr(f"sha2(concat('{seed}:', vec_id), 256)").asc_nulls_last()
    sample = [
        row.point
        for row in valid_vectors.orderBy(sample_order, "point")
        .limit(max(k, n_pivots))
        .collect()
    ]
    if not sample:
        return ClusteringResult(
            [], [], valid_vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance")
        )

    initial_points = np.floor(np.array(sample) * scale)
    simplex = Simplex.spanned_by(initial_points[:n_pivots])
    centroids = _to_python_ints(initial_points[:k])
    project = partial(_project_points, simplex=simplex, scale=scale)
    points = materialize(
        valid_vectors.mapInArrow(
            project, "vec_id bigint, point array<double>, apex array<double>"
        )
    )
    counts, inertias, sums = _compute_cluster_totals(points, simplex, centroids)
    for _ in range(rounds):
        new_centroids = np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
        if (new_centroids == centroids).all():
            break
        centroids = new_centroids
        counts, inertias, sums = _compute_cluster_totals(points, simplex, centroids)
    assign_labels = partial(_label_points, simplex=simplex, centroids=centroids)
    assignments = points.mapInArrow(
        assign_labels, "vec_id bigint, cluster int, distance bigint"
    )
    return ClusteringResult(centroids.tolist(), inertias.ravel().tolist(), assignments)


def within_64_bits(number: int) -> int | None:
    """Return the non-negative ``number`` if it fits in a bigint column, otherwise None."""
    return number if number < 2**63 else None


def _compute_cluster_totals(
    points: DataFrame, simplex: Simplex, centroids: np.ndarray
) -> list[np.ndarray]:
    """Return the vector count, sum of squared distances and vector sum of each cluster.

    Tasks emit their partial sums as base-2**32 digits, so Spark can aggregate arbitrarily large totals.
    """
    compute_sums = partial(_compute_partial_sums, simplex=simplex, centroids=centroids)
    digits = points.mapInArrow(compute_sums, "cell bigint, shift bigint, digit bigint")
    totals = np.zeros((len(centroids), 2 + centroids.shape[1]), object)
    for cell, shift, digit in summarize(
        digits, ["cell", "shift"], digit="sum(digit)"
    ).collect():
        totals.flat[cell] += digit << shift
    return np.hsplit(totals, [1, 2])


def _project_points(batches: Batches, simplex: Simplex, scale: int) -> Batches:
    for block in _split_batches(batches):
        points = np.floor(_to_matrix(block["point"]) * scale)
        apexes = simplex.apexes(points)
        yield pa.record_batch(
            {
                "vec_id": block["vec_id"],
                "point": _to_list_array(points),
                "apex": _to_list_array(apexes),
            }
        )


def _compute_partial_sums(
    batches: Batches, simplex: Simplex, centroids: np.ndarray
) -> Batches:
    totals = np.zeros((len(centroids), 2 + centroids.shape[1]), object)
    for _, points, labels, distances in _assign_to_centroids(
        batches, simplex, centroids
    ):
        order = np.argsort(labels)
        clusters, starts = np.unique(labels[order], return_index=True)
        terms = np.column_stack([np.ones_like(distances), distances, points])
        totals[clusters] += np.add.reduceat(terms[order], starts).astype(object)
    digits = [
        {
            "cell": cell,
            "shift": shift,
            "digit": (abs(total) >> shift) % 2**_DIGIT_BITS * (1 if total > 0 else -1),
        }
        for cell, total in enumerate(totals.flat)
        for shift in range(0, total.bit_length(), _DIGIT_BITS)
    ]
    if digits:
        yield pa.RecordBatch.from_pylist(digits)


def _label_points(batches: Batches, simplex: Simplex, centroids: np.ndarray) -> Batches:
    for ids, _, labels, distances in _assign_to_centroids(batches, simplex, centroids):
        int64_distances = pa.array(
            map(within_64_bits, distances) if distances.dtype == object else distances,
            pa.int64(),
        )
        yield pa.record_batch(
            {
                "vec_id": ids,
                "cluster": labels.astype(np.int32),
                "distance": int64_distances,
            }
        )


def _assign_to_centroids(
    batches: Batches, simplex: Simplex, centroids: np.ndarray
) -> Iterator[tuple]:
    """Yield the ids, integer points, nearest centroid indices and squared distances for each block."""
    float_centroids = centroids.astype(float)
    apexes = simplex.apexes(float_centroids)
    centroids_in_range = is_in_exact_float_range(float_centroids).all()
    for block in _split_batches(batches):
        points = _to_matrix(block["point"])
        points = (
            points.astype(np.int64)
            if centroids_in_range and is_in_exact_float_range(points).all()
            else _to_python_ints(points)
        )
        labels = np.full(len(points), -1)
        distances = np.zeros(len(points), points.dtype)
        for cluster, candidate_mask in enumerate(
            nearest_candidate_mask(_to_matrix(block["apex"]), apexes).T
        ):
            rows = np.flatnonzero(candidate_mask)
            candidate_distances = (
                (points[rows] - centroids[cluster].astype(points.dtype)) ** 2
            ).sum(axis=1)
            is_closer = (labels[rows] < 0) | (candidate_distances < distances[rows])
            labels[rows[is_closer]], distances[rows[is_closer]] = (
                cluster,
                candidate_distances[is_closer],
            )
        yield block["vec_id"], points, labels, distances


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    """Convert integral values to arbitrary-precision Python ints to avoid overflow."""
    return np.frompyfunc(int, 1, 1)(values)


def _split_batches(batches: Batches) -> Batches:
    return (
        batch.slice(start, _BLOCK_ROWS)
        for batch in batches
        for start in range(0, batch.num_rows, _BLOCK_ROWS)
    )


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
