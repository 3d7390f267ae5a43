"""The n-simplex projection of Connor, Vadicamo and Rabitti (2017).

The distances between n pivots define a base simplex in n - 1 dimensions, and a point's distances to the pivots define
an apex above it. The distance between two points is bounded below by the distance between their apexes, and above by
the distance from one apex to the other's reflection across the base.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Skip pivots that push the Gram matrix condition number above this, keeping rounding errors well within the margin.
_MAX_CONDITION = 1e6
_ROUNDING_MARGIN = 1e-3


def is_in_exact_float_range(points: np.ndarray) -> np.ndarray:
    """Return a mask of the integer points small enough for squared distances to be exact in floating point."""
    return (
        np.abs(points).max(axis=1, initial=0) < (2**48 / max(points.shape[1], 1)) ** 0.5
    )


@dataclass(frozen=True)
class Simplex:
    """Pivots and the vertices of their base simplex. ``corners`` omits the first vertex, which is the origin."""

    pivots: np.ndarray
    corners: np.ndarray

    @classmethod
    def spanned_by(cls, candidates: np.ndarray) -> Simplex:
        """Build a simplex by greedily selecting affinely independent candidates as pivots."""
        candidates = candidates[is_in_exact_float_range(candidates)]
        pivots = (
            candidates[:1] if len(candidates) else np.zeros((1, candidates.shape[1]))
        )
        for candidate in candidates[1:]:
            extended = np.vstack([pivots, candidate])
            eigenvalues = np.linalg.eigvalsh(_edge_gram_matrix(extended))
            if eigenvalues[0] * _MAX_CONDITION > eigenvalues[-1]:
                pivots = extended
        return cls(pivots, np.linalg.cholesky(_edge_gram_matrix(pivots)))

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Return each point's apex, with altitude as the last coordinate, or NaN if outside the exact float range."""
        in_range = is_in_exact_float_range(points)[:, None]
        sq_distances = _squared_distances(np.where(in_range, points, 0), self.pivots)
        edge_dot_products = (
            sq_distances[:, :1]
            - sq_distances[:, 1:]
            + _edge_gram_matrix(self.pivots).diagonal()
        ) / 2
        base_coords = np.linalg.solve(self.corners, edge_dot_products.T).T
        altitude = np.sqrt(
            np.maximum(sq_distances[:, 0] - (base_coords**2).sum(axis=1), 0)
        )
        return np.where(in_range, np.column_stack([base_coords, altitude]), np.nan)


def distance_bounds(
    apexes: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the pairwise distances, widened to allow for rounding error."""
    reflected = np.column_stack([others[:, :-1], -others[:, -1]])
    margin = _ROUNDING_MARGIN * np.add.outer(
        np.linalg.norm(apexes, axis=1), np.linalg.norm(others, axis=1)
    )
    lower, upper = (
        np.sqrt(np.maximum(_squared_distances(apexes, targets), 0))
        for targets in (others, reflected)
    )
    return lower - margin, upper + margin


def nearest_candidate_mask(apexes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return a mask of each point's nearest-neighbour candidates after pruning by bounds. NaN bounds never prune."""
    lower, upper = distance_bounds(apexes, others)
    return ~(lower > np.fmin.reduce(upper, axis=1, keepdims=True))


def _edge_gram_matrix(pivots: np.ndarray) -> np.ndarray:
    edges = pivots[1:] - pivots[0]
    return edges @ edges.T


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return (
        np.add.outer((points**2).sum(axis=1), (others**2).sum(axis=1))
        - 2 * points @ others.T
    )
