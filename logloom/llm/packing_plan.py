"""Plans sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

Planning uses only the histogram, so its cost depends on the window size rather than the number of pieces.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

# Each entry holds the piece sizes in one window and the number of windows with that layout.
PackingPlan = list[tuple[tuple[int, ...], int]]


def plan_windows(histogram: np.ndarray) -> PackingPlan:
    """Pack exactly ``histogram[size]`` pieces of each size into windows of size ``len(histogram) - 1``."""
    window = len(histogram) - 1
    combinations = enumerate_full_combinations(window)
    repeat_counts = solve_repeat_counts(combinations, histogram)
    remaining, plan = histogram.astype(np.int64), []
    for index in np.argsort(-repeat_counts, kind="stable")[
        : np.count_nonzero(repeat_counts)
    ]:
        sizes = tuple(size for size in combinations[index].tolist() if size)
        # Cap the count so that rounding up never uses more pieces than remain.
        count = int(
            min(
                round(repeat_counts[index]),
                *(remaining[size] // sizes.count(size) for size in sizes),
            )
        )
        if count:
            plan.append((sizes, count))
            np.subtract.at(remaining, list(sizes), count)
    return plan + best_fit_decreasing(remaining)


def enumerate_full_combinations(window: int) -> np.ndarray:
    """Return all ways to fill a window exactly with up to three pieces, as zero-padded rows of descending sizes."""
    middle, small = np.tril_indices(window // 2 + 1)
    large = window - middle - small
    return np.stack([large, middle, small], axis=1)[large >= middle]


def solve_repeat_counts(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the combination counts that best fit the histogram, using the Lawson-Hanson active set method.

    Residuals are weighted by the square root of the piece size, since small leftover pieces are
    easy to pack afterwards.
    """
    weights = np.sqrt(np.arange(len(histogram)) / (len(histogram) - 1))
    target = weights * histogram
    tolerance = 1e-9 * target.max()
    active = np.empty(0, np.int64)
    solution = np.empty(0)
    basis = np.empty((len(histogram), 0))
    for _ in range(20 * len(histogram)):
        neg_gradient = (weights * (target - basis @ solution))[combinations].sum(axis=1)
        neg_gradient[active] = 0
        if neg_gradient.max() <= tolerance:
            break
        active = np.append(active, neg_gradient.argmax())
        solution = np.append(solution, 0)
        basis = np.column_stack(
            [
                basis,
                weights * np.bincount(combinations[active[-1]], minlength=len(weights)),
            ]
        )
        while (
            unconstrained := np.linalg.solve(basis.T @ basis, basis.T @ target)
        ).min() < 0:
            # Step towards the unconstrained solution until a count reaches zero, then drop that combination.
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = solution[negative] / (
                solution[negative] - unconstrained[negative]
            )
            keep_mask = np.arange(len(active)) != negative[step_sizes.argmin()]
            solution = np.maximum(
                solution + step_sizes.min() * (unconstrained - solution), 0
            )
            active = active[keep_mask]
            solution = solution[keep_mask]
            basis = basis[:, keep_mask]
        solution = unconstrained
    repeat_counts = np.zeros(len(combinations))
    repeat_counts[active] = solution
    return repeat_counts


def best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Pack pieces largest first, each into the fullest window it fits, processing identical windows in bulk."""
    window = len(histogram) - 1
    by_free_space: dict[int, PackingPlan] = defaultdict(
        list, {window: [((), int(histogram.sum()))]}
    )
    for size in range(window, 0, -1):
        remaining = int(histogram[size])
        while remaining:
            free_space = next(
                free_space
                for free_space in range(size, window + 1)
                if by_free_space[free_space]
            )
            sizes, num_available = by_free_space[free_space].pop()
            per_window = min(free_space // size, remaining)
            num_filled = min(num_available, remaining // per_window)
            if num_filled < num_available:
                by_free_space[free_space].append((sizes, num_available - num_filled))
            by_free_space[free_space - per_window * size].append(
                (sizes + (size,) * per_window, num_filled)
            )
            remaining -= per_window * num_filled
    return [
        entry
        for free_space in sorted(by_free_space)
        if free_space < window
        for entry in by_free_space[free_space]
    ]
