"""Minimum covariance determinant (MCD) estimation for any number of groups at once, using DataFrame operations.

The estimate is the mean and covariance of the fixed-size subset of a group's points with the smallest covariance
determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen, 1999) from two fixed
initial estimates: each step refits on the points closest to the previous fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import DataFrame

from logloom.functions.sql import literal
from logloom.operators.frames import MetricsCollector, summarize, with_columns
from logloom.operators.lookup import lookup_join
from logloom.storage.folders import materialize

SUPPORT_FRACTION = 0.75

_LOG_DET_TOLERANCE = 0.05
_BINS_PER_LOG_UNIT = 32
_NORMAL_IQR = 2 * NormalDist().inv_cdf(0.75)


def with_robust_distances(
    points_df: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float = SUPPORT_FRACTION,
) -> DataFrame:
    """Add ``distance``: the Mahalanobis distance of the array ``x`` from the MCD estimate for its ``group``.

    ``min_stddevs`` are lower bounds on each feature's standard deviation, conditional on the preceding features. They
    keep the covariance non-singular when a feature is mostly constant or a group is tiny. Each fit iterates until its
    own determinant stops decreasing, so groups are independent. ``points_df`` is scanned once per iteration.
    """
    fits_df = materialize(
        _cholesky_factorize(
            _initial_estimates(points_df, len(min_stddevs)), min_stddevs
        )
    )
    unconverged = True
    while unconverged:
        metrics = MetricsCollector()
        updated_df = _cholesky_factorize(
            _concentration_step(
                points_df, fits_df.filter("moving"), len(min_stddevs), support_fraction
            ),
            min_stddevs,
        )
        fits_df = materialize(
            metrics.watch(
                updated_df.union(fits_df.filter("NOT moving")), moving="int(moving)"
            )
        )
        unconverged = metrics["moving"]
    best_fits_df = summarize(
        fits_df, ["group"], fit="min_by(struct(center, factor), struct(log_det, start))"
    )
    return _with_mahalanobis_distance(
        points_df, best_fits_df.select("group", "fit.*"), len(min_stddevs)
    ).select(*points_df.columns, "distance")


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty (1931) approximation."""
    return (
        degrees_of_freedom
        * _wilson_hilferty_normal(degrees_of_freedom).inv_cdf(probability) ** 3
    )


def _wilson_hilferty_normal(degrees_of_freedom: int) -> NormalDist:
    return NormalDist(
        1 - 2 / (9 * degrees_of_freedom), (2 / (9 * degrees_of_freedom)) ** 0.5
    )


def _consistency_factor(support_fraction: float, dim: int) -> float:
    """Return the bias correction for a covariance estimated from the central ``support_fraction`` of normal data."""
    return support_fraction / _wilson_hilferty_normal(dim + 2).cdf(
        (chi_square_quantile(support_fraction, dim) / (dim + 2)) ** (1 / 3)
    )


def _lower_triangle_indices(dim: int) -> list[tuple[int, int]]:
    return [
        (row, column) for column, row in combinations_with_replacement(range(dim), 2)
    ]


def _initial_estimates(points_df: DataFrame, dim: int) -> DataFrame:
    """Return two initial fits per group: one from medians and quartiles, one from the sample mean and covariance."""
    summary_df = summarize(
        points_df,
        ["group"],
        **{
            f"q{i}": f"percentile_approx(x[{i}], array(0.25, 0.5, 0.75), 1000)"
            for i in range(dim)
        },
        **{f"m{i}": f"avg(x[{i}])" for i in range(dim)},
        **{
            f"c{i}_{j}": f"covar_pop(x[{i}], x[{j}])"
            for i, j in _lower_triangle_indices(dim)
        },
    )
    robust_exprs = {f"m{i}": f"q{i}[1]" for i in range(dim)} | {
        f"c{i}_{j}": f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)" if i == j else "0"
        for i, j in _lower_triangle_indices(dim)
    }
    initial_df = summary_df.selectExpr(
        "*",
        "0 AS step",
        "0D AS last_log_det",
        "explode(array('median', 'mean')) AS start",
    )
    return with_columns(
        initial_df,
        **{
            name: f"IF(start = 'median', {sql}, {name})"
            for name, sql in robust_exprs.items()
        },
    )


def _concentration_step(
    points_df: DataFrame, fits_df: DataFrame, dim: int, support_fraction: float
) -> DataFrame:
    """Compute the mean and covariance of the points closest to each fit.

    Points are aggregated into narrow distance bins to avoid sorting each group. The bin in which
    ``support_fraction`` is reached gets a fractional weight.
    """
    terms = {f"m{i}": f"x[{i}]" for i in range(dim)} | {
        f"c{i}_{j}": f"x[{i}] * x[{j}]" for i, j in _lower_triangle_indices(dim)
    }
    bins_df = summarize(
        _with_mahalanobis_distance(points_df.select("group", "x"), fits_df, dim),
        [
            "group",
            "start",
            "step",
            "log_det",
            f"floor(ln(distance + 1e-3) * {_BINS_PER_LOG_UNIT}) AS bin",
        ],
        n="count(*)",
        **{name: f"sum({term})" for name, term in terms.items()},
    )
    support_size_expr = (
        f"ceil({support_fraction} * sum(n) OVER (PARTITION BY group, start))"
    )
    preceding_count_expr = "sum(n) OVER (PARTITION BY group, start ORDER BY bin) - n"
    moments_df = summarize(
        with_columns(
            bins_df,
            share=f"least(1, greatest(0, double({support_size_expr} - ({preceding_count_expr})) / n))",
        ),
        ["group", "start"],
        step="max(step) + 1",
        last_log_det="max(log_det)",
        **{name: f"sum(share * {name}) / sum(share * n)" for name in terms},
    )
    correction = literal(_consistency_factor(support_fraction, dim))
    return with_columns(
        moments_df,
        **{
            f"c{i}_{j}": f"{correction} * (c{i}_{j} - m{i} * m{j})"
            for i, j in _lower_triangle_indices(dim)
        },
    )


def _cholesky_factorize(
    moments_df: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Return each fit's ``center``, Cholesky ``factor`` rows, ``log_det``, and ``moving`` (not yet converged) flag."""
    dim = len(min_stddevs)

    def build_residual_expr(i: int, j: int) -> str:
        return " - ".join([f"c{i}_{j}", *(f"l{i}_{k} * l{j}_{k}" for k in range(j))])

    for j, min_stddev in enumerate(min_stddevs):
        moments_df = with_columns(
            moments_df,
            **{
                f"l{j}_{j}": f"sqrt(greatest({literal(min_stddev**2)}, {build_residual_expr(j, j)}))"
            },
        )
        moments_df = with_columns(
            moments_df,
            **{
                f"l{i}_{j}": f"({build_residual_expr(i, j)}) / l{j}_{j}"
                for i in range(j + 1, dim)
            },
        )
    factor_rows = (
        f"array({', '.join(f'l{i}_{j}' for j in range(i + 1))})" for i in range(dim)
    )
    return moments_df.selectExpr(
        "group",
        "start",
        "step",
        f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in range(dim))}) AS log_det",
        f"step < 2 OR nanvl(last_log_det - log_det, 0) > {_LOG_DET_TOLERANCE} AS moving",
        f"array({', '.join(f'm{i}' for i in range(dim))}) AS center",
        f"array({', '.join(factor_rows)}) AS factor",
    )


def _with_mahalanobis_distance(
    points_df: DataFrame, fits_df: DataFrame, dim: int
) -> DataFrame:
    """Whiten each point by forward substitution and add its Euclidean norm as ``distance``."""
    whitened_df = lookup_join(points_df, fits_df, ["group"], "inner")
    for i in range(dim):
        residual_expr = " - ".join(
            [f"x[{i}] - center[{i}]", *(f"factor[{i}][{j}] * _z{j}" for j in range(i))]
        )
        whitened_df = with_columns(
            whitened_df, **{f"_z{i}": f"({residual_expr}) / factor[{i}][{i}]"}
        )
    return with_columns(
        whitened_df,
        distance=f"sqrt({' + '.join(f'_z{i} * _z{i}' for i in range(dim))})",
    )
