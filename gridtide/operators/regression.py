"""Distributed robust linear regression, fitted per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridtide.functions.literals import double
from gridtide.operators.frames import (
    extend,
    project,
    union_by_name,
    summarize,
    max_row_per_key,
)
from gridtide.operators.lookup import attach
from gridtide.workspace import materialize

# Each iteration tries several weights for outliers in the Hessian. 1 gives iteratively reweighted least squares,
# which never increases the loss but is slow; values near 0 approach Newton's method, which is fast when it converges.
_DAMPING_FACTORS = tuple(4.0**-power for power in range(10))
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 200
_MIN_SPAN = 1e-6


def _select_best_lines(
    points: DataFrame, candidates: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return the lowest-loss candidate line per group, with the sums needed for its gradient and Hessian."""
    threshold_sql = double(threshold)
    residuals = extend(
        attach(points, candidates, keys, "inner"),
        x="x - centre",
        r="y - level - slope * (x - centre)",
    )
    weighted = extend(
        residuals,
        pull=f"greatest(-{threshold_sql}, least(r, {threshold_sql}))",
        inside=f"IF(abs(r) <= {threshold_sql}, 1D, 0D)",
        outside=f"IF(abs(r) <= {threshold_sql}, 0D, {threshold_sql} / abs(r))",
    )
    hessian_sums = {
        f"{region}_{n}": f"sum({region}{' * x' * n})"
        for region in ("inside", "outside")
        for n in range(3)
    }
    candidate_stats = summarize(
        weighted,
        candidates.columns,
        n_points="count(*)",
        mean_loss="avg(pull * (r - pull / 2))",
        pull_0="sum(pull)",
        pull_1="sum(pull * x)",
        **hessian_sums,
    )
    return max_row_per_key(candidate_stats, keys, ["-mean_loss", "level", "slope"])


def _generate_candidate_lines(best_lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's current line plus one updated line per damping factor."""
    damped = extend(
        best_lines,
        damping=f"explode(array(NULL, {', '.join(map(double, _DAMPING_FACTORS))}))",
    )
    with_hessian = extend(
        damped, **{f"h{n}": f"inside_{n} + damping * outside_{n}" for n in range(3)}
    )
    return project(
        with_hessian,
        [*keys, "centre"],
        level="level + coalesce(try_divide(h2 * pull_0 - h1 * pull_1, h0 * h2 - h1 * h1), 0D)",
        slope="slope + coalesce(try_divide(h0 * pull_1 - h1 * pull_0, h0 * h2 - h1 * h1), 0D)",
        last_loss="mean_loss",
    ).distinct()


def fit_huber_regression(
    df: DataFrame, keys: Sequence[str], x: str, y: str, threshold: float
) -> DataFrame:
    """Fit a Huber regression per group, returning ``n_points``, ``intercept``, ``slope`` and ``mean_loss``.

    Groups with constant ``x`` are skipped. The Huber loss is quadratic up to ``threshold`` and linear
    beyond it. Starting from the least-squares fit, each iteration runs one aggregation over the
    unconverged groups, so no group has to fit in a single task.
    """
    points = materialize(project(df, keys, x=x, y=y))
    ols_fits = summarize(
        points,
        keys,
        span="max(x) - min(x)",
        centre="avg(x)",
        level="avg(y)",
        slope="regr_slope(y, x)",
    )
    candidates = extend(
        ols_fits.filter(f"span > {_MIN_SPAN}").drop("span"), last_loss="double('inf')"
    )
    converged_sql = f"last_loss - mean_loss <= {_TOLERANCE} * (1 + mean_loss)"
    results = []
    for _ in range(_MAX_ITERATIONS):
        best_lines = materialize(
            _select_best_lines(points, candidates, keys, threshold)
        )
        results.append(best_lines.filter(converged_sql))
        unconverged = best_lines.filter(f"NOT ({converged_sql})")
        if unconverged.isEmpty():
            fits = extend(union_by_name(*results), intercept="level - slope * centre")
            return fits.select(*keys, "n_points", "intercept", "slope", "mean_loss")
        candidates = _generate_candidate_lines(unconverged, keys)
    raise RuntimeError(f"the robust fit did not settle within {_MAX_ITERATIONS} steps")
