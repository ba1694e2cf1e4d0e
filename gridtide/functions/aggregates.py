"""Aggregate expressions shared by reports and models."""

from __future__ import annotations

from gridtide.functions.literals import double
from gridtide.recipe import LABEL


def mse(prediction: str, label: str = LABEL) -> str:
    """Return the mean squared error over rows where both values are non-null."""
    return f"avg(({prediction} - {label}) * ({prediction} - {label}))"


def mae(prediction: str, label: str = LABEL) -> str:
    """Return the mean absolute error over rows where both values are non-null."""
    return f"avg(abs({prediction} - {label}))"


def rmse(prediction: str, label: str = LABEL) -> str:
    """Return the root mean squared error over rows where both values are non-null."""
    return f"sqrt({mse(prediction, label)})"


def correlation(x: str, y: str, least_range: float = 0.0) -> str:
    """Return the Pearson correlation of two non-null columns, or null instead of an error if either is constant.

    A column whose range is below ``least_range`` is also treated as constant.
    """
    both_vary = " AND ".join(
        f"max({col}) > min({col}) AND max({col}) - min({col}) >= {double(least_range)}"
        for col in (x, y)
    )
    return f"IF({both_vary}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"
