"""Exact quantiles, mean and standard deviation per group, computed from value counts.

Meter readings are quantized, so pre-aggregating reduces even a slot with thousands of meters to a few hundred
rows before the shuffle. Spark's ``percentile`` keeps these counts in one buffer per group. Represented as rows,
they can spill to disk, be split across tasks for oversized groups, and be merged across batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridtide.functions.literals import double
from gridtide.operators.frames import project, summarize
from gridtide.operators.groups import GroupSpec, max_group_rows, with_sums_and_totals

# Aggregate expressions for :func:`describe`. Custom aggregates can reference ``value`` and its count ``n``.
COUNT = "sum(n)"
MEAN = "try_divide(sum(n * value), sum(n))"
_SUM_SQUARED_DEVIATIONS = "sum(n * pow(value - try_divide(_sum, _count), 2))"
SAMPLE_STD = f"IF(sum(n) > 1, IF(min(value) < max(value), sqrt({_SUM_SQUARED_DEVIATIONS} / (sum(n) - 1)), 0D), NULL)"


def quantile(fraction: float) -> str:
    """Build a linearly interpolated quantile aggregate for :func:`describe`."""
    position = f"{double(fraction)} * (_count - 1)"
    lower, upper = (
        f"min(IF(_through > {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"


def value_counts(
    df: DataFrame, keys: Sequence[str], value_expr: str, weight_expr: str = "1L"
) -> DataFrame:
    """Return each distinct ``value`` per key with its count ``n``, weighting rows by ``weight_expr``.

    Nulls get a count of 0, so all-null groups still appear in the output.
    """
    weighted_df = project(df, keys, value=value_expr, n=weight_expr)
    return summarize(weighted_df, [*keys, "value"], n="sum(IF(value IS NULL, 0L, n))")


def estimate_cardinality(column: str) -> str:
    """Return SQL for an approximate distinct count, accurate enough to choose an execution plan."""
    return f"approx_count_distinct({column}, 0.2)"


def plan_value_groups(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    cardinality: int | None = None,
    n_rows: int = 0,
) -> GroupSpec:
    """Build the group spec for value counts of ``column`` or an expression derived from it.

    A low-cardinality column cannot produce an oversized group, so group sizes are not counted in that case.
    Pass ``n_rows`` and ``cardinality`` (an upper bound on distinct values per group) to skip the estimation scan.
    """
    if cardinality is None:
        cardinality, n_rows = df.selectExpr(
            estimate_cardinality(column), "count(*)"
        ).first()
    if cardinality <= max_group_rows(df.sparkSession):
        return GroupSpec(tuple(keys), oversized=False, n_rows=n_rows)
    return GroupSpec.measure(df, keys)


def describe(
    counts: DataFrame, group_spec: GroupSpec, /, **aggregates: str
) -> DataFrame:
    """Aggregate value counts per group. The same value may appear in multiple rows."""
    cumulative_df = with_sums_and_totals(
        counts,
        group_spec,
        ["value"],
        {"_through": "n"},
        {"_count": "n", "_sum": "n * value"},
    )
    return summarize(cumulative_df, group_spec.keys, **aggregates)
