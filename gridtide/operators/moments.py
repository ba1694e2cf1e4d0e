"""Correlations between all columns of a wide table, in one pass and without dropping rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridtide.functions.literals import quote_identifier, string
from gridtide.kernels.moments import MOMENTS_SCHEMA, compute_pairwise_moments
from gridtide.operators.frames import extend, summarize
from gridtide.operators.groups import GroupSpec, with_group_aggregates


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null.

    MLlib's correlation matrix cannot exclude nulls pairwise, and one aggregate per pair is too wide for code
    generation. Instead, each partition computes central moments using matrix products, and Spark merges them.
    """
    numeric_df = df.selectExpr(
        *(
            f"CAST({quote_identifier(name)} AS DOUBLE) AS c{index}"
            for index, name in enumerate(columns)
        )
    )
    partial_moments_df = numeric_df.mapInArrow(compute_pairwise_moments, MOMENTS_SCHEMA)
    with_totals_df = with_group_aggregates(
        partial_moments_df,
        GroupSpec(("a", "b"), oversized=True),
        total="sum(n)",
        sum_a="sum(n * mean_a)",
        sum_b="sum(n * mean_b)",
    )
    column_names_expr = f"array({', '.join(map(string, columns))})"
    mean_shifts_df = extend(
        with_totals_df,
        column_a=f"{column_names_expr}[a]",
        column_b=f"{column_names_expr}[b]",
        shift_a="mean_a - try_divide(sum_a, total)",
        shift_b="mean_b - try_divide(sum_b, total)",
    )
    denominator = " * ".join(
        f"sqrt(sum(squares_{side} + n * shift_{side} * shift_{side}))" for side in "ab"
    )
    has_variance = " AND ".join(f"min(min_{side}) < max(max_{side})" for side in "ab")
    return summarize(
        mean_shifts_df,
        ["column_a", "column_b"],
        n_rows="sum(n)",
        correlation=f"IF({has_variance}, try_divide(sum(products + n * shift_a * shift_b), {denominator}), NULL)",
    )
