"""Projection and aggregation helpers that take SQL expressions, one keyword argument per output column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtide.functions.literals import quote_identifier, string


def _alias_columns(columns: Mapping[str, str]) -> list[str]:
    """Alias expressions, except pass-through columns: a window in the same select would sort and shuffle two copies."""
    return [
        (
            expr
            if expr == quote_identifier(name)
            else f"{expr} AS {quote_identifier(name)}"
        )
        for name, expr in columns.items()
    ]


def extend(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add columns in a single projection. Existing columns of the same name are replaced and keep their position."""
    return df.selectExpr(
        *_alias_columns(
            {**{name: quote_identifier(name) for name in df.columns}, **columns}
        )
    )


def project(df: DataFrame, kept: Sequence[str], /, **columns: str) -> DataFrame:
    """Select the ``kept`` columns followed by the computed ``columns``."""
    return df.selectExpr(*map(quote_identifier, kept), *_alias_columns(columns))


def summarize(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the given aggregates."""
    return df.groupBy(*keys).agg(*map(F.expr, _alias_columns(aggregates)))


def fan_out(
    df: DataFrame, kept: Sequence[str], variants: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Explode each row into one row per variant. All variants must map the same column names to SQL expressions."""
    struct_args = (
        ", ".join(f"{string(name)}, {expr}" for name, expr in variant.items())
        for variant in variants
    )
    array_args = ", ".join(f"named_struct({fields})" for fields in struct_args)
    return df.selectExpr(*map(quote_identifier, kept), f"inline(array({array_args}))")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, ahead of a step with a high per-row cost.

    Adaptive query execution (AQE) sizes partitions by bytes and would otherwise coalesce these into a few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer see it is empty and prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, plus any additional aggregates.

    Uses an aggregation instead of a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    max_row_expr = f"max_by(struct({', '.join(map(quote_identifier, value_cols))}), struct({', '.join(order_by)}))"
    return summarize(df, keys, _best=max_row_expr, **aggregates).select(
        *keys, "_best.*", *aggregates
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, with a one-based row number in ``rank_col``.

    Spark pushes the limit below the shuffle, so each task emits at most ``n`` rows per key.
    """
    ranked_df = extend(
        df,
        **{
            rank_col: f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
        },
    )
    return ranked_df.filter(f"{rank_col} <= {n}")
