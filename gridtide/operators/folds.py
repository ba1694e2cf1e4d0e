"""Consecutive, unshuffled cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridtide.operators.frames import extend, project, summarize
from gridtide.operators.groups import (
    GLOBAL_GROUP,
    GroupSpec,
    with_running_sums,
    with_sums_and_totals,
)
from gridtide.workspace import materialize

N_FOLDS = 3
TIME_ORDER = ("ts", "area_id")


def with_row_numbers(
    df: DataFrame, group_spec: GroupSpec, order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``row_no`` within each group."""
    return extend(
        with_running_sums(df, group_spec, order_by, {"row_no": "1L"}),
        row_no="row_no - 1",
    )


def _fold_index(count_expr: str, n_folds: int) -> str:
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    boundaries = (
        f"{k} * ({count_expr} div {n_folds}) + least({k}, {count_expr} % {n_folds})"
        for k in range(1, n_folds)
    )
    return " + ".join(f"CAST(row_no >= {boundary} AS INT)" for boundary in boundaries)


def with_folds(
    df: DataFrame, order_by: Sequence[str] = TIME_ORDER, n_folds: int = N_FOLDS
) -> DataFrame:
    """Split the whole table into folds, adding ``row_no`` and ``fold``. Remainder rows go to the earliest folds."""
    df = materialize(df)
    return extend(
        with_row_numbers(df, GLOBAL_GROUP, order_by),
        fold=_fold_index(f"{df.count()}L", n_folds),
    )


def with_time_folds(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add the same ``fold`` as :func:`with_folds` without shuffling the potentially wide rows.

    Only the key columns are numbered. Each row is then assigned by comparing its key with each fold's first key.
    """
    key_folds_df = with_folds(
        project(df, ["area_id"], micros="unix_micros(ts)"),
        ["micros", "area_id"],
        n_folds,
    )
    fold_starts = summarize(
        key_folds_df.filter("fold > 0"), ["fold"], key="min(struct(micros, area_id))"
    ).collect()
    boundary_checks = (
        f"CAST((unix_micros(ts), area_id) >= ({key.micros}L, {key.area_id}L) AS INT)"
        for _, key in fold_starts
    )
    return extend(df, fold=" + ".join(["0", *boundary_checks]))


def with_group_folds(
    df: DataFrame,
    group_spec: GroupSpec,
    order_by: Sequence[str],
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Split each group into folds, adding ``row_no``, the group size ``n_rows`` and ``fold``."""
    numbered_df = with_sums_and_totals(
        df, group_spec, order_by, {"row_no": "1L"}, {"n_rows": "1L"}
    )
    return extend(
        extend(numbered_df, row_no="row_no - 1"), fold=_fold_index("n_rows", n_folds)
    )
