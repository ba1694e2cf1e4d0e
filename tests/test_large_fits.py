"""Tests that multi-model jobs limit memory use and share preprocessing without changing results."""

from __future__ import annotations

import pytest
from pyspark.ml.regression import GBTRegressor

from gridtide.models import boosting, diagnostics
from gridtide.models.boosting import FIT_ROWS_SETTING, TrainingSet, TreeSettings
from gridtide.models.search import Folds, cross_validate
from gridtide.operators.frames import project
from gridtide.workspace import materialize
from tests.support import assert_same_rows

STUMP_SETTINGS = TreeSettings(n_trees=1, max_depth=1)


@pytest.fixture(scope="module")
def rows(spark):
    key_exprs = {
        "area_id": "id % 2",
        "split": "'train'",
        "ts": "timestamp_seconds(900 * id)",
    }
    calendar_exprs = {
        "holiday": "id % 2",
        "hour": "id % 24",
        "minute": "id % 4 * 15",
        "dayofweek": "id % 7",
    }
    value_exprs = {
        "imbalance": "id % 24 + id % 5 * 20D",
        "indicator": "IF(id % 11 = 0, NULL, id % 5 * 1D)",
    }
    return materialize(
        project(
            spark.range(0, 300, 1, 2), [], **key_exprs, **value_exprs, **calendar_exprs
        )
    )


@pytest.fixture
def company(monkeypatch) -> list[int]:
    """Record the number of concurrent fits at the start of each fit."""
    active_fits = []
    concurrency_counts = []
    original_fit = GBTRegressor.fit

    def fit_spy(estimator, vectors_df):
        active_fits.append(estimator)
        concurrency_counts.append(len(active_fits))
        try:
            return original_fit(estimator, vectors_df)
        finally:
            active_fits.remove(estimator)

    monkeypatch.setattr(GBTRegressor, "fit", fit_spy)
    return concurrency_counts


def test_fits_run_sequentially_when_row_budget_is_exceeded(rows, configure, company):
    folds = Folds.of(rows)
    param_grid = {"min_leaf_rows": (20,)}
    concurrent_results = cross_validate(folds, param_grid, STUMP_SETTINGS)
    company.clear()
    configure({FIT_ROWS_SETTING: 1})
    assert_same_rows(
        cross_validate(folds, param_grid, STUMP_SETTINGS), concurrent_results
    )
    assert company == [1, 1, 1]


def test_feature_subset_vectors_match_independently_built_vectors(rows):
    feature_subsets = [["hour", "indicator"], ["indicator"]]
    subset_vectors = [
        training_set.vectors.collect()
        for training_set in TrainingSet.of_selections(rows, feature_subsets)
    ]
    assert subset_vectors == [
        TrainingSet.of(rows, feature_names).vectors.collect()
        for feature_names in feature_subsets
    ]


def test_ablation_partitions_data_once_and_runs_large_fits_sequentially(
    spark, rows, configure, company, monkeypatch
):
    layout_calls = []
    original_layout = boosting._laid_out
    monkeypatch.setattr(
        boosting,
        "_laid_out",
        lambda *args: layout_calls.append(args) or original_layout(*args),
    )
    monkeypatch.setattr(diagnostics, "training_and_test_rows", lambda *_: (rows, rows))
    configure({FIT_ROWS_SETTING: 1})
    assert (
        len(diagnostics.feature_group_ablation(spark, "", STUMP_SETTINGS).collect())
        == 5
    )
    assert len(layout_calls) == 1
    assert company == [1] * 5
