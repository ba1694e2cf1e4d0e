"""Trial runs that smoke-test the model jobs on new input before spending hours on full training.

A trial needs only the input path. It trains a few trees and saves its model to a scratch directory, fitting one
first if the job expects a saved model. Its metrics are preliminary and its models are not intended for production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.models import diagnostics, per_area, search, training, uncertainty
from gridtide.models.boosting import TreeSettings, fit_boosted_trees, save_model
from gridtide.models.datasets import load_training_rows
from gridtide.sources.store import TableStore
from gridtide.streaming import lags, nowcast
from gridtide.workspace import new_scratch_path

TRIAL_TREE_SETTINGS = TreeSettings(n_trees=10)
# Grid search fits every candidate once per fold, so it uses fewer trees than a single fit.
SEARCH_TREE_SETTINGS = TreeSettings(n_trees=5)
CURVE_TREE_SETTINGS = TreeSettings(n_trees=30, max_depth=4)
AREA_TREE_SETTINGS = TreeSettings(n_trees=6, max_depth=2, learning_rate=0.6)


def _fitted_model_folder(spark: SparkSession, source: str) -> str:
    store = TableStore(spark, new_scratch_path(spark, "trial"))
    save_model(
        fit_boosted_trees(load_training_rows(spark, source), TRIAL_TREE_SETTINGS), store
    )
    return store.root


def train_job(spark: SparkSession, source: str) -> DataFrame:
    """Search the default parameter grid, then refit, save and report the best model."""
    return training.train_job(
        spark, source, new_scratch_path(spark, "trial"), SEARCH_TREE_SETTINGS
    )


def grid_search_cv(spark: SparkSession, source: str) -> DataFrame:
    """Return the cross-validation fold scores for every candidate in the default parameter grid."""
    return search.grid_search_cv(spark, source, SEARCH_TREE_SETTINGS)


def fit_and_reload_model(spark: SparkSession, source: str) -> DataFrame:
    """Return each training row's prediction before and after a model save/load round trip."""
    return training.fit_and_reload_model(
        spark, source, new_scratch_path(spark, "trial"), TRIAL_TREE_SETTINGS
    )


def evaluate_job(spark: SparkSession, source: str) -> DataFrame:
    """Fit and save a model, and compare its test errors with the zero baseline."""
    return training.evaluate_job(spark, source, _fitted_model_folder(spark, source))


def score_test_split(spark: SparkSession, source: str) -> DataFrame:
    """Fit and save a model, and use it to score every test slot."""
    return training.score_test_split(spark, source, _fitted_model_folder(spark, source))


def model_error_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Fit and save a model, and break down its test errors by area, hour and day type."""
    return diagnostics.model_error_breakdown(
        spark, source, _fitted_model_folder(spark, source)
    )


def per_area_models(spark: SparkSession, source: str) -> DataFrame:
    """Fit one model per area and score each test row with its area's model."""
    return per_area.per_area_models(
        spark, source, new_scratch_path(spark, "trial"), AREA_TREE_SETTINGS
    )


def walk_forward_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Return each month's errors for a model trained on the preceding months."""
    return diagnostics.walk_forward_backtest(spark, source, TRIAL_TREE_SETTINGS)


def feature_group_ablation(spark: SparkSession, source: str) -> DataFrame:
    """Return the test error with each feature group removed in turn."""
    return diagnostics.feature_group_ablation(spark, source, TRIAL_TREE_SETTINGS)


def early_stopping_curve(spark: SparkSession, source: str) -> DataFrame:
    """Return the training and validation error after each boosting iteration."""
    return diagnostics.early_stopping_curve(spark, source, CURVE_TREE_SETTINGS)


def feature_importance(spark: SparkSession, source: str) -> DataFrame:
    """Rank all features by split gain (error reduction)."""
    return diagnostics.feature_importance(spark, source, TRIAL_TREE_SETTINGS)


def hindsight_gap(spark: SparkSession, source: str) -> DataFrame:
    """Compare test errors using the test split's own means with those using frozen training means."""
    return diagnostics.hindsight_gap(spark, source, TRIAL_TREE_SETTINGS)


def prediction_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Return a prediction interval for each test slot's imbalance."""
    return uncertainty.prediction_intervals(spark, source, TRIAL_TREE_SETTINGS)


def stream_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Score the available test rows as a stream and return both streaming and batch predictions."""
    return lags.stream_scoring(
        spark, source, new_scratch_path(spark, "trial"), TRIAL_TREE_SETTINGS
    )


def live_nowcast(spark: SparkSession, source: str) -> DataFrame:
    """Replay the test split and predict each slot using only data received by its cutoff time."""
    return nowcast.live_nowcast(
        spark, source, new_scratch_path(spark, "trial"), TRIAL_TREE_SETTINGS
    )
