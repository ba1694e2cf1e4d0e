"""Model lifecycle jobs: tune and save a model, then evaluate and score with it in later runs.

Training and scoring are linked only by the model folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.literals import double
from gridtide.models.boosting import (
    TreeSettings,
    fit_boosted_trees,
    load_model,
    predict,
    save_model,
)
from gridtide.models.datasets import MODEL_ERRORS, ZERO_ERRORS, load_training_rows
from gridtide.models.search import (
    DEFAULT_GRID,
    Folds,
    ParamGrid,
    expand_grid,
    cross_validate,
    setting_columns,
)
from gridtide.operators.frames import fan_out, summarize
from gridtide.plans.features import read_features
from gridtide.recipe import LABEL, DEFAULT_FEATURE_CONFIG, TEST, FeatureConfig
from gridtide.sources.inputs import labelled
from gridtide.sources.store import TableStore, TableSpec

SEARCH_RESULTS = TableSpec("search_results")
PREDICTIONS = TableSpec("predictions")

_log = logging.getLogger(__name__)


def train_job(
    spark: SparkSession,
    source: str,
    model_folder: str,
    trees: TreeSettings,
    grid: ParamGrid = DEFAULT_GRID,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Tune on the training split, refit the best candidate on the full split, save it and return its in-sample errors.

    The top-ranked candidates are logged, and all cross-validation scores are stored alongside the model.
    """
    train_df = load_training_rows(spark, source, recipe)
    folds = Folds.of(train_df, refit=True)
    store = TableStore(spark, model_folder)
    with store.commit():
        store.replace(SEARCH_RESULTS, cross_validate(folds, grid, trees))
        best_results = (
            store.read(SEARCH_RESULTS)
            .filter("score_rank = 1 AND fold = 0")
            .orderBy("candidate")
            .collect()
        )
        for result in best_results:
            settings = {name: result[name] for name in grid}
            _log.info(
                "rank 1: mean score %.3f (std %.3f) with %s",
                result.mean_score,
                result.std_score,
                settings,
            )
        best_settings = expand_grid(grid, trees)[best_results[0].candidate]
        save_model(folds.whole.fit_trees(best_settings), store, recipe)
    return summarize(
        predict(load_model(store, recipe), train_df),
        [],
        **setting_columns(best_settings, [*grid, "n_trees"]),
        mean_score=double(best_results[0].mean_score),
        std_score=double(best_results[0].std_score),
        n_rows="count(*)",
        zero_mse=ZERO_ERRORS["zero_mse"],
        **MODEL_ERRORS,
    )


def fit_and_reload_model(
    spark: SparkSession,
    source: str,
    model_folder: str,
    trees: TreeSettings,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Fit and save a model with the given settings, then score the training rows with the original and reloaded models."""
    train_df = load_training_rows(spark, source, recipe)
    model = fit_boosted_trees(train_df, trees)
    store = TableStore(spark, model_folder)
    save_model(model, store, recipe)
    scored_df = predict(
        load_model(TableStore(spark, store.root), recipe),
        train_df,
        "reloaded_prediction",
    )
    return predict(model, scored_df).select(
        "area_id", "ts", LABEL, "prediction", "reloaded_prediction"
    )


def predict_test_split(
    spark: SparkSession,
    source: str,
    model_folder: str,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Build the test split's features from the raw inputs and add the saved model's ``prediction`` column."""
    return predict(
        load_model(TableStore(spark, model_folder), recipe),
        read_features(spark, source, [TEST], recipe),
    )


def evaluate_job(
    spark: SparkSession,
    source: str,
    model_folder: str,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Return error metrics on the test split for the saved model and the zero baseline."""
    scored_df = labelled(predict_test_split(spark, source, model_folder, recipe))
    metrics_df = summarize(
        scored_df, [], n_rows="count(*)", **MODEL_ERRORS, **ZERO_ERRORS
    )
    predictors = [
        {"predictor": "'model'", "mse": "mse", "mae": "mae"},
        {"predictor": "'zero'", "mse": "zero_mse", "mae": "zero_mae"},
    ]
    unpivoted_df = fan_out(metrics_df, ["n_rows", *ZERO_ERRORS], predictors)
    return unpivoted_df.select("predictor", "n_rows", *MODEL_ERRORS, *ZERO_ERRORS)


def score_test_split(
    spark: SparkSession,
    source: str,
    model_folder: str,
    output: str | None = None,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Score every test slot with the saved model and overwrite the predictions table."""
    scored_df = predict_test_split(spark, source, model_folder, recipe)
    store = TableStore(spark, output)
    store.replace(PREDICTIONS, scored_df.select("area_id", "ts", LABEL, "prediction"))
    return store.read(PREDICTIONS)
