"""Train and score a separate boosted-tree model for each control area.

Fitting with MLlib would launch hundreds of Spark jobs per area, and the number of areas is unbounded, so all
areas are trained together by ``operators.group_trees``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.models.boosting import TreeSettings
from gridtide.models.datasets import training_and_test_rows
from gridtide.operators.group_trees import fit_group_trees, predict_group_trees
from gridtide.plans.features import feature_names
from gridtide.recipe import AREA_KEY, LABEL, DEFAULT_FEATURE_CONFIG, FeatureConfig
from gridtide.sources.store import TableStore, TableSpec

AREA_MODELS = TableSpec("area_models", order=AREA_KEY)


def train_area_models(df: DataFrame, store: TableStore, trees: TreeSettings) -> None:
    """Fit a model on each area's labelled rows and save the models keyed by ``area_id``."""
    if trees.row_share != 1:
        raise ValueError("area models are fitted on all rows; leave row_share at 1")
    tree_params = (
        trees.n_trees,
        trees.max_depth,
        trees.min_leaf_rows,
        trees.learning_rate,
    )
    store.replace(
        AREA_MODELS,
        fit_group_trees(df, AREA_KEY, feature_names(df), LABEL, *tree_params),
    )


def score_area_models(df: DataFrame, store: TableStore) -> DataFrame:
    """Score each row with its area's saved model, predicting 0 for areas that had no training rows."""
    scored_df = predict_group_trees(df, store.read(AREA_MODELS), AREA_KEY)
    return scored_df.select("area_id", "ts", LABEL, "n_train", "prediction")


def per_area_models(
    spark: SparkSession,
    source: str,
    model_folder: str,
    trees: TreeSettings,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Train and save a model per control area, then score each area's test rows with its reloaded model."""
    train_df, test_df = training_and_test_rows(spark, source, recipe)
    store = TableStore(spark, model_folder)
    train_area_models(train_df, store, trees)
    return score_area_models(test_df, store)
