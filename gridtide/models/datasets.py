"""Training and test datasets, and the metrics used to evaluate models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.aggregates import mae, mse
from gridtide.functions.literals import string
from gridtide.plans.features import read_features
from gridtide.recipe import DEFAULT_FEATURE_CONFIG, TEST, TRAIN, FeatureConfig
from gridtide.sources.inputs import labelled
from gridtide.workspace import materialize

# Error metrics for the ``prediction`` column and for the zero baseline, which always predicts a balanced grid.
MODEL_ERRORS = {"mse": mse("prediction"), "mae": mae("prediction")}
ZERO_ERRORS = {"zero_mse": mse("0"), "zero_mae": mae("0")}


def load_training_rows(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Materialize and return the labelled feature rows of the training split."""
    return materialize(labelled(read_features(spark, source, [TRAIN], recipe)))


def training_and_test_rows(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled training and test features, materialized together. Each split uses its own means."""
    features_df = materialize(
        labelled(read_features(spark, source, [TRAIN, TEST], recipe))
    )
    return features_df.filter(f"split = {string(TRAIN)}"), features_df.filter(
        f"split = {string(TEST)}"
    )
