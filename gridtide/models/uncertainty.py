"""Probabilistic forecasts: shortage probability and prediction intervals."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.literals import double
from gridtide.models.boosting import TrainingSet, TreeSettings, predict
from gridtide.models.datasets import training_and_test_rows
from gridtide.operators.folds import with_time_folds
from gridtide.operators.frames import extend, project
from gridtide.plans.features import feature_names
from gridtide.recipe import LABEL, DEFAULT_FEATURE_CONFIG, FeatureConfig

# Lower bound on the predicted error in MW. Avoids division by zero when the training data is fitted exactly.
_MIN_STDDEV = 1e-6


def imbalance_direction(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Predict each test slot's shortage probability with a lightly regularized logistic regression."""
    train_df, test_df = training_and_test_rows(spark, source, recipe)
    model = TrainingSet.of(train_df, label=f"{LABEL} > 0").fit(
        LogisticRegression(regParam=0.01, maxIter=30)
    )
    scored_df = model.transform(test_df).withColumn(
        "chance", vector_to_array("probability")[1]
    )
    return project(
        scored_df,
        ["area_id", "ts"],
        is_short=f"{LABEL} > 0",
        probability="chance",
        predicted_short="chance >= 0.5",
    )


def prediction_intervals(
    spark: SparkSession,
    source: str,
    trees: TreeSettings,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Estimate the 0.2 and 0.8 quantiles of each test slot's imbalance using split conformal prediction.

    Boosted trees produce the point forecast and a small random forest predicts its absolute error. Quantiles of
    the normalized residuals are calibrated on the latest 25% of the training rows, held out from both models.
    With fewer than four training rows the holdout is empty, so calibration falls back to in-sample residuals,
    which makes the intervals too narrow.
    """
    train_df, test_df = training_and_test_rows(spark, source, recipe)
    feature_cols = feature_names(train_df)
    folds_df = with_time_folds(train_df, n_folds=4)
    fit_df = folds_df.filter("fold < 3")
    calibration_df = folds_df.filter("fold = 3")
    if calibration_df.isEmpty():
        calibration_df = fit_df

    point_model = TrainingSet.of(fit_df, feature_cols).fit_trees(trees)
    error_training_set = TrainingSet.of(
        predict(point_model, fit_df, "centre"), feature_cols, f"abs({LABEL} - centre)"
    )
    error_model = error_training_set.fit(
        RandomForestRegressor(
            numTrees=10, maxDepth=4, minInstancesPerNode=100, seed=trees.seed
        )
    )

    def with_predictions(df: DataFrame) -> DataFrame:
        scored_df = predict(error_model, predict(point_model, df, "centre"), "spread")
        return extend(scored_df, spread=f"greatest(spread, {double(_MIN_STDDEV)})")

    quantiles_expr = (
        f"approx_percentile(({LABEL} - centre) / spread, array(0.2D, 0.8D))"
    )
    lower_quantile, upper_quantile = (
        with_predictions(calibration_df).selectExpr(quantiles_expr).first()[0]
    )
    return project(
        with_predictions(test_df),
        ["area_id", "ts", LABEL],
        q20=f"centre + spread * {double(lower_quantile)}",
        q80=f"centre + spread * {double(upper_quantile)}",
    )
