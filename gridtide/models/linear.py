"""Linear models: a ridge baseline on all features and a per-area frequency response regression."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.literals import double, quote_identifier, string
from gridtide.functions.signals import nominal_deviation
from gridtide.models.datasets import MODEL_ERRORS, ZERO_ERRORS
from gridtide.operators.distribution import (
    describe,
    quantile,
    value_counts,
    plan_value_groups,
)
from gridtide.operators.frames import extend, project, summarize
from gridtide.operators.regression import fit_huber_regression
from gridtide.plans.features import feature_names, read_features
from gridtide.plans.frequency import floor_to_slot_start, filter_head_rows
from gridtide.recipe import (
    AREA_KEY,
    LABEL,
    SERIES_KEY,
    SLOT_KEY,
    DEFAULT_FEATURE_CONFIG,
    TRAIN,
    FeatureConfig,
)
from gridtide.sources.feeds import FREQUENCY
from gridtide.sources.inputs import labelled, read_feed, read_labels
from gridtide.workspace import materialize

# Features with a standard deviation below this are constant apart from rounding error.
_MIN_STDDEV = 1e-9


def _with_ridge_prediction(
    df: DataFrame, train_predicate: str, penalty: float
) -> DataFrame:
    columns = [LABEL, *feature_names(df)]
    stat_exprs = (
        f"struct(avg({quote_identifier(name)}), stddev_pop({quote_identifier(name)}))"
        for name in columns
    )
    (label_mean, label_stddev), *feature_stats = (
        df.filter(train_predicate).selectExpr(*stat_exprs).first()
    )
    if label_mean is None:
        return extend(df.limit(0), prediction="0D")
    z_scores = {
        f"score_{i}": f"coalesce(({quote_identifier(name)} - {double(mean)}) / {double(stddev)}, 0D)"
        for i, (name, (mean, stddev)) in enumerate(
            zip(columns[1:], feature_stats, strict=True)
        )
        if (stddev or 0) >= _MIN_STDDEV
    }
    if not z_scores or not label_stddev:
        return extend(df, prediction=double(label_mean))
    assembler = VectorAssembler(inputCols=list(z_scores), outputCol="features")
    vectors = assembler.transform(project(df, [*SERIES_KEY, LABEL], **z_scores))
    # MLlib divides the penalty by the label's standard deviation, so multiply by it here to compensate.
    ridge = LinearRegression(
        labelCol=LABEL,
        regParam=penalty * label_stddev,
        solver="normal",
        standardization=False,
    )
    return ridge.fit(vectors.filter(train_predicate)).transform(vectors)


def ridge_baseline(
    spark: SparkSession,
    source: str,
    penalty: float = 0.1,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Return per-series errors of a single ridge model on standardized features, as a baseline for the trees.

    The fit minimizes the training MSE plus ``penalty`` times the sum of squared weights, exactly and in one pass.
    """
    features_df = materialize(labelled(read_features(spark, source, recipe=recipe)))
    scored_df = _with_ridge_prediction(features_df, f"split = {string(TRAIN)}", penalty)
    return summarize(
        scored_df,
        SERIES_KEY,
        n_rows="count(*)",
        **MODEL_ERRORS,
        zero_mse=ZERO_ERRORS["zero_mse"],
    )


def robust_frequency_response(
    spark: SparkSession,
    source: str,
    threshold_mw: float = 100.0,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Regress each area's imbalance on the median frequency deviation (Hz) in each training slot's head window.

    The Huber loss is linear for residuals beyond ``threshold_mw``, which limits the influence of outliers.
    """
    readings_df = read_feed(spark, source, FREQUENCY, [TRAIN]).filter("va IS NOT NULL")
    head_df = floor_to_slot_start(filter_head_rows(readings_df, recipe), recipe)
    deviation = nominal_deviation(f"({quantile(0.5)})", recipe.nominal_hz)
    medians_df = describe(
        value_counts(head_df, SLOT_KEY, "va"),
        plan_value_groups(head_df, SLOT_KEY, "va"),
        deviation=deviation,
    )
    points_df = read_labels(spark, source, [TRAIN]).join(medians_df, list(SLOT_KEY))
    return fit_huber_regression(
        points_df, AREA_KEY, "deviation", LABEL, threshold_mw
    ).withColumnRenamed("n_points", "n_slots")
