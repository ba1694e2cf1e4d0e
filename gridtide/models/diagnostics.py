"""Boosted-tree diagnostics: backtesting, error analysis, feature ablation and importance, and early stopping."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import sqrt

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.aggregates import rmse
from gridtide.functions.clock import local_month
from gridtide.functions.literals import double, quote_identifier, string
from gridtide.models.boosting import (
    TrainingSet,
    TreeSettings,
    fit_boosted_trees,
    get_fit_parallelism,
    predict,
)
from gridtide.models.datasets import (
    MODEL_ERRORS,
    ZERO_ERRORS,
    training_and_test_rows,
    load_training_rows,
)
from gridtide.models.training import predict_test_split
from gridtide.operators.folds import N_FOLDS, with_time_folds
from gridtide.operators.frames import (
    extend,
    fan_out,
    empty_dataframe,
    union_by_name,
    summarize,
)
from gridtide.plans import frequency, quarter_hours
from gridtide.plans.features import (
    build_features,
    build_frozen_features,
    feature_names,
    fit_statistics,
)
from gridtide.recipe import (
    LABEL,
    SLOT_KEY,
    DEFAULT_FEATURE_CONFIG,
    TEST,
    TRAIN,
    FeatureConfig,
)
from gridtide.sources.inputs import labelled, read_inputs
from gridtide.workspace import run_concurrently, materialize

_BREAKDOWNS = {"area": "area_id", "hour": "hour", "holiday": "holiday", "all": "0"}
_BACKTEST_SCHEMA = "local_month date, n_train bigint, n_test bigint, zero_mse double, mse double, mae double"


def _evaluate_holdout(
    train_set: TrainingSet, test: DataFrame, trees: TreeSettings, /, **labels: str
) -> DataFrame:
    """Fit on ``train_set`` and return one row with the ``labels`` columns followed by the metrics on ``test``."""
    return summarize(
        predict(train_set.fit_trees(trees), test),
        [],
        **labels,
        n_train=f"{train_set.n_rows}L",
        n_test="count(*)",
        zero_mse=ZERO_ERRORS["zero_mse"],
        **MODEL_ERRORS,
    )


def walk_forward_backtest(
    spark: SparkSession,
    source: str,
    trees: TreeSettings,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Measure out-of-time error by scoring each month with a model trained only on earlier months.

    Uses the unscaled lag features, because the feature table's means would leak future data.
    """
    lags_df = labelled(quarter_hours.lag_features(spark, source, recipe))
    df = materialize(extend(lags_df, local_month=local_month("ts", recipe.zone)))

    def backtest_month(month: date) -> DataFrame:
        start = f"DATE '{month}'"
        train_df = df.filter(f"local_month < {start}")
        test_df = df.filter(f"local_month = {start}")
        return _evaluate_holdout(
            TrainingSet.of(train_df, feature_names(lags_df)),
            test_df,
            trees,
            local_month=start,
        )

    months, n_rows = df.selectExpr(
        "sort_array(collect_set(local_month))", "count(*)"
    ).first()
    backtests = run_concurrently(
        spark, backtest_month, months[1:], get_fit_parallelism(spark, n_rows)
    )
    return union_by_name(empty_dataframe(spark, _BACKTEST_SCHEMA), *backtests)


def feature_group_ablation(
    spark: SparkSession,
    source: str,
    trees: TreeSettings,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Compute the test error with each feature group removed, to measure how much the feeds and lags contribute."""
    train_df, test_df = training_and_test_rows(spark, source, recipe)

    def exclude_features(excluded: Sequence[str]) -> list[str]:
        return [name for name in feature_names(train_df) if name not in excluded]

    variants = {
        "all": exclude_features([]),
        "no_frequency": exclude_features(frequency.feature_names(recipe)),
        "no_indicator": exclude_features(["indicator"]),
        "no_lags": exclude_features(quarter_hours.lag_names(recipe=recipe)),
        "calendar_only": ["holiday", *quarter_hours.CLOCK_FEATURES],
    }
    train_sets = dict(
        zip(
            variants,
            TrainingSet.of_selections(train_df, list(variants.values())),
            strict=True,
        )
    )

    def run_trial(variant: str) -> DataFrame:
        n_features = str(len(variants[variant]))
        return _evaluate_holdout(
            train_sets[variant],
            test_df,
            trees,
            variant=string(variant),
            n_features=n_features,
        )

    trials_df = union_by_name(
        *run_concurrently(
            spark,
            run_trial,
            variants,
            get_fit_parallelism(spark, train_sets["all"].n_rows),
        )
    ).drop("mae")
    return extend(
        trials_df, mse_increase="mse - max(IF(variant = 'all', mse, NULL)) OVER ()"
    )


def early_stopping_curve(
    spark: SparkSession,
    source: str,
    trees: TreeSettings,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Compute training and validation RMSE after each tree, holding out the latest third of the training rows."""
    features_df = load_training_rows(spark, source, recipe)
    folds_df = with_time_folds(features_df)
    train_set = TrainingSet.of(
        folds_df.filter(f"fold < {N_FOLDS - 1}"), feature_names(features_df)
    )
    holdout_df = train_set.encode(folds_df.filter(f"fold = {N_FOLDS - 1}"))
    if holdout_df.isEmpty():
        raise ValueError(
            f"a learning curve needs at least {N_FOLDS} labelled training rows"
        )
    (ensemble,) = train_set.ensembles([trees])
    train_mse, valid_mse = (
        ensemble.evaluateEachIteration(df, "squared")
        for df in (train_set.vectors, holdout_df)
    )
    best_index = min(range(trees.n_trees), key=valid_mse.__getitem__)
    iteration_metrics = [
        {
            "n_trees": index + 1,
            "train_rmse": double(sqrt(train_mse[index])),
            "valid_rmse": double(sqrt(valid_mse[index])),
            "is_best": index == best_index,
        }
        for index in range(trees.n_trees)
    ]
    stats_df = summarize(
        holdout_df,
        [],
        n_train=f"{train_set.n_rows}L",
        n_valid="count(*)",
        zero_rmse=rmse("0", "label"),
    )
    curve_df = fan_out(stats_df, stats_df.columns, iteration_metrics)
    return curve_df.select(
        "n_trees", *stats_df.columns, "train_rmse", "valid_rmse", "is_best"
    )


def feature_importance(
    spark: SparkSession,
    source: str,
    trees: TreeSettings,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Rank all features by their share of the squared-error reduction from tree splits."""
    train_df = load_training_rows(spark, source, recipe)
    names = feature_names(train_df)
    importances = (
        fit_boosted_trees(train_df, trees).stages[-1].featureImportances.toArray()
    )
    ranked_indices = sorted(range(len(names)), key=lambda index: -importances[index])
    counts_df = summarize(
        train_df,
        [],
        n=f"array({', '.join(f'count({quote_identifier(name)})' for name in names)})",
    )
    ranked_features = [
        {
            "feature": string(names[i]),
            "n_values": f"n[{i}]",
            "importance": double(importances[i]),
            "place": rank,
        }
        for rank, i in enumerate(ranked_indices, 1)
    ]
    return fan_out(counts_df, [], ranked_features)


def model_error_breakdown(
    spark: SparkSession,
    source: str,
    model_folder: str,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Compare the saved model's test errors with the zero baseline, overall and by area, hour and holiday."""
    scored_df = labelled(predict_test_split(spark, source, model_folder, recipe))
    groups = [
        {"breakdown": string(name), "member": f"CAST({key} AS BIGINT)"}
        for name, key in _BREAKDOWNS.items()
    ]
    exploded_df = fan_out(scored_df, [LABEL, "prediction"], groups)
    return summarize(
        exploded_df,
        ["breakdown", "member"],
        n_rows="count(*)",
        **ZERO_ERRORS,
        **MODEL_ERRORS,
    )


def hindsight_gap(
    spark: SparkSession,
    source: str,
    trees: TreeSettings,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Measure the look-ahead bias in test errors caused by building features from the test split's own means.

    The same model scores each test row with an observed label twice: with the split's ``own`` means, and with
    the means ``frozen`` at training time, which are the only ones available to a live forecast.
    """
    train, test = (read_inputs(spark, source, [split]) for split in (TRAIN, TEST))
    model = fit_boosted_trees(
        materialize(labelled(build_features(train, recipe))), trees
    )
    own_df = predict(model, build_features(test, recipe), "own").select(
        *SLOT_KEY, "own"
    )
    frozen_df = predict(
        model,
        build_frozen_features(test, fit_statistics(train, recipe), recipe),
        "frozen",
    )
    variants = [
        {"means": string(name), "prediction": name} for name in ("own", "frozen")
    ]
    scored_df = fan_out(
        labelled(frozen_df).join(own_df, list(SLOT_KEY)), [LABEL], variants
    )
    return summarize(
        scored_df,
        ["means"],
        n_rows="count(*)",
        zero_mse=ZERO_ERRORS["zero_mse"],
        **MODEL_ERRORS,
    )
