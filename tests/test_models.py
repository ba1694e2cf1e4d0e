"""Tests for model accuracy on held-out data, exact save/load round trips, data leakage and determinism."""

from __future__ import annotations

import logging
from math import nan

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from gridtide import trials
from gridtide.models import diagnostics, training
from gridtide.models.boosting import (
    TreeSettings,
    fit_boosted_trees,
    load_model,
    predict,
    save_model,
    get_feature_names,
)
from gridtide.models.datasets import training_and_test_rows
from gridtide.models.per_area import score_area_models, train_area_models
from gridtide.models.search import Folds, grid_search_cv, rank_candidates
from gridtide.models.uncertainty import imbalance_direction, prediction_intervals
from gridtide.operators.groups import GROUP_ROWS_SETTING
from gridtide.recipe import FeatureConfig
from gridtide.sources.feeds import MAIN, SchemaError
from gridtide.sources.store import TableStore
from tests.support import (
    SLOT_DURATION,
    TIGHT_LIMITS,
    assert_same_rows,
    at,
    run_sql_definition,
    to_pandas,
    collect_values,
    make_slot_row,
    write_tables,
)

SMALL_TREE_SETTINGS = TreeSettings(n_trees=2, max_depth=2)


def mean_square(values) -> float:
    return float(np.mean(np.asarray(values) ** 2))


@pytest.fixture(scope="module")
def splits(medium_data) -> dict[str, pd.DataFrame]:
    """Return the labelled feature rows of each split in fold order, computed without Spark."""
    features = to_pandas(run_sql_definition(medium_data, "feature_table")).dropna(
        subset="imbalance"
    )
    return dict(iter(features.sort_values(["ts", "area_id"]).groupby("split")))


def make_step_function_rows(
    area_id: int, split: str, n_rows: int, size: float = 100.0
) -> list[dict]:
    """Build rows whose label is a step function of the wind forecast, with the mfrr_up reserve always missing."""
    wind_forecasts = np.random.default_rng(area_id).choice([0.0, 900.0], n_rows)
    start = at("2022-10-28 00:00" if split == "train" else "2023-02-01 00:00")
    constant_features = {"forecast_wind_offshore": 0.0, "mfrr_up": nan}
    return [
        make_slot_row(
            start + n * SLOT_DURATION,
            area_id,
            split,
            forecast_wind_onshore=wind,
            imbalance=size if wind else -size,
            **constant_features,
        )
        for n, wind in enumerate(wind_forecasts)
    ]


@pytest.fixture(scope="module")
def stepped_data(tmp_path_factory) -> str:
    """Write step-function data with no frequency or indicator rows. Area 3 is test-only; area 4 is unlabelled."""
    rows = (
        make_step_function_rows(1, "train", 700)
        + make_step_function_rows(2, "train", 200)
        + make_step_function_rows(4, "test", 5, nan)
    )
    rows += [
        row
        for area_id in (1, 2, 3)
        for row in make_step_function_rows(area_id, "test", 300)
    ]
    return write_tables(tmp_path_factory.mktemp("stepped"), {MAIN: rows})


@pytest.fixture(scope="module")
def stepped_features(spark, stepped_data):
    return training_and_test_rows(spark, stepped_data)


@pytest.fixture(scope="module")
def on_medium_data(spark, background, medium_data):
    """Run these jobs in the background with their trial settings and return a function that fetches a job's result."""
    jobs = [
        trials.walk_forward_backtest,
        trials.early_stopping_curve,
        trials.feature_importance,
        trials.feature_group_ablation,
        imbalance_direction,
        trials.prediction_intervals,
        trials.per_area_models,
    ]
    session = spark.newSession()
    futures = {
        job: background(lambda job: job(session, medium_data).toArrow(), job)
        for job in jobs
    }
    return lambda job: futures[job].result()


@pytest.fixture(scope="module")
def tuned(spark, medium_data, on_medium_data, tmp_path_factory):
    """Run a full training job concurrently with the background jobs and return its model directory and report."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    return (
        model_dir,
        training.train_job(
            spark, medium_data, model_dir, trials.SEARCH_TREE_SETTINGS
        ).first(),
    )


def test_equal_mean_scores_share_a_rank(spark):
    scores_df = spark.sql(
        "SELECT name, explode(scores) AS score FROM VALUES "
        "('a', array(-1, -2, -3)), ('b', array(-2, -2, -2)), ('c', array(-3, -3, -3)) AS t(name, scores)"
    )
    ranked_df = rank_candidates(scores_df, ["name"])
    assert collect_values(ranked_df, "score_rank", by=["name"]) == [1, 1, 3]
    assert collect_values(ranked_df, "std_score", by=["name"]) == pytest.approx(
        [0.816497, 0, 0]
    )


def test_grid_search_scores_every_candidate_on_consecutive_folds(spark, tuned, splits):
    results = to_pandas(TableStore(spark, tuned[0]).read(training.SEARCH_RESULTS))
    assert (
        len(results.groupby(["max_depth", "min_leaf_rows", "fold"]))
        == len(results)
        == 18
    )
    folds = np.array_split(splits["train"].imbalance.to_numpy(), 3)
    assert list(results.n_valid) == [len(folds[fold]) for fold in results.fold]
    np.testing.assert_allclose(
        results.zero_rmse**2, [mean_square(folds[fold]) for fold in results.fold]
    )
    np.testing.assert_allclose(
        results.mean_score, results.groupby("candidate").score.transform("mean")
    )
    assert (-results.score).between(0, 0.87 * results.zero_rmse).all()


def test_saved_model_has_best_hyperparameters_and_feature_names(spark, tuned, splits):
    model_dir, report = tuned
    store = TableStore(spark, model_dir)
    best = (
        to_pandas(store.read(training.SEARCH_RESULTS))
        .sort_values("mean_score")
        .iloc[-1]
    )
    model = load_model(store)
    params = (model.stages[-1].getMaxDepth(), model.stages[-1].getMinInstancesPerNode())
    assert (
        params
        == (report.max_depth, report.min_leaf_rows)
        == (best.max_depth, best.min_leaf_rows)
    )
    assert get_feature_names(model) == list(splits["train"].columns[4:])
    assert (report.n_rows, report.mean_score) == (len(splits["train"]), best.mean_score)
    assert report.mae**2 <= report.mse <= 0.7 * report.zero_mse


def test_saved_model_beats_zero_baseline_on_test_split(
    spark, medium_data, tuned, splits
):
    metrics = to_pandas(training.evaluate_job(spark, medium_data, tuned[0])).set_index(
        "predictor"
    )
    assert list(metrics.n_rows) == [len(splits["test"])] * 2
    assert (
        metrics.mse["zero"]
        == metrics.zero_mse["model"]
        == pytest.approx(mean_square(splits["test"].imbalance))
    )
    assert metrics.mse["model"] <= 0.7 * metrics.mse["zero"]


def test_every_breakdown_reconciles_with_overall_error(
    spark, medium_data, tuned, splits
):
    metrics = to_pandas(diagnostics.model_error_breakdown(spark, medium_data, tuned[0]))
    overall = metrics.query("breakdown == 'all'").iloc[0]
    assert set(metrics.breakdown) == {"area", "hour", "holiday", "all"}
    for _, segments in metrics.groupby("breakdown"):
        assert segments.n_rows.sum() == len(splits["test"])
        assert np.average(segments.mse, weights=segments.n_rows) == pytest.approx(
            overall.mse
        )


def test_metrics_are_null_for_empty_test_split(spark, tuned, tmp_path):
    metrics_df = training.evaluate_job(spark, write_tables(tmp_path, {}), tuned[0])
    assert (
        collect_values(metrics_df, "n_rows", "mse", "zero_mae", by=["predictor"])
        == [(0, None, None)] * 2
    )


def test_jobs_raise_when_training_data_or_model_is_missing(spark, tmp_path):
    source = write_tables(tmp_path, {})
    with pytest.raises(ValueError, match="no labelled rows"):
        trials.fit_and_reload_model(spark, source)
    with pytest.raises(FileNotFoundError, match="no model"):
        training.evaluate_job(spark, source, str(tmp_path / "model"))


def test_tied_candidates_are_all_logged_and_first_is_selected(
    spark, stepped_data, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "gridtide"):
        report = training.train_job(
            spark,
            stepped_data,
            str(tmp_path),
            SMALL_TREE_SETTINGS,
            {"max_depth": [1, 2]},
        ).first()
    assert report.max_depth == 1
    assert (
        len([message for message in caplog.messages if message.startswith("rank 1")])
        == 2
    )


def test_grid_search_supports_any_hyperparameter(spark, stepped_data):
    param_grid = {"min_leaf_rows": [5, 5000], "row_share": [0.4]}
    results_df = grid_search_cv(spark, stepped_data, SMALL_TREE_SETTINGS, param_grid)
    assert (
        collect_values(results_df, "row_share", "score_rank", by=["min_leaf_rows"])
        == [(0.4, 1)] * 3 + [(0.4, 2)] * 3
    )


def test_reloaded_model_replaces_previous_model_and_scores_every_test_row_once(
    spark, stepped_data, tmp_path
):
    model_dir = str(tmp_path / "model")
    output = str(tmp_path / "out")
    for tree_settings in (
        TreeSettings(n_trees=1, min_leaf_rows=5000),
        SMALL_TREE_SETTINGS,
    ):
        fitted = to_pandas(
            training.fit_and_reload_model(spark, stepped_data, model_dir, tree_settings)
        )
        assert (
            len(fitted) == 900
            and (fitted.prediction == fitted.reloaded_prediction).all()
        )
        scored = to_pandas(
            training.score_test_split(spark, stepped_data, model_dir, output)
        )
        assert len(scored) == 905 and np.isfinite(scored.prediction).all()
    assert mean_square((scored.prediction - scored.imbalance).dropna()) < 1


def test_features_are_matched_by_name_and_feature_config(spark, stepped_features):
    train_df, test_df = (
        df.withColumnRenamed("forecast_wind", "wind.day `ahead`")
        for df in stepped_features
    )
    store = TableStore(spark)
    save_model(fit_boosted_trees(train_df, SMALL_TREE_SETTINGS), store)
    model = load_model(store)
    reordered_df = test_df.select("dayofweek", test_df.colRegex("`(?!dayofweek).*`"))
    expected_df = test_df.selectExpr("ts", "imbalance AS prediction")
    assert_same_rows(
        predict(model, reordered_df).select("ts", "prediction"), expected_df
    )
    with pytest.raises(SchemaError, match="indicator"):
        predict(model, test_df.drop("indicator"))
    with pytest.raises(ValueError, match="another recipe"):
        load_model(store, FeatureConfig(deadband_hz=0.01))


def test_backtest_excludes_scored_month_from_training(spark, tmp_path):
    rows = make_step_function_rows(1, "train", 700) + make_step_function_rows(
        1, "test", 50, size=-100.0
    )
    metrics_df = diagnostics.walk_forward_backtest(
        spark, write_tables(tmp_path, {MAIN: rows}), SMALL_TREE_SETTINGS
    )
    assert collect_values(
        metrics_df, "n_train", "n_test", "mse", by=["local_month"]
    ) == [(388, 312, 0), (700, 50, 200**2)]


def test_backtest_beats_zero_baseline_given_enough_rows(on_medium_data):
    metrics = to_pandas(on_medium_data(trials.walk_forward_backtest)).query(
        "n_train >= 1000 and n_test >= 1000"
    )
    assert len(metrics) and (metrics.mse <= 0.9 * metrics.zero_mse).all()


def test_learning_curve_decreases_and_flags_best_iteration(on_medium_data, splits):
    curve = to_pandas(on_medium_data(trials.early_stopping_curve)).sort_values(
        "n_trees", ignore_index=True
    )
    validation_labels = splits["train"].imbalance.iloc[-(len(splits["train"]) // 3) :]
    assert list(curve.n_trees) == list(range(1, 31))
    assert (curve.n_valid[0], curve.zero_rmse[0] ** 2) == pytest.approx(
        (len(validation_labels), mean_square(validation_labels))
    )
    assert curve.train_rmse.is_monotonic_decreasing
    assert list(curve.index[curve.is_best]) == [curve.valid_rmse.idxmin()]
    assert curve.valid_rmse.min() <= 0.85 * curve.zero_rmse[0]


def test_importance_ranks_predictive_feature_first_and_breaks_ties_by_column_order(
    spark, stepped_data, splits
):
    ranking = to_pandas(
        diagnostics.feature_importance(spark, stepped_data, SMALL_TREE_SETTINGS)
    ).sort_values("place")
    assert list(ranking.feature) == list(splits["train"].columns[4:])
    assert list(ranking.importance) == [1] + [0] * 49
    assert ranking.set_index("feature").n_values[["hour", "indicator"]].tolist() == [
        900,
        0,
    ]


def test_indicator_is_among_most_important_features(on_medium_data):
    assert (
        "indicator"
        in collect_values(
            on_medium_data(trials.feature_importance), "feature", by=["place"]
        )[:5]
    )


def test_ablation_shows_calendar_only_model_underperforms(on_medium_data):
    variants = to_pandas(on_medium_data(trials.feature_group_ablation)).set_index(
        "variant"
    )
    feature_counts = {
        "all": 50,
        "no_frequency": 46,
        "no_indicator": 49,
        "no_lags": 10,
        "calendar_only": 4,
    }
    assert variants.n_features.to_dict() == feature_counts
    np.testing.assert_allclose(
        variants.mse_increase, variants.mse - variants.mse["all"]
    )
    assert variants.mse["all"] <= min(
        0.7 * variants.zero_mse["all"], 0.8 * variants.mse["calendar_only"]
    )


def test_per_split_means_mask_drift_that_training_means_expose(spark, tmp_path):
    test_rows = [
        row | {"forecast_wind_onshore": row["forecast_wind_onshore"] / 90}
        for row in make_step_function_rows(1, "test", 700)
    ]
    test_rows[0]["imbalance"] = None
    source = write_tables(
        tmp_path, {MAIN: make_step_function_rows(1, "train", 700) + test_rows}
    )
    metrics = to_pandas(
        diagnostics.hindsight_gap(spark, source, SMALL_TREE_SETTINGS)
    ).set_index("means")
    assert list(metrics.n_rows) == [699, 699]
    assert metrics.mse["frozen"] == pytest.approx(
        mean_square([row["imbalance"] + 100 for row in test_rows[1:]])
    )
    assert metrics.mse["own"] == 0


def test_shortage_probabilities_are_accurate(on_medium_data, splits):
    predictions = to_pandas(on_medium_data(imbalance_direction)).sort_values(
        ["ts", "area_id"]
    )
    assert list(predictions.is_short) == list(splits["test"].imbalance > 0)
    assert (predictions.predicted_short == (predictions.probability >= 0.5)).all()
    assert (predictions.predicted_short == predictions.is_short).mean() >= 0.68
    assert mean_square(predictions.probability - predictions.is_short) <= 0.21


def test_prediction_intervals_are_calibrated_and_narrower_than_label_quantile_range(
    on_medium_data, splits
):
    intervals = to_pandas(on_medium_data(trials.prediction_intervals))
    assert (
        len(intervals) == len(splits["test"]) and (intervals.q20 <= intervals.q80).all()
    )
    assert 0.1 <= (intervals.imbalance < intervals.q20).mean() <= 0.32
    assert 0.1 <= (intervals.imbalance > intervals.q80).mean() <= 0.32
    assert (intervals.q80 - intervals.q20).mean() <= 0.85 * np.ptp(
        splits["train"].imbalance.quantile([0.2, 0.8])
    )


def test_single_training_row_yields_probabilities_and_intervals(spark, tmp_path):
    source = write_tables(
        tmp_path,
        {
            MAIN: [
                make_slot_row("10:00", imbalance=-5.0),
                make_slot_row("11:00", split="test"),
            ]
        },
    )
    assert collect_values(imbalance_direction(spark, source), "probability") == [0]
    assert collect_values(
        prediction_intervals(spark, source, SMALL_TREE_SETTINGS), "q20", "q80"
    ) == [(-5, -5)]


def test_area_models_beat_zero_baseline(on_medium_data, splits):
    scored = to_pandas(on_medium_data(trials.per_area_models))
    assert len(scored) == len(splits["test"])
    assert list(scored.n_train) == list(
        scored.area_id.map(splits["train"].area_id.value_counts()).fillna(0)
    )
    trained = scored.query("n_train >= 300")
    assert mean_square(trained.prediction - trained.imbalance) <= 0.85 * mean_square(
        trained.imbalance
    )


@pytest.mark.parametrize(
    "limit", [1000, 250], ids=["all areas small", "one area large"]
)
def test_area_models_fit_independently_and_predict_zero_for_unseen_areas(
    spark, stepped_features, configure, limit
):
    configure({GROUP_ROWS_SETTING: limit})
    train_df, test_df = (
        df.withColumn("imbalance", df.imbalance * (3 - 2 * df.area_id))
        for df in stepped_features
    )
    store = TableStore(spark)
    train_area_models(train_df, store, SMALL_TREE_SETTINGS)
    scored = to_pandas(score_area_models(test_df, TableStore(spark, store.root)))
    assert scored.groupby(["area_id", "n_train"]).size().to_dict() == {
        (1, 700): 300,
        (2, 200): 300,
        (3, 0): 300,
    }
    np.testing.assert_allclose(
        scored.prediction, np.where(scored.n_train > 0, scored.imbalance, 0)
    )


def make_noisy_rows(spark, n_rows: int):
    """Build rows for three areas whose label is a noisy product of two features. A third feature is often null."""
    a, b, c, noise = (f"(xxhash64(id, {n}) / 9e18)" for n in range(4))
    key_exprs = [
        "id % 7 div 3 AS area_id",
        "'train' AS split",
        "timestamp_seconds(900 * id) AS ts",
    ]
    label_expr = f"100 * {a} * (1 + {b}) + 30 * {noise} AS imbalance"
    return spark.range(n_rows).selectExpr(
        *key_exprs, label_expr, f"{a} AS a", f"{b} AS b", f"IF({c} > 0, {c}, NULL) AS c"
    )


def test_area_predictions_are_independent_of_size_limits_and_other_areas(
    spark, configure
):
    df = make_noisy_rows(spark, 2100)

    def fit_and_predict(train_df):
        store = TableStore(spark)
        train_area_models(
            train_df, store, TreeSettings(n_trees=2, max_depth=2, learning_rate=0.5)
        )
        return score_area_models(df.where("area_id < 2"), store).toArrow()

    baseline = fit_and_predict(df)
    configure(TIGHT_LIMITS)
    assert_same_rows(
        fit_and_predict(df.where("area_id < 2").repartition(5)), baseline, tolerance=0
    )
    assert mean_square(
        to_pandas(baseline).eval("prediction - imbalance")
    ) < 0.25 * mean_square(baseline["imbalance"])


def test_folds_share_partitioning_but_impute_independently(spark):
    key_exprs = [
        "1L AS area_id",
        "'train' AS split",
        "timestamp_seconds(900 * id) AS ts",
    ]
    df = spark.range(6).selectExpr(
        *key_exprs,
        "double(id) AS imbalance",
        "array(1D, NULL, 4D, NULL, 10D, NULL)[id] AS a",
    )
    folds = Folds.of(df, refit=True)
    training_sets = [*folds.without, folds.whole]
    assert [
        [row.features[0] for row in training_set.vectors.collect()]
        for training_set in training_sets
    ] == [
        [4, 7, 10, 7],
        [1, 5.5, 10, 5.5],
        [1, 2.5, 4, 2.5],
        [1, 5, 4, 5, 10, 5],
    ]
    assert [training_set.n_rows for training_set in training_sets] == [4, 4, 4, 6]


def test_refit_after_grid_search_matches_standalone_fit(spark):
    df = make_noisy_rows(spark, 60_000)
    refitted_model = Folds.of(df, refit=True).whole.fit(SMALL_TREE_SETTINGS.learner())
    assert_same_rows(
        predict(refitted_model, df).toArrow(),
        predict(fit_boosted_trees(df, SMALL_TREE_SETTINGS), df).toArrow(),
    )


def test_seeded_fit_is_deterministic_across_core_counts(spark, monkeypatch):
    df = make_noisy_rows(spark, 110_000)
    predictions = []
    for n_cores in (3, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        predictions.append(
            predict(
                fit_boosted_trees(df.repartition(n_cores), SMALL_TREE_SETTINGS), df
            ).toArrow()
        )
    assert_same_rows(*predictions)
