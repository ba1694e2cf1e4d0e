"""Compare iterative and approximate results with single-machine brute-force references."""

from __future__ import annotations

from datetime import timedelta
from itertools import product
from math import ceil, floor

import numpy as np
import pandas as pd
import pytest

from gridtide.models.baselines import baseline_skill_interval
from gridtide.models.day_types import daily_shape_clusters
from gridtide.models.linear import ridge_baseline, robust_frequency_response
from gridtide.reports import sketches
from gridtide.reports.balancing import seasonal_backfit
from gridtide.reports.meters import clipped_frequency_stats
from gridtide.sources.feeds import FREQUENCY, MAIN
from tests.support import (
    at,
    run_sql_definition,
    to_pandas,
    min_huber_loss,
    collect_values,
    reading,
    make_slot_row,
    write_tables,
)

SERIES_KEY = ["area_id", "split"]


@pytest.fixture(params=["awkward_data", "medium_data"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory) -> str:
    """Write heavy-tailed readings in one slot's head window, with far more distinct values than a sketch retains."""
    values = 50 + 0.05 * np.random.default_rng(4).standard_cauchy(60_000)
    rows = [
        reading(at("10:00") + timedelta(milliseconds=n), va, meter_id=n % 3)
        for n, va in enumerate(values)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), {FREQUENCY: rows})


@pytest.fixture(params=["awkward_data", "medium_data", "crowded_data"])
def frequency_source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, background, awkward_data, medium_data):
    """Start the jobs on both datasets in the background and return a function that waits for one result."""
    jobs = [
        sketches.approx_feature_bins,
        seasonal_backfit,
        ridge_baseline,
        robust_frequency_response,
        baseline_skill_interval,
        daily_shape_clusters,
    ]
    session = spark.newSession()
    runs = product(jobs, [awkward_data, medium_data])
    futures = {
        run: background(lambda job, source: job(session, source).toArrow(), *run)
        for run in runs
    }
    return lambda job, source: futures[job, source].result()


def read_valid_readings(source: str) -> pd.DataFrame:
    readings = to_pandas(run_sql_definition(source, "frequency_readings")).dropna(
        subset="va"
    )
    return readings.assign(
        local_month=readings.wall.dt.to_period("M").dt.start_time.dt.date
    )


def assert_near_quantile(
    estimate: float, values: pd.Series, quantile: float, rank_error: float
) -> None:
    sorted_values, n = np.sort(values), len(values)
    min_rank, max_rank = np.clip(
        [floor((quantile - rank_error) * n), ceil((quantile + rank_error) * n) + 1],
        1,
        n,
    )
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


def test_slot_quantile_rank_error_is_within_one_percent(spark, frequency_source):
    head_windows = (
        read_valid_readings(frequency_source)
        .query("in_head")
        .groupby([*SERIES_KEY, "slot"])
        .deviation
    )
    estimates = to_pandas(
        sketches.approx_slot_quantiles(spark, frequency_source)
    ).sort_values([*SERIES_KEY, "ts"])
    for slot, (key, values) in zip(estimates.itertuples(), head_windows, strict=True):
        assert (slot.area_id, slot.split, slot.ts, slot.n_values) == (*key, len(values))
        assert slot.q20 <= slot.q80
        assert_near_quantile(slot.q20, values, 0.2, 0.01)
        assert_near_quantile(slot.q80, values, 0.8, 0.01)


def test_monthly_percentile_rank_error_is_within_half_a_percent(
    spark, frequency_source
):
    months = (
        read_valid_readings(frequency_source).groupby(["area_id", "local_month"]).va
    )
    estimates = to_pandas(
        sketches.approx_frequency_distribution(spark, frequency_source)
    )
    assert len(estimates) == 5 * len(months)
    for row in estimates.itertuples():
        values = months.get_group((row.area_id, row.local_month))
        assert row.n_values == len(values)
        assert_near_quantile(row.va_estimate, values, row.pct / 100, 0.005)


def test_approx_distinct_seconds_are_within_five_percent(spark, frequency_source):
    readings = read_valid_readings(frequency_source)
    seconds = readings.ts.dt.floor("s")
    by_area = seconds.groupby([readings.local_month, readings.area_id])
    overall = seconds.groupby(readings.local_month).nunique()
    estimates = to_pandas(
        sketches.approx_observed_seconds(spark, frequency_source)
    ).sort_values(["local_month", "area_id"])
    assert list(estimates.n_readings) == list(by_area.size())
    assert list(estimates.n_seconds) == pytest.approx(
        list(by_area.nunique()), rel=0.05, abs=2
    )
    assert list(estimates.all_seconds) == pytest.approx(
        list(overall[estimates.local_month]), rel=0.05, abs=2
    )


def test_bin_edge_rank_error_is_within_a_fifth_of_a_percent(result_of, source):
    train = to_pandas(run_sql_definition(source, "feature_table")).query(
        "split == 'train'"
    )
    features = (
        train.select_dtypes("float")
        .drop(columns="imbalance")
        .dropna(axis="columns", how="all")
    )
    edges = to_pandas(result_of(sketches.approx_feature_bins, source))
    assert len(edges) == 31 * features.shape[1]
    for row in edges.itertuples():
        assert row.n_values == features[row.feature].count()
        assert_near_quantile(
            row.edge, features[row.feature].dropna(), row.edge_no / 32, 0.002
        )


def assert_clipped_stats_match_reference(spark, source: str, max_passes: int) -> None:
    expected = []
    for _, values in read_valid_readings(source).groupby([*SERIES_KEY, "meter_id"]).va:
        inliers, passes = values.to_numpy() - 50, 0
        while (
            passes < max_passes
            and (
                is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
            ).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        expected.append(
            [len(values), len(inliers), passes, inliers.mean(), inliers.std()]
        )
    meter_stats = to_pandas(
        clipped_frequency_stats(spark, source, max_passes=max_passes)
    )
    np.testing.assert_allclose(
        meter_stats.set_index([*SERIES_KEY, "meter_id"]).sort_index(),
        expected,
        rtol=0,
        atol=1e-10,
    )


def test_sigma_clipping_on_value_counts_matches_row_level_reference(
    spark, frequency_source
):
    assert_clipped_stats_match_reference(spark, frequency_source, max_passes=10)


def test_sigma_clipping_matches_reference_for_oversized_groups(
    spark, awkward_data, tight_limits
):
    assert_clipped_stats_match_reference(spark, awkward_data, max_passes=3)


def test_backfitting_on_aggregates_matches_row_level_reference(result_of, source):
    df = (
        to_pandas(run_sql_definition(source, "distinct_main"))
        .dropna(subset="consumption_actual")
        .sort_values([*SERIES_KEY, "ts"])
    )
    values = df.consumption_actual
    series_keys = [df.area_id, df.split]
    weekly = 0
    for _ in range(10):
        daily = (
            (values - weekly)
            .groupby([*series_keys, df.wall.dt.hour, df.wall.dt.minute])
            .transform("mean")
        )
        weekly = (
            (values - daily)
            .groupby([*series_keys, df.wall.dt.dayofweek])
            .transform("mean")
        )
    effects = (
        to_pandas(result_of(seasonal_backfit, source))
        .set_index([*SERIES_KEY, "ts"])
        .sort_index()
    )
    np.testing.assert_allclose(
        effects,
        np.column_stack([daily, weekly, values - daily - weekly]),
        rtol=0,
        atol=1e-7,
    )


def test_ridge_matches_closed_form_solution(result_of, source):
    df = to_pandas(run_sql_definition(source, "feature_table")).dropna(
        subset="imbalance"
    )
    features = df.iloc[:, 4:]
    is_training = df.split == "train"
    stddev = features[is_training].std(ddof=0)
    z_scores = (
        ((features - features[is_training].mean()) / stddev.where(stddev >= 1e-9))
        .fillna(0)
        .to_numpy()
    )
    x = z_scores[is_training]
    y = df.imbalance[is_training].to_numpy()
    weights = np.linalg.solve(
        x.T @ x / len(x) + 0.1 * np.eye(50), x.T @ (y - y.mean()) / len(x)
    )
    squared_errors = (y.mean() + z_scores @ weights - df.imbalance) ** 2
    metrics = to_pandas(result_of(ridge_baseline, source)).sort_values(SERIES_KEY)
    np.testing.assert_allclose(
        metrics.mse, squared_errors.groupby([df.area_id, df.split]).mean(), rtol=1e-9
    )


def test_ridge_requires_training_rows_but_allows_zero_variance(spark, tmp_path):
    source = write_tables(
        tmp_path, {MAIN: [make_slot_row("11:00", split="test", imbalance=4.0)]}
    )
    assert ridge_baseline(spark, source).count() == 0
    write_tables(tmp_path, {MAIN: [make_slot_row("10:00"), make_slot_row("10:15")]})
    assert collect_values(ridge_baseline(spark, source), "mse", by=["split"]) == [9, 0]


def test_frequency_response_minimizes_huber_loss(result_of, source):
    head_readings = read_valid_readings(source).query("in_head and split == 'train'")
    medians = (
        (head_readings.groupby([*SERIES_KEY, "slot"]).va.median() - 50)
        .rename("x")
        .rename_axis([*SERIES_KEY, "ts"])
    )
    points = (
        to_pandas(run_sql_definition(source, "distinct_main"))
        .dropna(subset="imbalance")
        .join(medians, [*SERIES_KEY, "ts"], "inner")
    )
    areas = [area for _, area in points.groupby("area_id") if np.ptp(area.x) > 1e-6]
    fits = to_pandas(result_of(robust_frequency_response, source)).sort_values(
        "area_id"
    )
    assert list(fits.n_slots) == [len(area) for area in areas]
    min_losses = [min_huber_loss(area.x, area.imbalance) for area in areas]
    assert list(fits.mean_loss) == pytest.approx(min_losses, rel=1e-5, abs=1e-7)


def test_bootstrap_interval_matches_analytic_interval(result_of, source):
    labels = to_pandas(run_sql_definition(source, "distinct_main")).dropna(
        subset="imbalance"
    )
    lagged = (
        labels.assign(ts=labels.ts + timedelta(minutes=30))
        .set_index([*SERIES_KEY, "ts"])
        .imbalance.rename("earlier")
    )
    pairs = labels.join(lagged, [*SERIES_KEY, "ts"], "inner").eval(
        "gain = imbalance**2 - (imbalance - earlier)**2"
    )
    intervals = to_pandas(result_of(baseline_skill_interval, source)).sort_values(
        "split"
    )
    for result, (_, split_df) in zip(
        intervals.itertuples(), pairs.groupby("split"), strict=True
    ):
        gains_by_day = split_df.groupby(["area_id", split_df.wall.dt.date]).gain
        mean = split_df.gain.mean()
        assert (result.n_rows, result.n_blocks, result.mean_gain) == pytest.approx(
            (len(split_df), len(gains_by_day), mean)
        )
        assert result.low <= result.high
        if len(gains_by_day) >= 40:
            std_error = np.linalg.norm(
                gains_by_day.sum() - gains_by_day.size() * mean
            ) / len(split_df)
            assert result.std_error == pytest.approx(std_error, rel=0.2)
            assert (
                1.3 <= (mean - result.low) / std_error <= 2.8
                and 1.3 <= (result.high - mean) / std_error <= 2.8
            )


def test_days_are_assigned_to_nearest_centroid(result_of, source):
    df = to_pandas(run_sql_definition(source, "distinct_main")).query(
        "consumption_actual > 0"
    )
    normalized = df.consumption_actual / df.groupby(
        SERIES_KEY
    ).consumption_actual.transform("mean")
    expected = normalized.groupby(
        [df.area_id, df.split, df.wall.dt.date, df.wall.dt.hour.rename("hour")]
    ).mean()
    days = to_pandas(result_of(daily_shape_clusters, source)).sort_values(
        [*SERIES_KEY, "local_date"]
    )
    curves = np.stack(days.curve)
    np.testing.assert_allclose(curves, expected.unstack().dropna())

    centroids = pd.DataFrame(curves).groupby(days.cluster_no.to_numpy()).mean()
    np.testing.assert_allclose(
        days.distance,
        ((curves - centroids.loc[days.cluster_no]) ** 2).sum(axis=1),
        atol=1e-12,
    )
    if len(days) >= 50:
        nearest = (
            ((curves[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert (
            list(centroids.index) == [0, 1, 2, 3]
            and (nearest == days.cluster_no).mean() >= 0.95
        )
        assert days.distance.sum() <= 0.5 * ((curves - curves.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    "job",
    [
        sketches.approx_slot_quantiles,
        sketches.approx_frequency_distribution,
        sketches.approx_feature_bins,
        sketches.approx_observed_seconds,
        clipped_frequency_stats,
        seasonal_backfit,
        robust_frequency_response,
        baseline_skill_interval,
        daily_shape_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, {})).collect() == []
