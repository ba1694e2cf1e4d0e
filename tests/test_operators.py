"""Test operators against brute-force reference implementations on skewed data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from gridtide.kernels.moments import compute_pairwise_moments
from gridtide.operators import distribution
from gridtide.operators.folds import with_folds, with_group_folds, with_time_folds
from gridtide.operators.frames import max_row_per_key
from gridtide.operators.groups import (
    GROUP_ROWS_SETTING,
    GroupSpec,
    with_running_sums,
    with_group_aggregates,
)
from gridtide.operators.lags import with_row_lags, with_slot_history
from gridtide.operators.lookup import join_on_key
from gridtide.operators.moments import pairwise_correlations
from gridtide.operators.regression import fit_huber_regression
from gridtide.operators.seasonal import (
    fill_with_means,
    build_season,
    seasonal_normalize,
    compute_seasonal_profile,
)
from gridtide.operators.smoothing import with_exponential_smoothing
from tests.support import SLOT_DURATION, at, to_pandas, min_huber_loss, collect_values

KEY = ("key",)


def to_spark(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).repartition(3)


def make_skewed_groups(sizes=(200, 1, 3, 12), holes: float = 0.1) -> pd.DataFrame:
    """Generate time series with gaps of up to several days, ties and missing values, sorted by key and time."""
    rng = np.random.default_rng(1)
    keys = np.repeat(range(len(sizes)), sizes)
    slots = rng.choice([1, 1, 1, 2, 300], len(keys)).cumsum()
    values = np.where(
        rng.random(len(keys)) < holes, np.nan, rng.integers(-20, 20, len(keys))
    )
    return pd.DataFrame(
        {
            "key": keys,
            "ts": [at("00:00") + int(n) * SLOT_DURATION for n in slots],
            "x": values,
        }
    )


def to_sorted_pandas(df) -> pd.DataFrame:
    return to_pandas(df).sort_values(["key", "ts"], ignore_index=True)


def test_groups_are_oversized_only_above_row_limit(spark, configure):
    df = to_spark(spark, make_skewed_groups())
    configure({GROUP_ROWS_SETTING: 200})
    assert not GroupSpec.measure(df, KEY).oversized
    configure({GROUP_ROWS_SETTING: 199})
    assert GroupSpec.measure(df, KEY).oversized
    assert not distribution.plan_value_groups(df, KEY, "x").oversized


@pytest.mark.parametrize("partitions", [2, 100])
def test_row_lags_match_pandas_across_blocks_shorter_than_lag(
    spark, either_plan, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    pdf = make_skewed_groups()
    df = to_spark(spark, pdf)
    lagged = to_sorted_pandas(with_row_lags(df, GroupSpec.measure(df, KEY), ["x"]))
    for index in range(4):
        np.testing.assert_array_equal(
            lagged[f"x_delayed_{index}"], pdf.groupby("key").x.shift(index + 2)
        )


def test_running_sums_and_group_aggregates(spark, either_plan):
    pdf = make_skewed_groups()
    df = to_spark(spark, pdf)
    groups = GroupSpec.measure(df, KEY)
    result = to_sorted_pandas(
        with_group_aggregates(
            with_running_sums(df, groups, ["ts"], {"so_far": "x"}), groups, top="max(x)"
        )
    )
    np.testing.assert_array_equal(
        result.so_far, pdf.x.fillna(0).groupby(pdf.key).cumsum()
    )
    np.testing.assert_array_equal(result.top, pdf.groupby("key").x.transform("max"))


@pytest.mark.parametrize("depth", [2, 96, 301])
def test_slot_history_uses_time_offsets_and_ignores_duplicates(spark, depth):
    pdf = make_skewed_groups()
    pdf = pd.concat([pdf, pdf.assign(ts=pdf.ts + pd.Timedelta("1us"), x=pdf.x + 100)])
    lookup = pdf.dropna().set_index(["key", "ts"]).x.sort_index().to_dict()
    result = with_slot_history(to_spark(spark, pd.concat([pdf, pdf])), KEY, "x", depth)
    expected = [
        [lookup.get((key, ts - lag * SLOT_DURATION)) for lag in range(1, depth + 1)]
        for key, ts in lookup
    ]
    assert collect_values(result, "history", by=["key", "ts"]) == expected


def test_statistics_from_value_counts_match_raw_values(spark, either_plan):
    pdf = pd.concat(
        [
            make_skewed_groups(),
            pd.DataFrame({"key": [9], "ts": [at("00:00")], "x": [np.nan]}),
        ]
    )
    df = to_spark(spark, pdf)
    stats_df = distribution.describe(
        distribution.value_counts(df, KEY, "x"),
        distribution.plan_value_groups(df, KEY, "x"),
        n=distribution.COUNT,
        centre=distribution.MEAN,
        spread=distribution.SAMPLE_STD,
        **{
            f"q{percent}": distribution.quantile(percent / 100)
            for percent in (0, 20, 50, 100)
        },
    )
    values = pdf.groupby("key").x
    expected = [
        values.count(),
        values.mean(),
        values.std(),
        *(values.quantile(q) for q in (0, 0.2, 0.5, 1)),
    ]
    np.testing.assert_allclose(
        to_pandas(stats_df).set_index("key").sort_index(), np.column_stack(expected)
    )


def test_exponential_smoothing_matches_pandas_on_long_series(spark, either_plan):
    pdf = make_skewed_groups(sizes=(20_000, 1, 214, 215), holes=0)
    df = to_spark(spark, pdf)
    alphas = {"slow": 0.05, "quick": 0.8}
    smoothed = to_sorted_pandas(
        with_exponential_smoothing(df, GroupSpec.measure(df, KEY), "x", alphas)
    )
    for name, alpha in alphas.items():
        expected = pdf.groupby("key").x.ewm(alpha=alpha, adjust=False).mean()
        np.testing.assert_allclose(smoothed[name], expected, rtol=0, atol=1e-10)


@pytest.mark.parametrize(
    ("n_rows", "sizes"), [(11, [4, 4, 3]), (9, [3, 3, 3]), (2, [1, 1, 0])]
)
def test_remainder_rows_are_assigned_to_earlier_folds(
    spark, either_plan, n_rows, sizes
):
    df = to_spark(spark, make_skewed_groups(sizes=[n_rows]))
    expected = list(enumerate(np.repeat(range(3), sizes)))
    assert collect_values(with_folds(df, ["ts"]), "row_no", "fold") == expected
    assert (
        collect_values(
            with_group_folds(df, GroupSpec.measure(df, KEY), ["ts"]), "row_no", "fold"
        )
        == expected
    )


def test_time_folds_split_tied_timestamps_at_fold_boundaries(spark):
    df = spark.range(23).selectExpr(
        "timestamp_seconds(id div 5 - 2) AS ts", "id % 5 - 3 AS area_id"
    )
    assert (
        collect_values(with_time_folds(df), "fold", by=["ts", "area_id"])
        == [0] * 8 + [1] * 8 + [2] * 7
    )


def test_normalization_is_the_same_with_group_means_or_precomputed_profile(spark):
    times = [at("10:00"), at("2022-10-05 10:00"), at("10:15")]
    df = to_spark(
        spark,
        pd.DataFrame({"key": 1, "ts": times, "x": [1, 3, -0.1], "x_y": [5.0, 7, 9]}),
    )
    season = build_season("hour", "minute")
    for means in (
        GroupSpec(KEY, oversized=False),
        compute_seasonal_profile(df, KEY, season, ["x"]),
    ):
        normalized_df = seasonal_normalize(df, means, season, ["x"])
        assert normalized_df.columns == df.columns
        assert collect_values(normalized_df, "x") == pytest.approx(
            [1 / 2.1, None, 3 / 2.1]
        )
        assert collect_values(normalized_df, "x_y") == [5, 9, 7]


def test_mean_imputation_preserves_fractions_and_all_null_columns(spark):
    df = spark.sql(
        "SELECT 1 AS key, *, double(NULL) AS y FROM VALUES (1, 1), (2, 2), (3, NULL) AS t(ts, x)"
    )
    filled_df = fill_with_means(df, GroupSpec(KEY, oversized=False), ["x", "y"])
    assert collect_values(filled_df, "x", "y") == [(1, None), (2, None), (1.5, None)]


def test_max_row_per_key_preserves_nulls_in_selected_row(spark):
    df = spark.sql(
        "SELECT 1 AS key, * FROM VALUES (1, 'early'), (2, NULL) AS t(ts, note)"
    )
    assert collect_values(
        max_row_per_key(df, KEY, ["ts"], n="count(*)"), "note", "n"
    ) == [(None, 2)]


def test_join_rejects_overlapping_non_key_columns(spark):
    df = spark.sql("SELECT 1 AS key, 2 AS indicator")
    with pytest.raises(ValueError, match="indicator"):
        join_on_key(df, [df], KEY)


def test_correlations_drop_nulls_pairwise_and_are_numerically_stable(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 17})
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        rng.normal(size=(300, 3)) @ rng.normal(size=(3, 3)), columns=list("abc")
    )
    pdf = pdf.assign(flat=0.1, empty=np.nan).mask(rng.random((300, 5)) < 0.2)
    offset_pdf = pdf.assign(a=pdf.a + 1e7)
    result = to_pandas(
        pairwise_correlations(to_spark(spark, offset_pdf), list(pdf.columns))
    )
    assert len(result) == 10
    for pair in result.itertuples():
        complete_pdf = pdf[[pair.column_a, pair.column_b]].dropna()
        expected = (
            complete_pdf.corr().iloc[0, 1]
            if complete_pdf.nunique().min() > 1
            else np.nan
        )
        assert (pair.n_rows, pair.correlation) == pytest.approx(
            (len(complete_pdf), expected), abs=1e-8, nan_ok=True
        )


def test_pairwise_moments_merge_batches_into_one_row_per_column_pair():
    batches = [
        pa.record_batch({"a": [a], "b": [b]})
        for a, b in [(9.0, np.nan), (1.0, 2.0), (3.0, 8.0), (np.nan, 0.0)]
    ]
    (output_batch,) = compute_pairwise_moments(iter(batches))
    (pair,) = output_batch.to_pylist()
    assert (
        pair.items()
        >= {
            "n": 2,
            "mean_a": 2,
            "mean_b": 5,
            "squares_b": 18,
            "products": 6,
            "max_a": 3,
        }.items()
    )
    assert not list(compute_pairwise_moments(iter([])))


def test_huber_regression_minimizes_loss_when_most_points_are_outliers(spark):
    rng = np.random.default_rng(3)
    group_params = [(400, 150), (2, 500), (5, 3000), (6, 3000), (40, 20_000), (30, 0)]
    groups = []
    for key, (n_points, noise) in enumerate(group_params):
        x = rng.normal(0, 0.02, n_points)
        groups.append(
            pd.DataFrame(
                {
                    "key": key,
                    "x": x,
                    "y": 40 - 9000 * x + noise * rng.standard_t(2, n_points),
                }
            )
        )
    constant_x_pdf = pd.DataFrame({"key": 99, "x": 0.01, "y": [1.0, 2.0]})
    fits = to_pandas(
        fit_huber_regression(
            to_spark(spark, pd.concat([*groups, constant_x_pdf])), KEY, "x", "y", 100
        )
    ).sort_values("key")
    for fit, points in zip(fits.itertuples(), groups, strict=True):
        abs_residuals = abs(points.y - fit.intercept - fit.slope * points.x)
        expected_loss = np.where(
            abs_residuals <= 100, abs_residuals**2 / 2, 100 * (abs_residuals - 50)
        ).mean()
        assert fit.mean_loss == pytest.approx(expected_loss, abs=1e-9)
        assert fit.mean_loss == pytest.approx(
            min_huber_loss(points.x, points.y), rel=1e-5, abs=1e-7
        )
