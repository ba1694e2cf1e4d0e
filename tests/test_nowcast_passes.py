"""Tests that nowcast training avoids redundant scans and materializations of large tables."""

from __future__ import annotations

import pytest

from gridtide.models import boosting
from gridtide.models.boosting import TreeSettings
from gridtide.operators import seasonal
from gridtide.operators.frames import project
from gridtide.plans.features import FeatureStatistics
from gridtide.plans.quarter_hours import deseasonalize
from gridtide.recipe import AREA_KEY
from gridtide.sources.feeds import FREQUENCY, MAIN
from gridtide.streaming.nowcast import live_nowcast
from tests.support import (
    SLOT_DURATION,
    assert_same_rows,
    at,
    reading,
    make_slot_row,
    write_tables,
)


def test_training_scans_readings_twice_and_materializes_aligned_rows_once(
    spark, tmp_path, monkeypatch
):
    timestamps = [at("10:00") + n * SLOT_DURATION for n in range(8)]
    evaluated_dfs = []
    df_class = type(spark.range(0))
    tables = {
        MAIN: [make_slot_row(ts) for ts in timestamps],
        FREQUENCY: [reading(ts, 50.1) for ts in timestamps],
    }
    for method_name in ("checkpoint", "collect"):
        monkeypatch.setattr(
            df_class,
            method_name,
            lambda df, action=getattr(df_class, method_name): evaluated_dfs.append(df)
            or action(df),
        )

    def interrupt_fit(*_):
        raise InterruptedError

    monkeypatch.setattr(boosting, "fit_boosted_trees", interrupt_fit)
    with pytest.raises(InterruptedError):
        live_nowcast(
            spark,
            write_tables(tmp_path, tables),
            str(tmp_path / "out"),
            TreeSettings(n_trees=1),
        )
    assert (
        sum(
            any(FREQUENCY.table in file for file in df.inputFiles())
            for df in evaluated_dfs
        )
        == 2
    )
    feature_dfs = [
        df for df in evaluated_dfs if {"ts", "solar_delayed_0"} <= set(df.columns)
    ]
    assert ["holiday" in df.columns for df in feature_dfs] == [False, True]


def test_fill_values_match_deseasonalized_means_without_extra_scan(spark, monkeypatch):
    key_exprs = {
        "area_id": "id % 3",
        "split": "'train'",
        "ts": "timestamp_seconds(900 * id)",
    }
    value_exprs = {
        "imbalance": "id % 13 * 1D",
        "a": "IF(id % 5 = 0 OR id < 500, NULL, id * 1D)",
        "b": "double(NULL)",
    }
    df = project(spark.range(900), [], **key_exprs, **value_exprs)
    join_calls = []
    original_attach = seasonal.attach
    monkeypatch.setattr(
        seasonal,
        "attach",
        lambda *args: join_calls.append(args) or original_attach(*args),
    )
    stats = FeatureStatistics.fit(df, df.limit(0))
    assert len(join_calls) == 1
    deseasonalized_df = deseasonalize(
        df, ["a", "b"], stats.time_of_day_means, stats.weekday_means
    )
    assert_same_rows(
        stats.fill_values,
        seasonal.compute_seasonal_profile(
            deseasonalized_df, AREA_KEY, {}, list(value_exprs)
        ),
    )
