"""Test feature logic against hand-computed values, and the feature job's input and output contracts."""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridtide.jobs.features import (
    FEATURES,
    feature_table,
    features_with_train_statistics,
)
from gridtide.plans.features import feature_names, feature_vectors, read_features
from gridtide.plans.frequency import frequency_features
from gridtide.plans.history import point_in_time_lags
from gridtide.plans.indicator import indicator_features, indicator_minute_grid
from gridtide.plans.quarter_hours import lag_features
from gridtide.recipe import FeatureConfig
from gridtide.sources.feeds import FREQUENCY, INDICATOR, MAIN, REVISIONS, SchemaError
from gridtide.sources.store import TableStore
from tests.support import (
    SLOT_DURATION,
    make_arrow_table,
    assert_same_rows,
    at,
    run_sql_definition,
    collect_values,
    read_tables,
    reading,
    make_revision,
    signal,
    make_slot_row,
    write_tables,
)


def test_head_window_is_scaled_by_means_over_whole_minutes(spark, tmp_path):
    values = {
        "10:00:00": 50.10,
        "10:00:30": 50.01,
        "10:05:00": 49.90,
        "10:05:30": 50.30,
    }
    source = write_tables(
        tmp_path, {FREQUENCY: [reading(ts, va) for ts, va in values.items()]}
    )
    (slot,) = frequency_features(spark, source).collect()
    assert list(slot[3:]) == pytest.approx([0.4, -0.3, 0.055556, 0.585314], abs=1e-6)


def test_indicator_averages_six_whole_minutes_and_excludes_trailing_midnight(
    spark, tmp_path
):
    values = {
        "00:00": 1,
        "00:01:30": 9,
        "00:02": None,
        "00:05": 2,
        "00:06": 7,
        "2022-10-05 00:00": 5,
    }
    source = write_tables(
        tmp_path, {INDICATOR: [signal(ts, value) for ts, value in values.items()]}
    )
    assert (
        collect_values(indicator_features(spark, source), "indicator")
        == [0.5] + [0] * 95
    )


@pytest.mark.parametrize(
    ("ts", "hours"), [("2022-10-30 12:00", 25), ("2023-03-26 12:00", 23), ("00:00", 0)]
)
def test_single_reading_expands_to_its_local_day(spark, tmp_path, ts, hours):
    source = write_tables(tmp_path, {INDICATOR: [signal(ts, 1)]})
    assert indicator_features(spark, source).count() == 4 * hours
    assert indicator_minute_grid(spark, source).count() == 60 * hours


@pytest.mark.parametrize(
    "job", [indicator_features, indicator_minute_grid, feature_table]
)
def test_duplicate_indicator_timestamp_fails_even_outside_head_window(
    spark, tmp_path, job
):
    duplicates = [signal("10:09:30", 1), signal("10:09:30", None)]
    source = write_tables(
        tmp_path, {MAIN: [make_slot_row("10:00")], INDICATOR: duplicates}
    )
    with pytest.raises(Exception, match="instant twice"):
        job(spark, source).collect()


def test_lags_span_time_gaps_and_wind_requires_both_components(spark, tmp_path):
    timestamps = [
        at("10:00") + n * SLOT_DURATION + timedelta(days=n > 3) for n in range(7)
    ]
    rows = [
        make_slot_row(
            ts, imbalance=10.0 * (n + 1), wind_onshore=None if n == 3 else 2.0
        )
        for n, ts in enumerate(timestamps)
    ]
    lags = lag_features(spark, write_tables(tmp_path, {MAIN: rows[::-1] * 2}))
    assert collect_values(lags, *(f"imbalance_delayed_{n}" for n in range(4)))[-1] == (
        50,
        40,
        30,
        20,
    )
    assert collect_values(lags, "wind_delayed_0") == [None, None, 3, 3, 3, None, 3]


def write_with_extra_columns(folder, rows: list[dict], **columns: list) -> str:
    table = make_arrow_table(MAIN, rows)
    for name, values in columns.items():
        table = table.append_column(name, pa.array(values))
    pq.write_table(table, folder / "grid_main.parquet")
    return write_tables(folder, {})


def test_extra_numeric_columns_are_scaled_imputed_and_retained(
    spark, tmp_path, either_plan
):
    rows = [make_slot_row(at("10:00") + timedelta(weeks=week)) for week in range(3)]
    source = write_with_extra_columns(
        tmp_path, rows, **{"price.eur x": [1, 3, None], "remark": ["a", "b", "c"]}
    )
    features = feature_table(spark, source)
    assert feature_names(features)[:2] == ["price.eur x", "forecast_wind"]
    assert collect_values(features, "price.eur x") == pytest.approx(
        [value / 2.1 / (2 / 2.1 + 0.1) for value in (1, 3, 2)]
    )


def test_rejects_extra_column_that_collides_with_derived_feature(spark, tmp_path):
    with pytest.raises(SchemaError, match="holiday"):
        feature_table(
            spark,
            write_with_extra_columns(tmp_path, [make_slot_row("10:00")], holiday=[1]),
        )


def test_custom_config_applies_to_all_features(spark, tmp_path):
    config = FeatureConfig(
        "UTC",
        30,
        1,
        60.0,
        0.5,
        (50,),
        first_lag=1,
        n_lags=1,
        mean_offset=1.0,
        holidays=("2022-10-04",),
    )
    tables = {
        MAIN: [
            make_slot_row("10:00", imbalance=4.0),
            make_slot_row("10:30", imbalance=8.0),
        ],
        FREQUENCY: [
            reading("10:30", 60.4),
            reading("10:31", 63),
            reading("10:32", 70),
            reading("10:45", 70),
        ],
        INDICATOR: [signal("10:31", 1), signal("10:32", 5)],
    }
    features = read_features(spark, write_tables(tmp_path, tables), recipe=config)
    assert len(feature_names(features)) == 19
    columns = ("imbalance_delayed_0", "frequency_q50", "indicator", "hour", "holiday")
    assert collect_values(features, *columns)[1] == (4, 0.375, 0.5, 8, 1)


def test_writing_one_split_preserves_other_splits(spark, small_data, tmp_path):
    for split in ("train", "test", "test"):
        assert set(
            collect_values(
                feature_table(spark, small_data, str(tmp_path), [split]), "split"
            )
        ) == {split}
    assert_same_rows(
        TableStore(spark, str(tmp_path)).read(FEATURES),
        run_sql_definition(small_data, "feature_table"),
    )


def test_vector_metadata_lists_feature_names_in_order(spark, small_data):
    names = feature_vectors(spark, small_data).schema["features"].metadata["names"]
    assert names == run_sql_definition(small_data, "feature_table").column_names[4:]
    assert len(names) == 50


def test_train_statistics_prevent_leakage_from_future_test_values(
    spark, small_data, tmp_path
):
    cutoff = at("2023-02-01 12:00")
    tables = read_tables(small_data)
    for feed in (MAIN, FREQUENCY, INDICATOR):
        tables[feed] = [
            row | dict.fromkeys(feed.values if row["ts"] >= cutoff else [], 51.0)
            for row in tables[feed]
        ]
    modified_df = features_with_train_statistics(spark, write_tables(tmp_path, tables))
    original_df = spark.createDataFrame(
        run_sql_definition(small_data, "features_with_train_statistics")
    )
    assert_same_rows(
        modified_df.filter(modified_df.ts < cutoff),
        original_df.filter(original_df.ts < cutoff),
    )


def test_point_in_time_lags_use_version_known_at_each_cutoff(spark, tmp_path):
    slots = [make_slot_row("10:00", imbalance=1.0, received_at=at("10:35:00.000001"))]
    slots += [make_slot_row(ts) for ts in ("10:30", "10:45", "11:00", "11:15")]
    revisions = [
        make_revision(9, "10:00", "11:05", imbalance=2.0),
        make_revision(3, "10:00", "11:06", withdrawn=True),
    ]
    lags = point_in_time_lags(
        spark, write_tables(tmp_path, {MAIN: slots, REVISIONS: revisions})
    )
    assert [collect_values(lags, f"imbalance_known_{n}")[n + 1] for n in range(4)] == [
        None,
        1,
        2,
        None,
    ]
