"""Test physical plans for scalability: shuffles, pruning, broadcast joins and skew handling."""

from __future__ import annotations

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from gridtide.operators.folds import with_folds
from gridtide.operators.groups import GROUP_ROWS_SETTING
from gridtide.operators.runs import get_latest_readings
from gridtide.plans.features import read_features
from gridtide.plans.frequency import frequency_features, frequency_normalized
from gridtide.plans.quarter_hours import deseasonalized_main, lag_features
from gridtide.reports.meters import clipped_frequency_stats, meter_health
from gridtide.sources.feeds import FREQUENCY, MAIN
from gridtide.sources.inputs import read_feed, read_slots
from tests.support import SLOT_DURATION, at, reading, make_slot_row, write_tables


@pytest.fixture
def explained(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def get_shuffle_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle in the plan."""
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", plan, re.MULTILINE)


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for _, size in df.checkpoint().groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_feature_plan_stays_in_jvm_and_does_not_shuffle_wide_rows(
    spark, small_data, explained
):
    plan = explained(read_features(spark, small_data, ["train"]))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    assert get_shuffle_columns(plan) and not any(
        "delayed" in columns for columns in get_shuffle_columns(plan)
    )
    assert all(
        "EqualTo(split,train)" in filters
        for filters in re.findall("PushedFilters: (.*)", plan)
    )


def test_lags_and_both_normalization_passes_share_one_shuffle_after_deduplication(
    spark, small_data, explained
):
    assert (
        len(get_shuffle_columns(explained(deseasonalized_main(spark, small_data)))) == 2
    )


def test_frequency_scan_prunes_unused_columns(spark, small_data, explained):
    schemas = re.findall(
        "ReadSchema: (.*)", explained(frequency_features(spark, small_data))
    )
    assert schemas == ["struct<area_id:bigint,split:string,ts:timestamp,va:double>"]


def test_small_profile_is_broadcast_without_shuffling_readings(
    spark, small_data, explained
):
    assert get_shuffle_columns(explained(frequency_normalized(spark, small_data))) == []


def test_profile_above_size_limit_is_not_broadcast(
    spark, small_data, explained, tight_limits
):
    assert "Broadcast" not in explained(frequency_normalized(spark, small_data))


@pytest.fixture
def one_hot_key(configure, tmp_path) -> str:
    """Write skewed input with a single series and a single meter whose readings all fall within 24 hours."""
    configure(
        {
            GROUP_ROWS_SETTING: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    slots = [make_slot_row(at("00:00") + n * SLOT_DURATION) for n in range(4000)]
    readings = [
        reading(at("03:00") + timedelta(seconds=20 * n), 50) for n in range(4000)
    ]
    return write_tables(tmp_path, {MAIN: slots, FREQUENCY: readings})


def test_hot_key_is_distributed_across_partitions(spark, one_hot_key):
    assert max_partition_share(lag_features(spark, one_hot_key)) < 0.5
    assert max_partition_share(with_folds(read_slots(spark, one_hot_key))) < 0.5
    assert (
        max_partition_share(
            get_latest_readings(read_feed(spark, one_hot_key, FREQUENCY))
        )
        < 0.5
    )


@pytest.fixture
def actions(spark, monkeypatch):
    """Record the DataFrames on which checkpoint, collect, isEmpty or count is called."""
    calls = SimpleNamespace(checkpoint=[], collect=[], isEmpty=[], count=[])
    df_class = type(spark.range(0))

    def make_spy(action, dfs):
        return lambda df: dfs.append(df) or action(df)

    for name, dfs in vars(calls).items():
        monkeypatch.setattr(df_class, name, make_spy(getattr(df_class, name), dfs))
    return calls


def test_features_scan_readings_twice_and_checkpoint_wide_rows_once(
    spark, one_hot_key, actions
):
    read_features(spark, one_hot_key).count()
    evaluated_dfs = [df for dfs in vars(actions).values() for df in dfs]
    assert (
        sum(
            any(FREQUENCY.table in file for file in df.inputFiles())
            for df in evaluated_dfs
        )
        == 2
    )
    assert sum("season_minute" in df.columns for df in actions.checkpoint) == 1
    assert sum("solar_delayed_0" in df.columns for df in actions.checkpoint) == 1


def test_clipping_checkpoints_counts_once_and_stops_on_convergence(
    spark, one_hot_key, actions, tight_limits
):
    clipped_frequency_stats(spark, one_hot_key)
    assert ["value" in df.columns for df in actions.checkpoint] == [True, False, False]


def test_irregular_meter_intervals_are_distributed_across_partitions(
    spark, tmp_path, actions, explained, tight_limits
):
    readings = [
        reading(at("03:00") + timedelta(milliseconds=n * n), 50) for n in range(4000)
    ]
    health_df = meter_health(spark, write_tables(tmp_path, {FREQUENCY: readings}))
    assert "Window" not in explained(health_df)
    assert max_partition_share(actions.checkpoint[0]) < 0.3
