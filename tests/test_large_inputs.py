"""Tests that inputs too large for one task use more partitions and few shuffles without changing results."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark import SparkContext
from pyspark.sql import DataFrameWriter

from gridtide.jobs.features import feature_table
from gridtide.jobs.frequency import frequency_compaction
from gridtide.operators.frames import extend, project, summarize
from gridtide.operators.groups import (
    GROUP_ROWS_SETTING,
    TASK_CELLS_SETTING,
    GroupSpec,
    repartition_by_range,
)
from gridtide.plans.quarter_hours import deseasonalized_main
from gridtide.reports.frequency import frequency_resample
from gridtide.reports.quality import train_test_drift
from gridtide.sources.feeds import FREQUENCY, INDICATOR, MAIN
from gridtide.streaming.landing import stream_frequency_landing
from tests.support import (
    SLOT_DURATION,
    assert_same_rows,
    at,
    run_sql_definition,
    collect_values,
    reading,
    signal,
    make_slot_row,
    write_tables,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write synthetic series spanning midnight, with duplicates, nulls and conflicting values for the same timestamp."""
    slots, readings, signals = [], [], []
    for area in range(6):
        for split, start in (("train", at("22:00")), ("test", at("2023-03-01 22:00"))):
            for n in [*range(20), 3]:
                measures = {
                    "imbalance": float(n * area % 7 + len(split)),
                    "solar": float(n) if n % 5 else None,
                }
                slots.append(
                    make_slot_row(start + n * SLOT_DURATION, area, split, **measures)
                )
            signals += [
                signal(start + n * SLOT_DURATION, 1.0, area, split)
                for n in range(0, 20, 3)
            ]
            for n in range(120):
                ts = start + timedelta(minutes=3 * (n % 90))
                va = 49.9 + n % 4 / 16 if n % 7 else None
                row = reading(
                    ts, va, area, split, n % 2, received_at=ts + timedelta(seconds=n)
                )
                readings += [row] * (1 if n % 3 else 2)
    return write_tables(
        tmp_path_factory.mktemp("large"),
        {MAIN: slots, FREQUENCY: readings, INDICATOR: signals},
    )


@pytest.fixture(scope="module")
def odd_source(tmp_path_factory) -> str:
    """Write duplicated synthetic readings, with each column null in turn and one outlier date."""
    complete_row = reading("10:00", 50.1)
    rows = [
        complete_row,
        reading("1901-01-01 12:00", 49.9),
        *(complete_row | {column: None} for column in complete_row),
    ]
    return write_tables(tmp_path_factory.mktemp("odd"), {FREQUENCY: rows * 2})


@pytest.fixture
def shuffles(capsys):
    """Return a function listing each shuffle's explicit partition count (None if unspecified), last shuffle first."""

    def get_partition_counts(df) -> list[int | None]:
        df.explain()
        exchanges = re.findall(
            r"Exchange \w+\(.*, (\d+)\), (\w+)", capsys.readouterr().out
        )
        return [
            int(n_partitions) if origin == "REPARTITION_BY_NUM" else None
            for n_partitions, origin in exchanges
        ]

    return get_partition_counts


@pytest.fixture
def written(spark, monkeypatch) -> list:
    """Record the DataFrames that are written."""
    written_dfs = []
    write_spy = property(lambda df: written_dfs.append(df) or DataFrameWriter(df))
    monkeypatch.setattr(type(spark.range(0)), "write", write_spy)
    return written_dfs


@pytest.fixture
def passes(capsys):
    """Return a function counting the scans in a physical plan, plus one sampling pass per range partitioning."""

    def count_scans(df) -> int:
        df.explain()
        return len(
            re.findall(
                r"FileScan|Scan ExistingRDD|Exchange rangepartitioning",
                capsys.readouterr().out,
            )
        )

    return count_scans


@pytest.fixture
def measured(monkeypatch) -> list:
    """Record the DataFrames that GroupSpec.measure scans for row counts."""
    measured_dfs = []
    original_measure = GroupSpec.measure
    monkeypatch.setattr(
        GroupSpec,
        "measure",
        lambda df, *args, **kwargs: measured_dfs.append(df)
        or original_measure(df, *args, **kwargs),
    )
    return measured_dfs


def test_landing_shuffles_readings_once_to_write_and_once_to_count(
    spark, source, configure, shuffles, written
):
    configure({TASK_CELLS_SETTING: 2000})
    totals_df = stream_frequency_landing(spark, source)
    assert [bool(n_partitions) for n_partitions in shuffles(written[0])] == [True]
    assert [bool(n_partitions) for n_partitions in shuffles(totals_df)] == [False, True]
    assert_same_rows(totals_df, run_sql_definition(source, "stream_frequency_landing"))


def test_landing_deduplicates_first_when_duplicates_could_cause_skew(
    spark, source, configure, shuffles, written
):
    configure({TASK_CELLS_SETTING: 2000, GROUP_ROWS_SETTING: 2})
    assert_same_rows(
        stream_frequency_landing(spark, source),
        run_sql_definition(source, "stream_frequency_landing"),
    )
    assert shuffles(written[0]) == [None, None]


def test_landing_reuses_first_batch_counts_for_write_and_totals(
    spark, source, passes, measured, written
):
    totals_df = stream_frequency_landing(spark, source)
    assert [passes(df) for df in (*measured, *written, totals_df)] == [1, 1, 1]
    assert_same_rows(totals_df, run_sql_definition(source, "stream_frequency_landing"))


def test_landing_recounts_table_when_it_contains_earlier_batches(
    spark, tmp_path, configure, passes, measured
):
    configure({TASK_CELLS_SETTING: 10})
    first_batch = [reading("10:00", 50.1), reading("10:01", None)]
    output = str(tmp_path / "out")
    source = write_tables(tmp_path, {FREQUENCY: first_batch})
    stream_frequency_landing(spark, source, output)
    write_tables(
        tmp_path,
        {
            FREQUENCY: [
                *first_batch,
                reading("10:00", 49.9),
                reading("2022-10-05 10:00", 50.0),
            ]
        },
    )
    for expected_measure_calls in (2, 1):
        measured.clear()
        totals_df = stream_frequency_landing(spark, source, output)
        assert (len(measured), passes(totals_df)) == (expected_measure_calls, 1)
        assert collect_values(
            totals_df, "n_rows", "n_instants", "n_values", by=["local_date"]
        ) == [(3, 2, 2), (1, 1, 1)]


def test_landing_keeps_readings_with_null_keys(spark, odd_source, configure):
    configure({TASK_CELLS_SETTING: 20})
    totals_df = stream_frequency_landing(spark, odd_source)
    day = date(2022, 10, 4)
    assert {tuple(row[:-1]) for row in totals_df.collect()} == {
        (1, "train", 1, day, 2, 1, 1),
        (1, "train", 1, date(1901, 1, 1), 1, 1, 1),
        (None, "train", 1, day, 1, 1, 1),
        (1, None, 1, day, 1, 1, 1),
        (1, "train", None, day, 1, 1, 1),
        (1, "train", 1, None, 1, 1, 1),
    }


def test_compaction_shuffles_readings_once(spark, source, configure, shuffles, written):
    configure({TASK_CELLS_SETTING: 2000})
    assert_same_rows(
        frequency_compaction(spark, source),
        run_sql_definition(source, "frequency_compaction"),
    )
    assert [bool(n_partitions) for n_partitions in shuffles(written[0])] == [True]


@pytest.mark.parametrize("task_cells", [2000, 20_000_000])
def test_compaction_scans_once_to_count_and_once_to_write(
    spark, source, configure, passes, measured, written, task_cells
):
    configure({TASK_CELLS_SETTING: task_cells})
    assert_same_rows(
        frequency_compaction(spark, source),
        run_sql_definition(source, "frequency_compaction"),
    )
    assert [passes(df) for df in (*measured, *written)] == [1, 1]


def test_compaction_keeps_readings_with_null_keys(spark, odd_source, configure):
    configure({TASK_CELLS_SETTING: 20})
    compacted = frequency_compaction(spark, odd_source).toArrow()
    assert sorted(compacted["n_sources"].to_pylist()) == [2, 2, 2, 2, 2, 6]
    assert [
        compacted[column].null_count
        for column in ("area_id", "meter_id", "ts", "va", "received_at")
    ] == [1, 1, 1, 0, 0]
    assert set(compacted["split"].to_pylist()) == {"train", ""}
    assert set(compacted["local_date"].to_pylist()) == {
        date(2022, 10, 4),
        date(1901, 1, 1),
        None,
    }


@pytest.mark.parametrize("crowded", ["0", "NULL"])
def test_range_partitioning_splits_skewed_keys_and_colocates_small_groups(
    spark, configure, monkeypatch, crowded
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    configure({TASK_CELLS_SETTING: 8000})
    df = project(
        spark.range(40_000),
        [],
        day=f"IF(id < 20000, {crowded}, id div 500)",
        meter="id div 4",
    )
    group_spec = GroupSpec.measure(df, df.columns, by=["day"])
    partitioned_df = extend(
        repartition_by_range(df, df.columns, group_spec.n_rows, group_spec.sections),
        task="spark_partition_id()",
    )
    partition_sizes = collect_values(
        summarize(partitioned_df, ["task"], n="count(*)"), "n", by=["task"]
    )
    assert (
        sum(partition_sizes) == 40_000
        and max(partition_sizes) < 1.15 * 40_000 / len(partition_sizes) < 4000
    )
    assert partitioned_df.select("day", "task").distinct().count() < 41 + len(
        partition_sizes
    )
    assert partitioned_df.select("meter", "task").distinct().count() == 10_000


def test_deseasonalization_partition_count_scales_with_relative_input_size(
    spark, source, configure, shuffles, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    configure({TASK_CELLS_SETTING: 12_000})
    baseline_counts = shuffles(deseasonalized_main(spark, source))
    configure({TASK_CELLS_SETTING: 6000})
    deseasonalized_df = deseasonalized_main(spark, source)
    assert len(baseline_counts) == 2 and all(baseline_counts)
    assert [
        (n_partitions + 1) // 2 for n_partitions in shuffles(deseasonalized_df)
    ] == baseline_counts
    assert_same_rows(
        deseasonalized_df, run_sql_definition(source, "deseasonalized_main")
    )


def test_feature_table_sets_explicit_shuffle_partition_counts(
    spark, source, configure, shuffles, written, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    configure({TASK_CELLS_SETTING: 6000})
    assert_same_rows(
        feature_table(spark, source), run_sql_definition(source, "feature_table")
    )
    # Five shuffles cover the head rows, join inputs and lags. The sixth repartitions the indicator grid by day at any size.
    assert sum(bool(n_partitions) for n_partitions in shuffles(written[0])) == 6


@pytest.mark.parametrize(("group_rows", "sized"), [(1000, [True]), (10, [True, False])])
def test_resampling_shuffles_once_unless_a_period_is_oversized(
    spark, source, configure, shuffles, group_rows, sized
):
    configure({TASK_CELLS_SETTING: 10_000, GROUP_ROWS_SETTING: group_rows})
    resampled_df = frequency_resample(spark, source)
    assert [bool(n_partitions) for n_partitions in shuffles(resampled_df)] == sized
    assert_same_rows(resampled_df, run_sql_definition(source, "frequency_resample"))


def test_drift_counts_and_ranks_values_after_one_explicit_repartition(
    spark, source, configure, shuffles
):
    configure({TASK_CELLS_SETTING: 10_000})
    drift_df = train_test_drift(spark, source)
    assert [bool(n_partitions) for n_partitions in shuffles(drift_df)] == [True, True]
    assert_same_rows(drift_df, run_sql_definition(source, "train_test_drift"))
