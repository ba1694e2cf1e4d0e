"""Test that streaming matches batch results regardless of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import numpy as np
import pytest

from gridtide.catalog import all_jobs
from gridtide.models.boosting import TreeSettings, load_model, get_feature_names
from gridtide.plans.features import standard_feature_names
from gridtide.sources.feeds import FREQUENCY, INDICATOR, MAIN
from gridtide.sources.store import TableStore
from gridtide.sql_definitions import has_sql_definition
from gridtide.streaming.heads import (
    LATE_READINGS,
    stream_frequency_on_time,
    stream_indicator_features,
)
from gridtide.streaming.lags import stream_scoring, ingest_rows
from gridtide.streaming.monitors import stream_frequency_alerts
from gridtide.streaming.nowcast import _trigger_times, live_nowcast
from gridtide.streaming.runner import TriggerConfig
from gridtide.trials import TRIAL_TREE_SETTINGS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    SLOT_DURATION,
    make_arrow_table,
    assert_same_rows,
    at,
    run_sql_definition,
    to_pandas,
    collect_values,
    read_tables,
    reading,
    signal,
    make_slot_row,
    crash_at_commit,
    write_tables,
)

STREAMING_JOBS = {
    name: job
    for name, job in all_jobs().items()
    if name.startswith("stream_") and has_sql_definition(name)
}
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
SMALL_TREE_SETTINGS = TreeSettings(n_trees=2)
GO_LIVE_TIME = at("2023-02-01 00:00")


def write_in_batches(folder, tables, n_batches: int) -> str:
    """Write rows in roughly time-ordered batches, assigning about 20% of them to a random batch."""
    rng = np.random.default_rng(5)
    for feed, rows in tables.items():
        rows = sorted(rows, key=lambda row: row.get("ts") or row["file_id"])
        batch_ids = np.arange(len(rows)) * n_batches // len(rows)
        batch_ids = np.where(
            rng.random(len(rows)) < 0.2,
            rng.integers(n_batches, size=len(rows)),
            batch_ids,
        )
        for batch_id in range(n_batches):
            write_tables(
                folder,
                {feed: [rows[n] for n in np.flatnonzero(batch_ids == batch_id)]},
                complete=False,
            )
    return write_tables(folder, {})


def run_with_crashes(spark, name: str, folder):
    """Run a streaming job on batches of edge-case data, injecting crashes before and after a commit."""
    tables = generate_edge_case_tables()
    output = str(folder / "out")
    if name == "stream_frequency_features":
        # The profile is frozen on the first run, so the training rows must be written beforehand.
        write_tables(
            folder,
            {FREQUENCY: [row for row in tables[FREQUENCY] if row["split"] == "train"]},
        )
        tables[FREQUENCY] = [
            row for row in tables[FREQUENCY] if row["split"] != "train"
        ]
    source = write_in_batches(
        folder, {feed: rows[8:] for feed, rows in tables.items()}, 3
    )
    for published in (False, True):
        with crash_at_commit(output, 2, published):
            STREAMING_JOBS[name](spark, source, output, ONE_FILE_PER_BATCH)
    write_tables(folder, {feed: rows[:8] for feed, rows in tables.items()})
    return STREAMING_JOBS[name](spark, source, output, ONE_FILE_PER_BATCH).toArrow()


@pytest.fixture(scope="module")
def interrupted(spark, background, tmp_path_factory):
    return {
        name: background(run_with_crashes, spark, name, tmp_path_factory.mktemp(name))
        for name in STREAMING_JOBS
    }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_micro_batching_and_restarts_do_not_change_result(
    interrupted, awkward_data, name
):
    assert_same_rows(interrupted[name].result(), run_sql_definition(awkward_data, name))


def test_late_reading_merges_two_incidents(spark, tmp_path):
    output = str(tmp_path / "out")
    times = [
        "2022-10-09 23:49",
        "2022-10-09 23:54",
        "2022-10-10 00:04",
        "2022-10-10 00:09:00.000001",
    ]
    source = write_tables(tmp_path, {FREQUENCY: [reading(ts, 50.2) for ts in times]})
    assert collect_values(
        stream_frequency_alerts(spark, source, output), "n_readings", by=["start_ts"]
    ) == [2, 1, 1]
    write_tables(tmp_path, {FREQUENCY: [reading("2022-10-09 23:59", 49.5, meter_id=2)]})
    incidents_df = stream_frequency_alerts(spark, source, output)
    assert collect_values(
        incidents_df, "n_readings", "n_meters", "min_va", by=["start_ts"]
    ) == [(4, 2, 49.5), (1, 1, 50.2)]


def test_midnight_reading_is_included_once_later_reading_extends_date_range(
    spark, tmp_path
):
    source = write_tables(tmp_path, {INDICATOR: [signal("00:00", 3)]})
    output = str(tmp_path / "out")
    assert stream_indicator_features(spark, source, output).count() == 0
    write_tables(tmp_path, {INDICATOR: [signal("2022-10-06 10:10", 1)]})
    assert collect_values(
        stream_indicator_features(spark, source, output), "indicator"
    ) == [0.5] + [0] * (3 * 96 - 1)


def test_late_head_readings_are_routed_to_side_table(spark, tmp_path):
    arrival_times = {50.1: "10:06", 50.2: "10:06:00.000001"}
    readings = [
        reading("10:05", va, received_at=at(time)) for va, time in arrival_times.items()
    ]
    readings.append(reading("10:07", 50.3, received_at=at("23:00")))
    stream_frequency_on_time(
        spark, write_tables(tmp_path, {FREQUENCY: readings}), str(tmp_path / "out")
    )
    assert collect_values(
        TableStore(spark, str(tmp_path / "out")).read(LATE_READINGS), "va"
    ) == [50.2]


def test_late_row_updates_only_next_five_rows_regardless_of_time_gap(
    spark, monkeypatch
):
    monkeypatch.setattr("gridtide.streaming.lags.COMPACTION_BATCHES", 1)
    rows = [
        make_slot_row(at("10:00") + timedelta(days=9 * n), imbalance=float(n))
        for n in range(20)
    ]
    store = TableStore(spark)
    for batch in (rows[11:], rows[:10]):
        with store.commit():
            ingest_rows(spark.createDataFrame(make_arrow_table(MAIN, batch)), store)
    changed_df = ingest_rows(
        spark.createDataFrame(make_arrow_table(MAIN, [rows[10], rows[2]])), store
    )
    assert collect_values(changed_df, "imbalance", "imbalance_delayed_3") == [
        (n, n - 5) for n in range(10, 16)
    ]


def test_final_streaming_predictions_match_batch_and_beat_zero_baseline(
    spark, medium_data, tmp_path
):
    source = write_in_batches(
        tmp_path, {MAIN: read_tables(medium_data, [MAIN])[MAIN]}, 3
    )
    output = str(tmp_path / "out")
    with crash_at_commit(output, 3):
        stream_scoring(spark, source, output, TRIAL_TREE_SETTINGS, ONE_FILE_PER_BATCH)
    scored = to_pandas(
        stream_scoring(spark, source, output, TRIAL_TREE_SETTINGS, ONE_FILE_PER_BATCH)
    )
    assert (
        len(scored)
        == (
            to_pandas(run_sql_definition(medium_data, "distinct_main")).split == "test"
        ).sum()
    )
    assert (scored.prediction == scored.batch_prediction).all()
    assert ((scored.prediction - scored.imbalance) ** 2).mean() <= 0.85 * (
        scored.imbalance**2
    ).mean()


@pytest.fixture(scope="module")
def replays(spark, background, small_data, medium_data, tmp_path_factory):
    """Return futures for full nowcast replays of the small and medium datasets, plus the medium run's output path."""
    output = str(tmp_path_factory.mktemp("nowcast"))
    small_future = background(
        live_nowcast,
        spark,
        small_data,
        f"{output}-small",
        SMALL_TREE_SETTINGS,
        train_until=GO_LIVE_TIME,
    )
    medium_future = background(
        live_nowcast, spark, medium_data, output, TRIAL_TREE_SETTINGS
    )
    return SimpleNamespace(small=small_future, medium=medium_future, output=output)


def test_issued_nowcasts_are_unaffected_by_later_data(
    spark, small_data, replays, tmp_path
):
    pending = read_tables(small_data)
    output = str(tmp_path / "out")
    for now in (at("2023-02-01 03:03"), at("2023-02-01 20:21"), at("2024-01-01 00:00")):
        arrived = {}
        for feed, rows in pending.items():
            arrived[feed] = [
                row
                for row in rows
                if (row.get("issued_at") or row["received_at"]) <= now
            ]
            pending[feed] = [
                row
                for row in rows
                if (row.get("issued_at") or row["received_at"]) > now
            ]
        source = write_tables(tmp_path, arrived)
        nowcasts_df = live_nowcast(
            spark,
            source,
            output,
            SMALL_TREE_SETTINGS,
            until=now,
            train_until=GO_LIVE_TIME,
        )
        last_due = max(collect_values(nowcasts_df, "due_at"))
        assert min(now - timedelta(minutes=30), at("2023-03-31 00:00")) < last_due < now
        replay_df = replays.small.result()
        assert_same_rows(nowcasts_df, replay_df.where(replay_df.due_at <= last_due))
    assert nowcasts_df.count() == replay_df.count()


def test_nowcasts_use_all_features_cover_slots_and_beat_zero_baseline(
    spark, medium_data, replays
):
    nowcasts = to_pandas(replays.medium.result())
    assert (
        get_feature_names(load_model(TableStore(spark, replays.output)))
        == standard_feature_names()
    )
    labels = (
        to_pandas(run_sql_definition(medium_data, "distinct_main"))
        .query("split == 'test'")
        .dropna(subset="imbalance")
    )
    scored = labels.merge(nowcasts, on=["area_id", "ts"], validate="1:1")
    assert len(scored) >= 0.99 * len(labels)
    assert ((scored.prediction - scored.imbalance) ** 2).mean() <= 0.7 * (
        scored.imbalance**2
    ).mean()


def test_nowcasts_cover_all_slots_despite_outlier_arrival_times_and_outage(
    spark, tmp_path
):
    slots = [GO_LIVE_TIME + n * SLOT_DURATION for n in range(60)]
    output = str(tmp_path / "out")
    train_rows = [
        make_slot_row(at("10:00") + n * SLOT_DURATION, imbalance=7.0) for n in range(8)
    ]
    live_rows = [
        make_slot_row(ts, area, "test")
        for ts in slots[:30] + slots[44:]
        for area in (1, 2)
    ]
    arrival_outliers = [
        reading(GO_LIVE_TIME, 50, 2, "test", received_at=GO_LIVE_TIME + timedelta(days))
        for days in (3, -400)
    ]
    source = write_tables(
        tmp_path, {MAIN: train_rows + live_rows[:40], FREQUENCY: arrival_outliers}
    )
    assert (
        live_nowcast(
            spark, source, output, SMALL_TREE_SETTINGS, until=slots[21]
        ).count()
        == 2 * 21
    )
    write_tables(tmp_path, {MAIN: live_rows[40:]})
    nowcasts_df = live_nowcast(
        spark, source, output, SMALL_TREE_SETTINGS, until=slots[-1] + SLOT_DURATION
    )
    assert collect_values(
        nowcasts_df, "ts", "area_id", "prediction", by=["ts", "area_id"]
    ) == [(ts, area, 7) for ts in slots for area in (1, 2)]


def test_nowcast_trigger_fires_at_interval_until_end_time(spark):
    end = datetime.now(UTC) + timedelta(seconds=2)
    times = list(_trigger_times(spark, "1 second", end))
    assert 2 <= len(times) <= 3 and times == sorted(times) and times[-1] == end
