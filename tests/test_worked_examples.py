"""Small test cases with hand-computed results. Several cross 02:00 local time, the boundary between daily blocks of readings."""

from __future__ import annotations

from datetime import date, timedelta
from math import nan, sqrt

import pytest
from pytest import approx

from gridtide.jobs.revisions import main_version_history
from gridtide.models.baselines import recursive_forecast, top_candidates
from gridtide.plans.history import past_only_normalization
from gridtide.reports.frequency import (
    daily_frequency_quality,
    excursion_reserve_response,
    frequency_excursions,
)
from gridtide.reports.meters import (
    clipped_frequency_stats,
    meter_agreement,
    meter_health,
    stuck_meter_runs,
)
from gridtide.reports.timeliness import feed_punctuality, revision_impact
from gridtide.sources.feeds import FREQUENCY, MAIN, REVISIONS
from tests.support import (
    SLOT_DURATION,
    at,
    collect_values,
    reading,
    make_revision,
    make_slot_row,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, tables, **options: job(
        spark, write_tables(tmp_path, tables), **options
    ).toArrow()


def readings(values: dict[str, float], **columns) -> list[dict]:
    return [reading(ts, va, **columns) for ts, va in values.items()]


def labels(values: list[float], **columns) -> list[dict]:
    return [
        make_slot_row(at("10:00") + n * SLOT_DURATION, imbalance=value, **columns)
        for n, value in enumerate(values)
    ]


def test_excursions_end_on_gap_direction_change_or_in_band_reading(run, either_plan):
    after_gap_ts = "02:05:00.000001"
    rows = readings(
        {
            "01:50": 50,
            "01:55": 50.02,
            "02:00": 50.05,
            after_gap_ts: 50.03,
            "02:06": 49.9,
            "02:07": nan,
        }
    )
    rows += [
        *readings({"02:08": 49.95, "02:09": 49.97}),
        reading("02:08", 50, received_at=at("02:09")),
    ]
    excursions = run(frequency_excursions, {FREQUENCY: rows})
    assert collect_values(
        excursions,
        "start_ts",
        "end_ts",
        "direction",
        "n_readings",
        "peak_deviation",
        by=["start_ts"],
    ) == [
        (at("01:55"), at("02:00"), "high", 2, approx(0.05)),
        (at(after_gap_ts), at(after_gap_ts), "high", 1, approx(0.03)),
        (at("02:06"), at("02:06"), "low", 1, approx(-0.1)),
        (at("02:09"), at("02:09"), "low", 1, approx(-0.03)),
    ]


def test_stuck_run_spans_days_and_missing_values_until_value_changes(run, either_plan):
    values = [50.01] * 4 + [nan] + [50.01] * 6 + [50.02] + [50.01] * 9
    rows = [
        reading(at("03:00") + timedelta(hours=7 * n), va) for n, va in enumerate(values)
    ]
    stuck_runs = run(stuck_meter_runs, {FREQUENCY: rows + rows[-3:]})
    assert collect_values(
        stuck_runs, "start_ts", "end_ts", "va", "n_readings", by=["va"]
    ) == [(at("03:00"), at("2022-10-07 01:00"), 50.01, 10)]


def test_reading_duration_is_time_to_next_reading_capped_at_five_minutes(
    run, either_plan
):
    rows = readings({"23:58": 50.1, "2022-10-05 00:02": 50, "2022-10-05 01:59": 49.95})
    rows += readings({"2022-10-05 02:00:30.5": 50.01, "2022-10-06 12:00": 50.3})
    columns = [
        "local_date",
        "n_readings",
        "covered_seconds",
        "outside_seconds",
        "mean_abs_deviation",
    ]
    assert collect_values(
        run(daily_frequency_quality, {FREQUENCY: rows}), *columns, by=["local_date"]
    ) == [
        (date(2022, 10, 4), 1, 240, 240, approx(0.1)),
        (date(2022, 10, 5), 3, 690.5, 90.5, approx(7.525 / 690.5)),
        (date(2022, 10, 6), 1, 0, 0, None),
    ]


def test_modal_sampling_interval_uses_smallest_value_on_ties(run, either_plan):
    rows = [
        reading(ts, nan)
        for ts in (
            "01:59:40",
            "01:59:50",
            "02:00:00",
            "02:00:30",
            "02:01:00",
            "02:01:31",
        )
    ]
    rows.append(reading("02:00", 50, received_at=at("02:06")))
    rows.append(reading("09:00:01", 50, meter_id=2, received_at=at("09:00")))
    health = run(meter_health, {FREQUENCY: rows})
    assert collect_values(health, *health.column_names[3:], by=["meter_id"]) == [
        (7, 6, 10_000_000, 31_000_000, 1, 1, 360_000_000),
        (1, 1, None, None, 0, 0, -1_000_000),
    ]


def test_clipping_removes_outliers_iteratively(run):
    rows = [reading("10:00", va) for va in [49.99, 50.03] * 10 + [51, 0]] + [
        reading("10:00", 50.5, meter_id=2)
    ] * 3
    clipped = run(clipped_frequency_stats, {FREQUENCY: rows})
    assert collect_values(clipped, *clipped.column_names[3:], by=["meter_id"]) == [
        (22, 20, 2, approx(0.01), approx(0.02)),
        (3, 3, 0, 0.5, 0),
    ]


def test_severe_excursion_is_joined_to_nearby_slots(run):
    rows = readings({"10:15": 49.8, "10:16": 49.95, "12:00": 50.05, "15:00": 50.2})
    slot_values = {
        "10:00": (99, 99),
        "10:15": (10, 5),
        "10:30": (30, nan),
        "10:45": (99, 99),
    }
    slots = [
        make_slot_row(ts, imbalance=imbalance, prl_up=prl_up, mfrr_up=nan)
        for ts, (imbalance, prl_up) in slot_values.items()
    ]
    response = run(
        excursion_reserve_response, {FREQUENCY: rows, MAIN: slots + slots[1:2]}
    )
    assert collect_values(response, *response.column_names[5:], by=["start_ts"]) == [
        (approx(-0.2), 2, 20, 4, 0, None),
        (approx(0.2), 0, None, None, None, None),
    ]


def test_top_candidates_include_ties_and_skip_short_series(run):
    candidates = run(
        top_candidates,
        {
            MAIN: labels([4] * 6)
            + labels([1, 2], area_id=2)
            + labels([0] * 3, area_id=3)
        },
    )
    ranked = collect_values(
        candidates, *candidates.column_names, by=["area_id", "score_rank"]
    )
    assert ranked[:3] == [
        (1, 2, 100, 1, approx(-4 / 3), approx(sqrt(32) / 3)),
        (1, 2, 75, 2, -2, approx(sqrt(2))),
        (1, 3, 100, 3, approx(-2.276142), approx(1.679040)),
    ]
    assert [(row[0], row[3]) for row in ranked[3:]] == [(3, 1)] * 20


def test_recursive_forecast_uses_previous_predictions_as_inputs(run):
    rows = labels([1, 1, 2, 3, 5, 8]) + labels([1, 2, 4, 7], split="test")
    rows += labels([5] * 6, area_id=2) + labels([1, 2, 3], area_id=2, split="test")
    errors = run(recursive_forecast, {MAIN: rows})
    assert collect_values(errors, *errors.column_names, by=["horizon"]) == [
        (1, 1, 1, 1, 2, 1, 32.5),
        (1, 2, 1, 1, 1, 4, 49),
    ]


def test_revisions_are_ordered_after_original_even_if_issued_earlier(run):
    revisions = [
        make_revision(9, "10:00", "10:10", imbalance=2),
        make_revision(7, "10:00", "11:00", imbalance=3),
    ] * 2
    revisions.append(make_revision(5, "10:00", "11:00", withdrawn=True))
    history = run(
        main_version_history, {MAIN: [make_slot_row("10:00")], REVISIONS: revisions}
    )
    assert collect_values(history, *history.column_names[3:], by=["version_no"]) == [
        (1, None, False, 1, at("10:20"), at("10:20")),
        (2, 9, False, 2, at("10:10"), at("11:00")),
        (3, 5, True, None, at("11:00"), at("11:00")),
        (4, 7, False, 3, at("11:00"), None),
    ]


def test_normalization_uses_earlier_rows_at_same_local_time_across_splits(run):
    solar = {
        "2022-10-29 10:00": 1.9,
        "2022-10-30 10:00": nan,
        "2022-10-31 10:00": 5.9,
        "2022-10-31 10:15": 3,
    }
    rows = [make_slot_row(ts, solar=value) for ts, value in solar.items()]
    rows.append(make_slot_row("2023-02-01 10:00", split="test", solar=8))
    normalized = run(past_only_normalization, {MAIN: rows})
    assert collect_values(normalized, "n_history", "solar") == [
        (0, None),
        (1, None),
        (2, approx(2.95)),
        (0, None),
        (3, approx(2)),
    ]


def test_arrival_delay_is_measured_from_reading_time_or_slot_end(run):
    rows = [
        reading("10:00", 50, received_at=at(time))
        for time in ("10:00", "10:01", "10:01:01", "10:05:01")
    ]
    punctuality = run(
        feed_punctuality,
        {FREQUENCY: rows, MAIN: [make_slot_row("10:00")]},
        waits=(60, 300),
    )
    assert collect_values(
        punctuality, "table_name", "arrived_share", by=["table_name", "wait_seconds"]
    ) == [
        ("frequency", 0.5),
        ("frequency", 0.75),
        ("main", 0),
        ("main", 1),
    ]


def test_revision_impact_compares_with_previous_version(run):
    revisions = [
        make_revision(1, "10:00", "11:00", imbalance=-20),
        make_revision(2, "10:00", "12:00", imbalance=-25),
    ]
    revisions.append(make_revision(3, "10:00", "13:00", withdrawn=True))
    impact = run(revision_impact, {MAIN: labels([10]), REVISIONS: revisions})
    assert collect_values(impact, *impact.column_names[1:], by=["age"]) == [
        ("within a day", 2, 1, 0, 5, 5),
        ("within an hour", 1, 0, 1, 30, 30),
    ]


def test_meter_agreement_compares_per_slot_medians(run):
    rows = readings({"10:00": 50, "10:01": 65, "10:02": 50, "10:15": 50.1, "10:30": 49})
    rows += readings({"10:03": 50}, meter_id=2) + readings(
        {"10:14": 50.03, "10:16": 50.11}, meter_id=3
    )
    assert collect_values(
        run(meter_agreement, {FREQUENCY: rows}),
        "n_slots",
        "mean_offset",
        by=["meter_id"],
    ) == [
        (2, approx(-0.0125)),
        (1, approx(-0.015)),
        (2, approx(0.02)),
    ]
