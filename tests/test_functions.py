"""Test scalar and aggregate expressions against hand-computed values and Python's datetime."""

from __future__ import annotations

from datetime import UTC, datetime
from math import inf, nan
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtide.functions import aggregates, clock, parsing, signals
from gridtide.functions.literals import double, quote_identifier, string
from gridtide.recipe import FeatureConfig
from tests.support import at, collect_values


def evaluate(spark, sql: str, values: list) -> list:
    """Evaluate a SQL expression for each input value, exposed as column ``x``."""
    df = spark.createDataFrame(pa.table({"n": range(len(values)), "x": values}))
    return collect_values(df.selectExpr("n", f"{sql} AS result"), "result", by=["n"])


def test_dst_fall_back_gives_distinct_slots_with_same_local_time(spark):
    instants = [at("2022-10-30 00:37Z"), at("2022-10-30 01:37Z")]
    slot_expr = clock.floor_to_interval("x")
    assert evaluate(spark, slot_expr, instants) == [
        at("2022-10-30 00:30Z"),
        at("2022-10-30 01:30Z"),
    ]
    assert (
        evaluate(spark, clock.local_time(slot_expr), instants)
        == [datetime(2022, 10, 30, 2, 30)] * 2
    )


def test_head_window_bounds_are_inclusive(spark):
    instants = [at(time) for time in ("10:00", "10:05", "10:05:00.000001", "10:14:59")]
    assert evaluate(spark, clock.in_head("x"), instants) == [True, True, False, False]


def test_holiday_flag_marks_local_weekends_and_non_recurring_dates(spark):
    days = [
        "2022-10-03 12:00",
        "2022-10-03 22:00Z",
        "2022-10-08 12:00",
        "2023-10-03 12:00",
    ]
    instants = [at(day) for day in days]
    assert evaluate(spark, clock.holiday_flag("x"), instants) == [1, 0, 1, 0]
    assert evaluate(spark, clock.holiday_flag("x", dates=[]), instants) == [0, 0, 1, 0]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    instants=st.lists(
        st.datetimes(
            datetime(1968, 1, 1), datetime(2024, 1, 1), timezones=st.just(UTC)
        ),
        min_size=30,
    ),
    zone=st.sampled_from(["Europe/Zurich", "Asia/Kathmandu", "America/St_Johns"]),
)
def test_local_fields_agree_with_python(spark, instants, zone):
    local = [instant.astimezone(ZoneInfo(zone)) for instant in instants]
    names = [
        "year",
        "month",
        "day",
        "hour",
        "minute",
        "second",
        "dayofweek",
        "dayofyear",
    ]
    fields = (
        f"array({', '.join(clock.calendar_field('x', name, zone) for name in names)})"
    )
    assert evaluate(spark, fields, instants) == [
        list(time.timetuple()[:8]) for time in local
    ]
    texts = evaluate(spark, clock.local_time_text("x", zone, fraction=True), instants)
    assert texts == [time.isoformat(" ", "microseconds") for time in local]


def test_unknown_calendar_field_error_includes_field_name():
    with pytest.raises(ValueError, match="fortnight"):
        clock.calendar_field("ts", "fortnight")


def test_deadband_applies_after_double_precision_subtraction(spark):
    deviations = evaluate(
        spark, signals.frequency_deviation("x"), [50.019, 50.02, 49.98, 50.05, None]
    )
    assert deviations == pytest.approx([0, 0.02, -0.02, 0.05, None])


def test_non_finite_values_become_null(spark):
    assert evaluate(
        spark, signals.finite_or_null("x"), [1e308, nan, inf, -inf, None]
    ) == [1e308, None, None, None, None]


def test_zero_divisor_returns_null_and_negative_divisor_flips_sign(spark):
    assert evaluate(
        spark, signals.scale_by_mean("1D", "x"), [-0.1, -1.1, None]
    ) == pytest.approx([None, -1, None])


def test_error_metrics_ignore_nulls(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1D, 2D), (-2D, -2D), (3D, 1D), (NULL, 5D) AS t(imbalance, guess)"
    )
    metrics = df.selectExpr(
        aggregates.mse("guess"), aggregates.mae("guess"), aggregates.rmse("0")
    ).first()
    assert list(metrics) == pytest.approx([5 / 3, 1, (14 / 3) ** 0.5])


def test_correlation_with_a_constant_is_null(spark):
    df = spark.sql("SELECT * FROM VALUES (1D, 0.1D), (2D, 0.1D), (4D, 0.1D) AS t(x, y)")
    assert df.selectExpr(aggregates.correlation("x", "y")).first()[0] is None


def test_parse_timestamp_accepts_only_valid_timestamps_with_offset(spark):
    valid = ["2022-10-30 02:30:00+02:00", "2022-10-30 02:30:00.000001-03:30"]
    # Synthetic, deliberately malformed timestamps.
    invalid = [
        "2022-10-30 02:30:00",
        "2023-02-29 10:00:00+01:00",
        "2022-10-30 24:00:00+01:00",
        "2022-10-30T02:30:00+01:00",
    ]
    invalid += [
        "2022-10-30 02:30:60+01:00",
        "2022-10-30 02:30:00.1234567+01:00",
        "2022-10-30 02:30:00+01:00\r",
        "",
    ]
    assert evaluate(spark, parsing.parse_timestamp("x"), valid + invalid) == [
        *map(at, valid),
        *[None] * len(invalid),
    ]


def test_parse_measurement_accepts_only_ascii_decimals(spark):
    parsed = parsing.parse_measurement("x")
    assert evaluate(spark, parsed, ["-1.5e2", "+.5", "5.", "", "NaN"]) == [
        -150,
        0.5,
        5,
        None,
        None,
    ]
    # Synthetic, deliberately malformed numbers.
    invalid = [
        "1d",
        "0x1p3",
        " 1",
        "inf",
        "nan",
        "1e999",
        ".",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "1\r",
        "1" * 99_999 + "x",
    ]
    assert evaluate(spark, f"abs({parsed}) >= double('inf')", invalid) == [True] * len(
        invalid
    )


def test_sql_literals_and_quoted_identifiers_round_trip(spark):
    row = (
        spark.range(1)
        .selectExpr(
            f"{double(1e-300)} AS {quote_identifier('a`b.c')}",
            string("it's a \\") + " AS text",
        )
        .first()
    )
    assert row.asDict() == {"a`b.c": 1e-300, "text": "it's a \\"}


@pytest.mark.parametrize(
    "setting", [{"slot_minutes": 7}, {"head_minutes": 15}, {"first_lag": 0}]
)
def test_rejects_invalid_feature_config(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        FeatureConfig(**setting)
