"""Dense time grids and gap filling for sparse time series, where a missing row means zero."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridtide.functions.clock import (
    MINUTE,
    local_date,
    local_midnight,
    is_interval_aligned,
)
from gridtide.operators.frames import extend, project, spread, union_by_name, summarize
from gridtide.recipe import DEFAULT_FEATURE_CONFIG


def coverage(
    df: DataFrame, keys: Sequence[str], zone: str = DEFAULT_FEATURE_CONFIG.zone
) -> DataFrame:
    """Return the local date range covered by each key, as ``first_day`` and ``last_day``.

    The last timestamp is exclusive: a final row at midnight adds no day, and on its own gives an empty range.
    Evaluating the result raises an error if a key has duplicate timestamps, since a grid has one row for each.
    """
    date_ranges_df = summarize(
        summarize(df, [*keys, "ts"], n="count(*)"),
        keys,
        first_day=local_date("min(ts)", zone),
        last_day=local_date("timestamp_micros(unix_micros(max(ts)) - 1)", zone),
        twice="min(IF(n > 1, ts, NULL))",
    )
    error_message_expr = f"concat('a series has an instant twice: ', to_json(struct({', '.join(keys)}, twice)))"
    return date_ranges_df.filter(
        f"IF(twice IS NULL, true, raise_error({error_message_expr}))"
    ).drop("twice")


def explode_days(date_ranges_df: DataFrame) -> DataFrame:
    """Generate one row per ``day`` from ``first_day`` to ``last_day`` inclusive. Empty ranges produce no rows."""
    return extend(
        date_ranges_df,
        day="explode(IF(first_day <= last_day, sequence(first_day, last_day), NULL))",
    )


def _explode_time_steps(start: str, end: str, step_minutes: int) -> str:
    return f"explode(sequence(unix_micros({start}), unix_micros({end}) - 1, {step_minutes * MINUTE}L))"


def build_time_grid(
    days_df: DataFrame,
    keys: Sequence[str],
    step_minutes: int,
    zone: str = DEFAULT_FEATURE_CONFIG.zone,
) -> DataFrame:
    """Generate one ``ts`` per time step of each day. DST transition days are an hour shorter or longer."""
    steps_expr = _explode_time_steps(
        local_midnight("day", zone), local_midnight("day + 1", zone), step_minutes
    )
    grid_df = project(spread(days_df, [*keys, "day"]), keys, micros=steps_expr)
    return project(grid_df, keys, ts="timestamp_micros(micros)")


def fill_gaps_with_zero(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    step_minutes: int = 1,
    zone: str = DEFAULT_FEATURE_CONFIG.zone,
) -> DataFrame:
    """Zero-fill a sparse column over every time step of its covered days. ``reported`` flags observed values.

    Only the sparse rows are shuffled. Each is then exploded to fill the gap up to the next row.
    """
    days_df = explode_days(coverage(df, keys, zone))
    day_starts_df = project(
        days_df, [*keys, "day"], ts=local_midnight("day", zone), opens_day="true"
    )
    valid_df = df.filter(
        f"{column} IS NOT NULL AND {is_interval_aligned('ts', step_minutes)}"
    )
    readings_df = project(
        valid_df,
        [*keys, "ts"],
        day=local_date("ts", zone),
        value=column,
        opens_day="false",
    )
    points_df = spread(union_by_name(day_starts_df, readings_df), [*keys, "day"])

    window = f"OVER (PARTITION BY {', '.join(keys)}, day ORDER BY ts, opens_day DESC)"
    intervals_df = extend(
        points_df,
        until=f"coalesce(lead(ts) {window}, {local_midnight('day + 1', zone)})",
        covered=f"first(opens_day) {window}",
    ).filter("covered AND ts < until")
    grid_df = project(
        intervals_df,
        [*keys, "value"],
        start="unix_micros(ts)",
        micros=_explode_time_steps("ts", "until", step_minutes),
    )
    is_reported = "(micros = start AND value IS NOT NULL)"
    fill_exprs = {column: f"IF({is_reported}, value, 0D)"}
    return project(
        grid_df, keys, ts="timestamp_micros(micros)", **fill_exprs, reported=is_reported
    )
