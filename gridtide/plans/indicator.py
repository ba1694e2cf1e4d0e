"""Aggregate the sparse per-minute indicator to one value per slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.clock import is_interval_aligned
from gridtide.operators.frames import extend, union_by_name, summarize
from gridtide.operators.grids import (
    coverage,
    explode_days,
    fill_gaps_with_zero,
    build_time_grid,
)
from gridtide.plans.frequency import floor_to_slot_start, filter_head_rows
from gridtide.recipe import SERIES_KEY, SLOT_KEY, DEFAULT_FEATURE_CONFIG, FeatureConfig
from gridtide.sources.feeds import INDICATOR
from gridtide.sources.inputs import read_feed


def select_head_readings(
    indicator: DataFrame, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Select non-null, minute-aligned readings in each head window, with ``ts`` floored to the slot start."""
    valid_readings = indicator.filter(
        f"indicator IS NOT NULL AND {is_interval_aligned('ts', 1)}"
    )
    return floor_to_slot_start(filter_head_rows(valid_readings, recipe), recipe).select(
        *SLOT_KEY, "indicator"
    )


def head_mean_sql(sum_sql: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG) -> str:
    """Return SQL for a head window's mean from the sum of its readings, treating missing minutes as zero."""
    return f"coalesce({sum_sql}, 0D) / {recipe.head_minutes + 1}"


def build_slot_grid(
    days: DataFrame, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Generate one row per slot for the given days of each series."""
    return build_time_grid(days, SERIES_KEY, recipe.slot_minutes, recipe.zone)


def compute_head_means(
    slots: DataFrame,
    readings: DataFrame,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Compute the mean indicator for each distinct slot in ``slots``, or 0 if it has no readings.

    ``readings`` must come from :func:`select_head_readings`.
    """
    slot_means = summarize(
        union_by_name(extend(slots, wanted="true"), readings),
        SLOT_KEY,
        wanted="max(wanted)",
        indicator=head_mean_sql("sum(indicator)", recipe),
    )
    return slot_means.filter("wanted").drop("wanted")


def build_indicator_features(
    indicator: DataFrame, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Build one row per slot of every covered day. Missing minutes count as zero, so no minute grid is needed."""
    days = explode_days(coverage(indicator, SERIES_KEY, recipe.zone))
    return compute_head_means(
        build_slot_grid(days, recipe), select_head_readings(indicator, recipe), recipe
    )


def indicator_features(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """The mean indicator in the head of every slot. Fails if a series has an instant twice."""
    return build_indicator_features(read_feed(spark, source, INDICATOR), recipe)


def indicator_minute_grid(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Return the indicator for every minute of the covered days, filling gaps with zero."""
    return fill_gaps_with_zero(
        read_feed(spark, source, INDICATOR), SERIES_KEY, "indicator", zone=recipe.zone
    )
