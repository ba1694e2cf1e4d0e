"""Compute per-slot frequency features from meter readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.clock import floor_to_interval, in_head, utc_minute
from gridtide.functions.signals import frequency_deviation
from gridtide.operators.distribution import (
    MEAN,
    SAMPLE_STD,
    estimate_cardinality,
    describe,
    quantile,
    value_counts,
    plan_value_groups,
)
from gridtide.operators.frames import extend, project, summarize
from gridtide.operators.groups import GroupSpec
from gridtide.operators.lookup import LookupTable
from gridtide.operators.seasonal import seasonal_normalize, compute_seasonal_profile
from gridtide.recipe import (
    METER_KEY,
    SERIES_KEY,
    SLOT_KEY,
    DEFAULT_FEATURE_CONFIG,
    FeatureConfig,
)
from gridtide.sources.feeds import FREQUENCY
from gridtide.sources.inputs import read_feed
from gridtide.workspace import materialize

MINUTE_OF_HOUR = {"season_minute": utc_minute("ts")}
_HOUR_EXPR = floor_to_interval("ts", 60)
METER_HOUR_KEY = (*METER_KEY, _HOUR_EXPR)
# Number of values a task holds per reading while sorting and aggregating the head windows.
_HEAD_CELLS = 15


def feature_names(recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG) -> list[str]:
    """Return the names of the frequency features, in column order."""
    return [
        *(f"frequency_q{percent}" for percent in recipe.quantile_percents),
        "frequency_mean",
        "frequency_std",
    ]


def with_deviation(
    frequency: DataFrame, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Add the deadbanded ``deviation`` from the nominal frequency."""
    return extend(frequency, deviation=frequency_deviation("va", recipe))


def filter_head_rows(
    df: DataFrame, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Keep the rows in each slot's head window, from the slot start through the prediction time."""
    return df.filter(in_head("ts", recipe.head_minutes, recipe.slot_minutes))


def floor_to_slot_start(
    df: DataFrame, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Floor ``ts`` to the start of its slot."""
    return extend(df, ts=floor_to_interval("ts", recipe.slot_minutes))


def measure_meter_hour_groups(
    frequency: DataFrame, partition_columns: Sequence[str] = ()
) -> GroupSpec:
    """Measure group sizes per meter and hour, broken down by the table's ``partition_columns``.

    If no hour is oversized, the rows for any single timestamp also fit in one task.
    """
    keys = list(dict.fromkeys([*partition_columns, *METER_KEY, "ts"]))
    return GroupSpec.measure(
        extend(frequency, ts=_HOUR_EXPR), keys, by=partition_columns
    )


def minute_profile(
    frequency: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Compute the mean deviation per key and minute of the hour.

    Pass unfiltered readings: a head window includes only the first instant of its last minute, but that
    minute's mean must cover the full minute.
    """
    return compute_seasonal_profile(
        with_deviation(frequency, recipe), keys, MINUTE_OF_HOUR, ["deviation"]
    )


def _normalize_deviation(
    readings: DataFrame, profile: DataFrame | LookupTable, recipe: FeatureConfig
) -> DataFrame:
    return seasonal_normalize(
        readings, profile, MINUTE_OF_HOUR, ["deviation"], recipe.mean_offset
    )


def head_value_counts(
    frequency: DataFrame,
    profile: LookupTable,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Count the occurrences of each normalized deviation in each slot's head window."""
    head_readings = with_deviation(filter_head_rows(frequency, recipe), recipe)
    minute_readings = project(
        head_readings,
        [*SERIES_KEY, "deviation"],
        ts=floor_to_interval("ts", 1),
        copies="1L",
    )
    if not profile.is_small:
        # The join requires a shuffle, so pre-aggregate identical values across an area's meters.
        minute_readings = summarize(
            minute_readings, [*SLOT_KEY, "deviation"], copies="count(*)"
        )
    return value_counts(
        floor_to_slot_start(
            _normalize_deviation(minute_readings, profile, recipe), recipe
        ),
        SLOT_KEY,
        "deviation",
        "copies",
    )


def compute_head_features(
    counts: DataFrame,
    slot_groups: GroupSpec,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Compute each slot's frequency features from the output of :func:`head_value_counts`."""
    aggregates = [
        *(quantile(percent / 100) for percent in recipe.quantile_percents),
        MEAN,
        SAMPLE_STD,
    ]
    counts = slot_groups.gather(counts, _HEAD_CELLS)
    return describe(
        counts, slot_groups, **dict(zip(feature_names(recipe), aggregates, strict=True))
    )


def _compute_minute_profile(
    frequency: DataFrame, recipe: FeatureConfig
) -> tuple[LookupTable, int, int]:
    """Compute each series' minute profile and head window size statistics in one pass.

    Returns the profile, the estimated maximum number of distinct values in a head window, and the total
    row count of all head windows.
    """
    readings = extend(with_deviation(frequency, recipe), **MINUTE_OF_HOUR)
    head_count_sql = (
        f"count_if({in_head('ts', recipe.head_minutes, recipe.slot_minutes)})"
    )
    aggregates = {
        "deviation": "avg(deviation)",
        "levels": estimate_cardinality("deviation"),
        "in_heads": head_count_sql,
    }
    profile = materialize(
        summarize(readings, [*SERIES_KEY, *MINUTE_OF_HOUR], **aggregates)
    )
    totals = profile.selectExpr(
        "count(*)", "coalesce(max(levels), 0)", "coalesce(sum(in_heads), 0)"
    )
    n_profile_rows, max_cardinality, n_head_rows = totals.first()
    return (
        LookupTable.stored(profile.drop("levels", "in_heads"), n_profile_rows),
        max_cardinality * (recipe.head_minutes + 1),
        n_head_rows,
    )


def build_frequency_features(
    frequency: DataFrame,
    profile: DataFrame | None = None,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Build one row of frequency features per slot with a reading in its head window.

    If no materialized ``profile`` is given, each series is normalized by its own minute profile.
    """
    means, max_cardinality, n_head_rows = (
        _compute_minute_profile(frequency, recipe)
        if profile is None
        else (LookupTable.stored(profile), None, 0)
    )
    slot_groups = plan_value_groups(
        floor_to_slot_start(filter_head_rows(frequency, recipe), recipe),
        SLOT_KEY,
        "va",
        max_cardinality,
        n_head_rows,
    )
    return compute_head_features(
        head_value_counts(frequency, means, recipe), slot_groups, recipe
    )


def frequency_features(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Compute frequency deviation statistics for each slot's head window, across all meters."""
    return build_frequency_features(read_feed(spark, source, FREQUENCY), recipe=recipe)


def frequency_normalized(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Return each reading with its slot and its deadbanded deviation, both raw and normalized by minute of the hour."""
    frequency = read_feed(spark, source, FREQUENCY)
    normalized = _normalize_deviation(
        with_deviation(frequency, recipe),
        minute_profile(frequency, SERIES_KEY, recipe),
        recipe,
    )
    return project(
        normalized,
        [*METER_KEY, "ts"],
        slot=floor_to_interval("ts", recipe.slot_minutes),
        in_head=in_head("ts", recipe.head_minutes, recipe.slot_minutes),
        deviation=frequency_deviation("va", recipe),
        normalized="deviation",
    )
