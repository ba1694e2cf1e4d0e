"""Transformations of the quarter-hour measures: totals, lags, normalization and calendar features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.clock import (
    calendar_field,
    floor_to_interval,
    holiday_flag,
    local_time_text,
)
from gridtide.operators.frames import extend, project
from gridtide.operators.groups import GroupSpec, with_lookback_windows
from gridtide.operators.lags import delayed, with_row_lags
from gridtide.operators.seasonal import (
    MeansSource,
    Season,
    fill_with_means,
    build_season,
    seasonal_normalize,
)
from gridtide.recipe import LABEL, SLOT_KEY, DEFAULT_FEATURE_CONFIG, FeatureConfig
from gridtide.sources.feeds import MAIN, MEASURES, RESERVES
from gridtide.sources.inputs import read_series, read_slots

# These measures are published after their slot, so a model may only use their lagged values.
OBSERVED_COLUMNS = ("solar", "wind", "consumption_actual", *RESERVES)
REAL_TIME_COLUMNS = (*OBSERVED_COLUMNS, LABEL)
CLOCK_FEATURES = ("hour", "minute", "dayofweek")
# One task runs a series' lags, both normalization passes and imputation, and each step buffers the rows.
_STEPS_PER_SERIES = 4


def lag_names(
    columns: Sequence[str] = REAL_TIME_COLUMNS,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> list[str]:
    """Return the lag column names in table order: grouped by lag, most recent first."""
    return [
        delayed(column, index) for index in range(recipe.n_lags) for column in columns
    ]


def extra_columns(main: DataFrame) -> list[str]:
    """Return the numeric columns outside the feed schema. Like the wind forecast, they are assumed known in advance."""
    return [name for name in main.columns if name not in MAIN.types]


def combine_wind(main: DataFrame) -> DataFrame:
    """Replace offshore and onshore columns with their sums, ``wind`` and ``forecast_wind``. Nulls propagate."""
    components = {
        total: (f"{total}_offshore", f"{total}_onshore")
        for total in ("wind", "forecast_wind")
    }
    with_totals = extend(
        main, **{total: " + ".join(names) for total, names in components.items()}
    )
    return with_totals.drop(*(name for names in components.values() for name in names))


def lag_real_time_columns(
    df: DataFrame, series: GroupSpec, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Replace real-time columns with their lagged values, also keeping the unlagged label."""
    n_columns = len(df.columns) + len(lag_names(recipe=recipe))
    return with_row_lags(
        series.gather(df, _STEPS_PER_SERIES * n_columns),
        series,
        REAL_TIME_COLUMNS,
        recipe.lags,
    ).drop(*OBSERVED_COLUMNS)


def build_lag_table(
    slots: DataFrame, series: GroupSpec, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Build a table of the key, label, wind forecast and all lags from deduplicated quarter-hour rows."""
    return lag_real_time_columns(
        combine_wind(slots.select(*SLOT_KEY, *MEASURES)), series, recipe
    )


def with_affected_flag(
    df: DataFrame,
    series: GroupSpec,
    changed_sql: str,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Add ``affected``: true if ``changed_sql`` holds for the row or any preceding row within the maximum lag."""
    max_lag = max(recipe.lags)
    frame = f"ROWS BETWEEN {max_lag} PRECEDING AND CURRENT ROW"
    return with_lookback_windows(
        df, series, ["ts"], {"affected": f"any({changed_sql})"}, max_lag, frame
    )


def time_of_day(recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG) -> Season:
    """Return the season key for the local hour and minute."""
    return build_season("time_of_day", zone=recipe.zone)


def weekday(recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG) -> Season:
    """Return the season key for the local day of the week."""
    return build_season("dayofweek", zone=recipe.zone)


def deseasonalize(
    df: DataFrame,
    columns: Sequence[str],
    time_of_day_means: MeansSource,
    weekday_means: MeansSource,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Normalize by the time-of-day means, then normalize the result by the weekday means."""
    daily_normalized = seasonal_normalize(
        df, time_of_day_means, time_of_day(recipe), columns, recipe.mean_offset
    )
    return seasonal_normalize(
        daily_normalized, weekday_means, weekday(recipe), columns, recipe.mean_offset
    )


def with_calendar(
    df: DataFrame, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Add the local ``hour``, ``minute`` and ``dayofweek`` of ``ts``, and its ``holiday`` flag."""
    calendar_exprs = {
        name: calendar_field("ts", name, recipe.zone) for name in CLOCK_FEATURES
    }
    return extend(
        df, **calendar_exprs, holiday=holiday_flag("ts", recipe.holidays, recipe.zone)
    )


def lag_features(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Return each quarter-hour row with total wind and the lagged values available at prediction time."""
    return build_lag_table(*read_series(spark, source), recipe)


def deseasonalized_main(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Return the lag table with daily and weekly seasonality removed. The label and its lags stay in MW."""
    slots, series = read_series(spark, source)
    lag_table, series = series.store_once(build_lag_table(slots, series, recipe))
    return deseasonalize(
        lag_table,
        ["forecast_wind", *lag_names(OBSERVED_COLUMNS, recipe)],
        series,
        series,
        recipe,
    )


def slot_calendar(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Return each quarter-hour row's slot, local time, calendar fields and holiday flag."""
    slot_times = project(
        read_slots(spark, source),
        SLOT_KEY,
        slot=floor_to_interval("ts", recipe.slot_minutes),
        local_time=local_time_text("ts", recipe.zone),
    )
    return with_calendar(slot_times, recipe)


def impute_mean(spark: SparkSession, source: str) -> DataFrame:
    """Impute null quarter-hour measures with the series mean. ``n_filled`` counts the imputed values per row."""
    slots, series = read_series(spark, source)
    null_count_sql = " + ".join(f"CAST({name} IS NULL AS INT)" for name in MEASURES)
    imputed = fill_with_means(
        extend(slots, holes_before=null_count_sql), series, MEASURES
    )
    return project(
        imputed, [*SLOT_KEY, *MEASURES], n_filled=f"holes_before - ({null_count_sql})"
    )
