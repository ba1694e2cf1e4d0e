"""Reports on quarter-hour data: forecasts, reserves, imbalance and consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions import clock
from gridtide.functions.aggregates import mae, rmse
from gridtide.functions.literals import double, string
from gridtide.operators.distribution import (
    COUNT,
    MEAN,
    describe,
    quantile,
    value_counts,
)
from gridtide.operators.frames import (
    extend,
    fan_out,
    top_n_per_key,
    project,
    spread,
    summarize,
)
from gridtide.operators.lookup import attach
from gridtide.plans.quarter_hours import combine_wind, with_calendar
from gridtide.recipe import (
    LABEL,
    SERIES_KEY,
    SLOT_KEY,
    DEFAULT_FEATURE_CONFIG,
    FeatureConfig,
)
from gridtide.sources.feeds import FREQUENCY, RESERVE_PRODUCTS
from gridtide.sources.inputs import labelled, read_feed, read_series, read_slots
from gridtide.workspace import materialize

_WIND_COMPONENTS = {
    "offshore": ["offshore"],
    "onshore": ["onshore"],
    "total": ["offshore", "onshore"],
}


def wind_forecast_error(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Compute bias, MAE and RMSE of the offshore, onshore and total wind forecasts per series and month."""
    variants = [
        {
            "wind_kind": string(kind),
            "forecast": " + ".join(
                f"forecast_wind_{component}" for component in components
            ),
            "actual": " + ".join(f"wind_{component}" for component in components),
        }
        for kind, components in _WIND_COMPONENTS.items()
    ]
    slots_df = extend(
        read_slots(spark, source), local_month=clock.local_month("ts", recipe.zone)
    )
    return summarize(
        fan_out(slots_df, [*SERIES_KEY, "local_month"], variants).filter(
            "forecast - actual IS NOT NULL"
        ),
        [*SERIES_KEY, "local_month", "wind_kind"],
        n_rows="count(*)",
        bias="avg(forecast - actual)",
        mae=mae("forecast", "actual"),
        rmse=rmse("forecast", "actual"),
    )


def reserve_activation_daily(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Compute the activated energy and peak power of each reserve product per series and day."""
    slots_df = extend(
        read_slots(spark, source), local_date=clock.local_date("ts", recipe.zone)
    )
    variants = [
        {"product": string(name), "up": f"{name}_up", "down": f"{name}_down"}
        for name in RESERVE_PRODUCTS
    ]
    slot_hours = double(recipe.slot_minutes / 60)
    return summarize(
        fan_out(slots_df, [*SERIES_KEY, "local_date"], variants),
        [*SERIES_KEY, "local_date", "product"],
        n_rows="count(*)",
        n_active="count_if(up > 0 OR down > 0)",
        up_mwh=f"{slot_hours} * sum(up)",
        down_mwh=f"{slot_hours} * sum(down)",
        peak_up="max(up)",
        peak_down="max(down)",
    )


def imbalance_by_day_type(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Summarize imbalance by local hour for working days and holidays, to evaluate the calendar features."""
    slots_df, series_groups = read_series(spark, source)
    hourly_groups = series_groups.within("holiday", "hour")
    return describe(
        value_counts(
            with_calendar(labelled(slots_df), recipe), hourly_groups.keys, LABEL
        ),
        hourly_groups,
        n_rows=COUNT,
        mean_imbalance=MEAN,
        q20_imbalance=quantile(0.2),
        q80_imbalance=quantile(0.8),
        zero_mae="sum(n * abs(value)) / sum(n)",
        short_share="sum(IF(value > 0, n, 0)) / sum(n)",
    )


def extreme_imbalance_slots(
    spark: SparkSession,
    source: str,
    n_slots: int = 10,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Return the top ``n_slots`` slots per series by absolute imbalance, with their wind error and frequency range."""
    slots_df = combine_wind(labelled(read_slots(spark, source)))
    candidates_df = project(
        slots_df, [*SLOT_KEY, LABEL], wind_error="forecast_wind - wind"
    )
    top_slots_df = materialize(
        top_n_per_key(
            candidates_df, SERIES_KEY, f"abs({LABEL}) DESC, ts", n_slots, "place"
        )
    )

    # A row that is not aligned to a slot boundary overlaps two slots.
    slot_index = clock.interval_index("ts", recipe.slot_minutes * clock.MINUTE)
    overlapping_slots = f"sequence({slot_index}, {slot_index} + IF({clock.is_interval_aligned('ts', recipe.slot_minutes)}, 0, 1))"
    lookup_df = project(
        top_slots_df,
        [*SERIES_KEY, "place"],
        start="ts",
        slot=f"explode({overlapping_slots})",
    )
    readings_df = attach(
        extend(read_feed(spark, source, FREQUENCY), slot=slot_index),
        lookup_df,
        [*SERIES_KEY, "slot"],
        "inner",
    )
    ranges_df = summarize(
        readings_df.filter(
            f"ts >= start AND ts < {clock.add_minutes('start', recipe.slot_minutes)}"
        ),
        [*SERIES_KEY, "place"],
        n_readings="count(va)",
        min_va="min(va)",
        max_va="max(va)",
    )
    return top_slots_df.join(ranges_df, [*SERIES_KEY, "place"], "left").fillna(
        0, ["n_readings"]
    )


def seasonal_backfit(
    spark: SparkSession,
    source: str,
    passes: int = 10,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Decompose consumption into time-of-day and weekday effects by backfitting, as a single pass confounds them.

    Each pass needs only a count and a sum per minute of day and weekday. That is at most 10,080 rows per
    series regardless of input size, so all passes run on these aggregates after one shuffle.
    """
    seasonal_exprs = {
        name: clock.calendar_field("ts", name, recipe.zone)
        for name in ("time_of_day", "dayofweek")
    }
    valid_df = read_slots(spark, source).filter("consumption_actual IS NOT NULL")
    consumption_df = project(
        valid_df, [*SLOT_KEY, "consumption_actual"], **seasonal_exprs
    )
    group_keys = [*SERIES_KEY, *seasonal_exprs]
    effects_df = summarize(
        consumption_df,
        group_keys,
        n="count(*)",
        total="sum(consumption_actual)",
        weekday_effect="0D",
    )

    def mean_residual_sql(other_effect_col: str, seasonal_col: str) -> str:
        window = f"OVER (PARTITION BY {', '.join(SERIES_KEY)}, {seasonal_col})"
        return f"sum(total - n * {other_effect_col}) {window} / sum(n) {window}"

    effects_df = spread(effects_df, SERIES_KEY)
    for _ in range(passes):
        effects_df = extend(
            effects_df,
            time_of_day_effect=mean_residual_sql("weekday_effect", "time_of_day"),
        )
        effects_df = extend(
            effects_df,
            weekday_effect=mean_residual_sql("time_of_day_effect", "dayofweek"),
        )
    return project(
        attach(consumption_df, effects_df.drop("n", "total"), group_keys, "inner"),
        [*SLOT_KEY, "time_of_day_effect", "weekday_effect"],
        residual="consumption_actual - time_of_day_effect - weekday_effect",
    )
