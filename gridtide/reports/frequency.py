"""Reports on grid frequency quality, excursions and the reserve response to them."""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd, lcm

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions import clock
from gridtide.functions.literals import double
from gridtide.functions.signals import frequency_deviation, nominal_deviation
from gridtide.operators import distribution
from gridtide.operators.frames import extend, fan_out, project, summarize
from gridtide.operators.groups import GroupSpec
from gridtide.operators.runs import (
    BLOCK_WINDOW,
    METER_BLOCK_KEY,
    find_runs,
    get_latest_readings,
)
from gridtide.recipe import (
    LABEL,
    METER_KEY,
    SERIES_KEY,
    SLOT_KEY,
    DEFAULT_FEATURE_CONFIG,
    FeatureConfig,
)
from gridtide.sources.feeds import FREQUENCY, RESERVE_PRODUCTS
from gridtide.sources.inputs import read_feed, read_slots

SEVERE_THRESHOLD_HZ = 0.1
# A reading is considered stale after this many minutes.
READING_TTL_MINUTES = 5
_READING_TTL = READING_TTL_MINUTES * clock.MINUTE
# Values a task holds per copy of a count row. There are two copies during aggregation, plus one per interval size.
_COUNT_CELLS = 10


def frequency_resample(
    spark: SparkSession, source: str, interval_sizes: Sequence[int] = (5, 15, 60)
) -> DataFrame:
    """Compute exact statistics of raw frequency per series for each of ``interval_sizes``, given in minutes.

    Readings are shuffled once, by a period that is the least common multiple of the interval sizes. Value counts
    are computed at the finest granularity, and only those counts are replicated for each size. If a period has too
    many readings for one task, they are pre-aggregated before repartitioning.
    """
    readings_df = read_feed(spark, source, FREQUENCY).filter("va IS NOT NULL")
    period_index = clock.interval_index("ts", lcm(*interval_sizes) * clock.MINUTE)
    binned_df = project(
        readings_df,
        [*SERIES_KEY, "va"],
        period=period_index,
        ts=clock.floor_to_interval("ts", gcd(*interval_sizes)),
    )
    keys = [*SERIES_KEY, "period"]
    cells_per_row = _COUNT_CELLS * (2 + len(interval_sizes))
    period_groups = GroupSpec.measure(binned_df, keys)
    if period_groups.oversized:
        period_groups = distribution.plan_value_groups(binned_df, keys, "va")
        counts_df = distribution.value_counts(binned_df, [*keys, "ts"], "va")
        counts_df = period_groups.gather(counts_df, cells_per_row, even_if_small=True)
    else:
        counts_df = distribution.value_counts(
            period_groups.gather(binned_df, cells_per_row, even_if_small=True),
            [*keys, "ts"],
            "va",
        )
    variants = [
        {"raster_minutes": minutes, "ts": clock.floor_to_interval("ts", minutes)}
        for minutes in interval_sizes
    ]
    return distribution.describe(
        fan_out(counts_df, [*period_groups.keys, "value", "n"], variants),
        period_groups.within("raster_minutes", "ts"),
        n_values=distribution.COUNT,
        min_va="min(value)",
        max_va="max(value)",
        mean_va=distribution.MEAN,
        std_va=distribution.SAMPLE_STD,
        q20_va=distribution.quantile(0.2),
        q80_va=distribution.quantile(0.8),
    ).drop("period")


def find_excursions(
    frequency_df: DataFrame,
    peak_threshold_hz: float = 0.0,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Find each meter's runs on one side of the deadband whose peak deviation exceeds ``peak_threshold_hz``."""
    peak_deviation = nominal_deviation(
        "IF(state > 0, max_va, min_va)", recipe.nominal_hz
    )
    runs_df = find_runs(
        get_latest_readings(frequency_df),
        state=f"CAST(sign({frequency_deviation('va', recipe)}) AS INT)",
        keep=f"state != 0 AND abs({peak_deviation}) > {double(peak_threshold_hz)}",
        max_gap=_READING_TTL,
    )
    return project(
        runs_df,
        [*METER_KEY, "start_ts", "end_ts"],
        direction="IF(state > 0, 'high', 'low')",
        n_readings="n_readings",
        peak_deviation=peak_deviation,
    )


def frequency_excursions(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Return every period in which a meter measured frequency above or below the deadband."""
    return find_excursions(read_feed(spark, source, FREQUENCY), recipe=recipe)


def excursion_reserve_response(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Average the imbalance and net reserves over the slots during and just after each severe excursion.

    The range join is binned by hour, so each excursion is compared only with nearby slots.
    """
    severe_df = find_excursions(
        read_feed(spark, source, FREQUENCY), SEVERE_THRESHOLD_HZ, recipe
    ).drop("direction", "n_readings")
    range_start = clock.add_minutes("start_ts", -recipe.slot_minutes)
    range_end = clock.add_minutes("end_ts", recipe.slot_minutes)
    hour_bins = f"sequence({clock.interval_index(range_start, clock.HOUR)}, {clock.interval_index(range_end, clock.HOUR)})"
    net_exprs = {
        f"net_{product}": f"{product}_up - {product}_down"
        for product in RESERVE_PRODUCTS
    }
    slots_df = project(
        read_slots(spark, source),
        [*SLOT_KEY, LABEL],
        hour=clock.interval_index("ts", clock.HOUR),
        **net_exprs,
    )
    joined_df = extend(severe_df, hour=f"explode({hour_bins})").join(
        slots_df, [*SERIES_KEY, "hour"], "left"
    )
    return summarize(
        extend(joined_df, around=f"ts > {range_start} AND ts <= {range_end}"),
        severe_df.columns,
        n_slots="count_if(around)",
        mean_imbalance=f"avg({LABEL}) FILTER (WHERE around)",
        **{name: f"avg({name}) FILTER (WHERE around)" for name in net_exprs},
    )


def daily_frequency_quality(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Compute time outside the deadband per meter and day. Time weighting makes different sampling rates comparable."""

    def capped_duration_sql(start: str, end: str) -> str:
        return f"least(coalesce({clock.micros_between(start, end)}, 0), {_READING_TTL})"

    outside_deadband = f"distance > {double(recipe.deadband_hz)}"
    durations_df = extend(
        get_latest_readings(read_feed(spark, source, FREQUENCY)),
        local_date=clock.local_date("ts", recipe.zone),
        distance=f"abs({nominal_deviation('va', recipe.nominal_hz)})",
        lasts=capped_duration_sql("ts", f"lead(ts) {BLOCK_WINDOW}"),
    )
    block_stats_df = summarize(
        durations_df,
        [*METER_BLOCK_KEY, "local_date"],
        n_readings="count(*)",
        covered="sum(lasts)",
        outside=f"sum(IF({outside_deadband}, lasts, 0))",
        weighted="sum(distance * lasts)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        ends_block="min(lasts) = 0",
        distance="max_by(distance, ts)",
    )
    # The duration of a block's last reading extends to the first reading of the meter's next block.
    next_block_start = (
        f"lead(first_ts) OVER (PARTITION BY {', '.join(METER_KEY)} ORDER BY first_ts)"
    )
    return summarize(
        extend(
            block_stats_df,
            lasts=f"IF(ends_block, {capped_duration_sql('last_ts', next_block_start)}, 0)",
        ),
        [*METER_KEY, "local_date"],
        n_readings="sum(n_readings)",
        covered_seconds=f"sum(covered + lasts) / {clock.SECOND}",
        outside_seconds=f"sum(outside + IF({outside_deadband}, lasts, 0)) / {clock.SECOND}",
        mean_abs_deviation="try_divide(sum(weighted + distance * lasts), sum(covered + lasts))",
    )
