"""Health reports for individual frequency meters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.clock import MINUTE, micros_between
from gridtide.functions.literals import double
from gridtide.functions.signals import nominal_deviation
from gridtide.operators.distribution import (
    describe,
    quantile,
    value_counts,
    plan_value_groups,
)
from gridtide.operators.frames import extend, project, union_by_name, summarize
from gridtide.operators.groups import GroupSpec, with_group_aggregates
from gridtide.operators.lookup import LookupTable, attach
from gridtide.operators.runs import (
    BLOCK_WINDOW,
    FULL_BLOCK_WINDOW,
    find_runs,
    get_latest_readings,
    aggregate_by_timestamp,
)
from gridtide.plans.frequency import floor_to_slot_start
from gridtide.recipe import METER_KEY, SLOT_KEY, DEFAULT_FEATURE_CONFIG, FeatureConfig
from gridtide.sources.feeds import FREQUENCY
from gridtide.sources.inputs import read_feed
from gridtide.workspace import materialize


def meter_health(
    spark: SparkSession, source: str, outage_steps: int = 3, late_minutes: int = 5
) -> DataFrame:
    """Report each meter's most common and longest sampling interval, outages, duplicates and late arrivals.

    An outage is a gap longer than ``outage_steps`` times the most common interval.
    """
    delay_expr = micros_between("ts", "received_at")
    timestamps_df = aggregate_by_timestamp(
        read_feed(spark, source, FREQUENCY),
        n_rows="count(*)",
        n_late=f"count_if({delay_expr} > {late_minutes * MINUTE})",
        max_delay_us=f"max({delay_expr})",
    )
    agg_exprs = {
        "n_rows": "sum(n_rows)",
        "n_late": "sum(n_late)",
        "max_delay_us": "max(max_delay_us)",
    }
    intervals_df = extend(
        timestamps_df,
        step=micros_between(f"lag(ts) {BLOCK_WINDOW}", "ts"),
        block_end=f"max(ts) {FULL_BLOCK_WINDOW}",
    )
    # Equal intervals aggregate into one row. A block's first reading has no interval yet and carries the block bounds.
    with_bounds_df = extend(
        intervals_df,
        block_start="IF(step IS NULL, ts, NULL)",
        block_end="IF(step IS NULL, block_end, NULL)",
    )
    partial_counts_df = summarize(
        with_bounds_df,
        [*METER_KEY, "step", "block_start", "block_end"],
        n="count(*)",
        **agg_exprs,
    )
    # Only those rows, one per block, share a window partition. An irregular meter's many intervals stay distributed.
    previous_block_end = f"lag(block_end) OVER (PARTITION BY {', '.join(METER_KEY)}, step ORDER BY block_start)"
    filled_df = extend(
        partial_counts_df,
        step=f"coalesce(step, {micros_between(previous_block_end, 'block_start')})",
    )
    interval_counts_df = summarize(
        filled_df, [*METER_KEY, "step"], n="sum(n)", **agg_exprs
    )
    mode_expr = "max_by(step, struct(step IS NOT NULL, n, -step))"
    return summarize(
        with_group_aggregates(
            interval_counts_df, GroupSpec(METER_KEY, oversized=True), usual=mode_expr
        ),
        METER_KEY,
        n_rows=agg_exprs["n_rows"],
        n_instants="sum(n)",
        usual_step_us="max(usual)",
        longest_step_us="max(step)",
        n_outages=f"sum(IF(step > {outage_steps} * usual, n, 0))",
        n_late=agg_exprs["n_late"],
        max_delay_us=agg_exprs["max_delay_us"],
    )


def stuck_meter_runs(
    spark: SparkSession, source: str, min_readings: int = 10
) -> DataFrame:
    """Find runs in which a meter repeated the same value, which makes the grid appear falsely stable."""
    readings_df = get_latest_readings(read_feed(spark, source, FREQUENCY))
    runs_df = find_runs(readings_df, state="va", keep=f"n_readings >= {min_readings}")
    return project(
        runs_df, [*METER_KEY, "start_ts", "end_ts"], va="state", n_readings="n_readings"
    )


def meter_agreement(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Compute each meter's offset from the other meters in the same area and slots, to detect miscalibration.

    All meters in an area measure the same grid, so the offset, unlike a meter's own mean, does not depend on
    when the meter was in service. Meters are compared by their median per slot, which is robust to outliers.
    """
    readings_df = floor_to_slot_start(
        read_feed(spark, source, FREQUENCY).filter("va IS NOT NULL"), recipe
    )
    keys = [*METER_KEY, "ts"]
    median_expr = nominal_deviation(f"({quantile(0.5)})", recipe.nominal_hz)
    medians_df = materialize(
        describe(
            value_counts(readings_df, keys, "va"),
            plan_value_groups(readings_df, keys, "va"),
            level=median_expr,
        )
    )
    with_totals_df = with_group_aggregates(
        medians_df,
        GroupSpec.measure(medians_df, SLOT_KEY),
        n_meters="count(*)",
        total="sum(level)",
    )
    return summarize(
        extend(
            with_totals_df.filter("n_meters > 1"),
            gap="level - (total - level) / (n_meters - 1)",
        ),
        METER_KEY,
        n_slots="count(*)",
        mean_offset="avg(gap)",
        std_offset="stddev_samp(gap)",
    )


def _compute_clipped_stats(counts_df: DataFrame, keep: str, centre: str) -> DataFrame:
    """Compute the count, range, mean and population standard deviation of the values matching ``keep``, per meter.

    Values are shifted by ``centre``, the previous pass's mean, to keep the one-pass variance numerically stable.
    """
    weighted_df = extend(counts_df, kept=f"IF({keep}, n, 0)", gap=f"value - {centre}")
    variance_expr = "try_divide(sum(kept * gap * gap), sum(kept)) - pow(try_divide(sum(kept * gap), sum(kept)), 2)"
    return summarize(
        weighted_df,
        [*METER_KEY, "n_before"],
        n_values="sum(n)",
        n_kept="sum(kept)",
        low="min(IF(kept > 0, value, NULL))",
        high="max(IF(kept > 0, value, NULL))",
        mean="try_divide(sum(kept * value), sum(kept))",
        spread=f"IF(count_if(kept > 0) = 1, 0D, sqrt(abs({variance_expr})))",
    )


def clipped_frequency_stats(
    spark: SparkSession,
    source: str,
    sigmas: float = 3.0,
    max_passes: int = 10,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Compute each meter's mean and standard deviation after iterative sigma clipping, to detect biased meters.

    Readings are aggregated once into value counts. Each pass then tightens a table with one row of bounds per
    meter. A meter has converged, and is dropped from that table, once a pass removes none of its values.
    """
    readings_df = read_feed(spark, source, FREQUENCY).filter("va IS NOT NULL")
    counts_df = materialize(
        value_counts(readings_df, METER_KEY, nominal_deviation("va", recipe.nominal_hz))
    )
    is_inlier = f"value BETWEEN low AND high AND abs(value - mean) <= {double(sigmas)} * spread + 1e-9"
    unconverged_df = materialize(
        _compute_clipped_stats(
            extend(counts_df, n_before="0L"), keep="true", centre="0"
        )
    )
    converged_dfs = []
    while len(converged_dfs) < max_passes and (n_unconverged := unconverged_df.count()):
        bounds_df = project(
            unconverged_df,
            [*METER_KEY, "low", "high", "mean", "spread"],
            n_before="n_kept",
        )
        with_bounds_df = attach(
            counts_df, LookupTable.stored(bounds_df, n_unconverged), METER_KEY, "inner"
        )
        clipped_df = materialize(
            _compute_clipped_stats(with_bounds_df, keep=is_inlier, centre="mean")
        )
        converged_dfs.append(clipped_df.filter("n_kept = n_before"))
        unconverged_df = clipped_df.filter("n_kept < n_before")
    stats_df = union_by_name(
        *(
            extend(df, n_rounds=str(n_rounds))
            for n_rounds, df in enumerate([*converged_dfs, unconverged_df])
        )
    )
    return project(
        stats_df,
        [*METER_KEY, "n_values", "n_kept", "n_rounds"],
        mean_deviation="mean",
        std_deviation="spread",
    )
