"""Data quality checks for validating a feature build: missing, late, misaligned or drifting data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions import clock
from gridtide.functions.literals import quote_identifier, string
from gridtide.functions.signals import finite_or_null
from gridtide.operators.frames import (
    extend,
    fan_out,
    top_n_per_key,
    project,
    union_by_name,
    summarize,
)
from gridtide.operators.groups import (
    GroupSpec,
    with_lookback_windows,
    with_sums_and_totals,
)
from gridtide.operators.lags import delayed, with_row_lags
from gridtide.operators.lookup import attach
from gridtide.plans.features import build_unimputed_features, continuous_column_names
from gridtide.plans.frequency import floor_to_slot_start
from gridtide.recipe import (
    AREA_KEY,
    LABEL,
    SERIES_KEY,
    SLOT_KEY,
    DEFAULT_FEATURE_CONFIG,
    TEST,
    TRAIN,
    FeatureConfig,
)
from gridtide.sources.feeds import (
    FREQUENCY,
    GRID_FEEDS,
    INDICATOR,
    MAIN,
    MEASURES,
    FeedSpec,
)
from gridtide.sources.inputs import read_feed, read_inputs, read_raw, read_series
from gridtide.workspace import run_concurrently

_PRIMARY_VALUE_COLUMN = {MAIN: LABEL, FREQUENCY: "va", INDICATOR: "indicator"}
# Values a task holds per observation while counting and ranking a sample.
_SAMPLE_CELLS = 30


def preview_head(spark: SparkSession, source: str, n_rows: int = 5) -> DataFrame:
    """Return the earliest rows of each feed and split, with the feed's primary value column as ``reading``.

    The first ``n_rows`` rows fall within the first ``n_rows`` slots, so only rows in those slots are sorted.
    """

    def preview_feed(feed: FeedSpec) -> DataFrame:
        slot_start = clock.floor_to_interval("ts")
        feed_df = project(
            read_feed(spark, source, feed),
            SLOT_KEY,
            reading=_PRIMARY_VALUE_COLUMN[feed],
            slot=slot_start,
        )
        first_slots_df = top_n_per_key(
            feed_df.select("split", "slot").distinct(),
            ["split"],
            "slot",
            n_rows,
            "slot_no",
        )
        candidates_df = attach(feed_df, first_slots_df, ["split", "slot"], "left_semi")
        earliest_df = top_n_per_key(
            candidates_df,
            ["split"],
            "ts, area_id, reading NULLS LAST",
            n_rows,
            "row_no",
        )
        return extend(earliest_df, table_name=string(feed.name))

    previews_df = union_by_name(*run_concurrently(spark, preview_feed, GRID_FEEDS))
    return previews_df.select(
        "table_name", "split", "row_no", "area_id", "ts", "reading"
    )


def _aggregate_per_column(
    df: DataFrame, metrics_by_column: dict[str, dict[str, str]]
) -> DataFrame:
    """Compute all column metrics in one aggregation per series, then unpivot the small result to one row per column."""
    structs = (
        f"named_struct('column_name', {string(column)}, "
        + ", ".join(f"{string(metric)}, {sql}" for metric, sql in metrics.items())
        + ")"
        for column, metrics in metrics_by_column.items()
    )
    return summarize(df, SERIES_KEY, figures=f"array({', '.join(structs)})").selectExpr(
        *SERIES_KEY, "inline(figures)"
    )


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each raw value column per series: null and non-finite counts, range, mean and standard deviation."""

    def build_metrics(column: str) -> dict[str, str]:
        return {
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({column})",
            "n_non_finite": f"count({column}) - count({finite_or_null(column)})",
            "min_value": f"min({finite_or_null(column)})",
            "max_value": f"max({finite_or_null(column)})",
            "mean_value": f"avg({finite_or_null(column)})",
            "std_value": f"stddev_samp({finite_or_null(column)})",
        }

    profile_dfs = (
        _aggregate_per_column(
            read_raw(spark, source, feed),
            {name: build_metrics(name) for name in feed.values},
        )
        for feed in GRID_FEEDS
    )
    return union_by_name(*profile_dfs)


def imputation_report(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Report the number of imputed values and the fill value for each continuous feature and the label."""
    unimputed_df, _ = build_unimputed_features(read_inputs(spark, source), recipe)

    def build_metrics(column: str) -> dict[str, str]:
        return {
            "n_rows": "count(*)",
            "n_missing": f"count(*) - count({column})",
            "fill_value": f"avg({column})",
        }

    return _aggregate_per_column(
        unimputed_df,
        {
            name: build_metrics(quote_identifier(name))
            for name in continuous_column_names(unimputed_df)
        },
    )


def daily_input_coverage(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Count the slots each feed covers and the rows with misaligned timestamps, per series and local day."""
    inputs = read_inputs(spark, source)
    in_head = clock.in_head("ts", recipe.head_minutes, recipe.slot_minutes)
    flagged_df = union_by_name(
        extend(
            inputs.main.select(*SLOT_KEY).distinct(),
            on_slot=clock.is_interval_aligned("ts", recipe.slot_minutes),
        ),
        project(inputs.frequency, SLOT_KEY, head_value=f"va IS NOT NULL AND {in_head}"),
        project(
            inputs.indicator, SLOT_KEY, on_minute=clock.is_interval_aligned("ts", 1)
        ),
    )
    slots_df = summarize(
        floor_to_slot_start(flagged_df, recipe),
        SLOT_KEY,
        has_main="any(on_slot)",
        has_frequency="any(head_value)",
        main_off_raster="count_if(NOT on_slot)",
        indicator_minutes="count_if(on_minute)",
        indicator_off_raster="count_if(NOT on_minute)",
    )
    day_bounds = (
        clock.local_midnight(day, recipe.zone)
        for day in ("local_date", "local_date + 1")
    )
    return summarize(
        extend(slots_df, local_date=clock.local_date("ts", recipe.zone)),
        [*SERIES_KEY, "local_date"],
        expected_slots=f"CAST({clock.micros_between(*day_bounds)} div {recipe.slot_minutes * clock.MINUTE} AS INT)",
        main_slots="count_if(has_main)",
        main_off_raster="sum(main_off_raster)",
        frequency_slots="count_if(has_frequency)",
        matched_slots="count_if(has_main AND has_frequency)",
        indicator_minutes="sum(indicator_minutes)",
        indicator_off_raster="sum(indicator_off_raster)",
    )


def main_gaps(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Find gaps in each quarter-hour series, where row-based lags silently return older values than intended."""
    main_df = read_feed(spark, source, MAIN).select(*SLOT_KEY)
    slots_df = floor_to_slot_start(main_df, recipe).distinct()
    lagged_df = with_lookback_windows(
        slots_df,
        GroupSpec.measure(main_df, SERIES_KEY),
        ["ts"],
        {"previous": "lag(ts)"},
        reach=1,
    )
    gaps_df = project(
        lagged_df,
        SERIES_KEY,
        gap_start=clock.add_minutes("previous", recipe.slot_minutes),
        gap_end="ts",
    )
    missing_slots_expr = f"{clock.micros_between('gap_start', 'gap_end')} div {recipe.slot_minutes * clock.MINUTE}"
    return extend(
        gaps_df.filter("gap_start < gap_end"), missing_slots=missing_slots_expr
    )


def lag_availability_audit(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Count lagged values that come from the wrong timestamp or arrived after they were needed, per series and lag."""
    lagged_df = with_row_lags(
        *read_series(spark, source), ["ts", "received_at"], recipe.lags
    )
    variants = [
        {
            "lag_rows": lag,
            "source_ts": delayed("ts", index),
            "arrival": delayed("received_at", index),
        }
        for index, lag in enumerate(recipe.lags)
    ]
    return summarize(
        fan_out(lagged_df, SLOT_KEY, variants),
        [*SERIES_KEY, "lag_rows"],
        n_rows="count(*)",
        n_no_source="count_if(source_ts IS NULL)",
        n_shifted=f"count_if(source_ts != {clock.add_minutes('ts', f'-lag_rows * {recipe.slot_minutes}')})",
        n_not_arrived=f"count_if(arrival > {clock.add_minutes('ts', recipe.head_minutes)})",
    )


def train_test_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between training and test values per area and measure."""
    slots_df, area_groups = read_series(spark, source, [TRAIN, TEST], keys=AREA_KEY)
    values_df = slots_df.unpivot(
        list(SERIES_KEY), list(MEASURES), "measure", "value"
    ).filter("value IS NOT NULL")
    sample_groups = replace(
        area_groups.within("measure"), n_rows=area_groups.n_rows * len(MEASURES)
    )
    values_df = sample_groups.gather(values_df, _SAMPLE_CELLS)
    counts_df = summarize(
        values_df,
        [*sample_groups.keys, "value"],
        train=f"count_if(split = '{TRAIN}')",
        test=f"count_if(split = '{TEST}')",
    )
    running_sums = {"train_below": "train", "test_below": "test"}
    totals = {"n_train": "train", "n_test": "test"}
    return summarize(
        with_sums_and_totals(
            counts_df, sample_groups, ["value"], running_sums, totals
        ).filter("n_train > 0 AND n_test > 0"),
        [*sample_groups.keys, "n_train", "n_test"],
        mean_train="sum(train * value) / n_train",
        mean_test="sum(test * value) / n_test",
        distance="max(abs(train_below / n_train - test_below / n_test))",
    )
