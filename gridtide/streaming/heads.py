"""Streaming aggregates over each slot's head (its first minutes), computed from the high-resolution feeds."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.clock import add_minutes, floor_to_interval, local_date
from gridtide.functions.literals import string
from gridtide.operators.frames import extend, project, union_by_name, summarize
from gridtide.operators.grids import coverage, explode_days
from gridtide.operators.groups import GroupSpec
from gridtide.operators.lookup import LookupTable, attach
from gridtide.plans import frequency, indicator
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
from gridtide.sources.feeds import FREQUENCY, INDICATOR, MAIN
from gridtide.sources.inputs import read_feed
from gridtide.sources.store import TableStore, TableSpec
from gridtide.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    consume_stream,
    read_stream,
)
from gridtide.workspace import materialize

FROZEN_PROFILE = TableSpec("minute_means")
HEAD_COUNTS = TableSpec("head_value_counts", clock="ts")
FREQUENCY_FEATURES = TableSpec("frequency_features", key=SLOT_KEY, clock="ts")

ON_TIME_SLOTS = TableSpec("on_time_slots", key=SLOT_KEY, clock="ts")
LATE_READINGS = TableSpec("late_readings")

COVERAGE = TableSpec("coverage", key=SERIES_KEY)
INDICATOR_SUMS = TableSpec("indicator_sums", clock="ts")
INDICATOR_FEATURES = TableSpec("indicator_features", key=SLOT_KEY, clock="ts")

JOINED_SLOTS = TableSpec("joined_slots", key=SLOT_KEY, clock="ts")


def update_frequency_features(
    readings: DataFrame,
    store: TableStore,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> None:
    """Append a batch's value counts and recompute exact features for the affected slots from all their counts."""
    batch_counts_df = materialize(
        frequency.head_value_counts(
            readings, LookupTable.stored(store.read(FROZEN_PROFILE)), recipe
        )
    )
    all_counts_df = batch_counts_df.unionByName(
        store.matching(HEAD_COUNTS, batch_counts_df, SLOT_KEY)
    )
    features_df = frequency.compute_head_features(
        all_counts_df, GroupSpec.measure(all_counts_df, SLOT_KEY), recipe
    )
    store.append_all({HEAD_COUNTS: batch_counts_df, FREQUENCY_FEATURES: features_df})


def stream_frequency_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Incrementally update the test split's frequency features, scaled by a training profile frozen on the first run."""
    store = TableStore(spark, output)
    if not store.holds(FROZEN_PROFILE):
        train_df = read_feed(spark, source, FREQUENCY, [TRAIN])
        store.replace(
            FROZEN_PROFILE, frequency.minute_profile(train_df, AREA_KEY, recipe)
        )
    stream_df = read_stream(spark, source, FREQUENCY, trigger).filter(
        f"split = {string(TEST)}"
    )
    consume_stream(
        stream_df, store, partial(update_frequency_features, recipe=recipe), trigger
    )
    return store.read(FREQUENCY_FEATURES).drop("split")


def update_on_time_slots(
    readings: DataFrame,
    store: TableStore,
    grace_minutes: int,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> None:
    """Merge a batch into each slot's count, mean and sum of squares, and write late readings to a separate table."""
    deadline_expr = add_minutes(
        floor_to_interval("ts", recipe.slot_minutes),
        recipe.head_minutes + grace_minutes,
    )
    head_readings_df = extend(
        frequency.filter_head_rows(readings, recipe).filter("va IS NOT NULL"),
        late=f"received_at > {deadline_expr}",
    )
    stats_df = summarize(
        frequency.floor_to_slot_start(
            frequency.with_deviation(head_readings_df, recipe), recipe
        ),
        SLOT_KEY,
        n_on_time="count_if(NOT late)",
        n_late="count_if(late)",
        mean="avg(deviation) FILTER (WHERE NOT late)",
        squares="count_if(NOT late) * var_pop(deviation) FILTER (WHERE NOT late)",
    )
    if store.holds(ON_TIME_SLOTS):
        stats_df = materialize(stats_df)
        partial_stats_df = stats_df.unionByName(
            store.matching(ON_TIME_SLOTS, stats_df, SLOT_KEY)
        )
        # A slot has at most two partial aggregates, so the difference between their means is max - min.
        between_group_squares_expr = "try_divide(pow(max(mean) - min(mean), 2) * min(n_on_time) * max(n_on_time), sum(n_on_time))"
        stats_df = summarize(
            partial_stats_df,
            SLOT_KEY,
            n_on_time="sum(n_on_time)",
            n_late="sum(n_late)",
            mean="try_divide(sum(n_on_time * mean), sum(n_on_time))",
            squares=f"sum(squares) + {between_group_squares_expr}",
        )
    store.append_all(
        {
            ON_TIME_SLOTS: stats_df,
            LATE_READINGS: head_readings_df.filter("late").drop("late"),
        }
    )


def stream_frequency_on_time(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    grace_minutes: int = 1,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Aggregate each head window's readings received no later than ``grace_minutes`` after the window ends."""
    store = TableStore(spark, output)
    process_batch = partial(
        update_on_time_slots, grace_minutes=grace_minutes, recipe=recipe
    )
    consume_stream(
        read_stream(spark, source, FREQUENCY, trigger), store, process_batch, trigger
    )
    return project(
        store.read(ON_TIME_SLOTS),
        [*SLOT_KEY, "n_on_time", "n_late"],
        mean_deviation="mean",
        std_deviation="sqrt(try_divide(squares, n_on_time - 1))",
    )


def update_indicator_features(
    readings: DataFrame,
    store: TableStore,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> None:
    """Upsert indicator features for the slots with readings in the batch and for all slots of newly covered days."""
    batch_coverage_df = coverage(readings, SERIES_KEY, recipe.zone)
    stored_coverage_df = (
        store.read(COVERAGE) if store.holds(COVERAGE) else batch_coverage_df.limit(0)
    )
    joined_df = batch_coverage_df.join(
        project(
            stored_coverage_df, SERIES_KEY, was_first="first_day", was_last="last_day"
        ),
        list(SERIES_KEY),
        "left",
    )
    merged_coverage_df = materialize(
        extend(
            joined_df,
            first_day="least(first_day, was_first)",
            last_day="greatest(last_day, was_last)",
        )
    )
    new_days_df = explode_days(merged_coverage_df).filter(
        "NOT coalesce(day BETWEEN was_first AND was_last, false)"
    )

    batch_sums_df = materialize(
        summarize(
            indicator.select_head_readings(readings, recipe),
            SLOT_KEY,
            indicator="sum(indicator)",
        )
    )
    # A reading at the midnight ending the covered range is stored, but has no slot until a later reading covers that day.
    affected_slots_df = attach(batch_sums_df, merged_coverage_df, SERIES_KEY).filter(
        f"{local_date('ts', recipe.zone)} <= last_day"
    )
    slots_df = union_by_name(
        indicator.build_slot_grid(new_days_df, recipe),
        affected_slots_df.select(*SLOT_KEY),
    )
    all_sums_df = union_by_name(
        batch_sums_df, store.matching(INDICATOR_SUMS, slots_df, SLOT_KEY)
    )
    changed_coverage_df = merged_coverage_df.filter(
        "NOT (first_day <=> was_first AND last_day <=> was_last)"
    )
    store.append_all(
        {
            COVERAGE: changed_coverage_df.select(*batch_coverage_df.columns),
            INDICATOR_SUMS: batch_sums_df,
            INDICATOR_FEATURES: indicator.compute_head_means(
                slots_df, all_sums_df, recipe
            ),
        }
    )


def stream_indicator_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Incrementally update the per-slot indicator from the sparse feed, zero-filling slots with no readings."""
    store = TableStore(spark, output)
    process_batch = partial(update_indicator_features, recipe=recipe)
    consume_stream(
        read_stream(spark, source, INDICATOR, trigger), store, process_batch, trigger
    )
    return store.read(INDICATOR_FEATURES)


def _aggregate_contributions(contributions: DataFrame) -> DataFrame:
    sum_exprs = {
        name: f"sum({name})" for name in ("n_frequency", "deviation", "indicator")
    }
    return summarize(
        contributions,
        SLOT_KEY,
        has_main="any(has_main)",
        **{LABEL: f"max({LABEL})"},
        **sum_exprs,
    )


def _update_joined_slots(contributions: DataFrame, store: TableStore) -> None:
    slots_df = _aggregate_contributions(contributions)
    if store.holds(JOINED_SLOTS):
        slots_df = materialize(slots_df)
        slots_df = _aggregate_contributions(
            slots_df.unionByName(store.matching(JOINED_SLOTS, slots_df, SLOT_KEY))
        )
    store.append(JOINED_SLOTS, slots_df)


def stream_slot_join(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Join the three streaming feeds into one labelled row per slot, regardless of arrival order.

    Each feed is aggregated into the slot's stored row, so raw readings are never buffered as join state.
    """
    readings = frequency.filter_head_rows(
        read_stream(spark, source, FREQUENCY, trigger), recipe
    ).filter("va IS NOT NULL")
    deviations_df = frequency.floor_to_slot_start(
        frequency.with_deviation(readings, recipe), recipe
    )
    contributions = union_by_name(
        project(
            read_stream(spark, source, MAIN, trigger),
            [*SLOT_KEY, LABEL],
            has_main="true",
        ),
        project(deviations_df, [*SLOT_KEY, "deviation"], n_frequency="1L"),
        indicator.select_head_readings(
            read_stream(spark, source, INDICATOR, trigger), recipe
        ),
    )
    store = TableStore(spark, output)
    consume_stream(contributions, store, _update_joined_slots, trigger)
    return project(
        store.read(JOINED_SLOTS).filter("has_main"),
        [*SLOT_KEY, LABEL],
        n_frequency="coalesce(n_frequency, 0)",
        mean_deviation="deviation / n_frequency",
        indicator=indicator.head_mean_sql("indicator", recipe),
    )
