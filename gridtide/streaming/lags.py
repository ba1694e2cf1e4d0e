"""Streaming lag features and predictions, recomputed when late-arriving rows are inserted into a series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.clock import DAY, MINUTE, floor_to_interval
from gridtide.functions.literals import string
from gridtide.jobs.revisions import LAGS
from gridtide.models import boosting
from gridtide.models.boosting import TreeSettings
from gridtide.operators.frames import extend, union_by_name, summarize
from gridtide.operators.groups import GroupSpec
from gridtide.operators.lookup import attach
from gridtide.plans.quarter_hours import (
    combine_wind,
    lag_real_time_columns,
    build_lag_table,
    with_affected_flag,
)
from gridtide.recipe import (
    LABEL,
    SERIES_KEY,
    SLOT_KEY,
    DEFAULT_FEATURE_CONFIG,
    TEST,
    TRAIN,
    FeatureConfig,
)
from gridtide.sources.feeds import MAIN
from gridtide.sources.inputs import deduplicate_slots, labelled, read_series
from gridtide.sources.periods import TimeRanges
from gridtide.sources.store import TableStore, TableSpec
from gridtide.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    consume_stream,
    read_stream,
)
from gridtide.workspace import materialize

ROWS = TableSpec("rows", clock="ts")
DAY_COUNTS = TableSpec("day_counts")
LIVE_PREDICTIONS = TableSpec("predictions", key=SLOT_KEY, clock="ts")

# Every micro-batch reads all daily counts, so compact them after this many appends.
COMPACTION_BATCHES = 6

_DAY_MINUTES = DAY // MINUTE
_DAY_KEY = (*SERIES_KEY, "day")


def _with_day(df: DataFrame) -> DataFrame:
    return extend(df, day=floor_to_interval("ts", _DAY_MINUTES))


def _read_neighbouring_rows(
    store: TableStore, new_day_counts: DataFrame, reach: int
) -> DataFrame:
    """Read stored rows for the days with new data, plus enough days to cover ``reach`` rows on either side.

    Lags are row-based, so adjacent rows can be arbitrarily far apart in time. Daily row counts determine how far to read.
    """
    counts = union_by_name(
        store.read(DAY_COUNTS), extend(new_day_counts, touched="true")
    )
    day_counts = summarize(counts, _DAY_KEY, n="sum(n)", touched="any(touched)")
    asc_window, desc_window = (
        f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY day {order})"
        for order in ("ASC", "DESC")
    )
    required_days = extend(
        extend(day_counts, through=f"sum(n) {asc_window}"),
        follows=f"through - n < max(IF(touched, through, NULL)) {asc_window} + {reach}",
        precedes=f"through > min(IF(touched, through - n, NULL)) {desc_window} - {reach}",
    )
    required_days = materialize(
        required_days.filter("follows OR precedes").select(*_DAY_KEY)
    )
    stored_df = store.read_during(
        ROWS, TimeRanges.of(required_days, "day").widened(0, _DAY_MINUTES)
    )
    return attach(_with_day(stored_df), required_days, _DAY_KEY, "left_semi").drop(
        "day"
    )


def ingest_rows(
    batch_df: DataFrame,
    store: TableStore,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Append new quarter-hour rows to the store and return the lag rows that they add or update."""
    new_df = materialize(combine_wind(deduplicate_slots(batch_df.drop("received_at"))))
    if store.holds(ROWS):
        new_df = materialize(
            new_df.join(
                store.matching(ROWS, new_df, SLOT_KEY), list(SLOT_KEY), "left_anti"
            )
        )
    new_day_counts = summarize(_with_day(new_df), _DAY_KEY, n="count(*)")
    context_df = extend(new_df, is_new="true")
    if store.holds(ROWS):
        context_df = union_by_name(
            context_df, _read_neighbouring_rows(store, new_day_counts, max(recipe.lags))
        )
    store.append_all({ROWS: new_df, DAY_COUNTS: new_day_counts})
    store.compact(
        DAY_COUNTS,
        COMPACTION_BATCHES,
        lambda counts: summarize(counts, _DAY_KEY, n="sum(n)"),
    )

    series_groups = GroupSpec.measure(context_df, SERIES_KEY)
    flagged_df = with_affected_flag(context_df, series_groups, "is_new", recipe)
    return (
        lag_real_time_columns(flagged_df, series_groups, recipe)
        .filter("affected")
        .drop("is_new", "affected")
    )


def stream_lag_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Incrementally update the lag table from quarter-hour rows, which may arrive out of order."""

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        store.append(LAGS, ingest_rows(batch_df, store, recipe))

    store = TableStore(spark, output)
    consume_stream(
        read_stream(spark, source, MAIN, trigger), store, process_batch, trigger
    )
    return store.read(LAGS)


def stream_scoring(
    spark: SparkSession,
    source: str,
    output: str,
    trees: TreeSettings,
    trigger: TriggerConfig = AVAILABLE_NOW,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Score incoming test rows on their lag features, and rescore them when late data changes those features.

    The first run fits and saves the model. The result includes both streaming and batch predictions for comparison.
    """
    store = TableStore(spark, output)
    if not store.holds(boosting.MODEL):
        train_df = materialize(
            labelled(build_lag_table(*read_series(spark, source, [TRAIN]), recipe))
        )
        boosting.save_model(boosting.fit_boosted_trees(train_df, trees), store, recipe)
    model = boosting.load_model(store, recipe)

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        scored_df = boosting.predict(model, ingest_rows(batch_df, store, recipe))
        store.append(LIVE_PREDICTIONS, scored_df.select(*SLOT_KEY, LABEL, "prediction"))

    consume_stream(
        read_stream(spark, source, MAIN, trigger).filter(f"split = {string(TEST)}"),
        store,
        process_batch,
        trigger,
    )
    batch_predictions = boosting.predict(
        model,
        build_lag_table(*read_series(spark, source, [TEST]), recipe),
        "batch_prediction",
    )
    comparison_df = store.read(LIVE_PREDICTIONS).join(
        batch_predictions.select(*SLOT_KEY, "batch_prediction"), list(SLOT_KEY), "left"
    )
    return comparison_df.drop("split")
