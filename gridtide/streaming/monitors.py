"""Streaming monitors for grid frequency incidents and baseline forecast errors."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.aggregates import mae, mse
from gridtide.functions.clock import (
    MINUTE,
    add_minutes,
    floor_to_interval,
    interval_index,
)
from gridtide.functions.literals import double
from gridtide.functions.signals import nominal_deviation
from gridtide.models.baselines import with_persistence
from gridtide.models.datasets import ZERO_ERRORS
from gridtide.operators.frames import extend, project, union_by_name, summarize
from gridtide.operators.groups import (
    GroupSpec,
    with_lookback_windows,
    with_running_sums,
)
from gridtide.operators.lookup import attach
from gridtide.recipe import (
    LABEL,
    METER_KEY,
    SERIES_KEY,
    SLOT_KEY,
    DEFAULT_FEATURE_CONFIG,
    FeatureConfig,
)
from gridtide.reports.frequency import READING_TTL_MINUTES, SEVERE_THRESHOLD_HZ
from gridtide.sources.feeds import FREQUENCY, MAIN
from gridtide.sources.inputs import deduplicate_slots, labelled
from gridtide.sources.periods import TimeRanges
from gridtide.sources.store import TOMBSTONE_COLUMN, TableStore, TableSpec
from gridtide.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    consume_stream,
    read_stream,
)
from gridtide.workspace import materialize

SEVERE_BUCKETS = TableSpec("severe_pieces", clock="start_ts")
# Stored by end time, because a new reading can only affect incidents that end near or after its timestamp.
INCIDENTS = TableSpec("incidents", key=(*SERIES_KEY, "end_ts"), clock="end_ts")

LABELS = TableSpec("labels", key=SLOT_KEY, clock="ts")
ERROR_WINDOWS = TableSpec(
    "error_windows", key=(*SERIES_KEY, "window_start"), clock="window_start"
)

_WINDOW_MINUTES = 24 * 60
_SLIDE_MINUTES = 6 * 60


def _aggregate_severe_buckets(readings: DataFrame, recipe: FeatureConfig) -> DataFrame:
    """Aggregate severe readings per meter and time ``bucket``. A bucket is too short to contain two incidents."""
    severe_df = readings.filter(
        f"abs({nominal_deviation('va', recipe.nominal_hz)}) > {double(SEVERE_THRESHOLD_HZ)}"
    )
    return summarize(
        extend(severe_df, bucket=floor_to_interval("ts", READING_TTL_MINUTES)),
        [*METER_KEY, "bucket"],
        start_ts="min(ts)",
        end_ts="max(ts)",
        n_readings="count(*)",
        min_va="min(va)",
        max_va="max(va)",
    )


def _merge_buckets_into_incidents(meter_buckets: DataFrame) -> DataFrame:
    """Sessionize buckets into incidents. The window functions process one row per bucket, regardless of meter count."""
    bucket_key = [*SERIES_KEY, "bucket"]
    series_buckets = summarize(
        meter_buckets, bucket_key, first_ts="min(start_ts)", last_ts="max(end_ts)"
    )
    series_groups = GroupSpec.measure(series_buckets, SERIES_KEY)
    lagged_df = with_lookback_windows(
        series_buckets, series_groups, ["bucket"], {"previous": "lag(last_ts)"}, reach=1
    )
    start_flag_expr = (
        f"CAST(first_ts > {add_minutes('previous', READING_TTL_MINUTES)} AS INT)"
    )
    sessionized_df = with_running_sums(
        lagged_df, series_groups, ["bucket"], {"incident": start_flag_expr}
    )
    return summarize(
        meter_buckets.join(sessionized_df.select(*bucket_key, "incident"), bucket_key),
        [*SERIES_KEY, "incident"],
        start_ts="min(start_ts)",
        end_ts="max(end_ts)",
        n_readings="sum(n_readings)",
        n_meters="count(DISTINCT meter_id)",
        min_va="min(min_va)",
        max_va="max(max_va)",
    ).drop("incident")


def _filter_overlapping(
    df: DataFrame, reference_df: DataFrame, margin_minutes: int = 0
) -> DataFrame:
    """Return the rows that overlap the overall time range of ``reference_df`` for the same series."""
    lower_bound = add_minutes("min(start_ts)", -margin_minutes)
    upper_bound = add_minutes("max(end_ts)", margin_minutes)
    joined_df = attach(
        df,
        summarize(reference_df, SERIES_KEY, since=lower_bound, until=upper_bound),
        SERIES_KEY,
        "inner",
    )
    return joined_df.filter("end_ts >= since AND start_ts <= until").select(*df.columns)


def update_incidents(
    readings: DataFrame,
    store: TableStore,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> None:
    """Recompute the incidents that a batch may extend or merge, and write tombstones for superseded ones."""
    new_buckets = materialize(_aggregate_severe_buckets(readings, recipe))
    if not store.holds(INCIDENTS):
        store.append_all(
            {
                SEVERE_BUCKETS: new_buckets,
                INCIDENTS: _merge_buckets_into_incidents(new_buckets),
            }
        )
    elif not new_buckets.isEmpty():
        recent_df = store.read_during(
            INCIDENTS,
            TimeRanges.of(new_buckets, "start_ts")
            .widened(READING_TTL_MINUTES, 0)
            .onwards(),
        )
        stale_df = materialize(
            _filter_overlapping(recent_df, new_buckets, READING_TTL_MINUTES)
        )
        stored_buckets = _filter_overlapping(
            store.read_during(
                SEVERE_BUCKETS, TimeRanges.of(stale_df, "start_ts", "end_ts")
            ),
            stale_df,
        )
        rebuilt_df = materialize(
            _merge_buckets_into_incidents(union_by_name(new_buckets, stored_buckets))
        )
        superseded_df = stale_df.join(rebuilt_df, list(INCIDENTS.key), "left_anti")
        changes_df = union_by_name(
            extend(rebuilt_df, **{TOMBSTONE_COLUMN: "false"}),
            extend(superseded_df, **{TOMBSTONE_COLUMN: "true"}),
        )
        store.append_all({SEVERE_BUCKETS: new_buckets, INCIDENTS: changes_df})


def stream_frequency_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Group severe readings from all meters in a series into incidents. Late readings may extend or merge incidents."""
    store = TableStore(spark, output)
    consume_stream(
        read_stream(spark, source, FREQUENCY, trigger),
        store,
        partial(update_incidents, recipe=recipe),
        trigger,
    )
    return store.read(INCIDENTS)


def _assign_sliding_windows(df: DataFrame) -> DataFrame:
    return extend(
        df,
        window_start=f"window(ts, '{_WINDOW_MINUTES} minutes', '{_SLIDE_MINUTES} minutes').start",
    )


def _read_nearby_labels(
    labels: DataFrame, store: TableStore, margin_minutes: int
) -> DataFrame:
    """Read stored labels from the slide intervals within ``margin_minutes`` of a new label in the same series."""

    def slide_index(offset_minutes: int) -> str:
        return interval_index(
            add_minutes("ts", offset_minutes), _SLIDE_MINUTES * MINUTE
        )

    slides = project(
        labels,
        SERIES_KEY,
        slide=f"explode(sequence({slide_index(-margin_minutes)}, {slide_index(margin_minutes)}))",
    ).distinct()
    stored_df = store.read_during(
        LABELS, TimeRanges.of(labels).widened(margin_minutes, margin_minutes)
    )
    return attach(
        extend(stored_df, slide=slide_index(0)), slides, slides.columns, "left_semi"
    ).drop("slide")


def update_error_windows(
    arrivals: DataFrame,
    store: TableStore,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> None:
    """Store a batch's labels and recompute the windows that use them as a target or a persistence forecast."""
    lag_minutes = recipe.first_lag * recipe.slot_minutes
    labels = materialize(deduplicate_slots(labelled(arrivals).select(*SLOT_KEY, LABEL)))
    store.append(LABELS, labels)
    nearby_labels = _read_nearby_labels(labels, store, _WINDOW_MINUTES + lag_minutes)
    window_metrics = summarize(
        _assign_sliding_windows(with_persistence(nearby_labels, recipe)),
        ERROR_WINDOWS.key,
        n_rows="count(*)",
        **ZERO_ERRORS,
        persistence_mse=mse("persistence"),
        persistence_mae=mae("persistence"),
    )
    targets = project(
        labels, SERIES_KEY, ts=f"explode(array(ts, {add_minutes('ts', lag_minutes)}))"
    )
    affected_windows = (
        _assign_sliding_windows(targets).select(*ERROR_WINDOWS.key).distinct()
    )
    store.append(
        ERROR_WINDOWS, window_metrics.join(affected_windows, list(ERROR_WINDOWS.key))
    )


def stream_error_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Track the errors of the zero and persistence baselines over a 24-hour window that slides every six hours."""
    store = TableStore(spark, output)
    consume_stream(
        read_stream(spark, source, MAIN, trigger),
        store,
        partial(update_error_windows, recipe=recipe),
        trigger,
    )
    return store.read(ERROR_WINDOWS)
