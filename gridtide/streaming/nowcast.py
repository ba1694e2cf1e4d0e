"""Point-in-time nowcasts: one final prediction per slot, using only data received by the end of its head window.

The batch feature table may look ahead, but a nowcast must not. Lags are therefore time-based and respect arrival
times and revisions, late head readings are excluded, the wind forecast is the latest one received, and all
means are frozen at training time. Training features are built the same way.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.clock import (
    MINUTE,
    add_minutes,
    floor_to_interval,
    is_interval_aligned,
    interval_index,
)
from gridtide.functions.literals import string
from gridtide.jobs.features import load_statistics, save_statistics
from gridtide.models import boosting
from gridtide.models.boosting import TreeSettings
from gridtide.operators.frames import extend, project, spread, union_by_name, summarize
from gridtide.operators.groups import GroupSpec
from gridtide.operators.lookup import LookupTable, join_on_key
from gridtide.plans import frequency, history, indicator, quarter_hours
from gridtide.plans.features import FeatureStatistics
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
    REVISIONS,
    FeedSpec,
)
from gridtide.sources.inputs import labelled, read_feed
from gridtide.sources.periods import TimeRanges
from gridtide.sources.store import TableStore, TableSpec
from gridtide.streaming.heads import HEAD_COUNTS, INDICATOR_SUMS
from gridtide.streaming.runner import consume_stream, read_stream
from gridtide.workspace import materialize

VERSIONS = TableSpec("versions", clock="ts")
# First and last slot index per area, for slots with feed data and slots with a prediction, respectively.
REPORTED_SLOTS = TableSpec("reported_slots")
ISSUED_SLOTS = TableSpec("issued_slots")
NOWCASTS = TableSpec("nowcasts", clock="ts")


def _union_feeds(read_fn: Callable[[FeedSpec], DataFrame], split: str) -> DataFrame:
    """Union all four feeds for a split, adding the ``feed`` name and ``arrived`` timestamp to each row."""
    feed_dfs = (
        extend(read_fn(feed).select(*feed.types), feed=string(feed.name))
        for feed in (*GRID_FEEDS, REVISIONS)
    )
    return extend(
        union_by_name(*feed_dfs), arrived="coalesce(received_at, issued_at)"
    ).filter(f"split = {string(split)}")


def _select_feed_rows(events: DataFrame, feed: FeedSpec) -> DataFrame:
    return events.filter(f"feed = {string(feed.name)}").select(*feed.types)


@dataclass(frozen=True)
class _SlotAggregates:
    """Per-slot row versions and partial aggregates that can be unioned across batches."""

    versions: DataFrame
    head_counts: DataFrame
    indicator_sums: DataFrame

    @classmethod
    def of(
        cls, events: DataFrame, minute_means: DataFrame, recipe: FeatureConfig
    ) -> _SlotAggregates:
        cutoff_expr = add_minutes(
            floor_to_interval("ts", recipe.slot_minutes), recipe.head_minutes
        )
        on_time_events = events.filter(f"arrived <= {cutoff_expr}")
        versions = history.union_versions(
            _select_feed_rows(events, MAIN), _select_feed_rows(events, REVISIONS)
        )
        indicator_readings = indicator.select_head_readings(
            _select_feed_rows(on_time_events, INDICATOR), recipe
        )
        return cls(
            quarter_hours.combine_wind(versions).filter(
                is_interval_aligned("ts", recipe.slot_minutes)
            ),
            frequency.head_value_counts(
                _select_feed_rows(on_time_events, FREQUENCY),
                LookupTable.stored(minute_means),
                recipe,
            ),
            summarize(indicator_readings, SLOT_KEY, indicator="sum(indicator)"),
        )

    def aligned(self, slots: DataFrame, recipe: FeatureConfig) -> DataFrame:
        """Join unscaled features onto ``slots``. Features are null where no data arrived by the cutoff."""
        forecast_cols = quarter_hours.lag_names(["forecast_wind"], recipe)
        lags = history.compute_point_in_time_lags(
            self.versions, [*quarter_hours.REAL_TIME_COLUMNS, "forecast_wind"], recipe
        )
        head_features = frequency.compute_head_features(
            self.head_counts, GroupSpec.measure(self.head_counts, SLOT_KEY), recipe
        )
        indicator_totals = summarize(
            self.indicator_sums, SLOT_KEY, indicator="sum(indicator)"
        )
        return extend(
            join_on_key(slots, [lags, head_features, indicator_totals], SLOT_KEY),
            forecast_wind=f"coalesce({', '.join(forecast_cols)})",
            indicator=indicator.head_mean_sql("indicator", recipe),
        ).drop(*forecast_cols)


def _train(
    events: DataFrame, store: TableStore, trees: TreeSettings, recipe: FeatureConfig
) -> None:
    minute_means = materialize(
        frequency.minute_profile(_select_feed_rows(events, FREQUENCY), AREA_KEY, recipe)
    )
    aggregates = _SlotAggregates.of(events, minute_means, recipe)
    # Group sizes are measured before the counts are used, so materialize them to avoid a second scan of all readings.
    aggregates = replace(aggregates, head_counts=materialize(aggregates.head_counts))
    labels = labelled(
        history.get_current_versions(
            aggregates.versions.select(*SLOT_KEY, *history.VERSION_ORDER, LABEL)
        )
    )
    unscaled_df = materialize(
        aggregates.aligned(labels.select(*SLOT_KEY, LABEL), recipe)
    )
    with store.commit():
        save_statistics(FeatureStatistics.fit(unscaled_df, minute_means, recipe), store)
        features_df = materialize(load_statistics(store).apply(unscaled_df, recipe))
        boosting.save_model(
            boosting.fit_boosted_trees(features_df, trees), store, recipe
        )


def _ingest_batch(events: DataFrame, store: TableStore, recipe: FeatureConfig) -> None:
    """Append a batch's slot aggregates and extend each area's range of reported slots."""
    aggregates = _SlotAggregates.of(events, load_statistics(store).minute_means, recipe)
    slot_index = interval_index("ts", recipe.slot_minutes * MINUTE)
    reported_ranges = project(
        events.filter(f"feed != {string(REVISIONS.name)}"),
        SERIES_KEY,
        first_slot=slot_index,
        last_slot=slot_index,
    )
    if store.holds(REPORTED_SLOTS):
        reported_ranges = union_by_name(reported_ranges, store.read(REPORTED_SLOTS))
    store.append_all(
        {
            VERSIONS: aggregates.versions,
            HEAD_COUNTS: aggregates.head_counts,
            INDICATOR_SUMS: aggregates.indicator_sums,
        }
    )
    store.replace(
        REPORTED_SLOTS,
        summarize(
            reported_ranges,
            SERIES_KEY,
            first_slot="min(first_slot)",
            last_slot="max(last_slot)",
        ),
    )


def _issue_due_slots(
    store: TableStore, now: datetime, silent_slots: int, recipe: FeatureConfig
) -> DataFrame:
    """Extend each area's issued range to cover all due slots and return the newly added slots."""

    def sequence_or_empty(first: str, last: str) -> str:
        return f"IF({first} <= {last}, sequence({first}, {last}), array())"

    slot_micros = recipe.slot_minutes * MINUTE
    last_due_slot = (
        _to_epoch_micros(now) - recipe.head_minutes * MINUTE - 1
    ) // slot_micros
    due_ranges = extend(
        store.read(REPORTED_SLOTS),
        last_slot=f"least(last_slot + {silent_slots}, {last_due_slot}L)",
    )
    issued_ranges = (
        store.read(ISSUED_SLOTS) if store.holds(ISSUED_SLOTS) else due_ranges.limit(0)
    )
    ranges = due_ranges.join(
        project(
            issued_ranges, SERIES_KEY, was_first="first_slot", was_last="last_slot"
        ),
        list(SERIES_KEY),
        "left",
    )
    ranges = extend(ranges, last_slot="greatest(last_slot, was_last)").filter(
        "first_slot <= last_slot"
    )
    store.replace(ISSUED_SLOTS, ranges.select(*due_ranges.columns))
    earlier = sequence_or_empty("first_slot", "coalesce(was_first - 1, last_slot)")
    later = sequence_or_empty("was_last + 1", "last_slot")
    new_slots = project(ranges, SERIES_KEY, slot=f"explode(concat({earlier}, {later}))")
    return materialize(
        spread(
            project(
                new_slots, SERIES_KEY, ts=f"timestamp_micros(slot * {slot_micros}L)"
            ),
            SLOT_KEY,
        )
    )


def _predict(
    slots: DataFrame, store: TableStore, model: PipelineModel, recipe: FeatureConfig
) -> DataFrame:
    time_ranges = TimeRanges.of(slots)
    aggregates = _SlotAggregates(
        store.read_during(
            VERSIONS, time_ranges.widened(max(recipe.lags) * recipe.slot_minutes, 0)
        ),
        store.read_during(HEAD_COUNTS, time_ranges),
        store.read_during(INDICATOR_SUMS, time_ranges),
    )
    unscaled_df = aggregates.aligned(
        extend(slots, **{LABEL: "CAST(NULL AS DOUBLE)"}), recipe
    )
    scored_df = boosting.predict(
        model, load_statistics(store).apply(unscaled_df, recipe)
    )
    return project(
        scored_df,
        SLOT_KEY,
        due_at=add_minutes("ts", recipe.head_minutes),
        prediction="prediction",
    )


def _to_epoch_micros(timestamp: datetime) -> int:
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} needs a time zone")
    return (timestamp - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def _trigger_times(
    spark: SparkSession, interval: str | None, until: datetime | None
) -> Iterator[datetime]:
    """Yield the current time once, or every ``interval`` if set. Once ``until`` is reached, yield it and stop."""
    while True:
        now = datetime.now(UTC)
        if until and _to_epoch_micros(until) <= _to_epoch_micros(now):
            yield until
            return
        yield now
        if interval is None:
            return
        poll_interval = spark.sql(f"SELECT INTERVAL {string(interval)}").first()[0]
        time.sleep(max((now + poll_interval - datetime.now(UTC)).total_seconds(), 0))


def live_nowcast(
    spark: SparkSession,
    source: str,
    output: str,
    trees: TreeSettings,
    interval: str | None = None,
    until: datetime | None = None,
    train_until: datetime | None = None,
    silent_slots: int = 96,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Stream the test split's feeds and revisions, and issue one immutable prediction per slot.

    Each trigger ingests all available files, then predicts every slot that is due by wall-clock time, even if no data
    arrived. Missing features are imputed with the frozen training means. An area's predictions start at its first
    row and pause ``silent_slots`` slots after its last. The gap is backfilled if the area resumes reporting.

    Only rows that arrived on time are used, so replaying history gives the same predictions as a live run. ``until``
    caps the trigger time, which a replay needs if later files have yet to arrive. The first run trains on all
    training data received by the trigger time, or by ``train_until`` if set.
    """
    store, model = TableStore(spark, output), None
    events = _union_feeds(lambda feed: read_stream(spark, source, feed), TEST)
    for now in _trigger_times(spark, interval, until):
        if not store.holds(boosting.MODEL):
            train_events = _union_feeds(
                lambda feed: read_feed(spark, source, feed), TRAIN
            )
            _train(
                train_events.filter(
                    f"arrived <= timestamp_micros({_to_epoch_micros(train_until or now)})"
                ),
                store,
                trees,
                recipe,
            )
        model = model or boosting.load_model(store, recipe)
        consume_stream(events, store, partial(_ingest_batch, recipe=recipe))
        if store.holds(REPORTED_SLOTS):
            with store.commit():
                slots = _issue_due_slots(store, now, silent_slots, recipe)
                if not (slots.isEmpty() and store.holds(NOWCASTS)):
                    store.append(NOWCASTS, _predict(slots, store, model, recipe))
    return store.read(NOWCASTS).drop("split")
