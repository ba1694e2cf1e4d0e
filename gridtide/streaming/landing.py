"""Streaming ingestion of the raw feeds into landing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridtide.functions.clock import floor_to_interval, local_date
from gridtide.jobs.ingest import FILE_MANIFEST, LINES, ingest
from gridtide.jobs.revisions import CURRENT_MAIN, merge_revisions, insert_original_rows
from gridtide.operators.frames import (
    extend,
    top_n_per_key,
    project,
    union_by_name,
    summarize,
)
from gridtide.operators.groups import RANGE, GroupSpec, repartition_by_range
from gridtide.operators.lookup import attach
from gridtide.plans.frequency import METER_HOUR_KEY, measure_meter_hour_groups
from gridtide.recipe import (
    LABEL,
    METER_KEY,
    SERIES_KEY,
    SLOT_KEY,
    DEFAULT_FEATURE_CONFIG,
    FeatureConfig,
)
from gridtide.sources.feeds import DELIVERIES, FREQUENCY, MAIN, REVISIONS
from gridtide.sources.inputs import read_feed, read_labels
from gridtide.sources.periods import TimeRanges
from gridtide.sources.store import TableStore, TableSpec
from gridtide.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    consume_stream,
    read_stream,
)
from gridtide.workspace import materialize

READINGS = TableSpec("readings", folders=("local_date",), order=(*METER_KEY, "ts"))
SEEN_REVISIONS = TableSpec("seen_revisions", key=(*SLOT_KEY, "revision_id"))

_READING_KEY = (*METER_KEY, "ts", "va")
_TIMESTAMP_KEY = (*READINGS.folders, *READINGS.order)
_HOUR_KEY = (*READINGS.folders, *METER_HOUR_KEY)


def stream_csv_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest CSV deliveries into typed tables, quarantine bad records, and return a summary per file name and series."""
    store = TableStore(spark, output)
    consume_stream(
        read_stream(spark, source, DELIVERIES, trigger), store, ingest, trigger
    )
    group_key = ["file_name", *SERIES_KEY]
    file_stats = summarize(
        store.read(FILE_MANIFEST).filter("status != 'ignored'"),
        group_key,
        n_files="count(*)",
        n_rejected="count_if(status = 'rejected')",
        good_lines="sum(good_lines)",
        bad_lines="sum(bad_lines)",
    )
    line_dfs = (
        project(store.read(table), SLOT_KEY, file_name=f"'{feed.name}.csv'")
        for feed, table in LINES.items()
    )
    timestamp_stats = summarize(
        union_by_name(*line_dfs),
        group_key,
        n_instants="count(DISTINCT ts)",
        last_ts="max(ts)",
    )
    return file_stats.join(timestamp_stats, group_key, "left").fillna(0, ["n_instants"])


def append_new_readings(
    batch_df: DataFrame, store: TableStore, time_zone: str = DEFAULT_FEATURE_CONFIG.zone
) -> GroupSpec:
    """Append readings that are not already stored. A different value at the same timestamp counts as a new reading.

    The first pass counts the batch's rows to choose range partitions for its days. The second sorts it in table
    order, so deduplication and the write share one sort. Deduplication runs first only when duplicates could
    overload a task. Returns the batch's meter-hour group statistics.
    """
    new_df = project(
        batch_df, [*_READING_KEY, "received_at"], local_date=local_date("ts", time_zone)
    )
    hour_groups = measure_meter_hour_groups(new_df, READINGS.folders)
    dedup_key = [*_TIMESTAMP_KEY, "va"]
    if not hour_groups.oversized:
        new_df = repartition_by_range(
            new_df, _HOUR_KEY, hour_groups.n_rows, hour_groups.sections
        )
        dedup_key.append(RANGE)
    new_df = top_n_per_key(
        new_df, dedup_key, "received_at NULLS LAST", 1, "_copy"
    ).drop("_copy", RANGE)
    if store.holds(READINGS):
        new_df = materialize(new_df)
        dates = set(
            new_df.selectExpr("collect_set(CAST(local_date AS STRING))").first()[0]
        )
        stored_df = store.read(
            READINGS, lambda partition: partition["local_date"] in dates
        ).filter(TimeRanges.of(new_df).contain("ts"))
        # Filter to the batch's slots first to keep unrelated series out of the shuffle.
        slots = project(new_df, SERIES_KEY, slot=floor_to_interval("ts")).distinct()
        candidates_df = attach(
            extend(stored_df, slot=floor_to_interval("ts")),
            slots,
            slots.columns,
            "left_semi",
        )
        join_condition = " AND ".join(
            f"new.{name} <=> stored.{name}" for name in _READING_KEY
        )
        new_df = new_df.alias("new").join(
            candidates_df.alias("stored"), expr(join_condition), "left_anti"
        )
    store.append(
        READINGS, new_df, gathered=not (hour_groups.oversized or store.holds(READINGS))
    )
    return hour_groups


def _compute_daily_totals(
    readings: DataFrame, hour_groups: GroupSpec | None = None
) -> DataFrame:
    """Aggregate readings per meter and day. Range partitioning in table order compresses well and avoids a hash table.

    Pass ``hour_groups`` measured on a superset of the readings to skip the counting pass, unless a group is oversized.
    """
    if hour_groups is None or hour_groups.oversized:
        hour_groups = measure_meter_hour_groups(readings, READINGS.folders)
    distinct_ts_expr = "count(DISTINCT ts)"
    if not hour_groups.oversized:
        partitioned_df = repartition_by_range(
            readings, _HOUR_KEY, hour_groups.n_rows, hour_groups.sections
        )
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(_TIMESTAMP_KEY)}, {RANGE} ORDER BY va)"
        readings = extend(partitioned_df, place=row_number_expr)
        distinct_ts_expr = "count_if(place = 1)"
    aggregations = {
        "n_rows": "count(*)",
        "n_instants": distinct_ts_expr,
        "n_values": "count(va)",
        "mean_va": "avg(va)",
    }
    return summarize(readings, [*METER_KEY, "local_date"], **aggregations)


def stream_frequency_landing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Deduplicate the frequency feed into a date-partitioned table and return a summary per meter and day."""
    store, cached_hour_groups = TableStore(spark, output), None

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        nonlocal cached_hour_groups
        is_first_batch = not store.holds(READINGS)
        hour_groups = append_new_readings(batch_df, store, recipe.zone)
        # A batch's group statistics are valid for the table only while it contains no other batch.
        cached_hour_groups = hour_groups if is_first_batch else None

    consume_stream(
        read_stream(spark, source, FREQUENCY, trigger), store, process_batch, trigger
    )
    return _compute_daily_totals(store.read(READINGS), cached_hour_groups)


def _apply_revisions(revisions: DataFrame, store: TableStore) -> None:
    merge_revisions(revisions, store)
    store.append(SEEN_REVISIONS, revisions.select(*SEEN_REVISIONS.key).distinct())


def stream_revision_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert revisions into a stored copy of the quarter-hour table and return the change in each revised label."""
    store = TableStore(spark, output)
    insert_original_rows(read_feed(spark, source, MAIN), store)
    consume_stream(
        read_stream(spark, source, REVISIONS, trigger), store, _apply_revisions, trigger
    )
    revised_df = (
        store.read(CURRENT_MAIN)
        .join(
            summarize(store.read(SEEN_REVISIONS), SLOT_KEY, n_revisions="count(*)"),
            list(SLOT_KEY),
        )
        .join(
            read_labels(spark, source).withColumnRenamed(LABEL, "original"),
            list(SLOT_KEY),
            "left",
        )
    )
    columns = [*SLOT_KEY, "revision_id", "withdrawn", "n_revisions", LABEL]
    return project(revised_df, columns, imbalance_change=f"{LABEL} - original")
