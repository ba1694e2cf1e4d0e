"""Maintain the tables derived from the frequency feed, the largest input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.clock import local_date, local_midnight, local_month, utc_minute
from gridtide.operators.frames import extend, project, summarize, max_row_per_key
from gridtide.operators.groups import RANGE, repartition_by_range
from gridtide.plans.frequency import (
    METER_HOUR_KEY,
    measure_meter_hour_groups,
    with_deviation,
)
from gridtide.recipe import METER_KEY, SERIES_KEY, DEFAULT_FEATURE_CONFIG, FeatureConfig
from gridtide.sources.feeds import FREQUENCY
from gridtide.sources.files import parse_partition_values
from gridtide.sources.inputs import read_feed
from gridtide.sources.store import TableStore, TableSpec
from gridtide.workspace import materialize

COMPACTED = TableSpec(
    "frequency", folders=("split", "local_date"), order=("area_id", "meter_id", "ts")
)

_PROFILE_KEY = (*SERIES_KEY, "minute")
# Each monthly partition holds the profile rows updated in that month, with their cumulative values.
MINUTE_PROFILE = TableSpec("minute_profile", folders=("batch_month",))


def frequency_compaction(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_date: date | None = None,
    last_date: date | None = None,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Deduplicate readings by meter and timestamp, and write them partitioned by split and local date.

    Non-null values take precedence, then the latest arrival, then the highest value. If a date range (inclusive)
    is given, only those days are read and overwritten. Returns the full stored table.

    A first pass counts the readings to balance the days across tasks. A second pass sorts them in table order, so
    deduplication and the write share one sort. Rows are deduplicated first only when skew on a single timestamp
    could overload a task.
    """
    readings_df = read_feed(spark, source, FREQUENCY)
    if first_date:
        readings_df = readings_df.filter(
            "ts >= " + local_midnight(f"DATE '{first_date}'", recipe.zone)
        )
    if last_date:
        readings_df = readings_df.filter(
            "ts < " + local_midnight(f"DATE '{last_date}' + 1", recipe.zone)
        )

    def is_target_partition(partition: dict[str, str]) -> bool:
        return (
            (first_date or date.min)
            <= date.fromisoformat(partition["local_date"])
            <= (last_date or date.max)
        )

    dedup_keys = [*COMPACTED.folders, *COMPACTED.order]
    columns = [*METER_KEY, "ts", "va", "received_at"]
    dated_df = project(readings_df, columns, local_date=local_date("ts", recipe.zone))
    hour_groups = measure_meter_hour_groups(dated_df, COMPACTED.folders)
    if not hour_groups.oversized:
        dated_df = repartition_by_range(
            dated_df,
            [*COMPACTED.folders, *METER_HOUR_KEY],
            hour_groups.n_rows,
            hour_groups.sections,
        )
        dedup_keys.append(RANGE)
    order_by = ["va IS NOT NULL", "received_at", "va"]
    compacted_df = max_row_per_key(
        dated_df, dedup_keys, order_by, n_sources="count(*)"
    ).select(*columns, "n_sources", "local_date")
    store = TableStore(spark, output)
    store.replace(
        COMPACTED, compacted_df, is_target_partition, gathered=not hour_groups.oversized
    )
    return store.read(COMPACTED)


def compute_monthly_totals(
    frequency_df: DataFrame, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Count and sum the deviations by arrival month, series and minute of the hour."""
    valid_df = with_deviation(frequency_df.filter("va IS NOT NULL"), recipe)
    keyed_df = extend(
        valid_df,
        batch_month=local_month("received_at", recipe.zone),
        minute=utc_minute("ts"),
    )
    return summarize(
        keyed_df,
        ["batch_month", *_PROFILE_KEY],
        n_new="count(*)",
        new_sum="sum(deviation)",
    )


def _get_latest_month(store: TableStore) -> date | None:
    """Return the latest month in the stored profile. That month may still be incomplete."""
    months = (
        parse_partition_values(partition)["batch_month"]
        for partition in store.folders(MINUTE_PROFILE)
    )
    return max(map(date.fromisoformat, months), default=None)


def _count_readings(totals_df: DataFrame) -> int:
    return totals_df.selectExpr("coalesce(sum(n_new), 0)").first()[0]


def merge_month(totals_df: DataFrame, month: date, store: TableStore) -> None:
    """Merge one month of :func:`compute_monthly_totals` output into the stored profile.

    The latest month is provisional: reprocessing it with more readings overwrites its partition.
    In all other cases, a month that was already processed is skipped.
    """
    batch_df = totals_df.filter(f"batch_month = DATE '{month}'")
    latest_month = _get_latest_month(store)
    if latest_month is None:
        batch_df = extend(batch_df, n_values="0L", total="0D")
    else:
        existing_df = store.read(MINUTE_PROFILE)
        applied_df = existing_df.filter(f"batch_month = DATE '{month}'")
        if month < latest_month or (
            month == latest_month
            and _count_readings(batch_df) <= _count_readings(applied_df)
        ):
            return
        prior_totals_df = max_row_per_key(
            existing_df.filter(f"batch_month < DATE '{month}'"),
            _PROFILE_KEY,
            ["batch_month"],
        )
        batch_df = batch_df.join(
            prior_totals_df.select(*_PROFILE_KEY, "n_values", "total"),
            list(_PROFILE_KEY),
            "left",
        )
    merged_df = extend(
        batch_df,
        n_values="coalesce(n_values, 0) + n_new",
        total="coalesce(total, 0) + new_sum",
    )
    with store.commit(month.isoformat()):
        store.replace(
            MINUTE_PROFILE,
            merged_df,
            lambda partition: partition["batch_month"] == month.isoformat(),
        )


def incremental_minute_profile(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    last_date: date | None = None,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Merge monthly batches into the stored minute profile and return its state after each batch.

    Months before the latest processed month are filtered out at the scan, and the rest are read in a single pass.
    The latest month accepts new rows until a later month arrives. ``last_date`` excludes months that end after it.
    """
    store = TableStore(spark, output)
    frequency_df = read_feed(spark, source, FREQUENCY)
    if latest_month := _get_latest_month(store):
        frequency_df = frequency_df.filter(
            "received_at >= " + local_midnight(f"DATE '{latest_month}'", recipe.zone)
        )
    if last_date:
        cutoff_month = f"trunc(DATE '{last_date}' + 1, 'month')"
        frequency_df = frequency_df.filter(
            f"received_at < {local_midnight(cutoff_month, recipe.zone)}"
        )
    totals_df = materialize(compute_monthly_totals(frequency_df, recipe))
    for month in totals_df.selectExpr("sort_array(collect_set(batch_month))").first()[
        0
    ]:
        merge_month(totals_df, month, store)
    history_df = (
        store.read(MINUTE_PROFILE)
        if store.holds(MINUTE_PROFILE)
        else extend(totals_df, n_values="0L", total="0D")
    )
    columns = ["batch_month", *_PROFILE_KEY, "n_new", "n_values"]
    return project(history_df, columns, mean_deviation="try_divide(total, n_values)")
