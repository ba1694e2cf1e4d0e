"""Build and store feature tables and the statistics they depend on."""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.clock import calendar_field, utc_minute
from gridtide.functions.literals import string
from gridtide.jobs.ingest import convert_deliveries
from gridtide.operators.frames import fan_out, union_by_name, summarize
from gridtide.plans.features import (
    FeatureStatistics,
    build_frozen_features,
    fit_statistics,
    read_features,
)
from gridtide.plans.frequency import with_deviation
from gridtide.recipe import (
    SERIES_KEY,
    DEFAULT_FEATURE_CONFIG,
    TEST,
    TRAIN,
    FeatureConfig,
)
from gridtide.sources.feeds import DELIVERIES, FREQUENCY, MEASURES
from gridtide.sources.inputs import (
    SPLIT_FOLDERS,
    SplitFilter,
    read_feed,
    read_inputs,
    read_raw,
    read_slots,
)
from gridtide.sources.store import TableStore, TableSpec
from gridtide.workspace import run_concurrently

FEATURES = TableSpec("features", folders=("split",))
PROFILES = TableSpec("seasonal_profiles")
_STATISTICS_TABLES = [TableSpec(field.name) for field in fields(FeatureStatistics)]


def feature_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    splits: SplitFilter = None,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Build the model-ready feature table from the three raw feeds and write it partitioned by split.

    This is the main job. If ``splits`` is given, only those partitions are overwritten.
    """
    store = TableStore(spark, output)

    def is_target_partition(partition: dict[str, str]) -> bool:
        return splits is None or partition["split"] in splits

    store.replace(
        FEATURES, read_features(spark, source, splits, recipe), is_target_partition
    )
    return store.read(FEATURES, is_target_partition)


def feature_table_from_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Build and store the feature table from CSV deliveries, skipping stages that are up to date."""
    store = TableStore(spark, output)
    convert_deliveries(read_raw(spark, source, DELIVERIES), store)
    batch_id = f"split folders {store.version(SPLIT_FOLDERS)} by {recipe.as_json()}"
    if store.last_batch(FEATURES) != batch_id:
        with store.commit(batch_id):
            store.replace(FEATURES, read_features(spark, store.root, recipe=recipe))
    return store.read(FEATURES)


def save_statistics(statistics: FeatureStatistics, store: TableStore) -> None:
    """Save the fitted feature statistics, overwriting any existing ones."""
    with store.commit():
        run_concurrently(
            store.spark,
            lambda table: store.replace(table, getattr(statistics, table.name)),
            _STATISTICS_TABLES,
        )


def load_statistics(store: TableStore) -> FeatureStatistics:
    """Load the fitted feature statistics from the store."""
    return FeatureStatistics(*map(store.read, _STATISTICS_TABLES))


def features_with_train_statistics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Build test features with stored training means to prevent look-ahead leakage between test rows."""
    store = TableStore(spark, output)
    save_statistics(fit_statistics(read_inputs(spark, source, [TRAIN]), recipe), store)
    return build_frozen_features(
        read_inputs(spark, source, [TEST]), load_statistics(store), recipe
    )


def _build_long_profiles(
    df: DataFrame, measures: tuple[str, ...], units: dict[str, str]
) -> DataFrame:
    season_exprs = [
        {"unit": string(unit), "season_key": key} for unit, key in units.items()
    ]
    keys = [*SERIES_KEY, "unit", "season_key"]
    agg_exprs = {
        name: f"struct(count({name}) AS n, avg({name}) AS mean)" for name in measures
    }
    wide_df = summarize(
        fan_out(df, [*SERIES_KEY, *measures], season_exprs), keys, **agg_exprs
    )
    unpivot_exprs = [
        {"measure": string(name), "n_values": f"{name}.n", "mean_value": f"{name}.mean"}
        for name in measures
    ]
    return fan_out(wide_df, keys, unpivot_exprs).select(
        *SERIES_KEY, "measure", "unit", "season_key", "n_values", "mean_value"
    )


def seasonal_profiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Store the mean of each measure by time of day and by weekday, and the mean frequency deviation by minute."""
    calendar_exprs = {
        unit: calendar_field("ts", unit, recipe.zone)
        for unit in ("time_of_day", "dayofweek")
    }
    deviations_df = with_deviation(read_feed(spark, source, FREQUENCY), recipe)
    profiles_df = union_by_name(
        _build_long_profiles(read_slots(spark, source), MEASURES, calendar_exprs),
        _build_long_profiles(
            deviations_df, ("deviation",), {"minute": utc_minute("ts")}
        ),
    )
    store = TableStore(spark, output)
    store.replace(PROFILES, profiles_df)
    return store.read(PROFILES)
