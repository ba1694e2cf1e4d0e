"""Build the feature table: one row per quarter-hour row, with the label and features available at prediction time.

Steps are ordered to minimize shuffles. Slot features are joined while the quarter-hour rows are still
narrow and partitioned by slot from deduplication. The lags, both normalization passes and imputation
then share one shuffle by series, so the wide rows are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.literals import quote_identifier
from gridtide.functions.signals import scale_by_mean
from gridtide.operators.frames import extend, project
from gridtide.operators.groups import GroupSpec
from gridtide.operators.lookup import LookupTable, join_on_key
from gridtide.operators.seasonal import (
    fill_with_means,
    compute_pooled_means,
    seasonal_normalize,
    compute_seasonal_profile,
)
from gridtide.plans import frequency, quarter_hours
from gridtide.plans.indicator import build_indicator_features
from gridtide.recipe import (
    AREA_KEY,
    LABEL,
    SERIES_KEY,
    SLOT_KEY,
    DEFAULT_FEATURE_CONFIG,
    FeatureConfig,
)
from gridtide.sources.feeds import SchemaError
from gridtide.sources.inputs import (
    SLOT_CELLS,
    FeatureInputs,
    SplitFilter,
    deduplicate_slots,
    read_inputs,
)
from gridtide.workspace import materialize


def slot_feature_names(recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG) -> list[str]:
    """Return the names of the features computed from the slot's own head window."""
    return [*frequency.feature_names(recipe), "indicator"]


def standard_feature_names(recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG) -> list[str]:
    """Return the names of the features produced for every input, in column order."""
    lag_columns = quarter_hours.lag_names(recipe=recipe)
    return [
        "forecast_wind",
        *lag_columns,
        "holiday",
        *slot_feature_names(recipe),
        *quarter_hours.CLOCK_FEATURES,
    ]


def feature_names(features: DataFrame) -> list[str]:
    """Return the columns of a feature or lag table, excluding the key and label, in model input order."""
    return [name for name in features.columns if name not in (*SLOT_KEY, LABEL)]


def continuous_column_names(df: DataFrame) -> list[str]:
    """Return the names of the continuous (double) columns, including the label."""
    return [name for name, dtype in df.dtypes if dtype == "double"]


def _seasonal_column_names(aligned: DataFrame, recipe: FeatureConfig) -> list[str]:
    excluded_columns = (
        LABEL,
        *quarter_hours.lag_names([LABEL], recipe),
        *slot_feature_names(recipe),
    )
    return [
        name
        for name in continuous_column_names(aligned)
        if name not in excluded_columns
    ]


def align_inputs(
    inputs: FeatureInputs,
    series: GroupSpec,
    minute_profile: DataFrame | None,
    recipe: FeatureConfig,
) -> DataFrame:
    """Deduplicate the quarter-hour rows and add slot features and lags, before normalization and imputation."""
    derived_names = {"wind", *standard_feature_names(recipe)}
    conflicting_columns = [
        name
        for name in quarter_hours.extra_columns(inputs.main)
        if name.lower() in derived_names
    ]
    if conflicting_columns:
        raise SchemaError(
            f"main: the columns {conflicting_columns} have the names of derived features"
        )
    join_inputs = [
        inputs.main.drop("received_at"),
        frequency.build_frequency_features(inputs.frequency, minute_profile, recipe),
        build_indicator_features(inputs.indicator, recipe),
    ]
    main, *slot_features = (
        series.within("ts").gather(df, SLOT_CELLS) for df in join_inputs
    )
    slots = quarter_hours.combine_wind(deduplicate_slots(main))
    return quarter_hours.lag_real_time_columns(
        join_on_key(slots, slot_features, SLOT_KEY), series, recipe
    )


def build_unimputed_features(
    inputs: FeatureInputs, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> tuple[DataFrame, GroupSpec]:
    """Return the continuous features, normalized per series but not yet imputed, and the series group spec."""
    series = GroupSpec.measure(inputs.main, SERIES_KEY)
    aligned, series = series.store_once(align_inputs(inputs, series, None, recipe))
    return (
        quarter_hours.deseasonalize(
            aligned, _seasonal_column_names(aligned, recipe), series, series, recipe
        ),
        series,
    )


def _finalize_features(imputed: DataFrame, recipe: FeatureConfig) -> DataFrame:
    standard_columns = standard_feature_names(recipe)
    extra_columns = [
        name for name in feature_names(imputed) if name not in standard_columns
    ]
    return project(
        quarter_hours.with_calendar(imputed, recipe),
        [*SLOT_KEY, LABEL, *extra_columns, *standard_columns],
    )


def build_features(
    inputs: FeatureInputs, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Build the feature table, normalizing and imputing each series with its own means. Labels are also imputed."""
    unimputed, series = build_unimputed_features(inputs, recipe)
    return _finalize_features(
        fill_with_means(unimputed, series, continuous_column_names(unimputed)), recipe
    )


def read_features(
    spark: SparkSession,
    source: str,
    splits: SplitFilter = None,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Build the feature table for some or all splits from the raw inputs at ``source``."""
    return build_features(read_inputs(spark, source, splits), recipe)


@dataclass(frozen=True)
class FeatureStatistics:
    """Fitted per-area means for normalization and imputation, reusable on new data."""

    minute_means: DataFrame
    time_of_day_means: DataFrame
    weekday_means: DataFrame
    fill_values: DataFrame

    @classmethod
    def fit(
        cls,
        aligned: DataFrame,
        minute_means: DataFrame,
        recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
    ) -> FeatureStatistics:
        """Fit the means on one split's materialized, aligned rows. Each step uses the previous step's output.

        All rows of a weekday share a divisor, so the normalized means can be derived from the weekday profile.
        """
        seasonal_columns = _seasonal_column_names(aligned, recipe)
        continuous_columns = continuous_column_names(aligned)
        time_of_day = quarter_hours.time_of_day(recipe)
        weekday = quarter_hours.weekday(recipe)
        daily_profile = materialize(
            compute_seasonal_profile(aligned, AREA_KEY, time_of_day, seasonal_columns)
        )
        daily_normalized = seasonal_normalize(
            aligned,
            LookupTable.stored(daily_profile),
            time_of_day,
            seasonal_columns,
            recipe.mean_offset,
        )
        weekly_profile = materialize(
            compute_seasonal_profile(
                daily_normalized, AREA_KEY, weekday, continuous_columns, counted=True
            )
        )
        scaled_exprs = {
            name: scale_by_mean(
                quote_identifier(name), quote_identifier(name), recipe.mean_offset
            )
            for name in seasonal_columns
        }
        fill_values = compute_pooled_means(
            extend(weekly_profile, **scaled_exprs), AREA_KEY, continuous_columns
        )
        return cls(
            minute_means,
            daily_profile,
            project(weekly_profile, [*AREA_KEY, *weekday, *seasonal_columns]),
            fill_values,
        )

    def apply(
        self, aligned: DataFrame, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
    ) -> DataFrame:
        """Normalize and impute aligned rows using only the fitted means. The label is never imputed."""
        seasonal_columns = _seasonal_column_names(aligned, recipe)
        normalized = quarter_hours.deseasonalize(
            aligned,
            seasonal_columns,
            self.time_of_day_means,
            self.weekday_means,
            recipe,
        )
        return _finalize_features(
            fill_with_means(normalized, self.fill_values, feature_names(normalized)),
            recipe,
        )


def fit_statistics(
    inputs: FeatureInputs, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> FeatureStatistics:
    """Compute the means that :func:`build_features` uses for the inputs of one split."""
    minute_means = materialize(
        frequency.minute_profile(inputs.frequency, AREA_KEY, recipe)
    )
    aligned = align_inputs(
        inputs, GroupSpec.measure(inputs.main, SERIES_KEY), minute_means, recipe
    )
    return FeatureStatistics.fit(materialize(aligned), minute_means, recipe)


def build_frozen_features(
    inputs: FeatureInputs,
    statistics: FeatureStatistics,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Build the feature table from previously fitted statistics, so no row depends on a later one."""
    aligned = align_inputs(
        inputs,
        GroupSpec.measure(inputs.main, SERIES_KEY),
        statistics.minute_means,
        recipe,
    )
    return statistics.apply(aligned, recipe)


def join_slot_features(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Join each quarter-hour label to its unimputed slot features, with a match flag per feature source."""
    inputs = read_inputs(spark, source)
    slot_features = [
        extend(
            frequency.build_frequency_features(inputs.frequency, recipe=recipe),
            has_frequency="true",
        ),
        extend(
            build_indicator_features(inputs.indicator, recipe), has_indicator="true"
        ),
    ]
    return project(
        join_on_key(
            deduplicate_slots(inputs.main.select(*SLOT_KEY, LABEL)),
            slot_features,
            SLOT_KEY,
        ),
        [*SLOT_KEY, LABEL, *slot_feature_names(recipe)],
        has_frequency="has_frequency IS NOT NULL",
        has_indicator="has_indicator IS NOT NULL",
    )


def assemble_feature_vectors(features: DataFrame) -> DataFrame:
    """Return the key, ``label`` and a ``features`` array whose metadata lists the feature ``names`` in order."""
    names = feature_names(features)
    array_sql = f"array({', '.join(f'CAST({quote_identifier(name)} AS DOUBLE)' for name in names)})"
    return project(features, SLOT_KEY, label=LABEL, features=array_sql).withMetadata(
        "features", {"names": names}
    )


def feature_vectors(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Return the feature table as a label and an ordered array per row, for use with external ML libraries."""
    return assemble_feature_vectors(read_features(spark, source, recipe=recipe))
