"""Approximate statistics from mergeable sketches, whose size is bounded regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.clock import SECOND, local_date, local_month, interval_index
from gridtide.functions.literals import double, quote_identifier
from gridtide.operators.frames import extend, project, summarize
from gridtide.operators.lookup import attach
from gridtide.plans.features import read_features, continuous_column_names
from gridtide.plans.frequency import (
    floor_to_slot_start,
    filter_head_rows,
    with_deviation,
)
from gridtide.recipe import (
    LABEL,
    SLOT_KEY,
    DEFAULT_FEATURE_CONFIG,
    TRAIN,
    FeatureConfig,
)
from gridtide.sources.feeds import FREQUENCY
from gridtide.sources.inputs import read_feed
from gridtide.sources.store import TableStore, TableSpec
from gridtide.workspace import materialize

DAILY_SKETCHES = TableSpec("daily_frequency_sketches")

# Rank errors: at most 1/accuracy for approx_percentile, and about 0.15 % for a KLL sketch of this size.
_SLOT_ACCURACY = 500
_BIN_ACCURACY = 2000
_KLL_SIZE = 2000
# 2**14 registers give a standard error of 0.8 %.
_HLL_BITS = 14


def _read_non_null_frequency(spark: SparkSession, source: str) -> DataFrame:
    return read_feed(spark, source, FREQUENCY).filter("va IS NOT NULL")


def _fractions_array_sql(numerators: Sequence[int], denominator: int) -> str:
    return f"array({', '.join(double(numerator / denominator) for numerator in numerators)})"


def approx_slot_quantiles(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Estimate the 0.2 and 0.8 quantiles of the unscaled deviation in each slot's head window."""
    head_df = floor_to_slot_start(
        with_deviation(
            filter_head_rows(_read_non_null_frequency(spark, source), recipe), recipe
        ),
        recipe,
    )
    quantiles_expr = (
        f"approx_percentile(deviation, array(0.2D, 0.8D), {_SLOT_ACCURACY})"
    )
    slots_df = summarize(
        head_df, SLOT_KEY, n_values="count(*)", quantiles=quantiles_expr
    )
    return project(
        slots_df, [*SLOT_KEY, "n_values"], q20="quantiles[0]", q80="quantiles[1]"
    )


def build_daily_sketches(
    readings_df: DataFrame, time_zone: str = DEFAULT_FEATURE_CONFIG.zone
) -> DataFrame:
    """Build one KLL quantile sketch of the non-null ``va`` values per area and local day."""
    with_date_df = extend(readings_df, local_date=local_date("ts", time_zone))
    return summarize(
        with_date_df,
        ["area_id", "local_date"],
        sketch=f"kll_sketch_agg_double(va, {_KLL_SIZE})",
    )


def compute_monthly_percentiles(
    sketches_df: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Merge the sketches from :func:`build_daily_sketches` by month and estimate the requested percentiles."""
    monthly_df = summarize(
        extend(sketches_df, local_month="trunc(local_date, 'month')"),
        ["area_id", "local_month"],
        sketch=f"kll_merge_agg_double(sketch, {_KLL_SIZE})",
    )
    estimates_expr = (
        f"kll_sketch_get_quantile_double(sketch, {_fractions_array_sql(percents, 100)})"
    )
    pairs_expr = f"inline(arrays_zip(array({', '.join(map(str, percents))}), {estimates_expr})) AS (pct, va_estimate)"
    percentiles_df = monthly_df.selectExpr(
        "area_id",
        "local_month",
        "kll_sketch_get_n_double(sketch) AS n_values",
        pairs_expr,
    )
    return percentiles_df.select(
        "area_id", "local_month", "pct", "n_values", "va_estimate"
    )


def approx_frequency_distribution(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    percents: Sequence[int] = (1, 20, 50, 80, 99),
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Write one sketch per area and day, then estimate monthly percentiles from the stored sketches alone."""
    store = TableStore(spark, output)
    store.replace(
        DAILY_SKETCHES,
        build_daily_sketches(_read_non_null_frequency(spark, source), recipe.zone),
    )
    return compute_monthly_percentiles(store.read(DAILY_SKETCHES), percents)


def approx_feature_bins(
    spark: SparkSession,
    source: str,
    n_bins: int = 32,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Estimate quantile bin edges for every continuous training feature."""
    features_df = read_features(spark, source, [TRAIN], recipe).drop(LABEL)
    values_df = features_df.unpivot(
        [],
        [quote_identifier(name) for name in continuous_column_names(features_df)],
        "feature",
        "value",
    )
    edges_df = summarize(
        values_df.filter("value IS NOT NULL"),
        ["feature"],
        n_values="count(*)",
        edges=f"approx_percentile(value, {_fractions_array_sql(range(1, n_bins), n_bins)}, {_BIN_ACCURACY})",
    )
    exploded_df = edges_df.selectExpr("*", "posexplode(edges) AS (position, edge)")
    return exploded_df.selectExpr(
        "feature", "position + 1 AS edge_no", "n_values", "edge"
    )


def approx_observed_seconds(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Estimate the number of distinct seconds with a reading in each month, per area and across all areas."""
    readings_df = extend(
        _read_non_null_frequency(spark, source),
        local_month=local_month("ts", recipe.zone),
    )
    sketch_expr = f"hll_sketch_agg({interval_index('ts', SECOND)}, {_HLL_BITS})"
    sketches_df = materialize(
        summarize(
            readings_df,
            ["local_month", "area_id"],
            n_readings="count(*)",
            sketch=sketch_expr,
        )
    )
    overall_df = summarize(
        sketches_df,
        ["local_month"],
        all_seconds="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return attach(
        extend(sketches_df, n_seconds="hll_sketch_estimate(sketch)").drop("sketch"),
        overall_df,
        ["local_month"],
    )
