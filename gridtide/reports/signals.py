"""Reports on how well the inputs predict imbalance, for selecting and tuning features and lags."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.aggregates import correlation
from gridtide.functions.clock import floor_to_interval, in_head
from gridtide.functions.signals import deadband, nominal_deviation
from gridtide.operators.frames import extend, fan_out, summarize
from gridtide.operators.lags import with_slot_history
from gridtide.operators.moments import pairwise_correlations
from gridtide.plans.features import feature_names, read_features
from gridtide.plans.indicator import build_indicator_features
from gridtide.recipe import (
    LABEL,
    SERIES_KEY,
    SLOT_KEY,
    DEFAULT_FEATURE_CONFIG,
    TRAIN,
    FeatureConfig,
)
from gridtide.sources.feeds import FREQUENCY, INDICATOR, MAIN
from gridtide.sources.inputs import read_feed, read_labels

# Smaller differences are treated as floating-point error.
_EPSILON = 1e-9


def feature_correlations(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Compute pairwise correlations of the training features and the label, to find useful and redundant features."""
    features_df = read_features(spark, source, [TRAIN], recipe)
    return pairwise_correlations(features_df, [LABEL, *feature_names(features_df)])


def imbalance_autocorrelation(
    spark: SparkSession,
    source: str,
    max_lag: int = 96,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Compute the imbalance autocorrelation per series for time-based lags of 1 to ``max_lag`` slots."""
    history_df = with_slot_history(
        read_feed(spark, source, MAIN), SERIES_KEY, LABEL, max_lag, recipe.slot_minutes
    )
    pairs_df = history_df.selectExpr(
        *SERIES_KEY, LABEL, "posexplode(history) AS (position, earlier)"
    )
    return summarize(
        extend(pairs_df.filter("earlier IS NOT NULL"), lag_slots="position + 1"),
        [*SERIES_KEY, "lag_slots"],
        n_pairs="count(*)",
        correlation=correlation("earlier", LABEL),
    )


def indicator_sign_agreement(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Report how often the indicator in a slot's head window has the same sign as the slot's imbalance."""
    indicator_df = build_indicator_features(read_feed(spark, source, INDICATOR), recipe)
    signs_df = extend(
        read_labels(spark, source).join(indicator_df, list(SLOT_KEY)),
        indicator_sign=f"IF(abs(indicator) < {_EPSILON}, 0, CAST(sign(indicator) AS INT))",
        imbalance_sign=f"CAST(sign({LABEL}) AS INT)",
    )
    partition_keys = [*SERIES_KEY, "indicator_sign"]
    crosstab_df = summarize(
        signs_df,
        [*partition_keys, "imbalance_sign"],
        n_slots="count(*)",
        mean_imbalance=f"avg({LABEL})",
    )
    return extend(
        crosstab_df,
        share=f"n_slots / sum(n_slots) OVER (PARTITION BY {', '.join(partition_keys)})",
    )


def head_and_deadband_sweep(
    spark: SparkSession,
    source: str,
    head_lengths: Sequence[int] = (1, 3, 5, 10),
    deadbands_mhz: Sequence[int] = (0, 10, 20, 50),
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Correlate the mean frequency deviation with imbalance for each head window length and deadband.

    Each combination is a column in a single aggregation, so the readings are scanned once and never replicated.
    """
    param_grid = {
        f"signal_{minutes}_{mhz}": (minutes, mhz)
        for minutes, mhz in product(head_lengths, deadbands_mhz)
    }
    readings_df = extend(
        read_feed(spark, source, FREQUENCY).filter(
            in_head("ts", max(head_lengths), recipe.slot_minutes)
        ),
        ts=floor_to_interval("ts", recipe.slot_minutes),
        deviation=nominal_deviation("va", recipe.nominal_hz),
        **{
            f"within_{minutes}": in_head("ts", minutes, recipe.slot_minutes)
            for minutes in head_lengths
        },
    )
    mean_exprs = {
        name: f"avg({deadband('deviation', mhz / 1000)}) FILTER (WHERE within_{minutes})"
        for name, (minutes, mhz) in param_grid.items()
    }
    slots_df = summarize(readings_df, SLOT_KEY, **mean_exprs).join(
        read_labels(spark, source), list(SLOT_KEY)
    )
    variants = [
        {"head_minutes": minutes, "deadband_mhz": mhz, "signal": name}
        for name, (minutes, mhz) in param_grid.items()
    ]
    return summarize(
        fan_out(slots_df, [*SERIES_KEY, LABEL], variants).filter("signal IS NOT NULL"),
        [*SERIES_KEY, "head_minutes", "deadband_mhz"],
        n_slots="count(*)",
        correlation=correlation("signal", LABEL, least_range=_EPSILON),
    )
