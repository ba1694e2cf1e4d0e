"""Revisions, version history and point-in-time features that avoid look-ahead bias."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.clock import add_minutes
from gridtide.functions.signals import scale_by_mean
from gridtide.operators.frames import (
    extend,
    fan_out,
    project,
    union_by_name,
    summarize,
    max_row_per_key,
)
from gridtide.operators.groups import (
    GroupSpec,
    with_lookback_windows,
    with_running_sums,
)
from gridtide.operators.lags import delayed
from gridtide.operators.lookup import join_on_key
from gridtide.plans.quarter_hours import OBSERVED_COLUMNS, combine_wind, time_of_day
from gridtide.recipe import (
    AREA_KEY,
    LABEL,
    SERIES_KEY,
    SLOT_KEY,
    DEFAULT_FEATURE_CONFIG,
    FeatureConfig,
)
from gridtide.sources.feeds import MAIN, MEASURES, REVISIONS
from gridtide.sources.inputs import deduplicate_slots, read_feed, read_series

# Revisions supersede the original regardless of its arrival time, and are ordered by issue time, then id.
VERSION_ORDER = ("is_revision", "valid_from", "revision_id")


def original_versions(main: DataFrame) -> DataFrame:
    """Convert quarter-hour rows to the initial versions of their slots, valid from ``received_at``."""
    return project(
        main,
        [*SLOT_KEY, *MEASURES],
        is_revision="false",
        valid_from="received_at",
        revision_id="CAST(NULL AS BIGINT)",
        withdrawn="false",
    )


def revised_versions(revisions: DataFrame) -> DataFrame:
    """Convert revisions to versions, valid from ``issued_at``. Withdrawals have null measures."""
    return project(
        revisions,
        SLOT_KEY,
        **{name: f"IF(withdrawn, NULL, {name})" for name in MEASURES},
        is_revision="true",
        valid_from="issued_at",
        revision_id="revision_id",
        withdrawn="withdrawn",
    )


def union_versions(main: DataFrame, revisions: DataFrame) -> DataFrame:
    """Union the original and revised versions without deduplicating."""
    return union_by_name(original_versions(main), revised_versions(revisions))


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each slot by :data:`VERSION_ORDER`, which may be a withdrawal."""
    return max_row_per_key(versions, SLOT_KEY, VERSION_ORDER)


def version_history(main: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return every version of each slot's label, numbered from 1, with its validity interval (SCD Type 2)."""
    slot_groups = GroupSpec.measure(revisions, SLOT_KEY)
    versions = (
        union_versions(main, revisions)
        .select(*SLOT_KEY, *VERSION_ORDER, "withdrawn", LABEL)
        .distinct()
    )
    numbered = with_running_sums(
        versions, slot_groups, VERSION_ORDER, {"version_no": "1"}
    )
    newest_first = extend(numbered, age="-version_no")
    with_replaced_at = with_lookback_windows(
        newest_first, slot_groups, ["age"], {"replaced_at": "lag(valid_from)"}, reach=1
    )
    history = extend(
        with_replaced_at,
        version_no="CAST(version_no AS INT)",
        valid_to="IF(replaced_at < valid_from, valid_from, replaced_at)",
    )
    return history.select(
        *SLOT_KEY,
        "version_no",
        "revision_id",
        "withdrawn",
        LABEL,
        "valid_from",
        "valid_to",
    )


def compute_point_in_time_lags(
    versions: DataFrame,
    columns: Sequence[str],
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Compute each slot's lagged values as of its prediction time, using time offsets instead of row offsets.

    Each version is fanned out to the later slots that use it as a lag. Each slot then keeps, per lag, the
    latest version available at prediction time. Slots with no available version are omitted.
    """
    candidates = fan_out(
        versions,
        [*SERIES_KEY, *VERSION_ORDER, *columns],
        [
            {"lag": n, "ts": add_minutes("ts", lag * recipe.slot_minutes)}
            for n, lag in enumerate(recipe.lags)
        ],
    )
    available = candidates.filter(
        f"valid_from <= {add_minutes('ts', recipe.head_minutes)}"
    )
    version_struct = f"struct({', '.join((*VERSION_ORDER, *columns))})"
    lag_indices = range(recipe.n_lags)
    latest = summarize(
        available,
        SLOT_KEY,
        **{
            f"best_{n}": f"max(IF(lag = {n}, {version_struct}, NULL))"
            for n in lag_indices
        },
    )
    return project(
        latest,
        SLOT_KEY,
        **{
            delayed(name, n): f"best_{n}.{name}"
            for n in lag_indices
            for name in columns
        },
    )


def point_in_time_lags(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Return each row's lagged imbalances as of prediction time, accounting for revisions and late-arriving data."""
    main = read_feed(spark, source, MAIN)
    as_of_lags = compute_point_in_time_lags(
        union_versions(main, read_feed(spark, source, REVISIONS)), [LABEL], recipe
    )
    joined = join_on_key(
        deduplicate_slots(main.select(*SLOT_KEY)), [as_of_lags], SLOT_KEY
    )
    return project(
        joined,
        SLOT_KEY,
        **{f"{LABEL}_known_{n}": delayed(LABEL, n) for n in range(recipe.n_lags)},
    )


def past_only_normalization(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Normalize measures by the expanding mean of strictly earlier rows per area and time of day, across splits."""
    slots, area_groups = read_series(spark, source, keys=AREA_KEY)
    columns = ("forecast_wind", *OBSERVED_COLUMNS)
    season = time_of_day(recipe)
    sum_terms = {"n_history": "1L"}
    for name in columns:
        sum_terms |= {
            f"sum_{name}": name,
            f"count_{name}": f"CAST({name} IS NOT NULL AS INT)",
        }
    running_sums = with_running_sums(
        project(
            combine_wind(slots),
            [*SLOT_KEY, *columns],
            micros="unix_micros(ts)",
            **season,
        ),
        area_groups.within(*season),
        ["micros"],
        sum_terms,
        frame="RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    mean_exprs = {name: f"try_divide(sum_{name}, count_{name})" for name in columns}
    scaled_exprs = {
        name: scale_by_mean(name, mean, recipe.mean_offset)
        for name, mean in mean_exprs.items()
    }
    return project(running_sums, [*SLOT_KEY, "n_history"], **scaled_exprs)
