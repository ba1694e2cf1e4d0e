"""Seasonal means, used for normalization and mean imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gridtide.functions.clock import calendar_field
from gridtide.functions.literals import quote_identifier
from gridtide.functions.signals import scale_by_mean
from gridtide.operators.frames import extend, project, summarize
from gridtide.operators.groups import GroupSpec, with_group_aggregates
from gridtide.operators.lookup import LookupTable, attach
from gridtide.recipe import DEFAULT_FEATURE_CONFIG

# Maps each season key column to its SQL expression. An empty mapping treats the whole series as one season.
Season = Mapping[str, str]
# Means are either computed over the input's own groups or looked up in a ``compute_seasonal_profile`` result.
MeansSource = GroupSpec | DataFrame | LookupTable


def build_season(*fields: str, zone: str = DEFAULT_FEATURE_CONFIG.zone) -> Season:
    """Build a season key from local calendar fields of ``ts``, such as ``"hour", "minute"``."""
    return {f"season_{field}": calendar_field("ts", field, zone) for field in fields}


def compute_seasonal_profile(
    df: DataFrame,
    keys: Sequence[str],
    by: Season,
    columns: Sequence[str],
    counted: bool = False,
) -> DataFrame:
    """Compute each column's mean per key and season, ignoring nulls and keeping the column names.

    If ``counted`` is true, also include the non-null counts required by :func:`compute_pooled_means`.
    """
    count_exprs = (
        {f"_count_{name}": f"count({quote_identifier(name)})" for name in columns}
        if counted
        else {}
    )
    return summarize(
        extend(df, **by),
        [*keys, *by],
        **{name: f"avg({quote_identifier(name)})" for name in columns},
        **count_exprs,
    )


def compute_pooled_means(
    profile: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each column's overall mean per key from a profile with counts, without rescanning the source."""

    def weighted_mean_sql(mean: str, count: str) -> str:
        return (
            f"try_divide(sum({count} * {mean}), sum(IF({mean} IS NULL, 0L, {count})))"
        )

    return summarize(
        profile,
        keys,
        **{
            name: weighted_mean_sql(
                quote_identifier(name), quote_identifier(f"_count_{name}")
            )
            for name in columns
        },
    )


def mean_column_sql(column: str) -> str:
    """Return the quoted name of the mean column that :func:`with_seasonal_means` adds for ``column``."""
    return quote_identifier(f"_mean_{column}")


def with_seasonal_means(
    df: DataFrame, means: MeansSource, by: Season, columns: Sequence[str]
) -> DataFrame:
    """Add a seasonal mean column for each of ``columns``; it is null where a supplied profile has no mean."""
    df = extend(df, **by)
    if isinstance(means, GroupSpec):
        mean_exprs = {
            f"_mean_{name}": f"avg({quote_identifier(name)})" for name in columns
        }
        return with_group_aggregates(df, means.within(*by), **mean_exprs)
    profile = means.rows if isinstance(means, LookupTable) else means
    missing_columns = [name for name in columns if name not in profile.columns]
    if missing_columns:
        raise ValueError(f"the profile has no means for {missing_columns}")
    join_keys = [name for name, dtype in profile.dtypes if dtype != "double"]
    renamed = project(
        profile,
        join_keys,
        **{f"_mean_{name}": quote_identifier(name) for name in columns},
    )
    return attach(
        df,
        (
            LookupTable(renamed, means.is_small)
            if isinstance(means, LookupTable)
            else renamed
        ),
        join_keys,
    )


def seasonal_normalize(
    df: DataFrame,
    means: MeansSource,
    by: Season,
    columns: Sequence[str],
    offset: float = DEFAULT_FEATURE_CONFIG.mean_offset,
) -> DataFrame:
    """Divide each of ``columns`` by its seasonal mean plus ``offset``. Other columns are unchanged."""
    scaled_exprs = {
        name: scale_by_mean(quote_identifier(name), mean_column_sql(name), offset)
        for name in columns
    }
    return _replace_columns(
        with_seasonal_means(df, means, by, columns), df.columns, scaled_exprs
    )


def fill_with_means(
    df: DataFrame, means: MeansSource, columns: Sequence[str]
) -> DataFrame:
    """Impute nulls in ``columns`` with the column mean. Values stay null if no mean is available."""
    imputed_exprs = {
        name: f"coalesce({quote_identifier(name)}, {mean_column_sql(name)})"
        for name in columns
    }
    return _replace_columns(
        with_seasonal_means(df, means, {}, columns), df.columns, imputed_exprs
    )


def _replace_columns(
    df: DataFrame, columns: Sequence[str], replacements: Mapping[str, str]
) -> DataFrame:
    return project(
        df,
        (),
        **{name: replacements.get(name, quote_identifier(name)) for name in columns},
    )
