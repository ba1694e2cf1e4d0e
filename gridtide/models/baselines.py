"""Baseline forecasts that use only past imbalances and that any model should outperform."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, product
from math import exp, factorial

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.aggregates import mae, mse, rmse
from gridtide.functions.clock import add_minutes, local_date
from gridtide.functions.literals import double, string
from gridtide.models.search import rank_candidates
from gridtide.operators.folds import N_FOLDS, with_group_folds
from gridtide.operators.frames import extend, fan_out, project, spread, summarize
from gridtide.operators.groups import with_lookback_windows
from gridtide.operators.lags import delayed, with_row_lags, with_slot_history
from gridtide.operators.lookup import attach
from gridtide.operators.smoothing import with_exponential_smoothing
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
from gridtide.sources.feeds import MAIN
from gridtide.sources.inputs import labelled, read_feed, read_labels, read_series
from gridtide.workspace import materialize

# Two regressors are treated as collinear when their normalised determinant is within rounding error of zero.
_MIN_DETERMINANT = 1e-12


def baseline_metrics(
    spark: SparkSession, source: str, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Compute per-series error metrics for the zero forecast and for the persistence forecast at each lag."""
    lagged = with_row_lags(*read_series(spark, source), [LABEL], recipe.lags)
    forecasts = {
        "zero": "0D",
        **{f"delayed_{index}": delayed(LABEL, index) for index in range(recipe.n_lags)},
    }
    variants = [
        {"predictor": string(name), "forecast": sql} for name, sql in forecasts.items()
    ]
    return summarize(
        fan_out(lagged, [*SERIES_KEY, LABEL], variants),
        [*SERIES_KEY, "predictor"],
        n_rows=f"count(forecast, {LABEL})",
        mse=mse("forecast"),
        mae=mae("forecast"),
        rmse=rmse("forecast"),
    )


def top_candidates(
    spark: SparkSession,
    source: str,
    n_top: int = 3,
    weight_percents: Sequence[int] = (0, 25, 50, 75, 100),
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Return each area's best damped-persistence forecasts by cross-validation score, including ties."""
    slots, areas = read_series(spark, source, [TRAIN], keys=AREA_KEY)
    with_folds = with_group_folds(
        labelled(with_row_lags(slots, areas, [LABEL], recipe.lags)), areas, ["ts"]
    )
    variants = [
        {
            "lag_rows": lag,
            "weight_pct": pct,
            "forecast": f"{double(pct / 100)} * coalesce({delayed(LABEL, index)}, 0)",
        }
        for (index, lag), pct in product(enumerate(recipe.lags), weight_percents)
    ]
    candidate_key = ["lag_rows", "weight_pct"]
    forecasts = fan_out(
        with_folds.filter(f"n_rows >= {N_FOLDS}"), [*AREA_KEY, "fold", LABEL], variants
    )
    scores = summarize(
        forecasts, [*AREA_KEY, *candidate_key, "fold"], score=f"-{rmse('forecast')}"
    )
    ranked = rank_candidates(scores, candidate_key, within=AREA_KEY, decimals=6).filter(
        f"score_rank <= {n_top}"
    )
    return ranked.select(
        *AREA_KEY, *candidate_key, "score_rank", "mean_score", "std_score"
    )


def with_persistence(
    labels: DataFrame, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> DataFrame:
    """Add ``persistence``, the label from ``recipe.first_lag`` time slots earlier, to distinct labelled rows.

    Rows with no label at that earlier timestamp are dropped.
    """
    shifted_ts = add_minutes("ts", recipe.first_lag * recipe.slot_minutes)
    return labels.join(
        project(labels, SERIES_KEY, ts=shifted_ts, persistence=LABEL), list(SLOT_KEY)
    )


def _poisson_draw(uniform: str) -> str:
    """Build SQL that converts a uniform value to a Poisson(1) count by inverse transform sampling."""
    cdf = list(accumulate(exp(-1) / factorial(count) for count in range(18)))
    cases = " ".join(
        f"WHEN {uniform} < {double(probability)} THEN {count}"
        for count, probability in enumerate(cdf)
    )
    return f"CASE {cases} ELSE {len(cdf)} END"


def baseline_skill_interval(
    spark: SparkSession,
    source: str,
    n_resamples: int = 2000,
    seed: int = 42,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Estimate the MSE improvement of persistence over the zero forecast, with a 95% confidence interval.

    Adjacent slots are autocorrelated, so each area's days are resampled as whole blocks. This uses the Poisson
    bootstrap: each day's weight is derived from a hash of the day and the resample number, which avoids
    collecting a list of all days and keeps task retries deterministic.
    """
    forecasts = extend(
        with_persistence(read_labels(spark, source), recipe),
        day=local_date("ts", recipe.zone),
    )
    gain = f"sum(pow({LABEL}, 2) - pow({LABEL} - persistence, 2))"
    daily_gains = materialize(
        summarize(forecasts, [*SERIES_KEY, "day"], n="count(*)", gain=gain)
    )

    uniform = f"shiftrightunsigned(xxhash64(area_id, day, resample, {seed}), 11) / {double(2**53)}"
    replicated = extend(
        spread(daily_gains, [*SERIES_KEY, "day"]),
        resample=f"explode(sequence(1, {n_resamples}))",
    )
    weighted = extend(extend(replicated, chance=uniform), draws=_poisson_draw("chance"))
    means = summarize(
        weighted,
        ["split", "resample"],
        mean="try_divide(sum(draws * gain), sum(draws * n))",
    )
    interval = summarize(
        means,
        ["split"],
        std_error="stddev_samp(mean)",
        low="percentile(mean, 0.025)",
        high="percentile(mean, 0.975)",
    )
    point_estimates = summarize(
        daily_gains,
        ["split"],
        n_rows="sum(n)",
        n_blocks="count(*)",
        mean_gain="sum(gain) / sum(n)",
    )
    return point_estimates.join(interval, "split")


def smoothing_baseline(
    spark: SparkSession,
    source: str,
    alpha_percents: Sequence[int] = (5, 20, 50, 80),
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Compute per-series error metrics for the exponential smoothing forecast at each smoothing factor."""
    slots, series = read_series(spark, source)
    alphas = {f"level_{percent}": percent / 100 for percent in alpha_percents}
    levels = with_exponential_smoothing(
        labelled(slots).select(*SLOT_KEY, LABEL), series, LABEL, alphas
    )
    lag_exprs = {
        f"earlier_{name}": f"lag({name}, {recipe.first_lag})" for name in alphas
    }
    variants = [
        {
            "alpha_pct": percent,
            "level": f"level_{percent}",
            "forecast": f"earlier_level_{percent}",
        }
        for percent in alpha_percents
    ]
    return summarize(
        fan_out(
            with_lookback_windows(
                levels, series, ["ts"], lag_exprs, reach=recipe.first_lag
            ),
            [*SLOT_KEY, LABEL],
            variants,
        ),
        [*SERIES_KEY, "alpha_pct"],
        n_forecasts="count(forecast)",
        mse=mse("forecast"),
        mae=mae("forecast"),
        last_level="max_by(level, ts)",
    )


def _fit_autoregression(main_feed: DataFrame, recipe: FeatureConfig) -> DataFrame:
    """Fit an AR(2) model of the label for each area by least squares, solved with Cramer's rule."""
    with_history = with_slot_history(main_feed, AREA_KEY, LABEL, 2, recipe.slot_minutes)
    complete_rows = project(
        with_history, AREA_KEY, y=LABEL, a="history[0]", b="history[1]"
    ).dropna()
    sums = summarize(
        complete_rows,
        AREA_KEY,
        **{x + z: f"sum({x} * {z})" for x, z in ("aa", "ab", "bb", "ya", "yb")},
    )
    nonsingular = extend(sums, det="aa * bb - ab * ab").filter(
        f"det > {_MIN_DETERMINANT} * aa * bb"
    )
    return project(
        nonsingular,
        AREA_KEY,
        weight_1="(ya * bb - yb * ab) / det",
        weight_2="(yb * aa - ya * ab) / det",
    )


def recursive_forecast(
    spark: SparkSession,
    source: str,
    horizons: int = 8,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Compute the test error of a recursive multi-step AR(2) forecast at each horizon.

    The recursion is linear, so each horizon reduces to a pair of coefficients on the forecast origin and the
    slot before it. These are computed once per area, and each target row reads its origin from its own history.
    """
    weights = _fit_autoregression(read_feed(spark, source, MAIN, [TRAIN]), recipe)
    step_expr = "array(pull[0] * weight_1 + pull[1], pull[0] * weight_2)"
    coefficients_expr = (
        f"aggregate(sequence(1, horizon), array(1D, 0D), (pull, step) -> {step_expr})"
    )
    horizon_weights = extend(
        extend(weights, horizon=f"explode(sequence(1, {horizons}))"),
        pull=coefficients_expr,
    )

    with_history = with_slot_history(
        read_feed(spark, source, MAIN, [TEST]),
        AREA_KEY,
        LABEL,
        horizons + 1,
        recipe.slot_minutes,
    )
    origins = [
        {"horizon": n + 1, "origin": f"history[{n}]", "before": f"history[{n + 1}]"}
        for n in range(horizons)
    ]
    targets = attach(
        fan_out(with_history, [*AREA_KEY, LABEL], origins).dropna(),
        horizon_weights,
        [*AREA_KEY, "horizon"],
        "inner",
    )
    return summarize(
        targets,
        [*AREA_KEY, "horizon", "weight_1", "weight_2"],
        n_forecasts="count(*)",
        mse=mse("pull[0] * origin + pull[1] * before"),
        zero_mse=mse("0"),
    )
