"""Grid search over tree hyperparameters, using cross-validation on contiguous folds."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.aggregates import rmse
from gridtide.functions.literals import double
from gridtide.models.boosting import TrainingSet, TreeSettings, get_fit_parallelism
from gridtide.models.datasets import load_training_rows
from gridtide.operators.folds import N_FOLDS, with_folds, with_time_folds
from gridtide.operators.frames import extend, fan_out, union_by_name, summarize
from gridtide.plans.features import feature_names
from gridtide.recipe import SLOT_KEY, DEFAULT_FEATURE_CONFIG, TRAIN, FeatureConfig
from gridtide.sources.inputs import read_slots
from gridtide.workspace import run_concurrently, materialize

# Maps TreeSettings fields to candidate values. Ties are broken in favour of earlier values.
ParamGrid = Mapping[str, Sequence[float]]

DEFAULT_GRID: ParamGrid = {"max_depth": (4, 5, 6), "min_leaf_rows": (20, 50)}


def expand_grid(grid: ParamGrid, base: TreeSettings) -> list[TreeSettings]:
    """Return every combination of the grid's values, with the remaining settings taken from ``base``."""
    return [
        replace(base, **dict(zip(grid, values, strict=True)))
        for values in product(*grid.values())
    ]


def setting_columns(trees: TreeSettings, names: Iterable[str]) -> dict[str, str]:
    """Return the named hyperparameters as SQL literals for use as report columns."""
    values = {name: getattr(trees, name) for name in names}
    return {
        name: double(value) if isinstance(value, float) else str(value)
        for name, value in values.items()
    }


def rank_candidates(
    scores_df: DataFrame,
    candidate_key: Sequence[str],
    within: Sequence[str] = (),
    decimals: int | None = None,
) -> DataFrame:
    """Compute each candidate's mean fold ``score``, its population standard deviation and its ``score_rank``.

    Candidates are ranked by descending mean, partitioned by the ``within`` columns. Equal means share a rank,
    after rounding to ``decimals`` if given.
    """
    stats_df = summarize(
        scores_df,
        [*within, *candidate_key],
        mean_score="avg(score)",
        std_score="stddev_pop(score)",
    )
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    order_expr = "mean_score" if decimals is None else f"round(mean_score, {decimals})"
    return extend(
        stats_df,
        score_rank=f"rank() OVER ({partition_clause} ORDER BY {order_expr} DESC)",
    )


@dataclass(frozen=True)
class Folds:
    """Labelled rows with a ``fold`` column, and cross-validation training sets that share one partitioning.

    Attributes:
        rows: All rows with their fold assignments, used for validation.
        without: For each fold, a training set built from all other folds.
        whole: A training set of all rows for refitting the best candidate, if requested.
    """

    rows: DataFrame
    without: list[TrainingSet]
    whole: TrainingSet | None = None

    @classmethod
    def of(cls, df: DataFrame, n_folds: int = N_FOLDS, refit: bool = False) -> Folds:
        """Split feature rows into contiguous folds, ordered by time and then area."""
        folds_df = with_time_folds(df, n_folds)
        predicates = [f"fold != {fold}" for fold in range(n_folds)] + (
            ["true"] if refit else []
        )
        train_sets = TrainingSet.of_subsets(folds_df, predicates, feature_names(df))
        return cls(folds_df, train_sets[:n_folds], *train_sets[n_folds:])


def cross_validate(folds: Folds, grid: ParamGrid, trees: TreeSettings) -> DataFrame:
    """Return one row per candidate and fold, scored by the negative RMSE of a model trained on the other folds.

    Each fit is a distributed job, and as many run concurrently as memory allows. Within a fold, candidates share the
    encoded training rows and are scored in one pass. On large folds they also share training passes.
    ``candidate`` is the index into the expanded grid.
    """
    candidates = expand_grid(grid, trees)
    train_sets = folds.without
    spark = folds.rows.sparkSession
    fold_ids = range(len(train_sets))
    fits = [
        (fold, batch)
        for fold in fold_ids
        for batch in train_sets[fold].teams(candidates)
    ]
    parallelism = get_fit_parallelism(
        spark, max(train_set.n_rows for train_set in train_sets)
    )
    models = run_concurrently(
        spark, lambda fit: train_sets[fit[0]].ensembles(fit[1]), fits, parallelism
    )
    fitted = dict(
        zip(
            ((fold, candidate) for fold, batch in fits for candidate in batch),
            chain(*models),
            strict=True,
        )
    )

    def evaluate_fold(fold: int) -> DataFrame:
        holdout_df = train_sets[fold].encode(folds.rows.filter(f"fold = {fold}"))
        metrics, variants = {}, []
        for index, candidate in enumerate(candidates):
            holdout_df = (
                fitted[fold, candidate]
                .transform(holdout_df)
                .withColumnRenamed("prediction", f"by_{index}")
            )
            metrics[f"rmse_{index}"] = rmse(f"by_{index}", "label")
            variants.append(
                {
                    "candidate": index,
                    **setting_columns(candidate, grid),
                    "score": f"-rmse_{index}",
                }
            )
        metrics_df = summarize(
            holdout_df,
            [],
            fold=str(fold),
            n_valid="count(*)",
            zero_rmse=rmse("0", "label"),
            **metrics,
        )
        return fan_out(metrics_df, ["fold", "n_valid", "zero_rmse"], variants)

    scores_df = materialize(union_by_name(*map(evaluate_fold, fold_ids)))
    ranked_df = scores_df.join(rank_candidates(scores_df, ["candidate"]), "candidate")
    result_cols = [
        "fold",
        "n_valid",
        "zero_rmse",
        "score",
        "mean_score",
        "std_score",
        "score_rank",
    ]
    return ranked_df.select("candidate", *grid, *result_cols)


def grid_search_cv(
    spark: SparkSession,
    source: str,
    trees: TreeSettings,
    grid: ParamGrid = DEFAULT_GRID,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Cross-validate every candidate in the grid on the training split and return all fold scores."""
    return cross_validate(
        Folds.of(load_training_rows(spark, source, recipe)), grid, trees
    ).drop("candidate")


def contiguous_folds(
    spark: SparkSession, source: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Number all training rows by time and then area, and assign them to contiguous folds."""
    return with_folds(
        read_slots(spark, source, [TRAIN]).select(*SLOT_KEY), n_folds=n_folds
    ).drop("split")
