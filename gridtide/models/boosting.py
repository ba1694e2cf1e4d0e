"""MLlib gradient-boosted trees: train, save and load pipelines that resolve their input features by name."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession

from gridtide.functions.literals import double, quote_identifier
from gridtide.models.packed import fit_packed
from gridtide.operators.frames import extend, project, summarize
from gridtide.plans.features import feature_names
from gridtide.recipe import LABEL, SLOT_KEY, DEFAULT_FEATURE_CONFIG, FeatureConfig
from gridtide.sources.feeds import SchemaError
from gridtide.sources.files import Folder
from gridtide.sources.store import TableStore, TableSpec
from gridtide.workspace import run_concurrently, materialize

MODEL = TableSpec("model")
FIT_ROWS_SETTING = "spark.gridtide.maxFitRowsPerCore"
UNPACKED_ROWS_SETTING = "spark.gridtide.maxUnpackedFitRows"

_RECIPE_FILE = "recipe.json"
_INPUT_PREFIX = "_input_"
# Each tree level runs as a Spark job, so the scheduling overhead of tiny partitions outweighs the added parallelism.
_MIN_PARTITION_ROWS = 25_000
_MAX_PARTITION_ROWS = 1_000_000
_TARGET_PARTITIONS = 64
_DEFAULT_MAX_FIT_ROWS_PER_CORE = 1_000_000
_MAX_CONCURRENT_FITS = 8
_DEFAULT_MAX_UNPACKED_ROWS = 100_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a gradient-boosted tree ensemble.

    Attributes:
        n_trees: Number of trees. At the default learning rate, a production model needs hundreds or more.
        max_depth: Maximum depth of each tree.
        min_leaf_rows: Minimum number of training rows per leaf.
        learning_rate: Fraction of the residual corrected by each tree after the first.
        row_share: Fraction of the rows sampled for each tree.
        seed: Random seed for sampling rows and split points.
    """

    n_trees: int
    max_depth: int = 5
    min_leaf_rows: int = 20
    learning_rate: float = 0.05
    row_share: float = 1.0
    seed: int = 42

    def learner(self) -> GBTRegressor:
        """Build an MLlib estimator with these hyperparameters."""
        return GBTRegressor(
            lossType="squared",
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            # MLlib fits each tree to the gradient of the squared error, which is twice the residual.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.row_share,
            seed=self.seed,
        )


def _build_encoder(
    names: Sequence[str], means: Sequence[float | None]
) -> tuple[SQLTransformer, VectorAssembler]:
    input_cols = [quote_identifier(_INPUT_PREFIX + name) for name in names]
    impute_exprs = (
        f"coalesce(CAST({quote_identifier(name)} AS DOUBLE), {double(mean or 0)}) AS {alias}"
        for name, mean, alias in zip(names, means, input_cols, strict=True)
    )
    return (
        SQLTransformer(statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"),
        VectorAssembler(inputCols=input_cols, outputCol="features"),
    )


def _compute_subset_stats(
    rows: DataFrame, predicates: Sequence[str], names: Sequence[str]
) -> list[Row]:
    """Return ``n_rows`` and feature ``means`` per subset. Each row is aggregated once, even if subsets overlap."""
    flags = {f"_in_{index}": predicate for index, predicate in enumerate(predicates)}
    sums = f"array({', '.join(f'sum(CAST({quote_identifier(name)} AS DOUBLE))' for name in names)})"
    counts = f"array({', '.join(f'count({quote_identifier(name)})' for name in names)})"
    partials = summarize(
        extend(rows, **flags).filter(" OR ".join(flags)),
        flags,
        n="count(*)",
        sums=sums,
        counts=counts,
    )
    exploded = partials.selectExpr(
        "*", f"posexplode(array({', '.join(flags)})) AS (_subset, _member)"
    ).filter("_member")
    means = ", ".join(
        f"try_divide(sum(sums[{i}]), sum(counts[{i}]))" for i in range(len(names))
    )
    stats = summarize(
        exploded, ["_subset"], n_rows="sum(n)", means=f"array({means})"
    ).collect()
    if len(stats) < len(predicates):
        raise ValueError("there are no labelled rows to train on")
    return sorted(stats)


def _laid_out(rows: DataFrame, n_rows: int) -> DataFrame:
    preferred_partitions = min(ceil(n_rows / _MIN_PARTITION_ROWS), _TARGET_PARTITIONS)
    n_partitions = max(ceil(n_rows / _MAX_PARTITION_ROWS), preferred_partitions)
    return rows.repartition(n_partitions, *SLOT_KEY).sortWithinPartitions(*SLOT_KEY)


def _encode(
    encoder: tuple[SQLTransformer, VectorAssembler], rows: DataFrame, label: str
) -> DataFrame:
    """Build the assembler's vectors from an array. Inputs are imputed doubles, so per-value type checks are skipped."""
    imputer, assembler = encoder
    features_expr = f"array({', '.join(assembler.getInputCols())})"
    array_df = project(
        imputer.transform(rows),
        [],
        features=features_expr,
        label=f"CAST({label} AS DOUBLE)",
    )
    return array_df.withColumn("features", array_to_vector("features"))


def _is_large(spark: SparkSession, n_rows: int) -> bool:
    return n_rows > int(
        spark.conf.get(UNPACKED_ROWS_SETTING, str(_DEFAULT_MAX_UNPACKED_ROWS))
    )


@dataclass(frozen=True)
class TrainingSet:
    """Materialized, labelled rows encoded as vectors for reuse across fits, along with their encoder stages.

    A large set also exposes its features and label as scalar ``columns``, which are used for packed training.
    """

    encoder: tuple[SQLTransformer, VectorAssembler]
    vectors: DataFrame
    n_rows: int
    columns: DataFrame | None = None

    @classmethod
    def _encoded(
        cls,
        rows: DataFrame,
        encoder: tuple[SQLTransformer, VectorAssembler],
        n_rows: int,
        label: str = LABEL,
    ) -> TrainingSet:
        """Encode ``rows``. Large inputs must already be materialized; they are read only twice, so are not copied."""
        vectors = _encode(encoder, rows, label)
        if not _is_large(rows.sparkSession, n_rows):
            return cls(encoder, materialize(vectors), n_rows)
        imputer, assembler = encoder
        imputed_df = imputer.transform(rows).selectExpr(
            *assembler.getInputCols(), f"CAST({label} AS DOUBLE)"
        )
        return cls(
            encoder,
            vectors,
            n_rows,
            imputed_df.toDF(*(f"c{i}" for i in range(len(imputed_df.columns)))),
        )

    @classmethod
    def of(
        cls, rows: DataFrame, names: Sequence[str] | None = None, label: str = LABEL
    ) -> TrainingSet:
        """Build a training set from the named features (all by default) and the SQL expression ``label``.

        MLlib rejects nulls, so they are imputed with the means of these rows during both training and scoring.
        It also samples split points per partition. To make seeded fits reproducible on any cluster, rows are
        repartitioned and sorted by key, with a partition count that depends only on the row count.
        """
        return cls.of_subsets(rows, ["true"], names or feature_names(rows), label)[0]

    @classmethod
    def of_subsets(
        cls,
        rows: DataFrame,
        predicates: Sequence[str],
        names: Sequence[str],
        label: str = LABEL,
    ) -> list[TrainingSet]:
        """Build a training set per SQL predicate, imputed with its own means. All share one shuffle and sort."""
        stats = _compute_subset_stats(rows, predicates, names)
        n_rows = max(subset.n_rows for subset in stats)
        partitioned_df = _laid_out(rows, n_rows)
        if len(predicates) > 1 or _is_large(rows.sparkSession, n_rows):
            partitioned_df = materialize(partitioned_df)

        def encode_subset(index: int) -> TrainingSet:
            encoder = _build_encoder(names, stats[index].means)
            return cls._encoded(
                partitioned_df.filter(predicates[index]),
                encoder,
                stats[index].n_rows,
                label,
            )

        return run_concurrently(
            rows.sparkSession, encode_subset, range(len(predicates))
        )

    @classmethod
    def of_selections(
        cls, rows: DataFrame, selections: Sequence[Sequence[str]]
    ) -> list[TrainingSet]:
        """Build a training set of all rows per feature list. All share the same means and one shuffle and sort."""
        names = list(
            dict.fromkeys(name for selection in selections for name in selection)
        )
        (stats,) = _compute_subset_stats(rows, ["true"], names)
        means = dict(zip(names, stats.means, strict=True))
        partitioned_df = materialize(_laid_out(rows, stats.n_rows))

        def encode_selection(selection: Sequence[str]) -> TrainingSet:
            encoder = _build_encoder(selection, [means[name] for name in selection])
            return cls._encoded(partitioned_df, encoder, stats.n_rows)

        return run_concurrently(rows.sparkSession, encode_selection, selections)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Encode other labelled rows as ``features`` and ``label`` using this training set's encoder."""
        return _encode(self.encoder, rows, LABEL)

    def fit(self, estimator: Estimator) -> PipelineModel:
        """Fit an estimator and return a pipeline of the encoder stages and the fitted model."""
        return PipelineModel([*self.encoder, estimator.fit(self.vectors)])

    def _packs(self, trees: TreeSettings) -> bool:
        return self.columns is not None and trees.row_share == 1

    def teams(self, settings: Sequence[TreeSettings]) -> list[list[TreeSettings]]:
        """Deduplicate the settings and group them into batches that can share training passes over the data."""
        batches = {}
        for trees in dict.fromkeys(settings):
            batches.setdefault(trees.seed if self._packs(trees) else trees, []).append(
                trees
            )
        return list(batches.values())

    def ensembles(self, batch: Sequence[TreeSettings]) -> list[GBTRegressionModel]:
        """Fit one ensemble per entry in a batch returned by :meth:`teams`."""
        estimators = [trees.learner() for trees in batch]
        if self._packs(batch[0]):
            return fit_packed(self.columns, self.n_rows, estimators)
        return [estimator.fit(self.vectors) for estimator in estimators]

    def fit_trees(self, trees: TreeSettings) -> PipelineModel:
        """Fit one ensemble and return a pipeline of the encoder stages and the fitted model."""
        return PipelineModel([*self.encoder, *self.ensembles([trees])])


def get_fit_parallelism(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits of ``n_rows`` rows each may run concurrently.

    Small fits need concurrency to keep the cores busy. However, each running fit caches a binned copy of the rows
    and reads it at every tree level, so concurrent large fits would evict each other's cached data to disk.
    """
    row_budget = (
        int(spark.conf.get(FIT_ROWS_SETTING, str(_DEFAULT_MAX_FIT_ROWS_PER_CORE)))
        * spark.sparkContext.defaultParallelism
    )
    return max(1, min(row_budget // max(n_rows, 1), _MAX_CONCURRENT_FITS))


def fit_boosted_trees(rows: DataFrame, trees: TreeSettings) -> PipelineModel:
    """Fit one ensemble on all features of the labelled ``rows``."""
    return TrainingSet.of(rows).fit_trees(trees)


def get_feature_names(model: PipelineModel) -> list[str]:
    """Return the model's feature names in feature vector order."""
    aliases = (
        alias[1:-1].replace("``", "`") for alias in model.stages[1].getInputCols()
    )
    return [alias.removeprefix(_INPUT_PREFIX) for alias in aliases]


def predict(
    model: PipelineModel, rows: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add a prediction column. Features are matched by name, and a missing one raises ``SchemaError``."""
    missing_features = [
        feature for feature in get_feature_names(model) if feature not in rows.columns
    ]
    if missing_features:
        raise SchemaError(
            f"the model was trained on features that are absent here: {missing_features}"
        )
    return project(model.transform(rows), rows.columns, **{output_col: "prediction"})


def save_model(
    model: PipelineModel,
    store: TableStore,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> None:
    """Save a model with its hyperparameters, feature names and feature config, atomically replacing the old one."""
    with store.replace_folder(MODEL) as folder:
        model.save(folder)
        Folder(store.spark, folder).publish_text(_RECIPE_FILE, recipe.as_json())


def load_model(
    store: TableStore, recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG
) -> PipelineModel:
    """The model that was saved last. Features of the same names but another recipe would silently mislead it."""
    if not store.holds(MODEL):
        raise FileNotFoundError(f"{store.root} holds no model")
    folder = Folder(store.spark, store.folders(MODEL)[0])
    saved_config_json = folder.read_text(_RECIPE_FILE)
    if json.loads(saved_config_json) != json.loads(recipe.as_json()):
        raise ValueError(
            f"the model was trained with another recipe: {saved_config_json}"
        )
    return PipelineModel.load(folder.path)
