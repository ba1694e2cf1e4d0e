"""Packed training for large datasets: fit several MLlib-equivalent GBT models on one shared copy of the rows."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import ceil, nan

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from gridtide.kernels.bins import Path
from gridtide.operators.ensembles import (
    EnsembleParams,
    Tree,
    child_paths,
    fit_ensembles,
)
from gridtide.sources.files import Folder
from gridtide.workspace import run_concurrently, new_scratch_path

# MLlib computes bin edges from a sample of about this many rows. The trees are still trained on every row.
_SAMPLE_ROWS = 10_000
# A pass over packed rows is so fast that launching many small tasks would take longer than running them.
_TASK_ROWS = 1_000_000
_TREES_SCHEMA = "_1 int, _2 string, _3 double"
_NODES_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


def _sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Reproduce MLlib's sample for this seed. Python and SQL samplers would pick other rows and shift the bin edges."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _compute_bin_edges(
    sample: np.ndarray, expected_size: float, n_bins: int
) -> np.ndarray:
    """Compute equal-frequency bin edges from value midpoints, padding non-zero values with zeros to the expected size."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (n_zeros := expected_size - counts.sum()) > 1e-9:
        index = np.searchsorted(values, 0)
        values = np.insert(values, index, 0)
        counts = np.insert(counts.astype(float), index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    edge_indices = []
    target_count = expected_size / n_bins
    for index, (count_before, count_after) in enumerate(
        pairwise(counts.cumsum().tolist())
    ):
        if abs(count_before - target_count) < abs(count_after - target_count):
            edge_indices.append(index)
            target_count += expected_size / n_bins
    return midpoints[edge_indices]


def _iter_node_paths(tree: Tree, path: Path = ()) -> Iterator[Path]:
    yield path
    for child in child_paths(path, tree[path]):
        yield from _iter_node_paths(tree, child)


def _serialize_nodes(
    tree: Tree, cuts: Sequence[np.ndarray], scale: int
) -> Iterator[dict]:
    node_ids = {path: node_id for node_id, path in enumerate(_iter_node_paths(tree))}
    for path, node_id in node_ids.items():
        node = tree[path]
        left, right = [node_ids[child] for child in child_paths(path, node)] or (-1, -1)
        feature, last_bin = node.split or (-1, -1)
        threshold = [cuts[feature][last_bin]] if node.split else []
        yield {
            "id": node_id,
            "prediction": scale * node.mean,
            # Node variance is not computed, because neither predictions nor feature importances need it.
            "impurity": nan,
            "impurityStats": [node.n_rows, node.n_rows * scale * node.mean, nan],
            "rawCount": node.n_rows,
            "gain": scale**2 * node.gain if node.split else -1.0,
            "leftChild": left,
            "rightChild": right,
            "split": {
                "featureIndex": feature,
                "leftCategoriesOrThreshold": threshold,
                "numCategories": -1,
            },
        }


def _to_gbt_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    trees: Sequence[Tree],
    cuts: Sequence[np.ndarray],
) -> GBTRegressionModel:
    """Write trees as an MLlib model and load it. Trees after the first predict the gradient (twice the residual)."""

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        return json.dumps(
            {
                **header,
                "uid": estimator.uid,
                "paramMap": params,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    tree_params = {
        name: params[name] for name in ("maxDepth", "minInstancesPerNode", "seed")
    }
    tree_rows, node_rows = [], []
    for tree_id, tree in enumerate(trees):
        scale, weight = (2, estimator.getStepSize()) if tree_id else (1, 1.0)
        tree_rows.append(
            {
                "_1": tree_id,
                "_2": build_metadata("DecisionTreeRegressionModel", tree_params),
                "_3": weight,
            }
        )
        node_rows += [
            {"treeID": tree_id, "nodeData": node}
            for node in _serialize_nodes(tree, cuts, scale)
        ]
    folder = Folder(spark, new_scratch_path(spark, "ensemble"))
    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=len(cuts), numTrees=len(trees)
    )
    folder.publish_text("metadata/part-00000", model_metadata)
    for name, rows, schema in (
        ("treesMetadata", tree_rows, _TREES_SCHEMA),
        ("data", node_rows, _NODES_SCHEMA),
    ):
        spark.createDataFrame(pa.Table.from_pylist(rows), schema).coalesce(
            1
        ).write.parquet(f"{folder.path}/{name}")
    return GBTRegressionModel.load(folder.path)


def fit_packed(
    df: DataFrame, n_rows: int, estimators: Sequence[GBTRegressor]
) -> list[GBTRegressionModel]:
    """Fit several estimators together on ``df``, whose columns are the features followed by the label.

    The estimators must use squared loss, share a seed and not subsample rows. MLlib would bin and cache the rows
    separately for each estimator, at five times the size, and scan them once per tree level and estimator.
    """
    spark = df.sparkSession
    fraction = min(_SAMPLE_ROWS / n_rows, 1.0)
    ensemble_params = [
        EnsembleParams(
            gbt.getMaxIter(),
            gbt.getMaxDepth(),
            gbt.getMinInstancesPerNode(),
            2 * gbt.getStepSize(),
        )
        for gbt in estimators
    ]
    sample = _sample_rows(df, fraction, estimators[0].getSeed()).toArrow()
    n_bins = min(estimators[0].getMaxBins(), n_rows)
    bin_edges = [
        _compute_bin_edges(column.to_numpy(), fraction * n_rows, n_bins)
        for column in sample.columns[:-1]
    ]
    n_cores = spark.sparkContext.defaultParallelism
    coalesced_df = df.coalesce(n_cores * ceil(n_rows / (n_cores * _TASK_ROWS)))
    fits = zip(
        estimators, fit_ensembles(coalesced_df, bin_edges, ensemble_params), strict=True
    )
    return run_concurrently(
        spark, lambda fit: _to_gbt_model(spark, *fit, bin_edges), fits
    )
