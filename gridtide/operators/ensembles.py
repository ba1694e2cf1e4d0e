"""Histogram-based gradient boosting for tables too large to cache row by row.

Any number of hyperparameter sets are trained in the same passes. Rows are binned once and cached in blocks. For
each tree level, tasks build residual histograms by node, feature and bin, which Spark then merges. Only the smaller
of two siblings is aggregated; the other is derived from the parent by histogram subtraction. Ensembles whose trees
are identical so far share their residuals and the histograms of their common nodes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from gridtide.kernels.bins import (
    PACKED_SCHEMA,
    Path,
    add_trees,
    compute_histograms,
    pack_blocks,
    unpack_block,
)

# Gains within this relative tolerance differ only by summation order. Ties go to the first feature and bin.
_TIE_TOLERANCE = 1e-11
_TREES_PER_CHECKPOINT = 40
_NODES_PER_TASK = 16


@dataclass(frozen=True)
class EnsembleParams:
    """Hyperparameters of one ensemble. ``learning_rate`` applies to every tree after the first."""

    n_trees: int
    max_depth: int
    min_leaf_rows: int
    learning_rate: float


@dataclass(frozen=True)
class Node:
    """A tree node with its row count and mean residual. ``split`` is (feature, last left bin), or None for a leaf."""

    n_rows: int
    mean: float
    split: tuple[int, int] | None = None
    gain: float = 0.0


Tree = dict[Path, Node]


def child_paths(path: Path, node: Node) -> list[Path]:
    """Return the paths of a node's left and right children, or an empty list for a leaf."""
    return (
        [(*path, (*node.split, is_left)) for is_left in (True, False)]
        if node.split
        else []
    )


def _find_best_split(histogram: np.ndarray, min_leaf_rows: float) -> list[Node]:
    """Find the split with the largest variance reduction. Return the node followed by its children, if any."""
    n_left, sum_left = cumulative = histogram.cumsum(axis=2)
    n_right, sum_right = cumulative[:, :, -1:] - cumulative
    n_rows = int(n_left[0, -1])
    mean = float(sum_left[0, -1] / n_left[0, -1])
    mean_left = sum_left / np.maximum(n_left, 1)
    mean_right = sum_right / np.maximum(n_right, 1)
    gains = np.where(
        np.minimum(n_left, n_right) >= min_leaf_rows,
        n_left * n_right * ((mean_left - mean_right) / n_rows) ** 2,
        0,
    )
    if gains.max() <= np.finfo(float).eps * mean**2:
        return [Node(n_rows, mean)]
    best_split = divmod(
        int(np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))), gains.shape[1]
    )
    children = (
        Node(int(counts[best_split]), float(means[best_split]))
        for counts, means in ((n_left, mean_left), (n_right, mean_right))
    )
    return [Node(n_rows, mean, best_split, float(gains[best_split])), *children]


def _aggregate_histograms(
    blocks: RDD, nodes: Sequence[tuple[int, Path]], n_bins: int
) -> dict[tuple[int, Path], np.ndarray]:
    partial_histograms = blocks.mapPartitions(
        partial(compute_histograms, nodes=nodes, n_bins=n_bins)
    )
    merged_histograms = partial_histograms.reduceByKey(
        add, 1 + len(nodes) // _NODES_PER_TASK
    )
    return {
        nodes[node_index]: histogram
        for node_index, histogram in merged_histograms.collect()
    }


def _fit_next_trees(
    blocks: RDD,
    param_sets: Sequence[EnsembleParams],
    residual_sources: dict[int, int],
    n_bins: int,
) -> dict[int, Tree]:
    """Fit the next tree of each ensemble in ``residual_sources``, which maps it to the one whose residuals it uses."""
    trees = {ensemble_id: {} for ensemble_id in residual_sources}
    level = [(ensemble_id, ()) for ensemble_id in residual_sources]
    histograms = _aggregate_histograms(
        blocks,
        [(source_id, ()) for source_id in sorted(set(residual_sources.values()))],
        n_bins,
    )
    while level:
        next_level, pending_subtractions = [], {}
        for ensemble_id, path in level:
            tree, params, source_id = (
                trees[ensemble_id],
                param_sets[ensemble_id],
                residual_sources[ensemble_id],
            )
            tree[path], *children = _find_best_split(
                histograms[source_id, path],
                params.min_leaf_rows if params.max_depth else np.inf,
            )
            paths = child_paths(path, tree[path])
            tree.update(zip(paths, children, strict=True))
            if children and len(path) + 1 < params.max_depth:
                smaller_child, larger_child = (
                    paths
                    if children[0].n_rows <= children[1].n_rows
                    else reversed(paths)
                )
                pending_subtractions[source_id, smaller_child] = (
                    larger_child,
                    histograms[source_id, path],
                )
                next_level += [(ensemble_id, child) for child in paths]
        level = next_level
        histograms = (
            _aggregate_histograms(blocks, list(pending_subtractions), n_bins)
            if next_level
            else {}
        )
        for (source_id, smaller_child), (
            larger_child,
            parent_histogram,
        ) in pending_subtractions.items():
            histograms[source_id, larger_child] = (
                parent_histogram - histograms[source_id, smaller_child]
            )
    return trees


def fit_ensembles(
    df: DataFrame, cuts: Sequence[np.ndarray], param_sets: Sequence[EnsembleParams]
) -> list[list[Tree]]:
    """Fit one ensemble per parameter set on all of ``df`` with squared loss, and return the trees of each.

    All columns must be doubles, with the label last. ``cuts`` holds up to 255 ascending split thresholds per feature.
    """
    n_bins = max(map(len, cuts)) + 1
    ensembles = [[] for _ in param_sets]
    residual_sources = dict.fromkeys(range(len(param_sets)), 0)
    cached_rdds = [
        df.mapInArrow(partial(pack_blocks, cuts=cuts), PACKED_SCHEMA).rdd.map(
            unpack_block
        )
    ]
    try:
        for iteration in range(1, max(params.n_trees for params in param_sets) + 1):
            blocks = cached_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if iteration % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            updates, next_sources = {}, {}
            for ensemble_id, tree in _fit_next_trees(
                blocks, param_sets, residual_sources, n_bins
            ).items():
                ensembles[ensemble_id].append(tree)
                if iteration < param_sets[ensemble_id].n_trees:
                    tree_weight = (
                        param_sets[ensemble_id].learning_rate if iteration > 1 else 1
                    )
                    update = residual_sources[ensemble_id], {
                        path: tree_weight * node.mean
                        for path, node in tree.items()
                        if not node.split
                    }
                    next_sources[ensemble_id] = next(
                        (
                            other_id
                            for other_id in updates
                            if updates[other_id] == update
                        ),
                        ensemble_id,
                    )
                    updates[next_sources[ensemble_id]] = update
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            cached_rdds.append(blocks.map(partial(add_trees, trees=updates)))
            residual_sources = next_sources
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return ensembles
