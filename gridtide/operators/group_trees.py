"""Per-group gradient-boosted regression trees, trained for all groups at once using aggregations.

Each pass over the data grows one level of every group's current tree: it aggregates residuals by group, node,
feature and bin, then picks each node's best split from those histograms. Only the histograms need to be shuffled,
and their size does not grow with the group's, so the same plan handles groups of ten rows or a billion.

A tree maps node IDs to splits. The root is node 1, and the children of node ``n`` are ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridtide.functions.literals import double, quote_identifier
from gridtide.operators.frames import (
    extend,
    project,
    union_by_name,
    summarize,
    max_row_per_key,
)
from gridtide.operators.groups import GroupSpec, with_sums_and_totals
from gridtide.operators.lookup import LookupTable, attach
from gridtide.workspace import materialize

# Use an odd bin count so that values equal to the mean, which are common, fall mid-bin rather than on a bin edge.
_N_BINS = 15
# Below this standard deviation, a feature is constant apart from floating-point error.
_MIN_STDDEV = 1e-9
# Residuals are quantized to multiples of 1 / _RESIDUAL_STEPS, making their sums exact regardless of summation order.
_RESIDUAL_STEPS = 1024
_CELLS_PER_SPLIT = 5


def _bin_features(feature_cols: Sequence[str]) -> str:
    """Return SQL that bins features by the group's ``scales``. Bins are roughly equal-frequency for Gaussian data."""
    values = ", ".join(
        f"CAST({quote_identifier(name)} AS DOUBLE)" for name in feature_cols
    )
    z_score = f"IF(x IS NOT NULL AND scale.spread > {double(_MIN_STDDEV)}, (x - scale.mean) / scale.spread, 0D)"
    bin_index = f"least(floor({_N_BINS} / (1 + exp(-1.7D * {z_score}))), {_N_BINS - 1})"
    return (
        f"zip_with(array({values}), scales, (x, scale) -> CAST({bin_index} AS TINYINT))"
    )


def _traverse_tree(depth: int | str) -> str:
    """Return SQL for the ``node`` and ``value`` reached by traversing ``tree`` to ``depth`` with a row's ``bins``."""
    split = "tree[place.node]"
    left_child = f"struct(2 * place.node AS node, {split}.low AS value)"
    right_child = f"struct(2 * place.node + 1 AS node, {split}.high AS value)"
    next_node = f"IF(bins[{split}.feature] <= {split}.bin, {left_child}, {right_child})"
    return f"aggregate(array_repeat(0, {depth}), struct(1 AS node, 0D AS value), (place, level) -> {next_node})"


def _find_best_splits(
    assigned_df: DataFrame, keys: Sequence[str], min_leaf_rows: int, tree_weight: float
) -> DataFrame:
    """Return the best ``splits`` for each group's current nodes. Unsplittable nodes route all rows left (``low``)."""
    exploded_df = assigned_df.selectExpr(
        *keys, "node", "residual", "posexplode(bins) AS (feature, bin)"
    )
    histograms_df = summarize(
        exploded_df,
        [*keys, "node", "feature", "bin"],
        n="count(*)",
        total="sum(residual)",
    )
    split_stats_df = with_sums_and_totals(
        histograms_df.repartition(*keys),
        GroupSpec((*keys, "node", "feature"), oversized=False),
        ["bin"],
        running={"n_low": "n", "sum_low": "total"},
        totals={"n_all": "n", "sum_all": "total"},
    ).filter(f"n_low = n_all OR least(n_low, n_all - n_low) >= {min_leaf_rows}")
    mean_left = "sum_low / n_low"
    mean_right = "coalesce(try_divide(sum_all - sum_low, n_all - n_low), 0D)"
    leaf_values = f"{double(tree_weight)} * {mean_left} AS low, {double(tree_weight)} * {mean_right} AS high"
    candidates_df = project(
        split_stats_df,
        [*keys, "node"],
        gain=f"pow({mean_left} - {mean_right}, 2) * n_low * (n_all - n_low) / n_all",
        split=f"struct(feature, IF(n_low = n_all, {_N_BINS}, bin) AS bin, {leaf_values})",
    )
    best_splits_df = max_row_per_key(
        candidates_df, [*keys, "node"], ["gain", "-split.feature", "split.bin"]
    )
    return summarize(
        best_splits_df,
        keys,
        splits="map_from_entries(collect_list(struct(node, split)))",
    )


def fit_group_trees(
    df: DataFrame,
    keys: Sequence[str],
    feature_cols: Sequence[str],
    label: str,
    n_trees: int,
    max_depth: int,
    min_leaf_rows: int,
    learning_rate: float,
) -> DataFrame:
    """Fit an independent model for each group. The first tree has weight 1.

    Training takes ``n_trees * max_depth`` passes regardless of the number of groups. Null features are mean-imputed.
    """
    if n_trees < 1 or max_depth < 1:
        raise ValueError("a model needs at least one tree of at least one level")

    def quantize(residual: str) -> str:
        return f"rint(({residual}) * {_RESIDUAL_STEPS}) / {_RESIDUAL_STEPS}"

    moment_exprs = (
        f"struct(avg({name}) AS mean, stddev_pop({name}) AS spread)"
        for name in map(quote_identifier, feature_cols)
    )
    group_stats_df = materialize(
        summarize(
            df, keys, n_train="count(*)", scales=f"array({', '.join(moment_exprs)})"
        )
    )
    n_groups = group_stats_df.count()
    with_scales_df = attach(
        df, LookupTable.stored(group_stats_df, n_groups, 2 * len(feature_cols)), keys
    )
    residuals_df = project(
        with_scales_df, keys, bins=_bin_features(feature_cols), residual=quantize(label)
    )
    tree_dfs = []
    for tree_index in range(n_trees):
        residuals_df = with_tree_df = materialize(residuals_df)
        tree_lookup = None
        for depth in range(max_depth):
            assigned_df = extend(
                with_tree_df,
                node=f"{_traverse_tree(depth)}.node" if tree_lookup else "1",
            )
            tree_df = _find_best_splits(
                assigned_df, keys, min_leaf_rows, learning_rate if tree_index else 1.0
            )
            if tree_lookup:
                tree_df = extend(
                    attach(tree_df, tree_lookup, keys),
                    splits="map_concat(tree, splits)",
                )
            tree_df = materialize(project(tree_df, keys, tree="splits"))
            tree_lookup = LookupTable.stored(
                tree_df, n_groups, _CELLS_PER_SPLIT * 2**max_depth
            )
            with_tree_df = attach(residuals_df, tree_lookup, keys)
        tree_dfs.append(extend(tree_df, number=str(tree_index)))
        residuals_df = project(
            with_tree_df,
            [*keys, "bins"],
            residual=quantize(f"residual - {_traverse_tree(max_depth)}.value"),
        )
    sorted_trees_expr = "array_sort(collect_list(struct(number, tree)), (a, b) -> a.number - b.number).tree"
    models_df = group_stats_df.join(
        summarize(
            union_by_name(*tree_dfs),
            keys,
            depth=str(max_depth),
            trees=sorted_trees_expr,
        ),
        list(keys),
    )
    return models_df.withMetadata("scales", {"features": list(feature_cols)})


def predict_group_trees(
    df: DataFrame, models_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``n_train`` and ``prediction`` from each group's materialized model. Both are 0 if the group has no model."""
    feature_cols = models_df.schema["scales"].metadata["features"]
    n_groups, n_splits = models_df.selectExpr(
        "count(*)", "max(size(trees) * shiftleft(1L, depth))"
    ).first()
    lookup = LookupTable.stored(
        models_df, n_groups, 2 * len(feature_cols) + _CELLS_PER_SPLIT * (n_splits or 0)
    )
    prediction_expr = f"aggregate(trees, 0D, (so_far, tree) -> so_far + {_traverse_tree('depth')}.value)"
    return project(
        attach(df, lookup, keys),
        df.columns,
        n_train="coalesce(n_train, 0)",
        prediction=f"coalesce(transform(array({_bin_features(feature_cols)}), bins -> {prediction_expr})[0], 0D)",
    )
