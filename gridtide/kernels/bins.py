"""Binned training data blocks (one byte per feature value) and the histograms used to find tree splits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

PACKED_SCHEMA = "bins binary, labels binary"

# The splits from a tree's root to a node, each as (feature index, last bin of the left child, whether to go left).
Path = tuple[tuple[int, int, bool], ...]
# Bins indexed by feature and row, labels indexed by row, and predictions indexed by ensemble and row.
Block = tuple[np.ndarray, np.ndarray, dict[int, np.ndarray]]

_BLOCK_ROWS = 100_000


def pack_blocks(
    batches: Iterable[pa.RecordBatch], cuts: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin the features and yield one row per block. The last column is the label; upper bin edges are inclusive."""
    bins, labels = [], []

    def serialize_block() -> pa.RecordBatch:
        return pa.record_batch(
            {
                "bins": [np.hstack(bins).tobytes()],
                "labels": [np.hstack(labels).tobytes()],
            }
        )

    for batch in batches:
        *features, label = columns = [
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        ]
        if not all(np.isfinite(column).all() for column in columns):
            raise ValueError("features and labels must be finite")
        bins.append(np.array(list(map(np.searchsorted, cuts, features)), np.uint8))
        labels.append(label.copy())
        if sum(map(len, labels)) >= _BLOCK_ROWS:
            yield serialize_block()
            bins, labels = [], []
    if sum(map(len, labels)):
        yield serialize_block()


def unpack_block(packed: Sequence[bytes]) -> Block:
    """Deserialize a row from :func:`pack_blocks` into a block with no predictions."""
    bins = np.frombuffer(packed[0], np.uint8)
    labels = np.frombuffer(packed[1], np.float64)
    return bins.reshape(-1, len(labels)), labels, {}


def _get_node_row_indices(bins: np.ndarray, path: Path) -> np.ndarray:
    mask = np.ones(bins.shape[1], bool)
    for feature, split_bin, is_left in path:
        mask &= bins[feature] <= split_bin if is_left else bins[feature] > split_bin
    return np.flatnonzero(mask)


def compute_histograms(
    blocks: Iterable[Block], nodes: Sequence[tuple[int, Path]], n_bins: int
) -> Iterable[tuple[int, np.ndarray]]:
    """Compute row counts and residual sums by feature and bin for each ``(ensemble, path)`` node.

    Features are aggregated in pairs to halve the work: the marginals of a joint histogram give both features' totals.
    """
    histograms = {}
    for bins, labels, predictions in blocks:
        paired_bins = bins[::2] * np.uint16(n_bins)
        paired_bins[: len(bins) // 2] += bins[1::2]
        joint_histograms = np.empty((2, len(paired_bins), n_bins, n_bins))
        counts, sums = joint_histograms.reshape(2, len(paired_bins), -1)
        for node_idx, (ensemble, path) in enumerate(nodes):
            rows = _get_node_row_indices(bins, path) if path else slice(None)
            residuals = labels[rows] - (
                predictions[ensemble][rows] if predictions else 0
            )
            for pair_idx, column in enumerate(paired_bins):
                bin_indices = (column.take(rows) if path else column).astype(np.intp)
                counts[pair_idx] = np.bincount(bin_indices, minlength=n_bins**2)
                sums[pair_idx] = np.bincount(bin_indices, residuals, n_bins**2)
            marginals = np.stack(
                [joint_histograms.sum(axis=3), joint_histograms.sum(axis=2)], axis=2
            )
            histograms[node_idx] = (
                histograms.get(node_idx, 0)
                + marginals.reshape(2, -1, n_bins)[:, : len(bins)]
            )
    return histograms.items()


def add_trees(block: Block, trees: dict[int, tuple[int, dict[Path, float]]]) -> Block:
    """Compute each ensemble's predictions by adding its new leaf values to those of its base ensemble."""
    bins, labels, prev_predictions = block
    predictions = {}
    for ensemble, (base_ensemble, leaves) in trees.items():
        predictions[ensemble] = (
            prev_predictions[base_ensemble].copy()
            if prev_predictions
            else np.zeros(len(labels))
        )
        for path, value in leaves.items():
            predictions[ensemble][_get_node_row_indices(bins, path)] += value
    return bins, labels, predictions
