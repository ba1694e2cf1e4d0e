"""Pairwise column moments (centred sums of squares and cross products) for a single partition."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa

_PER_COLUMN_STATS = ("mean", "squares", "min", "max")
MOMENTS_SCHEMA = "a int, b int, n bigint, products double, " + ", ".join(
    f"{stat}_{side} double" for stat in _PER_COLUMN_STATS for side in "ab"
)

# One square matrix per statistic. Entry (a, b) describes column a over the rows where neither a nor b is missing.
_Moments = dict[str, np.ndarray]


def _compute_moments(batch: pa.RecordBatch) -> _Moments:
    values = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    n_cols = values.shape[1]
    not_null = ~np.isnan(values)
    # Process columns with the same null mask as one group; there are few distinct masks.
    cols_by_mask: dict[bytes, list[int]] = {}
    for column in range(n_cols):
        cols_by_mask.setdefault(not_null[:, column].tobytes(), []).append(column)

    defaults = {
        "n": 0,
        "products": 0.0,
        "mean": 0.0,
        "squares": 0.0,
        "min": np.nan,
        "max": np.nan,
    }
    moments = {
        name: np.full((n_cols, n_cols), value) for name, value in defaults.items()
    }
    for left_cols, right_cols in product(cols_by_mask.values(), repeat=2):
        valid_rows = np.flatnonzero(
            not_null[:, left_cols[0]] & not_null[:, right_cols[0]]
        )
        if len(valid_rows):
            left = values[np.ix_(valid_rows, left_cols)]
            right = values[np.ix_(valid_rows, right_cols)]
            centred = left - left.mean(axis=0)
            cells = np.ix_(left_cols, right_cols)
            moments["n"][cells] = len(valid_rows)
            moments["products"][cells] = centred.T @ (right - right.mean(axis=0))
            column_stats = (
                left.mean(axis=0),
                (centred**2).sum(axis=0),
                left.min(axis=0),
                left.max(axis=0),
            )
            for name, stat in zip(_PER_COLUMN_STATS, column_stats, strict=True):
                moments[name][cells] = stat[:, None]
    return moments


def _merge_moments(first: _Moments, second: _Moments) -> _Moments:
    """Merge the moments of two sets of rows using the update formula of Chan, Golub and LeVeque (1979)."""
    n = first["n"] + second["n"]
    weight = second["n"] / np.maximum(n, 1)
    delta = second["mean"] - first["mean"]
    weighted_delta = first["n"] * weight * delta
    return {
        "n": n,
        "products": first["products"] + second["products"] + weighted_delta * delta.T,
        "mean": first["mean"] + weight * delta,
        "squares": first["squares"] + second["squares"] + weighted_delta * delta,
        "min": np.fmin(first["min"], second["min"]),
        "max": np.fmax(first["max"], second["max"]),
    }


def _to_record_batch(moments: _Moments) -> pa.RecordBatch:
    a, b = (index.astype(np.int32) for index in np.triu_indices_from(moments["n"], 1))
    columns = {
        "a": a,
        "b": b,
        "n": moments["n"][a, b],
        "products": moments["products"][a, b],
    }
    for name in _PER_COLUMN_STATS:
        columns |= {f"{name}_a": moments[name][a, b], f"{name}_b": moments[name][b, a]}
    return pa.record_batch(
        {name: pa.array(column, from_pandas=True) for name, column in columns.items()}
    )


def compute_pairwise_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate all batches into one row of moments per column pair ``a < b``, using pairwise-complete rows."""
    batch_moments = map(_compute_moments, batches)
    if first := next(batch_moments, None):
        yield _to_record_batch(reduce(_merge_moments, batch_moments, first))
