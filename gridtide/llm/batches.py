"""Applies Python functions to text columns in Arrow batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type


def slice_by_bytes(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[slice]:
    """Split a batch into row slices of at most ``max_bytes`` plus one text. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_texts(
    text: Column,
    func_factory: Callable[[], Callable[[str], object]],
    return_type: pa.DataType,
) -> Column:
    """Apply a function to each text. ``func_factory`` builds the function and any lookup tables once per task."""

    @arrow_udf(from_arrow_type(return_type))
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                yield pa.array(
                    [func(text or "") for text in texts[row_slice].to_pylist()],
                    return_type,
                )

    return scan_texts(text)
