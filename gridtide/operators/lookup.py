"""Joins between a large table and a derived lookup table whose size is not known in advance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from gridtide.workspace import materialize

BROADCAST_CELLS_SETTING = "spark.gridtide.maxBroadcastCells"
_DEFAULT_MAX_BROADCAST_CELLS = 4_000_000


@dataclass(frozen=True)
class LookupTable:
    """A materialized table and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def stored(
        cls,
        rows: DataFrame,
        n_rows: int | None = None,
        cells_per_row: int | None = None,
    ) -> LookupTable:
        """Wrap a materialized table and check if it can be broadcast. Set ``cells_per_row`` for array or map columns."""
        broadcast_threshold = int(
            rows.sparkSession.conf.get(
                BROADCAST_CELLS_SETTING, str(_DEFAULT_MAX_BROADCAST_CELLS)
            )
        )
        n_rows = rows.count() if n_rows is None else n_rows
        return cls(
            rows, n_rows * (cells_per_row or len(rows.columns)) <= broadcast_threshold
        )


def attach(
    rows: DataFrame,
    lookup: DataFrame | LookupTable,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a narrow ``lookup`` to ``rows``, broadcasting it to avoid a shuffle if it is small enough.

    Profiles and key lists grow with the number of areas, so a plain DataFrame is materialized and counted first.
    Above the broadcast threshold this uses a sort-merge join and relies on AQE to split skewed keys in ``rows``.
    """
    if not isinstance(lookup, LookupTable):
        lookup = LookupTable.stored(materialize(lookup))
    return rows.join(
        broadcast(lookup.rows) if lookup.is_small else lookup.rows.hint("merge"),
        list(keys),
        how,
    )


def join_on_key(
    rows: DataFrame, right_dfs: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Left-join DataFrames that have one row per join key. Non-key column names must not overlap."""
    for right_df in right_dfs:
        existing_cols = {name.lower() for name in rows.columns if name not in join_keys}
        duplicate_cols = [
            name for name in right_df.columns if name.lower() in existing_cols
        ]
        if duplicate_cols:
            raise ValueError(
                f"the joined tables share columns other than their key: {duplicate_cols}"
            )
        rows = rows.join(right_df, list(join_keys), "left")
    return rows
