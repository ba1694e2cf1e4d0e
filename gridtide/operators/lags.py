"""Row-based and time-based lag features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridtide.functions.clock import MINUTE, interval_index, interval_offset
from gridtide.functions.literals import quote_identifier
from gridtide.operators.frames import extend, project, summarize
from gridtide.operators.groups import GroupSpec, with_lookback_windows
from gridtide.recipe import DEFAULT_FEATURE_CONFIG

_MIN_BLOCK_SLOTS = 96


def delayed(column: str, index: int) -> str:
    """Return the name of a column's ``index``-th lag feature."""
    return f"{column}_delayed_{index}"


def with_row_lags(
    df: DataFrame,
    group_spec: GroupSpec,
    columns: Sequence[str],
    lags: Sequence[int] = DEFAULT_FEATURE_CONFIG.lags,
) -> DataFrame:
    """Add ``{column}_delayed_{i}``, the value ``lags[i]`` rows earlier in ``ts`` order, regardless of time gaps."""
    lag_exprs = {
        delayed(column, index): f"lag({quote_identifier(column)}, {lag})"
        for index, lag in enumerate(lags)
        for column in columns
    }
    return with_lookback_windows(df, group_spec, ["ts"], lag_exprs, reach=max(lags))


def with_slot_history(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    n_lags: int,
    slot_minutes: int = DEFAULT_FEATURE_CONFIG.slot_minutes,
) -> DataFrame:
    """For each distinct ``ts`` with a non-null value, collect the values exactly 1 to ``n_lags`` slots earlier.

    Returns the keys, ``ts``, the column and a ``history`` array, most recent slot first, with nulls for
    missing values. Packing values into blocks with a fixed number of slots avoids one self-join per lag:
    the table is shuffled once, and rows are deduplicated before that shuffle.
    """
    block_size = max(n_lags, _MIN_BLOCK_SLOTS)
    slot_micros = slot_minutes * MINUTE
    slots_df = project(
        df.filter(f"{column} IS NOT NULL"),
        keys,
        value=column,
        phase=interval_offset("ts", slot_minutes),
        slot=interval_index("ts", slot_micros),
    )
    current_block, overlap_block = (
        f"{slot} - pmod({slot}, {block_size})"
        for slot in ("slot", f"(slot + {n_lags})")
    )
    blocks_df = extend(
        slots_df,
        block=f"explode(array_distinct(array({current_block}, {overlap_block})))",
    )
    packed_df = summarize(
        blocks_df,
        [*keys, "phase", "block"],
        by_slot="map_from_entries(collect_set(struct(slot, value)))",
    )
    newest_first_expr = f"transform(sequence(block + {block_size - 1}, block - {n_lags}), slot -> by_slot[slot])"
    dense_df = extend(packed_df, dense=newest_first_expr)
    exploded_df = dense_df.selectExpr(
        "*", f"posexplode(slice(dense, 1, {block_size})) AS (age, value)"
    )
    return project(
        exploded_df.filter("value IS NOT NULL"),
        keys,
        ts=f"timestamp_micros((block + {block_size - 1} - age) * {slot_micros}L + phase)",
        **{column: "value"},
        history=f"slice(dense, age + 2, {n_lags})",
    )
