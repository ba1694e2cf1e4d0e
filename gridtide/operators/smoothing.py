"""Exponential smoothing over a full time series, computed in blocks instead of row by row."""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil, log10

from pyspark.sql import DataFrame

from gridtide.functions.literals import double
from gridtide.operators.folds import with_row_numbers
from gridtide.operators.frames import extend, project
from gridtide.operators.groups import (
    GroupSpec,
    with_lookback_windows,
    with_running_sums,
)

_MAX_BLOCK_ROWS = 1024
# In orders of magnitude: the maximum weight within a block, and the point at which a double underflows to zero.
_WEIGHT_DIGITS = 150
_UNDERFLOW_DIGITS = 324


def with_exponential_smoothing(
    df: DataFrame, groups: GroupSpec, column: str, alphas: Mapping[str, float]
) -> DataFrame:
    """Add an exponentially smoothed level of ``column`` for each named smoothing factor in ``alphas``.

    The level starts at the first value, then follows ``alpha * value + (1 - alpha) * previous level``.
    Rows are ordered by ``ts``, and ``column`` must be non-null.

    The recurrence is linear, so each level is a running weighted sum within its block plus the decayed
    final level of the previous block. That carry-over is accumulated from the sums of all earlier blocks
    whose weight does not underflow to zero in double precision.
    """
    if not all(0 < alpha < 1 for alpha in alphas.values()):
        raise ValueError("smoothing weights must lie strictly between 0 and 1")
    digits_per_row = [-log10(1 - alpha) for alpha in alphas.values()]
    block_size = min(_MAX_BLOCK_ROWS, int(_WEIGHT_DIGITS / max(digits_per_row)))
    lookback_blocks = ceil(_UNDERFLOW_DIGITS / (min(digits_per_row) * block_size))
    decays = {name: double(1 - alpha) for name, alpha in alphas.items()}

    numbered = with_row_numbers(df, groups, ["ts"])
    blocks = extend(
        numbered, stretch=f"row_no div {block_size}", place=f"row_no % {block_size}"
    )
    weighted_terms = {
        name: f"IF(row_no = 0, 1D, {double(alpha)}) * {column} * pow({decays[name]}, -place)"
        for name, alpha in alphas.items()
    }
    block_key = (*groups.keys, "stretch")
    running_sums = with_running_sums(
        blocks, GroupSpec(block_key, oversized=False), ["place"], weighted_terms
    )
    local_levels = extend(
        running_sums,
        **{name: f"{name} * pow({decay}, place)" for name, decay in decays.items()},
    )

    block_ends = local_levels.filter(f"place = {block_size - 1}").select(
        *block_key, *alphas
    )
    window_exprs = {f"ends_{name}": f"collect_list({name})" for name in alphas}
    frame = f"ROWS BETWEEN {lookback_blocks} PRECEDING AND CURRENT ROW"
    carry_exprs = {
        f"carry_{name}": f"aggregate(ends_{name}, 0D, (level, block) -> level * pow({decay}, {block_size}) + block)"
        for name, decay in decays.items()
    }
    recent_block_ends = with_lookback_windows(
        block_ends, groups, ["stretch"], window_exprs, lookback_blocks, frame
    )
    carry_levels = project(
        recent_block_ends, groups.keys, stretch="stretch + 1", **carry_exprs
    )
    level_exprs = {
        name: f"{name} + coalesce(carry_{name}, 0D) * pow({decay}, place + 1)"
        for name, decay in decays.items()
    }
    return project(
        local_levels.join(carry_levels, list(block_key), "left"),
        df.columns,
        **level_exprs,
    )
