"""Skew-aware window functions that stay parallel regardless of group size.

A window processes each group in a single task. That is the cheapest plan for small groups, since any number
of windows can share one shuffle, but the worst when one group holds much of the table. Jobs therefore measure
group sizes first, and these operators switch to a plan that splits groups across tasks if any is oversized.
Both plans return the same rows. Keys must not be null.

The same row count determines how many tasks a step needs. Adaptive query execution (AQE) uses compressed shuffle
bytes, which greatly understate memory use once rows are widened, copied and sorted, and it never adds partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from gridtide.functions.literals import quote_identifier
from gridtide.operators.frames import extend, top_n_per_key, project, summarize
from gridtide.operators.lookup import LookupTable, attach
from gridtide.workspace import materialize

GROUP_ROWS_SETTING = "spark.gridtide.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 250_000
TASK_CELLS_SETTING = "spark.gridtide.maxTaskCells"
_DEFAULT_MAX_TASK_CELLS = 20_000_000
# Smaller ranges do not justify the overhead of a separate task or output file.
_MIN_RANGE_ROWS = 50_000

# Range ID column added by :func:`repartition_by_range` when section sizes are provided.
RANGE = "_range"

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, to process in a single task."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))


def _estimate_task_count(spark: SparkSession, n_cells: int) -> int | None:
    """Estimate the number of tasks needed to hold ``n_cells`` values in memory. Return None if they fit in one."""
    n_tasks = ceil(
        n_cells / int(spark.conf.get(TASK_CELLS_SETTING, str(_DEFAULT_MAX_TASK_CELLS)))
    )
    return max(n_tasks, spark.sparkContext.defaultParallelism) if n_tasks > 1 else None


@dataclass(frozen=True)
class Sections:
    """Row counts for a table's sections: a small number of coarse logical partitions, such as dates.

    Attributes:
        key: SQL expression for a row's section ID.
        sizes: The row count (``_size``) of each section ID (``_section``).
    """

    key: str
    sizes: pa.Table


def repartition_by_range(
    df: DataFrame,
    order_by: Sequence[str],
    n_rows: int,
    sections: Sections | None = None,
) -> DataFrame:
    """Range-partition about ``n_rows`` rows on ``order_by`` into partitions small enough to sort in memory.

    Spark scans the input an extra time to sample range boundaries. Pass ``sections`` to skip that scan if it is
    enough to co-locate rows with equal ``order_by`` values and keep each section in few partitions. This adds the
    :data:`RANGE` column, which downstream steps must include in their keys to avoid another shuffle.
    """
    n_tasks = _estimate_task_count(df.sparkSession, n_rows * len(df.columns))
    if sections is not None:
        return _repartition_by_section_ranges(df, order_by, n_rows, sections, n_tasks)
    return (
        df.repartitionByRange(n_tasks, *order_by)
        if n_tasks
        else df.repartitionByRange(*order_by)
    )


def _repartition_by_section_ranges(
    df: DataFrame,
    order_by: Sequence[str],
    n_rows: int,
    sections: Sections,
    n_tasks: int | None,
) -> DataFrame:
    """Repartition into equal ranges by cumulative section size, combining small sections and splitting large ones.

    A row's offset within its section is determined by a hash of ``order_by``.
    """
    spark = df.sparkSession
    n_tasks = n_tasks or min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        n_rows // _MIN_RANGE_ROWS + 1,
    )
    # Scale up the task count to account for the added range ID column.
    n_tasks += ceil((n_tasks - 1) / len(df.columns))

    section_offsets = sections.sizes.append_column(
        "_end", pc.cumulative_sum(sections.sizes["_size"])
    )
    lookup = LookupTable.stored(
        spark.createDataFrame(section_offsets), len(section_offsets)
    )
    joined_df = attach(extend(df, _section=sections.key), lookup, ["_section"])
    position_expr = f"_end - _size + pmod(xxhash64({', '.join(order_by)}), _size)"
    with_range_df = project(
        joined_df,
        df.columns,
        **{RANGE: f"CAST(({position_expr}) div {n_rows // n_tasks + 1} AS INT)"},
    )
    return with_range_df.repartitionById(n_tasks, RANGE)


@dataclass(frozen=True)
class GroupSpec:
    """A table's grouping keys and the size statistics used to choose an execution plan.

    Attributes:
        keys: The grouping columns.
        oversized: Whether any group is too large for one task.
        stored: Whether the table is already materialized.
        n_rows: The total row count across all groups, or 0 if not measured.
        sections: Row counts per section, if measured.
    """

    keys: tuple[str, ...]
    oversized: bool
    stored: bool = False
    n_rows: int = 0
    sections: Sections | None = None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
    ) -> GroupSpec:
        """Measure group sizes, reading only the key columns. The result is also valid for any subset of ``df``.

        Set ``by`` to a subset of the keys to count section sizes in the same pass. These counts are collected to
        the driver, so use low-cardinality columns such as dates.
        """
        group_sizes_df = df.groupBy(*keys).count()
        sections = None
        if by:
            # Hashing makes the join key null-safe. A hash collision just merges the affected sections.
            section_key = f"xxhash64({', '.join(by)})"
            section_stats_df = summarize(
                extend(group_sizes_df, _section=section_key),
                ["_section"],
                _size="sum(count)",
                largest="max(count)",
            )
            section_stats = section_stats_df.toArrow().sort_by("_section")
            max_size = max(section_stats["largest"].to_pylist(), default=0)
            n_rows = sum(section_stats["_size"].to_pylist())
            sections = Sections(section_key, section_stats.drop_columns("largest"))
        else:
            max_size, n_rows = group_sizes_df.selectExpr(
                "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
            ).first()
        return cls(
            tuple(keys),
            max_size > max_group_rows(df.sparkSession),
            n_rows=n_rows,
            sections=sections,
        )

    def within(self, *keys: str) -> GroupSpec:
        """Return a copy of this spec with additional grouping keys."""
        return replace(self, keys=(*self.keys, *keys))

    def gather(
        self, df: DataFrame, cells_per_row: int, even_if_small: bool = False
    ) -> DataFrame:
        """Repartition by the grouping keys, with enough partitions for all steps up to the next shuffle.

        ``cells_per_row`` estimates how many values those steps hold in total per measured row. Tables with oversized
        groups are returned unchanged. So are small tables, unless ``even_if_small`` is set to let several steps
        share one shuffle.
        """
        if self.oversized:
            return df
        n_tasks = _estimate_task_count(df.sparkSession, self.n_rows * cells_per_row)
        if n_tasks:
            return df.repartition(n_tasks, *self.keys)
        return df.repartition(*self.keys) if even_if_small else df

    def store_once(self, df: DataFrame) -> tuple[DataFrame, GroupSpec]:
        """Materialize ``df`` if any group is oversized, so :func:`with_group_aggregates` need not on every call."""
        return materialize(df) if self.oversized else df, replace(self, stored=True)


GLOBAL_GROUP = GroupSpec((), oversized=True)


def _over_clause(
    keys: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def _assign_range_blocks(
    df: DataFrame, group_spec: GroupSpec, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the table into evenly sized blocks and add the partition ID as ``_block``.

    Range boundaries are sampled, so the result is materialized to stop a retry from producing different ones.
    """
    return materialize(
        extend(
            repartition_by_range(df, [*group_spec.keys, *order_by], group_spec.n_rows),
            _block="spark_partition_id()",
        )
    )


def with_group_aggregates(
    df: DataFrame, group_spec: GroupSpec, /, **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to every row. Each must be a single function call, such as ``avg(x)``."""
    if group_spec.oversized:
        df = df if group_spec.stored else materialize(df)
        joined_df = attach(
            df, summarize(df, group_spec.keys, **aggregates), group_spec.keys
        )
        return project(joined_df, [*df.columns, *aggregates])
    return extend(
        df,
        **{
            name: f"{expr} {_over_clause(group_spec.keys)}"
            for name, expr in aggregates.items()
        },
    )


def with_lookback_windows(
    df: DataFrame,
    group_spec: GroupSpec,
    order_by: Sequence[str],
    window_exprs: Mapping[str, str],
    reach: int,
    frame: str = "",
) -> DataFrame:
    """Add window expressions, such as ``lag(x, 2)``, that look back at most ``reach`` rows within the group.

    ``order_by`` must be unique within a group. If any group is oversized, the table is split into blocks, each
    padded with copies of the preceding rows. The overlap is measured in rows, not time, so it spans any time gap.
    """
    if not group_spec.oversized:
        window = _over_clause(group_spec.keys, order_by, frame)
        return extend(
            df, **{name: f"{expr} {window}" for name, expr in window_exprs.items()}
        )

    blocks_df = _assign_range_blocks(df, group_spec, order_by)
    block_keys = (*group_spec.keys, "_block")
    tails_df = top_n_per_key(
        blocks_df,
        block_keys,
        ", ".join(f"{name} DESC" for name in order_by),
        reach,
        "_from_end",
    )
    lookahead_window = _over_clause(
        group_spec.keys, order_by, f"ROWS BETWEEN 1 FOLLOWING AND {reach} FOLLOWING"
    )
    with_targets_df = extend(
        tails_df,
        _borrowers=f"array_remove(collect_set(_block) {lookahead_window}, _block)",
    )
    overlap_df = project(
        with_targets_df, df.columns, _block="explode(_borrowers)", _lent="true"
    )

    window = _over_clause(block_keys, order_by, frame)
    padded_df = extend(blocks_df, _lent="false").unionByName(overlap_df)
    windowed_df = extend(
        padded_df, **{name: f"{expr} {window}" for name, expr in window_exprs.items()}
    )
    return windowed_df.filter("NOT _lent").drop("_block", "_lent")


def with_running_sums(
    df: DataFrame,
    group_spec: GroupSpec,
    order_by: Sequence[str],
    value_exprs: Mapping[str, str],
    frame: str = _CUMULATIVE_FRAME,
) -> DataFrame:
    """Add running sums of ``value_exprs`` from the group start to the end of ``frame``, or 0 if there are no values.

    If any group is oversized, sums are computed per block and offset by the total of the preceding blocks.
    """
    if not group_spec.oversized:
        window = _over_clause(group_spec.keys, order_by, frame)
        return extend(
            df,
            **{
                name: f"coalesce(sum({expr}) {window}, 0)"
                for name, expr in value_exprs.items()
            },
        )

    blocks_df = _assign_range_blocks(df, group_spec, order_by)
    block_keys = (*group_spec.keys, "_block")
    offset_cols = {name: f"_before_{name}" for name in value_exprs}
    block_totals_df = summarize(
        blocks_df,
        block_keys,
        **{offset_cols[name]: f"sum({expr})" for name, expr in value_exprs.items()},
    )
    preceding_window = _over_clause(
        group_spec.keys, ["_block"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offset_exprs = {
        name: f"sum({quote_identifier(name)}) {preceding_window}"
        for name in offset_cols.values()
    }
    offsets_df = project(
        block_totals_df,
        block_keys,
        _continues=f"count(*) {preceding_window} > 0",
        **offset_exprs,
    )
    # Only a block's first group can continue from an earlier block, so at most one row per partition is broadcast.
    joined_df = blocks_df.join(
        broadcast(offsets_df.filter("_continues")), list(block_keys), "left"
    )

    window = _over_clause(block_keys, order_by, frame)
    sum_exprs = {
        name: f"coalesce(sum({expr}) {window}, 0) + coalesce({quote_identifier(offset_cols[name])}, 0)"
        for name, expr in value_exprs.items()
    }
    return project(joined_df, df.columns, **sum_exprs)


def with_sums_and_totals(
    df: DataFrame,
    group_spec: GroupSpec,
    order_by: Sequence[str],
    running: Mapping[str, str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add ``running`` sums and group ``totals`` of the given expressions, in one pass if no group is oversized."""
    if group_spec.oversized:
        total_exprs = {name: f"sum({expr})" for name, expr in totals.items()}
        return with_group_aggregates(
            with_running_sums(df, group_spec, order_by, running),
            group_spec,
            **total_exprs,
        )
    cumulative_window, group_window = (
        _over_clause(group_spec.keys, order_by, frame)
        for frame in (_CUMULATIVE_FRAME, _UNBOUNDED_FRAME)
    )
    return extend(
        df,
        **{
            name: f"coalesce(sum({expr}) {cumulative_window}, 0)"
            for name, expr in running.items()
        },
        **{name: f"sum({expr}) {group_window}" for name, expr in totals.items()},
    )
