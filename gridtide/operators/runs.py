"""Time-ordered operations on meter readings that avoid processing a whole meter in one task.

The readings are the largest table, so they are partitioned into time blocks, which requires no sampling
or materialization. Each block is aggregated independently; only boundary results are merged per meter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridtide.functions.clock import DAY, MINUTE, micros_between, interval_index
from gridtide.operators.frames import extend, summarize
from gridtide.operators.groups import GroupSpec
from gridtide.recipe import METER_KEY

METER_BLOCK_KEY = (*METER_KEY, "block")
_BLOCK_WINDOW_SPEC = f"PARTITION BY {', '.join(METER_BLOCK_KEY)} ORDER BY ts"
BLOCK_WINDOW = f"OVER ({_BLOCK_WINDOW_SPEC})"
FULL_BLOCK_WINDOW = f"OVER ({_BLOCK_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
_SHORT_BLOCK_DURATION = 15 * MINUTE


def aggregate_by_timestamp(readings: DataFrame, /, **aggregates: str) -> DataFrame:
    """Aggregate to one row per meter, ``block`` and ``ts``, for use with :data:`BLOCK_WINDOW`.

    Blocks default to one day, and the aggregation and windows share one shuffle. If any meter-day is
    oversized (e.g. from duplicates), rows are pre-aggregated before the shuffle and shorter blocks are used.
    """
    daily_blocks = extend(readings, block=interval_index("ts", DAY))
    if GroupSpec.measure(daily_blocks, METER_BLOCK_KEY).oversized:
        blocks = extend(readings, block=interval_index("ts", _SHORT_BLOCK_DURATION))
    else:
        blocks = daily_blocks.repartition(*METER_BLOCK_KEY)
    return summarize(blocks, [*METER_BLOCK_KEY, "ts"], **aggregates)


def get_latest_readings(frequency: DataFrame) -> DataFrame:
    """Return the last received non-null ``va`` per meter and timestamp, breaking ties by highest value."""
    return aggregate_by_timestamp(
        frequency.filter("va IS NOT NULL"), va="max(struct(received_at, va)).va"
    )


def find_runs(
    readings: DataFrame, state: str, keep: str, max_gap: int | None = None
) -> DataFrame:
    """Find each meter's maximal runs of consecutive readings with the same ``state`` (gaps and islands).

    ``readings`` must come from :func:`get_latest_readings`, and ``state`` must be a non-null expression.
    A gap of more than ``max_gap`` microseconds also ends a run. Returns the runs that satisfy ``keep``,
    with the meter key, ``state``, ``start_ts``, ``end_ts``, ``n_readings``, ``min_va`` and ``max_va``.
    """

    def continues_run_sql(window: str, end_column: str, start_column: str) -> str:
        gap = micros_between(f"lag({end_column}) {window}", start_column)
        within_max_gap = "true" if max_gap is None else f"{gap} <= {max_gap}"
        return f"(state <=> lag(state) {window} AND {within_max_gap})"

    flagged_readings = extend(
        extend(readings, state=state),
        starts=f"NOT {continues_run_sql(BLOCK_WINDOW, 'ts', 'ts')}",
        ends_block=f"lead(ts) {BLOCK_WINDOW} IS NULL",
    )
    segments = summarize(
        extend(flagged_readings, piece=f"count_if(starts) {BLOCK_WINDOW}"),
        [*METER_BLOCK_KEY, "piece", "state"],
        start_ts="min(ts)",
        end_ts="max(ts)",
        n_readings="count(*)",
        min_va="min(va)",
        max_va="max(va)",
        at_edge="piece = 1 OR max(ends_block)",
    )
    # A segment that touches no block boundary is already a complete run and gets its own window partition below.
    segments = extend(
        segments.filter(f"at_edge OR ({keep})"), finished="IF(at_edge, NULL, start_ts)"
    )
    cross_block_window = (
        f"OVER (PARTITION BY {', '.join(METER_KEY)}, finished ORDER BY start_ts)"
    )
    flagged_segments = extend(
        segments,
        starts=f"piece > 1 OR NOT {continues_run_sql(cross_block_window, 'end_ts', 'start_ts')}",
    )
    runs = summarize(
        extend(flagged_segments, run=f"count_if(starts) {cross_block_window}"),
        [*METER_KEY, "finished", "run", "state"],
        start_ts="min(start_ts)",
        end_ts="max(end_ts)",
        n_readings="sum(n_readings)",
        min_va="min(min_va)",
        max_va="max(max_va)",
    )
    return runs.filter(keep).drop("finished", "run")
