"""Time ranges affected by a batch, used to prune partitions and filter rows of a stored table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame

from gridtide.functions.clock import DAY, HOUR, MINUTE, interval_index
from gridtide.operators.frames import extend, summarize

_EPOCH = date(1970, 1, 1)
# Keeps the filter small enough for Parquet predicate pushdown.
_MAX_RANGES = 32


@dataclass(frozen=True)
class TimeRanges:
    """Sorted, disjoint ranges in epoch microseconds, with inclusive bounds."""

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def covering(cls, ranges: Iterable[tuple[int, int]]) -> TimeRanges:
        """Merge the ranges, preserving only the largest gaps longer than an hour."""
        ranges = sorted(ranges)
        running_max_end = list(accumulate((end for _, end in ranges), max))
        gaps = sorted(
            ((ranges[i][0] - running_max_end[i - 1], i) for i in range(1, len(ranges))),
            reverse=True,
        )
        boundaries = sorted(
            {0, len(ranges), *(i for gap, i in gaps[: _MAX_RANGES - 1] if gap > HOUR)}
        )
        return cls(
            tuple(
                (ranges[start_index][0], running_max_end[end_index - 1])
                for start_index, end_index in pairwise(boundaries)
            )
        )

    @classmethod
    def of(
        cls, df: DataFrame, start_column: str = "ts", end_column: str | None = None
    ) -> TimeRanges:
        """Build ranges covering each row's start-to-end interval, collecting one aggregate per non-empty hour."""
        hourly_bounds_df = summarize(
            extend(df, _hour=interval_index(start_column, HOUR)),
            ["_hour"],
            since=f"unix_micros(min({start_column}))",
            until=f"unix_micros(max({end_column or start_column}))",
        )
        return cls.covering(
            (row.since, row.until) for row in hourly_bounds_df.collect()
        )

    def widened(self, minutes_before: int, minutes_after: int) -> TimeRanges:
        """Return the ranges padded by the given number of minutes on each side."""
        micros_before = minutes_before * MINUTE
        micros_after = minutes_after * MINUTE
        return TimeRanges.covering(
            (start - micros_before, end + micros_after) for start, end in self.ranges
        )

    def onwards(self) -> TimeRanges:
        """Return an open-ended range from the start of the first range."""
        return TimeRanges(
            tuple(
                (start, (date.max - _EPOCH).days * DAY) for start, _ in self.ranges[:1]
            )
        )

    def touch_week(self, partition_values: Mapping[str, str]) -> bool:
        """Return whether a weekly partition overlaps any of the ranges."""
        week_start = (date.fromisoformat(partition_values["week"]) - _EPOCH).days * DAY
        return any(
            week_start <= end and start < week_start + 7 * DAY
            for start, end in self.ranges
        )

    def contain(self, ts: str) -> str:
        """Return a SQL predicate that checks whether ``ts`` falls within any of the ranges."""
        predicates = (
            f"{ts} BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
            for start, end in self.ranges
        )
        return " OR ".join(predicates) or "false"
