"""Expressions for time slots and local calendar fields.

All calculations use epoch microseconds, so results are independent of the session time zone and the two
occurrences of the repeated hour at the end of daylight saving time (DST) remain distinct.
"""

from __future__ import annotations

from collections.abc import Sequence

from gridtide.functions.literals import string
from gridtide.recipe import DEFAULT_FEATURE_CONFIG

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Time fields mapped to (unit length, cycle length) in microseconds.
_CLOCK_FIELDS = {
    "second": (SECOND, MINUTE),
    "minute": (MINUTE, HOUR),
    "hour": (HOUR, DAY),
    "time_of_day": (MINUTE, DAY),
}
# Date fields mapped to Spark SQL functions. Weekdays start at Monday = 0.
_DATE_FIELDS = {
    "dayofweek": "weekday",
    "day": "dayofmonth",
    "dayofyear": "dayofyear",
    "month": "month",
    "quarter": "quarter",
    "year": "year",
}


def _floor(micros: str, step: int) -> str:
    return f"({micros} - pmod({micros}, {step}L))"


def interval_index(ts: str, step: int) -> str:
    """Return the number of whole intervals of ``step`` microseconds between the epoch and ``ts``."""
    return f"({_floor(f'unix_micros({ts})', step)} div {step}L)"


def interval_offset(ts: str, minutes: int = DEFAULT_FEATURE_CONFIG.slot_minutes) -> str:
    """Return the offset of ``ts`` within its UTC-aligned interval in microseconds, which is 0 on a boundary."""
    return f"pmod(unix_micros({ts}), {minutes * MINUTE}L)"


def floor_to_interval(
    ts: str, minutes: int = DEFAULT_FEATURE_CONFIG.slot_minutes
) -> str:
    """Round ``ts`` down to a UTC-aligned interval boundary, by default the start of its slot."""
    return f"timestamp_micros({_floor(f'unix_micros({ts})', minutes * MINUTE)})"


def is_interval_aligned(
    ts: str, minutes: int = DEFAULT_FEATURE_CONFIG.slot_minutes
) -> str:
    """Check whether ``ts`` falls exactly on an interval boundary."""
    return f"({interval_offset(ts, minutes)} = 0)"


def in_head(
    ts: str,
    head_minutes: int = DEFAULT_FEATURE_CONFIG.head_minutes,
    minutes: int = DEFAULT_FEATURE_CONFIG.slot_minutes,
) -> str:
    """Check whether ``ts`` is in the first ``head_minutes`` of its slot (inclusive, at microsecond precision)."""
    return f"({interval_offset(ts, minutes)} <= {head_minutes * MINUTE}L)"


def add_minutes(ts: str, minutes: int | str) -> str:
    """Add ``minutes`` of elapsed time to ``ts``."""
    return f"timestamp_micros(unix_micros({ts}) + ({minutes}) * {MINUTE}L)"


def micros_between(start_ts: str, end_ts: str) -> str:
    """Return the elapsed microseconds, negative if ``end_ts`` precedes ``start_ts``."""
    return f"(unix_micros({end_ts}) - unix_micros({start_ts}))"


def _to_wall_clock(ts: str, zone: str) -> str:
    """Shift ``ts`` so that its UTC representation matches the wall-clock time in ``zone``."""
    return f"from_utc_timestamp({ts}, {string(zone)})"


def utc_date(ts: str) -> str:
    """Return the date of ``ts`` in UTC."""
    return f"date_from_unix_date(CAST({interval_index(ts, DAY)} AS INT))"


def local_date(ts: str, zone: str = DEFAULT_FEATURE_CONFIG.zone) -> str:
    """Return the date of ``ts`` in ``zone``."""
    return utc_date(_to_wall_clock(ts, zone))


def local_month(ts: str, zone: str = DEFAULT_FEATURE_CONFIG.zone) -> str:
    """Return the first day of the month containing ``ts`` in ``zone``."""
    return f"trunc({local_date(ts, zone)}, 'month')"


def local_midnight(date: str, zone: str = DEFAULT_FEATURE_CONFIG.zone) -> str:
    """Return the timestamp at the start of ``date`` in ``zone``."""
    return f"to_utc_timestamp(timestamp_micros(unix_date({date}) * {DAY}L), {string(zone)})"


def calendar_field(ts: str, field: str, zone: str = DEFAULT_FEATURE_CONFIG.zone) -> str:
    """Extract a local time or date field by name. ``time_of_day`` is wall-clock minutes since 00:00."""
    if field in _CLOCK_FIELDS:
        unit, cycle = _CLOCK_FIELDS[field]
        return f"CAST(pmod(unix_micros({_to_wall_clock(ts, zone)}), {cycle}L) div {unit}L AS INT)"
    if field in _DATE_FIELDS:
        return f"{_DATE_FIELDS[field]}({local_date(ts, zone)})"
    raise ValueError(
        f"unknown calendar field {field!r}; use one of {[*_CLOCK_FIELDS, *_DATE_FIELDS]}"
    )


def utc_minute(ts: str) -> str:
    """Return the UTC minute of the hour. DST shifts by whole hours, so this groups rows like the local minute."""
    return f"CAST({interval_offset(ts, 60)} div {MINUTE}L AS INT)"


def holiday_flag(
    ts: str,
    dates: Sequence[str] = DEFAULT_FEATURE_CONFIG.holidays,
    zone: str = DEFAULT_FEATURE_CONFIG.zone,
) -> str:
    """Return 1 if the local date is a Saturday, a Sunday or one of the given ISO dates, otherwise 0."""
    day = local_date(ts, zone)
    is_holiday = (
        f"{day} IN ({', '.join(f'DATE {string(date)}' for date in dates)})"
        if dates
        else "false"
    )
    return f"CAST(weekday({day}) >= 5 OR {is_holiday} AS INT)"


def local_time(ts: str, zone: str = DEFAULT_FEATURE_CONFIG.zone) -> str:
    """Return the local time as a ``TIMESTAMP_NTZ``. For display only, as it is ambiguous when DST ends."""
    local_micros = f"unix_micros({_to_wall_clock(ts, zone)})"
    return f"timestampadd(MICROSECOND, {local_micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def local_time_text(
    ts: str, zone: str = DEFAULT_FEATURE_CONFIG.zone, fraction: bool = False
) -> str:
    """Text like ``2022-10-30 02:30:00+01:00``, with six fraction digits if asked for."""
    whole_second = f"timestamp_micros({_floor(f'unix_micros({ts})', SECOND)})"
    offset = f"({micros_between(ts, _to_wall_clock(ts, zone))} div {MINUTE}L)"
    parts = [f"CAST({local_time(whole_second, zone)} AS STRING)"]
    if fraction:
        parts += ["'.'", _zero_pad(f"pmod(unix_micros({ts}), {SECOND})", 6)]
    parts += [f"IF({offset} < 0, '-', '+')", _zero_pad(f"abs({offset}) div 60", 2)]
    parts += ["':'", _zero_pad(f"abs({offset}) % 60", 2)]
    return f"concat({', '.join(parts)})"


def _zero_pad(number: str, width: int) -> str:
    return f"lpad(CAST({number} AS STRING), {width}, '0')"
