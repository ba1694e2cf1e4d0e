"""Strict parsing of text fields. Plain Spark casts also accept ``1d``, ``inf`` and timestamps with no offset."""

from __future__ import annotations

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?[+-]\d\d:\d\d\z"
# Possessive quantifiers keep matching linear on long runs of digits.
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"


def parse_timestamp(text: str) -> str:
    """The instant written like ``2022-10-30 02:30:00.5+01:00``, or null if it is no real time."""
    return f"IF({text} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP_LTZ), NULL)"


def parse_measurement(text: str) -> str:
    """Parse an ASCII decimal as a double. Empty fields and ``NaN`` become null; other input becomes non-finite."""
    return (
        f"CASE WHEN coalesce({text}, '') IN ('', 'NaN') THEN NULL "
        f"WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN CAST({text} AS DOUBLE) ELSE double('nan') END"
    )
