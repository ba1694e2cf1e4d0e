"""Helpers for formatting Python values as SQL literals and identifiers."""

from __future__ import annotations


def quote_identifier(name: str) -> str:
    """Quote and escape a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Return a double literal. Without the suffix, Spark would parse ``0.02`` as a decimal."""
    return f"{float(value)!r}D"


def string(value: str) -> str:
    """Return an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
