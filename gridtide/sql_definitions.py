"""Reference implementations of the jobs in single-node DuckDB SQL.

Each package keeps these queries in its ``sql`` folder. The tests compare every job with its reference query,
which also serves as a concise, exact specification of the result. ``${name}`` references another query.
"""

from __future__ import annotations

from pathlib import Path
from string import Template


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _files()


def get_sql_definition(name: str) -> str:
    """Return the definition as a single query over the input table views, with references inlined as subqueries."""
    template = Template(_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            dependency: f"(\n{get_sql_definition(dependency)})"
            for dependency in template.get_identifiers()
        }
    )
