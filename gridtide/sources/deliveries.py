"""Parse delivered CSV files (one file per input row) that may have malformed headers or lines.

Spark's CSV reader requires the same column order in all files and does not expose line numbers, so the
content is split with built-in string functions. All three feeds are parsed in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridtide.functions.literals import string
from gridtide.functions.parsing import parse_timestamp, parse_measurement
from gridtide.operators.frames import extend, project
from gridtide.recipe import SERIES_KEY
from gridtide.sources.feeds import GRID_FEEDS, FeedSpec

FILE_COLUMNS = ("file_id", "file_name", *SERIES_KEY, "received_at")
_VALUE_COLUMNS = tuple(name for feed in GRID_FEEDS for name in feed.values)
_CHUNK_LINES = 2000
_FIRST_LINE_EXPR = r"regexp_extract(content, r'(?s)\A\x{FEFF}?(.*?)(?:\r?\n|\z)', 1)"


def matches_feed_sql(feed: FeedSpec) -> str:
    """Return a SQL predicate that matches the feed's exact file name."""
    return f"file_name = '{feed.name}.csv'"


def _column_names_sql(columns: Sequence[str]) -> str:
    return f"array({', '.join(map(string, columns))})"


def _validate_headers(files_df: DataFrame) -> DataFrame:
    """Add each file's ``status``, ``rejection`` reason (if any) and column positions (``places``)."""
    required_cases = " ".join(
        f"WHEN {matches_feed_sql(feed)} THEN {_column_names_sql(['ts', *feed.values])}"
        for feed in GRID_FEEDS
    )
    headers_df = extend(
        files_df,
        header=f"split({_FIRST_LINE_EXPR}, ',')",
        required=f"CASE {required_cases} END",
    )
    checked_df = extend(
        headers_df,
        unclear="filter(required, name -> size(filter(header, field -> field = name)) != 1)",
    )
    position_expr = "IF(array_contains(required, name), CAST(array_position(header, name) - 1 AS INT), NULL)"
    validated_df = extend(
        checked_df,
        n_fields="size(header)",
        places=f"transform({_column_names_sql(['ts', *_VALUE_COLUMNS])}, name -> {position_expr})",
        rejection="""CASE WHEN required IS NULL THEN NULL
            WHEN coalesce(content, '') = '' THEN 'no content'
            WHEN size(unclear) > 0 THEN concat('header must name once: ', array_join(unclear, ', ')) END""",
    )
    return extend(
        validated_df,
        status="IF(required IS NULL, 'ignored', nvl2(rejection, 'rejected', 'loaded'))",
    )


def _explode_lines(validated_df: DataFrame) -> DataFrame:
    """Explode loaded files into one row per line; any other file stays a single row with its full content.

    Parsing text costs far more than shuffling it, so the lines are first rebalanced in chunks. This spreads
    a very large file across many tasks.
    """
    metadata_columns = [*FILE_COLUMNS, "status", "rejection", "n_fields", "places"]
    line_arrays_df = project(
        validated_df,
        metadata_columns,
        lines=r"IF(status = 'loaded', split(content, r'\r?\n'), array(content))",
    )
    chunks_expr = f"transform(sequence(1, size(lines), {_CHUNK_LINES}), n -> struct(n, slice(lines, n, {_CHUNK_LINES})))"
    chunks_df = line_arrays_df.selectExpr(
        *metadata_columns, f"inline({chunks_expr}) AS (first_line, chunk)"
    )
    lines_df = chunks_df.hint("rebalance", "file_id", "first_line").selectExpr(
        "*", "posexplode(chunk) AS (place, text)"
    )
    return project(lines_df, [*metadata_columns, "text"], line_no="first_line + place")


def parse_deliveries(files_df: DataFrame) -> DataFrame:
    """Return one row for line 1 of every file, plus one for each later non-empty line of a loaded file.

    Line 1 carries the file-level ``outcome``: ``loaded``, ``rejected``, or ``ignored`` for an unknown file
    name. Later lines are ``good``, with ``ts`` and their feed's values, or ``bad``. Rejected files and bad
    lines include a ``reason`` and their full raw ``text``.
    """
    lines_df = _explode_lines(_validate_headers(files_df)).filter(
        "line_no = 1 OR text != ''"
    )
    fields_df = extend(lines_df, fields="IF(line_no > 1, split(text, ','), NULL)")
    value_exprs = {
        name: parse_measurement(f"get(fields, places[{i}])")
        for i, name in enumerate(_VALUE_COLUMNS, 1)
    }
    parsed_df = extend(
        fields_df, ts=parse_timestamp("get(fields, places[0])"), **value_exprs
    )
    bad_number_cases = " ".join(
        f"WHEN abs({name}) >= double('inf') THEN 'bad number in {name}'"
        for name in _VALUE_COLUMNS
    )
    validated_df = extend(
        parsed_df,
        reason=f"""CASE WHEN line_no = 1 THEN rejection
            WHEN size(fields) != n_fields THEN 'wrong field count'
            WHEN ts IS NULL THEN 'bad time' {bad_number_cases} END""",
    )
    return project(
        validated_df,
        [*FILE_COLUMNS, "line_no", "ts", *_VALUE_COLUMNS, "reason"],
        outcome="IF(line_no = 1, status, nvl2(reason, 'bad', 'good'))",
        text="nvl2(reason, text, NULL)",
    )
