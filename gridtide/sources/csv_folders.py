"""Read well-formed CSV files in strict mode with Spark's built-in splittable reader.

Use :mod:`gridtide.sources.deliveries` for files that may be malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.clock import local_time_text
from gridtide.functions.literals import quote_identifier
from gridtide.functions.parsing import parse_timestamp
from gridtide.operators.frames import extend, project
from gridtide.recipe import SERIES_KEY, DEFAULT_FEATURE_CONFIG
from gridtide.sources.feeds import MEASURES, FeedSpec
from gridtide.sources.files import escape_glob

_STRICT_CSV_OPTIONS = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
_EXPORT_SCHEMA = f"area_id bigint, ts string, {', '.join(f'{name} double' for name in MEASURES)}, split string"


def _parse_required_timestamp(column: str) -> str:
    error_message = (
        f"concat('malformed time in column {column}: ', coalesce({column}, ''))"
    )
    return f"coalesce({parse_timestamp(column)}, raise_error({error_message}))"


def read_feed_csv(spark: SparkSession, path: str, feed: FeedSpec) -> DataFrame:
    """Read a CSV feed whose header lists the columns in any order. Unknown columns must be numeric."""
    header = spark.read.csv(escape_glob(path), header=True).columns
    column_types = {name: feed.types.get(name, "double") for name in header}
    timestamp_cols = [name for name in header if column_types[name] == "timestamp_ltz"]
    schema = ", ".join(
        f"{quote_identifier(name)} {'string' if name in timestamp_cols else column_types[name]}"
        for name in header
    )
    raw_df = spark.read.csv(
        escape_glob(path),
        schema,
        positiveInf="inf",
        negativeInf="-inf",
        **_STRICT_CSV_OPTIONS,
    )
    # An unnamed first column is the row index of a pandas export.
    return extend(
        raw_df, **{name: _parse_required_timestamp(name) for name in timestamp_cols}
    ).drop("_c0")


def export_main_csv(
    main_df: DataFrame, path: str, time_zone: str = DEFAULT_FEATURE_CONFIG.zone
) -> None:
    """Write quarter-hour data to a new CSV directory, partitioned by split, using local timestamps with UTC offsets."""
    formatted_df = extend(
        main_df.select(*SERIES_KEY, "ts", *MEASURES),
        ts=local_time_text("ts", time_zone, fraction=True),
    )
    formatted_df.write.partitionBy("split").csv(path, header=True)


def read_exported_main(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export, keeping the raw timestamp string in ``ts_text``. Fail on a mismatched header or malformed row."""
    raw_df = spark.read.csv(escape_glob(path), _EXPORT_SCHEMA, **_STRICT_CSV_OPTIONS)
    parsed_df = extend(
        raw_df,
        split="coalesce(split, '')",
        ts=_parse_required_timestamp("ts"),
        ts_text="ts",
    )
    return project(parsed_df, [*SERIES_KEY, "ts", "ts_text", *MEASURES])
