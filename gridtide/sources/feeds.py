"""Schema definitions and schema enforcement for the input feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from gridtide.functions.literals import quote_identifier
from gridtide.functions.signals import finite_or_null
from gridtide.operators.frames import project
from gridtide.recipe import LABEL

# Activated primary, automatic and manual reserves, in MW.
RESERVE_PRODUCTS = ("prl", "afrr", "mfrr")
RESERVES = tuple(
    f"{product}_{direction}"
    for product in RESERVE_PRODUCTS
    for direction in ("up", "down")
)
# Quarter-hourly measurements, in MW. A positive imbalance indicates a shortage.
MEASURES = (
    "solar",
    "wind_offshore",
    "wind_onshore",
    "forecast_wind_offshore",
    "forecast_wind_onshore",
    "consumption_actual",
    *RESERVES,
    LABEL,
)

_ACCEPTED_TYPES = {
    "bigint": IntegralType,
    "double": NumericType,
    "string": StringType,
    "boolean": BooleanType,
    "timestamp_ltz": (TimestampType, TimestampNTZType),
}


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has a column of the wrong type."""


@dataclass(frozen=True, eq=False)
class FeedSpec:
    """The names and schema of an input feed.

    Attributes:
        name: Base file name within a split folder or a delivery.
        table: Table name used when all splits are stored in a single table.
        types: Ordered mapping of column names to SQL types.
        optional: Columns that the feature job does not require.
    """

    name: str
    table: str
    types: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def values(self) -> list[str]:
        """The names of the measurement columns."""
        return [name for name, dtype in self.types.items() if dtype == "double"]

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())


_TIMESTAMP_TYPE = "timestamp_ltz"
_SERIES_TYPES = {"area_id": "bigint", "split": "string"}
_MEASURE_TYPES = dict.fromkeys(MEASURES, "double")

MAIN = FeedSpec(
    "main",
    "grid_main",
    {
        **_SERIES_TYPES,
        "ts": _TIMESTAMP_TYPE,
        **_MEASURE_TYPES,
        "received_at": _TIMESTAMP_TYPE,
    },
    optional=("received_at",),
)
FREQUENCY = FeedSpec(
    "frequency",
    "grid_frequency",
    {
        **_SERIES_TYPES,
        "meter_id": "bigint",
        "ts": _TIMESTAMP_TYPE,
        "va": "double",
        "received_at": _TIMESTAMP_TYPE,
    },
    optional=("meter_id", "received_at"),
)
INDICATOR = FeedSpec(
    "indicator",
    "grid_indicator",
    {
        **_SERIES_TYPES,
        "ts": _TIMESTAMP_TYPE,
        "indicator": "double",
        "received_at": _TIMESTAMP_TYPE,
    },
    optional=("received_at",),
)
REVISIONS = FeedSpec(
    "revisions",
    "main_revisions",
    {
        "revision_id": "bigint",
        **_SERIES_TYPES,
        "ts": _TIMESTAMP_TYPE,
        "issued_at": _TIMESTAMP_TYPE,
        "withdrawn": "boolean",
        **_MEASURE_TYPES,
    },
)
DELIVERIES = FeedSpec(
    "deliveries",
    "csv_files",
    {
        "file_id": "bigint",
        **_SERIES_TYPES,
        "file_name": "string",
        "received_at": _TIMESTAMP_TYPE,
        "content": "string",
    },
)
GRID_FEEDS = (MAIN, FREQUENCY, INDICATOR)


def enforce_schema(df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Validate ``df`` against the feed's schema and cast to the declared types, without cleaning values.

    Extra numeric columns are appended as doubles; other undeclared columns are dropped. Timestamps
    without a time zone are interpreted as UTC.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    column_exprs = {}
    for name, dtype in feed.types.items():
        if name not in actual_types:
            if name not in feed.optional:
                raise SchemaError(
                    f"{feed.name}: the required column {name!r} is absent"
                )
        elif not isinstance(actual_types[name], _ACCEPTED_TYPES[dtype]):
            raise SchemaError(
                f"{feed.name}: column {name!r} is {actual_types[name].simpleString()}, not {dtype}"
            )
        elif isinstance(actual_types[name], TimestampNTZType):
            epoch = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
            column_exprs[name] = (
                f"timestamp_micros(timestampdiff(MICROSECOND, {epoch}, {name}))"
            )
        else:
            column_exprs[name] = f"CAST({name} AS {dtype})"
    for name, dtype in actual_types.items():
        # pandas writes an unnamed index as an __index_level_* column, which is not a measurement.
        if (
            name not in feed.types
            and isinstance(dtype, NumericType)
            and not name.startswith("__index_level_")
        ):
            column_exprs[name] = f"CAST({quote_identifier(name)} AS DOUBLE)"
    return project(df, (), **column_exprs)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, the only missing-value representation the jobs use."""
    column_exprs = {
        name: (
            finite_or_null(quote_identifier(name))
            if dtype == "double"
            else quote_identifier(name)
        )
        for name, dtype in df.dtypes
    }
    return project(df, (), **column_exprs)
