"""Read Parquet input, including the nanosecond timestamps that pandas writes and Spark does not support."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from gridtide.operators.frames import extend
from gridtide.sources.feeds import FeedSpec
from gridtide.sources.files import escape_glob


def _read_file_schema(spark: SparkSession, path: str) -> tuple[StructType, bool]:
    """Return the schema at ``path`` and whether it contains nanosecond timestamps inferred as longs."""
    try:
        return spark.read.parquet(path).schema, False
    except AnalysisException as error:
        if "NANOS" not in str(error):
            raise
    # Only schema inference needs this setting, so isolate it in a separate session.
    inference_session = spark.newSession()
    inference_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return inference_session.read.parquet(path).schema, True


def read_parquet(spark: SparkSession, path: str, feed: FeedSpec) -> DataFrame:
    """Read a Parquet file, or a folder of files that share a schema."""
    schema, has_nanos = _read_file_schema(spark, escape_glob(path))
    df = spark.read.schema(schema).parquet(escape_glob(path))
    if not has_nanos:
        return df
    long_columns = [
        field.name for field in schema if isinstance(field.dataType, LongType)
    ]
    timestamp_columns = [
        name for name in long_columns if feed.types.get(name) == "timestamp_ltz"
    ]
    return extend(
        df,
        **{
            name: f"timestamp_micros(({name} - pmod({name}, 1000)) div 1000)"
            for name in timestamp_columns
        },
    )
