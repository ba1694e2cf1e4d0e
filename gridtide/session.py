"""Spark session configuration. Jobs accept any session; the CLI uses the one built here."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect only the physical plan and never change results.
_PLAN_SETTINGS = {
    # Lookups too large to broadcast rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and whole-stage codegen over 50 columns generates them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A reading is about 20 times larger in memory than in Parquet, so a default split would not fit in a task.
    "spark.sql.files.maxPartitionBytes": "16m",
}

_APPLICATION_SETTINGS = {
    # A long-running stream would otherwise retain the intermediate checkpoints of every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One feature build generates more classes than the default cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the default encoding, this one lets readers skip row groups by timestamp.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, the one passed to ``spark-submit`` applies."""
    builder = SparkSession.builder.appName("gridtide").config(
        map={**_APPLICATION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_plan_defaults(spark: SparkSession) -> None:
    """Apply the default planner settings for these jobs without overriding any already set on the session."""
    for name, value in _PLAN_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
