"""Export the inputs in the layouts that other tools expect, and read them back for round-trip validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.literals import string
from gridtide.operators.frames import extend, union_by_name, summarize
from gridtide.recipe import SERIES_KEY, DEFAULT_FEATURE_CONFIG, FeatureConfig
from gridtide.sources.csv_folders import export_main_csv, read_exported_main
from gridtide.sources.feeds import GRID_FEEDS, FeedSpec
from gridtide.sources.inputs import (
    SPLIT_FOLDERS,
    SplitFilter,
    read_feed,
    read_raw,
    read_slots,
    write_split_folders,
)
from gridtide.sources.store import TableStore, TableSpec

MAIN_CSV = TableSpec("main_csv")


def compute_control_totals(df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Compute per-series control totals, which must match between any two copies of a feed."""
    return summarize(
        extend(df, table_name=string(feed.name)),
        ["table_name", *SERIES_KEY],
        n_rows="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        n_missing=" + ".join(f"count_if({name} IS NULL)" for name in feed.values),
        abs_sum=" + ".join(f"coalesce(sum(abs({name})), 0D)" for name in feed.values),
    )


def load_split_folders(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    splits: SplitFilter = None,
) -> DataFrame:
    """Write the three feeds to one folder per split, reload the selected splits and return their control totals.

    ``output`` can then be used as an input path: ``read_inputs(spark, output, ["train"])`` loads one split.
    """
    store = TableStore(spark, output)
    with store.replace_folder(SPLIT_FOLDERS) as root:
        write_split_folders(
            {feed: read_raw(spark, source, feed) for feed in GRID_FEEDS}, root
        )
    return union_by_name(
        *(
            compute_control_totals(read_feed(spark, root, feed, splits), feed)
            for feed in GRID_FEEDS
        )
    )


def csv_export_reload(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    recipe: FeatureConfig = DEFAULT_FEATURE_CONFIG,
) -> DataFrame:
    """Export the quarter-hour measures to CSV in local time and return the reloaded data."""
    with TableStore(spark, output).replace_folder(MAIN_CSV) as export_dir:
        export_main_csv(read_slots(spark, source), export_dir, recipe.zone)
    return read_exported_main(spark, export_dir)
