"""Discover and load the feeds at an input location.

Every batch job supports these input layouts:

* one table per feed, containing all splits: ``grid_main.parquet``, ``grid_frequency.parquet``, ...
* split partitions written by this library: ``split=train/feed=main/``, or a store containing such partitions
* manually created split folders: ``train/main.parquet`` or ``train/main.csv``; ``area_id`` defaults to 0 if absent
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtide.functions.literals import string
from gridtide.operators.frames import extend, empty_dataframe, union_by_name
from gridtide.operators.groups import GroupSpec
from gridtide.recipe import LABEL, SERIES_KEY, SLOT_KEY
from gridtide.session import apply_plan_defaults
from gridtide.sources.csv_folders import read_feed_csv
from gridtide.sources.feeds import (
    GRID_FEEDS,
    MAIN,
    FeedSpec,
    enforce_schema,
    nullify_non_finite,
)
from gridtide.sources.files import Folder, parse_partition_values
from gridtide.sources.parquet import read_parquet
from gridtide.sources.store import TableStore, TableSpec
from gridtide.workspace import run_concurrently

SPLIT_FOLDERS = TableSpec("inputs", folders=("split",))
# Number of values a task holds per quarter-hourly row while deduplicating and joining on the slot key.
SLOT_CELLS = 100

# The splits to load; None means all.
SplitFilter = Sequence[str] | None


def write_split_folders(tables: Mapping[FeedSpec, DataFrame], root: str) -> None:
    """Write each table unchanged to ``<root>/split=<split>/feed=<name>``, in one pass per table.

    A feed with no rows in a split is written as an empty table, so a missing folder always indicates data loss.
    """
    for i, (feed, df) in enumerate(tables.items()):
        writer = extend(df, feed=string(feed.name)).write.partitionBy("split", "feed")
        writer.parquet(root, mode="append" if i else "errorifexists")
    for feed, df in tables.items():
        folder = Folder(df.sparkSession, root)
        for partition_path in (
            f"{split}/feed={feed.name}" for split in folder.glob("split=*")
        ):
            if not folder.holds(partition_path):
                df.drop("split").limit(0).write.parquet(
                    f"{folder.path}/{partition_path}"
                )


def _read_split_partitions(
    spark: SparkSession,
    root: str,
    paths: Sequence[str],
    feed: FeedSpec,
    splits: SplitFilter,
) -> DataFrame:
    """Validate each split separately and union them. Extra columns are null in splits that lack them."""
    folders_by_split = {
        parse_partition_values(path)["split"]: Folder(spark, path) for path in paths
    }
    split_dfs = []
    for split in dict.fromkeys(folders_by_split if splits is None else splits):
        if split not in folders_by_split or not folders_by_split[split].holds(
            f"feed={feed.name}"
        ):
            raise FileNotFoundError(
                f"{root} holds no {feed.name} data for split {split!r}"
            )
        df = read_parquet(
            spark, f"{folders_by_split[split].path}/feed={feed.name}", feed
        )
        split_dfs.append(enforce_schema(extend(df, split=string(split)), feed))
    return (
        union_by_name(*split_dfs) if split_dfs else empty_dataframe(spark, feed.schema)
    )


def _read_manual_layout(
    spark: SparkSession, folder: Folder, feed: FeedSpec, splits: SplitFilter
) -> DataFrame:
    # Paths are sorted, so Parquet takes precedence when a split has both formats.
    paths_by_split = {
        name.split("/")[0]: name
        for name in folder.glob(f"*/{feed.name}.{{csv,parquet}}")
    }
    split_dfs = []
    for split in splits or paths_by_split:
        if split not in paths_by_split:
            raise FileNotFoundError(
                f"{folder.path} holds no {feed.name} data for split {split!r}"
            )
        path = f"{folder.path}/{paths_by_split[split]}"
        df = (
            read_feed_csv(spark, path, feed)
            if path.endswith(".csv")
            else read_parquet(spark, path, feed)
        )
        area_expr = "area_id" if "area_id" in df.columns else "0L"
        split_dfs.append(
            enforce_schema(extend(df, area_id=area_expr, split=string(split)), feed)
        )
    if not split_dfs:
        raise FileNotFoundError(f"{folder.path} holds no {feed.name} data")
    return union_by_name(*split_dfs)


def read_raw(
    spark: SparkSession, source: str, feed: FeedSpec, splits: SplitFilter = None
) -> DataFrame:
    """Read a feed and enforce its schema, keeping the raw values, including NaN and duplicates."""
    apply_plan_defaults(spark)
    folder = Folder(spark, source)
    if folder.holds(f"{feed.table}.parquet"):
        df = enforce_schema(
            read_parquet(spark, f"{folder.path}/{feed.table}.parquet", feed), feed
        )
        return df if splits is None else df.filter(col("split").isin(list(splits)))
    if feed in GRID_FEEDS:
        store = TableStore(spark, source)
        paths = store.folders(SPLIT_FOLDERS) or [
            f"{folder.path}/{name}" for name in folder.glob("split=*")
        ]
        if paths or store.holds(SPLIT_FOLDERS) or folder.holds("_SUCCESS"):
            return _read_split_partitions(spark, folder.path, paths, feed, splits)
    return _read_manual_layout(spark, folder, feed, splits)


def read_feed(
    spark: SparkSession, source: str, feed: FeedSpec, splits: SplitFilter = None
) -> DataFrame:
    """Read a feed, enforce its schema and replace non-finite values with null. Duplicates are kept."""
    return nullify_non_finite(read_raw(spark, source, feed, splits))


def deduplicate_slots(main_df: DataFrame) -> DataFrame:
    """Deduplicate quarter-hourly rows; rows with the same series and ``ts`` are duplicates by definition."""
    return main_df.dropDuplicates(list(SLOT_KEY))


def read_slots(
    spark: SparkSession, source: str, splits: SplitFilter = None
) -> DataFrame:
    """Read the quarter-hourly measurements, with one row per series and ``ts``."""
    return deduplicate_slots(read_feed(spark, source, MAIN, splits))


def labelled(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null label."""
    return df.filter(f"{LABEL} IS NOT NULL")


def read_labels(
    spark: SparkSession, source: str, splits: SplitFilter = None
) -> DataFrame:
    """Read the key and label of each labelled slot."""
    return deduplicate_slots(
        labelled(read_feed(spark, source, MAIN, splits)).select(*SLOT_KEY, LABEL)
    )


def read_series(
    spark: SparkSession,
    source: str,
    splits: SplitFilter = None,
    keys: Sequence[str] = SERIES_KEY,
) -> tuple[DataFrame, GroupSpec]:
    """Like :func:`read_slots`, but also return the group statistics that ordered operators need."""
    main_df = read_feed(spark, source, MAIN, splits)
    group_spec = GroupSpec.measure(main_df, keys)
    return (
        deduplicate_slots(group_spec.within("ts").gather(main_df, SLOT_CELLS)),
        group_spec,
    )


@dataclass(frozen=True)
class FeatureInputs:
    """The three feeds that features are built from."""

    main: DataFrame
    frequency: DataFrame
    indicator: DataFrame


def read_inputs(
    spark: SparkSession, source: str, splits: SplitFilter = None
) -> FeatureInputs:
    """Read the three feeds for some or all splits. A schema mismatch raises an error naming the column."""
    return FeatureInputs(
        *run_concurrently(
            spark, lambda feed: read_feed(spark, source, feed, splits), GRID_FEEDS
        )
    )
