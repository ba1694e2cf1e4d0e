"""Ingest delivered CSV files into typed tables, a quarantine table and per-split folders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtide.operators.frames import union_by_name, summarize, max_row_per_key
from gridtide.operators.lookup import attach
from gridtide.recipe import SLOT_KEY
from gridtide.sources.deliveries import FILE_COLUMNS, matches_feed_sql, parse_deliveries
from gridtide.sources.feeds import (
    DELIVERIES,
    FREQUENCY,
    GRID_FEEDS,
    INDICATOR,
    MAIN,
    FeedSpec,
)
from gridtide.sources.inputs import SPLIT_FOLDERS, read_raw, write_split_folders
from gridtide.sources.store import TableStore, TableSpec
from gridtide.workspace import run_concurrently, materialize

LINES = {
    feed: TableSpec(f"{feed.name}_lines", folders=("split",)) for feed in GRID_FEEDS
}
QUARANTINE = TableSpec("quarantine")
FILE_MANIFEST = TableSpec("files")
# One row per file processed into the split folders, even if none of its lines were kept.
DEDUPLICATED_LINES = TableSpec("kept_lines", folders=("split",))


def ingest(
    files: DataFrame, store: TableStore, feeds: Sequence[FeedSpec] = GRID_FEEDS
) -> None:
    """Parse deliveries once and append the valid lines, rejected lines and manifest entries in a single commit."""
    parsed_df = materialize(parse_deliveries(files))
    valid_df = parsed_df.filter("outcome = 'good'")
    dfs_by_table = {
        LINES[feed]: valid_df.filter(matches_feed_sql(feed)).select(
            "file_id", "line_no", *SLOT_KEY, *feed.values, "received_at"
        )
        for feed in feeds
    }
    dfs_by_table[QUARANTINE] = parsed_df.filter("reason IS NOT NULL").select(
        *FILE_COLUMNS, "line_no", "reason", "text"
    )
    dfs_by_table[FILE_MANIFEST] = summarize(
        parsed_df,
        FILE_COLUMNS,
        status="max(IF(line_no = 1, outcome, NULL))",
        good_lines="count_if(outcome = 'good')",
        bad_lines="count_if(outcome = 'bad')",
    )
    store.append_all(dfs_by_table)


def ingest_new_files(
    files: DataFrame, store: TableStore, feeds: Sequence[FeedSpec] = GRID_FEEDS
) -> None:
    """Ingest files that are not yet in the file manifest. Nothing is written if there are no new files."""
    if store.holds(FILE_MANIFEST):
        pending_df = materialize(
            files.select("file_id").join(
                store.read(FILE_MANIFEST), "file_id", "left_anti"
            )
        )
        if pending_df.isEmpty() and all(store.holds(LINES[feed]) for feed in feeds):
            return
        files = attach(files, pending_df, ["file_id"], "left_semi")
    ingest(files, store, feeds)


def _load_feed(
    spark: SparkSession, source: str, output: str | None, feed: FeedSpec
) -> DataFrame:
    store = TableStore(spark, output)
    ingest_new_files(
        read_raw(spark, source, DELIVERIES).filter(matches_feed_sql(feed)),
        store,
        [feed],
    )
    return store.read(LINES[feed]).drop("received_at")


def load_main_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the valid lines of the delivered ``main.csv`` files and quarantine the rest."""
    return _load_feed(spark, source, output, MAIN)


def load_frequency_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Every good line of the delivered ``frequency.csv`` files; the rest goes to the quarantine."""
    return _load_feed(spark, source, output, FREQUENCY)


def load_indicator_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Every good line of the delivered ``indicator.csv`` files; the rest goes to the quarantine."""
    return _load_feed(spark, source, output, INDICATOR)


def _splits_with_new_files(store: TableStore) -> set[str]:
    files = store.read(FILE_MANIFEST)
    if store.holds(DEDUPLICATED_LINES):
        files = files.join(store.read(DEDUPLICATED_LINES), "file_id", "left_anti")
    return {row["split"] for row in files.select("split").distinct().collect()}


def convert_deliveries(files: DataFrame, store: TableStore) -> None:
    """Refresh the store's split folders so that its root can be used as an input path.

    Deliveries can overlap and conflict, so the most recently delivered line is kept for each series and timestamp.
    Splits with no new files are neither read nor written.
    """
    ingest_new_files(files, store)
    if store.version(SPLIT_FOLDERS) > store.version(FILE_MANIFEST):
        return
    stale_splits = _splits_with_new_files(store)

    def is_stale(partition: Mapping[str, str]) -> bool:
        return partition["split"] in stale_splits

    def deduplicate_feed(feed: FeedSpec) -> DataFrame:
        return materialize(
            max_row_per_key(
                store.read(LINES[feed], is_stale),
                SLOT_KEY,
                ["received_at", "file_id", "line_no"],
            )
        )

    deduped_by_feed = dict(
        zip(
            GRID_FEEDS,
            run_concurrently(store.spark, deduplicate_feed, GRID_FEEDS),
            strict=True,
        )
    )
    file_lines_df = union_by_name(
        *deduped_by_feed.values(),
        store.read(FILE_MANIFEST)
        .filter(col("split").isin(stale_splits))
        .select("split", "file_id"),
    )
    with store.replace_folder(SPLIT_FOLDERS, is_stale) as root:
        write_split_folders(
            {
                feed: df.drop("file_id", "line_no")
                for feed, df in deduped_by_feed.items()
            },
            root,
        )
        store.replace(
            DEDUPLICATED_LINES,
            summarize(file_lines_df, ["split", "file_id"], kept_lines="count(line_no)"),
            is_stale,
        )


def csv_to_split_folders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Convert all deliveries to deduplicated split folders and return each file's status and line counts."""
    store = TableStore(spark, output)
    convert_deliveries(read_raw(spark, source, DELIVERIES), store)
    audit_df = store.read(FILE_MANIFEST).join(store.read(DEDUPLICATED_LINES), "file_id")
    return audit_df.select("file_id", "status", "good_lines", "bad_lines", "kept_lines")
