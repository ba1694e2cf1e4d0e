"""Structured Streaming helpers for reading feeds and processing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridtide.session import apply_plan_defaults
from gridtide.sources.feeds import FeedSpec, nullify_non_finite
from gridtide.sources.files import Folder, escape_glob
from gridtide.sources.store import TableStore


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per feed in a micro-batch. Defaults to all available files.
        interval: If set, keep running and poll for new files at this interval, such as ``"1 minute"``.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession,
    source: str,
    feed: FeedSpec,
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read a feed's Parquet files as a stream with its declared schema, replacing non-finite values with null."""
    apply_plan_defaults(spark)
    folder = Folder(spark, source)
    name = f"{feed.table}.parquet"
    if not folder.holds(name):
        raise FileNotFoundError(f"{folder.path} holds no {name}")
    # By default, the file source ignores files more than a week older than the newest one.
    reader = spark.readStream.schema(feed.schema).option("maxFileAge", "36500d")
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    # The file source requires a plain path to be a directory. A glob pattern also matches a single file.
    return nullify_non_finite(reader.parquet(f"{escape_glob(folder.path)}/{{{name}}}"))


def consume_stream(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, TableStore], None],
    trigger: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Run the streaming query until it terminates, committing each micro-batch's writes together with its batch ID.

    Spark may replay a batch after a restart. It is skipped if already committed and reprocessed otherwise.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_id = f"stream batch {batch_id}"
        if not store.applied(commit_id):
            with store.commit(commit_id):
                process_batch(batch_df, store)

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root}/_checkpoint"
    )
    query = writer.trigger(**trigger_options).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
