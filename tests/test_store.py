"""Test the table store and scratch space: atomic commits, partition pruning and file retention."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from gridtide.sources.files import Folder
from gridtide.sources.periods import TimeRanges
from gridtide.sources.store import TOMBSTONE_COLUMN, TableStore, TableSpec
from gridtide.workspace import new_scratch_path, get_shared_folder
from tests.support import get_file_mtimes, collect_values, crash_at_commit

LOG_TABLE = TableSpec("log")
KEYED_TABLE = TableSpec("keyed", key=("ts",), clock="ts")


def rows(spark, *values: tuple[int, str | None]):
    """Build a DataFrame from (day number, note) pairs. A null note marks the row as a tombstone."""
    values_sql = ", ".join(
        f"({day}, {note!r})" if note else f"({day}, string(NULL))"
        for day, note in values
    )
    columns = f"timestamp_seconds(day * 86400) AS ts, note, note IS NULL AS {TOMBSTONE_COLUMN}"
    return spark.sql(f"SELECT {columns} FROM VALUES {values_sql} AS t(day, note)")


def test_later_commits_upsert_and_delete_by_key(spark):
    store = TableStore(spark)
    store.append(KEYED_TABLE, rows(spark, (1, "kept"), (2, "old"), (30, "doomed")))
    snapshot_df = store.read(KEYED_TABLE)
    store.append(KEYED_TABLE, rows(spark, (2, "new"), (30, None), (31, "added")))
    assert collect_values(TableStore(spark, store.root).read(KEYED_TABLE), "note") == [
        "kept",
        "new",
        "added",
    ]
    assert collect_values(snapshot_df, "note") == ["kept", "old", "doomed"]


def test_failed_commit_is_not_visible_in_any_table(spark):
    store = TableStore(spark)
    store.append(LOG_TABLE, rows(spark, (1, "first")))
    with crash_at_commit(store.root, 1), store.commit("batch"):
        store.append_all(
            {LOG_TABLE: rows(spark, (2, "lost")), KEYED_TABLE: rows(spark, (2, "lost"))}
        )
        assert collect_values(store.read(LOG_TABLE), "note") == ["first", "lost"]
    for reader in (store, TableStore(spark, store.root)):
        assert not reader.holds(KEYED_TABLE) and not reader.applied("batch")
    store.append(LOG_TABLE, rows(spark, (3, "second")))
    assert collect_values(TableStore(spark, store.root).read(LOG_TABLE), "note") == [
        "first",
        "second",
    ]


def test_concurrent_writer_fails_on_commit_conflict(spark):
    first_writer = TableStore(spark)
    second_writer = TableStore(spark, first_writer.root)
    first_writer.append(LOG_TABLE, rows(spark, (1, "first")))
    with pytest.raises(FileExistsError):
        second_writer.append(LOG_TABLE, rows(spark, (1, "second")))


def test_each_split_is_read_with_its_own_schema(spark):
    store = TableStore(spark)
    table = TableSpec("by_split", folders=("split",))
    store.append(table, spark.sql("SELECT 'train' AS split, 1 AS price"))
    store.append(table, spark.sql("SELECT 'test' AS split, 2 AS wind"))
    assert (
        store.read(table, lambda partition: partition["split"] == "train").first().price
        == 1
    )


def test_time_range_read_prunes_weekly_partitions(spark):
    store = TableStore(spark)
    store.append(KEYED_TABLE, rows(spark, *((day, f"day {day}") for day in range(40))))
    df = store.read_during(
        KEYED_TABLE, TimeRanges.of(rows(spark, (10, "a Sunday"), (11, "a Monday")))
    )
    assert collect_values(df, "note") == ["day 10", "day 11"]
    assert len(df.inputFiles()) == 2


def test_late_row_does_not_trigger_scan_of_intervening_partitions(spark):
    store = TableStore(spark)
    store.append(KEYED_TABLE, rows(spark, *((day, f"day {day}") for day in range(40))))
    df = store.read_during(
        KEYED_TABLE,
        TimeRanges.of(rows(spark, (1, "late"), (36, "late"), (38, "on time"))).widened(
            60, 60
        ),
    )
    assert collect_values(df, "note") == ["day 1", "day 36", "day 38"]
    assert len(df.inputFiles()) == 2


def test_excess_time_ranges_are_merged_across_smallest_gaps():
    timestamps = [n * n * 10**10 for n in range(100)]
    ranges = TimeRanges.covering((ts, ts) for ts in timestamps).ranges
    assert ranges == ((0, timestamps[68]), *((ts, ts) for ts in timestamps[69:]))


def test_read_after_many_appends_needs_few_folders_and_one_commit_file(
    spark, monkeypatch
):
    monkeypatch.setattr("gridtide.sources.store.FOLDERS_PER_TIER", 3)
    store = TableStore(spark)
    notes = {}
    max_folders = 0
    for batch in range(22):
        day = 4 + batch % 7
        note = None if batch % 5 == 4 else f"batch {batch}"
        store.append(KEYED_TABLE, rows(spark, (day, note)))
        notes[day], max_folders = note, max(
            max_folders, len(store.folders(KEYED_TABLE))
        )
    assert max_folders <= 5

    opened_files, read_text = [], Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: opened_files.append(name) or read_text(folder, name),
    )
    assert collect_values(
        TableStore(spark, store.root).read(KEYED_TABLE), "note"
    ) == list(filter(None, notes.values()))
    assert len(opened_files) == 1


def test_compaction_preserves_rows_and_lists_superseded_folders_without_deleting(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    store.append(KEYED_TABLE, rows(spark, (1, "old"), (2, "doomed")))
    store.append(KEYED_TABLE, rows(spark, (1, "new"), (2, None)))
    folders_before = store.folders(KEYED_TABLE)
    mtimes_before = get_file_mtimes(tmp_path)
    store.compact(KEYED_TABLE)
    assert collect_values(store.read(KEYED_TABLE), "note") == ["new"]
    assert len(store.folders(KEYED_TABLE)) == 1
    assert list(store.superseded()) == folders_before
    assert get_file_mtimes(tmp_path).items() >= mtimes_before.items()


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_does_not_fall_back_to_local_folder():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(mock_spark)
