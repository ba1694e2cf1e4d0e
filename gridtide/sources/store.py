"""Transactional Parquet storage that lets a job stop and restart without losing or duplicating rows.

Spark's overwrite modes delete before they write, so an interruption can lose data. Here every write
goes to a new folder, ``<table>/commit=<id>/``, and a small manifest in ``_commits/`` then lists the active
folders. Each manifest is a full snapshot of the store's state, so opening the store reads only the latest one.
Files are never deleted. A store supports a single writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtide.functions.clock import utc_date
from gridtide.operators.frames import extend, top_n_per_key, empty_dataframe, project
from gridtide.operators.lookup import attach
from gridtide.sources.files import Folder, escape_glob, parse_partition_values
from gridtide.sources.periods import TimeRanges
from gridtide.workspace import run_concurrently, new_scratch_path

# A true value in this column marks the row's key as deleted in a keyed table.
TOMBSTONE_COLUMN = "_deleted"

# Predicate that selects folders by their partition values, passed as strings.
PartitionFilter = Callable[[Mapping[str, str]], bool]

FOLDERS_PER_TIER = 8
_RECENT_BATCHES = 16


@dataclass(frozen=True)
class TableSpec:
    """The storage layout of a table.

    Attributes:
        name: The table's folder name in the store.
        key: Optional upsert key. A row replaces the row with the same key from an earlier commit.
        folders: Columns to partition by.
        clock: Timestamp column used to partition by week and sort rows, so time-range reads can skip other data.
        order: Columns to sort each file by, for better compression and faster filtering.
    """

    name: str
    key: tuple[str, ...] = ()
    folders: tuple[str, ...] = ()
    clock: str | None = None
    order: tuple[str, ...] = ()


def _commit_file_path(version: int) -> str:
    return f"_commits/{version:08d}.json"


class TableStore:
    """A job's tables, stored under one root folder with a shared commit log."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the latest snapshot of the store at ``root``, or a new store in the shared scratch folder."""
        self.spark = spark
        self._folder = Folder(spark, root or new_scratch_path(spark, "store"))
        self.root = self._folder.path
        latest_version = self._count_commits() - 1
        self._state = (
            self._read_commit(latest_version)
            if latest_version >= 0
            else {"number": -1, "recent_batches": [], "tables": {}}
        )
        self._writing = False

    def _count_commits(self) -> int:
        """Count commits by binary search instead of listing them; commit versions are contiguous."""

        def is_missing(version: int) -> bool:
            return not self._folder.holds(_commit_file_path(version))

        upper_bound = next(
            filter(is_missing, (2**exponent - 1 for exponent in count()))
        )
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _read_commit(self, version: int) -> dict:
        return json.loads(self._folder.read_text(_commit_file_path(version)))

    @contextmanager
    def commit(self, batch_id: str | None = None) -> Iterator[None]:
        """Commit all writes in the block atomically and record ``batch_id`` as applied.

        This instance sees its own writes immediately. A nested commit is part of the outer one.
        """
        if self._writing:
            yield
            return
        previous_state = self._state
        self._state = deepcopy(previous_state) | {
            "number": previous_state["number"] + 1,
            "batch": batch_id,
            "retired": [],
        }
        if batch_id is not None:
            self._state["recent_batches"] = [
                *previous_state["recent_batches"],
                batch_id,
            ][-_RECENT_BATCHES:]
        self._writing = True
        try:
            yield
            self._folder.publish_text(
                _commit_file_path(self._state["number"]), json.dumps(self._state)
            )
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._writing = False

    def applied(self, batch_id: str) -> bool:
        """Return whether the batch was recently committed. A restarted stream only replays its last batch."""
        return batch_id in self._state["recent_batches"]

    def _entry(self, table: TableSpec) -> dict:
        default_entry = {
            "version": -1,
            "batch": None,
            "n_writes": 0,
            "schemas": [],
            "folders": {},
        }
        return self._state["tables"].get(table.name, default_entry)

    def version(self, table: TableSpec) -> int:
        """Return the version of the last commit that wrote the table, or -1 if there is none."""
        return self._entry(table)["version"]

    def last_batch(self, table: TableSpec) -> str | None:
        """Return the batch ID recorded by the last commit that wrote the table."""
        return self._entry(table)["batch"]

    def holds(self, table: TableSpec) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self.version(table) >= 0

    def _record(
        self,
        table: TableSpec,
        added: list[str],
        retired: list[str],
        schema: dict | None = None,
        tier: int = 0,
    ) -> None:
        entry = self._state["tables"][table.name] = self._entry(table)
        if schema not in entry["schemas"]:
            entry["schemas"].append(schema)
        entry.update(
            version=self._state["number"],
            batch=self._state["batch"],
            schema=entry["schemas"].index(schema),
        )
        entry["n_writes"] += 1
        for path in retired:
            del entry["folders"][path]
        entry["folders"].update(
            {path: {"schema": entry["schema"], "tier": tier} for path in added}
        )
        self._state["retired"].extend(retired)

    def _live(
        self, table: TableSpec, partition_filter: PartitionFilter | None = None
    ) -> list[str]:
        return [
            path
            for path in self._entry(table)["folders"]
            if partition_filter is None
            or partition_filter(parse_partition_values(path))
        ]

    def folders(self, table: TableSpec) -> list[str]:
        """Return the paths of the table's active folders."""
        return [f"{self.root}/{path}" for path in self._live(table)]

    def superseded(self, start_version: int = 0) -> Iterator[str]:
        """Yield the paths replaced by commits from ``start_version`` onwards, which a retention policy may delete."""
        for version in range(start_version, self._count_commits()):
            yield from (
                f"{self.root}/{path}" for path in self._read_commit(version)["retired"]
            )

    def append(self, table: TableSpec, df: DataFrame, gathered: bool = False) -> None:
        """Append rows. In a keyed table this upserts them, or deletes keys flagged by :data:`TOMBSTONE_COLUMN`.

        Set ``gathered`` to skip the shuffle if ``df`` is already range-partitioned by the table's partition columns.
        """
        with self.commit():
            self._write(table, df, retired=[], gathered=gathered)
            self._merge_full_tiers(table)

    def _merge_full_tiers(self, table: TableSpec) -> None:
        """Run tiered compaction: merge each full tier of a partition into one folder in the next tier.

        The merged folders are always the partition's newest, so version order is preserved. Read amplification
        (folders opened) and write amplification (rewrites per row) both grow logarithmically with the number of appends.
        """
        for tier in count():
            paths_by_partition = defaultdict(list)
            for path, metadata in self._entry(table)["folders"].items():
                if metadata["tier"] == tier:
                    paths_by_partition[tuple(path.split("/")[2:])].append(path)
            paths_to_merge = [
                path
                for paths in paths_by_partition.values()
                if len(paths) >= FOLDERS_PER_TIER
                for path in paths
            ]
            if not paths_to_merge:
                return
            self._write(
                table,
                self._newest_versions(table, paths_to_merge),
                retired=paths_to_merge,
                tier=tier + 1,
            )

    def append_all(self, dfs_by_table: Mapping[TableSpec, DataFrame]) -> None:
        """Append to several tables concurrently in a single commit."""
        with self.commit():
            run_concurrently(
                self.spark,
                lambda table: self.append(table, dfs_by_table[table]),
                dfs_by_table,
            )

    def replace(
        self,
        table: TableSpec,
        df: DataFrame,
        partition_filter: PartitionFilter | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the table, or the partitions matching ``partition_filter``, with ``df``. See :meth:`append`."""
        self._write(
            table, df, retired=self._live(table, partition_filter), gathered=gathered
        )

    def compact(
        self,
        table: TableSpec,
        max_folders: int = 1,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Rewrite the whole table if it exceeds ``max_folders`` folders, optionally reducing its rows with ``merge``."""
        if len(self._live(table)) > max_folders:
            df = self.read(table)
            self.replace(table, merge(df) if merge else df)

    @contextmanager
    def replace_folder(
        self, table: TableSpec, partition_filter: PartitionFilter | None = None
    ) -> Iterator[str]:
        """Like :meth:`replace`, but yield an unused path for an external writer, e.g. to save a model."""
        with self.commit():
            path = self._next_folder(table)
            yield f"{self.root}/{path}"
            self._record(
                table,
                self._partitions(path, table.folders),
                self._live(table, partition_filter),
            )

    def _partitions(self, path: str, partition_columns: Sequence[str]) -> list[str]:
        return self._folder.glob(
            path + "".join(f"/{column}=*" for column in partition_columns)
        )

    def _next_folder(self, table: TableSpec) -> str:
        """Return a relative path that sorts after the table's earlier writes and does not collide with failed attempts."""
        return f"{table.name}/commit={self._entry(table)['n_writes']:08d}-{uuid.uuid4().hex[:12]}"

    def _write(
        self,
        table: TableSpec,
        df: DataFrame,
        retired: list[str],
        tier: int = 0,
        gathered: bool = False,
    ) -> None:
        partition_columns = list(table.folders)
        if table.key and TOMBSTONE_COLUMN not in df.columns:
            df = extend(df, **{TOMBSTONE_COLUMN: "false"})
        schema = df.schema.jsonValue()
        if table.clock:
            partition_columns.append("week")
            df = extend(df, week=f"trunc({utc_date(table.clock)}, 'week')")
        if set(partition_columns) - {"split"} and not gathered:
            # Rebalance to avoid small files while still spreading a large partition across many tasks.
            df = df.hint("rebalance", *partition_columns)
        if table.order or table.clock:
            df = df.sortWithinPartitions(
                *partition_columns, *(table.order or [table.clock])
            )
        with self.commit():
            path = self._next_folder(table)
            df.write.partitionBy(*partition_columns).parquet(f"{self.root}/{path}")
            self._record(
                table, self._partitions(path, partition_columns), retired, schema, tier
            )

    def _newest_versions(self, table: TableSpec, paths: list[str]) -> DataFrame:
        """Read the latest row versions from ``paths``, including tombstones, using the last folder's schema."""
        entry = self._entry(table)
        schema = StructType.fromJson(
            entry["schemas"][
                (entry["folders"][paths[-1]] if paths else entry)["schema"]
            ]
        )
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(StructType([*schema]).add("commit", "string"))
        reader = reader.option("basePath", f"{self.root}/{table.name}")
        df = reader.parquet(*(escape_glob(f"{self.root}/{path}") for path in paths))
        if "split" in table.folders:
            df = extend(df, split="coalesce(split, '')")
        if (
            table.key
            and len({parse_partition_values(path)["commit"] for path in paths}) > 1
        ):
            df = top_n_per_key(df, table.key, "commit DESC", 1, "_age")
        return project(df, schema.names)

    def read(
        self, table: TableSpec, partition_filter: PartitionFilter | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, or of the partitions matching ``partition_filter``, unaffected by later writes."""
        if not self.holds(table):
            raise FileNotFoundError(f"{self.root} holds no table {table.name!r}")
        df = self._newest_versions(table, self._live(table, partition_filter))
        return (df.filter(f"NOT {TOMBSTONE_COLUMN}") if table.key else df).drop(
            TOMBSTONE_COLUMN
        )

    def read_during(self, table: TableSpec, time_ranges: TimeRanges) -> DataFrame:
        """Read the rows whose ``table.clock`` timestamp is within ``time_ranges``, pruning other weekly partitions."""
        return self.read(table, time_ranges.touch_week).filter(
            time_ranges.contain(table.clock)
        )

    def matching(
        self, table: TableSpec, probe_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Semi-join the stored rows with ``probe_df`` on ``join_keys``, which must include ``table.clock``.

        If the table does not exist yet, return an empty DataFrame with the schema of ``probe_df``.
        """
        if not self.holds(table):
            return probe_df.limit(0)
        stored_df = self.read_during(table, TimeRanges.of(probe_df, table.clock))
        return attach(
            stored_df, probe_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
