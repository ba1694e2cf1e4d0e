"""Helpers for building small input tables and comparing results regardless of row order."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from gridtide.operators.groups import GROUP_ROWS_SETTING
from gridtide.operators.lookup import BROADCAST_CELLS_SETTING
from gridtide.sources.feeds import DELIVERIES, GRID_FEEDS, MEASURES, REVISIONS, FeedSpec
from gridtide.sources.files import Folder
from gridtide.sql_definitions import get_sql_definition

ALL_FEEDS = (*GRID_FEEDS, REVISIONS, DELIVERIES)
SLOT_DURATION = timedelta(minutes=15)

# Force the large-data query plans on small inputs: no group fits in one task, and nothing is broadcast.
TIGHT_LIMITS = {
    GROUP_ROWS_SETTING: "1",
    BROADCAST_CELLS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

Tables = Mapping[FeedSpec, Sequence[dict]]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def at(time: str | datetime) -> datetime:
    """Return a UTC timestamp. The input time zone defaults to Europe/Zurich and the date to Tuesday 2022-10-04."""
    if isinstance(time, str):
        time = datetime.fromisoformat(time if time[4] == "-" else f"2022-10-04 {time}")
    return (
        time if time.tzinfo else time.replace(tzinfo=ZoneInfo("Europe/Zurich"))
    ).astimezone(UTC)


def make_slot_row(ts, area_id=1, split="train", **columns) -> dict:
    """Build a quarter-hour row. By default, measures are 1 and it is received five minutes after the slot ends."""
    key = {"area_id": area_id, "split": split, "ts": at(ts)}
    return {
        **key,
        **dict.fromkeys(MEASURES, 1.0),
        "received_at": at(ts) + timedelta(minutes=20),
        **columns,
    }


def reading(ts, va, area_id=1, split="train", meter_id=1, **columns) -> dict:
    """Build a frequency reading whose ``received_at`` defaults to its event time."""
    key = {"area_id": area_id, "split": split, "meter_id": meter_id, "ts": at(ts)}
    return {**key, "va": va, "received_at": at(ts), **columns}


def signal(ts, indicator, area_id=1, split="train", **columns) -> dict:
    """Build an indicator row whose ``received_at`` defaults to its event time."""
    return {
        "area_id": area_id,
        "split": split,
        "ts": at(ts),
        "indicator": indicator,
        "received_at": at(ts),
        **columns,
    }


def make_revision(revision_id, ts, issued_at, withdrawn=False, **columns) -> dict:
    """Build a revision of a quarter-hour row."""
    return {
        **make_slot_row(ts, **columns),
        "revision_id": revision_id,
        "issued_at": at(issued_at),
        "withdrawn": withdrawn,
    }


def make_delivery(
    file_id, file_name, content, received_at="12:00", area_id=1, split="train"
) -> dict:
    """Build a row for a delivered CSV file."""
    key = {"file_id": file_id, "area_id": area_id, "split": split}
    return {
        **key,
        "file_name": file_name,
        "received_at": at(received_at),
        "content": content,
    }


def make_arrow_table(feed: FeedSpec, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in feed.types.items()}),
    )


def write_tables(folder: Path, tables: Tables, complete: bool = True) -> str:
    """Append one Parquet file to each given feed's table. If ``complete``, create any missing tables as empty."""
    for feed in ALL_FEEDS:
        table_path = folder / f"{feed.table}.parquet"
        if feed in tables or (complete and not table_path.exists()):
            table_path.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(feed, tables.get(feed, [])),
                table_path / f"{uuid.uuid4().hex}.parquet",
            )
    return str(folder)


def read_tables(
    source: str, feeds: Sequence[FeedSpec] = ALL_FEEDS
) -> dict[FeedSpec, list[dict]]:
    return {
        feed: pq.read_table(f"{source}/{feed.table}.parquet").to_pylist()
        for feed in feeds
    }


def run_sql(source: str, query: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an input location."""
    with duckdb.connect(config={"threads": 4}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for feed in ALL_FEEDS:
            path = Path(source, f"{feed.table}.parquet")
            connection.execute(
                f"CREATE VIEW {feed.table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def run_sql_definition(source: str, name: str) -> pa.Table:
    """Run the named SQL definition over the tables of an input location."""
    return run_sql(source, get_sql_definition(name))


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a Spark DataFrame or Arrow table to pandas, with timestamps in UTC."""
    return _to_arrow(data).to_pandas()


def collect_values(df: DataFrame, *columns: str, by: Sequence[str] = ("ts",)) -> list:
    """Collect one column as values, or several as tuples, sorted on the ``by`` columns."""
    table = _to_arrow(df).sort_by([(name, "ascending") for name in by])
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values, strict=True))


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows. Doubles may differ by ``tolerance``; NaN and null are distinct."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            sortable_fields, key=lambda field: field.type == pa.float64()
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if actual_col.type == pa.float64():
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def min_huber_loss(x: pd.Series, y: pd.Series) -> float:
    """Return the minimum mean Huber loss (threshold 100) of a line fitted by iteratively reweighted least squares."""
    x, y, weights = x.to_numpy(), y.to_numpy(), np.ones(len(x))
    for _ in range(3000):
        abs_residuals = abs(y - np.polyval(np.polyfit(x, y, 1, w=weights**0.5), x))
        weights = 100 / np.maximum(abs_residuals, 100)
    return np.where(
        abs_residuals <= 100, abs_residuals**2 / 2, 100 * (abs_residuals - 50)
    ).mean()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


# Maps a store's root path to the action to take at each upcoming commit.
_planned_crashes: dict[str, Iterator[str]] = {}
_original_publish_text = Folder.publish_text


def publish_or_crash(folder: Folder, name: str, text: str) -> None:
    action = next(_planned_crashes.get(folder.path, iter([])), "go on")
    if action != "stop before":
        _original_publish_text(folder, name, text)
    if action != "go on":
        raise SimulatedCrash("stopped by the test")


@contextmanager
def crash_at_commit(
    root: str | Path, number: int, published: bool = False
) -> Iterator[None]:
    """Inject and expect a crash at the block's ``number``-th commit to a store, just before or after publishing it."""
    root = "file:" + str(root).removeprefix("file:")
    _planned_crashes[root] = iter(
        ["go on"] * (number - 1) + ["stop after" if published else "stop before"]
    )
    with pytest.raises(Exception, match="stopped by the test"):
        yield


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a folder."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
