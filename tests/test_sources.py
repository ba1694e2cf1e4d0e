"""Test loading and schema validation for each input layout."""

from __future__ import annotations

from datetime import datetime
from math import nan

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gridtide.jobs.exports import load_split_folders
from gridtide.plans.features import read_features
from gridtide.sources.csv_folders import read_exported_main
from gridtide.sources.feeds import (
    FREQUENCY,
    GRID_FEEDS,
    INDICATOR,
    MAIN,
    MEASURES,
    SchemaError,
)
from gridtide.sources.inputs import read_feed, read_inputs
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    run_sql_definition,
    collect_values,
    reading,
    signal,
    write_tables,
)


def write_indicator_table(folder, **replaced: pa.Array | None) -> str:
    table = make_arrow_table(INDICATOR, [signal("10:00", 1)])
    columns = {name: table[name] for name in table.column_names} | replaced
    table = pa.table(
        {name: column for name, column in columns.items() if column is not None}
    )
    pq.write_table(table, folder / "grid_indicator.parquet")
    return write_tables(folder, {})


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("indicator", None),
        ("area_id", None),
        ("indicator", pa.array(["1"])),
        ("ts", pa.array([1_664_870_400])),
    ],
)
def test_schema_error_reports_missing_or_mistyped_column(spark, tmp_path, name, column):
    with pytest.raises(SchemaError, match=f"'{name}'"):
        read_inputs(spark, write_indicator_table(tmp_path, **{name: column}))


@pytest.mark.parametrize(
    "ts",
    [
        pa.array([1_664_870_400_000_001_999], pa.timestamp("ns", "Europe/Zurich")),
        pa.array([datetime(2022, 10, 4, 8, 0, 0, 1)], pa.timestamp("us")),
    ],
    ids=["nanoseconds", "no zone"],
)
def test_nanosecond_and_naive_timestamps_are_normalized(spark, tmp_path, ts):
    df = read_feed(
        spark,
        write_indicator_table(tmp_path, ts=ts, indicator=pa.array([nan], pa.float32())),
        INDICATOR,
    )
    assert collect_values(df, "ts", "indicator") == [(at("10:00:00.000001"), None)]


def test_missing_input_error_reports_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_feed(spark, str(tmp_path / "nowhere"), MAIN)


def test_split_folders_load_single_split_with_extra_columns(spark, tmp_path):
    source = write_indicator_table(tmp_path, quality=pa.array([7]))
    root = str(tmp_path / "folders")
    write_tables(
        tmp_path,
        {FREQUENCY: [reading("10:00", 50.1), reading("10:00", 50.2, split="test")]},
    )
    load_split_folders(spark, source, root)
    train, test = (read_inputs(spark, root, [split]) for split in ("train", "test"))
    assert collect_values(train.indicator, "quality") == [7.0]
    assert collect_values(test.frequency, "split", "va") == [("test", 50.2)]
    assert test.indicator.count() == 0


def test_split_folders_are_validated_independently(spark, tmp_path):
    def write_split(split: str, table: pa.Table) -> None:
        folder = tmp_path / f"split={split}" / "feed=frequency"
        folder.mkdir(parents=True)
        pq.write_table(table, folder / "part.parquet")

    valid_table = make_arrow_table(FREQUENCY, [reading("10:00", 50.1)]).drop_columns(
        "split"
    )
    write_split("test", valid_table)
    write_split("train", valid_table.append_column("volts", pa.array([230])))
    assert collect_values(
        read_feed(spark, str(tmp_path), FREQUENCY), "volts", by=["split"]
    ) == [None, 230]
    write_split("without", valid_table.drop_columns("va"))
    write_split(
        "worded", valid_table.drop_columns("va").append_column("va", pa.array(["50"]))
    )
    for splits in (None, ["test", "worded"]):
        with pytest.raises(SchemaError, match="'va'"):
            read_feed(spark, str(tmp_path), FREQUENCY, splits)
    with pytest.raises(FileNotFoundError, match="'trian'"):
        read_feed(spark, str(tmp_path), FREQUENCY, ["trian"])
    with pytest.raises(FileNotFoundError, match="no main data"):
        read_feed(spark, str(tmp_path), MAIN, ["test"])


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_features_from_single_area_pandas_exports_match_sql_definition(
    spark, small_data, tmp_path, kind
):
    expected = run_sql_definition(small_data, "feature_table")
    area_filter = pc.field("area_id") == pc.min(expected["area_id"])
    for split in ("train", "test"):
        (tmp_path / split).mkdir()
        for feed in GRID_FEEDS:
            table = pq.read_table(
                f"{small_data}/{feed.table}.parquet",
                filters=area_filter & (pc.field("split") == split),
            )
            pdf = table.select(["ts", *feed.values]).to_pandas(
                coerce_temporal_nanoseconds=True
            )
            pdf["ts"] = pdf.ts.dt.tz_convert("Europe/Zurich")
            getattr(pdf, f"to_{kind}")(tmp_path / split / f"{feed.name}.{kind}")
    features_df = read_features(spark, str(tmp_path))
    assert_same_rows(
        features_df.drop("area_id"),
        expected.filter(area_filter).drop_columns("area_id"),
    )


CSV_HEADER = ",".join(["area_id", "ts", *MEASURES])
CSV_LINE = "1,2022-10-30 02:30:00.000000+01:00" + ",1.5" * len(MEASURES)


# Synthetic exports, deliberately malformed for this test.
@pytest.mark.parametrize(
    "text",
    [
        f"{CSV_HEADER.replace('solar', 'sun')}\n{CSV_LINE}",
        f"{CSV_HEADER}\n{CSV_LINE},7",
        f"{CSV_HEADER}\n{CSV_LINE.replace('1.5', 'x', 1)}",
        f"{CSV_HEADER}\n{CSV_LINE.replace('+01:00', '')}",
    ],
    ids=["header", "field count", "number", "time"],
)
def test_malformed_csv_export_fails_to_load(spark, tmp_path, text):
    (tmp_path / "split=train").mkdir()
    (tmp_path / "split=train" / "sound.csv").write_text(f"{CSV_HEADER}\n{CSV_LINE}")
    assert collect_values(read_exported_main(spark, str(tmp_path)), "ts") == [
        at("2022-10-30 01:30Z")
    ]
    (tmp_path / "split=train" / "damaged.csv").write_text(text)
    with pytest.raises(Exception, match=r"damaged\.csv|malformed time"):
        read_exported_main(spark, str(tmp_path)).collect()
