"""Tests for crash recovery, idempotency and incremental loads in batch jobs."""

from __future__ import annotations

from datetime import date

import pytest

from gridtide.jobs.features import feature_table_from_csv
from gridtide.jobs.frequency import (
    COMPACTED,
    frequency_compaction,
    incremental_minute_profile,
    merge_month,
    compute_monthly_totals,
)
from gridtide.jobs.ingest import (
    FILE_MANIFEST,
    QUARANTINE,
    csv_to_split_folders,
    load_frequency_csv,
)
from gridtide.jobs.revisions import (
    LAGS,
    lag_refresh,
    merge_main_revisions,
    read_revised_main,
)
from gridtide.operators.groups import GroupSpec
from gridtide.plans.quarter_hours import build_lag_table
from gridtide.recipe import SERIES_KEY, FeatureConfig
from gridtide.sources.feeds import DELIVERIES, FREQUENCY, GRID_FEEDS, MAIN, REVISIONS
from gridtide.sources.inputs import SPLIT_FOLDERS, read_feed
from gridtide.sources.store import TableStore
from tests.awkward import generate_edge_case_tables
from tests.support import (
    SLOT_DURATION,
    assert_same_rows,
    at,
    run_sql_definition,
    make_delivery,
    get_file_mtimes,
    collect_values,
    reading,
    make_revision,
    make_slot_row,
    crash_at_commit,
    write_tables,
)


def test_rejected_files_and_malformed_lines_are_quarantined_with_raw_text_and_reason(
    spark, tmp_path
):
    # Synthetic deliveries, deliberately corrupted.
    ts = "2022-10-04 10:00:00+02:00"
    lines = [
        "\N{BOM}va,ts",
        f"50.1,{ts}",
        "",
        f"#ERR,{ts}",
        "50,yesterday",
        f"50,1,{ts}",
        f",{ts}",
    ]
    files = [
        make_delivery(1, "frequency.csv", "\r\n".join(lines)),
        make_delivery(2, "frequency.csv", f"ts,VA\n{ts},50"),
        make_delivery(3, "frequency.csv", None),
    ]
    output = str(tmp_path / "out")
    loaded_df = load_frequency_csv(
        spark, write_tables(tmp_path, {DELIVERIES: files}), output
    )
    assert collect_values(loaded_df, "line_no", "va", by=["line_no"]) == [
        (2, 50.1),
        (7, None),
    ]
    assert collect_values(
        TableStore(spark, output).read(QUARANTINE),
        "line_no",
        "reason",
        "text",
        by=["file_id", "line_no"],
    ) == [
        (4, "bad number in va", lines[3]),
        (5, "bad time", lines[4]),
        (6, "wrong field count", lines[5]),
        (1, "header must name once: va", files[1]["content"]),
        (1, "no content", None),
    ]


def test_line_numbers_are_preserved_in_large_files(spark, tmp_path):
    line_numbers = range(2, 4002)
    content = "ts,va\n" + "\n".join(
        f"2022-10-04 10:00:00+02:00,{line_no}" for line_no in line_numbers
    )
    loaded_df = load_frequency_csv(
        spark,
        write_tables(
            tmp_path, {DELIVERIES: [make_delivery(1, "frequency.csv", content)]}
        ),
    )
    assert collect_values(loaded_df, "line_no", "va", by=["line_no"]) == [
        (line_no, line_no) for line_no in line_numbers
    ]


def test_incremental_csv_conversion_recovers_from_crashes_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    files = generate_edge_case_tables()[DELIVERIES]
    output = tmp_path / "out"
    source = write_tables(tmp_path, {DELIVERIES: files[:20]})
    with crash_at_commit(output, 1):
        csv_to_split_folders(spark, source, str(output))
    write_tables(tmp_path, {DELIVERIES: files[20:40]})
    csv_to_split_folders(spark, source, str(output))
    write_tables(tmp_path, {DELIVERIES: files[40:]})
    with crash_at_commit(output, 2):
        csv_to_split_folders(spark, source, str(output))

    expected = run_sql_definition(awkward_data, "csv_to_split_folders")
    assert_same_rows(csv_to_split_folders(spark, source, str(output)), expected)
    manifest = expected.to_pandas()
    assert (
        sum(read_feed(spark, str(output), feed).count() for feed in GRID_FEEDS)
        == manifest.kept_lines.sum()
    )
    n_quarantined = manifest.bad_lines.sum() + (manifest.status == "rejected").sum()
    assert TableStore(spark, str(output)).read(QUARANTINE).count() == n_quarantined

    mtimes_before = get_file_mtimes(output)
    assert_same_rows(csv_to_split_folders(spark, source, str(output)), expected)
    assert get_file_mtimes(output) == mtimes_before


def test_new_delivery_rewrites_only_its_split_partition(spark, tmp_path):
    def make_frequency_delivery(file_id, split, va):
        return make_delivery(
            file_id,
            "frequency.csv",
            f"ts,va\n2022-10-04 10:00:00+02:00,{va}",
            split=split,
        )

    def convert(files):
        manifest_df = csv_to_split_folders(
            spark, write_tables(tmp_path, {DELIVERIES: files}), output
        )
        return collect_values(manifest_df, "kept_lines", by=["file_id"]), set(
            TableStore(spark, output).folders(SPLIT_FOLDERS)
        )

    output = str(tmp_path / "out")
    files = [
        make_frequency_delivery(1, "train", 50.1),
        make_frequency_delivery(2, "test", 50.2),
        make_frequency_delivery(3, "test", 50.3),
    ]
    (counts_before, partitions_before), (counts_after, partitions_after) = convert(
        files[:2]
    ), convert(files)
    assert (counts_before, counts_after) == ([1, 1], [1, 0, 1])
    assert [
        path.rsplit("/", 1)[1] for path in partitions_after & partitions_before
    ] == ["split=train"]
    assert collect_values(read_feed(spark, output, FREQUENCY), "va", by=["va"]) == [
        50.1,
        50.3,
    ]


def test_csv_pipeline_resumes_from_first_incomplete_stage(
    spark, awkward_data, tmp_path
):
    with crash_at_commit(tmp_path, 3):
        feature_table_from_csv(spark, awkward_data, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / "inputs") | get_file_mtimes(
        tmp_path / FILE_MANIFEST.name
    )
    resumed_df = feature_table_from_csv(spark, awkward_data, str(tmp_path))
    assert_same_rows(
        resumed_df, run_sql_definition(awkward_data, "feature_table_from_csv")
    )
    assert (
        get_file_mtimes(tmp_path / "inputs")
        | get_file_mtimes(tmp_path / FILE_MANIFEST.name)
        == mtimes_before
    )
    rebuilt_df = feature_table_from_csv(
        spark, awkward_data, str(tmp_path), FeatureConfig(n_lags=1)
    )
    assert "solar_delayed_1" not in rebuilt_df.columns


def test_date_range_backfill_leaves_other_partitions_untouched(spark, tmp_path):
    timestamps = [
        "2022-10-29 23:59",
        "2022-10-30 00:00",
        "2022-10-30 23:59",
        "2022-10-31 12:00",
        "2022-11-01 00:00",
    ]
    output = str(tmp_path / "out")
    frequency_compaction(
        spark,
        write_tables(
            tmp_path / "old", {FREQUENCY: [reading(ts, 49) for ts in timestamps]}
        ),
        output,
    )
    partitions_before = TableStore(spark, output).folders(COMPACTED)

    corrected_source = write_tables(
        tmp_path / "new",
        {FREQUENCY: [reading(ts, 51) for ts in timestamps if "10-31" not in ts]},
    )
    with crash_at_commit(output, 1):
        frequency_compaction(spark, corrected_source, output)
    rebuilt_df = frequency_compaction(
        spark, corrected_source, output, date(2022, 10, 30), date(2022, 10, 31)
    )
    assert collect_values(rebuilt_df, "va") == [49, 51, 51, 49]
    assert TableStore(spark, output).folders(COMPACTED)[:2] == [
        partitions_before[0],
        partitions_before[-1],
    ]


def test_minute_profile_resumes_and_counts_each_month_once(
    spark, awkward_data, tmp_path
):
    output = str(tmp_path)
    partial_df = incremental_minute_profile(
        spark, awkward_data, output, last_date=date(2022, 11, 29)
    )
    assert set(collect_values(partial_df, "batch_month", by=["minute"])) == {
        date(2022, 10, 1)
    }
    with crash_at_commit(output, 2):
        incremental_minute_profile(spark, awkward_data, output)
    merge_month(
        compute_monthly_totals(read_feed(spark, awkward_data, FREQUENCY)),
        date(2022, 10, 1),
        TableStore(spark, output),
    )
    expected = run_sql_definition(awkward_data, "incremental_minute_profile")
    for _ in range(2):
        assert_same_rows(
            incremental_minute_profile(spark, awkward_data, output), expected
        )


def test_revision_merge_is_atomic_and_independent_of_batching(
    spark, awkward_data, tmp_path
):
    tables = generate_edge_case_tables()
    output = str(tmp_path / "out")
    batches = [
        {MAIN: tables[MAIN][: 100 if n else None], REVISIONS: tables[REVISIONS][n::3]}
        for n in range(3)
    ]
    batch_paths = [
        write_tables(tmp_path / str(n), batch) for n, batch in enumerate(batches)
    ]
    snapshot = merge_main_revisions(spark, batch_paths[2], output).toArrow()
    with crash_at_commit(output, 1):
        merge_main_revisions(spark, batch_paths[1], output)
    assert_same_rows(read_revised_main(TableStore(spark, output)), snapshot)
    for batch_path in batch_paths:
        merged_df = merge_main_revisions(spark, batch_path, output)
    assert_same_rows(
        merged_df, run_sql_definition(awkward_data, "merge_main_revisions")
    )


@pytest.mark.parametrize("n_deliveries", [1, 2])
def test_incremental_lag_refresh_matches_full_rebuild(
    spark, awkward_data, tmp_path, n_deliveries
):
    tables = generate_edge_case_tables()
    output = tmp_path / "out"
    source = write_tables(tmp_path, {MAIN: tables[MAIN]})
    for delivery_index in range(n_deliveries):
        write_tables(
            tmp_path, {REVISIONS: tables[REVISIONS][delivery_index::n_deliveries]}
        )
        assert lag_refresh(spark, source, str(output)).count()
    merged_df = spark.createDataFrame(
        run_sql_definition(awkward_data, "merge_main_revisions")
    )
    assert_same_rows(
        TableStore(spark, str(output)).read(LAGS),
        build_lag_table(merged_df, GroupSpec(SERIES_KEY, oversized=False)),
    )

    mtimes_before = get_file_mtimes(output)
    assert lag_refresh(spark, source, str(output)).count() == 0
    assert get_file_mtimes(output) == mtimes_before


def test_lag_refresh_inserts_rows_arriving_after_initial_load(spark, tmp_path):
    rows = [
        make_slot_row(at("10:00") + n * SLOT_DURATION, imbalance=float(n))
        for n in range(30)
    ]
    output = str(tmp_path / "out")
    source = write_tables(tmp_path, {MAIN: rows[:3] + rows[4:15]})
    assert lag_refresh(spark, source, output).count() == 0
    new_rows = [rows[3], *rows[15:], make_slot_row("10:00", area_id=2)]
    write_tables(
        tmp_path,
        {
            MAIN: new_rows,
            REVISIONS: [make_revision(1, "15:00", "16:00", withdrawn=True)],
        },
    )
    assert (
        collect_values(lag_refresh(spark, source, output), "change_kind").count(
            "insert"
        )
        == 16
    )
    merged_df = spark.createDataFrame(
        run_sql_definition(source, "merge_main_revisions")
    )
    assert_same_rows(
        TableStore(spark, output).read(LAGS),
        build_lag_table(merged_df, GroupSpec(SERIES_KEY, oversized=False)),
    )
    assert lag_refresh(spark, source, output).count() == 0


def test_minute_profile_accepts_new_readings_for_latest_month(spark, tmp_path):
    output = tmp_path / "out"
    for batch in (
        {"2022-10-04": 50.1},
        {"2022-10-20": 50.2, "2022-11-02": 50.6},
        {"2022-11-03": 49.1},
    ):
        source = write_tables(
            tmp_path,
            {FREQUENCY: [reading(f"{day} 10:00", va) for day, va in batch.items()]},
        )
        profile_df = incremental_minute_profile(spark, source, str(output))
    assert collect_values(profile_df, "n_new", "n_values", by=["batch_month"]) == [
        (2, 2),
        (2, 4),
    ]
    mtimes_before = get_file_mtimes(output)
    expected = run_sql_definition(source, "incremental_minute_profile")
    assert_same_rows(incremental_minute_profile(spark, source, str(output)), expected)
    assert get_file_mtimes(output) == mtimes_before
