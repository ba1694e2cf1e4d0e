"""Tests that every document operator handles empty input, null IDs, duplicate rows and column name collisions."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit

from gridtide.llm.decontamination import find_contamination
from gridtide.llm.licenses import scan_licenses
from gridtide.llm.main_text import INITIAL_WEIGHTS, extract_main_text
from gridtide.llm.personal_data import sanitise
from gridtide.llm.pieces import encode_pieces, load_vocabulary
from gridtide.llm.quality import evaluate_quality
from gridtide.llm.secret_scan import scan_secrets
from gridtide.llm.simhash import group_near_duplicates
from gridtide.llm.substrings import remove_repeats
from tests.llm.support import documents

# Operators, each keyed by one of its output columns.
OPERATORS = {
    "secrets": scan_secrets,
    "kept": evaluate_quality,
    "notices": scan_licenses,
    "pii": sanitise,
    "passages": lambda df: find_contamination(
        df, df.sparkSession.sql("SELECT 1 AS item_id, 'to' AS text")
    ),
    "piece_ids": lambda df: encode_pieces(df, load_vocabulary()),
    "text": lambda df: extract_main_text(
        df.withColumn("html", col("text")), INITIAL_WEIGHTS
    ),
    "repeats": remove_repeats,
    "fingerprint": group_near_duplicates,
}
PASSTHROUGH_COLUMNS = ["fields", "Scans", "verdict", "digest", "root", "a.b"]


def run_on_edge_case_rows(spark, result):
    # The email address is synthetic.
    docs_df = documents(
        spark, ["write to a@b.example", "write to a@b.example", None], [1, 1, None]
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in {*PASSTHROUGH_COLUMNS, result} - {"text"}}
    )
    return (
        OPERATORS[result](docs_df).toArrow(),
        OPERATORS[result](docs_df.filter("doc_id < 0")).toArrow(),
    )


def run_on_invalid_utf8(spark, result):
    # Pair deliberately invalid UTF-8 with the same text using replacement characters. The email address is synthetic.
    invalid_bytes = b"write \xff to a@b.example \xe2\x82"
    raw_df = spark.createDataFrame(
        [(invalid_bytes,), (invalid_bytes.decode(errors="replace").encode(),)],
        "raw binary",
    )
    return (
        OPERATORS[result](raw_df.selectExpr("1L AS doc_id", "string(raw) AS text"))
        .select(result)
        .collect()
    )


@pytest.fixture(scope="module")
def shipped():
    """Capture every object that is pickled for the executors."""
    commands, original_dumps = [], cloudpickle.dumps
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            cloudpickle,
            "dumps",
            lambda command, *args: commands.append(command)
            or original_dumps(command, *args),
        )
        yield commands


@pytest.fixture(scope="module")
def outcomes(spark, background, shipped):
    return {
        result: background(run_on_edge_case_rows, spark, result) for result in OPERATORS
    }


@pytest.fixture(scope="module")
def outcomes_on_broken_bytes(spark, background, shipped):
    return {
        result: background(run_on_invalid_utf8, spark, result) for result in OPERATORS
    }


@pytest.mark.parametrize("result", OPERATORS)
def test_invalid_utf8_is_decoded_as_replacement_characters(
    outcomes_on_broken_bytes, result
):
    actual, expected = outcomes_on_broken_bytes[result].result()
    assert actual == expected


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_handles_edge_case_tables(outcomes, result):
    edge_case_table, empty_table = outcomes[result].result()
    assert (
        empty_table.num_rows == 0
        and empty_table.column_names == edge_case_table.column_names
    )
    assert len(set(edge_case_table.column_names)) == edge_case_table.num_columns
    first_row, duplicate_row, null_id_row = edge_case_table.sort_by(
        "doc_id"
    ).to_pylist()
    assert first_row == duplicate_row and null_id_row["doc_id"] is None
    assert first_row[result] != "mine"
    if result not in ("repeats", "fingerprint"):
        assert [first_row[name] for name in PASSTHROUGH_COLUMNS] == ["mine"] * len(
            PASSTHROUGH_COLUMNS
        )


def test_executor_code_unpickles_without_package_installed(outcomes, shipped):
    for future in outcomes.values():
        future.result()
    worker_script = (
        "import pickle, sys, pyspark.core.broadcast as shared; sys.modules['gridtide'] = None; "
        "shared._from_id = str; pickle.load(sys.stdin.buffer)"
    )
    assert shipped
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=cloudpickle.dumps(list(shipped)),
        check=True,
    )
