"""Tests for the corpus pipeline stages, chained and in isolation. The documents and password are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from gridtide.llm.pieces import decode_pieces, load_vocabulary
from tests.llm.support import collect_sorted_by_id, documents, generate_prose


def write_inputs(spark, input_dir, rows):
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    conflicting_columns = {
        name: lit("mine") for name in ("kept", "doc", "rank", "contaminated", "secrets")
    }
    docs_df = docs_df.withColumns(
        {
            "lang": lit(None).cast("string"),
            "n_chars": length("text").cast("long"),
            **conflicting_columns,
        }
    )
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    documents(spark, [generate_prose(50, 30)]).toDF("item_id", "text").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return docs_df.dtypes


def test_pipeline_applies_all_stages(spark, tmp_path):
    rows = [
        (1, generate_prose(1, 20_000)),
        (1, generate_prose(1, 20_000)),
        (2, generate_prose(1, 20_001)),
        (3, "too short"),
        (4, None),
        (5, f"{generate_prose(5, 100)} {generate_prose(50, 14)}"),
        (6, f"{generate_prose(6, 50)} password=made.up.1 end"),
        (None, generate_prose(7, 50)),
    ]
    input_dtypes = write_inputs(spark, tmp_path, rows)
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == input_dtypes for stage_df in stage_dfs)
    rows_by_stage = list(map(collect_sorted_by_id, stage_dfs))
    ids_by_stage = [
        [row["doc_id"] for row in stage_rows] for stage_rows in rows_by_stage
    ]
    assert ids_by_stage == [
        [1, 1, 2, 5, 6, None],
        [1, 5, 6, None],
        [1, 6, None],
        [1, 6, None],
    ]
    assert all(
        row["n_chars"] == len(row["text"]) and row["secrets"] == row["rank"] == "mine"
        for row in rows_by_stage[-1]
    )
    decoded = [
        row["decoded"]
        for row in collect_sorted_by_id(decode_pieces(encoded_df, load_vocabulary()))
    ]
    assert decoded == [
        rows[0][1],
        f"{generate_prose(6, 50)} [REDACTED] end",
        rows[-1][1],
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [3, 3, None]),
        ("simhash_near_dedup", [1, 3, None]),
        ("benchmark_decontamination", [1, 2, 3, 3, None]),
        ("secret_scans", [1, 2, 3, 3, None]),
        ("sentencepiece_encoding", [1, 2, 3, 3, None]),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept_ids):
    write_inputs(
        spark,
        tmp_path,
        [
            (1, None),
            (2, ""),
            (3, generate_prose(3, 30)),
            (3, generate_prose(3, 30)),
            (None, generate_prose(4, 30)),
        ],
    )
    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_by_id(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    )
    assert [row["doc_id"] for row in rows] == kept_ids
    input_rows = collect_sorted_by_id(docs_df)
    assert all(row.get("lossless") or row in input_rows for row in rows)
