"""Tests for automaton-based benchmark decontamination against a brute-force word n-gram reference."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridtide.llm import decontamination
from gridtide.llm.decontamination import find_contamination
from gridtide.llm.queries import contamination_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    run_sql_definition,
    documents,
    tokenize_words,
    generate_prose,
)
from tests.support import assert_same_rows


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).toDF("item_id", "text")


def reference_overlap(text, items, width):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(tokenize_words, items)):
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[n : n + size])
            for n in range(len(item_words) - size + 1)
            if item_words
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return {
        "n_words": len(words),
        "n_hit": len(matched_positions),
        "item_ids": sorted(matched_ids),
    }


@pytest.mark.parametrize("max_bytes", [500_000, 150])
def test_overlap_matches_reference_with_single_or_multiple_blocks(spark, max_bytes):
    rng = random.Random(3)

    def generate_text(n_words):
        return "".join(rng.choices(["a ", "A, ", "ab-", "É\n", "é "], k=n_words))

    items = [
        None,
        "?!",
        *(generate_text(n) for n in (2, 3, 4, 5, 6, 9, 12, 12, 12, 14)),
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n) for n in range(120))]
    result_df = find_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        5,
        max_automaton_bytes=max_bytes,
    )
    for row, text in zip(collect_sorted_by_id(result_df), texts, strict=True):
        assert row.items() >= reference_overlap(text, items, 5).items()


def phrase_strategy(max_words):
    return st.lists(st.sampled_from(["a", "b", "É"]), max_size=max_words).map(" ".join)


@given(
    items=st.lists(phrase_strategy(30), max_size=4),
    filler=phrase_strategy(8),
    width=st.integers(1, 13),
    cut=st.slices(30),
)
def test_scanner_finds_all_ngrams_for_any_excerpt_boundaries(items, filler, width, cut):
    text = f" {filler} ".join(
        " ".join(item.split()[cut.start : cut.stop]) for item in items
    )
    scan_result = decontamination._build_scanner(
        [(str(n), item) for n, item in enumerate(items)], width
    )(text)
    n_hit = sum(
        passage["end_word"] - passage["first_word"]
        for passage in scan_result["passages"]
    )
    expected = reference_overlap(text, items, width)
    assert (n_hit, sorted(scan_result["item_ids"])) == (
        expected["n_hit"],
        expected["item_ids"],
    )


def test_multi_block_scan_preserves_rows_and_columns_without_checkpointing_text(
    spark, either_plan
):
    def list_checkpoint_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*/part-*"))

    items = [generate_prose(n, 20) for n in range(3)]
    texts = [None, generate_prose(9, 200_000), *[" ".join(items)] * 3]
    docs_df = documents(spark, texts, [0, 1, 2, 2, None]).selectExpr(
        "*", "1 AS digest", "2 AS scans", "3 AS scan"
    )
    existing_files = list_checkpoint_files()
    result_df = find_contamination(
        docs_df, benchmark(spark, items), max_automaton_bytes=150
    )
    rows = collect_sorted_by_id(result_df)
    assert [(row["n_hit"], row["item_ids"]) for row in rows] == [(0, [])] * 2 + [
        (60, ["0", "1", "2"])
    ] * 3
    assert result_df.columns[:5] == docs_df.columns
    assert {(row["digest"], row["scans"], row["scan"]) for row in rows} == {(1, 2, 3)}
    assert (
        0
        < sum(path.stat().st_size for path in list_checkpoint_files() - existing_files)
        < 100_000
    )


def test_passage_offsets_index_original_text_and_threshold_is_five_percent(spark):
    excerpt = "Wer war É... 😀 (1905"
    texts = [
        f"¿ «ö» -- {excerpt})? {generate_prose(1, n_words)}"
        for n_words in (93, 94, 100_000)
    ]
    benchmark_df = benchmark(spark, ["wer war É 😀 1905"] * 3, [7, 7, None])
    rows = collect_sorted_by_id(
        find_contamination(documents(spark, texts), benchmark_df)
    )
    assert [row["contaminated"] for row in rows] == [True, False, False]
    for row in rows:
        assert [
            row["text"][passage["start"] : passage["end"]]
            for passage in row["passages"]
        ] == [excerpt]
        assert row["item_ids"] == ["", "7"]


def test_matches_both_question_and_answer_columns(spark):
    benchmark_df = spark.sql(
        "SELECT 'q1' AS item_id, 'Which river?' AS question, 'The Aare.' AS answer"
    )
    docs_df = documents(spark, ["which RIVER", "on the aare", "river the"])
    result_df = find_contamination(
        docs_df, benchmark_df, item_texts=["question", "answer"]
    )
    assert [row["n_hit"] for row in collect_sorted_by_id(result_df)] == [2, 2, 0]


def test_empty_benchmark_flags_no_documents(spark):
    assert not collect_sorted_by_id(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, []))
    )[0]["contaminated"]


def test_report_matches_sql_definition(spark, small_data):
    assert_same_rows(
        contamination_report(spark, small_data),
        run_sql_definition(small_data, "contamination_report"),
    )
