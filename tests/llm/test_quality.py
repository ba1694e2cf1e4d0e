"""Tests for quality metrics against a reference implementation, and for thresholds on synthetic low-quality text."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif

from gridtide.llm.columns import NON_WHITESPACE_PATTERN
from gridtide.llm.quality import Threshold, evaluate_quality
from gridtide.llm.queries import quality_report, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    generate_prose,
    split_on_whitespace,
)


def reference_quality_counts(text, width=8):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[n : n + width]) for n in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                n + k
                for n, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for k in range(width)
            }
        ),
    }


def test_quality_counts_match_reference(spark):
    rng = random.Random(2)
    parts = ["a ", "a ", "a\n", "b ", "😀# ", "\n", "\r"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=n)) for n in range(150)),
        "x " * 8,
        "x " * 9,
    ]
    texts.append(
        f"{generate_prose(1, 30)} {generate_prose(2, 60_000)} {generate_prose(1, 30)}"
    )
    for row, text in zip(
        collect_sorted_by_id(evaluate_quality(documents(spark, texts))),
        texts,
        strict=True,
    ):
        assert row.items() >= reference_quality_counts(text).items()


@pytest.mark.parametrize(
    ("width", "hashes_collide"), [(1, False), (3, False), (13, False), (8, True)]
)
def test_repeat_counts_are_exact_across_widths_and_hash_collisions(
    spark, monkeypatch, width, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *cols: F.hash(*cols) % 2)
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(rng.choices(["a", "b", "ab", "c"], [20, 2, 1, 1], k=n))
            for n in range(80)
        ),
    ]
    rows = collect_sorted_by_id(
        evaluate_quality(documents(spark, texts), repeat_width=width)
    )
    assert [row["n_repeat_words"] for row in rows] == [
        reference_quality_counts(text, width)["n_repeat_words"] for text in texts
    ]


def test_rejects_zero_repeat_width(spark):
    with pytest.raises(ValueError, match="at least one word"):
        evaluate_quality(documents(spark, ["a"]), repeat_width=0)


def test_each_rule_rejects_violating_text(spark):
    def generate_lines(template):
        return "\n".join(template.format(generate_prose(n, 12)) for n in range(6))

    cases = [
        (generate_prose(1, 20), []),
        (generate_prose(1, 19), ["too_short"]),
        (None, ["too_short"]),
        (
            f"{generate_prose(1, 15)} x {generate_prose(2, 68)} y {generate_prose(1, 15)}",
            [],
        ),
        (
            f"{generate_prose(1, 15)} x {generate_prose(2, 67)} y {generate_prose(1, 15)}",
            ["repeated_passages"],
        ),
        (generate_prose(1, 30) + "x" * 300, ["word_length"]),
        (generate_prose(1, 60) + "#" * 7, ["symbols"]),
        (generate_prose(1, 40).upper(), ["capitals"]),
        (generate_prose(1, 60).replace(" ", "x "), ["few_stop_words"]),
        (generate_lines("{}\nmore\nmore"), ["repeated_lines"]),
        (generate_lines("- {}"), ["bullet_lines"]),
        (generate_lines("{}..."), ["ellipsis_lines"]),
    ]
    rows = collect_sorted_by_id(
        evaluate_quality(documents(spark, [text for text, _ in cases]))
    )
    assert [(row["failed_rules"], row["kept"]) for row in rows] == [
        (failed_rules, not failed_rules) for _, failed_rules in cases
    ]


def test_threshold_can_reference_input_column(spark):
    docs_df = documents(spark, ["a", "b", "c"]).withColumn(
        "votes", nullif("doc_id", lit(0))
    )
    result_df = evaluate_quality(docs_df, [Threshold("unpopular", "votes", low=2)])
    assert [row["kept"] for row in collect_sorted_by_id(result_df)] == [
        True,
        False,
        True,
    ]


def test_filter_tokenizes_once_without_python_udfs_or_shuffle(spark, small_data):
    plan = get_physical_plan(
        evaluate_quality(read_table(spark, small_data, "documents")).where("kept")
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count(f"{NON_WHITESPACE_PATTERN}+") == 1


def test_filter_results_agree_with_quality_labels(spark, medium_data):
    report_pdf = (
        quality_report(spark, medium_data)
        .join(read_table(spark, medium_data, "labels"), "doc_id")
        .toPandas()
    )
    assert report_pdf.base_failed.equals(
        (report_pdf.n_words < 20)
        | (100 * report_pdf.n_repeat_words > 30 * report_pdf.n_words)
    )
    assert report_pdf.query("quality == 1 and not base_failed").kept.mean() >= 0.99
    assert report_pdf.query("quality == 0").kept.mean() <= 0.05
