"""Anchor-based substring deduplication matches a brute-force scan of every sliding window."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from gridtide.llm import substrings
from gridtide.llm.postings import ShuffleRoute
from gridtide.llm.queries import repeated_passage_report
from gridtide.llm.substrings import remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    run_sql_definition,
    documents,
    generate_prose,
    split_on_whitespace,
)
from tests.support import assert_same_rows


def reference_deduplicated_words(texts, width):
    seen = set()
    for words in map(split_on_whitespace, texts):
        removed = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        yield [word for n, word in enumerate(words) if n not in removed]


@pytest.mark.parametrize(("width", "max_fan_out"), [(20, 2048), (7, 3)])
def test_remove_repeats_matches_brute_force(spark, width, max_fan_out):
    rng = random.Random(8)
    source_words = generate_prose(1, 900).split()

    def make_text_with_excerpts(seed):
        excerpts = {
            n: " ".join(source_words[n : n + rng.randrange(26)])
            for n in rng.sample(range(870), 2)
        }
        return " ".join(
            f"{generate_prose(seed + n, rng.randrange(13))} {excerpt}"
            for n, excerpt in excerpts.items()
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text_with_excerpts(1000 * n) for n in range(1, 150)),
        "x " * width,
        "x " * (width + 1),
        "y z\n" * 40,
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=n)) for n in range(60)]
    texts += [generate_prose(2, 100_000), f"new {generate_prose(2, 99_000)} end"]
    rows = collect_sorted_by_id(
        remove_repeats(
            documents(spark, texts),
            width,
            bucket_bytes=100_000,
            max_fan_out=max_fan_out,
        )
    )
    for row, text, expected_words in zip(
        rows, texts, reference_deduplicated_words(texts, width), strict=True
    ):
        assert split_on_whitespace(row["text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            len(split_on_whitespace(text)),
            len(split_on_whitespace(text)) - len(expected_words),
        )


def test_remove_repeats_handles_duplicate_rows_shared_ids_and_null_ids(spark):
    rows = [
        (None, "p q r n"),
        (-5, "p q r"),
        (-5, "p q r"),
        (1, "a s t u"),
        (1, "b\ns  t u\nc\n"),
        (None, None),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    result = remove_repeats(
        docs.selectExpr("*", "0 AS doc", "0 AS raw", "0 AS variant"), width=3
    ).collect()
    assert sorted(
        (
            (row.doc_id, row.text, [tuple(span) for span in row.repeats])
            for row in result
        ),
        key=str,
    ) == [
        (-5, "p q r", []),
        (-5, "p q r", []),
        (1, "a s t u", []),
        (1, "b\nc\n", [(1, 4)]),
        (None, "", []),
        (None, "n", [(0, 3)]),
    ]


def test_passage_shared_by_all_documents_does_not_skew_buckets():
    docs = [
        {"doc": n, "variant": 0, "is_copy": False, "raw": b"same " * 50}
        for n in range(2000)
    ]
    (postings,) = substrings._emit_block_postings(
        [pa.RecordBatch.from_pylist(docs)], block=10, route=ShuffleRoute(20, 1)
    )
    assert np.max(postings["size"].to_numpy()) < 1.2 * 2000 * 41 / 20


def test_repeated_passage_report_matches_sql_definition(spark, small_data):
    assert_same_rows(
        repeated_passage_report(spark, small_data),
        run_sql_definition(small_data, "repeated_passage_report"),
    )
