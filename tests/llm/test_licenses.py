"""Tests that seed-based license matching misses no notice found by brute-force edit distance. Typos are deliberate."""

from __future__ import annotations

import random

import pytest

from gridtide.llm.licenses import LicenseNotice, scan_licenses
from gridtide.llm.queries import license_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    tokenize_words,
    generate_prose,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for n, x in enumerate(a, 1):
        prev_row, row = row, [n]
        for k, y in enumerate(b):
            row.append(min(prev_row[k] + (x != y), prev_row[k + 1] + 1, row[k] + 1))
    return row[-1]


def test_best_match_has_minimum_edit_distance(spark):
    rng = random.Random(4)
    phrase = "all rights reserved"

    def inject_typos(n_edits):
        chars = list(phrase)
        for position in rng.sample(range(len(chars)), n_edits):
            chars[position] = rng.choice(["", "é", " ", chars[position] + "x"])
        return "".join(chars)

    texts = [
        rng.choice(["", "so ", "a b "])
        + inject_typos(n % 5)
        + rng.choice(["", " d", ". x"])
        for n in range(400)
    ]
    rows = collect_sorted_by_id(
        scan_licenses(documents(spark, texts), [LicenseNotice("reserved", phrase, 2)])
    )
    for row, words in zip(rows, map(tokenize_words, texts), strict=True):
        distance_by_span = {
            (start, end): edit_distance(" ".join(words[start:end]), phrase)
            for end in range(len(words) + 1)
            for start in range(end)
        }
        assert min((notice["edits"] for notice in row["notices"]), default=3) == min(
            3, *distance_by_span.values()
        )
        assert all(
            distance_by_span[notice["first_word"], notice["end_word"]]
            == notice["edits"]
            for notice in row["notices"]
        )


def test_span_offsets_index_original_text(spark):
    text = f"{generate_prose(1, 100_000)} 😀 (GNU General\nPublic Licence), CC-BY-SA."
    notices = collect_sorted_by_id(scan_licenses(documents(spark, [text])))[0][
        "notices"
    ]
    assert [
        (notice["label"], text[notice["start"] : notice["end"]], notice["edits"])
        for notice in notices
    ] == [
        ("gpl", "General\nPublic Licence", 1),
        ("cc-by", "CC-BY", 0),
        ("cc-by-sa", "CC-BY-SA", 0),
    ]


def test_report_counts_all_exact_phrase_matches(spark, tmp_path):
    rng = random.Random(5)
    label_by_phrase = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    parts = [
        *label_by_phrase,
        "CC",
        "by",
        "acc by",
        "all rights reserve",
        "General_Public",
        "license",
        "licenses",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(rng.choice(" ,\n").join(rng.choices(parts, k=n % 9)) for n in range(200)),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    for row, words in zip(
        collect_sorted_by_id(license_report(spark, str(tmp_path))),
        map(tokenize_words, texts),
        strict=True,
    ):
        ngrams = (
            (n, " ".join(words[n : n + size]))
            for n in range(len(words))
            for size in (2, 3)
        )
        label_by_position = {
            n: label_by_phrase[ngram] for n, ngram in ngrams if ngram in label_by_phrase
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(label_by_position))
        assert (row["first_word"], row["last_word"]) == (
            min(label_by_position, default=None),
            max(label_by_position, default=None),
        )
        assert row["base_labels"] == ",".join(sorted(set(label_by_position.values())))
        assert set(label_by_position.values()) <= set(row["labels"].split(","))
        assert row["score"] == 1 if label_by_position else 0 <= row["score"] < 1


def test_rejects_phrase_no_longer_than_max_edit_distance(spark):
    with pytest.raises(ValueError, match="longer than"):
        scan_licenses(documents(spark, []), [LicenseNotice("mit", "mit", 3)])
