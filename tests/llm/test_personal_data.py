"""Tests for PII and quasi-identifier detection against reference implementations. All personal data is synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

from pyspark.sql.functions import col

from gridtide.llm.personal_data import find_entities, sanitise
from gridtide.llm.queries import personal_data_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    read_sample_column,
)


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (n % 2 + 1), 10))
            for n, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 8 <= len(digits) <= 15),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def places(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_entities_match_reference_regex_search(spark):
    rng = random.Random(11)
    parts = ["a", "_", "@", "@b.c", ".", "+", "+41", " ", "-", "(", "😀"]
    parts += ["0", "255.", "256", "1.2", "4111 1111", "11111111"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "4111-1111-1111-1111",
        "0000000000001.2.3.4 99999999999.1.1.1",
    ]
    texts += ["".join(rng.choices(parts, k=40)) for _ in range(400)]
    rows = collect_sorted_by_id(
        documents(spark, texts).withColumn("spans", find_entities(col("text")))
    )
    assert [places(row["spans"]) for row in rows] == list(
        map(reference_pii_spans, texts)
    )


def test_handles_long_character_runs_and_many_entities(spark):
    texts = [
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "x@y" + ".z" * 50_000,
        "+1" + " " * 200_000,
    ]
    texts.append("é a@b.example " * 30_000)
    sanitised = [
        row["sanitised"]
        for row in collect_sorted_by_id(sanitise(documents(spark, texts)))
    ]
    assert sanitised == [*texts[:2], "[EMAIL]", texts[3], "é [EMAIL] " * 30_000]


def test_sanitises_quasi_identifiers_and_preserves_clean_texts(spark):
    texts = [
        f"﻿😀 note {n}: Quillon, oboist in Zwil, is on q@mail.example or +41 10.0.0.{n}{n}"
        for n in range(3)
    ]
    texts += [
        "note: an oboist is on tour in Zwil",
        *["Twin wrote from t@mail.example"] * 5,
        None,
    ]
    texts += [f"note {n % 3} or {n} is on show in town" for n in range(200)]
    result_df = sanitise(documents(spark, texts), broader_terms={"oboist": "musician"})
    assert not re.search("Python|Arrow", get_physical_plan(result_df))
    rows = collect_sorted_by_id(result_df)
    assert (
        rows[0]["sanitised"]
        == "﻿😀 note 0: , musician in [NAME], is on [EMAIL] or [PHONE]"
    )
    assert [
        kind for kind, _, _ in places(rows[0]["pii"])
    ] == "email ip phone generalised generalised removed".split()
    assert [row["sanitised"] for row in rows[3:]] == [
        texts[3],
        *["Twin wrote from [EMAIL]"] * 5,
        "",
        *texts[10:],
    ]


def test_disclosure_risk_matches_reference_cooccurrence_counts(spark, tight_limits):
    rng = random.Random(12)
    corpus = []
    for person in rng.choices(range(12), k=300):
        entities = {
            f"p{n}@mail.example"
            for n in (person, person // 4 + 50)
            if rng.random() < 0.8
        }
        corpus += [
            (entities, {f"w{person * 6 + rng.randrange(8)}" for _ in range(3)})
        ] * rng.choice([1, 1, 2])
    texts = [" ".join(sorted(entities | terms)) for entities, terms in corpus]
    doc_freq = Counter(word for entities, terms in corpus for word in entities | terms)

    def compute_disclosure_risk(entity, term):
        cooccurrences = [
            text
            for text, (entities, terms) in zip(texts, corpus)
            if entity in entities and term in terms
        ]
        information_content = math.log(len(texts) / doc_freq[entity])
        return (
            math.log(
                len(cooccurrences) * len(texts) / doc_freq[entity] / doc_freq[term]
            )
            / information_content
            * (len(set(cooccurrences)) >= 3)
        )

    kind_counts = Counter()
    for row, (entities, terms) in zip(
        collect_sorted_by_id(sanitise(documents(spark, texts))), corpus, strict=True
    ):
        max_risk_by_term = {
            term: max(
                (compute_disclosure_risk(entity, term) for entity in entities),
                default=0,
            )
            for term in terms
        }
        expected = {
            term: "removed" if risk > 1 - 1e-9 else "generalised"
            for term, risk in max_risk_by_term.items()
            if risk >= 0.9
        }
        assert {
            row["text"][start:end]: kind
            for kind, start, end in places(row["pii"])
            if kind != "email"
        } == expected
        kind_counts.update(expected.values())
    assert len(kind_counts) == 2


def test_report_spans_and_hashes_match_reference(spark, small_data):
    rows = collect_sorted_by_id(personal_data_report(spark, small_data))
    for row, text in zip(
        rows, read_sample_column(small_data, "documents", "text"), strict=True
    ):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in reference_pii_spans(text)
        )
        assert row["spans"].startswith(serialized_spans) and row[
            "n_card"
        ] == serialized_spans.count("card")
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
