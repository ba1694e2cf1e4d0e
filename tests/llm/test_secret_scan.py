"""Tests for the prefiltered secret scanner against a full-text regex search. All credentials are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from gridtide.llm.queries import secret_report
from gridtide.llm.secret_scan import BASE58, BASE62, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    read_sample_column,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def written(number, alphabet, width):
    return "".join(
        alphabet[number // len(alphabet) ** exponent % len(alphabet)]
        for exponent in reversed(range(width))
    )


def test_generic_secrets_match_reference_regex_search(spark):
    rng = random.Random(1)
    parts = [
        "password",
        "PassWD",
        "ſecret",
        "token",
        "api_key",
        "apiKey",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "é",
        "😀",
    ]
    parts += ["ABCD1234", "0123456789ab", "DEADBEEF", "x", "=abcdef"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=60)) for _ in range(400)),
        generate_prose(1, 50_000) + "f" * 30_000,
    ]
    actual = [
        [tuple(span.values()) for span in row["secrets"]]
        for row in collect_sorted_by_id(scan_secrets(documents(spark, texts)))
    ]
    assert actual == [reference_secret_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_only_tokens_with_valid_checksums(spark):
    body = "MadeUpForThisTestOnlyXyzXyzXyz"
    key = bytes.fromhex("0488ade4") + bytes(range(74))
    key += hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    tokens = {
        "github": f"ghp_{body}{written(zlib.crc32(body.encode()), BASE62, 6)}",
        "npm": f"npm_{body}{written(zlib.crc32(body.encode()), BASE62, 6)}",
        "grafana": f"glsa_{body}Zz_{zlib.crc32(f'glsa_{body}Zz'.encode()).to_bytes(4, 'little').hex()}",
        "wallet": written(int.from_bytes(key), BASE58, 111),
    }
    texts = [
        f"é {token} {token[:20]}{'k' if token[20] != 'k' else 'm'}{token[21:]}"
        for token in tokens.values()
    ]
    for row, (kind, token) in zip(
        collect_sorted_by_id(scan_secrets(documents(spark, texts))),
        tokens.items(),
        strict=True,
    ):
        assert row["secrets"] == [{"kind": kind, "start": 2, "end": 2 + len(token)}]


def test_merges_overlapping_secrets_into_one_redaction(spark):
    pem_key = f"-----BEGIN RSA PRIVATE KEY-----\n{'MadeUp+/' * 8}\n-----END RSA PRIVATE KEY-----"
    rows = collect_sorted_by_id(
        scan_secrets(documents(spark, [f"ü token={'ab12' * 8} and {pem_key}!", None]))
    )
    assert [row["redacted"] for row in rows] == ["ü [REDACTED] and [REDACTED]!", ""]


def test_report_spans_and_hashes_match_reference(spark, small_data):
    for row, text in zip(
        collect_sorted_by_id(secret_report(spark, small_data)),
        read_sample_column(small_data, "documents", "text"),
    ):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in reference_secret_spans(text)
        )
        assert (row["spans"], row["n_hex"]) == (
            serialized_spans,
            serialized_spans.count("hex"),
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
