"""Detect and redact credentials using a keyword prefilter, regexes anchored at its hits, and checksum validation."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from gridtide.llm.batches import map_texts
from gridtide.llm.columns import text_or_empty, expand_struct
from gridtide.llm.words import build_automaton, merge_overlaps, find_occurrences

# Alphabets of the two encodings that token formats use for their checksums.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "".join(digit for digit in BASE62 if digit not in "0IOl")

# The prefilter is case-insensitive and maps every hex digit to 0, so a long hex run matches as an ordinary keyword.
_PREFILTER_BYTE_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte for byte in range(256)
).lower()

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_SCAN_RESULT_TYPE = pa.struct(
    {"secrets": pa.list_(_SPAN_TYPE), "redacted": pa.string()}
)


class SecretRule(NamedTuple):
    """Detection rule for one kind of secret.

    Every match of ``pattern`` that passes ``accepts`` must start with one of the keywords.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    accepts: Callable[[re.Match[str]], bool] = bool


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )


def _has_base62_crc(match: re.Match[str]) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(match["check"], BASE62)


def _has_hex_crc(match: re.Match[str]) -> bool:
    return (
        zlib.crc32(match["body"].encode()).to_bytes(4, "little").hex() == match["check"]
    )


def _has_double_sha256(match: re.Match[str]) -> bool:
    decoded = _decode_base_n(match[0], BASE58).to_bytes(82, "big")
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


# Provider-independent secret patterns.
GENERIC_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule("access", ("AKIA",), "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    SecretRule("hex", ("0" * 24,), "[0-9a-f]+", lambda match: len(match[0]) >= 24),
)

# Published token formats. Embedded checksums, where present, reject false positives such as documentation examples.
_CRC_TOKEN_PATTERN = "(?P<body>[A-Za-z0-9]{30})(?P<check>[A-Za-z0-9]{6})"
FORMAT_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        f"gh[pousr]_{_CRC_TOKEN_PATTERN}",
        _has_base62_crc,
    ),
    SecretRule("npm", ("npm_",), f"npm_{_CRC_TOKEN_PATTERN}", _has_base62_crc),
    SecretRule(
        "grafana",
        ("glsa_",),
        "(?P<body>glsa_[A-Za-z0-9]{32})_(?P<check>[0-9a-f]{8})",
        _has_hex_crc,
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        f"[xyz]prv[{BASE58}]{{107}}",
        _has_double_sha256,
    ),
    SecretRule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN ([A-Z ]{0,20})PRIVATE KEY-----[A-Za-z0-9+/=\s\\]{40,}+-----END \1PRIVATE KEY-----",
    ),
)


def _normalise_for_prefilter(text: str) -> str:
    """Normalise text for the keyword prefilter, preserving character offsets."""
    return text.encode("ascii", "replace").translate(_PREFILTER_BYTE_TABLE).decode()


def _build_scanner(rules: Sequence[SecretRule], mask: str) -> Callable[[str], dict]:
    rules_by_keyword = defaultdict(set)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            rules_by_keyword[_normalise_for_prefilter(keyword)].add(rule_id)
    prefilter = build_automaton(rules_by_keyword)
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]

    def scan(text: str) -> dict:
        hits = find_occurrences(prefilter, _normalise_for_prefilter(text))
        secrets, resume_at = [], [0] * len(rules)
        for start, rule_id in sorted(
            (start, rule_id) for start, _, rule_ids in hits for rule_id in rule_ids
        ):
            if start >= resume_at[rule_id] and (
                match := patterns[rule_id].match(text, start)
            ):
                resume_at[rule_id] = match.end()
                if rules[rule_id].accepts(match):
                    secrets.append((rules[rule_id].kind, start, match.end()))
        bounds = [
            0,
            *(
                offset
                for span in merge_overlaps(secret[1:] for secret in secrets)
                for offset in span
            ),
            len(text),
        ]
        return {
            "secrets": secrets,
            "redacted": mask.join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
        }

    return scan


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = GENERIC_RULES + FORMAT_RULES,
    mask: str = "[REDACTED]",
    text: str = "text",
) -> DataFrame:
    """Add ``secrets`` (kind, start, end; sorted by start, then rule) and ``redacted``, the text with secrets masked.

    A single Aho-Corasick pass finds the keywords of all rules, and a rule's pattern is tried only where one of its
    keywords starts. A rule's matches are leftmost and non-overlapping; a match that fails its length or checksum
    validation is discarded and not rescanned. Matches of different rules may overlap, in which case they share a mask.

    Rows are processed independently, without a shuffle. Null or empty text yields no secrets and an empty ``redacted``.
    Long texts are scanned in full, duplicate rows are preserved, and existing columns with an output name are replaced.
    """
    return expand_struct(
        docs,
        map_texts(
            text_or_empty(text), lambda: _build_scanner(rules, mask), _SCAN_RESULT_TYPE
        ),
    )
