"""Fuzzy-matches short license notices by finding exact seeds, then verifying nearby text within an edit distance."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from gridtide.llm.batches import map_texts
from gridtide.llm.columns import text_or_empty, expand_struct
from gridtide.llm.words import (
    WordOffsetMap,
    build_automaton,
    count_words,
    normalise,
    find_occurrences,
)

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        **dict.fromkeys(
            ["first_word", "end_word", "start", "end", "edits"], pa.int64()
        ),
        "similarity": pa.float64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, and the maximum Levenshtein distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Phrases that distinguish the broad license families.
FAMILY_NOTICES = (
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("reserved", "all rights reserved", 2),
)
# Standard wording of specific licenses. Names that differ from another by one letter require an exact match.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license version 2", 2),
    LicenseNotice("apache", "under the apache license", 2),
    LicenseNotice("bsd", "bsd license"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc0", "cc0 1 0 universal", 1),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license"),
    LicenseNotice("mit", "under the mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
)


def _split_into_seeds(phrase: str, max_edits: int) -> list[tuple[int, str]]:
    """Split a phrase into ``max_edits + 1`` (offset, seed) pairs, so any match contains at least one exact seed."""
    bounds = [len(phrase) * i // (max_edits + 1) for i in range(max_edits + 2)]
    return [(start, phrase[start:end]) for start, end in pairwise(bounds)]


def _build_verifier(
    phrase: str, max_edits: int
) -> Callable[[str, set[int]], list[tuple[int, int, int]]]:
    """Build a function that maps a normalised phrase's candidate offsets to whole-word (start, end, edits) matches.

    Matches with fewer edits take priority, and a fuzzy match is skipped if it overlaps an accepted match.
    """
    words = phrase[1:-1]
    patterns = [
        regex.compile(f"(?:{regex.escape(words)}){{e<={edits}}}")
        for edits in range(max_edits + 1)
    ]
    shifts = range(-max_edits, max_edits + 1)

    def verify(normalised: str, candidates: set[int]) -> list[tuple[int, int, int]]:
        def find_nearby_spaces(offset: int) -> list[int]:
            return [
                pos
                for shift in shifts
                if 0 <= (pos := offset + shift) < len(normalised)
                and normalised[pos] == " "
            ]

        starts = sorted(
            {
                space + 1
                for candidate in candidates
                for space in find_nearby_spaces(candidate)
            }
        )
        spans = [
            (start, end)
            for start in starts
            for end in find_nearby_spaces(start + len(words))
        ]
        matches, covered = [], set()
        for edits, pattern in enumerate(patterns):
            for start, end in spans:
                if (
                    not edits or covered.isdisjoint(range(start, end))
                ) and pattern.fullmatch(normalised[start:end]):
                    matches.append((start, end, edits))
                    covered.update(range(start, end))
        return matches

    return verify


def _build_scanner(notices: Sequence[LicenseNotice]) -> Callable[[str], dict]:
    phrases = {notice: normalise(notice.phrase) for notice in notices}
    verifiers = {
        notice: _build_verifier(phrase, notice.max_edits)
        for notice, phrase in phrases.items()
    }
    seed_index = defaultdict(list)
    for notice, phrase in phrases.items():
        for offset, seed in _split_into_seeds(phrase, notice.max_edits):
            seed_index[seed].append((notice, offset))
    automaton = build_automaton(seed_index)

    def describe_match(notice: LicenseNotice, edits: int) -> dict:
        similarity = 1 - edits / (len(phrases[notice]) - 2)
        return {
            "label": notice.label,
            "phrase": notice.phrase,
            "edits": edits,
            "similarity": similarity,
        }

    def scan(text: str) -> dict:
        normalised = normalise(text)
        candidates = defaultdict(set)
        for start, _, notice_offsets in find_occurrences(automaton, normalised):
            for notice, offset in notice_offsets:
                candidates[notice].add(start - offset)
        matches = sorted(
            (*match, notice)
            for notice in candidates
            for match in verifiers[notice](normalised, candidates[notice])
        )
        offsets = WordOffsetMap(text) if matches else None
        records = [
            offsets.of(start, end) | describe_match(notice, edits)
            for start, end, edits, notice in matches
        ]
        return {"n_words": count_words(normalised), "notices": records}

    return scan


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = FAMILY_NOTICES + LICENSE_NOTICES,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``notices``, the whole-word spans that match a notice's phrase within its ``max_edits``.

    Case and punctuation are ignored. Each match has a label, phrase, word indices, offsets in the original text,
    edit count, and a similarity of ``1 - edits / phrase length``. Matches are sorted by position, with ties broken by
    label, and include every exact occurrence.

    Rows are processed independently with no shuffle. A null or empty text has no words and no notices. Long texts are
    scanned in full, duplicate rows each get a result, and output columns overwrite existing columns of the same name.
    """
    for notice in notices:
        if len(normalise(notice.phrase)) - 2 <= notice.max_edits:
            raise ValueError(
                f"a phrase must be longer than its allowed edits: {notice}"
            )
    return expand_struct(
        docs,
        map_texts(
            text_or_empty(text), lambda: _build_scanner(notices), _SCAN_RESULT_TYPE
        ),
    )
