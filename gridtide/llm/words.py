"""Case- and punctuation-insensitive phrase search that reports offsets in the original text."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping

import ahocorasick
import numpy as np

_SPACE = ord(" ")
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else _SPACE for byte in range(256)
).lower()


def normalise(text: str) -> str:
    """Lowercase A-Z and join the words with single spaces, adding a leading and a trailing space.

    Every non-alphanumeric ASCII character is a word separator. Text with no words becomes a single space.
    """
    return b" ".join(
        [b"", *text.encode().translate(_NORMALISATION_TABLE).split(), b""]
    ).decode()


def count_words(normalised: str) -> int:
    """Count the words in a normalised text."""
    return normalised.count(" ") - 1


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class WordOffsetMap:
    """Maps spans of a normalised text back to offsets in the original."""

    def __init__(self, text: str) -> None:
        in_word = (
            _to_code_points(text.encode().translate(_NORMALISATION_TABLE).decode())
            != _SPACE
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._normal_ends = np.cumsum(self._ends - self._starts + 1)
        self._normal_starts = self._normal_ends - (self._ends - self._starts)

    def _touched(self, start: int, end: int) -> tuple[int, int]:
        return int(self._normal_ends.searchsorted(start, "right")), int(
            self._normal_starts.searchsorted(end)
        )

    def of(self, start: int, end: int) -> dict[str, int]:
        """Return the index range and original offsets of the words overlapping the normalised span ``[start, end)``."""
        first_word, end_word = self._touched(start, end)
        offsets = {
            "start": int(self._starts[first_word]),
            "end": int(self._ends[end_word - 1]),
        }
        return {"first_word": first_word, "end_word": end_word, **offsets}

    def widened(self, start: int, end: int, width: int) -> list[tuple[int, int]]:
        """Return all spans of ``width`` words that contain the normalised span ``[start, end)``.

        Each span includes the space on either side.
        """
        first_word, end_word = self._touched(start, end)
        window_starts = range(
            max(end_word - width, 0), min(first_word, len(self._starts) - width) + 1
        )
        return [
            (int(self._normal_starts[i]) - 1, int(self._normal_ends[i + width - 1]) + 1)
            for i in window_starts
        ]


def build_automaton(patterns: Mapping[str, object]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that stores each pattern's length and value."""
    automaton = ahocorasick.Automaton()
    for pattern, value in patterns.items():
        automaton.add_word(pattern, (len(pattern), value))
    automaton.make_automaton()
    return automaton


def find_occurrences(
    automaton: ahocorasick.Automaton, text: str
) -> list[tuple[int, int, object]]:
    """Return ``(start, end, value)`` for every pattern match, including overlapping ones, in a single pass."""
    if not len(automaton):
        return []
    return [
        (last + 1 - length, last + 1, value)
        for last, (length, value) in automaton.iter(text)
    ]


def merge_overlaps(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Sort the spans and merge those that overlap."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
