"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    lit,
    ltrim,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from gridtide.llm.columns import (
    NON_WHITESPACE_PATTERN,
    count_where,
    let,
    split_words,
    text_or_empty,
    expand_struct,
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as by at from this be are have not or
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
    de la le et les des en un du une que est pour qui dans par pas au sur avec il ne
    de la que el en y a los del se las por un para con no una su al lo es como
    """.split())


class Threshold(NamedTuple):
    """Inclusive bounds on a count, or on its ratio to the count ``per``.

    A ratio is checked only when ``per`` is at least ``min_per``, since ratios over few words or lines are unreliable.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    min_per: int = 1


# Thresholds for all texts, regardless of language or content type.
BASIC_THRESHOLDS = (
    Threshold("too_short", "n_words", low=20),
    Threshold("repeated_passages", "n_repeat_words", per="n_words", high=0.3),
)
# Thresholds for natural-language prose.
PROSE_THRESHOLDS = (
    Threshold("word_length", "word_chars", per="n_words", low=3, high=10),
    Threshold("symbols", "n_symbols", per="n_words", high=0.1),
    Threshold("capitals", "n_capitals", per="word_chars", high=0.5),
    Threshold("few_stop_words", "n_stop_words", per="n_words", low=0.02, min_per=50),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", high=0.5, min_per=4),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9, min_per=4),
    Threshold("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3, min_per=4),
)


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return size(items) - size(array_distinct(items))


def _hash_windows(words: Column, width: int) -> Column:
    """Hash each sliding window of ``width`` words by combining the hashes of its halves, which may share a word."""
    if width == 1:
        return words
    shift = width // 2

    def combine_halves(half_hashes: Column) -> Column:
        n_windows = size(half_hashes) - shift
        left_hashes = F.slice(half_hashes, 1, n_windows)
        right_hashes = F.slice(half_hashes, shift + 1, n_windows)
        return zip_with(
            left_hashes, right_hashes, lambda left, right: xxhash64(left, right)
        )

    return let(_hash_windows(words, width - shift), combine_halves)


def _keyed_window(key: Column, start: Column) -> Column:
    return struct(key.alias("key"), start.alias("start"))


def _find_duplicate_starts(windows: Column) -> Column:
    """Return the sorted start offsets of the windows whose key occurs more than once."""

    def find_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return (get(ordered, index - 1).key == window.key) | (
                get(ordered, index + 1).key == window.key
            )

        return sort_array(F.filter(ordered, is_duplicate).start)

    return let(sort_array(windows), find_starts)


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by any window of ``width`` words that occurs more than once in the text.

    Most texts have only distinct window hashes, which rules out repeats. Otherwise, only windows that share a hash are
    compared by their text, so the count is exact despite hash collisions.
    """

    def key_by_text(start: Column) -> Column:
        return _keyed_window(concat_ws(" ", F.slice(words, start + 1, width)), start)

    def count_covered(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, index: least(get(starts, index + 1) - start, lit(width)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        candidates = _find_duplicate_starts(transform(hashes, _keyed_window))
        return when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(
                _find_duplicate_starts(transform(candidates, key_by_text)),
                count_covered,
            )
        )

    return when(size(words) <= width, 0).otherwise(
        let(_hash_windows(words, width), count_from_hashes)
    )


def _compute_text_counts(
    text: Column, stop_words: Collection[str], repeat_width: int
) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _count_repeated_words(words, repeat_width),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": count_where(words, lambda word: word.isin(stop_word_forms)),
            "n_lines": size(lines),
            "n_bullet_lines": count_where(
                lines, lambda line: ltrim(line).substr(1, 1).isin("-", "*", "•")
            ),
            "n_ellipsis_lines": count_where(
                lines, lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _violates_rule(rule: Threshold) -> Column:
    value = col(rule.measure)
    if rule.per is not None:
        value = when(col(rule.per) >= rule.min_per, try_divide(value, col(rule.per)))
    return (value < lit(rule.low)) | (value > lit(rule.high))


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = BASIC_THRESHOLDS + PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
    repeat_width: int = 8,
    text: str = "text",
) -> DataFrame:
    """Add each text's counts, ``failed_rules`` (the violated rules, in ``thresholds`` order) and ``kept``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``n_capitals``,
    ``n_stop_words``, ``n_lines``, ``n_bullet_lines`` and ``n_ellipsis_lines``; blank lines are ignored. A threshold
    may reference any of them, or a numeric column of ``docs``. Null values never violate a rule.

    There is no shuffle and no Python on the executors. A null or empty text has counts of 0 and fails ``too_short``;
    there is no maximum length. Duplicate rows are preserved, and existing columns with an output name are replaced.
    """
    if repeat_width < 1:
        raise ValueError("a window needs at least one word")
    with_counts = expand_struct(
        docs, _compute_text_counts(text_or_empty(text), stop_words, repeat_width)
    )
    violations = array(
        *(when(_violates_rule(rule), rule.name) for rule in thresholds)
    ).cast("array<string>")
    failed_rules = array_compact(violations)
    return with_counts.withColumns(
        {"failed_rules": failed_rules, "kept": size(failed_rules) == 0}
    )
