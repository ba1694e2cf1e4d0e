"""Finds benchmark questions and answers in training text, with one Aho-Corasick scan of each document.

An automaton of all n-grams would store each benchmark word once per n-gram that contains it. To store each word only
once, items are split into non-overlapping seeds of half the n-gram length, so every n-gram contains a complete seed.
The few candidate n-grams around a seed hit are then verified by exact lookup.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)

from gridtide.llm.batches import map_texts
from gridtide.llm.columns import text_or_empty, unique_column_name, expand_struct
from gridtide.llm.words import (
    WordOffsetMap,
    build_automaton,
    count_words,
    merge_overlaps,
    normalise,
    find_occurrences,
)
from gridtide.operators.frames import union_by_name
from gridtide.operators.lookup import LookupTable, attach
from gridtide.session import apply_plan_defaults
from gridtide.workspace import materialize

_PASSAGE_TYPE = pa.struct(
    dict.fromkeys(["first_word", "end_word", "start", "end"], pa.int64())
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


def _build_ngrams(words: Sequence[str], length: int, step: int) -> list[str]:
    return [
        f" {' '.join(words[start : start + length])} "
        for start in range(0, len(words) - length + 1, step)
    ]


def _build_scanner(
    items: Sequence[tuple[str, str]], width: int
) -> Callable[[str], dict]:
    ids_by_ngram = defaultdict(list)
    widths_by_seed = defaultdict(set)
    for item_id, item in items:
        if words := normalise(item).split(" ")[1:-1]:
            ngram_length = min(width, len(words))
            seed_length = (width + 1) // 2 if len(words) > width else len(words)
            for ngram in _build_ngrams(words, ngram_length, 1):
                ids_by_ngram[ngram].append(item_id)
            for seed in _build_ngrams(words, seed_length, seed_length):
                widths_by_seed[seed].add(ngram_length)
    automaton = build_automaton(
        {seed: tuple(widths) for seed, widths in widths_by_seed.items()}
    )

    def scan(text: str) -> dict:
        normalised = normalise(text)
        hits = find_occurrences(automaton, normalised)
        offsets = WordOffsetMap(text) if hits else None
        candidates = {
            span
            for start, end, widths in hits
            for n in widths
            for span in offsets.widened(start, end, n)
        }
        matches = {
            (start, end): ngram
            for start, end in candidates
            if (ngram := normalised[start:end]) in ids_by_ngram
        }
        return {
            "n_words": count_words(normalised),
            "item_ids": list(
                set().union(*map(ids_by_ngram.get, set(matches.values())))
            ),
            "passages": [
                offsets.of(start, end) for start, end in merge_overlaps(matches)
            ],
        }

    return scan


def _split_into_blocks(
    items_df: DataFrame, max_bytes: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively hash-partition distinct items until each block fits in ``max_bytes`` or holds a single item."""
    n_items, n_bytes = items_df.agg(
        count("*"), F.sum(octet_length("item") + octet_length("item_id"))
    ).first()
    if n_items <= 1 or n_bytes <= max_bytes:
        yield items_df
        return
    n_blocks = min(math.ceil(1.2 * n_bytes / max_bytes), n_items)
    for block in range(n_blocks):
        block_df = items_df.filter(
            pmod(xxhash64(lit(depth), "item_id", "item"), lit(n_blocks)) == block
        )
        if not block_df.isEmpty():
            yield from _split_into_blocks(block_df, max_bytes, depth + 1)


def _scan_text(text: Column, block: DataFrame, width: int) -> Column:
    broadcast_items = block.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in block.collect()]
    )
    return map_texts(
        text, lambda: _build_scanner(broadcast_items.value, width), _SCAN_RESULT_TYPE
    )


def _with_scan_results(
    docs: DataFrame, text: Column, blocks: Sequence[DataFrame], width: int, name: str
) -> DataFrame:
    """Add an array column ``name`` with one scan result per block that matches the text, or null if none match.

    Each pass materializes only its matches, deduplicated by text hash. A single join attaches the results of all passes.
    """
    join_key = unique_column_name(docs, "digest")

    def scan_block(block: DataFrame) -> DataFrame:
        scanned_df = docs.select(
            text.alias("text"),
            explode(array(_scan_text(text, block, width))).alias("scan"),
        )
        matched_df = scanned_df.filter("size(scan.passages) > 0").select(
            sha2("text", 256).alias(join_key), "scan"
        )
        return materialize(matched_df.dropDuplicates([join_key]))

    apply_plan_defaults(docs.sparkSession)
    scans_df = union_by_name(*map(scan_block, blocks))
    n_entries = (
        scans_df.selectExpr(
            "sum(1 + size(scan.passages) + size(scan.item_ids))"
        ).first()[0]
        or 0
    )
    grouped_df = materialize(
        scans_df.groupBy(join_key).agg(collect_list("scan").alias(name))
    )
    lookup = LookupTable.stored(
        grouped_df, n_entries, cells_per_row=_PASSAGE_TYPE.num_fields
    )
    return attach(docs.withColumn(join_key, sha2(text, 256)), lookup, [join_key]).drop(
        join_key
    )


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by at least one passage. ``passages`` must be sorted."""

    def make_state(total: Column, max_end: Column) -> Column:
        return struct(
            total.cast("long").alias("total"), max_end.cast("long").alias("reach")
        )

    def add_passage(acc: Column, passage: Column) -> Column:
        max_end = greatest(acc.reach, passage.end_word)
        return make_state(
            acc.total + max_end - greatest(acc.reach, passage.first_word), max_end
        )

    return aggregate(passages, make_state(lit(0), lit(0)), add_passage).total


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    min_share: float = 0.05,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    max_automaton_bytes: int = 2_500_000,
) -> DataFrame:
    """Add ``n_words``, ``item_ids``, ``passages``, ``n_hit`` (words in passages) and ``contaminated``.

    An item's texts (e.g. its question and answer) are matched as n-grams of ``width`` words; shorter texts are matched
    in full. Case and punctuation are ignored. A passage is a span covered by matching n-grams, given as word indices and
    offsets in the original text. A document is contaminated if passages cover at least ``min_share`` of its words.

    The benchmark's size is checked before broadcasting, as it uses about 100 times its text size in memory per task. Up
    to ``max_automaton_bytes``, the documents are read once with no shuffle. A larger benchmark is split into blocks,
    with one pass over the documents each. Counts and flags are the same, but passages from different blocks may overlap.

    Null and empty texts have no words and are not contaminated. Items without words match nothing, and a null item id
    is treated as empty. Items are deduplicated, duplicate documents each get a result, long texts are scanned in full,
    and existing columns with the same name as an output column are overwritten.
    """
    texts = explode(array(*map(text_or_empty, item_texts)))
    items_df = benchmark.select(
        text_or_empty(item_id).alias("item_id"), texts.alias("item")
    ).distinct()
    doc_text = text_or_empty(text)
    scans_col = unique_column_name(docs, "scans")
    block, *remaining_blocks = _split_into_blocks(items_df, max_automaton_bytes)
    all_scans = array(_scan_text(doc_text, block, width))
    if remaining_blocks:
        docs = _with_scan_results(docs, doc_text, remaining_blocks, width, scans_col)
        all_scans = concat(all_scans, coalesce(scans_col, array()))
    docs = docs.withColumn(scans_col, all_scans)

    passages = sort_array(flatten(col(scans_col).passages))
    combined = struct(
        col(scans_col)[0].n_words.alias("n_words"),
        sort_array(array_distinct(flatten(col(scans_col).item_ids))).alias("item_ids"),
        passages.alias("passages"),
        _count_covered_words(passages).alias("n_hit"),
    )
    is_contaminated = (col("n_hit") > 0) & (try_divide("n_hit", "n_words") >= min_share)
    return (
        expand_struct(docs, combined)
        .drop(scans_col)
        .withColumn("contaminated", is_contaminated)
    )
