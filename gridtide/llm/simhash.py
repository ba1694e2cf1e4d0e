"""SimHash near-duplicate detection, using a grid join on the bit counts of fingerprint segments."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, row_number, struct, xxhash64

from gridtide.llm.batches import map_texts
from gridtide.llm.columns import column, text_or_empty, unique_column_name
from gridtide.llm.components import find_connected_components
from gridtide.operators.frames import spread
from gridtide.operators.lookup import attach
from gridtide.session import apply_plan_defaults
from gridtide.workspace import materialize

_HASH_SEED = 42


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash fingerprint: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Text with fewer than ``shingle_words`` words forms a
    single shingle, and text with no words hashes to 0.
    """
    return map_texts(
        text, lambda: partial(_simhash, shingle_words=shingle_words), pa.int64()
    )


def _segment_bit_counts(fingerprint: str, segments: int) -> list[str]:
    width = 64 // segments
    return [
        f"bit_count(shiftrightunsigned({fingerprint}, {shift}) & {2**width - 1})"
        for shift in range(0, 64, width)
    ]


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, segments: int = 32
) -> DataFrame:
    """Find pairs ``a < b`` of distinct ``fingerprint`` values with a Hamming distance of at most ``max_distance``.

    Each fingerprint maps to a grid cell given by its segments' bit counts. Flipping a bit moves it by one cell, so
    the Manhattan distance never exceeds the Hamming distance. Fingerprints are replicated to all cells within half
    the maximum distance, so every similar pair shares a cell. Candidates from a self-join on the cell are filtered by
    Manhattan distance, then by exact Hamming distance. The result may contain duplicate pairs.

    With 32 segments and a distance of 2, a fingerprint is replicated to 65 cells and collides with about one in ten
    billion unrelated ones. Replication grows as ``segments ** (max_distance / 2)``, so use 16 or 8 segments for larger
    distances. The fine grid also limits skew, as a very large near-duplicate group is spread over many cells.
    """
    if segments not in (4, 8, 16, 32):
        raise ValueError("segments must be 4, 8, 16 or 32")
    strides = [(64 // segments + 1) ** axis for axis in range(segments)]
    offsets = {0}
    for _ in range((max_distance + 1) // 2):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (-1, 1)
        }
    base_cell = " + ".join(
        f"{count} * {stride}L"
        for count, stride in zip(_segment_bit_counts("fingerprint", segments), strides)
    )
    replicated = (
        spread(
            fingerprints.selectExpr("fingerprint", f"{base_cell} AS home"),
            ["fingerprint"],
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(f'{offset}L' for offset in sorted(offsets))})) AS move",
        )
        .selectExpr("home + move AS cell", "fingerprint", "move")
    )
    # Prune redundant matches: a pair that joins at offsets (x, y) also joins at (-y, -x), and a pair with the same
    # base cell joins at every offset.
    is_canonical_match = "move_a + move_b >= 0 AND (move_a != move_b OR move_a = 0)"
    manhattan = " + ".join(
        f"abs({x} - {y})"
        for x, y in zip(
            _segment_bit_counts("a", segments), _segment_bit_counts("b", segments)
        )
    )
    return (
        replicated.toDF("cell", "a", "move_a")
        .join(replicated.toDF("cell", "b", "move_b").hint("merge"), "cell")
        .filter(
            f"a < b AND {is_canonical_match} AND {manhattan} <= {max_distance} AND bit_count(a ^ b) <= {max_distance}"
        )
        .select("a", "b")
    )


def _with_component_roots(
    fingerprints: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Add ``root``, the fingerprint identifying each row's connected component. Expects one row per fingerprint."""
    apply_plan_defaults(fingerprints.sparkSession)
    fingerprints = materialize(fingerprints)
    roots = find_connected_components(
        find_similar_pairs(fingerprints, max_distance, segments)
    ).toDF("fingerprint", "root")
    return attach(fingerprints, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 32,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicate documents, returning ``(doc_id, fingerprint, component_id)`` for each row.

    ``component_id`` is the smallest id in the row's connected component of similar fingerprints. Texts are read once
    and never shuffled. Identical fingerprints are deduplicated by a partial aggregation before the join, so any
    number of exact duplicates adds only one grid point.

    Null and empty texts have fingerprint 0 and are matched like any other. Rows with a duplicate or null id are grouped
    by their own text, and ``component_id`` is null only if every id in the group is null. Long texts are not truncated.
    Other columns are ignored, regardless of their names.
    """
    fingerprints = docs.select(
        column(doc_id), simhash(text_or_empty(text), shingle_words)
    ).toDF("doc_id", "fingerprint")
    fingerprints = materialize(fingerprints)
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    with_roots = _with_component_roots(distinct, max_distance, segments)
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("n_rows").alias("size")
    )
    members = attach(
        with_roots, components.filter("size > 1"), ["root"], "inner"
    ).select("fingerprint", "component_id")
    labelled = attach(fingerprints, members, ["fingerprint"])
    return labelled.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 32,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, unchanged, from each ``group_near_duplicates`` group: the one with the smallest id.

    Null ids sort last. Ties on id are broken by a hash of the text, then by the remaining columns.
    """
    sort_key = struct(
        column(doc_id).isNull().alias("nameless"),
        column(doc_id).alias("id"),
        xxhash64(text_or_empty(text)).alias("text_hash"),
    )
    fingerprints = docs.select(
        sort_key.alias("rank"),
        simhash(text_or_empty(text), shingle_words).alias("fingerprint"),
    )
    with_roots = _with_component_roots(
        fingerprints.groupBy("fingerprint").agg(F.min("rank").alias("rank")),
        max_distance,
        segments,
    )
    key_col = unique_column_name(docs, "rank")
    row_number_col = unique_column_name(docs, "place")
    keys_to_keep = (
        with_roots.groupBy("root").agg(F.min("rank").alias(key_col)).select(key_col)
    )
    tiebreaker = struct(*(column(name) for name in docs.columns if name != text)).cast(
        "string"
    )
    return (
        docs.withColumn(key_col, sort_key)
        .join(keys_to_keep, key_col, "left_semi")
        .withColumn(
            row_number_col,
            row_number().over(
                Window.partitionBy(key_col).orderBy(tiebreaker, column(text).isNull())
            ),
        )
        .filter(col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )
