"""Substring deduplication: remove passages that occur earlier in the corpus, using fixed-size blocks as anchors.

1. *Index and probe.* Split documents into non-overlapping blocks of half a window (the anchors), so every window
   contains a complete anchor. Probe the anchors with a rolling hash at every word position.
2. *Extend.* Extend each hit, on both the anchor and probe side, to the windows that could contain it. Group identical
   windows by a digest of at least 96 bits and mark all but the earliest as duplicates. Comparing against the earliest
   instead of pairwise keeps the work linear when thousands of documents share a passage.
3. *Remove.* Merge overlapping duplicate windows into maximal runs and remove them from the text.

A hash that occurs many times in a batch is sent to its bucket only once. Its other occurrences are resolved map-side
and partitioned by document, so neither duplicate documents nor boilerplate cause bucket skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dense_rank,
    length,
    rank,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from gridtide.llm.batches import slice_by_bytes
from gridtide.llm.columns import column, text_or_empty
from gridtide.llm.postings import (
    DOC,
    PACKED_POSTINGS_SCHEMA,
    ShuffleRoute,
    shuffle_and_reduce,
    sort_by_position,
    mark_run_starts,
)
from gridtide.operators.frames import spread

# Indices of the posting fields that follow (document, position), and the possible values of the role field.
_ROLE, _HASH, _MORE_HASH = 2, 3, 4
_PROBE, _ANCHOR, _SETTLED = 0, 1, 2
# A position's low bits hold the word index. The high bits distinguish different texts that share an id.
_WORD_BITS = 32
_ROLLING_HASH_BASE = np.uint64(0x2545F4914F6CDD1D)
_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))

_RUNS_SCHEMA = "doc long, firsts array<long>, ends array<long>"
_REPEAT_TYPE = pa.struct({"first_word": pa.int64(), "end_word": pa.int64()})
_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "repeats": pa.list_(_REPEAT_TYPE),
        "text": pa.string(),
    }
)
_RESULT_SCHEMA = "n_words long, n_removed long, repeats array<struct<first_word: long, end_word: long>>, text string"


def _build_postings(
    doc: dict, word_indices: np.ndarray, *values: np.ndarray
) -> np.ndarray:
    location = (
        np.full(len(word_indices), doc["doc"]),
        (doc["variant"] << _WORD_BITS) + word_indices,
    )
    return np.stack([*location, *values], dtype=np.int64, casting="unsafe")


def _get_variant_runs(doc: dict) -> list[tuple[int, int]]:
    base = doc["variant"] << _WORD_BITS
    runs = zip(doc["firsts"] or (), doc["ends"] or ())
    return [
        (start - base, end - base)
        for start, end in runs
        if start >> _WORD_BITS == doc["variant"]
    ]


def _iter_document_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for rows in slice_by_bytes(batch["raw"], 4 << 20):
            yield [doc for doc in batch[rows].to_pylist() if not doc["is_copy"]]


def _build_block_postings(doc: dict, block: int) -> np.ndarray:
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, doc["raw"].split()), np.uint64
    )
    starts = np.arange(len(word_hashes) - block + 1)
    rolling_hashes = np.zeros(len(starts), np.uint64)
    for shift in range(block):
        rolling_hashes = (
            rolling_hashes * _ROLLING_HASH_BASE
            + word_hashes[shift : shift + len(starts)]
        )
    return _build_postings(
        doc, starts, np.where(starts % block, _PROBE, _ANCHOR), rolling_hashes
    )


def _route_postings(
    postings: np.ndarray, resolved_indices: np.ndarray, route: ShuffleRoute
) -> pa.RecordBatch:
    """Partition postings by hash, or by document if already resolved. Only 32 bits of ``_HASH`` are shuffled."""
    buckets = route.bucket_of(postings[_HASH])
    buckets[resolved_indices] = route.bucket_of(postings[DOC, resolved_indices])
    postings[_HASH] &= 0xFFFFFFFF
    postings[_HASH:, resolved_indices] = 0
    postings[_ROLE, resolved_indices] = _SETTLED
    return route.send(postings, buckets)


def _emit_block_postings(
    batches: Iterator[pa.RecordBatch], block: int, route: ShuffleRoute
) -> Iterator[pa.RecordBatch]:
    """Emit block postings, marking all blocks that repeat within a batch as hits.

    Each group of repeats also emits one representative posting, which is an anchor if any of its members is.
    """
    for docs in filter(None, _iter_document_chunks(batches)):
        postings = np.hstack([_build_block_postings(doc, block) for doc in docs])
        order = np.argsort(postings[_HASH])
        group_starts = np.flatnonzero(mark_run_starts(postings[_HASH, order]))
        sizes = np.diff(group_starts, append=len(order))
        postings[_ROLE, order[group_starts]] = np.maximum.reduceat(
            postings[_ROLE, order], group_starts
        )
        representatives = postings[:, np.sort(order[group_starts[sizes > 1]])]
        yield _route_postings(
            np.hstack([postings, representatives]),
            order[np.repeat(sizes > 1, sizes)],
            route,
        )


def _route_to_documents(
    postings: np.ndarray, selected_indices: np.ndarray, route: ShuffleRoute
) -> pa.RecordBatch:
    keep_mask = postings[_ROLE] == _SETTLED
    keep_mask[selected_indices] = True
    locations = sort_by_position(postings[:_ROLE].compress(keep_mask, axis=1))
    return route.send(locations, route.bucket_of(locations[DOC]))


def _probe_anchors(postings: np.ndarray, route: ShuffleRoute) -> pa.RecordBatch:
    """Emit matched anchors and the blocks that match them. A hash collision only costs an unnecessary extension."""
    order = np.argsort(postings[_HASH])
    group_starts = np.flatnonzero(mark_run_starts(postings[_HASH, order]))
    sizes = np.diff(group_starts, append=len(order))
    has_anchor = np.logical_or.reduceat(postings[_ROLE, order] == _ANCHOR, group_starts)
    return _route_to_documents(
        postings, order[np.repeat(has_anchor & (sizes > 1), sizes)], route
    )


def _merge_into_runs(places: np.ndarray, reach: int) -> pa.RecordBatch:
    """Merge the word ranges ``[position, position + reach)`` into maximal runs for each document."""
    docs, positions = sort_by_position(places)
    is_run_start = mark_run_starts(docs)
    is_run_start[1:] |= np.diff(positions) > reach
    docs = docs[is_run_start]
    starts = positions[is_run_start]
    ends = positions[np.roll(is_run_start, -1)] + reach
    offsets = np.append(np.flatnonzero(mark_run_starts(docs)), len(docs)).astype(
        np.int32
    )
    runs = (pa.ListArray.from_arrays(offsets, bounds) for bounds in (starts, ends))
    return pa.record_batch([docs[offsets[:-1]], *runs], ["doc", "firsts", "ends"])


def _build_window_postings(doc: dict, width: int, block: int) -> np.ndarray:
    """Build postings for the document's candidate windows.

    A window is a candidate if its first complete anchor, here or in an identical window, could be one of the
    document's hits.
    """
    words = doc["raw"].split()
    is_candidate = np.zeros(max(len(words) - width + 1, 0), bool)
    for start, end in _get_variant_runs(doc):
        is_candidate[max(start - block + 1, 0) : end - block + 1] = True
    starts = np.flatnonzero(is_candidate)
    joined = b" %b " % b" ".join(words)
    space_offsets = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    windows = zip(
        space_offsets[starts].tolist(), space_offsets[starts + width].tolist()
    )
    digests = np.frombuffer(
        b"".join([xxhash.xxh3_128_digest(joined[a:b]) for a, b in windows]), np.int64
    )
    return _build_postings(
        doc, starts, np.full(len(starts), _PROBE), digests[::2], digests[1::2]
    )


def _mark_duplicates(postings: np.ndarray) -> np.ndarray:
    """Return the indices of postings whose digest matches an earlier one. The input must be sorted by position."""
    order = np.lexsort((postings[_HASH], postings[_MORE_HASH]))
    return order[~mark_run_starts(postings[_HASH, order], postings[_MORE_HASH, order])]


def _emit_window_postings(
    batches: Iterator[pa.RecordBatch], width: int, block: int, route: ShuffleRoute
) -> Iterator[pa.RecordBatch]:
    for docs in _iter_document_chunks(batches):
        if doc_postings := [
            _build_window_postings(doc, width, block) for doc in docs if doc["firsts"]
        ]:
            postings = sort_by_position(np.hstack(doc_postings))
            yield _route_postings(postings, _mark_duplicates(postings), route)


def _find_repeats(postings: np.ndarray, route: ShuffleRoute) -> pa.RecordBatch:
    postings = sort_by_position(postings)
    return _route_to_documents(postings, _mark_duplicates(postings), route)


def _remove_document_repeats(doc: dict) -> dict:
    raw, repeats = doc["raw"], _get_variant_runs(doc)
    is_space = np.frombuffer((b" " + raw).translate(_IS_SPACE), bool)
    word_starts = np.append(np.flatnonzero(is_space[:-1] > is_space[1:]), len(raw))
    bounds = [
        0,
        *(word_starts[word_index] for repeat in repeats for word_index in repeat),
        len(raw),
    ]
    return {
        "n_words": len(word_starts) - 1,
        "n_removed": sum(end - start for start, end in repeats),
        "repeats": repeats,
        "text": b"".join(raw[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
    }


def _remove_batch_repeats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["raw"]):
            deduplicated = pa.RecordBatch.from_pylist(
                [_remove_document_repeats(doc) for doc in batch[rows].to_pylist()],
                _RESULT_ARROW_SCHEMA,
            )
            yield deduplicated.add_column(0, "doc_id", batch["doc_id"][rows])


def _with_corpus_positions(texts: DataFrame) -> DataFrame:
    """Add each text's position in the corpus. All three passes reuse this shuffle."""
    surrogate_id = shiftrightunsigned(xxhash64("raw"), 2) + 2**62
    keyed = spread(texts.withColumn("doc", coalesce("doc_id", surrogate_id)), ["doc"])
    doc_window = Window.partitionBy("doc").orderBy("raw")
    is_duplicate = row_number().over(doc_window) > rank().over(doc_window)
    return keyed.withColumns(
        {"variant": dense_rank().over(doc_window) - 1, "is_copy": is_duplicate}
    )


def remove_repeats(
    docs: DataFrame,
    width: int = 20,
    doc_id: str = "doc_id",
    text: str = "text",
    bucket_bytes: int = 8 << 20,
    max_fan_out: int = 2048,
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs earlier, ordered by integer id and then start position.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (the maximal removed runs, as word indices) and ``text``
    without those runs and their trailing whitespace. Words are split on ASCII whitespace and compared verbatim.
    Duplicates are detected on the original input. The corpus size is computed first to allocate one bucket per
    ``bucket_bytes`` of text, which bounds task memory at any scale. With more than ``max_fan_out`` buckets, hashes are
    shuffled in multiple stages.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Duplicate rows are treated as
    one document and each receives its result. Different texts with the same id are ordered by text, and null ids sort
    after ids below 2 ** 62. Other columns are ignored, regardless of their names.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    block = (width + 1) // 2
    texts = docs.select(
        column(doc_id).cast("long"), text_or_empty(text).cast("binary")
    ).toDF("doc_id", "raw")
    corpus_bytes = texts.agg(F.sum(length("raw"))).first()[0] or 0
    n_buckets = max(
        corpus_bytes // bucket_bytes + 1,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    route = ShuffleRoute.to_at_least(n_buckets, max_fan_out)
    corpus = _with_corpus_positions(texts)

    def with_runs(places: DataFrame, reach: int) -> DataFrame:
        return corpus.join(
            shuffle_and_reduce(
                places, route, partial(_merge_into_runs, reach=reach), _RUNS_SCHEMA
            ).hint("merge"),
            "doc",
            "left",
        )

    blocks = corpus.mapInArrow(
        partial(_emit_block_postings, block=block, route=route), PACKED_POSTINGS_SCHEMA
    )
    hits = shuffle_and_reduce(blocks, route, partial(_probe_anchors, route=route))
    emit_windows = partial(_emit_window_postings, width=width, block=block, route=route)
    windows = with_runs(hits, block).mapInArrow(emit_windows, PACKED_POSTINGS_SCHEMA)
    repeats = shuffle_and_reduce(windows, route, partial(_find_repeats, route=route))
    return with_runs(repeats, width).mapInArrow(
        _remove_batch_repeats, f"doc_id long, {_RESULT_SCHEMA}"
    )
