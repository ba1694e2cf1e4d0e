"""Shuffles per-word postings in compressed batches to avoid per-row overhead.

A posting is one column of an int64 matrix: a document id, a position in that document, and any additional values.
Each task sends one compressed payload (the ``parcel`` column) per bucket. Payloads are self-contained and routed by
content alone, so a retried task produces the same output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from gridtide.operators.frames import spread

DOC, POSITION = 0, 1
PACKED_POSTINGS_SCHEMA = "bucket long, size long, parcel binary"
_PACKED_POSTINGS_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "size": pa.int64(), "parcel": pa.binary()}
)


def _pack(postings: np.ndarray) -> bytes:
    """Delta-encode document ids and positions, then byte-shuffle and compress, so only the hashes take much space."""
    deltas = np.array(postings, order="C")
    deltas[: POSITION + 1, 1:] -= postings[: POSITION + 1, :-1]
    byte_planes = (
        deltas.view(np.uint8).reshape(len(deltas), -1, 8).transpose(0, 2, 1).copy()
    )
    compressor = zstandard.ZstdCompressor(level=1).compressobj(deltas.nbytes)
    blocks = (
        compressor.compress(row) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for row in byte_planes
    )
    return b"".join(blocks) + compressor.flush()


def _unpack(parcel: bytes, size: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(parcel), np.uint8).reshape(
        -1, 8, size
    )
    postings = byte_planes.transpose(0, 2, 1).copy().view(np.int64).reshape(-1, size)
    postings[: POSITION + 1] = postings[: POSITION + 1].cumsum(axis=1)
    return postings


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the elements that start a new run of equal keys."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return starts


def sort_by_position(postings: np.ndarray) -> np.ndarray:
    """Return the postings sorted by document and position."""
    return postings.take(np.lexsort((postings[POSITION], postings[DOC])), axis=1)


def _pack_by_bucket(postings: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    boundaries = [*np.flatnonzero(mark_run_starts(buckets[order])).tolist(), len(order)]
    rows = [
        {
            "bucket": int(buckets[order[lo]]),
            "size": hi - lo,
            "parcel": _pack(postings.take(order[lo:hi], axis=1)),
        }
        for lo, hi in pairwise(boundaries)
    ]
    return pa.RecordBatch.from_pylist(rows, _PACKED_POSTINGS_ARROW_SCHEMA)


def _apply_per_bucket(
    packed: DataFrame, reduce: Callable[[int, np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    def unpack_and_reduce(group: pa.Table) -> pa.Table:
        postings = np.hstack(
            list(map(_unpack, group["parcel"].to_pylist(), group["size"].to_pylist()))
        )
        return pa.Table.from_batches([reduce(group["bucket"][0].as_py(), postings)])

    return (
        spread(packed, ["bucket"])
        .groupBy("bucket")
        .applyInArrow(unpack_and_reduce, schema)
    )


def _route_next_hop(
    postings: np.ndarray, targets: np.ndarray, bucket: int, stride: int
) -> pa.RecordBatch:
    """Route postings to the range of ``stride`` buckets containing their target, recording the remaining offset."""
    if stride == 1:
        return _pack_by_bucket(postings, targets)
    offsets = targets.astype(np.int64) % stride
    return _pack_by_bucket(
        np.vstack([postings, offsets]), targets - offsets + bucket % stride
    )


class ShuffleRoute(NamedTuple):
    """A multi-hop route to ``fan_out ** hops`` buckets that splits each batch into at most ``fan_out`` payloads.

    Shuffling directly to a million buckets would fragment a batch into single-posting payloads. Instead, each hop
    resolves one digit of the bucket id, as in a butterfly network, and all buckets relay an equal share.
    """

    fan_out: int
    hops: int

    @classmethod
    def to_at_least(cls, n_buckets: int, max_fan_out: int) -> ShuffleRoute:
        """Return the route with the fewest hops that reaches at least ``n_buckets`` buckets."""
        hops = next(
            hops for hops in count(1) if max(max_fan_out, 2) ** hops >= n_buckets
        )
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= n_buckets), hops
        )

    def bucket_of(self, values: np.ndarray) -> np.ndarray:
        """Distribute 64-bit values evenly across the buckets using multiplicative hashing."""
        n_buckets = self.fan_out**self.hops
        hashes = (values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(
            32
        )
        return (hashes * np.uint64(n_buckets) >> np.uint64(32)).astype(
            np.min_scalar_type(n_buckets)
        )

    def send(self, postings: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack postings into ``PACKED_POSTINGS_SCHEMA`` rows for the first hop. Input in text order compresses best."""
        origin = self.bucket_of(postings[: POSITION + 1].ravel().sum(keepdims=True))
        return _route_next_hop(
            postings, buckets, int(origin[0]), self.fan_out ** (self.hops - 1)
        )


def shuffle_and_reduce(
    packed: DataFrame,
    route: ShuffleRoute,
    reduce: Callable[[np.ndarray], pa.RecordBatch],
    schema: str = PACKED_POSTINGS_SCHEMA,
) -> DataFrame:
    """Shuffle packed postings to their buckets and apply ``reduce`` per bucket. Posting order is not guaranteed."""

    def relay(bucket: int, postings: np.ndarray, stride: int) -> pa.RecordBatch:
        postings = sort_by_position(postings)
        return _route_next_hop(
            postings[:-1],
            bucket - bucket % stride + postings[-1],
            bucket,
            stride // route.fan_out,
        )

    for hops_left in range(route.hops - 1, 0, -1):
        packed = _apply_per_bucket(
            packed,
            partial(relay, stride=route.fan_out**hops_left),
            PACKED_POSTINGS_SCHEMA,
        )
    return _apply_per_bucket(packed, lambda _, postings: reduce(postings), schema)
