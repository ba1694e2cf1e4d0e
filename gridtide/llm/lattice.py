"""Forward filtering and backward sampling over the lattice of all subword segmentations of a text.

A batch of texts is split wherever no piece can span two adjacent bytes. The resulting word-like segments have
independent lattices, so the forward pass runs once per distinct segment and sampling is vectorized over all occurrences.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Probabilities are fixed-point integers scaled by 2 ** 30, so cumulative sums are exact regardless of batch contents.
_RANDOM_BIT_WIDTH = 30
# UTF-8 character length indexed by leading byte; 0 for continuation bytes.
_UTF8_CHAR_LENGTHS = np.repeat(
    np.array([1, 0, 2, 3, 4], np.int8), [128, 64, 32, 16, 16]
)


class _Edges(NamedTuple):
    """Occurrences of pieces in the distinct segments: position of the last byte, length in bytes, and piece id."""

    last: np.ndarray
    length: np.ndarray
    piece: np.ndarray


def _random_bits(counters: np.ndarray) -> np.ndarray:
    """Return the high bits of SplitMix64, which depend only on the counter."""
    mixed = counters * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed >> np.uint64(64 - _RANDOM_BIT_WIDTH)).view(np.int64)


class LatticeSampler:
    """Samples segmentations with probability proportional to the product of their pieces' weights."""

    def __init__(
        self,
        pieces: Mapping[bytes, int],
        byte_ids: Sequence[int],
        log_weights: np.ndarray,
    ) -> None:
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}, key=len
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._child = np.zeros(len(nodes) * 256, np.min_scalar_type(len(nodes)))
        self._child[
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        ] = np.arange(1, len(nodes))
        self._piece = np.array(
            [pieces.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self._separable = np.tile(_UTF8_CHAR_LENGTHS > 0, 256)
        self._separable[
            [prefix[-2] * 256 + prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = False
        self._byte_ids = np.array(byte_ids, np.int32)
        self._log_weights = log_weights

    def _edges(self, data: np.ndarray, remaining_bytes: np.ndarray) -> _Edges:
        """Traverse the trie from every character at once. Out-of-vocabulary characters get one edge per byte."""
        widths = _UTF8_CHAR_LENGTHS[data]
        char_starts = np.flatnonzero(widths).astype(np.int32)
        in_vocab = np.zeros(len(data), bool)
        edge_chunks = []
        starts = char_starts
        nodes = np.zeros(len(char_starts), np.int64)
        length = 0
        while len(starts):
            nodes = self._child[nodes * 256 + data[starts + length]].astype(np.int64)
            length += 1
            pieces = self._piece[nodes]
            hits = np.flatnonzero(pieces >= 0)
            hit_starts = starts[hits]
            in_vocab[hit_starts[widths[hit_starts] == length]] = True
            edge_chunks.append(
                (
                    hit_starts + (length - 1),
                    np.full(len(hit_starts), length, np.int16),
                    pieces[hits],
                )
            )
            active = np.flatnonzero((nodes > 0) & (remaining_bytes[starts] > length))
            starts, nodes = starts[active], nodes[active]
        oov_positions = np.flatnonzero(
            ~np.repeat(in_vocab[char_starts], widths[char_starts])
        ).astype(np.int32)
        edge_chunks.append(
            (
                oov_positions,
                np.ones(len(oov_positions), np.int16),
                self._byte_ids[data[oov_positions]],
            )
        )
        return _Edges(*(np.concatenate(parts[::-1]) for parts in zip(*edge_chunks)))

    def _filter(
        self, segments: pa.Array
    ) -> tuple[_Edges, np.ndarray, np.ndarray, np.ndarray]:
        """Return edges grouped by last byte, cumulative probabilities, each byte's first edge, and segment offsets."""
        offsets = np.frombuffer(segments.buffers()[1], np.int64)[: len(segments) + 1]
        data = np.frombuffer(segments.buffers()[2], np.uint8)[: offsets[-1]]
        sizes = np.diff(offsets)
        depths = (np.arange(1, len(data) + 1) - np.repeat(offsets[:-1], sizes)).astype(
            np.min_scalar_type(sizes.max())
        )
        edges = self._edges(
            data, (np.repeat(sizes, sizes) - depths + 1).astype(np.int32)
        )
        order = np.argsort(edges.last, kind="stable")
        order = order[np.argsort(depths[edges.last[order]], kind="stable")]
        edges = _Edges(*(values[order] for values in edges))

        forward = np.zeros(len(data) + 1)
        first_edge = np.zeros(len(data), np.int64)
        probs = np.zeros(len(order) + 1, np.int64)
        depth_offsets = np.cumsum(np.bincount(depths[edges.last]))
        for depth, (low, high) in enumerate(pairwise(depth_offsets.tolist()), 1):
            if low == high:
                continue
            last, length, piece = (values[low:high] for values in edges)
            scores = (
                forward[np.where(length == depth, -1, last - length)]
                + self._log_weights[piece]
            )
            group_starts = np.flatnonzero(
                np.concatenate(([True], last[1:] != last[:-1]))
            )
            forward[last[group_starts]] = np.logaddexp.reduceat(scores, group_starts)
            first_edge[last[group_starts]] = low + group_starts
            # Round up so that a byte's incoming edges cover the full range of random draws.
            probs[low + 1 : high + 1] = np.ceil(
                np.exp(scores - forward[last]) * (2**_RANDOM_BIT_WIDTH + 1024)
            )
        return edges, np.cumsum(probs, out=probs), first_edge, offsets

    def sample(
        self, texts: Sequence[bytes], seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids and per-text offsets. Each draw depends only on the seed and byte offset."""
        bounds = np.cumsum([0, *map(len, texts)])
        data = np.frombuffer(b"".join(texts), np.uint8)
        if not len(data):
            return np.empty(0, np.int32), bounds
        is_split = np.concatenate(
            (
                [True],
                self._separable[data[:-1].astype(np.uint16) * 256 + data[1:]],
                [True],
            )
        )
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        edges, cum_probs, first_edge, offsets = self._filter(segments.dictionary)

        sampled_ids = np.full(len(data), -1, np.int32)
        text_base = splits[:-1] - 1
        lattice_base = offsets[segments.indices.to_numpy()] - 1
        remaining = np.diff(splits)
        streams = np.repeat(seeds - bounds[:-1], np.diff(splits.searchsorted(bounds)))
        while len(remaining):
            edge = first_edge[lattice_base + remaining]
            position = text_base + remaining
            draws = cum_probs[edge] + _random_bits((streams + position).view(np.uint64))
            pending = np.flatnonzero(cum_probs[edge + 1] <= draws)
            while len(pending):
                edge[pending] += 1
                pending = pending[cum_probs[edge[pending] + 1] <= draws[pending]]
            sampled_ids[position] = edges.piece[edge]
            remaining = remaining - edges.length[edge]
            active = np.flatnonzero(remaining)
            text_base = text_base[active]
            lattice_base = lattice_base[active]
            streams = streams[active]
            remaining = remaining[active]
        ends = np.flatnonzero(sampled_ids >= 0)
        return sampled_ids[ends], ends.searchsorted(bounds)
