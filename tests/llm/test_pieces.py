"""Tests that subword sampling follows the lattice distribution, is reproducible and decodes losslessly."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from gridtide.llm.lattice import LatticeSampler
from gridtide.llm.pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from gridtide.llm.queries import sampled_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    read_sample_column,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def enumerate_segmentations(text, piece_to_id):
    if not text:
        return [()]
    prefixes = (
        text[:end] for end in range(1, len(text) + 1) if text[:end] in piece_to_id
    )
    return [
        (piece_to_id[prefix], *suffix_ids)
        for prefix in prefixes
        for suffix_ids in enumerate_segmentations(text[len(prefix) :], piece_to_id)
    ]


@pytest.mark.parametrize("text", [" there", "  été.", " in on"])
def test_sample_frequencies_match_exact_distribution(vocabulary, text):
    piece_to_id = {vocabulary.spellings[n]: n for n in vocabulary.text_ids}
    weights = 0.1 * vocabulary.log_probabilities
    seeds = np.random.default_rng(9).integers(-(2**63), 2**63, 40_000)
    flat_ids, offsets = LatticeSampler(
        piece_to_id, vocabulary.byte_ids, weights
    ).sample([text.encode()] * len(seeds), seeds)
    sample_counts = Counter(
        tuple(ids.tolist()) for ids in np.split(flat_ids, offsets[1:-1])
    )
    exact_weights = {
        ids: np.exp(weights[list(ids)].sum())
        for ids in enumerate_segmentations(text.encode(), piece_to_id)
    }
    assert len(sample_counts) > 5 and sample_counts.keys() <= exact_weights.keys()
    assert (
        max(
            abs(
                sample_counts[ids] / len(seeds)
                - exact_weights[ids] / sum(exact_weights.values())
            )
            for ids in exact_weights
        )
        < 0.01
    )


def test_encode_decode_round_trip_is_lossless(spark, vocabulary):
    rng = random.Random(10)
    parts = [*" \n\r\t▁é梦😀ﬁ\U0010ffff\x00", "  ", "the", "<s>", "<0x41>", "ла"]
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        *("".join(rng.choices(parts, k=n)) for n in range(80)),
        "a" * 5000,
        generate_prose(1, 250_000),
    ]
    rows = collect_sorted_by_id(
        decode_pieces(encode_pieces(documents(spark, texts), vocabulary), vocabulary)
    )
    assert [row["decoded"] for row in rows] == texts
    assert all(row["lossless"] for row in rows)
    assert [row["piece_ids"] for row in rows[:2]] == [None, []]


def test_sampling_depends_on_seed_and_key_but_not_batch(spark, vocabulary):
    docs_df = documents(spark, [generate_prose(n % 2, 200) for n in range(20)])

    def sample_piece_ids(df, seed=0):
        return [
            tuple(row["piece_ids"])
            for row in collect_sorted_by_id(encode_pieces(df, vocabulary, seed=seed))
        ]

    full_batch_samples = sample_piece_ids(docs_df)
    assert (
        sample_piece_ids(docs_df.filter("doc_id >= 17").coalesce(1))
        == full_batch_samples[17:]
    )
    assert len({*full_batch_samples, *sample_piece_ids(docs_df, seed=1)}) == 40


def test_sentencepiece_library_decodes_sampled_pieces(spark, small_data):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    rows = collect_sorted_by_id(sampled_pieces(spark, small_data))
    assert [model.decode(row["piece_ids"]) for row in rows] == read_sample_column(
        small_data, "documents", "text"
    )
    assert all(row["n_pieces"] == len(row["piece_ids"]) for row in rows)
