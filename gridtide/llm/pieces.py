"""SentencePiece encoding with reproducible sampled segmentations (subword regularisation), and lossless decoding."""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from gridtide.llm.batches import slice_by_bytes
from gridtide.llm.columns import column, to_valid_utf8, expand_struct
from gridtide.llm.lattice import LatticeSampler

DEFAULT_MODEL = "piece_bpe_32k.model"


class Vocabulary(NamedTuple):
    """A model's vocabulary: the bytes of each piece, the ids of text and byte pieces, and log-probabilities."""

    spellings: list[bytes]
    text_ids: list[int]
    byte_ids: list[int]
    log_probabilities: np.ndarray
    prefix: bytes


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    A unigram model's scores are log-probabilities. A BPE model's scores are only integer merge ranks, so its pieces
    are assigned Zipfian probabilities based on their position in the vocabulary.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = list(range(model.get_piece_size()))
    byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    if not all(model.is_byte(byte_ids)):
        raise ValueError(
            f"{model_file} has no byte fallback, so it cannot encode every text without loss"
        )
    special = np.any(
        [
            check(ids)
            for check in (
                model.is_byte,
                model.is_control,
                model.is_unknown,
                model.is_unused,
            )
        ],
        0,
    )
    piece_bytes = [
        b"" if special[i] else model.id_to_piece(i).replace("▁", " ").encode()
        for i in ids
    ]
    for byte, piece_id in enumerate(byte_ids):
        piece_bytes[piece_id] = bytes([byte])
    scores = np.array(model.get_score(ids))
    if np.all(scores == np.round(scores)):
        frequencies = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(frequencies / frequencies[~special].sum())
    prefix = b" " if model.encode("a", out_type=str)[0].startswith("▁") else b""
    return Vocabulary(
        piece_bytes, np.flatnonzero(~special).tolist(), byte_ids, scores, prefix
    )


def _decode_to_bytes(
    piece_ids: pa.ListArray, piece_bytes: pa.Array, prefix: bytes
) -> list[bytes | None]:
    pieces = piece_bytes.take(piece_ids.flatten()).fill_null(b"")
    offsets = pc.subtract(piece_ids.offsets, piece_ids.offsets[0])
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=piece_ids.is_null()), b""
    )
    return [raw and raw.removeprefix(prefix) for raw in joined.to_pylist()]


def encode_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.3,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation, and ``lossless``, whether it decodes to the original text.

    A segmentation is sampled with probability proportional to its likelihood to the power ``alpha``: 0 samples
    uniformly, and large values approach the most likely one. Sampling depends only on ``seed`` and the row's key and
    text, so it is deterministic across retries and repartitioning; use a new seed for each epoch. Texts are not
    normalised, and characters without a piece, such as a literal ▁, use byte fallback. Invalid UTF-8 is treated as
    U+FFFD.

    Rows are processed independently, without a shuffle. An empty text gives an empty array and a null text gives null,
    so both round-trip. Null keys are allowed, duplicate rows get identical pieces, long texts are not truncated, and
    existing columns with an output name are replaced.
    """

    @arrow_udf("piece_ids array<int>, lossless boolean")
    def sample_pieces(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        piece_to_id = {
            vocabulary.spellings[piece_id]: piece_id for piece_id in vocabulary.text_ids
        }
        sampler = LatticeSampler(
            piece_to_id, vocabulary.byte_ids, alpha * vocabulary.log_probabilities
        )
        piece_bytes = pa.array(vocabulary.spellings)
        for texts, seeds in batches:
            for rows in slice_by_bytes(texts, 1 << 20):
                originals = texts[rows].cast(pa.large_binary()).to_pylist()
                prefixed = [
                    vocabulary.prefix + raw if raw else b"" for raw in originals
                ]
                flat_ids, offsets = sampler.sample(prefixed, seeds[rows].to_numpy())
                ids = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), flat_ids, mask=texts[rows].is_null()
                )
                lossless = [
                    a == b
                    for a, b in zip(
                        _decode_to_bytes(ids, piece_bytes, vocabulary.prefix), originals
                    )
                ]
                yield pa.StructArray.from_arrays(
                    [ids, pa.array(lossless)], ["piece_ids", "lossless"]
                )

    row_seed = xxhash64(lit(seed), column(key).cast("string"))
    return expand_struct(docs, sample_pieces(to_valid_utf8(text), row_seed))


def decode_pieces(
    df: DataFrame, vocabulary: Vocabulary, piece_ids: str = "piece_ids"
) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from the piece ids.

    A null array gives null. Null ids and control pieces are skipped, invalid UTF-8 becomes U+FFFD, and an
    out-of-vocabulary id raises an error.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_bytes = pa.array(vocabulary.spellings)
        for ids in batches:
            texts = _decode_to_bytes(ids, piece_bytes, vocabulary.prefix)
            yield pa.array(
                [
                    None if raw is None else raw.decode(errors="replace")
                    for raw in texts
                ],
                pa.string(),
            )

    return df.withColumn(
        "decoded", decode_batches(column(piece_ids).cast("array<int>"))
    )
