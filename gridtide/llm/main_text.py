"""Extracts a page's main text as the contiguous span of words and tags with the maximum total weight.

Words have positive weights and tags negative ones (Pasternack and Roth, 2009). The weights are learnt from labelled
pages, and pages with an ``article`` element can be labelled automatically.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from gridtide.llm.batches import map_texts
from gridtide.llm.columns import column, text_or_empty
from gridtide.llm.markup import (
    TokenKind,
    Token,
    tokenize_page,
    tokenize_without_boilerplate_hints,
)

# Initial weights for training.
INITIAL_WEIGHTS = {
    TokenKind.WORD: 1.0,
    TokenKind.LINK_WORD: 0.1,
    TokenKind.ARTICLE_WORD: 1.0,
    TokenKind.OUTSIDE_WORD: 0.01,
    TokenKind.INLINE_TAG: -0.25,
    TokenKind.TEXT_TAG: -0.25,
    TokenKind.LAYOUT_TAG: -3.25,
    TokenKind.SERIES_TAG: -0.25,
    TokenKind.FURNITURE: -1.0,
    TokenKind.ARTICLE_TAG: -0.25,
}
# During training, scores that favour an incorrect span are scaled by this factor so the correct span wins by a margin.
_MARGIN = 4.0
_LEARNING_RATE = 0.2
_MAX_LOG_FACTOR = 12.0


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and end of the first maximum-sum subarray, or an empty range if no score is positive."""
    best_span = (0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best_total:
            best_span, best_total = (start, index + 1), total
    return best_span


def _classify_tokens(tokens: Sequence[Token], n_articles: int) -> list[TokenKind]:
    """Return each token's kind, adjusted for the page's ``article`` and ``main`` landmarks."""
    if n_articles == 1:
        article_kinds = {
            kind: (
                TokenKind.ARTICLE_WORD
                if kind < TokenKind.INLINE_TAG
                else TokenKind.ARTICLE_TAG
            )
            for kind in TokenKind
        }
        return [
            (
                article_kinds[t.kind]
                if t.landmark == "article"
                else max(t.kind, TokenKind.OUTSIDE_WORD)
            )
            for t in tokens
        ]
    if any(token.landmark == "main" for token in tokens):
        return [
            token.kind if token.landmark else max(token.kind, TokenKind.OUTSIDE_WORD)
            for token in tokens
        ]
    return [token.kind for token in tokens]


def _get_block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    """Return the whitespace-normalised text of each non-empty block, keyed by block index."""
    texts = (
        (block, "".join([token.text for token in group]))
        for block, group in groupby(tokens, attrgetter("block"))
    )
    return {
        block: normalised
        for block, text in texts
        if (normalised := " ".join(text.split()))
    }


def _extract_text(html: str, weights: Sequence[float]) -> str:
    tokens, n_articles = tokenize_page(html)
    start, end = find_max_subarray(
        weights[kind] * token.size
        for kind, token in zip(_classify_tokens(tokens, n_articles), tokens)
    )
    selected_blocks = (
        range(tokens[start].block, tokens[end - 1].block + 1) if end else ()
    )
    return "\n".join(
        _get_block_texts(
            token for token in tokens if token.block in selected_blocks
        ).values()
    )


def _extract_article_text(html: str) -> str | None:
    tokens, n_articles = tokenize_page(html)
    return (
        "\n".join(
            _get_block_texts(t for t in tokens if t.landmark == "article").values()
        )
        if n_articles == 1
        else None
    )


def label_by_markup(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add or replace ``main_text``: the text of the page's ``article`` element if it has exactly one, else null."""
    return pages.withColumn(
        "main_text",
        map_texts(text_or_empty(html), lambda: _extract_article_text, pa.string()),
    )


class _TrainingExample(NamedTuple):
    """A page's token kinds and sizes, with a mask of the tokens in the labelled span."""

    kinds: np.ndarray
    sizes: np.ndarray
    wanted: np.ndarray


def _build_examples(html: str, main_text: str) -> Iterator[_TrainingExample]:
    """Yield examples with and without boilerplate hints, so the weights generalise to pages that lack them."""
    lines = [" ".join(line.split()) for line in main_text.strip().split("\n")]
    (hinted, n_articles), unhinted = tokenize_page(
        html
    ), tokenize_without_boilerplate_hints(html)
    for tokens, kinds in (
        (hinted, _classify_tokens(hinted, n_articles)),
        (unhinted, [token.kind for token in unhinted]),
    ):
        blocks = _get_block_texts(tokens)
        starts, ends = (
            [block for block, text in blocks.items() if text == line]
            for line in (lines[0], lines[-1])
        )
        if starts and ends and starts[0] <= ends[-1]:
            word_indices = [
                i
                for i, t in enumerate(tokens)
                if t.text.strip() and starts[0] <= t.block <= ends[-1]
            ]
            label_mask = np.zeros(len(tokens), bool)
            label_mask[word_indices[0] : word_indices[-1] + 1] = True
            yield _TrainingExample(
                np.array(kinds), np.array([token.size for token in tokens]), label_mask
            )


def _train_perceptron(examples: Sequence[_TrainingExample], epochs: int) -> np.ndarray:
    """Train an averaged structured perceptron. Updates are multiplicative, so weights never change sign.

    Plain word weights are fixed to set the scale. An example is skipped if the predicted span does not overlap the
    labelled span, since it gives no information about the text's boundaries.
    """
    initial_weights = np.array([INITIAL_WEIGHTS[kind] for kind in TokenKind])
    history = [np.zeros(len(TokenKind))]
    for _ in range(epochs):
        history = history[-1:]
        for kinds, sizes, label_mask in examples:
            scores = (initial_weights * np.exp(history[-1]))[kinds] * sizes
            scores[label_mask == (scores < 0)] *= _MARGIN
            predicted = np.zeros(len(scores))
            predicted[slice(*find_max_subarray(scores.tolist()))] = 1
            gradient = np.bincount(
                kinds, (label_mask - predicted) * scores, len(TokenKind)
            )
            gradient[[TokenKind.WORD, TokenKind.ARTICLE_WORD]] = 0
            if gradient.any() and predicted[label_mask].any():
                log_factors = (
                    history[-1] + _LEARNING_RATE * gradient / np.abs(gradient).sum()
                )
                history.append(log_factors.clip(-_MAX_LOG_FACTOR, _MAX_LOG_FACTOR))
        if len(history) == 1:
            break
    return initial_weights * np.exp(np.mean(history, axis=0))


def fit_weights(
    labelled: DataFrame,
    max_pages: int = 1000,
    epochs: int = 8,
    html: str = "html",
    main_text: str = "main_text",
) -> dict[TokenKind, float]:
    """Fit a weight for each token kind from pages labelled with their main text, one block per line.

    Training samples the ``max_pages`` distinct pages with the smallest hashes, so memory use is bounded and the result
    does not depend on partitioning. Sampled pages whose label is null or not found in the page are skipped. If none
    remain, the result is ``INITIAL_WEIGHTS``.
    """
    pages = labelled.select(
        text_or_empty(html).alias("html"), column(main_text).alias("main_text")
    )
    hash_fraction = shiftrightunsigned(xxhash64("html"), 1) / 2.0**63
    sample = pages.filter(
        hash_fraction * labelled.count() <= 1.25 * max_pages
    ).distinct()
    sample = sample.orderBy(hash_fraction, "main_text").limit(max_pages).collect()
    examples = [
        example
        for page in sample
        if page.main_text
        for example in _build_examples(*page)
    ]
    return dict(zip(TokenKind, _train_perceptron(examples, epochs).tolist()))


def extract_main_text(
    pages: DataFrame, weights: dict[TokenKind, float], html: str = "html"
) -> DataFrame:
    """Add ``text``: the blocks overlapping the top-scoring span, one per line, decoded and whitespace-normalised.

    Rows are processed independently, without a shuffle. Null, empty and boilerplate-only pages give an empty string.
    Long pages are processed in full in linear time, and ties go to the first span. Duplicate rows are preserved, and
    an existing ``text`` column is replaced.
    """
    weights_by_kind = [weights[kind] for kind in TokenKind]
    text = map_texts(
        text_or_empty(html),
        lambda: lambda page: _extract_text(page, weights_by_kind),
        pa.string(),
    )
    return pages.withColumn("text", text)
