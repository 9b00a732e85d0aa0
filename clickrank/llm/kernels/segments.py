"""Lexicon-based word scoring, maximal-scoring segments and their statistical significance."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickrank.llm.kernels.arrays import (
    LOW_BYTES,
    KeySet,
    sliding_uint64,
    mix64,
    offsets_to_row_ids,
    run_bounds,
)
from clickrank.llm.kernels.fitting import minimise, sigmoid
from clickrank.llm.kernels.words import normalised_words

# Prefix lengths used as stems, so that scores generalise to other forms of a word.
STEM_BYTES = (4, 5, 6, 7)
# Log-odds a word must exceed to increase a segment's score. Unseen words have log-odds of 0.
MARGIN = 1.5


class Segment(NamedTuple):
    """The word span [`start`, `stop`) and its total score."""

    start: int
    stop: int
    score: float


def word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column of token hashes (word and stems) per word, and each text's word offsets."""
    data, starts, stops, hashes, offsets = normalised_words(texts)
    prefixes = sliding_uint64(data)[starts]
    lengths = stops - starts
    stems = [
        np.where(lengths > n, mix64(prefixes & LOW_BYTES[n]), hashes)
        for n in STEM_BYTES
    ]
    return np.stack([hashes, *stems]), offsets


def distinct_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token vocabulary and the distinct (text index, token index) pairs."""
    tokens, offsets = word_tokens(texts)
    encoded = pa.array(tokens.ravel()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().reshape(tokens.shape)
    pairs = np.sort(offsets_to_row_ids(offsets) << 32 | codes, axis=None)
    pairs = pairs[run_bounds(pairs)[:-1]]
    return vocabulary, pairs >> 32, pairs & (1 << 32) - 1


def maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal-scoring segments in linear time with the Ruzzo-Tompa algorithm.

    Each stack entry stores the prefix sums at both ends of a segment and points to the nearest
    earlier segment with a lower starting sum. A new segment merges with that one if its own
    ending sum is higher.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    positive_idx = np.flatnonzero(scores > 0)
    stack: list[tuple[int, int, float, float, int]] = []
    for position, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        start, prev_idx = position, len(stack) - 1
        while prev_idx >= 0:
            prev_start, _, prev_low, prev_high, back_pointer = stack[prev_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del stack[prev_idx:]
            prev_idx = back_pointer
        stack.append((start, position + 1, low, high, prev_idx))
    return [Segment(start, stop, high - low) for start, stop, low, high, _ in stack]


class Lexicon(NamedTuple):
    """Token scores (log-odds minus `MARGIN`). A word scores the maximum over its known tokens."""

    tokens: KeySet
    scores: np.ndarray

    def segments(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        """Yield the word count and maximal-scoring segments of each text."""
        tokens, offsets = word_tokens(texts)
        unique_tokens, codes = np.unique(tokens, return_inverse=True)
        token_idx, lexicon_idx = self.tokens.matches(unique_tokens)
        scores = np.full(len(unique_tokens), -np.inf)
        scores[token_idx] = self.scores[lexicon_idx]
        scores = scores[codes].reshape(tokens.shape).max(axis=0)
        scores[scores == -np.inf] = -MARGIN
        for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            yield stop - start, maximal_segments(scores[start:stop])


class Calibration(NamedTuple):
    """A Gumbel null model for a clean text's top segment score, and a logistic link on `surprise`.

    A clean text of `n` words has on average `n * rate * exp(-decay * s)` segments scoring at least
    `s`, so the same segment is less significant in a longer text.
    """

    rate: float = 1.0
    decay: float = 1.0
    intercept: float = -math.inf
    slope: float = 0.0

    def log_expected(self, n_words: int, score: float) -> float:
        return math.log(n_words * self.rate) - self.decay * score

    def p_value(self, n_words: int, score: float) -> float:
        """Return the probability that a clean text of this length has a segment >= `score`."""
        return -math.expm1(-math.exp(self.log_expected(n_words, score)))

    def surprise(self, n_words: int, scores: list[float]) -> float:
        """Aggregate a text's segment significance on a log scale. High E-values add little."""
        return math.log1p(
            sum(np.logaddexp(0, -self.log_expected(n_words, s)) for s in scores)
        )

    def probability(self, surprise_scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + self.slope * surprise_scores)


def calibrate(
    n_words: np.ndarray, scores: list[list[float]], is_toxic: np.ndarray
) -> Calibration:
    """Fit the Gumbel model to clean texts' maximum scores, then the logistic link to all labels.

    A text with no segments is treated as having a maximum censored at zero. One pseudo-observation
    with score 1 keeps the distribution well defined when no clean text has a segment.
    """
    max_scores = np.array(
        [1.0, *(max(s, default=0) for s, toxic in zip(scores, is_toxic) if not toxic)]
    )
    lengths = np.append(1, n_words[~is_toxic])
    n_uncensored = np.count_nonzero(max_scores)

    def gumbel_loss(log_decay: np.ndarray) -> tuple[float, np.ndarray]:
        decay = math.exp(min(log_decay[0], 5))
        exposure = lengths * np.exp(-decay * max_scores) + 1e-9
        loss = (
            n_uncensored * math.log(exposure.sum() / decay) + decay * max_scores.sum()
        )
        gradient = (
            decay
            * (
                max_scores.sum()
                - n_uncensored * (exposure @ max_scores) / exposure.sum()
            )
            - n_uncensored
        )
        return loss, np.array([gradient])

    decay = math.exp(min(minimise(gumbel_loss, np.zeros(1), max_steps=50)[0], 5))
    null_model = Calibration(
        n_uncensored / (1 + lengths @ np.exp(-decay * max_scores)), decay
    )
    design_matrix = np.array(
        [(1, null_model.surprise(n, s)) for n, s in zip(n_words.tolist(), scores)]
    )

    def logistic_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ params
        loss = np.sum(np.logaddexp(0, logits) - is_toxic * logits) + 0.05 * (
            params @ params
        )
        return loss, (sigmoid(logits) - is_toxic) @ design_matrix + 0.1 * params

    intercept, slope = minimise(logistic_loss, np.zeros(2), max_steps=100).tolist()
    return null_model._replace(intercept=intercept, slope=max(slope, 0))
