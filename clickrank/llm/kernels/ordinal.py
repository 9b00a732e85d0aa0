"""Hashed text features and cumulative-link (proportional odds) ordinal regression."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickrank.llm.kernels.arrays import GOLDEN, mix64, offsets_to_row_ids
from clickrank.llm.kernels.fitting import minimise, sigmoid
from clickrank.llm.kernels.words import split_on_whitespace

FEATURE_BITS = 18
# Rows per multiplication block, so that fitting needs little memory beyond the sample itself.
BLOCK_ROWS = 1024


def _byte_kind(byte: int) -> int:
    char = chr(byte)
    if byte > 127 or char.islower():
        return ord("a")
    return ord("A") if char.isupper() else ord("0") if char.isdigit() else byte


# Letters and digits map to their character class; symbols map to themselves.
BYTE_KINDS = np.array([_byte_kind(byte) for byte in range(256)], np.int64)


class Features(NamedTuple):
    """A sparse feature matrix in CSR format, with one row per text."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self, block: slice) -> "Features":
        offsets = self.bounds[block.start : block.stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return Features(
            offsets - offsets[0], self.columns[entries], self.values[entries]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        totals = np.zeros(len(self.bounds) - 1)
        totals[nonempty_rows] = np.add.reduceat(
            weights[self.columns] * self.values, self.bounds[nonempty_rows]
        )
        return totals

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        products = np.repeat(row_weights, np.diff(self.bounds)) * self.values
        return np.bincount(self.columns, products, width)


def text_features(texts: pa.Array) -> Features:
    """Return the square root of each hashed feature's frequency, normalised by text length.

    Each word produces four features: the word itself, its shape, its length paired with the
    previous word's length, and which of the previous three words it repeats.
    """
    data, starts, stops, hashes, offsets = split_on_whitespace(texts)
    rows = offsets_to_row_ids(offsets)
    position = np.arange(len(rows)) - offsets[rows]
    shape = np.zeros(len(rows), np.int64)
    for byte_idx in (
        starts,
        np.minimum(starts + 1, stops - 1),
        np.maximum(stops - 2, starts),
        stops - 1,
    ):
        shape = shape << 8 | BYTE_KINDS[data[byte_idx]]
    length_bin = np.minimum((stops - starts + 1) // 2, 12)
    length_bigram = length_bin << 4 | np.roll(length_bin, 1) * (position > 0)
    repeat_mask = sum(
        ((hashes == np.roll(hashes, lag)) & (position >= lag)) * (1 << lag)
        for lag in (1, 2, 3)
    )

    keys = []
    for feature_type, codes in enumerate(
        (hashes, shape, length_bigram, repeat_mask), start=1
    ):
        hashed = mix64(codes.astype(np.uint64) * GOLDEN + np.uint64(feature_type))
        keys.append(
            rows << FEATURE_BITS
            | (hashed >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> FEATURE_BITS
    return Features(
        np.searchsorted(rows, np.arange(len(offsets))),
        (keys & (1 << FEATURE_BITS) - 1).astype(np.int32),
        np.sqrt(counts / np.diff(offsets)[rows]).astype(np.float32),
    )


class OrdinalModel(NamedTuple):
    """P(grade >= grades[k + 1]) = sigmoid(weights . features - thresholds[k])."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, features: Features) -> np.ndarray:
        """Return P(grade >= g) per text and grade g. Texts with no words get the lowest grade."""
        tail_probs = sigmoid(features.times(self.weights)[:, None] - self.thresholds)
        tail_probs[np.diff(features.bounds) == 0] = 0
        return np.column_stack([np.ones(len(tail_probs)), tail_probs])


def fit_ordinal(
    features: Features, ratings: np.ndarray, penalty: float
) -> OrdinalModel:
    """Fit by maximum likelihood with L2 regularisation, `penalty / 2 * ||weights||^2`."""
    grades, levels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(1 << FEATURE_BITS)
    n_thresholds = len(grades) - 1
    if not n_thresholds:
        return OrdinalModel(grades, np.zeros(0), weights)
    is_active = np.zeros(len(weights), bool)
    is_active[features.columns] = True
    features = features._replace(
        columns=(np.cumsum(is_active, dtype=np.int32) - 1)[features.columns]
    )
    blocks = [
        slice(start, start + BLOCK_ROWS) for start in range(0, len(levels), BLOCK_ROWS)
    ]

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        # The first threshold is unconstrained; exponentiating the gaps keeps the rest increasing.
        return np.cumsum(np.concatenate([params[:1], np.exp(params[1:n_thresholds])]))

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        edges = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        coefs = params[n_thresholds:]
        scores = np.concatenate([features.rows(block).times(coefs) for block in blocks])
        lower_margin = scores - edges[levels]
        upper_margin = edges[levels + 1] - scores
        gap_factor = -np.expm1(-np.diff(edges))[levels]
        nll = np.sum(
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )
        grad_lower = sigmoid(-lower_margin) + 1 / gap_factor - 1
        neg_grad_upper = sigmoid(-upper_margin) + 1 / gap_factor - 1
        grad_edges = (
            np.bincount(levels, grad_lower)[1:]
            - np.bincount(levels, neg_grad_upper)[:-1]
        )
        grad_threshold_params = np.cumsum(grad_edges[::-1])[::-1] * np.concatenate(
            [[1], np.exp(params[1:n_thresholds])]
        )
        grad_scores = neg_grad_upper - grad_lower
        grad_coefs = penalty * coefs
        for block in blocks:
            grad_coefs += features.rows(block).transposed_times(
                grad_scores[block], len(coefs)
            )
        return nll + penalty / 2 * (coefs @ coefs), np.concatenate(
            [grad_threshold_params, grad_coefs]
        )

    fitted_params = minimise(
        loss, np.zeros(n_thresholds + is_active.sum()), max_steps=80, tolerance=1e-4
    )
    weights[is_active] = fitted_params[n_thresholds:]
    return OrdinalModel(grades, compute_thresholds(fitted_params), weights)
