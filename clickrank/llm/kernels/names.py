"""Boilerplate classification of HTML elements by name, trained on labelled pages.

A name is a class, id, role, semantic tag or heading text. Its words are hashed into features for
logistic regression. Weights are learned per context, so `comment` can indicate a user comment
while carrying no signal in a code listing. Out-of-vocabulary words have no weight.
"""

import re
import zlib
from collections import Counter
from collections.abc import Container, Sequence
from typing import NamedTuple

import numpy as np

from clickrank.llm.kernels.arrays import sizes_to_offsets, offsets_to_row_ids
from clickrank.llm.kernels.fitting import minimise, sigmoid

NAME_WORD = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+|\d+")
# Stop words: generic layout terms that do not identify an element's purpose.
LAYOUT_WORDS = (
    "box slot area block wrap wrapper container widget panel list bar section "
    "buttons icons links items posts top bottom left right inline inner outer"
).split()
# Minimum number of training examples for a feature to get a weight.
MIN_EXAMPLES = 4


class Mention(NamedTuple):
    """An occurrence of a name, with its markup source and the context it appears in."""

    context: int
    source: str
    name: str

    def hashes(self) -> list[int]:
        """Hash the full word sequence, then each distinct word. Headings are only hashed whole."""
        words = [
            "0" if word.isdigit() else word.lower()
            for word in NAME_WORD.findall(self.name)
        ]
        if self.source == "heading":
            return [self._hash(words)]
        words = [word for word in words if word != "0" and word not in LAYOUT_WORDS]
        return [self._hash(part) for part in (words, *sorted(set(words))) if part]

    def features(self, vocabulary: Container[int]) -> list[int]:
        """Return known hashes, plus an indicator if only some words are known ("side-effects")."""
        hashes = self.hashes()
        is_partly_known = (
            len({word_hash in vocabulary for word_hash in hashes[1:]}) == 2
        )
        return [feature for feature in hashes if feature in vocabulary] + [
            self._hash("?")
        ] * is_partly_known

    def _hash(self, part: str | list[str]) -> int:
        source = "class" if self.source == "role" else self.source
        return zlib.crc32(ascii((self.context, source, part)).encode())


class NameModel(NamedTuple):
    """Weights of the hashed features that met the minimum frequency in training."""

    weights: dict[int, float]

    def log_odds(self, mentions: Sequence[Mention]) -> np.ndarray:
        """Return the log-odds that each mention's element contains no main content."""
        scores = {
            mention: sum(
                self.weights.get(feature, 0.0)
                for feature in mention.features(self.weights)
            )
            for mention in set(mentions)
        }
        return np.array([scores[mention] for mention in mentions])


def fit_name_model(
    mentions: Sequence[Mention], is_boilerplate: np.ndarray, penalty: float
) -> NameModel:
    """Fit a logistic regression with L2 regularisation, `penalty / 2 * ||weights||^2`."""
    counts = Counter(feature for mention in mentions for feature in mention.hashes())
    vocabulary = {feature for feature, count in counts.items() if count >= MIN_EXAMPLES}
    feature_rows = [mention.features(vocabulary) for mention in mentions]
    rows = offsets_to_row_ids(sizes_to_offsets([len(row) for row in feature_rows]))
    features, columns = np.unique(
        [feature for row in feature_rows for feature in row], return_inverse=True
    )

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.bincount(rows, weights[columns], len(mentions))
        nll = np.sum(np.logaddexp(0, logits) - is_boilerplate * logits)
        gradient = np.bincount(
            columns, (sigmoid(logits) - is_boilerplate)[rows], len(weights)
        )
        return nll + penalty / 2 * (weights @ weights), gradient + penalty * weights

    weights = minimise(loss, np.zeros(len(features)), max_steps=100)
    return NameModel(dict(zip(features.tolist(), weights.tolist())))
