"""Vectorised tokenisation of text batches into hashed words, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickrank.llm.kernels.arrays import hash_spans, text_bytes

ALPHANUMERIC = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class Words(NamedTuple):
    """A tokenised batch of texts. The words of text `n` are at `bounds[n]:bounds[n + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, preserving case and punctuation."""
    data, offsets = text_bytes(texts)
    return _build_words(
        data, offsets, (data != 32) & ((data < 9) | (data > 13)), offsets
    )


def search_terms(texts: pa.Array) -> Words:
    """Split into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    return _build_words(data, offsets, ALPHANUMERIC[data], offsets)


def normalised_words(texts: pa.Array) -> Words:
    """Split into lowercased runs of letters and digits. The texts must be valid UTF-8.

    ASCII, Latin-1 and typographic punctuation separate words. Each kana or ideograph is a word.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    in_word = ALPHANUMERIC[data]
    latin1_symbols = np.flatnonzero(data == 0xC2)
    in_word[latin1_symbols[:, None] + np.arange(2)] = False
    multibyte = np.flatnonzero((data >= 0xE2) & (data <= 0xE9))
    punctuation = multibyte[(data[multibyte] <= 0xE3) & (data[multibyte + 1] == 0x80)]
    in_word[punctuation[:, None] + np.arange(3)] = False
    return _build_words(
        data, offsets, in_word, np.concatenate([offsets, multibyte, multibyte + 3])
    )


def _build_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, breaks: np.ndarray
) -> Words:
    padded = np.concatenate([[False], in_word, [False]])
    before, after = padded[:-1], padded[1:]
    is_boundary = before != after
    is_boundary[breaks] = True
    starts = np.flatnonzero(is_boundary & after)
    stops = np.flatnonzero(is_boundary & before)
    hashes = hash_spans(data, starts, stops - starts)
    return Words(data, starts, stops, hashes, np.searchsorted(starts, offsets))
