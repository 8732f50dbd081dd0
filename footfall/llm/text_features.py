"""Feature hashing for texts, producing one sparse matrix row per text.

Three feature types share one hash space:

- *Presence* features indicate whether a word occurs, so a single slur has the same weight in long and short texts.
- *Stem* features measure word prefix frequency, so weights learned for one word form generalize to unseen forms.
- *Frequency* features measure the fraction of words with a given shape or repetition pattern, to tell junk from prose.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from footfall.llm.batches import (
    WordSpans,
    binary_array,
    combine_hashes,
    ngram_hashes,
    counts_to_offsets,
    mix64,
)

# The first columns are reserved for frequency features, so hashed words cannot collide with them.
N_FREQUENCY_FEATURES = 1024

# A stem is a byte prefix of a word. Its feature saturates at 1 once this fraction of a text's words start with it.
_STEM_BYTES = np.array([4, 6])
_STEM_SATURATION_RATE = 0.01

# Flat matrix indices (``row * n_features + column``) and their values.
_SparseEntries = tuple[np.ndarray, np.ndarray]

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "'\"()-",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES) if chr(code) in chars),
            6 if code < 128 else 7,
        )
        for code in range(256)
    ]
)
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(range(256)).lower().translate(_PUNCTUATION_TO_SPACES), np.uint8
)


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.int32), np.diff(self.offsets)
        )

    def transposed(self, n_columns: int) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        offsets = np.searchsorted(
            self.columns[order], np.arange(n_columns + 1, dtype=self.columns.dtype)
        )
        return SparseRows(offsets, self.rows[order], self.values[order])

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = weights[self.columns]
        sums = np.zeros(len(self.offsets) - 1)
        products *= self.values
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        sums[nonempty_rows] = np.add.reduceat(products, self.offsets[nonempty_rows])
        return sums


def extract_hashed_features(texts: pa.Array, n_features: int) -> SparseRows:
    """Return one feature row per text. A null or empty text has only the length feature."""
    words = WordSpans.of(texts)
    normalized = WordSpans.of(
        binary_array(words.text_offsets, _BYTE_NORMALIZATION_TABLE.take(words.data))
    )
    feature_groups = (
        _frequency_features(words, n_features),
        _presence_features(normalized, n_features),
        _stem_rate_features(normalized, n_features),
    )
    flat_indices, values = map(np.concatenate, zip(*feature_groups))
    flat_indices, first_occurrences = np.unique(flat_indices, return_index=True)
    rows, columns = np.divmod(flat_indices, n_features)
    offsets = counts_to_offsets(np.bincount(rows, minlength=len(texts)))
    return SparseRows(
        offsets, columns.astype(np.int32), values[first_occurrences].astype(np.float32)
    )


def _frequency_features(words: WordSpans, n_features: int) -> _SparseEntries:
    row_indices = _word_row_indices(words)
    word_length_bins = np.minimum(
        np.log2(words.ends - words.starts).astype(np.int64), 7
    )
    shape_columns = (
        _BYTE_TO_CHAR_CLASS[words.data[words.starts]] * 8
        + _BYTE_TO_CHAR_CLASS[words.data[words.ends - 1]]
    ) * 8 + word_length_bins
    hashes = combine_hashes(row_indices.astype(np.uint64), words.hashes())
    repetition_columns = (
        512
        + 4 * (np.diff(hashes, prepend=np.uint64(1)) == 0)
        + 2 * _is_repeated_ngram(hashes, 2)
        + _is_repeated_ngram(hashes, 5)
    )
    flat_indices, counts = np.unique(
        row_indices * n_features + np.array([shape_columns, repetition_columns]),
        return_counts=True,
    )
    text_length_indices = (
        np.arange(len(words.counts)) * n_features
        + 520
        + np.log2(words.counts + 1).astype(np.int64)
    )
    return np.append(flat_indices, text_length_indices), np.append(
        counts / words.counts[flat_indices // n_features],
        np.ones(len(text_length_indices)),
    )


def _presence_features(normalized: WordSpans, n_features: int) -> _SparseEntries:
    flat_indices, counts = np.unique(
        _hash_to_flat_indices(
            _word_row_indices(normalized), normalized.hashes(), n_features
        ),
        return_counts=True,
    )
    return flat_indices, np.minimum(counts, 1)


def _stem_rate_features(normalized: WordSpans, n_features: int) -> _SparseEntries:
    length_indices, word_indices = np.nonzero(
        normalized.ends - normalized.starts >= _STEM_BYTES[:, None]
    )
    stem_hashes = mix64(
        normalized.eight_bytes(
            normalized.starts[word_indices],
            normalized.starts[word_indices] + _STEM_BYTES[length_indices],
        )
    )
    flat_indices, counts = np.unique(
        _hash_to_flat_indices(
            _word_row_indices(normalized)[word_indices], stem_hashes, n_features
        ),
        return_counts=True,
    )
    return flat_indices, np.minimum(
        counts
        / (_STEM_SATURATION_RATE * normalized.counts[flat_indices // n_features]),
        1,
    )


def _hash_to_flat_indices(
    row_indices: np.ndarray, hashes: np.ndarray, n_features: int
) -> np.ndarray:
    return (
        row_indices * n_features
        + N_FREQUENCY_FEATURES
        + (hashes % np.uint64(n_features - N_FREQUENCY_FEATURES)).astype(np.int64)
    )


def _word_row_indices(words: WordSpans) -> np.ndarray:
    return np.repeat(np.arange(len(words.counts)), words.counts)


def _is_repeated_ngram(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return whether the n-gram of ``length`` words starting at each word occurs more than once."""
    _, ngram_ids, counts = np.unique(
        ngram_hashes(hashes, length), return_inverse=True, return_counts=True
    )
    return np.concatenate(
        [counts[ngram_ids] > 1, np.zeros(len(hashes) - len(ngram_ids), bool)]
    )
