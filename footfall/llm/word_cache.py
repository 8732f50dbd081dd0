"""Cache token ids per word, so that repeated words do not have to be tokenized again."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from footfall.llm.batches import (
    WordSpans,
    combine_hashes,
    counts_to_offsets,
    concat_ranges,
)

# Maps a list of words to their concatenated token ids and the token count per word.
EncodeWords = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

_MAX_KEY_BYTES = 15


class WordCache:
    """A fixed-size, direct-mapped cache keyed by a word's raw bytes, so hash collisions cannot cause false hits.

    Words that exceed the key size, or were evicted by a slot collision, are re-encoded.
    """

    def __init__(self, encode_words: EncodeWords, n_slots: int = 2**21):
        self._encode_words = encode_words
        self._keys = np.zeros((n_slots, 2), np.uint64)
        self._places = np.zeros((n_slots, 2), np.int32)
        self._pool = np.empty(6 * n_slots, np.uint32)
        self._used = 0

    def encode(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text's ids."""
        if self._used > 5 * len(self._keys):
            self._keys[:], self._used = 0, 0
        lengths = words.ends - words.starts
        head, tail = (
            words.eight_bytes(words.starts + offset, words.ends) for offset in (0, 8)
        )
        tail |= lengths.astype(np.uint64) << np.uint64(56)
        keys = np.stack([head, tail], axis=1)
        slots = (combine_hashes(head, tail) % np.uint64(len(self._keys))).astype(
            np.int64
        )

        key_diffs = self._keys.take(slots, axis=0) ^ keys
        is_cacheable = lengths <= _MAX_KEY_BYTES
        misses = np.flatnonzero(
            ((key_diffs[:, 0] | key_diffs[:, 1]) != 0) | ~is_cacheable
        )
        pool_ranges = self._places.take(slots, axis=0)
        if len(misses):
            dict_encoded = words.strings(misses).dictionary_encode()
            pool_ranges[misses] = self._add(dict_encoded.dictionary.to_pylist())[
                dict_encoded.indices.to_numpy()
            ]
            cacheable_misses = misses[is_cacheable[misses]]
            inserts = cacheable_misses[
                np.unique(slots[cacheable_misses], return_index=True)[1]
            ]
            self._keys[slots[inserts]], self._places[slots[inserts]] = (
                keys[inserts],
                pool_ranges[inserts],
            )
        return (
            self._pool[concat_ranges(pool_ranges[:, 0], pool_ranges[:, 1])],
            counts_to_offsets(pool_ranges[:, 1])[words.offsets],
        )

    def _add(self, words: list[str]) -> np.ndarray:
        """Encode ``words``, append their ids to the pool, and return each word's start offset and token count."""
        ids, counts = self._encode_words(words)
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = ids
        return np.stack([start + counts_to_offsets(counts)[:-1], counts], axis=1)
