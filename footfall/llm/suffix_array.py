"""Suffix array and longest previous factors (Crochemore and Ilie, 2008) for a block of texts.

Among the suffixes that start before a given suffix, the longest common prefix belongs to the nearest one on either
side in suffix order: its previous or next smaller value in the suffix array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from footfall.llm.batches import concat_ranges, get_bytes_and_offsets


def longest_previous_factors(
    texts: pa.Array, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Index the first ``counts[i]`` suffixes of each text consecutively and match each against the earlier ones.

    Returns each suffix's longest match length and the index of a matching suffix (-1 for length 0). Matches never
    cross text boundaries. Duplicate texts each contribute their own suffixes, but their bytes are ranked only once.
    """
    encoded = texts.dictionary_encode()
    data, offsets = get_bytes_and_offsets(encoded.dictionary)
    symbols = np.insert(data.astype(np.int32) + 1, offsets[1:], 0)
    symbol_offsets = offsets + np.arange(len(offsets))
    starts = concat_ranges(symbol_offsets[encoded.indices.to_numpy()], counts)
    suffix_lengths = (
        np.repeat(symbol_offsets[encoded.indices.to_numpy() + 1] - 1, counts) - starts
    )

    ranks = _prefix_ranks(symbols, depth=np.diff(symbol_offsets).max())
    suffix_array = np.sort(
        ranks[-1][starts].astype(np.int64) << 32 | np.arange(len(starts))
    ).astype(np.int32)
    match_lengths = np.zeros(len(starts), np.int64)
    match_indices = np.full(len(starts), -1)
    nearest = np.empty_like(suffix_array)
    for order in (suffix_array, suffix_array[::-1]):
        nearest[order] = previous_smaller(order)
        lcp = np.minimum(
            _common_prefix_lengths(ranks, starts, starts[nearest]), suffix_lengths
        ) * (nearest >= 0)
        match_indices = np.where(lcp > match_lengths, nearest, match_indices)
        match_lengths = np.maximum(lcp, match_lengths)
    return match_lengths, match_indices


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return each element's previous smaller value, or -1 if none exists. Values must be distinct and non-negative."""
    minima = [np.concatenate([[-1], values], dtype=values.dtype)]
    while 2 * (width := 2 ** (len(minima) - 1)) < len(values):
        minima.append(
            np.concatenate(
                [
                    minima[-1][:width],
                    np.minimum(minima[-1][width:], minima[-1][:-width]),
                ]
            )
        )
    # Sparse table: level n holds the minimum of the 2**n values ending at each index. Binary lifting skips larger values.
    indices = np.arange(len(values))
    for level in reversed(range(len(minima))):
        indices -= (minima[level].take(indices) > values) << level
    return minima[0].take(indices)


def _prefix_ranks(symbols: np.ndarray, depth: int) -> list[np.ndarray]:
    """Rank suffixes by prefix doubling: level n compares the first 2**n symbols, until at least ``depth`` are covered."""
    ranks = [symbols]
    indices = np.arange(len(symbols))
    bits = max(len(symbols), 256).bit_length()
    while (width := 2 ** (len(ranks) - 1)) < depth:
        rank_pairs = ranks[-1].astype(np.int64) << bits
        rank_pairs[:-width] |= ranks[-1][width:]
        # Sorting keys with the index packed into their low bits is several times faster than argsort.
        order = (
            np.sort(rank_pairs << bits | indices) & (2**bits - 1)
            if 3 * bits < 64
            else np.argsort(rank_pairs)
        )
        sorted_pairs = rank_pairs.take(order)
        ranks.append(np.zeros(len(symbols), np.int32))
        ranks[-1][order[1:]] = np.cumsum(
            sorted_pairs[1:] != sorted_pairs[:-1], dtype=np.int32
        )
    return ranks


def _common_prefix_lengths(
    ranks: list[np.ndarray], left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    lcp = np.zeros(len(left_starts), np.int64)
    for level in reversed(range(len(ranks))):
        left_ranks, right_ranks = (
            ranks[level].take(starts + lcp, mode="clip")
            for starts in (left_starts, right_starts)
        )
        lcp += (left_ranks == right_ranks) << level
    return lcp
