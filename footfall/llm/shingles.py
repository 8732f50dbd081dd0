"""Representations of a text's shingle set: exact shingles, hashes, MinHash signatures and parity bitmaps."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.batches import (
    WordSpans,
    ngram_hashes,
    list_array,
    counts_to_offsets,
    mix64,
    split_batches,
)

_SHINGLES_PER_BATCH = 2048
# At 4 to 8 bits per shingle, a bitmap prunes nearly all pairs two or more percentage points below the threshold.
_SHINGLES_PER_WORD = 16
_MAX_WORDS = 2**14


def shingles_of(text: bytes, length: int) -> Iterator[tuple[bytes, ...]]:
    """Return the ASCII-lowercased shingles of ``length`` words. A shorter, non-empty text is a single shingle."""
    words = text.lower().split()
    return zip(*(words[offset:] for offset in range(min(length, len(words)))))


def shingle_hashes(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield each text's hashes, one per distinct shingle. Words are compared to tell duplicates from collisions."""
    words = WordSpans.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    ngrams = ngram_hashes(word_hashes, length)
    for i, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        if end - start < length:
            yield ngram_hashes(word_hashes[start:end], end - start) + np.uint64(
                end - start
            )
            continue
        doc_hashes = ngrams[start : end - length + 1]
        if not np.diff(np.sort(doc_hashes)).all():
            doc_hashes = doc_hashes[
                list(
                    dict(
                        zip(shingles_of(texts[i].as_py().encode(), length), count())
                    ).values()
                )
            ]
        yield doc_hashes


def sign(
    batches: Iterator[pa.RecordBatch], length: int, n_symbols: int, in_full: bool
) -> Iterator[pa.RecordBatch]:
    """Add ``n_shingles`` and ``signature``, the low 16 bits of the MinHash values.

    If ``in_full`` is true, also add the ``parities`` bitmap and keep the ``text`` column.
    """
    multipliers = mix64(np.arange(1, n_symbols + 1, dtype=np.uint64)).astype(np.uint32)[
        :, None
    ] | np.uint32(1)
    for batch in split_batches(batches):
        shingle_sets = list(shingle_hashes(batch["text"], length))
        signatures = np.full((batch.num_rows, n_symbols), 2**32 - 1, np.uint32)
        for signature, hashes in zip(signatures, shingle_sets):
            for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
                permuted = multipliers * hashes[
                    start : start + _SHINGLES_PER_BATCH
                ].astype(np.uint32)
                np.minimum(signature, permuted.min(axis=1), out=signature)
        result = batch.append_column(
            "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
        )
        result = result.append_column(
            "signature", _to_list_array(signatures.astype(np.int16))
        )
        if in_full:
            yield result.append_column(
                "parities",
                _to_list_array([_parity_bitmap(hashes) for hashes in shingle_sets]),
            )
        else:
            yield result.drop_columns("text")


def confirm(
    batches: Iterator[pa.RecordBatch], length: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pairs ``a``, ``b`` whose ``text_a`` and ``text_b`` reach ``min_percent`` exact Jaccard similarity."""
    get_shingles = partial(shingles_of, length=length)
    get_shingle_set = lru_cache(maxsize=4)(lambda text: set(get_shingles(text)))

    def is_similar(*texts: pa.Scalar) -> bool:
        left, right = (get_shingle_set(text.as_py()) for text in texts)
        return (
            (100 + min_percent) * len(left & right)
            >= min_percent * (len(left) + len(right))
            > 0
        )

    for batch in batches:
        mask = map(
            is_similar,
            *(batch[name].cast(pa.large_binary()) for name in ("text_a", "text_b")),
        )
        yield batch.select(["a", "b"]).filter(pa.array(mask, pa.bool_()))


def may_be_alike(
    sizes: np.ndarray,
    parities: Sequence[np.ndarray],
    a: np.ndarray,
    b: np.ndarray,
    min_percent: int,
) -> np.ndarray:
    """Apply the bitmap filter (Sandes et al., 2020), returning False only for pairs that ``confirm`` would reject.

    The Hamming distance between two parity bitmaps is a lower bound on the size of the sets' symmetric difference.
    The wider bitmap is first XOR-folded to the width of the narrower one.
    """
    widths = np.array([len(bitmap) for bitmap in parities])
    pair_widths = np.minimum(widths[a], widths[b])
    min_difference = np.abs(sizes[a] - sizes[b])
    for width in np.unique(pair_widths):
        folded = np.zeros((len(widths), width), np.uint64)
        pair_idx = np.flatnonzero(pair_widths == width)
        for doc_idx in np.union1d(a[pair_idx], b[pair_idx]):
            folded[doc_idx] = np.bitwise_xor.reduce(
                parities[doc_idx].view(np.uint64).reshape(-1, width)
            )
        for chunk in np.array_split(pair_idx, len(pair_idx) * width // 2**18 + 1):
            hamming_distances = np.bitwise_count(
                folded[a[chunk]] ^ folded[b[chunk]]
            ).sum(axis=1, dtype=np.int64)
            min_difference[chunk] = np.maximum(min_difference[chunk], hamming_distances)
    return (100 + min_percent) * min_difference <= (100 - min_percent) * (
        sizes[a] + sizes[b]
    )


def _parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Set each bit that an odd number of hashes map to. The bitmap width is a power of two that grows with the set."""
    n_bits = 64 * min(
        2 ** (len(hashes) // _SHINGLES_PER_WORD | 1).bit_length(), _MAX_WORDS
    )
    counts = np.bincount(hashes.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(counts & 1, bitorder="little").view(np.int64)


def _to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    return list_array(
        counts_to_offsets(np.array([len(row) for row in rows])), np.concatenate(rows)
    )
