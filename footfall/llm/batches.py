"""Arrow batch utilities: slicing, plus vectorised word splitting and hashing without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are several times larger than the input text, and are fastest when they fit in the CPU cache.
_SLICE_BYTES = 2**19
_ROWS_PER_BATCH = 4096

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield contiguous slices whose ``sizes`` sum to about ``target_size``. Oversized items are not split."""
    bounds = [
        0,
        *(
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_size)) + 1
        ).tolist(),
        len(sizes),
    ]
    return (slice(start, end) for start, end in zip(bounds, bounds[1:]) if end > start)


def slice_texts(texts: pa.Array, target_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of ``texts`` of about ``target_bytes`` each. Oversized rows are not split."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each one's ``text`` column holds about ``target_bytes``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"], target_bytes)
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a tuple of Python values."""
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in order, for logic that is inherently sequential."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(iter_rows(batches))
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(pa.array, zip(*batch_rows), schema.types)), schema=schema
            )

    return df.mapInArrow(process_partition, schema_ddl)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``data`` between consecutive ``offsets``."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their boundary offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def digest_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a truncated SHA-256 digest of each byte range as two 64-bit integers. Collision risk is negligible."""
    digests = [
        sha256(data[start:end]).digest()[:16]
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * _GOLDEN_GAMMA + second)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` consecutive hashes, in O(log ``length``) passes."""
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width += step
    return hashes


def sliding_argmin(hashes: np.ndarray, reach: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of size ``reach``.

    Only the upper 32 bits are compared, and ties go to the lowest index.
    """
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < reach:
        step = min(width, reach - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & index_mask).astype(np.int64)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts. Text ``i`` has the words at ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        """Split ``texts`` on ASCII whitespace (space and bytes 9 to 13). A null text has no words."""
        text_bytes, text_offsets = get_bytes_and_offsets(texts.fill_null(""))
        data = np.concatenate([text_bytes, np.full(8, ord(" "), np.uint8)])

        in_word = (data != ord(" ")) & (data - np.uint8(9) > 4)
        prev_in_word = np.concatenate([[False], in_word[:-1]])
        is_boundary = in_word != prev_in_word
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Read up to eight leading bytes of each range as a little-endian uint64; 0 for an empty range."""
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return (
            unaligned[np.minimum(starts, ends)]
            & _LOW_BYTE_MASKS[np.clip(ends - starts, 0, 8)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        lengths = self.ends - self.starts
        hashes = combine_hashes(
            lengths.astype(np.uint64), self.eight_bytes(self.starts, self.ends)
        )
        long_idx = np.flatnonzero(lengths > 8)
        if len(long_idx):
            n_blocks = (lengths[long_idx] - 1) // 8
            word_idx = np.repeat(long_idx, n_blocks)
            block_idx = concat_ranges(np.ones_like(long_idx), n_blocks)
            block_hashes = combine_hashes(
                block_idx.astype(np.uint64),
                self.eight_bytes(
                    self.starts[word_idx] + 8 * block_idx, self.ends[word_idx]
                ),
            )
            hashes[long_idx] = combine_hashes(
                hashes[long_idx],
                np.add.reduceat(block_hashes, counts_to_offsets(n_blocks)[:-1]),
            )
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow string array."""
        lengths = self.ends[indices] - self.starts[indices]
        return binary_array(
            counts_to_offsets(lengths),
            self.data[concat_ranges(self.starts[indices], lengths)],
        ).view(pa.string())
