"""A distributed count-min sketch, sized to its input, for detecting possibly duplicated keys.

The sketch is blocked: a key maps to one block, and to one of sixteen counters in each of that block's four rows. Its
estimate is the minimum of those four, which is never below its true count. The only query is "count >= 2", so a
merged block reduces to one 64-bit mask, and the sketch is a table that any number of keys can be joined with.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, pmod, shiftright

from footfall.llm.batches import binary_array, counts_to_offsets
from footfall.sinks.scratch import staged

_DEPTH, _WIDTH = 4, 16
# At this load factor, the false positive rate for unique keys is below 1%.
_KEYS_PER_BLOCK = 4
# A key's address is its block followed by four bits for each row. A page of 2**16 blocks is merged by one task.
_ADDRESSES_PER_BLOCK = _WIDTH**_DEPTH
_BLOCKS_PER_PAGE = 2**16
_KEYS_PER_BATCH = 2**21
_MAX_BROADCAST_BLOCKS = 2**21


def filter_duplicate_candidates(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Return all ``rows`` whose ``key``, a well-mixed 64-bit hash, is duplicated, plus a few false positives.

    ``n_rows`` only sizes the sketch: an underestimate adds false positives, but never causes false negatives.
    """
    address = pmod(col(key), lit(_n_addresses(n_rows)))
    sketch = _merged(rows.select(address.alias("address")), _build_partition_sketch)
    key_mask = _counter_mask(address)
    all_bits_set = sketch.repeated.bitwiseAND(key_mask) == key_mask
    return rows.join(
        sketch, (sketch.block == shiftright(address, 16)) & all_bits_set, "left_semi"
    )


def build_duplicate_predicate(
    rows: DataFrame,
    extract_keys: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    n_keys: int,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an executor-side predicate for possible duplicates among the unsigned keys extracted from ``rows``.

    This avoids exploding keys into rows. Blocks with possible duplicates are broadcast. If they exceed the broadcast
    limit, the predicate flags every key, so there are still no false negatives.
    """
    n_addresses = np.uint64(_n_addresses(n_keys))

    def build_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        addresses = (
            (keys % n_addresses).view(np.int64) for keys in extract_keys(batches)
        )
        return _build_partition_sketch(
            pa.record_batch({"address": chunk}) for chunk in addresses
        )

    with staged(_merged(rows, build_sketch)) as sketch:
        if sketch.count() > _MAX_BROADCAST_BLOCKS:
            return lambda keys: np.ones(len(keys), bool)
        blocks, masks = (
            column.to_numpy().view(np.uint64)
            for column in sketch.toArrow().sort_by("block").columns
        )
    broadcast_sketch = rows.sparkSession.sparkContext.broadcast(
        (np.append(blocks, n_addresses), np.append(masks, np.uint64(0)))
    )

    def is_duplicate_candidate(keys: np.ndarray) -> np.ndarray:
        (block_ids, block_masks), addresses = broadcast_sketch.value, keys % n_addresses
        idx = np.searchsorted(block_ids, addresses >> 16)
        key_masks = sum(
            np.uint64(1) << (row * _WIDTH + (addresses >> 4 * row) % _WIDTH)
            for row in range(_DEPTH)
        )
        return (block_ids[idx] == addresses >> 16) & (
            block_masks[idx] & key_masks == key_masks
        )

    return is_duplicate_candidate


def _n_addresses(n_keys: int) -> int:
    return max(1, n_keys // _KEYS_PER_BLOCK) * _ADDRESSES_PER_BLOCK


def _merged(
    rows: DataFrame,
    build_sketch: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> DataFrame:
    partial_sketches = rows.mapInArrow(build_sketch, "page long, addresses binary")
    return partial_sketches.groupBy("page").applyInArrow(
        _merge_page, "block long, repeated long"
    )


def _counter_mask(address: Column) -> Column:
    """Return the bitmask of the counters that ``address`` maps to within its block."""
    mask = lit(0).cast("long")
    for row in range(_DEPTH):
        bit = row * _WIDTH + shiftright(address, 4 * row).bitwiseAND(_WIDTH - 1).cast(
            "int"
        )
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))
    return mask


def _build_partition_sketch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build one partition's sparse sketch: the addresses seen in each page, each at most twice per output batch."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch["address"].to_numpy())
        n_buffered += batch.num_rows
        if n_buffered >= _KEYS_PER_BATCH:
            yield _to_sparse_pages(np.concatenate(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _to_sparse_pages(np.concatenate(buffer))


def _to_sparse_pages(addresses: np.ndarray) -> pa.RecordBatch:
    addresses = np.sort(addresses)
    addresses = np.concatenate(
        [addresses[:2], addresses[2:][addresses[2:] != addresses[:-2]]]
    )
    pages, counts = np.unique(addresses >> 32, return_counts=True)
    return pa.record_batch(
        {
            "page": pages,
            "addresses": binary_array(
                counts_to_offsets(counts), addresses.astype("<u4")
            ),
        }
    )


def _merge_page(
    page: tuple[pa.Scalar, ...], sketches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum one page's counters across partitions, and keep the blocks in which a counter in every row reached two."""
    counters = np.zeros((_DEPTH, _BLOCKS_PER_PAGE * _WIDTH), np.uint8)
    for batch in sketches:
        addresses = np.frombuffer(b"".join(batch["addresses"].to_pylist()), "<u4")
        for row in range(_DEPTH):
            counter_idx = (addresses >> 16) * _WIDTH + (addresses >> 4 * row) % _WIDTH
            counters[row] = np.minimum(
                counters[row] + np.bincount(counter_idx, minlength=counters.shape[1]), 2
            )
    masks = np.packbits(counters == 2, axis=1, bitorder="little").view("<u2").T
    blocks = np.flatnonzero(masks.all(axis=1))
    block_masks = np.ascontiguousarray(masks[blocks]).view("<i8").ravel()
    yield pa.record_batch(
        {"block": page[0].as_py() * _BLOCKS_PER_PAGE + blocks, "repeated": block_masks}
    )
