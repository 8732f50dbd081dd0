"""Split hot buckets of similar texts using exact prefix and positional filtering (Xiao et al., 2008).

Pages generated from one template share most MinHash symbols without being near duplicates, so they collide in the
same Hamming buckets. With shingles globally ordered by ascending document frequency, the overlap of two texts is
bounded by the number of shingles each has from their first common shingle onward, so that shingle must be in both
prefixes. Template shingles sort last and produce a candidate pair only if the template alone meets the threshold.

Shingles that occur in exactly the same texts form an *equivalence class*, so a shared passage creates one bucket
instead of one per word. Before any shingles are shuffled, a count-min sketch prunes texts with too many unique ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, size

from footfall.llm.batches import (
    list_array,
    counts_to_offsets,
    concat_ranges,
    mix64,
    split_batches,
)
from footfall.llm.count_min import build_duplicate_predicate
from footfall.llm.shingles import shingle_hashes
from footfall.operators.frames import skew_aware_join
from footfall.sinks.scratch import materialize

_INDEX_SCHEMA = (
    "lot long, shingle long, holders array<struct<id: long, size: long>>, mark long"
)


def build_prefix_index(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Assign rows of ``id``, ``text`` and ``n_shingles`` to a ``bucket`` for each shingle class in their prefix.

    Any two texts with Jaccard similarity of at least ``min_percent`` share a bucket where at most one is ``passive``.
    ``texts`` must be materialised so that a retried task reads the same batches.
    """
    n_shingles = texts.agg(F.sum("n_shingles")).first()[0] or 0
    texts = texts.select("id", "text")
    may_repeat = build_duplicate_predicate(
        texts, partial(_iter_shingle_hashes, length=shingle_words), n_shingles
    )
    build_postings = partial(
        _index_hashes,
        length=shingle_words,
        min_percent=min_percent,
        may_repeat=may_repeat,
    )
    postings = texts.mapInArrow(build_postings, _INDEX_SCHEMA)
    aggregations = [
        F.sum(size("holders")).alias("n_holders"),
        bit_xor("mark").alias("bucket"),
    ]
    shingle_classes = (
        postings.groupBy("shingle").agg(*aggregations).filter(col("n_holders") > 1)
    )
    shared_postings = skew_aware_join(
        postings.drop("mark"), shingle_classes, "shingle", "inner"
    ).drop("shingle")

    def select_prefixes(batch: pa.Table) -> pa.Table:
        return _select_prefix_classes(batch, min_percent)

    def meets_overlap_bound(other_size: Column) -> Column:
        return (100 + min_percent) * col("n_left") >= min_percent * (
            col("size") + other_size
        )

    prefixes = materialize(
        shared_postings.groupBy("lot").applyInArrow(
            select_prefixes, "id long, size long, bucket long, n_left long"
        )
    )
    # The smaller text of a pair must meet the bound for its own size. Entries that fail can only be the larger text.
    entries = prefixes.withColumn("passive", ~meets_overlap_bound(col("size")))
    min_sizes = (
        entries.filter(~col("passive"))
        .groupBy("bucket")
        .agg(F.min("size").alias("smallest"))
    )
    candidates = skew_aware_join(entries, min_sizes, "bucket", "inner").filter(
        meets_overlap_bound(col("smallest"))
    )
    return candidates.select("id", "bucket", "passive")


def _iter_shingle_hashes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[np.ndarray]:
    return (
        np.concatenate(list(shingle_hashes(batch["text"], length)))
        for batch in split_batches(batches)
    )


def _index_hashes(
    batches: Iterator[pa.RecordBatch],
    length: int,
    min_percent: int,
    may_repeat: Callable[[np.ndarray], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Build an inverted index for each batch of texts, so each shingle is shuffled only once per batch.

    ``lot`` identifies the batch, ``holders`` is the shingle's posting list, and ``mark`` is a fingerprint of its ids.
    """
    for batch in split_batches(batches):
        shingle_sets = shingle_hashes(batch["text"], length)
        shingle_sets = [
            s if 100 * may_repeat(s).sum() >= min_percent * len(s) else s[:0]
            for s in shingle_sets
        ]
        hashes = np.concatenate(shingle_sets).view(np.int64)
        sizes = np.array([len(s) for s in shingle_sets])
        row_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[np.argsort(hashes)]
        (shingles, doc_freqs), ids = (
            np.unique(hashes, return_counts=True),
            batch["id"].to_numpy()[row_idx],
        )
        postings = list_array(
            counts_to_offsets(doc_freqs),
            pa.StructArray.from_arrays([ids, sizes[row_idx]], ["id", "size"]),
        )
        fingerprints = np.bitwise_xor.reduceat(
            mix64(~ids.view(np.uint64)), counts_to_offsets(doc_freqs)[:-1]
        )
        batch_ids = np.repeat(ids[:1], len(shingles))
        yield pa.record_batch(
            {
                "lot": batch_ids,
                "shingle": shingles,
                "holders": postings,
                "mark": fingerprints.view(np.int64),
            }
        )


def _select_prefix_classes(batch: pa.Table, min_percent: int) -> pa.Table:
    """Return each text's shingle classes at which enough shared shingles remain (``n_left``) to meet the threshold."""
    by_freq_desc = batch.sort_by(
        [("n_holders", "descending"), ("bucket", "descending")]
    )
    postings = by_freq_desc["holders"].combine_chunks()
    ids, sizes = (field.to_numpy() for field in postings.flatten().flatten())
    buckets = np.repeat(
        by_freq_desc["bucket"].to_numpy(), postings.value_lengths().to_numpy()
    )
    ids, sizes, buckets = np.stack([ids, sizes, buckets])[:, np.lexsort((sizes, ids))]
    text_starts = np.flatnonzero(
        np.append(True, (ids[1:] != ids[:-1]) | (sizes[1:] != sizes[:-1]))
    )
    n_remaining = concat_ranges(
        np.ones_like(text_starts), np.diff(text_starts, append=len(ids))
    )
    is_class_end = np.append(
        (buckets[1:] != buckets[:-1]) | (n_remaining[1:] == 1), True
    )
    entries = pa.table(
        {"id": ids, "size": sizes, "bucket": buckets, "n_left": n_remaining}
    )
    return entries.filter(is_class_end & (100 * n_remaining >= min_percent * sizes))
