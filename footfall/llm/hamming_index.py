"""Find all pairs of signatures within a Hamming distance using multi-index hashing (Norouzi et al., 2012).

A signature is an array of 16-bit symbols, and distance counts the symbols that differ. Split into ``n_chunks`` chunks,
two signatures within ``radius`` must have a chunk with at most ``chunk_errors`` mismatches, by the pigeonhole
principle. Each combination of that many error positions in a chunk is a *probe*, and a signature is hashed to one
*bucket* per probe, keyed by the chunk's remaining symbols. Every pair within the radius therefore shares a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    array_union,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    struct,
    when,
    zip_with,
)

from footfall.llm.batches import combine_hashes, counts_to_offsets
from footfall.llm.tiles import BUCKET_KEYS, assign_tiles
from footfall.operators.frames import skew_aware_join

# Takes member sizes, member bitmaps and the two index arrays of candidate pairs, and returns which pairs to keep.
CandidateFilter = Callable[
    [np.ndarray, Sequence[np.ndarray], np.ndarray, np.ndarray], np.ndarray
]

# Sentinel probe id for buckets that the caller built without probing.
NO_PROBE = -1

_SIGNATURES_PER_BATCH = 1024


@dataclass(frozen=True)
class HammingIndex:
    """Chunking and probing parameters. The methods take rows of ``id`` and ``signature`` (``array<smallint>``).

    Attributes:
        tile_size: Approximate number of bucket members on each side of a tile, which one task compares pairwise.
        crowd_size: Number of unresolved members above which a bucket is worth splitting before comparison.
    """

    n_chunks: int = 20
    chunk_length: int = 5
    chunk_errors: int = 1
    tile_size: int = 256
    crowd_size: int = 64

    def __post_init__(self) -> None:
        if not 0 <= self.chunk_errors < self.chunk_length:
            raise ValueError("chunk_errors must be at least 0 and below chunk_length")

    @property
    def length(self) -> int:
        return self.n_chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum distance at which two signatures are guaranteed to share a bucket."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    @property
    def probes(self) -> np.ndarray:
        """The symbol positions that must match for each probe."""
        match_positions = list(
            combinations(
                range(self.chunk_length), self.chunk_length - self.chunk_errors
            )
        )
        return np.concatenate(
            [
                np.array(match_positions) + offset
                for offset in range(0, self.length, self.chunk_length)
            ]
        )

    def entries(self, signatures: DataFrame, *extra_cols: str) -> DataFrame:
        """Return one row of ``id``, ``extra_cols``, ``probe`` and ``bucket`` per signature and probe."""
        schema = (
            signatures.select("id", *extra_cols)
            .schema.add("probe", "short")
            .add("bucket", "long")
        )
        return signatures.select("id", *extra_cols, "signature").mapInArrow(
            partial(_assign_buckets, probes=self.probes), schema
        )

    def ids_with_neighbours(self, signatures: DataFrame) -> DataFrame:
        """Return the ids that share a bucket, with their shared bucket count as ``n_shared``. Requires no join."""
        buckets = (
            self.entries(signatures)
            .groupBy("bucket")
            .agg(F.min("id").alias("id"), count("*").alias("size"))
        )
        singletons = buckets.filter(col("size") == 1).select(
            "id", lit(-1).alias("n_shared")
        )
        totals = signatures.select("id", lit(len(self.probes)).alias("n_shared"))
        counts = (
            totals.unionByName(singletons)
            .groupBy("id")
            .agg(F.sum("n_shared").alias("n_shared"))
        )
        return counts.filter(col("n_shared") > 0)

    def followers(self, signatures: DataFrame) -> DataFrame:
        """Return each bucket's non-leader entries with its ``leader`` and, for oversized buckets, its ``deputy``.

        The leader has the highest ``n_shared``, making it the most representative of a group of near-duplicates. The
        deputy has the lowest ``n_shingles`` and is the likeliest match for pages that each extend the same template.
        Ties go to the most representative text, so the deputy adds no pairs when the leader is already the shortest.
        """
        entries = self.entries(signatures, "n_shared", "n_shingles")
        leader, deputy = (
            F.min(struct(*sort_prefix, -col("n_shared"), "id"))["id"]
            for sort_prefix in ([], ["n_shingles"])
        )
        buckets = entries.groupBy(*BUCKET_KEYS).agg(
            leader.alias("leader"),
            when(count("*") > self.crowd_size, deputy).alias("deputy"),
            (F.min("id") < F.max("id")).alias("shared"),
        )
        with_leaders = skew_aware_join(
            entries.select("id", *BUCKET_KEYS),
            buckets.filter("shared").drop("shared"),
            BUCKET_KEYS,
            "inner",
        )
        return with_leaders.filter(col("id") != col("leader"))

    def pairs_with_leaders(
        self, followers: DataFrame, signatures: DataFrame
    ) -> DataFrame:
        """Return pairs within the radius where ``a`` is a leader or deputy of ``b``. Output is linear in the input."""
        candidate_ids = array_except(
            array_union(collect_set("leader"), collect_set("deputy")), array("id")
        )
        candidates = (
            followers.groupBy("id")
            .agg(candidate_ids.alias("partners"))
            .join(signatures, "id")
        )
        pairs = candidates.select(explode("partners"), "id", "signature").toDF(
            "a", "b", "of_b"
        )
        pairs = pairs.join(signatures.select("id", "signature").toDF("a", "of_a"), "a")
        mismatches = array_remove(zip_with("of_a", "of_b", lambda x, y: x != y), False)
        return pairs.filter(size(mismatches) <= self.radius).select("a", "b")

    def pairs_across_groups(
        self, members: DataFrame, signatures: DataFrame, screen: CandidateFilter
    ) -> DataFrame:
        """Return the cross-group pairs ``a`` < ``b`` whose ``distance`` is within the radius.

        ``members`` comes from ``filter_candidate_buckets``. A pair is emitted only for its first shared probe, and
        ``screen`` may filter it out beforehand using each signature's ``n_shingles`` and ``parities``.
        """
        tiles = assign_tiles(
            members,
            signatures.select("id", "n_shingles", "parities", "signature"),
            self.tile_size,
        )
        compare = partial(
            _compare_signatures, probes=self.probes, radius=self.radius, screen=screen
        )
        return tiles.mapInArrow(compare, "a long, b long, distance long")


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], probes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    probe_ids = np.arange(len(probes), dtype=np.int16)
    for batch in batches:
        for offset in range(0, batch.num_rows, _SIGNATURES_PER_BATCH):
            sub_batch = batch.slice(offset, _SIGNATURES_PER_BATCH)
            symbols = _to_matrix(sub_batch["signature"]).view(np.uint16)
            buckets = probe_ids.astype(np.uint64)
            for positions in probes.T:
                buckets = combine_hashes(
                    buckets, symbols[:, positions].astype(np.uint64)
                )
            columns = {
                name: np.repeat(sub_batch[name].to_numpy(), len(probes))
                for name in sub_batch.column_names[:-1]
            }
            columns |= {
                "probe": np.tile(probe_ids, sub_batch.num_rows),
                "bucket": buckets.ravel().view(np.int64),
            }
            yield pa.record_batch(columns)


def _compare_signatures(
    batches: Iterator[pa.RecordBatch],
    probes: np.ndarray,
    radius: int,
    screen: CandidateFilter,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *scalar_columns, parities, signatures = batch["seats"].flatten().flatten()
        columns = [
            *(column.to_numpy(zero_copy_only=False) for column in scalar_columns),
            _to_matrix(signatures),
        ]
        offsets = counts_to_offsets(batch["seats"].value_lengths().to_numpy()).tolist()
        results = [np.empty((3, 0), np.int64)]
        for probe, (start, end) in zip(batch["probe"].to_pylist(), pairwise(offsets)):
            is_left, groups, is_inactive, ids, sizes, symbols = (
                column[start:end] for column in columns
            )
            # A pair of active members appears twice, once in each orientation, so deduplicate by id order.
            pair_mask = (
                is_left[:, None] & ~is_left & (is_inactive | (ids[:, None] < ids))
            )
            a, b = np.nonzero(pair_mask & (groups[:, None] != groups))
            mismatches = symbols[a] != symbols[b]
            distances = mismatches.sum(axis=1)
            matches = np.flatnonzero(distances <= radius)
            matches = matches[
                mismatches[matches][:, probes[: max(probe, 0)]].any(axis=2).all(axis=1)
            ]
            if len(matches):
                matches = matches[
                    screen(
                        sizes,
                        parities[start:end].to_numpy(zero_copy_only=False),
                        a[matches],
                        b[matches],
                    )
                ]
                results.append(
                    [
                        *np.sort([ids[a[matches]], ids[b[matches]]], axis=0),
                        distances[matches],
                    ]
                )
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), names=["a", "b", "distance"]
        )


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
