"""Exact top-k inner product search within one tile, pruning pairs with bounds from segment summary statistics.

Over a segment of ``m`` components, the inner product of two vectors is ``m`` times the product of their means, plus
the inner product of their residuals. By Cauchy-Schwarz, the latter's magnitude is at most ``m`` times the product of
their standard deviations. Shorter segments give tighter but more expensive bounds, so each level checks only the
pairs that coarser levels could not prune, and only the final candidates are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from footfall.llm.batches import list_array, counts_to_offsets, concat_ranges

_QUERIES_AT_ONCE = 128
_ROWS_AT_ONCE = 512
_GATHERED_AT_ONCE = 2**15
# Summaries are stored as float32. This tolerance, relative to the product of the norms, far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-6
# Below this fraction of remaining pairs, per-pair dot products are faster than a full matrix multiplication.
_SPARSE_THRESHOLD = 1 / 32


class Vectors(NamedTuple):
    """Integer vectors with their ``norms`` and, for each segment length, the segment means and standard deviations."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    levels: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, table: pa.Table, lengths: Sequence[int]) -> Vectors:
        """Build from the output of ``with_summaries``. Shorter vectors are zero-padded."""
        values = _to_padded_matrix(table["vector"].combine_chunks())
        labels = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        levels = {
            length: tuple(
                _to_padded_matrix(table[name].combine_chunks())
                for name in summary_columns([length])
            )
            for length in lengths
        }
        return cls(
            table["vec_id"].to_numpy(),
            labels,
            values,
            np.linalg.norm(values, axis=1),
            levels,
        )

    def take(self, indices: np.ndarray) -> Vectors:
        levels = {
            length: tuple(stat[indices].astype(float) for stat in stats)
            for length, stats in self.levels.items()
        }
        values = self.values[indices].astype(np.int64)
        return Vectors(
            self.ids[indices], self.labels[indices], values, self.norms[indices], levels
        )


def summary_columns(lengths: Sequence[int]) -> list[str]:
    return [
        f"{summary}_{length}"
        for length in lengths
        for summary in ("means", "deviations")
    ]


def with_summaries(
    batches: Iterator[pa.RecordBatch], lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Add the ``summary_columns`` for each ``vector``. An incomplete final segment is zero-padded."""
    for batch in batches:
        values = _to_padded_matrix(batch["vector"])
        sizes = batch["vector"].value_lengths().to_numpy()
        for length in lengths:
            n_segments = -(-sizes // length)
            segments = np.pad(values, [(0, 0), (0, -values.shape[1] % length)]).reshape(
                len(values), -1, length
            )
            mask = np.arange(segments.shape[1]) < n_segments[:, None]
            for name, summary in zip(
                summary_columns([length]), (segments.mean(axis=2), segments.std(axis=2))
            ):
                batch = batch.append_column(
                    name,
                    list_array(
                        counts_to_offsets(n_segments), summary[mask].astype(np.float32)
                    ),
                )
        yield batch


def top_k_in_tile(
    tile: pa.Table, lengths: Sequence[int], same_label: bool, k: int
) -> pa.Table:
    """Return the ``k`` highest-scoring rows per query and band, excluding the query itself and breaking ties by id.

    The queries are the rows of ``tile`` that have ``bands``, each with a ``low`` and a ``high`` score.
    """
    vectors = Vectors.of(tile, lengths)
    band_lists = tile["bands"].combine_chunks()
    bands = band_lists.flatten()
    n_bands = band_lists.value_lengths().fill_null(0).to_numpy()
    lows = bands.field("low").to_numpy().copy()
    highs = bands.field("high").to_numpy()
    candidate_idx = np.flatnonzero(band_lists.is_null().to_numpy(zero_copy_only=False))
    results = [np.empty((3, 0), np.int64)]
    for query_chunk in _iter_chunks(np.flatnonzero(n_bands), _QUERIES_AT_ONCE):
        queries = vectors.take(query_chunk)
        top_k = results[0]
        starts = counts_to_offsets(n_bands)[query_chunk]
        end = starts[-1] + n_bands[query_chunk[-1]]
        for rows in map(vectors.take, _iter_chunks(candidate_idx, _ROWS_AT_ONCE)):
            eligible = ((queries.labels[:, None] == rows.labels) == same_label) & (
                queries.ids[:, None] != rows.ids
            )
            score_ranges = np.minimum.reduceat(lows[:end], starts), np.maximum.reduceat(
                highs[:end], starts
            )
            query_idx, row_idx = prune_by_bounds(
                queries, rows, *np.nonzero(eligible), *score_ranges
            )
            scores = _sparse_dot_products(
                queries.values, rows.values, query_idx, row_idx
            )

            repeats = n_bands[query_chunk][query_idx]
            scored = np.stack(
                [
                    concat_ranges(starts[query_idx], repeats),
                    scores.repeat(repeats),
                    rows.ids[row_idx].repeat(repeats),
                ]
            )
            in_band = (lows[scored[0]] <= scored[1]) & (scored[1] <= highs[scored[0]])
            top_k, rank = _rank_within_bands(
                np.concatenate([top_k, scored[:, in_band]], axis=1)
            )
            # Once a band has k results, lower scores cannot qualify, so raise its lower bound to the k-th score.
            lows[top_k[0, rank == k]] = top_k[1, rank == k]
            top_k = top_k[:, rank <= k]
        results.append(top_k)
    band_idx, scores, ids = np.concatenate(results, axis=1)
    anchor_ids = np.repeat(vectors.ids, n_bands)[band_idx]
    return pa.table(
        {
            "anchor_id": anchor_ids,
            "band": bands.take(band_idx),
            "vec_id": ids,
            "score": scores,
        }
    )


def prune_by_bounds(
    queries: Vectors,
    rows: Vectors,
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (``query_idx``, ``row_idx``) pairs whose score bounds overlap the query's range at every level."""
    for length, query_stats in queries.levels.items():
        estimate, margin = (
            length * _dense_dot_products(*operands, query_idx, row_idx)
            for operands in zip(query_stats, rows.levels[length])
        )
        margin += _BOUND_TOLERANCE * queries.norms[query_idx] * rows.norms[row_idx]
        overlaps = (estimate + margin >= lows[query_idx]) & (
            estimate - margin <= highs[query_idx]
        )
        query_idx, row_idx = query_idx[overlaps], row_idx[overlaps]
    return query_idx, row_idx


def _dense_dot_products(
    left: np.ndarray, right: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    if len(query_idx) < _SPARSE_THRESHOLD * len(left) * len(right):
        return _sparse_dot_products(left, right, query_idx, row_idx)
    return (left @ right.T).take(query_idx * len(right) + row_idx)


def _sparse_dot_products(
    left: np.ndarray, right: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute each pair's dot product, gathering vectors in small chunks so that the copies stay in the CPU cache."""
    products = np.empty(len(query_idx), left.dtype)
    step = _GATHERED_AT_ONCE // left.shape[1] + 1
    for chunk in (
        slice(start, start + step) for start in range(0, len(query_idx), step)
    ):
        products[chunk] = np.einsum(
            "ij,ij->i",
            left.take(query_idx[chunk], axis=0),
            right.take(row_idx[chunk], axis=0),
        )
    return products


def _rank_within_bands(scored: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort (band, score, id) columns by band, descending score and id, and return them with their rank in each band."""
    scored = scored[:, np.lexsort((scored[2], -scored[1], scored[0]))]
    return scored, np.arange(1, scored.shape[1] + 1) - np.searchsorted(
        scored[0], scored[0]
    )


def _iter_chunks(indices: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (indices[start : start + size] for start in range(0, len(indices), size))


def _to_padded_matrix(lists: pa.ListArray) -> np.ndarray:
    sizes = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), sizes.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix
