"""NumPy kernels that run on executors, each over a bounded partition of a graph or matrix."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def contract_edges(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable within its chunk of about ``edges_at_once`` edges.

    Input batches have the columns ``a``, ``b``, ``rank_a`` and ``rank_b``.
    """
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += batch.num_rows
        if n_edges >= edges_at_once:
            yield _find_component_roots(pa.Table.from_batches(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _find_component_roots(pa.Table.from_batches(buffer))


def _find_component_roots(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ranks = np.concatenate([edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()])
    nodes, first_idx, node_idx = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_idx], kind="stable")
    nodes = nodes[rank_order]
    a, b = np.split(np.argsort(rank_order)[node_idx], 2)
    parent = np.arange(len(nodes))
    while (unmerged := parent[a] != parent[b]).any():
        a, b = parent[a[unmerged]], parent[b[unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return pa.record_batch({"node": nodes, "root": nodes[parent]})


def count_shared_owners(holdings: pa.Table) -> pa.Table:
    """Count item co-occurrences in one block of the sparse owner-by-item matrix, within a tile or between two tiles."""
    holdings = holdings.sort_by([("owner", "ascending"), ("item", "ascending")])
    owners = holdings["owner"].to_numpy()
    timestamps = (
        holdings["since"].to_numpy() if "since" in holdings.column_names else None
    )
    items, first_idx, item_idx = np.unique(
        holdings["item"].to_numpy(), return_index=True, return_inverse=True
    )
    n_common, n_first_at_a = np.zeros((2, len(items) ** 2), np.int64)

    # Pair each owner's rows one offset at a time, so no iteration holds more pairs than there are input rows.
    owner_ends = np.searchsorted(owners, owners, side="right")
    row_idx, offset = np.arange(len(owners)), 1
    while len(row_idx := row_idx[row_idx + offset < owner_ends[row_idx]]):
        pair_idx = item_idx[row_idx] * len(items) + item_idx[row_idx + offset]
        np.add.at(n_common, pair_idx, 1)
        if timestamps is not None:
            np.add.at(
                n_first_at_a,
                pair_idx[timestamps[row_idx] < timestamps[row_idx + offset]],
                1,
            )
        offset += 1

    pair_idx = np.flatnonzero(n_common)
    if holdings["low_tile"][0] != holdings["high_tile"][0]:
        item_tiles = holdings["tile"].to_numpy()[first_idx]
        pair_idx = pair_idx[
            item_tiles[pair_idx // len(items)] != item_tiles[pair_idx % len(items)]
        ]
    a, b = np.divmod(pair_idx, len(items))
    return pa.table(
        {
            "item_a": items[a],
            "item_b": items[b],
            "n_common": n_common[pair_idx],
            "n_first_at_a": n_first_at_a[pair_idx],
        }
    )
