"""Helpers for tracking which stored files a job reads and writes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq

from footfall.sinks.store import Dataset, DatasetReader, Store


@contextmanager
def partitions_looked_up() -> Iterator[dict[str, set[str]]]:
    """Record the partitions scanned for key lookups within the block, grouped by dataset name."""
    scanned_partitions = defaultdict(set)
    original_merged = DatasetReader._merged

    def merged_spy(reader, dataset, folders, matching=None):
        if matching is not None:
            scanned_partitions[dataset.name] |= {
                folder.rpartition("=")[2] for folder in folders
            }
        return original_merged(reader, dataset, folders, matching)

    with patch.object(DatasetReader, "_merged", merged_spy):
        yield scanned_partitions


def count_rows_last_written(store: Store, dataset: Dataset) -> int:
    """Count the rows written for ``dataset`` in the latest revision, including tombstones."""
    files = Path(store.path, f"dataset={dataset.name}").rglob("*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)
