"""Helpers for reading published datasets as an external consumer would, without this library or Spark."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq


def resolve_published_folders(pointer: Path) -> list[Path]:
    """Resolve a dataset's pointer file to its data folders. Return an empty list if it is not published."""
    if not pointer.exists():
        return []
    index, name = pointer.read_text().strip().split("#")
    lines = (
        pointer.with_name(index).read_text().splitlines()
        if pointer.with_name(index).exists()
        else []
    )
    return [
        pointer.parent / line.split("\t")[1]
        for line in lines
        if line.startswith(f"{name}\t")
    ]


def read_published_rows(pointer: Path) -> list[tuple] | None:
    """Return the rows of a published Parquet dataset in order, or None if it is not published."""
    files = sorted(
        file
        for folder in resolve_published_folders(pointer)
        for file in folder.glob("*.parquet")
    )
    return (
        [
            tuple(row.values())
            for file in files
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        if files
        else None
    )
