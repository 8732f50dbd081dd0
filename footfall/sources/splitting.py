"""Partitioning of a database table into id ranges with roughly equal row counts.

Equal-width ranges are skewed when ids have gaps: a single outlier can send all other rows to one connection. Instead,
this module queries a histogram of the id and recursively refines the bins that contain a partition boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Runs a SQL query against the database and returns its rows.
QueryRunner = Callable[[str], Sequence[Sequence]]

# The number of histogram bins per requested range, and the fraction of a range's rows above which a bin is refined.
_BINS_PER_RANGE = 64
_TOLERANCE = 1 / 16


class _HistogramBin(NamedTuple):
    lowest: int
    highest: int
    n_rows: int


def build_partition_predicates(
    run_query: QueryRunner, table: str, column: str, n_ranges: int
) -> list[str]:
    """Return up to ``n_ranges`` SQL predicates, or an empty list if the table should not be split.

    Every row matches exactly one predicate, including rows inserted concurrently and null ids, which go in the first
    range. Rows with the same id cannot be split, so a heavily skewed id results in fewer ranges.
    """
    counts = f"COUNT({column}) AS n_ids, COUNT(*) AS n_rows"
    [(*id_stats, n_rows)] = run_query(
        f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest, {counts} FROM {table}"
    )
    root_bin = _HistogramBin(*id_stats)
    target_size = n_rows / n_ranges
    if not isinstance(root_bin.lowest, int):
        return []

    def find_boundaries(
        id_bin: _HistogramBin, offset: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(row offset, id)`` of the nearest possible boundary for each target rank within the bin."""
        target_ranks = [
            i * target_size
            for i in range(1, n_ranges)
            if 0 <= i * target_size - offset < id_bin.n_rows
        ]
        if (
            target_ranks
            and id_bin.lowest < id_bin.highest
            and id_bin.n_rows > target_size * _TOLERANCE
        ):
            for sub_bin in _query_histogram(
                run_query, table, column, id_bin, _BINS_PER_RANGE * n_ranges
            ):
                yield from find_boundaries(sub_bin, offset)
                offset += sub_bin.n_rows
        else:
            edges = [
                (offset, id_bin.lowest),
                (offset + id_bin.n_rows, id_bin.highest + 1),
            ]
            yield from (
                edges[2 * (rank - offset) >= id_bin.n_rows] for rank in target_ranks
            )

    null_bin = _HistogramBin(
        root_bin.lowest - 1, root_bin.lowest - 1, n_rows - root_bin.n_rows
    )
    candidates = dict(
        [*find_boundaries(null_bin, 0), *find_boundaries(root_bin, null_bin.n_rows)]
    )
    boundaries = sorted(
        {
            boundary
            for offset, boundary in candidates.items()
            if offset and boundary <= root_bin.highest
        }
    )
    if not boundaries:
        return []
    inner_predicates = [
        f"{column} >= {lower} AND {column} < {upper}"
        for lower, upper in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]


def _query_histogram(
    run_query: QueryRunner, table: str, column: str, id_bin: _HistogramBin, n_bins: int
) -> list[_HistogramBin]:
    """Return the sorted non-empty sub-bins of ``id_bin``. Uses MOD because integer division varies by database."""
    width = max((id_bin.highest - id_bin.lowest) // n_bins, 1)
    subquery = (
        f"SELECT {column} AS id_value, {column} - MOD({column}, {width}) AS cell_start FROM {table} "
        f"WHERE {column} BETWEEN {id_bin.lowest} AND {id_bin.highest}"
    )
    aggregates = "MIN(id_value) AS lowest, MAX(id_value) AS highest, COUNT(*) AS n_rows"
    return sorted(
        _HistogramBin(*row)
        for row in run_query(
            f"SELECT {aggregates} FROM ({subquery}) placed GROUP BY cell_start"
        )
    )
