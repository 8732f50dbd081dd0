"""Incremental feed reads based on tracking processed files.

Rows arrive out of order, so a timestamp high-water mark cannot be applied to files that arrive later. It is reliable
for files that were already present, since files are only ever added or fully replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, expr, lit

from footfall.functions.dates import before
from footfall.periods import parse_date
from footfall.sources.schemas import TIME_COLUMNS
from footfall.sources.tables import Tables

# Spark evaluates filters on these metadata columns during file listing, so pruned files are never opened.
_FILE_HASH_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


@dataclass(frozen=True)
class FeedProgress:
    """A feed's read checkpoint. Commit it in the same revision as the output derived from those rows.

    Attributes:
        finished: Fully processed files, identified by a hash of their path, size and modification time.
        begun: Partially processed files, from which only the rows before the ``until`` date were read.
    """

    until: str | None = None
    finished: Sequence[int] = ()
    begun: Sequence[int] = ()

    def next_rows(
        self, tables: Tables, name: str, until: date | None
    ) -> tuple[DataFrame, FeedProgress]:
        """Return the feed's unprocessed rows (before ``until``, if given) and the updated checkpoint.

        A feed that is not file-based returns all rows before ``until`` every time, so processing must be idempotent.
        """
        feed_df = tables[name]
        time_column = TIME_COLUMNS[name]
        is_eligible = lit(True) if until is None else before(time_column, until)
        if name not in tables.whole_files:
            return feed_df.filter(is_eligible), self
        pending_df = feed_df.filter(~_is_from_files(self.finished))
        file_statuses = (
            pending_df.select(expr(_FILE_HASH_EXPR).alias("file"), time_column)
            .groupBy("file")
            .agg(bool_and(is_eligible))
            .collect()
        )
        progress = FeedProgress(
            until and until.isoformat(),
            finished=[
                *self.finished,
                *(file_hash for file_hash, is_complete in file_statuses if is_complete),
            ],
            begun=[
                file_hash for file_hash, is_complete in file_statuses if not is_complete
            ],
        )
        if self.begun:
            is_eligible &= ~(
                _is_from_files(self.begun) & before(time_column, parse_date(self.until))
            )
        return pending_df.filter(is_eligible), progress


def _is_from_files(hashes: Sequence[int]) -> Column:
    return (
        expr(f"{_FILE_HASH_EXPR} IN ({', '.join(f'{h}L' for h in hashes)})")
        if hashes
        else lit(False)
    )
